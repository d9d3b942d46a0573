"""Text repair and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.util import as_col


def repair_utf8(text) -> Column:
    """Replace every invalid UTF-8 sequence with ``?``.

    ``make_valid_utf8`` substitutes U+FFFD per maximal invalid subpart; the
    index tools show a plain ``?`` instead.  Valid text is returned unchanged.
    """
    c = as_col(text)
    return F.when(F.is_valid_utf8(c), c).otherwise(
        F.regexp_replace(F.make_valid_utf8(c), "�", "?")
    )


# UTF-8 read as Latin-1, where each byte is one character: whole characters beyond ASCII,
# and the beginnings of such characters.
_WHOLE = (
    r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
_BEGUN = (
    r"\xE0[\xA0-\xBF]?|[\xE1-\xEC\xEE\xEF][\x80-\xBF]?|\xED[\x80-\x9F]?|[\xC2-\xDF]"
    r"|\xF0(?:[\x90-\xBF][\x80-\xBF]?)?|[\xF1-\xF3][\x80-\xBF]{0,2}|\xF4(?:[\x80-\x8F][\x80-\xBF]?)?"
)


def readable(data) -> Column:
    """Binary text with each byte that belongs to no UTF-8 character replaced by ``?``;
    a character cut off at the end of a line gives one ``?``.  All else stays."""
    c = as_col(data)
    # Each match is followed by a mark; marks after whole characters go again.
    marked = F.regexp_replace(F.decode(c, "ISO-8859-1"), rf"({_WHOLE})|(?:{_BEGUN})(?=\r?\n|\z)|[\x80-\xFF]", "$1\u0100")
    repaired = F.regexp_replace(F.regexp_replace(marked, "([\x80-\xFF])\u0100", "$1"), "\u0100", "?")
    text = c.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(repaired, "ISO-8859-1").cast("string"))


def binary_to_text(data) -> Column:
    """Decode a binary column as UTF-8 with bad bytes shown as ``?``."""
    return repair_utf8(as_col(data).cast("string"))


def status_class(status) -> Column:
    """``1xx`` .. ``5xx`` for statuses 100-599, else ``none``."""
    s = as_col(status)
    return F.when(
        (s >= 100) & (s < 600), F.concat(F.floor(s / 100).cast("string"), F.lit("xx"))
    ).otherwise(F.lit("none"))


def integer_or_zero(token, dtype: str = "long") -> Column:
    """The integer value of a text token; 0 for ``-``, NULL, anything that is
    not an integer, or a value too large for ``dtype``."""
    t = as_col(token)
    return F.coalesce(
        F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(dtype)), F.lit(0).cast(dtype)
    )
