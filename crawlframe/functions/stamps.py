"""Index time stamps.

Index lines carry capture times as 14-digit ``yyyyMMddHHmmss`` text in UTC.
A stamp of another length, with non-digits, or naming an impossible time
(``20240230...``, month 13, second 60, year 0) becomes the Unix epoch, the sentinel that the
archive tools use for "unknown time".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.util import as_col

EPOCH = "1970-01-01 00:00:00"


def epoch() -> Column:
    return F.timestamp_seconds(F.lit(0))


def _digits(s: Column, start: int, length: int) -> Column:
    return s.substr(start, length).try_cast("int")


def parse_stamp(stamp) -> Column:
    """UTC timestamp of a 14-digit stamp column; the epoch when it is not one.

    Built with ``try_make_timestamp`` in the UTC zone, so the result does not
    depend on the session time zone.
    """
    s = as_col(stamp)
    made = F.try_make_timestamp(
        _digits(s, 1, 4), _digits(s, 5, 2), _digits(s, 7, 2),
        _digits(s, 9, 2), _digits(s, 11, 2), _digits(s, 13, 2), F.lit("UTC"),
    )
    return F.coalesce(F.when(s.rlike(r"^(?!0000)[0-9]{12}[0-5][0-9]$"), made), epoch())


def stamp_year(stamp) -> Column:
    """Digits 1-4 of the raw stamp as an int; NULL when missing or not digits."""
    s = as_col(stamp)
    return F.when(s.substr(1, 4).rlike(r"^[0-9]{4}$"), _digits(s, 1, 4))


def stamp_month(stamp) -> Column:
    """Digits 5-6 of the raw stamp as an int; NULL when missing or not digits."""
    s = as_col(stamp)
    return F.when(s.substr(5, 2).rlike(r"^[0-9]{2}$"), _digits(s, 5, 2))


def format_stamp(ts) -> Column:
    """A timestamp as 14-digit UTC text, the form index requests and replay
    paths use.  Expects the session time zone to be UTC."""
    return F.date_format(as_col(ts), "yyyyMMddHHmmss")


def is_sentinel(ts) -> Column:
    return as_col(ts) == epoch()
