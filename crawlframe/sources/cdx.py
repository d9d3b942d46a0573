"""Space-separated capture index lines (the replay-archive index format).

A line holds seven fields separated by white space::

    urlkey timestamp original mimetype statuscode digest length

Lines are trimmed and split on runs of white space (spaces or tabs).  A line
with fewer than seven tokens is rejected (``blank`` or ``short``); tokens after
the seventh are ignored.  ``-`` (revisits) or any other non-integer status or
length reads as 0, and a stamp that is not a valid 14-digit time reads as the
epoch.  Text fields keep their case; invalid UTF-8 is shown as ``?``.

The parsed table is called *WB captures* throughout the package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.stamps import parse_stamp, stamp_month, stamp_year
from crawlframe.functions.text import integer_or_zero, repair_utf8
from crawlframe.functions.util import computed_once

WB_COLUMNS = [
    "line_id", "url", "timestamp", "urlkey", "mimetype", "statuscode",
    "digest", "length", "year", "month",
]

CDX_FIELDS = ["urlkey", "timestamp", "original", "mimetype", "statuscode", "digest", "length"]


WHITE_SPACE = " \t\n\u000b\f\r"


def trim_white_space(text) -> Column:
    """Strip spaces, tabs and line breaks from both ends (no regex)."""
    return F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))


def cdx_tokens(line) -> Column:
    """The white-space separated tokens of a line (empty for a blank line).
    Invalid UTF-8 is repaired first, as splitting would hide it."""
    trimmed = trim_white_space(repair_utf8(line))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[" + WHITE_SPACE + "]+")
    )


def cdx_reject_reason(tokens: Column, n_fields: int = 7) -> Column:
    """``blank`` for no token, ``short`` for fewer than ``n_fields``, NULL
    when accepted."""
    n = F.size(tokens)
    return F.when(n == 0, "blank").when(n < n_fields, "short")


def parse_cdx_lines(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Parse index lines into typed capture columns.

    Returns every input row with the capture columns and ``reject_reason``
    (NULL for accepted lines).  ``keep`` lists input columns to carry along
    (``line_id`` is always kept).  ``fields`` is the subset of index fields
    the lines hold, in the service's fixed order (all seven by default);
    absent text fields read as ``''``, absent numbers as 0 and an absent
    stamp as the epoch.
    """
    keep = [c for c in (keep or []) if c != "line_id"]
    order = [f for f in CDX_FIELDS if f in (fields or CDX_FIELDS)]
    tok = cdx_tokens(line_col)
    staged = lines.select("line_id", *keep, computed_once(tok).alias("_tok"))
    t = F.col("_tok")

    def field(name: str) -> Column:
        return F.get(t, order.index(name)) if name in order else F.lit(None).cast("string")

    def text(name: str) -> Column:
        return F.coalesce(field(name), F.lit(""))

    stamp = F.coalesce(field("timestamp"), F.lit(""))
    return staged.select(
        "line_id",
        text("original").alias("url"),
        parse_stamp(stamp).alias("timestamp"),
        text("urlkey").alias("urlkey"),
        text("mimetype").alias("mimetype"),
        integer_or_zero(field("statuscode"), "int").alias("statuscode"),
        text("digest").alias("digest"),
        integer_or_zero(field("length"), "long").alias("length"),
        stamp_year(stamp).alias("year"),
        stamp_month(stamp).alias("month"),
        stamp.alias("stamp"),
        *keep,
        cdx_reject_reason(t, len(order)).alias("reject_reason"),
    )


def wb_captures(lines: DataFrame, extra: list[str] | None = None, fields: list[str] | None = None, repeats: bool = False) -> DataFrame:
    """Accepted index lines as WB captures, one row per ``line_id``.

    Rows sharing a ``line_id`` are redeliveries of one line and equal in every
    column, so whole rows are made distinct: filters on any column then run
    before the shuffle.  ``extra`` adds parse-time columns such as the raw
    ``stamp`` or ``fetched_at``.  ``repeats`` leaves redeliveries in, for
    steps that drop them on their own way.
    """
    extra = extra or []
    keep = [c for c in extra if c in lines.columns]
    parsed = parse_cdx_lines(lines, keep=keep, fields=fields)
    captures = parsed.where(F.col("reject_reason").isNull()).select(*WB_COLUMNS, *extra)
    return captures if repeats else captures.distinct()


def cdx_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason, one row per ``line_id``:
    ``line_id, reason, line``."""
    tok = cdx_tokens("line")
    return (
        lines.select("line_id", "line", cdx_reject_reason(tok).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"])
    )


def read_cdx_files(spark, paths, fields: list[str] | None = None) -> DataFrame:
    """WB captures from index text files (plain or ``.gz``, one line each).

    ``fields`` names the fields each line holds, in the service's fixed
    order (a subset of ``urlkey timestamp original mimetype statuscode digest
    length``, as requested with ``fl=``); missing fields read as their
    sentinels.  Line ids are the line's position in the input, made unique
    with ``monotonically_increasing_id``."""
    text = spark.read.text(paths)
    lines = text.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    unknown = [f for f in (fields or []) if f not in CDX_FIELDS]
    if unknown:
        raise ValueError(f"unknown index fields {unknown}")
    return wb_captures(lines, fields=fields)
