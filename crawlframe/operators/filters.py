"""Filters on status, content type, capture time and payload fields.

Filters on stored columns are plain comparisons, so Catalyst pushes them into
Parquet scans of stored capture tables (``PushedFilters``), and time bounds
on a year-partitioned table also prune partitions.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.scope import text_condition


def utc_instant(value) -> Column:
    """A timestamp literal for a UTC wall-clock time given as text
    (``2015-01-01`` or ``2015-01-01 00:00:00``) or a naive datetime, built
    from epoch seconds so that it does not depend on the session zone."""
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
        value = dt.datetime.strptime(text, fmt)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    seconds = calendar.timegm(value.timetuple())
    micros = value.microsecond
    return F.timestamp_micros(F.lit(seconds * 1_000_000 + micros))


def status_filter(df: DataFrame, include=None, exclude=None, pattern: str | None = None) -> DataFrame:
    """Keep captures whose ``statuscode`` is in ``include`` (when given), not
    in ``exclude`` and, with ``pattern``, whose status text fully matches that
    regular expression.  Status 0 (unknown) is a value like any other."""
    s = F.col("statuscode")
    cond = F.lit(True)
    if include is not None:
        cond = cond & s.isin(list(include))
    if exclude:
        cond = cond & ~s.isin(list(exclude))
    if pattern is not None:
        cond = cond & s.cast("string").rlike("^(?:" + pattern + r")\z")
    return df.where(F.coalesce(cond, F.lit(False)))


def mimetype_filter(
    df: DataFrame,
    include=None,
    exclude=None,
    prefix: str | None = None,
    pattern=None,
    kind: str = "like",
    negate: bool = False,
) -> DataFrame:
    """Keep captures by content type, case-sensitively: equal to one of
    ``include``, starting with ``prefix``, not equal to any of ``exclude``,
    and matching ``pattern`` of the given ``kind`` (see
    :func:`crawlframe.operators.scope.text_condition`); ``negate`` inverts
    the pattern test only."""
    m = F.col("mimetype")
    cond = F.lit(True)
    if include is not None:
        cond = cond & m.isin(list(include))
    if prefix is not None:
        cond = cond & m.startswith(prefix)
    if exclude:
        cond = cond & ~m.isin(list(exclude))
    if pattern is not None:
        p = text_condition(m, kind, pattern)
        cond = cond & (~p if negate else p)
    return df.where(F.coalesce(cond, F.lit(False)))


def time_range(df: DataFrame, start=None, end=None, start_inclusive: bool = True, end_inclusive: bool = False) -> DataFrame:
    """Keep captures with ``start <= timestamp < end`` (by default); either
    bound may be None for an open end.  Bounds are exact to the microsecond."""
    ts = F.col("timestamp")
    cond = F.lit(True)
    if start is not None:
        b = utc_instant(start)
        cond = cond & ((ts >= b) if start_inclusive else (ts > b))
    if end is not None:
        b = utc_instant(end)
        cond = cond & ((ts <= b) if end_inclusive else (ts < b))
    return df.where(cond)


def year_range(df: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Keep captures from whole UTC calendar years ``first`` to ``last``.
    A condition ``year > y`` is ``first=y+1``; ``year < y`` is ``last=y-1``."""
    start = dt.datetime(first, 1, 1) if first is not None else None
    end = dt.datetime(last + 1, 1, 1) if last is not None else None
    return time_range(df, start, end)


def with_year_month(df: DataFrame) -> DataFrame:
    """Add the UTC calendar ``year`` and ``month`` of ``timestamp``.
    Expects the session time zone to be UTC (see :mod:`crawlframe.session`)."""
    return df.withColumn("year", F.year("timestamp")).withColumn("month", F.month("timestamp"))


def payload_filter(df: DataFrame, condition: Column) -> DataFrame:
    """Keep fetched captures by any condition on their payload columns
    (``headers``, ``warc_headers``, ``body``...).  Run it after the fetch; the
    fetch operators evaluate their retrieval once per row, so filtering and
    selecting the payload never reads a record twice."""
    return df.where(condition)
