"""Joins to the row nearest in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.sequence import with_last_seen


def nearest_in_time(wanted: DataFrame, rows: DataFrame, key: str, time: str) -> DataFrame:
    """For each ``(key, time)`` of ``wanted``, the row of ``rows`` with this key whose time is
    closest, before or after; of two equally close ones, the earlier.

    ``rows`` has one row for each key and time.  Returns ``key, time`` and ``nearest``, a
    struct with all columns of ``rows``, NULL without any row.  Both sides are laid in one
    sequence for each key, and what was seen last is carried along it from either end; a
    key with very many rows is cut into pieces, so no task gets it whole."""
    at = F.unix_micros(time)
    asked = wanted.select(key, time).distinct().select(key, time, at.alias("_t"), F.lit(1).alias("_asked"))
    given = rows.select(key, time, at.alias("_t"), F.lit(0).alias("_asked"), F.struct(*rows.columns).alias("_row"))
    both = given.unionByName(asked, allowMissingColumns=True)
    before = with_last_seen(both, [key], ["_t", "_asked"], F.col("_row"), "_before")
    around = with_last_seen(before.withColumn("_back", -F.col("_t")), [key], ["_back", "_asked"], F.col("_row"), "_after")
    gap = lambda side: F.abs(F.unix_micros(F.col(side)[time]) - F.col("_t"))
    earlier = F.col("_after").isNull() | (gap("_before") <= gap("_after"))
    return around.where("_asked = 1").select(key, time, F.when(F.col("_before").isNotNull() & earlier, F.col("_before")).otherwise(F.col("_after")).alias("nearest"))
