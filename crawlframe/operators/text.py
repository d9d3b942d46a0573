"""Column repair operators for index fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crawlframe.functions.stamps import parse_stamp
from crawlframe.functions.text import repair_utf8


def sanitize_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace invalid UTF-8 in text columns with ``?``; valid text is
    unchanged.  Bodies stay binary and are not touched."""
    for c in cols:
        df = df.withColumn(c, repair_utf8(c))
    return df


def normalize_timestamps(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    """Turn a column of 14-digit ``yyyyMMddHHmmss`` stamps into UTC
    timestamps; a wrong length or an impossible date gives the epoch."""
    return df.withColumn(out_col or col, parse_stamp(col))
