"""Thinning, ordering and limits.

*Index order* is ``(urlkey, timestamp, url, line_id)``: the order in which
index servers return captures, made total by the line id.  Every operator
here has a total order, so results do not depend on partitioning.

Keep-first operators aggregate ``min(struct(order..., row))`` per key instead
of ranking inside a window: the aggregate combines map-side, so a hot key
(one digest shared by thousands of error pages, one busy month) is reduced
in every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions.stamps import format_stamp
from crawlframe.operators.sequence import with_next, with_previous

INDEX_ORDER = ["urlkey", "timestamp", "url", "line_id"]


def _order_cols(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def keep_first(df: DataFrame, keys: list, order: list | None = None) -> DataFrame:
    """One row per distinct value of ``keys`` (columns or expressions), the
    first by ``order`` (index order by default).  NULL keys form one group."""
    order = order or INDEX_ORDER
    cols = df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(_order_cols(order))],
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    grouped = df.groupBy(*key_cols).agg(F.min(packed).alias("_first"))
    extra = [c for c in grouped.columns if c != "_first" and c not in cols]
    return grouped.select(*[F.col(f"_first._row.{c}").alias(c) for c in cols], *extra)


def distinct_on(df: DataFrame, keys, order: list | None = None) -> DataFrame:
    """One capture per value of ``keys`` (say ``digest``, or several columns
    taken together), the first in index order unless ``order`` is given."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return keep_first(df, keys, order)


def distinct_on_period(df: DataFrame, period: str = "month", order: list | None = None) -> DataFrame:
    """One capture per ``year`` or per ``(year, month)`` over the whole table
    (not per page).  ``month`` alone is not a valid request: a month without
    its year names twelve different periods."""
    if period == "year":
        return keep_first(df, ["year"], order)
    if period in ("month", "year_month"):
        return keep_first(df, ["year", "month"], order)
    raise ValueError("collapse by month requires collapse by year")


def distinct_on_prefix(df: DataFrame, n: int, col: str = "urlkey", out_col: str = "urlkey_prefix", order: list | None = None) -> DataFrame:
    """One capture per first ``n`` characters of ``col``; the prefix is
    returned as ``out_col``."""
    prefix = F.substring(F.col(col), 1, n).alias(out_col)
    return keep_first(df, [prefix], order)


def collapse_adjacent(df: DataFrame, field: str = "digest", group: str = "urlkey", max_rows: int | None = None) -> DataFrame:
    """Drop each capture whose ``field`` equals the previous capture's within
    the same page (``group``) in ``(timestamp, url, line_id)`` order, as the
    ``collapse`` option of index servers does: A, A, B, A gives A, B, A.
    ``field`` may be ``name:n`` to compare only the first n characters."""
    name, _, n = field.partition(":")
    value = F.substring(F.col(name).cast("string"), 1, int(n)) if n else F.col(name)
    staged = df.withColumn("_collapse_v", value).withColumn("_collapse_row", F.lit(True))
    order = [c for c in ["timestamp", "url", "line_id"] if c != group]
    seq = with_previous(staged, [group], order, ["_collapse_v", "_collapse_row"], prefix="_p", max_rows=max_rows)
    first_of_group = F.col("_p_collapse_row").isNull()
    kept = seq.where(first_of_group | ~F.col("_collapse_v").eqNullSafe(F.col("_p_collapse_v")))
    return kept.select(*df.columns)


def collapse_pages(df: DataFrame, collapses: list[str]) -> DataFrame:
    """Within each page (``urlkey``), drop captures that equal the one before in all of
    ``collapses`` together: ``field`` or ``field:n`` for its first n characters, with
    ``timestamp`` as 14 digits.

    Rows that share a period follow each other, so for times alone the first of each
    period is kept, which tasks do before the shuffle."""
    text = lambda name: format_stamp("timestamp") if name == "timestamp" else F.col(name).cast("string")
    parts = [c.partition(":") for c in collapses]
    values = [F.substring(text(name), 1, int(n)) if n else text(name) for name, _, n in parts]
    if all(name in ("timestamp", "urlkey") for name, _, _ in parts):
        keys = [v.alias(f"_period{k}") for k, v in enumerate(values)]
        return keep_first(df, ["urlkey", *keys], INDEX_ORDER[1:]).select(*df.columns)
    staged = df.withColumn("_value", F.array(*values)).withColumn("_row", F.lit(True))
    seq = with_previous(staged, ["urlkey"], INDEX_ORDER[1:], ["_value", "_row"], prefix="_before")
    return seq.where(F.col("_before_row").isNull() | ~F.col("_value").eqNullSafe(F.col("_before_value"))).select(*df.columns)


def next_capture(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add ``next_timestamp``: the time of the next capture of the same
    ``urlkey`` in ``(timestamp, url, line_id)`` order, NULL for the last."""
    out = with_next(df, ["urlkey"], ["timestamp", "url", "line_id"], ["timestamp"], prefix="_n_", max_rows=max_rows)
    return out.withColumnRenamed("_n_timestamp", "next_timestamp")


def _ranked_top(df: DataFrame, order: list[Column], n: int, offset: int = 0) -> DataFrame:
    """Rows ranked ``offset + 1 .. offset + n`` by ``order`` with ``rank``.

    ``orderBy().limit()`` plans as a map-side top-k (TakeOrderedAndProject),
    so only ``(offset + n)`` rows per task leave the scan; the rank is then
    numbered over that bounded set.
    """
    top = df.orderBy(*order).limit(offset + n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") > offset) if offset else ranked


def first_captures(df: DataFrame, n: int = 100, order: list | None = None) -> DataFrame:
    """The first ``n`` captures in index order, with ``rank`` 1..n."""
    return _ranked_top(df, [c.asc() for c in _order_cols(order or INDEX_ORDER)], n)


def page_captures(df: DataFrame, n: int, offset: int = 0, order: list | None = None) -> DataFrame:
    """One page of captures in index order: skip ``offset`` rows and return
    the next ``n`` with their ``rank`` (offset applied once)."""
    return _ranked_top(df, [c.asc() for c in _order_cols(order or INDEX_ORDER)], n, offset)


def latest_captures(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest captures, newest first, ties in index order;
    ``rank`` 1 is the newest."""
    order = [F.col("timestamp").desc(), F.col("urlkey").asc(), F.col("url").asc(), F.col("line_id").asc()]
    return _ranked_top(df, order, n)


def top_captures(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Any other top-n by an explicit ordering, with ``rank``."""
    return _ranked_top(df, order, n)
