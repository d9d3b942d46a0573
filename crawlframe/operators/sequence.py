"""Neighbour values along an ordered sequence, safe under hot keys.

``lag``/``lead`` over ``Window.partitionBy(urlkey)`` send every capture of a
page to one task, and one home page can hold a large share of an archive.
These operators cut each *hot* group into time pieces first:

1. Count rows per group (combined map-side).  Groups above
   ``rows_per_piece`` rows are hot; there are at most ``rows / rows_per_piece``
   of them.
2. For each hot group, approximate quantiles of the first order column (a
   timestamp) give ``pieces - 1`` cut points; ``pieces`` follows from the
   largest hot group (about ``rows_per_piece`` rows per piece, at most
   ``MAX_PIECES``).  A row's piece is the number of
   cut points at or below its value, so pieces follow the sequence order and
   the assignment is a pure function of the data (the same on every
   recomputation, unlike partition ids after a sampled range shuffle).
3. The neighbour is taken by a window partitioned by ``(group, piece)``.
4. The first row of a piece finds its neighbour in the last row of the
   previous non-empty piece of its group, from a summary with one row per
   ``(hot group, piece)``.  The number of hot groups is counted once; the
   summaries are broadcast when ``hot groups * pieces`` is within
   ``SUMMARY_BROADCAST_ROWS`` and shuffle-joined otherwise.

Cold groups form a single piece and take the plain window path.  Callers
that know an upper bound on the input's rows (``max_rows``, say the raw line
count from Parquet metadata) skip the hot-group count when no group can
exceed a piece.  ``order`` must be a total order within a group (end it with
a unique id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A group with more rows than this is cut into time pieces of about this size.
ROWS_PER_PIECE = 1_000_000
# Upper bound on the pieces of one group (cut points per hot group).
MAX_PIECES = 4096
# Summary tables joined back to every row are broadcast up to this many rows.
SUMMARY_BROADCAST_ROWS = 2_000_000

_PIECE = "_seq_piece"


def _split_value(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("long")


class _Pieces:
    """Rows tagged with their piece, and how to join per-piece summaries."""

    def __init__(
        self, df: DataFrame, group: list[str], order: list[str], rows_per_piece: int, pieces: int | None,
        max_rows: int | None = None,
    ):
        split = _split_value(df, order[0])
        counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_seq_n"))
        hot_counts = counts.where(F.col("_seq_n") > rows_per_piece)
        self.hot = hot_counts.select(*group)
        if max_rows is not None and max_rows <= rows_per_piece:
            # No group can be hot when the whole input is within one piece.
            self.n_hot, largest = 0, 0
        else:
            # One small action: how many groups are hot and how large the
            # largest is.  The piece count follows from the largest, and every
            # summary below has at most n_hot * pieces rows.
            stats = hot_counts.agg(F.count(F.lit(1)).alias("n"), F.max("_seq_n").alias("top")).first()
            self.n_hot, largest = int(stats["n"]), int(stats["top"] or 0)
        if pieces is None:
            pieces = min(MAX_PIECES, max(2, -(-largest // rows_per_piece)))
        self.group = group
        self.broadcast = self.n_hot * pieces <= SUMMARY_BROADCAST_ROWS
        if self.n_hot == 0:
            self.tagged = df.withColumn(_PIECE, F.lit(0))
            return
        probs = [i / pieces for i in range(1, pieces)]
        cuts = (
            self.hot_rows(df)
            .groupBy(*group)
            .agg(F.percentile_approx(split, probs, max(10_000, 100 * pieces)).alias("_seq_cuts"))
        )
        tagged = df.join(self.small(cuts), group, "left")
        piece = F.size(F.filter("_seq_cuts", lambda c: c <= split))
        self.tagged = tagged.withColumn(
            _PIECE, F.when(F.col("_seq_cuts").isNull(), F.lit(0)).otherwise(piece)
        ).drop("_seq_cuts")

    def small(self, summary: DataFrame) -> DataFrame:
        return F.broadcast(summary) if self.broadcast else summary

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return df.join(self.small(self.hot), self.group, "left_semi")


def _sort(order: list[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def with_previous(
    df: DataFrame,
    group: list[str],
    order: list[str],
    cols: list[str],
    prefix: str = "prev_",
    rows_per_piece: int = ROWS_PER_PIECE,
    pieces: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the row just
    before, within the same ``group`` by ascending ``order``.  NULL for the
    first row of a group."""
    p = _Pieces(df, group, order, rows_per_piece, pieces, max_rows)
    vals = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*group, _PIECE).orderBy(*_sort(order))
    local = p.tagged.withColumn("_seq_prev", F.lag(vals).over(w))
    if p.n_hot == 0:
        out = local.withColumn("_seq_val", F.col("_seq_prev")).withColumn("_seq_head", F.lit(None)).withColumn(
            "_seq_before", F.lit(None)
        )
    else:
        local = local.withColumn("_seq_head", F.lag(F.lit(1)).over(w).isNull())
        tails = (
            p.hot_rows(p.tagged)
            .groupBy(*group, _PIECE)
            .agg(F.max_by(vals, F.struct(*[F.col(c) for c in order])).alias("_seq_tail"))
        )
        pw = Window.partitionBy(*group).orderBy(_PIECE)
        carried = tails.select(*group, _PIECE, F.lag("_seq_tail").over(pw).alias("_seq_before"))
        carried = carried.where(F.col("_seq_before").isNotNull())
        joined = local.join(p.small(carried), [*group, _PIECE], "left")
        prev = F.coalesce(F.col("_seq_prev"), F.when(F.col("_seq_head"), F.col("_seq_before")))
        out = joined.withColumn("_seq_val", prev)
    for c in cols:
        out = out.withColumn(prefix + c, F.col("_seq_val")[c])
    return out.drop("_seq_prev", "_seq_head", "_seq_val", "_seq_before", _PIECE)


def with_next(
    df: DataFrame,
    group: list[str],
    order: list[str],
    cols: list[str],
    prefix: str = "next_",
    rows_per_piece: int = ROWS_PER_PIECE,
    pieces: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``prefix + c``: the value in the row just after, within ``group``
    by ascending ``order``; NULL for the last row of a group."""
    p = _Pieces(df, group, order, rows_per_piece, pieces, max_rows)
    vals = F.struct(*[F.col(c) for c in cols])
    w = Window.partitionBy(*group, _PIECE).orderBy(*_sort(order))
    local = p.tagged.withColumn("_seq_next", F.lead(vals).over(w))
    if p.n_hot == 0:
        out = local.withColumn("_seq_val", F.col("_seq_next")).withColumn("_seq_last", F.lit(None)).withColumn(
            "_seq_after", F.lit(None)
        )
    else:
        local = local.withColumn("_seq_last", F.lead(F.lit(1)).over(w).isNull())
        heads = (
            p.hot_rows(p.tagged)
            .groupBy(*group, _PIECE)
            .agg(F.min_by(vals, F.struct(*[F.col(c) for c in order])).alias("_seq_head"))
        )
        pw = Window.partitionBy(*group).orderBy(_PIECE)
        carried = heads.select(*group, _PIECE, F.lead("_seq_head").over(pw).alias("_seq_after"))
        carried = carried.where(F.col("_seq_after").isNotNull())
        joined = local.join(p.small(carried), [*group, _PIECE], "left")
        nxt = F.coalesce(F.col("_seq_next"), F.when(F.col("_seq_last"), F.col("_seq_after")))
        out = joined.withColumn("_seq_val", nxt)
    for c in cols:
        out = out.withColumn(prefix + c, F.col("_seq_val")[c])
    return out.drop("_seq_next", "_seq_last", "_seq_val", "_seq_after", _PIECE)


def with_last_seen(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: Column,
    out_col: str,
    rows_per_piece: int = ROWS_PER_PIECE,
    pieces: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value`` among the rows up to and
    including this one, within ``group`` by ascending ``order``."""
    staged = df.withColumn("_seq_v", value)
    p = _Pieces(staged, group, order, rows_per_piece, pieces, max_rows)
    w = (
        Window.partitionBy(*group, _PIECE)
        .orderBy(*_sort(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = p.tagged.withColumn("_seq_local", F.last("_seq_v", ignorenulls=True).over(w))
    if p.n_hot == 0:
        return local.withColumn(out_col, F.col("_seq_local")).drop("_seq_v", "_seq_local", _PIECE)
    # Per hot piece: the last non-NULL value inside it; then carried over the
    # earlier pieces of the group.
    lasts = (
        p.hot_rows(p.tagged)
        .groupBy(*group, _PIECE)
        .agg(
            F.max_by("_seq_v", F.when(F.col("_seq_v").isNotNull(), F.struct(*[F.col(c) for c in order]))).alias(
                "_seq_piece_last"
            )
        )
    )
    cw = Window.partitionBy(*group).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*group, _PIECE, F.last("_seq_piece_last", ignorenulls=True).over(cw).alias("_seq_before"))
    carried = carried.where(F.col("_seq_before").isNotNull())
    joined = local.join(p.small(carried), [*group, _PIECE], "left")
    result = F.coalesce(F.col("_seq_local"), F.col("_seq_before"))
    return joined.withColumn(out_col, result).drop("_seq_v", "_seq_local", "_seq_before", _PIECE)
