"""The skew-safe neighbour operators agree with plain windows, both when a
hot group is cut into pieces and when it is not."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlframe.operators.sequence import with_last_seen, with_next, with_previous


@pytest.fixture(scope="module")
def rows(spark):
    base = dt.datetime(2020, 1, 1)
    data = []
    for i in range(400):
        key = "hot" if i % 4 else f"cold{i % 7}"
        # Repeated times inside the hot group exercise the tie-breaking id.
        ts = base + dt.timedelta(hours=(i * 37) % 150)
        data.append((i, key, ts, f"u{i % 3}", f"d{i % 5}" if i % 11 else None))
    return spark.createDataFrame(data, "id long, k string, ts timestamp, u string, v string")


@pytest.mark.parametrize("rows_per_piece,pieces", [(10, 8), (10, None), (10**6, None)])
def test_previous_next_and_last_seen(spark, rows, rows_per_piece, pieces):
    order = ["ts", "u", "id"]
    w = Window.partitionBy("k").orderBy(*order)
    want = rows.select(
        "id",
        F.lag("v").over(w).alias("pv"),
        F.lag("id").over(w).alias("pid"),
        F.lead("id").over(w).alias("nid"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("lv"),
    )
    prev = with_previous(rows, ["k"], order, ["v", "id"], prefix="p_", rows_per_piece=rows_per_piece, pieces=pieces)
    nxt = with_next(rows, ["k"], order, ["id"], prefix="n_", rows_per_piece=rows_per_piece, pieces=pieces)
    last = with_last_seen(rows, ["k"], order, F.col("v"), "lv2", rows_per_piece=rows_per_piece, pieces=pieces)
    got = (
        prev.select("id", "p_v", "p_id")
        .join(nxt.select("id", "n_id"), "id")
        .join(last.select("id", "lv2"), "id")
        .join(want, "id")
    )
    bad = got.where(
        ~F.col("p_v").eqNullSafe(F.col("pv"))
        | ~F.col("p_id").eqNullSafe(F.col("pid"))
        | ~F.col("n_id").eqNullSafe(F.col("nid"))
        | ~F.col("lv2").eqNullSafe(F.col("lv"))
    )
    assert got.count() == 400
    assert bad.count() == 0
