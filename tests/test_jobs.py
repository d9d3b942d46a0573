"""Jobs over the sf0.01 tables: written tables read back unchanged, payload
errors, thinning rules and fetch counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crawlframe.plans import inputs, loading, payloads, selection
from crawlframe.sources.cdx import WB_COLUMNS
from tests.conftest import rows_of_spark


def test_export_round_trip(spark, root, tmp_path):
    target = str(tmp_path / "export")
    back = loading.export_captures(spark, root, target)
    want = rows_of_spark(inputs.wb(spark, root).select(*WB_COLUMNS))
    assert rows_of_spark(back) == want
    csv = loading.read_exported_csv(spark, f"{target}/csv").select(*WB_COLUMNS)
    assert rows_of_spark(csv) == want
    # A second export replaces the first.
    assert loading.export_captures(spark, root, target).count() == len(want)


def test_body_export_is_idempotent(spark, root, tmp_path):
    target = str(tmp_path / "bodies")
    first = rows_of_spark(loading.export_bodies(spark, root, target))
    second = rows_of_spark(loading.export_bodies(spark, root, target))
    assert first == second and len(first) > 0
    for row in first[:20]:
        assert os.path.getsize(os.path.join(target, row[3])) == row[4]


def test_fetch_snapshot_errors(spark, root):
    fetched = payloads.fetch_snapshots(spark, root)
    assert fetched.count() == inputs.wb(spark, root).count()
    bad = fetched.where(F.col("error").isNotNull())
    assert bad.where(F.octet_length("body") > 0).count() == 0
    assert fetched.where(F.col("error").isNull()).count() > 0


def test_page_history_one_row_per_year(spark, root):
    rows = payloads.page_history(spark, root).collect()
    years = [r.year for r in rows]
    assert years == sorted(years) and len(set(years)) == len(years) <= 10
    assert all((r.title is None) == (r.error is not None) or r.title is None for r in rows)


def test_month_without_year_is_rejected(spark, root):
    import pytest

    with pytest.raises(ValueError):
        selection.distinct_on_period(spark, root, period="month_only")


def test_quota_never_exceeds_limit(spark, root):
    got = selection.per_crawl_quota(spark, root).collect()
    assert len(got) <= 10
    per = {}
    for r in got:
        per[r.crawl_id] = per.get(r.crawl_id, 0) + 1
    assert max(per.values()) <= 4


def test_lazy_payload_plan_reads_no_store(spark, root):
    plan = selection.select_lazy_payload(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "replay_snapshots" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, tmp_path, root):
    stored = str(tmp_path / "captures")
    loading.cdx_index_load(spark, root, stored)
    df = spark.read.parquet(f"{stored}/captures").where((F.col("year") == 2019) & (F.col("statuscode") == 200))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters: [IsNotNull(statuscode), EqualTo(statuscode,200)]" in plan


def test_capture_calls(spark, root):
    import pytest

    from crawlframe.captures import crawl_captures, wayback_captures

    got = wayback_captures(spark, root, url="example.com", statuscode=200, collapse=["year"], max_results=5)
    years = [r.year for r in got.collect()]
    assert len(years) <= 5 and len(set(years)) == len(years)
    assert crawl_captures(spark, root, url="example.org", max_results=5).count() <= 5
    with pytest.raises(ValueError):
        wayback_captures(spark, root, collapse="month")
