"""Damaged index lines (made up here), and where filters run."""

from __future__ import annotations

import datetime as dt

import pytest

from crawlframe import captures
from crawlframe.operators.graphs import connected_components
from crawlframe.plans import inputs, payloads
from crawlframe.sources.cdx import wb_captures
from crawlframe.sources.cdx_json import cc_captures, cc_rejects
from tests.test_plans import _plan as plan_of

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("line, reason", [
    ('{"url":"a"}', None), ('{"url":"a"}{"x":"b"}', "not_json"), ('{"url":"a"} junk }', "not_json"), ("{'url':'a'}", "not_json"),
    ('{"url":"a"},{"url":"b"}', "not_json"), ('{"url":"a"', "not_json"), ('{"url":5}', "no_url"), ('{"url":""}', "no_url"), ("{}", "no_url"), ("", "not_json"),
])
def test_a_line_is_one_json_object_with_a_text_url(spark, line, reason):
    lines = spark.createDataFrame([(1, "c", line)], "line_id long, crawl_id string, line string")
    assert [r.reason for r in cc_rejects(lines).collect()] == ([reason] if reason else [])
    assert cc_captures(lines).count() == (reason is None)


def test_bad_bytes_and_impossible_times(spark):
    stamps = ["20240101235960", "00000101000000", "20240101235959"]
    raw = [(k, b"k\xff " + s.encode() + b" http://a/\xc3\x28 text/html 200 D 1") for k, s in enumerate(stamps)]
    lines = spark.createDataFrame(raw, "line_id long, b binary").selectExpr("line_id", "cast(b as string) line")
    found = wb_captures(lines).orderBy("line_id").collect()
    assert {(r.urlkey, r.url) for r in found} == {("k?", "http://a/?(")}
    assert [r.timestamp for r in found] == [EPOCH, EPOCH, dt.datetime(2024, 1, 1, 23, 59, 59)]


@pytest.mark.parametrize("table", ["wb", "cc"])
def test_filters_run_before_the_shuffle(spark, root, table):
    plan = plan_of(getattr(inputs, table)(spark, root).where("statuscode = 404 and url like '%news%'"))
    below = plan[plan.rindex("Exchange"):]
    assert "404" in below and "news" in below
    assert "SortAggregate" not in plan


def test_subdomains_have_their_own_history(spark, tmp_path):
    line = "{} {} {} text/html 200 D 1".format
    lines = [(1, line("com,example,a)/", "20200101000000", "http://a.example.com/")), (2, line("com,example)/", "20200601000000", "http://example.com/"))]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(str(tmp_path / "cdx_lines.parquet"))
    spark.createDataFrame([], "snapshot_id long, request_path string, fetched_at timestamp, http_status int, content_encoding string, body binary").write.parquet(
        str(tmp_path / "replay_snapshots.parquet")
    )
    assert [r.line_id for r in payloads.page_history(spark, str(tmp_path)).collect()] == [2]


def test_records_are_inflated_once(spark, root):
    plan = plan_of(payloads.header_lookup(spark, root))
    assert plan.count("ArrowEvalPython") == 1


def test_unknown_collapses_are_errors_and_offset_needs_no_cap(spark, root):
    for bad in ("timestamp", "digest:5", "timestamp:15"):
        with pytest.raises(ValueError):
            captures.wayback_captures(spark, root, collapse=bad)
    page = dict(url="example.com/%", from_ts="2020-01-01")
    assert captures.wayback_captures(spark, root, offset=5, **page).count() == captures.wayback_captures(spark, root, **page).count() - 5


def test_long_chains_of_shared_content_are_one_cluster(spark):
    edges = [(f"p{k:04}", f"d{k}") for k in range(300)] + [(f"p{k + 1:04}", f"d{k}") for k in range(300)]
    found = connected_components(spark.createDataFrame(edges, "page string, digest string"), "page", "digest")
    assert found.count() == 301 and {r.component for r in found.collect()} == {"p0000"}
