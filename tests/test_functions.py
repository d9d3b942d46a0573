"""Canonical keys, stamps, catalog dates and index-line parsing on odd input
made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlframe.functions.stamps import parse_stamp
from crawlframe.functions.urls import host_of_url, url_key, url_key_literal
from crawlframe.sources.catalog import parse_catalog, require_entries
from crawlframe.sources.cdx import cdx_rejects, wb_captures
from crawlframe.sources.cdx_json import cc_captures, cc_rejects

KEYS = [
    ("https://www.Example.com:443/a?b#c", "com,example)/a?b"),
    ("example.com", "com,example)/"),
    ("http://example.com:80", "com,example)/"),
    ("HTTPS://EXAMPLE.COM/", "com,example)/"),
    ("http://user:pw@www.a.b.com:8080/x/y?q=1#f", "com,b,a:8080)/x/y?q=1"),
    ("https://blog.example.org/docs/", "org,example,blog)/docs/"),
    ("http://example.com?x#y", "com,example)/?x"),
]


@pytest.mark.parametrize("url,key", KEYS)
def test_url_key(spark, url, key):
    assert url_key_literal(url) == key
    assert spark.createDataFrame([(url,)], "url string").select(url_key("url")).first()[0] == key


def test_host_of_url(spark):
    df = spark.createDataFrame([("https://u@WWW.A.test:8080/x",), ("a.test/x",)], "url string")
    assert [r[0] for r in df.select(host_of_url("url")).collect()] == ["www.a.test", "a.test"]


@pytest.mark.parametrize(
    "stamp,expected",
    [
        ("20240115093000", dt.datetime(2024, 1, 15, 9, 30)),
        ("20240230000000", dt.datetime(1970, 1, 1)),
        ("20241301000000", dt.datetime(1970, 1, 1)),
        ("202501010000", dt.datetime(1970, 1, 1)),
        ("2024011509300x", dt.datetime(1970, 1, 1)),
    ],
)
def test_parse_stamp(spark, stamp, expected):
    got = spark.createDataFrame([(stamp,)], "s string").select(parse_stamp("s")).first()[0]
    assert got == expected


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i, 1, dt.datetime(2026, 3, 1), line) for i, line in enumerate(lines)],
        "line_id long, request_id long, fetched_at timestamp_ntz, line string",
    )


def test_cdx_lines(spark):
    lines = _lines(
        spark,
        [
            "com,example)/ 20240115093000 https://example.com/ text/html 200 AAAA 1256",
            "com,example)/ 20240301000000 http://www.example.com/ warc/revisit - AAAA -",
            "",
            "   ",
            "com,example)/ 20240301000000 http://x/ text/html 200 AAAA",
            "com,example)/\t20240301000000\thttp://x/ Text/HTML 2OO BBBB 10 extra tokens",
            "com,example)/ 202403010000 http://x/ text/html 200 CCCC 10",
        ],
    )
    got = {r.line_id: r for r in wb_captures(lines).collect()}
    assert sorted(got) == [0, 1, 5, 6]
    assert (got[1].statuscode, got[1].length, got[1].mimetype) == (0, 0, "warc/revisit")
    assert (got[5].mimetype, got[5].statuscode, got[5].length) == ("Text/HTML", 0, 10)
    assert got[6].timestamp == dt.datetime(1970, 1, 1) and (got[6].year, got[6].month) == (2024, 3)
    rejects = {r.line_id: r.reason for r in cdx_rejects(lines).collect()}
    assert rejects == {2: "blank", 3: "blank", 4: "short"}


def test_json_lines(spark):
    lines = spark.createDataFrame(
        [
            (1, "C-1", '{"url": "https://a.test/", "timestamp": "20240101000000", "status": "200", "length": "5", "offset": "0"}'),
            (2, "C-1", '{"url": "https://a.test/\\u00e9", "status": "-", "mime": "text/html"}'),
            (3, "C-1", '{"url": "https://a.test/", "sta'),
            (4, "C-1", "<html>error</html>"),
            (5, "C-1", '{"timestamp": "20240101000000"}'),
            (6, "C-1", ""),
            (7, "C-1", '{"url": "https://a.test/", "status": "2OO", "length": "x"}'),
        ],
        "line_id long, crawl_id string, line string",
    )
    got = {r.line_id: r for r in cc_captures(lines).collect()}
    assert sorted(got) == [1, 2, 7]
    assert got[2].url == "https://a.test/é" and got[2].statuscode == 0 and got[2].timestamp == dt.datetime(1970, 1, 1)
    assert (got[7].statuscode, got[7].length, got[1].offset) == (0, 0, 0)
    rejects = {r.line_id: r.reason for r in cc_rejects(lines).collect()}
    assert rejects == {3: "not_json", 4: "not_json", 5: "no_url", 6: "not_json"}


def test_catalog_dates_and_empty_catalog(spark):
    raw = spark.createDataFrame(
        [
            (0, "C-2", "n", "2024-11-01T00:00:00Z", "2024-11-15T00:00:00.000+00:00"),
            (1, None, "n", "2024-10-01T00:00:00", ""),
            (2, "C-1", "n", "2024-10-03T00:00:00", ""),
        ],
        "position int, id string, name string, from_raw string, to_raw string",
    )
    cat = {r.id: r for r in parse_catalog(raw).collect()}
    assert set(cat) == {"C-2", "C-1"}
    assert cat["C-2"].to_ts == dt.datetime(2024, 11, 15) and cat["C-1"].to_ts is None
    with pytest.raises(ValueError):
        require_entries(parse_catalog(raw.where(F.col("id").isNull())))
