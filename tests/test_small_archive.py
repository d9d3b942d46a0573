"""Payload jobs over a small archive written out here, with the rows they must give.
All pages, headers and index lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import zlib

import pytest
from pyspark.sql import functions as F

from crawlframe.captures import wayback_captures
from crawlframe.plans import graphs, inputs, loading, payloads, reports, sql_functions

PAGE = b'<html><title> One </title><a href="/x">x</a> <a class="k" href="https://www.b.test/gone#top">b</a> <a href="mailto:q">q</a></html>'
FIRST = (
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: nginx\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nX-Name: caf\xe9\r\n\r\n" + PAGE
)
MOVED = b"WARC/1.0\nWARC-Type: response\n\nHTTP/1.0 301 Moved\nContent-Type: text/plain\nLocation: /new\n\ngone"
STAMP = "20240210000000"


def crawl_line(url, stamp, status, offset=0, length=9, file="", digest="D", urlkey=None):
    key = urlkey if urlkey is not None else ",".join(reversed(url.split("/")[2].split("."))) + ")/" + "/".join(url.split("/")[3:])
    return json.dumps({"urlkey": key, "timestamp": stamp, "url": url, "mime": "text/html", "status": status, "digest": digest, "length": str(length), "offset": str(offset), "filename": file})


CRAWLED = [
    (1, "C2", crawl_line("https://a.test/", STAMP, "200", 0, len(gzip.compress(FIRST)), "f.gz")),
    (2, "C2", crawl_line("https://a.test/old", STAMP, "301", 500, len(gzip.compress(MOVED)), "f.gz")),
    (3, "C2", crawl_line("https://a.test/bad", STAMP, "200", 900, 9, "f.gz")),
    (4, "C1", crawl_line("https://a.test/none", "20230110000000", "200", 7777, 9, "f.gz")),
    (5, "C1", crawl_line("http://b.test/gone", "20230110000000", "200")),
    (6, "C2", crawl_line("http://b.test/gone", STAMP, "404")),
    (7, "C0", crawl_line("https://c.test/", "20220110000000", "200", urlkey="")),
]
# Stamp, URL, type, status, digest; the stored response's status and body, if any.
REPLAYED = [
    (11, "20240101000000", "https://b.test/gone", "text/html", "200", "P", 200, b"plain"),
    (12, "20240322000000", "https://b.test/gone", "text/html", "200", "P", 200, gzip.compress(b"plain and whole")),
    (13, "20240210000000", "https://b.test/gone", "warc/revisit", "-", "P", None, b""),
    (14, "20190101000000", "https://x.example.com/a", "text/html", "200", "Q", 200, zlib.compress(b"old but there")),
    (15, "20190601000000", "https://x.example.com/a", "text/html", "200", "R", 503, b""),
    (16, "20210101000000", "https://x.example.com/a", "text/html", "200", "S", 200, b"too new"),
    (17, "20190101000000", "https://example.com/none", "text/html", "200", "T", None, b""),
]


def utc(*parts):
    return dt.datetime(*parts)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root, day = str(tmp_path_factory.mktemp("archive")), dt.datetime(2026, 3, 1)
    host = lambda url: ",".join(reversed(url.split("/")[2].split(".")))
    cdx = [(n, 1, day, f"{host(u)})/{u.split('/', 3)[3]} {s} {u} {m} {c} {d} 10") for n, s, u, m, c, d, _, _ in REPLAYED]
    tables = {
        "cc_index_lines": ([(n, c, day, line) for n, c, line in CRAWLED], "line_id long, crawl_id string, fetched_at timestamp_ntz, line string"),
        "warc_records": (
            [(1, "f.gz", 0, gzip.compress(FIRST)), (2, "f.gz", 500, gzip.compress(MOVED)), (3, "f.gz", 900, b"no gzip")],
            "record_id long, filename string, byte_offset long, content binary",
        ),
        "crawl_catalog": (
            [(k, f"C{2 - k}", f"crawl {2 - k}", f"{2024 - k}-01-01T00:00:00", f"{2024 - k}-03-01T00:00:00", "") for k in range(3)],
            "position int, id string, name string, from_raw string, to_raw string, cdx_api string",
        ),
        "cdx_lines": (cdx, "line_id long, request_id long, fetched_at timestamp_ntz, line string"),
        "replay_snapshots": (
            [(n, f"/web/{s}id_/{u}", day, status, None, body) for n, s, u, _, _, _, status, body in REPLAYED if status],
            "snapshot_id long, request_path string, fetched_at timestamp_ntz, http_status int, content_encoding string, body binary",
        ),
        "lookups": (
            [(1, "b.test/gone", ["url", "response"], None, 2), (2, "a.test", ["response"], None, None), (3, "a.test", None, None, None), (4, "*", ["response"], None, None)],
            "lookup_id long, url string, fields array<string>, crawl_ids array<string>, max_results long, from_ts timestamp_ntz, to_ts timestamp_ntz, "
            "filters array<struct<field:string,kind:string,values:array<string>,negate:boolean>>, collapses array<string>, row_offset long, latest boolean",
        ),
    }
    for name, (rows, schema) in tables.items():
        if name == "lookups":
            rows = [(*r, None, None, None, None, None, None) for r in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(frame, *columns):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in frame.select(*(columns or frame.columns)).collect()), key=repr)


def test_records_and_reports_from_headers_and_bodies(spark, archive):
    headers = {"Content-Type": "text/html; charset=utf-8", "Server": "nginx", "Set-Cookie": "a=1, b=2", "X-Name": "caf?"}
    fetched = {r.line_id: r for r in payloads.fetch_warc_records(spark, archive).collect()}
    assert (fetched[1].warc_version, fetched[1].http_version, fetched[1].headers, bytes(fetched[1].body), fetched[1].error) == ("1.0", "1.1", headers, PAGE, None)
    assert (fetched[2].http_version, bytes(fetched[2].body)) == ("1.0", b"gone")
    assert {n for n, r in fetched.items() if r.error} == {3, 4, 5, 6, 7} and fetched[3].body is None
    assert rows(payloads.payload_filter(spark, archive, min_bytes=10)) == [(1, "https://a.test/", headers["Content-Type"], len(PAGE))]
    assert rows(payloads.payload_filter(spark, archive)) == []
    assert rows(payloads.body_size_stats(spark, archive)) == [("C2", 2, 4, len(PAGE), (4 + len(PAGE)) / 2)]
    assert rows(payloads.header_lookup(spark, archive)) == [(1, headers["Content-Type"], None, "<urn:uuid:1>", "response"), (2, "text/plain", None, None, "response")]
    assert rows(payloads.header_inventory(spark, archive), "line_id", "n_headers", "names") == [(1, 4, sorted(headers)), (2, 2, ["Content-Type", "Location"])]
    assert rows(payloads.redirect_targets(spark, archive)) == [(2, "https://a.test/old", "C2", "/new", "https://a.test/new")]
    assert rows(payloads.server_header_stats(spark, archive)) == [("C2", "(none)", 1), ("C2", "nginx", 1)]
    assert rows(payloads.page_titles(spark, archive)) == [(1, "https://a.test/", "One")]
    links = [(1, 1, "/x", "https://a.test/x"), (1, 2, "https://www.b.test/gone#top", "https://www.b.test/gone#top"), (1, 3, "mailto:q", None)]
    assert rows(payloads.page_outlinks(spark, archive)) == links
    assert rows(payloads.host_link_graph(spark, archive)) == [("test,a", "test,b", 1, 1)]
    checks = rows(payloads.warc_pointer_check(spark, archive), "line_id", "status")
    assert checks == [(1, "digest_mismatch"), (2, "digest_mismatch"), (3, "bad_gzip"), (4, "no_record"), (5, "no_file"), (6, "no_file"), (7, "no_file")]
    texts = {r.record_id: (r.text, r.repaired) for r in payloads.sanitize_text(spark, archive).collect()}
    assert texts == {1: (FIRST.split(b"\r\n\r\n<html>")[0].replace(b"\xe9", b"?").decode(), True), 2: (MOVED.split(b"\n\ngone")[0].decode(), False)}


def test_dead_links_get_the_copy_nearest_in_time(spark, archive):
    # The copy of 1 January is 40 days before the linking page, that of 22 March 41 days after it.
    path = "/web/20240101000000id_/https://b.test/gone"
    assert rows(graphs.dead_link_repair(spark, archive)) == [(1, 2, "https://www.b.test/gone#top", 404, 11, utc(2024, 1, 1), path)]


def test_ranks_of_two_sites(spark, archive):
    # With one link a -> b and none out of b: a = 0.075 + 0.425 b and a + b = 1.
    found = {r.site: (r["rank"], r.in_sites) for r in graphs.host_rank(spark, archive).collect()}
    assert found["test,a"] == (pytest.approx(0.5 / 1.425, rel=1e-3), 0) and found["test,b"] == (pytest.approx(0.925 / 1.425, rel=1e-3), 1)
    assert sum(x[0] for x in found.values()) == pytest.approx(1)


def test_content_is_stored_once(spark, archive, tmp_path):
    pointers = rows(loading.content_store(spark, archive, str(tmp_path / "store")))
    assert pointers == [(11, "P", 12, 15), (12, "P", 12, 15), (13, "P", 12, 15), (14, "Q", 14, 13), (15, "R", None, None), (16, "S", 16, 7), (17, "T", None, None)]
    stored = spark.read.parquet(str(tmp_path / "store" / "contents"))
    assert rows(stored, "digest", "body") == [("P", b"plain and whole"), ("Q", b"old but there"), ("S", b"too new")]


def test_site_is_restored_from_older_captures(spark, archive, tmp_path):
    target = f"file://{tmp_path}/site"
    for _ in range(2):
        found = rows(loading.site_restore(spark, archive, target=target))
        assert [r[:5] for r in found] == [("com,example)/none", None, None, None, None), ("com,example,x)/a", 14, "https://x.example.com/a", utc(2019, 1, 1), 13)]
        assert (tmp_path / "site" / found[1][5]).read_bytes() == b"old but there"
        files = [p for p in (tmp_path / "site").rglob("*") if p.is_file() and "_manifest" not in str(p) and not p.name.endswith(".crc")]
        assert len(files) == 1


def test_outcomes_of_fetches(spark, archive):
    found = {r[0]: r[1:] for r in rows(payloads.fetch_outcomes(spark, archive), "line_id", "attempts", "status", "error", "resubmit")}
    assert found[11] == (1, 200, None, False) and found[15] == (1, 503, "HTTP 503", True) and found[17] == (0, None, "No response", True)


def test_sql_calls_bring_payloads(spark, archive):
    sql_functions.register_capture_functions(spark, archive)
    call = "SELECT {} FROM wayback_captures(url => 'b.test/gone', {})"
    found = spark.sql(call.format("line_id, rank, body, error", "collapse => 'timestamp:6', latest => true, row_offset => 1, payload => true"))
    assert [(r.line_id, r["rank"], bytes(r.body), r.error is None) for r in found.orderBy("rank").collect()] == [(13, 1, b"", False), (11, 2, b"plain", True)]
    assert rows(spark.sql(call.format("line_id", "collapse => 'digest'"))) == [(11,)]
    assert rows(spark.sql(call.format("line_id", "latest => true, max_results => 1"))) == [(12,)]
    plan = spark.sql(call.format("*", "max_results => 5"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    records = rows(spark.sql("SELECT line_id, http_version, headers['Server'], body, error IS NULL FROM crawl_captures(url => '%.a.test', payload => true)"))
    assert records == [(1, "1.1", "nginx", PAGE, True), (2, "1.0", None, b"gone", True), (3, None, None, None, False)]


def test_captures_collapse_within_each_page(spark, archive):
    lines = lambda **options: [r.line_id for r in wayback_captures(spark, archive, **options).collect()]
    assert sorted(lines(collapse="timestamp:4")) == [11, 14, 16, 17]
    assert sorted(lines(collapse=["year", "month"], url="b.test/gone")) == [11, 12, 13]
    assert sorted(lines(collapse=["year", "digest"])) == [11, 14, 15, 16, 17]
    assert lines(latest=True)[:3] == [12, 13, 11]


def test_crawls_without_sites_count(spark, archive):
    assert rows(reports.crawl_host_turnover(spark, archive)) == [("C0", 0, 0, 0), ("C1", 2, 2, 0), ("C2", 2, 0, 0)]


def test_linked_pages_without_captures_are_seeds(spark, archive):
    # b.test/gone is captured; a.test/x is linked from one page of its own site.
    assert rows(graphs.crawl_seeds(spark, archive)) == [("test,a)/x", "https://a.test/x", 1, 1)]


def test_index_is_built_from_records(spark, tmp_path):
    record = lambda warc, http: gzip.compress("\r\n".join(["WARC/1.0", *warc, "", *http, "", "body"]).encode())
    head = ["WARC-Type: response", "WARC-Target-URI: https://www.A.test/p?q=\"1\"", "WARC-Date: 2024-02-10T01:02:03Z", "WARC-Payload-Digest: sha1:ABC"]
    page = record(head, ["HTTP/1.1 200 OK", "content-type: text/x", "Content-Type:  text/html ; charset=utf-8"])
    revisit = record(["WARC-Type: revisit", "WARC-Target-URI: http://b.test", "WARC-Date: 2024-02-30T00:00:00Z"], ["HTTP/1.1 304 Not Modified"])
    contents = [page + b"next record", revisit, record(["WARC-Type: warcinfo"], []), record(["WARC-Type: response"], ["HTTP/1.1 200 OK"]), b"no gzip"]
    store = spark.createDataFrame([(n, "f.gz", 100 * n, c) for n, c in enumerate(contents)], "record_id long, filename string, byte_offset long, content binary")
    store.write.parquet(f"{tmp_path}/warc_records.parquet")
    built = rows(loading.warc_index_build(spark, str(tmp_path), f"{tmp_path}/index"))
    assert built == [
        (0, 'https://www.A.test/p?q="1"', utc(2024, 2, 10, 1, 2, 3), 'test,a)/p?q="1"', "text/html", 200, "ABC", "f.gz", 0, len(page)),
        (1, "http://b.test", utc(1970, 1, 1), "test,b)/", "warc/revisit", 0, "", "f.gz", 100, len(revisit)),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/index/left_out")) == [(2, "other_type"), (3, "no_target"), (4, "not_gzip")]
    assert rows(loading.crawl_index_load(spark, f"{tmp_path}/index"), "line_id", *loading.INDEXED_COLUMNS[1:]) == built


def test_merges_leave_other_months_alone(spark, archive, tmp_path):
    table, day = str(tmp_path / "table"), dt.datetime(2026, 3, 1)
    files = lambda month: {p.name for p in (tmp_path / "table" / f"capture_month={month}").glob("*.parquet")}
    wb = inputs.wb(spark, archive, extra=["fetched_at"]).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    loading.upsert_captures(spark, table, wb, fresh=True)
    before = {m: files(m) for m in (201901, 202402)}
    newer = wb.where("line_id = 14").withColumns({"line_id": F.lit(2).cast("long"), "fetched_at": F.lit(day + dt.timedelta(1))})
    older = wb.where("line_id = 17").withColumns({"line_id": F.lit(99).cast("long"), "fetched_at": F.lit(day - dt.timedelta(1))})
    for _ in range(2):
        loading.upsert_captures(spark, table, newer.unionAll(older))
        assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [2, 11, 12, 13, 15, 16, 17]
    loading.upsert_captures(spark, table, wb.limit(0))
    assert files(202402) == before[202402] and not files(201901) & before[201901] and spark.read.parquet(table).count() == 7


def test_records_of_a_site_are_copied(spark, archive, tmp_path):
    for _ in range(2):
        found = {r.line_id: r for r in loading.site_warc_extract(spark, archive, "a.test", str(tmp_path / "site"), files=3).collect()}
        read = lambda r: (tmp_path / "site" / "records" / r.filename).read_bytes()[r.offset : r.offset + r.length]
        assert found.keys() == {1, 2, 3, 4} and [gzip.decompress(read(found[n])) for n in (1, 2)] == [FIRST, MOVED]
        assert {(found[n].filename, found[n].offset, found[n].length) for n in (3, 4)} == {(None, None, None)}
        files = [p for p in (tmp_path / "site" / "records").iterdir() if not p.name.startswith(".")]
        assert len(files) == 3 and sum(p.stat().st_size for p in files) == found[1].length + found[2].length
