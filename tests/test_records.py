"""WARC record splitting, header maps and body decoding on small records
built in the test (made up for the test, not real captures)."""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crawlframe.functions import inflate
from crawlframe.operators import records

RECORD = (
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nX:1\r\nContent-Type: text/html\r\n\r\n"
    b"<html>hello</html>\r\n\r\n"
)


def _parse(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "record_id long, content binary")
    return {r.record_id: r for r in records.parse_warc_records(df).collect()}


def test_crlf_record_keeps_every_header_line(spark):
    r = _parse(spark, [gzip.compress(RECORD)])[0]
    assert r.error is None
    assert r.warc_version == "1.0"
    assert r.warc_headers == {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>"}
    assert r.http_version == "1.1" and r.http_status == 200
    assert r.headers == {"Set-Cookie": "a=1, b=2", "Content-Type": "text/html"}
    assert bytes(r.body) == b"<html>hello</html>\r\n\r\n"


def test_lf_record_gives_the_same_fields(spark):
    lf = RECORD.replace(b"\r\n", b"\n")
    r = _parse(spark, [gzip.compress(lf)])[0]
    assert r.warc_version == "1.0"
    assert r.headers == {"Set-Cookie": "a=1, b=2", "Content-Type": "text/html"}
    assert bytes(r.body) == b"<html>hello</html>\n\n"


def test_missing_blank_lines(spark):
    none = b"WARC/1.0\r\nWARC-Type: response\r\n"
    one = b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n"
    got = _parse(spark, [gzip.compress(none), gzip.compress(one)])
    assert (got[0].warc_version, got[0].warc_headers, got[0].http_status, bytes(got[0].body)) == ("", {}, 0, b"")
    assert got[1].warc_version == "1.1" and got[1].warc_headers == {"WARC-Type": "response"}
    assert (got[1].http_version, got[1].headers, got[1].http_status, bytes(got[1].body)) == ("", {}, 0, b"")


def test_not_gzip_and_truncated_records_report_errors(spark):
    whole = gzip.compress(RECORD)
    got = _parse(spark, [b"plain text", whole[: len(whole) // 2]])
    for r in got.values():
        assert r.error is not None and r.warc_headers is None and r.body is None


def test_bad_utf8_in_headers_becomes_question_mark(spark):
    rec = b"WARC/1.0\r\nX-Name: a\xffb\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nbody"
    r = _parse(spark, [gzip.compress(rec)])[0]
    assert r.warc_headers == {"X-Name": "a?b"}


def test_header_blocks(spark):
    df = spark.createDataFrame([(1, gzip.compress(RECORD)), (2, b"junk")], "record_id long, content binary")
    rows = records.parse_header_blocks(df).collect()
    assert len(rows) == 1
    assert rows[0].headers == {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>"} and rows[0].n_headers == 2


@pytest.mark.parametrize(
    "raw,expected",
    [
        (gzip.compress(b"<p>hi</p>"), b"<p>hi</p>"),
        (zlib.compress(b"<p>zz</p>"), b"<p>zz</p>"),
        (b"<p>plain</p>", b"<p>plain</p>"),
        (b"\x1f", b"\x1f"),
        (gzip.compress(b"x" * 1000)[:20], gzip.compress(b"x" * 1000)[:20]),
        (gzip.compress(b"first") + gzip.compress(b"second"), b"first"),
    ],
)
def test_decode_bodies(spark, raw, expected):
    df = spark.createDataFrame([(1, raw)], "snapshot_id long, body binary")
    assert bytes(records.decode_bodies(df).first().body) == expected


def test_inflated_batches_are_passed_on_in_pieces(spark, monkeypatch):
    # Made-up bodies: each is far larger once inflated; some aren't compressed.
    bodies = [gzip.compress(bytes([65 + n]) * 1000) if n % 3 else b"plain" for n in range(10)]
    monkeypatch.setattr(inflate, "PIECE_BYTES", 2000)
    pieces = list(inflate._pieces(iter([pd.Series(bodies), pd.Series([], dtype=object)]), "auto"))
    assert max(sum(len(d or b"") for d in found["data"]) for _, found in pieces) == 2000
    assert [v for values, _ in pieces for v in values] == bodies
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, body binary").coalesce(1)
    got = {r.id: bytes(r.body) for r in records.decode_bodies(df).collect()}
    assert got == {n: bytes([65 + n]) * 1000 if n % 3 else b"plain" for n in range(10)}
