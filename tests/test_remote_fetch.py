"""Network retrieval paths with transports made up for the test: a replay
server and a WARC file server answering byte ranges (no sockets)."""

from __future__ import annotations

import datetime as dt
import gzip

import pandas as pd
from crawlframe.operators.fetch import fetch_remote_records, fetch_remote_snapshots

RECORD = b"WARC/1.0\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>x</p>"


def test_remote_records_read_byte_ranges(spark):
    member = gzip.compress(RECORD)
    blob = b"junk" + member + b"tail"
    caps = spark.createDataFrame(
        [(1, "f.warc.gz", 4, len(member)), (2, "f.warc.gz", 0, 4), (3, "", 0, 10)],
        "line_id long, filename string, offset long, length long",
    )

    def files(row):
        start, n = int(row["offset"]), int(row["length"])
        return lambda url, timeout: (206, blob[start:start + n])

    got = {r.line_id: r for r in fetch_remote_records(caps, "http://warc.invalid", files).collect()}
    assert got[1].error is None and got[1].headers == {"Content-Type": "text/html"} and bytes(got[1].body) == b"<p>x</p>"
    assert got[2].error is not None and got[2].headers is None
    assert got[3].error == "Missing WARC filename"


def test_one_request_per_returned_row(spark):
    """A limit of n issues n requests, and a query without payload columns
    issues none (the counting server is made up for the test)."""
    from pyspark.sql import functions as F

    calls = spark.sparkContext.accumulator(0)

    def server(row):
        def get(url, timeout):
            calls.add(1)
            return 200, b"<p>ok</p>"

        return get

    caps = spark.range(200).select(
        F.col("id").alias("line_id"),
        F.concat(F.lit("https://p.test/"), F.col("id").cast("string")).alias("url"),
        F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id")).alias("timestamp"),
    )
    chosen = caps.orderBy("line_id").limit(7)
    fetched = fetch_remote_snapshots(chosen, "http://replay.invalid", server)
    assert fetched.where(F.length("body") > 0).count() == 7
    assert calls.value == 7
    # A metadata query is planned without the fetch step at all.
    chosen.select("line_id", "url").collect()
    assert calls.value == 7
