"""Stream ingestion across a stop and restart, with landing files written by
the test (made-up index lines)."""

from __future__ import annotations

import datetime as dt

from crawlframe.streaming import ingest


def _land(spark, path, rows):
    spark.createDataFrame(rows, ingest.CDX_LINES_SCHEMA).write.mode("overwrite").parquet(path)


def _line(n, stamp="20240115093000"):
    return f"com,example)/p{n} {stamp} https://example.com/p{n} text/html 200 D{n} 10"


def test_restart_keeps_every_line_once(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    paths = ingest.IngestPaths(f"{base}/captures", f"{base}/rejects", f"{base}/checkpoint")
    t = dt.datetime(2026, 3, 1)
    _land(spark, f"{landing}/s0", [(1, 1, t, _line(1)), (2, 1, t, _line(2)), (3, 1, t, "short line")])
    glob = f"{landing}/s*/*.parquet"
    ingest.run_until_caught_up(ingest.start_cdx_ingest(ingest.line_stream(spark, glob, ingest.CDX_LINES_SCHEMA), paths))
    assert sorted(r.line_id for r in spark.read.parquet(paths.table).collect()) == [1, 2]
    # After the stop: a new line, a redelivered line and a late, older capture.
    _land(spark, f"{landing}/s1", [(2, 7, t, _line(2)), (4, 7, t, _line(4)), (5, 7, t, _line(5, "20090101000000"))])
    ingest.run_until_caught_up(ingest.start_cdx_ingest(ingest.line_stream(spark, glob, ingest.CDX_LINES_SCHEMA), paths))
    rows = spark.read.parquet(paths.table).collect()
    assert sorted(r.line_id for r in rows) == [1, 2, 4, 5]
    assert sorted({r.year for r in rows}) == [2009, 2024]
    assert [r.line_id for r in spark.read.parquet(paths.rejects).collect()] == [3]


def test_latest_capture_state(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "state")
    t = dt.datetime(2026, 3, 1)
    glob = f"{landing}/s*/*.parquet"
    _land(spark, f"{landing}/s0", [(1, 1, t, _line(1, "20200101000000")), (2, 1, t, _line(1, "20210101000000"))])
    q = ingest.start_latest_capture_state(ingest.line_stream(spark, glob, ingest.CDX_LINES_SCHEMA), base + "/t", base + "/c")
    ingest.run_until_caught_up([q])
    _land(spark, f"{landing}/s1", [(3, 2, t, _line(1, "20190101000000")), (2, 2, t, _line(1, "20210101000000"))])
    q = ingest.start_latest_capture_state(ingest.line_stream(spark, glob, ingest.CDX_LINES_SCHEMA), base + "/t", base + "/c")
    ingest.run_until_caught_up([q])
    row = ingest.read_latest_state(spark, base + "/t").collect()
    assert len(row) == 1 and row[0].line_id == 2 and row[0].captures == 3


def test_small_files_share_a_batch(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    paths = ingest.IngestPaths(f"{base}/captures", f"{base}/rejects", f"{base}/checkpoint")
    for n in range(5):
        _land(spark, f"{landing}/s{n}", [(n, 1, dt.datetime(2026, 3, 1), _line(n))])
    queries = ingest.start_cdx_ingest(ingest.line_stream(spark, f"{landing}/s*/*.parquet", ingest.CDX_LINES_SCHEMA), paths)
    ingest.run_until_caught_up(queries)
    assert [len([p for p in q.recentProgress if p.numInputRows]) for q in queries] == [1, 1]
    assert spark.read.parquet(paths.table).count() == 5


def test_few_files_for_each_crawl(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "WRITERS", 1)
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    paths = ingest.IngestPaths(f"{base}/captures", f"{base}/rejects", f"{base}/checkpoint")
    # Made-up captures of two crawls.
    line = '{{"url": "https://example.com/{0}", "urlkey": "com,example)/{0}", "timestamp": "20240115093000"}}'
    rows = [(n, f"C{n % 2}", dt.datetime(2026, 3, 1), line.format(n)) for n in range(40)]
    spark.createDataFrame(rows, ingest.CC_LINES_SCHEMA).write.parquet(f"{landing}/s0")
    stream = ingest.line_stream(spark, f"{landing}/s*/*.parquet", ingest.CC_LINES_SCHEMA, batch_bytes=1 << 30)
    ingest.run_until_caught_up(ingest.start_cc_ingest(stream, paths))
    assert spark.read.parquet(paths.table).count() == 40
    assert len(list((tmp_path / "out/captures").glob("crawl_id=*/*.parquet"))) == 2


def test_latest_state_takes_small_files_together(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "state")
    for n in range(5):
        _land(spark, f"{landing}/s{n}", [(n, 1, dt.datetime(2026, 3, 1), _line(1, f"2020010{n + 1}000000"))])
    q = ingest.start_latest_capture_state(ingest.line_stream(spark, f"{landing}/s*/*.parquet", ingest.CDX_LINES_SCHEMA), base + "/t", base + "/c")
    ingest.run_until_caught_up([q])
    assert len(list((tmp_path / "state/t").glob("batch_id=*"))) == 1
    assert [(r.line_id, r.captures) for r in ingest.read_latest_state(spark, base + "/t").collect()] == [(4, 5)]


def test_batches_save_only_changes_of_the_state(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "state")
    for n in range(2):
        _land(spark, f"{landing}/s{n}", [(n, 1, dt.datetime(2026, 3, 1), _line(n))])
        q = ingest.start_latest_capture_state(ingest.line_stream(spark, f"{landing}/s*/*.parquet", ingest.CDX_LINES_SCHEMA), base + "/t", base + "/c")
        ingest.run_until_caught_up([q])
    assert list((tmp_path / "state/c/state").rglob("*.changelog"))
    assert sorted(r.line_id for r in ingest.read_latest_state(spark, base + "/t").collect()) == [0, 1]
