"""Attaching stored payloads to selected captures.

Payload stores are tables: the replay store (``replay_snapshots``: one stored
response per replay request path) and the WARC store (``warc_records``: one
gzip member per ``(filename, byte_offset)``).  Retrieving a payload is a join
from the *selected* captures to the store, so callers select, thin and limit
first and the join touches only returned rows.  When the selection is small,
adaptive execution turns the join into a broadcast of the selection and the
store is probed in place without being shuffled.

Each retrieval is evaluated once per row: the inflate UDF runs in one
projection whose struct result feeds every payload column, so filtering on a
payload and also selecting it does not read the record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.inflate import TOO_LARGE
from crawlframe.functions.stamps import format_stamp
from crawlframe.operators.records import decode_bodies, inflate_records, split_records

MISSING_POINTER = "Missing timestamp or URL"


def replay_request_path(stamp_col: str = "stamp", url_col: str = "url"):
    """``/web/{14-digit stamp}id_/{url}``: the replay request of a capture."""
    return F.concat(F.lit("/web/"), F.col(stamp_col), F.lit("id_/"), F.col(url_col))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per request path, the stored response with the latest ``fetched_at``
    (ties to the greater id).  Metadata only: bodies are joined later by id,
    so superseded bodies never move."""
    order = F.struct("fetched_at", "snapshot_id")
    return snapshots.groupBy("request_path").agg(
        F.max_by(F.struct("snapshot_id", "http_status"), order).alias("_snap")
    ).select(
        "request_path",
        F.col("_snap.snapshot_id").alias("_snapshot_id"),
        F.col("_snap.http_status").alias("_http_status"),
    )


def retrievable(captures: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Captures (with ``stamp``) whose body :func:`fetch_snapshots` can give, told from the
    store's paths and statuses alone; no body is read."""
    good = latest_snapshots(snapshots).where("_http_status < 400").select("request_path")
    named = (F.coalesce(F.col("url"), F.lit("")) != "") & (F.coalesce(F.col("stamp"), F.lit("")) != "")
    return captures.where(named).withColumn("request_path", replay_request_path()).join(good, "request_path", "left_semi").drop("request_path")


def fetch_snapshots(captures: DataFrame, snapshots: DataFrame, reduce_store: bool = True) -> DataFrame:
    """Add ``body`` (binary) and ``error`` (NULL on success) to WB captures.

    The capture's request path is ``/web/{stamp}id_/{url}`` (the raw stamp
    token when a ``stamp`` column is present, else the formatted
    ``timestamp``).  A stored response with status below 400 gives its body,
    inflated when it is gzip or zlib data; a missing response, an error status
    or a capture without URL or stamp gives an error and an empty body.

    With ``reduce_store`` the store is first cut down to the request paths
    the selection needs (an inner join, which Spark broadcasts from the
    selection side when it is small), so a ten-row selection never shuffles
    the body store.  Turn it off when the selection is most of the table.
    Materialise a small selection first (a checkpoint) so it is computed once.
    """
    staged = captures
    if "stamp" not in staged.columns:
        staged = staged.withColumn("stamp", format_stamp("timestamp"))
    staged = staged.withColumn("_request_path", replay_request_path())
    relevant = snapshots
    if reduce_store:
        needed = staged.select(F.col("_request_path").alias("request_path")).distinct()
        relevant = snapshots.join(needed, "request_path")
    latest = latest_snapshots(relevant).withColumnRenamed("request_path", "_request_path")
    bodies = relevant.select(F.col("snapshot_id").alias("_snapshot_id"), F.col("body").alias("_stored"))
    if reduce_store:
        bodies = bodies.join(latest.select("_snapshot_id").distinct(), "_snapshot_id")
    # Bodies meet their paths first: most captures have no stored response and
    # would all share the missing id.
    joined = staged.join(latest.join(bodies, "_snapshot_id"), "_request_path", "left")
    missing = (F.coalesce(F.col("url"), F.lit("")) == "") | (F.coalesce(F.col("stamp"), F.lit("")) == "")
    error = (
        F.when(missing, F.lit(MISSING_POINTER))
        .when(F.col("_snapshot_id").isNull(), F.concat(F.lit("No stored response for "), F.col("_request_path")))
        .when(F.col("_http_status") >= 400, F.concat(F.lit("HTTP "), F.col("_http_status").cast("string")))
    )
    with_error = joined.withColumn("error", error).withColumn(
        "_stored", F.when(F.col("error").isNull(), F.col("_stored"))
    )
    decoded = decode_bodies(with_error, "_stored")
    out = decoded.withColumn(
        "body", F.coalesce(F.col("_stored"), F.lit(b"").cast("binary"))
    )
    drop = ["_request_path", "_snapshot_id", "_http_status", "_stored"]
    if "stamp" not in captures.columns:
        drop.append("stamp")
    return out.drop(*drop)


def fetch_warc_records(
    captures: DataFrame, records: DataFrame, keep_status: bool = False, reduce_store: bool = True
) -> DataFrame:
    """Add the parsed record of each CC capture: ``warc_version,
    warc_headers, http_version, headers, body`` and ``error``.

    The record is the stored member at ``(filename, offset)``; offset 0 is a
    valid position.  A missing record, data that is not one complete gzip
    member, an empty filename or a zero length sets ``error`` and leaves the
    payload columns NULL; the job goes on.  ``keep_status`` also returns the
    HTTP status of the record as ``http_status``.  ``reduce_store`` as in
    :func:`fetch_snapshots`.
    """
    # Only the records the selection points at leave the store: an inner
    # join with the distinct pointers (broadcastable when the selection is
    # small) before the records meet the captures.
    store = records.select(
        F.col("filename").alias("_w_file"),
        F.col("byte_offset").alias("_w_offset"),
        F.col("content").alias("_w_content"),
        F.lit(True).alias("_w_found"),
    )
    if reduce_store:
        needed = captures.select(F.col("filename").alias("_w_file"), F.col("offset").alias("_w_offset")).distinct()
        store = store.join(needed, ["_w_file", "_w_offset"])
    cond = (F.col("filename") == F.col("_w_file")) & (F.col("offset") == F.col("_w_offset"))
    joined = captures.join(store, cond, "left")
    staged = inflate_records(joined, "_w_content", "_w_record")
    error = (
        F.when(F.col("filename") == "", F.lit("Missing WARC filename"))
        .when(F.col("length") <= 0, F.lit("Missing WARC record length"))
        .when(F.col("_w_found").isNull(), F.concat(
            F.lit("No stored record at "), F.col("filename"), F.lit(":"), F.col("offset").cast("string")))
        .when(F.col("member_size") == TOO_LARGE, F.lit("Record is larger than 2 GB once inflated"))
        .when(F.col("_w_record").isNull(), F.lit("Record is not one complete gzip member"))
    )
    staged = staged.withColumn("error", error).withColumn(
        "_w_record", F.when(F.col("error").isNull(), F.col("_w_record"))
    )
    parsed = split_records(staged, "_w_record")
    drop = ["_w_file", "_w_offset", "_w_content", "_w_found", "_w_record", "member_size"]
    if not keep_status:
        drop.append("http_status")
    return parsed.drop(*drop)


# ------------------------------------------------------------ live services

REPLAY_BASE = "https://web.archive.org"
WARC_BASE = "https://data.commoncrawl.org"


def fetch_remote_snapshots(
    captures: DataFrame,
    base: str = REPLAY_BASE,
    transport_for_row=None,
    policy=None,
    threads: int = 4,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``body`` and ``error`` by requesting ``{base}/web/{stamp}id_/{url}``
    from a live replay service on the executors (retries as in
    :mod:`crawlframe.sources.remote`); bodies are inflated when compressed.
    Select and limit first: one request is made per row.  ``tasks``
    spreads the rows over that many tasks before fetching."""
    from crawlframe.sources import remote

    staged = captures if "stamp" in captures.columns else captures.withColumn("stamp", format_stamp("timestamp"))
    staged = staged.withColumn("_request", F.concat(F.lit(base.rstrip("/")), replay_request_path()))
    missing = (F.coalesce(F.col("url"), F.lit("")) == "") | (F.coalesce(F.col("stamp"), F.lit("")) == "")
    to_fetch = staged.where(~missing).select("line_id", "_request")
    if tasks:
        to_fetch = to_fetch.repartition(tasks)
    got = remote.fetch_rows(to_fetch, "_request", transport_for_row or remote.plain_http, policy or remote.RetryPolicy(), threads)
    joined = staged.join(got.select("line_id", F.col("body").alias("_got"), F.col("error").alias("_err")), "line_id", "left")
    joined = joined.withColumn("error", F.when(missing, F.lit(MISSING_POINTER)).otherwise(F.col("_err")))
    decoded = decode_bodies(joined.withColumn("_got", F.when(F.col("error").isNull(), F.col("_got"))), "_got")
    out = decoded.withColumn("body", F.coalesce(F.col("_got"), F.lit(b"").cast("binary")))
    drop = ["_request", "_got", "_err"] + ([] if "stamp" in captures.columns else ["stamp"])
    return out.drop(*drop)


def fetch_remote_records(
    captures: DataFrame,
    base: str = WARC_BASE,
    transport_for_row=None,
    policy=None,
    threads: int = 4,
) -> DataFrame:
    """Add the parsed WARC record of each crawl capture by reading bytes
    ``[offset, offset + length)`` of ``{base}/{filename}`` on the executors.

    Rows are range-partitioned by ``(filename, offset)`` first, so each task
    reads neighbouring ranges of the same files.  Missing pointers, failed
    reads and data that is not one complete gzip member set ``error``."""
    from crawlframe.sources import remote

    valid = (F.col("filename") != "") & (F.col("length") > 0)
    staged = captures.withColumn("_url", F.concat(F.lit(base.rstrip("/") + "/"), F.col("filename")))
    to_fetch = (
        staged.where(valid)
        .select("line_id", "_url", "filename", "offset", "length")
        .repartitionByRange("filename", "offset")
        .sortWithinPartitions("filename", "offset")
    )
    got = remote.fetch_rows(
        to_fetch.select("line_id", "_url", "offset", "length"), "_url",
        transport_for_row or remote.ranged_http(), policy or remote.RetryPolicy(), threads,
    )
    joined = staged.join(got.select("line_id", F.col("body").alias("_w_bytes"), F.col("error").alias("_w_err")), "line_id", "left")
    inflated = inflate_records(joined, "_w_bytes", "_w_record")
    error = (
        F.when(F.col("filename") == "", F.lit("Missing WARC filename"))
        .when(F.col("length") <= 0, F.lit("Missing WARC record length"))
        .when(F.col("_w_err").isNotNull(), F.col("_w_err"))
        .when(F.col("member_size") == TOO_LARGE, F.lit("Record is larger than 2 GB once inflated"))
        .when(F.col("_w_record").isNull(), F.lit("Record is not one complete gzip member"))
    )
    inflated = inflated.withColumn("error", error).withColumn(
        "_w_record", F.when(F.col("error").isNull(), F.col("_w_record"))
    )
    parsed = split_records(inflated, "_w_record")
    return parsed.drop("_url", "_w_bytes", "_w_err", "_w_record", "member_size", "http_status")
