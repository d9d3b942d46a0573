"""Continuous ingestion of capture index lines.

Index lines land as Parquet files in a landing folder (``line_id``,
``fetched_at``, ``line`` and ``request_id`` or ``crawl_id``).  A file stream
picks them up in arrival order and each micro-batch is parsed with the same
column expressions as the batch loaders.

* The capture tables are written by Spark's file sink, which commits every
  micro-batch exactly once through its metadata log, so a restarted query
  neither loses nor duplicates output files.
* Redelivered lines are removed by streaming ``dropDuplicates`` on
  ``line_id``.  No watermark is set: late lines are never dropped, and the
  state (one key per line id) lives in the state store, partitioned across
  tasks and kept in the checkpoint.
* Rejected lines go to a quarantine table by a second query with its own
  checkpoint.

Readers of a file-sink table use ``spark.read.parquet(path)``, which
consults the sink's log and sees committed batches only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlframe.session import use_utc
from crawlframe.sources.cdx import WB_COLUMNS, cdx_reject_reason, cdx_tokens, parse_cdx_lines
from crawlframe.sources.cdx_json import CC_COLUMNS, cc_reject_reason, parse_cdx_json_lines, parse_json_object

CDX_LINES_SCHEMA = "line_id bigint, request_id bigint, fetched_at timestamp_ntz, line string"
CC_LINES_SCHEMA = "line_id bigint, crawl_id string, fetched_at timestamp_ntz, line string"


@dataclass
class IngestPaths:
    """Where one ingestion keeps its table, quarantine and progress."""

    table: str
    rejects: str
    checkpoint: str


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_WRITES = {
    # A micro-batch saves what it changed; files of the state follow now and then.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would look each one up once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
"""Settings of the state store, unless the session has its own."""


BATCH_BYTES = 256 << 20
"""Size of the files that one micro-batch takes up, unless a single file is larger."""
WRITERS = 8
"""Tasks that the rows of one table partition are dealt to in a micro-batch."""


def line_stream(spark: SparkSession, landing: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of raw index lines from a landing folder, oldest file first.

    Micro-batches are bounded by size, not by a number of files: each has a fixed
    cost for its state and commits, which many small files would multiply.

    Deduplication state holds one key per line id ever seen, so the state
    store is RocksDB (on local disk, snapshotted to the checkpoint) unless the
    session already chose a provider."""
    use_utc(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for setting, value in ROCKSDB_WRITES.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", False)
        .parquet(landing)
    )


def _start(df: DataFrame, path: str, checkpoint: str, partition: str | None, available_now: bool, name: str) -> StreamingQuery:
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if partition:
        # Without this, every task of the deduplication writes a file into every partition.
        df = df.repartition(partition, F.pmod(F.xxhash64("line_id"), F.lit(WRITERS)))
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append").queryName(name)
    if partition:
        writer = writer.partitionBy(partition)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_cdx_ingest(lines: DataFrame, paths: IngestPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Start the replay-capture ingestion (captures by year) and its
    quarantine.  Returns both queries."""
    parsed = parse_cdx_lines(lines)
    captures = parsed.where(F.col("reject_reason").isNull()).select(*WB_COLUMNS).dropDuplicates(["line_id"])
    rejects = (
        lines.select("line_id", "line", cdx_reject_reason(cdx_tokens("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"])
    )
    return [
        _start(captures, paths.table, f"{paths.checkpoint}/captures", "year", available_now, "cdx_captures"),
        _start(rejects, paths.rejects, f"{paths.checkpoint}/rejects", None, available_now, "cdx_rejects"),
    ]


def start_cc_ingest(lines: DataFrame, paths: IngestPaths, available_now: bool = True) -> list[StreamingQuery]:
    """Start the crawl-capture ingestion (captures by crawl) and its quarantine."""
    parsed = parse_cdx_json_lines(lines)
    captures = parsed.where(F.col("reject_reason").isNull()).select(*CC_COLUMNS).dropDuplicates(["line_id"])
    rejects = (
        lines.select("line_id", "line", cc_reject_reason(parse_json_object("line")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"])
    )
    return [
        _start(captures, paths.table, f"{paths.checkpoint}/captures", "crawl_id", available_now, "cc_captures"),
        _start(rejects, paths.rejects, f"{paths.checkpoint}/rejects", None, available_now, "cc_rejects"),
    ]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; raise if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


# ------------------------------------------------------- latest capture state

LATEST_COLUMNS = ["urlkey", "line_id", "timestamp", "digest", "statuscode", "captures"]


def latest_capture_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: per urlkey, the capture greatest by
    ``(timestamp, url, line_id)`` and the number of distinct line ids seen.
    Redelivered line ids are dropped before counting."""
    parsed = parse_cdx_lines(lines).where(F.col("reject_reason").isNull())
    unique = parsed.select("line_id", "urlkey", "timestamp", "url", "digest", "statuscode").dropDuplicates(["line_id"])
    best = F.max(F.struct("timestamp", "url", "line_id", "digest", "statuscode")).alias("_best")
    return unique.groupBy("urlkey").agg(best, F.count(F.lit(1)).alias("captures")).select(
        "urlkey",
        F.col("_best.line_id").alias("line_id"),
        F.col("_best.timestamp").alias("timestamp"),
        F.col("_best.digest").alias("digest"),
        F.col("_best.statuscode").alias("statuscode"),
        "captures",
    )


def start_latest_capture_state(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a stored table of the latest capture per urlkey.

    Each micro-batch emits the urlkeys whose state changed (update mode).
    They are written under ``{table}/batch_id={id}`` with overwrite, so a
    replayed batch after a restart rewrites the same folder.  The current
    table is the newest batch's row per urlkey (:func:`read_latest_state`).
    """
    updates = latest_capture_updates(lines)
    spark = lines.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName("latest_capture_state")
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    """The latest capture per urlkey from the update log: the row of the
    newest batch for each urlkey (a ``max_by`` aggregate, map-side combined)."""
    log = spark.read.parquet(table)
    packed = F.struct(*[F.col(c) for c in LATEST_COLUMNS])
    return log.groupBy("urlkey").agg(F.max_by(packed, F.col("batch_id")).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in LATEST_COLUMNS]
    )
