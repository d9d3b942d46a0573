"""Loading jobs: raw index lines and the catalog into stored tables, with a
quarantine of rejected lines; merges of new deliveries; exports.

Each job writes under ``out`` (default: a fresh folder under the session's
checkpoint folder) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.stamps import format_stamp, is_sentinel
from crawlframe.operators import fetch, records, scope
from crawlframe.plans import inputs
from crawlframe.session import cut_lineage, scratch_path, use_utc
from crawlframe.sources import sinks
from crawlframe.sources.cdx import WB_COLUMNS, cdx_rejects
from crawlframe.sources.cdx_json import CC_COLUMNS, cc_rejects
from crawlframe.sources.tables import read_table


def cdx_index_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse ``cdx_lines`` into the replay capture table, stored by year, and
    quarantine rejected lines with their reason under ``rejects``."""
    out = out or scratch_path(spark, "cdx-index")
    lines = read_table(spark, root, "cdx_lines")
    sinks.write_capture_table(inputs.wb(spark, root), f"{out}/captures", "year")
    sinks.write_table(cdx_rejects(lines), f"{out}/rejects")
    return spark.read.parquet(f"{out}/captures").select(*WB_COLUMNS)


def crawl_index_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse ``cc_index_lines`` into the crawl capture table, stored by crawl,
    and quarantine rejected lines."""
    out = out or scratch_path(spark, "crawl-index")
    lines = read_table(spark, root, "cc_index_lines")
    sinks.write_capture_table(inputs.cc(spark, root), f"{out}/captures", "crawl_id")
    sinks.write_table(cc_rejects(lines), f"{out}/rejects")
    return spark.read.parquet(f"{out}/captures").select(*CC_COLUMNS)


def crawl_catalog_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the crawl catalog into a typed table (fails when no entry has an
    id) and store it."""
    out = out or scratch_path(spark, "crawl-catalog")
    cat = inputs.catalog(spark, root)
    sinks.write_table(cat, out)
    return spark.read.parquet(out).select("position", "id", "name", "from_ts", "to_ts")


def index_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected raw index lines per table and reason."""
    use_utc(spark)
    cdx = cdx_rejects(read_table(spark, root, "cdx_lines")).select(F.lit("cdx_lines").alias("source"), "reason")
    cc = cc_rejects(read_table(spark, root, "cc_index_lines")).select(
        F.lit("cc_index_lines").alias("source"), "reason"
    )
    return cdx.unionByName(cc).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))


IDENTITY = ["urlkey", "timestamp", "url"]
UPSERT_COLUMNS = [*WB_COLUMNS, "fetched_at"]


def merge_captures(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of captures into a capture table by identity
    ``(urlkey, timestamp, url)``: the row with the latest ``fetched_at``
    wins, ties to the greater ``line_id``.  Associative and commutative, so
    any batch order gives the same table.  The winner is picked by a
    ``max_by`` aggregate, which combines map-side before the shuffle."""
    rows = batch.select(*UPSERT_COLUMNS)
    if table is not None:
        rows = table.select(*UPSERT_COLUMNS).unionByName(rows)
    packed = F.struct(*[F.col(c) for c in UPSERT_COLUMNS])
    winner = rows.groupBy(*IDENTITY).agg(
        F.max_by(packed, F.struct("fetched_at", "line_id")).alias("_w")
    )
    return winner.select(*[F.col(f"_w.{c}").alias(c) for c in UPSERT_COLUMNS])


def upsert_captures(spark: SparkSession, path: str, batch: DataFrame, fresh: bool = False) -> None:
    """Merge a batch into the capture table stored at ``path``; ``fresh`` starts a new table.

    The table is partitioned by capture month.  The time is part of a capture's identity,
    so only months that occur in the batch are read and written again.  They are computed
    and stored before any file is replaced; merging the same batch again changes nothing."""
    month = F.date_format("timestamp", "yyyyMM").cast("int")
    batch = cut_lineage(batch.select(*UPSERT_COLUMNS, month.alias("capture_month")))
    table = None
    if not fresh:
        months = [r[0] for r in batch.select("capture_month").distinct().collect()]
        table = spark.read.schema(batch.schema).parquet(path).where(F.col("capture_month").isin(months))
    merged = cut_lineage(merge_captures(table, batch).withColumn("capture_month", month))
    sinks.write_capture_table(merged, path, "capture_month", keep_others=not fresh)


def capture_table_upsert(spark: SparkSession, root: str, batches: int = 2, out: str | None = None) -> DataFrame:
    """Merge deliveries into the stored capture table batch by batch.

    The lines are cut into ``batches`` deliveries by arrival time
    (``fetched_at`` quantiles).  Every line belongs to exactly one batch."""
    out = out or scratch_path(spark, "capture-upsert")
    wb = inputs.wb(spark, root, extra=["fetched_at"]).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    arrival = F.unix_micros("fetched_at")
    cuts = wb.select(arrival.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
    for i in range(batches):
        cond = F.lit(True)
        if i > 0 and cuts:
            cond = cond & (arrival >= F.lit(cuts[i - 1]))
        if i < batches - 1 and cuts:
            cond = cond & (arrival < F.lit(cuts[i]))
        upsert_captures(spark, out, wb.where(cond), fresh=i == 0)
    return spark.read.schema(wb.select(*UPSERT_COLUMNS).schema).parquet(out).select(*UPSERT_COLUMNS)


def export_captures(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all replay captures as CSV (with header) and as Parquet
    partitioned by year, replacing earlier exports; return the Parquet
    export read back."""
    target = target or scratch_path(spark, "export")
    wb = inputs.wb(spark, root).select(*WB_COLUMNS)
    sinks.export_csv(wb, f"{target}/csv")
    sinks.write_capture_table(wb, f"{target}/parquet", "year")
    return spark.read.parquet(f"{target}/parquet").select(*WB_COLUMNS)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export back with the capture schema (timestamps as UTC)."""
    use_utc(spark)
    schema = (
        "line_id bigint, url string, timestamp timestamp, urlkey string, mimetype string, "
        "statuscode int, digest string, length bigint, year int, month int"
    )
    return spark.read.option("header", True).option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    ).schema(schema).csv(path)


def export_bodies(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Save every successfully fetched replay body as one file and return the
    manifest of files written (also stored under ``_manifest``)."""
    target = target or scratch_path(spark, "bodies")
    wb = inputs.wb(spark, root, extra=["stamp"])
    fetched = fetch.fetch_snapshots(wb, inputs.replay_store(spark, root), reduce_store=False).where(
        F.col("error").isNull()
    )
    manifest = sinks.export_bodies(fetched, target)
    sinks.write_table(manifest, f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest")


def site_restore(spark: SparkSession, root: str, domain: str = "example.com", date: str = "2020-01-01 00:00:00", target: str | None = None) -> DataFrame:
    """Restore a site with its subdomains as it stood on a date.

    For every page, the newest good capture up to then whose body can be had is saved as
    a file; captures that can't be fetched give way to older ones.  Which ones can is told
    from the store's index, so only the bodies that are saved are read.  Returns one row
    for each page, with NULLs if none of its captures can be fetched (also stored under
    ``_manifest``)."""
    target = target or scratch_path(spark, "restored")
    wb = inputs.wb(spark, root, extra=["stamp"]).where(scope.domain_condition(domain))
    held = wb.where((F.col("statuscode") == 200) & (F.col("timestamp") <= F.to_timestamp(F.lit(date))) & ~is_sentinel("timestamp"))
    store = inputs.replay_store(spark, root)
    best = fetch.retrievable(held, store).groupBy("urlkey").agg(F.max_by(F.struct("line_id", "url", "timestamp", "stamp"), F.struct("timestamp", "line_id")).alias("c"))
    chosen = cut_lineage(best.select("urlkey", "c.*"))
    written = sinks.export_bodies(fetch.fetch_snapshots(chosen, store), target)
    saved = cut_lineage(written).join(chosen.select("urlkey", "line_id"), "line_id")
    pages = held.select("urlkey").distinct().join(saved, "urlkey", "left")
    sinks.write_table(pages.select("urlkey", "line_id", "url", "timestamp", "byte_count", "path"), f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest")


def content_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each distinct page content once, by its digest, and point every capture to it.

    The longest body that any capture of a digest has is taken, since responses cut off in
    transfer are shorter; ties go to the earliest capture.  Sizes are compared first, then
    only the chosen bodies are read again and written to ``contents``."""
    out = out or scratch_path(spark, "contents")
    wb = inputs.wb(spark, root, extra=["stamp"]).where("digest <> ''").select("line_id", "url", "timestamp", "stamp", "digest")
    store = inputs.replay_store(spark, root)
    sizes = fetch.fetch_snapshots(fetch.retrievable(wb, store), store).select("digest", "line_id", "url", "timestamp", "stamp", F.octet_length("body").cast("long").alias("n"))
    order = F.struct((-F.col("n")).alias("n"), "timestamp", "line_id")
    sources = cut_lineage(sizes.groupBy("digest").agg(F.min_by(F.struct("line_id", "url", "timestamp", "stamp"), order).alias("c")).select("digest", "c.*"))
    contents = fetch.fetch_snapshots(sources, store).select("digest", F.col("line_id").alias("source_line_id"), F.octet_length("body").cast("long").alias("byte_count"), "body")
    sinks.write_table(contents.repartitionByRange("digest").sortWithinPartitions("digest"), f"{out}/contents")
    pointers = spark.read.parquet(f"{out}/contents").select("digest", "source_line_id", "byte_count")
    return wb.select("line_id", "digest").join(pointers, "digest", "left").select("line_id", "digest", "source_line_id", "byte_count")


INDEXED_COLUMNS = ["record_id", "url", "timestamp", "urlkey", "mimetype", "statuscode", "digest", "filename", "offset", "length"]


def warc_index_build(spark: SparkSession, root: str, out: str | None = None, crawl_id: str = "rebuilt") -> DataFrame:
    """Build the capture index of stored WARC files from their records alone.

    Responses and revisits with a target are indexed.  The index is written as a table of
    JSON lines, ``cc_index_lines.parquet``, which :func:`crawl_index_load` reads like any
    other; ``left_out`` lists all other records with a reason.  Record bodies are inflated
    once and not carried along."""
    use_utc(spark)
    out = out or scratch_path(spark, "warc-index")
    described = cut_lineage(records.describe_records(inputs.warc_store(spark, root)))
    indexed = described.where("reason IS NULL")
    line = F.to_json(F.struct(
        "urlkey", format_stamp("timestamp").alias("timestamp"), "url", F.col("mimetype").alias("mime"), F.col("statuscode").cast("string").alias("status"),
        "digest", F.col("length").cast("string").alias("length"), F.col("offset").cast("string").alias("offset"), "filename",
    ))
    lines = indexed.select(F.col("record_id").alias("line_id"), F.lit(crawl_id).alias("crawl_id"), F.current_timestamp().alias("fetched_at"), line.alias("line"))
    sinks.write_table(lines, f"{out}/cc_index_lines.parquet")
    sinks.write_table(described.where("reason IS NOT NULL").select("record_id", "reason"), f"{out}/left_out")
    return indexed.select(*INDEXED_COLUMNS)


def site_warc_extract(spark: SparkSession, root: str, domain: str = "example.com", target: str | None = None, files: int = 16) -> DataFrame:
    """Copy the crawl records of a site and its subdomains into WARC files of their own.

    Each record is copied once, byte for byte, however many captures point to it.  Returns
    the new place of every capture's record, NULL where there is none to copy; ``index``
    keeps these places with all other capture columns."""
    target = target or scratch_path(spark, "site-warc")
    captures = inputs.cc(spark, root).where(scope.domain_condition(domain))
    place = ["filename", "offset"]
    pointed = captures.where("filename <> '' AND length > 0").select(*place).distinct()
    store = inputs.warc_store(spark, root).select("filename", F.col("byte_offset").alias("offset"), "content")
    found = records.inflate_records(store.join(pointed, place), "content", "_record").where("_record IS NOT NULL")
    members = found.select(*place, F.expr("substring(content, 1, member_size)").alias("member"))
    places = cut_lineage(sinks.write_warc_files(members, f"{target}/records", files))
    held = captures.withColumn("offset", F.when(F.col("length") > 0, F.col("offset"))).drop("length").join(places, place, "left")
    index = held.drop(*place).withColumnsRenamed({"new_filename": "filename", "new_offset": "offset", "new_length": "length"})
    sinks.write_table(index.select(*CC_COLUMNS), f"{target}/index")
    return spark.read.parquet(f"{target}/index").select("line_id", "url", "timestamp", "filename", "offset", "length")


# Reference SQL (DuckDB dialect) for the loads, as independent checks.
_WB_COLS = "line_id, url, \"timestamp\", urlkey, mimetype, statuscode, digest, length, year, month"
REPLAY_CAPTURES_SQL = "SELECT " + _WB_COLS + " FROM (" + inputs.WB_CAPTURES_SQL + ")"
CRAWL_CAPTURES_SQL = (
    "SELECT line_id, url, \"timestamp\", urlkey, mimetype, statuscode, digest, filename, \"offset\", length, crawl_id "
    "FROM (" + inputs.CC_CAPTURES_SQL + ")"
)
CATALOG_TABLE_SQL = "SELECT position, id, name, from_ts, to_ts FROM (" + inputs.CATALOG_SQL + ")"
REJECTED_LINES_SQL = r"""
WITH c AS (SELECT DISTINCT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM cdx_lines),
     j AS (SELECT DISTINCT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM cc_index_lines)
SELECT 'cdx_lines' AS source, CASE WHEN tl = '' THEN 'blank' ELSE 'short' END AS reason, count(*) AS lines
FROM c WHERE tl = '' OR len(regexp_split_to_array(tl, '\s+')) < 7 GROUP BY 1, 2
UNION ALL
SELECT 'cc_index_lines', CASE WHEN json_valid(tl) AND starts_with(tl, '{') THEN 'no_url' ELSE 'not_json' END, count(*)
FROM j WHERE NOT (json_valid(tl) AND starts_with(tl, '{')) OR coalesce(json_extract_string(tl, '$.url'), '') = ''
GROUP BY 1, 2
"""
NEWEST_DELIVERY_SQL = "SELECT " + _WB_COLS + ", fetched_at FROM (" + inputs.WB_CAPTURES_SQL + """)
JOIN (SELECT line_id, max(fetched_at) AS fetched_at FROM cdx_lines GROUP BY 1) USING (line_id)
QUALIFY row_number() OVER (PARTITION BY urlkey, "timestamp", url ORDER BY fetched_at DESC, line_id DESC) = 1
"""
