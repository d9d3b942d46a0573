"""The crawl catalog: the list of crawls with their time windows.

The raw catalog lists crawls newest first.  Window bounds are ISO texts that
may end in ``Z`` or ``.000+00:00``; only their first 19 characters
(``yyyy-MM-ddTHH:mm:ss``) are meaningful and are read as UTC.  Entries without
an id are skipped.  The *latest* crawl is the first kept entry (smallest
``position``), not the greatest id: catalogs are not always in id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.util import as_col

CATALOG_COLUMNS = ["position", "id", "name", "from_ts", "to_ts"]

# A crawl catalog lists one entry per crawl; public archives hold a few hundred
# at most.  Joins broadcast it only while it stays under this many rows.
CATALOG_BROADCAST_ROWS = 100_000


def parse_iso_prefix(raw) -> Column:
    """UTC timestamp of the first 19 characters of an ISO text, NULL when
    they are not ``yyyy-MM-ddTHH:mm:ss`` or name an impossible time."""
    s = F.substring(as_col(raw), 1, 19)

    def part(start: int, length: int) -> Column:
        return s.substr(start, length).try_cast("int")

    made = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(s.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]$"), made)


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalog ``position, id, name, from_ts, to_ts`` (entries with an
    id only).  Lazy: see :func:`require_entries` for the emptiness check."""
    return raw.where(
        F.col("id").isNotNull() & (F.trim(F.col("id")) != "")
    ).select(
        F.col("position").cast("int").alias("position"),
        "id",
        "name",
        parse_iso_prefix("from_raw").alias("from_ts"),
        parse_iso_prefix("to_raw").alias("to_ts"),
    )


def require_entries(catalog: DataFrame) -> DataFrame:
    """Fail when no usable catalog entry is left; a crawl lookup cannot
    choose a default crawl without one."""
    if catalog.isEmpty():
        raise ValueError("the crawl catalog has no entry with an id")
    return catalog


def latest_crawl_id(catalog: DataFrame) -> DataFrame:
    """One-row DataFrame ``id`` of the latest crawl (smallest position)."""
    return catalog.orderBy("position").limit(1).select("id")


def bounded_broadcast(df: DataFrame, max_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` holds at most
    ``max_rows`` rows; a larger side is left to a shuffled join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# The catalog as published by a crawl index: one JSON array of objects.
CATALOG_ENTRY = "array<struct<id:string,name:string,`from`:string,`to`:string,`cdx-api`:string>>"


def read_catalog_json(spark, path: str) -> DataFrame:
    """Raw catalog rows (``position, id, name, from_raw, to_raw, cdx_api``)
    from a JSON array file; feed them to :func:`parse_catalog`.  The file is
    one small document, so it is read whole."""
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.posexplode(F.from_json("value", CATALOG_ENTRY)).alias("position", "e"))
    return entries.select(
        F.col("position").cast("int").alias("position"),
        F.col("e.id").alias("id"),
        F.col("e.name").alias("name"),
        F.coalesce(F.col("e.from"), F.lit("")).alias("from_raw"),
        F.coalesce(F.col("e.to"), F.lit("")).alias("to_raw"),
        F.col("e.`cdx-api`").alias("cdx_api"),
    )
