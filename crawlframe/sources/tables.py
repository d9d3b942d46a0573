"""Locating the raw input tables.

A *table root* is a folder holding one Parquet dataset per table
(``cdx_lines.parquet``, ``cc_index_lines.parquet``, ``warc_records.parquet``,
``replay_snapshots.parquet``, ``crawl_catalog.parquet``, ``lookups.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table.  Parquet gives column pruning and predicate pushdown, so
    callers select and filter and let Catalyst push both into the scan."""
    return spark.read.parquet(table_path(root, name))
