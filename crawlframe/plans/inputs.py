"""Typed inputs built from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.session import use_utc
from crawlframe.sources.catalog import parse_catalog, require_entries
from crawlframe.sources.cdx import wb_captures
from crawlframe.sources.cdx_json import cc_captures
from crawlframe.sources.tables import read_table


def wb(spark: SparkSession, root: str, extra: list[str] | None = None, repeats: bool = False) -> DataFrame:
    """WB captures of ``cdx_lines`` (one row per line id, unless repeats are left in)."""
    use_utc(spark)
    return wb_captures(read_table(spark, root, "cdx_lines"), extra, repeats=repeats)


def cc(spark: SparkSession, root: str, extra: list[str] | None = None, repeats: bool = False) -> DataFrame:
    """CC captures of ``cc_index_lines`` (one row per line id, unless repeats are left in)."""
    use_utc(spark)
    return cc_captures(read_table(spark, root, "cc_index_lines"), extra, repeats=repeats)


def line_count(spark: SparkSession, root: str, table: str = "cdx_lines") -> int:
    """Rows of a raw table: an upper bound on the captures built from it.
    Counting Parquet rows reads no column data."""
    return read_table(spark, root, table).count()


def catalog(spark: SparkSession, root: str, check: bool = True) -> DataFrame:
    """The typed crawl catalog; fails when it has no usable entry."""
    use_utc(spark)
    cat = parse_catalog(read_table(spark, root, "crawl_catalog"))
    return require_entries(cat) if check else cat


def replay_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replay_snapshots")


def warc_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warc_records")


def lookups(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "lookups")


# Reference SQL (DuckDB dialect) for the typed inputs, over views named after
# the raw tables.  Tests run it to check the Spark jobs against an engine
# that shares no code with them.

WB_CAPTURES_SQL = r"""
SELECT line_id,
       t[3] AS url,
       CASE WHEN regexp_full_match(t[2], '[0-9]{14}')
            THEN coalesce(try_strptime(t[2], '%Y%m%d%H%M%S'), TIMESTAMP '1970-01-01 00:00:00')
            ELSE TIMESTAMP '1970-01-01 00:00:00' END AS "timestamp",
       t[1] AS urlkey,
       t[4] AS mimetype,
       CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN coalesce(try_cast(t[5] AS INTEGER), 0) ELSE 0 END AS statuscode,
       t[6] AS digest,
       CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+') THEN coalesce(try_cast(t[7] AS BIGINT), 0) ELSE 0 END AS length,
       CASE WHEN regexp_full_match(substr(t[2], 1, 4), '[0-9]{4}') THEN CAST(substr(t[2], 1, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(substr(t[2], 5, 2), '[0-9]{2}') THEN CAST(substr(t[2], 5, 2) AS INTEGER) END AS month,
       t[2] AS stamp
FROM (
  SELECT line_id, regexp_split_to_array(tl, '\s+') AS t
  FROM (SELECT DISTINCT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM cdx_lines)
  WHERE tl <> ''
)
WHERE len(t) >= 7
"""

CC_CAPTURES_SQL = r"""
SELECT line_id,
       coalesce(json_extract_string(j, '$.url'), '') AS url,
       CASE WHEN regexp_full_match(coalesce(json_extract_string(j, '$.timestamp'), ''), '[0-9]{14}')
            THEN coalesce(try_strptime(json_extract_string(j, '$.timestamp'), '%Y%m%d%H%M%S'), TIMESTAMP '1970-01-01 00:00:00')
            ELSE TIMESTAMP '1970-01-01 00:00:00' END AS "timestamp",
       coalesce(json_extract_string(j, '$.urlkey'), '') AS urlkey,
       coalesce(json_extract_string(j, '$.mime'), '') AS mimetype,
       CASE WHEN regexp_full_match(coalesce(json_extract_string(j, '$.status'), ''), '[+-]?[0-9]+')
            THEN coalesce(try_cast(json_extract_string(j, '$.status') AS INTEGER), 0) ELSE 0 END AS statuscode,
       coalesce(json_extract_string(j, '$.digest'), '') AS digest,
       coalesce(json_extract_string(j, '$.filename'), '') AS filename,
       CASE WHEN regexp_full_match(coalesce(json_extract_string(j, '$.offset'), ''), '[+-]?[0-9]+')
            THEN coalesce(try_cast(json_extract_string(j, '$.offset') AS BIGINT), 0) ELSE 0 END AS "offset",
       CASE WHEN regexp_full_match(coalesce(json_extract_string(j, '$.length'), ''), '[+-]?[0-9]+')
            THEN coalesce(try_cast(json_extract_string(j, '$.length') AS BIGINT), 0) ELSE 0 END AS length,
       crawl_id,
       json_extract_string(j, '$.languages') AS languages,
       json_extract_string(j, '$.mime') AS json_mime,
       json_extract_string(j, '$.status') AS json_status
FROM (
  SELECT line_id, crawl_id, tl AS j
  FROM (SELECT DISTINCT line_id, crawl_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tl FROM cc_index_lines)
  WHERE json_valid(tl) AND starts_with(tl, '{')
)
WHERE coalesce(json_extract_string(j, '$.url'), '') <> ''
"""

CATALOG_SQL = r"""
SELECT position, id, name,
       CASE WHEN regexp_full_match(substr(from_raw, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(substr(from_raw, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS from_ts,
       CASE WHEN regexp_full_match(substr(to_raw, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(substr(to_raw, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS to_ts
FROM crawl_catalog
WHERE id IS NOT NULL AND trim(id) <> ''
"""


def url_key_sql(expr: str) -> str:
    """DuckDB expression for the canonical key of a URL expression."""
    s = f"regexp_replace(regexp_replace(lower({expr}), '^[a-z][a-z0-9+.\\-]*://', ''), '#.*$', '')"
    authority = f"regexp_extract({s}, '^([^/?#]*)', 1)"
    rest = f"substr({s}, length({authority}) + 1)"
    host = (
        f"regexp_replace(regexp_replace(regexp_replace({authority}, '^.*@', ''), ':(80|443)$', ''), '^www\\.', '')"
    )
    port = f"regexp_extract({host}, '(:[0-9]*)$', 1)"
    bare = f"regexp_replace({host}, ':[0-9]*$', '')"
    rev = f"array_to_string(list_reverse(string_split({bare}, '.')), ',')"
    path = f"regexp_extract({rest}, '^([^?]*)', 1)"
    query = f"substr({rest}, length({path}) + 1)"
    return f"({rev} || {port} || ')' || CASE WHEN {path} = '' THEN '/' ELSE {path} END || {query})"


WB_KEYED_SQL = "SELECT *, " + url_key_sql("url") + " AS computed_key FROM (" + WB_CAPTURES_SQL + ")"
CC_KEYED_SQL = "SELECT *, " + url_key_sql("url") + " AS computed_key FROM (" + CC_CAPTURES_SQL + ")"
