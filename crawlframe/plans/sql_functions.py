"""Capture tables as SQL table functions with named arguments.

After :func:`register_capture_functions`, SQL users can write::

    SELECT * FROM wayback_captures(url => '%.example.com', statuscode => 200,
                                   max_results => 10);
    WITH c AS (SELECT * FROM crawl_captures(url => 'example.org/%'))
    SELECT crawl_id, count(*) FROM c GROUP BY crawl_id;
    DESCRIBE FUNCTION wayback_captures;

Scopes follow :mod:`crawlframe.operators.scope` (a page, ``host/%``,
``%.host``, wildcards); a NULL scope selects the whole stored table.  With
``payload => true`` bodies and headers come along.  Crawls are
named by ``crawl_id`` or ``crawl_ids``, else chosen by the time bounds, else the
latest is searched.  The cap is a
``row_number()`` filter over index order, which Spark plans as a top-k, so
the functions never sort more than the cap per task.  A ``url_key`` SQL
function is registered as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.inflate import decoded_body, opened_record
from crawlframe.functions.urls import comparable_url, url_key
from crawlframe.operators import fetch
from crawlframe.plans import inputs
from crawlframe.sources.catalog import bounded_broadcast

LARGEST_CAP = 2**31 - 1
"""Up to this ``max_results`` each task passes on its first rows only."""

_PARTS = r"(?s)^(?:[a-z][a-z0-9+.\\-]*://)?(?:[^/?#]*@)?(?:www\\.)?([^/?#:]*)(:[0-9]*)?([^?#]*)(\\?[^#]*)?.*$"


def _url_key_sql(arg: str) -> str:
    split = f"split(regexp_replace(lower({arg}), '{_PARTS}', '$1\\u0001$2\\u0001$3\\u0001$4'), '\\u0001')"
    host, port, path, query = (f"get({split}, {i})" for i in range(4))
    return (
        f"concat(array_join(reverse(split({host}, '\\\\.')), ','), "
        f"CASE WHEN {port} IN (':80', ':443') THEN '' ELSE {port} END, ')', "
        f"CASE WHEN {path} = '' THEN '/' ELSE {path} END, {query})"
    )


def _scope_sql(fn: str) -> str:
    """Condition for a scope text, by the same shapes as
    :func:`crawlframe.operators.scope.scope_condition`."""
    u = f"trim({fn}.url)"
    domain = f"regexp_replace(substr({u}, 3), '/[%*]$', '')"
    site = f"split_part(url_key({domain}), ')', 1)"
    page = f"left({u}, length({u}) - 1)"
    like = f"replace(replace({u}, '\\\\', '\\\\\\\\'), '*', '%')"
    return (
        f"({fn}.url IS NULL OR CASE "
        f"WHEN {u} RLIKE '^[%*][.]' AND NOT {domain} RLIKE '[%*/]' THEN c._site = {site} OR startswith(c._site, concat({site}, ',')) "
        f"WHEN {u} RLIKE '/[%*]$' AND NOT {page} RLIKE '[%*]' THEN startswith(c._key, url_key({page})) "
        f"WHEN {u} RLIKE '[%*]' THEN c._plain LIKE {like} "
        f"ELSE c._key = url_key({u}) END)"
    )


def _crawls_sql(fn: str) -> str:
    """Condition for the crawls searched: the named ones, else those whose windows
    overlap the time bounds, else the latest."""
    overlap = (
        "{0}.to_ts IS NOT NULL AND ({1}.from_ts IS NULL OR {0}.to_ts >= {1}.from_ts) "
        "AND ({1}.to_ts IS NULL OR {0}.from_ts <= {1}.to_ts)"
    )
    return (
        f"CASE WHEN {fn}.crawl_ids IS NOT NULL THEN array_contains({fn}.crawl_ids, c.crawl_id) "
        f"WHEN {fn}.crawl_id IS NOT NULL THEN c.crawl_id = {fn}.crawl_id "
        f"WHEN {fn}.from_ts IS NULL AND {fn}.to_ts IS NULL THEN c._windows IS NOT NULL "
        f"ELSE {overlap.format('c._window', fn)} "
        f"OR NOT exists(c._windows, w -> {overlap.format('w', fn)}) END"
    )


WB_RETURNS = (
    "line_id BIGINT, url STRING, timestamp TIMESTAMP, urlkey STRING, mimetype STRING, statuscode INT, "
    "digest STRING, length BIGINT, year INT, month INT"
)
CC_RETURNS = (
    "line_id BIGINT, url STRING, timestamp TIMESTAMP, urlkey STRING, mimetype STRING, statuscode INT, "
    "digest STRING, filename STRING, offset BIGINT, length BIGINT, crawl_id STRING"
)
RECORD_RETURNS = "http_version STRING, headers MAP<STRING, STRING>, body BINARY, error STRING"


def _names(columns: str, prefix: str = "") -> str:
    return ", ".join(prefix + c.split()[0] for c in columns.split(", "))


def _collapse_sql(fn: str) -> str:
    """Captures that stay: the first of a page in each period, or those whose field differs
    from the capture before.  A period only ranks rows, which tasks cut down before the shuffle."""
    part = (
        f"CASE WHEN {fn}.collapse = 'year' THEN 4 WHEN {fn}.collapse = 'month' THEN 6 WHEN {fn}.collapse = 'urlkey' THEN 0 "
        f"WHEN {fn}.collapse LIKE 'timestamp:%' THEN int(substr({fn}.collapse, 11)) "
        f"WHEN {fn}.collapse IS NULL OR {fn}.collapse IN ('digest', 'mimetype', 'statuscode', 'url', 'timestamp') THEN 14 "
        f"ELSE int(raise_error(concat('unknown collapse ', {fn}.collapse))) END"
    )
    value = f"CASE {fn}.collapse WHEN 'digest' THEN c.digest WHEN 'mimetype' THEN c.mimetype WHEN 'statuscode' THEN string(c.statuscode) WHEN 'url' THEN c.url END"
    page = "PARTITION BY c.urlkey{} ORDER BY c.timestamp, c.url, c.line_id"
    period = f", left(date_format(c.timestamp, 'yyyyMMddHHmmss'), {part})"
    return (
        f"row_number() OVER ({page.format(period)}) AS _in_period, "
        f"lag(struct({value} AS v)) OVER ({page.format('')}) AS _before, {value} AS _value"
    )


COLLAPSED = (
    "({0}.collapse IS NULL OR CASE WHEN {0}.collapse IN ('digest', 'mimetype', 'statuscode', 'url') "
    "THEN _before IS NULL OR NOT _before.v <=> _value ELSE _in_period = 1 END)"
)


def _register_views(spark: SparkSession, root: str) -> None:
    """What the functions read: both capture tables with their keys, and the payload stores."""
    keyed = lambda df: df.withColumns({"_key": url_key("url"), "_plain": comparable_url("url")}).withColumn("_site", F.substring_index("_key", ")", 1))
    replay = keyed(inputs.wb(spark, root, extra=["stamp"]))
    replay.withColumn("_path", fetch.replay_request_path()).createOrReplaceTempView("crawlframe_wb_captures")
    catalog = inputs.catalog(spark, root)
    # The latest crawl also carries all windows, to stand in where none overlaps.
    latest = catalog.agg(F.min_by("id", "position").alias("crawl_id"), F.collect_list(F.struct("from_ts", "to_ts")).alias("_windows"))
    windows = catalog.groupBy(F.col("id").alias("crawl_id")).agg(F.struct(F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts")).alias("_window"))
    crawls = windows.join(latest, "crawl_id", "left")
    keyed(inputs.cc(spark, root)).join(bounded_broadcast(crawls), "crawl_id", "left").createOrReplaceTempView("crawlframe_cc_captures")
    store = inputs.replay_store(spark, root)
    fetch.latest_snapshots(store).createOrReplaceTempView("crawlframe_replay_paths")
    store.select("snapshot_id", F.col("body").alias("stored")).createOrReplaceTempView("crawlframe_replay_bodies")
    inputs.warc_store(spark, root).select(F.col("filename").alias("_file"), F.col("byte_offset").alias("_at"), "content").createOrReplaceTempView("crawlframe_records")


def _register_helpers(spark: SparkSession) -> None:
    spark.udf.register("crawlframe_body", decoded_body)
    spark.udf.register("crawlframe_record", opened_record)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION url_key(u STRING) RETURNS STRING RETURN {_url_key_sql('u')}")
    spark.sql(
        r"""CREATE OR REPLACE TEMPORARY FUNCTION crawlframe_lines(block BINARY) RETURNS ARRAY<STRING> RETURN
            split(CASE WHEN is_valid_utf8(string(block)) THEN string(block) ELSE replace(make_valid_utf8(string(block)), '\uFFFD', '?') END, '\r\n|\n')"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION crawlframe_headers(block ARRAY<STRING>) RETURNS MAP<STRING, STRING> RETURN
           map_from_arrays(array_distinct(transform(filter(block, x -> instr(x, ': ') > 0), x -> substring_index(x, ': ', 1))),
             transform(array_distinct(transform(filter(block, x -> instr(x, ': ') > 0), x -> substring_index(x, ': ', 1))),
               n -> array_join(transform(filter(block, x -> instr(x, ': ') > 0 AND substring_index(x, ': ', 1) = n), x -> substr(x, instr(x, ': ') + 2)), ', ')))"""
    )


def register_capture_functions(spark: SparkSession, root: str) -> None:
    """Register ``url_key``, ``wayback_captures`` and ``crawl_captures`` over
    the capture tables of ``root`` (temporary, for this session).

    With ``payload => true`` the functions join the stored payloads to the rows that are
    left after filters, thinning, offset and cap; else ``body`` and the like are NULL and
    the stores aren't read."""
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(LARGEST_CAP))
    _register_views(spark, root)
    _register_helpers(spark)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION wayback_captures(
              url STRING DEFAULT NULL, from_ts TIMESTAMP DEFAULT NULL, to_ts TIMESTAMP DEFAULT NULL,
              statuscode INT DEFAULT NULL, mimetype STRING DEFAULT NULL, max_results BIGINT DEFAULT NULL,
              collapse STRING DEFAULT NULL, row_offset BIGINT DEFAULT 0, latest BOOLEAN DEFAULT false, payload BOOLEAN DEFAULT false)
            RETURNS TABLE ({WB_RETURNS}, rank BIGINT, body BINARY, error STRING)
            RETURN SELECT {_names(WB_RETURNS)}, _rn - wayback_captures.row_offset,
              CASE WHEN wayback_captures.payload THEN coalesce(crawlframe_body(stored), X'') END,
              CASE WHEN NOT wayback_captures.payload THEN NULL WHEN url = '' OR stamp = '' THEN '{fetch.MISSING_POINTER}'
                WHEN _snapshot_id IS NULL THEN concat('No stored response for ', _path) WHEN _http_status >= 400 THEN concat('HTTP ', _http_status) END
            FROM (SELECT * FROM (
                SELECT *, row_number() OVER (ORDER BY CASE WHEN wayback_captures.latest THEN -unix_micros(timestamp) END, urlkey, timestamp, url, line_id) AS _rn
                FROM (
                  SELECT {_names(WB_RETURNS, "c.")}, c.stamp, c._path, {_collapse_sql("wayback_captures")}
                  FROM crawlframe_wb_captures c
                  WHERE {_scope_sql("wayback_captures")}
                    AND (wayback_captures.from_ts IS NULL OR c.timestamp >= wayback_captures.from_ts)
                    AND (wayback_captures.to_ts IS NULL OR c.timestamp <= wayback_captures.to_ts)
                    AND (wayback_captures.statuscode IS NULL OR c.statuscode = wayback_captures.statuscode)
                    AND (wayback_captures.mimetype IS NULL OR c.mimetype = wayback_captures.mimetype))
                WHERE {COLLAPSED.format("wayback_captures")})
              WHERE (wayback_captures.row_offset <= 0 OR _rn > wayback_captures.row_offset)
                AND (max_results IS NULL OR _rn <= wayback_captures.row_offset + max_results)) s
            LEFT JOIN crawlframe_replay_paths p ON wayback_captures.payload AND p.request_path = s._path
            LEFT JOIN crawlframe_replay_bodies b ON wayback_captures.payload AND b.snapshot_id = p._snapshot_id AND p._http_status < 400"""
    )
    block = "CASE WHEN r.b > 0 THEN crawlframe_lines(substring(r.data, r.a + r.sep, r.b - r.a - r.sep)) END"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION crawl_captures(
              url STRING DEFAULT NULL, crawl_id STRING DEFAULT NULL, from_ts TIMESTAMP DEFAULT NULL,
              to_ts TIMESTAMP DEFAULT NULL, statuscode INT DEFAULT NULL, max_results BIGINT DEFAULT NULL,
              crawl_ids ARRAY<STRING> DEFAULT NULL, mimetype STRING DEFAULT NULL, payload BOOLEAN DEFAULT false)
            RETURNS TABLE ({CC_RETURNS}, {RECORD_RETURNS})
            RETURN SELECT {_names(CC_RETURNS)},
              CASE WHEN error IS NULL AND _ok THEN CASE WHEN startswith(_block[0], 'HTTP/') AND instr(_block[0], ' ') > 0 THEN substring_index(substr(_block[0], 6), ' ', 1) ELSE '' END END,
              CASE WHEN error IS NULL AND _ok THEN coalesce(crawlframe_headers(slice(_block, 2, size(_block))), map()) END,
              CASE WHEN error IS NULL AND _ok THEN _body END, error
            FROM (
              SELECT *, r.ok AS _ok, {block} AS _block, CASE WHEN r.b > 0 THEN substring(r.data, r.b + r.sep) ELSE X'' END AS _body,
                CASE WHEN NOT crawl_captures.payload THEN NULL WHEN filename = '' THEN 'Missing WARC filename' WHEN length <= 0 THEN 'Missing WARC record length'
                  WHEN _file IS NULL THEN concat('No stored record at ', filename, ':', offset) WHEN NOT r.ok THEN 'Record is not one complete gzip member' END AS error
              FROM (SELECT *, crawlframe_record(content) AS r FROM (
                  SELECT * FROM (
                    SELECT {_names(CC_RETURNS, "c.")}, row_number() OVER (ORDER BY c.urlkey, c.timestamp, c.url, c.line_id) AS _rn
                    FROM crawlframe_cc_captures c
                    WHERE {_scope_sql("crawl_captures")}
                      AND {_crawls_sql("crawl_captures")}
                      AND (crawl_captures.from_ts IS NULL OR c.timestamp >= crawl_captures.from_ts)
                      AND (crawl_captures.to_ts IS NULL OR c.timestamp <= crawl_captures.to_ts)
                      AND (crawl_captures.statuscode IS NULL OR c.statuscode = crawl_captures.statuscode)
                      AND (crawl_captures.mimetype IS NULL OR c.mimetype = crawl_captures.mimetype))
                  WHERE max_results IS NULL OR _rn <= max_results) s
                LEFT JOIN crawlframe_records w ON crawl_captures.payload AND w._file = s.filename AND w._at = s.offset))"""
    )


def sql_table_functions(spark: SparkSession, root: str) -> DataFrame:
    """Both table functions used from SQL in a CTE and a subquery: the first
    successful captures under a domain from the replay table, and the first
    captures of a site in the latest crawl."""
    register_capture_functions(spark, root)
    return spark.sql(
        """WITH history AS (
             SELECT * FROM wayback_captures(url => '%.example.com', statuscode => 200, max_results => 50))
           SELECT 'wb' AS archive, line_id, url, timestamp, CAST(NULL AS STRING) AS crawl_id FROM history
           UNION ALL
           SELECT 'cc', line_id, url, timestamp, crawl_id
           FROM (SELECT * FROM crawl_captures(url => 'example.org/%', max_results => 20))"""
    )


def sql_replay_history(spark: SparkSession, root: str) -> DataFrame:
    """Archived bodies of one page over time, from SQL: the first capture of each month,
    newest first, without the twelve newest."""
    register_capture_functions(spark, root)
    return spark.sql(
        """SELECT CAST(rank AS INT) AS rank, line_id, url, timestamp, body, error
           FROM wayback_captures(url => 'example.com', statuscode => 200, mimetype => 'text/html',
                                 collapse => 'timestamp:6', row_offset => 12, latest => true, payload => true)"""
    )


def sql_crawl_records(spark: SparkSession, root: str) -> DataFrame:
    """HTTP records of a domain from several crawls, from SQL: the two newest in the
    catalog by name, and those that a year's captures come from."""
    register_capture_functions(spark, root)
    newest = [r["id"] for r in inputs.catalog(spark, root).orderBy("position").limit(2).collect()]
    records = """SELECT '{}' AS selection, line_id, crawl_id, url, timestamp, http_version, headers['Content-Type'] AS content_type,
                        CAST(octet_length(body) AS BIGINT) AS body_size, error
                 FROM crawl_captures(url => '%.example.com', statuscode => 200, mimetype => 'text/html', payload => true, {})"""
    named = spark.sql(records.format("ids", "crawl_ids => :ids"), {"ids": F.array(*map(F.lit, newest))})
    year = "from_ts => TIMESTAMP '2024-01-01 00:00:00', to_ts => TIMESTAMP '2024-12-31 23:59:59'"
    return named.unionAll(spark.sql(records.format("range", year)))
