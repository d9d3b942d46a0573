"""Selection jobs: scopes, filters, thinning, ordering and unions over the
capture tables built from raw index lines.

Parameters default to an example lookup (the ``example.com`` family of
hosts); callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import url_key
from crawlframe.operators import crawls as crawl_ops
from crawlframe.operators import filters, scope, selection
from crawlframe.plans import inputs
from crawlframe.sources.cdx_json import CC_COLUMNS


def select_lazy_payload(spark: SparkSession, root: str, columns=("url", "timestamp", "statuscode")) -> DataFrame:
    """Chosen capture columns only.  No payload column is requested, so no
    replay response is read: the store is not part of the plan at all."""
    return inputs.wb(spark, root).select("line_id", *columns)


def with_year_month(spark: SparkSession, root: str) -> DataFrame:
    """UTC capture year and month of every crawl capture (the sentinel epoch
    gives 1970 and 1)."""
    cc = inputs.cc(spark, root).select("line_id", "url", "timestamp")
    return filters.with_year_month(cc)


def url_exact(spark: SparkSession, root: str, url: str = "example.com") -> DataFrame:
    """All captures of one page by canonical key."""
    return scope.url_exact(inputs.wb(spark, root), url)


def url_prefix(spark: SparkSession, root: str, prefix: str = "example.org/") -> DataFrame:
    """Captures of every page under a URL path prefix."""
    return scope.url_prefix(inputs.wb(spark, root), prefix)


def url_domain(spark: SparkSession, root: str, domain: str = "example.com") -> DataFrame:
    """Captures of a domain and all its subdomains."""
    return scope.url_domain(inputs.wb(spark, root), domain, subdomains=True)


def url_wildcard(spark: SparkSession, root: str, pattern: str = "%.test/docs/%") -> DataFrame:
    """Captures whose URL (no scheme, no fragment, lower case) matches a
    wildcard pattern."""
    return scope.url_wildcard(inputs.wb(spark, root), pattern)


def url_exclude(spark: SparkSession, root: str, like=("http://%", "%.pdf"), contains=("?",)) -> DataFrame:
    """Captures left after dropping raw URLs that match any exclusion."""
    return scope.url_exclude(inputs.wb(spark, root), like=list(like), contains=list(contains))


def url_regex(spark: SparkSession, root: str, regex: str = r"https://[^/]+/(news|blog)/.*") -> DataFrame:
    """Captures whose raw URL fully matches a regular expression."""
    return scope.url_regex(inputs.wb(spark, root), regex, full=True)


def urlkey_match(spark: SparkSession, root: str, pattern: str = "test,%)/docs/%") -> DataFrame:
    """Captures whose stored urlkey matches a LIKE pattern."""
    return scope.urlkey_match(inputs.wb(spark, root), pattern, kind="like")


def status_filter(spark: SparkSession, root: str, include=(200, 301, 302), exclude=(301,)) -> DataFrame:
    """Captures with a status in ``include`` and not in ``exclude``."""
    return filters.status_filter(inputs.wb(spark, root), include=include, exclude=exclude)


def mimetype_filter(spark: SparkSession, root: str, prefix: str = "text/", exclude=("text/css",)) -> DataFrame:
    """Captures whose content type starts with a prefix and is not excluded."""
    return filters.mimetype_filter(inputs.wb(spark, root), prefix=prefix, exclude=exclude)


def time_range(spark: SparkSession, root: str, start: str = "2015-01-01", end: str = "2020-01-01") -> DataFrame:
    """Captures with ``start <= timestamp < end`` (UTC)."""
    return filters.time_range(inputs.wb(spark, root), start, end)


def year_range(spark: SparkSession, root: str, first: int = 2016, last: int = 2019) -> DataFrame:
    """Captures of whole calendar years ``first`` to ``last``."""
    return filters.year_range(inputs.wb(spark, root), first, last)


def crawl_filter(spark: SparkSession, root: str, positions=(1, 2)) -> DataFrame:
    """Crawl captures of the crawls at the given catalog positions."""
    cat = inputs.catalog(spark, root)
    chosen = crawl_ops.crawls_at_positions(cat, positions)
    return crawl_ops.keep_crawls(inputs.cc(spark, root), chosen)


def latest_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Crawl captures of the default (first-listed) crawl."""
    return crawl_ops.latest_crawl(inputs.cc(spark, root), inputs.catalog(spark, root)).select(*CC_COLUMNS)


def distinct_on(spark: SparkSession, root: str, keys=("digest",)) -> DataFrame:
    """One capture per content digest, the first in index order."""
    return selection.distinct_on(inputs.wb(spark, root), list(keys))


def distinct_on_period(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """One capture per year and month over the whole table."""
    return selection.distinct_on_period(inputs.wb(spark, root), period)


def distinct_on_prefix(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """One capture per first ``n`` characters of the urlkey."""
    return selection.distinct_on_prefix(inputs.wb(spark, root), n)


def collapse_adjacent(spark: SparkSession, root: str, field: str = "digest") -> DataFrame:
    """Captures left after dropping unchanged content between neighbours of
    the same page."""
    bound = inputs.line_count(spark, root)
    return selection.collapse_adjacent(inputs.wb(spark, root), field, max_rows=bound)


def next_capture(spark: SparkSession, root: str) -> DataFrame:
    """Each capture with the time of the next capture of the same page."""
    wb = inputs.wb(spark, root).select("line_id", "urlkey", "timestamp", "url")
    bound = inputs.line_count(spark, root)
    return selection.next_capture(wb, max_rows=bound).select("line_id", "urlkey", "timestamp", "next_timestamp")


def first_captures(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` captures in index order, ranked."""
    return selection.first_captures(inputs.wb(spark, root), n)


def page_captures(spark: SparkSession, root: str, domain: str = "example.org", n: int = 20, offset: int = 50) -> DataFrame:
    """One page (``offset``, ``n``) of a domain's captures in index order."""
    wb = scope.url_domain(inputs.wb(spark, root), domain)
    return selection.page_captures(wb, n, offset)


def latest_captures(spark: SparkSession, root: str, url: str = "example.com", n: int = 10) -> DataFrame:
    """The ``n`` newest captures of one page, newest first."""
    return selection.latest_captures(scope.url_exact(inputs.wb(spark, root), url), n)


def top_captures(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The largest successful captures by reported length."""
    wb = filters.status_filter(inputs.wb(spark, root), include=[200])
    return selection.top_captures(wb, [F.col("length").desc(), F.col("line_id").asc()], n)


def per_crawl_quota(spark: SparkSession, root: str, positions=(0, 1, 2), n: int = 10) -> DataFrame:
    """A limit of ``n`` rows shared among the crawls at the given catalog
    positions, ``ceil(n / k)`` rows each at most."""
    cat = inputs.catalog(spark, root)
    chosen = crawl_ops.crawls_at_positions(cat, positions)
    cc = crawl_ops.keep_crawls(inputs.cc(spark, root), chosen)
    return crawl_ops.per_crawl_quota(cc, n, k=len(positions))


def union_crawls(spark: SparkSession, root: str, positions=(0, 1)) -> DataFrame:
    """Captures of several crawls stacked, duplicates kept.

    One scan with a semi-join on the chosen crawl ids reads the capture
    table once instead of once per crawl."""
    cat = inputs.catalog(spark, root)
    chosen = crawl_ops.crawls_at_positions(cat, positions)
    return crawl_ops.keep_crawls(inputs.cc(spark, root), chosen).select(*CC_COLUMNS)


def union_archives(spark: SparkSession, root: str) -> DataFrame:
    """Captures of both archives in one table of shared columns."""
    shared = ["line_id", "url", "timestamp", "mimetype", "statuscode", "digest", "length"]
    wb = inputs.wb(spark, root).select(F.lit("wb").alias("archive"), *shared)
    cc = inputs.cc(spark, root).select(F.lit("cc").alias("archive"), *shared)
    return wb.unionByName(cc)


def capture_pairs(spark: SparkSession, root: str, domain: str = "example.com", n: int = 5) -> DataFrame:
    """Every pair of the first ``n`` captures of a site from each archive.

    Both sides are limited to ``n`` rows before the pairing, so the cross
    product is bounded by ``n * n`` rows whatever the table sizes."""
    site = scope.domain_key(domain)
    wb = inputs.wb(spark, root)
    cc = inputs.cc(spark, root)
    a = selection.first_captures(wb.where(url_key("url").startswith(site + ")")), n)
    b = selection.first_captures(cc.where(F.col("urlkey").startswith(site + ")")), n)
    a = a.select(F.col("line_id").alias("a_line_id"), F.col("timestamp").alias("a_timestamp"))
    b = b.select(
        F.col("line_id").alias("b_line_id"), F.col("timestamp").alias("b_timestamp"), F.col("crawl_id").alias("b_crawl_id")
    )
    return a.crossJoin(F.broadcast(b))


def crawls_for_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Crawls overlapping the time range of each lookup that names no crawl
    but has a time bound, falling back to the latest crawl."""
    lk = inputs.lookups(spark, root).where(
        F.col("crawl_ids").isNull() & (F.col("from_ts").isNotNull() | F.col("to_ts").isNotNull())
    )
    lk = lk.select("lookup_id", F.col("from_ts").cast("timestamp").alias("from_ts"), F.col("to_ts").cast("timestamp").alias("to_ts"))
    return crawl_ops.crawls_for_ranges(lk, inputs.catalog(spark, root))



# Reference SQL (DuckDB dialect) for the jobs above, as independent checks.
_WB = "WITH wb AS (" + inputs.WB_KEYED_SQL + ") "
_CC = "cc AS (" + inputs.CC_KEYED_SQL + "), cat AS (" + inputs.CATALOG_SQL + ") "
_WBC = "line_id, url, \"timestamp\", urlkey, mimetype, statuscode, digest, length, year, month"
_CCC = "line_id, url, \"timestamp\", urlkey, mimetype, statuscode, digest, filename, \"offset\", length, crawl_id"
_ORDER = "urlkey, \"timestamp\", url, line_id"

LAZY_COLUMNS_SQL = _WB + "SELECT line_id, url, \"timestamp\", statuscode FROM wb"
CC_YEAR_MONTH_SQL = (
    "WITH " + _CC + "SELECT line_id, url, \"timestamp\", year(\"timestamp\") AS year, month(\"timestamp\") AS month FROM cc"
)
EXACT_PAGE_SQL = _WB + "SELECT " + _WBC + " FROM wb WHERE computed_key = 'com,example)/'"
PATH_PREFIX_SQL = _WB + "SELECT " + _WBC + " FROM wb WHERE starts_with(computed_key, 'org,example)/')"
DOMAIN_SQL = (
    _WB + "SELECT " + _WBC + " FROM wb WHERE starts_with(computed_key, 'com,example)') "
    "OR starts_with(computed_key, 'com,example,')"
)
WILDCARD_SQL = (
    _WB + "SELECT " + _WBC + " FROM wb WHERE regexp_replace(regexp_replace(lower(url), "
    "'^[a-z][a-z0-9+.\\-]*://', ''), '#.*$', '') LIKE '%.test/docs/%'"
)
EXCLUSIONS_SQL = (
    _WB + "SELECT " + _WBC + " FROM wb WHERE NOT (url LIKE 'http://%' OR contains(url, '?') OR url LIKE '%.pdf')"
)
FULL_REGEX_SQL = _WB + "SELECT " + _WBC + " FROM wb WHERE regexp_full_match(url, 'https://[^/]+/(news|blog)/.*')"
URLKEY_LIKE_SQL = _WB + "SELECT " + _WBC + " FROM wb WHERE urlkey LIKE 'test,%)/docs/%'"
STATUS_SQL = _WB + "SELECT " + _WBC + " FROM wb WHERE statuscode IN (200, 301, 302) AND statuscode NOT IN (301)"
MIMETYPE_SQL = _WB + "SELECT " + _WBC + " FROM wb WHERE starts_with(mimetype, 'text/') AND mimetype <> 'text/css'"
TIME_RANGE_SQL = (
    _WB + "SELECT " + _WBC + " FROM wb WHERE \"timestamp\" >= TIMESTAMP '2015-01-01 00:00:00' "
    "AND \"timestamp\" < TIMESTAMP '2020-01-01 00:00:00'"
)
YEAR_RANGE_SQL = (
    _WB + "SELECT " + _WBC + " FROM wb WHERE \"timestamp\" >= TIMESTAMP '2016-01-01 00:00:00' "
    "AND \"timestamp\" < TIMESTAMP '2020-01-01 00:00:00'"
)
NAMED_CRAWLS_SQL = (
    "WITH " + _CC + "SELECT " + _CCC + " FROM cc WHERE crawl_id IN (SELECT id FROM cat WHERE position IN (1, 2))"
)
LATEST_CRAWL_SQL = (
    "WITH " + _CC + "SELECT " + _CCC + " FROM cc WHERE crawl_id = (SELECT id FROM cat ORDER BY position LIMIT 1)"
)
FIRST_PER_DIGEST_SQL = (
    _WB + "SELECT " + _WBC + " FROM (SELECT *, row_number() OVER (PARTITION BY digest ORDER BY " + _ORDER
    + ") AS rn FROM wb) WHERE rn = 1"
)
FIRST_PER_MONTH_SQL = (
    _WB + "SELECT " + _WBC + " FROM (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY " + _ORDER
    + ") AS rn FROM wb) WHERE rn = 1"
)
FIRST_PER_KEY_PREFIX_SQL = (
    _WB + "SELECT " + _WBC + ", p AS urlkey_prefix FROM (SELECT *, substr(urlkey, 1, 12) AS p, row_number() OVER "
    "(PARTITION BY substr(urlkey, 1, 12) ORDER BY " + _ORDER + ") AS rn FROM wb) WHERE rn = 1"
)
CONTENT_CHANGES_SQL = (
    _WB + "SELECT " + _WBC + " FROM (SELECT *, lag(digest) OVER (PARTITION BY urlkey ORDER BY \"timestamp\", url, line_id) AS pd, "
    "row_number() OVER (PARTITION BY urlkey ORDER BY \"timestamp\", url, line_id) AS rn FROM wb) "
    "WHERE rn = 1 OR digest IS DISTINCT FROM pd"
)
NEXT_CAPTURE_SQL = (
    _WB + "SELECT line_id, urlkey, \"timestamp\", lead(\"timestamp\") OVER (PARTITION BY urlkey ORDER BY "
    "\"timestamp\", url, line_id) AS next_timestamp FROM wb"
)
FIRST_N_SQL = (
    _WB + "SELECT " + _WBC + ", CAST(row_number() OVER (ORDER BY " + _ORDER + ") AS INTEGER) AS rank FROM wb "
    "ORDER BY " + _ORDER + " LIMIT 100"
)
DOMAIN_PAGE_SQL = (
    _WB + "SELECT * FROM (SELECT " + _WBC + ", CAST(row_number() OVER (ORDER BY " + _ORDER + ") AS INTEGER) AS rank FROM wb "
    "WHERE starts_with(computed_key, 'org,example)') OR starts_with(computed_key, 'org,example,')) WHERE rank BETWEEN 51 AND 70"
)
NEWEST_OF_PAGE_SQL = (
    _WB + "SELECT * FROM (SELECT " + _WBC + ", CAST(row_number() OVER (ORDER BY \"timestamp\" DESC, urlkey, url, line_id) AS INTEGER) "
    "AS rank FROM wb WHERE computed_key = 'com,example)/') WHERE rank <= 10"
)
LARGEST_SQL = (
    _WB + "SELECT * FROM (SELECT " + _WBC + ", CAST(row_number() OVER (ORDER BY length DESC, line_id) AS INTEGER) AS rank "
    "FROM wb WHERE statuscode = 200) WHERE rank <= 50"
)
CRAWL_QUOTA_SQL = (
    "WITH " + _CC + ", ranked AS (SELECT " + _CCC + ", CAST(row_number() OVER (PARTITION BY crawl_id ORDER BY " + _ORDER
    + ") AS INTEGER) AS rank FROM cc WHERE crawl_id IN (SELECT id FROM cat WHERE position IN (0, 1, 2))) "
    "SELECT * FROM ranked WHERE rank <= 4 ORDER BY rank, crawl_id LIMIT 10"
)
TWO_CRAWLS_SQL = (
    "WITH " + _CC + "SELECT " + _CCC + " FROM cc WHERE crawl_id IN (SELECT id FROM cat WHERE position IN (0, 1))"
)
BOTH_ARCHIVES_SQL = (
    "WITH wb AS (" + inputs.WB_CAPTURES_SQL + "), " + _CC + "SELECT 'wb' AS archive, line_id, url, \"timestamp\", mimetype, "
    "statuscode, digest, length FROM wb UNION ALL SELECT 'cc', line_id, url, \"timestamp\", mimetype, statuscode, digest, length FROM cc"
)
PAIRS_SQL = (
    "WITH wb AS (" + inputs.WB_KEYED_SQL + "), " + _CC + ", a AS (SELECT line_id, \"timestamp\" FROM wb WHERE "
    "starts_with(computed_key, 'com,example)') ORDER BY " + _ORDER + " LIMIT 5), b AS (SELECT line_id, \"timestamp\", crawl_id "
    "FROM cc WHERE starts_with(urlkey, 'com,example)') ORDER BY " + _ORDER + " LIMIT 5) "
    "SELECT a.line_id AS a_line_id, a.\"timestamp\" AS a_timestamp, b.line_id AS b_line_id, b.\"timestamp\" AS b_timestamp, "
    "b.crawl_id AS b_crawl_id FROM a CROSS JOIN b"
)
RANGE_CRAWLS_SQL = (
    "WITH cat AS (" + inputs.CATALOG_SQL + "), r AS (SELECT lookup_id, from_ts, to_ts FROM lookups WHERE crawl_ids IS NULL "
    "AND (from_ts IS NOT NULL OR to_ts IS NOT NULL)), m AS (SELECT r.lookup_id, cat.id AS crawl_id FROM r JOIN cat ON "
    "cat.to_ts IS NOT NULL AND (r.from_ts IS NULL OR cat.to_ts >= r.from_ts) AND (r.to_ts IS NULL OR cat.from_ts <= r.to_ts)) "
    "SELECT lookup_id, crawl_id, false AS fallback FROM m UNION ALL SELECT lookup_id, (SELECT id FROM cat ORDER BY position LIMIT 1), "
    "true FROM r WHERE lookup_id NOT IN (SELECT lookup_id FROM m)"
)
