"""Reports over the capture tables: counts, sizes, distinct values, page
histories, site-level summaries and crawl-to-crawl comparisons.

Aggregations group on small keys and combine map-side, so a hot site or page
is pre-aggregated in every task before the shuffle.  Per-page sequences
(gaps, content changes) use the skew-safe neighbour operators of
:mod:`crawlframe.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.functions.stamps import epoch, is_sentinel
from crawlframe.functions.text import status_class
from crawlframe.functions.urls import host_of_url, site_of_key
from crawlframe.operators import selection
from crawlframe.operators.sequence import with_last_seen, with_previous
from crawlframe.plans import inputs
from crawlframe.sources.catalog import bounded_broadcast

PAGE_ORDER = ["timestamp", "url", "line_id"]


def capture_counts(spark: SparkSession, root: str) -> DataFrame:
    """Captures by year and HTTP status (rows, not distinct pages)."""
    wb = inputs.wb(spark, root)
    return wb.groupBy("year", "statuscode").agg(F.count(F.lit(1)).alias("captures"))


def distinct_values(spark: SparkSession, root: str, column: str = "mimetype") -> DataFrame:
    """Distinct values of one capture column, compared exactly."""
    return inputs.wb(spark, root).select(column).distinct()


def distinct_domains(spark: SparkSession, root: str, tld: str = "test") -> DataFrame:
    """Distinct host names captured under one top-level domain."""
    hosts = inputs.wb(spark, root).select(host_of_url("url").alias("host"))
    return hosts.where(F.col("host").endswith("." + tld)).distinct()


def capture_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each capture labelled with its status class, URL tail, day and size."""
    wb = inputs.wb(spark, root)
    tail = F.when(F.length("url") > 8, F.expr("substring(url, 9)")).otherwise(F.lit(""))
    return wb.select(
        "line_id",
        status_class("statuscode").alias("status_class"),
        tail.alias("url_tail"),
        F.date_format("timestamp", "yyyy-MM-dd").alias("day"),
        "length",
    )


def host_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Captures and distinct pages per site and year."""
    wb = inputs.wb(spark, root).withColumn("site", site_of_key("urlkey"))
    return wb.groupBy("site", "year").agg(
        F.count(F.lit(1)).alias("captures"), F.countDistinct("urlkey").alias("pages")
    )


def content_versions_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Per page: captures, distinct contents and content changes between
    consecutive captures."""
    wb = inputs.wb(spark, root).select("line_id", "urlkey", "timestamp", "url", "digest")
    bound = inputs.line_count(spark, root)
    seq = with_previous(
        wb.withColumn("_row", F.lit(True)), ["urlkey"], PAGE_ORDER, ["digest", "_row"], prefix="p_", max_rows=bound
    )
    changed = F.col("p__row").isNotNull() & ~F.col("digest").eqNullSafe(F.col("p_digest"))
    return seq.groupBy("urlkey").agg(
        F.count(F.lit(1)).alias("captures"),
        F.countDistinct("digest").alias("versions"),
        F.sum(changed.cast("long")).alias("changes"),
    )


def capture_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per page with two or more dated captures: count, shortest, longest and
    mean gap in seconds between consecutive captures."""
    wb = inputs.wb(spark, root).where(F.col("timestamp") != epoch())
    wb = wb.select("line_id", "urlkey", "timestamp", "url")
    seq = with_previous(wb, ["urlkey"], PAGE_ORDER, ["timestamp"], prefix="p_", max_rows=inputs.line_count(spark, root))
    gaps = seq.where(F.col("p_timestamp").isNotNull()).select(
        "urlkey", (F.unix_seconds("timestamp") - F.unix_seconds("p_timestamp")).alias("gap")
    )
    return gaps.groupBy("urlkey").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("min_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.avg("gap").alias("mean_gap_s"),
    )


def url_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last dated capture, captures and raw URL variants per page."""
    wb = inputs.wb(spark, root).where(F.col("timestamp") != epoch())
    return wb.groupBy("urlkey").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"),
        F.countDistinct("url").alias("urls"),
    )


def _content_captures(spark: SparkSession, root: str) -> DataFrame:
    wb = inputs.wb(spark, root)
    return wb.where((F.col("digest") != "") & (F.col("mimetype") != "warc/revisit"))


def shared_content_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests seen under two or more pages, with pages, captures and the
    first time seen."""
    wb = _content_captures(spark, root)
    agg = wb.groupBy("digest").agg(
        F.countDistinct("urlkey").alias("n_pages"),
        F.count(F.lit(1)).alias("captures"),
        F.min("timestamp").alias("first_seen"),
    )
    return agg.where(F.col("n_pages") >= 2)


def mimetype_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each normalised content type among a year's captures."""
    wb = inputs.wb(spark, root).where(F.col("year").isNotNull())
    typed = wb.select("year", F.trim(F.substring_index(F.lower("mimetype"), ";", 1)).alias("type"))
    counts = typed.groupBy("year", "type").agg(F.count(F.lit(1)).alias("captures"))
    totals = counts.groupBy("year").agg(F.sum("captures").alias("_total"))
    # One row per (year, type) joined with one row per year: both sides are
    # already aggregated, so the join moves only small tables.
    return counts.join(totals, "year").select(
        "year", "type", "captures", (F.col("captures") / F.col("_total")).alias("share")
    )


def top_sites(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` sites with the most captures, ranked."""
    wb = inputs.wb(spark, root)
    counts = wb.groupBy(site_of_key("urlkey").alias("site")).agg(F.count(F.lit(1)).alias("captures"))
    order = [F.col("captures").desc(), F.col("site").asc()]
    return selection.top_captures(counts, order, n).select("site", "captures", "rank")


def revisit_originals(spark: SparkSession, root: str) -> DataFrame:
    """For each revisit, the latest earlier non-revisit capture of the same
    page with the same digest.

    Revisits and candidates are interleaved per ``(urlkey, digest)`` in time
    order (revisits first at equal times, so only strictly earlier candidates
    count) and the last candidate seen is carried forward with the skew-safe
    :func:`with_last_seen`."""
    wb = inputs.wb(spark, root).select("line_id", "urlkey", "digest", "timestamp", "mimetype")
    is_revisit = F.col("mimetype") == "warc/revisit"
    staged = wb.withColumn("_kind", F.when(is_revisit, 0).otherwise(1))
    candidate = F.when(~is_revisit, F.struct(F.col("timestamp").alias("ts"), F.col("line_id").alias("id")))
    seq = with_last_seen(
        staged, ["urlkey", "digest"], ["timestamp", "_kind", "line_id"], candidate, "_orig",
        max_rows=inputs.line_count(spark, root),
    )
    return seq.where(is_revisit).select(
        "line_id",
        F.col("_orig.id").alias("original_line_id"),
        F.col("_orig.ts").alias("original_timestamp"),
    )


def archive_coverage_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per site: captures and pages in each archive and pages held by both.

    Both archives are reduced to one row per ``(site, urlkey)`` before they
    meet, so the full outer join moves page-level rows, not captures."""
    wb = inputs.wb(spark, root).groupBy("urlkey").agg(F.count(F.lit(1)).alias("wb_n"))
    cc = inputs.cc(spark, root).groupBy("urlkey").agg(F.count(F.lit(1)).alias("cc_n"))
    pages = wb.join(cc, "urlkey", "full_outer").withColumn("site", site_of_key("urlkey"))
    return pages.groupBy("site").agg(
        F.coalesce(F.sum("wb_n"), F.lit(0)).cast("long").alias("wb_captures"),
        F.coalesce(F.sum("cc_n"), F.lit(0)).cast("long").alias("cc_captures"),
        F.count("wb_n").alias("wb_pages"),
        F.count("cc_n").alias("cc_pages"),
        F.count(F.when(F.col("wb_n").isNotNull() & F.col("cc_n").isNotNull(), 1)).alias("both_pages"),
    )


def status_class_by_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Crawl captures by crawl and status class."""
    cc = inputs.cc(spark, root)
    return cc.groupBy("crawl_id", status_class("statuscode").alias("status_class")).agg(
        F.count(F.lit(1)).alias("captures")
    )


def site_storage_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Records and compressed bytes stored per crawl and site."""
    cc = inputs.cc(spark, root)
    return cc.groupBy("crawl_id", site_of_key("urlkey").alias("site")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("length").cast("long").alias("bytes")
    )


def approx_pages_by_crawl(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pages per crawl (HyperLogLog++, relative standard
    deviation ``rsd``), without an exact distinct count."""
    cc = inputs.cc(spark, root)
    return cc.groupBy("crawl_id").agg(
        F.approx_count_distinct("urlkey", rsd).cast("double").alias("pages_est")
    )


def body_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of reported length per crawl
    (successful captures), with exact row counts."""
    cc = inputs.cc(spark, root).where(F.col("statuscode") == 200)
    return cc.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("length", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("length", 0.9, accuracy).cast("long").alias("p90"),
    )


def language_mix_by_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Successful HTML captures per crawl by primary reported language."""
    cc = inputs.cc(spark, root, extra=["languages", "json_mime", "json_status"])
    html = cc.where((F.col("json_mime") == "text/html") & (F.col("json_status") == "200"))
    first = F.trim(F.substring_index(F.coalesce(F.col("languages"), F.lit("")), ",", 1))
    lang = F.when(first == "", F.lit("(none)")).otherwise(first)
    return html.groupBy("crawl_id", lang.alias("language")).agg(F.count(F.lit(1)).alias("captures"))


def crawl_window_check(spark: SparkSession, root: str) -> DataFrame:
    """Crawl captures whose time lies outside their crawl's window, or whose
    crawl is not in the catalog."""
    cc = inputs.cc(spark, root).select("line_id", "crawl_id", "timestamp")
    cat = inputs.catalog(spark, root).select(
        F.col("id").alias("crawl_id"), "from_ts", "to_ts", F.lit(True).alias("_known")
    )
    joined = cc.join(bounded_broadcast(cat.dropDuplicates(["crawl_id"])), "crawl_id", "left")
    problem = (
        F.when(F.col("_known").isNull(), "unknown_crawl")
        .when(F.col("timestamp") < F.col("from_ts"), "before")
        .when(F.col("to_ts").isNotNull() & (F.col("timestamp") > F.col("to_ts")), "after")
    )
    return joined.select("line_id", "crawl_id", "timestamp", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def _crawl_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Catalog crawls numbered ``seq`` by ``(from_ts, position)``.  The
    catalog is small, so this window runs on one bounded partition."""
    cat = inputs.catalog(spark, root).dropDuplicates(["id"])
    w = Window.orderBy(F.col("from_ts").asc_nulls_first(), F.col("position"))
    return cat.select(F.col("id").alias("crawl_id"), F.row_number().over(w).alias("seq"))


def crawl_host_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: sites captured, sites new since the previous crawl and
    sites that disappeared (crawls with captures, in catalog time order)."""
    cc = inputs.cc(spark, root).select("crawl_id", site_of_key("urlkey").alias("site"))
    sites = cc.where(F.col("site") != "").distinct()
    seqs = _crawl_sequence(spark, root)
    present = seqs.join(cc.select("crawl_id").distinct(), "crawl_id", "left_semi")
    w = Window.orderBy("seq")
    ordered = present.select("crawl_id", "seq", F.lag("crawl_id").over(w).alias("prev_crawl"))
    ordered = bounded_broadcast(ordered)
    cur = sites.join(ordered, "crawl_id")
    prev_sites = sites.select(F.col("crawl_id").alias("prev_crawl"), F.col("site").alias("_ps"), F.lit(True).alias("_in_prev"))
    # Sites of this crawl, marked when also present in the previous crawl.
    marked = cur.join(prev_sites, (cur["prev_crawl"] == prev_sites["prev_crawl"]) & (cur["site"] == prev_sites["_ps"]), "left")
    counts = marked.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count(F.when(F.col("_in_prev").isNull(), 1)).alias("new_sites"),
        F.count(F.when(F.col("_in_prev").isNotNull(), 1)).alias("_kept"),
    )
    prev_totals = sites.groupBy(F.col("crawl_id").alias("prev_crawl")).agg(F.count(F.lit(1)).alias("_prev_sites"))
    # A crawl whose captures name no site has a row too.
    out = ordered.join(counts, "crawl_id", "left").join(prev_totals, "prev_crawl", "left").fillna(0, ["sites", "new_sites", "_kept", "_prev_sites"])
    lost = F.when(F.col("prev_crawl").isNull(), F.lit(0)).otherwise(F.col("_prev_sites") - F.col("_kept"))
    return out.select("crawl_id", "sites", "new_sites", lost.cast("long").alias("lost_sites"))


def page_changes_between_dates(spark: SparkSession, root: str, old: str = "2020-01-01 00:00:00", new: str = "2024-01-01 00:00:00") -> DataFrame:
    """Pages added, removed, changed or left the same between two dates.

    A page's last capture up to a date decides whether it exists then.  Only captures
    that show the page (status 200, or a revisit) or show that it is gone (404, 410)
    count; redirects and server errors say nothing about it."""
    wb = inputs.wb(spark, root).where(~is_sentinel("timestamp") & (F.col("timestamp") <= F.to_timestamp(F.lit(new))))
    shown = (F.col("statuscode") == 200) | (F.col("mimetype") == "warc/revisit")
    telling = wb.withColumn("shown", shown).where(F.col("shown") | F.col("statuscode").isin(404, 410))
    order = F.struct(*PAGE_ORDER)
    capture = F.struct("shown", "digest", "line_id")
    last = telling.groupBy("urlkey").agg(
        F.max_by(capture, F.when(F.col("timestamp") <= F.to_timestamp(F.lit(old)), order)).alias("old"), F.max_by(capture, order).alias("new")
    )
    last = last.select("urlkey", *[F.when(F.col(c)["shown"], F.col(c)).alias(c) for c in ("old", "new")])
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old.digest") != F.col("new.digest"), "changed").otherwise("same")
    )
    return last.where("old IS NOT NULL OR new IS NOT NULL").select(
        "urlkey", change.alias("change"), F.col("old.line_id").alias("old_line_id"), F.col("new.line_id").alias("new_line_id")
    )


def crawl_content_novelty(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: captures, distinct digests, digests never seen in an
    earlier crawl (catalog time order) and their share."""
    cc = inputs.cc(spark, root).where(F.col("digest") != "").select("crawl_id", "digest")
    seqs = _crawl_sequence(spark, root)
    tagged = cc.join(bounded_broadcast(seqs), "crawl_id")
    captures = tagged.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("captures"))
    per_crawl = tagged.select("crawl_id", "seq", "digest").distinct()
    first_seq = per_crawl.groupBy("digest").agg(F.min("seq").alias("_first"))
    flagged = per_crawl.join(first_seq, "digest")
    digests = flagged.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("digests"),
        F.count(F.when(F.col("seq") == F.col("_first"), 1)).alias("new_digests"),
    )
    return captures.join(digests, "crawl_id").select(
        "crawl_id", "captures", "digests", "new_digests",
        (F.col("new_digests") / F.col("digests")).alias("new_share"),
    )


def urlkey_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Captures whose stored urlkey differs from the key computed from the URL."""
    from crawlframe.functions.urls import url_key

    wb = inputs.wb(spark, root).select("line_id", "url", "urlkey", url_key("url").alias("computed"))
    return wb.where(F.col("computed") != F.col("urlkey"))


# Reference SQL (DuckDB dialect) for the reports above, as independent checks.
_WB = "WITH wb AS (" + inputs.WB_KEYED_SQL + ") "
_CC = "cc AS (" + inputs.CC_KEYED_SQL + "), cat AS (" + inputs.CATALOG_SQL + ") "
_STATUS_CLASS = (
    "CASE WHEN statuscode >= 100 AND statuscode < 600 THEN CAST(statuscode // 100 AS VARCHAR) || 'xx' ELSE 'none' END"
)
_PAGE_W = "OVER (PARTITION BY urlkey ORDER BY \"timestamp\", url, line_id)"

CAPTURE_COUNTS_SQL = _WB + "SELECT year, statuscode, count(*) AS captures FROM wb GROUP BY year, statuscode"
DISTINCT_MIMETYPES_SQL = _WB + "SELECT DISTINCT mimetype FROM wb"
TEST_HOSTS_SQL = (
    _WB + "SELECT DISTINCT host FROM (SELECT regexp_extract(regexp_replace(regexp_extract(regexp_extract(lower(url), "
    "'^(?:[^:/?#]*://)?(.*)$', 1), '^([^/?#]*)', 1), '^.*@', ''), '^([^:]*)', 1) AS host FROM wb) WHERE host LIKE '%.test'"
)
LABELS_SQL = (
    _WB + "SELECT line_id, " + _STATUS_CLASS + " AS status_class, CASE WHEN length(url) > 8 THEN substr(url, 9) ELSE '' END "
    "AS url_tail, strftime(\"timestamp\", '%Y-%m-%d') AS day, length FROM wb"
)
SITE_YEAR_SQL = (
    _WB + "SELECT split_part(urlkey, ')', 1) AS site, year, count(*) AS captures, count(DISTINCT urlkey) AS pages "
    "FROM wb GROUP BY 1, 2"
)
PAGE_VERSIONS_SQL = (
    _WB + "SELECT urlkey, count(*) AS captures, count(DISTINCT digest) AS versions, "
    "CAST(sum(CASE WHEN rn > 1 AND digest IS DISTINCT FROM pd THEN 1 ELSE 0 END) AS BIGINT) AS changes FROM "
    "(SELECT urlkey, digest, lag(digest) " + _PAGE_W + " AS pd, row_number() " + _PAGE_W + " AS rn FROM wb) GROUP BY urlkey"
)
GAPS_SQL = (
    _WB + "SELECT urlkey, count(*) AS gaps, min(g) AS min_gap_s, max(g) AS max_gap_s, avg(g) AS mean_gap_s FROM "
    "(SELECT urlkey, epoch(\"timestamp\") - epoch(lag(\"timestamp\") " + _PAGE_W + ") AS g FROM wb "
    "WHERE \"timestamp\" <> TIMESTAMP '1970-01-01 00:00:00') WHERE g IS NOT NULL GROUP BY urlkey"
)
FIRST_LAST_SQL = (
    _WB + "SELECT urlkey, min(\"timestamp\") AS first_seen, max(\"timestamp\") AS last_seen, count(*) AS captures, "
    "count(DISTINCT url) AS urls FROM wb WHERE \"timestamp\" <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY urlkey"
)
SHARED_DIGESTS_SQL = (
    _WB + "SELECT digest, count(DISTINCT urlkey) AS n_pages, count(*) AS captures, min(\"timestamp\") AS first_seen FROM wb "
    "WHERE digest <> '' AND mimetype <> 'warc/revisit' GROUP BY digest HAVING count(DISTINCT urlkey) >= 2"
)
TYPE_SHARE_SQL = (
    _WB + "SELECT year, type, count(*) AS captures, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share FROM "
    "(SELECT year, trim(split_part(lower(mimetype), ';', 1)) AS type FROM wb WHERE year IS NOT NULL) GROUP BY year, type"
)
TOP_SITES_SQL = (
    _WB + "SELECT site, captures, CAST(rank AS INTEGER) AS rank FROM (SELECT site, captures, row_number() OVER "
    "(ORDER BY captures DESC, site) AS rank FROM (SELECT split_part(urlkey, ')', 1) AS site, count(*) AS captures FROM wb "
    "GROUP BY 1)) WHERE rank <= 20"
)
REVISIT_SQL = (
    _WB + "SELECT r.line_id, arg_max(c.line_id, (c.\"timestamp\", c.line_id)) AS original_line_id, "
    "max(c.\"timestamp\") AS original_timestamp FROM wb r LEFT JOIN wb c ON c.urlkey = r.urlkey AND c.digest = r.digest "
    "AND c.mimetype <> 'warc/revisit' AND c.\"timestamp\" < r.\"timestamp\" WHERE r.mimetype = 'warc/revisit' GROUP BY r.line_id"
)
COVERAGE_SQL = (
    "WITH wb AS (" + inputs.WB_CAPTURES_SQL + "), " + _CC + ", w AS (SELECT urlkey, count(*) AS n FROM wb GROUP BY 1), "
    "c AS (SELECT urlkey, count(*) AS n FROM cc GROUP BY 1), p AS (SELECT coalesce(w.urlkey, c.urlkey) AS urlkey, w.n AS wn, "
    "c.n AS cn FROM w FULL OUTER JOIN c ON w.urlkey = c.urlkey) SELECT split_part(urlkey, ')', 1) AS site, "
    "CAST(coalesce(sum(wn), 0) AS BIGINT) AS wb_captures, CAST(coalesce(sum(cn), 0) AS BIGINT) AS cc_captures, "
    "count(wn) AS wb_pages, count(cn) AS cc_pages, count(CASE WHEN wn IS NOT NULL AND cn IS NOT NULL THEN 1 END) AS both_pages "
    "FROM p GROUP BY 1"
)
CRAWL_STATUS_SQL = (
    "WITH " + _CC + "SELECT crawl_id, " + _STATUS_CLASS + " AS status_class, count(*) AS captures FROM cc GROUP BY 1, 2"
)
FOOTPRINT_SQL = (
    "WITH " + _CC + "SELECT crawl_id, split_part(urlkey, ')', 1) AS site, count(*) AS records, "
    "CAST(sum(length) AS BIGINT) AS bytes FROM cc GROUP BY 1, 2"
)
LANGUAGES_SQL = (
    "WITH " + _CC + "SELECT crawl_id, CASE WHEN trim(split_part(coalesce(languages, ''), ',', 1)) = '' THEN '(none)' "
    "ELSE trim(split_part(languages, ',', 1)) END AS language, count(*) AS captures FROM cc "
    "WHERE json_mime = 'text/html' AND json_status = '200' GROUP BY 1, 2"
)
OUT_OF_WINDOW_SQL = (
    "WITH " + _CC + "SELECT cc.line_id, cc.crawl_id, cc.\"timestamp\", CASE WHEN cat.id IS NULL THEN 'unknown_crawl' "
    "WHEN cc.\"timestamp\" < cat.from_ts THEN 'before' ELSE 'after' END AS problem FROM cc LEFT JOIN cat ON cat.id = cc.crawl_id "
    "WHERE cat.id IS NULL OR cc.\"timestamp\" < cat.from_ts OR (cat.to_ts IS NOT NULL AND cc.\"timestamp\" > cat.to_ts)"
)
NOVELTY_SQL = (
    "WITH " + _CC + ", seqs AS (SELECT id AS crawl_id, row_number() OVER (ORDER BY from_ts NULLS FIRST, position) AS seq "
    "FROM cat), t AS (SELECT cc.crawl_id, seq, digest FROM cc JOIN seqs USING (crawl_id) WHERE digest <> ''), "
    "f AS (SELECT digest, min(seq) AS s0 FROM t GROUP BY 1) SELECT crawl_id, count(*) AS captures, "
    "count(DISTINCT t.digest) AS digests, count(DISTINCT CASE WHEN seq = s0 THEN t.digest END) AS new_digests, "
    "count(DISTINCT CASE WHEN seq = s0 THEN t.digest END) / count(DISTINCT t.digest) AS new_share "
    "FROM t JOIN f USING (digest) GROUP BY crawl_id"
)
TURNOVER_SQL = (
    "WITH " + _CC + ", s AS (SELECT DISTINCT crawl_id, split_part(urlkey, ')', 1) AS site FROM cc "
    "WHERE split_part(urlkey, ')', 1) <> ''), present AS (SELECT id AS crawl_id, from_ts, position FROM cat "
    "WHERE id IN (SELECT crawl_id FROM cc)), o AS (SELECT crawl_id, lag(crawl_id) OVER (ORDER BY from_ts NULLS FIRST, position) "
    "AS prev FROM present) SELECT o.crawl_id, (SELECT count(*) FROM s WHERE s.crawl_id = o.crawl_id) AS sites, "
    "(SELECT count(*) FROM s WHERE s.crawl_id = o.crawl_id AND s.site NOT IN (SELECT site FROM s p WHERE p.crawl_id = o.prev)) "
    "AS new_sites, CASE WHEN o.prev IS NULL THEN 0 ELSE (SELECT count(*) FROM s p WHERE p.crawl_id = o.prev AND p.site NOT IN "
    "(SELECT site FROM s WHERE s.crawl_id = o.crawl_id)) END AS lost_sites FROM o"
)
KEY_DISAGREEMENTS_SQL = _WB + "SELECT line_id, url, urlkey, computed_key AS computed FROM wb WHERE computed_key <> urlkey"


def capture_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Archive growth per site and calendar month of the stamp: captures,
    distinct pages and distinct content digests (months of unreadable stamps
    form their own NULL groups)."""
    wb = inputs.wb(spark, root).withColumn("site", site_of_key("urlkey"))
    return wb.groupBy("site", "year", "month").agg(
        F.count(F.lit(1)).alias("captures"),
        F.countDistinct("urlkey").alias("pages"),
        F.countDistinct("digest").alias("digests"),
    )


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How pages change HTTP status between consecutive captures (in
    ``(timestamp, url, line_id)`` order per urlkey): one row per ``(from,
    to)`` status pair with the number of such steps, including unchanged
    pairs.  Link-rot shows as 200 -> 404 steps."""
    wb = inputs.wb(spark, root).select("line_id", "urlkey", "timestamp", "url", "statuscode")
    seq = with_previous(wb, ["urlkey"], PAGE_ORDER, ["statuscode", "line_id"], prefix="p_", max_rows=inputs.line_count(spark, root))
    steps = seq.where(F.col("p_line_id").isNotNull())
    return steps.groupBy(F.col("p_statuscode").alias("from_status"), F.col("statuscode").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


MONTHLY_VOLUME_SQL = (
    _WB + "SELECT split_part(urlkey, ')', 1) AS site, year, month, count(*) AS captures, count(DISTINCT urlkey) AS pages, "
    "count(DISTINCT digest) AS digests FROM wb GROUP BY 1, 2, 3"
)
STATUS_TRANSITIONS_SQL = (
    _WB + "SELECT ps AS from_status, statuscode AS to_status, count(*) AS transitions FROM (SELECT statuscode, "
    "lag(statuscode) " + _PAGE_W + " AS ps, row_number() " + _PAGE_W + " AS rn FROM wb) WHERE rn > 1 GROUP BY 1, 2"
)

PAGE_CHANGES_SQL = """
WITH c AS (
  SELECT *, statuscode = 200 OR mimetype = 'warc/revisit' AS shown FROM (""" + inputs.WB_CAPTURES_SQL + """)
  WHERE "timestamp" <> TIMESTAMP '1970-01-01' AND (statuscode IN (200, 404, 410) OR mimetype = 'warc/revisit')
),
ranked AS (
  SELECT t, urlkey, digest, line_id, shown,
         row_number() OVER (PARTITION BY t, urlkey ORDER BY "timestamp" DESC, url DESC, line_id DESC) AS k
  FROM c JOIN (VALUES (TIMESTAMP '2020-01-01'), (TIMESTAMP '2024-01-01')) d(t) ON "timestamp" <= t
),
o AS (SELECT * FROM ranked WHERE k = 1 AND shown AND t = TIMESTAMP '2020-01-01'),
n AS (SELECT * FROM ranked WHERE k = 1 AND shown AND t = TIMESTAMP '2024-01-01')
SELECT coalesce(o.urlkey, n.urlkey) AS urlkey,
       CASE WHEN o.urlkey IS NULL THEN 'added' WHEN n.urlkey IS NULL THEN 'removed'
            WHEN o.digest <> n.digest THEN 'changed' ELSE 'same' END AS change,
       o.line_id AS old_line_id, n.line_id AS new_line_id
FROM o FULL JOIN n ON o.urlkey = n.urlkey
"""
