"""Payload jobs: retrieving stored replay bodies and WARC records for
selected captures, and the reports read from them.

Every job selects first and retrieves last: the retrieval joins only the rows
the selection returns, so record reads equal returned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.html import anchor_hrefs, html_title
from crawlframe.functions.stamps import format_stamp, parse_stamp
from crawlframe.functions.text import readable
from crawlframe.functions.urls import absolutize, scheme_and_host, site_of_key, url_key
from crawlframe.operators import crawls as crawl_ops
from crawlframe.operators import fetch, records, scope, selection
from crawlframe.operators.records import decode_bodies
from crawlframe.plans import inputs
from crawlframe.session import cut_lineage
from crawlframe.sources.cdx import WB_COLUMNS
from crawlframe.sources.cdx_json import CC_COLUMNS
from crawlframe.sources.remote import RetryPolicy

PAYLOAD_COLUMNS = ["warc_version", "warc_headers", "http_version", "headers", "body", "error"]


def fetch_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every WB capture with its archived body (decoded) or an error."""
    wb = inputs.wb(spark, root, extra=["stamp"])
    out = fetch.fetch_snapshots(wb, inputs.replay_store(spark, root), reduce_store=False)
    return out.select(*WB_COLUMNS, "body", "error")


def fetched_records(spark: SparkSession, root: str) -> DataFrame:
    """Every CC capture with its parsed WARC record (or an error)."""
    cc = inputs.cc(spark, root)
    return fetch.fetch_warc_records(cc, inputs.warc_store(spark, root), reduce_store=False)


def fetch_warc_records(spark: SparkSession, root: str) -> DataFrame:
    """Every CC capture with the WARC envelope and HTTP message of its
    stored record."""
    return fetched_records(spark, root).select(*CC_COLUMNS, *PAYLOAD_COLUMNS)


def decode_stored_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every stored replay body, inflated when it is gzip or zlib data."""
    snaps = inputs.replay_store(spark, root).select("snapshot_id", "body")
    return decode_bodies(snaps, "body")


def parse_warc_records(spark: SparkSession, root: str) -> DataFrame:
    """Every stored WARC record split into its parts."""
    recs = inputs.warc_store(spark, root).select("record_id", "content")
    return records.parse_warc_records(recs, "content").select(
        "record_id", "warc_version", "warc_headers", "http_version", "http_status", "headers", "body", "error"
    )


def parse_header_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The WARC header block of every stored record as a map."""
    recs = inputs.warc_store(spark, root).select("record_id", "content")
    return records.parse_header_blocks(recs, "content").select("record_id", "headers", "n_headers")


def page_history(
    spark: SparkSession,
    root: str,
    domain: str = "example.com",
    after: str = "2018-01-01 00:00:00",
    years: int = 10,
) -> DataFrame:
    """For each year, the first successful HTML capture of a site's own pages
    (subdomains are other sites), with its page title.

    Scope, status, type and time filters run on the index; one capture per
    year is kept (first by ``(timestamp, url, line_id)``) and the limit is
    applied; only then are the at most ``years`` bodies retrieved.
    """
    site = scope.domain_key(domain)
    wb = inputs.wb(spark, root, extra=["stamp"])
    chosen = wb.where(url_key("url").startswith(site + ")")).where((F.col("statuscode") == 200) & (F.col("mimetype") == "text/html"))
    chosen = chosen.where(F.col("timestamp") > F.to_timestamp(F.lit(after)))
    per_year = selection.keep_first(chosen, ["year"], ["timestamp", "url", "line_id"])
    # At most ``years`` rows: stored once, so the selection is not recomputed
    # by each branch of the retrieval.
    limited = cut_lineage(per_year.orderBy("year").limit(years))
    fetched = fetch.fetch_snapshots(limited, inputs.replay_store(spark, root))
    text = F.make_valid_utf8(F.col("body").cast("string"))
    title = F.when(F.col("error").isNull(), html_title(text, ignore_case=False))
    return fetched.select("year", "line_id", "url", "timestamp", title.alias("title"), "error").orderBy("year")


def _ok_records(spark: SparkSession, root: str, keep_status: bool = False) -> DataFrame:
    cc = inputs.cc(spark, root)
    fetched = fetch.fetch_warc_records(cc, inputs.warc_store(spark, root), keep_status=keep_status, reduce_store=False)
    return fetched.where(F.col("error").isNull())


def payload_filter(spark: SparkSession, root: str, content_type: str = "text/html", min_bytes: int = 2000) -> DataFrame:
    """Fetched crawl captures whose ``Content-Type`` header starts with a
    type and whose body is larger than ``min_bytes``."""
    ok = _ok_records(spark, root)
    ct = F.col("headers")["Content-Type"]
    kept = ok.where(ct.startswith(content_type) & (F.octet_length("body") > min_bytes))
    return kept.select("line_id", "url", ct.alias("content_type"), F.octet_length("body").cast("long").alias("body_bytes"))


def body_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, least, greatest and mean stored body size per crawl."""
    ok = _ok_records(spark, root).withColumn("_n", F.octet_length("body").cast("long"))
    return ok.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_n").alias("min_bytes"),
        F.max("_n").alias("max_bytes"),
        F.avg("_n").alias("avg_bytes"),
    )


def header_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Named header values of every fetched record (NULL when missing)."""
    ok = _ok_records(spark, root)
    return ok.select(
        "line_id",
        F.col("headers")["Content-Type"].alias("content_type"),
        F.col("headers")["Content-Length"].alias("content_length"),
        F.col("warc_headers")["WARC-Record-ID"].alias("record_uuid"),
        F.col("warc_headers")["WARC-Type"].alias("warc_type"),
    )


def header_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Number of HTTP headers of every fetched record, with the names sorted
    and their values in the same order."""
    ok = _ok_records(spark, root)
    names = F.array_sort(F.map_keys("headers"))
    return ok.select(
        "line_id",
        F.size("headers").alias("n_headers"),
        names.alias("names"),
        F.transform(names, lambda n: F.col("headers")[n]).alias("values"),
    )


def redirect_targets(spark: SparkSession, root: str) -> DataFrame:
    """Redirect target of every fetched 3xx crawl capture, made absolute
    against the capture's scheme and host."""
    ok = _ok_records(spark, root)
    loc = F.col("headers")["Location"]
    redirects = ok.where(F.col("statuscode").between(300, 399) & loc.isNotNull())
    target = F.when(loc.startswith("http://") | loc.startswith("https://"), loc).when(
        loc.startswith("/"), F.concat(scheme_and_host("url"), loc)
    ).otherwise(loc)
    return redirects.select("line_id", "url", "crawl_id", loc.alias("location"), target.alias("target"))


def server_header_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fetched records per crawl by their ``Server`` header."""
    ok = _ok_records(spark, root)
    server = F.coalesce(F.col("headers")["Server"], F.lit("(none)"))
    return ok.groupBy("crawl_id", server.alias("server")).agg(F.count(F.lit(1)).alias("records"))


def html_records(spark: SparkSession, root: str) -> DataFrame:
    """Fetched HTML records with their text (``text``): the body, inflated
    first when ``Content-Encoding`` is gzip, read as UTF-8."""
    ok = _ok_records(spark, root).where(F.col("headers")["Content-Type"].startswith("text/html"))
    gz = F.coalesce(F.col("headers")["Content-Encoding"] == "gzip", F.lit(False))
    staged = decode_bodies(ok, "body", "_page")
    page = F.when(gz, F.col("_page")).otherwise(F.col("body"))
    text = F.make_valid_utf8(page.cast("string"))
    return staged.withColumn("text", text).drop("_page")


def page_titles(spark: SparkSession, root: str) -> DataFrame:
    """HTML title of every fetched HTML crawl record."""
    pages = html_records(spark, root)
    return pages.select("line_id", "url", html_title("text").alias("title"))


def outlinks_with_page(spark: SparkSession, root: str) -> DataFrame:
    """Every hyperlink of every fetched HTML crawl record, with the ``url`` of its page."""
    pages = html_records(spark, root).select("line_id", "url", anchor_hrefs("text").alias("hrefs"))
    links = pages.select("line_id", "url", F.posexplode("hrefs").alias("pos", "href"))
    return links.select(
        "line_id", "url", (F.col("pos") + 1).alias("n"), "href", absolutize("href", "url").alias("target")
    )


def page_outlinks(spark: SparkSession, root: str) -> DataFrame:
    """Every hyperlink of every fetched HTML crawl record, in order, with
    its absolute target."""
    return outlinks_with_page(spark, root).drop("url")


def host_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Site-to-site link counts from page links (links inside a site left out)."""
    pages = html_records(spark, root).select("line_id", "url", "urlkey", anchor_hrefs("text").alias("hrefs"))
    links = pages.select("line_id", "urlkey", "url", F.explode("hrefs").alias("href"))
    links = links.withColumn("target", absolutize("href", "url")).where(F.col("target").isNotNull())
    edges = links.select(
        "line_id",
        site_of_key("urlkey").alias("src"),
        site_of_key(url_key("target")).alias("dst"),
    ).where(F.col("src") != F.col("dst"))
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("line_id").alias("pages")
    )


def crawl_captures_query(
    spark: SparkSession, root: str, domain: str = "example.org", status: int = 200, n: int = 20
) -> DataFrame:
    """One crawl lookup end to end: a domain in the latest crawl with one
    status, the first ``n`` rows in index order, then their records fetched
    and parsed.  Selection and the limit run before any record is read."""
    site = scope.domain_key(domain)
    cc = crawl_ops.latest_crawl(inputs.cc(spark, root), inputs.catalog(spark, root))
    key = url_key("url")
    chosen = cc.where((key.startswith(site + ")") | key.startswith(site + ",")) & (F.col("statuscode") == status))
    first = cut_lineage(selection.first_captures(chosen, n))
    fetched = fetch.fetch_warc_records(first, inputs.warc_store(spark, root))
    return fetched.select(*CC_COLUMNS, "rank", *PAYLOAD_COLUMNS)


def warc_pointer_check(spark: SparkSession, root: str) -> DataFrame:
    """First problem of every crawl index pointer: ``no_file``,
    ``no_record``, ``bad_gzip``, ``length_mismatch``, ``digest_mismatch`` or
    ``ok``.  Problems are reported, never raised."""
    cc = inputs.cc(spark, root).select("line_id", "filename", "offset", "length", "digest")
    store = inputs.warc_store(spark, root)
    files = store.select(F.col("filename").alias("_f")).distinct().withColumn("_file_known", F.lit(True))
    recs = store.select(F.col("filename").alias("_rf"), F.col("byte_offset").alias("_ro"), F.col("content"))
    staged = cc.join(files, cc["filename"] == files["_f"], "left")
    staged = staged.join(recs, (F.col("filename") == F.col("_rf")) & (F.col("offset") == F.col("_ro")), "left")
    staged = records.inflate_records(staged, "content", "_record")
    staged = records.split_records(staged, "_record")
    payload_digest = F.col("warc_headers")["WARC-Payload-Digest"]
    status = (
        F.when((F.col("filename") == "") | F.col("_file_known").isNull(), "no_file")
        .when(F.col("_ro").isNull(), "no_record")
        .when(F.col("_record").isNull(), "bad_gzip")
        .when(F.col("member_size") != F.col("length"), "length_mismatch")
        .when(~F.coalesce(payload_digest == F.concat(F.lit("sha1:"), F.col("digest")), F.lit(False)), "digest_mismatch")
        .otherwise("ok")
    )
    return staged.select("line_id", "filename", "offset", status.alias("status"))


def sanitize_text(spark: SparkSession, root: str) -> DataFrame:
    """The header text of every stored record that inflates, readable as UTF-8: all before
    the second blank line, or the whole record without one."""
    inflated = records.inflate_records(inputs.warc_store(spark, root).select("record_id", "content"), "content", "_record").where("_record IS NOT NULL")
    block = F.when(F.col("_r_b") > 0, F.expr("substring(_record, 1, _r_b - 1)")).otherwise(F.col("_record"))
    return inflated.select("record_id", block.alias("_block")).select(
        "record_id", readable("_block").alias("text"), (~F.is_valid_utf8(F.col("_block").cast("string"))).alias("repaired")
    )


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The stamp of every capture as a UTC time, and back as the stamp that payload requests need."""
    wb = inputs.wb(spark, root, extra=["stamp"])
    return wb.select("line_id", "stamp", parse_stamp("stamp").alias("timestamp"), format_stamp(parse_stamp("stamp")).alias("request_stamp"))


def fetch_outcomes(spark: SparkSession, root: str, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """How the fetches of every capture's body went, told from the stored responses.

    Responses to one request, in order of time, are its attempts.  They end with the first
    status that isn't worth another try, or when the policy allows no more.  ``waited_ms``
    is what the policy waits between them; ``resubmit`` says that a later run may succeed,
    as the service was busy or gave no answer."""
    wb = inputs.wb(spark, root, extra=["stamp"]).select("line_id", fetch.replay_request_path().alias("request_path"))
    answers = inputs.replay_store(spark, root).groupBy("request_path").agg(F.sort_array(F.collect_list(F.struct("fetched_at", "snapshot_id", "http_status"))).alias("a"))
    statuses = F.slice(F.transform("a", lambda x: x["http_status"]), 1, policy.attempts)
    final = F.array_position(F.transform("_s", lambda x: ~x.isin(*policy.retry_statuses)), True)
    tried = answers.withColumn("_s", statuses).withColumn("attempts", F.when(final > 0, final).otherwise(F.size("_s")).cast("int"))
    waits = F.array(*[F.lit(sum(policy.waits_ms[:k])) for k in range(policy.attempts)])
    tried = tried.select("request_path", "attempts", F.element_at("_s", F.col("attempts")).alias("status"), F.get(waits, F.col("attempts") - 1).alias("waited_ms"))
    busy = F.col("status").isin(*policy.retry_statuses)
    error = (
        F.when(F.col("status").isNull(), "No response")
        .when(busy & (F.col("attempts") >= policy.attempts), F.concat(F.lit(f"Failed after {policy.attempts} retries: HTTP "), F.col("status")))
        .when(F.col("status") >= 400, F.concat(F.lit("HTTP "), F.col("status")))
    )
    joined = wb.join(tried, "request_path", "left").fillna(0, ["attempts", "waited_ms"])
    return joined.select("line_id", "request_path", "attempts", "waited_ms", "status", error.alias("error"), (F.col("status").isNull() | busy).alias("resubmit"))
