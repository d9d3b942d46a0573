"""Graph jobs: pages clustered by shared content, redirect chains, ranks of sites, dead links and pages still to crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.stamps import is_sentinel
from crawlframe.functions.urls import site_of_key, url_key
from crawlframe.operators import fetch
from crawlframe.operators.graphs import connected_components, follow_chains, link_rank
from crawlframe.operators.nearest import nearest_in_time
from crawlframe.plans import inputs, payloads
from crawlframe.session import cut_lineage


def duplicate_content_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Pages (urlkeys) clustered by shared content digests, transitively;
    clusters of two or more pages, labelled by their least urlkey."""
    wb = inputs.wb(spark, root).where((F.col("digest") != "") & (F.col("mimetype") != "warc/revisit"))
    edges = wb.select("urlkey", "digest").distinct()
    # Only a digest held by two or more pages links anything; every other
    # page is a cluster of one and never reported.
    shared = edges.groupBy("digest").agg(F.count(F.lit(1)).alias("_pages")).where(F.col("_pages") >= 2).select("digest")
    comps = connected_components(edges.join(shared, "digest"), "urlkey", "digest")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").where(F.col("size") >= 2).select(
        "urlkey", F.col("component").alias("cluster"), "size"
    )


def redirect_chain_resolution(spark: SparkSession, root: str, max_hops: int = 10) -> DataFrame:
    """Each fetched redirect followed within its crawl to the final page:
    ``resolved``, ``missing``, ``loop`` or ``too_long``."""
    # Few records are redirects: stored once, so that all records are read once.
    rt = cut_lineage(payloads.redirect_targets(spark, root))
    cc = inputs.cc(spark, root).select("line_id", "crawl_id", "url", "timestamp")
    # The capture a chain reaches for a key: the first one in its crawl.
    arrivals = cc.groupBy("crawl_id", url_key("url").alias("key")).agg(
        F.min_by("line_id", F.struct("timestamp", "line_id")).alias("node")
    ).withColumnRenamed("crawl_id", "scope")
    steps = rt.select(F.col("line_id").alias("node"), url_key("target").alias("target"))
    starts = rt.select(
        F.col("line_id").alias("start_id"), F.col("crawl_id").alias("scope"),
        url_key("url").alias("key0"), url_key("target").alias("target"),
    )
    chains = follow_chains(starts, steps, arrivals, max_hops)
    return chains.join(rt.select(F.col("line_id").alias("start_id"), "crawl_id"), "start_id").select(
        F.col("start_id").alias("line_id"), "crawl_id", F.col("hops").cast("int").alias("hops"),
        F.col("final_key").alias("final_urlkey"), "outcome",
    )


def host_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sites ranked by the links that lead to them from other sites' pages."""
    return link_rank(cut_lineage(payloads.host_link_graph(spark, root)), "src", "dst", "links")


def dead_link_repair(spark: SparkSession, root: str) -> DataFrame:
    """Dead links of crawled pages, each with the archived good copy of its target that is
    closest in time to the linking page.

    A link is dead if the newest crawl capture of its target has a status of 400 or more.
    Copies are replay captures with status 200 and a known time."""
    cc = inputs.cc(spark, root).select("line_id", "timestamp", "statuscode", url_key("url").alias("page"))
    status = cc.where("statuscode > 0").groupBy("page").agg(F.max_by("statuscode", F.struct("timestamp", "line_id")).alias("target_status"))
    links = payloads.page_outlinks(spark, root).where(F.col("target").isNotNull()).select("line_id", "n", "target", url_key("target").alias("page"))
    dead = links.join(status.where("target_status >= 400"), "page").join(cc.select("line_id", "timestamp"), "line_id")
    # Stored: the links are read from page bodies, and both the search and its result use them.
    dead = cut_lineage(dead)
    good = inputs.wb(spark, root, extra=["stamp"]).where((F.col("statuscode") == 200) & ~is_sentinel("timestamp"))
    copies = good.select(url_key("url").alias("page"), "timestamp", "line_id", fetch.replay_request_path().alias("path")).join(dead.select("page").distinct(), "page", "left_semi")
    one_each = copies.groupBy("page", "timestamp").agg(F.min(F.struct("line_id", "path")).alias("copy"))
    found = dead.join(nearest_in_time(dead, one_each, "page", "timestamp"), ["page", "timestamp"], "left")
    return found.select(
        "line_id", "n", "target", "target_status", F.col("nearest.copy.line_id").alias("copy_line_id"),
        F.col("nearest.timestamp").alias("copy_timestamp"), F.col("nearest.copy.path").alias("copy_path"),
    )


def crawl_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Pages that crawled pages link to but neither archive holds, as seeds for the next crawl.

    ``pages`` and ``sites`` count what links to each.  Links are counted in steps (page,
    site, target), each of which combines before its shuffle, so a target that a large
    part of the web links to is not one task's work."""
    links = payloads.outlinks_with_page(spark, root).where(F.col("target").isNotNull())
    keyed = links.select(url_key("target").alias("urlkey"), url_key("url").alias("page"), "target")
    by_page = keyed.groupBy("urlkey", "page").agg(F.min("target").alias("url"))
    by_site = by_page.groupBy("urlkey", site_of_key("page").alias("site")).agg(F.min("url").alias("url"), F.count(F.lit(1)).alias("pages"))
    wanted = by_site.groupBy("urlkey").agg(F.min("url").alias("url"), F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("sites"))
    captures = inputs.wb(spark, root).select("url").unionByName(inputs.cc(spark, root).select("url"))
    return wanted.join(captures.select(url_key("url").alias("urlkey")).distinct(), "urlkey", "left_anti")
