"""The two capture tables as Python calls with lookup options.

``wayback_captures`` and ``crawl_captures`` chain the operators in the safe
order: scope -> filters -> thinning -> limit -> payload retrieval.  The
limit is applied before any payload is read, so a call with
``max_results=10`` reads at most ten payloads.  Stored tables need no scope
and no cap; options that are not understood are errors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import crawls as crawl_ops
from crawlframe.operators import fetch, filters, scope, selection
from crawlframe.plans import inputs
from crawlframe.sources.cdx import WB_COLUMNS
from crawlframe.sources.cdx_json import CC_COLUMNS

_COLLAPSES = re.compile(r"digest|urlkey|year|month|timestamp:([1-9]|1[0-4])")


def _check_collapses(collapse) -> list[str]:
    cols = [collapse] if isinstance(collapse, str) else list(collapse or [])
    for c in cols:
        if not _COLLAPSES.fullmatch(c):
            raise ValueError(f"unknown collapse {c!r}")
    if "month" in cols and "year" not in cols:
        raise ValueError("collapse by month requires collapse by year")
    return cols


def _select(df: DataFrame, url, from_ts, to_ts, statuscode, mimetype) -> DataFrame:
    if url is not None:
        df = df.where(scope.scope_condition(url))
    df = filters.time_range(df, from_ts, to_ts, end_inclusive=True)
    if statuscode is not None:
        df = filters.status_filter(df, include=[statuscode] if isinstance(statuscode, int) else statuscode)
    if mimetype is not None:
        df = filters.mimetype_filter(df, include=[mimetype] if isinstance(mimetype, str) else mimetype)
    return df


def wayback_captures(
    spark: SparkSession,
    root: str,
    *,
    url: str | None = None,
    from_ts=None,
    to_ts=None,
    statuscode=None,
    mimetype=None,
    collapse=None,
    max_results: int | None = None,
    offset: int = 0,
    latest: bool = False,
    with_payload: bool = False,
) -> DataFrame:
    """Replay captures of the tables under ``root`` for one lookup.

    ``collapse`` takes ``digest``, ``urlkey``, ``timestamp:n``, ``year`` or
    ``year`` with ``month``; within each page, captures that equal the one before in
    all of them are dropped.
    ``latest`` orders newest first.  With ``with_payload`` the stored body
    and an error column are attached after the limit."""
    cols = _check_collapses(collapse)
    wb = _select(inputs.wb(spark, root, extra=["stamp"]), url, from_ts, to_ts, statuscode, mimetype)
    if cols:
        parts = {"year": "timestamp:4", "month": "timestamp:6"}
        wb = selection.collapse_pages(wb, [parts.get(c, c) for c in cols])
    if max_results is None and (offset or latest):
        newest = [F.col("timestamp").desc()] if latest else []
        wb = wb.orderBy(*newest, *selection.INDEX_ORDER).offset(offset)
    elif max_results is not None:
        wb = selection.latest_captures(wb, max_results + offset) if latest else selection.page_captures(wb, max_results, offset)
        if latest and offset:
            wb = wb.where(F.col("rank") > offset)
        wb = wb.drop("rank")
    out = fetch.fetch_snapshots(wb, inputs.replay_store(spark, root)) if with_payload else wb
    keep = [*WB_COLUMNS, "body", "error"] if with_payload else WB_COLUMNS
    return out.select(*keep)


def crawl_captures(
    spark: SparkSession,
    root: str,
    *,
    url: str | None = None,
    crawl_ids=None,
    from_ts=None,
    to_ts=None,
    statuscode=None,
    mimetype=None,
    max_results: int | None = None,
    with_payload: bool = False,
) -> DataFrame:
    """Crawl captures for one lookup.  Crawls come from ``crawl_ids``, else
    the crawls whose windows overlap the time bounds, else the latest crawl.
    ``max_results`` is shared among the crawls (``ceil(n / k)`` each, ``n``
    in all).  With ``with_payload`` the parsed WARC record is attached after
    the limit."""
    cat = inputs.catalog(spark, root)
    cc = inputs.cc(spark, root)
    if crawl_ids:
        chosen = spark.createDataFrame([(c,) for c in crawl_ids], "crawl_id string")
        k = len(set(crawl_ids))
    elif from_ts is not None or to_ts is not None:
        ranges = spark.createDataFrame([(0,)], "lookup_id int").select(
            "lookup_id",
            (filters.utc_instant(from_ts) if from_ts is not None else F.lit(None).cast("timestamp")).alias("from_ts"),
            (filters.utc_instant(to_ts) if to_ts is not None else F.lit(None).cast("timestamp")).alias("to_ts"),
        )
        chosen = crawl_ops.crawls_for_ranges(ranges, cat).select("crawl_id")
        k = chosen.count()
    else:
        chosen = cat.orderBy("position").limit(1).select(F.col("id").alias("crawl_id"))
        k = 1
    cc = crawl_ops.keep_crawls(cc, chosen)
    cc = _select(cc, url, from_ts, to_ts, statuscode, mimetype)
    if max_results is not None:
        cc = crawl_ops.per_crawl_quota(cc, max_results, k=max(k, 1)).drop("rank")
    out = fetch.fetch_warc_records(cc, inputs.warc_store(spark, root)) if with_payload else cc
    keep = [*CC_COLUMNS, "warc_version", "warc_headers", "http_version", "headers", "body", "error"] if with_payload else CC_COLUMNS
    return out.select(*keep)
