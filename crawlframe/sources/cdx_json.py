"""JSON capture index lines (the crawl-index format).

Each line is one JSON object whose values are all strings::

    {"urlkey": "...", "timestamp": "20241105120000", "url": "...",
     "mime": "text/html", "status": "200", "digest": "...",
     "length": "340", "offset": "512", "filename": "crawl/a.warc.gz", ...}

A line is accepted when, trimmed, it is one complete JSON object with a
non-empty ``url``.  JSON escapes are decoded by Spark's JSON reader.  Absent
strings read as ``''``, absent or non-integer numbers as 0, and an absent or
invalid stamp as the epoch.  ``mime`` and ``status`` become ``mimetype`` and
``statuscode``; ``crawl_id`` comes from the row, not the line.

The parsed table is called *CC captures* throughout the package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.stamps import parse_stamp
from crawlframe.functions.text import integer_or_zero
from crawlframe.functions.util import computed_once

CC_COLUMNS = [
    "line_id", "url", "timestamp", "urlkey", "mimetype", "statuscode",
    "digest", "filename", "offset", "length", "crawl_id",
]

JSON_KEYS = [
    "urlkey", "timestamp", "url", "mime", "mime-detected", "status", "digest",
    "length", "offset", "filename", "languages", "encoding", "redirect",
]

LINE_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in JSON_KEYS])


def parse_json_object(line) -> Column:
    """Struct of the line's string values; NULL unless the trimmed line is one
    complete JSON object.

    The line is read as the only element of an array, so that anything after
    the object makes it invalid.  A ``url`` that is not a string reads as NULL."""
    from crawlframe.sources.cdx import trim_white_space

    trimmed = trim_white_space(line)
    array = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), T.ArrayType(LINE_SCHEMA), {"allowSingleQuotes": "false"})
    whole = trimmed.startswith("{") & trimmed.endswith("}")
    text_url = trimmed.rlike(r'"url"\s*:\s*"')
    objects = F.filter(F.when(whole, array), lambda o: o.isNotNull())
    single = F.transform(F.array(objects), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))
    return F.get(F.transform(single, lambda o: F.when(text_url, o).otherwise(o.withField("url", F.lit(None).cast("string")))), F.lit(0))


def cc_reject_reason(obj: Column) -> Column:
    """``not_json`` or ``no_url``; NULL for an accepted line."""
    return F.when(obj.isNull(), "not_json").when(
        F.coalesce(obj["url"], F.lit("")) == "", "no_url"
    )


def parse_cdx_json_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Every input row with typed capture columns and ``reject_reason``.

    ``keep`` lists extra input columns to carry along; the JSON values of
    ``languages`` and ``redirect`` are returned as ``languages`` and
    ``redirect`` for the reports that use them.
    """
    keep = [c for c in (keep or []) if c not in ("line_id", "crawl_id")]
    staged = lines.select("line_id", "crawl_id", *keep, computed_once(parse_json_object(line_col)).alias("_j"))
    j = F.col("_j")

    def text(key: str) -> Column:
        return F.coalesce(j[key], F.lit(""))

    return staged.select(
        "line_id",
        text("url").alias("url"),
        parse_stamp(j["timestamp"]).alias("timestamp"),
        text("urlkey").alias("urlkey"),
        text("mime").alias("mimetype"),
        integer_or_zero(j["status"], "int").alias("statuscode"),
        text("digest").alias("digest"),
        text("filename").alias("filename"),
        integer_or_zero(j["offset"], "long").alias("offset"),
        integer_or_zero(j["length"], "long").alias("length"),
        "crawl_id",
        j["languages"].alias("languages"),
        j["redirect"].alias("redirect"),
        j["mime"].alias("json_mime"),
        j["status"].alias("json_status"),
        *keep,
        cc_reject_reason(j).alias("reject_reason"),
    )


def cc_captures(lines: DataFrame, extra: list[str] | None = None, repeats: bool = False) -> DataFrame:
    """Accepted JSON index lines as CC captures, one row per ``line_id`` unless ``repeats`` are left in."""
    extra = extra or []
    keep = [c for c in extra if c in lines.columns]
    parsed = parse_cdx_json_lines(lines, keep=keep)
    captures = parsed.where(F.col("reject_reason").isNull()).select(*CC_COLUMNS, *extra)
    return captures if repeats else captures.distinct()


def cc_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason, one row per ``line_id``."""
    obj = parse_json_object("line")
    return (
        lines.select("line_id", "line", cc_reject_reason(obj).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["line_id"])
    )


def read_cdx_json_files(spark, paths, crawl_id: str) -> DataFrame:
    """CC captures from JSON index text files of one crawl."""
    text = spark.read.text(paths)
    lines = text.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(crawl_id).alias("crawl_id"), F.col("value").alias("line")
    )
    return cc_captures(lines)
