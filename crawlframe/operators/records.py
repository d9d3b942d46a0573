"""Decoding stored payloads: compressed bodies, WARC records, header blocks.

A stored WARC record is one gzip member holding::

    WARC/1.0                      <- version line
    WARC-Type: response           <- WARC headers
    ...
    <blank line>                  <- A: first CRLF CRLF, else first LF LF
    HTTP/1.1 200 OK               <- status line
    Content-Type: text/html       <- HTTP headers
    ...
    <blank line>                  <- B: next blank line of the same kind
    <body bytes>

Only inflating needs Python (:mod:`crawlframe.functions.inflate`), and the
same Arrow batch step reports the byte positions of the two blank lines.  The
split itself runs as JVM expressions on the inflated bytes: binary
``substring`` cuts the blocks, header text is decoded as UTF-8 with bad bytes
shown as ``?``, and higher-order functions build the header maps.  The body keeps its bytes as stored
(not content-decoded), including the record's closing blank line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.headers import header_map_from_lines, split_lines
from crawlframe.functions.inflate import inflate_first_member, inflate_record
from crawlframe.functions.stamps import epoch
from crawlframe.functions.text import binary_to_text
from crawlframe.functions.urls import url_key
from crawlframe.sources.catalog import parse_iso_prefix
from crawlframe.sources.cdx import trim_white_space

EMPTY_MAP = "map<string,string>"

RECORD_FIELDS = ["warc_version", "warc_headers", "http_version", "http_status", "headers", "body"]

_TEMP = ["_r_a", "_r_sep", "_r_b", "_r_wl", "_r_hl"]


def decode_bodies(df: DataFrame, col: str = "body", out_col: str | None = None) -> DataFrame:
    """Inflate a body column whose value is complete gzip (``1F 8B``) or zlib
    (``78 01``, ``78 9C``, ``78 DA``) data, first member only; plain, short,
    truncated or corrupt values pass through unchanged.  Never fails."""
    out_col = out_col or col
    staged = df.withColumn("_inflated", inflate_first_member(F.col(col), "auto"))
    return staged.withColumn(
        out_col, F.when(F.col("_inflated.ok"), F.col("_inflated.data")).otherwise(F.col(col))
    ).drop("_inflated")


def inflate_records(df: DataFrame, col: str = "content", out_col: str = "record") -> DataFrame:
    """Add ``out_col`` (the inflated first gzip member of ``col``, NULL when
    it is not one complete member), ``member_size`` (its compressed size; -1 if
    the record is too large for a row) and
    the blank-line positions ``_r_a``, ``_r_sep``, ``_r_b`` used by
    :func:`split_records`."""
    staged = df.withColumn("_inflated", inflate_record(F.col(col)))
    ok = F.col("_inflated.ok")
    return (
        staged.withColumn(out_col, F.when(ok, F.col("_inflated.data")))
        .withColumn("member_size", F.col("_inflated.consumed"))
        .withColumn("_r_a", F.col("_inflated.a"))
        .withColumn("_r_sep", F.col("_inflated.sep"))
        .withColumn("_r_b", F.col("_inflated.b"))
        .drop("_inflated")
    )


def split_records(df: DataFrame, rec: str = "record") -> DataFrame:
    """Add the parsed fields ``warc_version, warc_headers, http_version,
    http_status, headers, body`` of an inflated record column staged by
    :func:`inflate_records`.

    No first blank line: versions ``''``, maps empty, status 0, body empty.
    No second blank line: only the WARC fields are filled.  A NULL record
    gives NULL fields.
    """
    a, b = F.col("_r_a"), F.col("_r_b")
    warc_block = F.expr(f"substring({rec}, 1, _r_a - 1)")
    http_block = F.expr(f"substring({rec}, _r_a + _r_sep, _r_b - (_r_a + _r_sep))")
    staged = df.withColumn(
        "_r_wl", F.when(a > 0, split_lines(binary_to_text(warc_block)))
    ).withColumn("_r_hl", F.when(b > 0, split_lines(binary_to_text(http_block))))
    present = F.col(rec).isNotNull()

    def only_if_present(c):
        return F.when(present, c)

    first_w = F.get(F.col("_r_wl"), 0)
    first_h = F.get(F.col("_r_hl"), 0)
    status_token = F.get(F.split(first_h, " "), 1)
    is_status_line = first_h.startswith("HTTP/") & (F.instr(first_h, " ") > 0)
    out = staged.select(
        "*",
        only_if_present(
            F.when((a > 0) & first_w.startswith("WARC/"), first_w.substr(F.lit(6), F.length(first_w)))
            .otherwise(F.lit(""))
        ).alias("warc_version"),
        only_if_present(
            F.when(a > 0, header_map_from_lines(F.slice("_r_wl", 2, F.size("_r_wl"))))
            .otherwise(F.create_map().cast(EMPTY_MAP))
        ).alias("warc_headers"),
        only_if_present(
            F.when((b > 0) & is_status_line, F.substring_index(first_h.substr(F.lit(6), F.length(first_h)), " ", 1))
            .otherwise(F.lit(""))
        ).alias("http_version"),
        only_if_present(
            F.when(
                (b > 0) & is_status_line & status_token.rlike("^[0-9]+$"),
                status_token.try_cast("int"),
            ).otherwise(F.lit(0))
        ).alias("http_status"),
        only_if_present(
            F.when(b > 0, header_map_from_lines(F.slice("_r_hl", 2, F.size("_r_hl"))))
            .otherwise(F.create_map().cast(EMPTY_MAP))
        ).alias("headers"),
        only_if_present(
            F.when(b > 0, F.expr(f"substring({rec}, _r_b + _r_sep, octet_length({rec}))"))
            .otherwise(F.lit(b"").cast("binary"))
        ).alias("body"),
    )
    return out.drop(*_TEMP)


def parse_warc_records(df: DataFrame, col: str = "content") -> DataFrame:
    """Inflate and split raw records (one gzip member each).

    Adds ``warc_version, warc_headers, http_version, http_status, headers,
    body`` and ``error`` (NULL on success; for data that is not one complete
    gzip member every other field is NULL and ``error`` says why).
    """
    inflated = inflate_records(df, col, "_record")
    parsed = split_records(inflated, "_record")
    return parsed.withColumn(
        "error", F.when(F.col("_record").isNull(), F.lit("record is not one complete gzip member"))
    ).drop("_record", "member_size")


def parse_header_blocks(df: DataFrame, col: str = "content") -> DataFrame:
    """The WARC header block of each stored record as ``headers`` (a map)
    with ``n_headers``.  Records that do not inflate, or have no blank line
    ending the block, give no row."""
    inflated = inflate_records(df, col, "_record").where(
        F.col("_record").isNotNull() & (F.col("_r_a") > 0)
    )
    lines = split_lines(binary_to_text(F.expr("substring(_record, 1, _r_a - 1)")))
    out = inflated.withColumn("headers", header_map_from_lines(F.slice(lines, 2, F.size(lines))))
    out = out.withColumn("n_headers", F.size("headers"))
    return out.drop("_record", "member_size", *[c for c in _TEMP if c in out.columns])


def describe_records(store: DataFrame) -> DataFrame:
    """What a capture index says about each stored record (``record_id, filename,
    byte_offset, content``), read from the record itself.

    ``reason`` is NULL for captures; for other records it says why they are none:
    ``not_gzip``, ``other_type`` (neither response nor revisit) or ``no_target``."""
    inflated = inflate_records(store.select("record_id", "filename", "byte_offset", "content"), "content", "_record")
    parsed = split_records(inflated, "_record")
    warc, http = F.col("warc_headers"), F.col("headers")
    kind, url = warc["WARC-Type"], F.coalesce(warc["WARC-Target-URI"], F.lit(""))
    revisit = kind == "revisit"
    name = F.array_min(F.filter(F.map_keys(http), lambda k: F.lower(k) == "content-type"))
    mimetype = F.coalesce(trim_white_space(F.substring_index(http[name], ";", 1)), F.lit(""))
    reason = (
        F.when(F.col("_record").isNull(), "not_gzip")
        .when(~F.coalesce(kind.isin("response", "revisit"), F.lit(False)), "other_type")
        .when(url == "", "no_target")
    )
    return parsed.select(
        "record_id", url.alias("url"), F.coalesce(parse_iso_prefix(warc["WARC-Date"]), epoch()).alias("timestamp"), url_key(url).alias("urlkey"),
        F.when(revisit, "warc/revisit").otherwise(mimetype).alias("mimetype"), F.when(revisit, 0).otherwise(F.col("http_status")).alias("statuscode"),
        F.regexp_replace(F.coalesce(warc["WARC-Payload-Digest"], F.lit("")), "^sha1:", "").alias("digest"),
        "filename", F.col("byte_offset").alias("offset"), F.col("member_size").cast("long").alias("length"), reason.alias("reason"),
    )
