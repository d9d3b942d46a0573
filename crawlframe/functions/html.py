"""Values taken from HTML text with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.util import as_col


def html_title(text, ignore_case: bool = True) -> Column:
    """Text between the first ``<title>`` and the next ``</title>``, trimmed
    of white space; NULL when either tag is missing.  With ``ignore_case`` the
    tags match in any ASCII case."""
    t = as_col(text)
    flags = "(?is)" if ignore_case else "(?s)"
    found = t.rlike(flags + r"<title>.*?</title>")
    inner = F.regexp_extract(t, flags + r"<title>(.*?)</title>", 1)
    return F.when(found, F.regexp_replace(inner, r"(?U)^\s+|\s+$", ""))


def anchor_hrefs(text) -> Column:
    """Array of ``href="..."`` values inside ``<a `` tags, in document order
    (repeats kept)."""
    return F.regexp_extract_all(as_col(text), F.lit(r'(?s)<a [^>]*?href="([^"]*)"'), 1)
