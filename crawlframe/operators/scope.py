"""URL scope operators.

A URL scope names pages the way archive index servers do: a page
(``example.com/a``), everything under a path (``example.com/docs/%``), a
domain with its subdomains (``%.example.com``) or any wildcard pattern.
Scopes compare canonical keys (:func:`crawlframe.functions.urls.url_key`), so
scheme, ``www.``, default-port, fragment and case variants of one page match.
Exclusions and regular expressions work on the raw URL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import comparable_url, url_key, url_key_literal
from crawlframe.functions.util import like_escape


def _wildcard_to_like(pattern: str) -> str:
    """``%`` and ``*`` mean any run, ``_`` one character, the rest is literal."""
    out = []
    for ch in pattern:
        if ch in "%*":
            out.append("%")
        elif ch == "_":
            out.append("_")
        elif ch == "\\":
            out.append("\\\\")
        else:
            out.append(ch)
    return "".join(out)


def scope_condition(scope: str, url_col: str = "url") -> Column:
    """Condition for a scope text, by its shape.

    ``host`` or ``host/path``: one page.  ``host/%``: every page of the host.
    ``%.host`` or ``%.host/%``: the domain and its subdomains.  Other texts
    with ``%`` or ``*``: a wildcard over the URL without scheme and fragment.
    """
    s = scope.strip()
    if s.startswith(("%.", "*.")):
        rest = s[2:]
        if rest.endswith(("/%", "/*")):
            rest = rest[:-2]
        if not any(ch in rest for ch in "%*/"):
            return domain_condition(rest, url_col)
    if s.endswith(("/%", "/*")) and not any(ch in s[:-1] for ch in "%*"):
        return prefix_condition(s[:-1], url_col)
    if "%" in s or "*" in s:
        return wildcard_condition(s, url_col)
    return url_key(url_col) == F.lit(url_key_literal(s))


def prefix_condition(prefix: str, url_col: str = "url") -> Column:
    p = prefix[:-1] if prefix.endswith(("%", "*")) else prefix
    return url_key(url_col).startswith(url_key_literal(p))


def domain_key(domain: str) -> str:
    """Reversed host of a domain: ``example.com`` -> ``com,example``."""
    return url_key_literal(domain).split(")", 1)[0]


def domain_condition(domain: str, url_col: str = "url", subdomains: bool = True) -> Column:
    site = domain_key(domain)
    key = url_key(url_col)
    cond = key.startswith(site + ")")
    if subdomains:
        cond = cond | key.startswith(site + ",")
    return cond


def wildcard_condition(pattern: str, url_col: str = "url") -> Column:
    return comparable_url(url_col).like(_wildcard_to_like(pattern))


def url_exact(df: DataFrame, url: str, url_col: str = "url") -> DataFrame:
    """All captures of one page.  A ``*`` or ``%`` in the value still acts as
    a wildcard, as index servers read it."""
    if "*" in url or "%" in url:
        return df.where(scope_condition(url, url_col))
    return df.where(url_key(url_col) == F.lit(url_key_literal(url)))


def url_prefix(df: DataFrame, prefix: str, url_col: str = "url") -> DataFrame:
    """Captures of every page whose key starts with the key of ``prefix``
    (``example.org/`` keeps ``org,example)/...``).  Subdomains and hosts that
    merely start alike are not included."""
    return df.where(prefix_condition(prefix, url_col))


def url_domain(df: DataFrame, domain: str, subdomains: bool = True, url_col: str = "url") -> DataFrame:
    """Captures of a domain and, by default, all its subdomains.  Matching is
    on whole host labels, so ``example.com`` never matches
    ``example.community`` or ``notexample.com``.  A top-level domain works too
    (``gov`` keeps every ``*.gov`` host)."""
    return df.where(domain_condition(domain, url_col, subdomains))


def url_wildcard(df: DataFrame, pattern: str, url_col: str = "url") -> DataFrame:
    """Captures whose lower-cased URL, without scheme and fragment, matches
    ``pattern`` as a whole; ``%`` and ``*`` mean any run, ``_`` one character."""
    return df.where(wildcard_condition(pattern, url_col))


def url_exclude(
    df: DataFrame,
    like: list[str] | tuple[str, ...] = (),
    prefixes: list[str] | tuple[str, ...] = (),
    contains: list[str] | tuple[str, ...] = (),
    url_col: str = "url",
) -> DataFrame:
    """Drop captures whose raw URL (scheme included, case-sensitive) matches
    any LIKE pattern, starts with any prefix or contains any text."""
    u = F.col(url_col)
    cond = F.lit(False)
    for p in like:
        cond = cond | u.like(p)
    for p in prefixes:
        cond = cond | u.startswith(p)
    for p in contains:
        cond = cond | u.contains(p)
    return df.where(~F.coalesce(cond, F.lit(False)))


def full_match(col: Column, regex: str) -> Column:
    """Whole-value regular-expression match.  ``\\z`` anchors at the very end,
    so a final newline is not taken as the end of the value."""
    return col.rlike("^(?:" + regex + r")\z")


def url_regex(df: DataFrame, regex: str, full: bool = True, negate: bool = False, url_col: str = "url") -> DataFrame:
    """Keep (or, with ``negate``, drop) captures whose raw URL matches a
    regular expression, over its whole length unless ``full`` is False."""
    u = F.col(url_col)
    cond = full_match(u, regex) if full else u.rlike(regex)
    return df.where(~cond if negate else cond)


def text_condition(col: Column, kind: str, values) -> Column:
    """One comparison of a text column.

    ``kind`` is ``eq``, ``in``, ``prefix``, ``suffix``, ``contains``, ``like``,
    ``glob`` (``*`` and ``%`` as any run), ``regex`` (anywhere) or
    ``regex_full`` (the whole value).  Several values are alternatives.
    """
    vals = [values] if isinstance(values, str) else list(values)
    if kind in ("eq", "in"):
        return col.isin(vals)
    conds = []
    for v in vals:
        if kind == "prefix":
            conds.append(col.startswith(v))
        elif kind == "suffix":
            conds.append(col.endswith(v))
        elif kind == "contains":
            conds.append(col.contains(v))
        elif kind == "like":
            conds.append(col.like(v))
        elif kind == "glob":
            conds.append(col.like(_wildcard_to_like(v)))
        elif kind == "regex":
            conds.append(col.rlike(v))
        elif kind == "regex_full":
            conds.append(full_match(col, v))
        else:
            raise ValueError(f"unknown match kind {kind!r}")
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def urlkey_match(df: DataFrame, pattern, kind: str = "like", negate: bool = False) -> DataFrame:
    """Filter on the index's own ``urlkey`` as stored (never recomputed)."""
    cond = F.coalesce(text_condition(F.col("urlkey"), kind, pattern), F.lit(False))
    return df.where(~cond if negate else cond)


__all__ = [
    "scope_condition", "url_exact", "url_prefix", "url_domain", "url_wildcard",
    "url_exclude", "url_regex", "urlkey_match", "text_condition", "like_escape",
]
