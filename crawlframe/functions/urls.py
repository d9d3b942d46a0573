"""Canonical URL keys, sites and hosts as column expressions.

``url_key`` is this engine's canonical page key, modelled on the SURT keys
that archive index servers compute:

* lower-case the URL;
* drop the scheme (``http://``), user info (``user:pw@``), a leading ``www.``,
  port 80 or 443, and the fragment (``#...``);
* reverse the host labels and join them with commas;
* append ``)``, the path (``/`` when empty) and the query.

So ``https://www.Example.com:443/a?b#c`` becomes ``com,example)/a?b``.
Servers normalise further (they sort query arguments, for instance), so a key
computed here is only compared with other computed keys, never written over a
``urlkey`` that came from an index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.util import as_col

_SCHEME = r"^[a-z][a-z0-9+.\-]*://"


def _without_scheme_and_fragment(lowered: Column) -> Column:
    no_scheme = F.regexp_replace(lowered, _SCHEME, "")
    return F.regexp_replace(no_scheme, r"(?s)#.*$", "")


# One pass over the lower-cased URL: optional scheme, optional user info,
# optional leading "www.", then host, port, path and query; the fragment and
# anything after it are dropped.  The parts come out joined by \u0001.
_URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.\-]*://)?(?:[^/?#]*@)?(?:www\.)?"
    r"([^/?#:]*)(:[0-9]*)?([^?#]*)(\?[^#]*)?.*$"
)
_SEP = "\u0001"


def url_key(url) -> Column:
    """Canonical key of a URL column (see module docstring)."""
    parts = F.split(
        F.regexp_replace(F.lower(as_col(url)), _URL_PARTS, "$1" + _SEP + "$2" + _SEP + "$3" + _SEP + "$4"),
        _SEP,
    )
    host, port, path, query = (F.get(parts, i) for i in range(4))
    port = F.when(port.isin(":80", ":443"), F.lit("")).otherwise(port)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    path = F.when(path == "", F.lit("/")).otherwise(path)
    return F.concat(reversed_host, port, F.lit(")"), path, query)


def url_key_literal(url: str) -> str:
    """The same key for a Python string, used to turn a scope argument into
    the key prefix that the column expression is compared with."""
    import re

    s = url.lower()
    s = re.sub(_SCHEME, "", s)
    s = re.sub(r"(?s)#.*$", "", s)
    m = re.match(r"^([^/?#]*)(.*)$", s, re.S)
    authority, rest = m.group(1), m.group(2)
    host = re.sub(r"^.*@", "", authority)
    host = re.sub(r":(80|443)$", "", host)
    host = re.sub(r"^www\.", "", host)
    pm = re.search(r"(:[0-9]*)$", host)
    port = pm.group(1) if pm else ""
    bare = re.sub(r":[0-9]*$", "", host)
    rev = ",".join(reversed(bare.split(".")))
    qpos = rest.find("?")
    path, query = (rest, "") if qpos < 0 else (rest[:qpos], rest[qpos:])
    return f"{rev}{port}){path or '/'}{query}"


def site_of_key(key) -> Column:
    """The part of a key before its first ``)``: the reversed host, such as
    ``com,example``.  The whole key when it has no ``)``."""
    return F.substring_index(as_col(key), ")", 1)


def host_of_url(url) -> Column:
    """Lower-cased host of a URL: the text after ``://`` up to the first
    ``/``, ``?``, ``#`` or ``:``, with user info before ``@`` removed."""
    s = F.lower(as_col(url))
    after = F.regexp_extract(s, r"^(?:[^:/?#]*://)?(.*)$", 1)
    authority = F.regexp_extract(after, r"^([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    return F.regexp_extract(no_user, r"^([^:]*)", 1)


def scheme_and_host(url) -> Column:
    """``scheme://host[:port]`` of a raw URL: everything up to the first ``/``
    after ``://`` (the whole URL when there is no further ``/``).  NULL when
    the URL has no ``://``."""
    u = as_col(url)
    return F.when(
        F.instr(u, "://") > 0,
        F.regexp_extract(u, r"^([^:]*://[^/]*)", 1),
    )


def absolutize(link, page_url) -> Column:
    """Absolute form of a link found on ``page_url``: kept when it starts with
    ``http://`` or ``https://``; prefixed with the page's scheme and host when
    it starts with ``/``; NULL otherwise."""
    l = as_col(link)
    return (
        F.when(l.startswith("http://") | l.startswith("https://"), l)
        .when(l.startswith("/"), F.concat(scheme_and_host(page_url), l))
    )


def comparable_url(url) -> Column:
    """URL text that wildcard scopes are matched against: lower-cased, with the
    scheme, ``://`` and the fragment removed."""
    return _without_scheme_and_fragment(F.lower(as_col(url)))
