"""Header blocks as maps, built with Spark higher-order functions.

A block is split into lines at CRLF or LF.  Each line is split at its first
``": "`` into a name and a value; lines without one are skipped.  Names keep
their case.  A name seen again gets its values joined by ``", "`` in order,
which is how repeated ``Set-Cookie`` lines are kept.  Every line counts,
including the last one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions.util import as_col


def split_lines(text) -> Column:
    return F.split(as_col(text), "\r\n|\n")


def header_map_from_lines(lines) -> Column:
    """``map<string,string>`` of an array of header lines."""
    with_sep = F.filter(as_col(lines), lambda l: F.instr(l, ": ") > 0)
    pairs = F.transform(
        with_sep,
        lambda l: F.struct(
            F.substring_index(l, ": ", 1).alias("k"),
            l.substr(F.instr(l, ": ") + 2, F.length(l) + 1).alias("v"),
        ),
    )
    names = F.array_distinct(F.transform(pairs, lambda p: p["k"]))
    values = F.transform(
        names,
        lambda n: F.array_join(F.transform(F.filter(pairs, lambda p: p["k"] == n), lambda p: p["v"]), ", "),
    )
    return F.map_from_arrays(names, values)


def header_map(block) -> Column:
    """``map<string,string>`` of a header block (text)."""
    return header_map_from_lines(split_lines(block))
