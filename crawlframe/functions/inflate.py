"""Inflating gzip and zlib data: the one step Spark has no built-in for.

:func:`inflate_first_member` is an Arrow-batched pandas UDF: Spark ships
column batches to Python, ``zlib`` inflates each value, and the result goes
back as a struct column, in pieces of PIECE_BYTES, since a batch may be many
times larger once inflated.  Everything around it (finding records, splitting
headers, filtering) stays in JVM expressions.

The functions are marked as nondeterministic, though they aren't: Spark then
never runs them again to evaluate a filter on their result.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.functions.util import as_col

# Ship this module's code with the UDF itself, so Python workers need only
# pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest binary value that a Spark row can hold.
MAX_VALUE_BYTES = (1 << 31) - 16

# Stands for the compressed size of a value that inflates to more than that.
TOO_LARGE = -1

# Inflated bytes that a task holds before it passes them on (a single value may be larger).
PIECE_BYTES = 8 << 20

GZIP_MAGIC = b"\x1f\x8b"
ZLIB_MAGICS = (b"\x78\x01", b"\x78\x9c", b"\x78\xda")

INFLATE_TYPE = T.StructType(
    [
        T.StructField("data", T.BinaryType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("consumed", T.LongType()),
    ]
)
RECORD_TYPE = T.StructType(
    INFLATE_TYPE.fields
    + [T.StructField("a", T.IntegerType()), T.StructField("sep", T.IntegerType()), T.StructField("b", T.IntegerType())]
)


def inflate_member(data: bytes | None, wbits: int):
    """Inflate the first member of ``data``.

    Returns ``(inflated, consumed)`` when the member is complete, where
    ``consumed`` is its compressed size, else ``None``.  A value too large for
    a row gives ``(None, TOO_LARGE)``.
    """
    if data is None:
        return None
    d = zlib.decompressobj(wbits=wbits)
    try:
        out = d.decompress(data, MAX_VALUE_BYTES)
    except zlib.error:
        return None
    if not d.eof:
        return (None, TOO_LARGE) if d.unconsumed_tail else None
    return out, len(data) - len(d.unused_data)


def _inflated(value: bytes | None, mode: str):
    """``data, ok, consumed`` of one value."""
    b = bytes(value) if value is not None else b""
    res = None
    if mode in ("gzip", "auto") and b[:2] == GZIP_MAGIC:
        res = inflate_member(b, 31)
    elif mode == "auto" and b[:2] in ZLIB_MAGICS:
        res = inflate_member(b, 15)
    return (None, False, None) if res is None else (res[0], res[0] is not None, res[1])


def _pieces(batches: Iterator[pd.Series], mode: str) -> Iterator[tuple[pd.Series, pd.DataFrame]]:
    """The values of each batch with what they inflate to, a piece at a time."""
    for values in batches:
        rows, start, held = [], 0, 0
        for n, value in enumerate(values, 1):
            rows.append(_inflated(value, mode))
            held += len(rows[-1][0] or b"")
            if held >= PIECE_BYTES or n == len(values):
                yield values[start:n], pd.DataFrame(dict(zip(("data", "ok", "consumed"), map(list, zip(*rows)))))
                rows, start, held = [], n, 0


def blank_lines(data: bytes) -> tuple[int, int, int]:
    """1-based positions of a record's two blank lines and their width.

    ``a`` is the first CRLF CRLF, else the first LF LF (0 when neither);
    ``b`` is the next blank line of the same kind after ``a`` (0 when none);
    ``sep`` is 4 for CRLF and 2 for LF."""
    a = data.find(b"\r\n\r\n")
    if a >= 0:
        b = data.find(b"\r\n\r\n", a + 4)
        return a + 1, 4, b + 1
    a = data.find(b"\n\n")
    if a >= 0:
        b = data.find(b"\n\n", a + 2)
        return a + 1, 2, b + 1
    return 0, 2, 0


def _records(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for _, out in _pieces(batches, "gzip"):
        spots = [blank_lines(d) if d is not None else (None, None, None) for d in out["data"]]
        out["a"] = [s[0] for s in spots]
        out["sep"] = [s[1] for s in spots]
        out["b"] = [s[2] for s in spots]
        yield out


@F.pandas_udf(INFLATE_TYPE)
def _gzip_member_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for _, out in _pieces(batches, "gzip"):
        yield out


@F.pandas_udf(RECORD_TYPE)
def _record_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from _records(batches)


@F.pandas_udf(INFLATE_TYPE)
def _auto_member_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for _, out in _pieces(batches, "auto"):
        yield out


def inflate_first_member(data, fmt: str = "gzip") -> Column:
    """Struct ``data, ok, consumed`` for a binary column.

    ``fmt="gzip"`` accepts only gzip members (``1F 8B``), as stored WARC
    records are; ``fmt="auto"`` also accepts zlib streams (``78 01``,
    ``78 9C``, ``78 DA``), as replay bodies may be.  ``ok`` is False for
    anything else, and for truncated or corrupt data.
    """
    udf = _gzip_member_udf if fmt == "gzip" else _auto_member_udf
    return udf.asNondeterministic()(as_col(data))


def inflate_record(data) -> Column:
    """Struct ``data, ok, consumed, a, sep, b`` of a stored WARC record: the
    inflated first gzip member and the positions of its two blank lines
    (see :func:`blank_lines`)."""
    return _record_udf.asNondeterministic()(as_col(data))


@F.pandas_udf(T.BinaryType())
def decoded_body(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Bodies inflated if they are gzip or zlib data, else unchanged; for use under a name in SQL."""
    for values, found in _pieces(batches, "auto"):
        yield pd.Series([data if ok else value for data, ok, value in zip(found["data"], found["ok"], values)], dtype=object)


@F.pandas_udf(RECORD_TYPE)
def opened_record(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """As :func:`inflate_record`, for use under a name in SQL."""
    yield from _records(batches)
