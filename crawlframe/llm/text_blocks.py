"""Text columns as flat byte arrays, so that tasks work on many documents at once.

Spark hands a task its rows as Arrow batches.  The helpers here cut a batch into
blocks of bounded size and find the words of a whole block with array
operations.  A word is a maximal run of bytes other than space and the control
characters 9 to 13; all of these are single bytes in UTF-8, so words can be cut
out of the encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Text bytes handled at once; the working arrays take some 40 times as much."""

SPACES = [9, 10, 11, 12, 13, 32]
MIX = np.uint64(0xD6E8FEB86659FD93)
BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _byte_values(fold: bool) -> np.ndarray:
    """One random odd value for each byte; 0 for spaces; if fold, A-Z as a-z."""
    values = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold:
        values[65:91] = values[97:123]
    values[SPACES] = 0
    return values


BYTE_VALUES = {fold: _byte_values(fold) for fold in (True, False)}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, at least; kept for the next call."""
    if len(_POWERS.get(base, ())) < n:
        powers = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.multiply.accumulate(powers)
    return _POWERS[base][:n]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class Words:
    """The words of a block, in order."""

    hashes: np.ndarray
    """64-bit hash of each word's bytes."""
    starts: np.ndarray
    """First byte of each word in the block."""
    ends: np.ndarray
    """Byte after each word."""
    bounds: np.ndarray
    """Document d holds the words from bounds[d] to bounds[d + 1]."""


@dataclass
class Block:
    """Some rows of a batch and the bytes of their texts; null texts are empty."""

    rows: pa.RecordBatch
    raw: np.ndarray
    offsets: np.ndarray
    """Text d is raw[offsets[d]:offsets[d + 1]]."""

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy(zero_copy_only=False)

    def words(self, fold: bool = True) -> Words:
        """fold: words that differ in the case of A-Z only get the same hash."""
        values = BYTE_VALUES[fold][self.raw]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = self.offsets[:-1][self.offsets[:-1] < len(values)]
        first[begins] = inside[begins]
        starts = np.flatnonzero(first)
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[begins[begins > 0] - 1] = inside[begins[begins > 0] - 1]
        ends = np.flatnonzero(last) + 1
        if len(starts):
            values *= _powers(BASE, len(values))
            inverse = _powers(pow(BASE, -1, 1 << 64), len(values))
            hashes = mix(np.add.reduceat(values, starts) * inverse[starts] + (ends - starts).astype(np.uint64))
        else:
            hashes = np.zeros(0, np.uint64)
        return Words(hashes, starts, ends, np.searchsorted(starts, self.offsets))


def text_blocks(batches: Iterator[pa.RecordBatch], text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about block_bytes of text, one row at least."""
    for batch in batches:
        texts = batch.column(text_col).fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + block_bytes, side="right")) - 1)
            yield Block(batch.slice(begin, end - begin), raw[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
            begin = end
