"""Suffix sorting by induction, with queues that spill to disk.

Only suffixes that start a rising stretch after a fall are sorted directly; the
order of all others follows from them in two sweeps.  Each sweep is driven by a
priority queue: the suffix before a sorted one enters the queue of its first
byte, behind those that came earlier.  Queues take and give whole arrays and
move to temporary files when they hold more than their share of memory.  The
text itself, one byte for each suffix, stays mapped.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np

QUEUED = 8 << 20
"""Suffixes that a queue keeps in memory."""


class SuffixQueue:
    """Suffixes by first byte, each byte's in order of arrival."""

    def __init__(self, queued: int = QUEUED):
        self.parts: dict[int, list] = defaultdict(list)
        self.limit, self.held, self.file, self.end = queued, 0, None, 0

    def push(self, byte: int, suffixes: np.ndarray) -> None:
        self.parts[byte].append(suffixes)
        self.held += len(suffixes)
        if self.held > self.limit:
            self._spill()

    def push_by_byte(self, bytes_: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(bytes_, kind="stable")
        ends = np.cumsum(np.bincount(bytes_, minlength=256))
        begins = np.concatenate([[0], ends[:-1]])
        for byte in np.flatnonzero(ends > begins):
            self.push(int(byte), suffixes[order[begins[byte] : ends[byte]]])

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(self.end)
        for parts in self.parts.values():
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = (self.end, len(part))
                    self.file.write(part.astype(np.int64).tobytes())
                    self.end += 8 * len(part)
        self.held = 0

    def _read(self, part: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(part, np.ndarray):
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(8 * part[1]), np.int64)

    def pop(self, byte: int) -> Iterator[np.ndarray]:
        """Take out a byte's suffixes in order, also those that arrive meanwhile;
        small arrivals are taken together."""
        while parts := self.parts[byte]:
            taken = 1 + int(np.searchsorted(np.cumsum([len(p) if isinstance(p, np.ndarray) else p[1] for p in parts]), self.limit))
            self.parts[byte] = parts[taken:]
            self.held -= sum(len(p) for p in parts[:taken] if isinstance(p, np.ndarray))
            yield np.concatenate([self._read(p) for p in parts[:taken]])

    def each(self, byte: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Read a byte's suffixes and leave them in."""
        for part in self.parts[byte][::-1] if backwards else self.parts[byte]:
            yield self._read(part)[::-1] if backwards else self._read(part)


def _induce(text: np.ndarray, seeds: SuffixQueue, queued: int) -> tuple[SuffixQueue, SuffixQueue]:
    """From the order of the seeds, that of all suffixes: falling ones ascending,
    rising ones descending, both by first byte."""

    def before(suffixes: np.ndarray, test: Callable) -> tuple[np.ndarray, np.ndarray]:
        suffixes = suffixes[suffixes > 0]
        bytes_ = text[suffixes - 1]
        good = test(bytes_, text[suffixes])
        return bytes_[good], suffixes[good] - 1

    coming, falling = SuffixQueue(queued), SuffixQueue(queued)
    for byte in range(256):
        for suffixes in coming.pop(byte):
            falling.push(byte, suffixes)
            coming.push_by_byte(*before(suffixes, np.greater_equal))
        for suffixes in seeds.each(byte):
            coming.push_by_byte(*before(suffixes, np.greater))
    coming, rising = SuffixQueue(queued), SuffixQueue(queued)
    coming.push(0, np.array([len(text) - 1]))
    for byte in range(255, -1, -1):
        for suffixes in coming.pop(byte):
            rising.push(byte, suffixes)
            coming.push_by_byte(*before(suffixes, np.less_equal))
        for suffixes in falling.each(byte, backwards=True):
            coming.push_by_byte(*before(suffixes, np.less))
    return falling, rising


def same_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Whether length bytes from a on equal those from b on; text needs 8 further bytes."""
    words = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    length = np.broadcast_to(length, a.shape)
    same, open_, at = np.zeros(len(a), bool), np.arange(len(a)), 0
    while len(open_):
        left = length[open_] - at
        shift = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        equal = ((words[a[open_] + at] ^ words[b[open_] + at]) << shift) == 0
        same[open_[equal & (left <= 8)]] = True
        open_, at = open_[equal & (left > 8)], at + 8
    return same


def sorted_suffixes(text: np.ndarray, depth: int, queued: int = QUEUED) -> Iterator[np.ndarray]:
    """All suffixes of text in the order of their first depth bytes, in pieces.

    text: pieces that each end with a 0 and have none inside, then 8 more bytes,
    which don't count.  Suffixes that are equal up to the end of their piece come in any order.
    """
    padded, text = text, text[:-8]
    n = len(text)
    # A suffix rises if the first byte that differs from its own is larger.
    differs = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rises = np.append(text[differs[:-1]] < text[differs[:-1] + 1], True)
    rises = np.repeat(rises, np.diff(differs, prepend=-1))
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    del differs, rises

    first = SuffixQueue(queued)
    first.push_by_byte(text[seeds], seeds)
    _, rising = _induce(text, first, queued)
    seeded = np.zeros(n, bool)
    seeded[seeds] = True
    order = np.concatenate([p[seeded[p]] for byte in range(256) for p in rising.each(byte, backwards=True)]).astype(np.int64)
    index = np.searchsorted(seeds, order)
    length = np.append(np.diff(seeds) + 1, 1)[index]
    new = np.ones(len(order), bool)
    new[1:] = (length[1:] != length[:-1]) | ~same_bytes(padded, order[1:], order[:-1], length[1:])
    names = np.empty(len(seeds) + 1, np.int64)
    names[index] = np.cumsum(new)
    names[-1] = 0
    # Names of longer and longer stretches, until they reach depth or differ; a stretch has two bytes at least.
    reach, count = 1, int(new.sum())
    while count < len(seeds) and 2 * reach < depth:
        ahead = names[np.minimum(np.arange(len(seeds)) + reach, len(seeds))]
        kinds, found = np.unique(names[:-1] * (len(seeds) + 1) + ahead, return_inverse=True)
        names[:-1], reach, count = found + 1, 2 * reach, len(kinds)
    order = seeds[np.argsort(names[:-1], kind="stable")]

    second = SuffixQueue(queued)
    second.push_by_byte(text[order], order)
    falling, rising = _induce(text, second, queued)
    for byte in range(256):
        yield from falling.each(byte)
        yield from rising.each(byte, backwards=True)
