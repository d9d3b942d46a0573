"""Short licence notices in texts, with a bounded number of typing errors.

A notice that may have k errors is split into k + 1 parts.  However the errors fall,
one part stays whole, so exact searches for the parts find every candidate.  The
``regex`` library then matches the notice with at most k errors around each candidate.

Texts are compared as words: case, punctuation and line breaks are no errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.text_blocks import text_blocks


class Notice(NamedTuple):
    """A label, the words that stand for it (a-z, 0-9 and single spaces), and how many characters may be wrong."""

    label: str
    words: str
    errors: int = 0


# Names that stand for a licence wherever they occur, without errors.
NAMES = [
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
]

# Usual wording of short notices; one error for every 16 characters or so.
NOTICES = [
    Notice("mit", "released under the mit license", 1),
    Notice("mit", "licensed under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 5),
    Notice("apache", "licensed under the apache license version 2 0", 2),
    Notice("gpl", "licensed under the gnu general public license", 2),
    Notice("gpl", "under the terms of the gnu general public license", 3),
    Notice("lgpl", "under the terms of the gnu lesser general public license", 3),
    Notice("agpl", "licensed under the gnu affero general public license", 3),
    Notice("mpl", "subject to the terms of the mozilla public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 5),
    Notice("bsd", "licensed under the bsd 3 clause license", 2),
    Notice("cc-by", "licensed under cc by 4 0", 1),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", 3),
    Notice("cc0", "dedicated to the public domain under cc0 1 0", 2),
]

BLOCK_BYTES = 1 << 22
FOUND = "array<struct<label:string,notice:string,allowed:int,errors:int,first_word:long,start:long,end:long>>"

# What a byte counts as: a-z and 0-9 as they are, A-Z as a-z, the first byte of any
# character beyond ASCII as one that no notice has, its other bytes as nothing.
_KINDS = np.full(256, 32, np.uint8)
_KINDS[48:58] = np.arange(48, 58)
_KINDS[97:123] = _KINDS[65:91] = np.arange(97, 123)
_KINDS[128:192], _KINDS[192:] = 0, 255


class Plain(NamedTuple):
    """Texts as words between single spaces, one byte for each character, a line break after each text."""

    raw: bytes
    char: np.ndarray
    """Position among all characters, for each byte."""
    word_starts: np.ndarray
    text_ends: np.ndarray


def plain(raw: np.ndarray, offsets: np.ndarray) -> Plain:
    """Text d is raw[offsets[d]:offsets[d + 1]]."""
    n = len(offsets) - 1
    kinds = np.full(len(raw) + n, 10, np.uint8)
    kinds[np.arange(len(raw)) + np.repeat(np.arange(n), np.diff(offsets))] = _KINDS[raw]
    kinds = kinds[kinds > 0]
    gap = kinds == 32
    keep = np.flatnonzero(~gap | np.append(True, ~gap[:-1]))
    kinds = kinds[keep]
    inside = (kinds != 32) & (kinds != 10)
    return Plain(kinds.tobytes(), keep, np.flatnonzero(inside & ~np.append(False, inside[:-1])), np.flatnonzero(kinds == 10))


class Search:
    """Finds one notice."""

    def __init__(self, notice: Notice):
        self.notice, words, k = notice, notice.words, notice.errors
        cuts = [len(words) * i // (k + 1) for i in range(k + 2)]
        self.parts = [(cuts[i], words[cuts[i] : cuts[i + 1]].encode()) for i in range(k + 1)]
        fuzzy = b"{e<=%d}" % k if k else b""
        self.pattern = regex.compile(rb"(?e)(?<![^ \n])(?:" + regex.escape(words.encode(), literal_spaces=True) + b")" + fuzzy + rb"(?![^ \n])")

    def candidates(self, raw: bytes) -> list[tuple[int, int]]:
        """Stretches of text where the notice may stand, apart from each other."""
        reach, found = self.notice.errors + 1, []
        for offset, part in self.parts:
            at = raw.find(part)
            while at >= 0:
                found.append((max(0, at - offset - reach), at - offset + len(self.notice.words) + reach))
                at = raw.find(part, at + 1)
        merged: list[tuple[int, int]] = []
        for begin, end in sorted(found):
            if merged and begin <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((begin, end))
        return merged

    def find(self, raw: bytes) -> Iterator[tuple[int, int, int]]:
        """First byte, byte after the last and number of errors of each place within a text."""
        for begin, end in self.candidates(raw):
            while begin < end:
                stop = raw.find(b"\n", begin, end)
                stop = end if stop < 0 else stop
                for m in self.pattern.finditer(raw, begin, stop):
                    yield m.start(), m.end(), sum(m.fuzzy_counts)
                begin = stop + 1


def _scan(batches: Iterator[pa.RecordBatch], notices: list[Notice]) -> Iterator[pa.RecordBatch]:
    searches = [Search(x) for x in notices]
    kinds = pa.struct([("label", pa.string()), ("notice", pa.string()), ("allowed", pa.int32()), ("errors", pa.int32()), ("first_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    for block in text_blocks(batches, "_text", BLOCK_BYTES):
        texts = plain(block.raw, block.offsets)
        words = np.concatenate([[0], np.searchsorted(texts.word_starts, texts.text_ends)])
        begins = np.concatenate([[0], texts.char[texts.text_ends[:-1]] + 1])
        found: list[list[dict]] = [[] for _ in range(len(block))]
        for search in searches:
            for start, end, errors in search.find(texts.raw):
                text = int(np.searchsorted(texts.text_ends, start))
                word = int(np.searchsorted(texts.word_starts, start, side="right")) - 1
                if texts.word_starts[word] < start:
                    word += 1
                place = {"first_word": word - int(words[text]), "start": int(texts.char[start] - begins[text]), "end": int(texts.char[end - 1] + 1 - begins[text])}
                found[text].append({"label": search.notice.label, "notice": search.notice.words, "allowed": search.notice.errors, "errors": errors, **place})
        columns = [block.rows.column("id"), pa.array(np.diff(words)), pa.array(found, pa.list_(kinds))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "found"])


def find_notices(docs: DataFrame, notices: Iterable[Notice] = (*NAMES, *NOTICES), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find notices in every whole text.

    Returns per row ``id_col``; ``n_words``, runs of letters, digits and characters
    beyond ASCII; ``found``, an array with, for each place, the label, the notice,
    how many errors are allowed and how many there are, the number of its first word
    and the characters from ``start`` to before ``end`` of the text, all counted from
    0.  A notice begins and ends with whole words.  Null texts are empty.  Rows
    without an id are left out; repeated rows come out each time.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_scan, notices=list(notices)), f"id {kind}, n_words long, found {FOUND}").withColumnRenamed("id", id_col)
