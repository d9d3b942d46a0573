"""Byte-pair encoding of whole texts, long ones by tree concatenation.

The ids are those of the tokenizers library.  Two things make it fit for a
large corpus:

* Words between ASCII spaces encode independently, and few distinct words make
  up most of a corpus, so each task encodes a word once and copies its ids.
* A text longer than LEAF_CHARS is cut into leaves anywhere, also inside words.
  Leaves are rows of their own, encoded in parallel.  Then neighbours are joined
  pairwise, up a tree: a window around the join is encoded anew and grows until
  it shares a token with the left side and one with the right side.  Byte-pair
  encoding is decided between adjacent tokens, so from a shared token on, either
  side can be kept as it is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlframe.llm.text_blocks import Block, text_blocks

LEAF_CHARS = 1 << 16
KNOWN_WORDS = 1 << 20
"""Distinct words whose ids a worker keeps; beyond it, it starts over."""
LONGEST_KNOWN = 128
"""Bytes of the longest word kept."""
TOGETHER = 200
"""New words encoded in one go."""


class Encoded(NamedTuple):
    """Token ids and the character where each token starts."""

    ids: np.ndarray
    starts: np.ndarray


def encode_span(tokenizer: Tokenizer, text: str, begin: int = 0) -> Encoded:
    """Encode text, which starts at character begin of its document."""
    found = tokenizer.encode(text, add_special_tokens=False)
    return Encoded(np.array(found.ids, np.uint32), np.array([a for a, _ in found.offsets], np.int64) + begin)


def _agreement(a: Encoded, b: Encoded, first: int, last: int) -> tuple[int, int] | None:
    """Indexes in a and b of the first token both have, starting at a character from first to before last."""
    i, end = np.searchsorted(a.starts, [first, last])
    at = np.searchsorted(b.starts, a.starts[i:end])
    same = at < len(b.ids)
    same[same] = (b.starts[at[same]] == a.starts[i:end][same]) & (b.ids[at[same]] == a.ids[i:end][same])
    same[1:] &= a.starts[i + 1 : end] != a.starts[i : end - 1]
    hits = np.flatnonzero(same)
    return (int(i + hits[0]), int(at[hits[0]])) if len(hits) else None


def join(tokenizer: Tokenizer, text: str, begin: int, cut: int, left: Encoded, right: Encoded) -> Encoded:
    """The encoding of text, given those of its parts before and from character
    cut; text starts at character begin of the document, as do all positions."""
    reach, end = 8, begin + len(text)
    while True:
        i, j = len(left.ids) - reach, reach
        a = int(left.starts[i]) if i > 0 else begin
        b = int(right.starts[j]) if j < len(right.ids) else end
        window = encode_span(tokenizer, text[a - begin : b - begin], a)
        before = (0, 0) if a == begin else _agreement(left, window, a, cut)
        after = (len(right.ids), len(window.ids)) if b == end else _agreement(right, window, cut, b)
        if before and after and before[1] <= after[1]:
            return Encoded(*(np.concatenate([x[: before[0]], w[before[1] : after[1]], y[after[0] :]]) for x, w, y in zip(left, window, right, strict=True)))
        reach *= 2


def join_leaves(tokenizer: Tokenizer, texts: list[str], leaves: list[Encoded]) -> np.ndarray:
    """Join the leaves of one document, neighbours first."""
    begins = np.cumsum([0, *map(len, texts)]).tolist()
    nodes = [(begins[k], text, leaf) for k, (text, leaf) in enumerate(zip(texts, leaves, strict=True))]
    while len(nodes) > 1:
        paired = [
            (a, s + t, join(tokenizer, s + t, a, b, left, right))
            for (a, s, left), (b, t, right) in zip(nodes[::2], nodes[1::2], strict=False)
        ]
        nodes = paired + nodes[2 * len(paired) :]
    return nodes[0][2].ids


class WordEncoder:
    """Encodes blocks of texts; remembers the ids of the words it has seen."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _store(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Put the ids of some words into the pool; where each word's ids begin
        and how many there are.  Encoding many words as one text is cheapest."""
        lines = [words[k : k + TOGETHER] for k in range(0, len(words), TOGETHER)]
        counts, ids = [], []
        for line, found in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False), strict=True):
            begins = np.cumsum([0, *(len(w) + 1 for w in line)])
            counts.append(np.diff(np.searchsorted([a for a, _ in found.offsets], begins)))
            ids += found.ids
        count = np.concatenate(counts)
        first = self.used + np.cumsum(count) - count
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return first, count

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        words = block.words(fold=False)
        if len(self.keys) > KNOWN_WORDS:
            self.forget()
        raw = block.raw.tobytes()
        spell = lambda which: [raw[a:b].decode() for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True)]
        long = np.flatnonzero(words.ends - words.starts > LONGEST_KNOWN)
        words.hashes[long] = 0
        kinds, where, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, kinds)
        new = np.ones(len(kinds), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != kinds[inside]
        if new.any():
            first, count = self._store(spell(where[new]))
            self.first, self.count = np.insert(self.first, at[new], first), np.insert(self.count, at[new], count)
            self.keys = np.insert(self.keys, at[new], kinds[new])
            at = np.searchsorted(self.keys, kinds)
        first, count = self.first[at][kind], self.count[at][kind]
        if len(long):
            first[long], count[long] = self._store(spell(long))
        ends = np.cumsum(count)
        ids = self.pool[np.repeat(first - ends + count, count) + np.arange(int(ends[-1]) if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[words.bounds]


@lru_cache(maxsize=2)
def word_encoder(model: str) -> WordEncoder:
    """One encoder for each tokenizer and worker; model: the tokenizer's JSON text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return WordEncoder(tokenizer)


Finish = Callable[[WordEncoder, pa.Array, np.ndarray, np.ndarray], pa.RecordBatch]
"""Makes output rows of (encoder, document ids, token ids end to end, where each document's begin)."""


def token_lists(encoder: WordEncoder, docs: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """One row per document: id, token_ids."""
    return pa.RecordBatch.from_arrays([docs, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["id", "token_ids"])


def decode(encoder: WordEncoder, ids: np.ndarray) -> str:
    """The text of some ids, special tokens included."""
    return encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def _encode_short(batches: Iterator[pa.RecordBatch], model: str, finish: Finish) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(model)
    for block in text_blocks(batches, "_text"):
        yield finish(encoder, block.rows.column("id"), *encoder.encode(block))


def _encode_leaves(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    tokenizer = word_encoder(model).tokenizer
    for batch in batches:
        for k, text in enumerate(batch.column("_text")):
            leaf = encode_span(tokenizer, text.as_py())
            row = batch.slice(k, 1)
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array([leaf.ids.astype(np.int64)]), pa.array([leaf.starts])], ["id", "leaf", "_text", "ids", "starts"])


def _join_document(table: pa.Table, model: str, finish: Finish) -> pa.Table:
    encoder, table = word_encoder(model), table.sort_by("leaf")
    texts = table["_text"].to_pylist()
    begins = np.cumsum([0, *map(len, texts)])
    leaves = [Encoded(np.array(i, np.uint32), np.array(s, np.int64) + b) for i, s, b in zip(table["ids"].to_pylist(), table["starts"].to_pylist(), begins, strict=False)]
    ids = join_leaves(encoder.tokenizer, texts, leaves)
    return pa.Table.from_batches([finish(encoder, table["id"].combine_chunks()[:1], ids, np.array([0, len(ids)]))])


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    finish: Finish = token_lists,
    schema: str = "token_ids array<int>",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode every whole text without adding special tokens.

    By default returns ``id_col, token_ids``; finish and schema (columns after
    the id) let a caller derive something smaller where the ids are made.  Null
    and empty texts have no ids.  Rows without an id are left out; of rows repeated
    with the same id, texts longer than leaf_chars come out once, others each time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {schema}"
    long = F.length("_text") > leaf_chars
    short = texts.where(~long).mapInArrow(partial(_encode_short, model=model, finish=finish), schema)
    parts = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{leaf_chars}}}"), F.lit(0))
    leaves = texts.where(long).select("id", F.posexplode(parts).alias("leaf", "_text")).dropDuplicates(["id", "leaf"])
    kind = texts.schema["id"].dataType.simpleString()
    leaves = leaves.mapInArrow(partial(_encode_leaves, model=model), f"id {kind}, leaf int, _text string, ids array<long>, starts array<long>")
    joined = leaves.groupBy("id").applyInArrow(lambda table: _join_document(table, model, finish), schema)
    return short.unionAll(joined).withColumnRenamed("id", id_col)
