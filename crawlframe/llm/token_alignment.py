"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cover a text's bytes without gaps, so their tokens form groups that
begin and end together.  Groups are found by pointer jumping: every token points to
the farthest-right token that overlaps it, and all pointers are followed at once,
twice as far each time, until they rest at the last token of their group.

Neither tokenizer merges across a space that follows other text.  Texts are cut
there, each distinct piece of a block is tokenized and aligned once, and workers
remember the tokens of the pieces they have seen.  Tokens are stored by block in the
shared checkpoint folder, since id pairs must be counted over all texts before a
text can be described.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.text_blocks import BASE, Block, _powers, mix, text_blocks
from crawlframe.session import cut_lineage, scratch_path

BLOCK_BYTES = 1 << 19
KNOWN_TOKENS = 1 << 22
"""Tokens of distinct pieces a worker keeps (8 bytes each); beyond it, it starts over."""
SENT_PAIRS = 1 << 22
"""Up to so many linked id pairs (17 bytes each) are sent to every task; more are joined."""
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where byte-level tokenizers cut texts before they merge bytes."""
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
STORED = "sizes array<int>, packed binary"
"""Lengths of six arrays (where each text's pieces begin, the number of each piece, token
counts of distinct pieces on both sides, their tokens), and all their numbers, compressed."""


def slices(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of some slices, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token of a, then of b, the last token of its group.

    The arrays hold the byte after each token; both sides cover the same bytes."""
    n = len(a_ends)
    if not n:
        return np.zeros(0, np.int64)
    over_a = n + np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    points = np.concatenate([over_a, np.where(a_ends[over_b] > b_ends, over_b, n + np.arange(len(b_ends)))])
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            return points
        points = farther


class Alignment(NamedTuple):
    """Tokens of both sides by group, and every overlapping pair of tokens."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> Alignment:
    """Groups are numbered from 0 in order of their bytes."""
    ends, n = group_ends(a_ends, b_ends), len(a_ends)
    number = lambda last: np.cumsum(np.diff(last, prepend=last[:1]) != 0)
    begins = np.concatenate([[0], a_ends])[:n]
    first = np.searchsorted(b_ends, begins, side="right")
    partners = np.searchsorted(b_ends, a_ends) - first + 1
    return Alignment(number(ends[:n]), number(ends[n:]), np.repeat(np.arange(n), partners), slices(first, partners))


class TokenBytes(NamedTuple):
    """What the tokens of a tokenizer spell."""

    raw: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spelt: list[bytes]) -> TokenBytes:
        sizes = np.array([len(x) for x in spelt], np.int64)
        return cls(np.frombuffer(b"".join(spelt), np.uint8), np.cumsum(sizes) - sizes, sizes)


def _byte_letters() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the others are numbered from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Pieces:
    """Both tokenizers, and the tokens of the pieces of text that a worker has seen."""

    def __init__(self, byte_level: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        model, letters = json.loads(byte_level)["model"], _byte_letters()
        ranks = {bytes(letters[c] for c in token): k for token, k in model["vocab"].items() if all(c in letters for c in token)}
        special = {x["content"] for x in json.loads(byte_level)["added_tokens"]}
        ranks = {token: k for token, k in ranks.items() if token.decode(errors="replace") not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer don't follow the order of its merges")
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        of_id = {k: token for token, k in ranks.items()}
        self.a_bytes = TokenBytes.of([of_id.get(k, b"") for k in range(1 + max(of_id))])
        spell = lambda k: bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
        self.b_bytes = TokenBytes.of([spell(k) for k in range(self.b.get_piece_size())])
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros((4, 0), np.int64)
        """Of each key: first token and number of tokens of a, and of b."""
        self.pools = [np.zeros(0, np.int32), np.zeros(0, np.int32)]

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of pieces with a space before each, and how many each has; none if they don't spell it."""
        texts = [p.decode() for p in pieces]
        whole = b" " + b" ".join(pieces)
        a = np.array(self.a.encode_ordinary(whole.decode()), np.int32)
        sizes = np.array([len(p) + 1 for p in pieces], np.int64)
        ends = np.cumsum(sizes)
        a_count = np.diff(np.searchsorted(np.cumsum(self.a_bytes.sizes[a]), ends, side="right"), prepend=0)
        found = self.b.encode(texts, num_threads=1)
        b_count = np.array([len(x) for x in found], np.int64)
        b = np.fromiter(chain.from_iterable(found), np.int32, int(b_count.sum()))
        of_b = np.repeat(np.arange(len(pieces)), b_count)
        spelt = np.bincount(of_b, self.b_bytes.sizes[b], len(pieces)).astype(np.int64)
        right = spelt == sizes
        compared = right[of_b]
        said = self.b_bytes.raw[slices(self.b_bytes.starts[b[compared]], self.b_bytes.sizes[b[compared]])]
        meant = np.frombuffer(whole, np.uint8)[slices((ends - sizes)[right], sizes[right])]
        right[np.repeat(np.flatnonzero(right), sizes[right])[said != meant]] = False
        keep = lambda ids, count: ids[np.repeat(right, count)]
        return keep(a, a_count), np.where(right, a_count, 0), keep(b, b_count), np.where(right, b_count, 0)

    def tokens(self, block: Block, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token counts of some distinct pieces on both sides, and their tokens."""
        if sum(map(len, self.pools)) > KNOWN_TOKENS:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new |= at == len(self.keys)
        if new.any():
            raw = block.raw.tobytes()
            a, a_count, b, b_count = self._encode([raw[i:j] for i, j in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            first = [len(pool) + np.cumsum(n) - n for pool, n in zip(self.pools, (a_count, b_count), strict=True)]
            self.places = np.insert(self.places, at[new], np.stack([first[0], a_count, first[1], b_count]), axis=1)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.pools = [np.concatenate(x) for x in zip(self.pools, (a, b), strict=True)]
            at = np.searchsorted(self.keys, keys)
        a_first, a_count, b_first, b_count = self.places[:, at]
        return a_count, b_count, self.pools[0][slices(a_first, a_count)], self.pools[1][slices(b_first, b_count)]


@lru_cache(maxsize=1)
def known_pieces(byte_level: str, piece_model: bytes) -> Pieces:
    """What a worker knows, for all its tasks."""
    return Pieces(byte_level, piece_model)


def cut(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each piece, the byte after it, and where each text's pieces begin.

    Texts are cut at spaces after a character that is surely no white space, unless
    the space ends the text.  The space belongs to no piece."""
    raw, offsets = block.raw, block.offsets
    before = lambda n: np.concatenate([np.zeros(n, np.uint8), raw])[: len(raw)]
    one, two, three = before(1), before(2), before(3)
    # White space beyond ASCII begins with the bytes C2, E1, E2 or E3.
    plain = (one > 32) & (one < 127) | (one >= 128) & (two != 0xC2) & ~((two >= 128) & (two < 0xC0) & (three >= 0xE1) & (three <= 0xE3))
    space = (raw == 32) & plain
    filled = np.diff(offsets) > 0
    space[offsets[:-1][filled]] = False
    space[offsets[1:][filled] - 1] = False
    cuts = np.flatnonzero(space)
    starts = np.sort(np.concatenate([offsets[:-1][filled], cuts + 1]))
    ends = np.sort(np.concatenate([offsets[1:][filled], cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def _tokenize(batches: Iterator[pa.RecordBatch], models: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts, as STORED says."""
    known = known_pieces(*models)
    for block in text_blocks(batches, "_text", BLOCK_BYTES):
        starts, ends, bounds = cut(block)
        if len(starts):
            values = BYTE_VALUES[block.raw] * _powers(BASE, len(block.raw))
            sums = np.add.reduceat(np.append(values, np.uint64(0)), np.stack([starts, ends], axis=1).ravel())[::2]
            keys = mix(sums * _powers(pow(BASE, -1, 1 << 64), len(values))[starts] + (ends - starts).astype(np.uint64))
            keys, where, piece = np.unique(keys, return_index=True, return_inverse=True)
            tokens = known.tokens(block, starts[where], ends[where], keys)
        else:
            piece, tokens = np.zeros(0, np.int64), [np.zeros(0, np.int32)] * 4
        parts = [bounds, piece, *tokens]
        packed = pa.compress(np.concatenate(parts).astype(np.int32).tobytes(), codec="zstd", asbytes=True)
        ids = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.rows.column("id"))
        yield pa.RecordBatch.from_arrays([ids, pa.array([[len(x) for x in parts]], pa.list_(pa.int32())), pa.array([packed], pa.binary())], ["ids", "sizes", "packed"])


class Stored(NamedTuple):
    """A block of texts with the alignment of its distinct pieces."""

    ids: pa.Array
    bounds: np.ndarray
    piece: np.ndarray
    a_count: np.ndarray
    a: np.ndarray
    b: np.ndarray
    found: Alignment
    links: np.ndarray
    """Id pair of each link."""
    of_link: np.ndarray
    """Piece of each link."""
    good: np.ndarray
    """Whether tokens spell the text, by text."""

    def per_text(self, per_piece: np.ndarray) -> np.ndarray:
        """Sums over the pieces of each text that tokens spell."""
        running = np.concatenate([[0], np.cumsum(per_piece[self.piece])])
        return np.where(self.good, running[self.bounds[1:]] - running[self.bounds[:-1]], 0)


def _stored(batches: Iterator[pa.RecordBatch], models: tuple[str, bytes]) -> Iterator[Stored]:
    known = known_pieces(*models)
    for batch in batches:
        for k in range(len(batch)):
            sizes = batch.column(1)[k].as_py()
            numbers = np.frombuffer(pa.decompress(batch.column(2)[k].as_py(), 4 * sum(sizes), codec="zstd"), np.int32)
            bounds, piece, a_count, b_count, a, b = np.split(numbers, np.cumsum(sizes)[:-1])
            found = align(np.cumsum(known.a_bytes.sizes[a]), np.cumsum(known.b_bytes.sizes[b]))
            links = a[found.link_a].astype(np.int64) << 32 | b[found.link_b]
            wrong = np.concatenate([[0], np.cumsum((a_count == 0)[piece])])
            good = (wrong[bounds[1:]] == wrong[bounds[:-1]]) & (np.diff(bounds) > 0)
            of_link = np.repeat(np.arange(len(a_count)), a_count)[found.link_a]
            yield Stored(batch.column(0)[k].values, bounds, piece, a_count, a, b, found, links, of_link, good)


def _count_pairs(batches: Iterator[pa.RecordBatch], models: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    """How many links hold each id pair, over a task's blocks."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for block in _stored(batches, models):
        times = np.bincount(block.piece[np.repeat(block.good, np.diff(block.bounds))], minlength=len(block.a_count))[block.of_link]
        pairs, kind = np.unique(np.concatenate([pairs, block.links[times > 0]]), return_inverse=True)
        counts = np.bincount(kind, np.concatenate([counts, times[times > 0]]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def _spell(ids: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of each id with a byte after it, end to end, and the size of each."""
    width = len(str(int(ids.max(initial=0))))
    digits = ids[:, None] // 10 ** np.arange(width - 1, -1, -1) % 10 + 48
    sizes = np.maximum((ids[:, None] >= 10 ** np.arange(1, width)).sum(axis=1), 0) + 1
    shown = np.column_stack([np.arange(width)[None, :] >= width - sizes[:, None], np.ones(len(ids), bool)])
    return np.column_stack([digits, after]).astype(np.uint8)[shown], sizes + 1


def group_texts(block: Stored) -> pa.Array:
    """Groups of each text as ``a,a|b;a|b,b``."""
    found, last = block.found, lambda group: np.diff(group, append=-1) != 0
    ids, group = np.concatenate([block.a, block.b]).astype(np.int64), np.concatenate([found.group_a, found.group_b])
    after = np.concatenate([np.where(last(found.group_a), 124, 44), np.where(last(found.group_b), 59, 44)])
    order = np.argsort(group, kind="stable")
    chars, sizes = _spell(ids[order], after[order])
    # Pieces are made of whole groups, so their characters follow each other.
    token_piece = np.repeat(np.arange(len(block.a_count)), block.a_count)
    group_piece = np.zeros(int(found.group_a[-1]) + 1 if len(found.group_a) else 0, np.int64)
    group_piece[found.group_a] = token_piece
    size = np.bincount(group_piece[group[order]], sizes, len(block.a_count)).astype(np.int64)
    own = block.piece[np.repeat(block.good, np.diff(block.bounds))]
    text = chars[slices((np.cumsum(size) - size)[own], size[own])]
    length = block.per_text(size)
    ends = np.cumsum(length)
    keep = np.ones(len(text), bool)
    keep[ends[length > 0] - 1] = False
    offsets = np.concatenate([[0], ends - np.cumsum(length > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(length), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[keep])]).cast(pa.string())


class Pairs(NamedTuple):
    """Linked id pairs in ascending order, how often they occur, and whether none with the same b id does so more often."""

    ids: np.ndarray
    count: np.ndarray
    best: np.ndarray


def _describe(batches: Iterator[pa.RecordBatch], models: tuple[str, bytes], pairs: Pairs | None) -> Iterator[pa.RecordBatch]:
    """One row for each text; without pairs, its distinct id pairs and how often each occurs come along."""
    for block in _stored(batches, models):
        n, found = len(block.a_count), block.found
        per_piece = lambda which, values=None: np.bincount(which, values, n).astype(np.int64)
        of_a = np.repeat(np.arange(n), block.a_count)
        first = np.diff(found.group_a, prepend=-1) != 0
        b_count = per_piece(of_a[first][found.group_b])
        sums = [block.a_count.astype(np.int64), b_count, per_piece(of_a[first]), per_piece(block.of_link)]
        if pairs:
            # Pairs of texts without tokens may be missing; those texts have zeros.
            at = np.minimum(np.searchsorted(pairs.ids, block.links), max(len(pairs.ids) - 1, 0))
            sums += [per_piece(block.of_link, x[at]) for x in (pairs.best, pairs.count)] if len(pairs.ids) else [np.zeros(n, np.int64)] * 2
        columns = [block.ids, *(pa.array(block.per_text(x)) for x in sums), group_texts(block)]
        names = ["id", *COLUMNS[: len(sums)], "groups"]
        if not pairs:
            starts, lists = np.cumsum(sums[3]) - sums[3], []
            for i, j, good in zip(block.bounds[:-1], block.bounds[1:], block.good, strict=True):
                own = block.piece[i:j] if good else block.piece[:0]
                kinds, times = np.unique(block.links[slices(starts[own], sums[3][own])], return_counts=True)
                lists.append([{"pair": p, "times": t} for p, t in zip(kinds.tolist(), times.tolist(), strict=True)])
            columns.append(pa.array(lists, pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))))
            names.append("links")
        yield pa.RecordBatch.from_arrays(columns, names)


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", sent_pairs: int = SENT_PAIRS
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) and a sentence-piece one (b).

    Both see every whole text with a space before it.  Returns per row ``id_col``;
    ``n_a, n_b`` tokens; ``n_groups`` of tokens that begin and end together;
    ``n_links``, pairs of tokens that share bytes; ``n_best``, links whose id pair is
    the most frequent one of its b id in all texts, ties included; ``count_sum``, how
    often the id pairs of the links occur in all texts, summed over the links;
    ``groups``, the ids as ``a,a|b;a|b,b``.  Null and empty texts, and texts that a
    tokenizer changes, have zeros and no groups.  Rows without an id are left out;
    repeated rows are texts of their own.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        models = (f.read(), g.read())
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = texts.schema["id"].dataType.simpleString()
    folder = scratch_path(spark, "tokens")
    texts.mapInArrow(partial(_tokenize, models=models), f"ids array<{kind}>, {STORED}").write.option("compression", "none").parquet(folder)
    blocks = spark.read.parquet(folder)

    counts = blocks.mapInArrow(partial(_count_pairs, models=models), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    pairs = counts.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    if counts.count() <= sent_pairs:
        table = pairs.toArrow().sort_by("pair")
        sent = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))
        schema = f"id {kind}, {', '.join(f'{c} long' for c in COLUMNS)}, groups string"
        return blocks.mapInArrow(lambda batches: _describe(batches, models, Pairs(*sent.value)), schema).withColumnRenamed("id", id_col)

    # No task holds all pairs: each text's links meet their pairs in a join.
    schema = f"id {kind}, {', '.join(f'{c} long' for c in COLUMNS[:4])}, groups string, links array<struct<pair:long,times:long>>"
    described = cut_lineage(blocks.mapInArrow(partial(_describe, models=models, pairs=None), schema).withColumn("row", F.monotonically_increasing_id()))
    links = described.select("row", F.inline("links")).join(pairs, "pair")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    rows = described.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return rows.select(F.col("id").alias(id_col), *COLUMNS, "groups")
