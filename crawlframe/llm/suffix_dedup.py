"""Removal of repeated passages with suffix arrays that are sorted in shards.

A byte goes if a string of LENGTH bytes around it also starts earlier: in a
document with a smaller id, or earlier in the same one.

Suffixes of different documents must meet to be compared, but a corpus is too
large for one suffix array.  So every string of LENGTH bytes is assigned to its
anchor, the least hash of the ANCHOR-byte strings inside it: equal strings have
equal anchors wherever they are.  Neighbouring strings with one anchor travel
together as a segment, and only segments whose anchor occurs twice in the corpus
travel at all.  Each shard sorts the suffixes of its distinct segments by
induction and walks along equal neighbours.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.induced_sort import same_bytes, sorted_suffixes
from crawlframe.llm.text_blocks import BASE, Block, mix, text_blocks

LENGTH = 100
ANCHOR = 32
IN_MEMORY = 32 << 20
"""Bytes of segments that a shard gathers in memory; more go to a temporary file."""


def _slide(values: np.ndarray, wanted: int, choose: np.ufunc) -> np.ndarray:
    """choose over each run of wanted neighbours."""
    covered = 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        values, covered = choose(values[:-step], values[step:]), covered + step
    return values


def segments(block: Block, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first byte in the block, number of strings, and anchor of each
    segment, and whether the anchor occurs more than once inside it."""
    raw, none = block.raw, np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none, none.astype(np.uint64), none.astype(bool)
    size = min(ANCHOR, length)
    hashes, span = raw.astype(np.uint64) + np.uint64(1), 1
    while span < size:
        step = min(span, size - span)
        hashes = hashes[: len(hashes) - step] * np.uint64(pow(BASE, step, 1 << 64)) + (hashes[step:] if step == span else _tail(raw, span, step, len(hashes) - step))
        span += step
    hashes, window = mix(hashes), length - size + 1
    least = _slide(hashes, window, np.minimum)
    doc = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = doc[: len(least)] == doc[length - 1 :]
    first = inside.copy()
    first[1:] &= (least[1:] != least[:-1]) | (doc[1 : len(least)] != doc[: len(least) - 1])
    begins = np.flatnonzero(first)
    strings = np.add.reduceat(inside, begins) if len(begins) else none
    # An anchor is the least of some window around it; equal ones in a row are inside one segment.
    edge = np.zeros(window - 1, np.uint64)
    anchors = np.flatnonzero(_slide(np.concatenate([edge, np.where(inside, least, 0), edge]), window, np.maximum) == hashes)
    a, b = anchors[:-1], anchors[1:]
    again = (hashes[b] == hashes[a]) & (doc[b] == doc[a]) & (b - a <= window)
    a, b = a[again], b[again]
    periodic = np.zeros(len(begins), bool)
    own, last = (np.searchsorted(begins, x, side="right") - 1 for x in (np.minimum(a, b - window + 1), np.maximum(a, b - window + 1)))
    while len(own):
        periodic[own[(own >= 0) & (least[begins[own]] == hashes[a])]] = True
        more = own < last
        own, last, a = own[more] + 1, last[more], a[more]
    return doc[begins], begins, strings.astype(np.int64), least[begins], periodic


def _tail(raw: np.ndarray, span: int, step: int, count: int) -> np.ndarray:
    """Hashes of the step bytes after the first span of each string."""
    out = np.zeros(count, np.uint64)
    for k in range(step):
        out = out * np.uint64(BASE) + raw[span + k : span + k + count] + np.uint64(1)
    return out


def _anchors(batches: Iterator[pa.RecordBatch], parts: int, length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of each block dealt out by value, with their documents and numbers."""
    for block in text_blocks(batches, "_text"):
        doc, _, _, anchor, periodic = segments(block, length)
        number = np.arange(len(doc)) - np.searchsorted(doc, doc)
        part = (anchor >> np.uint64(32)) % np.uint64(parts)
        # A segment that repeats its own anchor counts twice.
        order = np.argsort(part, kind="stable")
        order = np.repeat(order, 1 + periodic[order])
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(own):
                docs, counts = np.unique(doc[own], return_counts=True)
                row = [pa.array([int(part[own[0]])], pa.int32()), *(pa.array([x.astype(np.uint32).tobytes()]) for x in (anchor[own], number[own], counts))]
                ids = block.rows.column("id").take(pa.array(docs))
                yield pa.RecordBatch.from_arrays(
                    [*row, pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), block.rows.column("id")[:1]],
                    ["part", "anchor", "number", "counts", "ids", "block"],
                )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the segments whose anchor occurs more than once, still by block."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    read = lambda c: [np.frombuffer(r[c], np.uint32) for r in rows]
    # A partition may have several parts; anchors only match within one.
    anchor = np.concatenate([a + (np.uint64(r["part"]) << np.uint64(32)) for a, r in zip(read("anchor"), rows, strict=True)])
    order = np.argsort(anchor)
    same = anchor[order[1:]] == anchor[order[:-1]]
    twice = np.zeros(len(anchor), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    numbers, at = np.concatenate(read("number")), 0
    for r, counts in zip(rows, read("counts"), strict=True):
        end = at + int(counts.sum())
        held = np.add.reduceat(twice[at:end].astype(np.uint32), (np.cumsum(counts) - counts).astype(np.int64), dtype=np.uint32)
        row = [pa.array([r["block"]]), pa.array([r["ids"]]), *(pa.array([x.tobytes()]) for x in (held, numbers[at:end][twice[at:end]]))]
        yield pa.RecordBatch.from_arrays(row, ["block", "ids", "counts", "numbers"])
        at = end


def _by_document(table: pa.Table) -> pa.Table:
    """Numbers of the repeated segments of each document of a block."""
    found: dict = {}
    for r in table.to_pylist():
        at = 0
        for i, n in zip(r["ids"], np.frombuffer(r["counts"], np.uint32).tolist(), strict=True):
            if n:
                found.setdefault(i, []).append(r["numbers"][4 * at : 4 * (at + n)])
            at += n
    return pa.table({"id": pa.array(list(found), table["block"].type), "numbers": pa.array([b"".join(x) for x in found.values()], pa.binary())})


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The segments with repeated anchors.  Of equal ones in a block only the
    first keeps its text; the others are known to be repeats."""
    for batch in batches:
        batch = batch.sort_by("id")
        for block in text_blocks(iter([batch]), "_text"):
            doc, begins, strings, anchor, _ = segments(block, length)
            first = np.searchsorted(doc, np.arange(len(block)))
            chosen = np.concatenate([f + np.unique(np.frombuffer(b"".join(n.as_py()), np.uint32)).astype(np.int64) for f, n in zip(first, block.rows.column("numbers"), strict=True)])
            ids, starts = block.column("id"), begins - block.offsets[doc]
            raw, seen, places, texts, own = block.raw.tobytes(), set(), set(), [], []
            for k in chosen.tolist():
                text, place = raw[begins[k] : begins[k] + strings[k] + length - 1], (ids[doc[k]], starts[k])
                if place not in places:
                    places.add(place)
                    own.append(k)
                    texts.append(None if text in seen else text)
                    seen.add(text)
            chosen = np.array(own, np.int64)
            columns = [
                block.rows.column("id").take(pa.array(doc[chosen])), pa.array(starts[chosen]),
                pa.array(strings[chosen]), pa.array(anchor[chosen].view(np.int64)), pa.array(texts, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "strings", "anchor", "segment"])


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """For each byte, whether the string of length bytes from it on also starts
    earlier.  text: as for sorted_suffixes."""
    out = np.zeros(len(text), bool)
    ends = np.flatnonzero(text[:-8] == 0)
    room = np.zeros(len(text), bool)
    room[: len(text) - 8] = np.arange(len(text) - 8) + length <= np.repeat(ends, np.diff(ends, prepend=-1))
    least = None
    for suffixes in sorted_suffixes(text, length):
        suffixes = suffixes[room[suffixes]]
        if not len(suffixes):
            continue
        # The least suffix of the run that the last piece ended in goes on.
        run = suffixes if least is None else np.concatenate([[least], suffixes])
        new = np.append(True, ~same_bytes(text, run[1:], run[:-1], length))
        begins = np.flatnonzero(new)
        lowest = np.minimum.reduceat(run, begins)
        out[run] = True
        out[lowest] = False
        least = lowest[-1]
    return out


def _find_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from the segments of one shard in order of document and start."""
    seen: set[bytes] = set()
    kept: list[pa.RecordBatch] = []
    last = None
    with tempfile.SpooledTemporaryFile(max_size=IN_MEMORY) as file:
        for batch in batches:
            fresh, old = [], []
            for segment, *place in zip(batch.column("segment"), batch.column("id").to_pylist(), batch.column("start").to_pylist(), strict=True):
                text = segment.as_py()
                digest = text and hashlib.blake2b(text, digest_size=16).digest()
                row_again, last = place == last, place
                fresh.append(bool(text) and digest not in seen)
                old.append(not fresh[-1] and not row_again)
                if fresh[-1]:
                    seen.add(digest)
                    file.write(text.replace(b"\0", b"\xff") + b"\0")
            fresh, spans = pa.array(fresh, pa.bool_()), batch.select(["id", "start", "strings"])
            kept.append(spans.filter(fresh))
            old = spans.filter(pa.array(old, pa.bool_()))
            yield pa.RecordBatch.from_arrays([old["id"], old["start"], pa.compute.add(pa.compute.add(old["start"], old["strings"]), length - 1)], ["id", "start", "end"])
        if not seen:
            return
        file.write(bytes(8))
        file.seek(0)
        text = np.memmap(file, np.uint8, "r") if file._rolled else np.frombuffer(file.read(), np.uint8)
        rows = pa.Table.from_batches(kept).combine_chunks()
        begins = np.cumsum([0, *(rows["strings"].to_numpy() + length)])
        gone = repeated_strings(text, length)
        edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0))
        own = np.searchsorted(begins, edges[::2], side="right") - 1
        shift = rows["start"].to_numpy()[own] - begins[own]
        columns = [rows["id"].combine_chunks().take(pa.array(own)), pa.array(edges[::2] + shift), pa.array(edges[1::2] + shift + length - 1)]
        yield from pa.Table.from_arrays(columns, ["id", "start", "end"]).to_batches()


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("_text"), batch.column("spans"), strict=True):
            raw = text.as_py().encode()
            kept, whole, removed, runs, at = [], [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > at or not runs:
                    runs += 1
                    kept.append(raw[at : span[0]])
                    whole.append(kept[-1].decode(errors="ignore"))
                    at = span[0]
                removed += max(0, span[1] - at)
                at = max(at, span[1])
            kept.append(raw[at:])
            whole.append(kept[-1].decode(errors="ignore"))
            out.append(("".join(whole), len(raw), removed, runs, hashlib.sha256(b"".join(kept)).hexdigest()))
        columns = list(zip(*out, strict=True)) if out else [[]] * 5
        types = [pa.string(), *[pa.int64()] * 3, pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, types)], ["id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that earlier strings of length bytes repeat.

    Returns ``id_col, text, n_bytes, n_removed, n_spans, kept_sha256``.  The
    digest is of exactly the bytes that stay; text drops characters that were cut
    in two.  Null texts are empty.  Ids are integers or strings; rows without one
    are left out, and rows repeated with the same id and text aren't repeats.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = texts.schema["id"].dataType.simpleString()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, partitions // 3)
    anchors = texts.mapInArrow(partial(_anchors, parts=parts, length=length), f"part int, anchor binary, number binary, counts binary, ids array<{kind}>, block {kind}")
    twice = anchors.repartitionById(parts, F.col("part")).mapInArrow(_repeated, f"block {kind}, ids array<{kind}>, counts binary, numbers binary")
    hits = twice.groupBy("block").applyInArrow(_by_document, f"id {kind}, numbers binary").groupBy("id").agg(F.collect_list("numbers").alias("numbers"))
    found = texts.join(hits, "id").select("id", "_text", "numbers").mapInArrow(
        partial(_cut_out, length=length), f"id {kind}, start long, strings long, anchor long, segment binary"
    )
    spans = found.repartition(partitions, "anchor").sortWithinPartitions("id", "start").mapInArrow(
        partial(_find_repeats, length=length), f"id {kind}, start long, end long"
    )
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cleaned = texts.join(spans, "id", "left").select("id", "_text", "spans").mapInArrow(
        _without_spans, f"id {kind}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return cleaned.withColumnRenamed("id", id_col)
