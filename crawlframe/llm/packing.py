"""Packing documents into training sequences by bin completion.

Only the number of pieces of each length matters for how well they pack, and
there are no more lengths than tokens in a sequence.  So one small table of
counts is packed for the whole corpus: around the largest piece left, fillings
are enumerated that no other filling dominates, the fullest and coarsest first,
and each is repeated as often as the counts allow.  Branches that waste more
than the best plan so far could still save are pruned; best fit decreasing gives
the first plan.  Pieces then take the places of their length in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.llm.bpe import WordEncoder, encode_texts
from crawlframe.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0
MAX_BRANCHES = 5_000
"""Fillings tried before the best plan so far is taken."""
STEPS_A_BRANCH = 200
"""Steps of the search for fillings, for each that may be tried."""
PIECES_TOGETHER = 100_000
"""Pieces of one length that one task numbers, about."""

Plan = list[tuple[tuple[int, ...], int]]
"""Lengths in a sequence, and how many sequences are filled like that."""


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best fit decreasing, with equal sequences handled together."""
    open_: dict[int, Plan] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, x in open_.items() if r >= length and x), default=None)
            if room is None:
                each = min(capacity // length, left)
                filled, times = (length,) * each, left // each
                open_[capacity - length * each].append((filled, times))
                left -= each * times
            else:
                filled, times = open_[room].pop()
                used = min(times, left)
                open_[room - length].append(((*filled, length), used))
                if times > used:
                    open_[room].append((filled, times - used))
                left -= used
    return [x for plan in open_.values() for x in plan]


def fillings(room: int, counts: dict[int, int], steps: Iterator[int] | None = None) -> Iterator[tuple[int, ...]]:
    """Sets of the counted lengths that fit into room and that no other set dominates:
    least waste first, then the largest lengths first.

    A set is dominated if a piece left over could be added, or could take the place of
    pieces in the set that are no longer in all: whatever packs the rest in the one case
    also packs it in the other.  Sets are built from their largest piece down, so a part
    that is dominated ends its branch.  The search ends when ``steps`` does."""
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    sums, mask = [1], (1 << (room + 1)) - 1
    for x in reversed(lengths):
        reached, step = sums[-1], x
        while step <= room:
            reached |= (reached << step) & mask
            step *= 2
        sums.append(reached)
    sums.reverse()  # sums[k] has a bit for each sum that lengths[k:] reach if repeated at will

    for waste in range(room + 1):
        stack = [(0, room - waste, (), 1, 0)]  # with a bit for each sum of chosen pieces, and for each length left over
        while stack:
            if steps is not None and next(steps, None) is None:
                return
            k, rest, chosen, own, left = stack.pop()
            if rest == 0 and (k == len(lengths) or lengths[-1] > waste):
                yield chosen
            elif k < len(lengths) and sums[k] >> rest & 1:
                x = lengths[k]
                for n in range(min(counts[x], rest // x) + 1):
                    if n:
                        several = (own & ~1) << x
                        replaced = _raised(several, waste) | ((1 << waste) - 1) << (x + 1)
                        if replaced & left:
                            break
                        own |= own << x
                    if n == counts[x]:
                        stack.append((k + 1, rest - x * n, chosen + (x,) * n, own, left))
                    elif x > waste:
                        stack.append((k + 1, rest - x * n, chosen + (x,) * n, own, left | 1 << x))


def _raised(bits: int, most: int) -> int:
    """All bits moved up by 0 to most places."""
    done = 0
    while done < most:
        step = min(done + 1, most - done)
        bits |= bits << step
        done += step
    return bits


def bin_completion(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, max_branches: int = MAX_BRANCHES) -> Plan:
    """Pack pieces, given how many there are of each length, into few sequences."""
    best = best_fit(counts, capacity)
    total = sum(x * n for x, n in counts.items())
    size = sum(n for _, n in best)
    least = -(-total // capacity)
    left, path, waste = dict(counts), [], 0
    options: list[Iterator[tuple[int, ...]]] = []
    steps = iter(range(max_branches * STEPS_A_BRANCH))
    for _ in range(max_branches):
        if size <= least:
            break
        largest = max((x for x, n in left.items() if n), default=0)
        if not largest:
            best, size = [(f, n) for f, n, _ in path], sum(n for _, n, _ in path)
        elif len(options) == len(path):
            left[largest] -= 1
            options.append(fillings(capacity - largest, dict(left), steps))
            left[largest] += 1
        # Take the next filling that can still save a sequence; else go back a step.
        while options:
            if len(path) == len(options):
                filled, times, lost = path.pop()
                waste -= lost
                for x in filled:
                    left[x] += times
            largest = max(x for x, n in left.items() if n)
            filled = next(options[-1], None)
            if filled is not None:
                filled = (largest, *filled)
                times = min(left[x] // filled.count(x) for x in set(filled))
                lost = (capacity - sum(filled)) * times
                last = sum(filled) * times == total - sum(sum(f) * n for f, n, _ in path)
                if waste + lost - (capacity - sum(filled)) * last <= (size - 1) * capacity - total:
                    path.append((filled, times, lost))
                    waste += lost
                    for x in filled:
                        left[x] -= times
                    break
            options.pop()
        if not options:
            break
    return best


def _pieces(encoder: WordEncoder, docs: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int) -> pa.RecordBatch:
    rows = []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        tokens = np.append(ids[a:b], END_ID).astype("<u4")
        rows += [(k, n, s, min(capacity, len(tokens) - s), zlib.crc32(tokens[s : s + capacity])) for n, s in enumerate(range(0, len(tokens), capacity))]
    doc, piece, start, length, crc = (np.array(x, np.int64) for x in (zip(*rows) if rows else [[]] * 5))
    columns = [docs.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
    return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])


def _places(plan: Plan) -> np.ndarray:
    """Where pieces go: rows of length, rank of the first piece of that length
    that goes there, first sequence, offset in it; later ranks take the
    sequences that follow.  Sorted by length and rank."""
    rows, taken, sequence = [], defaultdict(int), 0
    for filled, times in plan:
        offset = 0
        for length in filled:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _placed(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = (places[:, 0] << 48) + places[:, 1]
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        at = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
        columns = batch.select(["id", "piece", "start", "length", "ids_crc32"]).columns
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])],
            ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
        )


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put every document, followed by an end token, into sequences of at most capacity tokens.

    Returns one row per piece: ``id_col, piece, start, length, ids_crc32,
    sequence_id, offset``.  Only documents longer than a sequence are cut.  Null
    and empty texts are an end token alone.  Rows without an id are left out; rows
    repeated with the same id are packed each.
    """
    pieces = cut_lineage(
        encode_texts(docs, tokenizer_file, id_col, text_col, partial(_pieces, capacity=capacity), "piece int, start long, length long, ids_crc32 long")
        .withColumnRenamed(id_col, "id")
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = 1 + max(counts.values(), default=0) // PIECES_TOGETHER
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = pieces.groupBy("length", "_part").count().select(
        "length", "_part", (F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_before")
    )
    ranked = pieces.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_part").orderBy("id", "piece")) - 1)
    ranked = ranked.join(before, ["length", "_part"]).withColumn("rank", F.col("_row") + F.col("_before"))
    kind = pieces.schema["id"].dataType.simpleString()
    placed = ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        partial(_placed, places=_places(bin_completion(counts, capacity))),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return placed.withColumnRenamed("id", id_col)
