"""Near-duplicate groups by min-max hashing.

A document is the set of its distinct runs of five words.  Under each of
several random orders, both the smallest and the largest element go into
its signature, which halves the orders to evaluate.  Groups of BAND_VALUES signature
values, the bands, are bucket keys.  Documents are compared on full sets.  In a bucket of at
most SMALL_BUCKET, all are; in a larger one, each is compared with the most central
document, the one that shares most buckets with others.  That links most members.

For those that it doesn't link, all partners in the bucket are found by a
set-similarity join.  Two members are close only if they differ from the center in
much the same elements.  So each is looked up by the rarest of its differences from
the center, as many as are needed for close members to have one in common.  What a
large family of similar texts shares is no difference, so its members don't all
meet.  Verified links are joined into groups.

Documents with equal sets are one node from the start, so thousands of copies
cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.graphs import components
from crawlframe.llm.text_blocks import Block, mix, text_blocks
from crawlframe.session import cut_lineage

SHINGLE_WORDS = 5
BAND_VALUES = 4
LEAST_BANDS = 20
MISSED = 1e-6
"""Chance at most for two documents right at the limit to share no bucket; lower limits take more bands."""
SMALL_BUCKET = 16
"""Documents in the largest bucket in which all are compared with each other."""
SAMPLE = 16
"""Texts around a center that tell which elements are usual there; they only set the order in which differences are looked up."""

_PLACES = np.random.default_rng(77).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def band_count(percent: int) -> int:
    """Bands that documents linked from this similarity on need."""
    apart = 1 - min(percent / 100, 0.99) ** BAND_VALUES
    return max(LEAST_BANDS, int(np.ceil(np.log(MISSED) / np.log(apart))))


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, end to end, and where each set begins.

    A text with fewer words than a shingle has one element, its whole word
    sequence; a text without words has none.
    """
    words = block.words()
    h, n = words.hashes, SHINGLE_WORDS
    rolled = mix(sum(h[k : len(h) - n + 1 + k] * _PLACES[k] for k in range(n))) if len(h) >= n else h[:0]
    sets = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if last - first >= n:
            sets.append(np.unique(rolled[first : last - n + 1]))
        elif last > first:
            short = (h[first:last] * _PLACES[: last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
            sets.append(mix(np.array([short])))
        else:
            sets.append(h[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _sketches(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(78)
    orders = random.integers(1, 1 << 63, (bands * BAND_VALUES // 2, 2), dtype=np.uint64) | np.uint64(1)
    band_mix = random.integers(1, 1 << 63, (bands, BAND_VALUES), dtype=np.uint64) | np.uint64(1)
    for block in text_blocks(batches, "_text"):
        values, bounds = shingle_sets(block)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(block), bands), np.uint64)
        digest = np.zeros((len(block), 2), np.uint64)
        if len(full):
            begins = bounds[:-1][full]
            signature = np.empty((len(full), bands * BAND_VALUES), np.uint64)
            for k, (a, b) in enumerate(orders):
                order = (values ^ b) * a
                signature[:, 2 * k] = np.minimum.reduceat(order, begins)
                signature[:, 2 * k + 1] = np.maximum.reduceat(order, begins)
            keys[full] = mix((signature.reshape(len(full), bands, -1) * band_mix).sum(axis=2, dtype=np.uint64))
            digest[full, 0] = np.add.reduceat(values, begins)
            digest[full, 1] = np.add.reduceat(mix(values), begins)
        yield pa.RecordBatch.from_pydict(
            {
                "id": block.rows.column("id"),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_a": pa.array(digest[:, 0].view(np.int64)),
                "set_b": pa.array(digest[:, 1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
            }
        )


def _set_list(texts: pa.Array) -> list[np.ndarray]:
    """Shingle set of each text."""
    sets = []
    for block in text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["_text"])]), "_text"):
        values, bounds = shingle_sets(block)
        sets += np.split(values, bounds[1:-1])
    return sets


def _close(shared: int, a: int, b: int, percent: int) -> bool:
    """Whether sets of a and b elements, of which some are shared, are linked."""
    return 100 * shared >= percent * (a + b - shared)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each pair on their full sets."""
    for batch in batches:
        pairs = zip(_set_list(batch.column("_left")), _set_list(batch.column("_right")), strict=True)
        linked = [_close(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent) for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("center"), batch.column("id"), pa.array(linked, pa.bool_())], ["center", "id", "linked"])


def _usual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements that several of the sampled texts around a center have, in order, and how many have them."""
    for batch in batches:
        for k in range(len(batch)):
            elements, n = np.unique(np.concatenate(_set_list(batch.column("_texts")[k].values)), return_counts=True)
            lists = [pa.array([x[n > 1].astype(np.int64, copy=False).tolist()], pa.list_(pa.int64())) for x in (elements.view(np.int64), n)]
            yield pa.RecordBatch.from_arrays([batch.column("center").slice(k, 1), *lists], ["center", "usual", "usual_n"])


def lookup_lengths(size: int, center_size: int, differences: int, apart: bool, percent: int) -> tuple[int, int]:
    """How many of its differences from the center a set is found by, and how many it looks for.

    Sets of a and b elements are linked if they differ in at most (a + b) * (100 - p) /
    (100 + p) elements, p being percent.  If they differ from the center in d and e
    elements, they share half of what d + e exceeds that by.  Of any order of the elements,
    the first d + 1 - shared and the first e + 1 - shared then have one in common.  One of
    the two isn't linked to the center, which bounds its differences from below; if
    neither is, the one with more differences looks for the other.
    """
    p, q = percent, 100 - percent
    found_by = differences - (differences * (100 + p) + q * (center_size - size)) // (2 * (100 + p))
    if apart:
        found_by = min(found_by, q * size // (2 * p) + 1)
    return min(max(found_by, 0), differences), min(q * size // p + 1, differences) if apart else 0


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest differences of each text from its center."""
    for batch in batches:
        usual = [batch.column(c).to_pylist() for c in ("usual", "usual_n")]
        rows = []
        for center, own, elements, n in zip(_set_list(batch.column("_left")), _set_list(batch.column("_right")), *usual, strict=True):
            added, missing = np.setdiff1d(own, center, assume_unique=True), np.setdiff1d(center, own, assume_unique=True)
            values = np.concatenate([added, missing])
            is_missing = np.arange(len(values)) >= len(added)
            elements, n = np.array([*elements, 0], np.int64).view(np.uint64), np.array([*n, 0])
            at = np.searchsorted(elements[:-1], values)
            having = np.where(elements[at] == values, n[at], 0)
            order = np.lexsort((values, is_missing, np.where(is_missing, n.max() - having, having)))
            apart = not _close(len(own) - len(added), len(own), len(center), percent)
            found_by, looks_for = lookup_lengths(len(own), len(center), len(values), apart, percent)
            rows.append((len(own), len(values), apart, found_by, values[order[: max(found_by, looks_for)]].view(np.int64)))
        size, differences, apart, found_by, rare = zip(*rows, strict=True) if rows else [()] * 5
        columns = [pa.array(size, pa.int64()), pa.array(differences, pa.int64()), pa.array(apart, pa.bool_()), pa.array(found_by, pa.int32()), pa.array(rare, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("center"), batch.column("id"), *columns], ["center", "id", "size", "differences", "apart", "found_by", "rare"])


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``center, id, linked`` for pairs of ids."""
    kind = pairs.schema["id"].dataType.simpleString()
    pairs = pairs.join(texts.withColumnRenamed("_text", "_right"), "id").join(texts.select(F.col("id").alias("center"), F.col("_text").alias("_left")), "center")
    return cut_lineage(pairs.select("center", "id", "_left", "_right").mapInArrow(partial(_linked, percent=percent), f"center {kind}, id {kind}, linked boolean"))


def _compared(keys: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare the members (id) of each bucket (key): all with each other in small
    buckets, in others each with the most central one.

    Returns the compared pairs ``center, id, linked`` and the members ``center, id``
    of large buckets in which somebody wasn't linked to the center.
    """
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keys = cut_lineage(keys.join(shared, "key"))
    small = keys.where(F.col("members") <= SMALL_BUCKET).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct()
    small = small.select("ids", F.explode("ids").alias("center")).select("center", F.explode(F.filter("ids", lambda x: x > F.col("center"))).alias("id"))
    reach = keys.groupBy("id").agg(F.sum("members").alias("reach"))
    large = keys.where(F.col("members") > SMALL_BUCKET)
    centers = large.join(reach, "id").groupBy("key").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("center"))
    members = cut_lineage(large.join(centers, "key").where("id != center").select("id", "center", "key"))
    pairs = _verified(members.select(F.least("id", "center").alias("center"), F.greatest("id", "center").alias("id")).unionAll(small).distinct(), texts, percent)
    apart = pairs.where("not linked").select("center", "id")
    apart = apart.unionAll(apart.select("id", "center"))
    contested = members.join(apart, ["center", "id"], "left_semi").select("key").distinct()
    return pairs, members.join(contested, "key", "left_semi").select("center", "id").distinct()


def _joined(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare the members (id) around each center that can be linked although one of them isn't linked to the center."""
    members = cut_lineage(members)
    kind = members.schema["id"].dataType.simpleString()
    every = members.groupBy("center").agg(F.ceil(F.count(F.lit(1)) / SAMPLE).alias("every"))
    sample = members.join(every, "center").where(F.pmod(F.xxhash64("center", "id"), "every") == 0).join(texts, "id")
    usual = sample.groupBy("center").agg(F.collect_list("_text").alias("_texts")).mapInArrow(_usual, f"center {kind}, usual array<long>, usual_n array<long>")
    none = F.array().cast("array<long>")
    centers = every.select("center").join(texts.select(F.col("id").alias("center"), F.col("_text").alias("_left")), "center").join(usual, "center", "left")
    centers = cut_lineage(centers.select("center", "_left", F.coalesce("usual", none).alias("usual"), F.coalesce("usual_n", none).alias("usual_n")))
    rows = members.join(texts.withColumnRenamed("_text", "_right"), "id").join(centers, "center").select("center", "id", "_left", "_right", "usual", "usual_n")
    rows = cut_lineage(rows.mapInArrow(partial(_differences, percent=percent), f"center {kind}, id {kind}, size long, differences long, apart boolean, found_by int, rare array<long>"))
    found = rows.select("center", "id", "size", "differences", "apart", F.explode(F.slice("rare", F.lit(1), F.col("found_by"))).alias("element"))
    looking = rows.where("apart").select("center", F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("differences").alias("more"), F.explode("rare").alias("element"))
    pairs = found.join(looking, ["center", "element"]).where(F.expr("not apart or struct(differences, id) < struct(more, other)"))
    pairs = pairs.where(100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
    return _verified(pairs.select(F.least("id", "other").alias("center"), F.greatest("id", "other").alias("id")).distinct(), texts, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every document.

    Two documents are linked when the intersection of their sets is at least ``percent``
    of the union.  ``component_id`` is the least id that can be reached over
    links; that document is kept.  Null, empty and wordless texts have no
    elements and are linked with nothing.  Rows without an id are left out; rows
    repeated with the same id and text count once.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    kind = texts.schema["id"].dataType.simpleString()
    sketches = texts.mapInArrow(partial(_sketches, bands=band_count(percent)), f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>")
    sketches = cut_lineage(sketches)
    same = ["set_a", "set_b", "n_shingles"]
    nodes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    links, contested = _compared(nodes.select(F.col("node").alias("id"), F.explode("bands").alias("key")), texts, percent)
    more = _joined(contested, texts, percent)
    groups = components(links.unionAll(more).where("linked"), "center", "id")
    members = sketches.select("id", *same).distinct().join(nodes.select("node", *same), same, "left").join(groups, "node", "left")
    component = F.coalesce("component", "node", "id")
    return members.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One document of each group, with all columns.  Rows without an id are dropped."""
    stay = near_duplicates(docs, id_col, text_col, percent).where("kept").select(id_col)
    return docs.join(stay, id_col, "left_semi")
