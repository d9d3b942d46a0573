"""Reversible removal of lines that many documents share.

A ``LineIndex`` remembers which documents hold which lines.  Its exact tables
keep every reference and, for lines held by min_docs documents or more, their
count and last holder.  A cuckoo filter for each shard of the key space holds
the fingerprints of just these repeated lines.  Documents are cleaned by asking
the small filters first; only lines that pass are looked up in the exact table.
Fingerprints can be taken out again, so deleting documents brings back lines
that too few others hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.exact_dedup import fold_case
from crawlframe.llm.text_blocks import mix
from crawlframe.session import cut_lineage

SPACES = "\t\n\x0b\x0c\r "
MIN_CHARS = 20
MIN_DOCS = 3
SHARDS = 64
KEY = ["key_a", "key_b"]
SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four; grows by further tables, each twice as large."""

    def __init__(self, tables: list[bytes] | None = None):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables or []]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _marks(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    @staticmethod
    def _other(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def _homes(self, table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = self._marks(keys)
        bucket = (keys & np.uint64(len(table) - 1)).astype(np.int64)
        return mark, bucket, self._other(table, bucket, mark)

    def add(self, keys: np.ndarray) -> None:
        """Insert distinct keys (uint64) that aren't in the filter."""
        if not len(keys):
            return
        if not self.tables or np.count_nonzero(self.tables[-1]) + len(keys) > 0.8 * self.tables[-1].size:
            least = 2 * len(self.tables[-1]) if self.tables else 64
            self.tables.append(np.zeros((max(least, 1 << int(len(keys) / (0.6 * SLOTS)).bit_length()), SLOTS), np.uint16))
        table, random = self.tables[-1], np.random.default_rng(len(keys))
        mark, bucket, other = self._homes(table, keys)
        bucket = np.where((table[bucket] == 0).any(axis=1), bucket, other)
        for _ in range(MAX_KICKS):
            # One newcomer for each bucket at a time: into a free slot, or in place of another mark.
            _, turn = np.unique(bucket, return_index=True)
            b, m = bucket[turn], mark[turn]
            free = table[b] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), random.integers(0, SLOTS, len(b)))
            out = table[b, slot]
            table[b, slot] = m
            moved = out != 0
            rest = np.ones(len(bucket), bool)
            rest[turn] = False
            bucket = np.concatenate([bucket[rest], self._other(table, b[moved], out[moved])])
            mark = np.concatenate([mark[rest], out[moved]])
            if not len(bucket):
                return
        # Marks without a place go where both of their buckets are found again: a copy of this table, half empty.
        spill = np.zeros_like(table)
        for b, m in zip(bucket, mark, strict=True):
            while (spill[b] != 0).all():
                spill = np.concatenate([spill, np.zeros_like(spill)], axis=1)[:, : 2 * spill.shape[1]]
            spill[b, (spill[b] == 0).argmax()] = m
        self.tables += [np.ascontiguousarray(spill[:, k : k + SLOTS]) for k in range(0, spill.shape[1], SLOTS)]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            mark, a, b = self._homes(table, keys)
            found |= (table[a] == mark[:, None]).any(axis=1) | (table[b] == mark[:, None]).any(axis=1)
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that are in the filter, one fingerprint each."""
        for key in keys:
            for table in self.tables:
                mark, a, b = self._homes(table, np.array([key], np.uint64))
                hits = [(h, s) for h in (a[0], b[0]) for s in np.flatnonzero(table[h] == mark[0])]
                if hits:
                    table[hits[0]] = 0
                    break


def _change_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """Insert and take out the keys of one shard."""
    shard = (changes if len(changes) else filters)["shard"][0].as_py()
    own = CuckooFilter(filters["tables"][0].as_py() if len(filters) else None)
    keys = changes["key_a"].to_numpy().view(np.uint64)
    added = changes["added"].to_numpy(zero_copy_only=False).astype(bool)
    own.remove(keys[~added])
    own.add(np.unique(keys[added]))
    return pa.table({"shard": pa.array([shard], pa.int32()), "tables": pa.array([own.to_bytes()], pa.list_(pa.binary()))})


def _passing(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The keys of one shard that its filter may hold."""
    if not len(keys) or not len(filters):
        return keys.select(KEY)[:0]
    own = CuckooFilter(filters["tables"][0].as_py())
    return keys.select(KEY).filter(pa.array(own.contains(keys["key_a"].to_numpy().view(np.uint64))))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, drop in zip(batch.column("_text"), batch.column("drop"), strict=True):
            lines, gone = text.as_py().split("\n"), set(drop.as_py() or ())
            kept = "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text.as_py()
            out.append((kept, len(lines), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
        text, lines, dropped, digest = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(text, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digest, pa.string())],
            ["id", "text", "n_lines", "n_dropped", "kept_sha256"],
        )


class LineIndex:
    """Line references of a changing set of documents, stored under path.

    path must be a folder that all executors share; each change writes new
    tables there and leaves the old ones.  A line's key is the line without
    space at both ends and with A-Z in lower case.  Null texts are one empty
    line; lines under min_chars characters are never dropped.  Rows without an id
    are ignored; an id added twice counts once per line.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, shards: int = SHARDS):
        self.spark, self.path, self.version = spark, path, 0
        self.min_docs, self.min_chars, self.shards = min_docs, min_chars, shards
        empty = lambda schema: spark.createDataFrame([], schema)
        self.references = empty(f"key_a long, key_b long, id {id_type}")
        self.repeated = empty(f"key_a long, key_b long, docs long, last {id_type}")
        self.filters = empty("shard int, tables array<binary>")

    def _store(self, table: DataFrame, name: str) -> DataFrame:
        target = f"{self.path}/{name}-{self.version}"
        table.write.parquet(target)
        return self.spark.read.schema(table.schema).parquet(target)

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """id, key and line number of every line long enough."""
        lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(F.split(fold_case(F.col(text_col)), "\n")).alias("at", "_line"))
        line = lines.select("id", "at", F.btrim("_line", F.lit(SPACES)).alias("_line")).where(F.length("_line") >= self.min_chars)
        return line.select("id", "at", F.xxhash64("_line").alias("key_a"), F.xxhash64(F.lit(1), "_line").alias("key_b"))

    def _shard(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod("key_b", F.lit(self.shards)).cast("int"))

    def _change(self, references: DataFrame) -> None:
        """Replace the references; update counts and filters."""
        self.version += 1
        self.references = self._store(references, "references")
        counted = self.references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last"))
        before, self.repeated = self.repeated, self._store(counted.where(F.col("docs") >= self.min_docs), "repeated")
        changes = self.repeated.join(before, KEY, "left_anti").select(*KEY, F.lit(True).alias("added")).unionAll(
            before.join(self.repeated, KEY, "left_anti").select(*KEY, F.lit(False).alias("added"))
        )
        grouped = self._shard(changes).groupBy("shard").cogroup(self.filters.groupBy("shard"))
        self.filters = self._store(grouped.applyInArrow(_change_filter, "shard int, tables array<binary>"), "filters")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of further documents."""
        self._change(self.references.unionAll(self._lines(docs, id_col, text_col).select(*KEY, "id")).distinct())

    def delete(self, ids: DataFrame) -> None:
        """Forget the documents whose ids are in the first column."""
        self._change(self.references.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_anti").select(*KEY, "id"))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The documents without the repeated lines that a later document holds too.

        Returns ``id_col, text, n_lines, n_dropped, kept_sha256``, one row for each
        document.  All lines with a repeated key go, except in its last holder.
        """
        lines = cut_lineage(self._lines(docs, id_col, text_col))
        asked = self._shard(lines.select(*KEY).distinct()).groupBy("shard").cogroup(self.filters.groupBy("shard"))
        repeated = asked.applyInArrow(_passing, "key_a long, key_b long").join(self.repeated, KEY).select(*KEY, "last")
        drop = lines.join(repeated, KEY).where("id != last").groupBy("id").agg(F.collect_set("at").alias("drop"))
        texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        kind = texts.schema["id"].dataType.simpleString()
        cleaned = texts.join(drop, "id", "left").mapInArrow(_without_lines, f"id {kind}, text string, n_lines long, n_dropped long, kept_sha256 string")
        return cleaned.withColumnRenamed("id", id_col)
