"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, but a document is often good or bad in parts.
So every passage is encoded on its own, a gated attention layer learns from the
document labels which passages matter, and the weighted sum of the passage
encodings is scored.  Passages come from the whole text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.text_blocks import BLOCK_BYTES, Block, mix, text_blocks

PASSAGE_WORDS = 100
TRAINING_DOCS = 6000
"""Labelled documents that the model is fitted to, at most; the choice depends on nothing but their ids."""
FEATURES = 133


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a block, and where each document's passages begin.

    Features: the share of each ASCII character and of other bytes, repeated
    words, repeated neighbours, word length and passage length.  A text without
    words is one passage.
    """
    words = block.words()
    counts = np.diff(words.bounds)
    per_doc = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(per_doc)])
    n = int(bounds[-1])
    doc = np.repeat(np.arange(len(block)), counts)
    own = bounds[doc] + (np.arange(len(doc)) - words.bounds[doc]) // PASSAGE_WORDS
    size = np.bincount(own, minlength=n)
    at_least_one = np.maximum(size, 1)
    out = np.zeros((n, FEATURES), np.float32)
    # A passage's bytes run from its first word (the text's start for the first one) to the next passage.
    begins = np.repeat(block.offsets[:-1], per_doc)
    inner = np.ones(n, bool)
    inner[bounds[:-1]] = False
    begins[inner] = words.starts[np.searchsorted(own, np.flatnonzero(inner))]
    length = np.diff(np.append(begins, len(block.raw)))
    kinds = np.bincount(np.repeat(np.arange(n) * 129, length) + np.minimum(block.raw, 128), minlength=129 * n)
    out[:, :129] = kinds.reshape(n, 129) / np.maximum(length, 1)[:, None]
    seen = np.sort(mix(words.hashes ^ own.astype(np.uint64)))
    distinct = np.unique(np.stack([own.astype(np.uint64), words.hashes]), axis=1)[0] if len(seen) and (seen[1:] == seen[:-1]).any() else own
    out[:, 129] = 1 - np.bincount(distinct.astype(np.int64), minlength=n) / at_least_one
    twin = own[1:][(words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1])]
    out[:, 130] = np.bincount(twin, minlength=n) / at_least_one
    out[:, 131] = np.bincount(own, words.ends - words.starts, n) / at_least_one
    out[:, 132] = np.log1p(size)
    return out, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, x: np.ndarray, hidden: int = 32, attention: int = 16) -> AttentionModel:
        random = np.random.default_rng(11)
        near = lambda a, b: random.normal(0, a**-0.5, (a, b))
        weights = {
            "encode": near(FEATURES, hidden), "shift": np.zeros(hidden), "view": near(hidden, attention), "gate": near(hidden, attention),
            "attend": near(attention, 1)[:, 0], "score": near(hidden, 1)[:, 0], "base": np.zeros(1),
        }
        return cls(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, begins = self.weights, bounds[:-1]
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        grade = (view * gate) @ w["attend"]
        doc = np.repeat(np.arange(len(begins)), np.diff(bounds))
        share = np.exp(grade - np.maximum.reduceat(grade, begins)[doc])
        share /= np.add.reduceat(share, begins)[doc]
        whole = np.add.reduceat(h * share[:, None], begins)
        return {"x": x, "h": h, "view": view, "gate": gate, "doc": doc, "share": share, "whole": whole, "p": _sigmoid(whole @ w["score"] + w["base"])}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, bounds)
        error = (f["p"] - labels) / len(labels)
        whole = np.outer(error, w["score"])[f["doc"]]
        pull = (f["h"] * whole).sum(axis=1)
        grade = f["share"] * (pull - np.add.reduceat(f["share"] * pull, bounds[:-1])[f["doc"]])
        both = np.outer(grade, w["attend"])
        view, gate = both * f["gate"] * (1 - f["view"] ** 2), both * f["view"] * f["gate"] * (1 - f["gate"])
        h = (f["share"][:, None] * whole + view @ w["view"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ h, "shift": h.sum(axis=0), "view": f["h"].T @ view, "gate": f["h"].T @ gate,
            "attend": (f["view"] * f["gate"]).T @ grade, "score": f["whole"].T @ error, "base": error.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 3e-3) -> None:
        """Adam over small batches of documents."""
        random, step = np.random.default_rng(12), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for some in np.split(order, range(batch, len(order), batch)):
                rows = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in some])
                step += 1
                for k, g in self.gradients(x[rows], np.concatenate([[0], np.cumsum(np.diff(bounds)[some])]), labels[some]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "_text"):
        x, bounds = passages(block)
        rows = pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([rows, block.rows.column("label")], ["passages", "label"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label", most: int = TRAINING_DOCS) -> AttentionModel:
    """Fit a model to labelled documents; labels has ``id_col, label_col`` (0 or 1).

    Rows without an id or label are ignored.  Without any labelled document every
    score is one half.
    """
    some = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label"))
    some = some.orderBy(F.xxhash64(id_col), id_col).limit(most)
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(some, id_col)
    rows = texts.select("_text", "label").mapInArrow(_features, "passages binary, label double").toArrow()
    bags = [np.frombuffer(b.as_py(), np.float32).reshape(-1, FEATURES) for b in rows["passages"]]
    if not bags:
        model = AttentionModel.start(np.zeros((1, FEATURES)))
        model.weights["score"][:] = 0
        return model
    x = np.concatenate(bags)
    model = AttentionModel.start(x)
    model.fit(x, np.cumsum([0, *map(len, bags)]), rows["label"].to_numpy())
    return model


def score(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` (0 to 1) for every row; null and empty texts are scored as a passage without words."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text", BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), pa.array(model.forward(*passages(block))["p"])], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return texts.mapInArrow(scored, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
