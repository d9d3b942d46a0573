"""The whole pipeline over the smallest tables and over none."""

from __future__ import annotations

import corpus_pipeline
from crawlframe.llm.near_dedup import near_duplicates
from tests.conftest import data_root


def test_stages_keep_the_columns_and_drop_copies(spark):
    root = data_root("sf0.001")
    raw = docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == raw.columns
        counts.append(docs.count())
    assert raw.count() >= counts[0] > counts[1] >= counts[2] == counts[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == counts[3]


def test_stages_accept_empty_tables(spark):
    root = data_root("sf0.001")
    empty = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    """Two made-up texts that share 86 of 106 runs of five words."""
    words = [f"w{k}" for k in range(100)]
    other = [f"x{k}" if k in (30, 60) else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert near_duplicates(docs).where("kept").count() == 2
