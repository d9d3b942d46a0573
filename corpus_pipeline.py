"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of input tables) and works on all that the
stage before kept.  Between stages the documents are stored as Parquet in the
cluster's shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import jobs
from crawlframe.llm.exact_dedup import drop_exact_duplicates
from crawlframe.llm.language_id import identify_languages
from crawlframe.llm.near_dedup import drop_near_duplicates
from crawlframe.llm.packing import pack_documents
from crawlframe.llm.suffix_dedup import remove_repeats
from crawlframe.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told, such as empty ones."""
    accepted = identify_languages(jobs.document_evidence(docs)).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, which share four fifths of their word runs or more, keep the one with the least id."""
    return drop_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages out of a text that earlier documents hold; no document is dropped."""
    cleaned = remove_repeats(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(cleaned, "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents table; returns the packed pieces."""
    docs = jobs.documents(spark, root)
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
