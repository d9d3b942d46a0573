"""Corpus jobs over the ``documents`` table: thin functions of (spark, folder of input tables)."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import (
    bpe, exact_dedup, language_id, license_notices, line_dedup, near_dedup, packing, pitman_yor, quality_classifier, quality_rules, suffix_dedup,
    token_alignment,
)
from crawlframe.session import scratch_path

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """One of several fixed parts that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents with their metadata as evidence of language; the source takes the place of the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and of every crawled page; either doc_id or page_id is set."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    html, host = F.col("html"), language_id.address_host(F.col("url"))
    pages = pages.select(
        "page_id", language_id.markup_text(html).alias("text"), language_id.markup_language(html).alias("declared"),
        host.alias("host"), language_id.address_suffix(host).alias("suffix"),
    )
    return language_id.identify_languages(document_evidence(documents(spark, root)).unionByName(pages, allowMissingColumns=True))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = fold(7) == 2
    scores = pitman_yor.score_texts(documents(spark, root), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages that start earlier are gone."""
    return suffix_dedup.remove_repeats(documents(spark, root)).drop("text")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once lines of three or more documents are left to the last one."""
    docs = documents(spark, root)
    index = line_dedup.LineIndex(spark, scratch_path(spark, "line-index"))
    index.add(docs)
    return index.clean(docs).drop("text")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts."""
    docs = documents(spark, root)
    digests = docs.select("doc_id", F.sha2(exact_dedup.fold_case(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def adaptive_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict of limits learned per language and source."""
    return quality_rules.quality_verdicts(documents(spark, root))


def _digests(encoder: bpe.WordEncoder, docs: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    sha = lambda data: hashlib.sha256(data).hexdigest()
    each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    columns = [docs, pa.array(np.diff(bounds)), pa.array([sha(x.astype("<u4").tobytes()) for x in each], pa.string())]
    columns.append(pa.array([sha(bpe.decode(encoder, x).encode()) for x in each], pa.string()))
    return pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's token ids and of the text they decode to."""
    return bpe.encode_texts(documents(spark, root), tokenizer_file(), finish=_digests, schema="n_tokens long, ids_sha256 string, decoded_sha256 string")


def passage_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, held_out = documents(spark, root), fold(3) == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences."""
    return packing.pack_documents(documents(spark, root), tokenizer_file())


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return near_dedup.near_duplicates(documents(spark, root))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or gives notice of.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about names of
    licences without errors, ``labels`` and ``score`` about notices too.  The score is
    the share of characters that are right in the best match, 0 without any."""
    found = license_notices.find_notices(documents(spark, root))
    names = F.filter("found", lambda x: x["allowed"] == 0)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(names, lambda x: x["first_word"])
    right = F.transform("found", lambda x: F.greatest(1 - x["errors"] / F.length(x["notice"]), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"), F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    files = (tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.align_tokens(documents(spark, root), *files)
    return found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
