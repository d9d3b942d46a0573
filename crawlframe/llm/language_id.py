"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are combined for each text:

* how likely its letter triples are in each language,
* the language that the markup or the metadata declares, which may be wrong,
* the languages usual for its address suffix,
* the languages usual on its host, smoothed towards those of the suffix, which
  are smoothed towards those of the whole corpus.

Letter statistics and priors are learned from the declared languages of the
corpus itself.  The text is only read by the two scans that count and weigh
letters; hosts and suffixes are grouped sums over small rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.text_blocks import Block, text_blocks
from crawlframe.session import cut_lineage

TRIPLES = 1 << 13
"""Classes that letter triples are hashed to."""
LEAST_SHARE = 0.001
"""Share of the declared rows from which a language is considered even if it has few rows."""
LEAST_ROWS = 20
"""Declared rows from which a language is considered, however small its share is."""
ENOUGH = 100
"""Letter triples count in full up to here; longer texts are weighed as if they had so many, since neighbouring letters aren't independent."""
DECLARED_RIGHT = 0.9
SMOOTHING = 20.0
"""Rows that the next wider group counts for in a prior."""
UNKNOWN = 0.01
"""Prior probability that a text is in none of the languages; its triples are then equally likely."""
CERTAIN = 0.5
"""Probability that a language needs for the text to be accepted."""

_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def letter_triples(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all triples of bytes around a letter, and the document of each."""
    b = _FOLDED[block.raw]
    middle = np.flatnonzero(b[1:-1] != 32) + 1 if len(b) > 2 else np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    middle = middle[doc[middle - 1] == doc[middle + 1]]
    code = (b[middle - 1] * np.uint32(0x9E3779B1)) ^ (b[middle] * np.uint32(0x85EBCA77)) ^ (b[middle + 1] * np.uint32(0xC2B2AE3D))
    return (code ^ (code >> np.uint32(15))) & np.uint32(TRIPLES - 1), doc[middle]


def _numbers(block: Block, numbers: dict[str, int]) -> np.ndarray:
    """Number of each row's declared language; -1 if it isn't considered."""
    return np.array([numbers.get(x, -1) for x in block.rows.column("_declared").to_pylist()], np.int64)


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Letter triples of each declared language in one task."""
    total = np.zeros(len(numbers) * TRIPLES, np.int64)
    for block in text_blocks(batches, "_text"):
        code, doc = letter_triples(block)
        language = _numbers(block, numbers)[doc]
        total += np.bincount(language[language >= 0] * TRIPLES + code[language >= 0], minlength=len(total))
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], numbers: dict[str, int], logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log-likelihood of each text in each language, and without language."""
    for block in text_blocks(batches, "_text"):
        code, doc = letter_triples(block)
        n = np.bincount(doc, minlength=len(block))
        weight = np.minimum(n, ENOUGH) / np.maximum(n, 1)
        sums = np.stack([np.bincount(doc, row[code], len(block)) * weight for row in logs], axis=1)
        fit = pa.ListArray.from_arrays(pa.array(np.arange(0, sums.size + 1, len(logs), dtype=np.int32)), pa.array(sums.ravel()))
        small = block.rows.select(["_row", "_host", "_suffix"])
        yield pa.RecordBatch.from_arrays([*small.columns, pa.array(_numbers(block, numbers)), pa.array(n), fit], [*small.schema.names, "_said", "_letters", "_fit"])


def address_host(url: Column) -> Column:
    """Host of a URL in lower case, without port; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def address_suffix(host: Column) -> Column:
    return F.when(host.contains("."), F.substring_index(host, ".", -1))


def markup_language(html: Column) -> Column:
    """Primary language that the html element declares; null if there is none."""
    found = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    return F.when(found != "", found)


def markup_text(html: Column) -> Column:
    """Text outside of tags, comments, scripts and styles."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def identify_languages(rows: DataFrame, text_col: str = "text", declared_col: str = "declared", host_col: str = "host", suffix_col: str = "suffix") -> DataFrame:
    """Replace the text and evidence columns by ``language, probability, accepted``.

    Every column may be null, which is no evidence.  A text is accepted if one
    language is more likely than not.  Texts without letters, empty ones among
    them, aren't accepted; their language is the one that the other evidence
    makes most likely.  Repeated rows are judged alike.  If no language is
    declared anywhere, every language is null and nothing is accepted.
    """
    inputs = {text_col, declared_col, host_col, suffix_col}
    others = [c for c in rows.columns if c not in inputs]
    declared = F.lower(F.substring(F.col(declared_col).cast("string"), 1, 3))
    declared = F.regexp_replace(declared, "[-_].*", "")
    texts = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("_none")).alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        declared.alias("_declared"), F.coalesce(F.col(host_col), F.lit("")).alias("_host"), F.coalesce(F.col(suffix_col), F.lit("")).alias("_suffix"),
    )
    own = [F.col(f"_row.`{c}`").alias(c) for c in others]
    shares = texts.where("_declared != ''").groupBy("_declared").count()
    found = shares.select("*", (F.col("count") / shares.agg(F.sum("count")).scalar()).alias("share")).where((F.col("share") >= LEAST_SHARE) | (F.col("count") >= LEAST_ROWS)).orderBy("_declared").collect()
    if not found:
        return texts.select(*own, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    languages = [r["_declared"] for r in found]
    numbers = {x: k for k, x in enumerate(languages)}

    counts = np.ones((len(languages), TRIPLES))
    triples = texts.select("_text", "_declared").mapInArrow(partial(_count, numbers=numbers), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[triples["at"].to_numpy()] += triples["n"].to_numpy()
    logs = np.log(np.vstack([counts / counts.sum(axis=1, keepdims=True), np.full(TRIPLES, 1 / TRIPLES)]))
    kind = texts.schema["_row"].dataType.simpleString()
    weighed = cut_lineage(
        texts.select("_row", "_text", "_declared", "_host", "_suffix").mapInArrow(
            partial(_weigh, numbers=numbers, logs=logs), f"_row {kind}, _host string, _suffix string, _said long, _letters long, _fit array<double>"
        )
    )

    def by(keys: list[str], name: str) -> DataFrame:
        """Declared rows of each group: by language, and of all languages."""
        each = weighed.groupBy(*keys, "_said").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys)
        return each.agg(F.map_from_entries(F.collect_list(F.struct("_said", "n"))).alias(name), F.sum(F.when(F.col("_said") >= 0, F.col("n")).otherwise(0)).alias(f"{name}_all"))

    total = sum(r["count"] for r in found)
    overall = F.array(*[F.lit(r["count"] / total) for r in found])
    judged = weighed.join(by(["_suffix"], "_by_suffix"), "_suffix").join(by(["_suffix", "_host"], "_by_host"), ["_suffix", "_host"])
    any_here = F.when(F.col("_said") >= 0, 1).otherwise(0)
    wrong = (1 - DECLARED_RIGHT) / max(len(languages) - 1, 1)

    def smoothed(group: str, k: Column, wider: Column) -> Column:
        """Share of language k in a group, this row left out, smoothed towards a wider group."""
        here = F.when(F.col("_said") == k, 1).otherwise(0)
        return (F.coalesce(F.try_element_at(group, k.cast("long")), F.lit(0)) - here + SMOOTHING * wider) / (F.col(f"{group}_all") - any_here + SMOOTHING)

    def fused(fit: Column, k: Column) -> Column:
        """Log of how likely language k is by all evidence."""
        prior = smoothed("_by_host", k, smoothed("_by_suffix", k, F.get(overall, k)))
        said = F.when(F.col("_said") == k, DECLARED_RIGHT).when(F.col("_said") >= 0, wrong).otherwise(1.0)
        return fit + F.log(prior * said * (1 - UNKNOWN))

    no_language = F.get("_fit", F.lit(len(languages))) + float(np.log(UNKNOWN / len(languages)))
    judged = judged.select("_row", "_letters", F.concat(F.transform(F.slice("_fit", 1, len(languages)), fused), F.array(no_language)).alias("_logs"))
    known = F.slice("_logs", 1, len(languages))
    best = F.array_max(known)
    weight = F.aggregate("_logs", F.lit(0.0), lambda a, x: a + F.exp(F.least(x - F.array_max("_logs"), F.lit(0.0))))
    probability = F.exp(best - F.array_max("_logs")) / weight
    return judged.select(
        *own, F.get(F.array(*map(F.lit, languages)), (F.array_position(known, best) - 1).cast("int")).alias("language"),
        probability.alias("probability"), ((F.col("_letters") > 0) & (probability > CERTAIN)).alias("accepted"),
    )
