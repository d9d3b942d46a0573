"""Rule-based quality filter whose limits adapt to each language and source.

Fixed cutoffs fit one kind of text.  Here every (language, source) group gets
its own limits: quantile sketches of each measure are built where the data
lies, merged per group, and turned into outlier fences.  A group with few
documents takes the limits of its whole language, whose sketch is merged from
those of its groups.  The measures are plain column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.session import cut_lineage

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 200
"""Documents a (language, source) group needs for limits of its own."""
FENCE = 3.0
"""Quartile distances between the quartiles and the limits."""
SLACK = {"symbols_per_word": 0.1, "repeat_share": 0.1, "dup_lines_per_word": 0.01, "chars_per_word": 1.0}
"""Least distance of a limit from its quartile, for groups whose documents hardly differ."""


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than space and the control characters 9 to 13."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of words that the text holds twice or more."""

    def windows(w: Column) -> Column:
        count = F.greatest(F.size(w) - (window - 1), F.lit(0))
        return F.transform(F.slice(w, F.lit(1), count), lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def covered(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["key"] == x["key"], F.lit(False))
        repeats = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, lambda x: F.array(*[x["at"] + k for k in range(window)])))))

    def count(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(bound(placed, covered))

    return bound(words, lambda w: bound(windows(w), count))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long); all 0 for null and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    words = bound(words_of(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeats")))
    counted = docs.withColumn("_words", words).withColumn("_dup_lines", bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
    long = lambda c, name: c.cast("long").alias(name)
    return counted.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        long(F.col("_words.n"), "n_words"),
        long(F.length(F.translate(text, SPACES, "")), "word_chars"),
        long(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), "n_symbols"),
        long(F.col("_dup_lines"), "n_dup_lines"),
        long(F.col("_words.repeats"), "n_repeat_words"),
    )


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def _limits(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Outlier fences: FENCE quartile distances beyond the quartiles."""
    out = [F.col(k) for k in keys]
    for m, slack in SLACK.items():
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(slack))
        out += [(high + reach).alias(f"{prefix}{m}_most"), (low - reach).alias(f"{prefix}{m}_least")]
    return sketches.select(*out, F.col("_n").alias(f"{prefix}n"))


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_group: int = MIN_GROUP,
) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 50 words, or over half of the words repeated.
    ``kept``: false for these and for documents beyond a limit of their group:
    too many symbols, repeated words or repeated lines, or words of unusual
    length.  Limits are learned from documents that pass the base rules.  A null
    language or source is a group of its own.  Repeated rows are judged alike.
    """
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "_lang"), (source_col, "_source"))]
    rows = text_measures(docs.select(F.col(id_col), F.col(text_col).alias("_text"), *group), "_text").drop("_text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = cut_lineage(rows.withColumn("base_failed", failed))
    sketches = cut_lineage(
        rows.where(~F.col("base_failed")).groupBy("_lang", "_source").agg(
            F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(c).alias(m) for m, c in _measures().items()]
        )
    )
    by_lang = sketches.groupBy("_lang").agg(F.sum("_n").alias("_n"), *[F.kll_merge_agg_double(m).alias(m) for m in SLACK])
    own = _limits(sketches, ["_lang", "_source"], "own_").where(F.col("own_n") >= min_group)
    judged = rows.join(own, ["_lang", "_source"], "left").join(_limits(by_lang, ["_lang"], "lang_"), "_lang", "left")
    inside = ~F.col("base_failed")
    for m, c in _measures().items():
        inside = inside & (c <= F.coalesce(f"own_{m}_most", f"lang_{m}_most")) & (c >= F.coalesce(f"own_{m}_least", f"lang_{m}_least"))
    return judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", inside.alias("kept"))
