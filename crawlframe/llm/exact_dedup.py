"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of characters.  The distinct
blocks are sorted and numbered, so equal blocks, and only they, share an
integer name.  Then adjacent names of a document are paired and the distinct
pairs are named the same way, level after level, until one name is left for
each document.  Names stand for texts without any chance of a collision, and
after the first level only integers move between tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.session import cut_lineage

BLOCK_CHARS = 8192


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _named(parts: DataFrame, cols: list[str]) -> DataFrame:
    """Replace cols by an integer name that equal values share.

    Repeated values are dropped before the shuffle, so a value that very many
    rows hold is sorted once; the join back may split such rows over tasks.
    """
    names = parts.select(*cols).distinct().sortWithinPartitions(*cols).withColumn("_new", F.monotonically_increasing_id())
    same = [parts[c].eqNullSafe(names[c]) if c == "_right" else parts[c] == names[c] for c in cols]
    condition = same[0]
    for s in same[1:]:
        condition = condition & s
    return parts.join(names, condition).select("_id", "_pos", F.col("_new").alias("_name"))


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per id with ``level, name``: equal for two documents exactly when
    their case-folded texts are equal.

    Null texts count as empty.  Rows without an id are left out; rows repeated
    with the same id and text count once.
    """
    pieces = F.regexp_extract_all(fold_case(F.col(text_col)), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.posexplode(F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit("")))).alias("_pos", "_block")
    )
    names = cut_lineage(_named(blocks, ["_block"]).distinct())
    done, level = [], 0
    while True:
        open_ids = names.where("_pos = 1").select("_id")
        done.append(names.join(open_ids, "_id", "left_anti").select(F.col("_id").alias(id_col), F.lit(level).alias("level"), F.col("_name").alias("name")))
        if open_ids.isEmpty():
            break
        pairs = names.join(open_ids, "_id", "left_semi").groupBy("_id", F.shiftright("_pos", 1).alias("_pos")).agg(
            F.max(F.when(F.col("_pos") % 2 == 0, F.col("_name"))).alias("_left"),
            F.max(F.when(F.col("_pos") % 2 == 1, F.col("_name"))).alias("_right"),
        )
        names, level = cut_lineage(_named(pairs, ["_left", "_right"])), level + 1
    out = done[0]
    for d in done[1:]:
        out = out.unionAll(d)
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For every document the group of equal texts it belongs to.

    Texts are equal when they differ in nothing but the case of A-Z; null counts
    as empty, so all empty texts are one group.  Of each group the document with
    the largest id stays.  Returns ``id_col, keep_id, group_size, kept``.
    """
    identities = cut_lineage(text_identities(docs, id_col, text_col, block_chars))
    groups = identities.groupBy("level", "name").agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return identities.join(groups, ["level", "name"]).select(
        id_col, "keep_id", "group_size", (F.col(id_col) == F.col("keep_id")).alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.  Rows without an id are dropped."""
    stay = exact_duplicates(docs, id_col, text_col).where("kept").select(id_col)
    return docs.join(stay, id_col, "left_semi")
