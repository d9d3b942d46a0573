"""The prefix tree of conversations against one built from all their beginnings.
All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from crawlframe.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string, part int"


def plain_tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[x] for x in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], digest(ends[n])) for n, m in members.items()
    )


def nodes(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


@pytest.mark.parametrize("partitions", ["1", "6", "40"])
def test_every_beginning_is_a_node(spark, partitions):
    rng, conversations = random.Random(int(partitions)), {}
    for conv in range(150):
        turns = [(rng.choice(["user", ""]), rng.choice("aé漢") * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 2, 3, 5, 40]))]
        conversations[conv] = [("user", "same start"), ("assistant", "same answer")] if conv % 3 == 0 else [("user", "same start"), *turns] if conv % 2 else turns
    rows = [(c, k if k else None, r or None, t or None, "x", 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in zip(names, (partitions, "false"), strict=True):
            spark.conf.set(name, value)
        frame = spark.createDataFrame(rows, SCHEMA)
        assert nodes(prefix_tree(frame, spark.range(150).withColumnRenamed("id", "conv_id"))) == plain_tree(conversations)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_odd_rows(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    # A turn delivered twice is two turns; a row without a conversation is no turn; ties have one order.
    rows = [(1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (2, 0, "user", "a", "", 0), (None, 0, "user", "a", "", 0)]
    assert nodes(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain_tree({1: [("user", "a")] * 2, 2: [("user", "a")]})
    ties = [(c, 0, "user", t, "", 0) for c, order in ((1, "xyz"), (2, "zyx")) for t in order]
    assert all(row.n_convs == 2 for row in prefix_tree(spark.createDataFrame(ties, SCHEMA)).collect())
