"""Prefix tree of conversations: which ones begin with the same turns.

A turn becomes a digest, a conversation the sequence of its digests.  In sorted order,
neighbours that share their first d turns meet at a node of depth d.  Each partition
takes the edges between neighbours in order of falling depth and merges what they
connect (union-find); every merge makes or extends a branching node.

Nodes that reach over a partition's boundary stay open.  What hangs on each of them is
summed up in one row, and the same merging joins these rows for all partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crawlframe.session import cut_lineage

TURN = 20
"""Bytes a turn takes in a sequence: 16 of its digest, 4 with the characters of its text."""
NO_ENDS = hashlib.sha256(b"").hexdigest()
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
OPEN = "part int, item int, next_depth long, on_last boolean, ends string"
ROWS_TOGETHER = 50_000


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common from the start."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at : at + TURN] == b[at : at + TURN]:
        at += TURN
    return at // TURN


def running_chars(path: bytes) -> list[int]:
    """Characters of the first 0, 1, 2 ... turns."""
    sums = [0]
    for at in range(TURN - 4, len(path), TURN):
        sums.append(sums[-1] + int.from_bytes(path[at : at + 4], "big"))
    return sums


class Forest:
    """Nodes over a row of leaves, merged from the deepest edges up.

    ``below`` holds what is saved in the subtrees of a node's children."""

    def __init__(self):
        self.depth, self.conv, self.convs, self.children, self.leaves, self.below = [], [], [], [], [], []
        self.chars, self.parent, self.top, self.set = [], [], [], []

    def add(self, depth: int, conv: int | None, convs: int, children: int, leaves: int, below: int, chars: list[int]) -> int:
        """A new node; chars are the running characters of a sequence through it."""
        for values, x in zip((self.depth, self.conv, self.convs, self.children, self.leaves, self.below, self.chars), (depth, conv, convs, children, leaves, below, chars), strict=True):
            values.append(x)
        for values in (self.parent, self.top, self.set):
            values.append(len(self.depth) - 1)
        return len(self.depth) - 1

    def find(self, leaf: int) -> int:
        while self.set[leaf] != leaf:
            self.set[leaf] = leaf = self.set[self.set[leaf]]
        return leaf

    def saved(self, node: int, depth: int) -> int:
        """Saved in the subtree of the node's ancestor of the given depth, on the way to which nothing branches."""
        return self.below[node] + (self.convs[node] - 1) * (self.chars[node][self.depth[node]] - self.chars[node][max(depth - 1, 0)])

    def hang(self, node: int, parent: int) -> None:
        """Make node a child of parent, or a part of it if both have the same depth."""
        same = self.depth[node] == self.depth[parent]
        self.parent[node] = parent
        self.conv[parent] = min(x for x in (self.conv[parent], self.conv[node]) if x is not None)
        self.convs[parent] += self.convs[node]
        self.children[parent] += self.children[node] if same else 1
        self.leaves[parent] += self.leaves[node] if same else max(self.leaves[node], 1)
        self.below[parent] += self.below[node] if same else self.saved(node, self.depth[parent] + 1)

    def join(self, left: int, right: int, depth: int) -> None:
        """Merge what holds two neighbouring leaves; they share depth turns."""
        a, b = self.find(left), self.find(right)
        node = self.top[a]
        if self.depth[node] != depth:
            child, node = node, self.add(depth, None, 0, 0, 0, 0, self.chars[node])
            self.hang(child, node)
        self.hang(self.top[b], node)
        self.set[b], self.top[a] = a, node

    def lines(self, node: int, above: int, parent_conv: int | None, ends: str) -> Iterator[tuple]:
        """Rows of a node and of those between it and its parent, whose depth is above."""
        for depth in range(above + 1, self.depth[node] + 1):
            last = depth == self.depth[node]
            leaves = max(self.leaves[node], 1)
            saved = self.saved(node, depth)
            yield (self.conv[node], depth, parent_conv, self.convs[node], self.children[node] if last else 1, leaves, saved, ends if last else NO_ENDS)
            parent_conv = self.conv[node]


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last sequence of a partition."""
    first = last = None
    for batch in batches:
        if len(batch):
            first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
    if first:
        yield pa.RecordBatch.from_arrays([first["part"], first["path"], last["path"]], ["part", "first", "last"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list[int]]]:
    """Distinct sequences in order, with the partition and the conversations of each."""
    part, path, ids = None, None, []
    for batch in batches:
        for own, found, conv in zip(batch["part"].to_pylist(), batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if found != path and ids:
                yield part, path, ids
                ids = []
            part, path = own, found
            ids.append(conv)
    if ids:
        yield part, path, ids


class Piece(NamedTuple):
    """Where a closed subtree hangs on an open node."""

    node: int
    depth: int
    """Depth of the open node."""
    next_depth: int
    """Turns shared with what follows."""
    same: bool
    """Whether the piece before hangs on the same open node."""
    on_last: bool
    """Whether the open node leads to the partition's last sequence, not to its first."""


def _merge_closed(forest: Forest, depths: list[int], before: int, after: int) -> list[Piece]:
    """Merge leaves up to the nodes that other partitions may share.

    A node is open if it holds the first leaf and is no deeper than what that shares
    with the partition before, or the last one and the partition after."""
    is_open, from_start, least = [], [], before
    for depth in depths:
        is_open.append(depth <= least)
        least = min(least, depth)
        from_start.append(least)
    least = after
    for k in reversed(range(len(depths))):
        is_open[k] |= depths[k] <= least
        least = min(least, depths[k])
    for k in sorted((k for k in range(len(depths)) if not is_open[k]), key=lambda k: -depths[k]):
        forest.join(k, k + 1, depths[k])
    pieces: list[Piece] = []
    left, begin = before, 0
    for k, right in enumerate([*depths, after]):
        if k < len(depths) and not is_open[k]:
            continue
        depth = max(left, right)
        same = bool(pieces) and pieces[-1].depth == depth == left
        pieces.append(Piece(forest.top[forest.find(begin)], depth, right, same, begin > 0 and from_start[begin - 1] < depth))
        left, begin = right, k + 1
    return pieces


def _forest_rows(batches: Iterator[pa.RecordBatch], shared: dict[int, tuple[int, int]]) -> Iterator[tuple]:
    """Rows of all closed nodes of a partition, and one for all that hangs on each open node.

    shared: turns that each partition's first and last sequence share with the one before and after."""
    forest, ends, depths, last = Forest(), [], [], None
    for part, path, ids in _sequences(batches):
        if last is not None:
            depths.append(shared_turns(last, path))
        forest.add(len(path) // TURN, ids[0], len(ids), 0, 0, 0, running_chars(path))
        ends.append(",".join(map(str, ids)))
        last = path
    if last is None:
        return
    items, own_ends = {}, {}
    for piece in _merge_closed(forest, depths, *shared[part]):
        if not piece.same:
            item = forest.add(piece.depth, None, 0, 0, 0, 0, forest.chars[piece.node])
        items[item] = (piece.next_depth, piece.on_last)
        if forest.depth[piece.node] == piece.depth:
            own_ends[item] = ends[piece.node]
        forest.hang(piece.node, item)
    number = {item: k for k, item in enumerate(items)}
    for node in range(len(forest.depth)):
        above = forest.parent[node]
        if node in items or forest.depth[above] == forest.depth[node]:
            continue
        own = hashlib.sha256(ends[node].encode()).hexdigest() if node < len(ends) else NO_ENDS
        hung_on = number.get(above)
        for line in forest.lines(node, forest.depth[above], forest.conv[above] if hung_on is None else None, own):
            yield *line, part, hung_on, None, None, None
            hung_on = None
    for item, (next_depth, on_last) in items.items():
        summed = (forest.conv[item], forest.depth[item], None, forest.convs[item], forest.children[item], forest.leaves[item], forest.below[item], None)
        yield *summed, part, number[item], next_depth, on_last, own_ends.get(item)


def _grow(batches: Iterator[pa.RecordBatch], shared: dict[int, tuple[int, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = _forest_rows(batches, shared)
    while some := list(islice(rows, ROWS_TOGETHER)):
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _join_partitions(items: list[Row], paths: dict[int, Row]) -> tuple[list[tuple], list[tuple]]:
    """Nodes that partitions share, from what hangs on them in each.

    Returns rows of nodes, each with a number in place of the digest of its ends, and
    (part, item, number, conv_id) for each item."""
    forest, chars = Forest(), {}
    for x in items:
        side = (x["part"], "last" if x["on_last"] else "first")
        if side not in chars:
            chars[side] = running_chars(paths[side[0]][side[1]])
        forest.add(x["depth"], x["conv_id"], x["n_convs"], x["n_children"], x["n_leaves"], x["saved_tokens"], chars[side])
    for k in sorted(range(len(items) - 1), key=lambda k: -items[k]["next_depth"]):
        forest.join(k, k + 1, items[k]["next_depth"])
    whole = []
    for node in range(len(forest.depth)):
        while forest.parent[node] != node and forest.depth[forest.parent[node]] == forest.depth[node]:
            node = forest.parent[node]
        whole.append(node)
    nodes = []
    for node in set(whole):
        above = whole[forest.parent[node]]
        given = (-1, None) if above == node else (forest.depth[above], forest.conv[above])
        nodes += [(*line[:7], node if line[1] == forest.depth[node] else None) for line in forest.lines(node, *given, NO_ENDS)]
    return nodes, [(x["part"], x["item"], whole[k], forest.conv[whole[k]]) for k, x in enumerate(items)]


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the lists of each node, joined in order."""
    node, digest = None, None
    line = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.int32()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
    for batch in batches:
        for own, ends in zip(batch["node"].to_pylist(), batch["ends"], strict=True):
            if own != node:
                if digest:
                    yield line()
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_py().encode())
    if digest:
        yield line()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: each conversation as the digests of its turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    token = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", "turn", token.alias("token"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit("").alias("token")), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("turn", "token"))), lambda t: t["token"])
    return rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations.

    ``turns`` has ``conv_id, turn, role, text``; turns stand in order of ``turn``, null
    first, those with the same number in a fixed order that depends on what they say.
    A null role or text is empty.  ``conversations`` may name conversations (conv_id)
    that have no turn.  Rows without a conv_id are left out; a repeated row is a turn of
    its own.

    Each distinct beginning of a conversation is a node; the root stands for no turn.
    Returns per node ``conv_id``, the least conversation that begins so; ``depth``, its
    turns; ``parent_conv_id``, the same for the node one turn shorter; ``n_convs``
    that begin so; ``n_children``; ``n_leaves``, nodes without children in its subtree;
    ``saved_tokens``, characters of texts that the subtree holds once instead of once
    for each conversation; ``ends_sha256``, the digest of the ids of conversations that
    end here, in ascending order with commas.  Without conversations there are no nodes.

    A task holds the digests of its part of the conversations, 20 bytes a turn; texts
    are never gathered.  The driver sees two conversations' digests and the open nodes
    of each partition.
    """
    spark = turns.sparkSession
    ordered = sequences(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = cut_lineage(ordered.withColumn("part", F.spark_partition_id()))
    edges = sorted(ordered.mapInArrow(_boundaries, "part int, first binary, last binary").collect())
    between = [0, *(shared_turns(a["last"], b["first"]) for a, b in zip(edges[:-1], edges[1:], strict=True)), 0]
    shared = {x["part"]: (between[k], between[k + 1]) for k, x in enumerate(edges)}
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    columns = f"{NODE}, {OPEN}"
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    found = cut_lineage(ordered.mapInArrow(partial(_grow, shared=shared, schema=schema), columns))

    is_open = F.col("next_depth").isNotNull()
    items = found.where(is_open).drop("ends", "parent_conv_id", "ends_sha256").collect()
    nodes, places = _join_partitions(sorted(items, key=lambda x: (x["part"], x["item"])), {x["part"]: x for x in edges})
    hung_on = spark.createDataFrame(places, "part int, item int, node int, open_conv_id long")
    lists = found.where(is_open & F.col("ends").isNotNull()).select("part", "item", "ends").join(hung_on, ["part", "item"])
    digests = lists.repartition("node").sortWithinPartitions("node", "part", "item").select("node", "ends").mapInArrow(_hash_ends, "node int, ends_sha256 string")
    shared_nodes = spark.createDataFrame(nodes, NODE.replace("ends_sha256 string", "node int")).join(digests, "node", "left").fillna({"ends_sha256": NO_ENDS})
    own = found.where(~is_open).join(hung_on, ["part", "item"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_conv_id"))
    return own.select(*COLUMNS).unionByName(shared_nodes.select(*COLUMNS))
