"""Graph jobs over captures: connected components and chain following.

Both are iterative DataFrame joins driven from the driver, one small action
per round (a count of what changed).  Each round's state is checkpointed into
the session's shared checkpoint folder, so lineage stays short and a lost
executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import cut_lineage


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the edges (a, b); the component is its least node.

    Each round hangs the neighbours of every node on the least of them, first
    the larger ones, then the smaller ones.  The number of rounds grows with the
    logarithm of the number of nodes, not with the length of chains.  Minima are
    combined before the shuffle, so a node with very many edges is no burden.
    """
    links = cut_lineage(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = cut_lineage(
            links.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1000003)).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(links.select("v", "v").distinct())
        state = now


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a bipartite graph given as text columns ``(left, right)``.

    Returns ``left, component`` where ``component`` is the least ``left``
    value of the component.
    """
    side = lambda mark, c: F.concat(F.lit(mark), F.col(c))
    found = components(edges.select(side("1", left).alias("l"), side("2", right).alias("r")), "l", "r")
    name = lambda c: F.substring(c, 2, 1 << 30)
    return found.where(F.col("node").startswith("1")).select(name("node").alias(left), name("component").alias("component"))


def follow_chains(
    starts: DataFrame,
    steps: DataFrame,
    arrivals: DataFrame,
    max_hops: int = 10,
) -> DataFrame:
    """Follow pointer chains until they stop.

    ``starts``: ``start_id, scope, key0, target`` (``key0`` the start's own
    key, ``target`` the key it points to).  ``arrivals``: ``scope, key, node``
    (the node reached when a chain points at ``key`` in ``scope``).
    ``steps``: ``node, target`` for nodes that point further.

    Returns ``start_id, hops, final_key, outcome`` with outcome ``resolved``
    (reached a node that points nowhere), ``missing`` (nothing at the
    target), ``loop`` (a key came back) or ``too_long`` (``max_hops`` taken).
    """
    # The inputs are read every round: store them once.
    arrivals = cut_lineage(arrivals.select("scope", "key", "node"))
    steps = cut_lineage(steps.select("node", "target"))
    state = cut_lineage(starts.select(
        "start_id", "scope", F.col("target").alias("want"), F.array("key0").alias("seen"), F.lit(0).alias("hops")
    ))
    done = []
    for _ in range(max_hops):
        hop = state.join(
            arrivals.select("scope", F.col("key").alias("want"), "node"), ["scope", "want"], "left"
        ).join(steps.select("node", F.col("target").alias("next_want"), F.lit(True).alias("points")), "node", "left")
        missing = hop.where(F.col("node").isNull()).select(
            "start_id", "hops", F.col("want").alias("final_key"), F.lit("missing").alias("outcome")
        )
        moved = hop.where(F.col("node").isNotNull()).withColumn("hops", F.col("hops") + 1)
        loop = F.array_contains("seen", F.col("want"))
        finished = moved.where(loop | F.col("points").isNull() | (F.col("hops") >= max_hops)).select(
            "start_id",
            "hops",
            F.col("want").alias("final_key"),
            F.when(loop, "loop").when(F.col("points").isNull(), "resolved").otherwise("too_long").alias("outcome"),
        )
        done.append(cut_lineage(missing.unionByName(finished)))
        state = moved.where(~loop & F.col("points").isNotNull() & (F.col("hops") < max_hops)).select(
            "start_id", "scope", F.col("next_want").alias("want"),
            F.concat("seen", F.array("want")).alias("seen"), "hops",
        )
        state = cut_lineage(state)
        if state.isEmpty():
            break
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


STEPS_TOGETHER = 4
"""Steps of the rank between two measurements of its error."""


def link_rank(edges: DataFrame, src: str, dst: str, weight: str, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``site, rank, in_sites``: importance of the nodes of a weighted graph.

    A reader follows a link with probability ``follow``, in proportion to its weight, and
    else goes to any node; so does a reader on a node without links out.  The rank is
    how often each node is visited; ranks sum to 1.  Steps are taken until the greatest
    change of any rank, with all that later steps could add, is below ``tolerance`` of the
    rank.  Edges have one row for each pair of nodes."""
    outs = edges.groupBy(src).agg(F.sum(weight).alias("_out"))
    links = cut_lineage(edges.join(outs, src).select(F.col(src).alias("src"), F.col(dst).alias("dst"), (F.col(weight) / F.col("_out")).alias("share")))
    both = links.select(F.col("src").alias("site"), F.lit(True).alias("leads"), F.lit(0).alias("in")).unionAll(links.select("dst", F.lit(False), F.lit(1)))
    nodes = cut_lineage(both.groupBy("site").agg(F.max("leads").alias("leads"), F.sum("in").alias("in_sites")))
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / max(n, 1)))
    while n:
        for _ in range(STEPS_TOGETHER):
            last = ranks
            given = links.join(ranks.select(F.col("site").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("site")).agg(F.sum(F.col("rank") * F.col("share")).alias("given"))
            stuck = ranks.agg(F.coalesce(F.sum(F.when(~F.col("leads"), F.col("rank"))), F.lit(0.0)).alias("stuck"))
            # One row, so the broadcast has a fixed size.
            ranks = nodes.join(given, "site", "left").crossJoin(F.broadcast(stuck)).select(
                *nodes.columns, ((1 - follow) / n + follow * (F.coalesce("given", F.lit(0.0)) + F.col("stuck") / n)).alias("rank")
            )
        change = last.select("site", F.col("rank").alias("last"))
        ranks = cut_lineage(ranks.join(change, "site"))
        if ranks.agg(F.max(F.abs(F.col("rank") - F.col("last")) / F.col("rank"))).first()[0] * follow / (1 - follow) <= tolerance:
            break
        ranks = ranks.drop("last")
    return ranks.select("site", "rank", F.col("in_sites").cast("long").alias("in_sites"))
