"""Iterative graph operators over edge DataFrames.

Each round is a join plus an aggregate; the state is checkpointed to the
shared checkpoint folder every round, so lineage stays one round deep and a
lost executor recomputes at most one round.  Rounds stop when a round
changes nothing (one small count per round).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpointed


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: component = smallest node id reachable, ignoring direction.

    Every round replaces the edges by ones that keep the components but lead
    to smaller nodes.  First each node links its larger neighbours to the
    smallest node that it knows, then its smaller ones.  Long paths fold up, so
    the rounds grow with the logarithm of a component's size, and they go on
    until a round changes nothing: each node then has one edge, to the
    smallest of its component.  Edges with a null end are ignored.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    nodes = checkpointed(e.select("a").union(e.select("b")).distinct())
    links = checkpointed(e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    last = None
    while (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != last:
        last = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.min(F.least("a", "b")).alias("_least"))
        upper = (both.join(least, F.col("a") == F.col("_a")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())
        least = upper.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        joined = upper.join(least, F.col("a") == F.col("_a"))
        links = checkpointed(joined.select("b", "_least").union(least.select("_a", "_least"))
                     .toDF("a", "b").where("a != b").distinct())
    return (nodes.join(links.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a"), "left")
            .select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component")))


def walk_to_root(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, depth, top)`` following ``parent`` links while they name a node.

    Pointer doubling: each round every unresolved node jumps to where its
    target's jump pointed, doubling the distance covered.  A node resolves
    when it reaches a root (no parent, or a parent that names nobody).

    Stopping: after round k every node of depth at most 2^(k-1) is resolved,
    and a still-unresolved node of finite depth d has at least d - 2^(k-1)
    unresolved nodes on its own path.  So once the unresolved count is at
    most 2^(k-1), one more round resolves every finite chain, and whatever is
    left lies on or leads into a loop (null depth and top).  Without that,
    ceil(log2(n)) + 2 rounds bound any chain.
    """
    ids = nodes.select(F.col(node).alias("_id")).distinct()
    n = max(ids.count(), 1)
    edges = (nodes.select(F.col(node).alias("v"), F.col(parent).alias("p"))
             .join(ids, F.col("p") == F.col("_id"), "left")
             .select("v", F.col("_id").alias("p")))
    # State: jump = node reached, dist = steps taken, done = jump is a root.
    state = edges.select("v", F.coalesce("p", "v").alias("jump"),
                         F.when(F.col("p").isNull(), 0).otherwise(1).alias("dist"),
                         F.col("p").isNull().alias("done"))
    state = checkpointed(state)
    last_round = int(math.ceil(math.log2(n))) + 2
    for k in range(1, last_round + 1):
        pending = state.where(~F.col("done")).count()
        if pending == 0:
            break
        if k > 1 and pending <= 2 ** (k - 2):
            last_round = min(last_round, k)
        if k > last_round:
            break
        other = state.select(F.col("v").alias("_j"), F.col("jump").alias("_jj"),
                             F.col("dist").alias("_jd"), F.col("done").alias("_jdone"))
        moved = (state.join(other, F.col("jump") == F.col("_j"), "left")
                 .select("v",
                         F.when(F.col("done"), F.col("jump")).otherwise(F.col("_jj")).alias("jump"),
                         F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_jd")).alias("dist"),
                         F.when(F.col("done"), F.lit(True)).otherwise(F.col("_jdone")).alias("done")))
        state = checkpointed(moved)
    return state.select(F.col("v").alias(node),
                        F.when(F.col("done"), F.col("dist")).alias("depth"),
                        F.when(F.col("done"), F.col("jump")).alias("top"))


def reachable(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst)`` pairs with a directed path of one or more edges (loops allowed).

    Each round joins the known paths with themselves, which doubles their
    length, until a round finds no new pair.
    """
    reach = checkpointed(edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).distinct())
    known, count = 0, reach.count()
    while count > known:
        onward = reach.select(F.col("s").alias("_via"), F.col("d").alias("_d"))
        further = reach.join(onward, F.col("d") == F.col("_via")).select("s", F.col("_d").alias("d"))
        reach = checkpointed(reach.unionByName(further).distinct())
        known, count = count, reach.count()
    return reach.select(F.col("s").alias(src), F.col("d").alias(dst))
