"""Connected components of an undirected graph, by randomised contraction.

Every round each node picks, among itself and its neighbours, the one with the
smallest round-specific hash; edges are renamed to the picked nodes, loops and
repeats vanish, and the graph shrinks by a constant factor.  A round needs only
a minimum per node and two joins, so a node of very high degree is combined
before its shuffle and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import materialize


def _picks(edges: DataFrame, round_no: int) -> DataFrame:
    """(node, pick): the closed neighbour with the smallest hash of this round."""
    rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(round_no)).alias("h"), F.col(c).alias("v"))
    ways = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    best = ways.groupBy("a").agg(F.min(rank("b")).alias("best"))
    return best.select(F.col("a").alias("node"), F.least("best", rank("a"))["v"].alias("pick"))


def _contract(edges: DataFrame, picks: DataFrame) -> DataFrame:
    left = picks.select(F.col("node").alias("a"), F.col("pick").alias("pa"))
    right = picks.select(F.col("node").alias("b"), F.col("pick").alias("pb"))
    named = edges.join(left, "a").join(right, "b").filter("pa <> pb")
    return named.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (bigint columns a, b).

    Nodes share a root exactly when a path joins them; the root is one of the
    component's nodes.  An empty edge table gives an empty result.
    """
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        picks = materialize(_picks(edges, len(rounds)))
        rounds.append(picks)
        edges = materialize(_contract(edges, picks))
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("pick"), F.col("pick").alias("root"))
        roots = rounds.pop().join(later, "pick", "left").select(
            "node", F.coalesce("root", "pick").alias("pick"))
    return roots.withColumnRenamed("pick", "root")
