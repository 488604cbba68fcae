"""Connected components of a graph given as edges, for any component shape and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualimetry.plans.storage import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``); equal ``component`` means connected.

    Each round every node moves onto the neighbour (or itself) that a
    round-dependent hash ranks first, and the edges are rewritten between the
    chosen nodes. The graph shrinks by a constant share per round whatever its
    shape, so a long chain takes rounds in the logarithm of its length. The
    loop ends when no edge is left. A node with very many edges is reduced by
    the partial aggregate of each task. Each round is checkpointed to the
    shared checkpoint folder.
    """
    shared_dir(edges.sparkSession)
    left = edges.where("a is not null and b is not null").select("a", "b").distinct().checkpoint()
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = nodes.select("node", F.col("node").alias("component"))
    left = left.where("a <> b")
    turn = 0
    while not left.isEmpty():
        seen = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c), c.alias("node"))
        choice = seen.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best")).select(
            F.col("a").alias("__from"), F.least("best", rank(F.col("a")))["node"].alias("__to")
        ).checkpoint()
        roots = (
            roots.join(choice, F.col("component") == F.col("__from"), "left")
            .select("node", F.coalesce("__to", "component").alias("component"))
            .checkpoint()
        )
        moved = left.join(choice, F.col("a") == F.col("__from")).select(F.col("__to").alias("a"), "b")
        left = (
            moved.join(choice, F.col("b") == F.col("__from"))
            .select(F.least("a", "__to").alias("a"), F.greatest("a", "__to").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        turn += 1
    return roots
