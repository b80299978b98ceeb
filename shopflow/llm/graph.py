"""Connected components of an edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import stored


def _hang(pairs: DataFrame, above: DataFrame) -> DataFrame:
    """Hang the nodes in ``pairs`` (node, other) under the lowest neighbour of ``node``."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    moved = above.join(lowest, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))) \
        .where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``edges`` has bigint columns ``a`` and ``b``; direction, repeats and self
    links do not matter, and rows with a null are ignored. Every round hangs
    nodes under lower ones by joins on single nodes, so a node with very many
    links is split like any other skewed join key. Rounds grow with the
    logarithm of the longest chain; each is written to the shared folder.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.distinct())
    state = None
    while True:
        both = pairs.selectExpr("a as node", "b as other") \
            .unionByName(pairs.selectExpr("b as node", "a as other"))
        large = _hang(both, both.where("other > node"))
        down = large.selectExpr("a as node", "b as other")
        pairs = stored(_hang(down, down))
        found = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    roots = pairs.selectExpr("b as node").distinct().selectExpr("node", "node as component")
    return pairs.selectExpr("a as node", "b as component").unionByName(roots)
