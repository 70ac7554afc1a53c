"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.storage import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``links(a, b)``; ``root`` is its component's least node.

    Two steps alternate until nothing changes. The first ties every greater neighbour
    of a node to the node's least neighbour, the second does so for the smaller
    neighbours. Every component shrinks to a star within a number of rounds that
    follows the logarithm of its size. A node with very many links is reduced by a
    partial minimum and a join that Spark can split, never gathered in one task.
    No links give an empty table.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = written(links, "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (
            both.join(least, "a").where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = (
            near.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(near.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        links = written(links, "links")
        before, state = state, _state(links)
        if state == before:
            break
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
