"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.llm.staging import Staging


def _towards_smallest(stage: Staging, links: DataFrame) -> DataFrame:
    """Relink every neighbour ``other`` of ``node`` to the smallest id around
    ``node``. The smallest ids are stored first: the join then has an
    exchange on both sides, so that a node with very many links is split."""
    least = stage.write(links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least")))
    moved = links.join(least, "node").select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).unionAll(least.select("node", F.col("least").alias("other")))
    return moved.filter("node <> other").distinct()


def connected_components(stage: Staging, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable id) for every node
    of ``links`` (columns ``a`` and ``b``) that has a link to another node.

    Alternates two relinking steps, neighbours with larger ids and neighbours
    with smaller ids, until the graph is a set of stars. The number of steps
    grows with the logarithm of the graph's size, not with its diameter.
    """
    edges = stage.write(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).filter("node <> other").distinct()
    )
    signature = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = stage.write(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least")))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = stage.write(large.filter("node <> other").distinct())
        edges = stage.write(_towards_smallest(stage, large))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == signature:
            return edges.select("node", F.col("other").alias("component"))
        signature = now
