"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlens.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    joined = both.where("near > node").join(least.hint("merge"), "node")
    return joined.select(F.col("near").alias("a"), F.least("node", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least.hint("merge"), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.toDF("a", "b").union(moved).distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether every node is either a root or linked to one root only."""
    ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(stars.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 AND n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the least id reachable) for every node with an edge.

    ``edges`` has two columns of comparable ids; direction, repeats and loops don't matter,
    and edges with a null end are ignored. Alternating star contractions end after a number
    of rounds logarithmic in the graph's size; each round is a written table. A node with
    very many neighbours is folded by partial aggregation and by splittable joins. All joins
    are merge joins: a broadcast would collect a part of the graph on the driver in every round.
    """
    a, b = edges.columns
    stars = stored(edges.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while not _settled(stars):
        stars = stored(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("b").alias("a"), "b").distinct()
    return stars.union(roots).toDF("id", "component")
