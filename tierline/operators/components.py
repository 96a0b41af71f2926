"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the undirected `edges` (a, b) that has a smaller
    node in its component; `component` is the smallest node.

    Alternates large-star and small-star rounds, which end in one star for each
    component after a number of rounds logarithmic in its size. Loops, repeated edges
    and NULL ends are ignored. No node's edges are ever gathered in one row.
    """
    shared_root(edges.sparkSession)
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = small.where("a <> b").distinct().checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
