"""Connected components of a graph that is held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``, both bigint.

    ``component`` is the smallest node that links reach. Links of a node with itself and repeated
    links are allowed; null ends are not.

    Large-star and small-star steps take turns: each points the neighbours of a node at the
    smallest of them, until every node points at its component's smallest. A step aggregates and
    joins, so a node with very many links is spread over tasks, and the links never outnumber
    those given. Each round is checkpointed.
    """
    ordered = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    stars = ordered.where("node != to").distinct().checkpoint()
    before = None
    while True:
        both = stars.unionAll(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        stars = _point_at_smallest(both, F.col("to") > F.col("node"))
        stars = _point_at_smallest(stars, F.lit(True)).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionAll(roots)


def _point_at_smallest(stars: DataFrame, kept: F.Column) -> DataFrame:
    """Link each node's ``kept`` neighbours, and the node, to the smallest of them all."""
    smallest = stars.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
    moved = stars.where(kept).join(smallest, "node").select(F.col("to").alias("node"), "root")
    return (
        moved.unionAll(smallest)
        .where("node != root")
        .select("node", F.col("root").alias("to"))
        .distinct()
    )
