"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.workspace import cut_lineage


def _towards_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours that ``keep`` selects of every node u to the smallest of its neighbours and itself."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    moved = edges.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", F.col("least").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every id in ``edges`` (a, b, both bigint).

    Alternates two steps that link larger, then smaller neighbours to the
    smallest one until every component is a star. Only counts reach the
    driver. Repeated edges and loops are harmless; an id that has only loops
    is left out, as is one that occurs in no edge.
    """
    stars = cut_lineage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _towards_smallest(both, "v > u").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        stars = cut_lineage(_towards_smallest(larger, "v <> least"))
        after = stars.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("id"), F.col("v").alias("root")).union(stars.select("v", "v").distinct())
