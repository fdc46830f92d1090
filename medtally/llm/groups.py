"""Connected groups of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtally.llm.storage import staged


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal sets of edges, without a shuffle of them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38, 0)"))).first())


def connected_groups(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``id`` and ``root`` (the smallest id of its group) for every id in an edge.

    Every step links each id's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing changes; the number of steps
    grows with the logarithm of the longest chain.
    """
    edges = edges.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).where("id <> root").distinct()
    edges = staged(edges, "groups")
    before = _digest(edges)
    while True:
        both = edges.union(edges.select("root", "id")).toDF("at", "next")
        least = staged(both.groupBy("at").agg(F.least("at", F.min("next")).alias("root")), "groups")
        large = both.where("next > at").join(least, "at").select(F.col("next").alias("id"), "root")
        large = staged(large.where("id <> root").distinct(), "groups")
        least = staged(large.groupBy("id").agg(F.min("root").alias("least")), "groups")
        small = large.join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        small = small.where("id <> root").union(least.toDF("id", "root")).distinct()
        small = staged(small, "groups")
        after = _digest(small)
        if after == before:
            return small.union(small.select("root", "root").distinct())
        edges, before = small, after
