"""Connected components of an undirected graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwell.llm.batches import stored


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots themselves.

    The root of a component is its smallest node. Each step links the neighbours
    of every node to the smallest of them; least neighbours are partial
    aggregates, so that a node with very many links isn't gathered in one task.
    Every step starts from the files of the one before.
    """
    spark = edges.sparkSession
    edges = stored(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))))
            .alias("e")).select("e.a", "e.b").where("a != b").distinct()
        edges = stored(spark, small, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
