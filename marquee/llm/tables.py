"""Small steps on whole tables that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, most: int = 50_000) -> DataFrame:
    """Ask for a broadcast of narrow rows if there are at most ``most``; else leave the join to Spark."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node, component``, a row for every node of an edge.

    ``edges`` has two long columns; direction and repeats don't matter. Each round links the larger neighbours
    of every node to its smallest one, then the smaller ones, until only stars are left. Rounds grow with the
    logarithm of the longest path. Links leave a well-connected node as rows, never as one list.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("_least")).withColumn("_least", F.least("_least", "node"))
        large = both.join(least, "node").where("next > node").select(F.col("next").alias("high"), F.col("_least").alias("low"))
        large = large.where("high > low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("_least"))
        joined = large.join(least, "high")
        small = joined.where("low > _least").select(F.col("low").alias("high"), F.col("_least").alias("low"))
        links = small.unionByName(least.select("high", F.col("_least").alias("low"))).distinct().checkpoint()
