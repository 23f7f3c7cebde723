"""Joins that state what they expect of their sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """The same rows; a job that reads them stops with an error if two of them share ``keys``.

    The check is part of the plan: it needs no job of its own, and a join on the same keys reuses its shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    rows = df.groupBy(*keys).agg(F.count("*").alias("_times"), F.first(F.struct(F.lit(True).alias("_held"), *values)).alias("_row"))
    twice = F.concat(F.lit(f"{name} has several rows for "), F.to_json(F.struct(*keys)))
    return rows.where(F.when(F.col("_times") == 1, True).otherwise(F.raise_error(twice).cast("boolean"))).select(*keys, *[f"_row.{c}" for c in values])


def full_join_with_source(left: DataFrame, right: DataFrame, keys: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """All rows of both sides matched one to one, with ``source``: ``both``, ``<left>_only`` or ``<right>_only``."""
    one = one_row_per_key(left, keys, names[0]).withColumn("_left", F.lit(True))
    other = one_row_per_key(right, keys, names[1]).withColumn("_right", F.lit(True))
    source = F.when(F.col("_right").isNull(), f"{names[0]}_only").when(F.col("_left").isNull(), f"{names[1]}_only").otherwise("both")
    return one.join(other, list(keys), "full").withColumn("source", source).drop("_left", "_right")
