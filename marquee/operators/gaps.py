"""Daily series without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def every_day(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """One row per key and day from the key's first to its last day; values of added days are NULL. A key has a day once."""
    span = df.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    days = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias(day))
    return days.join(df, [*keys, day], "left")


def interpolate_daily(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Fill NULLs of ``value`` on the straight line, by days, between the nearest known values on both sides.

    Days before a key's first known value stay NULL; days after its last one repeat it.
    """
    order = Window.partitionBy(*keys).orderBy(day)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(day).alias("day"), F.col(value).alias("value")))
    before = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    share = F.date_diff(F.col(day), F.col("_before.day")) / F.date_diff(F.col("_after.day"), F.col("_before.day"))
    line = F.col("_before.value") + (F.col("_after.value") - F.col("_before.value")) * share
    filled = F.coalesce(value, F.when(F.col("_after").isNull(), F.col("_before.value")).otherwise(line))
    return df.withColumn("_before", before).withColumn("_after", after).withColumn(value, filled).drop("_before", "_after")
