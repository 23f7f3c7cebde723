"""Ordering operators: latest row per key, top-k per group, and dense numbering over a total order.

Top-k and latest-row filters are written as ``row_number``/``rank`` filters, which Spark plans as a
``WindowGroupLimit``: each task keeps only its k best rows per key before the shuffle, so a hot key is
reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[str | Column]


def _cols(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """Keep one row per key: the first under ``order`` (give descending columns for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: OrderSpec,
    k: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Rows ranked 1..k within each group. ``ties=True`` uses competition rank, keeping ties at the cut."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def split_keys(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> list[tuple]:
    """Up to ``ranges - 1`` rows of ``order`` columns that cut the table into similar ranges.

    They come from a small sample, chosen by hash. Only the balance of the ranges depends on it: ``bucket_of``
    compares every row with these fixed values. Default: eight ranges a shuffle partition, so that hashing spreads
    them evenly, and 512 at most.
    """
    ranges = ranges or min(8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 512)
    if ranges == 1:
        return []
    keys = df.select(*order)
    sample = keys.orderBy(F.xxhash64(*order), *order).limit(ranges * 20).distinct().orderBy(*order).collect()
    step = len(sample) / ranges
    return [tuple(sample[i]) for i in sorted({int(step * k) for k in range(1, ranges)}) if 0 < i < len(sample)]


def bucket_of(order: Sequence[str], keys: Sequence[tuple]) -> Column:
    """Number of the range between the ascending ``keys`` that a row falls into, found by halving."""
    here = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(order)])

    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        key = F.struct(*[F.lit(v).alias(f"c{i}") for i, v in enumerate(keys[middle])])
        return F.when(here < key, among(low, middle)).otherwise(among(middle + 1, high))

    return among(0, len(keys))


def ranges_for(df: DataFrame, each: int = 200_000) -> int:
    """How many ranges to deal a table into: one if a task can sort it at once, else 64 to 256 by its size.

    Every range is a comparison in the query's plan. Spark copies and optimises that plan for each later step, so thousands of
    ranges take far longer to plan than the rows take to sort.
    """
    rows = df.count()
    return 1 if rows <= each else min(max(64, rows // each), 256)


def dense_number(df: DataFrame, order: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Number rows 1, 2, 3... in ascending ``order``; only a small table is numbered by one task.

    Rows are dealt into ranges by fixed split keys, numbered inside their range, and moved up by the number of
    rows in the ranges before. Rows that are equal in ``order`` get neighbouring numbers.
    """
    ranges = ranges_for(df)
    if ranges == 1:
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + (start - 1)).cast("long"))
    dealt = df.withColumn("_range", bucket_of(order, split_keys(df, order, ranges)))
    counts = {r["_range"]: r["count"] for r in dealt.groupBy("_range").count().collect()}
    before, total = [], start - 1
    for k in range(max(counts, default=0) + 1):
        before.append(F.lit(total).cast("long"))
        total += counts.get(k, 0)
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn(name, place + F.get(F.array(*before), F.col("_range"))).drop("_range")
