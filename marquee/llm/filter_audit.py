"""What each quality filter removes, in every order that the filters could run in.

A document is reduced to the set of filters that it fails, and documents with the same set are counted together. Filters
that have already run form a set too, so all orders are paths through the lattice of those sets: an edge adds one filter
and removes the documents that fail it and nothing before it. The number of orders through an edge is the number of
paths reaching its lower set times the number leaving its upper one. Weighting removals by it gives a filter's Shapley
value; the steps of a single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_paths(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters, as a bit mask: orders of its members, and orders of all the others after it."""
    sets = 1 << filters
    reach, leave = [1] + [0] * (sets - 1), [0] * (sets - 1) + [1]
    for state in range(sets):
        for bit in range(filters):
            if state >> bit & 1:
                reach[state] += reach[state ^ 1 << bit]
    for state in reversed(range(sets)):
        for bit in range(filters):
            if not state >> bit & 1:
                leave[state] += leave[state | 1 << bit]
    return reach, leave


def failed_filters(conditions: Mapping[str, Column]) -> Column:
    """The filters that a row fails, as a bit mask in the order of ``conditions``; an unknown condition isn't failed."""
    mask = F.lit(0)
    for bit, failed in enumerate(conditions.values()):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    return mask


def count_failures(docs: DataFrame, copies: int, flags: Sequence[str]) -> DataFrame:
    """Documents by part and failed filters, where copies of an earlier document's text fail one filter more.

    ``docs`` has ``doc_id, part, failed, text_key`` and the boolean ``flags``; rows with equal ``text_key`` have equal
    texts. All but those with the smallest ``doc_id`` of a text also fail the filter with the mask ``copies``. Rows that
    repeat the smallest id aren't copies of themselves. A row without an id is not earlier than any other; it is a copy
    if a row with an id has its text. Returns ``part, failed, docs`` and the number of documents with each flag.
    """
    group = ["text_key", "part", "failed", *flags]
    # Rows of one id first, so that the count of a text's earliest document is known without going back to the rows.
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "n")
    texts = docs.groupBy("doc_id", *group).agg(F.count("*").alias("n")).groupBy(*group).agg(F.min(place).alias("first"), F.sum("n").alias("n"))
    least = F.min(F.struct("first.missing", "first.doc_id")).over(Window.partitionBy("text_key"))
    here = F.struct("first.missing", "first.doc_id").eqNullSafe(F.col("least"))
    counted = texts.withColumn("least", least).withColumn("originals", F.when(here, F.col("first.n")).otherwise(0))
    copied = F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")), F.struct((F.col("failed") + copies).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))
    )
    return counted.select("part", *flags, F.explode(copied).alias("own")).groupBy("part", "own.failed").agg(
        F.sum("own.n").alias("docs"), *[F.sum(F.when(F.col(flag), F.col("own.n")).otherwise(0)).alias(flag) for flag in flags]
    )


def audit_orders(failures: DataFrame, names: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters ``names`` and step, with what the step removes.

    ``failures`` has ``part, failed, docs`` and counts by flag, one row per part and mask. Returns ``part, filter_order``
    (the names joined) ``, step`` (from 1) ``, kept, removed, redundant`` (fail the step's filter, but were removed
    before) ``, unique_fails`` (fail only this filter) ``, <flag>_lost`` (removed documents with the flag) and ``shapley``
    (removals of the step's filter, summed over all orders). An empty input gives an empty result.
    """
    reach, leave = count_paths(len(names))
    edges = F.array(*[
        F.struct(*[F.lit(v).cast("long").alias(k) for k, v in (("state", state), ("bit", bit), ("own", 1 << bit), ("paths", reach[state] * leave[state | 1 << bit]))])
        for state in range(1 << len(names)) for bit in range(len(names)) if not state >> bit & 1
    ])
    passed = F.col("failed").bitwiseAND(F.col("edge.state")) == 0
    fails = F.col("failed").bitwiseAND(F.col("edge.own")) != 0

    def among(condition: Column, value: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    counts = failures.select("*", F.explode(edges).alias("edge")).groupBy("part", "edge").agg(
        among(passed & ~fails).alias("kept"), among(passed & fails).alias("removed"), among(~passed & fails).alias("redundant"),
        among(F.col("failed") == F.col("edge.own")).alias("unique_fails"), *[among(passed & fails, flag).alias(f"{flag}_lost") for flag in flags],
    )
    shapley = F.sum(F.col("removed") * F.col("edge.paths")).over(Window.partitionBy("part", "edge.bit"))
    steps = [
        ("".join(names[bit] for bit in order), step + 1, sum(1 << done for done in order[:step]), bit)
        for order in permutations(range(len(names))) for step, bit in enumerate(order)
    ]
    orders = F.broadcast(failures.sparkSession.createDataFrame(steps, "filter_order string, step int, state long, bit long"))
    read = counts.withColumn("shapley", shapley).select("*", "edge.state", "edge.bit").join(orders, ["state", "bit"])
    return read.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{flag}_lost" for flag in flags], "shapley")
