"""Mix sources to target weights by hash thresholds, without sorting.

A source that should give 2.3 times its words gives every document twice, and a third time those documents whose
hash lies below a threshold. Thresholds come from histograms: words are summed by source and leading hash bits,
the bucket where the running sum meets the budget is split by the next bits, and so on. A larger budget has a
higher threshold, so what a smaller one takes stays taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import broadcast_if_small
from marquee.llm.words import WORD
from marquee.session import checkpoint_root

BITS = 10  # of the hash, a histogram level
LEVELS = 4


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Adds ``target`` to a table of sources (``source, source_size``), one row each.

    Sources in order of code points, null last, have the ``weights`` in turn and share the total size by them.
    No target passes ``most`` times its source's size; what is above goes to the other sources by weight. That
    division gives each source ``least(most * size, level * weight)`` with one level for all, found by going
    through the sources from the soonest to the latest filled.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    ranked = weighted.withColumn("_limit", limit).withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
    order = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before, rest, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    found = ranked.withColumn("_level", level).withColumn("_turn", F.row_number().over(order))
    # The first source that its level does not fill sets the level for all that follow.
    final = F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_turn", "_level"))).over(every)["_level"]
    return found.withColumn("target", F.least("_limit", F.coalesce(final * F.col("_weight"), F.col("_limit")))).drop(
        "_weight", "_limit", "_fills_at", "_level", "_turn"
    )


def _digits(level: int) -> Column:
    """The hash's bits of histogram ``level``."""
    return F.shiftrightunsigned("_hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The documents with ``size, source_size, target, copies`` and ``taken``: how often the mix takes each.

    A document's size is its number of words, 0 for a null text. Documents are whole: each is taken ``copies``
    times, at most ``most`` rounded up to a whole number and never above it. The words taken from a source differ
    from its target by less than the documents that share the last hash threshold, usually one. Equal ids share
    a hash and are taken alike. Reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    marks = F.xxhash64(id_col, F.lit("mix"))
    sized = docs.select(F.col(source_col).alias("source"), size.alias("size"), marks.alias("_hash")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(totals, weights, most)
    # Whole rounds first; the thresholds divide what is left of the target.
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = sources.withColumn("_rounds", rounds).withColumn("_budget", F.col("target") - F.col("_rounds") * F.col("source_size"))
    budgets = budgets.withColumn("_at", F.array().cast("array<long>")).checkpoint()
    for level in range(LEVELS):
        # Only documents of the bucket met so far are summed again.
        met = broadcast_if_small(budgets.select(F.col("source").alias("_source"), "_budget", "_at"))
        inside = sized.join(met, sized["source"].eqNullSafe(F.col("_source")))
        for above in range(level):
            inside = inside.where(_digits(above) == F.element_at("_at", above + 1))
        sums = inside.groupBy("source", "_budget", _digits(level).alias("_digit")).agg(F.sum("size").alias("_sum"))
        running = Window.partitionBy("source").orderBy("_digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        upto = sums.withColumn("_upto", F.sum("_sum").over(running)).where(F.col("_upto") > F.col("_budget"))
        edge = upto.groupBy("source").agg(F.min(F.struct("_digit", (F.col("_upto") - F.col("_sum")).alias("_below"), "_sum")).alias("_edge"))
        edge = edge.select(F.col("source").alias("_source"), "_edge")
        joined = budgets.join(edge, budgets["source"].eqNullSafe(edge["_source"]), "left")
        # A budget that no bucket passes takes all of them: the threshold then lies past the last digit.
        digit = F.coalesce(F.col("_edge._digit"), F.lit(1 << BITS))
        budgets = joined.select(
            "source", "source_size", "target", "_rounds",
            (F.col("_budget") - F.coalesce(F.col("_edge._below"), F.lit(0))).alias("_budget"),
            F.concat("_at", F.array(digit.cast("long"))).alias("_at"),
            F.coalesce(F.col("_edge._sum"), F.lit(0)).alias("_last"),
        ).checkpoint()
    # The last bucket comes along if that brings the source nearer to its target.
    chosen = budgets.withColumn("_with", F.col("_last") < 2 * F.col("_budget")).withColumnRenamed("source", "_source")
    chosen = broadcast_if_small(chosen)
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    rows = docs.select(*kept, size.alias("size"), marks.alias("_hash"))
    mixed = rows.join(chosen, rows[source_col].eqNullSafe(chosen["_source"]), "left")
    place = F.array(*[_digits(level).cast("long") for level in range(LEVELS)])
    extra = (place < F.col("_at")) | ((place == F.col("_at")) & F.col("_with"))
    copies = F.least(F.col("_rounds") + extra.cast("long"), F.lit(int(most)))
    return mixed.select(*kept, "size", "source_size", "target", copies.alias("copies")).withColumn("taken", F.col("copies") * F.col("size"))
