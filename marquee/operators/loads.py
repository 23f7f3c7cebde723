"""Load operators: validated splits, idempotent upserts, incremental extraction, change-log application.

Parquet has no ``MERGE``; every load here computes the new table as a DataFrame, which ``sources.versions`` publishes, so a
rerun converges to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import latest_per_key


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first failing check, NULL when every check passes.

    ``checks`` are (reason, failed) pairs in the order they must be applied.
    """
    out = F.lit(None).cast("string")
    for reason, failed in reversed(list(checks)):
        out = F.when(F.coalesce(failed, F.lit(True)), F.lit(reason)).otherwise(out)
    return out


def split_by_reason(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Clean rows and rejected rows with their first failing reason, in one scan definition."""
    tagged = df.withColumn("reason", first_failure(checks))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def after_mark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly after a high-water mark (all rows when the mark is None); the filter reaches the scan."""
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark))


def next_mark(df: DataFrame, column: str, mark):
    """The new high-water mark: the greatest value among extracted rows, unchanged when there are none."""
    value = df.agg(F.max(column)).first()[0]
    return mark if value is None else value


def merge_latest(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Merge a batch into a keyed table: per key the first row under ``order`` wins.

    Merging the same batch again, or the batch split in any way, gives the same table.
    """
    both = batch if target is None else target.unionByName(batch)
    return latest_per_key(both, keys, order)


# --------------------------------------------------------------------------- change logs

CDC_OPS = ("insert", "update", "delete")


def apply_changes(
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Apply an ordered change log (``seq, op, key, data STRUCT, changed ARRAY``) to a table.

    ``insert`` sets every field, ``update`` sets only the fields it names (to NULL too), ``delete`` drops
    the key; an update of a missing key creates a row whose other fields are NULL; other ops are ignored.
    A previous ``snapshot`` (rows of ``key``, ``fields`` and ``last_seq``) counts as an insert at its
    ``last_seq``, so a log can be applied batch by batch.

    Per key only the changes after its last insert or delete matter, so one window over the key finds
    that boundary and one aggregation picks, per field, the value of the latest update naming it.
    """
    valid = changes.where(F.col("op").isin(*CDC_OPS)).select("seq", "op", key, "data", "changed")
    if snapshot is not None:
        as_inserts = snapshot.select(
            F.col("last_seq").alias("seq"),
            F.lit("insert").alias("op"),
            key,
            F.struct(*[F.col(f) for f in fields]).alias("data"),
            F.array(*[F.lit(f) for f in fields]).alias("changed"),
        )
        valid = as_inserts.unionByName(valid)
    hard = F.col("op").isin("insert", "delete")
    w = Window.partitionBy(key)
    staged = valid.withColumn("_base", F.max(F.when(hard, F.col("seq"))).over(w))
    is_base = F.col("seq") == F.col("_base")
    after = (F.col("op") == "update") & (F.col("_base").isNull() | (F.col("seq") > F.col("_base")))
    aggs = [
        F.max_by(F.col("op"), F.when(is_base, F.col("seq"))).alias("_base_op"),
        F.max_by(F.col("data"), F.when(is_base, F.col("seq"))).alias("_base_data"),
        F.max(F.when(after, F.col("seq"))).alias("_last_update"),
        F.max("seq").alias("last_seq"),
    ]
    for f in fields:
        touched = after & F.array_contains(F.col("changed"), f)
        aggs.append(F.max(F.when(touched, F.col("seq"))).alias(f"_s_{f}"))
        aggs.append(F.max_by(F.col("data").getField(f), F.when(touched, F.col("seq"))).alias(f"_v_{f}"))
    g = staged.groupBy(key).agg(*aggs)
    present = (F.col("_base_op") == "insert") | F.col("_last_update").isNotNull()
    out = [key]
    for f in fields:
        from_base = F.when(F.col("_base_op") == "insert", F.col("_base_data").getField(f))
        out.append(F.when(F.col(f"_s_{f}").isNotNull(), F.col(f"_v_{f}")).otherwise(from_base).alias(f))
    return g.where(present).select(*out, "last_seq")
