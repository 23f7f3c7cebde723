"""Reading a table as a stream, and running a stream to the end of what has arrived.

A run ends once all files present are processed, and a later run with the same working folder goes on from there.
Spark keeps the state of keys in the checkpoint; results are written so that a micro-batch that is delivered again
after a stop replaces its own earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.sources.tables import has_rows_at, read_table


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table, one file or a folder of them, as a stream of its files, oldest first.

    ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")  # only a pattern may name a single file


def run_batches(stream: DataFrame, work_dir: str, write: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand every micro-batch and its number to ``write`` until the input is used up."""
    query = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def read_epochs(spark: SparkSession, path: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """The rows written below ``path`` by each micro-batch, with its number as ``epoch``; none before the first one."""
    schema = StructType([*schema.fields, StructField("epoch", LongType())])
    if not has_rows_at(spark, f"{path}/epoch=*"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if upto is None else rows.where(F.col("epoch") <= upto)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row of the latest micro-batch that changed it."""
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("last"))
    return last.select(*keys, "last.*")


def run_aggregate(result: DataFrame, keys: Sequence[str], work_dir: str) -> DataFrame:
    """Run a stream grouped by ``keys`` and return its groups so far; a micro-batch writes only groups it changed."""
    path = f"{work_dir}/changes"
    run_batches(result, work_dir, lambda batch, epoch: batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}"), "update")
    return newest(read_epochs(result.sparkSession, path, result.schema), keys)


def run_append(result: DataFrame, work_dir: str) -> DataFrame:
    """Run a stream into a Parquet table that takes each micro-batch once, and return the table."""
    query = result.writeStream.format("parquet").option("path", f"{work_dir}/rows").option("checkpointLocation", f"{work_dir}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return result.sparkSession.read.schema(result.schema).parquet(f"{work_dir}/rows")
