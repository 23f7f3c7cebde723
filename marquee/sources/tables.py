"""Parquet table access.

Every raw table lives at ``{base_dir}/{name}.parquet``. Reads are lazy, so a later ``select`` and
``where`` reach the scan as a pruned ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Load one raw table, optionally projected to ``columns``."""
    prepare(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def has_rows_at(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left Parquet files in ``path``; faults of the storage are raised."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*.parquet")
    found = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files)
    return found is not None and len(found) > 0


def register_views(spark: SparkSession, base_dir: str, names: Sequence[str]) -> None:
    """Expose raw tables as temporary views under their own names, for SQL users."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
