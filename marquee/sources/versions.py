"""Published tables: every run writes a new version and then notes it in a log; nothing is ever replaced in place.

A version counts from the moment its row stands in the log. Readers see the old or the new version, and what a stopped run
has written before that is never read. Old versions stay until the caller clears them. One run at a time may write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import has_rows_at

LOG = "version int, folder string, facts string, written_at timestamp"


def versions(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    """The versions published at ``path``, oldest first, each with its facts: one entry per run."""
    if not has_rows_at(spark, f"{path}/log"):
        return []
    rows = spark.read.schema(LOG).parquet(f"{path}/log").orderBy("version").collect()
    return [{"version": r["version"], "folder": f"{path}/{r['folder']}", "written_at": r["written_at"], **json.loads(r["facts"])} for r in rows]


def publish(spark: SparkSession, path: str, tables: Mapping[str, DataFrame], facts: Mapping[str, Any] | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as the next version at ``path`` and return them as written.

    ``facts`` are values to keep with the version, such as counts or a high-water mark; they must fit into JSON.
    """
    number = max((v["version"] for v in versions(spark, path)), default=0) + 1
    folder = f"versions/{number}-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{folder}/{name}")
    entry = spark.createDataFrame([(number, folder, json.dumps(dict(facts or {}), default=str))], "version int, folder string, facts string")
    entry.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return {name: read_version(spark, f"{path}/{folder}", name, table) for name, table in tables.items()}


def read_version(spark: SparkSession, folder: str, name: str, like: DataFrame | None = None) -> DataFrame:
    """A table of one version; with ``like``, in its columns and types."""
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(f"{folder}/{name}")


def published(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """The newest version of a table, or None before the first run."""
    found = versions(spark, path)
    return read_version(spark, found[-1]["folder"], name) if found else None


def all_versions(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A table that grows by each version: the rows of all of them, or None before the first run."""
    folders = [f"{v['folder']}/{name}" for v in versions(spark, path)]
    return spark.read.parquet(*folders) if folders else None
