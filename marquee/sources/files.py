"""Text deliveries: CSV and JSON-lines files read with declared column types (as in ``CREATE TABLE``), damaged lines kept apart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import prepare

TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# A quote inside a quoted value is doubled, so that a backslash is an ordinary character. Only a line feed ends a row.
CSV = TIMES | {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
JSON = TIMES | {"lineSep": "\n", "ignoreNullFields": "false"}
DAMAGED = "_damaged"


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated files with a header line; a quoted empty value is empty text, an unquoted one NULL."""
    df.write.options(**CSV).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line."""
    df.write.options(**JSON).json(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of CSV files, with the text of those that don't fit ``schema`` as ``raw``.

    Values may hold line breaks, so a file is read by one task: deliver many files rather than a huge one. A header with
    other names or another order stops the job.
    """
    declared = f"{schema}, {DAMAGED} STRING"
    # What stands for an unquoted empty value while parsing; without it a quoted one would become NULL as well.
    options = CSV | {"nullValue": "\0\0", "multiLine": "true", "enforceSchema": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED}
    return spark.read.schema(declared).options(**options).csv(path).withColumnRenamed(DAMAGED, "raw")


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The objects of JSON-lines files, with the text of those that don't fit ``schema`` as ``raw``; blank lines are skipped.

    A line doesn't fit if it isn't one object, a value has another type, or a field isn't declared.
    """
    declared, names = f"{schema}, {DAMAGED} STRING", StructType.fromDDL(schema).names
    options = TIMES | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED}
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value") != "")
    unknown = F.size(F.array_except(F.json_object_keys("value"), F.array(*[F.lit(name) for name in names])))
    fits = F.col(f"row.{DAMAGED}").isNull() & (unknown == 0)
    return lines.withColumn("row", F.from_json("value", declared, options)).select(
        *[F.col(f"row.{name}").alias(name) for name in names], F.when(F.coalesce(fits, F.lit(False)), None).otherwise(F.col("value")).alias("raw")
    )


def load_deliveries(
    spark: SparkSession, files: Mapping[str, str], schema: str, required: Sequence[str], target: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load files by format (``csv`` or ``json``) into a new table ``target``; return rows, set-aside lines and a report.

    Lines that don't fit ``schema``, or lack a ``required`` value, are set aside as ``format, raw`` and don't count as
    rows. The report tells how many lines of each format were loaded and set aside. Everything is parsed once.
    """
    prepare(spark)
    names = StructType.fromDDL(schema).names
    readers = {"csv": read_csv, "json": read_json}
    lines = None
    for kind, path in files.items():
        read = readers[kind](spark, path, schema).withColumn("format", F.lit(kind))
        missing = F.coalesce(*[F.when(F.col(c).isNull(), True) for c in required], F.lit(False))
        read = read.withColumn("raw", F.coalesce("raw", F.when(missing, F.to_json(F.struct(*names), {"ignoreNullFields": "false"}))))
        lines = read if lines is None else lines.unionByName(read)
    lines.withColumn("set_aside", F.col("raw").isNotNull().cast("int")).write.partitionBy("set_aside").parquet(f"{target}/lines")
    stored = spark.read.schema(f"{schema}, raw STRING, format STRING, set_aside INT").parquet(f"{target}/lines")
    counts = stored.groupBy("format").agg(F.count_if(F.col("set_aside") == 0).alias("loaded"), F.count_if(F.col("set_aside") == 1).alias("set_aside"))
    counts.write.parquet(f"{target}/report")
    return stored.where("set_aside = 0").select(*names), stored.where("set_aside = 1").select("format", "raw"), spark.read.parquet(f"{target}/report")
