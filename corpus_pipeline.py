"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, folder of the tables). Its result is written as Parquet and read
back as the next stage's documents, so a stopped run has all stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing, packing, passages, quality, simhash
from marquee.llm.jobs import SEQUENCE_TOKENS
from marquee.session import scratch_path
from marquee.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the labelled ones, does not reject."""
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"])
    model = quality.fit_quality(docs, labels)
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.GOOD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; repeated rows become one."""
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    first = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("place"), F.col("_key").alias("key"))
    groups = simhash.near_duplicate_groups(keyed.select(first.alias("doc_id"), "text"), shingle=3, distance=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id.key").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of 13 or more words that an earlier one has; those with nothing left go."""
    cut = passages.remove_repeats(docs, length=13).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each time as a row of its own."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and their place in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stage results go to the shared scratch folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
