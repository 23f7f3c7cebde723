"""A searchable index of description chunks that follows the catalogue.

The index is a folder of changes and a table of versions. A refresh compares chunk ids, which hold a hash of the text, and
writes only chunks that are new and the ids of those that are gone. It counts once its row stands in ``versions``; what
a stopped run has written before is never read. When much has changed, a refresh writes the whole index again, and
readers start from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.embeddings import Encoder, embed_texts, hashed_words
from marquee.operators.ranking import latest_per_key
from marquee.plans.retrieval import chunk_descriptions
from marquee.session import scratch_path
from marquee.sources.tables import has_rows_at, read_table

CHUNKS = ["movie_id", "position", "chunk_id", "chunk_text", "content_hash", "n_words"]
CHANGES = (
    "movie_id long, position int, chunk_id string, chunk_text string, content_hash string, n_words int, vector array<double>, "
    "version int, removed boolean"
)
VERSIONS = (
    "version int, folder string, whole boolean, chunks_before long, chunks_added long, chunks_removed long, texts_embedded long, "
    "titles_purged long, churned_share double"
)


def index_versions(spark: SparkSession, path: str) -> DataFrame:
    """One row per refresh: what it found and changed."""
    return spark.read.schema(VERSIONS).parquet(f"{path}/versions") if has_rows_at(spark, f"{path}/versions") else spark.createDataFrame([], VERSIONS)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The chunks in force with their vectors; none before the first refresh."""
    versions = sorted(index_versions(spark, path).select("version", "folder", "whole").collect())  # a row per refresh
    start = max((v["version"] for v in versions if v["whole"]), default=0)
    folders = [f"{path}/{v['folder']}" for v in versions if v["version"] >= start and v["folder"]]
    if not folders:
        return spark.createDataFrame([], CHANGES).select(*CHUNKS, "vector")
    changes = spark.read.schema(CHANGES).parquet(*folders)
    newest = latest_per_key(changes, ["chunk_id"], [F.desc("version")]) if len(folders) > 1 else changes
    return newest.where("not removed").select(*CHUNKS, "vector")


def refresh_index(chunks: DataFrame, path: str, encode: Encoder = hashed_words, rebuild_at: float = 0.5) -> dict:
    """Bring the index to the state of ``chunks`` and return the refresh's row of ``versions``.

    Only texts that the index doesn't hold yet are embedded; a chunk that merely moved keeps its vector. Chunks without a
    finite vector stay out and are tried again next time. ``churned_share`` is the share of all old and new chunks that
    aren't in both; from ``rebuild_at`` on, the whole index is written.
    """
    spark = chunks.sparkSession
    before = read_index(spark, path)
    old, new = before.select("chunk_id", "movie_id"), chunks.select("chunk_id", "movie_id")
    n_old, n_new, same = old.count(), new.count(), new.join(old, "chunk_id", "left_semi").count()
    churned = 1 - same / max(n_old + n_new - same, 1)
    version = (index_versions(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    whole = version == 1 or churned >= rebuild_at
    folder = "" if churned == 0 and version > 1 else f"changes/{version}-{uuid.uuid4().hex[:12]}"
    embedded = 0
    if folder:
        wanted = chunks if whole else chunks.join(old, "chunk_id", "left_anti")
        vectors = before.groupBy("content_hash").agg(F.first("vector").alias("vector"))
        known = wanted.join(vectors, "content_hash").select(*CHUNKS, "vector")
        texts = wanted.join(vectors, "content_hash", "left_anti").select(*CHUNKS)
        added = known.withColumn("fresh", F.lit(False)).unionByName(embed_texts(texts, "chunk_text", encode).withColumn("fresh", F.lit(True)))
        rows = added.withColumn("removed", F.lit(False))
        if not whole:
            gone = old.join(new, "chunk_id", "left_anti").withColumns({"removed": F.lit(True), "fresh": F.lit(False)})
            rows = rows.unionByName(gone, allowMissingColumns=True)
        rows.withColumn("version", F.lit(version)).write.parquet(f"{path}/{folder}")
        embedded = spark.read.parquet(f"{path}/{folder}").where("fresh").count()
    report = {
        "version": version, "folder": folder, "whole": whole, "chunks_before": n_old, "chunks_added": n_new - same, "chunks_removed": n_old - same,
        "texts_embedded": embedded, "titles_purged": old.join(new, "movie_id", "left_anti").select("movie_id").distinct().count(), "churned_share": churned,
    }
    spark.createDataFrame([tuple(report.values())], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return report


def chunk_index_refresh(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Index the catalogue, then refresh the index from the catalogue's next version; one row per refresh."""
    path = path or scratch_path(spark, "chunk-index")
    for catalogue in ("movies", "movies_next"):
        refresh_index(chunk_descriptions(read_table(spark, base_dir, catalogue, ["movie_id", "description", "access"])), path)
    return index_versions(spark, path).drop("folder")
