"""The operators over whole tables, with the parameters and digests that reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import archive, filter_audit, language, licenses, mixing, nearest, packing, passages, periods, quality, simhash, spots, urls
from marquee.llm.words import GAP, WORD
from marquee.session import scratch_path
from marquee.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    pieces = packing.token_pieces(docs, SEQUENCE_TOKENS).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source", "text"])
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    groups = simhash.near_duplicate_groups(docs, shingle=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once passages of 13 or more words stand only where they came first."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    kept = F.regexp_replace(F.btrim("text", F.lit(" \t\n\x0b\f\r")), GAP, " ")
    return passages.remove_repeats(docs, length=13).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scores = docs.withColumn("score", quality.quality_score(model, F.col("text")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors most like every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return nearest.top_matches(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64.0).withColumnRenamed("id", "vec_id")


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Every document's fingerprint, and its likeness to those of its ``edited`` text and of the ``next_text``."""
    found = texts.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[spots.chains(F.col(c)).alias(name) for c, name in (("text", "own"), ("edited", "other"), ("next_text", "next"))],
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256", spots.as_text(F.col("own")).alias("fingerprint"), spots.as_text(F.col("other")).alias("edited_fingerprint"),
        spots.likeness(F.col("own"), F.col("other")).alias("near_edited"), spots.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


URL_RULES = (
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every page's address is allowed, and by which rule."""
    return urls.judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]), URL_RULES)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove in each source, in all 120 orders of running them.

    A: few words; B: few different words; C: many capitals; D: markup or currency signs; E: copies of an earlier text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents", ["doc_id", "source", "text"]).withColumn("text", text)
    words = docs.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    failed = filter_audit.failed_filters({
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * F.char_length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    })
    marks = read_table(spark, base_dir, "labels", ["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    masks = words.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("text_key"))
    marked = masks.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    failures = filter_audit.count_failures(marked, copies=1 << 4, flags=["good", "toxic"])
    return filter_audit.audit_orders(failures, "ABCDE", ["good", "toxic"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and digests of all its runs and of its text without the repeats."""
    found = periods.collapse_runs(docs, least=12)
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def archived_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, read back from a compressed token archive."""
    path = scratch_path(spark, "token-archive")
    archive.write_archive(read_table(spark, base_dir, "documents", ["doc_id", "text"]), path)
    return archive.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
