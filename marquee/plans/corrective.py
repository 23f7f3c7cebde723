"""Catalogue search for the assistant: prompts from the best titles, and search that checks its own hits and retries once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.operators.text import tokens
from marquee.plans.retrieval import catalogue_text, content_tickets, fused_hits
from marquee.session import scratch_path
from marquee.sources.tables import read_table


def graded_hits(queries: DataFrame, hits: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best hits by coverage: the share of the query's different terms that the title's text holds.

    Ties keep the order of the search. Returns ``ticket_id, rank, movie_id, coverage``.
    """
    asked = queries.select("ticket_id", F.array_distinct(tokens(F.col("description"))).alias("asked"))
    held = movies.select("movie_id", F.array_distinct(tokens(catalogue_text())).alias("held"))
    share = F.size(F.array_intersect("asked", "held")) / F.greatest(F.size("asked"), F.lit(1))
    graded = hits.join(asked, "ticket_id").join(held, "movie_id").select("ticket_id", "movie_id", F.col("rank").alias("fused_rank"), share.alias("coverage"))
    return top_k_per_group(graded, ["ticket_id"], [F.desc("coverage"), F.asc("fused_rank")], k).select("ticket_id", "rank", "movie_id", "coverage")


def rewritten(queries: DataFrame, rewrites: DataFrame) -> DataFrame:
    """The queries that hold a term with a rewrite, with each such term replaced; other words keep their order."""
    expansions = rewrites.groupBy("term").agg(F.min("expansion").alias("expansion"))
    words = queries.select("ticket_id", F.posexplode(tokens(F.col("description"))).alias("place", "term")).join(expansions, "term", "left")
    entry = F.struct("place", F.coalesce("expansion", "term").alias("word"))
    whole = words.groupBy("ticket_id").agg(F.array_sort(F.collect_list(entry)).alias("words"), F.count("expansion").alias("changed"))
    return whole.where("changed > 0").select("ticket_id", F.array_join("words.word", " ").alias("description"))


def corrective_retrieval(queries: DataFrame, movies: DataFrame, rewrites: DataFrame, target: str, answer_at: float = 0.6, k: int = 3) -> DataFrame:
    """One row per query: ``ticket_id, action, attempts, coverage, movie_ids``.

    A query is answered if its best title covers at least ``answer_at`` of its terms. Only the others are rewritten and
    searched once more; what still fails is refused, without titles. Both attempts' graded hits are kept in ``target``.
    """
    spark = queries.sparkSession
    first = queries.select("ticket_id", "description")
    graded_hits(first, fused_hits(first, movies), movies, k).write.parquet(f"{target}/first")
    hits = spark.read.parquet(f"{target}/first")
    passed = hits.where((F.col("rank") == 1) & (F.col("coverage") >= answer_at)).select("ticket_id")
    again = rewritten(first.join(passed, "ticket_id", "left_anti"), rewrites)
    again.write.parquet(f"{target}/rewritten")
    again = spark.read.parquet(f"{target}/rewritten")
    graded_hits(again, fused_hits(again, movies), movies, k).write.parquet(f"{target}/second")
    tries = hits.withColumn("attempt", F.lit(1)).unionByName(spark.read.parquet(f"{target}/second").withColumn("attempt", F.lit(2)))
    titles = tries.groupBy("ticket_id", "attempt").agg(
        F.max("coverage").alias("coverage"), F.transform(F.array_sort(F.collect_list(F.struct("rank", "movie_id"))), lambda x: x["movie_id"]).alias("movie_ids")
    )
    good = titles.where(F.col("coverage") >= answer_at).groupBy("ticket_id").agg(F.min_by(F.struct("attempt", "coverage", "movie_ids"), "attempt").alias("good"))
    best = titles.groupBy("ticket_id").agg(F.max("coverage").alias("best"))
    tried = again.select("ticket_id", F.lit(2).alias("tried"))
    joined = first.select("ticket_id").join(good, "ticket_id", "left").join(best, "ticket_id", "left").join(tried, "ticket_id", "left")
    action = F.when(F.col("good.attempt") == 1, "answer").when(F.col("good.attempt") == 2, "answer_rewritten").otherwise("refuse")
    return joined.select(
        "ticket_id", action.alias("action"), F.coalesce("tried", F.lit(1)).alias("attempts"), F.coalesce("good.coverage", "best", F.lit(0.0)).alias("coverage"),
        F.coalesce("good.movie_ids", F.array().cast("array<long>")).alias("movie_ids"),
    )


def ticket_corrective_retrieval(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Titles for every content ticket, found at once, found in other words, or refused."""
    movies = read_table(spark, base_dir, "movies", ["movie_id", "title", "description"])
    rewrites = read_table(spark, base_dir, "query_rewrites")
    return corrective_retrieval(content_tickets(spark, base_dir), movies, rewrites, target or scratch_path(spark, "corrective-retrieval"))


def answer_prompts(queries: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """``ticket_id, titles, prompt``: each query's question with its ``k`` best public titles as the only context.

    Titles that aren't public are left out before they are counted, so none of their text can reach a prompt.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    line = F.concat(F.lit("- "), text("title"), F.lit(" ("), text("genre"), F.lit("): "), text("description"))
    public = movies.where("access = 'public'").select("movie_id", line.alias("line"))
    hits = fused_hits(queries, movies, top=20).join(public, "movie_id")  # both rankings hold ten titles at most
    best = top_k_per_group(hits.withColumnRenamed("rank", "place"), ["ticket_id"], [F.asc("place")], k)
    lines = best.groupBy("ticket_id").agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("context"))
    found = queries.select("ticket_id", "description").join(lines, "ticket_id", "left")
    context = F.coalesce(F.col("context.line"), F.array(F.lit("")))
    parts = F.concat(
        F.array(F.lit("Use ONLY the context to answer."), F.lit("Context:")), context,
        F.array(F.lit(""), F.concat(F.lit("Question: "), text("description")), F.lit("Answer:")),
    )
    return found.select("ticket_id", F.coalesce(F.size("context"), F.lit(0)).alias("titles"), F.array_join(parts, "\n").alias("prompt"))


def ticket_answer_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The assistant's prompt for every content ticket."""
    movies = read_table(spark, base_dir, "movies", ["movie_id", "title", "genre", "description", "access"])
    return answer_prompts(content_tickets(spark, base_dir), movies)
