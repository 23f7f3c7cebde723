"""How an assistant goes on with a chat: with all of it, with a digest, or from the start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.operators.text import part_chunks, tokens
from marquee.sources.tables import read_table


def estimated_tokens(text: str | Column) -> Column:
    """About one token for four characters, rounded up."""
    return F.ceil(F.char_length(F.coalesce(text, F.lit(""))) / 4)


def latest_sessions(exchanges: DataFrame, idle: str) -> DataFrame:
    """Each chat's last session: ``chat_id, session_start, expires_at, exchanges``; a pause of ``idle`` ends a session."""
    sessions = exchanges.groupBy("chat_id", F.session_window("asked_at", idle).alias("session")).agg(F.count("*").alias("exchanges"))
    last = sessions.groupBy("chat_id").agg(F.max_by(F.struct("session", "exchanges"), "session.end").alias("last"))
    return last.select("chat_id", F.col("last.session.start").alias("session_start"), F.col("last.session.end").alias("expires_at"), "last.exchanges")


def conversation_states(
    exchanges: DataFrame, as_of: dt.datetime | Column, idle: str = "24 hours", budget: int = 600, most: int = 8, topics: int = 5
) -> DataFrame:
    """What to do with each chat's next question, asked at ``as_of``; later exchanges are ignored. One row per chat.

    ``action`` is ``restart`` once the last session has expired; nothing is kept then. Otherwise it is ``resume`` if the
    session's exchanges, ``most`` at most, fit into ``budget`` tokens, and else ``compress``. ``kept`` holds the ids of the
    latest exchanges that fit, oldest first, and ``kept_tokens`` their size. ``topics`` are the most frequent longer words
    of the session's questions, which stand for what isn't kept. Exchanges of one minute follow each other by their ids.
    """
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    past = exchanges.where(F.col("asked_at") <= as_of)
    sessions = latest_sessions(past, idle).withColumn("expired", F.col("expires_at") <= as_of)
    live = past.join(sessions.where("not expired").select("chat_id", "session_start"), "chat_id").where("asked_at >= session_start")
    sized = live.select("chat_id", "asked_at", "exchange_id", "question", (estimated_tokens("question") + estimated_tokens("answer")).alias("tokens"))
    newest = Window.partitionBy("chat_id").orderBy(F.desc("asked_at"), F.desc("exchange_id"))
    recent = sized.drop("question").withColumn("place", F.row_number().over(newest)).where(F.col("place") <= most)
    fitting = recent.withColumn("total", F.sum("tokens").over(Window.partitionBy("chat_id").orderBy("place"))).where(F.col("total") <= budget)
    kept = fitting.groupBy("chat_id").agg(
        F.transform(F.reverse(F.array_sort(F.collect_list(F.struct("place", "exchange_id")))), lambda x: x["exchange_id"]).alias("kept"), F.sum("tokens").alias("kept_tokens")
    )
    words = sized.select("chat_id", F.explode(tokens(F.col("question"))).alias("word")).where("char_length(word) > 3").groupBy("chat_id", "word").count()
    common = top_k_per_group(words, ["chat_id"], [F.desc("count"), F.asc("word")], topics).groupBy("chat_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("topics")
    )
    joined = sessions.join(kept, "chat_id", "left").join(common, "chat_id", "left")
    held = F.coalesce(F.size("kept"), F.lit(0))
    action = F.when(F.col("expired"), "restart").when(held == F.col("exchanges"), "resume").otherwise("compress")
    return joined.select(
        "chat_id", action.alias("action"), "session_start", "expires_at", "exchanges", F.coalesce("kept", F.array().cast("array<long>")).alias("kept"),
        F.coalesce("kept_tokens", F.lit(0)).alias("kept_tokens"), F.coalesce("topics", F.array().cast("array<string>")).alias("topics"),
    )


def conversation_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state of every chat at the time of the newest exchange."""
    exchanges = read_table(spark, base_dir, "chat_exchanges")
    newest = exchanges.agg(F.date_format(F.max("asked_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return conversation_states(exchanges, F.lit(newest).cast("timestamp"))


def conversation_passages(spark: SparkSession, base_dir: str, size: int = 40, overlap: int = 2) -> DataFrame:
    """Everything said in conversations as passages of whole sentences, short enough to search and quote."""
    turns = read_table(spark, base_dir, "conversations", ["conv_id", "turn", "role", "text"])
    return part_chunks(turns, "text", size, overlap)
