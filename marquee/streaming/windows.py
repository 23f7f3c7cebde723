"""Aggregates over the watch-event stream, kept up to date per window, title or viewer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.sources.tables import read_table
from marquee.streaming.runs import read_stream, run_aggregate, run_append


def hourly_windows(events: DataFrame, work_dir: str, minutes: int = 60, watermark: str | None = None) -> DataFrame:
    """Sessions, mean minutes (none counts as 0) and completions of each window that has a session.

    Without a ``watermark`` late rows always count and windows stay open. With one, such as ``2 hours``, a window is returned
    once event time has passed its end by that much; its state is then dropped, and later rows are ignored.
    """
    started = events.where("watch_started IS NOT NULL")
    groups = (started.withWatermark("watch_started", watermark) if watermark else started).groupBy(F.window("watch_started", f"{minutes} minutes")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("watch_minutes"), F.lit(0)).alias("minutes"),
        F.count_if("completed").alias("completions"),
    )
    flat = groups.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events", "minutes", "completions")
    mean = F.round(F.col("minutes").cast("decimal(38,12)") / F.col("events"), 2).cast("double")
    found = run_append(flat, work_dir) if watermark else run_aggregate(flat, ["window_start"], work_dir)
    return found.select("window_start", "window_end", "events", mean.alias("avg_minutes"), "completions")


def stream_hourly_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewing per clock hour after the whole table has been read as a stream."""
    return hourly_windows(read_stream(spark, base_dir, "watch_events"), scratch_path(spark, "hourly-windows"))


STREAM_HOURLY_WINDOWS_SQL = """
SELECT date_trunc('hour', watch_started) AS window_start, date_trunc('hour', watch_started) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, round(sum(coalesce(watch_minutes, 0)) / count(*), 2) AS avg_minutes,
       count(*) FILTER (WHERE completed) AS completions
FROM watch_events WHERE watch_started IS NOT NULL GROUP BY 1, 2
"""


def sliding_windows(events: DataFrame, work_dir: str, size: int = 24, step: int = 6) -> DataFrame:
    """Sessions and completions of the ``size`` hours from every ``step`` hours on, zero where there are none.

    Windows start at midnight of the first day and end with the last start that has a session after it. ``step``
    must divide both a day and ``size``.
    """
    if 24 % step or size % step:
        raise ValueError("step must divide 24 and size")
    groups = events.where("watch_started IS NOT NULL").groupBy(F.window("watch_started", f"{size} hours", f"{step} hours")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("completed").alias("completions")
    )
    held = run_aggregate(groups.select(F.col("window.start").alias("window_start"), "events", "completions"), ["window_start"], work_dir)
    first = F.date_trunc("day", F.min("window_start") + F.expr(f"INTERVAL {size - step} HOURS"))
    span = held.agg(first.alias("first"), F.max("window_start").alias("last"))
    starts = span.select(F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {step} HOURS"))).alias("window_start"))
    return starts.join(held, "window_start", "left").select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {size} HOURS")).alias("window_end"),
        F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("completions", F.lit(0)).alias("completions"),
    )


def stream_sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewing of 24 hours, every 6 hours, after the whole table has been read as a stream."""
    return sliding_windows(read_stream(spark, base_dir, "watch_events"), scratch_path(spark, "sliding-windows"))


STREAM_SLIDING_WINDOWS_SQL = """
WITH span AS (SELECT date_trunc('day', min(watch_started)) AS first, max(watch_started) AS last FROM watch_events),
starts AS (SELECT unnest(generate_series(first, last, INTERVAL 6 HOUR)) AS window_start FROM span)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(e.watch_started) AS events,
       count(*) FILTER (WHERE e.completed) AS completions
FROM starts LEFT JOIN watch_events e ON e.watch_started >= window_start AND e.watch_started < window_start + INTERVAL 24 HOUR
GROUP BY 1, 2
"""


def trending_titles(events: DataFrame, work_dir: str, now: dt.datetime, minutes: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` titles started most often in the ``minutes`` up to ``now``; ties go to the smaller id."""
    recent = F.col("watch_started").between(F.lit(now) - F.expr(f"INTERVAL {minutes} MINUTES"), F.lit(now))
    plays = events.where(recent & F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.desc("plays"), F.asc("movie_id")]
    best = run_aggregate(plays, ["movie_id"], work_dir).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "plays")


def latest_arrival(spark: SparkSession, base_dir: str) -> dt.datetime:
    """When the newest watch event arrived; the start of 1970 if there is none."""
    return read_table(spark, base_dir, "watch_events").agg(F.max("received_at")).first()[0] or dt.datetime(1970, 1, 1)


def stream_trending_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles trending when the newest event arrived."""
    events = read_stream(spark, base_dir, "watch_events")
    return trending_titles(events, scratch_path(spark, "trending-titles"), latest_arrival(spark, base_dir))


STREAM_TRENDING_TITLES_SQL = """
WITH plays AS (
  SELECT movie_id, count(*) AS plays FROM watch_events, (SELECT max(received_at) AS now FROM watch_events)
  WHERE movie_id IS NOT NULL AND watch_started BETWEEN now - INTERVAL 5 MINUTE AND now GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY plays DESC, movie_id) AS rank, movie_id, plays FROM plays QUALIFY rank <= 10
"""


def resume_positions(events: DataFrame, work_dir: str, now: dt.datetime, days: int = 7) -> DataFrame:
    """Where each viewer stopped in each title at the latest session, for ``days`` after it began.

    Spark's state holds a position per day of arrival and drops it once events arrive that are more than ``days`` newer: by then
    it has expired.
    """
    known = events.where("user_id IS NOT NULL AND movie_id IS NOT NULL AND watch_started IS NOT NULL AND received_at IS NOT NULL")
    daily = known.withColumn("arrived", F.col("received_at")).withWatermark("arrived", f"{days} days").groupBy(F.window("arrived", "1 day"), "user_id", "movie_id")
    last = F.max(F.struct("watch_started", "event_id", "received_at", "watch_minutes")).alias("session")
    changed = daily.agg(last).select(F.col("window.start").alias("day"), "user_id", "movie_id", "session")
    held = run_aggregate(changed, ["day", "user_id", "movie_id"], work_dir).groupBy("user_id", "movie_id").agg(F.max("session").alias("session"))
    expires = F.col("session.watch_started") + F.expr(f"INTERVAL {days * 24} HOURS")
    return held.select(
        "user_id", "movie_id", F.col("session.watch_started").alias("last_started"),
        F.col("session.watch_minutes").alias("resume_minute"), expires.alias("expires_at"),
    ).where(F.col("expires_at") >= F.lit(now))


def stream_resume_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions still valid when the newest event arrived."""
    events = read_stream(spark, base_dir, "watch_events")
    return resume_positions(events, scratch_path(spark, "resume-positions"), latest_arrival(spark, base_dir))


STREAM_RESUME_POSITIONS_SQL = """
WITH last AS (
  SELECT user_id, movie_id, watch_started AS last_started, watch_minutes AS resume_minute, watch_started + INTERVAL 168 HOUR AS expires_at
  FROM watch_events WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND watch_started IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY watch_started DESC, event_id DESC, received_at DESC, watch_minutes DESC NULLS LAST) = 1)
SELECT * FROM last WHERE expires_at >= (SELECT max(received_at) FROM watch_events)
"""
