"""Alerts and limits that depend on what a viewer or session did before, kept in Spark's keyed state.

Rows of a key are taken in arrival order within a micro-batch, and micro-batches follow each other. Only the few
columns a rule needs reach Python, with times as microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from marquee.session import scratch_path
from marquee.streaming.runs import read_stream, run_append

MINUTE = 60_000_000  # microseconds
VIEWER_GROUPS = 1 << 14  # fixed, because the state of a stream is kept by group


def in_order(batches: Iterator[pd.DataFrame], *columns: str) -> list[np.ndarray]:
    """These columns of a key's rows by arrival time, then by the first column, the rows' id.

    As plain arrays: many keys have few rows, and sorting a frame for each takes longer than the rule itself.
    """
    frames = list(batches)
    at, *found = (np.concatenate([f[c].to_numpy() for f in frames]) for c in ("at", *columns))
    order = np.lexsort((found[0], at))
    return [values[order] for values in found]


def viewer_group() -> Column:
    """Viewers are dealt into ``VIEWER_GROUPS`` groups whose state holds what is known of each: handing a key to Python takes far longer than a rule does."""
    return F.pmod(F.xxhash64("user_id"), F.lit(VIEWER_GROUPS)).alias("viewers")


def watch_threshold(events: DataFrame, work_dir: str, limit: int = 90) -> DataFrame:
    """One alert a viewer, at the first event with which the minutes watched so far reach ``limit``."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        totals = dict(zip(*state.get)) if state.exists else {}
        fired = []
        for event_id, user, minutes, at in zip(*(column.tolist() for column in in_order(batches, "event_id", "user_id", "minutes", "at"))):
            total = totals.get(user, 0)
            totals[user] = total + minutes
            if total < limit <= total + minutes:
                fired.append((user, event_id, at, total + minutes))
        state.update((list(totals), list(totals.values())))
        if fired:  # an empty frame would keep the stream waiting
            yield pd.DataFrame(fired, columns=["user_id", "event_id", "at", "cumulative_minutes"])

    minutes = F.greatest(F.coalesce("watch_minutes", F.lit(0)), F.lit(0)).cast("long")
    rows = events.where("user_id IS NOT NULL").select(viewer_group(), "user_id", "event_id", F.unix_micros("received_at").alias("at"), minutes.alias("minutes"))
    fired = rows.groupBy("viewers").applyInPandasWithState(
        step, "user_id long, event_id long, at long, cumulative_minutes long", "users array<long>, totals array<long>", "append", "NoTimeout"
    )
    return run_append(fired, work_dir).select("user_id", "event_id", F.timestamp_micros("at").alias("fired_at"), "cumulative_minutes")


def stream_watch_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers who reached 90 minutes, after the whole table has been read as a stream."""
    return watch_threshold(read_stream(spark, base_dir, "watch_events"), scratch_path(spark, "watch-threshold"))


STREAM_WATCH_THRESHOLD_SQL = """
WITH sums AS (
  SELECT user_id, event_id, received_at AS fired_at, row_number() OVER arrival AS turn,
         CAST(sum(greatest(coalesce(watch_minutes, 0), 0)) OVER (arrival ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_minutes
  FROM watch_events WHERE user_id IS NOT NULL
  WINDOW arrival AS (PARTITION BY user_id ORDER BY received_at, event_id))
SELECT user_id, event_id, fired_at, cumulative_minutes FROM sums WHERE cumulative_minutes >= 90
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY cumulative_minutes, turn) = 1
"""


def binge_alerts(events: DataFrame, work_dir: str, n: int = 3, window: int = 120, cooldown: int = 240) -> DataFrame:
    """An alert when a viewer completes ``n`` titles within ``window`` minutes, then none for ``cooldown`` minutes."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = {user: (held, last) for user, held, last in zip(*state.get)} if state.exists else {}
        fired = []
        for event_id, user, started in zip(*(column.tolist() for column in in_order(batches, "event_id", "user_id", "started"))):
            held, last = known.get(user, ([], None))
            held = [t for t in held if t > started - window * MINUTE] + [started]
            if len(held) >= n and (last is None or started - last > cooldown * MINUTE):
                last = started
                fired.append((user, event_id, last, len(held)))
            known[user] = held, last
        state.update((list(known), [[int(t) for t in held] for held, _ in known.values()], [last for _, last in known.values()]))
        if fired:  # an empty frame would keep the stream waiting
            yield pd.DataFrame(fired, columns=["user_id", "event_id", "started", "held"])

    done = events.where("completed AND user_id IS NOT NULL AND watch_started IS NOT NULL")
    rows = done.select(viewer_group(), "user_id", "event_id", F.unix_micros("received_at").alias("at"), F.unix_micros("watch_started").alias("started"))
    fired = rows.groupBy("viewers").applyInPandasWithState(
        step, "user_id long, event_id long, started long, held int", "users array<long>, held array<array<long>>, last array<long>", "append", "NoTimeout"
    )
    return run_append(fired, work_dir).select("user_id", "event_id", F.timestamp_micros("started").alias("alert_time"), "held")


def stream_binge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take-a-break alerts after the whole table has been read as a stream."""
    return binge_alerts(read_stream(spark, base_dir, "watch_events"), scratch_path(spark, "binge-alerts"))


def request_rate_limit(requests: DataFrame, work_dir: str, limit: int = 3, window: int = 5) -> DataFrame:
    """Every request's place in its session's current window of ``window`` minutes, and whether it is over ``limit``.

    A window opens with the first request after the one before has ended.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        opened, count = state.get if state.exists else (None, 0)
        rows = pd.concat(list(batches)).sort_values(["at", "request_id"])
        places = []
        for at in rows["at"]:
            if opened is None or at >= opened + window * MINUTE:
                opened, count = int(at), 0
            count += 1
            places.append((opened, count))
        state.update((opened, count))
        yield rows.assign(session_id=key[0], opened=[p[0] for p in places], position=[p[1] for p in places])[["request_id", "session_id", "at", "opened", "position"]]

    rows = requests.select("request_id", "session_id", F.unix_micros("logged_at").alias("at"))
    placed = rows.groupBy("session_id").applyInPandasWithState(
        step, "request_id long, session_id string, at long, opened long, position int", "opened long, count int", "append", "NoTimeout"
    )
    return run_append(placed, work_dir).select(
        "request_id", "session_id", F.timestamp_micros("at").alias("logged_at"), F.timestamp_micros("opened").alias("window_start"),
        "position", (F.col("position") > limit).alias("limited"),
    )


def stream_request_rate_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assistant requests beyond three in five minutes, after the whole log has been read as a stream."""
    return request_rate_limit(read_stream(spark, base_dir, "assistant_log"), scratch_path(spark, "request-rate-limit"))
