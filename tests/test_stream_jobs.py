"""Stream jobs equal their batch statements, read at once and in several micro-batches with a restart between."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marquee.streaming import alerts, loads, runs, windows
from tests.conftest import assert_same, data_dir, duck

JOBS = [
    (windows.stream_hourly_windows, windows.STREAM_HOURLY_WINDOWS_SQL),
    (windows.stream_sliding_windows, windows.STREAM_SLIDING_WINDOWS_SQL),
    (windows.stream_resume_positions, windows.STREAM_RESUME_POSITIONS_SQL),
    (alerts.stream_watch_threshold, alerts.STREAM_WATCH_THRESHOLD_SQL),
    (loads.stream_subscription_feed, loads.STREAM_SUBSCRIPTION_FEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_trending_titles_of_a_month(spark, tmp_path):
    base = data_dir("sf0.01")
    now = windows.latest_arrival(spark, base)
    found = windows.trending_titles(runs.read_stream(spark, base, "watch_events"), str(tmp_path), now, minutes=43200)
    assert_same(found, duck(base), windows.STREAM_TRENDING_TITLES_SQL.replace("INTERVAL 5 MINUTE", "INTERVAL 43200 MINUTE"))


def test_expired_positions_leave_the_state(spark, tmp_path):
    base, source, work = data_dir("sf0.01"), str(tmp_path / "in"), str(tmp_path / "work")
    for part in range(3):
        deliver(spark, "watch_events", "received_at", source, part)
        found = windows.resume_positions(runs.read_stream(spark, source, "watch_events", 1), work, windows.latest_arrival(spark, base))
    assert_same(found, duck(base), windows.STREAM_RESUME_POSITIONS_SQL)
    held, pairs = spark.read.format("statestore").load(f"{work}/checkpoint").count(), spark.read.parquet(f"{source}/watch_events.parquet").select("user_id", "movie_id").distinct().count()
    assert 0 < held < pairs / 2


def first_arrivals(rows):
    """Ids with their first arrival; of different rows that arrived together either may be kept."""
    first = {}
    for r in rows:
        first[r["event_id"]] = min(first.get(r["event_id"], r["received_at"]), r["received_at"])
    return first


def deliver(spark, name, time, folder, part):
    """Write one of three successive parts of a table, by arrival, as one more file."""
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
    low, high = rows.agg(F.min(time), F.max(time)).first()
    cuts = [low - timedelta(1), low + (high - low) / 3, low + (high - low) * 2 / 3, high]
    rows.where((F.col(time) > cuts[part]) & (F.col(time) <= cuts[part + 1])).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


RESTARTS = [
    ("watch_events", "received_at", windows.hourly_windows, windows.STREAM_HOURLY_WINDOWS_SQL),
    ("watch_events", "received_at", alerts.watch_threshold, alerts.STREAM_WATCH_THRESHOLD_SQL),
    ("billing_events", "occurred_at", loads.subscription_feed, loads.STREAM_SUBSCRIPTION_FEED_SQL),
]


@pytest.mark.parametrize("name,time,job,sql", RESTARTS, ids=[r[2].__name__ for r in RESTARTS])
def test_restart_goes_on(spark, tmp_path, name, time, job, sql):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    deliver(spark, name, time, source, 0)
    job(runs.read_stream(spark, source, name, 1), work).count()
    deliver(spark, name, time, source, 1)
    deliver(spark, name, time, source, 2)
    assert_same(job(runs.read_stream(spark, source, name, 1), work), duck(data_dir("sf0.01")), sql)


def test_ingest_writes_each_event_once(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    rows = spark.read.parquet(f"{data_dir('odd')}/watch_events.parquet").where("watch_started IS NULL OR dayofyear(watch_started) = 60")
    for _ in range(2):  # the second delivery repeats the first
        rows.coalesce(1).write.mode("append").parquet(f"{source}/watch_events.parquet")
        table = loads.watch_ingest(runs.read_stream(spark, source, "watch_events", 1), work)
    found, expected = table.collect(), first_arrivals(rows.collect())
    assert len(found) == len(expected) and first_arrivals(found) == expected
    assert table.where("NOT event_date <=> to_date(watch_started)").count() == 0
    assert any(f.startswith("event_date=") for f in os.listdir(f"{work}/watch_events"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binge_alerts_match_a_plain_walk(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/watch_events.parquet").where("completed AND user_id IS NOT NULL AND watch_started IS NOT NULL")
    held, last, expected = {}, {}, []
    for r in sorted(rows.collect(), key=lambda r: (r["received_at"], r["event_id"])):
        user, t = r["user_id"], r["watch_started"]
        held[user] = [x for x in held.get(user, []) if x > t - timedelta(hours=2)] + [t]
        if len(held[user]) >= 3 and (user not in last or t - last[user] > timedelta(hours=4)):
            last[user] = t
            expected.append((user, r["event_id"], t, len(held[user])))
    assert sorted(map(tuple, alerts.stream_binge_alerts(spark, data_dir(folder)).collect())) == sorted(expected)


def test_binge_state_is_kept_by_group_over_a_restart(spark, tmp_path, monkeypatch):
    """Python is called for each group of viewers, not for each viewer, and what it held of each goes on after a stop."""
    monkeypatch.setattr(alerts, "VIEWER_GROUPS", 8)
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for part in range(3):
        deliver(spark, "watch_events", "received_at", source, part)
        found = alerts.binge_alerts(runs.read_stream(spark, source, "watch_events", 1), work)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, alerts.stream_binge_alerts(spark, data_dir("sf0.01")).collect()))
    assert 0 < spark.read.format("statestore").load(f"{work}/checkpoint").count() <= 8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_limit_matches_a_plain_walk(spark, folder):
    opened, count, expected = {}, {}, []
    rows = spark.read.parquet(f"{data_dir(folder)}/assistant_log.parquet").collect()
    for r in sorted(rows, key=lambda r: (r["logged_at"], r["request_id"])):
        s, t = r["session_id"], r["logged_at"]
        if s not in opened or t >= opened[s] + timedelta(minutes=5):
            opened[s], count[s] = t, 0
        count[s] += 1
        expected.append((r["request_id"], s, t, opened[s], count[s], count[s] > 3))
    assert sorted(map(tuple, alerts.stream_request_rate_limit(spark, data_dir(folder)).collect())) == sorted(expected)
