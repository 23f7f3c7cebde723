"""Loads and streams that stop between their write and their commit end as a single run does."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.ranking import dense_number
from marquee.plans import ingest
from marquee.sources.versions import all_versions, versions
from tests.conftest import data_dir


def test_incremental_load_after_a_stop_before_the_mark(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/watch_events.parquet")
    cut = events.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    target = f"{tmp_path}/target"
    # A run that stops after its write leaves a folder that no log names.
    events.where(F.col("received_at") <= cut).write.parquet(f"{target}/versions/1-stopped/rows")
    ingest.run_incremental_load(events.where(F.col("received_at") <= cut), target)
    ingest.run_incremental_load(events, target)
    ingest.run_incremental_load(events, target)
    loaded = all_versions(spark, target, "rows")
    assert loaded.count() == events.count() and loaded.exceptAll(events).count() == 0 and len(versions(spark, target)) == 2


def test_subscription_sync_loads_each_event_once(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/billing_events.parquet")
    one = ingest.run_subscription_sync(events, f"{tmp_path}/table")
    two = ingest.run_subscription_sync(events, f"{tmp_path}/table")
    assert one["loaded"] == all_versions(spark, f"{tmp_path}/table", "events").count() > 0 and two["loaded"] == 0


def test_change_log_applied_in_parts(spark, tmp_path):
    changes = spark.read.parquet(f"{data_dir('sf0.01')}/order_changes.parquet")
    whole = ingest.run_order_changes(changes, f"{tmp_path}/whole")
    middle = changes.agg(F.expr("percentile_approx(seq, 0.4)")).first()[0]
    ingest.run_order_changes(changes.where(F.col("seq") <= middle), f"{tmp_path}/parts")
    parts = ingest.run_order_changes(changes, f"{tmp_path}/parts")
    assert parts.count() == whole.count() > 0 and parts.exceptAll(whole).count() == 0
    again = ingest.run_order_changes(changes, f"{tmp_path}/parts")
    assert again.exceptAll(whole).count() == 0 and again.count() == whole.count()
    unknown = all_versions(spark, f"{tmp_path}/parts", "quarantined")
    assert unknown.count() == changes.where("op not in ('insert', 'update', 'delete')").count() > 0


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/watch_events.parquet")
    one = ingest.run_upsert(events, str(tmp_path)).collect()
    assert sorted(map(str, one)) == sorted(map(str, ingest.run_upsert(events.limit(300), str(tmp_path)).collect()))


def test_daily_load_replaces_whole_days(spark, tmp_path):
    day, other = dt.date(2026, 1, 1), dt.date(2026, 1, 2)

    def events(*rows):
        kinds = "event_id long, user_id long, watch_started timestamp, watch_minutes int, device string, country string"
        return spark.createDataFrame([(i, 1, dt.datetime.combine(d, dt.time(5)), minutes, "TV", "SG") for i, d, minutes in rows], kinds)

    def loaded():
        return sorted((r["event_id"], r["load_date"], r["session_bucket"]) for r in ingest.loaded_days(spark, str(tmp_path)).collect())

    ingest.run_daily_load(events((1, day, 10), (2, day, 50), (3, other, 999)), str(tmp_path))
    assert loaded() == [(1, day, "short"), (2, day, "medium")]  # the other day fails a check
    for _ in range(2):
        ingest.run_daily_load(events((1, day, 100), (3, other, 20)), str(tmp_path))
        assert loaded() == [(1, day, "long"), (3, other, "short")]
    ingest.run_daily_load(events((1, day, 999)), str(tmp_path), [day])
    assert loaded() == [(1, day, "long"), (3, other, "short")]
    ingest.run_daily_load(events((3, other, 20)), str(tmp_path), [day])
    assert loaded() == [(3, other, "short")]
    errors = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/errors").collect()
    assert {(r["load_date"], r["check"]) for r in errors} == {(other, "watch_minutes_range"), (day, "watch_minutes_range")}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_numbers_over_many_partitions(spark, coalesce):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        ids = random.Random(5).sample(range(-10**12, 10**12), 30_000)
        table = spark.createDataFrame([(i, "x" * 50) for i in ids], "id long, filler string").repartition(40)
        rows = dense_number(table, ["id"], "number").select("id", "number").toPandas().sort_values("id")
        assert rows["number"].tolist() == list(range(1, len(ids) + 1))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
