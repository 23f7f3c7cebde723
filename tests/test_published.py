"""What jobs publish beside the rows they return, read back from their folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import churn, governance, ingest, models, quality, warehouse
from marquee.sources.versions import published, versions
from marquee.streaming import windows
from tests.conftest import data_dir


@pytest.mark.parametrize("job,tables", [
    (warehouse.staging_users, ["users"]),
    (warehouse.weekly_metrics, ["metrics"]),
    (warehouse.star_schema_build, ["fact_viewing", "dim_user", "dim_movie", "dim_device", "dim_date"]),
    (ingest.order_load, ["orders", "rejected"]),
    (ingest.legacy_migration, ["customers", "quarantined", "word_index"]),
    (ingest.subscription_amounts_sgd, ["converted", "rejected"]),
    (ingest.watch_load_health, ["health", "alerts"]),
    (churn.retention_targets, ["targets"]),
    (quality.readiness_gate, ["gate"]),
    (models.churn_batch_scoring, ["scores", "rejected", "summary"]),
    (models.viewer_segments_kmeans, ["segments", "profiles", "inertia"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_every_run_publishes_a_version(spark, tmp_path, job, tables):
    rows = job(spark, data_dir("sf0.001"), target=str(tmp_path))
    assert published(spark, str(tmp_path), tables[0]).count() == rows.count()
    assert all(published(spark, str(tmp_path), name).columns for name in tables) and len(versions(spark, str(tmp_path))) == 1


def test_wrong_metrics_are_not_published(spark, tmp_path):
    report = spark.createDataFrame([("Engagement", "Completion Rate (%)", "140.0")], "metric_group string, metric string, value string")
    with pytest.raises(ValueError, match="Completion Rate"):
        warehouse.publish_metrics(report, str(tmp_path))
    assert versions(spark, str(tmp_path)) == []


def test_a_blocked_gate_stops_the_load(spark, tmp_path):
    base = f"{tmp_path}/tables"
    tables = {name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("users", "movies", "subscriptions", "watch_events")}
    known = tables["watch_events"].join(tables["users"], "user_id", "left_semi").join(tables["movies"], "movie_id", "left_semi")
    for name, table in (tables | {"watch_events": known.select(*tables["watch_events"].columns)}).items():
        table.write.parquet(f"{base}/{name}.parquet")
    quality.readiness_gate(spark, base, f"{tmp_path}/open")
    assert published(spark, f"{tmp_path}/open/core", "users").count() == tables["users"].count()
    quality.readiness_gate(spark, data_dir("sf0.001"), f"{tmp_path}/blocked")
    assert published(spark, f"{tmp_path}/blocked/core", "users") is None


def test_late_dates_are_loaded_again(spark, tmp_path):
    labels = ingest.late_event_split(spark, data_dir("sf0.001"), str(tmp_path))
    late = {r["event_date"] for r in ingest.late_partitions(labels).collect()}
    loaded = {r["load_date"] for r in ingest.loaded_days(spark, f"{tmp_path}/days").select("load_date").distinct().collect()}
    assert loaded and loaded <= late


def test_changed_accounts_block_a_promotion(spark, tmp_path):
    current = governance.users_fingerprint(spark, data_dir("sf0.001"), str(tmp_path), "v1")
    manifest = spark.read.parquet(str(tmp_path))
    assert governance.promotion_allowed(manifest, "users", "v1", current)
    assert not governance.promotion_allowed(manifest, "users", "v1", current.withColumn("fingerprint", F.col("fingerprint") + 1))


def test_windows_close_behind_the_watermark(spark, tmp_path):
    path = f"{tmp_path}/events"
    for batch, hours in enumerate(([1, 2, 5], [1, 9], [20])):
        rows = [(f"2026-01-01 {h:02d}:30:00", 10, True) for h in hours]
        spark.createDataFrame(rows, "at string, watch_minutes int, completed boolean").selectExpr("cast(at as timestamp) watch_started", "watch_minutes", "completed").coalesce(1).write.mode("append").parquet(path)
        stream = spark.readStream.schema("watch_started timestamp, watch_minutes int, completed boolean").parquet(path)
        closed = windows.hourly_windows(stream, f"{tmp_path}/work", watermark="2 hours")
        assert {r["window_start"].hour: r["events"] for r in closed.collect()} == [{1: 1, 2: 1}, {1: 1, 2: 1, 5: 1}, {1: 1, 2: 1, 5: 1, 9: 1}][batch]
