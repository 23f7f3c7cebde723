"""Jobs on many rows: nothing is computed again, and plans, batches and reports to the driver stay small."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.operators.ranking import ranges_for
from marquee.plans import models

DAY = dt.date(2026, 1, 1)


def test_churn_fits_do_not_read_raw_tables(spark, tmp_path):
    time = dt.datetime(2026, 6, 1)
    tables = {
        "users": ([(i, "SG", "Basic", DAY, i % 3 == 0) for i in range(40)], "user_id long, country string, plan string, signup_date date, churned boolean"),
        "watch_events": ([(i % 40, time, i) for i in range(90)], "user_id long, watch_started timestamp, watch_minutes int"),
        "support_tickets": ([(i, time) for i in range(9)], "user_id long, created_at timestamp"),
        "subscriptions": ([(i, i, "Basic", DAY, "SGD", 9.0 + i) for i in range(30)],
                          "subscription_id long, user_id long, plan string, start_date date, currency string, amount_local double"),
        "fx_rates": ([("SGD", DAY, 1.3)], "currency string, rate_date date, units_per_usd double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    data, medians, _ = models.training_frame(spark, str(tmp_path))
    assert data.count() == 40
    assert data.inputFiles() == medians.inputFiles() == []


def batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})


def test_python_gets_long_texts_in_small_batches(spark):
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    sizes = [r["size"] for r in texts.mapInArrow(batch_sizes, "size long").collect()]
    assert sum(sizes) > 300 * 100_000 and max(sizes) < 10 << 20


def test_many_partitions_do_not_make_many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert [ranges_for(spark.range(n)) for n in (200_000, 200_001, 20_000_000, 90_000_000)] == [1, 64, 100, 256]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_segments_need_few_tasks_a_pass(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 4000, 1, 40).selectExpr("id % 400 AS user_id", "id % 7 AS movie_id", "CAST(id % 50 AS INT) AS watch_minutes", "id % 3 = 0 AS completed")
    rows.write.parquet(f"{tmp_path}/watch_events.parquet")
    tasks, fit = [], models.KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, data: tasks.append(data.rdd.getNumPartitions()) or fit(self, data))
    monkeypatch.setattr(models, "viewer_features", lambda events, make=models.viewer_features: make(events).repartition(50))
    assigned, _, _ = models.segment_viewers(spark, str(tmp_path), seeds=1, others=())
    assert assigned.count() == 400 and max(tasks) <= spark.sparkContext.defaultParallelism
