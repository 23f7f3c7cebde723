"""Matching one to one, plans on both sides, and interpolation between known values."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators.gaps import every_day, interpolate_daily
from marquee.plans import accounts
from tests.conftest import data_dir


def test_plans_of_both_sides(spark):
    periods = spark.createDataFrame([(1, "Basic"), (2, "Basic"), (3, None)], "user_id long, subscription_plan string")
    billing = spark.createDataFrame([(2, "Premium"), (3, None), (4, None), (5, "Basic")], "user_id long, billing_plan string")
    rows = {r["user_id"]: tuple(r)[1:] for r in accounts.reconcile_plans(periods, billing).collect()}
    assert rows == {
        1: ("subscriptions_only", "Basic", None, None), 2: ("both", "Basic", "Premium", False), 3: ("both", None, None, True),
        4: ("billing_only", None, None, True), 5: ("billing_only", None, "Basic", False),
    }


def test_a_doubled_user_stops_the_run(spark):
    periods = spark.createDataFrame([(1, "Basic"), (1, "Basic")], "user_id long, subscription_plan string")
    billing = spark.createDataFrame([(2, "Premium")], "user_id long, billing_plan string")
    with pytest.raises(Exception, match="subscriptions has several rows for .*1"):
        accounts.reconcile_plans(periods, billing).count()


def test_reconciliation_writes_rows_and_report(spark, tmp_path):
    users = accounts.plan_reconciliation(spark, data_dir("sf0.001"), target=str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert sum(r["users"] for r in report) == users.count() == spark.read.parquet(f"{tmp_path}/users").count() > 0


def test_interpolation_between_the_nearest_values(spark):
    day = dt.date(2026, 1, 1)
    known = {1: None, 2: 10.0, 5: 40.0, 6: None, 8: None}
    table = spark.createDataFrame([("a", day + dt.timedelta(k), v) for k, v in known.items()] + [("b", day, None)], "key string, day date, value double")
    rows = interpolate_daily(every_day(table, ["key"], "day"), ["key"], "day", "value").where("key = 'a'").orderBy("day").collect()
    assert [r["value"] for r in rows] == [None, 10.0, 20.0, 30.0, 40.0, 40.0, 40.0, 40.0]
