"""Account jobs that bring several sources together: plans over time and on both sides, retention of new users, ticket files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import full_join_with_source
from marquee.operators.ranking import latest_per_key
from marquee.plans.ingest import first_occurrences
from marquee.plans.warehouse import STAGING_WATCH_EVENTS_SQL, staging_watch_events
from marquee.session import scratch_path
from marquee.sources.files import load_deliveries
from marquee.sources.tables import read_table
from marquee.streaming.loads import current_plans

TICKETS = (
    "ticket_id BIGINT, user_id BIGINT, created_at TIMESTAMP, category STRING, priority STRING, status STRING, description STRING"
)


def load_ticket_files(spark: SparkSession, csv_path: str, json_path: str, target: str) -> DataFrame:
    """All tickets of the helpdesk's CSV and JSON-lines files; ``target`` also keeps damaged lines and the load report."""
    rows, _, _ = load_deliveries(spark, {"csv": csv_path, "json": json_path}, TICKETS, ["ticket_id"], target)
    return rows


def plans_in_force(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """``user_id, subscription_plan``: the plan of the latest valid period that covers a date."""
    day, end = F.lit(as_of).cast("date"), F.col("end_date")
    valid = (F.col("start_date") <= day) & (end.isNull() | ((end >= F.col("start_date")) & (day < end)))
    latest = latest_per_key(subscriptions.where(valid), ["user_id"], [F.desc("start_date"), F.desc("subscription_id")])
    return latest.select("user_id", F.col("plan").alias("subscription_plan"))


def reconcile_plans(subscription_plans: DataFrame, billing_plans: DataFrame) -> DataFrame:
    """Match both sides' plans by user; stops with an error if a side holds a user twice."""
    joined = full_join_with_source(subscription_plans, billing_plans, ["user_id"], ("subscriptions", "billing"))
    agrees = F.when(F.col("source") != "subscriptions_only", F.col("subscription_plan").eqNullSafe(F.col("billing_plan")))
    return joined.select("user_id", "source", "subscription_plan", "billing_plan", agrees.alias("agrees"))


def plan_reconciliation(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01", target: str | None = None) -> DataFrame:
    """Every user's plan on a date as the subscription periods and the billing feed know it.

    ``target`` gets the rows as table ``users`` and their number by source and agreement as ``report``.
    """
    target = target or scratch_path(spark, "plan-reconciliation")
    periods = read_table(spark, base_dir, "subscriptions", ["subscription_id", "user_id", "plan", "start_date", "end_date"])
    events = read_table(spark, base_dir, "billing_events").where(F.col("occurred_at") < F.lit(as_of).cast("timestamp"))
    billing = current_plans(first_occurrences(events)).select("user_id", F.col("current_plan").alias("billing_plan"))
    reconcile_plans(plans_in_force(periods, as_of), billing).write.parquet(f"{target}/users")
    users = spark.read.parquet(f"{target}/users")
    users.groupBy("source", "agrees").agg(F.count("*").alias("users")).write.parquet(f"{target}/report")
    return users


PLAN_RECONCILIATION_SQL = """
WITH s AS (
  SELECT user_id, plan FROM subscriptions
  WHERE start_date <= DATE '2027-01-01' AND (end_date IS NULL OR (end_date >= start_date AND end_date > DATE '2027-01-01'))
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY start_date DESC, subscription_id DESC) = 1),
valid AS (
  SELECT * FROM billing_events
  WHERE event_id <> '' AND user_id <> 0 AND event_type IN ('UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE') AND occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY occurred_at, user_id, event_type, old_plan NULLS LAST, new_plan NULLS LAST) = 1),
b AS (
  SELECT user_id, CASE WHEN event_type <> 'CANCEL' THEN new_plan END AS plan FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY occurred_at DESC, event_id DESC) = 1)
SELECT coalesce(s.user_id, b.user_id) AS user_id,
       CASE WHEN b.user_id IS NULL THEN 'subscriptions_only' WHEN s.user_id IS NULL THEN 'billing_only' ELSE 'both' END AS source,
       s.plan AS subscription_plan, b.plan AS billing_plan,
       CASE WHEN b.user_id IS NOT NULL THEN s.plan IS NOT DISTINCT FROM b.plan END AS agrees
FROM s FULL JOIN b ON s.user_id = b.user_id
"""


def plan_periods(events: DataFrame) -> DataFrame:
    """``user_id, valid_from, valid_to, plan``: each plan from its start to the user's next valid event; NULL while open.

    A cancellation starts no period. Periods that would end the moment they start are left out.
    """
    order = Window.partitionBy("user_id").orderBy("occurred_at", "event_id")
    follows = first_occurrences(events).withColumn("valid_to", F.lead("occurred_at").over(order))
    lasting = follows.where("event_type <> 'CANCEL' and (valid_to is null or valid_to > occurred_at)")
    return lasting.select("user_id", F.col("occurred_at").alias("valid_from"), "valid_to", F.col("new_plan").alias("plan"))


def plan_history_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who had which plan from when to when, as the billing feed tells it."""
    return plan_periods(read_table(spark, base_dir, "billing_events"))


PLAN_HISTORY_BUILD_SQL = """
WITH valid AS (
  SELECT * FROM billing_events
  WHERE event_id <> '' AND user_id <> 0 AND event_type IN ('UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY occurred_at, user_id, event_type, old_plan NULLS LAST, new_plan NULLS LAST) = 1),
n AS (SELECT *, lead(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at, event_id) AS valid_to FROM valid)
SELECT user_id, occurred_at AS valid_from, valid_to, new_plan AS plan FROM n WHERE event_type <> 'CANCEL' AND (valid_to IS NULL OR valid_to > occurred_at)
"""


def signup_retention_matrix(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Per signup month and month since then, how many of the month's new users watched; only months that ended by ``as_of``."""
    month = lambda day: F.trunc(day, "month")
    last = F.add_months(month(F.lit(as_of).cast("date")), -1)
    users = read_table(spark, base_dir, "users", ["user_id", "signup_date"]).select("user_id", month("signup_date").alias("cohort_month"))
    users = users.where(F.col("cohort_month") <= last)
    watched = staging_watch_events(spark, base_dir).where("event_date is not null").select("user_id", month("event_date").alias("month"))
    seen = watched.distinct().join(users, "user_id").where((F.col("month") >= F.col("cohort_month")) & (F.col("month") <= last))
    viewers = seen.groupBy("cohort_month", "month").agg(F.count("*").alias("viewers"))
    first = watched.agg(F.min("month").alias("first"))  # one row
    cohorts = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_users")).crossJoin(F.broadcast(first))
    begin = F.greatest("cohort_month", "first")
    months = cohorts.where((begin <= last) & F.col("first").isNotNull()).select("cohort_month", "cohort_users", F.explode(F.sequence(begin, last, F.expr("interval 1 month"))).alias("month"))
    found = months.join(viewers, ["cohort_month", "month"], "left").fillna(0, ["viewers"])
    return found.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number"), "cohort_users", "viewers",
        (F.col("viewers") / F.col("cohort_users")).alias("retention"),
    )


SIGNUP_RETENTION_MATRIX_SQL = f"""
WITH st AS ({STAGING_WATCH_EVENTS_SQL}),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS m FROM st WHERE event_date IS NOT NULL),
u AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS c FROM users WHERE signup_date < DATE '2027-01-01'),
k AS (SELECT c, count(*) AS n FROM u GROUP BY 1),
g AS (SELECT c, n, CAST(unnest(generate_series(greatest(c, (SELECT min(m) FROM w)), DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM k),
v AS (SELECT c, m, count(*) AS viewers FROM w JOIN u USING (user_id) WHERE m >= c GROUP BY 1, 2)
SELECT g.c AS cohort_month, CAST(date_diff('month', g.c, g.m) AS INTEGER) AS month_number, n AS cohort_users, coalesce(viewers, 0) AS viewers,
       coalesce(viewers, 0) / n AS retention
FROM g LEFT JOIN v ON v.c = g.c AND v.m = g.m
"""
