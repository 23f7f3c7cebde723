"""Warehouse models and business reports over accounts, catalogue and viewing.

Staging models clean the raw feeds; the star schema and marts are built from them; the reports are the
figures the business reviews. Every report aggregates viewing *before* joining it to accounts, so the
largest table is reduced map-side and the joins run on per-user or per-group rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.labels import (
    ALLOWED_COUNTRIES,
    ALLOWED_DEVICES,
    MONEY,
    allowed_country,
    capitalised,
    completed_flag,
    country_code,
    device_label,
    genre_label,
    plan_key,
    plan_label,
    plan_price,
    session_bucket,
    utc_date,
)
from marquee.operators.ranking import dense_number, latest_per_key, top_k_per_group
from marquee.session import checkpoint_root, scratch_path
from marquee.sources.tables import read_table
from marquee.sources.versions import publish

WATCH_COLUMNS = [
    "event_id", "user_id", "movie_id", "watch_started", "watch_minutes", "completed",
    "completed_status", "device", "country", "subtitle_lang", "received_at",
]

# Tie-break for two deliveries of one event id that arrived at the same instant: a fixed column order,
# so reruns keep the same row.
def redelivery_order() -> list[Column]:
    return [F.col("received_at").desc(), *[F.col(c).desc_nulls_last() for c in WATCH_COLUMNS[1:-1]]]


def _round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half up to ``places`` in decimal arithmetic (so 0.43575 gives 0.4358); NULL when den is 0."""
    q = F.try_divide(num.cast("decimal(38,12)"), den.cast("decimal(38,0)"))
    return F.round(q, places).cast("double")


def _round_mean(c: str, places: int) -> Column:
    """Mean of the non-NULL values of an integer column, rounded half up in decimal arithmetic."""
    return _round_ratio(F.sum(c), F.count(c), places)


def _dec_text(value: Column, places: int) -> Column:
    """A number as text with exactly ``places`` decimals, rounded half up."""
    return F.round(value, places).cast(f"decimal(38,{places})").cast("string")


# --------------------------------------------------------------------------- staging


def stage_users(users: DataFrame) -> DataFrame:
    """Trimmed, re-cased and typed accounts with the monthly plan price attached."""
    plan = plan_label("plan")
    return users.select(
        "user_id",
        F.trim("name").alias("user_name"),
        F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"),
        country_code("country").alias("country"),
        F.lower(F.trim("language_pref")).alias("language_pref"),
        plan.alias("plan"),
        "signup_date",
        F.col("churned").alias("is_churned"),
        plan_price(plan).alias("monthly_revenue_sgd"),
    )


def staging_users(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Staging model of accounts, published as a table at ``target``."""
    staged = stage_users(read_table(spark, base_dir, "users"))
    return publish(spark, target or scratch_path(spark, "staging-users"), {"users": staged})["users"]


STAGING_USERS_SQL = """
SELECT user_id,
       trim(name) AS user_name,
       nullif(lower(trim(email)), '') AS email,
       upper(trim(country)) AS country,
       lower(trim(language_pref)) AS language_pref,
       upper(substr(trim(plan), 1, 1)) || lower(substr(trim(plan), 2)) AS plan,
       signup_date,
       churned AS is_churned,
       CAST(CASE upper(substr(trim(plan), 1, 1)) || lower(substr(trim(plan), 2))
            WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 ELSE 0 END AS DECIMAL(18,2)) AS monthly_revenue_sgd
FROM users
"""


def latest_delivery(events: DataFrame) -> DataFrame:
    """One row per event id: the delivery with the greatest ``received_at``."""
    return latest_per_key(events, ["event_id"], redelivery_order())


def stage_watch_events(events: DataFrame) -> DataFrame:
    """One row per event id across both contract versions, impossible minutes nulled, labels normalised."""
    m = F.col("watch_minutes")
    minutes = F.when(m.between(1, 300), m)
    return latest_delivery(events).select(
        "event_id",
        "user_id",
        "movie_id",
        "watch_started",
        utc_date("watch_started").alias("event_date"),
        minutes.alias("watch_minutes"),
        completed_flag("completed", "completed_status").alias("is_completed"),
        device_label("device").alias("device"),
        allowed_country("country").alias("country"),
        "subtitle_lang",
        session_bucket(minutes).alias("session_bucket"),
        "received_at",
    )


def staging_watch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging model of viewing."""
    return stage_watch_events(read_table(spark, base_dir, "watch_events"))


_LATEST_DELIVERY_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, user_id DESC NULLS LAST, movie_id DESC NULLS LAST, watch_started DESC NULLS LAST,
             watch_minutes DESC NULLS LAST, completed DESC NULLS LAST, completed_status DESC NULLS LAST,
             device DESC NULLS LAST, country DESC NULLS LAST, subtitle_lang DESC NULLS LAST) AS rn
  FROM watch_events) WHERE rn = 1
"""

STAGING_WATCH_EVENTS_SQL = f"""
WITH d AS ({_LATEST_DELIVERY_SQL}),
m AS (SELECT *, CASE WHEN watch_minutes BETWEEN 1 AND 300 THEN watch_minutes END AS mins FROM d)
SELECT event_id, user_id, movie_id, watch_started,
       CAST(watch_started AT TIME ZONE 'UTC' AS DATE) AS event_date,
       mins AS watch_minutes,
       coalesce(completed, completed_status = 'completed') AS is_completed,
       CASE lower(trim(device)) WHEN 'mobile' THEN 'Mobile' WHEN 'tv' THEN 'TV'
            WHEN 'tablet' THEN 'Tablet' WHEN 'web' THEN 'Web' END AS device,
       CASE WHEN upper(trim(country)) IN ('SG','MY','ID','PH','TH','VN','IN') THEN upper(trim(country)) END AS country,
       subtitle_lang,
       CASE WHEN mins < 30 THEN 'short' WHEN mins < 90 THEN 'medium' WHEN mins >= 90 THEN 'long' END AS session_bucket,
       received_at
FROM m
"""

# --------------------------------------------------------------------------- weekly review


def weekly_metrics_report(users: DataFrame, events: DataFrame, movies: DataFrame) -> DataFrame:
    """The nine headline metrics of the weekly business review, as (metric_group, metric, value) text rows."""
    p = plan_key("plan")
    active = users.where(~F.col("churned")).select("user_id", p.alias("p"))
    price = F.when(F.col("p") == "premium", F.lit("12.90").cast(MONEY)).when(
        F.col("p") == "basic", F.lit("8.90").cast(MONEY)
    ).otherwise(F.lit("0.00").cast(MONEY))
    subscribers = active.agg(
        F.count_if(F.col("p") == "premium").alias("premium"),
        F.count_if(F.col("p") == "basic").alias("basic"),
        F.count_if(F.col("p") == "free").alias("free"),
        F.coalesce(F.sum(price), F.lit(0).cast(MONEY)).alias("mrr"),
    )
    viewers = events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    engagement = events.agg(
        F.try_divide(F.sum("watch_minutes").cast("decimal(38,12)"), F.count("watch_minutes")).alias("avg_minutes"),
        F.try_divide((F.count_if(F.col("completed")) * 100).cast("decimal(38,12)"), F.count(F.lit(1))).alias(
            "completion"
        ),
    )
    plays = events.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("plays"))
    top = plays.join(movies.select("movie_id", "title"), "movie_id").agg(
        F.max_by("title", F.struct(F.col("plays"), -F.col("movie_id"))).alias("top_title")
    )
    idle = (
        active.where(F.col("p").isin("basic", "premium"))
        .join(viewers, "user_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("idle"))
    )
    viewer_count = viewers.agg(F.count(F.lit(1)).alias("viewers"))
    one_row = subscribers.crossJoin(engagement).crossJoin(viewer_count).crossJoin(top).crossJoin(idle)
    rows = [
        ("Subscriber Health", "Active Premium", F.col("premium").cast("string")),
        ("Subscriber Health", "Active Basic", F.col("basic").cast("string")),
        ("Subscriber Health", "Active Free", F.col("free").cast("string")),
        ("Revenue", "Monthly MRR (S$)", _dec_text(F.col("mrr"), 2)),
        ("Engagement", "Active Viewers", F.col("viewers").cast("string")),
        ("Engagement", "Avg Session (min)", _dec_text(F.col("avg_minutes"), 1)),
        ("Engagement", "Completion Rate (%)", _dec_text(F.col("completion"), 1)),
        ("Content", "Top Movie", F.col("top_title")),
        ("Risk", "Inactive Paying Users", F.col("idle").cast("string")),
    ]
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(g).alias("metric_group"), F.lit(m).alias("metric"), v.alias("value"))
                    for g, m, v in rows
                ]
            )
        )
    )


def weekly_metrics(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The weekly business review over all viewing (no date filter), published at ``target``.

    A report with a metric outside its sanity bounds is not published; the job ends with an error.
    """
    report = weekly_metrics_report(
        read_table(spark, base_dir, "users", ["user_id", "plan", "churned"]),
        read_table(spark, base_dir, "watch_events", ["user_id", "movie_id", "watch_minutes", "completed"]),
        read_table(spark, base_dir, "movies", ["movie_id", "title"]),
    )
    checkpoint_root(spark)
    return publish_metrics(report.checkpoint(), target or scratch_path(spark, "weekly-metrics"))


def publish_metrics(report: DataFrame, target: str) -> DataFrame:
    """Publish a weekly report whose metrics all lie within their bounds."""
    if wrong := weekly_metrics_violations(report).collect():  # a few rows
        raise ValueError(f"weekly metrics out of bounds: {', '.join(f'{r.metric} = {r.value}' for r in wrong)}")
    return publish(report.sparkSession, target, {"metrics": report})["metrics"]


# Sanity bounds a finished weekly report must meet before it is published: metric -> (low, high).
WEEKLY_METRIC_BOUNDS = {
    "Active Premium": (0, None),
    "Active Basic": (0, None),
    "Active Free": (0, None),
    "Monthly MRR (S$)": (0, None),
    "Active Viewers": (0, None),
    "Avg Session (min)": (0, 1440),
    "Completion Rate (%)": (0, 100),
    "Inactive Paying Users": (0, None),
}


def weekly_metrics_violations(report: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Rows of a weekly report whose numeric value is missing or outside its sanity bounds."""
    bounds = WEEKLY_METRIC_BOUNDS if bounds is None else bounds
    checks = []
    value = F.col("value").try_cast("double")
    for metric, (lo, hi) in bounds.items():
        bad = value.isNull()
        if lo is not None:
            bad = bad | (value < lo)
        if hi is not None:
            bad = bad | (value > hi)
        checks.append((F.col("metric") == metric) & bad)
    cond = F.lit(False)
    for c in checks:
        cond = cond | c
    return report.where(cond)


WEEKLY_METRICS_SQL = """
WITH u AS (SELECT user_id, lower(trim(plan)) AS p FROM users WHERE NOT churned),
us AS (
  SELECT count(*) FILTER (WHERE p = 'premium') AS premium,
         count(*) FILTER (WHERE p = 'basic') AS basic,
         count(*) FILTER (WHERE p = 'free') AS free,
         coalesce(sum(CASE WHEN p = 'premium' THEN 12.90 WHEN p = 'basic' THEN 8.90 ELSE 0 END), 0) AS mrr
  FROM u),
ev AS (
  SELECT count(DISTINCT user_id) AS viewers, avg(watch_minutes) AS avg_minutes,
         100.0 * count(*) FILTER (WHERE completed) / nullif(count(*), 0) AS completion
  FROM watch_events),
top AS (
  SELECT max(m.title) AS title FROM (
    SELECT m.title FROM (SELECT movie_id, count(*) AS plays FROM watch_events WHERE movie_id IS NOT NULL GROUP BY movie_id) p
    JOIN movies m ON m.movie_id = p.movie_id ORDER BY p.plays DESC, p.movie_id LIMIT 1) m),
idle AS (
  SELECT count(*) AS n FROM u
  WHERE p IN ('basic', 'premium')
    AND NOT EXISTS (SELECT 1 FROM watch_events w WHERE w.user_id = u.user_id))
SELECT 'Subscriber Health' AS metric_group, 'Active Premium' AS metric, CAST(premium AS VARCHAR) AS value FROM us
UNION ALL SELECT 'Subscriber Health', 'Active Basic', CAST(basic AS VARCHAR) FROM us
UNION ALL SELECT 'Subscriber Health', 'Active Free', CAST(free AS VARCHAR) FROM us
UNION ALL SELECT 'Revenue', 'Monthly MRR (S$)', CAST(CAST(mrr AS DECIMAL(18,2)) AS VARCHAR) FROM us
UNION ALL SELECT 'Engagement', 'Active Viewers', CAST(viewers AS VARCHAR) FROM ev
UNION ALL SELECT 'Engagement', 'Avg Session (min)', CAST(CAST(round(avg_minutes, 1) AS DECIMAL(18,1)) AS VARCHAR) FROM ev
UNION ALL SELECT 'Engagement', 'Completion Rate (%)', CAST(CAST(round(completion, 1) AS DECIMAL(18,1)) AS VARCHAR) FROM ev
UNION ALL SELECT 'Content', 'Top Movie', title FROM top
UNION ALL SELECT 'Risk', 'Inactive Paying Users', CAST(n AS VARCHAR) FROM idle
"""

# --------------------------------------------------------------------------- subscriber reports

_PLAN_SQL = "upper(substr(trim(plan), 1, 1)) || lower(substr(trim(plan), 2))"
_PRICE_OF = "CASE {p} WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 ELSE 0 END"


def subscriber_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per plan: users, churned, active, churn rate, recurring revenue of active users and revenue lost to churn."""
    users = read_table(spark, base_dir, "users", ["plan", "churned"])
    g = users.groupBy(plan_label("plan").alias("plan")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("churned")).alias("churned")
    )
    price = plan_price("plan")
    return g.select(
        "plan",
        "total",
        "churned",
        (F.col("total") - F.col("churned")).alias("active"),
        _round_ratio(F.col("churned") * 100, F.col("total"), 1).alias("churn_rate_pct"),
        ((F.col("total") - F.col("churned")) * price).cast(MONEY).alias("mrr_sgd"),
        (F.col("churned") * price).cast(MONEY).alias("lost_mrr_sgd"),
    )


SUBSCRIBER_HEALTH_SQL = f"""
WITH g AS (
  SELECT {_PLAN_SQL} AS plan, count(*) AS total, count(*) FILTER (WHERE churned) AS churned
  FROM users GROUP BY 1)
SELECT plan, total, churned, total - churned AS active,
       round(100.0 * churned / total, 1) AS churn_rate_pct,
       CAST((total - churned) * {_PRICE_OF.format(p='plan')} AS DECIMAL(18,2)) AS mrr_sgd,
       CAST(churned * {_PRICE_OF.format(p='plan')} AS DECIMAL(18,2)) AS lost_mrr_sgd
FROM g
"""


def _viewer_ids(events: DataFrame) -> DataFrame:
    """Distinct user ids with at least one viewing row; deduplicated map-side before any join."""
    return events.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paying plan: active users who never watched, their share of active users and their monthly revenue."""
    users = read_table(spark, base_dir, "users", ["user_id", "plan", "churned"])
    events = read_table(spark, base_dir, "watch_events", ["user_id"])
    seen = _viewer_ids(events).withColumn("_seen", F.lit(True))
    u = (
        users.select("user_id", plan_label("plan").alias("plan"), "churned")
        .where(F.col("plan").isin("Basic", "Premium"))
        .join(seen, "user_id", "left")
    )
    g = u.groupBy("plan").agg(
        F.count_if(~F.col("churned")).alias("active_users"),
        F.count_if(~F.col("churned") & F.col("_seen").isNull()).alias("idle_users"),
    )
    return g.select(
        "plan",
        "active_users",
        "idle_users",
        _round_ratio(F.col("idle_users"), F.col("active_users"), 4).alias("idle_share"),
        (F.col("idle_users") * plan_price("plan")).cast(MONEY).alias("revenue_at_risk_sgd"),
    )


REVENUE_AT_RISK_SQL = f"""
WITH u AS (
  SELECT user_id, {_PLAN_SQL} AS plan, churned,
         EXISTS (SELECT 1 FROM watch_events w WHERE w.user_id = users.user_id) AS seen
  FROM users),
g AS (
  SELECT plan, count(*) FILTER (WHERE NOT churned) AS active_users,
         count(*) FILTER (WHERE NOT churned AND NOT seen) AS idle_users
  FROM u WHERE plan IN ('Basic', 'Premium') GROUP BY plan)
SELECT plan, active_users, idle_users,
       CASE WHEN active_users > 0 THEN round(idle_users / active_users, 4) END AS idle_share,
       CAST(idle_users * {_PRICE_OF.format(p='plan')} AS DECIMAL(18,2)) AS revenue_at_risk_sgd
FROM g
"""


def arpu_by_country_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed revenue per distinct paying viewer, by viewer country and calendar quarter of viewing."""
    users = read_table(spark, base_dir, "users", ["user_id", "plan"])
    events = read_table(spark, base_dir, "watch_events", ["user_id", "watch_started", "completed", "country"])
    ts = F.col("watch_started")
    per_user = (
        events.where(ts.isNotNull() & F.col("user_id").isNotNull())
        .groupBy(
            "user_id",
            country_code("country").alias("country"),
            F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string")).alias("quarter"),
        )
        .agg(F.count_if(F.col("completed")).alias("done"))
    )
    u = users.select("user_id", plan_label("plan").alias("plan"))
    joined = per_user.join(u, "user_id")
    rate = F.round(plan_price("plan") / F.lit(30), 4)
    g = joined.groupBy("country", "quarter").agg(
        F.round(F.sum(F.col("done") * rate), 2).cast("double").alias("revenue_sgd"),
        F.count_if(F.col("plan").isin("Basic", "Premium")).alias("paying_viewers"),
    )
    return g.select(
        "country", "quarter", "revenue_sgd", "paying_viewers",
        _round_ratio(F.col("revenue_sgd"), F.col("paying_viewers"), 4).alias("arpu_sgd"),
    )


ARPU_BY_COUNTRY_QUARTER_SQL = f"""
WITH e AS (
  SELECT w.user_id, upper(trim(w.country)) AS country,
         CAST(year(w.watch_started AT TIME ZONE 'UTC') AS VARCHAR) || '-Q' ||
           CAST(quarter(w.watch_started AT TIME ZONE 'UTC') AS VARCHAR) AS quarter,
         CASE WHEN w.completed THEN round({_PRICE_OF.format(p=_PLAN_SQL.replace('plan', 'u.plan'))} / 30, 4) ELSE 0 END AS rev,
         {_PLAN_SQL.replace('plan', 'u.plan')} AS plan
  FROM watch_events w JOIN users u ON u.user_id = w.user_id
  WHERE w.watch_started IS NOT NULL),
g AS (
  SELECT country, quarter, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue_sgd,
         count(DISTINCT user_id) FILTER (WHERE plan IN ('Basic', 'Premium')) AS paying_viewers
  FROM e GROUP BY country, quarter)
SELECT country, quarter, revenue_sgd, paying_viewers,
       CASE WHEN paying_viewers > 0 THEN round(revenue_sgd / paying_viewers, 4) END AS arpu_sgd
FROM g
"""


def _viewing_per_user(events: DataFrame) -> DataFrame:
    """Per user: viewing rows, summed minutes, completed rows and distinct titles."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_minutes").alias("total_minutes"),
        F.count_if(F.col("completed")).alias("done"),
        F.count_distinct("movie_id").alias("distinct_titles"),
    )


def mart_user_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active subscriber: sessions, minutes, completion, distinct titles and an inactivity flag."""
    users = read_table(spark, base_dir, "users", ["user_id", "plan", "churned"])
    events = read_table(spark, base_dir, "watch_events", ["user_id", "movie_id", "watch_minutes", "completed"])
    per_user = _viewing_per_user(events)
    j = users.where(~F.col("churned")).join(per_user, "user_id", "left")
    sessions = F.coalesce(F.col("sessions"), F.lit(0).cast("long"))
    return j.select(
        "user_id",
        plan_label("plan").alias("plan"),
        sessions.alias("sessions"),
        F.coalesce(F.col("total_minutes"), F.lit(0).cast("long")).alias("total_minutes"),
        F.coalesce(_round_ratio(F.col("done"), F.col("sessions"), 4), F.lit(0.0)).alias("completion_rate"),
        F.coalesce(F.col("distinct_titles"), F.lit(0).cast("long")).alias("distinct_titles"),
        (sessions == 0).alias("is_inactive"),
    )


MART_USER_SUMMARY_SQL = f"""
WITH e AS (
  SELECT user_id, count(*) AS sessions, sum(watch_minutes) AS total_minutes,
         count(*) FILTER (WHERE completed) AS done, count(DISTINCT movie_id) AS distinct_titles
  FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, {_PLAN_SQL.replace('plan', 'u.plan')} AS plan,
       coalesce(e.sessions, 0) AS sessions,
       coalesce(e.total_minutes, 0) AS total_minutes,
       coalesce(round(e.done / e.sessions, 4), 0.0) AS completion_rate,
       coalesce(e.distinct_titles, 0) AS distinct_titles,
       coalesce(e.sessions, 0) = 0 AS is_inactive
FROM users u LEFT JOIN e ON e.user_id = u.user_id
WHERE NOT u.churned
"""


def mart_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active subscribers and their monthly revenue by signup year, signup month and plan."""
    users = read_table(spark, base_dir, "users", ["plan", "churned", "signup_date"])
    g = (
        users.where(~F.col("churned") & F.col("signup_date").isNotNull())
        .groupBy(
            F.year("signup_date").alias("signup_year"),
            F.month("signup_date").alias("signup_month"),
            plan_label("plan").alias("plan"),
        )
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return g.withColumn("revenue_sgd", (F.col("active_users") * plan_price("plan")).cast(MONEY))


MART_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(signup_date) AS INTEGER) AS signup_year, CAST(month(signup_date) AS INTEGER) AS signup_month,
       {_PLAN_SQL} AS plan, count(*) AS active_users,
       CAST(count(*) * {_PRICE_OF.format(p=_PLAN_SQL)} AS DECIMAL(18,2)) AS revenue_sgd
FROM users WHERE NOT churned AND signup_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def cohort_tenure_report(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Engagement and churn of subscribers grouped by tenure band as of a reference date."""
    users = read_table(spark, base_dir, "users", ["user_id", "signup_date", "churned"])
    events = read_table(spark, base_dir, "watch_events", ["user_id", "watch_minutes"])
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("watch_minutes").alias("minutes")
    )
    tenure = F.datediff(F.lit(as_of).cast("date"), F.col("signup_date"))
    band = (
        F.when(tenure.isNull() | (tenure < 0), "unknown")
        .when(tenure < 180, "0-6m")
        .when(tenure < 365, "6-12m")
        .when(tenure < 730, "1-2y")
        .otherwise("2y+")
    )
    j = users.join(per_user, "user_id", "left").withColumn("tenure_band", band)
    g = j.groupBy("tenure_band").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("churned")).alias("churned_users"),
        F.count_if(F.col("rows") > 0).alias("viewers"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("minutes"), F.lit(0)).alias("_minutes"),
    )
    return g.select(
        "tenure_band", "users", "churned_users",
        _round_ratio(F.col("churned_users"), F.col("users"), 4).alias("churn_rate"),
        "viewers",
        _round_ratio(F.col("_rows"), F.col("users"), 2).alias("avg_sessions"),
        _round_ratio(F.col("_minutes"), F.col("users"), 2).alias("avg_minutes"),
    )


COHORT_TENURE_REPORT_SQL = """
WITH e AS (SELECT user_id, count(*) AS rows, sum(watch_minutes) AS minutes
           FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (
  SELECT u.user_id, u.churned, e.rows, e.minutes,
         CASE WHEN u.signup_date IS NULL OR DATE '2027-01-01' - u.signup_date < 0 THEN 'unknown'
              WHEN DATE '2027-01-01' - u.signup_date < 180 THEN '0-6m'
              WHEN DATE '2027-01-01' - u.signup_date < 365 THEN '6-12m'
              WHEN DATE '2027-01-01' - u.signup_date < 730 THEN '1-2y'
              ELSE '2y+' END AS tenure_band
  FROM users u LEFT JOIN e ON e.user_id = u.user_id)
SELECT tenure_band, count(*) AS users, count(*) FILTER (WHERE churned) AS churned_users,
       round(count(*) FILTER (WHERE churned) / count(*), 4) AS churn_rate,
       count(*) FILTER (WHERE rows > 0) AS viewers,
       round(coalesce(sum(rows), 0) / count(*), 2) AS avg_sessions,
       round(coalesce(sum(minutes), 0) / count(*), 2) AS avg_minutes
FROM j GROUP BY tenure_band
"""


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewing activity per UTC day: sessions, distinct viewers, mean minutes and completion rate."""
    events = read_table(spark, base_dir, "watch_events", ["user_id", "watch_started", "watch_minutes", "completed"])
    g = (
        events.where(F.col("watch_started").isNotNull())
        .groupBy(utc_date("watch_started").alias("activity_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("viewers"),
            _round_mean("watch_minutes", 2).alias("avg_minutes"),
            F.count_if(F.col("completed")).alias("_done"),
        )
    )
    return g.select(
        "activity_date",
        (F.weekday("activity_date") + 1).alias("weekday"),
        "sessions",
        "viewers",
        "avg_minutes",
        _round_ratio(F.col("_done"), F.col("sessions"), 4).alias("completion_rate"),
    )


DAILY_ACTIVITY_SQL = """
SELECT CAST(watch_started AT TIME ZONE 'UTC' AS DATE) AS activity_date,
       CAST(isodow(CAST(watch_started AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS weekday,
       count(*) AS sessions, count(DISTINCT user_id) AS viewers,
       round(avg(watch_minutes), 2) AS avg_minutes,
       round(count(*) FILTER (WHERE completed) / count(*), 4) AS completion_rate
FROM watch_events WHERE watch_started IS NOT NULL
GROUP BY 1, 2
"""


def user_genre_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewer's favourite genre by sessions (ties kept) and whether the viewer uses a single device."""
    events = read_table(spark, base_dir, "watch_events", ["user_id", "movie_id", "device"])
    movies = read_table(spark, base_dir, "movies", ["movie_id", "genre"])
    viewing = events.where(F.col("user_id").isNotNull())
    per_title = viewing.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_genre = (
        per_title.join(movies.where(F.col("genre").isNotNull()), "movie_id")
        .groupBy("user_id", genre_label("genre").alias("genre"))
        .agg(F.sum("n").alias("sessions"))
    )
    best = top_k_per_group(per_genre, ["user_id"], [F.col("sessions").desc()], 1, rank_col="_r", ties=True).drop("_r")
    devices = viewing.groupBy("user_id").agg((F.count_distinct("device") == 1).alias("single_device"))
    return best.join(devices, "user_id").select("user_id", "genre", "sessions", "single_device")


USER_GENRE_AFFINITY_SQL = """
WITH g AS (
  SELECT w.user_id, upper(substr(trim(m.genre), 1, 1)) || lower(substr(trim(m.genre), 2)) AS genre, count(*) AS sessions
  FROM watch_events w JOIN movies m ON m.movie_id = w.movie_id
  WHERE w.user_id IS NOT NULL AND m.genre IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY sessions DESC) AS rk FROM g),
d AS (SELECT user_id, count(DISTINCT device) = 1 AS single_device FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT r.user_id, r.genre, r.sessions, d.single_device FROM r JOIN d ON d.user_id = r.user_id WHERE rk = 1
"""


def genre_kpis(
    spark: SparkSession, base_dir: str, countries: list[str] | None = None, plans: list[str] | None = None
) -> DataFrame:
    """Per genre, for the chosen countries and plans (empty means all): viewers, minutes, churned share."""
    users = read_table(spark, base_dir, "users", ["user_id", "country", "plan", "churned"])
    events = read_table(spark, base_dir, "watch_events", ["user_id", "movie_id", "watch_minutes"])
    movies = read_table(spark, base_dir, "movies", ["movie_id", "genre"])
    chosen = users
    if countries:
        chosen = chosen.where(country_code("country").isin(*[c.strip().upper() for c in countries]))
    if plans:
        chosen = chosen.where(plan_key("plan").isin(*[p.strip().lower() for p in plans]))
    chosen = chosen.select("user_id", "churned")
    per_title = (
        events.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .join(chosen.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id", "movie_id")
        .agg(F.sum("watch_minutes").alias("minutes"))
    )
    per_genre = (
        per_title.join(movies, "movie_id")
        .groupBy("user_id", genre_label("genre").alias("genre"))
        .agg(F.sum("minutes").alias("minutes"))
        .join(chosen, "user_id")
    )
    g = per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.coalesce(F.sum("minutes"), F.lit(0).cast("long")).alias("total_minutes"),
        F.count_if(F.col("churned")).alias("_churned"),
    )
    return g.select(
        "genre", "viewers", "total_minutes",
        _round_ratio(F.col("_churned"), F.col("viewers"), 4).alias("churned_viewer_share"),
    )


GENRE_KPIS_SQL = """
WITH j AS (
  SELECT w.user_id, u.churned, w.watch_minutes,
         upper(substr(trim(m.genre), 1, 1)) || lower(substr(trim(m.genre), 2)) AS genre
  FROM watch_events w JOIN users u ON u.user_id = w.user_id JOIN movies m ON m.movie_id = w.movie_id)
SELECT genre, count(DISTINCT user_id) AS viewers, coalesce(sum(watch_minutes), 0) AS total_minutes,
       round(count(DISTINCT user_id) FILTER (WHERE churned) / count(DISTINCT user_id), 4) AS churned_viewer_share
FROM j GROUP BY genre
"""


def plan_at_watch_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach to each viewing session the subscription plan in force on its UTC start date.

    The interval lookup runs on the distinct (user, day) pairs only, then joins back on equality, so the
    range condition never multiplies the viewing rows.
    """
    events = read_table(spark, base_dir, "watch_events", ["event_id", "user_id", "watch_started"])
    subs = read_table(spark, base_dir, "subscriptions", ["subscription_id", "user_id", "plan", "start_date", "end_date"])
    ev = events.withColumn("_day", utc_date("watch_started"))
    keys = ev.where(F.col("user_id").isNotNull() & F.col("_day").isNotNull()).select("user_id", "_day").distinct()
    valid = subs.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    cover = keys.join(
        valid,
        (keys.user_id == valid.user_id)
        & (valid.start_date <= keys._day)
        & (valid.end_date.isNull() | (keys._day < valid.end_date)),
    ).select(keys.user_id, keys._day, valid.plan, valid.start_date, valid.subscription_id)
    chosen = latest_per_key(
        cover, ["user_id", "_day"], [F.col("start_date").desc(), F.col("subscription_id").desc()]
    ).select("user_id", "_day", "plan")
    return ev.join(chosen, ["user_id", "_day"], "left").select(
        "event_id", "user_id", "watch_started", F.coalesce("plan", F.lit("Unknown")).alias("plan")
    )


PLAN_AT_WATCH_TIME_SQL = """
WITH e AS (SELECT event_id, user_id, watch_started, CAST(watch_started AT TIME ZONE 'UTC' AS DATE) AS d,
                  row_number() OVER () AS rid FROM watch_events),
c AS (
  SELECT e.rid, s.plan, row_number() OVER (PARTITION BY e.rid ORDER BY s.start_date DESC, s.subscription_id DESC) AS rn
  FROM e JOIN subscriptions s ON s.user_id = e.user_id AND s.start_date <= e.d
   AND (s.end_date IS NULL OR e.d < s.end_date) AND (s.end_date IS NULL OR s.end_date >= s.start_date))
SELECT e.event_id, e.user_id, e.watch_started, coalesce(c.plan, 'Unknown') AS plan
FROM e LEFT JOIN c ON c.rid = e.rid AND c.rn = 1
"""


def top_titles_by_country(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The k most watched titles per country by competition rank, ties at the cut-off kept."""
    events = read_table(spark, base_dir, "watch_events", ["movie_id", "country"])
    movies = read_table(spark, base_dir, "movies", ["movie_id", "title"])
    plays = (
        events.select(country_code("country").alias("country"), "movie_id")
        .where(F.col("country").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("country", "movie_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    ranked = top_k_per_group(plays, ["country"], [F.col("plays").desc()], k, ties=True)
    return ranked.join(movies, "movie_id", "left").select("country", "movie_id", "title", "plays", "rank")


TOP_TITLES_BY_COUNTRY_SQL = """
WITH p AS (SELECT upper(trim(country)) AS country, movie_id, count(*) AS plays FROM watch_events
           WHERE upper(trim(country)) IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY plays DESC) AS INTEGER) AS rank FROM p)
SELECT r.country, r.movie_id, m.title, r.plays, r.rank FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rank <= 3
"""


def recent_watches_per_user(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last n viewing sessions of every viewer, newest first; exact copies count once.

    A dense rank over the whole row gives exact copies one rank, so the per-user limit is applied
    map-side (``WindowGroupLimit``) before copies are removed on the few surviving rows.
    """
    events = read_table(spark, base_dir, "watch_events")
    order = [
        F.col("watch_started").desc(), F.col("event_id").desc(), F.col("received_at").desc(),
        *[F.col(c).desc_nulls_last() for c in ["movie_id", "watch_minutes", "completed", "completed_status",
                                                "device", "country", "subtitle_lang"]],
    ]
    base = events.where(F.col("user_id").isNotNull() & F.col("watch_started").isNotNull())
    w = Window.partitionBy("user_id").orderBy(*order)
    top = base.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n).drop("_dr").distinct()
    ranked = top_k_per_group(top, ["user_id"], order, n, rank_col="position")
    return ranked.select("user_id", "position", "event_id", "movie_id", "watch_started", "watch_minutes")


RECENT_WATCHES_PER_USER_SQL = """
WITH d AS (SELECT DISTINCT * FROM watch_events WHERE user_id IS NOT NULL AND watch_started IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY watch_started DESC, event_id DESC,
        received_at DESC, movie_id DESC NULLS LAST, watch_minutes DESC NULLS LAST, completed DESC NULLS LAST,
        completed_status DESC NULLS LAST, device DESC NULLS LAST, country DESC NULLS LAST,
        subtitle_lang DESC NULLS LAST) AS INTEGER) AS position FROM d)
SELECT user_id, position, event_id, movie_id, watch_started, watch_minutes FROM r WHERE position <= 5
"""


def engaged_above_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers whose mean session length and completion rate both exceed the all-viewer averages."""
    events = read_table(spark, base_dir, "watch_events", ["user_id", "watch_minutes", "completed"])
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.avg("watch_minutes").alias("avg_minutes"),
        (F.count_if(F.col("completed")) / F.count(F.lit(1))).alias("completion_rate"),
    )
    bench = per_user.agg(
        F.avg("avg_minutes").alias("benchmark_minutes"), F.avg("completion_rate").alias("benchmark_completion")
    )
    return (
        per_user.crossJoin(F.broadcast(bench))
        .where(
            (F.col("avg_minutes") > F.col("benchmark_minutes"))
            & (F.col("completion_rate") > F.col("benchmark_completion"))
        )
        .select("user_id", "avg_minutes", "completion_rate", "benchmark_minutes", "benchmark_completion")
    )


ENGAGED_ABOVE_BENCHMARK_SQL = """
WITH p AS (SELECT user_id, avg(watch_minutes) AS avg_minutes,
                  count(*) FILTER (WHERE completed) / count(*) AS completion_rate
           FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT avg(avg_minutes) AS benchmark_minutes, avg(completion_rate) AS benchmark_completion FROM p)
SELECT p.user_id, p.avg_minutes, p.completion_rate, b.benchmark_minutes, b.benchmark_completion
FROM p, b WHERE p.avg_minutes > b.benchmark_minutes AND p.completion_rate > b.benchmark_completion
"""


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings (1 to 5 stars), keeping each user's latest rating of each title."""
    valid = ratings.where(F.col("stars").between(1, 5))
    return latest_per_key(
        valid, ["user_id", "movie_id"], [F.col("rating_date").desc(), F.col("rating_id").desc()]
    )


def movie_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title: counted ratings, mean stars, five-star share and written reviews."""
    ratings = read_table(spark, base_dir, "ratings")
    g = counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        _round_mean("stars", 3).alias("avg_stars"),
        F.count_if(F.col("stars") == 5).alias("_five"),
        F.count_if(F.col("review_text").rlike(r"\S")).alias("reviews"),
    )
    return g.select(
        "movie_id", "ratings", "avg_stars",
        _round_ratio(F.col("_five"), F.col("ratings"), 4).alias("five_star_share"), "reviews",
    )


_COUNTED_RATINGS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_date DESC, rating_id DESC) AS rn
  FROM ratings WHERE stars BETWEEN 1 AND 5) WHERE rn = 1
"""

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT movie_id, count(*) AS ratings, round(avg(stars), 3) AS avg_stars,
       round(count(*) FILTER (WHERE stars = 5) / count(*), 4) AS five_star_share,
       count(*) FILTER (WHERE regexp_matches(review_text, '\\S')) AS reviews
FROM ({_COUNTED_RATINGS_SQL}) GROUP BY movie_id
"""

# --------------------------------------------------------------------------- star schema


def date_dimension(events: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last UTC viewing date, keyed 1, 2, 3..."""
    bounds = events.agg(F.min(utc_date("watch_started")).alias("lo"), F.max(utc_date("watch_started")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        "lo", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        (F.datediff(d, F.col("lo")) + 1).cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar dimension covering every day of the viewing data."""
    return date_dimension(read_table(spark, base_dir, "watch_events", ["watch_started"]))


DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(watch_started AT TIME ZONE 'UTC' AS DATE)) AS lo,
                  max(CAST(watch_started AT TIME ZONE 'UTC' AS DATE)) AS hi FROM watch_events),
d AS (SELECT CAST(g AS DATE) AS full_date, lo FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
      WHERE b.lo IS NOT NULL)
SELECT CAST(full_date - lo + 1 AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, monthname(full_date) AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS iso_week, CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
       isodow(full_date) >= 6 AS is_weekend
FROM d
"""

DEVICE_KEYS = {name: i + 1 for i, name in enumerate(ALLOWED_DEVICES)}


def user_dimension(users: DataFrame, as_of: str = "2027-01-01") -> DataFrame:
    """Accounts with a dense surrogate key, tenure in days and the monthly price."""
    plan = plan_label("plan")
    return dense_number(users, ["user_id"], "user_key").select(
        "user_key", "user_id", plan.alias("plan"), country_code("country").alias("country"),
        F.datediff(F.lit(as_of).cast("date"), F.col("signup_date")).alias("tenure_days"),
        plan_price(plan).alias("monthly_price_sgd"), "churned",
    )


def movie_dimension(movies: DataFrame) -> DataFrame:
    return dense_number(movies, ["movie_id"], "movie_key").select(
        "movie_key", "movie_id", "title", genre_label("genre").alias("genre"), "release_year", "runtime_min"
    )


def device_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(k, name) for name, k in DEVICE_KEYS.items()], "device_key int, device string")


def viewing_fact(events: DataFrame, users_dim: DataFrame, movies_dim: DataFrame) -> DataFrame:
    """One fact row per delivered viewing row with its dimension keys and attributed revenue."""
    lo = events.agg(F.min(utc_date("watch_started")).alias("_lo"))
    device_key = F.lit(None).cast("int")
    for name, key in reversed(list(DEVICE_KEYS.items())):
        device_key = F.when(F.col("device") == name, F.lit(key)).otherwise(device_key)
    rate = F.round(F.col("monthly_price_sgd") / F.lit(30), 4)
    return (
        events.join(users_dim.select("user_id", "user_key", "monthly_price_sgd"), "user_id", "left")
        .join(movies_dim.select("movie_id", "movie_key"), "movie_id", "left")
        .crossJoin(F.broadcast(lo))
        .select(
            "event_id",
            "user_key",
            "movie_key",
            (F.datediff(utc_date("watch_started"), F.col("_lo")) + 1).cast("int").alias("date_key"),
            device_key.alias("device_key"),
            "watch_minutes",
            F.when(F.col("completed"), 1).otherwise(0).alias("completed_flag"),
            F.when(F.col("completed"), F.coalesce(rate, F.lit(0))).otherwise(F.lit(0)).cast("double")
            .alias("revenue_attributed_sgd"),
            "country",
        )
    )


def star_schema_build(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the viewing star schema and return its fact table.

    ``dim_user``, ``dim_movie``, ``dim_device``, ``dim_date`` and ``fact_viewing`` are published together at ``target``.
    """
    checkpoint_root(spark)
    events = read_table(spark, base_dir, "watch_events")
    users = user_dimension(read_table(spark, base_dir, "users")).checkpoint()
    movies = movie_dimension(read_table(spark, base_dir, "movies")).checkpoint()
    tables = {"dim_user": users, "dim_movie": movies, "dim_device": device_dimension(spark), "dim_date": date_dimension(events)}
    tables["fact_viewing"] = viewing_fact(events, users, movies)
    return publish(spark, target or scratch_path(spark, "star-schema"), tables)["fact_viewing"]


STAR_SCHEMA_BUILD_SQL = f"""
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_key,
                  {_PRICE_OF.format(p=_PLAN_SQL)} AS price FROM users),
m AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS movie_key FROM movies),
lo AS (SELECT min(CAST(watch_started AT TIME ZONE 'UTC' AS DATE)) AS lo FROM watch_events)
SELECT w.event_id, u.user_key, m.movie_key,
       CAST(CAST(w.watch_started AT TIME ZONE 'UTC' AS DATE) - lo.lo + 1 AS INTEGER) AS date_key,
       CAST(CASE w.device WHEN 'Mobile' THEN 1 WHEN 'TV' THEN 2 WHEN 'Tablet' THEN 3 WHEN 'Web' THEN 4 END AS INTEGER) AS device_key,
       w.watch_minutes,
       CAST(CASE WHEN w.completed THEN 1 ELSE 0 END AS INTEGER) AS completed_flag,
       CAST(CASE WHEN w.completed THEN coalesce(round(u.price / 30, 4), 0) ELSE 0 END AS DOUBLE) AS revenue_attributed_sgd,
       w.country
FROM watch_events w LEFT JOIN u ON u.user_id = w.user_id LEFT JOIN m ON m.movie_id = w.movie_id, lo
"""


def weekly_device_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per ISO week (Monday start) with one column per device, and total minutes."""
    events = read_table(spark, base_dir, "watch_events", ["watch_started", "device", "watch_minutes"])
    dev = F.coalesce(device_label("device"), F.lit("Other"))
    g = (
        events.where(F.col("watch_started").isNotNull())
        .select(F.date_trunc("week", "watch_started").cast("date").alias("week_start"), dev.alias("d"), "watch_minutes")
        .groupBy("week_start")
        .agg(
            *[F.count_if(F.col("d") == name).alias(f"{name.lower()}_sessions") for name in [*ALLOWED_DEVICES, "Other"]],
            F.coalesce(F.sum("watch_minutes"), F.lit(0).cast("long")).alias("total_minutes"),
        )
    )
    return g.select(
        "week_start", "mobile_sessions", "tv_sessions", "tablet_sessions", "web_sessions", "other_sessions",
        "total_minutes",
    )


WEEKLY_DEVICE_PIVOT_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('week', watch_started AT TIME ZONE 'UTC') AS DATE) AS week_start, watch_minutes,
         coalesce(CASE lower(trim(device)) WHEN 'mobile' THEN 'Mobile' WHEN 'tv' THEN 'TV'
            WHEN 'tablet' THEN 'Tablet' WHEN 'web' THEN 'Web' END, 'Other') AS dev
  FROM watch_events WHERE watch_started IS NOT NULL)
SELECT week_start,
       count(*) FILTER (WHERE dev = 'Mobile') AS mobile_sessions,
       count(*) FILTER (WHERE dev = 'TV') AS tv_sessions,
       count(*) FILTER (WHERE dev = 'Tablet') AS tablet_sessions,
       count(*) FILTER (WHERE dev = 'Web') AS web_sessions,
       count(*) FILTER (WHERE dev = 'Other') AS other_sessions,
       coalesce(sum(watch_minutes), 0) AS total_minutes
FROM d GROUP BY week_start
"""
