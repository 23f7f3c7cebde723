"""Quality gates, contracts, drift and profiles of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.labels import (
    ALLOWED_COUNTRIES,
    ALLOWED_DEVICES,
    ALLOWED_SUBTITLES,
    COMPLETION_STATES,
)
from marquee.operators.ordered import exact_quantiles, ks_p_value, ks_statistic
from marquee.operators.quality import change_impact, expectation_results, validate_contract
from marquee.plans.warehouse import stage_users, stage_watch_events
from marquee.session import scratch_path
from marquee.sources.tables import read_table
from marquee.sources.versions import publish

# Version 1 of the watch event contract: field -> type and rules.
WATCH_CONTRACT_V1 = {
    "event_id": {"type": "integer", "nullable": False, "unique": True},
    "user_id": {"type": "integer", "nullable": False},
    "movie_id": {"type": "integer", "nullable": False},
    "watch_started": {"type": "timestamp", "nullable": False},
    "watch_minutes": {"type": "integer", "nullable": False, "min": 1},
    "completed": {"type": "boolean", "nullable": False, "allowed": [True, False]},
    "device": {"type": "string", "nullable": False, "allowed": list(ALLOWED_DEVICES)},
    "country": {"type": "string", "nullable": False, "allowed": list(ALLOWED_COUNTRIES)},
}

# Version 2 adds the completion state and the subtitle language.
WATCH_CONTRACT_V2 = {
    **WATCH_CONTRACT_V1,
    "completed_status": {"type": "string", "nullable": False, "allowed": list(COMPLETION_STATES)},
    "subtitle_lang": {"type": "string", "nullable": True, "allowed": list(ALLOWED_SUBTITLES)},
}
WATCH_CONTRACT_V2 = {k: WATCH_CONTRACT_V2[k] for k in [
    "event_id", "user_id", "movie_id", "watch_started", "watch_minutes", "completed", "completed_status",
    "device", "country", "subtitle_lang",
]}


def watch_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of version 2 of the watch event contract per field and rule."""
    return validate_contract(read_table(spark, base_dir, "watch_events"), WATCH_CONTRACT_V2)


WATCH_CONTRACT_CHECK_SQL = """
SELECT * FROM (VALUES
  ('event_id', 'present', 0), ('event_id', 'type', 0), ('user_id', 'present', 0), ('user_id', 'type', 0),
  ('movie_id', 'present', 0), ('movie_id', 'type', 0), ('watch_started', 'present', 0), ('watch_started', 'type', 0),
  ('watch_minutes', 'present', 0), ('watch_minutes', 'type', 0), ('completed', 'present', 0), ('completed', 'type', 0),
  ('completed_status', 'present', 0), ('completed_status', 'type', 0), ('device', 'present', 0), ('device', 'type', 0),
  ('country', 'present', 0), ('country', 'type', 0), ('subtitle_lang', 'present', 0), ('subtitle_lang', 'type', 0)
) t(field, rule, violations)
UNION ALL
SELECT field, rule, violations FROM (
  SELECT count(*) FILTER (WHERE event_id IS NULL) AS a1, count(event_id) - count(DISTINCT event_id) AS a2,
         count(*) FILTER (WHERE user_id IS NULL) AS a3, count(*) FILTER (WHERE movie_id IS NULL) AS a4,
         count(*) FILTER (WHERE watch_started IS NULL) AS a5, count(*) FILTER (WHERE watch_minutes IS NULL) AS a6,
         count(*) FILTER (WHERE watch_minutes < 1) AS a7, count(*) FILTER (WHERE completed IS NULL) AS a8,
         0 AS a9, count(*) FILTER (WHERE completed_status IS NULL) AS a10,
         count(*) FILTER (WHERE completed_status NOT IN ('not_started', 'in_progress', 'completed')) AS a11,
         count(*) FILTER (WHERE device IS NULL) AS a12,
         count(*) FILTER (WHERE device NOT IN ('Mobile', 'TV', 'Tablet', 'Web')) AS a13,
         count(*) FILTER (WHERE country IS NULL) AS a14,
         count(*) FILTER (WHERE country NOT IN ('SG', 'MY', 'ID', 'PH', 'TH', 'VN', 'IN')) AS a15,
         count(*) FILTER (WHERE subtitle_lang NOT IN ('en', 'ms', 'id', 'tl', 'th', 'vi', 'hi', 'ta')) AS a16
  FROM watch_events) s,
LATERAL (VALUES ('event_id', 'not_null', a1), ('event_id', 'unique', a2), ('user_id', 'not_null', a3),
  ('movie_id', 'not_null', a4), ('watch_started', 'not_null', a5), ('watch_minutes', 'not_null', a6),
  ('watch_minutes', 'min', a7), ('completed', 'not_null', a8), ('completed', 'allowed', a9),
  ('completed_status', 'not_null', a10), ('completed_status', 'allowed', a11), ('device', 'not_null', a12),
  ('device', 'allowed', a13), ('country', 'not_null', a14), ('country', 'allowed', a15),
  ('subtitle_lang', 'allowed', a16)) v(field, rule, violations)
"""


def contract_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes from version 1 to version 2 of the watch contract, breaking or not, with affected rows."""
    return change_impact(read_table(spark, base_dir, "watch_events"), WATCH_CONTRACT_V1, WATCH_CONTRACT_V2)


CONTRACT_CHANGE_IMPACT_SQL = """
SELECT 'completed_status' AS field, 'added_field' AS change, false AS breaking,
       count(*) FILTER (WHERE completed_status IS NULL OR completed_status NOT IN ('not_started', 'in_progress', 'completed')) AS affected_rows
FROM watch_events
UNION ALL
SELECT 'subtitle_lang', 'added_field', false,
       count(*) FILTER (WHERE subtitle_lang IS NOT NULL AND subtitle_lang NOT IN ('en', 'ms', 'id', 'tl', 'th', 'vi', 'hi', 'ta'))
FROM watch_events
"""

# The standard suite run on every delivery of watch events.
WATCH_EXPECTATIONS = [
    ("not_null", "event_id", {}),
    ("not_null", "user_id", {}),
    ("unique", "event_id", {}),
    ("in_set", "device", {"values": list(ALLOWED_DEVICES), "null_fails": True}),
    ("between", "watch_minutes", {"min": 1, "max": 300, "null_fails": False}),
    ("in_set", "country", {"values": list(ALLOWED_COUNTRIES), "null_fails": True}),
    ("ordered", "received_at", {"than": "watch_started"}),
    ("row_count", "*", {"min": 1}),
]


def watch_expectation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard expectation suite over watch events, one pass, one row per rule."""
    return expectation_results(read_table(spark, base_dir, "watch_events"), WATCH_EXPECTATIONS)


WATCH_EXPECTATION_SUITE_SQL = """
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE event_id IS NULL) AS e1, count(*) FILTER (WHERE user_id IS NULL) AS e2,
         count(event_id) - count(DISTINCT event_id) AS e3,
         count(*) FILTER (WHERE device IS NULL OR device NOT IN ('Mobile', 'TV', 'Tablet', 'Web')) AS e4,
         count(*) FILTER (WHERE watch_minutes NOT BETWEEN 1 AND 300) AS e5,
         count(*) FILTER (WHERE country IS NULL OR country NOT IN ('SG', 'MY', 'ID', 'PH', 'TH', 'VN', 'IN')) AS e6,
         count(*) FILTER (WHERE received_at < watch_started) AS e7,
         CASE WHEN count(*) < 1 THEN 1 ELSE 0 END AS e8
  FROM watch_events),
v AS (SELECT n, rule, column_name, CAST(u AS BIGINT) AS unexpected_count FROM a,
  LATERAL (VALUES ('not_null', 'event_id', e1), ('not_null', 'user_id', e2), ('unique', 'event_id', e3),
    ('in_set', 'device', e4), ('between', 'watch_minutes', e5), ('in_set', 'country', e6),
    ('ordered', 'received_at', e7), ('row_count', '*', e8)) t(rule, column_name, u))
SELECT rule, column_name, unexpected_count,
       CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * unexpected_count / n, 2) END AS unexpected_percent,
       unexpected_count = 0 AS passed
FROM v
"""


def readiness_gate(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Check the core tables, and load them unless a critical rule fails; warning rules only degrade the load.

    The checks are published at ``target``, and the staged core tables at ``target/core``. A blocked load writes nothing.
    """
    target = target or scratch_path(spark, "readiness")
    gate = publish(spark, target, {"gate": readiness_rules(spark, base_dir)})["gate"]
    if gate.where("decision = 'block'").isEmpty():
        users, events = stage_users(read_table(spark, base_dir, "users")), stage_watch_events(read_table(spark, base_dir, "watch_events"))
        publish(spark, f"{target}/core", {"users": users, "watch_events": events})
    return gate


def readiness_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule's result, and the decision that follows from all of them."""
    users = read_table(spark, base_dir, "users", ["user_id", "email", "plan"])
    movies = read_table(spark, base_dir, "movies", ["movie_id"])
    events = read_table(spark, base_dir, "watch_events", ["event_id", "user_id", "movie_id", "watch_minutes"])
    subs = read_table(spark, base_dir, "subscriptions", ["user_id"])
    uid = users.select("user_id").distinct()
    mid = movies.select("movie_id").distinct()
    u = users.agg(
        (F.count("user_id") - F.count_distinct("user_id")).cast("double").alias("users_id_unique"),
        F.coalesce(F.try_divide(F.count_if(F.col("email").isNotNull() & (F.trim("email") != "")), F.count(F.lit(1))).cast("double"), F.lit(0.0)).alias("users_email_filled"),
        F.coalesce(F.try_divide(F.count_if(F.col("plan").isNotNull()), F.count(F.lit(1))).cast("double"), F.lit(0.0)).alias("users_plan_filled"),
    )
    e = events.agg(
        F.count_if(F.col("event_id").isNull()).cast("double").alias("events_id_not_null"),
        F.coalesce(F.try_divide(F.count("watch_minutes"), F.count(F.lit(1))).cast("double"), F.lit(0.0)).alias("events_minutes_filled"),
    )
    user_refs = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    movie_refs = events.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    fk_u = user_refs.join(uid, "user_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("events_user_fk"))
    fk_m = movie_refs.join(mid, "movie_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("events_movie_fk"))
    sub_refs = subs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    fk_s = sub_refs.join(uid, "user_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("subscriptions_user_fk"))
    one = u.crossJoin(e).crossJoin(fk_u).crossJoin(fk_m).crossJoin(fk_s)
    rules = [
        ("users_id_unique", "critical", "zero"), ("events_id_not_null", "critical", "zero"),
        ("events_user_fk", "critical", "zero"), ("events_movie_fk", "critical", "zero"),
        ("subscriptions_user_fk", "critical", "zero"), ("users_email_filled", "warning", "share"),
        ("users_plan_filled", "warning", "share"), ("events_minutes_filled", "warning", "share"),
    ]
    entries = []
    for name, sev, kind in rules:
        ok = (F.col(name) == 0) if kind == "zero" else (F.col(name) > 0.95)
        entries.append(F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"), F.col(name).alias("observed"), ok.alias("passed")))
    rows = one.select(F.inline(F.array(*entries)))
    verdict = rows.agg(
        F.when(F.max(F.when((F.col("severity") == "critical") & ~F.col("passed"), 1).otherwise(0)) == 1, "block")
        .when(F.max(F.when(~F.col("passed"), 1).otherwise(0)) == 1, "degraded")
        .otherwise("ready").alias("decision")
    )
    return rows.crossJoin(verdict)


def ensure_ready(gate: DataFrame) -> None:
    """Stop a downstream load when the gate says block."""
    if gate.where(F.col("decision") == "block").limit(1).count():
        failed = [r["rule"] for r in gate.where(~F.col("passed") & (F.col("severity") == "critical")).collect()]
        raise RuntimeError(f"load blocked by {failed}")


READINESS_GATE_SQL = """
WITH r AS (
  SELECT 'users_id_unique' AS rule, 'critical' AS severity,
         CAST((SELECT count(user_id) - count(DISTINCT user_id) FROM users) AS DOUBLE) AS observed
  UNION ALL SELECT 'events_id_not_null', 'critical', CAST((SELECT count(*) FILTER (WHERE event_id IS NULL) FROM watch_events) AS DOUBLE)
  UNION ALL SELECT 'events_user_fk', 'critical', CAST((SELECT count(*) FROM watch_events w WHERE w.user_id IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = w.user_id)) AS DOUBLE)
  UNION ALL SELECT 'events_movie_fk', 'critical', CAST((SELECT count(*) FROM watch_events w WHERE w.movie_id IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = w.movie_id)) AS DOUBLE)
  UNION ALL SELECT 'subscriptions_user_fk', 'critical', CAST((SELECT count(*) FROM subscriptions s
                   WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)) AS DOUBLE)
  UNION ALL SELECT 'users_email_filled', 'warning', (SELECT coalesce(count(*) FILTER (WHERE email IS NOT NULL AND trim(email) <> '') / nullif(count(*), 0), 0.0) FROM users)
  UNION ALL SELECT 'users_plan_filled', 'warning', (SELECT coalesce(count(plan) / nullif(count(*), 0), 0.0) FROM users)
  UNION ALL SELECT 'events_minutes_filled', 'warning', (SELECT coalesce(count(watch_minutes) / nullif(count(*), 0), 0.0) FROM watch_events)),
p AS (SELECT *, CASE WHEN severity = 'critical' THEN observed = 0 ELSE observed > 0.95 END AS passed FROM r)
SELECT rule, severity, observed, passed,
       CASE WHEN bool_or(severity = 'critical' AND NOT passed) OVER () THEN 'block'
            WHEN bool_or(NOT passed) OVER () THEN 'degraded' ELSE 'ready' END AS decision
FROM p
"""

DRIFT_CATEGORY_COLUMNS = ["device", "country", "completed_status", "subtitle_lang"]


def drift_report(events: DataFrame, cut: str, threshold: float = 0.05) -> DataFrame:
    """Null-rate, category-set and value-range drift between rows received before and after ``cut``."""
    side = F.when(F.col("received_at") < F.lit(cut).cast("timestamp"), "base").otherwise("current")
    tagged = events.withColumn("_side", side)
    cols = [c for c in events.columns]
    stats = tagged.groupBy("_side").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(c).isNull().cast("double")).alias(f"null_{c}") for c in cols],
        F.min("watch_minutes").cast("double").alias("range_min"),
        F.max("watch_minutes").cast("double").alias("range_max"),
        F.avg("watch_minutes").alias("range_mean"),
    )
    b = stats.where(F.col("_side") == "base").drop("_side")
    c = stats.where(F.col("_side") == "current").drop("_side")
    sides = F.broadcast(b.select([F.col(x).alias(f"b_{x}") for x in b.columns])).crossJoin(
        F.broadcast(c.select([F.col(x).alias(f"c_{x}") for x in c.columns]))
    )
    anchor = tagged.sparkSession.range(1).select()
    joined = anchor.join(sides, how="left")
    rows = []
    for col in cols:
        bv, cv = F.round(F.col(f"b_null_{col}"), 4), F.round(F.col(f"c_null_{col}"), 4)
        rows.append(("null_rate", col, bv, cv, F.coalesce(F.abs(bv - cv) > threshold, F.lit(False))))
    bmin, cmin = F.col("b_range_min"), F.col("c_range_min")
    bmax, cmax = F.col("b_range_max"), F.col("c_range_max")
    rows.append(("range_min", "watch_minutes", bmin, cmin, F.coalesce(cmin < bmin, F.lit(False))))
    rows.append(("range_max", "watch_minutes", bmax, cmax, F.coalesce(cmax > bmax, F.lit(False))))
    rows.append(("range_mean", "watch_minutes", F.col("b_range_mean"), F.col("c_range_mean"), F.lit(False)))
    numeric = joined.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("check"), F.lit(col).alias("column_name"), F.lit(None).cast("string").alias("item"),
                        bv.cast("double").alias("base_value"), cv.cast("double").alias("current_value"), d.alias("drifted"),
                    )
                    for k, col, bv, cv, d in rows
                ]
            )
        )
    )
    values = tagged.select(
        "_side",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("item")) for c in DRIFT_CATEGORY_COLUMNS])).alias("_v"),
    ).select("_side", "_v.column_name", "_v.item").where(F.col("item").isNotNull()).distinct()
    per_value = values.groupBy("column_name", "item").agg(
        F.max((F.col("_side") == "base").cast("int")).alias("_in_b"), F.max((F.col("_side") == "current").cast("int")).alias("_in_c")
    )
    both_sides = stats.agg(F.count(F.lit(1)).alias("_sides"))
    cats = per_value.crossJoin(F.broadcast(both_sides)).where((F.col("_sides") == 2) & (F.col("_in_b") != F.col("_in_c"))).select(
        F.when(F.col("_in_c") == 1, "category_added").otherwise("category_removed").alias("check"),
        "column_name", "item",
        F.lit(None).cast("double").alias("base_value"), F.lit(None).cast("double").alias("current_value"),
        F.lit(True).alias("drifted"),
    )
    return numeric.unionByName(cats)


def watch_drift_report(spark: SparkSession, base_dir: str, cut: str = "2026-01-01 00:00:00") -> DataFrame:
    """Drift of watch events arriving after the cut date against those before it."""
    return drift_report(read_table(spark, base_dir, "watch_events"), cut)


def _drift_sql() -> str:
    cols = ["event_id", "user_id", "movie_id", "watch_started", "watch_minutes", "completed", "completed_status",
            "device", "country", "subtitle_lang", "received_at"]
    nulls = ",\n".join(f"avg(CAST({c} IS NULL AS DOUBLE)) AS n_{c}" for c in cols)
    null_rows = "\nUNION ALL ".join(
        f"SELECT 'null_rate', '{c}', NULL, round(b.n_{c}, 4), round(c.n_{c}, 4), "
        f"coalesce(abs(round(b.n_{c}, 4) - round(c.n_{c}, 4)) > 0.05, false) FROM one LEFT JOIN b ON true LEFT JOIN c ON true"
        for c in cols
    )
    cats = "\nUNION ALL ".join(f"SELECT side, '{c}' AS column_name, CAST({c} AS VARCHAR) AS item FROM t WHERE {c} IS NOT NULL" for c in DRIFT_CATEGORY_COLUMNS)
    return f"""
WITH t AS (SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'base' ELSE 'current' END AS side FROM watch_events),
s AS (SELECT side, {nulls}, CAST(min(watch_minutes) AS DOUBLE) AS rmin, CAST(max(watch_minutes) AS DOUBLE) AS rmax,
             avg(watch_minutes) AS rmean FROM t GROUP BY side),
b AS (SELECT * FROM s WHERE side = 'base'), c AS (SELECT * FROM s WHERE side = 'current'),
one AS (SELECT 1 AS x),
v AS (SELECT DISTINCT * FROM ({cats})),
pv AS (SELECT column_name, item, max(CAST(side = 'base' AS INT)) AS in_b, max(CAST(side = 'current' AS INT)) AS in_c FROM v GROUP BY 1, 2)
SELECT 'null_rate' AS "check", 'x' AS column_name, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS DOUBLE) AS base_value,
       CAST(NULL AS DOUBLE) AS current_value, false AS drifted WHERE false
UNION ALL {null_rows}
UNION ALL SELECT 'range_min', 'watch_minutes', NULL, b.rmin, c.rmin, coalesce(c.rmin < b.rmin, false) FROM one LEFT JOIN b ON true LEFT JOIN c ON true
UNION ALL SELECT 'range_max', 'watch_minutes', NULL, b.rmax, c.rmax, coalesce(c.rmax > b.rmax, false) FROM one LEFT JOIN b ON true LEFT JOIN c ON true
UNION ALL SELECT 'range_mean', 'watch_minutes', NULL, b.rmean, c.rmean, false FROM one LEFT JOIN b ON true LEFT JOIN c ON true
UNION ALL SELECT CASE WHEN in_c = 1 THEN 'category_added' ELSE 'category_removed' END, column_name, item, NULL, NULL, true
FROM pv WHERE in_b <> in_c AND (SELECT count(*) FROM s) = 2
"""


WATCH_DRIFT_REPORT_SQL = _drift_sql()

KS_COLUMNS = ["latency_ms", "embedding_ms", "retrieval_ms", "rerank_ms", "llm_ms", "top_chunk_score",
              "prompt_tokens", "completion_tokens", "cost_sgd"]


def ks_drift(df: DataFrame, columns: list[str], is_base, alpha: float = 0.05, share: float = 0.5) -> DataFrame:
    """Two-sample KS test per numeric column and a table verdict (drifted when at least ``share`` drift)."""
    long = df.select(
        is_base.alias("_b"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_x"),
    ).select("_b", "_x.column_name", "_x.v")
    stats = ks_statistic(long, ["column_name"], "v", F.col("_b"))
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    r = names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        "statistic",
    )
    empty = (F.col("n_base") == 0) | (F.col("n_current") == 0)
    r = r.withColumn("statistic", F.when(empty, F.lit(None).cast("double")).otherwise(F.col("statistic")))
    r = r.withColumn(
        "p_value",
        F.when(empty, F.lit(None).cast("double")).otherwise(
            ks_p_value(F.col("statistic"), F.col("n_base").cast("double"), F.col("n_current").cast("double"))
        ),
    ).withColumn("drifted", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    verdict = r.agg((F.sum(F.col("drifted").cast("int")) >= F.lit(share) * F.count(F.lit(1))).alias("table_drifted"))
    return r.crossJoin(F.broadcast(verdict))


def latency_drift_ks(spark: SparkSession, base_dir: str, base_version: str = "v1", current_version: str = "v2") -> DataFrame:
    """KS drift of every numeric assistant-request column between two prompt versions."""
    log = read_table(spark, base_dir, "assistant_log").where(F.col("prompt_version").isin(base_version, current_version))
    return ks_drift(log, KS_COLUMNS, F.col("prompt_version") == base_version)


PROFILE_NUMERIC = ("bigint", "int")
COUNTED_A_TASK = 250_000  # rows


def value_counts(df: DataFrame) -> DataFrame:
    """``column_name, number, text, n``: how many rows hold each value of each column, a missing one included.

    Integers stand in ``number``, values of other types in ``text``.
    """
    values = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col(f.name) if f.dataType.simpleString() in PROFILE_NUMERIC else F.lit(None)).cast("long").alias("number"),
            (F.lit(None) if f.dataType.simpleString() in PROFILE_NUMERIC else F.col(f.name)).cast("string").alias("text"),
        )
        for f in df.schema.fields
    ]
    return df.select(F.explode(F.array(*values)).alias("v")).groupBy("v.column_name", "v.number", "v.text").agg(F.count("*").alias("n"))


def profile_table(df: DataFrame, path: str) -> DataFrame:
    """Per column: type, missing values, distinct values, and for integer columns the moments and quartiles.

    The table is read once. How often each value occurs is written to the new folder ``path``, and all figures come from there.
    """
    spark = df.sparkSession
    # A compressed file may hold many millions of rows, and a task counts all their values in memory. Copies of a row stay
    # together. Up to 200 parts are written without sorting.
    tasks = min(df.count() // COUNTED_A_TASK, 200)
    value_counts(df.repartition(tasks, F.xxhash64(*df.columns)) if tasks > 1 else df).write.parquet(path)
    counts = spark.read.parquet(path)
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    number, n = F.col("number").cast("double"), F.when(F.col("number").isNotNull(), F.col("n"))
    held = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("null_count"), F.count_if(known).alias("distinct_count"),
        F.sum(n).alias("numbers"), F.try_divide(F.sum(number * n), F.sum(n)).alias("mean"), F.min(number).alias("min"), F.max(number).alias("max"),
    )
    numbers = counts.where("number IS NOT NULL")
    spread = numbers.join(F.broadcast(held), "column_name").groupBy("column_name").agg(
        F.sqrt(F.try_divide(F.sum(F.col("n") * (number - F.col("mean")) ** 2), F.max("numbers") - 1)).alias("stddev")
    )
    quartiles = exact_quantiles(numbers, ["column_name"], "number", [0.25, 0.5, 0.75], copies="n")
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string")
    joined = types.join(held, "column_name", "left").join(spread, "column_name", "left").join(quartiles, "column_name", "left")
    share = F.round(F.try_divide(F.col("null_count").cast("decimal(38,12)"), F.col("rows")), 4).cast("double")
    return joined.fillna(0, ["null_count", "distinct_count"]).withColumn("null_share", F.coalesce(share, F.lit(0.0))).select(
        "column_name", "data_type", "null_count", "null_share", "distinct_count", "mean", "stddev", "min",
        F.col("q_0_25").alias("q1"), F.col("q_0_5").alias("median"), F.col("q_0_75").alias("q3"), "max",
        (F.col("null_share") > 0.05).alias("flag_missing"),
        F.coalesce((F.col("mean") > 0) & (F.col("max") > 10 * F.col("mean")), F.lit(False)).alias("flag_extreme"),
    )


def profile_watch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the watch events table."""
    return profile_table(read_table(spark, base_dir, "watch_events"), scratch_path(spark, "watch-profile"))


def _profile_sql() -> str:
    cols = [("event_id", "bigint"), ("user_id", "bigint"), ("movie_id", "bigint"), ("watch_started", "timestamp"),
            ("watch_minutes", "int"), ("completed", "boolean"), ("completed_status", "string"), ("device", "string"),
            ("country", "string"), ("subtitle_lang", "string"), ("received_at", "timestamp")]
    parts = []
    for c, t in cols:
        if t in PROFILE_NUMERIC:
            stats = (f"avg({c}), stddev_samp({c}), CAST(min({c}) AS DOUBLE), quantile_cont({c}, 0.25), "
                     f"quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), CAST(max({c}) AS DOUBLE)")
        else:
            stats = ", ".join(["CAST(NULL AS DOUBLE)"] * 7)
        parts.append(
            f"SELECT '{c}', '{t}', count(*) - count({c}), round((count(*) - count({c})) / count(*), 4), "
            f"count(DISTINCT {c}), {stats} FROM watch_events"
        )
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH p(column_name, data_type, null_count, null_share, distinct_count, mean, stddev, min, q1, median, q3, max) AS (
{body})
SELECT column_name, data_type, null_count, null_share, distinct_count, mean, stddev, min, q1, median, q3, max,
       null_share > 0.05 AS flag_missing, coalesce(mean > 0 AND max > 10 * mean, false) AS flag_extreme
FROM p
"""


PROFILE_WATCH_EVENTS_SQL = _profile_sql()


def _ks_sql() -> str:
    cols = ", ".join(f"('{c}', CAST({c} AS DOUBLE))" for c in KS_COLUMNS)
    return f"""
WITH l AS (SELECT prompt_version = 'v1' AS b, x.column_name, x.v
           FROM assistant_log, LATERAL (VALUES {cols}) x(column_name, v)
           WHERE prompt_version IN ('v1', 'v2') AND x.v IS NOT NULL),
g AS (SELECT column_name, v, count(*) FILTER (WHERE b) AS na, count(*) FILTER (WHERE NOT b) AS nc FROM l GROUP BY 1, 2),
c AS (SELECT column_name, sum(na) OVER w AS ca, sum(nc) OVER w AS cc,
             sum(na) OVER (PARTITION BY column_name) AS ta, sum(nc) OVER (PARTITION BY column_name) AS tc
      FROM g WINDOW w AS (PARTITION BY column_name ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT column_name, max(ta) AS n_base, max(tc) AS n_current,
             CASE WHEN max(ta) > 0 AND max(tc) > 0 THEN max(abs(ca / ta - cc / tc)) END AS statistic FROM c GROUP BY 1),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in KS_COLUMNS)}) t(column_name)),
s AS (SELECT n.column_name, CAST(coalesce(d.n_base, 0) AS BIGINT) AS n_base, CAST(coalesce(d.n_current, 0) AS BIGINT) AS n_current,
             d.statistic, d.statistic * sqrt(d.n_base * d.n_current / (d.n_base + d.n_current)) AS lam
      FROM names n LEFT JOIN d USING (column_name)),
p AS (SELECT column_name, n_base, n_current, statistic,
             CASE WHEN statistic IS NULL THEN NULL
                  ELSE least(greatest(
                    CASE WHEN lam <= 0 THEN 1.0
                         WHEN lam < 1.0 THEN 1.0 - sqrt(2 * pi()) / lam *
                              (SELECT sum(exp(-((2 * j - 1) ^ 2) * pi() ^ 2 / (8 * lam * lam))) FROM range(1, 21) r(j))
                         ELSE 2.0 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * j * j * lam * lam)) FROM range(1, 101) r(j))
                    END, 0.0), 1.0) END AS p_value
      FROM s)
SELECT column_name, n_base, n_current, statistic, p_value, coalesce(p_value < 0.05, false) AS drifted,
       sum(CAST(coalesce(p_value < 0.05, false) AS INT)) OVER () >= 0.5 * count(*) OVER () AS table_drifted
FROM p
"""


LATENCY_DRIFT_KS_SQL = _ks_sql()
