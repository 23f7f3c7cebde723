"""Ingestion jobs: daily gated loads, load health, billing sync, order export, legacy CRM migration,
change-log replay, upserts, incremental extraction, exchange rates and partitioned exports."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.labels import (
    ALLOWED_COUNTRIES,
    ALLOWED_CURRENCIES,
    ALLOWED_DEVICES,
    capitalised,
    currency_code,
    session_bucket,
    utc_date,
)
from marquee.operators.loads import (
    after_mark,
    apply_changes,
    merge_latest,
    next_mark,
    split_by_reason,
)
from marquee.operators.ranking import latest_per_key
from marquee.plans.warehouse import STAGING_WATCH_EVENTS_SQL, WATCH_COLUMNS, redelivery_order, stage_watch_events
from marquee.session import checkpoint_root, scratch_path
from marquee.sources.tables import has_rows_at, read_table
from marquee.sources.versions import all_versions, publish, published, versions

# --------------------------------------------------------------------------- daily gated load

DAILY_CHECKS = [
    "event_id_not_null", "event_id_unique", "user_id_not_null", "watch_minutes_range",
    "device_allowed", "country_allowed",
]


def daily_check_report(events: DataFrame) -> DataFrame:
    """Per UTC day of ``watch_started``: failing rows of each quality gate and whether the day passed.

    All gates are evaluated in one aggregation over the day's rows.
    """
    m = F.col("watch_minutes")
    g = (
        events.where(F.col("watch_started").isNotNull())
        .groupBy(utc_date("watch_started").alias("load_date"))
        .agg(
            F.count_if(F.col("event_id").isNull()).alias("event_id_not_null"),
            (F.count("event_id") - F.count_distinct("event_id")).alias("event_id_unique"),
            F.count_if(F.col("user_id").isNull()).alias("user_id_not_null"),
            F.count_if(m.isNull() | ~m.between(1, 300)).alias("watch_minutes_range"),
            F.count_if(~F.coalesce(F.col("device").isin(*ALLOWED_DEVICES), F.lit(False))).alias("device_allowed"),
            F.count_if(~F.coalesce(F.col("country").isin(*ALLOWED_COUNTRIES), F.lit(False))).alias("country_allowed"),
        )
    )
    passed = F.lit(True)
    for c in DAILY_CHECKS:
        passed = passed & (F.col(c) == 0)
    return g.withColumn("day_passed", passed).select(
        "load_date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("failing_rows")) for c in DAILY_CHECKS])),
        "day_passed",
    )


def daily_watch_ingest(spark: SparkSession, base_dir: str, target: str | None = None, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Daily load of watch events: load the days that pass all checks into ``target``, and return the checks of each day."""
    return run_daily_load(read_table(spark, base_dir, "watch_events"), target or scratch_path(spark, "daily-watch"), days)


def run_daily_load(events: DataFrame, target: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Gate and load days of viewing, all or those in ``days``; return the run's report, which names failed checks.

    Each passing day's rows are written with ``session_bucket``, partitioned by ``load_date``, and take the place of what an
    earlier run has loaded for the day; ``loaded_days`` reads them. A failing day changes nothing. A day without rows
    passes and is empty from then on. Running a day again leaves the table as one run would.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    scoped = events.withColumn("load_date", utc_date("watch_started")).where("load_date is not null")
    if days is not None:
        scoped = scoped.where(F.col("load_date").isin(*days))
    report = daily_check_report(scoped.drop("load_date")).checkpoint()
    passing = report.where("day_passed").select("load_date").distinct()
    rows = scoped.join(F.broadcast(passing), "load_date", "left_semi").withColumn("session_bucket", session_bucket("watch_minutes"))
    done = {r["load_date"] for r in passing.collect()}  # one row a day
    if days is not None:
        done |= set(days) - {r["load_date"] for r in report.select("load_date").distinct().collect()}
    if done:
        folder = f"{target}/days/{uuid.uuid4().hex[:12]}"
        rows.repartition("load_date").write.partitionBy("load_date").parquet(folder)
        log = [(day, folder) for day in sorted(done)]
        spark.createDataFrame(log, "load_date date, folder string").withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{target}/log")
    errors = report.where("failing_rows > 0").select("load_date", "check", "failing_rows")
    errors.write.parquet(f"{target}/errors/{uuid.uuid4().hex[:12]}")
    return report


def loaded_days(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of all loaded days, each as its latest run left it; None before the first load."""
    if not has_rows_at(spark, f"{target}/log"):
        return None
    latest = latest_per_key(spark.read.parquet(f"{target}/log"), ["load_date"], [F.desc("loaded_at")]).collect()  # one row a day
    tables = None
    for folder in sorted({r["folder"] for r in latest}):
        if has_rows_at(spark, f"{folder}/load_date=*"):
            rows = spark.read.parquet(folder).where(F.col("load_date").isin(*[r["load_date"] for r in latest if r["folder"] == folder]))
            tables = rows if tables is None else tables.unionByName(rows)
    return tables


DAILY_WATCH_INGEST_SQL = """
WITH d AS (
  SELECT CAST(watch_started AT TIME ZONE 'UTC' AS DATE) AS load_date,
         count(*) FILTER (WHERE event_id IS NULL) AS event_id_not_null,
         count(event_id) - count(DISTINCT event_id) AS event_id_unique,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id_not_null,
         count(*) FILTER (WHERE watch_minutes IS NULL OR watch_minutes NOT BETWEEN 1 AND 300) AS watch_minutes_range,
         count(*) FILTER (WHERE device IS NULL OR device NOT IN ('Mobile','TV','Tablet','Web')) AS device_allowed,
         count(*) FILTER (WHERE country IS NULL OR country NOT IN ('SG','MY','ID','PH','TH','VN','IN')) AS country_allowed
  FROM watch_events WHERE watch_started IS NOT NULL GROUP BY 1),
u AS (
  UNPIVOT d ON event_id_not_null, event_id_unique, user_id_not_null, watch_minutes_range, device_allowed, country_allowed
  INTO NAME "check" VALUE failing_rows)
SELECT load_date, "check", CAST(failing_rows AS BIGINT) AS failing_rows,
       bool_and(failing_rows = 0) OVER (PARTITION BY load_date) AS day_passed
FROM u
"""

# --------------------------------------------------------------------------- load health


def load_health(events: DataFrame, history: int = 7, z_limit: float = 2.0) -> DataFrame:
    """Per load day: row count against the previous ``history`` calendar days, z-score, anomaly and severity.

    The window runs over one row per calendar day (an aggregate whose size is the number of days),
    so it is cheap whatever the volume.
    """
    counts = (
        events.where(F.col("watch_started").isNotNull())
        .groupBy(utc_date("watch_started").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("loaded_rows"))
    )
    spine = counts.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("load_date")
    )
    daily = spine.join(counts, "load_date", "left").select(
        "load_date", F.coalesce("loaded_rows", F.lit(0).cast("long")).alias("n"), F.col("loaded_rows").isNotNull().alias("present")
    )
    w = Window.orderBy("load_date").rowsBetween(-history, -1)
    stats = daily.select(
        "load_date", "n", "present",
        F.count(F.lit(1)).over(w).alias("h_n"),
        F.avg("n").over(w).alias("h_mean"),
        F.stddev_samp("n").over(w).alias("h_sd"),
    )
    z = F.when((F.col("h_n") < 2) | F.col("h_sd").isNull() | (F.col("h_sd") == 0), F.lit(0.0)).otherwise(
        (F.col("n") - F.col("h_mean")) / F.col("h_sd")
    )
    out = stats.where("present").select(
        "load_date",
        F.col("n").alias("loaded_rows"),
        F.when(F.col("h_n") == 0, F.col("n").cast("double")).otherwise(F.round(F.col("h_mean"), 1)).alias("history_mean"),
        z.alias("_z"),
    )
    anomaly = F.abs(F.col("_z")) > z_limit
    return out.select(
        "load_date", "loaded_rows", "history_mean",
        F.round(F.col("_z"), 2).alias("z_score"),
        anomaly.alias("volume_anomaly"),
        F.when(anomaly & (F.col("_z") < -10), "P1").when(anomaly, "P2").otherwise("P3").alias("severity"),
    )


def watch_load_health(spark: SparkSession, base_dir: str, target: str | None = None, fail_on_p1: bool = False) -> DataFrame:
    """Per load day, the day's volume against the seven days before it, graded P1, P2 or P3.

    The grades and an alert for each P1 or P2 day are published at ``target``. Scheduled runs set ``fail_on_p1``: the job
    then ends with an error if a day is graded P1, after the alerts are out.
    """
    checkpoint_root(spark)
    health = load_health(read_table(spark, base_dir, "watch_events", ["watch_started"]))
    health = health.checkpoint()
    publish(spark, target or scratch_path(spark, "load-health"), {"health": health, "alerts": load_alerts(health)})
    if fail_on_p1:
        assert_no_p1(health)
    return health


def load_alerts(health: DataFrame) -> DataFrame:
    """Alert records for P1 and P2 days."""
    return health.where(F.col("severity").isin("P1", "P2")).select(
        "load_date", "severity", "loaded_rows", "history_mean", "z_score"
    )


def assert_no_p1(health: DataFrame) -> None:
    """Fail the run when any day is graded P1."""
    bad = health.where(F.col("severity") == "P1").select("load_date").orderBy("load_date").collect()
    if bad:
        raise RuntimeError(f"P1 volume anomaly on {[r[0].isoformat() for r in bad]}")


WATCH_LOAD_HEALTH_SQL = """
WITH c AS (SELECT CAST(watch_started AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS loaded_rows
           FROM watch_events WHERE watch_started IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(g AS DATE) AS load_date FROM (SELECT min(load_date) lo, max(load_date) hi FROM c) b,
      generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
d AS (SELECT s.load_date, coalesce(c.loaded_rows, 0) AS n, c.loaded_rows IS NOT NULL AS present
      FROM s LEFT JOIN c USING (load_date)),
w AS (SELECT *, count(*) OVER h AS h_n, avg(n) OVER h AS h_mean, stddev_samp(n) OVER h AS h_sd
      FROM d WINDOW h AS (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
z AS (SELECT load_date, n AS loaded_rows,
             CASE WHEN h_n = 0 THEN CAST(n AS DOUBLE) ELSE round(h_mean, 1) END AS history_mean,
             CASE WHEN h_n < 2 OR h_sd IS NULL OR h_sd = 0 THEN 0.0 ELSE (n - h_mean) / h_sd END AS z
      FROM w WHERE present)
SELECT load_date, loaded_rows, history_mean, round(z, 2) AS z_score, abs(z) > 2 AS volume_anomaly,
       CASE WHEN abs(z) > 2 AND z < -10 THEN 'P1' WHEN abs(z) > 2 THEN 'P2' ELSE 'P3' END AS severity
FROM z
"""

# --------------------------------------------------------------------------- billing sync

BILLING_EVENT_TYPES = ("UPGRADE", "DOWNGRADE", "CANCEL", "REACTIVATE")
BILLING_COLUMNS = ["event_id", "user_id", "event_type", "old_plan", "new_plan", "occurred_at"]


def valid_billing(events: DataFrame) -> Column:
    return (
        F.col("event_id").isNotNull()
        & (F.col("event_id") != "")
        & F.col("user_id").isNotNull()
        & (F.col("user_id") != 0)
        & F.col("event_type").isin(*BILLING_EVENT_TYPES)
    )


def first_occurrences(events: DataFrame) -> DataFrame:
    """Valid plan-change events, one row per event id: its earliest occurrence."""
    order = [F.col("occurred_at").asc(), *[F.col(c).asc_nulls_last() for c in ["user_id", "event_type", "old_plan", "new_plan"]]]
    return latest_per_key(events.where(valid_billing(events)), ["event_id"], order).select(*BILLING_COLUMNS)


def sync_batch(events: DataFrame, loaded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows to load (valid, first occurrence, id not loaded before) and the run's counts."""
    to_load = first_occurrences(events)
    if loaded is not None:
        to_load = to_load.join(loaded.select("event_id").distinct(), "event_id", "left_anti")
    ok = valid_billing(events)
    totals = events.agg(F.count(F.lit(1)).alias("extracted"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("invalid"))
    n_loaded = to_load.agg(F.count(F.lit(1)).alias("loaded"))
    counts = totals.crossJoin(n_loaded).withColumn(
        "skipped", F.col("extracted") - F.col("invalid") - F.col("loaded")
    )
    return to_load, counts


def subscription_sync(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Sync the billing feed into the table at ``target`` and return all events loaded so far."""
    target = target or scratch_path(spark, "billing-events")
    run_subscription_sync(read_table(spark, base_dir, "billing_events"), target)
    return all_versions(spark, target, "events")


def run_subscription_sync(events: DataFrame, target: str) -> dict:
    """Add new valid events to the table at ``target`` and report the counts, which are kept with the version.

    The table itself is the set of loaded ids, so a rerun (or a rerun after a stop) loads nothing twice.
    """
    spark = events.sparkSession
    rows, counts = sync_batch(events, all_versions(spark, target, "events"))
    result = counts.first().asDict()
    publish(spark, target, {"events": rows}, result)
    return result


SUBSCRIPTION_SYNC_SQL = """
SELECT event_id, user_id, event_type, old_plan, new_plan, occurred_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY occurred_at, user_id NULLS LAST, event_type NULLS LAST,
                                old_plan NULLS LAST, new_plan NULLS LAST) AS rn
  FROM billing_events
  WHERE event_id IS NOT NULL AND event_id <> '' AND user_id IS NOT NULL AND user_id <> 0
    AND event_type IN ('UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE'))
WHERE rn = 1
"""

# --------------------------------------------------------------------------- order export

ORDER_PLANS = ("Free", "Basic", "Premium")
_WHOLE = r"^\s*([+-]?\d+)\s*$"
_DECIMAL = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"


def _order_checks() -> list[tuple[str, Column]]:
    oid = F.regexp_extract(F.col("order_id"), _WHOLE, 1)
    uid = F.regexp_extract(F.col("user_id"), _WHOLE, 1)
    amount = F.regexp_extract(F.col("amount_local"), _DECIMAL, 1)
    ids_ok = (oid != "") & (uid != "") & oid.try_cast("bigint").isNotNull() & uid.try_cast("bigint").isNotNull()
    return [
        ("bad_ids", ~ids_ok),
        ("unknown_plan", ~F.coalesce(F.trim("plan").isin(*ORDER_PLANS), F.lit(False))),
        ("unknown_currency", ~F.coalesce(currency_code("currency").isin(*ALLOWED_CURRENCIES), F.lit(False))),
        ("bad_amount", (amount == "") | amount.try_cast("double").isNull()),
        ("negative_amount", amount.try_cast("double") < 0),
    ]


def split_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed clean orders and raw rejected rows with their first failing reason."""
    clean, rejected = split_by_reason(raw, _order_checks())
    d = F.trim("order_date")
    typed = clean.select(
        F.regexp_extract("order_id", _WHOLE, 1).cast("bigint").alias("order_id"),
        F.regexp_extract("user_id", _WHOLE, 1).cast("bigint").alias("user_id"),
        F.trim("plan").alias("plan"),
        currency_code("currency").alias("currency"),
        F.regexp_extract("amount_local", _DECIMAL, 1).cast("double").alias("amount_local"),
        F.coalesce(F.try_to_date(d, "yyyy-MM-dd"), F.try_to_date(d, "dd/MM/yyyy")).alias("order_date"),
    )
    return typed, rejected


def order_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the order export: typed orders and rejected rows are published at ``target`` with their counts."""
    target = target or scratch_path(spark, "orders")
    clean, rejected = split_orders(read_table(spark, base_dir, "raw_orders"))
    return publish(spark, target, {"orders": clean, "rejected": rejected}, {"loaded": clean.count(), "rejected": rejected.count()})["orders"]


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected side of the order export load, raw values and first failing reason."""
    return split_orders(read_table(spark, base_dir, "raw_orders"))[1]


_ORDER_REASON_SQL = r"""
CASE
  WHEN regexp_extract(order_id, '^\s*([+-]?\d+)\s*$', 1) = '' OR regexp_extract(user_id, '^\s*([+-]?\d+)\s*$', 1) = ''
    OR TRY_CAST(regexp_extract(order_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) IS NULL
    OR TRY_CAST(regexp_extract(user_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) IS NULL THEN 'bad_ids'
  WHEN plan IS NULL OR trim(plan) NOT IN ('Free', 'Basic', 'Premium') THEN 'unknown_plan'
  WHEN currency IS NULL OR upper(trim(currency)) NOT IN ('SGD','MYR','IDR','PHP','THB','VND','INR') THEN 'unknown_currency'
  WHEN regexp_extract(amount_local, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$', 1) = '' THEN 'bad_amount'
  WHEN CAST(regexp_extract(amount_local, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE) < 0 THEN 'negative_amount'
END
"""

ORDER_LOAD_SQL = rf"""
SELECT CAST(regexp_extract(order_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS order_id,
       CAST(regexp_extract(user_id, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS user_id,
       trim(plan) AS plan, upper(trim(currency)) AS currency,
       CAST(regexp_extract(amount_local, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE) AS amount_local,
       CAST(coalesce(try_strptime(trim(order_date), '%Y-%m-%d'), try_strptime(trim(order_date), '%d/%m/%Y')) AS DATE) AS order_date
FROM raw_orders WHERE ({_ORDER_REASON_SQL}) IS NULL
"""

ORDER_REJECTS_SQL = f"""
SELECT * FROM (SELECT order_id, user_id, plan, currency, amount_local, order_date, {_ORDER_REASON_SQL} AS reason FROM raw_orders)
WHERE reason IS NOT NULL
"""

# --------------------------------------------------------------------------- legacy CRM migration

_PLAN_WORD = r"(?i)\b(premium|basic|free)\b"
_AMOUNT_INR = r"\b(\d{2,5})\s*(?:INR|inr)"
_DMY = r"\b(\d{2}/\d{2}/\d{4})\b"
_YMD = r"\b(\d{4}-\d{2}-\d{2})\b"
_MON = r"\b((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{1,2} \d{4})\b"


def _clean_text(c: str) -> Column:
    """Trim and collapse white-space runs to one space; NULL becomes empty."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"\s+", " "))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def structure_legacy(raw: DataFrame) -> DataFrame:
    """Normalise names and emails and recover plan, amount and signing date from free-text notes."""
    notes = _clean_text("notes")
    plan = _nonempty(F.regexp_extract(notes, _PLAN_WORD, 1))
    amount = _nonempty(F.regexp_extract(notes, _AMOUNT_INR, 1)).cast("int")
    dmy = F.try_to_date(_nonempty(F.regexp_extract(notes, _DMY, 1)), "dd/MM/yyyy")
    ymd = F.try_to_date(_nonempty(F.regexp_extract(notes, _YMD, 1)), "yyyy-MM-dd")
    mon = F.try_to_date(_nonempty(F.regexp_extract(notes, _MON, 1)), "MMM d yyyy")
    df = raw.select(
        F.col("id").alias("source_id"),
        F.initcap(_clean_text("name")).alias("name"),
        F.lower(_clean_text("email")).alias("email"),
        capitalised(plan).alias("plan"),
        amount.alias("amount_inr"),
        F.coalesce(dmy, ymd, mon).alias("signed_date"),
        notes.alias("notes"),
    )
    completeness = (
        F.col("plan").isNotNull().cast("int") + F.col("amount_inr").isNotNull().cast("int")
        + F.col("signed_date").isNotNull().cast("int")
    )
    bad_email = (F.col("email") == "") | ~F.col("email").contains("@")
    return df.withColumn("completeness", completeness).withColumn(
        "quarantine_reason",
        F.when(bad_email, "unusable_email").when(F.col("completeness") == 0, "nothing_recovered"),
    )


def migrate_legacy(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final records (one per email), quarantined rows with reason, and all structured rows."""
    s = structure_legacy(raw)
    structured = s.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    final = latest_per_key(structured, ["email"], [F.col("completeness").desc(), F.col("source_id").asc()])
    cols = ["email", "source_id", "name", "plan", "amount_inr", "signed_date", "notes", "completeness"]
    return final.select(*cols), s.where(F.col("quarantine_reason").isNotNull()), structured


def legacy_migration(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Migrate the legacy CRM: one record per email, with quarantined rows and a word index of the notes beside them."""
    checkpoint_root(spark)
    final, quarantined, _ = migrate_legacy(read_table(spark, base_dir, "legacy_customers"))
    final = final.checkpoint()
    tables = {"customers": final, "quarantined": quarantined, "word_index": word_index(final)}
    return publish(spark, target or scratch_path(spark, "legacy-customers"), tables)["customers"]


def migration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit counts of the legacy migration: ingested = final + duplicates removed + quarantined."""
    s = structure_legacy(read_table(spark, base_dir, "legacy_customers"))
    g = s.agg(
        F.count(F.lit(1)).alias("ingested"),
        F.count_if(F.col("quarantine_reason").isNull()).alias("structured"),
        F.count_if(F.col("quarantine_reason").isNotNull()).alias("quarantined"),
        F.count_distinct(F.when(F.col("quarantine_reason").isNull(), F.col("email"))).alias("final_records"),
    )
    return g.select(
        "ingested", "structured", "quarantined",
        (F.col("structured") - F.col("final_records")).alias("duplicates_removed"), "final_records",
    )


def word_index(final: DataFrame) -> DataFrame:
    """Postings of the final records' notes, for word search over migrated customers."""
    words = F.filter(
        F.split(F.lower(F.col("notes")), r"\s+"),
        lambda w: F.length(w) > 2,
    )
    return final.select("email", F.explode(F.array_distinct(words)).alias("word"))


_LEGACY_STRUCTURED_SQL = r"""
WITH c AS (
  SELECT id, trim(regexp_replace(coalesce(name, ''), '\s+', ' ', 'g')) AS cname,
         lower(trim(regexp_replace(coalesce(email, ''), '\s+', ' ', 'g'))) AS email,
         trim(regexp_replace(coalesce(notes, ''), '\s+', ' ', 'g')) AS notes
  FROM legacy_customers),
x AS (
  SELECT id, cname, email, notes,
         nullif(regexp_extract(notes, '(?i)\b(premium|basic|free)\b', 1), '') AS p,
         CAST(nullif(regexp_extract(notes, '\b(\d{2,5})\s*(?:INR|inr)', 1), '') AS INTEGER) AS amount_inr,
         coalesce(CAST(try_strptime(nullif(regexp_extract(notes, '\b(\d{2}/\d{2}/\d{4})\b', 1), ''), '%d/%m/%Y') AS DATE),
                  CAST(try_strptime(nullif(regexp_extract(notes, '\b(\d{4}-\d{2}-\d{2})\b', 1), ''), '%Y-%m-%d') AS DATE),
                  CAST(try_strptime(nullif(regexp_extract(notes, '\b((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{1,2} \d{4})\b', 1), ''), '%b %d %Y') AS DATE)) AS signed_date
  FROM c),
s AS (
  SELECT email, id AS source_id,
         array_to_string(list_transform(string_split(cname, ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS name,
         upper(substr(p, 1, 1)) || lower(substr(p, 2)) AS plan, amount_inr, signed_date, notes,
         CAST((p IS NOT NULL)::INT + (amount_inr IS NOT NULL)::INT + (signed_date IS NOT NULL)::INT AS INTEGER) AS completeness
  FROM x)
"""

LEGACY_MIGRATION_SQL = _LEGACY_STRUCTURED_SQL + """
SELECT email, source_id, name, plan, amount_inr, signed_date, notes, completeness FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY completeness DESC, source_id) AS rn
  FROM s WHERE email <> '' AND contains(email, '@') AND completeness > 0)
WHERE rn = 1
"""

MIGRATION_REPORT_SQL = _LEGACY_STRUCTURED_SQL + """
, t AS (SELECT *, email <> '' AND contains(email, '@') AND completeness > 0 AS ok FROM s)
SELECT count(*) AS ingested, count(*) FILTER (WHERE ok) AS structured, count(*) FILTER (WHERE NOT ok) AS quarantined,
       count(*) FILTER (WHERE ok) - count(DISTINCT email) FILTER (WHERE ok) AS duplicates_removed,
       count(DISTINCT email) FILTER (WHERE ok) AS final_records
FROM t
"""

# --------------------------------------------------------------------------- order change log

ORDER_FIELDS = ["user_id", "plan", "currency", "amount_local", "status"]


def order_cdc_apply(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Bring the orders table at ``target`` up to date with the change log and return it."""
    return run_order_changes(read_table(spark, base_dir, "order_changes"), target or scratch_path(spark, "current-orders"))


def run_order_changes(changes: DataFrame, target: str) -> DataFrame:
    """Apply the changes after the last applied ``seq`` to the newest orders and publish the result.

    Changes with an unknown op are published beside it as ``quarantined``. A run that stops before the end leaves the old
    orders and their ``seq`` in force, so the next one applies the same changes again.
    """
    spark = changes.sparkSession
    done = versions(spark, target)
    mark = done[-1]["last_seq"] if done else None
    new = after_mark(changes, "seq", mark)
    orders = apply_changes(new, "order_id", ORDER_FIELDS, published(spark, target, "orders"))
    return publish(spark, target, {"orders": orders, "quarantined": quarantined_changes(new)}, {"last_seq": next_mark(new, "seq", mark)})["orders"]


def quarantined_changes(changes: DataFrame) -> DataFrame:
    """Changes whose op is not insert, update or delete; they are never applied."""
    return changes.where(~F.col("op").isin("insert", "update", "delete"))


ORDER_CDC_APPLY_SQL = """
WITH v AS (SELECT * FROM order_changes WHERE op IN ('insert', 'update', 'delete')),
b AS (SELECT *, max(CASE WHEN op IN ('insert', 'delete') THEN seq END) OVER (PARTITION BY order_id) AS base FROM v),
a AS (SELECT *, op = 'update' AND (base IS NULL OR seq > base) AS after FROM b),
g AS (
  SELECT order_id,
         max(op) FILTER (WHERE seq = base) AS base_op,
         max(seq) FILTER (WHERE after) AS last_update,
         max(seq) AS last_seq,
         arg_max_null(data, seq) FILTER (WHERE seq = base) AS base_data,
         max(seq) FILTER (WHERE after AND list_contains(changed, 'user_id')) AS s_user_id,
         arg_max_null(data.user_id, seq) FILTER (WHERE after AND list_contains(changed, 'user_id')) AS v_user_id,
         max(seq) FILTER (WHERE after AND list_contains(changed, 'plan')) AS s_plan,
         arg_max_null(data.plan, seq) FILTER (WHERE after AND list_contains(changed, 'plan')) AS v_plan,
         max(seq) FILTER (WHERE after AND list_contains(changed, 'currency')) AS s_currency,
         arg_max_null(data.currency, seq) FILTER (WHERE after AND list_contains(changed, 'currency')) AS v_currency,
         max(seq) FILTER (WHERE after AND list_contains(changed, 'amount_local')) AS s_amount,
         arg_max_null(data.amount_local, seq) FILTER (WHERE after AND list_contains(changed, 'amount_local')) AS v_amount,
         max(seq) FILTER (WHERE after AND list_contains(changed, 'status')) AS s_status,
         arg_max_null(data.status, seq) FILTER (WHERE after AND list_contains(changed, 'status')) AS v_status
  FROM a GROUP BY order_id)
SELECT order_id,
       CASE WHEN s_user_id IS NOT NULL THEN v_user_id WHEN base_op = 'insert' THEN base_data.user_id END AS user_id,
       CASE WHEN s_plan IS NOT NULL THEN v_plan WHEN base_op = 'insert' THEN base_data.plan END AS plan,
       CASE WHEN s_currency IS NOT NULL THEN v_currency WHEN base_op = 'insert' THEN base_data.currency END AS currency,
       CASE WHEN s_amount IS NOT NULL THEN v_amount WHEN base_op = 'insert' THEN base_data.amount_local END AS amount_local,
       CASE WHEN s_status IS NOT NULL THEN v_status WHEN base_op = 'insert' THEN base_data.status END AS status,
       last_seq
FROM g WHERE base_op = 'insert' OR last_update IS NOT NULL
"""

# --------------------------------------------------------------------------- watch upsert and incremental load


def watch_event_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge all delivered watch events into the table at ``target``, keyed by event id, the latest arrival winning."""
    return run_upsert(read_table(spark, base_dir, "watch_events"), target or scratch_path(spark, "merged-events"))


def run_upsert(batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch into the newest version at ``target`` and publish the next; the same batch again changes nothing."""
    spark = batch.sparkSession
    merged = merge_latest(published(spark, target, "watch_events"), batch.select(*WATCH_COLUMNS), ["event_id"], redelivery_order())
    return publish(spark, target, {"watch_events": merged.select(*WATCH_COLUMNS)})["watch_events"]


WATCH_EVENT_UPSERT_SQL = """
SELECT event_id, user_id, movie_id, watch_started, watch_minutes, completed, completed_status, device, country,
       subtitle_lang, received_at
FROM (SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, user_id DESC NULLS LAST, movie_id DESC NULLS LAST, watch_started DESC NULLS LAST,
             watch_minutes DESC NULLS LAST, completed DESC NULLS LAST, completed_status DESC NULLS LAST,
             device DESC NULLS LAST, country DESC NULLS LAST, subtitle_lang DESC NULLS LAST) AS rn
  FROM watch_events) WHERE rn = 1
"""


def watch_incremental_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load watch events that arrived after the last run's mark into ``target``; return all rows loaded so far."""
    target = target or scratch_path(spark, "loaded-events")
    run_incremental_load(read_table(spark, base_dir, "watch_events"), target)
    return all_versions(spark, target, "rows")


def run_incremental_load(source: DataFrame, target: str) -> dict:
    """Extract rows past the stored mark and publish them together with the new mark.

    After a stop before that, the next run starts from the same mark, so no row is lost or loaded twice.
    """
    spark = source.sparkSession
    done = versions(spark, target)
    mark = done[-1]["mark"] if done else None
    batch = after_mark(source, "received_at", None if mark is None else F.lit(mark).cast("timestamp"))
    newest = batch.agg(F.date_format(F.max("received_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if newest is not None or not done:
        upto = batch if newest is None else batch.where(F.col("received_at") <= F.lit(newest).cast("timestamp"))
        publish(spark, target, {"rows": upto}, {"mark": newest})
    return {"previous_mark": mark, "mark": newest or mark}


WATCH_INCREMENTAL_LOAD_SQL = "SELECT * FROM watch_events"

# --------------------------------------------------------------------------- exchange rates


def daily_rates(fx: DataFrame) -> DataFrame:
    """A gap-free daily rate per currency, carried forward over weekends and missed publications.

    ``fx_rates`` has a fixed size (eight currencies over a few years of working days), so the daily
    table is small and bounded whatever the size of the facts it is joined to.
    """
    rates = fx.distinct()
    known = rates.where(F.col("units_per_usd").isNotNull())
    last_day = rates.agg(F.max("rate_date").alias("hi"))
    spans = known.groupBy("currency").agg(F.min("rate_date").alias("lo")).crossJoin(last_day)
    spine = spans.select("currency", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("rate_date"))
    own = known.groupBy("currency", "rate_date").agg(F.max("units_per_usd").alias("own"))
    w = Window.partitionBy("currency").orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(own, ["currency", "rate_date"], "left").select(
        "currency", "rate_date",
        F.last("own", ignorenulls=True).over(w).alias("units_per_usd"),
        F.col("own").isNull().alias("filled"),
    )
    sgd = filled.where(F.col("currency") == "SGD").select("rate_date", F.col("units_per_usd").alias("_sgd"))
    return filled.join(sgd, "rate_date", "left").select(
        "currency", "rate_date", "units_per_usd",
        (F.col("_sgd") / F.col("units_per_usd")).alias("sgd_per_unit"), "filled",
    )


def fx_rates_daily_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """A gap-free daily exchange-rate table."""
    return daily_rates(read_table(spark, base_dir, "fx_rates"))


FX_RATES_DAILY_FILLED_SQL = """
WITH r AS (SELECT DISTINCT * FROM fx_rates),
k AS (SELECT currency, rate_date, max(units_per_usd) AS own FROM r WHERE units_per_usd IS NOT NULL GROUP BY 1, 2),
sp AS (SELECT k.currency, min(k.rate_date) AS lo, (SELECT max(rate_date) FROM r) AS hi FROM k GROUP BY 1),
s AS (SELECT currency, CAST(g AS DATE) AS rate_date FROM sp, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
f AS (SELECT s.currency, s.rate_date,
             last_value(k.own IGNORE NULLS) OVER (PARTITION BY s.currency ORDER BY s.rate_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS units_per_usd,
             k.own IS NULL AS filled
      FROM s LEFT JOIN k ON k.currency = s.currency AND k.rate_date = s.rate_date)
SELECT f.currency, f.rate_date, f.units_per_usd, g.units_per_usd / f.units_per_usd AS sgd_per_unit, f.filled
FROM f LEFT JOIN f g ON g.currency = 'SGD' AND g.rate_date = f.rate_date
"""


def convert_to_sgd(subs: DataFrame, fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert monthly amounts to SGD at the rate in force on each start date; reject what cannot be.

    The as-of lookup becomes an equi-join on (currency, day) against the gap-free daily table, with
    dates past the last publication clamped to it. That table has a fixed size, so it is broadcast.
    """
    rates = daily_rates(fx).select("currency", F.col("rate_date").alias("_day"), F.col("units_per_usd").alias("_rate"))
    last = rates.agg(F.max("_day").alias("_last"))
    s = subs.withColumn("currency", currency_code("currency")).crossJoin(F.broadcast(last)).withColumn(
        "_day", F.least(F.col("start_date"), F.col("_last"))
    )
    sgd = rates.where(F.col("currency") == "SGD").select("_day", F.col("_rate").alias("_sgd"))
    j = s.join(F.broadcast(rates), ["currency", "_day"], "left").join(F.broadcast(sgd), "_day", "left")
    is_sgd = F.col("currency") == "SGD"
    amount = F.col("amount_local").cast("double")
    converted = j.withColumn("amount_sgd", F.when(is_sgd, amount).otherwise(amount / F.col("_rate") * F.col("_sgd")))
    known = F.col("currency").isin(*ALLOWED_CURRENCIES)
    reason = (
        F.when(F.col("currency").isNull() | ~known, "unknown_currency")
        .when(~is_sgd & (F.col("_rate").isNull() | F.col("_sgd").isNull()), "missing_rate")
    )
    tagged = converted.withColumn("reason", reason)
    cols = ["subscription_id", "user_id", "plan", "start_date", "currency", "amount_local", "amount_sgd"]
    return tagged.where(F.col("reason").isNull()).select(*cols), tagged.where(F.col("reason").isNotNull()).select(
        *[c for c in subs.columns], "reason"
    )


def subscription_amounts_sgd(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Each subscription's monthly amount in SGD at the rate in force on its start date.

    ``target`` also gets the subscriptions that can't be converted, with the reason.
    """
    subs = read_table(spark, base_dir, "subscriptions", ["subscription_id", "user_id", "plan", "start_date", "currency", "amount_local"])
    converted, rejected = convert_to_sgd(subs, read_table(spark, base_dir, "fx_rates"))
    return publish(spark, target or scratch_path(spark, "subscription-amounts"), {"converted": converted, "rejected": rejected})["converted"]


SUBSCRIPTION_AMOUNTS_SGD_SQL = """
WITH r AS (SELECT DISTINCT * FROM fx_rates WHERE units_per_usd IS NOT NULL),
s AS (SELECT subscription_id, user_id, plan, start_date, upper(trim(currency)) AS currency, amount_local FROM subscriptions),
c AS (SELECT s.*,
        (SELECT r.units_per_usd FROM r WHERE r.currency = s.currency AND r.rate_date <= s.start_date ORDER BY r.rate_date DESC LIMIT 1) AS rate,
        (SELECT r.units_per_usd FROM r WHERE r.currency = 'SGD' AND r.rate_date <= s.start_date ORDER BY r.rate_date DESC LIMIT 1) AS sgd
      FROM s WHERE s.currency IN ('SGD','MYR','IDR','PHP','THB','VND','INR'))
SELECT subscription_id, user_id, plan, start_date, currency, amount_local,
       CASE WHEN currency = 'SGD' THEN CAST(amount_local AS DOUBLE) ELSE CAST(amount_local AS DOUBLE) / rate * sgd END AS amount_sgd
FROM c WHERE currency = 'SGD' OR (rate IS NOT NULL AND sgd IS NOT NULL)
"""

# --------------------------------------------------------------------------- arrival lateness and freshness


def label_arrivals(events: DataFrame) -> DataFrame:
    """Each event on time, late, future-dated or unknown against its arrival day."""
    e, p = utc_date("watch_started"), utc_date("received_at")
    status = (
        F.when(F.col("watch_started").isNull(), "unknown").when(e == p, "on_time").when(e < p, "late").otherwise("future")
    )
    return events.select("event_id", e.alias("event_date"), p.alias("processing_date"), status.alias("arrival_status"))


def late_event_split(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Label every delivered watch event by its arrival, and load the event dates that late rows belong to again.

    The labels are published at ``target``, and the daily load at ``target/days`` gets all rows of those dates.
    """
    target = target or scratch_path(spark, "arrivals")
    events = read_table(spark, base_dir, "watch_events")
    labelled = publish(spark, target, {"arrivals": label_arrivals(events)})["arrivals"]
    late = [r["event_date"] for r in late_partitions(labelled).collect()]  # one row a day
    if late:
        run_daily_load(events, f"{target}/days", late)
    return labelled


def late_partitions(labelled: DataFrame) -> DataFrame:
    """Event dates that late rows belong to: the partitions a reload must rebuild."""
    return labelled.where(F.col("arrival_status") == "late").select("event_date").distinct()


LATE_EVENT_SPLIT_SQL = """
SELECT event_id, CAST(watch_started AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS processing_date,
       CASE WHEN watch_started IS NULL THEN 'unknown'
            WHEN CAST(watch_started AT TIME ZONE 'UTC' AS DATE) = CAST(received_at AT TIME ZONE 'UTC' AS DATE) THEN 'on_time'
            WHEN CAST(watch_started AT TIME ZONE 'UTC' AS DATE) < CAST(received_at AT TIME ZONE 'UTC' AS DATE) THEN 'late'
            ELSE 'future' END AS arrival_status
FROM watch_events
"""

FRESHNESS_SOURCES = [
    ("watch_events", "received_at"),
    ("billing_events", "occurred_at"),
    ("support_tickets", "created_at"),
    ("order_changes", "changed_at"),
    ("assistant_log", "logged_at"),
]


def source_freshness(
    spark: SparkSession, base_dir: str, now: str = "2027-01-01 02:00:00", expected_hours: dict | None = None
) -> DataFrame:
    """Hours since each raw source's newest record, graded ok, late or critical."""
    expected_hours = expected_hours or {}
    parts = []
    for name, col in FRESHNESS_SOURCES:
        parts.append(
            read_table(spark, base_dir, name, [col]).agg(F.max(col).alias("latest")).select(
                F.lit(name).alias("source"), "latest", F.lit(float(expected_hours.get(name, 25))).alias("_exp")
            )
        )
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    now_us = F.unix_micros(F.lit(now).cast("timestamp"))
    hours = F.round((now_us - F.unix_micros("latest")).cast("decimal(38,6)") / F.lit(3600000000), 2).cast("double")
    status = (
        F.when(F.col("latest").isNull(), "critical")
        .when(F.col("elapsed_hours") <= F.col("_exp"), "ok")
        .when(F.col("elapsed_hours") <= 2 * F.col("_exp"), "late")
        .otherwise("critical")
    )
    return df.withColumn("elapsed_hours", hours).withColumn("status", status).select("source", "latest", "elapsed_hours", "status")


SOURCE_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'watch_events' AS source, max(received_at) AS latest FROM watch_events
  UNION ALL SELECT 'billing_events', max(occurred_at) FROM billing_events
  UNION ALL SELECT 'support_tickets', max(created_at) FROM support_tickets
  UNION ALL SELECT 'order_changes', max(changed_at) FROM order_changes
  UNION ALL SELECT 'assistant_log', max(logged_at) FROM assistant_log),
e AS (SELECT source, latest,
             round((epoch_us(TIMESTAMPTZ '2027-01-01 02:00:00+00') - epoch_us(latest)) / 3600000000.0, 2) AS elapsed_hours
      FROM s)
SELECT source, latest, elapsed_hours,
       CASE WHEN latest IS NULL THEN 'critical' WHEN elapsed_hours <= 25 THEN 'ok'
            WHEN elapsed_hours <= 50 THEN 'late' ELSE 'critical' END AS status
FROM e
"""

# --------------------------------------------------------------------------- partitioned export


def export_staged(staged: DataFrame, path: str) -> None:
    """Write staged viewing to a new folder, partitioned by event_date and device.

    Spark gathers small partitions into few files and spreads large ones over several tasks.
    """
    staged.hint("rebalance", "event_date", "device").write.partitionBy("event_date", "device").parquet(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with its declared schema; a filter on event_date prunes directories."""
    return spark.read.schema(schema).parquet(path)


def watch_events_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Staged watch events written as partitioned Parquet (and CSV) and read back from the folder."""
    staged = stage_watch_events(read_table(spark, base_dir, "watch_events"))
    target = target or scratch_path(spark, "watch-export")
    export_staged(staged, f"{target}/parquet")
    staged.write.option("header", True).csv(f"{target}/csv")
    return read_export(spark, f"{target}/parquet", staged.schema).select(*staged.columns)


# The export must hold exactly the staged rows.
WATCH_EVENTS_EXPORT_SQL = STAGING_WATCH_EVENTS_SQL
