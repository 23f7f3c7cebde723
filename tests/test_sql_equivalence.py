"""Each job equals its DuckDB statement on the same tables, at sf0.01 and on the odd-row tables."""

from __future__ import annotations

import pytest

from marquee.plans import warehouse as wh
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("staging_users", wh.staging_users, wh.STAGING_USERS_SQL),
    ("staging_watch_events", wh.staging_watch_events, wh.STAGING_WATCH_EVENTS_SQL),
    ("weekly_metrics", wh.weekly_metrics, wh.WEEKLY_METRICS_SQL),
    ("subscriber_health", wh.subscriber_health, wh.SUBSCRIBER_HEALTH_SQL),
    ("revenue_at_risk", wh.revenue_at_risk, wh.REVENUE_AT_RISK_SQL),
    ("arpu_by_country_quarter", wh.arpu_by_country_quarter, wh.ARPU_BY_COUNTRY_QUARTER_SQL),
    ("mart_user_summary", wh.mart_user_summary, wh.MART_USER_SUMMARY_SQL),
    ("mart_monthly_revenue", wh.mart_monthly_revenue, wh.MART_MONTHLY_REVENUE_SQL),
    ("cohort_tenure_report", wh.cohort_tenure_report, wh.COHORT_TENURE_REPORT_SQL),
    ("daily_activity", wh.daily_activity, wh.DAILY_ACTIVITY_SQL),
    ("user_genre_affinity", wh.user_genre_affinity, wh.USER_GENRE_AFFINITY_SQL),
    ("genre_kpis", wh.genre_kpis, wh.GENRE_KPIS_SQL),
    ("plan_at_watch_time", wh.plan_at_watch_time, wh.PLAN_AT_WATCH_TIME_SQL),
    ("top_titles_by_country", wh.top_titles_by_country, wh.TOP_TITLES_BY_COUNTRY_SQL),
    ("recent_watches_per_user", wh.recent_watches_per_user, wh.RECENT_WATCHES_PER_USER_SQL),
    ("engaged_above_benchmark", wh.engaged_above_benchmark, wh.ENGAGED_ABOVE_BENCHMARK_SQL),
    ("movie_rating_summary", wh.movie_rating_summary, wh.MOVIE_RATING_SUMMARY_SQL),
    ("dim_date", wh.dim_date, wh.DIM_DATE_SQL),
    ("star_schema_build", wh.star_schema_build, wh.STAR_SCHEMA_BUILD_SQL),
    ("weekly_device_pivot", wh.weekly_device_pivot, wh.WEEKLY_DEVICE_PIVOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)

from marquee.plans import ingest as ing

INGEST_CASES = [
    ("daily_watch_ingest", ing.daily_watch_ingest, ing.DAILY_WATCH_INGEST_SQL),
    ("watch_load_health", ing.watch_load_health, ing.WATCH_LOAD_HEALTH_SQL),
    ("subscription_sync", ing.subscription_sync, ing.SUBSCRIPTION_SYNC_SQL),
    ("order_load", ing.order_load, ing.ORDER_LOAD_SQL),
    ("order_rejects", ing.order_rejects, ing.ORDER_REJECTS_SQL),
    ("legacy_migration", ing.legacy_migration, ing.LEGACY_MIGRATION_SQL),
    ("migration_report", ing.migration_report, ing.MIGRATION_REPORT_SQL),
    ("order_cdc_apply", ing.order_cdc_apply, ing.ORDER_CDC_APPLY_SQL),
    ("watch_event_upsert", ing.watch_event_upsert, ing.WATCH_EVENT_UPSERT_SQL),
    ("watch_incremental_load", ing.watch_incremental_load, ing.WATCH_INCREMENTAL_LOAD_SQL),
    ("fx_rates_daily_filled", ing.fx_rates_daily_filled, ing.FX_RATES_DAILY_FILLED_SQL),
    ("subscription_amounts_sgd", ing.subscription_amounts_sgd, ing.SUBSCRIPTION_AMOUNTS_SGD_SQL),
    ("late_event_split", ing.late_event_split, ing.LATE_EVENT_SPLIT_SQL),
    ("source_freshness", ing.source_freshness, ing.SOURCE_FRESHNESS_SQL),
    ("watch_events_export", ing.watch_events_export, ing.WATCH_EVENTS_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", INGEST_CASES, ids=[c[0] for c in INGEST_CASES])
def test_ingest_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)

from marquee.plans import governance as gov
from marquee.plans import quality as qual

QUALITY_CASES = [
    ("watch_contract_check", qual.watch_contract_check, qual.WATCH_CONTRACT_CHECK_SQL),
    ("contract_change_impact", qual.contract_change_impact, qual.CONTRACT_CHANGE_IMPACT_SQL),
    ("watch_expectation_suite", qual.watch_expectation_suite, qual.WATCH_EXPECTATION_SUITE_SQL),
    ("readiness_gate", qual.readiness_gate, qual.READINESS_GATE_SQL),
    ("watch_drift_report", qual.watch_drift_report, qual.WATCH_DRIFT_REPORT_SQL),
    ("latency_drift_ks", qual.latency_drift_ks, qual.LATENCY_DRIFT_KS_SQL),
    ("profile_watch_events", qual.profile_watch_events, qual.PROFILE_WATCH_EVENTS_SQL),
    ("users_fingerprint", gov.users_fingerprint, gov.USERS_FINGERPRINT_SQL),
    ("mask_users_pii", gov.mask_users_pii, gov.MASK_USERS_PII_SQL),
    ("redact_ticket_text", gov.redact_ticket_text, gov.REDACT_TICKET_TEXT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", QUALITY_CASES, ids=[c[0] for c in QUALITY_CASES])
def test_quality_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql)

from marquee.plans import churn as ch
from marquee.plans import churn_fit

CHURN_CASES = [
    ("churn_feature_table", ch.churn_feature_table, ch.CHURN_FEATURE_TABLE_SQL),
    ("churn_engineered_features", ch.churn_engineered_features, ch.CHURN_ENGINEERED_FEATURES_SQL),
    ("churn_stratified_split", ch.churn_stratified_split, ch.CHURN_STRATIFIED_SPLIT_SQL),
    ("churn_score_evaluation", ch.churn_score_evaluation, ch.CHURN_SCORE_EVALUATION_SQL),
    ("churn_threshold_sweep", ch.churn_threshold_sweep, ch.CHURN_THRESHOLD_SWEEP_SQL),
    ("churn_calibration", ch.churn_calibration, ch.CHURN_CALIBRATION_SQL),
    ("churn_feature_anova", ch.churn_feature_anova, ch.CHURN_FEATURE_ANOVA_SQL),
    ("retention_targets", ch.retention_targets, ch.RETENTION_TARGETS_SQL),
    ("signup_cohort_comparison", churn_fit.signup_cohort_comparison, churn_fit.SIGNUP_COHORT_COMPARISON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CHURN_CASES, ids=[c[0] for c in CHURN_CASES])
def test_churn_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), duck(base), sql, places=5)
