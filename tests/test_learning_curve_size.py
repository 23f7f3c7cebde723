"""How many rows the learning curve of the churn model orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.plans import churn_fit


def test_equal_values_are_counted_before_they_are_copied_to_the_models(spark, tmp_path, monkeypatch):
    users = spark.range(2000).select(
        F.col("id").alias("user_id"), F.lit("TH").alias("country"), F.lit("Basic").alias("plan"), F.lit(5.0).alias("tenure_months"), F.lit(30.0).alias("watch_minutes_avg"),
        F.lit(4).alias("days_since_last_watch"), (F.col("id") % 3).cast("int").alias("support_tickets_count"), F.lit(9.0).alias("monthly_spend_sgd"), (F.col("id") % 3 == 0).alias("churned"),
    )
    ordered, quantiles = [], churn_fit.exact_quantiles
    monkeypatch.setattr(churn_fit, "exact_quantiles", lambda df, *rest: ordered.append(df.count()) or quantiles(df, *rest))
    curve = churn_fit.learning_curve(users, str(tmp_path / "curve")).collect()
    assert len(curve) == len(churn_fit.SHARES) and all(r["validation_auc"] > 0.7 for r in curve)
    assert max(ordered) < 10_000  # 2,000 users learn in up to 24 models with nine features each
