"""Whether the churn model still fits recent sign-ups, and whether more users would make it better."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ordered import exact_quantiles, rank_auc
from marquee.operators.ranking import dense_number
from marquee.plans.churn import _FEATURES_SQL, MODEL_FEATURES, churn_feature_table
from marquee.plans.models import engineered_inputs
from marquee.session import checkpoint_root, scratch_path
from marquee.sources.tables import read_table

COMPARED = ["tenure_months", "watch_minutes_avg", "support_tickets_count", "churned"]


def compare_cohorts(features: DataFrame, recent: Column) -> DataFrame:
    """Mean of each feature, and its correlation with churn, among users who are not ``recent`` and those who are.

    Plans and countries count as features of their own, 1 for who has them and 0 for all others. ``features`` needs
    ``churned`` for every user. Without users of a cohort its figures are missing.
    """
    rows = features.select(recent.alias("recent"), "plan", "country", *[F.col(c).cast("double").alias(c) for c in COMPARED])
    cohorts = {"earliest": ~F.col("recent"), "recent": F.col("recent")}

    def figures(feature: str, cohort: Column) -> tuple[Column, Column]:
        value = F.when(cohort, F.col(feature))
        churned = F.when(value.isNotNull(), F.col("churned"))
        return F.avg(value), F.when((F.stddev_pop(value) > 0) & (F.stddev_pop(churned) > 0), F.corr(value, churned))

    wide = rows.agg(*[
        column.alias(f"{feature}_{name}_{kind}")
        for feature in COMPARED for name, cohort in cohorts.items() for kind, column in zip(("mean", "correlation"), figures(feature, cohort))
    ])
    order = [f"{name}_{kind}" for name in cohorts for kind in ("mean", "correlation")]
    numeric = wide.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}_{c}").alias(c) for c in order]) for f in COMPARED])))

    def tally(prefix: str) -> list[Column]:
        return [c for name, cohort in cohorts.items() for c in (
            F.count_if(cohort).cast("double").alias(f"{prefix}_{name}"), F.sum(F.when(cohort, F.col("churned")).otherwise(0.0)).alias(f"{prefix}_{name}_churned")
        )]

    names = F.array(F.concat(F.lit("plan="), "plan"), F.concat(F.lit("country="), "country"))
    held = rows.select("recent", "churned", F.explode(names).alias("feature")).where("feature IS NOT NULL").groupBy("feature").agg(*tally("has"))
    shares = held.crossJoin(F.broadcast(rows.agg(*tally("all"))))  # one row of totals
    columns = []
    for name in cohorts:
        n, churned, k, both = (F.col(c) for c in (f"all_{name}", f"all_{name}_churned", f"has_{name}", f"has_{name}_churned"))
        spread = F.sqrt(k * (n - k)) * F.sqrt(churned * (n - churned))
        columns += [F.try_divide(k, n).alias(f"{name}_mean"), F.try_divide(n * both - k * churned, spread).alias(f"{name}_correlation")]
    change = F.try_divide(100 * (F.col("recent_mean") - F.col("earliest_mean")), F.col("earliest_mean"))
    return numeric.unionByName(shares.select("feature", *columns)).withColumn("delta_percent", change).select(
        "feature", "earliest_mean", "recent_mean", "delta_percent", F.coalesce(F.abs("delta_percent") > 15, F.lit(False)).alias("drifted"),
        "earliest_correlation", "recent_correlation",
    )


def signup_cohort_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn features of the earlier half of all sign-ups beside those of the later half."""
    signed = read_table(spark, base_dir, "users", ["user_id", "signup_date"]).where("signup_date IS NOT NULL")
    places = dense_number(signed, ["signup_date", "user_id"], "place").select("user_id", "place")
    return compare_cohorts(churn_feature_table(spark, base_dir).join(places, "user_id"), F.col("place") > signed.count() // 2)


SIGNUP_COHORT_COMPARISON_SQL = _FEATURES_SQL + """
, c AS (SELECT f.*, row_number() OVER (ORDER BY u.signup_date, u.user_id) > count(*) OVER () // 2 AS recent
        FROM features f JOIN users u USING (user_id) WHERE u.signup_date IS NOT NULL),
names AS (SELECT 'plan=' || plan AS feature FROM c WHERE plan IS NOT NULL UNION SELECT 'country=' || country FROM c WHERE country IS NOT NULL),
x AS (SELECT recent, CAST(churned AS DOUBLE) AS y, v.feature, v.v
      FROM c, LATERAL (VALUES ('tenure_months', tenure_months), ('watch_minutes_avg', watch_minutes_avg),
                              ('support_tickets_count', CAST(support_tickets_count AS DOUBLE)), ('churned', CAST(churned AS DOUBLE))) v(feature, v)
      UNION ALL
      SELECT recent, CAST(churned AS DOUBLE), feature, CASE WHEN feature IN ('plan=' || plan, 'country=' || country) THEN 1.0 ELSE 0.0 END FROM c, names),
s AS (SELECT feature, recent, avg(v) AS mean,
             CASE WHEN stddev_pop(v) > 0 AND stddev_pop(y) FILTER (WHERE v IS NOT NULL) > 0 THEN corr(v, y) END AS r FROM x GROUP BY 1, 2),
sides AS (SELECT feature, max(mean) FILTER (WHERE NOT recent) AS e, max(mean) FILTER (WHERE recent) AS l,
             max(r) FILTER (WHERE NOT recent) AS re, max(r) FILTER (WHERE recent) AS rl FROM s GROUP BY 1)
SELECT feature, e AS earliest_mean, l AS recent_mean, CASE WHEN e <> 0 THEN 100 * (l - e) / e END AS delta_percent,
       coalesce(abs(CASE WHEN e <> 0 THEN 100 * (l - e) / e END) > 15, false) AS drifted, re AS earliest_correlation, rl AS recent_correlation
FROM sides
"""

SHARES = (0.30, 0.44, 0.58, 0.72, 0.86, 1.00)
MODEL = ["round", "train_share"]
ENGINEERED = ["engagement_score", "spend_filled", "is_th", "is_vn", "is_established"]  # in the order of engineered_inputs


def deal_folds(users: DataFrame, folds: int) -> DataFrame:
    """``user_id, fold, part``: folds with equal shares of churned users, and where a user stands in its class, above 0 to 1.

    The order is that of a hash, so any ``part`` up to a limit is an even selection from every fold.
    """
    order = F.md5(F.concat(F.lit("curve|"), F.col("user_id").cast("string")))
    numbered = dense_number(users.select("user_id", "churned", order.alias("_order")), ["churned", "_order", "user_id"], "_place")
    sizes = users.groupBy("churned").agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("churned").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = numbered.join(F.broadcast(sizes.withColumn("_before", before)), "churned")  # a row for each class
    return dealt.select("user_id", (F.col("_place") % folds).cast("int").alias("fold"), ((F.col("_place") - F.col("_before")) / F.col("_size")).alias("part"))


def separating_weights(moments: Sequence[float], size: int) -> list[float]:
    """Weights of the linear score that best separates two classes, from sums over the users a model learns from.

    ``moments``: their number, the sums of features and label, and the sums of all products of two of these, row by row.
    A feature that doesn't vary weighs nothing.
    """
    n, sums, products = moments[0], np.array(moments[1 : size + 2]), np.array(moments[size + 2 :]).reshape(size + 1, size + 1)
    spread = products / n - np.outer(sums, sums) / n**2
    scale = np.sqrt(np.maximum(np.diag(spread)[:size], 0.0))
    scale[scale < 1e-9] = np.inf
    return [float(w) for w in np.linalg.pinv(spread[:size, :size] / np.outer(scale, scale), rcond=1e-9) @ (spread[:size, size] / scale) / scale]


def learning_curve(features: DataFrame, work_dir: str, shares: Sequence[float] = SHARES, folds: int = 5) -> DataFrame:
    """How well a linear discriminant tells churned users when it learns from growing shares of them.

    Each fold validates once while models learn from every share of the others. Medians that fill gaps, the cap on spend and
    scales come from the users a model learns from. All models are fitted from one aggregation, as they need only sums of
    products. ``validation_spread`` is the standard deviation over the rounds as a population. The features and the folds are
    written below the new folder ``work_dir``.
    """
    spark = features.sparkSession
    checkpoint_root(spark)
    features.write.parquet(f"{work_dir}/features")
    features = spark.read.parquet(f"{work_dir}/features")
    features.join(deal_folds(features, folds), "user_id").write.parquet(f"{work_dir}/dealt")
    models = F.array(*[F.struct(F.lit(r).alias("round"), F.lit(float(s)).alias("train_share")) for r in range(folds) for s in shares])
    dealt = spark.read.parquet(f"{work_dir}/dealt").withColumn("of_plan", F.coalesce("plan", F.lit("")))
    joins_at = F.array_min(F.filter(F.array(*[F.lit(float(s)) for s in shares]), lambda s: s >= F.col("part")))

    def learned(rows: DataFrame, *values: str) -> DataFrame:
        """Number ``n`` of users with each combination of values that a model learns from; counted before it is copied to the models."""
        counts = rows.groupBy("fold", joins_at.alias("joins_at"), *values).agg(F.count("*").alias("n")).select("*", F.explode(models).alias("m"))
        return counts.select("*", "m.*").where("fold <> round AND joins_at <= train_share").select(*MODEL, *values, "n")

    spend = learned(dealt, "of_plan", "monthly_spend_sgd").checkpoint()
    known = spend.where("monthly_spend_sgd IS NOT NULL")
    medians = exact_quantiles(known, [*MODEL, "of_plan"], "monthly_spend_sgd", [0.5], "n").withColumnRenamed("q_0_5", "usual_spend").checkpoint()
    caps = exact_quantiles(known, MODEL, "monthly_spend_sgd", [0.25, 0.75], "n").select(*MODEL, F.expr("q_0_75 + 1.5 * (q_0_75 - q_0_25)").alias("cap")).checkpoint()
    priced = lambda rows: rows.join(F.broadcast(caps), MODEL, "left").join(F.broadcast(medians), [*MODEL, "of_plan"], "left")  # rows for models and plans
    engineered = {c: column for c, column in zip(ENGINEERED, engineered_inputs(F.coalesce("monthly_spend_sgd", "usual_spend"), F.col("cap")))}

    same = [c for c in MODEL_FEATURES if c != "spend_filled"]  # for all models
    own = dealt.select("fold", "part", *[c for c in same if c not in engineered], *[engineered[c] for c in same if c in engineered])
    named = F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("value")) for c in same])
    values = learned(own.select("fold", "part", F.explode(named).alias("i")).select("fold", "part", "i.*"), "input", "value")
    values = values.unionByName(priced(spend).select(*MODEL, F.lit("spend_filled").alias("input"), engineered["spend_filled"].alias("value"), "n"))
    usual = exact_quantiles(values, [*MODEL, "input"], "value", [0.5], "n")
    usual = usual.groupBy(*MODEL).agg(*[F.max(F.when(F.col("input") == c, F.col("q_0_5"))).alias(f"usual_{c}") for c in MODEL_FEATURES]).checkpoint()

    users = dealt.select("*", F.explode(models).alias("m")).select("*", "m.*").drop("m")
    users = users.where("fold = round OR part <= train_share").withColumn("learns", F.col("fold") != F.col("round"))
    inputs = priced(users).select("*", F.col("churned").cast("double").alias("label"), *engineered.values())
    filled = inputs.join(F.broadcast(usual), MODEL).select(
        *MODEL, "learns", "label", *[F.coalesce(F.col(c).cast("double"), f"usual_{c}", F.lit(0.0)).alias(c) for c in MODEL_FEATURES]
    )
    columns = [*MODEL_FEATURES, "label"]
    sums = [F.count("*").cast("double"), *[F.sum(c) for c in columns], *[F.sum(F.col(a) * F.col(b)) for a in columns for b in columns]]
    fitted = filled.where("learns").groupBy(*MODEL).agg(F.array(*sums).alias("moments")).collect()  # a row for each model
    weights = spark.createDataFrame(
        [(r["round"], r["train_share"], separating_weights(r["moments"], len(MODEL_FEATURES))) for r in fitted], "round int, train_share double, weights array<double>"
    )
    score = sum((F.col(c) * F.col("weights")[i] for i, c in enumerate(MODEL_FEATURES)), F.lit(0.0))
    scored = filled.join(F.broadcast(weights), MODEL).select(*MODEL, "learns", "label", score.alias("score"))
    quality = rank_auc(scored, F.col("label") == 1, "score", [*MODEL, "learns"])
    validation = F.when(~F.col("learns"), F.col("auc"))
    return quality.groupBy("train_share").agg(
        F.avg(F.when(F.col("learns"), F.col("auc"))).alias("train_auc"), F.avg(validation).alias("validation_auc"), F.stddev_pop(validation).alias("validation_spread")
    )


def churn_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of a churn model that learns from 30 % to all of the users."""
    return learning_curve(churn_feature_table(spark, base_dir), scratch_path(spark, "learning-curve"))
