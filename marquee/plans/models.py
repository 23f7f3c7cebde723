"""MLlib models: churn classifier training, nightly batch scoring, cross-validated tuning and viewer
segmentation. Fitting and scoring run as Spark jobs; only fitted parameters and metrics reach the driver."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.labels import ALLOWED_COUNTRIES
from marquee.operators.ordered import exact_quantiles
from marquee.plans.churn import MODEL_FEATURES, churn_feature_table, stratified_split
from marquee.session import checkpoint_root, scratch_path
from marquee.sources.tables import read_table
from marquee.sources.versions import publish


def engineered_inputs(spend: Column, cap: Column) -> list[Column]:
    """The model inputs that are made from a user's features; ``spend`` has its gaps filled."""
    t = F.col("tenure_months")
    bucket = (
        F.when((t >= 0) & (t < 3), "new").when((t >= 3) & (t < 12), "growing").when((t >= 12) & (t < 24), "established")
        .when((t >= 24) & (t < 37), "veteran")
    )
    return [
        F.round(F.col("watch_minutes_avg") / (F.col("days_since_last_watch") + 1), 3).alias("engagement_score"),
        F.when(spend.isNotNull(), F.least(spend, cap)).alias("spend_filled"),
        F.when(F.col("country") == "TH", 1.0).otherwise(0.0).alias("is_th"),
        F.when(F.col("country") == "VN", 1.0).otherwise(0.0).alias("is_vn"),
        F.when(bucket == "established", 1.0).otherwise(0.0).alias("is_established"),
    ]


def _engineer_frozen(features: DataFrame, medians: DataFrame, cap: float) -> DataFrame:
    """Engineered inputs using spend medians and cap frozen at training time."""
    j = features.join(F.broadcast(medians), F.col("plan").eqNullSafe(F.col("_p")), "left")
    return j.select(*features.columns, *engineered_inputs(F.coalesce("monthly_spend_sgd", "_median"), F.lit(cap)))


def spend_statistics(features: DataFrame) -> tuple[DataFrame, float]:
    """Spend medians per plan and the Q3 + 1.5 IQR cap, the statistics training freezes."""
    spend = features.where(F.col("monthly_spend_sgd").isNotNull())
    med = exact_quantiles(spend, ["plan"], "monthly_spend_sgd", [0.5]).select(F.col("plan").alias("_p"), F.col("q_0_5").alias("_median"))
    q = exact_quantiles(spend.withColumn("_all", F.lit(1)), ["_all"], "monthly_spend_sgd", [0.25, 0.75]).first()
    cap = float("inf") if q is None or q["q_0_75"] is None else q["q_0_75"] + 1.5 * (q["q_0_75"] - q["q_0_25"])
    return med, cap


def churn_pipeline() -> Pipeline:
    """Median imputation, standard scaling and a class-weighted logistic regression."""
    imputed = [f"{c}_i" for c in MODEL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=MODEL_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01),
    ])


def training_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, float]:
    """Model inputs of every user with split, label and balanced class weight; plus the frozen spend statistics.

    Features and inputs are checkpointed: quantiles and every pass of a fit read them, not the raw tables.
    """
    checkpoint_root(spark)
    feats = churn_feature_table(spark, base_dir).checkpoint()
    split = stratified_split(feats.select("user_id", "churned"), "user_id", "churned").select("user_id", "split")
    med, cap = spend_statistics(feats.join(split.where(F.col("split") == "train"), "user_id", "left_semi"))
    med = med.checkpoint()  # a row per plan
    data = _engineer_frozen(feats, med, cap).join(split, "user_id").withColumn("label", F.col("churned").cast("double"))
    for c in MODEL_FEATURES:
        data = data.withColumn(c, F.col(c).cast("double"))
    data = data.checkpoint()
    share = data.where(F.col("split") == "train").agg(F.avg("label").alias("p")).first()["p"] or 0.5
    data = data.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / max(1e-9, 1 - share)))
    return data, med, cap


def fit_churn_model(spark: SparkSession, base_dir: str, model_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train split; save the pipeline, the frozen spend statistics and the test metrics in a new folder.

    Returns the model and its inputs for all users.
    """
    data, med, cap = training_frame(spark, base_dir)
    model = churn_pipeline().fit(data.where(F.col("split") == "train"))
    test = model.transform(data.where(F.col("split") == "test"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    acc = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    base_rate = data.where(F.col("split") == "test").agg(F.avg("label")).first()[0] or 0.0
    info = {"features": MODEL_FEATURES, "spend_cap": cap, "test_auc": auc, "test_accuracy": acc,
            "majority_baseline": max(base_rate, 1 - base_rate)}
    model.save(f"{model_dir}/pipeline")
    med.write.parquet(f"{model_dir}/spend_medians")
    spark.createDataFrame([(json.dumps(info),)], "info string").write.json(f"{model_dir}/info")
    return model, data


def churn_model_training(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Churn probability of every user from a classifier trained on the train split only, and saved in ``model_dir``."""
    model, data = fit_churn_model(spark, base_dir, model_dir or scratch_path(spark, "churn-model"))
    return model.transform(data).select("user_id", "split", vector_to_array("probability")[1].alias("churn_probability"))


def validate_scoring_inputs(features: DataFrame) -> DataFrame:
    """Tag each user with the first failing input check (NULL fails every check except spend)."""
    checks = [
        ("country_invalid", F.col("country").isin(*ALLOWED_COUNTRIES)),
        ("plan_invalid", F.col("plan").isin("Free", "Basic", "Premium")),
        ("tenure_out_of_range", F.col("tenure_months").between(0, 120)),
        ("minutes_out_of_range", F.col("watch_minutes_avg").between(0, 1000)),
        ("recency_out_of_range", F.col("days_since_last_watch").between(0, 365)),
        ("tickets_out_of_range", F.col("support_tickets_count").between(0, 50)),
        ("spend_out_of_range", F.col("monthly_spend_sgd").isNull() | F.col("monthly_spend_sgd").between(0, 200)),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return features.withColumn("reject_reason", reason)


def score_users(spark: SparkSession, base_dir: str, model_dir: str, threshold: float = 0.3, version: str = "v1") -> tuple[DataFrame, DataFrame]:
    """Score validated users with a saved model and its frozen statistics; return scores and rejects."""
    model = PipelineModel.load(f"{model_dir}/pipeline")
    info = json.loads(spark.read.json(f"{model_dir}/info").first()["info"])
    med = spark.read.parquet(f"{model_dir}/spend_medians")
    feats = validate_scoring_inputs(churn_feature_table(spark, base_dir))
    accepted = _engineer_frozen(feats.where(F.col("reject_reason").isNull()).drop("reject_reason"), med, info["spend_cap"])
    for c in MODEL_FEATURES:
        accepted = accepted.withColumn(c, F.col(c).cast("double"))
    p = vector_to_array("probability")[1]
    scores = model.transform(accepted).select(
        "user_id", F.lit(version).alias("model_version"), p.alias("churn_probability"), (p >= threshold).alias("will_churn")
    )
    return scores, feats.where(F.col("reject_reason").isNotNull()).select("user_id", "reject_reason")


def churn_batch_scoring(spark: SparkSession, base_dir: str, model_dir: str | None = None, threshold: float = 0.3, target: str | None = None) -> DataFrame:
    """Nightly scoring with the saved churn model; trains and saves one first when no model is given.

    ``target`` gets the scores, the rejected users with their reason, and the run's summary.
    """
    if model_dir is None:
        model_dir = scratch_path(spark, "churn-model")
        fit_churn_model(spark, base_dir, model_dir)
    checkpoint_root(spark)
    scores, rejected = score_users(spark, base_dir, model_dir, threshold)
    scores = scores.checkpoint()
    tables = {"scores": scores, "rejected": rejected, "summary": scoring_run_summary(scores)}
    return publish(spark, target or scratch_path(spark, "churn-scores"), tables)["scores"]


def scoring_run_summary(scores: DataFrame) -> DataFrame:
    """Flagged rate and mean probability of a scoring run, for the run log."""
    return scores.agg(F.avg(F.col("will_churn").cast("double")).alias("flagged_rate"), F.avg("churn_probability").alias("mean_probability"))


def churn_model_tuning(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated grid search of the churn classifier on shared hash folds: mean and spread of AUC."""
    data, _, _ = training_frame(spark, base_dir)
    train = data.where(F.col("split") == "train").withColumn(
        "fold", F.pmod(F.conv(F.substring(F.md5(F.concat(F.lit("fold|"), F.col("user_id").cast("string"))), 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")
    )
    pipe = churn_pipeline()
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).addGrid(lr.elasticNetParam, [0.0, 0.5]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, foldCol="fold",
                        evaluator=BinaryClassificationEvaluator(labelCol="label"), parallelism=2)
    m = cv.fit(train)
    rows = [
        (float(p[lr.regParam]), float(p[lr.elasticNetParam]), float(a), float(s))
        for p, a, s in zip(grid, m.avgMetrics, m.stdMetrics)
    ]
    return spark.createDataFrame(rows, "reg_param double, elastic_net double, mean_auc double, std_auc double")


def viewer_features(events: DataFrame) -> DataFrame:
    """Per viewer: sessions, mean minutes (0 if none), completion rate and distinct titles."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("sessions"),
        F.coalesce(F.avg("watch_minutes"), F.lit(0.0)).alias("mean_minutes"),
        (F.count_if(F.col("completed")) / F.count(F.lit(1))).alias("completion_rate"),
        F.count_distinct("movie_id").cast("double").alias("distinct_titles"),
    )


VIEWERS_A_TASK = 1_000_000
SEGMENT_FEATURES = ["sessions", "mean_minutes", "completion_rate", "distinct_titles"]


def segment_viewers(spark: SparkSession, base_dir: str, k: int = 4, seeds: int = 10, others: tuple[int, ...] = (2, 3, 5, 6)) -> tuple[DataFrame, DataFrame, list]:
    """K-means on standardised viewer features (population deviation; constant features become 0),
    the best of ``seeds`` seeded runs by inertia. Returns assignments, segment profiles and ``k, seed, inertia`` of every
    run, those with ``others`` segments included."""
    checkpoint_root(spark)
    feats = viewer_features(read_table(spark, base_dir, "watch_events", ["user_id", "movie_id", "watch_minutes", "completed"]))
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c in SEGMENT_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in SEGMENT_FEATURES])
    z = feats.crossJoin(F.broadcast(stats)).select(
        "user_id", *SEGMENT_FEATURES,
        *[F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(0.0).alias(f"z_{c}") for c in SEGMENT_FEATURES],
    )
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in SEGMENT_FEATURES], outputCol="features").transform(z).checkpoint()
    # Thousands of passes follow, and every task of each reports to the driver: no more tasks than cores or rows need.
    vec = vec.coalesce(max(spark.sparkContext.defaultParallelism, vec.count() // VIEWERS_A_TASK))
    best, inertias = None, []
    for seed in range(seeds):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
        cost = model.summary.trainingCost
        inertias.append((k, seed, cost))
        if best is None or cost < best[1]:
            best = (model, cost)
    for other in others:
        model = KMeans(k=other, seed=0, maxIter=200, featuresCol="features", predictionCol="cluster").fit(vec)
        inertias.append((other, 0, model.summary.trainingCost))
    assigned = best[0].transform(vec).select("user_id", F.col("cluster").cast("int").alias("cluster"), *SEGMENT_FEATURES)
    profiles = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"mean_{c}") for c in SEGMENT_FEATURES])
    return assigned.select("user_id", "cluster"), profiles, inertias


def viewer_segments_kmeans(spark: SparkSession, base_dir: str, k: int = 4, target: str | None = None) -> DataFrame:
    """Behaviour segments of viewers by k-means.

    ``target`` also gets each segment's size and mean features, and the inertia of every number of segments tried.
    """
    assigned, profiles, tried = segment_viewers(spark, base_dir, k)
    inertia = spark.createDataFrame(tried, "k int, seed int, inertia double")
    tables = {"segments": assigned, "profiles": profiles, "inertia": inertia}
    return publish(spark, target or scratch_path(spark, "viewer-segments"), tables)["segments"]
