"""Trained models beside the churn score: what drives churn, a title's genre from its text, and unusual requests."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizer, Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.labels import genre_label
from marquee.operators.isolation import isolation_scores
from marquee.operators.ordered import rank_auc
from marquee.operators.ranking import dense_number, latest_per_key
from marquee.operators.text import tokens
from marquee.plans.churn import MODEL_FEATURES, stratified_split
from marquee.plans.models import training_frame
from marquee.plans.warehouse import staging_watch_events
from marquee.session import scratch_path
from marquee.sources.tables import read_table


def tree_models() -> dict[str, Pipeline]:
    """A shallow tree, a random forest and a boosted model over the churn inputs, gaps filled by training medians."""
    filled = [f"{c}_filled" for c in MODEL_FEATURES]
    common = {"featuresCol": "features", "labelCol": "label", "weightCol": "weight", "seed": 42}
    models = {
        "tree": DecisionTreeClassifier(maxDepth=3, **common),
        "forest": RandomForestClassifier(numTrees=100, maxDepth=5, minInstancesPerNode=5, **common),
        "boosted": GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.1, minInstancesPerNode=5, **common),
    }
    inputs = [Imputer(inputCols=MODEL_FEATURES, outputCols=filled, strategy="median"), VectorAssembler(inputCols=filled, outputCol="features")]
    return {name: Pipeline(stages=[*inputs, model]) for name, model in models.items()}


def churn_drivers(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """How much each feature reduces impurity in three tree models of churn, and the models' AUC on test users.

    The fitted models are saved below ``target`` by name.
    """
    target = target or scratch_path(spark, "churn-drivers")
    data, _, _ = training_frame(spark, base_dir)
    data.select("user_id", "split", "label", "weight", *MODEL_FEATURES).write.parquet(f"{target}/inputs")
    data = spark.read.parquet(f"{target}/inputs")
    rows = []
    for name, pipeline in tree_models().items():
        model = pipeline.fit(data.where("split = 'train'"))
        model.save(f"{target}/{name}")
        scored = model.transform(data.where("split = 'test'")).withColumn("churn_probability", vector_to_array("probability")[1])
        auc = rank_auc(scored, F.col("label") == 1, "churn_probability").first()["auc"]
        shares = model.stages[-1].featureImportances.toArray()
        order = sorted(range(len(MODEL_FEATURES)), key=lambda i: (-shares[i], MODEL_FEATURES[i]))
        rows += [(name, MODEL_FEATURES[i], float(shares[i]), rank, auc) for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int, test_auc double")


def class_quality(predicted: DataFrame, label: str, prediction: str) -> DataFrame:
    """``<label>, titles, precision, recall, f1`` of every class that occurs as a label."""
    hits = predicted.groupBy(label).agg(F.count("*").alias("titles"), F.count_if(F.col(label) == F.col(prediction)).alias("hits"))
    named = predicted.groupBy(F.col(prediction).alias(label)).agg(F.count("*").alias("named"))
    joined = hits.join(named, label, "left").fillna(0, ["named"])
    precision, recall = F.col("hits") / F.greatest("named", F.lit(1)), F.col("hits") / F.col("titles")
    return joined.select(label, "titles", precision.alias("precision"), recall.alias("recall"), (2 * F.col("hits") / (F.col("titles") + F.col("named"))).alias("f1"))


def genre_text_classifier(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Every labelled title's genre as its description suggests, learned from three quarters of each genre.

    ``target`` gets the model, the F1 of each genre on test titles as ``genres`` and their mean beside that of always
    naming the largest genre as ``report``.
    """
    target = target or scratch_path(spark, "genre-model")
    movies = read_table(spark, base_dir, "movies", ["movie_id", "genre", "description"]).where("genre is not null and description is not null")
    labelled = movies.select("movie_id", genre_label("genre").alias("genre"), tokens(F.col("description")).alias("terms"))
    labelled.join(stratified_split(labelled, "movie_id", "genre").select("movie_id", "split"), "movie_id").write.parquet(f"{target}/titles")
    titles = spark.read.parquet(f"{target}/titles")
    train = titles.where("split = 'train'")
    sizes = train.groupBy("genre").agg(F.count("*").alias("n"))
    weighted = train.join(sizes.select("genre", (1 / F.col("n")).alias("weight")), "genre")
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="keep").fit(train)
    model = Pipeline(stages=[
        indexer, CountVectorizer(inputCol="terms", outputCol="counts", minDF=2, vocabSize=1 << 18, binary=True), IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(weightCol="weight", modelType="complement"), IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ]).fit(weighted)
    model.save(f"{target}/model")
    model.transform(titles).select("movie_id", "split", "genre", "predicted").write.parquet(f"{target}/predictions")
    found = spark.read.parquet(f"{target}/predictions")
    test = found.where("split = 'test'")
    class_quality(test, "genre", "predicted").write.parquet(f"{target}/genres")
    largest = class_quality(test.withColumn("predicted", F.lit(indexer.labels[0] if indexer.labels else None)), "genre", "predicted")
    quality = spark.read.parquet(f"{target}/genres").agg(F.avg("f1").alias("macro_f1")).crossJoin(largest.agg(F.avg("f1").alias("baseline_f1")))
    quality.write.parquet(f"{target}/report")
    return found


STAGES = ["embedding_ms", "retrieval_ms", "rerank_ms", "llm_ms"]


def latency_isolation_outliers(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """How easily each assistant request is set apart by its stage timings; the first ``share`` of them are outliers.

    Copies of a log line count once. Ties go to smaller request ids.
    """
    log = latest_per_key(read_table(spark, base_dir, "assistant_log"), ["request_id"], [F.desc("logged_at")]).select("request_id", *STAGES)
    scores = isolation_scores(log, "request_id", STAGES).join(log, "request_id")
    ranked = dense_number(scores.withColumn("_order", -F.col("score")), ["_order", "request_id"], "place")
    flagged = round(share * log.count())
    return ranked.select("request_id", *STAGES, "score", "place", (F.col("place") <= flagged).alias("outlier"))


HABITS = ["minutes_30", "minutes_90", "minutes_all", "sessions_30", "sessions_90", "days_idle", "days_signed_up"]


def viewing_habits(users: DataFrame, events: DataFrame, cut: str) -> DataFrame:
    """What was known of each user before ``cut``: minutes and sessions of the last 30 and 90 days and before, idle and total days."""
    before = F.date_diff(F.lit(cut).cast("date"), "event_date")
    past = events.where(F.col("watch_started") < F.lit(cut).cast("timestamp")).withColumn("ago", before).groupBy("user_id").agg(
        *[F.sum(F.when(F.col("ago") <= n, F.col("watch_minutes"))).alias(f"minutes_{n}") for n in (30, 90)], F.sum("watch_minutes").alias("minutes_all"),
        *[F.count_if(F.col("ago") <= n).alias(f"sessions_{n}") for n in (30, 90)], F.min("ago").alias("days_idle"),
    )
    signed = F.greatest(F.date_diff(F.lit(cut).cast("date"), "signup_date"), F.lit(0))
    joined = users.join(past, "user_id", "left").withColumn("days_signed_up", signed).fillna(999, ["days_idle"]).fillna(0, [c for c in HABITS if c != "days_idle"])
    return joined.select("user_id", *[F.col(c).cast("double").alias(c) for c in HABITS])


def viewer_minutes_forecast(spark: SparkSession, base_dir: str, as_of: str = "2027-01-01", days: int = 30, target: str | None = None) -> DataFrame:
    """Every user's watch minutes of the ``days`` before ``as_of``, as a regularised regression predicts them from earlier habits.

    ``target`` gets the model and its features, and the errors on test users beside those of predicting the mean.
    """
    target = target or scratch_path(spark, "minutes-forecast")
    cut = (dt.date.fromisoformat(as_of) - dt.timedelta(days)).isoformat()
    users = read_table(spark, base_dir, "users", ["user_id", "signup_date", "churned"])
    events = staging_watch_events(spark, base_dir).where("user_id is not null")
    window = (F.col("watch_started") >= F.lit(cut).cast("timestamp")) & (F.col("watch_started") < F.lit(as_of).cast("timestamp"))
    actual = events.where(window).groupBy("user_id").agg(F.sum("watch_minutes").cast("long").alias("actual_minutes"))
    split = stratified_split(users.select("user_id", "churned"), "user_id", "churned").select("user_id", "split")
    rows = viewing_habits(users, events, cut).join(split, "user_id").join(actual, "user_id", "left").fillna(0, ["actual_minutes"])
    rows.withColumn("label", F.col("actual_minutes").cast("double")).write.parquet(f"{target}/inputs")
    rows = spark.read.parquet(f"{target}/inputs")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=1.0, elasticNetParam=0.5)
    model = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="features"), regression]).fit(rows.where("split = 'train'"))
    model.save(f"{target}/model")
    mean = rows.where("split = 'train'").agg(F.avg("label")).first()[0] or 0.0
    scored = model.transform(rows).withColumn("predicted_minutes", F.greatest(F.nanvl("prediction", F.lit(mean)), F.lit(0.0)))
    scored.select("user_id", "split", "actual_minutes", "predicted_minutes").write.parquet(f"{target}/predictions")
    found = spark.read.parquet(f"{target}/predictions")
    error, away = F.col("actual_minutes") - F.col("predicted_minutes"), F.col("actual_minutes") - mean
    found.where("split = 'test'").agg(
        F.avg(F.abs(error)).alias("mean_absolute_error"), F.sqrt(F.avg(error**2)).alias("rmse"), F.sqrt(F.avg(away**2)).alias("mean_rmse"),
        (1 - F.try_divide(F.sum(error**2), F.var_pop("actual_minutes") * F.count("*"))).alias("r_squared"), F.lit(",".join(HABITS)).alias("features"),
    ).write.parquet(f"{target}/report")
    return found
