"""Churn modelling: per-user features as of a date, engineered inputs, reproducible splits, a stand-in
risk score with its evaluation, feature ranking, MLlib training and nightly scoring, segmentation and
the retention target list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.labels import country_code, genre_label, plan_label, utc_date
from marquee.operators.ordered import exact_quantiles, rank_auc
from marquee.operators.ranking import dense_number, latest_per_key, top_k_per_group
from marquee.plans.ingest import convert_to_sgd
from marquee.session import scratch_path
from marquee.sources.tables import read_table
from marquee.sources.versions import publish

AS_OF = "2027-01-01"


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def feature_table(users, events, tickets, subs, fx, as_of: str = AS_OF) -> DataFrame:
    """One row per user: tenure, mean minutes, recency, tickets and monthly spend as of ``as_of``."""
    cut = F.lit(as_of).cast("date")
    cut_ts = F.lit(as_of).cast("timestamp")
    watch = events.where(F.col("user_id").isNotNull() & (F.col("watch_started") < cut_ts)).groupBy("user_id").agg(
        F.avg("watch_minutes").alias("watch_minutes_avg"), F.max("watch_started").alias("_last")
    )
    tk = tickets.where(F.col("user_id").isNotNull() & (F.col("created_at") < cut_ts)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_tickets")
    )
    current = latest_per_key(
        subs.where(F.col("start_date") < cut), ["user_id"], [F.col("start_date").desc(), F.col("subscription_id").desc()]
    )
    spend = convert_to_sgd(current, fx)[0].select("user_id", F.col("amount_sgd").alias("monthly_spend_sgd"))
    tenure = F.round(F.datediff(cut, F.col("signup_date")).cast("decimal(20,6)") / F.lit(30.44).cast("decimal(10,2)"), 1)
    return (
        users.join(watch, "user_id", "left").join(tk, "user_id", "left").join(spend, "user_id", "left")
        .select(
            "user_id",
            country_code("country").alias("country"),
            plan_label("plan").alias("plan"),
            tenure.cast("double").alias("tenure_months"),
            "watch_minutes_avg",
            F.datediff(cut, utc_date("_last")).alias("days_since_last_watch"),
            F.coalesce("_tickets", F.lit(0)).cast("int").alias("support_tickets_count"),
            "monthly_spend_sgd",
            "churned",
        )
    )


def _inputs(spark: SparkSession, base_dir: str) -> dict:
    return {
        "users": read_table(spark, base_dir, "users", ["user_id", "country", "plan", "signup_date", "churned"]),
        "events": read_table(spark, base_dir, "watch_events", ["user_id", "watch_started", "watch_minutes"]),
        "tickets": read_table(spark, base_dir, "support_tickets", ["user_id", "created_at"]),
        "subs": read_table(spark, base_dir, "subscriptions", ["subscription_id", "user_id", "plan", "start_date", "currency", "amount_local"]),
        "fx": read_table(spark, base_dir, "fx_rates"),
    }


def churn_feature_table(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per-user churn features and label as of a date."""
    return feature_table(**_inputs(spark, base_dir), as_of=as_of)


_FEATURES_SQL = """
WITH w AS (SELECT user_id, avg(watch_minutes) AS wma, max(watch_started) AS last
           FROM watch_events WHERE user_id IS NOT NULL AND watch_started < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1),
tk AS (SELECT user_id, count(*) AS n FROM support_tickets WHERE user_id IS NOT NULL AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date DESC, subscription_id DESC) AS rn
                       FROM subscriptions WHERE start_date < DATE '2027-01-01') WHERE rn = 1),
r AS (SELECT DISTINCT * FROM fx_rates WHERE units_per_usd IS NOT NULL),
sp AS (SELECT c.user_id, upper(trim(c.currency)) AS cur, c.amount_local,
              (SELECT r.units_per_usd FROM r WHERE r.currency = upper(trim(c.currency)) AND r.rate_date <= c.start_date ORDER BY r.rate_date DESC LIMIT 1) AS rate,
              (SELECT r.units_per_usd FROM r WHERE r.currency = 'SGD' AND r.rate_date <= c.start_date ORDER BY r.rate_date DESC LIMIT 1) AS sgd
       FROM cur c),
spend AS (SELECT user_id, CASE WHEN cur = 'SGD' THEN CAST(amount_local AS DOUBLE)
                               WHEN cur IN ('MYR','IDR','PHP','THB','VND','INR') THEN CAST(amount_local AS DOUBLE) / rate * sgd END AS spend FROM sp),
features AS (
  SELECT u.user_id, upper(trim(u.country)) AS country,
         upper(substr(trim(u.plan), 1, 1)) || lower(substr(trim(u.plan), 2)) AS plan,
         CAST(round(CAST(DATE '2027-01-01' - u.signup_date AS DECIMAL(20,6)) / 30.44, 1) AS DOUBLE) AS tenure_months,
         w.wma AS watch_minutes_avg,
         CAST(DATE '2027-01-01' - CAST(w.last AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_since_last_watch,
         CAST(coalesce(tk.n, 0) AS INTEGER) AS support_tickets_count, spend.spend AS monthly_spend_sgd, u.churned
  FROM users u LEFT JOIN w USING (user_id) LEFT JOIN tk USING (user_id) LEFT JOIN spend USING (user_id))
"""

CHURN_FEATURE_TABLE_SQL = _FEATURES_SQL + "SELECT * FROM features"


def engineer(features: DataFrame) -> DataFrame:
    """Engagement score, tenure bucket, imputed and capped spend and one-hot indicators.

    Spend medians per plan and the cap come from exact quantiles; each is one small row per plan.
    """
    spend = features.where(F.col("monthly_spend_sgd").isNotNull())
    med = exact_quantiles(spend, ["plan"], "monthly_spend_sgd", [0.5]).select(F.col("plan").alias("_p"), F.col("q_0_5").alias("_median"))
    cap = exact_quantiles(spend.withColumn("_all", F.lit(1)), ["_all"], "monthly_spend_sgd", [0.25, 0.75]).select(
        (F.col("q_0_75") + 1.5 * (F.col("q_0_75") - F.col("q_0_25"))).alias("_cap")
    )
    t = F.col("tenure_months")
    bucket = (
        F.when((t >= 0) & (t < 3), "new").when((t >= 3) & (t < 12), "growing").when((t >= 12) & (t < 24), "established")
        .when((t >= 24) & (t < 37), "veteran")
    )
    j = features.join(F.broadcast(med), F.col("plan").eqNullSafe(F.col("_p")), "left").crossJoin(F.broadcast(cap))
    filled = F.coalesce(F.col("monthly_spend_sgd"), F.col("_median"))
    score = F.round(F.col("watch_minutes_avg") / (F.col("days_since_last_watch") + 1), 3)
    return j.select(
        "user_id",
        score.alias("engagement_score"),
        bucket.alias("tenure_bucket"),
        F.when(filled.isNotNull(), F.least(filled, F.col("_cap"))).alias("spend_filled"),
        F.when(F.col("country") == "TH", 1.0).otherwise(0.0).alias("is_th"),
        F.when(F.col("country") == "VN", 1.0).otherwise(0.0).alias("is_vn"),
        F.when(bucket == "established", 1.0).otherwise(0.0).alias("is_established"),
    )


def churn_engineered_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived churn model inputs per user."""
    return engineer(churn_feature_table(spark, base_dir))


_ENGINEERED_SQL = _FEATURES_SQL + """
, med AS (SELECT plan, quantile_cont(monthly_spend_sgd, 0.5) AS m FROM features WHERE monthly_spend_sgd IS NOT NULL GROUP BY plan),
cap AS (SELECT quantile_cont(monthly_spend_sgd, 0.75) + 1.5 * (quantile_cont(monthly_spend_sgd, 0.75) - quantile_cont(monthly_spend_sgd, 0.25)) AS c
        FROM features WHERE monthly_spend_sgd IS NOT NULL),
eng AS (
  SELECT f.*, round(watch_minutes_avg / (days_since_last_watch + 1), 3) AS engagement_score,
         CASE WHEN tenure_months >= 0 AND tenure_months < 3 THEN 'new' WHEN tenure_months >= 3 AND tenure_months < 12 THEN 'growing'
              WHEN tenure_months >= 12 AND tenure_months < 24 THEN 'established' WHEN tenure_months >= 24 AND tenure_months < 37 THEN 'veteran' END AS tenure_bucket,
         least(coalesce(monthly_spend_sgd, med.m), cap.c) AS spend_filled,
         CASE WHEN country = 'TH' THEN 1.0 ELSE 0.0 END AS is_th, CASE WHEN country = 'VN' THEN 1.0 ELSE 0.0 END AS is_vn
  FROM features f LEFT JOIN med ON med.plan IS NOT DISTINCT FROM f.plan, cap)
"""

CHURN_ENGINEERED_FEATURES_SQL = _ENGINEERED_SQL + """
SELECT user_id, engagement_score, tenure_bucket, spend_filled, is_th, is_vn,
       CASE WHEN tenure_bucket = 'established' THEN 1.0 ELSE 0.0 END AS is_established FROM eng
"""


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Within each class, the first round(test_fraction x size) keys by MD5 of 'seed|key' are test.

    The order is a global numbering (no single-task window); a class's position is its global number
    minus the size of the classes before it, from a two-row count table.
    """
    h = F.md5(F.concat(F.lit(f"{seed}|"), F.col(key).cast("string")))
    keyed = df.select(key, label, h.alias("_h"))
    numbered = dense_number(keyed, [label, "_h", key], "_g")
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(
        label, "_size",
        F.coalesce(F.sum("_size").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    j = numbered.join(F.broadcast(before), label)
    n_test = F.round(F.col("_size").cast("decimal(20,0)") * F.lit(test_fraction).cast("decimal(10,6)"), 0)
    return j.select(key, label, F.when(F.col("_g") - F.col("_before") <= n_test, "test").otherwise("train").alias("split"))


def churn_stratified_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Reproducible stratified train/test assignment of users by churn class."""
    users = read_table(spark, base_dir, "users", ["user_id", "churned"])
    return stratified_split(users, "user_id", "churned", test_fraction, seed)


CHURN_STRATIFIED_SPLIT_SQL = """
WITH r AS (SELECT user_id, churned, row_number() OVER (PARTITION BY churned ORDER BY md5('42|' || CAST(user_id AS VARCHAR)), user_id) AS rn,
                  count(*) OVER (PARTITION BY churned) AS size FROM users)
SELECT user_id, churned, CASE WHEN rn <= round(CAST(size AS DECIMAL(20,0)) * 0.25, 0) THEN 'test' ELSE 'train' END AS split FROM r
"""


def risk_score(features: DataFrame) -> DataFrame:
    """The stand-in churn risk: d / (d + 30) for d days since the last watch, 1 when never watched."""
    d = F.col("days_since_last_watch")
    return features.withColumn("score", F.when(d.isNull(), F.lit(1.0)).otherwise(d / (d + F.lit(30.0))))


def classification_report(scored: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall, F1, macro F1, AUC and log loss; 0 on an empty denominator."""
    y = F.col(label)
    pos = F.col(score) >= threshold
    p = F.least(F.greatest(F.col(score), F.lit(1e-15)), F.lit(1 - 1e-15))
    g = scored.agg(
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & ~y).alias("tn"), F.count_if(~pos & y).alias("fn"),
        F.avg(F.when(y, -F.log(p)).otherwise(-F.log(1 - p))).alias("log_loss"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f1 = _ratio(2 * prec * rec, prec + rec)
    prec0, rec0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_0 = _ratio(2 * prec0 * rec0, prec0 + rec0)
    auc = rank_auc(scored, y, score)
    return g.crossJoin(F.broadcast(auc)).select(
        "tp", "fp", "tn", "fn", _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), ((f1 + f1_0) / 2).alias("macro_f1"),
        F.coalesce("auc", F.lit(0.0)).alias("auc"), "log_loss",
    )


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk_score(churn_feature_table(spark, base_dir))


def churn_score_evaluation(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Confusion matrix and standard metrics of the stand-in risk score at a fixed threshold."""
    return classification_report(_scored(spark, base_dir), "churned", "score", threshold)


_SCORE_SQL = _FEATURES_SQL + """
, s AS (SELECT user_id, churned, CASE WHEN days_since_last_watch IS NULL THEN 1.0
                                      ELSE days_since_last_watch / (days_since_last_watch + 30.0) END AS score FROM features)
"""

CHURN_SCORE_EVALUATION_SQL = _SCORE_SQL + """
, c AS (SELECT count(*) FILTER (WHERE score >= 0.3 AND churned) AS tp, count(*) FILTER (WHERE score >= 0.3 AND NOT churned) AS fp,
               count(*) FILTER (WHERE score < 0.3 AND NOT churned) AS tn, count(*) FILTER (WHERE score < 0.3 AND churned) AS fn,
               avg(CASE WHEN churned THEN -ln(least(greatest(score, 1e-15), 1 - 1e-15))
                        ELSE -ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)) END) AS log_loss FROM s),
a AS (SELECT sum(CASE WHEN p.churned AND NOT q.churned THEN CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END END)
             / nullif(count(*) FILTER (WHERE p.churned AND NOT q.churned), 0) AS auc
      FROM s p, s q WHERE p.churned AND NOT q.churned),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS re,
             coalesce(tn / nullif(tn + fn, 0), 0) AS pr0, coalesce(tn / nullif(tn + fp, 0), 0) AS re0 FROM c)
SELECT tp, fp, tn, fn, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy, pr AS precision, re AS recall,
       coalesce(2 * pr * re / nullif(pr + re, 0), 0) AS f1,
       (coalesce(2 * pr * re / nullif(pr + re, 0), 0) + coalesce(2 * pr0 * re0 / nullif(pr0 + re0, 0), 0)) / 2 AS macro_f1,
       coalesce(a.auc, 0.0) AS auc, log_loss
FROM m, a
"""

SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def threshold_sweep(scored: DataFrame, label: str, score: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 per threshold, all thresholds in one aggregation; the best F1 marked once."""
    y = F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(F.col(score) >= t).alias(f"p{i}"), F.count_if((F.col(score) >= t) & y).alias(f"tp{i}")]
    g = scored.agg(F.count_if(y).alias("_pos"), *aggs)
    rows = g.select(F.inline(F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"p{i}").alias("predicted_positive"), F.col(f"tp{i}").alias("_tp"), F.col("_pos"))
        for i, t in enumerate(thresholds)
    ])))
    prec, rec = _ratio(F.col("_tp"), F.col("predicted_positive")), _ratio(F.col("_tp"), F.col("_pos"))
    m = rows.select("threshold", "predicted_positive", prec.alias("precision"), rec.alias("recall")).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    best = m.withColumn("_r", F.row_number().over(Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())))
    return best.select("threshold", "predicted_positive", "precision", "recall", "f1", (F.col("_r") == 1).alias("is_best"))


def churn_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stand-in score at thresholds 0.1 to 0.9."""
    return threshold_sweep(_scored(spark, base_dir), "churned", "score")


CHURN_THRESHOLD_SWEEP_SQL = _SCORE_SQL + """
, t AS (SELECT CAST(i AS DOUBLE) / 10 AS threshold FROM range(1, 10) r(i)),
c AS (SELECT t.threshold, count(*) FILTER (WHERE s.score >= t.threshold) AS pp,
             count(*) FILTER (WHERE s.score >= t.threshold AND s.churned) AS tp, count(*) FILTER (WHERE s.churned) AS pos
      FROM t, s GROUP BY t.threshold),
m AS (SELECT threshold, pp AS predicted_positive, coalesce(tp / nullif(pp, 0), 0) AS precision, coalesce(tp / nullif(pos, 0), 0) AS recall FROM c),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT threshold, predicted_positive, precision, recall, f1,
       row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best FROM f
"""


def calibration(scored: DataFrame, label: str, score: str, bins: int = 5) -> DataFrame:
    """Mean score against observed rate in equal-width score bins on [0, 1] (the last bin closed)."""
    s = F.col(score)
    b = F.when(s >= 1.0, F.lit(bins)).otherwise(F.floor(s * bins).cast("int") + 1)
    return scored.where(s.isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("users"), F.avg(score).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("observed_rate")
    )


def churn_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration table of the stand-in churn score in five bins."""
    return calibration(_scored(spark, base_dir), "churned", "score")


CHURN_CALIBRATION_SQL = _SCORE_SQL + """
SELECT CAST(CASE WHEN score >= 1.0 THEN 5 ELSE floor(score * 5) + 1 END AS INTEGER) AS bin, count(*) AS users,
       avg(score) AS mean_score, avg(CAST(churned AS DOUBLE)) AS observed_rate FROM s GROUP BY 1
"""

MODEL_FEATURES = [
    "watch_minutes_avg", "days_since_last_watch", "tenure_months", "support_tickets_count", "engagement_score",
    "is_th", "is_vn", "is_established", "spend_filled",
]


def model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine serving features with the churn label, one row per user."""
    feats = churn_feature_table(spark, base_dir)
    return feats.join(engineer(feats), "user_id").select("user_id", "country", "plan", *MODEL_FEATURES, "churned")


def anova_ranking(df: DataFrame, features: list[str], label: str, k: int = 8) -> DataFrame:
    """One-way ANOVA F of each feature between the label's two classes; rows with a NULL feature are
    left out for that feature only. All features are summarised in one aggregation."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        for cls, cond in (("1", F.col(label)), ("0", ~F.col(label))):
            xc = F.when(cond, x)
            aggs += [F.count(xc).alias(f"{f}_n{cls}"), F.sum(xc).alias(f"{f}_s{cls}"), F.sum(xc * xc).alias(f"{f}_q{cls}")]
    g = df.agg(*aggs)
    entries = []
    for f in features:
        n1, n0 = F.col(f"{f}_n1").cast("double"), F.col(f"{f}_n0").cast("double")
        s1, s0 = F.col(f"{f}_s1"), F.col(f"{f}_s0")
        q1, q0 = F.col(f"{f}_q1"), F.col(f"{f}_q0")
        n = n1 + n0
        grand = (s1 + s0) / n
        ssb = n1 * F.pow(s1 / n1 - grand, 2) + n0 * F.pow(s0 / n0 - grand, 2)
        ssw = (q1 - s1 * s1 / n1) + (q0 - s0 * s0 / n0)
        fstat = F.when((n1 > 0) & (n0 > 0) & (n > 2) & (ssw > 1e-12), ssb / (ssw / (n - 2)))
        entries.append(F.struct(F.lit(f).alias("feature"), fstat.alias("f_statistic")))
    rows = g.select(F.inline(F.array(*entries)))
    r = rows.withColumn("rank", F.row_number().over(Window.orderBy(F.col("f_statistic").desc_nulls_last(), F.col("feature"))))
    return r.select("feature", "f_statistic", F.col("rank").cast("int").alias("rank"), (F.col("rank") <= k).alias("selected"))


def churn_feature_anova(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Churn features ranked by ANOVA F against the churn label, top k selected."""
    return anova_ranking(model_inputs(spark, base_dir), MODEL_FEATURES, "churned", k)


CHURN_FEATURE_ANOVA_SQL = _ENGINEERED_SQL + """
, x AS (SELECT churned, v.feature, v.val FROM eng,
        LATERAL (VALUES ('watch_minutes_avg', CAST(watch_minutes_avg AS DOUBLE)), ('days_since_last_watch', CAST(days_since_last_watch AS DOUBLE)),
                        ('tenure_months', tenure_months), ('support_tickets_count', CAST(support_tickets_count AS DOUBLE)),
                        ('engagement_score', CAST(engagement_score AS DOUBLE)), ('is_th', is_th), ('is_vn', is_vn),
                        ('is_established', CASE WHEN tenure_bucket = 'established' THEN 1.0 ELSE 0.0 END),
                        ('spend_filled', spend_filled)) v(feature, val)
        WHERE v.val IS NOT NULL),
c AS (SELECT feature, churned, count(*) AS n, avg(val) AS m, sum((val) * (val)) AS q, sum(val) AS s FROM x GROUP BY 1, 2),
g AS (SELECT feature, sum(n) AS n, sum(s) / sum(n) AS grand FROM c GROUP BY 1),
f AS (SELECT c.feature, sum(c.n * (c.m - g.grand) ^ 2) AS ssb, sum(c.q - c.s * c.s / c.n) AS ssw, max(g.n) AS n, count(*) AS k
      FROM c JOIN g USING (feature) GROUP BY c.feature),
names AS (SELECT * FROM (VALUES ('watch_minutes_avg'), ('days_since_last_watch'), ('tenure_months'), ('support_tickets_count'),
                         ('engagement_score'), ('is_th'), ('is_vn'), ('is_established'), ('spend_filled')) t(feature)),
ranked AS (SELECT names.feature, CASE WHEN k = 2 AND n > 2 AND ssw > 1e-12 THEN ssb / (ssw / (n - 2)) END AS f_statistic
      FROM names LEFT JOIN f USING (feature))
SELECT feature, f_statistic, CAST(row_number() OVER (ORDER BY f_statistic DESC NULLS LAST, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY f_statistic DESC NULLS LAST, feature) <= 8 AS selected FROM ranked
"""


def retention_targets(spark: SparkSession, base_dir: str, threshold: float = 0.85, target: str | None = None) -> DataFrame:
    """Active subscribers at or above the risk threshold, with mean minutes, idle days, top genre and plan.

    The list is published at ``target`` for the campaign tool.
    """
    scored = _scored(spark, base_dir).where(~F.col("churned") & (F.col("score") >= threshold))
    events = read_table(spark, base_dir, "watch_events", ["user_id", "movie_id"])
    movies = read_table(spark, base_dir, "movies", ["movie_id", "genre"])
    per_title = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_genre = per_title.join(movies.where(F.col("genre").isNotNull()), "movie_id").groupBy(
        "user_id", genre_label("genre").alias("genre")
    ).agg(F.sum("n").alias("n"))
    top = top_k_per_group(per_genre, ["user_id"], [F.col("n").desc(), F.col("genre").asc()], 1, rank_col="_r").select(
        "user_id", F.col("genre").alias("top_genre")
    )
    found = scored.join(top, "user_id", "left").select(
        "user_id", "plan", "score", F.col("watch_minutes_avg").alias("avg_minutes"),
        F.col("days_since_last_watch").alias("idle_days"), "top_genre",
    )
    return publish(spark, target or scratch_path(spark, "retention-targets"), {"targets": found})["targets"]


RETENTION_TARGETS_SQL = _SCORE_SQL + """
, g AS (SELECT w.user_id, upper(substr(trim(m.genre), 1, 1)) || lower(substr(trim(m.genre), 2)) AS genre, count(*) AS n
        FROM watch_events w JOIN movies m ON m.movie_id = w.movie_id WHERE w.user_id IS NOT NULL AND m.genre IS NOT NULL GROUP BY 1, 2),
top AS (SELECT user_id, genre FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rn FROM g) WHERE rn = 1)
SELECT f.user_id, f.plan, s.score, f.watch_minutes_avg AS avg_minutes, f.days_since_last_watch AS idle_days, top.genre AS top_genre
FROM features f JOIN s USING (user_id) LEFT JOIN top USING (user_id)
WHERE NOT f.churned AND s.score >= 0.85
"""
