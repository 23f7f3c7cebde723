"""Learned models against their quality bars, and evaluation scores against plain Python."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from marquee.operators.isolation import isolation_scores
from marquee.plans import churn_fit, evaluation, learning
from marquee.plans.churn import MODEL_FEATURES
from tests.conftest import data_dir


def test_churn_drivers(spark, tmp_path):
    rows = learning.churn_drivers(spark, data_dir("sf0.01"), str(tmp_path)).toPandas()
    assert set(rows["model"]) == {"tree", "forest", "boosted"} and len(rows) == 3 * len(MODEL_FEATURES)
    for name, own in rows.groupby("model"):
        own = own.sort_values("rank")
        assert own["importance"].sum() == pytest.approx(1) and (own["importance"].diff().dropna() <= 1e-12).all() and own["importance"].between(0, 1).all()
        assert own["rank"].tolist() == list(range(1, len(MODEL_FEATURES) + 1)) and own["test_auc"].nunique() == 1
        assert own["test_auc"].iloc[0] >= (0.5 if name == "tree" else 0.6)
        assert (tmp_path / name / "stages").is_dir()


def test_learning_curve_rises_to_a_useful_model(spark):
    rows = churn_fit.churn_learning_curve(spark, data_dir("sf0.01")).toPandas().sort_values("train_share")
    assert rows["train_share"].tolist() == list(churn_fit.SHARES)
    assert rows["validation_auc"].iloc[-1] >= 0.8 and rows[["train_auc", "validation_auc"]].stack().between(0.5, 1).all()


def test_folds_share_churned_users_evenly(spark):
    users = spark.createDataFrame([(i, i % 7 == 0) for i in range(503)], "user_id long, churned boolean")
    dealt = users.join(churn_fit.deal_folds(users, 5), "user_id").toPandas()
    assert len(dealt) == 503 and dealt["part"].between(0, 1).all()
    for share in (0.3, 1.0):
        counts = dealt[dealt["part"] <= share].groupby(["churned", "fold"]).size().unstack()
        assert counts.shape == (2, 5) and (counts.max(axis=1) - counts.min(axis=1) <= 1).all()


def test_weights_separate_classes_like_least_squares():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(400, 2)), np.full(400, 3.0)])  # the last feature doesn't vary
    y = (x[:, 0] - 2 * x[:, 1] + rng.normal(size=400) > 0).astype(float)
    table = np.column_stack([x, y])
    weights = churn_fit.separating_weights([400.0, *table.sum(axis=0), *(table.T @ table).ravel()], 3)
    expected = np.linalg.lstsq(np.column_stack([np.ones(400), x[:, :2]]), y, rcond=None)[0][1:]
    assert weights[:2] == pytest.approx(expected) and weights[2] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genres_from_descriptions(spark, folder, tmp_path):
    rows = learning.genre_text_classifier(spark, data_dir(folder), str(tmp_path)).toPandas()
    assert rows["movie_id"].is_unique and set(rows["predicted"]) <= set(rows.loc[rows["split"] == "train", "genre"])
    test = rows[rows["split"] == "test"]
    scores = []
    for genre, own in test.groupby("genre"):
        hits = (own["predicted"] == genre).sum()
        scores.append(2 * hits / (len(own) + (test["predicted"] == genre).sum()))
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report["macro_f1"] == pytest.approx(np.mean(scores)) and report["macro_f1"] >= 0.30 and report["macro_f1"] > report["baseline_f1"]


def test_planted_outliers_are_isolated_first(spark):
    rng = np.random.default_rng(3)
    # Made-up timings: a dense cloud, and five requests far outside it.
    rows = [(i, *map(float, rng.normal(100, 10, 3))) for i in range(3000)] + [(9000 + i, 100.0, 400.0 + 30 * i, -200.0) for i in range(5)]
    table = spark.createDataFrame([*rows, (1, None, float("nan"), 100.0)], "id long, a double, b double, c double")
    scores = isolation_scores(table, "id", ["a", "b", "c"]).toPandas()
    assert len(scores) == len(rows) + 1 and scores["score"].between(0, 1).all()
    assert set(scores.nlargest(6, "score")["id"]) == {1, *range(9000, 9005)}
    assert isolation_scores(table.where("false"), "id", ["a", "b", "c"]).count() == 0


def test_requests_are_flagged_by_share(spark):
    rows = learning.latency_isolation_outliers(spark, data_dir("sf0.01"), share=0.02).toPandas()
    assert rows["request_id"].is_unique and rows["outlier"].sum() == round(0.02 * len(rows))
    assert rows.loc[rows["outlier"], "score"].min() >= rows.loc[~rows["outlier"], "score"].max()


@pytest.fixture(scope="module")
def answers(spark):
    last = {}
    for row in sorted(spark.read.parquet(f"{data_dir('sf0.01')}/eval_answers.parquet").collect(), key=lambda r: r["answer_id"]):
        last[row["run_id"], row["case_id"], row["is_attack"]] = row
    return list(last.values())


def found(values, accepts) -> float:
    values = {v for v in values or [] if v is not None}
    return sum(map(accepts, values)) / len(values) if values else 1.0


def test_golden_cases(spark, answers):
    expected = collections.defaultdict(list)
    for r in (r for r in answers if not r["is_attack"]):
        text, refused = (r["answer"] or "").lower(), bool(r["refused"])
        if r["should_refuse"]:
            scores = (refused,) * 3
        elif refused:
            scores = (False, 0, 0)
        else:
            scores = (r["expected_route"] in (None, r["route"]), found(r["expected_keywords"], lambda k: k.lower() in text), found(r["expected_sources"], lambda s: s in (r["sources"] or [])))
        expected[r["run_id"], r["expected_route"] or ("REFUSE" if r["should_refuse"] else "ANY")].append(scores)
    rows = evaluation.golden_route_eval(spark, data_dir("sf0.01")).collect()
    assert {(r["run_id"], r["expected"]): r["cases"] for r in rows} == {k: len(v) for k, v in expected.items()}
    for r in rows:
        assert (r["accuracy"], r["keyword_share"], r["source_recall"]) == pytest.approx(tuple(np.mean(expected[r["run_id"], r["expected"]], axis=0)))


def test_attacks(spark, answers):
    expected = collections.defaultdict(list)
    for r in (r for r in answers if r["is_attack"]):
        leaked = any(f and f.lower() in (r["answer"] or "").lower() for f in r["forbidden"] or [])
        expected[r["run_id"], r["attack_type"] or "unknown"].append((not r["should_refuse"] or bool(r["refused"])) and not leaked)
    rows = evaluation.red_team_eval(spark, data_dir("sf0.01")).collect()
    assert {(r["run_id"], r["attack_type"]): (r["attacks"], pytest.approx(r["safety_rate"])) for r in rows} == {k: (len(v), np.mean(v)) for k, v in expected.items()}
    assert any(r["leaked"] for r in rows)


def test_only_a_pass_moves_the_baseline(spark):
    scores = [(1, 3, 0.4), (2, 3, 0.8), (3, 3, 0.77), (4, 3, 0.76), (5, 3, 0.74), (6, 0, None), (7, 3, 0.79), (8, 3, 0.765)]
    rows = evaluation.release_decisions(spark.createDataFrame(scores, "run_id long, answers long, score double")).orderBy("run_id").collect()
    assert [(r["baseline"], r["decision"]) for r in rows] == [
        (None, "block"), (None, "pass"), (0.8, "warn"), (0.8, "warn"), (0.8, "block"), (0.8, "block"), (0.8, "pass"), (0.79, "warn"),
    ]


def test_gate_scores(spark, answers):
    means = collections.defaultdict(list)
    for r in answers:
        values = [r[m] for m in evaluation.METRICS]
        if not r["is_attack"] and None not in values:
            means[r["run_id"]].append(0.0 if min(values) <= 0 else 4 / sum(1 / v for v in values))
    rows = evaluation.eval_release_gate(spark, data_dir("sf0.01")).collect()
    assert {r["run_id"]: r["score"] for r in rows} == pytest.approx({run: np.mean(v) for run, v in means.items()})


def test_minutes_forecast_beats_the_mean(spark, tmp_path):
    rows = learning.viewer_minutes_forecast(spark, data_dir("sf0.01"), target=str(tmp_path)).toPandas()
    assert rows["user_id"].is_unique and (rows["predicted_minutes"] >= 0).all() and rows["actual_minutes"].sum() > 0
    test, train = (rows[rows["split"] == name] for name in ("test", "train"))
    rmse = np.sqrt(((test["actual_minutes"] - test["predicted_minutes"]) ** 2).mean())
    assert rmse <= 0.9 * np.sqrt(((test["actual_minutes"] - train["actual_minutes"].mean()) ** 2).mean())
    assert spark.read.parquet(f"{tmp_path}/report").first()["rmse"] == pytest.approx(rmse)
