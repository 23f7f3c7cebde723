"""Held-out accuracy of the language and quality models on made-up texts, their slopes, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language, quality
from tests.llm.samples import documents

SYLLABLES = {"aa": ["tion", "ing", "the", "er"], "bb": ["ung", "keit", "sch", "ü"], "cc": ["eau", "aux", "é", "oi"]}
ODD = [None, "", " \n", "123 456 --", "x", "w" * 30000]


def made_up(rnd: random.Random, lang: str, count: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(count))


def test_languages_of_new_documents(spark):
    rnd = random.Random(1)
    rows = [(i, made_up(rnd, lang, rnd.choice([3, 20, 400])), lang) for i in range(300) for lang in [rnd.choice(list(SYLLABLES))]]
    table = spark.createDataFrame(rows + [(1000 + i, t, "aa") for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 150 or doc_id >= 1000"))
    got = {r["doc_id"]: r for r in language.predict_languages(table.drop("lang"), model).collect()}
    assert len(got) == 300 + len(ODD) and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([got[i]["lang"] == lang for i, _, lang in rows[150:]]) > 0.97
    assert [got[1000 + i]["lang"] for i in range(4)] == ["und"] * 4
    import pyarrow as pa

    found, words = model.label(pa.array([made_up(rnd, "aa", 30) + " " + made_up(rnd, "bb", 30)]))
    assert (found[:30].argmax(1) == 0).mean() > 0.9 and (found[30:].argmax(1) == 1).mean() > 0.9
    assert {r["lang"] for r in language.predict_languages(table, language.fit_languages(table.where("false"))).collect()} == {"und"}
    assert language.predict_languages(table.where("false"), model).count() == 0


def test_chain_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    found, expected = language.marginals(scores, np.array([[True, True, True, False]]), moves)
    total, single, pairs = 0.0, np.zeros((3, 3)), np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, k in enumerate(path):
            single[t, k] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    assert np.allclose(found[0, :3], single / total) and np.allclose(expected, pairs / total)


def test_quality_of_new_documents(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        good = rnd.random() < 0.7
        text = made_up(rnd, "aa", rnd.choice([30, 200, 900]))
        rows.append((i, text if good else text.upper().replace(" ", " | "), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(table.select("doc_id", "text"), table.where("doc_id < 200"))
    scored = documents(spark, [t for _, t, _ in rows] + ODD).withColumn("score", quality.quality_score(model, F.col("text"))).collect()
    got = {r["doc_id"]: r["score"] for r in scored}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 400 + len(ODD)
    assert np.mean([(got[i] >= quality.GOOD) == bool(good) for i, _, good in rows[200:]]) > 0.97
    assert quality.fit_quality(table.select("doc_id", "text"), table.where("quality = 1")) == 1.0
    assert quality.fit_quality(table.select("doc_id", "text"), table.where("false")) == 0.5
    assert table.where("false").select(quality.quality_score(model, F.col("text"))).count() == 0


def test_slopes_of_the_attention_model():
    rng = np.random.default_rng(4)
    x, first, y = rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]), np.array([1.0, 0.0, 1.0])
    model = quality.fit_attention(x, first, y, steps=3, codes=4, gates=3)

    def loss() -> float:
        score = model.forward(x, first)["score"]
        return -float(np.sum(y * np.log(score) + (1 - y) * np.log(1 - score)))

    f = model.forward(x, first)
    for name, slope in model.gradients(f, first, f["score"] - y).items():
        kept = model.weights[name]
        step = rng.normal(size=np.shape(kept)) * 1e-5
        model.weights[name] = kept + step
        up = loss()
        model.weights[name] = kept - step
        down = loss()
        model.weights[name] = kept
        assert (up - down) / 2 == pytest.approx(float(np.sum(slope * step)), rel=1e-3, abs=1e-12)
