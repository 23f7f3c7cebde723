"""Targets against a division in rounds, and taken words against the targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from marquee.llm import mixing
from tests.llm.samples import documents, sample_texts


def shares(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Share out round by round: fix the sources that are above their limit, divide the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_weight = sum(w for s, w in weight.items() if s not in fixed)
        target = {s: rest * w / open_weight for s, w in weight.items() if s not in fixed}
        above = {s: most * sizes[s] for s, t in target.items() if t > most * sizes[s]}
        if not above:
            return fixed | target
        fixed |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10, None: 2}, {"a": 1000, "b": 1, "c": 1, "d": 5}, {"x": 7}, {"a": 0, "b": 4, "c": 9}, {"é": 3, "z": 3, "Z": 90}])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shares(sizes))


def test_mix_meets_targets(spark):
    texts = sample_texts(900)
    docs = documents(spark, texts)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, target, largest, source = defaultdict(int), {}, defaultdict(int), {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        own = source[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[own] += r["taken"]
        target[own] = r["target"]
        largest[own] = max(largest[own], r["size"])
    for own in target:
        assert abs(taken[own] - target[own]) <= largest[own] / 2 + 1e-6
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in again}


def test_empty_table_and_texts_without_words(spark):
    assert mixing.mix_sources(documents(spark, ["x"]).where("false")).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]
