"""Search results against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import nearest


def plain_search(rows: dict[int, np.ndarray], queries: list[int], k: int, scale: float) -> dict:
    whole = {i: [math.floor(scale * float(x)) for x in v] for i, v in rows.items()}
    out = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out[q] = [(rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


@pytest.mark.parametrize("width,count,spread,scale", [(64, 700, 1.0, 64.0), (10, 300, 0.02, 64.0), (5, 12, 1.0, 64.0), (32, 300, 1e6, 64.0)])
def test_search_equals_all_products(spark, width, count, spread, scale):
    rng = np.random.default_rng(width)
    rows = {i: rng.normal(0, spread, width).astype(np.float32) for i in range(count)}
    for i in range(20, min(count, 90)):
        rows[i] = rows[i % 7]
    odd = [(-1, None), (-2, [float("nan")] * width), (-3, [float("inf")] * width), (-20, [None] * width), (None, [0.5] * width)]
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in rows.items()] + [(*r, 0.0) for r in odd], "vec_id long, embedding array<float>, score double")
    found = nearest.top_matches(table.repartition(4), F.col("vec_id") % 20 == 0, k=20, scale=scale, query_block=16, row_block=200)
    got: dict = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    assert got == plain_search(rows, [i for i in rows if i % 20 == 0], 20, scale)


def test_bound_is_never_below_the_product():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-60, 60, (50, 30)), rng.integers(-60, 60, (70, 30))
    for segments in (1, 4, 7, 15):
        assert (nearest.segment_statistics(a, segments) @ nearest.segment_statistics(b, segments).T >= a @ b.T - 1e-6).all()


def test_repeated_ids_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [0.5]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    asked = F.col("vec_id") == 0
    assert [tuple(r) for r in nearest.top_matches(table, asked, scale=2.0).collect()] == [(0, 1, 1, 4)]
    assert nearest.top_matches(table.where("false"), asked).count() == 0
