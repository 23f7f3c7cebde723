"""Fitted lines against exhaustive searches, and forecast ranges against a plain walk."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from marquee.operators.lines import deming_line, least_absolute_line


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 50, 60)
    y = 3 + 0.5 * x + rng.normal(0, 1, 60)
    y[:6] += 80  # made-up outliers
    return x, y, spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0), (2.0, None)], "x double, y double")


def test_least_absolute_line_beats_every_line_through_two_points(points):
    x, y, table = points
    slope, intercept = least_absolute_line(table)
    best = min(np.abs(y - y[i] - (x - x[i]) * (y[j] - y[i]) / (x[j] - x[i])).sum() for i, j in combinations(range(len(x)), 2))
    assert np.abs(y - intercept - slope * x).sum() <= best * 1.001 and slope == pytest.approx(0.5, abs=0.05)


def test_deming_line_has_the_smallest_distances(points):
    x, y, table = points
    slope, intercept = deming_line(table)
    distance = lambda a, b: ((y - b - a * x) ** 2).sum() / (1 + a**2)
    assert all(distance(slope, intercept) <= distance(slope + da, intercept + db) for da in (-0.01, 0, 0.01) for db in (-0.1, 0, 0.1))


def test_points_without_a_line(spark):
    for rows in ([], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0)]):
        table = spark.createDataFrame(rows, "x double, y double")
        assert least_absolute_line(table) is None and deming_line(table) is None
