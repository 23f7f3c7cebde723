"""Lines through points that least squares suits badly: points with outliers, and points with errors in both variables.

Every fit needs only sums over the points, so nothing but these sums reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deming_line(points: DataFrame, x: str = "x", y: str = "y", ratio: float = 1.0) -> tuple[float, float] | None:
    """Slope and intercept when both variables have errors, those of ``y`` with ``ratio`` times the variance of those of ``x``.

    A ratio of 1 minimises the distances at right angles to the line. None if there is no such line: with no points, or when
    the variables don't vary together.
    """
    known = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = known.agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("c")).first()
    if not s["c"]:
        return None
    gap = s["vy"] - ratio * s["vx"]
    slope = (gap + math.sqrt(gap**2 + 4 * ratio * s["c"] ** 2)) / (2 * s["c"])
    return slope, s["my"] - slope * s["mx"]


def least_absolute_line(points: DataFrame, x: str = "x", y: str = "y", most: int = 60, tolerance: float = 1e-7) -> tuple[float, float] | None:
    """Slope and intercept with the smallest sum of absolute errors, so that a few far points hardly move the line.

    Weighted least squares, repeated with weights of one over each point's last error, until the sum falls by less than
    ``tolerance`` of itself, and ``most`` times at most. None without points or if ``x`` doesn't vary.
    """
    known = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    start = known.agg(F.avg("x").alias("x"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"), F.var_pop("x").alias("v")).first()
    if not start["v"]:
        return None
    middle = start["x"]  # x is taken from here, which keeps the sums precise
    slope, level = start["slope"], start["intercept"] + start["slope"] * middle
    from_middle = F.col("x") - middle
    best, floor, before = (slope, level), None, math.inf
    for _ in range(most):
        error = F.abs(F.col("y") - level - slope * from_middle)
        weight = 1 / F.greatest(error, F.lit(floor or 1.0))
        s = known.agg(
            F.sum(error).alias("total"), F.avg(error).alias("mean"), F.sum(weight).alias("w"), F.sum(weight * from_middle).alias("x"),
            F.sum(weight * F.col("y")).alias("y"), F.sum(weight * from_middle**2).alias("xx"), F.sum(weight * from_middle * F.col("y")).alias("xy"),
        ).first()
        if s["total"] < before:
            best = slope, level
        if not s["total"] or (floor and abs(before - s["total"]) <= tolerance * s["total"]):
            break
        before, floor = min(before, s["total"]), max(1e-9, (floor or s["mean"]) / 4)
        spread = s["w"] * s["xx"] - s["x"] ** 2
        if spread <= 0:
            break
        slope = (s["w"] * s["xy"] - s["x"] * s["y"]) / spread
        level = (s["y"] - slope * s["x"]) / s["w"]
    return best[0], best[1] - best[0] * middle
