"""Isolation trees: rows that few random cuts set apart from all others are outliers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_depth(rows: np.ndarray) -> np.ndarray:
    """Expected number of random cuts that set one of so many rows apart."""
    n = np.maximum(rows, 2).astype(np.float64)
    return np.where(rows < 2, 0.0, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n)


@dataclass
class Forest:
    """Complete binary trees: node i's children are 2i + 1 and 2i + 2; a leaf has the feature -1 and its depth."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1 for every row; the easier to isolate, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(math.log2(len(feature) + 1)) - 1):
                inner = feature[node] >= 0
                node = np.where(inner, 2 * node + 1 + (rows[every, feature[node]] >= cut[node]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def grow_forest(sample: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 42) -> Forest:
    """Trees of ``rows`` sampled rows each, cut at random places between the least and greatest value of a feature."""
    rng = np.random.default_rng(seed)
    rows = min(rows, len(sample))
    height = max(1, math.ceil(math.log2(max(rows, 2))))
    feature, cut = np.full((trees, 2 ** (height + 1) - 1), -1), np.zeros((trees, 2 ** (height + 1) - 1))
    depth = np.zeros_like(cut)
    for tree in range(trees):
        parts = {0: sample[rng.choice(len(sample), rows, replace=False)]}
        for node in range(feature.shape[1]):
            own = parts.pop(node, None)
            if own is None:
                continue
            level = int(math.log2(node + 1))
            spread = np.flatnonzero(own.max(axis=0) > own.min(axis=0)) if len(own) > 1 else []
            if level == height or not len(spread):
                depth[tree, node] = level + float(mean_depth(np.array(len(own))))
                continue
            feature[tree, node] = rng.choice(spread)
            values = own[:, feature[tree, node]]
            cut[tree, node] = rng.uniform(values.min(), values.max()) or values.max()
            right = values >= cut[tree, node]
            parts[2 * node + 1], parts[2 * node + 2] = own[~right], own[right]
    return Forest(feature, cut, depth, max(float(mean_depth(np.array(rows))), 1e-9))


def isolation_scores(df: DataFrame, id_col: str, features: Sequence[str], trees: int = 100, rows: int = 256, seed: int = 42) -> DataFrame:
    """``id_col, score`` for every row, by trees grown on at most ``trees * rows`` rows chosen by hash.

    Missing and non-finite values count as 0. An empty table gives an empty result.
    """
    clean = df.select(id_col, *[F.coalesce(F.when(F.abs(c) < float("inf"), F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in features])
    sample = clean.orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(trees * rows).select(*features).toPandas().to_numpy(np.float64)
    id_type = df.schema[id_col].dataType.simpleString()
    if not len(sample):
        return df.select(id_col, F.lit(0.0).alias("score")).limit(0)
    forest = grow_forest(sample, trees, rows, seed)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in features], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(forest.scores(values))], names=[id_col, "score"])

    return clean.mapInArrow(score, f"{id_col} {id_type}, score double")
