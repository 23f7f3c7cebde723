"""Exact search for the vectors with the highest inner products, by bounds from segment statistics.

Cut two vectors into equal segments. With segment means m and deviations s, their squared distance is at least the
sum of ``width * ((m - m')^2 + (s - s')^2)``, so their inner product is at most the sum of
``width * (m * m' + s * s')``. Few wide segments give a loose bound cheaply, more narrow ones a closer bound. Pairs
go through the levels from coarse to fine; only those that can still beat a query's k-th best score are
multiplied out. While many pairs of a tile are left, all of it goes through one matrix product; later each pair by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

LEVELS = (4, 16, 32)  # segments
FEW = 1 / 16  # share of a tile from which on pairs are taken one by one
EXACT = 2**53  # doubles hold integers up to here


def whole_components(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, filled up with zeros to ``width``."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    bounds = np.asarray(lists.offsets).astype(np.int64)
    sizes = np.diff(bounds)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(lists.values)[bounds[0] : bounds[-1]]
    return out


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that the bound is an inner product of these rows."""
    width = -(-vectors.shape[1] // segments)
    filled = np.zeros((len(vectors), segments * width))
    filled[:, : vectors.shape[1]] = vectors
    parts = filled.reshape(len(vectors), segments, width)
    return np.concatenate([parts.mean(2), parts.std(2)], 1) * np.sqrt(width)


def _products(left: np.ndarray, right: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``left[q]`` and ``right[r]``."""
    return np.concatenate([np.zeros(0, left.dtype), *[np.einsum("pd,pd->p", left[q[i : i + 65536]], right[r[i : i + 65536]]) for i in range(0, len(q), 65536)]])


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows of one block, ties to smaller ids: the query's number, the row's and the score.

    A row with the query's own id is left out.
    """
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    largest = int(max(np.abs(queries).max(initial=0), np.abs(rows).max(initial=0)))
    kind = np.float64 if largest * largest * max(1, rows.shape[1]) < EXACT else np.int64
    left, right = queries.astype(kind), rows.astype(kind)
    bounds = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in LEVELS if 2 * s <= rows.shape[1]]
    slack = 1e-9 * (1.0 + float(largest) ** 2 * rows.shape[1])
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a in range(0, len(queries), 128):
        own = np.arange(a, min(a + 128, len(queries)))
        live, pairs = ids[None, :] != query_ids[own, None], None
        if bounds and len(rows) > 4 * k:
            coarse = np.where(live, bounds[0][0][own] @ bounds[0][1].T, -np.inf)
            # The rows that look best give each query a score that its k-th best can't fall below.
            first = np.argpartition(-coarse, 2 * k, axis=1)[:, : 2 * k]
            scores = np.einsum("qrd,qd->qr", right[first], left[own])
            scores = np.where(np.take_along_axis(live, first, 1), scores.astype(np.float64), -np.inf)
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1] - slack
            live &= coarse >= least[:, None]
            for mine, theirs in bounds[1:]:
                if pairs is None and live.mean() < FEW:
                    pairs = np.nonzero(live)
                if pairs is None:
                    live &= mine[own] @ theirs.T >= least[:, None]
                else:
                    kept = _products(mine[own], theirs, *pairs) >= least[pairs[0]]
                    pairs = pairs[0][kept], pairs[1][kept]
        if pairs is None:
            every = np.where(live, (left[own] @ right.T).astype(np.float64), -np.inf) if kind is np.float64 else None
            if every is not None and k < every.shape[1]:
                live &= every >= -np.partition(-every, k - 1, axis=1)[:, k - 1 : k]
            q, r = np.nonzero(live)
            score = (_products(left[own], right, q, r) if every is None else every[q, r]).astype(np.int64)
        else:
            q, r = pairs
            score = _products(left[own], right, q, r).astype(np.int64)
        best = np.lexsort((r, -score, q))
        q, r, score = q[best], r[best], score[best]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        out.append((own[q[rank < k]], order[r[rank < k]], score[rank < k]))
    return tuple(np.concatenate([part[i] for part in out]) if out else np.zeros(0, np.int64) for i in range(3))


def top_matches(
    vectors: DataFrame, queries: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = 4096, row_block: int = 16384
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` other vectors with the highest inner products, ties to smaller ids.

    ``queries`` marks the rows to search for; candidates are all rows but the query's own. Components are first
    turned into whole numbers, ``floor(scale * x)``. Vectors that are null or hold a null or a component that is not
    finite take no part, nor do rows without an id. Of rows with equal ids the smallest vector counts. Shorter
    vectors count as filled up with zeros. Both sides are dealt into blocks, and a task compares one pair of blocks.
    """
    checkpoint_root(vectors.sparkSession)
    whole = vectors.select(F.col(id_col).cast("long").alias("id"), whole_components(F.col(vector_col), scale).alias("vector"), queries.alias("asked"))
    whole = whole.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")).checkpoint()
    size = whole.agg(F.count("*").alias("rows"), F.count_if("asked").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    wide, high = 1 + size["queries"] // query_block, 1 + size["rows"] // row_block
    width = size["width"] or 1
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = whole.where("asked").select("id", "vector", deal(wide).alias("a"), every(high).alias("b"))
    offered = whole.select("id", "vector", every(wide).alias("a"), deal(high).alias("b"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})
        query_ids, ids = left.column("id").to_numpy(), right.column("id").to_numpy()
        q, r, score = best_of_block(_matrix(left.column("vector"), width), query_ids, _matrix(right.column("vector"), width), ids, k)
        return pa.table({"query_id": query_ids[q], "id": ids[r], "score": score})

    found = asked.groupBy("a", "b").cogroup(offered.groupBy("a", "b")).applyInArrow(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
