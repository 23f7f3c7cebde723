"""Vectors of texts from any encoder, in batches inside the tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Encoder = Callable[[list[str]], np.ndarray]
DIMENSIONS = 64


def hashed_words(texts: list[str]) -> np.ndarray:
    """A plain encoder without a model: unit-length counts of lower-cased words in 64 hash buckets."""
    vectors = np.zeros((len(texts), DIMENSIONS))
    for row, text in zip(vectors, texts):
        np.add.at(row, [zlib.crc32(word.encode()) % DIMENSIONS for word in text.lower().split()], 1.0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def embed_texts(df: DataFrame, text_col: str, encode: Encoder = hashed_words, batch: int = 256) -> DataFrame:
    """The rows of ``df`` with their text's ``vector``; rows whose vector holds a value that isn't finite are left out.

    ``encode`` turns a list of up to ``batch`` texts into one row of numbers each. Texts must not be null.
    """

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first in range(0, rows.num_rows, batch):
                part = rows.slice(first, batch)
                vectors = np.asarray(encode(part.column(text_col).to_pylist()), dtype=np.float64)
                usable = np.isfinite(vectors).all(axis=1)
                kept = part.filter(pa.array(usable))
                yield kept.append_column("vector", pa.array(list(vectors[usable]), pa.list_(pa.float64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.select(*[F.col(c) for c in df.columns]).mapInArrow(embed, f"{schema}, vector array<double>")
