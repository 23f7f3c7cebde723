"""Quality scores of documents by attention over their passages.

Only whole documents carry a label, yet one bad table or banner can decide it. So every passage of a text is
encoded, a gated attention layer learns from the document labels which passages matter, and the weighted mean
of their codes gives the score. Passages are described by their characters, word lengths and repetition, not by
words, so the score also holds for texts in other languages or on other topics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import different, find_words, hash_spans, slices

PASSAGE = 64  # words
GOOD = 0.3  # documents with at least this score are worth keeping
SHAPES = 6
AT_ONCE = 1 << 20  # bytes of text that a task encodes together


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and where each text's passages begin and end.

    A passage is 64 consecutive words; the last one of a text may be shorter. Features: square roots of the
    shares of each ASCII character and of other bytes, mean and spread of word lengths, the shares of words that
    repeat one of the passage or of the text, and the text's length. A text without words has one passage of zeros.
    """
    words = find_words(column)
    bounds = words.first_of_text()
    count = np.maximum(1, -(-np.diff(bounds) // PASSAGE))
    first = np.concatenate([[0], np.cumsum(count)])
    passage = first[words.text] + (np.arange(len(words.text)) - bounds[words.text]) // PASSAGE
    total = int(first[-1])
    sizes = words.end - words.start
    letters = np.minimum(words.data[np.repeat(words.start - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))], 128)
    held = np.bincount(np.repeat(passage, sizes) * 129 + letters, minlength=total * 129).reshape(total, 129).astype(np.float32)
    number = np.maximum(1, np.bincount(passage, minlength=total)).astype(np.float32)
    shapes = np.zeros((total, SHAPES), np.float32)
    if len(sizes):
        word = hash_spans(words.data, words.start, words.end)
        log = np.log1p(sizes)
        shapes[:, 0] = np.bincount(passage, weights=log, minlength=total) / number
        shapes[:, 1] = np.sqrt(np.maximum(0, np.bincount(passage, weights=log * log, minlength=total) / number - shapes[:, 0] ** 2))
        for at, group in ((2, passage), (3, words.text)):
            once, _ = different(word ^ (group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            shapes[:, at] = 1 - np.bincount(passage[once], minlength=total) / number
    shapes[:, 4] = np.log1p(np.repeat(np.diff(bounds), count)) / 8
    shapes[:, 5] = np.repeat(np.diff(bounds), count) == 0
    return np.hstack([np.sqrt(held / np.maximum(1, held.sum(1, keepdims=True))), shapes]), first


@dataclass
class AttentionModel:
    """Passage code ``tanh(x A + a)``, attention ``(tanh(h V) * sigmoid(h U)) w``, score ``sigmoid(z b + c)``."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ w["A"] + w["a"])
        t, g = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
        e = (t * g) @ w["w"]
        count = np.diff(first)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), count))
        share = e / np.repeat(np.add.reduceat(e, first[:-1]), count)
        z = np.add.reduceat(share[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(z @ w["b"] + w["c"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "share": share, "z": z, "score": score}

    def gradients(self, f: dict[str, np.ndarray], first: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss whose slope by each document's log-odds is ``error``."""
        w, count = self.weights, np.diff(first)
        dz = np.repeat(error[:, None] * w["b"], count, axis=0)
        pull = (dz * f["h"]).sum(1)
        de = f["share"] * (pull - np.repeat(np.add.reduceat(f["share"] * pull, first[:-1]), count))
        dt = de[:, None] * w["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * w["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = f["share"][:, None] * dz + dt @ w["V"].T + dg @ w["U"].T
        dh *= 1 - f["h"] ** 2
        return {
            "A": f["x"].T @ dh, "a": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
            "w": (f["t"] * f["g"]).T @ de, "b": f["z"].T @ error, "c": error.sum(),
        }


def fit_attention(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300, codes: int = 12, gates: int = 6) -> AttentionModel:
    """Fit by Adam on all documents at once, each class weighing the same in the loss's slope."""
    rng = np.random.default_rng(7)
    sizes = {"A": (features.shape[1], codes), "a": (codes,), "V": (codes, gates), "U": (codes, gates), "w": (gates,), "b": (codes,), "c": ()}
    weights = {k: rng.normal(0, 0.1, s) if len(s) == 2 or k in "wb" else np.zeros(s) for k, s in sizes.items()}
    model = AttentionModel(weights, features.mean(0), features.std(0) + 0.02)
    moments = {k: [np.zeros(s), np.zeros(s)] for k, s in sizes.items()}
    for step in range(1, steps + 1):
        f = model.forward(features, first)
        slopes = model.gradients(f, first, (f["score"] - labels) / len(labels))
        for k, slope in slopes.items():
            slope = slope + 1e-4 * weights[k]
            m = moments[k]
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.999 * m[1] + 0.001 * slope**2
            weights[k] = weights[k] - 0.02 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 3000) -> AttentionModel | float:
    """Learn from the documents of up to ``sample_rows`` rows of ``labels``, chosen by the hash of their id.

    Documents are encoded on the executors, every passage of them. Rows without a 0 or 1 label are left out; a document with
    several labels counts with each. With fewer than two classes there is nothing to learn: the result is then the only
    label, or 0.5 without any.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", AT_ONCE):
            features, first = encode_passages(batch.column("text"))
            held = [features[a:b].astype("<f4").tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(held)], names=["label", "passages"])

    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("_id", F.lit("quality")), "_id", "label").limit(sample_rows))  # a bounded table
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text")).join(chosen, "_id")
    sample = rows.select("label", "text").mapInArrow(encode, "label double, passages binary").collect()
    sample.sort(key=lambda r: (r["label"], bytes(r["passages"])))
    labels = np.array([r["label"] for r in sample])
    if len(set(labels.tolist())) < 2:
        return float(labels[0]) if len(labels) else 0.5
    parts = [np.frombuffer(r["passages"], "<f4").reshape(-1, 129 + SHAPES) for r in sample]
    return fit_attention(np.concatenate(parts).astype(np.float64), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), labels)


def quality_score(model: AttentionModel | float, text: Column) -> Column:
    """The score of every whole text, from 0 to 1; a null text counts as empty."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.record_batch({"text": texts})], "text", AT_ONCE)
        return pa.array(np.concatenate([np.zeros(0), *[model.forward(*encode_passages(part.column("text")))["score"] for part in parts]]), pa.float64())

    return score(F.coalesce(text, F.lit("")))
