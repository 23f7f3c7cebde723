"""Languages of words in mixed text by a linear-chain conditional random field.

Each word gets evidence from its beginnings, endings, three-byte groups and the word itself; learned transitions
say how likely the language changes from one word to the next. Forward-backward sums give every word's
probabilities, and a document's language is the one with the largest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import Words, different, find_words, hash_spans, mix, slices

SLOTS = 1 << 15  # of a feature table
AFFIXES = (1, 2, 3, 4)
TABLES = 2 * len(AFFIXES) + 2
CHAIN = 64  # words; longer texts are several chains


def word_features(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the words ``at``: one for the word and each affix, and for three-byte groups a flat list with its owners."""
    start, end, data = words.start[at], words.end[at], words.data
    columns = [hash_spans(data, start, end)]
    for size in AFFIXES:
        columns.append(hash_spans(data, start, np.minimum(start + size, end)))
        columns.append(hash_spans(data, np.maximum(end - size, start), end))
    slots = np.stack([(h % np.uint64(SLOTS)).astype(np.int64) + i * SLOTS for i, h in enumerate(columns)], 1)
    count = np.maximum(0, end - start - 2)
    owner = np.repeat(np.arange(len(at)), count)
    begin = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    code = data[begin].astype(np.uint64) | data[begin + 1].astype(np.uint64) << np.uint64(8) | data[begin + 2].astype(np.uint64) << np.uint64(16)
    return slots, (mix(code + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64) + (TABLES - 1) * SLOTS, owner


def evidence(weights: np.ndarray, slots: np.ndarray, groups: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Summed weights of each word's features for each language."""
    total = weights[slots].sum(1)
    for k in range(weights.shape[1]):
        total[:, k] += np.bincount(owner, weights=weights[groups, k], minlength=len(slots))
    return total


def marginals(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each language for each word of many chains, and the expected number of each move.

    ``scores`` is (chains, words, languages); ``used`` marks real words, which come first in a chain.
    """
    chains, length, languages = scores.shape
    here = np.where(used[:, :, None], np.exp(scores - scores.max(2, keepdims=True)), 1.0)
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(here), np.ones_like(here)
    forward[:, 0] = here[:, 0] / here[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        f = (forward[:, t - 1] @ step) * here[:, t]
        forward[:, t] = f / f.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (backward[:, t + 1] * here[:, t + 1]) @ step.T
        backward[:, t] = np.where(used[:, t + 1, None], b / b.sum(1, keepdims=True), 1.0)
    both = forward * backward
    expected = np.zeros((languages, languages))
    for t in range(1, length):
        pair = forward[:, t - 1, :, None] * step * (here[:, t] * backward[:, t])[:, None, :]
        expected += (pair * (used[:, t] / pair.sum((1, 2)))[:, None, None]).sum(0)
    return both / both.sum(2, keepdims=True), expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def label(self, column: pa.Array) -> tuple[np.ndarray, Words]:
        """Probabilities of each language for every word of every text, and those words."""
        words = find_words(pc.utf8_lower(pc.fill_null(column, "")))
        at, number = different(hash_spans(words.data, words.start, words.end))
        scores = evidence(self.weights, *word_features(words, at))[number]
        bounds = words.first_of_text()
        count = -(-np.diff(bounds) // CHAIN)
        place = np.arange(len(number)) - bounds[words.text]
        chain = (np.cumsum(count) - count)[words.text] + place // CHAIN
        grid = np.zeros((int(count.sum()), CHAIN, len(self.languages)))
        used = np.zeros(grid.shape[:2], dtype=bool)
        grid[chain, place % CHAIN], used[chain, place % CHAIN] = scores, True
        if not len(grid):
            return np.zeros((0, len(self.languages))), words
        return marginals(grid, used, self.moves)[0][chain, place % CHAIN], words


def fit_field(chains: list[tuple[list[str], list[int]]], languages: list[str], steps: int = 60) -> LanguageModel:
    """Fit weights and transitions to labelled chains of words by AdaGrad over all chains at once."""
    words = find_words(pa.array([w.lower() for chain, _ in chains for w in chain]))
    at, number = different(hash_spans(words.data, words.start, words.end))
    slots, groups, owner = word_features(words, at)
    sizes = np.array([len(chain) for chain, _ in chains])
    row = np.repeat(np.arange(len(chains)), sizes)
    column = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    gold = np.array([k for _, labels in chains for k in labels])
    used = np.zeros((len(chains), int(sizes.max())), dtype=bool)
    used[row, column] = True
    same = row[1:] == row[:-1]
    seen = np.zeros((len(languages), len(languages)))
    np.add.at(seen, (gold[:-1][same], gold[1:][same]), 1)
    weights, moves = np.zeros((TABLES * SLOTS, len(languages))), np.zeros(seen.shape)
    past, past_moves = np.full(weights.shape, 1e-6), np.full(seen.shape, 1e-6)
    for _ in range(steps):
        grid = np.zeros((*used.shape, len(languages)))
        grid[row, column] = evidence(weights, slots, groups, owner)[number]
        found, expected = marginals(grid, used, moves)
        miss = -found[row, column]
        miss[np.arange(len(gold)), gold] += 1
        slope = np.empty(weights.shape)
        for k in range(len(languages)):
            own = np.bincount(number, weights=miss[:, k], minlength=len(at))
            slope[:, k] = np.bincount(slots.ravel(), weights=np.repeat(own, slots.shape[1]), minlength=len(weights))
            slope[:, k] += np.bincount(groups, weights=own[owner], minlength=len(weights))
        slope = slope / len(gold) - 1e-6 * weights
        past += slope**2
        weights += 0.2 * slope / np.sqrt(past)
        change = (seen - expected) / len(gold)
        past_moves += change**2
        moves += 0.2 * change / np.sqrt(past_moves)
    return LanguageModel(languages, weights.astype(np.float32), moves)


def fit_languages(
    labelled: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", rows_per_language: int = 400, runs: int = 8, run_words: int = 24
) -> LanguageModel | None:
    """Learn from up to ``rows_per_language`` documents of every language, chosen by the hash of their id.

    A document gives up to ``runs`` runs of words spread over its whole length. Runs of different languages are
    joined in turn with runs of one, so that the transitions are learned from switching text. Rows without a
    language or a word are left out; without any row there is no model.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.shiftrightunsigned(F.xxhash64(id_col, F.lit("language")), 1).alias("order"), F.col(text_col).alias("text")
    )
    # Only hashes below a language's threshold are ranked: about twice the rows wanted, however large the table is.
    share = F.least(F.lit(1.0), F.lit(2.0 * rows_per_language) / F.count("*"))
    below = F.broadcast(rows.groupBy("lang").agg((share * 2.0**63).alias("below")))  # a row a language, as the model has
    near = rows.join(below, "lang").where(F.col("order") <= F.col("below"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))).where(F.col("rank") <= rows_per_language)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                own = text.encode().split()
                steps = np.unique(np.linspace(0, max(0, len(own) - run_words), runs).astype(int) // run_words * run_words)
                out.append([b" ".join(own[a : a + run_words]).decode() for a in steps])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("order"), pa.array(out, pa.list_(pa.string()))], names=["lang", "order", "runs"])

    sample = ranked.select("lang", "order", "text").mapInArrow(spread, "lang string, order long, runs array<string>").collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (r["order"], r["runs"]))
    languages = sorted({r["lang"] for r in sample})
    pieces = [(run.split(" "), languages.index(r["lang"])) for r in sample for run in r["runs"] if run]
    rng = np.random.default_rng(11)
    mixed = [pieces[i] for i in rng.permutation(len(pieces))]
    chains = [(words, [k] * len(words)) for words, k in pieces[::2]]
    for (a, i), (b, j) in zip(mixed[::2], mixed[1::2]):
        cut = int(rng.integers(1, run_words))
        chains.append((a[:cut] + b[cut:], [i] * len(a[:cut]) + [j] * len(b[cut:])))
    return fit_field(chains, languages)


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang, score``: every whole text's main language and the mean probability of its words for it.

    A text that is null or has no letter is ``und``, as is every text without a model; its score is 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            names, scores = np.full(batch.num_rows, "und", dtype=object), np.zeros(batch.num_rows)
            if model is not None:
                found, words = model.label(batch.column("text"))
                means = np.stack([np.bincount(words.text, weights=found[:, k], minlength=batch.num_rows) for k in range(len(model.languages))], 1)
                means /= np.maximum(1, np.bincount(words.text, minlength=batch.num_rows))[:, None]
                real = batch.column("real").to_numpy(zero_copy_only=False)
                names[real] = np.array(model.languages, dtype=object)[means[real].argmax(1)]
                scores[real] = np.minimum(1, means[real].max(1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang", "score"])

    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("real")
    )
    return rows.mapInArrow(predict, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang string, score double")
