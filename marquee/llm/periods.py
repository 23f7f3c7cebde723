"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a maximal stretch of words whose smallest period fits at least twice. In every run a block of 2**k words, with
k chosen by the period, comes again exactly one period later. So the job takes blocks of all such sizes at regular
places and asks where each occurs next in its neighbourhood: a block's occurrences are neighbours in the suffix array,
and a wavelet tree over that array finds those within a range of places. Occurrences close together form an arithmetic
progression, whose members are the candidate periods. Each candidate is then extended in both directions.

Only texts that repeat half the least run somewhere are looked at; all others can't hold a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Words, different, find_words, hash_runs, hash_spans, mix, slices


class WaveletTree:
    """Counts and orders the values in any range of ``values`` (0 to their number - 1), for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(len(values).bit_length())):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one)]).astype(np.int32)))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each range are less than its ``bound``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (bound >> bit & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in each range."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, low - a + zeros[-1], a), np.where(one, high - b + zeros[-1], b)
        return value


class Blocks:
    """Equal blocks of 2**k codes, for all k up to the longest text; every text ends with a code of its own."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.rank: list[np.ndarray] = []  # number of smaller blocks
        count = len(codes)
        key = codes.astype(np.int64)
        while True:
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1]), np.arange(count), 0))
            rank = np.empty(count, np.int64)
            rank[self.order] = first
            self.rank.append(rank)
            size = 1 << len(self.rank) - 1
            if 2 * size > longest:
                return
            key = rank * (count + 1)
            key[: count - size] += rank[size:] + 1

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes from ``a`` on equal those from ``b`` on."""
        equal = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.rank))):
            equal += (self.rank[k][a + equal] == self.rank[k][b + equal]).astype(np.int64) << k
        return equal

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes before ``a`` equal those before ``b``; ``a`` is less than ``b``."""
        equal = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.rank))):
            at = a - equal - (1 << k)
            same = (at >= 0) & (self.rank[k][np.maximum(at, 0)] == self.rank[k][np.maximum(at + b - a, 0)])
            equal += same.astype(np.int64) << k
        return equal


def find_runs(codes: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs of ``least`` codes or more, by start and period.

    ``codes`` holds several texts, each closed by a code that occurs nowhere else; ``longest`` is the most codes in one.
    """
    blocks = Blocks(codes, longest)
    tree = WaveletTree(blocks.order)
    half = (least + 1) // 2
    level = 0
    while (2 << level) + (1 << level) - 1 <= half:
        level += 1
    found, low = [], 1
    while 2 * low <= longest and level < len(blocks.rank):
        size = 1 << level
        rank = blocks.rank[level]
        at = np.arange(0, len(codes), max(1, size // 2))
        held = np.bincount(rank)[rank[at]]
        at, held = at[held > 1], held[held > 1]
        high = max(3 * size - 2, 1)  # the next size finds longer periods
        edges = [*range(low, high + 1, size + 1), high + 1]
        first = rank[at]
        counts = [tree.below(first, first + held, np.minimum(at + edge, len(codes))) for edge in edges]
        for a, b in zip(counts, counts[1:]):
            some = np.flatnonzero(b > a)
            found.append(_candidates(blocks, tree, at[some], first[some], held[some], a[some], b[some], size))
        low, level = high + 1, level + 1
    pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=0)
    a, b = pairs[:, 0], pairs[:, 0] + pairs[:, 1]
    start, end = a - blocks.before(a, b), b + blocks.after(a, b)
    runs = np.stack([start, end, pairs[:, 1]], axis=1)[end - start >= np.maximum(least, 2 * pairs[:, 1])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Of the periods of one stretch only the smallest counts.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _candidates(blocks: Blocks, tree: WaveletTree, at: np.ndarray, low: np.ndarray, held: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Places of blocks with the distances to their occurrences numbered ``a`` to ``b - 1``.

    Three or more occurrences so close together are a progression with the block's own period as its step. If the
    stretch with that period begins at the block itself, longer distances in it are no smallest period.
    """
    nearest = tree.ranked(low, low + held, a) - at
    count = b - a
    more = np.flatnonzero(count > 1)
    farthest = nearest.copy()
    farthest[more] = tree.ranked(low[more], (low + held)[more], b[more] - 1) - at[more]
    step = (farthest - nearest) // np.maximum(count - 1, 1)
    many = np.flatnonzero(count > 2)
    one = many[blocks.after(at[many], at[many] + step[many]) + step[many] >= farthest[many] + size]
    count[one] = nearest[one] == step[one]
    number = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    return np.stack([np.repeat(at, count), np.repeat(nearest, count) + number * np.repeat(step, count)], axis=1)


def may_repeat(words: Words, hashes: np.ndarray, length: int) -> np.ndarray:
    """Texts that hold the same ``length`` words at two places."""
    runs = hash_runs(hashes, length)
    inside = words.text[: len(runs)] == words.text[length - 1 :] if len(runs) else np.zeros(0, bool)
    text = words.text[: len(runs)][inside]
    keys = runs[inside] ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.unique(text[again])


def runs_of_texts(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """``text, start, length, period`` of every run, and for each word whether it repeats an earlier one of its run."""
    hashes = hash_spans(words.data, words.start, words.end)
    first = words.first_of_text()
    chosen = may_repeat(words, hashes, (least + 1) // 2)
    repeats = np.zeros(len(hashes) + 1, np.int64)
    if not len(chosen):
        return np.zeros((0, 4), np.int64), repeats[:-1] > 0
    sizes = first[chosen + 1] - first[chosen]
    place = np.cumsum(sizes + 1) - sizes - 1  # each text is followed by a code of its own
    word = np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
    codes = np.empty(int(sizes.sum()) + len(chosen), np.int64)
    ends = place + sizes
    inner = np.ones(len(codes), bool)
    inner[ends] = False
    codes[inner] = different(hashes[word])[1]
    codes[ends] = len(codes) + np.arange(len(chosen))
    runs = find_runs(codes, int(sizes.max()), least)
    text = np.searchsorted(place, runs[:, 0], side="right") - 1
    start, end = (runs[:, i] - place[text] + first[chosen[text]] for i in (0, 1))
    np.add.at(repeats, start + runs[:, 2], 1)
    np.add.at(repeats, end, -1)
    return np.stack([chosen[text], start - first[chosen[text]], end - start, runs[:, 2]], axis=1), np.cumsum(repeats[:-1]) > 0


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Every text's words marked in ``keep``, joined by one space."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    spaced = np.append(text[1:] == text[:-1], False)[: len(text)]
    data = words.data.copy()
    data[end[spaced]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end + spaced] -= 1
    size = np.bincount(text, weights=end - start + spaced, minlength=len(words.offsets) - 1).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(size)])
    kept = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's periodic runs, and its words without the repeats: ``doc_id, n_words, runs, text``.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` of every maximal stretch of at least ``least``
    words that holds its smallest period twice or more, by start and period. ``text`` keeps the first period of a run
    and all words outside runs, joined by one space. A null text has no words, no runs and an empty result. Repeated
    documents are separate rows; other columns are left out. Texts are compared by 64-bit hashes of their words.
    """
    runs_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words = find_words(batch.column("text"))
            runs, repeats = runs_of_texts(words, least)
            bounds = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(runs_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first_of_text())), pa.ListArray.from_arrays(bounds, fields), join_words(words, ~repeats).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        collapse, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )
