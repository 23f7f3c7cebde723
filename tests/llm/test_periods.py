"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from marquee.llm import jobs, periods
from marquee.llm.words import find_words
from tests.llm.samples import documents, sample_texts


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(i + 1, j + 1)
    return sorted((a, b - a, period) for (a, b), period in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_texts(count: int, seed: int) -> list[str]:
    """Made-up texts of few different words, powers of words and squares of periodic stretches."""
    rnd = random.Random(seed)
    texts = []
    for _ in range(count):
        words: list[str] = []
        while len(words) < rnd.choice([0, 15, 60, 200]):
            stretch = [rnd.choice("ab" if rnd.random() < 0.6 else "abcdefgh") for _ in range(rnd.randint(1, 25))]
            words += (stretch * rnd.randint(1, 6))[: rnd.randint(1, 80)]
            if rnd.random() < 0.3:
                words += words[-rnd.randint(1, len(words)) :]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least", [2, 7, 12, 40])
def test_runs_equal_those_of_a_plain_search(least):
    texts = [*repetitive_texts(250, least), "a " * 500, "a b " * 300 + "a " * 70, None, "", "b"]
    words = find_words(pa.array(texts, pa.string()))
    runs, repeats = periods.runs_of_texts(words, least)
    kept = periods.join_words(words, ~repeats).to_pylist()
    for i, text in enumerate(texts):
        own = (text or "").split()
        expected = plain_runs(own, least)
        assert [tuple(run[1:]) for run in runs[runs[:, 0] == i].tolist()] == expected, text
        assert kept[i] == plain_collapse(own, expected)


def test_wavelet_tree_counts_and_orders():
    import numpy as np

    values = np.random.default_rng(4).permutation(77)
    tree = periods.WaveletTree(values)
    low, high, bound = (np.array(x) for x in zip(*[(a, b, c) for a in range(0, 77, 5) for b in range(a + 1, 78, 9) for c in (0, 13, 76, 77)]))
    assert tree.below(low, high, bound).tolist() == [(values[a:b] < c).sum() for a, b, c in zip(low, high, bound)]
    assert tree.ranked(low, high, high - low - 1).tolist() == [values[a:b].max() for a, b in zip(low, high)]


def test_report_of_documents(spark):
    texts = [*repetitive_texts(60, 3), *sample_texts(40)]
    rows = {r["doc_id"]: r for r in jobs.periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ")
        own = [w for w in own if w]
        runs = plain_runs(own, 12)
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        row = rows[i]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), start, length, period)
        assert row["exponent_milli"] == (None if period is None else 1000 * length // period)
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(plain_collapse(own, runs).encode()).hexdigest()


def test_empty_table(spark):
    assert jobs.periodic_runs(documents(spark, ["x"]).where("false")).count() == 0
