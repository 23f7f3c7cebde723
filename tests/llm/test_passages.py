"""Cut texts against a plain search of all runs."""

from __future__ import annotations

import random
import re

import pytest

from marquee.llm import passages
from tests.llm.samples import documents, sample_texts

GAP = re.compile(r"[\x20\x09-\x0D]+")


def plain_cut(texts: list, length: int) -> dict[int, tuple[int, list[str]]]:
    split = [[w for w in GAP.split(t or "") if w] for t in texts]
    first: dict = {}
    for i, words in enumerate(split):
        for a in range(len(words) - length + 1):
            first.setdefault(tuple(words[a : a + length]), i)
    out = {}
    for i, words in enumerate(split):
        keep = [True] * len(words)
        for a in range(len(words) - length + 1):
            if first[tuple(words[a : a + length])] < i:
                keep[a : a + length] = [False] * length
        out[i] = (len(words), [w for w, k in zip(words, keep) if k])
    return out


@pytest.mark.parametrize("length,block_bytes", [(13, 4 << 20), (13, 2000), (6, 5000)])
def test_cut_equals_plain_search(spark, length, block_bytes):
    rnd = random.Random(length)
    texts = sample_texts(80)
    shared = [" ".join(rnd.choice("abcdefgh") * rnd.randint(1, 3) for _ in range(n)) for n in (5, 12, 13, 14, 60)]
    texts += [f"{i} {rnd.choice(shared)} x{i}\n{rnd.choice(shared)} {rnd.choice(shared)}" for i in range(60)]
    texts += ["same " * 40, "same " * 12, "same " * 13, "same " * 90]
    docs = documents(spark, texts)
    result = passages.remove_repeats(docs, length=length, block_bytes=block_bytes)
    assert result.columns == [*docs.columns, "n_words", "n_removed"]
    rows = result.collect()
    got = {r["doc_id"]: (r["n_words"], [w for w in GAP.split(r["text"]) if w]) for r in rows}
    assert got == plain_cut(texts, length)
    assert all(r["n_removed"] == r["n_words"] - len(got[r["doc_id"]][1]) for r in rows)
    untouched = [r for r in rows if r["n_removed"] == 0]
    assert untouched and all(r["text"] == (texts[r["doc_id"]] or "") for r in untouched)


def test_null_and_equal_ids(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 99, r["n_removed"]) for r in passages.remove_repeats(docs).collect())
    assert got == [(3, 0), (3, 0), (4, 20), (99, 20)]


def test_empty_table(spark):
    assert passages.remove_repeats(documents(spark, ["x"]).where("false")).count() == 0
