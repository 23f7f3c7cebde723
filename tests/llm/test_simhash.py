"""Fingerprints and groups against a plain computation over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from marquee.llm import simhash, tables
from tests.llm.samples import documents, sample_texts


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: dict, linked) -> dict:
    """The smallest id that each node reaches, by walking all links."""
    seen: dict = {}
    for start in sorted(nodes):
        if start in seen:
            continue
        todo, seen[start] = [start], start
        while todo:
            one = todo.pop()
            for other in nodes:
                if other not in seen and linked(nodes[one], nodes[other]):
                    seen[other] = start
                    todo.append(other)
    return seen


def test_groups_equal_all_pairs(spark):
    texts = sample_texts(60)
    long = " ".join(f"w{i}" for i in range(3000))
    texts += [long, long + " more", long.replace("w5 ", "v5 "), long.replace("w900 ", "v ")]
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in rows.items()} == marks
    assert {i: r["component_id"] for i, r in rows.items()} == smallest_reachable(marks, lambda a, b: (a ^ b).bit_count() <= 2)


@pytest.mark.parametrize("free_bits,count", [(16, 1500), (64, 400)])
def test_close_pairs_of_crowded_fingerprints(spark, free_bits, count):
    rnd = random.Random(free_bits)
    base = 0x8123456789ABCDEF & ~((1 << free_bits) - 1)
    values = {base | rnd.getrandbits(free_bits) for _ in range(count)}
    values |= {v ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for v in list(values)[:50]}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    got = {frozenset((r["a"], r["b"])) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect()}
    assert got == {frozenset((a, b)) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= 2}


def test_components_of_a_long_path_a_star_and_loops(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = [*zip(order, order[1:]), *[(1000, 1000 + i) for i in range(1, 50)], (5000, 5000), (5001, 5002), (5002, 5001)]
    got = {r["node"]: r["component"] for r in tables.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(200), 0) | dict.fromkeys(range(1000, 1050), 1000) | dict.fromkeys([5001, 5002], 5001)


def test_long_texts_do_not_overflow_the_counters():
    import numpy as np

    hashes = np.random.default_rng(2).integers(0, 2**63, 130_000, dtype=np.uint64) | np.uint64(1)
    expected = sum(1 << b for b in range(64) if 2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.majority_bits(hashes, np.array([0, 0, len(hashes), len(hashes)])).tolist() == [0, expected, 0]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, ["x"]).where("false")).count() == 0
