"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits in 8 bytes. Two fingerprints that differ in few bits share most bytes at their
positions: with at most two different bits, at least six of eight. An index from single bytes to documents would
list nearly every pair. So the index holds sets of byte positions of just the guaranteed number: two
fingerprints meet in a posting list only if they share that many positional bytes, and the few that do are
compared bit by bit. Equal fingerprints are one entry, so copies don't multiply.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import connected_components
from marquee.llm.words import GAP
from marquee.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_hashes(words: Column, size: int) -> Column:
    """XXH64 (seed 42) of every ``size`` consecutive words, joined by spaces; of all words if there are fewer."""
    run = lambda i: F.xxhash64(F.concat_ws(" ", *[words[i + j] for j in range(size)]))
    return (
        F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(0), F.size(words) - size), run))
        .when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " "))))
        .otherwise(F.array().cast("array<long>"))
    )


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each slice of ``hashes``, the bits that more than half of its values have set; 0 for an empty slice."""
    # Four 16-bit counters a word: a step of 50,000 values can't overflow them.
    spread = np.array([[sum(((b >> (4 * half + i)) & 1) << (16 * i) for i in range(4)) for b in range(256)] for half in (0, 1)], np.uint64)
    out = np.zeros(len(bounds) - 1, np.uint64)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    steps = -(-sizes[full] // 50_000)
    owner = np.repeat(np.arange(len(full)), steps)
    begin = bounds[:-1][full][owner] + 50_000 * (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps))
    raw = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
    first = np.searchsorted(owner, np.arange(len(full)))
    for byte in range(8):
        for half in (0, 1):
            sums = np.add.reduceat(spread[half][raw[:, byte]], begin)
            for i in range(4):
                ones = np.add.reduceat((sums >> np.uint64(16 * i)) & np.uint64(0xFFFF), first).astype(np.int64)
                out[full] |= (2 * ones > sizes[full]).astype(np.uint64) << np.uint64(8 * byte + 4 * half + i)
    return out


def simhash(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (long) of every whole text, lower-cased from A to Z; 0 for one without words."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            bounds = np.asarray(lists.offsets).astype(np.int64)
            values = np.asarray(lists.values)[bounds[0] : bounds[-1]]
            marks = majority_bits(values, bounds - bounds[0]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks)], names=["doc_id", "fingerprint"])

    text = F.translate(F.coalesce(text_col, F.lit("")), UPPER, LOWER)
    words = docs.select(F.col(id_col).alias("doc_id"), F.filter(F.split(text, GAP), lambda w: w != "").alias("words"))
    hashed = words.select("doc_id", shingle_hashes(F.col("words"), shingle).alias("hashes"))
    return hashed.mapInArrow(votes, f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def close_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs of different values in the long column ``fingerprint`` with at most ``distance`` different bits.

    A posting list holds fingerprints that agree in ``8 - distance`` byte positions, so it can't outgrow the
    values of the other bytes, however many documents there are. Works for distances from 0 to 3.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")
    masks = [sum(0xFF << (8 * p) for p in kept) for kept in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = [], []
            for which, members in zip(batch.column("which").to_pylist(), batch.column("members")):
                own = np.sort(np.asarray(members.values).view(np.uint64))
                if len(own) <= 1024:
                    i, j = np.nonzero(np.triu(np.bitwise_count(own[:, None] ^ own) <= distance, 1))
                    high.append(own[j])
                    low.append(own[i])
                    continue
                # In a long list, look up every value that a few flipped bits of the free bytes lead to.
                free = [b for b in range(64) if not masks[which] >> b & 1]
                for flips in (f for n in range(1, distance + 1) for f in combinations(free, n)):
                    other = own ^ np.uint64(sum(1 << b for b in flips))
                    hit = (own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other) & (other > own)
                    high.append(other[hit])
                    low.append(own[hit])
            a, b = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (high, low))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    keys = F.array(*[F.struct(F.lit(i).alias("which"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    postings = fingerprints.select("fingerprint", F.explode(keys).alias("key")).groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
    several = postings.where(F.size("members") > 1).select(F.col("key.which").alias("which"), "members")
    return several.mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: its group's smallest id, its own if it has no likes.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and groups are whatever such
    links join. Texts without words share fingerprint 0 and are linked like others. Rows with a null id get a
    group's id like others, null only if the whole group has none. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = simhash(docs, shingle, id_col, text_col).checkpoint()
    known = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(known, distance))
    joined = known.join(groups, known["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    linked = joined.join(groups.select("component").distinct(), "component", "left_semi")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
