"""Remove passages that an earlier document already has.

The job looks for runs of 13 words, but ships few of them. From every run one five-word phrase is chosen by its
hash, the same in every document, and only phrases that occur in several documents lead to the runs around them.
Those runs are counted by 96-bit keys (a 64-bit and a 32-bit hash) to find each one's first document. Documents
lie in blocks of a few megabytes; a block gets one row for a phrase or run however many of its documents hold
it, so a passage in a third of all documents makes as many rows as there are blocks. At last, each block compiles
its confirmed passages into an Aho-Corasick automaton and streams its documents through it to find every
occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Words, different, find_words, hash_runs, hash_spans

PHRASE = 5
LAST = 2**63 - 1  # where documents without an id stand


class Runs:
    """All runs of ``length`` words inside one text, for the documents of a block."""

    def __init__(self, texts: pa.ChunkedArray, ids: np.ndarray, length: int):
        self.words: Words = find_words(texts)
        self.word = hash_spans(self.words.data, self.words.start, self.words.end)
        phrase = min(PHRASE, length)
        phrases = hash_runs(self.word, phrase, seed=17)
        count = max(0, len(self.word) - length + 1)
        chosen = phrases[:count].copy()
        for j in range(1, length - phrase + 1):
            np.minimum(chosen, phrases[j : j + count], out=chosen)
        self.at = np.flatnonzero(self.words.text[:count] == self.words.text[length - 1 :]) if count else np.zeros(0, np.int64)
        self.phrase = chosen[self.at]
        self.document = ids[self.words.text[self.at]]
        self.length = length

    def keys(self, among: np.ndarray) -> np.ndarray:
        """Two hashes of each run numbered in ``among``, as a structured array that sorts and compares."""
        out = np.empty(len(among), [("key", "<i8"), ("check", "<i4")])
        at = self.at[among]
        out["key"] = hash_runs(self.word, self.length)[at].view(np.int64)
        out["check"] = (hash_runs(self.word, self.length, seed=23)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return out


def _ids(block: pa.Table) -> np.ndarray:
    return block.column("place").to_numpy()


def _spans(values: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different value with the smallest and the largest document that has it."""
    at, number = different(values)
    first, last = np.full(len(at), LAST), np.full(len(at), -LAST - 1)
    np.minimum.at(first, number, documents)
    np.maximum.at(last, number, documents)
    return at, first, last


def remove_repeats(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """The documents without the passages that stand in an earlier one, with ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``length`` words that also starts in a document with a smaller id. Runs
    are judged on the input. A word goes with the white space after it; the rest of the text stays as it is.
    Equal ids are not earlier than each other, and a null id comes after all others. A null text has no words
    and becomes empty. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    held = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block_of = lambda place: F.pmod(F.xxhash64(place), F.lit(blocks)).alias("block")
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    texts = docs.select(
        block_of(place),
        held.alias("held"),
        place.alias("place"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )

    def phrases(block: pa.Table) -> pa.Table:
        runs = Runs(block.column("text"), _ids(block), length)
        at, first, last = _spans(runs.phrase, runs.document)
        return pa.table({"phrase": runs.phrase[at].view(np.int64), "seen": 2 * block.column("block")[0].as_py() + (first < last)})

    def candidates(block: pa.Table, shared: pa.Table) -> pa.Table:
        names = {"key": pa.int64(), "check": pa.int32(), "first": pa.int64(), "more": pa.int64()}
        if not block.num_rows or not shared.num_rows:
            return pa.table({n: pa.array([], t) for n, t in names.items()})
        runs = Runs(block.column("text"), _ids(block), length)
        held = pc.is_in(pa.array(runs.phrase.view(np.int64)), value_set=shared.column("phrase"))
        among = np.flatnonzero(held.to_numpy(zero_copy_only=False))
        keys = runs.keys(among)
        at, first, last = _spans(keys["key"], runs.document[among])
        return pa.table({"key": keys["key"][at], "check": keys["check"][at], "first": first, "more": last - first})

    def cut(block: pa.Table, repeated: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({"held": block.column("held"), "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        ids = _ids(block)
        runs = Runs(block.column("text"), ids, length)
        gone = occurrences(runs, ids, repeated)
        words = runs.words
        bounds = words.first_of_text()
        counts = np.diff(bounds)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        return pa.table({"held": block.column("held"), "text": without(words, gone), "n_words": counts, "n_removed": removed})

    of_block = texts.groupBy("block")
    # Both uses of phrases and of runs read the same columns of one exchange, so Spark ships the rows once.
    found = of_block.applyInArrow(phrases, "phrase long, seen long").repartition("phrase")
    shared = found.groupBy("phrase").agg(F.min("seen").alias("low"), F.max("seen").alias("high")).where("low < high or low % 2 = 1").select("phrase")
    shared = found.join(shared, "phrase").select(F.expr("seen div 2").alias("block"), "phrase")
    runs = of_block.cogroup(shared.groupBy("block")).applyInArrow(candidates, "key long, check int, first long, more long")
    runs = runs.where("key is not null and check is not null and first is not null and more is not null").repartition("key", "check")
    runs = runs.withColumn("last", F.col("first") + F.col("more"))
    owners = runs.groupBy("key", "check").agg(F.min("first").alias("owner"), F.max("last").alias("latest")).where("owner < latest")
    late = runs.join(owners, ["key", "check"]).where("coalesce(last > owner, false)")
    repeated = late.select(block_of(F.col("last")), "key", "check", "owner")
    kept = of_block.cogroup(repeated.groupBy("block")).applyInArrow(
        cut, f"held {texts.schema['held'].dataType.simpleString()}, text string, n_words long, n_removed long"
    )
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"held.c{others.index(c)}").alias(c) for c in docs.columns if c == text_col or c in others]
    return kept.select(*columns, "n_words", "n_removed")


def occurrences(runs: Runs, ids: np.ndarray, repeated: pa.Table) -> np.ndarray:
    """Which words of a block lie in a passage that an earlier document has.

    ``repeated`` names the runs known to start in document ``owner``. Neighbouring ones make a passage. The
    automaton holds each passage once, with the last of its owners, and finds it in all later documents.
    """
    gone = np.zeros(len(runs.word), dtype=bool)
    if not repeated.num_rows or not len(runs.at):
        return gone
    known = np.empty(repeated.num_rows, [("key", "<i8"), ("check", "<i4")])
    known["key"], known["check"] = repeated.column("key").to_numpy(), repeated.column("check").to_numpy()
    order = np.argsort(known["key"], kind="stable")
    known, owner = known[order], repeated.column("owner").to_numpy()[order]
    keys = runs.keys(np.arange(len(runs.at)))
    place = np.minimum(np.searchsorted(known["key"], keys["key"]), len(known) - 1)
    late = (known["key"][place] == keys["key"]) & (known["check"][place] == keys["check"]) & (owner[place] < runs.document)
    start, owners = runs.at[late], owner[place][late]
    if not len(start):
        return gone
    text = runs.words.text
    split = np.flatnonzero((np.diff(start) != 1) | (np.diff(text[start]) != 0)) + 1
    head, tail = np.concatenate([[0], split]), np.concatenate([split, [len(start)]]) - 1
    _, letters = different(runs.word)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for a, b, last in zip(start[head].tolist(), (start[tail] + runs.length).tolist(), np.maximum.reduceat(owners, head).tolist()):
        automaton.add_word(tuple(letters[a:b].tolist()), (b - a, last))
    automaton.make_automaton()
    edges = np.zeros(len(gone) + 1, np.int64)
    bounds = runs.words.first_of_text()
    for i in np.unique(text[start]).tolist():
        first, own = int(bounds[i]), int(ids[i])
        for end, (size, last) in automaton.iter(tuple(letters[first : bounds[i + 1]].tolist())):
            if last < own:
                edges[first + end + 1 - size] += 1
                edges[first + end + 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def without(words: Words, gone: np.ndarray) -> pa.Array:
    """The texts less the words marked ``gone`` and the white space after each."""
    size = int(words.offsets[-1])
    after = np.minimum(np.append(words.start[1:], size), words.offsets[words.text + 1])
    edges = np.zeros(size + 1, np.int8)  # one byte for each of the texts: the largest arrays of a task
    np.add.at(edges, words.start[gone], 1)
    np.add.at(edges, after[gone], -1)
    keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
    lost = np.concatenate([[0], np.cumsum((after - words.start) * gone)])[words.first_of_text()]
    offsets = words.offsets - lost
    data = words.data[:size][keep].tobytes()
    return pa.LargeStringArray.from_buffers(len(words.offsets) - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data)).cast(pa.string())
