"""A compressed archive of token ids, written and read in parallel.

An archive is a folder of three Parquet tables. ``frequencies`` holds how often each token occurs in the whole corpus,
scaled to a power of two; all data shares it. ``frames`` holds whole documents in ascending order of their ids, about
65,000 tokens a row, as a byte string. ``parts`` tells how many tokens precede each writer's frames.

A frame consists of blocks of up to 16,384 tokens, coded by a range asymmetric numeral system. Each block is independent
of all others and interleaves 32 coders, which take turns. After every 8,192 tokens the states of the coders and the
place in the block's words are noted, so that reading can start there too: all such stretches of a frame are decoded
side by side. A checksum of each block's ids finds damage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import rank_file, word_encoder
from marquee.llm.words import slices
from marquee.session import scratch_path

BITS = 20  # frequencies add up to 2**BITS
LANES = 32
EVERY = 256  # steps of all lanes between two noted states
BLOCK = 2 * EVERY * LANES
FRAME = 1 << 16
AT_ONCE = 1 << 21  # tokens that a task codes together
LEAST = np.uint64(1 << 32)
HALF, SCALE = np.uint64(32), np.uint64(BITS)
IDS = np.dtype("<u2")  # between the steps of writing; vocabularies have at most 65,536 tokens
HEAD = np.dtype([("tokens", "<u4"), ("words", "<u4"), ("crc32", "<u4")])


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that add up to 2**BITS; every token that occurs has at least 1."""
    seen = counts > 0
    if not seen.any():
        return np.zeros(len(counts), np.int64)
    scaled = np.where(seen, 1 + np.floor(counts / counts.sum() * ((1 << BITS) - seen.sum())), 0).astype(np.int64)
    scaled[scaled.argmax()] += (1 << BITS) - scaled.sum()
    return scaled


class Coder:
    """Encodes and decodes blocks of token ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        # One more entry stands for places after a block's last token, which change no state.
        self.size = np.append(frequencies, 1 << BITS).astype(np.uint64)
        self.start = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)
        self.token = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, blocks: list[np.ndarray]) -> list[bytes]:
        """Each block's head, places and states of its stretches, and words."""
        sizes = np.array([len(block) for block in blocks])
        steps = -(-int(sizes.max(initial=0)) // LANES)
        padded = np.full((len(blocks), steps * LANES), len(self.size) - 1, np.int64)
        for row, block in zip(padded, blocks):
            row[: len(block)] = block
        tokens = np.ascontiguousarray(padded.reshape(len(blocks), steps, LANES).transpose(1, 0, 2))
        words, full = np.empty(tokens.shape, np.uint32), np.empty(tokens.shape, bool)
        noted = np.empty((-(-steps // EVERY), len(blocks), LANES), np.uint64)
        state = np.full(tokens.shape[1:], LEAST)
        for step in reversed(range(steps)):
            size = self.size[tokens[step]]
            over = state >> np.uint64(64 - BITS) >= size
            words[step], full[step] = state.astype(np.uint32), over
            state = np.where(over, state >> HALF, state)
            times = state // size
            state = (times << SCALE) + (state - times * size) + self.start[tokens[step]]
            if step % EVERY == 0:
                noted[step // EVERY] = state
        before = np.concatenate([np.zeros((1, len(blocks)), np.int64), np.cumsum(full.sum(axis=2), axis=0)])
        coded = []
        for i, block in enumerate(blocks):
            own, stretches = words[:, i][full[:, i]], -(-len(block) // (EVERY * LANES))
            head = np.array([(len(block), len(own), zlib.crc32(block.astype("<u4").tobytes()))], HEAD)
            places = before[: steps : EVERY, i][:stretches].astype("<u4")
            coded.append(b"".join([head.tobytes(), places.tobytes(), noted[:stretches, i].astype("<u8").tobytes(), own.astype("<u4").tobytes()]))
        return coded

    def decode(self, frames: list[bytes]) -> np.ndarray:
        """The ids of all blocks of all frames, in order; raises ``ValueError`` where a block is damaged."""
        heads, places, states, sizes, words, base = [], [], [], [], [], 0
        for frame in frames:
            at = 0
            while at < len(frame):
                if len(frame) - at < HEAD.itemsize:
                    raise ValueError("damaged token archive: a block is cut off")
                head = np.frombuffer(frame, HEAD, 1, at)[0]
                count, length = int(head["tokens"]), int(head["words"])
                stretches = -(-count // (EVERY * LANES))
                at += HEAD.itemsize
                end = at + stretches * (4 + 8 * LANES) + 4 * length
                if end > len(frame) or count > BLOCK:
                    raise ValueError("damaged token archive: a block is cut off")
                places.append(np.frombuffer(frame, "<u4", stretches, at).astype(np.int64) + base)
                states.append(np.frombuffer(frame, "<u8", stretches * LANES, at + 4 * stretches).reshape(-1, LANES))
                words.append(np.frombuffer(frame, "<u4", length, end - 4 * length))
                sizes.append(np.minimum(count - np.arange(stretches) * EVERY * LANES, EVERY * LANES))
                heads.append(head)
                base, at = base + length, end
        if not heads:
            return np.zeros(0, np.uint32)
        word = np.concatenate([*words, np.zeros(LANES + 1, np.uint32)]).astype(np.uint64)
        state, cursor, size = np.concatenate(states), np.concatenate(places), np.concatenate(sizes)
        out = np.zeros((len(state), EVERY, LANES), np.uint32)
        mask = np.uint64((1 << BITS) - 1)
        for step in range(-(-int(size.max()) // LANES)):
            slot = state & mask
            token = self.token[slot]
            out[:, step] = token
            inside = step * LANES + np.arange(LANES) < size[:, None]
            state = np.where(inside, self.size[token] * (state >> SCALE) + slot - self.start[token], state)
            under = inside & (state < LEAST)
            taken = np.cumsum(under, axis=1)
            following = word[np.minimum(cursor[:, None] + np.maximum(taken - 1, 0), len(word) - 1)]
            state = np.where(under, state << HALF | following, state)
            cursor += taken[:, -1]
        ids = out.reshape(len(state), -1)[np.arange(EVERY * LANES) < size[:, None]]
        at = 0
        for head in heads:
            if zlib.crc32(ids[at : at + int(head["tokens"])].astype("<u4").tobytes()) != head["crc32"]:
                raise ValueError("damaged token archive: a block's checksum differs")
            at += int(head["tokens"])
        return ids


def token_ids(docs: DataFrame, end_id: int, id_col: str, text_col: str, tokenizer_dir: str | None) -> DataFrame:
    """``doc_id, ids``: every document's token ids and ``end_id``, in two bytes each."""
    path = rank_file(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            closed = np.insert(ids, bounds[1:], np.uint32(end_id)).astype(IDS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binary(closed, bounds + np.arange(len(bounds)))], names=["doc_id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, f"doc_id {id_type}, ids binary")


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values[bounds[i]:bounds[i + 1]]`` for every i."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column that ``_binary`` made, and where each row's begin and end."""
    if not len(column):
        return np.zeros(0, IDS), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    return np.frombuffer(data, IDS, (bounds[-1] - bounds[0]) // IDS.itemsize, bounds[0]), (bounds - bounds[0]) // IDS.itemsize


def token_counts(tokens: DataFrame) -> DataFrame:
    """How often each token id occurs in the column ``ids``: ``token, count``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 8 * IDS.itemsize, np.int64)
        for batch in batches:
            total += np.bincount(_values(batch.column("ids"))[0], minlength=len(total))
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], names=["token", "count"])

    return tokens.select("ids").mapInArrow(tally, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def write_archive(docs: DataFrame, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> None:
    """Write the token ids of all documents, each closed by ``end_id``, to a new folder ``path``.

    Documents stand in ascending order of their ids, those without an id first; rows with equal ids stand in order of
    their tokens. A null text counts as empty. Other columns are left out. An empty table makes an empty archive. A
    document's tokens always lie in one frame. Texts are encoded once, into a table in the shared scratch folder.
    """
    spark = docs.sparkSession
    scratch = scratch_path(spark, "token-ids")
    token_ids(docs, end_id, id_col, text_col, tokenizer_dir).write.parquet(scratch)
    tokens = spark.read.parquet(scratch)
    counted = token_counts(tokens).toPandas()  # a row for each token of the vocabulary at most
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["token"].to_numpy(np.int64)] = counted["count"]
    frequencies = scale_counts(counts)
    seen = np.flatnonzero(frequencies)
    spark.createDataFrame(list(zip(seen.tolist(), frequencies[seen].tolist())), "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = Coder(frequencies), TaskContext.get().partitionId(), 0
        for documents in _groups(batches, AT_ONCE):
            frames, held = [[]], 0
            for document in documents:
                if held >= FRAME:
                    frames.append([])
                    held = 0
                frames[-1].append(document)
                held += len(document[1])
            ids = [np.concatenate([own for _, own in frame]) for frame in frames]
            coded = iter(coder.encode([own[a : a + BLOCK] for own in ids for a in range(0, len(own), BLOCK)]))
            payloads = [b"".join(next(coded) for _ in range(0, len(own), BLOCK)) for own in ids]
            starts = before + np.cumsum([0, *map(len, ids)])
            before = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * len(frames), pa.int32()), pa.array(starts[:-1]), pa.array([len(own) for own in ids], pa.int64()),
                    pa.array([[doc_id for doc_id, _ in frame] for frame in frames], pa.list_(documents[0][0].type)),
                    pa.array([[len(own) for _, own in frame] for frame in frames], pa.list_(pa.int64())), pa.array(payloads, pa.binary()),
                ],
                names=["part", "first", "n_tokens", "doc_ids", "lengths", "payload"],
            )

    id_name = tokens.schema["doc_id"].dataType.simpleString()
    ordered = tokens.repartitionByRange("doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(
        encode, f"part int, first long, n_tokens long, doc_ids array<{id_name}>, lengths array<long>, payload binary"
    ).write.option("compression", "none").parquet(f"{path}/frames")
    sizes = spark.read.parquet(f"{path}/frames").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each writing task
    sizes.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple[pa.Scalar, np.ndarray]]]:
    """Documents as (id as an Arrow scalar, token ids), in groups of about ``most`` tokens."""
    group, held = [], 0
    for batch in batches:
        ids, bounds = _values(batch.column("ids"))
        for doc_id, a, b in zip(batch.column("doc_id"), bounds.tolist(), bounds[1:].tolist()):
            group.append((doc_id, ids[a:b]))
            held += b - a
            if held >= most:
                yield group
                group, held = [], 0
    if group:
        yield group


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id, start`` (tokens of all documents before it) ``, n_tokens, ids``.

    ``ids`` are little-endian 32-bit integers. A damaged block ends the job with an error.
    """
    table = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(table["token"].max()) + 1 if len(table) else 1, np.int64)
    frequencies[table["token"].to_numpy(np.int64)] = table["frequency"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            cuts = np.flatnonzero(np.diff(np.cumsum(batch.column("n_tokens").to_numpy()) // AT_ONCE)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                frames = batch.slice(a, b - a)
                if not frames.num_rows:
                    continue
                ids = coder.decode(frames.column("payload").to_pylist())
                lengths = frames.column("lengths").flatten().to_numpy()
                if lengths.sum() != len(ids):
                    raise ValueError("damaged token archive: a block is missing")
                ends = np.cumsum(lengths)
                first = frames.column("first").to_numpy()  # of each frame, in the corpus
                inside = np.cumsum(frames.column("n_tokens").to_numpy()) - frames.column("n_tokens").to_numpy()
                moved = np.repeat(first - inside, pc.list_value_length(frames.column("lengths")).to_numpy())
                raw = _binary(ids.astype("<u4"), np.concatenate([[0], ends]))
                yield pa.RecordBatch.from_arrays(
                    [frames.column("doc_ids").flatten(), pa.array(ends - lengths + moved), pa.array(lengths), raw], names=["doc_id", "start", "n_tokens", "ids"]
                )

    frames = spark.read.parquet(f"{path}/frames").join(spark.read.parquet(f"{path}/parts"), "part")
    id_type = frames.schema["doc_ids"].dataType.elementType.simpleString()
    return frames.select((F.col("first") + F.col("before")).alias("first"), "n_tokens", "doc_ids", "lengths", "payload").mapInArrow(
        decode, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )
