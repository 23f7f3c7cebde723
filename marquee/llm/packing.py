"""Pack token sequences of a fixed length with as little padding as possible.

Only lengths matter for a packing, and a capacity of a few thousand tokens allows only as many lengths. So the
job counts pieces by length, fits those counts into sequences on the driver (its work depends on the capacity,
not on the corpus), and tells every piece its place by its number among the pieces of its length. Pieces longer
than a third of the capacity fit at most twice into a sequence: the longest waiting one takes the longest partner
that fits. Shorter ones then fill the tightest remaining gap, longest first.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tokens import rank_file, word_encoder
from marquee.llm.words import slices
from marquee.session import checkpoint_root

PLAN = ["length", "from_number", "to_number", "first_sequence", "each", "start_at"]
AT_ONCE = 1 << 20  # bytes of text that a task encodes together


def token_pieces(
    docs: DataFrame, capacity: int, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, end_id: int = 0
) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids`` (little-endian 32-bit ids) ``, ids_crc32``. Only longer
    documents are cut; all their pieces but the first are full. A null text counts as empty: one piece holding
    ``end_id``. Repeated documents are separate rows.
    """
    path = rank_file(tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in slices(batches, "text", AT_ONCE):
            ids, bounds = encoder.encode(batch.column("text"))
            rows: list[tuple] = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    raw = own[a:b].tobytes()
                    rows.append((doc_id, piece, a, b - a, raw, zlib.crc32(raw)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids", "ids_crc32"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, piece int, start long, length long, ids binary, ids_crc32 long"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length, as ranges.

    Each range ``(length, a, b, sequence, each, start)`` puts the pieces numbered a to b - 1 of that length into
    consecutive sequences from ``sequence``, ``each`` of them side by side from offset ``start``.
    """
    left = {length: count for length, count in counts.items() if count > 0}
    done = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of equally filled sequences, as (first, number)
    sequences = 0

    def place(length: int, count: int, sequence: int, each: int, start: int) -> None:
        plan.append((length, done[length], done[length] + count, sequence, each, start))
        done[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fit = bisect.bisect_right(large, capacity - length) - 1
        while fit >= 0 and (not left[large[fit]] or (large[fit] == length and left[length] < 2)):
            fit -= 1
        partner = large[fit] if fit >= 0 else None
        if partner is None:
            run, free = left[length], capacity - length
            place(length, run, sequences, 1, 0)
        elif partner == length:
            run, free = left[length] // 2, capacity - 2 * length
            place(length, 2 * run, sequences, 2, 0)
        else:
            run, free = min(left[length], left[partner]), capacity - length - partner
            place(length, run, sequences, 1, 0)
            place(partner, run, sequences, 1, length)
        gaps.setdefault(free, []).append((sequences, run))
        sequences += run

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for free in sorted(gap for gap in gaps if gap >= length):
            each = free // length
            while left[length] and gaps[free]:
                first, run = gaps[free].pop()
                filled = min(run, left[length] // each)
                if filled:
                    place(length, filled * each, first, each, capacity - free)
                    gaps.setdefault(free - each * length, []).append((first, filled))
                rest = left[length]
                if filled < run and rest:  # fewer than one sequence takes
                    place(length, rest, first + filled, rest, capacity - free)
                    gaps.setdefault(free - rest * length, []).append((first + filled, 1))
                    filled += 1
                if filled < run:
                    gaps[free].append((first + filled, run - filled))
            if not left[length]:
                break
        if count := left[length]:
            each = capacity // length
            full, rest = divmod(count, each)
            if full:
                place(length, full * each, sequences, each, 0)
                gaps.setdefault(capacity - each * length, []).append((sequences, full))
            if rest:
                place(length, rest, sequences + full, rest, 0)
                gaps.setdefault(capacity - rest * length, []).append((sequences + full, 1))
            sequences += full + bool(rest)
    return plan


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", buckets: int = 256) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of ``capacity``.

    Lengths must be 1 to ``capacity``. Rows are numbered within (length, bucket), so that a length which many
    rows share is spread over ``buckets`` groups. The input is checkpointed first: its rows are then the same
    for counting and for placing, also after a lost executor. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    taken = ("_row", "_bucket", "_number", "_before", "_length")
    if clash := set(taken) & set(pieces.columns):
        raise ValueError(f"reserved column names: {sorted(clash)}")
    fixed = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rows = fixed.withColumn("_length", F.col(length_col).cast("long")).withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)))
    held = rows.groupBy("_length", "_bucket").count()
    counts = {r["_length"]: r["n"] for r in held.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    # As an Arrow table: rows of tuples would start a second set of Python workers on every executor.
    ranges = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, len(PLAN))
    plan = F.broadcast(spark.createDataFrame(pa.table(list(ranges.T), names=PLAN)))
    earlier = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("_length", "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_length", "_bucket").orderBy("_row")) - 1
    numbered = rows.withColumn("_number", number).join(before, ["_length", "_bucket"]).withColumn("_number", F.col("_number") + F.col("_before"))
    step = F.col("_number") - plan["from_number"]
    found = numbered.join(
        plan, (F.col("_length") == plan["length"]) & (F.col("_number") >= plan["from_number"]) & (F.col("_number") < plan["to_number"])
    )
    return found.select(
        *[numbered[c] for c in pieces.columns],
        (plan["first_sequence"] + F.floor(step / plan["each"])).alias("sequence_id"),
        (plan["start_at"] + step % plan["each"] * plan["length"]).alias("offset"),
    )
