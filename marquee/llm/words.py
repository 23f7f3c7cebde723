"""Words of many texts at once, as NumPy arrays over one Arrow buffer.

A word is a maximal run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Odd 64-bit multipliers of the word and window hashes; any odd constants would do.
_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]`` and belongs to text ``text[i]``; ``offsets`` delimit the texts."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def first_of_text(self) -> np.ndarray:
        """Index of every text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(len(self.offsets)))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, followed by 8 zero bytes, and where each text begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.concatenate([raw, np.zeros(8, np.uint8)]), at - at[0]


def find_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """All words of all texts, in order."""
    data, offsets = text_buffer(column)
    size = int(offsets[-1])
    gap = SPACE[data[:size]]
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= gap[:-1]
    after = edge[1:].copy()
    after[:-1] |= gap[1:]
    start = np.flatnonzero(~gap & before)
    end = np.flatnonzero(~gap & after) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, start, end, text)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIERS[40]
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, eight bytes a step."""
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    length = end - start
    hashes = length.astype(np.uint64) * _MULTIPLIERS[41]
    live, at = np.flatnonzero(length > 0), 0
    while len(live):
        left = length[live] - at
        chunk = eight[start[live] + at] & _TAIL[np.minimum(left, 8)]
        hashes[live] = mix((hashes[live] ^ chunk) * _MULTIPLIERS[42])
        at += 8
        live = live[left > 8]
    return hashes


def different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different value first stands, and for every value the number of its first one among those."""
    coded = pa.array(values).dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.empty(len(coded.dictionary), np.int64)
    first[number[::-1]] = np.arange(len(values) - 1, -1, -1)
    return first, number


def hash_runs(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``length`` consecutive values, in order; runs may span texts, so callers mask those."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(length):
        total += hashes[j : j + count] * _MULTIPLIERS[(seed + j) % 40]
    return mix(total)


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``, so that work arrays stay small.

    A single longer text is a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
