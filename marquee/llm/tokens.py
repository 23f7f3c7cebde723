"""Byte-level BPE ids of many texts, encoding each different word once.

The tokenizer's split pattern never lets a token cross from a word into the white space after it, and gives a
single space before a word to that word. So a text's ids are those of its words (with or without that space)
and of the white space left between them, and each different word of a batch is encoded once. Texts with white
space beyond ASCII, or with a special token's string, are encoded whole.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from marquee.llm.words import Words, different, find_words, hash_spans, text_buffer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_SPACED = np.uint64(0x9E3779B97F4A7C15)


class WordEncoder:
    """Encodes texts with the rank file ``path``."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.spaced = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.newline = ranks[b"\n"]

    def _word_ids(self, words: list[bytes], spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words, where each word's begin, and how many it has.

        Words after a space are encoded as one text, the others as one line each.
        """
        first, counts, parts, base = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        for flag in (True, False):
            own = np.flatnonzero(spaced == flag)
            if not len(own):
                continue
            chosen = [words[i] for i in own]
            joined = b" " + b" ".join(chosen) if flag else b"\n".join(chosen)
            ids = np.array(self.bpe.encode_ordinary(joined.decode()), dtype=np.uint32)
            if flag:
                counts[own] = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
            else:
                counts[own] = np.diff(np.concatenate([[-1], np.flatnonzero(ids == self.newline), [len(ids)]])) - 1
                ids = ids[ids != self.newline]
            first[own] = base + np.cumsum(counts[own]) - counts[own]
            base += len(ids)
            parts.append(ids)
        return np.concatenate([np.zeros(0, np.uint32), *parts]), first, counts

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin and end."""
        odd = np.union1d(odd_space(*text_buffer(column)), _special(column))
        if len(odd):
            whole = np.zeros(len(column), dtype=bool)
            whole[odd] = True
            ids, bounds = self.encode(pc.if_else(pa.array(whole), "", column))
            return self._mend(column, ids, bounds, odd)
        words = find_words(column)
        data, offsets, start, end = words.data, words.offsets, words.start, words.end
        spaced = (start > offsets[words.text]) & (data[start - 1] == 32)
        keys = hash_spans(data, start, end) ^ np.where(spaced, _SPACED, np.uint64(0))
        at, entry = different(keys)
        raw = data.tobytes()
        ids, first, size = self._word_ids([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], spaced[at])

        # Each text's pieces in order: its words, and the white space that belongs to no word.
        gap_at, gap_end, gap_text = _gaps(words, spaced)
        kinds: dict[bytes, int] = {}
        gap_kind = np.array([kinds.setdefault(raw[a:b], len(kinds)) for a, b in zip(gap_at.tolist(), gap_end.tolist())], np.int64)
        gap_ids = [np.array(self.bpe.encode_ordinary(gap.decode()), np.uint32) for gap in kinds]
        gap_size = np.array([len(x) for x in gap_ids], np.int64)
        gap_first = len(ids) + np.cumsum(gap_size) - gap_size
        ids = np.concatenate([ids, *gap_ids])
        place = np.searchsorted(start, gap_at)
        first = np.insert(first[entry], place, gap_first[gap_kind])
        size = np.insert(size[entry], place, gap_size[gap_kind])
        text = np.insert(words.text, place, gap_text)

        ends = np.cumsum(size)
        out = ids[np.repeat(first - (ends - size), size) + np.arange(int(size.sum()))]
        counts = np.bincount(text, weights=size, minlength=len(column)).astype(np.int64)
        return out, np.concatenate([[0], np.cumsum(counts)])

    def _mend(self, column: pa.Array, ids: np.ndarray, bounds: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put in the ids of the texts ``odd``, encoded whole."""
        parts = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in odd.tolist():
            parts[i] = np.array(self.bpe.encode(column[i].as_py(), allowed_special="all"), dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)


def _gaps(words: Words, spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """White space that belongs to no word: where it begins and ends, and its text.

    White space at the end of a text is one piece. Before a word without a space of its own, the last
    character is a piece by itself.
    """
    offsets, end = words.offsets, words.end
    begin = words.start - spaced
    last = np.maximum(np.concatenate([[0], end])[:-1], offsets[words.text])
    alone = ~spaced & (begin - last > 1)
    cut = begin - alone
    held = words.first_of_text()
    tail = np.where(held[1:] > held[:-1], np.concatenate([[0], end])[held[1:]], offsets[:-1])
    parts = [
        (last, cut, words.text, cut > last),
        (cut, begin, words.text, alone),
        (tail, offsets[1:], np.arange(len(offsets) - 1), offsets[1:] > tail),
    ]
    at, to, text = (np.concatenate([part[i][part[3]] for part in parts]) for i in range(3))
    order = np.argsort(at, kind="stable")
    return at[order], to[order], text[order]


def _special(column: pa.Array) -> np.ndarray:
    """Texts with the string of a special token."""
    found = [pc.fill_null(pc.match_substring(column, name), False).to_numpy(zero_copy_only=False) for name in SPECIAL]
    return np.flatnonzero(np.any(found, axis=0))


def odd_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts that may hold white space other than the ASCII characters that end words."""
    size = int(offsets[-1])
    first, second = data[:size], data[1 : size + 1]
    found = (first >= 0x1C) & (first <= 0x1F)
    found |= (first == 0xC2) & ((second == 0x85) | (second == 0xA0))
    found |= (first == 0xE1) & (second == 0x9A)
    found |= (first == 0xE2) & ((second == 0x80) | (second == 0x81))
    found |= (first == 0xE3) & (second == 0x80)
    return np.unique(np.searchsorted(offsets, np.flatnonzero(found), side="right") - 1)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a rank file."""
    return WordEncoder(path)


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
