"""Decide URLs by wildcard rules, all rules at once.

Every rule is a pattern over a canonical URL, and every character of every pattern is one bit. A URL is read once:
with each character, the set bits move one place on where the pattern allows that character, and stay where it
has a wildcard. Patterns longer than 64 characters together take several words. The URLs of a batch are read
side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import text_buffer

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased from A to Z; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class Automaton:
    """All ``patterns`` as bits. In a pattern, ``*`` is any run of bytes without ``/``, ``**`` any run at all."""

    def __init__(self, patterns: Sequence[str]):
        places: list[tuple[int, int]] = []  # of each pattern byte: the byte, and the wildcard before it (0, 1 or 2)
        starts, ends = [], []
        for pattern in patterns:
            starts.append(len(places))
            wild, text = 0, pattern.encode()
            for i, byte in enumerate(text):
                if byte == ord("*"):
                    wild = 2 if text[i - 1 : i] == b"*" else 1
                    continue
                places.append((byte, wild))
                wild = 0
            # The last place stands for the end of the URL, written as byte 0.
            places.append((0, wild))
            ends.append(len(places) - 1)
        width = -(-len(places) // 64) or 1
        bits = lambda chosen: np.array([sum(1 << (i - 64 * w) for i in chosen if i // 64 == w) for w in range(width)], np.uint64)
        self.match = np.stack([bits([i for i, (b, _) in enumerate(places) if b == byte]) for byte in range(256)])
        self.wait = np.stack([bits([i for i, (_, wild) in enumerate(places) if wild == 2 or wild == 1 and byte != ord("/")]) for byte in range(256)])
        self.starts, self.ends = bits(starts), ends

    def run(self, column: pa.Array) -> np.ndarray:
        """Which pattern (column) matches which whole text (row)."""
        data, offsets = text_buffer(column)
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        at, longest = offsets[:-1][order], size[order]
        # A set bit waits for its place's byte.
        state = np.repeat(self.starts[None], len(size), axis=0)
        final = np.zeros_like(state)
        live = len(size)
        for step in range(int(longest[0]) + 1 if len(size) else 0):
            over = int(np.searchsorted(-longest, -step, side="left"))  # texts from here on have ended
            final[over:live] = state[over:live]
            live = over
            byte = data[at[:live] + step]
            moved = state[:live] & self.match[byte]
            carry = np.concatenate([np.zeros((live, 1), np.uint64), moved[:, :-1] >> np.uint64(63)], axis=1)
            state[:live] = (moved << np.uint64(1)) | carry | (state[:live] & self.wait[byte])
        out = np.zeros((len(size), len(self.ends)), dtype=bool)
        for k, end in enumerate(self.ends):
            out[order, k] = final[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) == 1
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row. The longest fitting rule wins, the first of equals.

    Without a fitting rule, ``rule`` is null and the verdict is ``default``. A null URL or one without ``://``
    has an empty host and path, which no rule with a host fits.
    """
    ordered = sorted(rules, key=lambda r: -len(r.name))
    # The canonical URL has a dot before the host: a rule then fits at the start of any of its labels.
    automaton = Automaton([p for r in ordered for p in (f".{r.host}{r.path}**", f".*.{r.host}{r.path}**")])
    names = pa.array([r.name for r in ordered] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in ordered] + [default], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = automaton.run(batch.column("canonical"))
            fits = fits[:, ::2] | fits[:, 1::2]
            best = pa.array(np.where(fits.any(1), fits.argmax(1), len(ordered)) if ordered else np.zeros(batch.num_rows, np.int64))
            held = [batch.column(c) for c in ("page_id", "host", "path")]
            yield pa.RecordBatch.from_arrays([*held, names.take(best), verdicts.take(best)], names=["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    kind = pages.schema[id_col].dataType.simpleString()
    return rows.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )
