"""Token ids against the tokenizer itself, and packings against their promises."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.tokens import WordEncoder, rank_file
from tests.llm.samples import documents, sample_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_ids_make_up_the_text_ids(tokenizer):
    rnd = random.Random(3)
    pieces = ["a", "the", " ", "  ", "\n", "\n\n", "\t", "'s", "1", "é", "。", "🙂", "\r\n", " ", "\x1c", " "]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(12))) for _ in range(3000)] + sample_texts()
    ids, bounds = WordEncoder(rank_file()).encode(pa.array(texts, pa.string()))
    expected = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected


def test_every_token_has_one_place(spark, tokenizer):
    texts = sample_texts()
    pieces = packing.token_pieces(documents(spark, texts), 64)
    rows = packing.pack(pieces, 64).collect()
    held: dict[int, list[tuple[int, int]]] = {}
    texts_of: dict[int, list] = {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts_of.setdefault(r["doc_id"], []).append(r)
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for i, text in enumerate(texts):
        own = sorted(texts_of[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 64 for r in own[1:])
    assert len(held) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1


def test_plan_places_each_number_once_and_fills_well():
    rnd = random.Random(8)
    for _ in range(60):
        capacity = rnd.choice([7, 64, 300])
        counts = {rnd.randint(1, capacity): rnd.randint(1, 50) for _ in range(rnd.randint(1, 60))}
        seen, fill = {}, {}
        for length, a, b, sequence, each, start in packing.plan_sequences(counts, capacity):
            for i, number in enumerate(range(a, b)):
                assert (length, number) not in seen
                seen[length, number] = 1
                fill.setdefault(sequence + i // each, []).append((start + i % each * length, length))
        assert len(seen) == sum(counts.values())
        for places in fill.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        # First-fit decreasing, one piece at a time, as the measure.
        bins: list[int] = []
        for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
            i = next((i for i, free in enumerate(bins) if free >= length), None)
            if i is None:
                bins.append(capacity - length)
            else:
                bins[i] -= length
        assert len(fill) <= len(bins) + 1


def test_empty_table(spark):
    assert packing.pack(packing.token_pieces(documents(spark, ["x"]).where("false"), 64), 64).count() == 0
