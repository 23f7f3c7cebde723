"""Token archives: exact round trips, starts inside blocks, and damage."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import archive, jobs
from tests.llm.samples import documents, sample_texts


def test_blocks_come_back():
    rng = np.random.default_rng(6)
    ids = np.minimum(rng.geometric(0.02, 150_000), 4000) - 1
    counts = np.bincount(ids)
    frequencies = archive.scale_counts(counts)
    assert frequencies.sum() == 1 << archive.BITS and ((frequencies > 0) == (counts > 0)).all()
    coder = archive.Coder(frequencies)
    blocks = [ids[a:b] for a, b in ((0, 1), (0, 16), (1, 18), (0, 8192), (3, 8196), (0, 16384), (40_000, 56_001), (5, 5 + 10_000))]
    coded = coder.encode(blocks)
    assert (coder.decode([b"".join(coded[:3]), b"".join(coded[3:])]) == np.concatenate(blocks)).all()
    entropy = -(counts[counts > 0] / len(ids) * np.log2(counts[counts > 0] / len(ids))).sum()
    assert 8 * len(coded[5]) < 1.04 * 16384 * entropy
    # One byte changed on purpose: the checksum tells.
    for at in (9, len(coded[5]) // 2):
        damaged = bytearray(coded[5])
        damaged[at] ^= 4
        with pytest.raises(ValueError, match="damaged"):
            coder.decode([bytes(damaged)])
    with pytest.raises(ValueError, match="damaged"):
        coder.decode([coded[5][:-3]])


def test_a_single_token_needs_no_words():
    coder = archive.Coder(archive.scale_counts(np.array([0, 0, 9])))
    assert coder.decode(coder.encode([np.full(9000, 2)])).tolist() == [2] * 9000


def test_documents_come_back_in_order(spark, tmp_path):
    texts = [*sample_texts(), "a<|endoftext|>b", "long text " * 20_000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 5").selectExpr("cast(null as long) doc_id", "* except (doc_id)")).unionByName(docs.where("doc_id = 7"))
    archive.write_archive(docs, f"{tmp_path}/archive")
    rows = sorted(archive.read_archive(spark, f"{tmp_path}/archive").collect(), key=lambda r: r["start"])
    order = [None, *sorted([*range(len(texts)), 7])]
    assert [r["doc_id"] for r in rows] == order
    start = 0
    for row, i in zip(rows, order):
        ids = [*tokenizer.encode(texts[5 if i is None else i] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_report_and_empty_table(spark, tmp_path):
    documents(spark, ["one", "two three"]).write.parquet(f"{tmp_path}/full/documents.parquet")
    first = min(jobs.archived_tokens(spark, f"{tmp_path}/full").collect())
    assert first["doc_id"] == 0 and first["start"] == 0 and first["ids_crc32"] == zlib.crc32(np.array([505, 2], "<u4").tobytes())
    documents(spark, ["one"]).where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.archived_tokens(spark, f"{tmp_path}/none").count() == 0
