"""The stages on a small corpus with planted copies, a shared passage and junk."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline as pipeline
from tests.llm.samples import documents, sample_texts
from tests.llm.test_models import made_up


def test_stages(spark, tmp_path):
    rnd = random.Random(3)
    texts = [made_up(rnd, "aa", 150) for _ in range(80)]
    passage = made_up(rnd, "aa", 60)
    texts += [f"{made_up(rnd, 'aa', 80)} {passage} {made_up(rnd, 'aa', 80)}" for _ in range(5)]
    texts += [texts[3], texts[3]]
    junk = [made_up(rnd, "aa", 100).upper().replace(" ", " | ") for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + junk)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < len(texts))) for i in range(0, len(rows), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for (name, stage), n in zip(pipeline.STAGES, range(5)):
        result = stage(spark, docs, str(tmp_path))
        if n < 4:
            assert result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        kept.append(docs.collect())
    good, single, cut, mixed, packed = kept
    assert {r["doc_id"] for r in good} == set(range(len(texts)))
    assert {r["doc_id"] for r in single} == set(range(len(texts) - 2))
    assert [r["doc_id"] for r in cut if passage in " ".join(r["text"].split())] == [80]
    assert all(r["n_chars"] == len(r["text"]) for r in cut) and len(cut) == len(single)
    assert 0 < len(mixed) and {r["doc_id"] for r in packed} == {r["doc_id"] for r in mixed}
    assert pipeline.run(spark, str(tmp_path)).count() == len(packed)


def test_packed_sequences_hold_their_token_ids(spark, tmp_path):
    rows = pipeline.pack_sequences(spark, documents(spark, sample_texts(20)), str(tmp_path)).collect()
    assert rows and all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
