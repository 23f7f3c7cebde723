"""Next documents, and likeness of copies, edits and strangers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import spots
from tests.llm.samples import documents, sample_texts


def test_next_text_follows_descending_ids(spark):
    texts = sample_texts(100)
    rows = {r["doc_id"]: r for r in spots.with_next_text(documents(spark, texts).repartition(7)).collect()}
    assert len(rows) == len(texts)
    assert all(r["next_text"] == (texts[i - 1] or "") and r["text"] == (texts[i] or "") for i, r in rows.items())
    assert spots.with_next_text(documents(spark, texts).where("false")).count() == 0
    alone = spots.with_next_text(documents(spark, ["one"])).first()
    assert alone["next_text"] == "one"


def test_chains_follow_anchors(spark):
    table = spark.createDataFrame([("The river, of a STONE bridge far away. Lamp",), ("the the of",), ("",)], "text string")
    got = [r[0] for r in table.select(spots.chains(F.col("text"))).collect()]
    expected = spark.createDataFrame([("the river",), ("a stone bridge far",), ("¶ lamp",)], "c string").select(F.hash("c")).collect()
    assert got == [sorted(r[0] for r in expected), [], []]


def test_edits_stay_alike_and_strangers_do_not(spark):
    rnd = random.Random(9)
    words = ["the", "of", "and"] * 12 + [f"w{i}" for i in range(4000)]
    make = lambda: " ".join(rnd.choice(words[:36]) if rnd.random() < 0.3 else rnd.choice(words) for _ in range(200))
    table = spark.createDataFrame([(t, t[: len(t) // 2] + make()[: len(t) // 2], make()) for t in (make() for _ in range(60))], "a string, edited string, other string")
    sets = table.select(*[spots.chains(F.col(c)).alias(c) for c in table.columns])
    near = sets.select(spots.likeness(F.col("a"), F.col("edited")).alias("e"), spots.likeness(F.col("a"), F.col("other")).alias("o"), spots.likeness(F.col("a"), F.col("a")).alias("s"), spots.as_text(F.col("a")).alias("t"), F.size("a").alias("n")).collect()
    assert all(0.2 < r["e"] < 0.6 and r["o"] < 0.05 and r["s"] == 1 and len(r["t"]) == 8 * r["n"] for r in near)


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_groups_equal_a_comparison_of_all_sets(spark, least):
    rnd = random.Random(3)
    make = lambda n: [f"the w{rnd.randrange(3000)} v{rnd.randrange(9)}." for _ in range(n)]
    texts: list[str | None] = []
    for size in [1, 2, 3, 4, 5, 8, 15, 16, 40, 60, 60, 90]:
        base = make(size)
        for _ in range(rnd.choice([1, 6, 12])):
            changed = [rnd.choice(make(1)) if rnd.random() < 0.12 else part for part in base]
            texts.append("Home page. " + " ".join(changed[: max(1, len(changed) - rnd.randrange(1 + size // 4))]))
    table = documents(spark, texts + texts[:9] + [None, "", "--", "Home page."] + sample_texts(40))
    rows = {r["doc_id"]: set(r["s"]) for r in table.select("doc_id", spots.chains(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    group = {i: i for i in rows}
    for i, a in sorted(rows.items()):
        for j in range(i):
            b = rows[j]
            if (len(a & b) / len(a | b) if a | b else 1.0) >= least and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = spots.similar_groups(table, least).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == group and len(found) == len(rows)
    assert all(r["n_chains"] == len(rows[r["doc_id"]]) for r in found)
    assert 1 < len(set(group.values())) < len(rows) - 20
    assert spots.similar_groups(table.where("false"), least).count() == 0
