"""The audit of filter orders against running every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from marquee.llm import filter_audit, jobs


def test_paths_through_the_lattice():
    reach, leave = filter_audit.count_paths(3)
    assert reach == [1, 1, 1, 2, 1, 2, 2, 6] and leave == [6, 2, 2, 1, 2, 1, 1, 1]


def made_up_documents() -> list[tuple]:
    rnd = random.Random(2)
    texts = [None, "", "a b", "A#" * 40, *[" ".join(rnd.choices(["x", "Yes", "z$", *map(str, range(rnd.choice([5, 400])))], k=rnd.choice([20, 60, 90]))) for _ in range(50)]]
    rows = [(i, rnd.choice(texts), rnd.choice([None, "", "web", "books"]), "extra") for i in range(200)]
    return [*rows, rows[7], rows[7], (None, texts[9], "web", "extra"), (None, "only here " * 40, "web", "extra")]


def fails(row: tuple, rows: list[tuple]) -> set[str]:
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    found["E"] = any((other[1] or "") == text and other[0] is not None and (doc_id is None or other[0] < doc_id) for other in rows)
    return {name for name, failed in found.items() if failed}


def test_steps_equal_running_each_order(spark, tmp_path):
    rows = made_up_documents()
    labels = [(i, i % 2, i % 5 == 0 and 1 or 0) for i in range(0, 200, 3)] + [(3, 0, 1), (None, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in jobs.filter_interactions(spark, str(tmp_path)).collect()}
    good, toxic = ({d for d, *marks in labels if d is not None and marks[k] == 1} for k in (0, 1))
    expected, removed_at = {}, {}
    for part in {row[2] or "" for row in rows}:
        own = [(row[0], fails(row, rows)) for row in rows if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, failed in left if name in failed]
                left = [(d, failed) for d, failed in left if name not in failed]
                removed_at[part, name] = removed_at.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = {
                    "kept": len(left), "removed": len(gone), "redundant": sum(name in failed for _, failed in own) - len(gone),
                    "unique_fails": sum(failed == {name} for _, failed in own), "good_lost": sum(d in good for d in gone), "toxic_lost": sum(d in toxic for d in gone),
                }
    assert found.keys() == expected.keys()
    for (part, order, step), row in expected.items():
        row |= {"part": part, "filter_order": order, "step": step, "shapley": removed_at[part, order[step - 1]]}
        assert found[part, order, step] == row


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.filter_interactions(spark, str(tmp_path)).count() == 0
