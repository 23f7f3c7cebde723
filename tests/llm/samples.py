"""Small rows that tests build: made-up texts with copies, odd white space, nulls and very long words."""

from __future__ import annotations

import random

VOCABULARY = ["the", "of", "river", "stone", "Über", "naïve", "café", "blue", "winter", "a", "lamp", "x9", "—", "and", "GREEN", "sea's"]


def sample_texts(count: int = 120, seed: int = 5) -> list[str | None]:
    """Random texts of 0 to 300 words, then copies, near copies and odd cases."""
    rnd = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(count):
        words = [rnd.choice(VOCABULARY) + str(rnd.randrange(40)) for _ in range(rnd.choice([1, 2, 3, 12, 40, 300]))]
        texts.append("".join(w + rnd.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in words))
    texts += texts[:20]
    texts += [t.replace("the", "The", 1) + " end" for t in texts[20:40]]
    return [*texts, None, "", " ", " \n\t ", "word", "a\x0bb\x0cc", " x y  ", "w" * 9000, "one two", "一 二 三 四", "🙂 🙂🙂"]


def documents(spark, texts: list[str | None], **columns):
    """A table of documents with two extra columns whose names operators use themselves."""
    rows = [(i, t, None if i % 17 == 0 else f"s{i % 5}", None if i % 13 == 0 else "en", len(t or ""), "extra", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, words string, fingerprint int").repartition(5)
