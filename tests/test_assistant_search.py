"""Chunk indexes, chat states and self-checking search against plain walks over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import re

import numpy as np
import pytest
from marquee.plans import conversations, corrective
from tests.conftest import data_dir


def walk(rows, as_of, idle, budget, most, topics):
    """Go through a chat's exchanges one by one, then decide about the next question."""
    session = []
    for row in sorted(rows, key=lambda r: (r["asked_at"], r["exchange_id"])):
        if row["asked_at"] <= as_of:
            if session and row["asked_at"] - session[-1]["asked_at"] >= idle:
                session = []
            session.append(row)
    if not session:
        return None
    if as_of - session[-1]["asked_at"] >= idle:
        return "restart", len(session), [], 0, []
    kept, total = [], 0
    for row in reversed(session[-most:]):
        size = sum(-(-len(row[c] or "") // 4) for c in ("question", "answer"))
        if total + size > budget:
            break
        kept.insert(0, row["exchange_id"])
        total += size
    words = collections.Counter(w for row in session for w in re.findall("[a-z0-9]+", (row["question"] or "").lower()) if len(w) > 3)
    common = [w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:topics]]
    return "resume" if len(kept) == len(session) else "compress", len(session), kept, total, common


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chat_states_equal_a_plain_walk(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/chat_exchanges.parquet")
    chats = collections.defaultdict(list)
    for row in table.collect():
        chats[row["chat_id"]].append(row)
    seen = set()
    for as_of in (dt.datetime(2026, 12, 30, 12), dt.datetime(2026, 12, 31, 23, 59)):
        states = conversations.conversation_states(table, as_of, idle="6 hours", budget=300, most=5).collect()
        expected = {chat: walk(rows, as_of, dt.timedelta(hours=6), 300, 5, 5) for chat, rows in chats.items()}
        assert {r["chat_id"]: (r["action"], r["exchanges"], r["kept"], r["kept_tokens"], r["topics"]) for r in states} == {c: e for c, e in expected.items() if e}
        seen |= {r["action"] for r in states}
    assert seen == {"restart", "resume", "compress"}


def test_failed_searches_are_retried_once(spark, tmp_path):
    movies = spark.createDataFrame(
        [(1, "River", "a calm river film"), (2, "Space", "rockets and stars"), (3, "Empty", None)], "movie_id long, title string, description string"
    )
    queries = spark.createDataFrame([(10, "calm river film"), (11, "flicks of spaceships"), (12, "unknown thing"), (13, ""), (14, "spaceships zzz yyy xxx")], "ticket_id long, description string")
    rewrites = spark.createDataFrame([("spaceships", "rockets stars"), ("of", "and"), ("flicks", "space")], "term string, expansion string")
    rows = {r["ticket_id"]: r for r in corrective.corrective_retrieval(queries, movies, rewrites, str(tmp_path)).collect()}
    assert {i: (r["action"], r["attempts"]) for i, r in rows.items()} == {
        10: ("answer", 1), 11: ("answer_rewritten", 2), 12: ("refuse", 1), 13: ("refuse", 1), 14: ("refuse", 2),
    }
    assert rows[10]["movie_ids"][0] == 1 and rows[11]["movie_ids"][0] == 2 and rows[12]["movie_ids"] == [] and rows[11]["coverage"] == 1.0
    assert {r["ticket_id"] for r in spark.read.parquet(f"{tmp_path}/second").collect()} <= {11, 14}


def test_prompts_hold_public_titles_only(spark):
    # Made-up titles and questions.
    movies = spark.createDataFrame(
        [(1, "River", "Drama", "calm river", "public"), (2, "Secret river", "Drama", "calm river river", "internal"), (3, "Calm", None, None, "public")],
        "movie_id long, title string, genre string, description string, access string",
    )
    queries = spark.createDataFrame([(10, "calm river?"), (11, "zzz"), (12, None)], "ticket_id long, description string")
    rows = {r["ticket_id"]: (r["titles"], r["prompt"]) for r in corrective.answer_prompts(queries, movies).collect()}
    assert rows[10] == (2, "Use ONLY the context to answer.\nContext:\n- River (Drama): calm river\n- Calm (): \n\nQuestion: calm river?\nAnswer:")
    assert rows[11] == (0, "Use ONLY the context to answer.\nContext:\n\n\nQuestion: zzz\nAnswer:") and rows[12][1].endswith("Question: \nAnswer:")
