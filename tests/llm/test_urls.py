"""Verdicts against rules tried one by one, and patterns against regular expressions."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from marquee.llm.urls import Automaton, Rule, judge_urls

RULES = [
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"),
    Rule("a-very-long-name-that-fills-more-than-one-word-of-sixty-four-bits.net", "/", "block"), Rule("com", "/de/", "block"),
]


def plain_verdict(url: str | None) -> tuple:
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_verdicts_equal_rules_tried_one_by_one(spark):
    rnd = random.Random(4)
    hosts = ["org", "example.org", "EXAMPLE.org", "m.example.org", "badexample.org", "x.com", "com", "example.net", "orga", "É.org", "x.org:80", "", "a.a-very-long-name-that-fills-more-than-one-word-of-sixty-four-bits.net"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/de/", "/fr/a.org/", "/de/#top", "?q=http://x.org/", "#/es/", "/x.com/de/", "/é/\n/x"]
    urls = [f"{rnd.choice(['http', 'https', ''])}://{rnd.choice(hosts)}{rnd.choice(paths)}" for _ in range(600)]
    urls += [None, "", "no scheme.org/", "://", "a://b://c.org/es/", "x" * 5000 + "://y.org/", "http://y.com/de/" + "z" * 20000]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, host string").repartition(4)
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.where("false"), RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


def test_patterns_equal_regular_expressions():
    rnd = random.Random(6)
    patterns = ["".join(rnd.choices(["a", "b", "/", "*", "**"], k=rnd.randint(1, 7))) for _ in range(150)]
    patterns = [re.sub(r"\*{3,}", "**", p) for p in patterns]
    texts = ["".join(rnd.choices("ab/", k=rnd.randint(0, 9))) for _ in range(300)]
    found = Automaton(patterns).run(pa.array(texts))
    for k, p in enumerate(patterns):
        own = re.compile(p.replace("**", ".+").replace("*", "[^/]*").replace(".+", ".*"))
        assert found[:, k].tolist() == [own.fullmatch(t) is not None for t in texts], p
