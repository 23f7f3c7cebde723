"""Notices found in made-up documents, and near misses that are not."""

from __future__ import annotations

from marquee.llm import licenses
from marquee.llm.licenses import HEADERS, NOTICES, license_texts, scan_licenses
from tests.llm.samples import documents


def test_every_notice_is_found_whatever_surrounds_it(spark):
    texts = [f"Some text.\n# {text.upper() if i % 2 else text} (c) 2020\r\nmore" for i, text in enumerate(NOTICES.values())]
    texts += [None, "", "license", "Released under the Moon License.", "He lost his driving licence, version 2.", "copyright " * 3000, texts[0]]
    rows = scan_licenses(documents(spark, texts)).collect()
    expected = {i: name for i, name in enumerate(NOTICES)} | {len(texts) - 1: "MIT"}
    assert {r["doc_id"]: r["license"] for r in rows} == expected and len(rows) == len(expected)
    assert all(r["line"] == 1 and r["changed_words"] == 0 and r["saved_bytes"] > 0 for r in rows)


def test_changed_words_are_named(spark):
    text = "This Source Code is subject to the terms of the Mozilla Public License, v. 2.0."
    row = scan_licenses(documents(spark, [text])).first()
    assert (row["license"], row["changes"]) == ("MPL-2.0", "-form")
    assert scan_licenses(documents(spark, [text]), most_changed=0).count() == 0


def test_other_wording_counts_if_license_and_version_are_named(spark):
    expected = {
        "This project is licensed under the MIT License": "MIT",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "You may use it under Apache-2.0 license terms.": "Apache-2.0",
        "Licensed under GPLv3": "GPL-3.0",
        "License: Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0",
        "Licensed under the Apache License 1.1": None,
        "He studied at MIT. License plates are blue.": None,
        "Licensed by MIT": None,
    }
    rows = {r["doc_id"]: r for r in scan_licenses(documents(spark, list(expected))).collect()}
    assert [rows[i]["license"] if i in rows else None for i in range(len(expected))] == list(expected.values())
    assert rows[1]["changes"] == "-version" and rows[0]["changed_words"] == 1


def test_compression_chooses_the_license(spark):
    """A name alone is no notice: known wordings of that license must save most bytes of the words around it."""
    texts = [*NOTICES.values(), "We weighed up GPLv3 at length yesterday, among many other things."]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["license"] for r in rows] == list(NOTICES)
    finder = licenses.NoticeFinder(NOTICES, {}, 1.0)
    for name, text in NOTICES.items():
        assert name in finder.likeliest(licenses.wording(text))
    finder.wordings["MIT"] = finder.plain  # without its dictionary
    assert finder.find(NOTICES["MIT"]) == []


def test_a_line_has_a_row_for_each_of_its_notices(spark):
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    texts = [both, "Licensed under MIT or Apache-2.0", " ".join(f"{text} {'Made-up filler. ' * 500}" for text in NOTICES.values())]
    rows = scan_licenses(documents(spark, texts)).collect()
    found = [sorted(r["license"] for r in rows if r["doc_id"] == i) for i in range(3)]
    assert found == [["Apache-2.0", "MIT"], ["Apache-2.0", "MIT"], sorted(NOTICES)]
    assert all(r["changed_words"] == 0 for r in rows if r["doc_id"] != 1)


def test_whole_texts_headers_tags_and_wrapped_notices_are_found(spark):
    # Made-up holders and prose around the real license texts.
    texts = {f"Made-up preface.\n{'MIT License' if name == 'MIT' else ''}\nCopyright (c) 2020 Jo Doe\n\n{text}\nThe end.": name for name, text in license_texts().items()}
    texts |= {"".join(f" * {line}\n" for line in text.splitlines()): name for name, text in HEADERS.items()}
    texts |= {f"// SPDX-License-Identifier: {name}\nint x;": name for name in NOTICES}
    texts |= {"# Licensed under the Apache\n# License, Version 2.0.": "Apache-2.0"}
    rows = scan_licenses(documents(spark, list(texts))).collect()
    found = [[r["license"] for r in rows if r["doc_id"] == i] for i in range(len(texts))]
    assert found == [[name] for name in texts.values()]
    assert all(r["changed_words"] == 0 for r in rows)
    assert {r["line"] for r in rows if r["doc_id"] >= len(license_texts())} == {0}


def test_a_changed_license_text_counts_and_half_of_one_does_not(spark):
    mit = license_texts()["MIT"]
    rows = scan_licenses(documents(spark, [mit.replace("Permission is hereby granted", "We permit"), mit[: len(mit) // 2]])).collect()
    assert [(r["doc_id"], r["license"]) for r in rows] == [(0, "MIT")]


def test_own_notices_without_license_words_are_found(spark):
    own = {**NOTICES, "Free": "May be used freely by all."}
    texts = ["Some text. May be used freely by all. More.", "May be used by all.", None, ""]
    assert [(r["doc_id"], r["license"], r["changed_words"]) for r in scan_licenses(documents(spark, texts), own).collect()] == [(0, "Free", 0)]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, ["x"]).where("false")).count() == 0
