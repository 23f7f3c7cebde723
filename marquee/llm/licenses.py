"""Find license notices in documents by the license they name and by how well known notices compress them.

A text that repeats a notice shrinks most when that notice is the compressor's dictionary. So the words at every place
that may hold a notice are compressed once without and once with the known wordings of every license. The license whose
wordings save most bytes is the one held, if the words also name it and its version; the differences from its nearest
notice are reported. Two things lead to a place: words that name a license and its version, and phrases of a whole license
text, which must be there nearly in full.
Words are compared without line ends and punctuation, so notices in comments and over several lines are found.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

# Every notice below and every license text has one of these words, so texts without them needn't be searched.
MARK = r"(?i)licen[sc]|copyright|public domain|all rights reserved|spdx|creative commons|\bcc[ -]?(by|0)|gpl|\bmpl|\bbsd"

# Notices by SPDX identifier, as projects commonly word them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "ISC": "Released under the ISC License.",
    "Unlicense": "Released into the public domain under the Unlicense.",
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of
the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""

# Standard headers of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("GNU General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("GNU Affero General Public License", "3"),
}
# Other ways to name the licenses, for the compressor's dictionaries.
WORDINGS = {
    "MIT": "MIT License. Dual licensed under MIT or MIT and MIT",
    "Apache-2.0": "Apache 2.0 license. Apache Software License 2.0. Licensed under Apache-2.0 or Apache-2.0 and Apache-2.0",
    "GPL-2.0": "GPL version 2. GNU GPL v2. Licensed under GPLv2",
    "GPL-3.0": "GPL version 3. GNU GPL v3. Licensed under GPLv3",
    "LGPL-2.1": "LGPL version 2.1. GNU LGPL v2.1. Licensed under LGPLv2.1",
    "LGPL-3.0": "LGPL version 3. GNU LGPL v3. Licensed under LGPLv3",
    "AGPL-3.0": "AGPL version 3. GNU AGPL v3. Licensed under AGPLv3",
    "CC-BY-NC-4.0": "License: Creative Commons Attribution-NonCommercial 4.0 International. Attribution Non Commercial License",
    "CC-BY-4.0": "License: Creative Commons Attribution 4.0 International. Creative Commons Attribution License",
    "CC-BY-SA-4.0": "License: Creative Commons Attribution-ShareAlike 4.0 International. Attribution Share Alike License",
    "CC0-1.0": "License: Creative Commons Zero v1.0 Universal. Licensed under CC0",
    "BSD-2-Clause": "Simplified BSD License. FreeBSD license. Two-clause BSD. Licensed under BSD-2-Clause",
    "BSD-3-Clause": "New BSD License. Modified BSD license. Revised. Three-clause BSD. Licensed under BSD-3-Clause",
    "MPL-2.0": "Mozilla Public License 2.0. MPL version 2.0. Licensed under MPL-2.0",
    "ISC": "ISC License. Dual licensed under ISC or ISC and ISC",
    "Unlicense": "This is free and unencumbered software. Licensed under the Unlicense",
}
# The wordings of the license held must save so many bytes; less is chance.
LEAST_SAVED = 5
# Versions and kinds of a license may differ by a digit or a word: between licenses that save nearly as much, the name decides.
CLOSE = 4
# Of a whole license text at most this share of words may differ.
TEXT_CHANGED = 0.1
# A title belongs to the license text that begins at most so many words after it.
TITLE_WORDS = 40

_LICENSE = r"(?:public )?licen[sc]es?"


def _version(number: str) -> str:
    return rf"(?:version |v ?)?{number}(?:\.0)?"


def _gnu(kind: str, short: str, number: str) -> str:
    """Names of a GNU license, also with the words that its standard header puts before the version."""
    between = rf"(?:{short} )?(?:as published by the free software foundation )?(?:either )?"
    return rf"(?:gnu )?{kind} {_LICENSE} {between}{_version(number)}|(?:gnu )?{short} ?{_version(number)}|version {number}(?:\.0)? of the gnu {kind} {_LICENSE}"


def _creative_commons(parts: str, number: str) -> str:
    return rf"(?:cc|creative commons) {parts}(?: {_LICENSE})? (?:version |v ?)?{number}"


# What names a license and its version, in lower-case words with one space between.
NAMES = {
    "GPL-2.0": _gnu("general", "gpl", "2"),
    "GPL-3.0": _gnu("general", "gpl", "3"),
    "LGPL-2.1": _gnu("lesser general", "lgpl", r"2\.1"),
    "LGPL-3.0": _gnu("lesser general", "lgpl", "3"),
    "AGPL-3.0": _gnu("affero general", "agpl", "3"),
    "Apache-2.0": rf"apache (?:software )?{_LICENSE} {_version('2')}",
    "CC-BY-NC-4.0": _creative_commons("(?:by|attribution) (?:nc|non ?commercial)", r"4\.0"),
    "CC-BY-4.0": _creative_commons("(?:by|attribution)", r"4\.0"),
    "CC-BY-SA-4.0": _creative_commons("(?:by|attribution) (?:sa|share ?alike)", r"4\.0"),
    "CC0-1.0": r"(?:creative commons zero|cc0)(?: (?:version |v ?)?1\.0)?",
    "BSD-2-Clause": r"bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd licen[sc]e",
    "BSD-3-Clause": r"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e",
    "MPL-2.0": rf"(?:mozilla {_LICENSE}|mpl) ?{_version('2')}",
    "Unlicense": "unlicense",
}
# Names that also mean other things; they count beside a license word or another license.
SHORT_NAMES = {"MIT": "mit", "ISC": "isc", "Apache-2.0": f"apache {_version('2')}"}
LINKS = frozenset("a and are both dual either expat identifier is later only or the under with".split())

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def wording(text: str) -> list[str]:
    """Words and version numbers, lower-cased."""
    return [w.lower() for w in _WORD.findall(text)]


class Place(NamedTuple):
    """Words ``start`` to ``end`` name ``license``."""

    license: str
    start: int
    end: int


class Notice(NamedTuple):
    """Words ``start`` to ``end`` of a block hold a notice of ``license``."""

    license: str
    saved: int
    changes: list[str]
    start: int
    end: int


def license_texts() -> dict[str, str]:
    """Whole license texts by SPDX identifier."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("marquee.llm") / "license_texts").iterdir() if f.name.endswith(".txt")}


class Known:
    """A known notice: its words, where they name the license, and a compressor that has them as dictionary."""

    def __init__(self, license: str, words: list[str], place: Place | None = None):
        self.license, self.words, self.place = license, words, place
        raw = " ".join(words).encode()
        self.size = len(zstandard.ZstdCompressor(level=3).compress(raw))
        self.primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        self.phrases = [(at, f" {' '.join(words[at : at + 5])} ") for at in range(0, len(words) - 5, len(words) // 4 or 1)]


class NoticeFinder:
    """Compares texts with ``notices`` and, for the licenses these have, with headers and with ``texts``."""

    def __init__(self, notices: Mapping[str, str], texts: Mapping[str, str], most_changed: float):
        self.most_changed = most_changed
        whole = {name: re.escape(" ".join(wording(text))) for name, text in notices.items() if name not in NAMES | SHORT_NAMES}
        patterns = [(p, name, True) for name, p in (NAMES | whole).items()] + [(p, name, False) for name, p in SHORT_NAMES.items()]
        patterns = [p for p in patterns if p[1] in notices]
        self.kinds = [(name, sure) for _, name, sure in patterns]
        self.names = re.compile(" (?:" + "|".join(f"({p})" for p, _, _ in patterns) + ")(?= )")
        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices: dict[str, list[Known]] = {name: [] for name in notices}
        for name, text in [*notices.items(), *((n, f"SPDX-License-Identifier: {n}") for n in notices), *HEADERS.items()]:
            words = wording(text)
            if name in notices and (place := next((p for p in self.places(text, words) if p.license == name), None)):
                self.notices[name].append(Known(name, words, place))
        self.wordings = {}
        for name, known in self.notices.items():
            raw = " ".join([*wording(WORDINGS.get(name, "")), *(w for k in known for w in k.words)]).encode()
            held = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=3)
            self.wordings[name] = zstandard.ZstdCompressor(level=3, dict_data=held)
        self.texts = []
        for name, text in texts.items():
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")  # advice on its use follows, which copies may lack
            self.texts += [Known(name, wording(t)) for t in ([text, terms] if end else [text]) if name in notices]

    def places(self, block: str, words: list[str]) -> list[Place]:
        """Where ``block`` names licenses, in order."""
        starts = list(accumulate((len(w) + 1 for w in words), initial=0))
        found = []
        for m in self.names.finditer(f" {' '.join(words)} "):
            name, sure = self.kinds[m.lastindex - 1]
            found.append((Place(name, bisect_right(starts, m.start()) - 1, bisect_right(starts, m.end()) - 1), sure))
        if all(sure for _, sure in found):
            return [place for place, _ in found]
        spans = [m.span() for m in _WORD.finditer(block)]
        for step in (1, -1):  # a license word on one side speaks for all names linked to it
            edge = None
            for i in range(len(found))[::step]:
                place, sure = found[i]
                at = place.start - 1 if step > 0 else place.end
                while 0 <= at < len(words) and words[at] in LINKS:
                    at -= step
                if not sure and 0 <= at < len(words) and (at == edge or re.match("licen[sc]", words[at])):
                    a, b = sorted((at, place.start))
                    sure = not re.search(r"[.!?]\s", block[spans[a][1] : spans[b][0]])
                    found[i] = place, sure
                edge = (place.end - 1 if step > 0 else place.start) if sure else None
        return [place for place, sure in found if sure]

    def find(self, text: str) -> list[Notice]:
        """All notices in ``text``, in order."""
        words = wording(text)
        places, found = self.places(text, words), []
        for whole in self.whole_texts(words):
            title = next((p.start for p in places if p.license == whole.license and 0 <= whole.start - p.end <= TITLE_WORDS), whole.start)
            found.append(whole._replace(start=title))
        places = [p for p in places if not any(n.start < p.end and p.start < n.end for n in found)]
        ends = sorted([0, *(p.end for p in places), *(n.end for n in found)])
        covered = 0
        for place in places:
            if place.start < covered:
                continue  # a header names its license more than once
            low = max(covered, ends[bisect_right(ends, place.start) - 1])
            others = [p.start for p in places if p.license != place.license and p.start >= place.end]
            high = min([*others[:1], *(n.start for n in found if n.start >= place.end), len(words)])
            notice = self.compare(words, place, low, high)
            start = notice.start if notice else 0
            while start and (words[start - 1] in LINKS or re.match("licen[sc]", words[start - 1])):
                start -= 1  # short names need the words that lead to them
            if notice and place.license in self.likeliest(words[start : notice.end]):
                found.append(notice)
                covered = notice.end
        return sorted(found, key=lambda n: n.start)

    def whole_texts(self, words: list[str]) -> list[Notice]:
        """License texts among ``words``; of those that share words the one that saves most bytes."""
        joined = f" {' '.join(words)} "
        found: list[Notice] = []
        for known in self.texts:
            size, tried = len(known.words), []
            for offset, phrase in known.phrases:
                at = joined.find(phrase)
                while at >= 0:
                    start = joined.count(" ", 0, at) - offset
                    if not any(abs(start - t) < size // 2 for t in tried):
                        tried.append(start)
                        if notice := self.compare_text(known, words, start):
                            found.append(notice)
                    at = joined.find(phrase, at + 1)
        kept: list[Notice] = []
        for notice in sorted(found, key=lambda n: (-n.saved, len(n.changes))):
            if not any(notice.start < k.end and k.start < notice.end for k in kept):
                kept.append(notice)
        return kept

    def compare_text(self, known: Known, words: list[str], start: int) -> Notice | None:
        """The license text that begins near word ``start``, if it is there nearly in full."""
        size = len(known.words)
        low, high = max(0, start - size // 8), start + size + size // 8
        saved = self.saved(known, words[low:high])
        if 2 * saved < known.size:
            return None
        blocks = [b for b in SequenceMatcher(None, known.words, words[low:high], autojunk=size > 1000).get_matching_blocks() if b.size > 2]
        if not blocks:
            return None
        start, end = low + blocks[0].b, low + blocks[-1].b + blocks[-1].size
        changes = differences(known.words, words[start:end])
        return Notice(known.license, saved, changes, start, end) if len(changes) <= min(self.most_changed, TEXT_CHANGED) * size else None

    def likeliest(self, words: list[str]) -> set[str]:
        """The licenses whose known wordings save most bytes of ``words``; none if they save too few."""
        raw = " ".join(words).encode()
        size = len(self.plain.compress(raw))
        saved = {name: size - len(primed.compress(raw)) for name, primed in self.wordings.items()}
        least = max(max(saved.values()) - CLOSE, LEAST_SAVED)
        return {name for name, n in saved.items() if n >= least}

    def saved(self, known: Known, words: list[str]) -> int:
        raw = " ".join(words).encode()
        return len(self.plain.compress(raw)) - len(known.primed.compress(raw))

    def compare(self, words: list[str], place: Place, low: int, high: int) -> Notice | None:
        """The notice at ``place``: the known one that saves most bytes of the words it shares from ``low`` to ``high``."""
        best = None
        for known in self.notices[place.license]:
            before, after = known.words[: known.place.start][::-1], known.words[known.place.end :]
            start = place.start - reach(before, words[max(low, place.start - 2 * len(before)) : place.start][::-1])
            end = place.end + reach(after, words[place.end : min(high, place.end + 2 * len(after))])
            saved, changes = self.saved(known, words[start:end]), differences(known.words, words[start:end])
            if len(changes) <= self.most_changed * len(known.words) and (best is None or (saved, -len(changes)) > (best.saved, -len(best.changes))):
                best = Notice(place.license, saved, changes, start, end)
        return best


def reach(notice: list[str], words: list[str]) -> int:
    """How many of ``words`` belong to ``notice``, which begins where they do: a word put between costs one that is shared."""
    score = best = last = end = 0
    for _, at, size in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks():
        score += size - (at - last)
        last = at + size
        if size and score > best:
            best, end = score, last
    return end


def differences(notice: list[str], words: list[str]) -> list[str]:
    """Words of the notice that the block lacks (``-word``) and words put between them (``+word``).

    Text before and after the notice is not a difference.
    """
    steps = SequenceMatcher(None, notice, words, autojunk=False).get_opcodes()
    out = []
    for i, (step, a, b, c, d) in enumerate(steps):
        if step != "equal":
            out += [f"-{w}" for w in notice[a:b]]
            out += [f"+{w}" for w in words[c:d]] if 0 < i < len(steps) - 1 else []
    return out


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text", most_changed: float = math.inf
) -> DataFrame:
    """``doc_id, line, license, saved_bytes, changed_words, changes, notice``: a row for every notice found.

    ``line`` is where the notice begins, numbered from 0. A notice must name the license and its version, as ``NAMES``
    has them, or be a whole license text; a notice of another license must be there word for word. Other differences in
    wording are listed, and ``most_changed`` drops notices of which a larger share of words differs. Null and empty
    texts and those without a notice have no row; repeated notices and documents have one each.
    """
    texts = license_texts()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, texts, most_changed)
        for batch in slices(batches, "text"):
            rows, kept = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                if found := finder.find(text):
                    spans = [m.span() for m in _WORD.finditer(text)]
                    for n in found:
                        a, b = spans[n.start][0], spans[n.end - 1][1]
                        rows.append((text.count("\n", 0, a), n.license, n.saved, len(n.changes), " ".join(n.changes), text[a:b]))
                        kept.append(i)
            kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array([r[j] for r in rows], kind) for j, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(kept, pa.int64())), *columns],
                names=["doc_id", "line", "license", "saved_bytes", "changed_words", "changes", "notice"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    marked = all(re.search(MARK, notice) for notice in notices.values())  # own notices may lack such words
    return docs.where(F.col(text_col).rlike(MARK) if marked else F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, line int, license string, saved_bytes long, changed_words long, changes string, notice string"
    )
