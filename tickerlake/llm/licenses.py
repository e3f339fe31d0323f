"""License notices in documents, found by patience alignment with templates.

Words that occur once in both the passage and the template are anchors; the
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way.  Coverage is the share of the template's words aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as files_of
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame

#: Notices that name a license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}
LEAST_COVERAGE = 0.85
_WORD = re.compile(r"[a-z0-9]+")


def stored_texts() -> dict[str, str]:
    """Full texts and standard headers of common licenses, named by identifier and " text" or " header"."""
    files = (f for f in (files_of("tickerlake.llm") / "license_texts").iterdir() if f.name.endswith(".txt"))
    return {f.name.removesuffix(".txt").removesuffix(".header") + (" header" if ".header." in f.name else " text"): f.read_text(encoding="utf-8") for f in files}


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words, ascending in both lists."""
    out, spans = [], [(0, len(text), 0, len(template))]
    while spans:
        a, b, c, d = spans.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        where = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1}
        pairs = [(where[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and w in where]
        anchors = _longest_rising(pairs)
        if anchors:
            out += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            spans += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:])]
    return sorted(out)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the second number, whose first number rises."""
    tops: list[int] = []
    last: list[int] = []
    back = [-1] * len(pairs)
    for i, (x, _) in enumerate(pairs):
        at = bisect_left(tops, x)
        tops[at:at + 1], last[at:at + 1] = [x], [i]
        back[i] = last[at - 1] if at else -1
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def _core(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The densest run of pairs: without single words that happen to agree far before or after the notice."""
    best, top, first, value = (0, 0), 0.0, 0, 0.0
    for i, (at, _) in enumerate(pairs):
        value -= (at - pairs[i - 1][0] - 1) / 2 if i else 0
        if value <= 0:
            first, value = i, 0.0
        value += 1
        if value > top:
            best, top = (first, i + 1), value
    return pairs[slice(*best)]


def _passage(words: list[str], template: list[str], least: int, start: int, after: int) -> tuple[list[tuple[int, int]], int]:
    """Aligned positions of a notice that begins near ``start`` and after the word ``after``; empty if too few words agree.

    Also tells how many words agree in the widest surroundings examined.
    """
    best: list[tuple[int, int]] = []
    agreed = 0
    for slack in (0, 2, len(template) // 2 + 2):
        low, high = max(after + 1, start - slack), start + len(template) + slack
        part = words[low:high] if high > low else []
        agreed = (Counter(part) & Counter(template)).total()
        if agreed < least:
            continue
        pairs = aligned(part, template)
        agreed = len(pairs)
        core = _core(pairs)
        pairs = core if len(core) >= least else pairs
        if len(pairs) >= max(least, len(best) + 1) and pairs[-1][0] - pairs[0][0] < 1.5 * len(template):
            best = [(low + i, j) for i, j in pairs]
        if len(best) == len(template):
            return best, agreed
    # A repeated word may have given a wrong start, which cuts off an end of the notice: most pairs tell the right one.
    right = Counter(i - j for i, j in best).most_common(1)[0][0] if best else start
    return right != start and _passage(words, template, len(best) + 1, right, after)[0] or best, agreed


def find_notices(text: str, templates: dict[str, list[str]]) -> list[tuple[str, int, int, float]]:
    """(license, start, end, coverage) of every passage that covers a template.

    Start and end are in code points.  Of overlapping passages, the one with
    more aligned and fewer other words stays.  A notice may lack some words of
    its template; places are sought by one word more than that, the rarest in
    the text, so that at least one of them stands in every notice.  A start
    one word further on adds one agreeing word at most, so after a place that
    lacks many, the next ones are passed over for half as many words.
    """
    lowered = text.lower() if len(text.lower()) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    words = _WORD.findall(lowered)
    present, places, where = set(words), [], {}
    found = []
    for name, template in templates.items():
        least = ceil(LEAST_COVERAGE * len(template))
        if len(words) < least or any(islice((True for w in template if w not in present), len(template) - least, None)):
            continue
        if not places:
            places = [m.span() for m in _WORD.finditer(lowered)]
            for i, w in enumerate(words):
                where.setdefault(w, []).append(i)
        rarest = sorted(range(len(template)), key=lambda j: len(where.get(template[j], ())))[:len(template) - least + 1]
        seen, hopeless = -1, -len(template)
        for start in sorted({i - j for j in rarest for i in where.get(template[j], ())}):
            if start < hopeless:
                continue
            pairs, agreed = _passage(words, template, least, start, seen)
            hopeless = start + (least - agreed) // 2
            if pairs:
                first, seen = pairs[0][0], pairs[-1][0]
                between = seen + 1 - first - len(pairs)
                found.append((len(pairs) - 2 * between, (name.partition(" ")[0], places[first][0], places[seen][1], len(pairs) / len(template))))
    best: list[tuple[str, int, int, float]] = []
    for _, notice in sorted(found, key=lambda f: (-f[0], -f[1][3], f[1])):
        if all(notice[2] <= other[1] or other[2] <= notice[1] for other in best):
            best.append(notice)
    return sorted(best, key=lambda f: f[1])


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """doc_id and the license notices of every document, in order of their place.

    ``notices`` is an array of (license, start, end, coverage); empty for a null
    or empty text or one without notices.  Templates are the short notices and
    the stored texts unless given; what follows a space in a template's name is
    no part of the license.  The whole text is searched.  One row
    is returned for each input row, repeated ones too.
    """
    templates = {name: _WORD.findall(text.lower()) for name, text in (notices or {**NOTICES, **stored_texts()}).items()}
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [[dict(zip(("license", "start", "end", "coverage"), f)) for f in find_notices(x.as_py() or "", templates)]
                    for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, type=kind)], names=["doc_id", "notices"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInArrow(
        scanned, "doc_id long, notices array<struct<license: string, start: long, end: long, coverage: double>>")
