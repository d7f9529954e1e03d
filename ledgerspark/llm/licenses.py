"""License notices in documents, found by conditional compression.

Words around a mention of licensing terms form a block, whatever lines they are
wrapped to. A block is compressed once by itself and once with each notice
template as a Zstandard raw dictionary. Templates that save bytes are then
compared word by word, the largest saving first: a notice may neither lack nor add
a word that carries meaning, such as a version number, "NC" or "Lesser". Every
confirmed notice of a block counts, unless the text says that the license does not
apply. Where two licenses open with the same words, what follows decides.
"""

from __future__ import annotations

import bisect
import difflib
import functools
import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables

# Places that are looked at: they name a license or a right. Words may stand on different lines.
TRIGGER = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|creative\W+commons|\bCC\W+(?:BY|0)|\bCC0|public\W+domain|"
    r"permission\W+is\W+hereby|redistribution\W+and\W+use|permission\W+to\W+use\W+copy"
)
BLOCK_WORDS = 80  # blocks overlap by half, which is more than any notice has
LONGEST_LINE = 20_000

# Usual wordings of license notices, by SPDX identifier or by the name of an opening that licenses share.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD opening", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC opening", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]
# Words that may be missing or replaced without changing the license.
FILLERS = frozenset("a an and any are as by file form is it may of or project released licensed license licence source subject terms the this to under use version v work you".split())
# Abbreviations that may follow a license's full name.
ABBREVIATIONS = frozenset("agpl gpl lgpl mpl".split())
NEGATIONS = frozenset("cannot never no not t".split())  # "isn't" is split into "isn" and "t".
# A word before the disclaimer, the license that has it there, and the license that lacks it.
SHARED_OPENINGS = {"BSD opening": ("endorse", "BSD-3-Clause", "BSD-2-Clause"), "ISC opening": ("provided", "ISC", "0BSD")}
DISCLAIMER = re.compile(r"(?i)\bsoftware\W+is\W+provided\b")
CONDITION_WORDS = 300  # Twice what stands between opening and disclaimer in either license.
WORD = re.compile(r"\w+(?:\.\d+)*")


def tokens(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Notice(NamedTuple):
    """A notice among the words of a text. ``core`` has the places of the words
    that carry meaning."""

    license: str
    saved: int
    share: float
    missing: str
    first: int
    last: int
    core: frozenset[int]


@functools.cache
def compressors() -> list[zstandard.ZstdCompressor]:
    raw = lambda text: zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return [zstandard.ZstdCompressor(level=9), *[zstandard.ZstdCompressor(level=9, dict_data=raw(text)) for _, text in TEMPLATES]]


@functools.cache
def wordings() -> list[tuple[list[str], int]]:
    """(words, place of the most telling word) of each template. That word
    occurs once, so each of its places in a text is another notice."""
    found = []
    for _, text in TEMPLATES:
        words = tokens(text)
        telling = [i for i, w in enumerate(words) if w not in FILLERS and words.count(w) == 1]
        found.append((words, max(telling, key=lambda i: len(words[i]))))
    return found


def matches(expected: list[str], telling: int, words: list[str]) -> list[dict[int, int]]:
    """Place in ``words`` of each template word found, for every place where
    the template may stand."""
    places = [i for i, w in enumerate(words) if w == expected[telling]]
    room, found = len(expected) // 2, []
    for before, place, after in zip([-1, *places], places, [*places[1:], len(words)]):
        start = max(before + 1, place - telling - room)
        given = words[start : min(after, place - telling + len(expected) + room)]
        blocks = difflib.SequenceMatcher(None, expected, given, autojunk=False).get_matching_blocks()
        found.append({b.a + i: start + b.b + i for b in blocks for i in range(b.size)})
    return found


def classify(block: str, start: int = 0) -> list[Notice]:
    """All confirmed notices of a block whose first word has number ``start``."""
    data, words = block.encode(), tokens(block)
    alone, *sizes = [len(c.compress(data)) for c in compressors()]
    found = []
    ranked = sorted(zip(sizes, TEMPLATES, wordings()), key=lambda of: of[0])
    for size, (name, _), (expected, telling) in ranked:
        if size >= alone:
            break
        for at in matches(expected, telling, words):
            missing = [w for i, w in enumerate(expected) if i not in at]
            share = len(at) / len(expected)
            if share < 0.6 or set(missing) - FILLERS:
                continue
            telling_places = [place for i, place in at.items() if expected[i] not in FILLERS]
            given = set(range(min(telling_places), max(telling_places))) - set(at.values())
            added = {words[place] for place in given} - ABBREVIATIONS
            if not added - FILLERS:
                core = frozenset(start + place for place in telling_places)
                found.append(Notice(name, alone - size, share, " ".join(missing), start + min(at.values()), start + max(at.values()), core))
    return found


def denied(text: str, spans: list[tuple[int, int]], first: int) -> bool:
    """Whether a sentence says "not" before the notice whose first telling word has number ``first``."""
    place = first - 1
    while place >= 0 and text[slice(*spans[place])].lower() in FILLERS | {"be", "been"}:
        place -= 1
    if place < 0 or text[slice(*spans[place])].lower() not in NEGATIONS:
        return False
    return not re.search(r"[.;:!?]\s|\n\s*\n", text[spans[place][1] : spans[first][0]])


def license_name(name: str, rest: str) -> str:
    """The license of a notice, given the text after it. An opening without its disclaimer
    counts as that of the more usual license."""
    if name not in SHARED_OPENINGS:
        return name
    word, having, lacking = SHARED_OPENINGS[name]
    end = DISCLAIMER.search(rest)
    return lacking if end and word not in rest[: end.start()].lower() else having


def notices(text: str) -> list[tuple[int, str, int, float, str, str]]:
    """(line, license, bytes saved, share of the wording found, missing words,
    notice) for every notice of a text."""
    spans = [m.span() for m in WORD.finditer(text)]
    starts = [s for s, _ in spans]
    half, blocks = BLOCK_WORDS // 2, set()
    for m in re.finditer(TRIGGER, text):
        number = max(0, bisect.bisect_right(starts, m.start()) - 1) // half
        blocks |= {max(0, number - 1), number}
    best: dict[frozenset[int], Notice] = {}
    for start in sorted(b * half for b in blocks):
        end = min(start + BLOCK_WORDS, len(spans)) - 1
        for n in classify(text[spans[start][0] : spans[end][1]], start) if start <= end else []:
            if n.core not in best or (n.share, n.saved) > (best[n.core].share, best[n.core].saved):
                best[n.core] = n
    # "CC BY-NC 4.0" has all words of "CC BY 4.0": the notice that explains more words stands.
    holders = defaultdict(list)
    for core in best:
        for place in core:
            holders[place].append(core)
    rows, line, counted = [], 0, 0
    for n in sorted(best.values(), key=lambda n: (n.first, n.last, n.license)):
        if any(n.core < other for other in holders[min(n.core)]) or denied(text, spans, min(n.core)):
            continue
        first, last = spans[n.first][0], spans[n.last][1]
        line, counted = line + text.count("\n", counted, first), first
        low, high = max(0, first - LONGEST_LINE // 2), min(len(text), last + LONGEST_LINE // 2)
        left, right = text.rfind("\n", low, first), text.find("\n", last, high)
        rest = text[last : spans[min(n.last + CONDITION_WORDS, len(spans) - 1)][1]]
        rows.append((line, license_name(n.license, rest), n.saved, n.share, n.missing, text[low if left < 0 else left + 1 : high if right < 0 else right]))
    return rows


def license_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, line, license, bytes_saved, wording_share, missing_words, notice):
    every known notice in ``docs`` (doc_id, text).

    ``line`` is the line a notice begins in, from 0, and ``notice`` has all lines
    it stands in; of a very long line, 10,000 characters to each side. Null and
    empty texts have no notices. Rows are looked at one by one, so ids may be
    null or repeat.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(TRIGGER))

    @F.pandas_udf("array<struct<line int, license string, bytes_saved long, wording_share double, missing_words string, notice string>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ["line", "license", "bytes_saved", "wording_share", "missing_words", "notice"]
        return pd.Series([[dict(zip(names, row)) for row in notices(text)] for text in texts], dtype=object)

    return texts.select("doc_id", F.inline(found("text")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of all documents."""
    return license_notices(tables.read(spark, root, "documents"))
