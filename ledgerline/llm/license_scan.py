"""License texts and notices inside documents.

The templates' word shingles are hashed and winnowed into an inverted index.  A
document's own winnowed hashes pick candidate templates and the place where
each would start; a banded alignment of the template's words with the words
there then tells how much of it is present, and where.  Whole license texts are
aligned without a band, as copies leave out titles, appendices or sections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 3
WINDOW = 2
TEXTS = Path(__file__).parent / "license_texts"
LONG_SHARE = 0.05  # shingles that a document must share with a whole text before both are aligned
BAND = 8  # words inserted or left out that an alignment follows
MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:[.'-][^\W_]+)*")

# Public license notices and the opening clauses of license texts.
TEMPLATES = {
    "MIT-notice": "Released under the MIT License.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0-notice": "Licensed under CC BY-NC 4.0.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
}
TEMPLATES |= {
    "BSD-notice": "Released under the BSD License.",
    "BSD-2-Clause-notice": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause-notice": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-1.0-notice": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0-notice": "made available under the terms of the Eclipse Public License 2.0",
    "GPL-2.0-notice": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1-notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "GPL-2.0-or-later": TEMPLATES["GPL-3.0-or-later"].replace("version 3", "version 2"),
    "LGPL-3.0-or-later": TEMPLATES["GPL-3.0-or-later"].replace("General", "Lesser General"),
    "LGPL-2.1-or-later": TEMPLATES["GPL-3.0-or-later"].replace("General", "Lesser General").replace("version 3", "version 2.1"),
    "AGPL-3.0-or-later": TEMPLATES["GPL-3.0-or-later"].replace("General", "Affero General"),
    "CC0-1.0-notice": "Released under CC0 1.0.",
    "Unlicense-notice": "This is free and unencumbered software released into the public domain.",
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _long in CREATIVE_COMMONS.items():
    TEMPLATES[f"CC-{_short}-4.0-notice"] = f"Licensed under CC {_short} 4.0."
    TEMPLATES[f"CC-{_short}-4.0-long-notice"] = f"licensed under a Creative Commons {_long} 4.0 International License"
WHOLE_TEXTS = {f"{path.stem}-text": path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}

# Words that tell a template from its neighbours.  They must stand in a match as they are here, with none between them.
NAMES = {
    "MIT-notice": ["under the MIT License"],
    "Apache-2.0-notice": ["under the Apache License, Version 2.0"],
    "GPL-3.0-notice": ["under the GNU General Public License, version 3"],
    "CC-BY-NC-4.0-notice": ["under CC BY-NC 4.0"],
    "Apache-2.0": ["under the Apache License, Version 2.0"],
    "GPL-3.0-or-later": ["the GNU General Public License", "version 3 of the License", "any later version"],
    "BSD-notice": ["under the BSD License"],
    "BSD-2-Clause-notice": ["BSD 2-Clause License"],
    "BSD-3-Clause-notice": ["BSD 3-Clause License"],
    "MPL-2.0-notice": ["the Mozilla Public License, v. 2.0"],
    "EPL-1.0-notice": ["the Eclipse Public License v1.0"],
    "EPL-2.0-notice": ["the Eclipse Public License 2.0"],
    "GPL-2.0-notice": ["under the GNU General Public License, version 2"],
    "LGPL-2.1-notice": ["under the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-notice": ["under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-notice": ["under the GNU Affero General Public License, version 3"],
    "GPL-2.0-or-later": ["the GNU General Public License", "version 2 of the License", "any later version"],
    "LGPL-3.0-or-later": ["the GNU Lesser General Public License", "version 3 of the License", "any later version"],
    "LGPL-2.1-or-later": ["the GNU Lesser General Public License", "version 2.1 of the License", "any later version"],
    "AGPL-3.0-or-later": ["the GNU Affero General Public License", "version 3 of the License", "any later version"],
    "CC0-1.0-notice": ["under CC0 1.0"],
    "BSD-3-Clause-text": ["Neither the name of"],
    "GPL-3.0-text": ["refers to version 3 of the GNU General Public License"],
    "LGPL-2.1-text": ["GNU Lesser General Public License"],
    "CC-BY-SA-4.0-text": ["Attribution-ShareAlike 4.0 International"],
}
NAMES |= {f"CC-{short}-4.0-notice": [f"under CC {short} 4.0"] for short in CREATIVE_COMMONS}
NAMES |= {f"CC-{short}-4.0-long-notice": [f"Creative Commons {long} 4.0"] for short, long in CREATIVE_COMMONS.items()}
MATCH = "array<struct<template:string,coverage:double,start:int,end:int>>"


def _words(text: str) -> list[str]:
    """Lower-case words of a text, one for each match of ``WORD``."""
    return [word.lower() for word in WORD.findall(text)]


def _winnowed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that are the least of a window of neighbours, with their positions."""
    shingles = map(" ".join, zip(*(words[i:] for i in range(SHINGLE))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64)
    if len(hashes) < WINDOW:
        return hashes, np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    kept = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
    return hashes[kept], kept


def align(template: list[str], words: list[str], shift: int) -> tuple[int, int, int]:
    """Longest common subsequence of ``template`` and the words around ``shift``, within the band.

    Returns its length and the first and last matched word, end exclusive.
    """
    width = 2 * BAND + 1
    none = (0, -1, -1)
    above = [none] * (width + 1)
    for i, wanted in enumerate(template):
        row = [none] * (width + 1)
        for k in range(width):
            at = shift + i + k - BAND
            best = max(above[k + 1], row[k - 1] if k else none, key=lambda cell: cell[0])
            if 0 <= at < len(words) and words[at] == wanted and above[k][0] + 1 > best[0]:
                n, first, _ = above[k]
                best = (n + 1, first if n else at, at + 1)
            row[k] = best
        above = row
    return max(above, key=lambda cell: cell[0])


def _common(template: list[str], words: list[str]) -> tuple[int, int]:
    """Length of the longest common subsequence, and how many words are needed for it.

    One bit per word of the template; a zero is a matched one.
    """
    bits: dict[str, int] = {}
    for i, word in enumerate(template):
        bits[word] = bits.get(word, 0) | 1 << i
    full = (1 << len(template)) - 1
    open_bits, best, end = full, 0, 0
    for at, word in enumerate(words):
        hit = open_bits & bits.get(word, 0)
        if hit:
            open_bits = ((open_bits + hit) | (open_bits - hit)) & full
            matched = len(template) - open_bits.bit_count()
            if matched > best:
                best, end = matched, at + 1
    return best, end


def align_whole(template: list[str], words: list[str], start: int, end: int) -> tuple[int, int, int]:
    """As ``align``, for all words from ``start`` to ``end``."""
    start = max(start, 0)
    matched, size = _common(template, words[start:end])
    last = start + size
    _, size = _common(template[::-1], words[start:last][::-1])
    return matched, last - size, last


class LicenseIndex:
    """Inverted index from winnowed hashes to templates and places in them."""

    def __init__(self, notices: dict[str, str], whole_texts: dict[str, str] | None = None):
        self.whole_texts = set(whole_texts or ())
        self.templates = {name: _words(text) for name, text in (notices | (whole_texts or {})).items()}
        self.names = {name: [_words(n) for n in NAMES.get(name, [])] for name in self.templates}
        self.places: dict[int, list[tuple[str, int]]] = {}
        for name, words in self.templates.items():
            # Whatever four words in a row a document shares with a template, both keep a hash of three of them.
            for key, place in zip(*(x.tolist() for x in _winnowed(words))):
                self.places.setdefault(key, []).append((name, place))
        self.hashes = np.array(sorted(self.places), np.uint64)

    def named(self, name: str, words: list[str]) -> bool:
        """Whether the words that tell the template from its neighbours are all there."""
        return all(any(words[i : i + len(n)] == n for i in range(len(words))) for n in self.names[name])

    def find(self, text: str, min_coverage: float) -> list[tuple[str, float, int, int]]:
        """Templates in a text: name, share of its words present, start and end in characters."""
        words = _words(text)
        hashes, positions = _winnowed(words)
        known = np.searchsorted(self.hashes, hashes, "right") > np.searchsorted(self.hashes, hashes)
        starts: dict[str, list[int]] = {}
        whole: dict[str, list[int]] = {}
        for value, position in zip(hashes[known].tolist(), positions[known].tolist()):
            for name, place in self.places[value]:
                if name in self.whole_texts:
                    whole.setdefault(name, []).append(position - place)
                    continue
                near = starts.setdefault(name, [])
                if not near or position - place - near[-1] > BAND:
                    near.append(position - place)
        # Without its telling words somewhere in the document a template needs no alignment.
        joined = f" {' '.join(words)} " if starts or whole else ""
        starts, whole = (
            {name: at for name, at in group.items() if all(f" {' '.join(n)} " in joined for n in self.names[name])}
            for group in (starts, whole)
        )
        found = set()
        for name, shifts in starts.items():
            template = self.templates[name]
            for shift in shifts:
                matched, first, last = align(template, words, shift)
                if matched >= min_coverage * len(template) and self.named(name, words[first:last]):
                    found.add((first, last, name, matched / len(template)))
        texts = set()
        for name, shifts in whole.items():
            template = self.templates[name]
            slack = max(BAND, len(template) // 8)
            shifts.sort()
            while len(shifts) >= max(2, LONG_SHARE * len(template)):
                # The shift that most shingles agree on is a copy; those nearby are its repeated phrases.
                ends = np.searchsorted(shifts, np.array(shifts) + slack, "right") - np.arange(len(shifts))
                if ends.max() < LONG_SHARE * len(template):
                    break
                shift = shifts[int(ends.argmax())]
                matched, first, last = align_whole(template, words, shift - slack, shift + len(template) + 2 * slack)
                if matched >= min_coverage * len(template) and self.named(name, words[first:last]):
                    texts.add((first, last, name, matched / len(template)))
                shifts = [s for s in shifts if abs(s - shift) > len(template) // 2]
        # A whole text stands for the clauses and shorter texts in it.
        texts = {t for t in texts if not any(o[0] <= t[0] and t[1] <= o[1] and o[:2] != t[:2] for o in texts)}
        found = {f for f in found if not any(t[0] <= f[0] and f[1] <= t[1] for t in texts)} | texts
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        return [(name, share, spans[first][0], spans[last - 1][1]) for first, last, name, share in sorted(found)]


def license_matches(
    docs: DataFrame,
    notices: dict[str, str] | None = None,
    whole_texts: dict[str, str] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per license text in a document: ``doc_id``, ``template``, ``coverage``, ``start``, ``end``.

    Positions are in characters, ``end`` exclusive; ``coverage`` is the share
    of the template's words that are there in order.  Texts that are null, empty or
    without licenses give no row; repeated rows of ``docs`` give theirs each.
    Templates are ``notices``, found with a few words changed, and
    ``whole_texts``, found without some of their sections too; by default those
    that this module knows.
    """
    if notices is None and whole_texts is None:
        notices, whole_texts = TEMPLATES, WHOLE_TEXTS

    @F.arrow_udf(MATCH)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = LicenseIndex(notices or {}, whole_texts)
        names = ["template", "coverage", "start", "end"]
        kind = pa.list_(
            pa.struct([("template", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        )
        for texts in batches:
            yield pa.array([[dict(zip(names, m)) for m in index.find(t.as_py() or "", min_coverage)] for t in texts], kind)

    found = docs.select("doc_id", matches(F.col("text")).alias("matches"))
    return found.select("doc_id", F.inline("matches"))
