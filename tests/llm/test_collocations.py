"""Phrase mining against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import collocations


def _plain(rows, least, per_language):
    counts: dict[str, Counter] = {}
    for text, lang, _ in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            for k in range(1, 5):
                found.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * f[q] >= 80 * a for q in inside):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, f[()], -score))
    return sorted(out)


def _rows():
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "city", "straße", "École", "école", "a\x00b", "東京", "x y", "\x1c"]
    joints = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    rows = []
    for _ in range(300):
        picked = rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(40))
        text = "".join(w + (" york city " if w == "new" and rng.random() < 0.8 else rng.choice(joints)) for w in picked)
        rows.append((text, rng.choice(["en", "en", "de", None, "und", ""]), "x"))
    return rows + [(None, "en", "x"), ("", None, "x"), ("the the the the the", "en", "x"), ("one word", "rare", "x")] + rows[:30]


@pytest.mark.parametrize("limits", [(30, 2000), (3, 25)])
def test_phrases_equal_plain_counts(spark, monkeypatch, limits):
    rows = _rows()
    df = spark.createDataFrame(rows, "text string, lang string, phrase string").repartition(3)
    want = _plain(rows, *limits)
    assert len(want) > 20
    for name, value in ((None, None), ("GROUP_BYTES", 2000), ("MAX_PAIRS", 5)):
        if name:
            monkeypatch.setattr(collocations, name, value)
        got = collocations.collocations(df, least=limits[0], per_language=limits[1])
        assert sorted(map(tuple, got.collect())) == want
    assert collocations.collocations(df.limit(0)).count() == 0


def test_portions_change_nothing(monkeypatch):
    import pyarrow as pa

    rows = [(text or "", lang or "und") for text, lang, _ in _rows()]
    batch = pa.RecordBatch.from_pydict({"text": [r[0] for r in rows], "lang": [r[1] for r in rows]})
    whole = {lang: sorted(text.split(b".")) for lang, text in collocations._portions([batch])}
    monkeypatch.setattr(collocations, "PORTION_BYTES", 500)
    parts = {}
    for lang, text in collocations._portions([batch]):
        parts.setdefault(lang, []).extend(text.split(b"."))
    assert {lang: sorted(texts) for lang, texts in parts.items()} == whole
