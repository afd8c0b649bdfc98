"""What the corpus queries return, against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from ledgerline.llm import queries

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(12)
    folder = str(tmp_path_factory.mktemp("tables"))
    words = ["The", "the", "cat", "École", "#a$", "*", "<b>", "&|", "x\x0by", "\x85", "sat.", "key=0123456789abcdef0"]
    texts = [None, "", " \t", "one", "two words", "three THREE three", "e\u0301 %"]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(80)]
    texts += texts[10:20] + [t + " the" for t in texts[20:30]]
    docs = [(i, t, "en", "src1", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    hosts = ["a.com", "example.com", "WWW.Example.COM", "x.www.example.com", "b.net", "notexample.com", "net", "c.org"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x") for h in hosts for p in ("", "/", "/en/x", "/en", "/es/1?q=/fr/", "/fr/#a", "?a/b", "#/es/")]
    urls += [None, "", "no scheme/en/", "a://b://c/d"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder, dict(enumerate(texts)), dict(enumerate(urls))


def _fingerprint(text):
    words = SPACE.findall(_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, tables):
    folder, texts, _ = tables
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    groups = dict.fromkeys(texts)
    for i in groups:
        if groups[i] is None:
            reached = {i}
            while new := {j for j in texts for k in reached if (prints[j] ^ prints[k]).bit_count() <= 3} - reached:
                reached |= new
            groups.update(dict.fromkeys(reached, min(reached)))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_secret_counts_and_digests(spark, tables):
    folder, texts, _ = tables
    for r in queries.document_secrets(spark, folder).collect():
        hex_spans = [f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{16,}", texts[r.doc_id] or "")]
        assert (r.n_assign, r.n_access, r.n_hex) == (0, 0, len(hex_spans))
        assert r.base_sha256 == hashlib.sha256(",".join(hex_spans).encode()).hexdigest()
        assert r.spans == ",".join(hex_spans)


def test_quality_statistics_and_base_rules(spark, tables):
    folder, texts, _ = tables
    for r in queries.document_quality(spark, folder).collect():
        text = texts[r.doc_id] or ""
        words = SPACE.findall(text)
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.kept and r.base_failed)


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def test_url_parts_and_rules(spark, tables):
    folder, _, urls = tables
    rows = queries.page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        head, scheme, rest = (urls[r.page_id] or "").partition("://")
        host, path = (re.match(r"([^/?#]*)([^?#]*)", rest).groups() if scheme else ("", ""))
        host = _lower(host)
        assert (r.host, r.path) == (host, path), urls[r.page_id]
        fitting = [x for x in RULES if (host == x[1] or host.endswith("." + x[1])) and path.startswith(x[2])]
        if fitting:
            verdict, name, start = max(fitting, key=lambda x: len(x[1] + x[2]))
            assert (r.rule, r.verdict) == (name + start, verdict)
        else:
            assert r.rule is None and r.verdict in ("allow", "block")
