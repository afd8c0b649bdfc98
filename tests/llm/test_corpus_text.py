"""Operators on single texts against plain Python and other libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, html_extract, license_scan, quality_rules, queries, secret_scan, token_counts

TEXTS = [
    None, "", " ", "a", "Don't you'll  see\n\n  it's\t", "naïve Straße 東京タワー🙂", "x" * 3000, "1234 5678\r\n" * 50,
    " \n\n x", "same line here\nsame line here\n", "one two three four five six seven eight " * 4,
]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANKS)


def test_encoding_equals_the_reference_tokenizer_and_decodes_back(spark, ranks):
    with open(ranks, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    df = df.withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
    for row in df.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_document_digests_equal_the_reference_tokenizer(spark, ranks, scratch):
    with open(ranks, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    texts = TEXTS + ["slow tokens " * 9000, "y" * 20_000] + TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    rows = queries.encode_documents(spark, scratch, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_words_are_merged_alike(ranks):
    with open(ranks, "rb") as file:
        vocabulary = byte_bpe.Vocabulary(file.read())
    rng = random.Random(13)
    for letters in ("ab", "etaoinshr", "aé東"):
        for n in (1, 2, 3, 50, 700):
            word = "".join(rng.choices(letters, k=n)).encode()
            assert vocabulary.merge_long(word) == vocabulary.merge([word])[0]


def test_splitting_in_slices_changes_nothing():
    text = "Don't  stop 'll\n\n  now " * 40
    whole = next(byte_bpe.split_pieces(text))
    for size in (1, 7, 64):
        assert [p for part in byte_bpe.split_pieces(text, size) for p in part] == whole


def test_context_limits_equal_direct_sums(spark):
    lengths = [0, 3, 3, 1500, 2100, 5000, 5000]
    df = spark.createDataFrame([(n,) for n in lengths], "n_tokens int")
    rows = token_counts.context_limits(token_counts.length_histogram(df)).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)
        assert r.tokens_cut == sum(lengths) - r.tokens_kept
        assert r.n_fitting == sum(n <= r.context_limit for n in lengths)
    assert token_counts.context_limits(token_counts.length_histogram(df.limit(0))).count() == 0


def test_secrets_by_pattern_and_by_randomness(spark):
    rng = random.Random(5)  # all credentials here are made up
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    texts = [
        None, "", "no secrets here", "é password: 'hunter2hunter2' end", "token=short", f"see {key} there",
        "AKIA" + "A1" * 8, "0123456789abcdef 0123456789abcde", "token=mytoken: abcdefghijklmnop",
    ]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, secrets string")
    found = secret_scan.redact(secret_scan.with_secrets(df), "clean").orderBy("id").collect()
    got = [[(s.kind, s.start, s.end) for s in r.secrets] for r in found]
    assert got == [
        [], [], [], [("assign", 2, 27)], [], [("random", 4, 44)], [("access", 0, 20)], [("hex", 0, 16)], [],
    ]
    assert found[3].clean == "é [redacted]' end" and found[5].clean == "see [redacted] there"
    assert found[0].clean is None and found[2].clean == texts[2]


def _known_secrets(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 12]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]{16,}", text)]
    return sorted(spans)


def test_known_secrets_equal_plain_search(spark):
    rng = random.Random(9)  # all credentials here are made up
    bits = ["api_key=", "API_KEY", "token", ": ", "=", "'", "AKIA", "A1B2C3D4", "0123456789abcdef", "beef", "é🙂", "\n", " ", "word", "-._"]
    texts = ["".join(rng.choices(bits, k=rng.choice([5, 30, 400]))) for _ in range(150)]
    texts += ["\n".join(f"{rng.getrandbits(128):032x}  file" for _ in range(700))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in secret_scan.redact(secret_scan.with_secrets(df), "clean").collect():
        text = texts[row.id]
        assert [(s.start, s["rank"], s.kind, s.end) for s in row.secrets if s.kind != "random"] == _known_secrets(text)
        clean, at = "", 0
        for s in row.secrets:
            assert text[s.start : s.end] == s.match
            if s.start >= at:
                clean += text[at : s.start] + "[redacted]"
            at = max(at, s.end)
        assert row.clean == clean + text[at:]


def test_random_keys_are_found_in_every_encoding(spark):
    rng = random.Random(6)  # all keys here are made up
    upper, lower, digits = string.ascii_uppercase, string.ascii_lowercase, string.digits
    alphabets = [digits + "ABCDEF", upper + "234567", lower + "234567", lower + digits, upper + digits, upper + lower + digits]
    rows = [(i, "see " + "".join(rng.choices(a, k=n))) for i, a in enumerate(alphabets) for n in (20, 32, 64) for _ in range(40)]
    rows += [(-1, word) for word in ("internationalization2024", "INTERNATIONALIZATION", "getUserProfileInformation")]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "alphabet int, text string"))
    shares = dict(found.groupBy("alphabet").agg(F.avg((F.size("secrets") > 0).cast("int"))).collect())
    assert shares.pop(-1) == 0
    assert len(shares) == len(alphabets) and min(shares.values()) > 0.9


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics(spark):
    df = spark.createDataFrame([(t, 9) for t in TEXTS], "text string, n_words int")
    for r in quality_rules.with_statistics(df).collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == _counts(r.text)


def test_decision_list_finds_planted_thresholds():
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(1500):
        stats = {f: float(rng.random()) for f in quality_rules.FEATURES}
        rows.append((stats, stats["marks_per_word"] > 0.8 or stats["capitals_share"] > 0.7 and stats["n_words"] < 0.5))
    rules = quality_rules.learn_rules(rows[:1000])
    verdicts = [(any(all(c.holds(s) for c in rule) for rule in rules), bad) for s, bad in rows[1000:]]
    assert np.mean([v == bad for v, bad in verdicts]) > 0.93
    assert np.mean([bad for v, bad in verdicts if v]) > 0.93
    assert quality_rules.learn_rules([]) == []


def test_main_text_leaves_out_everything_else():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies.</div><div class="layout"><div id="story"><h1>News &amp;  more</h1>
    <p>First <b>bold</b>
    text, with commas, and stops.<p>Short.</div><div class="sidebar">Other, long, text. Other, long, text.</div></div>
    <div class="comments"><p>I, a reader, think so, too.</p></div><footer>&copy; us</foo"""
    assert html_extract.main_text(page) == "News & more\nFirst bold text, with commas, and stops.\nShort."
    assert html_extract.main_text("") == "" and html_extract.main_text("plain text") == "plain text"


PROSE = "<p>One, two, and three words with commas. Another sentence, too.</p>"


def test_labels_never_hide_the_article():
    text = html_extract.main_text(PROSE)
    story = "\n".join([text] * 4)
    for page in (
        f'<div class="content-sidebar-wrap"><main>{PROSE * 4}</main><div class="sidebar">Links</div></div>',
        f'<form id="search"><div class="menu">Links</div><div>{PROSE * 4}</div></form>',
        f'<div id="story">{PROSE * 4}</div><div class="post-comments">{PROSE * 9}</div>',
    ):
        assert html_extract.main_text(page) == story
    page = f"""<article><h1 class="entry-header">Title</h1>{PROSE * 4}<section id="search-algorithms"><h2>Search</h2>{PROSE}
    </section><div class="share-buttons">Share</div><div class="comments">{PROSE}</div></article>"""
    assert html_extract.main_text(page) == f"Title\n{story}\nSearch\n{text}"


def test_an_article_in_several_sections_stays_whole():
    text = html_extract.main_text(PROSE)
    page = f"<div>Menu</div><h1>Title</h1><section>{PROSE * 4}</section><section>{PROSE * 2}</section><div>Links</div>"
    assert html_extract.main_text(page) == "\n".join(["Title"] + [text] * 6)


def test_licenses_with_changed_words(spark):
    notice = license_scan.TEMPLATES["MIT"].replace("free of charge, ", "").replace("copy, modify", "copy, quickly modify")
    df = spark.createDataFrame([(1, f"Intro words.\n{notice}\nOutro"), (2, None), (3, "free software is fine")], "doc_id int, text string")
    (row,) = license_scan.license_matches(df).collect()
    assert (row.doc_id, row.template, row.start) == (1, "MIT", 13) and 0.9 < row.coverage < 1


def test_a_notice_of_another_license_is_not_taken_for_its_neighbour():
    index = license_scan.LicenseIndex(license_scan.TEMPLATES, license_scan.WHOLE_TEXTS)
    templates = license_scan.TEMPLATES | license_scan.WHOLE_TEXTS

    def found(text):
        return {name for name, *_ in index.find(text, license_scan.MIN_COVERAGE)}

    for name in license_scan.NAMES:
        assert name in found(templates[name])
    gpl = license_scan.TEMPLATES["GPL-3.0-notice"]
    clause = license_scan.TEMPLATES["GPL-3.0-or-later"]
    assert "MIT-notice" not in found("Released under the BSD License.")
    assert "CC-BY-NC-4.0-notice" not in found("Licensed under CC BY 4.0.")
    for other in (gpl.replace("version 3", "version 2"), gpl.replace("General", "Lesser General"), gpl.replace("General", "Affero General")):
        assert "GPL-3.0-notice" not in found(other)
    for other in (clause.replace("version 3", "version 2"), clause.replace("General", "Lesser General")):
        assert "GPL-3.0-or-later" not in found(other)


def test_whole_texts_and_notices_are_found_as_themselves():
    index = license_scan.LicenseIndex(license_scan.TEMPLATES, license_scan.WHOLE_TEXTS)
    for name, text in (license_scan.TEMPLATES | license_scan.WHOLE_TEXTS).items():
        found = index.find(f"Some words before. {text} Some words after.", license_scan.MIN_COVERAGE)
        assert name in [f[0] for f in found], name
        if name.endswith("-text"):
            assert [f[0] for f in found] == [name]
            assert found[0][3] - found[0][2] > 0.95 * len(text.strip())


def test_license_places_hold_in_any_script():
    rng = random.Random(8)
    index = license_scan.LicenseIndex(license_scan.TEMPLATES)
    # Letters that change their length or split a word when they are lower-cased, marks and signs.
    odd = ["İstanbul", "İ", "ŉ", "ẞtraße", "ΑΣ", "e\u0301", "🙂", "東京", "a_b", "x.", "\u0130\u0130-I", "\n", "--"]
    for name, notice in license_scan.TEMPLATES.items():
        for _ in range(5):
            before, after = (" ".join(rng.choices(odd, k=rng.randrange(12))) for _ in range(2))
            text = f"{before} . {notice} . {after}"
            spans = {n: text[start:end] for n, _, start, end in index.find(text, license_scan.MIN_COVERAGE)}
            words = license_scan.WORD.findall(notice)
            assert license_scan.WORD.findall(spans[name]) == words, (name, text)


def test_text_after_drawings_is_kept():
    for drawing in ('<svg width="1"/>', "<svg/>", "<svg-icon></svg-icon>", '<svg a="/"><text>No</text></svg>', "<scripted>",
                    '<svg viewBox="0 0 9 9" ><path d="M1 1"/></svg>'):
        assert html_extract.main_text(f"<article>{PROSE}{drawing}<p>More, text.</p></article>").endswith("\nMore, text.")


def test_ratios_choose_the_content_of_plain_pages(monkeypatch):
    # Nothing names the menu and the links but their short, unpunctuated blocks.
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(12))
    page = f"<div><ul>{links}</ul></div><div><h2>Title</h2>{PROSE * 4}</div><div><ul>{links}</ul></div>"
    text = html_extract.main_text(PROSE)
    assert html_extract.main_text(page) == "\n".join(["Title"] + [text] * 4)
    monkeypatch.setattr(html_extract, "content_weights", lambda blocks, reach=1: [len(b[2]) for b in blocks])
    assert "Topic 3" in html_extract.main_text(page)
