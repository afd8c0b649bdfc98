"""Operators that relate documents to each other, against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np

from ledgerline.llm import decontaminate, simhash, url_filter
from ledgerline.llm.chat_quotes import reply_order
from ledgerline.llm.components import connected_components


def _groups(values, distance):
    """Smallest index reachable from each value over pairs within ``distance`` bits."""
    a = np.array(values, np.int64).view(np.uint64)
    label = np.arange(len(a))
    near = np.bitwise_count(a[:, None] ^ a[None, :]) <= distance
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label.tolist()
        label = new


def _fingerprints(rng, n):
    """Random values, with chains and clusters that differ in a few bits."""
    values = [rng.getrandbits(64) for _ in range(n)]
    for _ in range(3 * n):
        values.append(values[rng.randrange(len(values))] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    return [v - (1 << 64) if v >> 63 else v for v in values]


def test_near_duplicate_groups_equal_all_pairs(spark):
    values = _fingerprints(random.Random(1), 150)
    df = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(df, 3).collect()}
    assert [got[i] for i in range(len(values))] == _groups(values, 3)
    assert simhash.near_duplicates(df.limit(0), 3).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    values = sorted(set(_fingerprints(random.Random(2), 40)))
    df = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    links = simhash.fingerprint_links(df, 3, bucket_limit=3)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = _groups(values, 3)
    for i, v in enumerate(values):
        for j in range(i):
            same = v in roots and values[j] in roots and roots[v] == roots[values[j]]
            assert same == (want[i] == want[j])


def test_one_row_of_each_group_stays(spark):
    text = "the same few words again and again in this text"
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (5, None, "d"), (6, "", "e"), (7, "else", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == ["b", "d", "f"]


def _windows(text):
    words = decontaminate_words(text)
    n = min(10, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def decontaminate_words(text):
    import re

    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["the", "cat", "Sat", "École", "école", "on", "mats"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate((14, 30, 10, 4, 7))]
    items += [(1, items[1][1]), (8, None), (9, "!!")]
    texts = [None, "", "..."] + [
        " ".join(rng.choices(vocabulary, k=rng.randrange(25)) + items[rng.randrange(3)][1].split()[: rng.randrange(15)])
        for _ in range(60)
    ]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)] + [(None, items[0][1])], "doc_id long, text string")
    got = sorted(
        (-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_hit, tuple(r["items"]))
        for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    )
    want = []
    for i, text in [(i // 2, t) for i, t in enumerate(texts)] + [(-1, items[0][1])]:
        words, hit, found = decontaminate_words(text), set(), set()
        for item, passage in items:
            for window in _windows(passage):
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        want.append((i, len(words), len(hit), tuple(sorted(found))))
    assert got == sorted(want)


def test_url_rules_and_classifier(spark):
    urls = [f"https://shop{i}.{'net/es' if i % 2 else 'com/en'}/{i}" for i in range(60)]
    urls += ["HTTP://WWW.Example.COM/en/a?b", "http://example.com/en/x", "no url", None, "https://x.org/es/1"]
    rows = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    by_url = {r.url: r for r in rows}
    assert (by_url[urls[60]].host, by_url[urls[60]].rule, by_url[urls[60]].verdict) == (
        "www.example.com", "www.example.com/en/", "allow")
    assert by_url[urls[61]].verdict == "block" and by_url[urls[64]].rule is None
    assert by_url[None].host == "" and by_url[None].verdict in ("allow", "block")
    assert by_url["https://x.org/es/1"].verdict == "block"  # learned: /es/ was always blocked


def test_replies_are_linked_by_their_quotes(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "user", "Hello there\nHow are you?"), (1, 1, "assistant", "> How are you?\nFine"),
        (1, 2, "user", ">> how are  YOU?\n> Fine\nGreat"), (1, 3, "user", ">Hello there\nother"),
        (2, 0, "user", None), (2, 1, "user", "> unknown"),
    ]
    out = reply_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.thread, r.turn, -1 if r.reply_to is None else r.reply_to, r.text) for r in out) == [
        (1, 0, 0, -1, "Hello there\nHow are you?"), (1, 0, 1, 0, "Fine"), (1, 0, 2, 1, "Great"), (1, 0, 3, 0, "other"),
        (2, 0, 0, -1, ""), (2, 1, 1, -1, ""),
    ]


def test_quotes_wrapped_anew_find_their_author(spark):
    # Mail made up for the test: each answer wraps what it quotes at another width.
    letter = "Dear all, the meeting has moved to Tuesday at nine. Please bring the figures of last month! Thanks"
    other = "We could also meet on Friday, if more of you have time then. What do you think?"
    rows = [(1, 0, "a", letter.replace("moved", "moved\n")), (1, 1, "b", other)]
    for turn, text in ((2, letter), (3, other), (4, letter)):
        words = text.split()
        wrapped = "\n".join("> " + " ".join(words[i : i + turn + 2]) for i in range(0, len(words), turn + 2))
        rows.append((1, turn, "c", f"{wrapped}\nAnswer {turn}"))
    out = reply_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in out} == {0: None, 1: None, 2: 0, 3: 1, 4: 0}
    assert {r.turn: r.text for r in out}[4] == "Answer 4"


def test_branching_threads_read_in_reply_order(spark):
    from ledgerline.llm.chat_quotes import reply_places

    rng = random.Random(11)
    answers = {(conv, turn): rng.randrange(max(0, turn - 6), turn) for conv in range(4) for turn in range(1, 60) if rng.random() < 0.9}
    answers |= {(9, turn): turn - 1 for turn in range(1, 40)}
    df = spark.createDataFrame([(c, t, to) for (c, t), to in answers.items()], "conv_id long, turn int, reply_to int")
    want = {}

    def walk(conv, root, turn):
        want[conv, turn] = (root, sum(c == conv and r == root for (c, _), (r, _) in want.items()) + 1)
        for child in sorted(t for (c, t), to in answers.items() if c == conv and to == turn):
            walk(conv, root, child)

    for conv, turn in {(c, to) for (c, _), to in answers.items()} - set(answers):
        walk(conv, turn, turn)
    assert {(r.conv_id, r.turn): (r.thread, r.place) for r in reply_places(df).collect()} == want
    assert reply_places(df.limit(0)).count() == 0
