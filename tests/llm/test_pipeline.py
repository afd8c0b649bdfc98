"""Every stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from ledgerline.llm import byte_bpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = _prose(100, 25)
    key = "AKIA" + "Q7" * 8  # made up for the test
    texts = {i: _prose(i) for i in range(40)}
    texts |= {50: texts[3], 51: texts[3], 52: f"{_prose(52)} {passage} {_prose(53)}", 54: f"{_prose(54)} {key}",
              55: "too short", 56: None, 57: ""}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage, key


def _after(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    return docs, out, {r.doc_id: r for r in out.collect()}


@pytest.mark.parametrize(
    "stage, gone", [("quality rules", {55, 56, 57}), ("near-duplicates", {50, 51, 57}), ("benchmark decontamination", {52})]
)
def test_filters_drop_what_they_should(spark, tables, stage, gone):
    folder, texts, _, _ = tables
    docs, out, kept = _after(spark, folder, stage)
    assert out.columns == docs.columns
    assert set(texts) - set(kept) == gone
    assert all(r.text == texts[i] for i, r in kept.items())


def test_secrets_are_taken_out(spark, tables):
    folder, texts, _, key = tables
    docs, out, kept = _after(spark, folder, "secrets")
    assert out.columns == docs.columns and set(kept) == set(texts)
    assert kept[54].text == texts[54].replace(key, "[redacted]") and kept[54].n_chars == len(kept[54].text)
    assert all(r.text == texts[i] for i, r in kept.items() if i != 54)


def test_the_whole_pipeline_encodes_what_is_left(spark, tables):
    folder, texts, _, key = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) - {50, 51, 52, 55, 56, 57}
    with open(byte_bpe.default_ranks_path(), "rb") as file:
        tokens = byte_bpe.TokenBytes(file.read()).tokens.to_pylist()
    for r in rows:
        text = texts[r.doc_id].replace(key, "[redacted]")
        decoded = b"".join(tokens[i] for i in r.token_ids)
        assert hashlib.sha256(decoded).digest() == hashlib.sha256(text.encode()).digest() and r.n_tokens == len(r.token_ids)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tables, stage):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, tables[0]).count() == 0
