"""Each corpus operator applied to its whole table.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe,
    collocations,
    decontaminate,
    html_extract,
    license_scan,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
    warc,
)
from ledgerline.llm.storage import written
from ledgerline.session import work_dir
from ledgerline.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def encode_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    tokens = byte_bpe.encode_and_decode(F.col("text"), ranks_path or byte_bpe.default_ranks_path())
    return _table(spark, folder, "documents").select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Documents and tokens that fit, for every context limit."""
    lengths = _table(spark, folder, "documents").select(
        byte_bpe.count_tokens(F.col("text"), ranks_path or byte_bpe.default_ranks_path()).alias("n_tokens")
    )
    return token_counts.context_limits(written(token_counts.length_histogram(lengths), "lengths"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    fingerprints = written(
        _table(spark, folder, "documents").select("doc_id", simhash.fingerprint(F.col("text"), 3).alias("fingerprint")),
        "fingerprints",
    )
    return simhash.near_duplicates(fingerprints, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, with the items they come from."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known form, and the places of all."""
    found = secret_scan.with_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and texts in all documents, with coverage and place."""
    return license_scan.license_matches(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the learned quality rules keep it."""
    judged = quality_rules.judge(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    judged = url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html_extract.extract(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC packages, equal ones once, and list what the packages hold."""
    pages = _table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
    )
    records = warc.read_packages(warc.write_packages(pages, work_dir(spark, "page-archives")))
    return records.select(
        warc.plain_id(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.plain_id(F.col("refers_to")).cast("long").alias("refers_to"),
        "uri",
    )


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations.collocations(_table(spark, folder, "documents").select("text", "lang"))
