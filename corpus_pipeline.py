"""Prepare the ``documents`` table for training, in five stages.

Each stage works on all documents that the one before it kept, and its result
is written before the next stage reads it, so a lost executor costs no more than
its running tasks.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontaminate, quality_rules, secret_scan, simhash
from ledgerline.llm.storage import written
from ledgerline.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from ``labels``, reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    scanned = secret_scan.with_secrets(docs.select(F.struct("*").alias("__doc"), "text"))
    clean = secret_scan.redact(scanned, "__clean")
    renewed = {"text": F.col("__clean"), "n_chars": F.length("__clean").cast("long")}
    return clean.select(*[renewed.get(c, F.col(f"__doc.`{c}`")).alias(c) for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), byte_bpe.default_ranks_path()).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
