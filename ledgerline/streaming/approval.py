"""Triages held back until a lawyer has reviewed them.

Drafts are what the triage stream writes (:func:`ledgerline.streaming.intake.start_triage_stream`).
A second stream joins them with the lawyers' reviews, version by version, and
only what was reviewed reaches the final table.  Its state keeps drafts without
a review, and reviews without a draft, for as long as it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.json import profile_json
from ledgerline.schemas import VERSION_KEY
from ledgerline.sources.tables import read_existing
from ledgerline.streaming.intake import EVERY_MINUTE, TRIAGE_SCHEMA, read_triage_results

# A review names a version.  It gives the instruments to recommend instead, or null to approve the draft's.
REVIEW = T.StructType([f for f in TRIAGE_SCHEMA.fields if f.name in [*VERSION_KEY, "recommended_instruments"]])
TRIAGED = [f.name for f in TRIAGE_SCHEMA.fields if f.name not in VERSION_KEY]
FINAL = T.StructType([*TRIAGE_SCHEMA.fields, T.StructField("status", T.StringType())])


def read_draft_stream(spark: SparkSession, drafts: str) -> DataFrame:
    """The triage stream's results, as they are written."""
    return spark.readStream.schema(TRIAGE_SCHEMA).option("recursiveFileLookup", True).parquet(drafts)


def read_review_stream(spark: SparkSession, path: str) -> DataFrame:
    """The folder in which reviews land, as Parquet files."""
    return spark.readStream.schema(REVIEW).option("recursiveFileLookup", True).parquet(path)


def start_approval(
    drafts: DataFrame, reviews: DataFrame, final: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each draft to the table ``final`` once it has a review, whichever arrives first.

    Repeated drafts and reviews change nothing; of differing reviews of one
    version the first to arrive counts.
    """
    version = profile_json().alias("version")
    waiting = drafts.select("*", version).dropDuplicates(["version"])
    reviewed = reviews.select(version, F.col("recommended_instruments").alias("_edit")).dropDuplicates(["version"])
    edited = F.col("_edit").isNotNull()
    approved = waiting.join(reviewed, "version").select(
        *VERSION_KEY,
        *[F.coalesce("_edit", c).alias(c) if c == "recommended_instruments" else c for c in TRIAGED],
        F.when(edited, "edited").otherwise("approved").alias("status"),
    )
    return (
        approved.writeStream.format("parquet")
        .option("path", final)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


def waiting_triages(spark: SparkSession, drafts: str, final: str) -> DataFrame:
    """Drafts that have no review yet, for the lawyers to go through."""
    open_drafts = read_triage_results(spark, drafts).withColumn("_version", profile_json()).dropDuplicates(["_version"])
    done = read_existing(spark, final, FINAL)
    if done is not None:
        open_drafts = open_drafts.join(done.select(profile_json().alias("_version")), "_version", "left_anti")
    return open_drafts.select(*TRIAGE_SCHEMA.fieldNames())


def read_with_status(spark: SparkSession, drafts: str, final: str) -> DataFrame:
    """Every version with its status; the triage of those still waiting isn't shown."""
    hidden = [F.lit(None).cast(f.dataType).alias(f.name) for f in TRIAGE_SCHEMA.fields if f.name in TRIAGED]
    waiting = waiting_triages(spark, drafts, final).select(*VERSION_KEY, F.lit("waiting").alias("status"), *hidden)
    done = read_existing(spark, final, FINAL)
    return waiting if done is None else waiting.unionByName(done)
