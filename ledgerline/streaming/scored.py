"""Client profiles scored by a model as they arrive, each version paid for once.

Every answer of the model is kept in one store, keyed by profile version and
attempt.  The store belongs to no run: a restarted stream, one with a fresh
checkpoint and a repeated micro-batch all look there before they ask, and the
results are read from it.  So a crash at any point costs at most the answers
of the tasks that were running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.json import fields_of, profile_json, with_contract_check
from ledgerline.plans import intake
from ledgerline.plans.scoring import ScorerFactory, repair_prompts, score_prompts
from ledgerline.schemas import REPLY_FIELDS, VERSION_KEY
from ledgerline.sources.sinks import write_batch_partition
from ledgerline.sources.tables import read_existing
from ledgerline.streaming.intake import EVERY_MINUTE, VERSION_STATS

# Sheet rows per part of the store.  New rows stand at the end of the sheet, so a
# micro-batch looks up and adds to a few parts only.
ROWS_PER_PART = 100_000

ANSWERS = T.StructType(
    [
        T.StructField("row_number", T.LongType()),
        T.StructField("profile_json", T.StringType()),
        T.StructField("system_message", T.StringType()),
        T.StructField("user_message", T.StringType()),
        T.StructField("raw_response", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("part", T.LongType()),
    ]
)


def _part() -> Column:
    return F.coalesce(F.floor(F.col("row_number") / ROWS_PER_PART), F.lit(-1)).cast("long")


def start_scored_stream(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    scorer_factory: ScorerFactory,
    trigger: dict | None = None,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Have the model answer every profile version of the stream and repair a bad answer once.

    ``store`` is the lasting folder of all answers, shared by all runs;
    ``checkpoint`` holds the progress of this one.  ``batch_size`` caps the
    prompts per call of the scorer.  Read the results with :func:`read_scored`.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The micro-batch is evaluated once; each step below reads what was written.
        pending = f"{checkpoint.rstrip('/')}/pending"
        write_batch_partition(batch.select("row_number", profile_json().alias("profile_json")), batch_id, pending)
        versions = spark.read.parquet(f"{pending}/batch_id={batch_id}")
        parts = [r[0] for r in versions.select(_part()).distinct().collect()]

        def stored(attempt: int) -> DataFrame | None:
            answers = read_existing(spark, store, ANSWERS)
            return None if answers is None else answers.where((F.col("attempt") == attempt) & F.col("part").isin(parts))

        def ask(prompts: DataFrame, attempt: int) -> None:
            known = stored(attempt)
            if known is not None:
                prompts = prompts.join(known.select("profile_json"), "profile_json", "left_anti")
            answers = score_prompts(prompts, scorer_factory, attempt, batch_size).withColumn("part", _part())
            answers.write.mode("append").partitionBy("attempt", "part").parquet(store)

        if parts:
            ask(intake.prompts(versions), 1)
            first = stored(1).join(versions.select("profile_json"), "profile_json", "left_semi")
            ask(repair_prompts(with_contract_check(first, "raw_response").where(F.size("errors") > 0)), 2)

    return (
        intake.clean_intake(stream)
        .select(*VERSION_KEY)
        .dropDuplicates(VERSION_KEY)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


def read_scored(spark: SparkSession, store: str) -> DataFrame:
    """One row per profile version in the store, with what became of it.

    ``attempts`` is the number of answers asked for, ``status`` is ``ok`` if
    the last of them met the contract and else ``failed``; the answer's fields
    are null for failed versions.
    """
    answers = read_existing(spark, store, ANSWERS)
    if answers is None:
        answers = spark.createDataFrame([], ANSWERS)
    checked = with_contract_check(answers.select("profile_json", "attempt", "raw_response"), "raw_response")
    ok = F.size("errors") == 0
    last = F.max(F.struct("attempt", ok.alias("ok"), F.when(ok, fields_of("_reply")).alias("reply"))).alias("_last")
    version = T.StructType([f for f in VERSION_STATS.fields if f.name in VERSION_KEY])
    return (
        checked.groupBy("profile_json")
        .agg(last)
        .select(
            F.from_json("profile_json", version).alias("_v"),
            F.col("_last.attempt").alias("attempts"),
            F.when(F.col("_last.ok"), "ok").otherwise("failed").alias("status"),
            "_last.reply",
        )
        .select("_v.*", "attempts", "status", *[F.col(f"reply.{f}").alias(f) for f in REPLY_FIELDS])
    )
