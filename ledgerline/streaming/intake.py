"""Intake feed streams: new rows, profile versions, hourly traffic and continuous triage.

The landing folder is read with the declared all-text schema.  Every stream
has a checkpoint, and every sink is either Spark's file sink (exactly-once
through its commit log) or a folder per micro-batch written in overwrite mode,
so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import utc_hour
from ledgerline.functions.json import profile_json
from ledgerline.operators.lookups import null_safe_anti_join
from ledgerline.plans import intake, scoring
from ledgerline.plans.scoring import ScorerFactory
from ledgerline.schemas import INTAKE_RAW, VERSION_KEY
from ledgerline.sources.sinks import (
    read_changelog_latest,
    write_batch_partition,
    write_json_lines,
)
from ledgerline.sources.tables import read_existing

EVERY_MINUTE = {"processingTime": "1 minute"}
RAW_COLUMNS = [f.name for f in INTAKE_RAW.fields]


def read_intake_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The landing folder (or one file) of intake deliveries as a stream."""
    reader = spark.readStream.schema(INTAKE_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def start_new_rows(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    late_tolerance: str | None = None,
) -> StreamingQuery:
    """Emit each distinct polled delivery once to a Parquet folder.

    Exact repeats are dropped with streaming deduplication.  Without
    ``late_tolerance`` the dedup state keeps every row seen (in RocksDB when
    the session is built by :func:`ledgerline.session.build_session`); with
    it, state older than the tolerance behind the newest delivery is evicted
    and rows arriving later than that are no longer compared.
    """
    polled = stream.where(F.col("feed") == F.lit(intake.FEED_POLL))
    if late_tolerance:
        once = polled.withWatermark("delivered_at", late_tolerance).dropDuplicatesWithinWatermark(
            RAW_COLUMNS
        )
    else:
        once = polled.dropDuplicates(RAW_COLUMNS)
    return (
        once.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


VERSION_STATS = T.StructType(
    [
        T.StructField("row_number", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("has_children", T.BooleanType()),
        T.StructField("owns_property", T.BooleanType()),
        T.StructField("has_business", T.BooleanType()),
        T.StructField("first_delivered_at", T.TimestampType()),
        T.StructField("first_feed", T.StringType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


def start_version_dedup(
    stream: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one row per profile version with its first arrival and delivery count.

    A streaming aggregation holds (first delivery, count) per version; in
    update mode each micro-batch writes only the versions it changed, to its
    own folder of the changelog.  No watermark is used, so a late delivery is
    still counted.  Read the current table with :func:`read_versions`.
    """
    first = F.min(
        F.struct(F.col("delivered_at"), (1 - intake.feed_rank()).alias("r"), F.col("feed"))
    )
    stats = (
        intake.clean_intake(stream)
        .groupBy(*VERSION_KEY)
        .agg(first.alias("_first"), F.count("*").alias("deliveries"))
        .select(
            *VERSION_KEY,
            F.col("_first.delivered_at").alias("first_delivered_at"),
            F.col("_first.feed").alias("first_feed"),
            "deliveries",
        )
    )
    return (
        stats.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch_partition(df, batch_id, changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


def read_versions(spark: SparkSession, changelog: str) -> DataFrame:
    """The current version table: the newest changelog row of each version."""
    return read_changelog_latest(spark, changelog, VERSION_STATS, VERSION_KEY)


HOURLY_PARTIALS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("deliveries", T.LongType()),
    ]
)


def start_hourly_arrivals(
    stream: DataFrame, partials: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count deliveries per UTC hour, feed and sheet row, one partial table per micro-batch.

    Counts add up across batches and distinct sheet rows are recounted when
    reading, so no state is kept and no late delivery is dropped: it lands in
    its own hour.  Read the totals with :func:`read_hourly_arrivals`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(
            utc_hour("delivered_at").alias("window_start"), "feed", "row_number"
        ).agg(F.count("*").alias("deliveries"))
        write_batch_partition(part, batch_id, partials)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


def read_hourly_arrivals(spark: SparkSession, partials: str) -> DataFrame:
    """Deliveries and distinct sheet rows per (hour, feed) over every micro-batch so far."""
    full = T.StructType([*HOURLY_PARTIALS.fields, T.StructField("batch_id", T.LongType())])
    per_row = (
        spark.read.schema(full)
        .parquet(partials)
        .groupBy("window_start", "feed", "row_number")
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    return per_row.groupBy("window_start", "feed").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.count("row_number").alias("sheet_rows"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "feed",
        "deliveries",
        "sheet_rows",
    )


TRIAGE_SCHEMA = T.StructType(
    [
        *[f for f in VERSION_STATS.fields if f.name in VERSION_KEY],
        T.StructField("client_name", T.StringType()),
        T.StructField("recommended_instruments", T.ArrayType(T.StringType())),
        T.StructField("rationale", T.StringType()),
        T.StructField("urgency_flag", T.StringType()),
    ]
)


def _run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream run owning ``checkpoint``, kept as a text table inside it.

    A restart from the same checkpoint finds the same id; a fresh checkpoint
    gets a new one, so its micro-batch folders never overwrite an older run's.
    """
    path = f"{checkpoint.rstrip('/')}/run-id"
    try:
        return spark.read.text(path).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    run = uuid.uuid4().hex
    spark.createDataFrame([(run,)], "value string").coalesce(1).write.text(path)
    return run


_STORED = T.StructType(
    [
        *TRIAGE_SCHEMA.fields,
        T.StructField("run", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_triage_stream(
    stream: DataFrame,
    results: str,
    checkpoint: str,
    trigger: dict | None = None,
    json_dir: str | None = None,
    scorer_factory: ScorerFactory | None = None,
) -> StreamingQuery:
    """Triage each new profile version once, skipping versions that earlier runs stored in ``results``.

    Streaming deduplication drops the versions this run has seen, so a
    micro-batch costs the same however many results are stored; it keeps the
    key of every version as state.  Only results of other runs (other
    checkpoints), as they stand at the start, are read to be compared with.
    Each micro-batch writes to its own folder ``run=R/batch_id=N`` of
    ``results``, R being the id of the checkpoint's run.  With ``json_dir``
    its results are also exported as JSON Lines records of (row_number,
    output), one folder per micro-batch.

    The triage is that of the rules, or with ``scorer_factory`` the model's
    (see :mod:`ledgerline.plans.scoring`).  Its replies stay beside the results
    in ``results-replies``, where a repeated micro-batch finds them instead of
    asking again.  A version without a valid answer keeps null triage columns.
    """
    run = _run_id(stream.sparkSession, checkpoint)
    run_dir = f"{results.rstrip('/')}/run={run}"
    earlier = read_existing(stream.sparkSession, results, _STORED)
    if earlier is not None:
        earlier = earlier.where(F.col("run") != run)
        if earlier.isEmpty():
            earlier = None

    def by_model(fresh: DataFrame, batch_id: int) -> DataFrame:
        # The micro-batch is evaluated once; scoring reads what it wrote.
        pending = f"{checkpoint.rstrip('/')}/pending"
        write_batch_partition(fresh.withColumn("profile_json", profile_json()), batch_id, pending)
        versions = fresh.sparkSession.read.parquet(f"{pending}/batch_id={batch_id}")
        scored = scoring.score_versions(
            versions.select("row_number", "profile_json"),
            scorer_factory,
            f"{results.rstrip('/')}-replies/run={run}/batch_id={batch_id}",
        )
        return versions.join(scored.drop("row_number"), "profile_json", "left")

    def triage_batch(fresh: DataFrame, batch_id: int) -> None:
        if earlier is not None:
            fresh = null_safe_anti_join(fresh, earlier, VERSION_KEY)
        triaged = by_model(fresh, batch_id) if scorer_factory else intake.checked(intake.triage(fresh))
        write_batch_partition(triaged.select(*TRIAGE_SCHEMA.fieldNames()), batch_id, run_dir)
        if json_dir is not None:
            stored_batch = fresh.sparkSession.read.parquet(f"{run_dir}/batch_id={batch_id}")
            write_json_lines(
                intake.export_rows(stored_batch), f"{json_dir.rstrip('/')}/batch_id={batch_id}"
            )

    return (
        intake.clean_intake(stream)
        .select(*VERSION_KEY)
        .dropDuplicates(VERSION_KEY)
        .writeStream.foreachBatch(triage_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_MINUTE))
        .start()
    )


def read_triage_results(spark: SparkSession, results: str) -> DataFrame:
    """Every triage the stream has written, over all its runs."""
    return spark.read.schema(_STORED).parquet(results).drop("run", "batch_id")
