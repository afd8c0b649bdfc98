"""Intake triage in monthly runs, each going on from what earlier ones stored.

Two lasting folders tie the runs together.  The log gets every profile version
once, with its triage, in the run that first saw it.  The results folder keeps
the results table as each run left it, and a ledger with one line per finished
run.  A run reads only what earlier months stored, so it comes out the same
whenever it is done, and one that is in the ledger isn't done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import month_bucket, utc_day
from ledgerline.functions.json import profile_json
from ledgerline.plans import intake, scoring
from ledgerline.plans.scoring import ScorerFactory
from ledgerline.schemas import VERSION_KEY
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import read_existing

LEDGER = "deliveries long, triaged long, skipped long, added long, replaced long, results long"


def _start(month: int) -> Column:
    """First instant of a month, counted from year 0, as a literal that file scans can filter by."""
    first = dt.datetime(month // 12, month % 12 + 1, 1, tzinfo=dt.UTC)
    return F.timestamp_micros(F.lit(int(first.timestamp()) * 1_000_000))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table kept as one folder per run, with the month of the run as text."""
    rows = read_existing(spark, path)
    return None if rows is None else rows.withColumn("run_month", F.date_format(F.col("run_month").cast("date"), "yyyy-MM"))


def _folder(base: str, month: str) -> str:
    return f"{base.rstrip('/')}/run_month={month}-01"


def _triaged(versions: DataFrame, answers: str, scorer_factory: ScorerFactory | None) -> DataFrame:
    """Versions with the triage of the rules or of a model; a model that fails leaves nulls."""
    if scorer_factory is None:
        return intake.checked(intake.triage(versions))
    scored = scoring.score_versions(versions.select("row_number", "profile_json"), scorer_factory, answers)
    return versions.join(scored.select("profile_json", *intake.TRIAGE_COLUMNS), "profile_json", "left")


def run_month(
    deliveries: DataFrame, month: str, results: str, log: str, scorer_factory: ScorerFactory | None = None
) -> None:
    """One run over the deliveries of one month (``yyyy-MM``); earlier months must have been run."""
    spark = deliveries.sparkSession
    cleaned = intake.clean_intake(deliveries).withColumn("profile_json", profile_json())

    logged = _stored(spark, log)
    known = None if logged is None else logged.where(F.col("run_month") < month).select("profile_json")
    seen = cleaned.select("profile_json", *VERSION_KEY).distinct()
    fresh = seen if known is None else seen.join(known, "profile_json", "left_anti")
    triaged = _triaged(fresh, f"{results}/answers/{month}", scorer_factory)
    write_table(triaged.select("profile_json", *VERSION_KEY, *intake.TRIAGE_COLUMNS), _folder(log, month))

    # The current version of each row delivered this month, with the triage that the log holds of it.
    log_so_far = _stored(spark, log).where(F.col("run_month") <= month)
    new_versions = (
        spark.read.parquet(_folder(log, month)).groupBy("row_number").agg(F.count("*").alias("_new"))
    )
    current = (
        intake.current_versions(cleaned)
        .withColumn("profile_json", profile_json())
        .select("row_number", "profile_json", "version_delivered_at")
        .join(log_so_far.select("profile_json", *intake.TRIAGE_COLUMNS), "profile_json")
        .join(new_versions, "row_number", "left")
    )
    stored = _stored(spark, f"{results}/table")
    previous = None if stored is None else stored.where(F.col("run_month") < month)
    newest = None if previous is None else previous.agg(F.max("run_month")).first()[0]
    columns = ["profile_json", *intake.TRIAGE_COLUMNS, "version_delivered_at"]
    if newest is None:
        merged = current.select("row_number", *columns, F.col("_new").alias("versions"), F.lit("added").alias("change"))
    else:
        # Anything delivered this month is later than all that was stored.
        before = previous.where(F.col("run_month") == newest).select(
            "row_number", F.struct(*columns, "versions").alias("_old")
        )
        both = before.join(current.select("row_number", F.struct(*columns).alias("_now"), "_new"), "row_number", "full")
        change = (
            F.when(F.col("_old").isNull(), "added")
            .when(F.col("_now.profile_json") != F.col("_old.profile_json"), "replaced")
            .otherwise("kept")
        )
        merged = both.select(
            "row_number",
            *[F.when(F.col("_now").isNull(), F.col(f"_old.{c}")).otherwise(F.col(f"_now.{c}")).alias(c) for c in columns],
            (F.coalesce("_old.versions", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("versions"),
            change.alias("change"),
        )
    write_table(merged, _folder(f"{results}/table", month))

    added, replaced, total = (
        spark.read.parquet(_folder(f"{results}/table", month))
        .agg(F.count_if(F.col("change") == "added"), F.count_if(F.col("change") == "replaced"), F.count("*"))
        .first()
    )
    new = spark.read.parquet(_folder(log, month)).count()
    n, versions = cleaned.groupBy("profile_json").agg(F.count("*").alias("n")).agg(F.sum("n"), F.count("*")).first()
    line = spark.createDataFrame([(n or 0, new, versions - new, added, replaced, total)], LEDGER)
    # Written last: a run is finished when it is in the ledger.
    write_table(line.coalesce(1), _folder(f"{results}/runs", month))


def run_months(raw: DataFrame, results: str, log: str, scorer_factory: ScorerFactory | None = None) -> DataFrame:
    """Run every month of deliveries that isn't in the ledger yet, in order, and return the ledger.

    Months are those of ``delivered_at`` in UTC.  ``results`` and ``log`` are
    lasting folders.  New versions are triaged by the rules, or by the model
    that ``scorer_factory`` supplies.  Deliveries that turn up for a month
    after its run are left to the next full triage.
    """
    spark = raw.sparkSession
    months = {r[0] for r in raw.select(month_bucket(utc_day("delivered_at"))).distinct().collect() if r[0]}
    done = _stored(spark, f"{results}/runs")
    if done is not None:
        months -= {r[0] for r in done.select("run_month").collect()}
    for month in sorted(months):
        number = int(month[:4]) * 12 + int(month[5:]) - 1
        slice_ = raw.where((F.col("delivered_at") >= _start(number)) & (F.col("delivered_at") < _start(number + 1)))
        run_month(slice_, month, results, log, scorer_factory)
    ledger = _stored(spark, f"{results}/runs")
    if ledger is None:
        return spark.createDataFrame([], f"run_month string, {LEDGER}")
    return ledger.select("run_month", *[c for c in ledger.columns if c != "run_month"])


def read_results(spark: SparkSession, results: str) -> DataFrame:
    """The results table as the latest finished run left it: one current triage per sheet row."""
    latest = _stored(spark, f"{results}/runs").agg(F.max("run_month")).first()[0]
    return spark.read.parquet(_folder(f"{results}/table", latest)).select(*intake.RESULT_COLUMNS)
