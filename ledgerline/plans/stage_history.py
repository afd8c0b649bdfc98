"""The stages that deals went through, kept from successive exports.

An export shows each deal's present stage only.  Loading it compares that with
the deal's open period in the stored history: another stage ends the period
and opens a new one.  Every load compares once and writes the open periods,
one row per deal, together with those that it ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import read_existing

PERIOD = "opportunity_id string, deal_stage string, valid_from date, valid_to date"
# Histories of earlier versions have the ended periods in a folder of their own, and no ``valid_to`` among the open ones.
STORED = f"{PERIOD}, export_day date"


def _loaded(spark: SparkSession, history: str) -> list[dt.date]:
    """Days of the exports in the history."""
    periods = read_existing(spark, f"{history}/open", STORED)
    return [] if periods is None else sorted(r[0] for r in periods.select("export_day").distinct().collect())


def load_export(deals: DataFrame, day: dt.date, history: str) -> None:
    """Bring the history in the folder ``history`` up to date with the export of ``day``.

    Exports are loaded in the order of their days; the latest may be loaded
    again, which changes nothing.  Rows with the same opportunity_id are
    copies.  A deal that an export doesn't list keeps its period.
    """
    spark = deals.sparkSession
    loaded = _loaded(spark, history)
    if loaded and day < loaded[-1]:
        raise ValueError(f"the export of {loaded[-1]} is in the history already; {day} is too late")
    earlier = [d for d in loaded if d < day]
    # Dealt by deal, copies are dropped and deals compared in the same place.
    now = deals.select("opportunity_id", "deal_stage").repartition("opportunity_id").distinct()
    now = now.select("opportunity_id", F.struct("deal_stage").alias("now"))
    if earlier:
        before = _open_periods(spark, history, earlier[-1]).drop("valid_to")
        both = before.join(now, "opportunity_id", "full")
    else:
        both = now.select("opportunity_id", F.lit(None).cast("string").alias("deal_stage"),
                          F.lit(None).cast("date").alias("valid_from"), "now")
    new = F.col("valid_from").isNull()
    moved = ~new & F.col("now").isNotNull() & ~F.col("now.deal_stage").eqNullSafe(F.col("deal_stage"))
    today = F.lit(day)
    changed = new | moved
    open_now = F.struct(
        F.when(changed, F.col("now.deal_stage")).otherwise(F.col("deal_stage")).alias("deal_stage"),
        F.when(changed, today).otherwise(F.col("valid_from")).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    ended = F.struct("deal_stage", "valid_from", today.alias("valid_to"))
    periods = both.select("opportunity_id", F.inline(F.when(moved, F.array(open_now, ended)).otherwise(F.array(open_now))))
    write_table(periods, f"{history}/open/export_day={day}")


def _open_periods(spark: SparkSession, history: str, day: dt.date) -> DataFrame:
    return spark.read.schema(PERIOD).parquet(f"{history}/open/export_day={day}").where("valid_to is null")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All periods: ``opportunity_id``, ``deal_stage``, ``valid_from`` and ``valid_to``, null while open."""
    loaded = _loaded(spark, history)
    if not loaded:
        return spark.createDataFrame([], PERIOD)
    periods = _open_periods(spark, history, loaded[-1])
    for folder in ("open", "ended"):
        stored = read_existing(spark, f"{history}/{folder}", STORED)
        if stored is not None:
            # A load that broke off may have left ended periods of a day that isn't loaded.
            ended = stored.where(F.col("valid_to").isNotNull() & (F.col("export_day") <= F.lit(loaded[-1])))
            periods = periods.unionByName(ended.drop("export_day"))
    return periods
