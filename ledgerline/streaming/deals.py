"""Monthly win rate kept current as deal export files land.

The stream keeps one running (deals, wins) pair per close month in the state
store: its size is the number of months, not of deals.  After each
micro-batch the complete monthly table is rewritten, so a replayed batch
rewrites the same table and the checkpoint makes restarts neither skip nor
repeat files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import percent, round1
from ledgerline.plans.kpis import deal_facts, is_closed, is_won
from ledgerline.schemas import DEALS

WIN_RATE_COLUMNS = ["close_month", "deals", "wins", "win_rate"]


def read_deal_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """The deal export folder (or file) as a stream with the declared schema."""
    reader = spark.readStream.schema(DEALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def monthly_counts(deals: DataFrame) -> DataFrame:
    """Closed and won deals per close month; valid on a stream or a table."""
    return (
        deal_facts(deals)
        .where(is_closed() & F.col("close_month").isNotNull())
        .groupBy("close_month")
        .agg(
            F.sum("rows").cast("long").alias("deals"),
            F.sum(F.when(is_won(), F.col("rows")).otherwise(0)).cast("long").alias("wins"),
        )
    )


def start_win_rate_stream(
    deals: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream that rewrites the monthly win-rate table after every micro-batch.

    ``trigger`` is passed to ``writeStream.trigger``; the default polls each minute.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("win_rate", round1(percent("wins", "deals"))).select(
            *WIN_RATE_COLUMNS
        ).write.mode("overwrite").parquet(table_path)

    return (
        monthly_counts(deals)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )
