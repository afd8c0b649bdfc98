"""Deals in hand per regional office and month, to decide on headcount."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_bucket
from ledgerline.operators.lookups import broadcast_if_small

FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2025, 12, 1)


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def region_workload(
    deals: DataFrame, teams: DataFrame, first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH
) -> DataFrame:
    """Deals opened, closed and in hand at the end of every month per office, and how many per agent.

    A deal is in hand from its engagement until the day before it closes, or
    without end while it is being worked; deals whose dates don't allow that
    are left out.  It belongs to each office that the teams list for its agent.

    Deals are first counted per agent and month, so that only these counts
    meet the offices and are added up over the months.
    """
    once = deals.select("opportunity_id", "sales_agent", "deal_stage", "engage_date", "close_date").distinct()
    working = F.col("close_date").isNull() & (F.col("deal_stage") == "Engaging")
    timed = once.where(F.col("engage_date").isNotNull() & (working | (F.col("close_date") > F.col("engage_date"))))

    # Whatever happened before the first month counts in the month before it.
    before = F.add_months(F.lit(first_month), -1)
    moves = F.array(
        F.struct(_month("engage_date").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(_month("close_date").alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    per_agent = (
        timed.select("sales_agent", F.inline(moves))
        .where(F.col("month") <= F.lit(last_month))
        .groupBy("sales_agent", F.greatest("month", before).alias("month"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    months = F.explode(F.sequence(before, F.lit(last_month), F.expr("interval 1 month"))).alias("month")
    offices = teams.where("regional_office is not null").select("sales_agent", F.col("regional_office").alias("region")).distinct()
    grid = broadcast_if_small(offices, bounded_by=teams).select("region", "sales_agent", months)
    so_far = Window.partitionBy("region", "sales_agent").orderBy("month")
    held = grid.join(per_agent, ["sales_agent", "month"], "left").fillna(0, ["opened", "closed"]).withColumn(
        "in_hand", F.sum(F.col("opened") - F.col("closed")).over(so_far)
    )
    return (
        held.where(F.col("month") >= F.lit(first_month))
        .groupBy("region", month_bucket("month").alias("month"))
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.sum("in_hand").alias("in_hand"),
            F.count_if(F.col("in_hand") > 0).alias("agents"),
        )
        .withColumn("deals_per_agent", F.try_divide(F.col("in_hand").cast("double"), F.col("agents").cast("double")))
    )


REGION_WORKLOAD_SQL = """
WITH held AS (
    SELECT DISTINCT opportunity_id, sales_agent, engage_date, close_date
    FROM deals
    WHERE engage_date IS NOT NULL AND (close_date > engage_date OR (close_date IS NULL AND deal_stage = 'Engaging'))
),
offices AS (SELECT DISTINCT regional_office AS region, sales_agent FROM sales_teams WHERE regional_office IS NOT NULL),
months AS (
    SELECT region, m::DATE AS first_day, last_day(m::DATE) AS last_day
    FROM (SELECT DISTINCT region FROM offices),
         generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS s(m)
),
counted AS (
    SELECT m.region, m.first_day,
           count(*) FILTER (engage_date BETWEEN first_day AND last_day) AS opened,
           count(*) FILTER (close_date BETWEEN first_day AND last_day) AS closed,
           count(*) FILTER (engage_date <= last_day AND (close_date IS NULL OR close_date > last_day)) AS in_hand,
           count(DISTINCT h.sales_agent)
               FILTER (engage_date <= last_day AND (close_date IS NULL OR close_date > last_day)) AS agents
    FROM months m
    LEFT JOIN (SELECT o.region, h.* FROM offices o JOIN held h USING (sales_agent)) h ON h.region = m.region
    GROUP BY ALL
)
SELECT region, strftime(first_day, '%Y-%m') AS month, opened, closed, in_hand, agents,
       CASE WHEN agents > 0 THEN in_hand / agents::DOUBLE END AS deals_per_agent
FROM counted
"""
