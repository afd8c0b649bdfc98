"""When the deals being worked will close, and what they will bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import days_between, month_bucket, product_key
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.kpis import is_closed, is_won


def lower_median(histogram: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Exact median of ``value`` per key from a histogram; the lower middle value of an even number.

    Histograms add up, so any number of rows per key is first reduced to one
    row per distinct value, and only those are put in order.
    """
    upward = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(count).over(Window.partitionBy(*keys))
    return (
        histogram.withColumn("_reached", F.sum(count).over(upward) * 2 >= total)
        .where("_reached")
        .groupBy(*keys)
        .agg(F.min(value).alias(value))
    )


def open_deal_forecast(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals being worked per month in which they should close, with list value and expected revenue.

    A catalogue product's past deals give its win rate and its median days
    from engagement to close; an open deal of that product closes that many
    days after it was engaged, so past months hold overdue deals.  Open deals
    that can't be placed (no catalogue product, engagement date or past won
    deal) form one row without a month.  A deal whose product key names
    several catalogue products counts for each.
    """
    once = deals.select(
        "opportunity_id",
        product_key("product").alias("product_key"),
        "deal_stage",
        "engage_date",
        "close_date",
    ).distinct()
    per_product = once.where(is_closed()).groupBy("product_key").agg(
        (F.count_if(is_won()) / F.count("*")).alias("win_rate")
    )
    cycles = once.where(is_won()).select("product_key", days_between("engage_date", "close_date").alias("cycle_days"))
    histogram = cycles.where("cycle_days is not null").groupBy("product_key", "cycle_days").agg(F.count("*").alias("_n"))
    past = per_product.join(lower_median(histogram, ["product_key"], "cycle_days", "_n"), "product_key")
    catalogue = products.select(product_key("product").alias("product_key"), "sales_price").join(past, "product_key", "left")

    working = (
        once.where(F.col("deal_stage") == "Engaging")
        .groupBy("product_key", "engage_date")
        .agg(F.count("*").alias("_deals"))
        .join(broadcast_if_small(catalogue, bounded_by=products), "product_key", "left")
    )
    month = month_bucket(F.date_add("engage_date", F.col("cycle_days")))
    value = (F.col("_deals") * F.col("sales_price")).cast("decimal(28,2)")
    placed = F.col("close_month").isNotNull()
    return (
        working.withColumn("close_month", month)
        .groupBy("close_month")
        .agg(
            F.sum("_deals").alias("open_deals"),
            F.sum(F.when(placed, value)).cast("decimal(28,2)").alias("list_value"),
            F.sum(F.when(placed, value.cast("double") * F.col("win_rate"))).alias("expected_revenue"),
        )
    )


OPEN_DEAL_FORECAST_SQL = """
WITH once AS (
    SELECT DISTINCT opportunity_id, lower(replace(product, ' ', '')) AS pkey, deal_stage, engage_date, close_date
    FROM deals
),
ranked AS (
    SELECT pkey, close_date - engage_date AS days,
           row_number() OVER (PARTITION BY pkey ORDER BY close_date - engage_date) AS place,
           count(*) OVER (PARTITION BY pkey) AS n
    FROM once WHERE deal_stage = 'Won' AND engage_date IS NOT NULL AND close_date IS NOT NULL
),
rates AS (
    SELECT pkey, count(*) FILTER (deal_stage = 'Won') / count(*)::DOUBLE AS win_rate
    FROM once WHERE deal_stage IN ('Won', 'Lost') GROUP BY pkey
),
working AS (
    SELECT strftime(o.engage_date + r.days::INTEGER, '%Y-%m') AS close_month, p.sales_price, w.win_rate
    FROM once o
    LEFT JOIN products p ON lower(replace(p.product, ' ', '')) = o.pkey
    LEFT JOIN ranked r ON r.pkey = o.pkey AND r.place = (r.n + 1) // 2 AND p.product IS NOT NULL
    LEFT JOIN rates w ON w.pkey = o.pkey
    WHERE o.deal_stage = 'Engaging'
)
SELECT close_month, count(*) AS open_deals,
       sum(sales_price) FILTER (close_month IS NOT NULL) AS list_value,
       sum(sales_price * win_rate) FILTER (close_month IS NOT NULL) AS expected_revenue
FROM working GROUP BY close_month
"""
