"""Sales analytics beyond the dashboard: agents, managers, regions, products and cohorts.

The deal table is the only large input.  Every job first aggregates deals
to the grain of the lookup it needs (agent, product key, account), so joins
and the final grouping see one row per agent or key rather than one per deal;
a dominant agent is absorbed by the partial aggregation before any shuffle.
A deal matches every team row with exactly its agent name, so an agent listed
twice counts twice; products match by :func:`product_key`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    days_between,
    fold_key,
    month_bucket,
    percent,
    product_key,
    round1,
)
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.kpis import is_closed, is_won
from ledgerline.schemas import STAGES

def _days() -> Column:
    return days_between("engage_date", "close_date")


def _money_sum(c: Column) -> Column:
    """Exact decimal sum, 0.00 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def _offices(teams: DataFrame) -> DataFrame:
    return broadcast_if_small(
        teams.where(F.col("regional_office").isNotNull()).select(
            "sales_agent", F.col("regional_office").alias("region")
        )
    )


def _catalogue(products: DataFrame, *cols: str) -> DataFrame:
    return broadcast_if_small(
        products.select(
            product_key("product").alias("product_key"),
            F.col("product").alias("product_name"),
            *cols,
        )
    )


def agent_win_rate(deals: DataFrame) -> DataFrame:
    """Closed deals, wins, win rate and won value per agent name as written."""
    return (
        deals.where(F.col("sales_agent").isNotNull() & is_closed())
        .groupBy("sales_agent")
        .agg(
            F.count("*").alias("closed"),
            F.count_if(is_won()).alias("wins"),
            _money_sum(F.when(is_won(), F.col("close_value"))).alias("won_value"),
        )
        .withColumn("win_rate", round1(percent("wins", "closed")))
        .select("sales_agent", "closed", "wins", "win_rate", "won_value")
    )


def manager_scorecard(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Per manager: team size, deals, closed and won counts, win rate, won value, days to close."""
    won = is_won()
    per_agent = deals.groupBy("sales_agent").agg(
        F.count("*").alias("deals"),
        F.count_if(is_closed()).alias("closed"),
        F.count_if(won).alias("wins"),
        F.sum(F.when(won, F.col("close_value"))).alias("won_value"),
        F.sum(F.when(won, _days())).alias("days_sum"),
        F.count(F.when(won, _days())).alias("timed"),
    )
    roster = teams.select("manager", "sales_agent")
    matched = roster.join(per_agent, "sales_agent", "left")
    return (
        matched.groupBy("manager")
        .agg(
            F.countDistinct("sales_agent").alias("agents"),
            F.coalesce(F.sum("deals"), F.lit(0)).cast("long").alias("deals"),
            F.coalesce(F.sum("closed"), F.lit(0)).cast("long").alias("closed"),
            F.coalesce(F.sum("wins"), F.lit(0)).cast("long").alias("wins"),
            _money_sum(F.col("won_value")).alias("won_value"),
            F.sum("days_sum").alias("_days"),
            F.sum("timed").alias("_timed"),
        )
        .select(
            "manager",
            "agents",
            "deals",
            "closed",
            "wins",
            round1(percent("wins", "closed")).alias("win_rate"),
            "won_value",
            round1(F.try_divide(F.col("_days").cast("double"), F.col("_timed"))).alias("avg_days"),
        )
    )


def region_monthly_revenue(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Won revenue and won deals per regional office and close month."""
    per_agent = (
        deals.where(is_won() & F.col("close_date").isNotNull() & F.col("close_value").isNotNull())
        .groupBy("sales_agent", month_bucket("close_date").alias("close_month"))
        .agg(F.count("*").alias("n"), F.sum("close_value").alias("v"))
    )
    return (
        per_agent.join(_offices(teams), "sales_agent")
        .groupBy("region", "close_month")
        .agg(F.sum("n").cast("long").alias("won_deals"), F.sum("v").cast("decimal(28,2)").alias("revenue"))
    )


def region_monthly_win_rate(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Win rate per regional office and close month over closed deals."""
    per_agent = (
        deals.where(is_closed() & F.col("close_date").isNotNull())
        .groupBy("sales_agent", month_bucket("close_date").alias("close_month"))
        .agg(F.count("*").alias("n"), F.count_if(is_won()).alias("w"))
    )
    return (
        per_agent.join(_offices(teams), "sales_agent")
        .groupBy("region", "close_month")
        .agg(F.sum("n").cast("long").alias("deals"), F.sum("w").cast("long").alias("wins"))
        .withColumn("win_rate", round1(percent("wins", "deals")))
    )


def won_revenue_by_region(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Each office's won revenue and its share of all won revenue that has a region."""
    per_agent = (
        deals.where(is_won() & F.col("close_value").isNotNull())
        .groupBy("sales_agent")
        .agg(F.sum("close_value").alias("v"))
    )
    regional = (
        per_agent.join(_offices(teams), "sales_agent")
        .groupBy("region")
        .agg(F.sum("v").cast("decimal(28,2)").alias("revenue"))
    )
    total = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    return regional.withColumn("share_pct", round1(percent(F.col("revenue"), total)))


def top_agents_by_revenue(deals: DataFrame, teams: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` agents with the most won revenue in each office; ties by agent name."""
    per_agent = (
        deals.where(is_won())
        .groupBy("sales_agent")
        .agg(F.sum("close_value").alias("v"), F.count("*").alias("n"))
    )
    totals = (
        per_agent.join(_offices(teams), "sales_agent")
        .groupBy("region", "sales_agent")
        .agg(_money_sum(F.col("v")).alias("won_value"), F.sum("n").cast("long").alias("wins"))
    )
    order = Window.partitionBy("region").orderBy(F.col("won_value").desc(), F.col("sales_agent"))
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("region", "rank", "sales_agent", "won_value", "wins")
    )


def agent_monthly_rank(deals: DataFrame) -> DataFrame:
    """Agents ranked by won revenue within each close month; equal values share a rank."""
    monthly = (
        deals.where(is_won() & F.col("close_date").isNotNull() & F.col("sales_agent").isNotNull())
        .groupBy(month_bucket("close_date").alias("close_month"), "sales_agent")
        .agg(F.count("*").alias("wins"), _money_sum(F.col("close_value")).alias("won_value"))
    )
    order = Window.partitionBy("close_month").orderBy(F.col("won_value").desc())
    return monthly.withColumn("rank", F.rank().over(order))


def stage_volume_by_agent(deals: DataFrame) -> DataFrame:
    """Four rows per agent, one per stage, zeros included; one aggregation, no cross join."""
    per_agent = deals.where(F.col("sales_agent").isNotNull()).groupBy("sales_agent").agg(
        *[F.count_if(F.col("deal_stage") == s).alias(f"_s{i}") for i, s in enumerate(STAGES)]
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("stage_order"),
            F.lit(s).alias("deal_stage"),
            F.col(f"_s{i}").cast("long").alias("deals"),
        )
        for i, s in enumerate(STAGES)
    ]
    return per_agent.select("sales_agent", F.inline(F.array(*entries)))


def distinct_accounts_per_agent(deals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Deals and approximately distinct accounts per agent (HyperLogLog++, ``rsd`` error).

    The sketch merges across partitions, so no (agent, account) pair is shuffled.
    """
    return (
        deals.where(F.col("sales_agent").isNotNull())
        .groupBy("sales_agent")
        .agg(
            F.count("*").alias("deals"),
            F.approx_count_distinct("account", rsd).alias("accounts"),
        )
    )


def engage_cohort_win_rate(deals: DataFrame) -> DataFrame:
    """Win rate and days to close by the month deals were engaged."""
    won = is_won()
    return (
        deals.where(F.col("engage_date").isNotNull())
        .groupBy(month_bucket("engage_date").alias("cohort"))
        .agg(
            F.count_if(is_closed()).alias("closed"),
            F.count_if(won).alias("wins"),
            F.avg(F.when(won, _days())).alias("_days"),
        )
        .where(F.col("closed") > 0)
        .select(
            "cohort",
            "closed",
            "wins",
            round1(percent("wins", "closed")).alias("win_rate"),
            round1("_days").alias("avg_days"),
        )
    )


# Age buckets of open deals: (name, order, lowest age in days, highest age in days).
AGE_BUCKETS = [
    ("future", 0, None, -1),
    ("0-30", 1, 0, 30),
    ("31-90", 2, 31, 90),
    ("91-180", 3, 91, 180),
    ("181-365", 4, 181, 365),
    ("over 365", 5, 366, None),
]


def open_deal_aging(deals: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Engaging deals bucketed by age at ``as_of``: counts, mean age, oldest engage date."""
    age = F.datediff(F.lit(as_of), F.col("engage_date"))
    bucket = None
    for name, order, low, high in AGE_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("age_days") >= low)
        if high is not None:
            cond = cond & (F.col("age_days") <= high)
        value = F.struct(F.lit(name).alias("bucket"), F.lit(order).alias("bucket_order"))
        bucket = F.when(cond, value) if bucket is None else bucket.when(cond, value)
    return (
        deals.where((F.col("deal_stage") == "Engaging") & F.col("engage_date").isNotNull())
        .select("engage_date", age.alias("age_days"))
        .withColumn("_b", bucket)
        .groupBy("_b.bucket", "_b.bucket_order")
        .agg(
            F.count("*").alias("deals"),
            round1(F.avg("age_days")).alias("avg_age_days"),
            F.min("engage_date").alias("oldest_engage_date"),
        )
    )


def open_deal_value(deals: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """List-price value of Engaging deals per regional office and product series."""
    per_pair = (
        deals.where(F.col("deal_stage") == "Engaging")
        .groupBy("sales_agent", product_key("product").alias("product_key"))
        .agg(F.count("*").alias("n"))
    )
    catalogue = _catalogue(products, "series", "sales_price").where(F.col("series").isNotNull())
    return (
        per_pair.join(_offices(teams), "sales_agent")
        .join(catalogue, "product_key")
        .groupBy("region", "series")
        .agg(
            F.sum("n").cast("long").alias("open_deals"),
            F.sum(F.col("sales_price") * F.col("n")).cast("decimal(28,2)").alias("list_value"),
        )
    )


def _won_timed_by_key(deals: DataFrame) -> DataFrame:
    return (
        deals.where(is_won() & F.col("engage_date").isNotNull() & F.col("close_date").isNotNull())
        .groupBy(product_key("product").alias("product_key"))
        .agg(F.sum(_days()).alias("days_sum"), F.count("*").alias("n"))
    )


def price_realization(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Mean won deal value against list price per catalogue product."""
    per_key = (
        deals.where(is_won() & F.col("close_value").isNotNull())
        .groupBy(product_key("product").alias("product_key"))
        .agg(F.count("*").alias("n"), F.sum("close_value").alias("v"))
    )
    avg_value = F.col("_v").cast("double") / F.col("won_deals").cast("double")
    return (
        per_key.join(_catalogue(products, "sales_price"), "product_key")
        .groupBy("product_name", "sales_price")
        .agg(F.sum("n").cast("long").alias("won_deals"), F.sum("v").alias("_v"))
        .select(
            "product_name",
            "won_deals",
            F.col("sales_price").alias("list_price"),
            avg_value.alias("avg_close_value"),
        )
        .withColumn(
            "realization_pct",
            round1(F.try_divide(F.col("avg_close_value"), F.col("list_price").cast("double")) * 100),
        )
    )


def price_cycle_correlation(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Pearson correlation of list price and mean sales-cycle days across catalogue products."""
    per_product = (
        _won_timed_by_key(deals)
        .join(_catalogue(products, "sales_price"), "product_key")
        .groupBy("product_name", "sales_price")
        .agg((F.sum("days_sum").cast("double") / F.sum("n").cast("double")).alias("mean_days"))
        .select(F.col("sales_price").cast("double").alias("x"), F.col("mean_days").alias("y"))
    )
    stats = per_product.agg(
        F.count("*").alias("products"),
        F.corr("x", "y").alias("_r"),
        F.min("x").alias("_x0"),
        F.max("x").alias("_x1"),
        F.min("y").alias("_y0"),
        F.max("y").alias("_y1"),
    )
    varied = (F.col("_x0") < F.col("_x1")) & (F.col("_y0") < F.col("_y1"))
    return stats.select(
        "products",
        F.when((F.col("products") >= 2) & varied, F.col("_r")).alias("correlation"),
    )


def product_monthly_volume(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals engaged per catalogue product and month, and how many were later won or lost."""
    per_key = (
        deals.where(F.col("engage_date").isNotNull())
        .groupBy(
            product_key("product").alias("product_key"),
            month_bucket("engage_date").alias("engage_month"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("deal_stage") == "Won").alias("w"),
            F.count_if(F.col("deal_stage") == "Lost").alias("l"),
        )
    )
    return (
        per_key.join(_catalogue(products), "product_key")
        .groupBy("product_name", "engage_month")
        .agg(
            F.sum("n").cast("long").alias("deals"),
            F.sum("w").cast("long").alias("won"),
            F.sum("l").cast("long").alias("lost"),
        )
    )


def series_win_rate(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Win rate over closed deals per product series."""
    per_key = (
        deals.where(is_closed())
        .groupBy(product_key("product").alias("product_key"))
        .agg(F.count("*").alias("n"), F.count_if(is_won()).alias("w"))
    )
    return (
        per_key.join(_catalogue(products, "series").where(F.col("series").isNotNull()), "product_key")
        .groupBy("series")
        .agg(F.sum("n").cast("long").alias("closed"), F.sum("w").cast("long").alias("wins"))
        .withColumn("win_rate", round1(percent("wins", "closed")))
    )


def unknown_agents(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Agent names on deals missing from the team table, with a near match."""
    per_agent = (
        deals.where(F.col("sales_agent").isNotNull())
        .groupBy("sales_agent")
        .agg(F.count("*").alias("deals"), F.count_if(F.col("deal_stage") == "Won").alias("won_deals"))
    )
    listed = broadcast_if_small(teams.select("sales_agent").distinct(), bounded_by=teams)
    near = broadcast_if_small(
        teams.groupBy(fold_key("sales_agent").alias("_fold")).agg(
            F.min("sales_agent").alias("near_match")
        ),
        bounded_by=teams,
    )
    return (
        per_agent.join(listed, "sales_agent", "left_anti")
        .withColumn("_fold", fold_key("sales_agent"))
        .join(near, "_fold", "left")
        .select("sales_agent", "deals", "won_deals", "near_match")
    )


def unmatched_product_spellings(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Product spellings on deals that are not catalogue names, with the product they map to."""
    per_spelling = (
        deals.where(F.col("product").isNotNull()).groupBy("product").agg(F.count("*").alias("deals"))
    )
    names = broadcast_if_small(products.select("product").distinct(), bounded_by=products)
    by_key = broadcast_if_small(
        products.groupBy(product_key("product").alias("_pkey")).agg(
            F.min("product").alias("matched_product")
        ),
        bounded_by=products,
    )
    return (
        per_spelling.join(names, "product", "left_anti")
        .withColumn("_pkey", product_key("product"))
        .join(by_key, "_pkey", "left")
        .select("product", "deals", "matched_product")
    )



def days_to_close_quantiles(
    deals: DataFrame, products: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per catalogue product: won deals, exact min and max, approximate median and p90 days.

    ``percentile_approx`` merges fixed-size sketches across partitions, so a
    product with most of the deals never gathers its rows in one task; the
    rank error is at most won_deals / ``accuracy``.
    """
    won = deals.where(
        is_won() & F.col("engage_date").isNotNull() & F.col("close_date").isNotNull()
    ).select(product_key("product").alias("product_key"), _days().alias("days"))
    return (
        won.join(_catalogue(products), "product_key")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("won_deals"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_p"),
        )
        .select(
            "product_name",
            "won_deals",
            "min_days",
            "max_days",
            F.col("_p")[0].cast("int").alias("p50_days"),
            F.col("_p")[1].cast("int").alias("p90_days"),
        )
    )



# Days after engagement at which the cohort funnel counts closed deals.
FUNNEL_DAYS = [30, 90, 180]


def engage_cohort_funnel(deals: DataFrame, days: list[int] = FUNNEL_DAYS) -> DataFrame:
    """Per engage month: deals, and how many were won or lost within each horizon.

    A deal counts at horizon d when its stage is exactly Won (or Lost) and it
    closed at most d days after engagement; one aggregation covers all horizons.
    """
    age = _days()
    aggs = [F.count("*").alias("deals")]
    for d in days:
        within = F.col("close_date").isNotNull() & (age <= d)
        aggs.append(F.count_if(is_won() & within).alias(f"won_{d}d"))
        aggs.append(F.count_if((F.col("deal_stage") == "Lost") & within).alias(f"lost_{d}d"))
    return (
        deals.where(F.col("engage_date").isNotNull())
        .groupBy(month_bucket("engage_date").alias("cohort"))
        .agg(*aggs)
    )



def agent_tenure_win_rate(deals: DataFrame) -> DataFrame:
    """Win rate by agent tenure: calendar months from an agent's first engaged deal.

    Deals are counted per agent and engage month in one pass.  An agent's
    first month is then the least of those few rows, and each row is one
    agent's share of its tenure month.
    """
    monthly = (
        deals.where(F.col("sales_agent").isNotNull() & F.col("engage_date").isNotNull())
        .groupBy("sales_agent", F.trunc("engage_date", "month").alias("month"))
        .agg(F.count_if(is_closed()).alias("closed"), F.count_if(is_won()).alias("wins"))
    )
    first_month = F.min("month").over(Window.partitionBy("sales_agent"))
    return (
        monthly.withColumn("tenure_month", F.months_between("month", first_month).cast("int"))
        .where("closed > 0")
        .groupBy("tenure_month")
        .agg(
            F.count("*").alias("agents"),
            F.sum("closed").cast("long").alias("closed"),
            F.sum("wins").cast("long").alias("wins"),
        )
        .withColumn("win_rate", round1(percent("wins", "closed")))
    )


_PKEY = "lower(replace({c}, ' ', ''))"

AGENT_WIN_RATE_SQL = """
SELECT sales_agent, count(*)::BIGINT AS closed,
       count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS wins,
       round_even(count(*) FILTER (WHERE deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS win_rate,
       coalesce(sum(close_value) FILTER (WHERE deal_stage = 'Won'), 0)::DECIMAL(28,2) AS won_value
FROM deals WHERE sales_agent IS NOT NULL AND deal_stage IN ('Won', 'Lost')
GROUP BY sales_agent
"""

MANAGER_SCORECARD_SQL = """
WITH m AS (
  SELECT t.manager, count(DISTINCT t.sales_agent) AS agents FROM sales_teams t GROUP BY 1),
j AS (
  SELECT t.manager, d.* FROM sales_teams t JOIN deals d ON d.sales_agent = t.sales_agent),
a AS (
  SELECT manager, count(*) AS deals,
         count(*) FILTER (WHERE deal_stage IN ('Won', 'Lost')) AS closed,
         count(*) FILTER (WHERE deal_stage = 'Won') AS wins,
         sum(close_value) FILTER (WHERE deal_stage = 'Won') AS won_value,
         avg(date_diff('day', engage_date, close_date)) FILTER (WHERE deal_stage = 'Won') AS avg_days
  FROM j GROUP BY 1)
SELECT m.manager, m.agents::BIGINT AS agents, coalesce(a.deals, 0)::BIGINT AS deals,
       coalesce(a.closed, 0)::BIGINT AS closed, coalesce(a.wins, 0)::BIGINT AS wins,
       CASE WHEN a.closed > 0 THEN round_even(a.wins::DOUBLE / a.closed * 1000, 0) / 10 END AS win_rate,
       coalesce(a.won_value, 0)::DECIMAL(28,2) AS won_value,
       round_even(a.avg_days * 10, 0) / 10 AS avg_days
FROM m LEFT JOIN a ON m.manager = a.manager
"""

REGION_MONTHLY_REVENUE_SQL = """
SELECT t.regional_office AS region, strftime(d.close_date, '%Y-%m') AS close_month,
       count(*)::BIGINT AS won_deals, sum(d.close_value)::DECIMAL(28,2) AS revenue
FROM deals d JOIN sales_teams t ON d.sales_agent = t.sales_agent
WHERE d.deal_stage = 'Won' AND d.close_date IS NOT NULL AND d.close_value IS NOT NULL
  AND t.regional_office IS NOT NULL
GROUP BY 1, 2
"""

REGION_MONTHLY_WIN_RATE_SQL = """
SELECT t.regional_office AS region, strftime(d.close_date, '%Y-%m') AS close_month,
       count(*)::BIGINT AS deals, count(*) FILTER (WHERE d.deal_stage = 'Won')::BIGINT AS wins,
       round_even(count(*) FILTER (WHERE d.deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS win_rate
FROM deals d JOIN sales_teams t ON d.sales_agent = t.sales_agent
WHERE d.deal_stage IN ('Won', 'Lost') AND d.close_date IS NOT NULL AND t.regional_office IS NOT NULL
GROUP BY 1, 2
"""

WON_REVENUE_BY_REGION_SQL = """
WITH r AS (
  SELECT t.regional_office AS region, sum(d.close_value)::DECIMAL(28,2) AS revenue
  FROM deals d JOIN sales_teams t ON d.sales_agent = t.sales_agent
  WHERE d.deal_stage = 'Won' AND d.close_value IS NOT NULL AND t.regional_office IS NOT NULL
  GROUP BY 1)
SELECT region, revenue,
       round_even(revenue::DOUBLE / sum(revenue::DOUBLE) OVER () * 1000, 0) / 10 AS share_pct
FROM r
"""

TOP_AGENTS_BY_REVENUE_SQL = """
WITH a AS (
  SELECT t.regional_office AS region, d.sales_agent,
         coalesce(sum(d.close_value), 0)::DECIMAL(28,2) AS won_value, count(*)::BIGINT AS wins
  FROM deals d JOIN sales_teams t ON d.sales_agent = t.sales_agent
  WHERE d.deal_stage = 'Won' AND t.regional_office IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY won_value DESC, sales_agent)::INTEGER AS rank
  FROM a)
SELECT region, rank, sales_agent, won_value, wins FROM r WHERE rank <= 5
"""

AGENT_MONTHLY_RANK_SQL = """
WITH a AS (
  SELECT strftime(close_date, '%Y-%m') AS close_month, sales_agent, count(*)::BIGINT AS wins,
         coalesce(sum(close_value), 0)::DECIMAL(28,2) AS won_value
  FROM deals WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND sales_agent IS NOT NULL
  GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY close_month ORDER BY won_value DESC)::INTEGER AS rank FROM a
"""

STAGE_VOLUME_BY_AGENT_SQL = """
WITH a AS (SELECT DISTINCT sales_agent FROM deals WHERE sales_agent IS NOT NULL),
s(stage_order, deal_stage) AS (VALUES (1,'Prospecting'),(2,'Engaging'),(3,'Won'),(4,'Lost'))
SELECT a.sales_agent, s.stage_order::INTEGER AS stage_order, s.deal_stage,
       (SELECT count(*) FROM deals d WHERE d.sales_agent = a.sales_agent
          AND d.deal_stage = s.deal_stage)::BIGINT AS deals
FROM a, s
"""

ENGAGE_COHORT_WIN_RATE_SQL = """
SELECT strftime(engage_date, '%Y-%m') AS cohort,
       count(*) FILTER (WHERE deal_stage IN ('Won','Lost'))::BIGINT AS closed,
       count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS wins,
       round_even(count(*) FILTER (WHERE deal_stage = 'Won')::DOUBLE
         / count(*) FILTER (WHERE deal_stage IN ('Won','Lost')) * 1000, 0) / 10 AS win_rate,
       round_even(avg(date_diff('day', engage_date, close_date))
         FILTER (WHERE deal_stage = 'Won') * 10, 0) / 10 AS avg_days
FROM deals WHERE engage_date IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE deal_stage IN ('Won','Lost')) > 0
"""

OPEN_DEAL_AGING_SQL = """
WITH o AS (
  SELECT engage_date, date_diff('day', engage_date, DATE '2026-01-01') AS age
  FROM deals WHERE deal_stage = 'Engaging' AND engage_date IS NOT NULL),
b AS (
  SELECT *, CASE WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                 WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS bucket,
            CASE WHEN age < 0 THEN 0 WHEN age <= 30 THEN 1 WHEN age <= 90 THEN 2
                 WHEN age <= 180 THEN 3 WHEN age <= 365 THEN 4 ELSE 5 END AS bucket_order
  FROM o)
SELECT bucket, bucket_order::INTEGER AS bucket_order, count(*)::BIGINT AS deals,
       round_even(avg(age) * 10, 0) / 10 AS avg_age_days, min(engage_date) AS oldest_engage_date
FROM b GROUP BY 1, 2
"""

OPEN_DEAL_VALUE_SQL = f"""
SELECT t.regional_office AS region, p.series, count(*)::BIGINT AS open_deals,
       sum(p.sales_price)::DECIMAL(28,2) AS list_value
FROM deals d JOIN sales_teams t ON d.sales_agent = t.sales_agent
JOIN products p ON {_PKEY.format(c='d.product')} = {_PKEY.format(c='p.product')}
WHERE d.deal_stage = 'Engaging' AND t.regional_office IS NOT NULL AND p.series IS NOT NULL
GROUP BY 1, 2
"""

PRICE_REALIZATION_SQL = f"""
SELECT p.product AS product_name, count(*)::BIGINT AS won_deals, p.sales_price AS list_price,
       sum(d.close_value)::DOUBLE / count(*) AS avg_close_value,
       round_even(sum(d.close_value)::DOUBLE / count(*) / p.sales_price::DOUBLE * 1000, 0) / 10
         AS realization_pct
FROM deals d JOIN products p ON {_PKEY.format(c='d.product')} = {_PKEY.format(c='p.product')}
WHERE d.deal_stage = 'Won' AND d.close_value IS NOT NULL
GROUP BY p.product, p.sales_price
"""

PRICE_CYCLE_CORRELATION_SQL = f"""
WITH m AS (
  SELECT p.product, p.sales_price::DOUBLE AS x, avg(date_diff('day', d.engage_date, d.close_date)) AS y
  FROM deals d JOIN products p ON {_PKEY.format(c='d.product')} = {_PKEY.format(c='p.product')}
  WHERE d.deal_stage = 'Won' AND d.engage_date IS NOT NULL AND d.close_date IS NOT NULL
  GROUP BY 1, 2)
SELECT count(*)::BIGINT AS products,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM m
"""

PRODUCT_MONTHLY_VOLUME_SQL = f"""
SELECT p.product AS product_name, strftime(d.engage_date, '%Y-%m') AS engage_month,
       count(*)::BIGINT AS deals, count(*) FILTER (WHERE d.deal_stage = 'Won')::BIGINT AS won,
       count(*) FILTER (WHERE d.deal_stage = 'Lost')::BIGINT AS lost
FROM deals d JOIN products p ON {_PKEY.format(c='d.product')} = {_PKEY.format(c='p.product')}
WHERE d.engage_date IS NOT NULL
GROUP BY 1, 2
"""

SERIES_WIN_RATE_SQL = f"""
SELECT p.series, count(*)::BIGINT AS closed,
       count(*) FILTER (WHERE d.deal_stage = 'Won')::BIGINT AS wins,
       round_even(count(*) FILTER (WHERE d.deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS win_rate
FROM deals d JOIN products p ON {_PKEY.format(c='d.product')} = {_PKEY.format(c='p.product')}
WHERE d.deal_stage IN ('Won', 'Lost') AND p.series IS NOT NULL
GROUP BY 1
"""

UNKNOWN_AGENTS_SQL = """
WITH a AS (
  SELECT sales_agent, count(*)::BIGINT AS deals,
         count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS won_deals
  FROM deals WHERE sales_agent IS NOT NULL
    AND sales_agent NOT IN (SELECT sales_agent FROM sales_teams)
  GROUP BY 1)
SELECT a.*, (SELECT min(t.sales_agent) FROM sales_teams t
             WHERE lower(trim(t.sales_agent)) = lower(trim(a.sales_agent))) AS near_match
FROM a
"""

UNMATCHED_PRODUCT_SPELLINGS_SQL = f"""
SELECT d.product, count(*)::BIGINT AS deals,
       (SELECT min(p.product) FROM products p
        WHERE {_PKEY.format(c='p.product')} = {_PKEY.format(c='d.product')}) AS matched_product
FROM deals d
WHERE d.product IS NOT NULL AND d.product NOT IN (SELECT product FROM products)
GROUP BY d.product
"""

ENGAGE_COHORT_FUNNEL_SQL = """
SELECT strftime(engage_date, '%Y-%m') AS cohort, count(*)::BIGINT AS deals,
""" + ",\n".join(
    f"""  count(*) FILTER (WHERE deal_stage = 'Won' AND close_date IS NOT NULL
      AND date_diff('day', engage_date, close_date) <= {d})::BIGINT AS won_{d}d,
  count(*) FILTER (WHERE deal_stage = 'Lost' AND close_date IS NOT NULL
      AND date_diff('day', engage_date, close_date) <= {d})::BIGINT AS lost_{d}d"""
    for d in FUNNEL_DAYS
) + """
FROM deals WHERE engage_date IS NOT NULL GROUP BY 1
"""

AGENT_TENURE_WIN_RATE_SQL = """
WITH e AS (SELECT * FROM deals WHERE sales_agent IS NOT NULL AND engage_date IS NOT NULL),
f AS (SELECT sales_agent, date_trunc('month', min(engage_date)) AS first_month FROM e GROUP BY 1)
SELECT date_diff('month', f.first_month, date_trunc('month', e.engage_date))::INTEGER AS tenure_month,
       count(DISTINCT e.sales_agent)::BIGINT AS agents, count(*)::BIGINT AS closed,
       count(*) FILTER (WHERE e.deal_stage = 'Won')::BIGINT AS wins,
       round_even(count(*) FILTER (WHERE e.deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS win_rate
FROM e JOIN f ON e.sales_agent = f.sales_agent
WHERE e.deal_stage IN ('Won', 'Lost')
GROUP BY 1
"""
