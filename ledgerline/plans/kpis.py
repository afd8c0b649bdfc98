"""Dashboard KPIs over the deal export.

Every KPI is written against *deal facts*: one row per group of deals with
additive measures (``rows``, ``valued_rows``, ``value_sum``, ``timed_rows``,
``days_sum``).  :func:`deal_facts` makes one fact per deal with a projection
(no shuffle), so a single KPI reads only the columns it needs;
:func:`summarize_deals` pre-aggregates the export once into a compact summary
keyed by stage, close month, agent and product key, from which the dashboard
refresh derives all KPIs with one scan of the deals.

Stage tests are exact: a won deal has ``deal_stage`` exactly ``Won``, a closed
deal ``Won`` or ``Lost``; other spellings count only in the totals.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import days_between, month_bucket, percent, product_key, round1
from ledgerline.operators.lookups import broadcast_if_small, reindex_domain
from ledgerline.schemas import LOST, STAGES, WON
from ledgerline.session import checkpoint_root
from ledgerline.sources.sinks import write_table

FACT_DIMS = ["deal_stage", "close_month", "sales_agent", "product_key"]


def is_won(stage: Column | str = "deal_stage") -> Column:
    """Exactly ``Won``; null for a null stage, which filters, counts and ``when`` treat as false.

    Kept as a plain comparison so Parquet scans receive it as a pushed filter.
    """
    c = F.col(stage) if isinstance(stage, str) else stage
    return c == F.lit(WON)


def is_closed(stage: Column | str = "deal_stage") -> Column:
    """Exactly ``Won`` or ``Lost``; null for a null stage, as :func:`is_won`."""
    c = F.col(stage) if isinstance(stage, str) else stage
    return c.isin(WON, LOST)


def deal_facts(deals: DataFrame) -> DataFrame:
    """One fact row per deal row; a pure projection."""
    days = days_between("engage_date", "close_date")
    return deals.select(
        "deal_stage",
        month_bucket("close_date").alias("close_month"),
        "sales_agent",
        product_key("product").alias("product_key"),
        F.lit(1).cast("long").alias("rows"),
        F.col("close_value").isNotNull().cast("long").alias("valued_rows"),
        F.col("close_value").alias("value_sum"),
        days.isNotNull().cast("long").alias("timed_rows"),
        days.cast("long").alias("days_sum"),
    )


# Grouping sets of the dashboard summary, by position: the KPIs each read one.
SUMMARY_SETS = [
    ["deal_stage"],
    ["deal_stage", "close_month"],
    ["deal_stage", "sales_agent"],
    ["deal_stage", "product_key"],
]
STAGE_SET, MONTH_SET, AGENT_SET, PRODUCT_SET = range(len(SUMMARY_SETS))


def summarize_deals(deals: DataFrame) -> DataFrame:
    """Pre-aggregate the export once into the grouping sets the KPIs need.

    One scan feeds four grouping sets (stage; stage and close month; stage and
    agent; stage and product key), tagged by ``summary_set``.  Its size is the
    sum of those small domains, not the number of deals, and every measure is
    additive, so each KPI reads its set exactly as it would read raw facts.
    """
    facts = deal_facts(deals)
    gid = F.grouping_id(*FACT_DIMS)
    ids = {}
    for i, dims in enumerate(SUMMARY_SETS):
        # grouping_id sets bit (n-1-k) for every FACT_DIMS column k not in the set.
        ids[sum(1 << (len(FACT_DIMS) - 1 - k) for k, d in enumerate(FACT_DIMS) if d not in dims)] = i
    tag = None
    for value, i in ids.items():
        tag = F.when(gid == value, F.lit(i)) if tag is None else tag.when(gid == value, F.lit(i))
    return facts.groupingSets(
        [[F.col(d) for d in dims] for dims in SUMMARY_SETS], *FACT_DIMS
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum("valued_rows").alias("valued_rows"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("timed_rows").alias("timed_rows"),
        F.sum("days_sum").alias("days_sum"),
        tag.alias("summary_set"),
    )


def summary_part(summary: DataFrame, which: int) -> DataFrame:
    """The rows of one grouping set of :func:`summarize_deals`."""
    return summary.where(F.col("summary_set") == which)


def _money(c: Column) -> Column:
    return c.cast("decimal(28,2)")


def stage_volume(facts: DataFrame) -> DataFrame:
    """Deals per stage, always the four stages in dashboard order."""
    counts = (
        facts.where(F.col("deal_stage").isin(*STAGES))
        .groupBy("deal_stage")
        .agg(F.sum("rows").cast("long").alias("deals"))
    )
    return reindex_domain(counts, "deal_stage", STAGES, "stage_order", {"deals": 0}).orderBy(
        "stage_order"
    )


def monthly_win_rate(facts: DataFrame) -> DataFrame:
    """Won over closed deals per close month, with the mean of the monthly rates."""
    monthly = (
        facts.where(is_closed() & F.col("close_month").isNotNull())
        .groupBy("close_month")
        .agg(
            F.sum("rows").cast("long").alias("deals"),
            F.sum(F.when(is_won(), F.col("rows")).otherwise(0)).cast("long").alias("wins"),
        )
        .withColumn("win_rate", round1(percent("wins", "deals")))
    )
    # The average is taken over rates already rounded to one decimal; summing
    # them as decimals keeps it independent of row order.
    everything = Window.partitionBy()
    avg_rate = F.sum(F.col("win_rate").cast("decimal(12,1)")).over(everything).cast(
        "double"
    ) / F.count("*").over(everything)
    return monthly.withColumn("avg_win_rate", avg_rate).orderBy("close_month")


def won_by_region(facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Won deals per regional office of the selling agent, with each office's share.

    Wins are first counted per agent, so the join and the regional totals
    handle one row per agent however many deals an agent holds.
    """
    per_agent = (
        facts.where(is_won())
        .groupBy("sales_agent")
        .agg(F.sum("rows").alias("wins"))
    )
    offices = broadcast_if_small(
        teams.where(F.col("regional_office").isNotNull()).select("sales_agent", "regional_office")
    )
    regional = (
        per_agent.join(offices, "sales_agent")
        .groupBy(F.col("regional_office").alias("region"))
        .agg(F.sum("wins").cast("long").alias("deals"))
    )
    total = F.sum("deals").over(Window.partitionBy())
    return regional.withColumn("share_pct", round1(percent(F.col("deals"), total))).orderBy(
        "deals", "region"
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Exact sum of won deal values per close month; months without a valued win are absent."""
    return (
        facts.where(is_won() & F.col("close_month").isNotNull())
        .groupBy("close_month")
        .agg(F.sum("valued_rows").alias("_valued"), F.sum("value_sum").alias("_value"))
        .where(F.col("_valued") > 0)
        .select("close_month", _money(F.col("_value")).alias("close_value"))
        .orderBy("close_month")
    )


def days_to_close(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Mean days from engagement to close of won deals per catalogue product.

    Deals are summed per product key before meeting the catalogue, so the join
    sees one row per spelling key.
    """
    per_key = (
        facts.where(is_won() & (F.col("timed_rows") > 0))
        .groupBy("product_key")
        .agg(F.sum("days_sum").alias("days_sum"), F.sum("timed_rows").alias("timed_rows"))
    )
    catalogue = products.select(
        product_key("product").alias("product_key"), F.col("product").alias("product_name")
    )
    return (
        per_key.join(catalogue, "product_key")
        .groupBy("product_name")
        .agg(F.sum("days_sum").alias("_days"), F.sum("timed_rows").alias("_n"))
        .select(
            "product_name",
            round1(F.col("_days").cast("double") / F.col("_n").cast("double")).alias("avg_days"),
        )
        .orderBy("avg_days", "product_name")
    )


def deal_totals(facts: DataFrame) -> DataFrame:
    """All deal rows and the won ones, in one row."""
    return facts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_deals"),
        F.coalesce(F.sum(F.when(is_won(), F.col("rows")).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("won_deals"),
    )


def chart_labels(
    days: DataFrame, win_rate: DataFrame, revenue: DataFrame, stages: DataFrame
) -> DataFrame:
    """The dashboard's text labels, one row per (metric, item)."""
    day_labels = days.select(
        F.lit("days_to_close").alias("metric"),
        F.col("product_name").alias("item"),
        F.concat(F.rint("avg_days").cast("long").cast("string"), F.lit(" days")).alias("text"),
    )
    avg_label = win_rate.agg(F.max("avg_win_rate").alias("avg")).where(
        F.col("avg").isNotNull()
    ).select(
        F.lit("avg_win_rate").alias("metric"),
        F.lit("").alias("item"),
        F.concat(F.lit("Avg "), F.format_number("avg", 1), F.lit("%")).alias("text"),
    )
    revenue_labels = revenue.select(
        F.lit("monthly_revenue").alias("metric"),
        F.col("close_month").alias("item"),
        F.concat(F.lit("$"), F.format_number(F.bround("close_value", 0), 0)).alias("text"),
    )
    stage_labels = stages.select(
        F.lit("stage_volume").alias("metric"),
        F.col("deal_stage").alias("item"),
        F.format_number("deals", 0).alias("text"),
    )
    return day_labels.unionByName(avg_label).unionByName(revenue_labels).unionByName(stage_labels)


def summary_labels(deals: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`chart_labels` from one scan of the deals; their small summary is checkpointed."""
    checkpoint_root(deals.sparkSession)
    summary = summarize_deals(deals).checkpoint()
    months = summary_part(summary, MONTH_SET)
    return chart_labels(
        days_to_close(summary_part(summary, PRODUCT_SET), products),
        monthly_win_rate(months),
        monthly_revenue(months),
        stage_volume(summary_part(summary, STAGE_SET)),
    )


def published_metrics(
    stages: DataFrame,
    win_rate: DataFrame,
    regions: DataFrame,
    revenue: DataFrame,
    days: DataFrame,
    totals: DataFrame,
) -> DataFrame:
    """All KPI headline numbers as one long table of (metric, label, value)."""

    def long(df: DataFrame, metric: str, label: str, value: str) -> DataFrame:
        return df.select(
            F.lit(metric).alias("metric"),
            F.col(label).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    total_rows = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("total_deals").alias("metric"),
                    F.lit("").alias("label"),
                    F.col("total_deals").cast("double").alias("value"),
                ),
                F.struct(
                    F.lit("won_deals").alias("metric"),
                    F.lit("").alias("label"),
                    F.col("won_deals").cast("double").alias("value"),
                ),
            )
        )
    )
    return (
        long(stages, "stage_volume", "deal_stage", "deals")
        .unionByName(long(win_rate, "monthly_win_rate", "close_month", "win_rate"))
        .unionByName(long(regions, "won_by_region", "region", "deals"))
        .unionByName(long(revenue, "monthly_revenue", "close_month", "close_value"))
        .unionByName(long(days, "days_to_close", "product_name", "avg_days"))
        .unionByName(total_rows)
    )


def refresh_dashboard(
    deals: DataFrame, teams: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Compute the five KPIs and the totals from one snapshot and publish them together.

    The deals are scanned once into the grouping-sets summary, which is
    checkpointed to the shared checkpoint folder with the two lookups: every
    KPI reads that same snapshot, and a lost executor does not force a re-read
    of an export that may have moved on.
    Each KPI is written as its own table (replacing the previous run), then
    the long table of all headline numbers is written from those tables.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        summary, team_rows, catalogue = pool.map(
            lambda df: df.checkpoint(),
            [
                summarize_deals(deals),
                teams.select("sales_agent", "regional_office"),
                products.select("product"),
            ],
        )
    kpis = {
        "stage_volume": stage_volume(summary_part(summary, STAGE_SET)),
        "monthly_win_rate": monthly_win_rate(summary_part(summary, MONTH_SET)),
        "won_by_region": won_by_region(summary_part(summary, AGENT_SET), team_rows),
        "monthly_revenue": monthly_revenue(summary_part(summary, MONTH_SET)),
        "days_to_close": days_to_close(summary_part(summary, PRODUCT_SET), catalogue),
        "deal_totals": deal_totals(summary_part(summary, STAGE_SET)),
    }
    # The tables are independent, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(kpis)) as pool:
        list(
            pool.map(
                lambda item: write_table(item[1], f"{out_dir}/{item[0]}"),
                kpis.items(),
            )
        )
    spark = deals.sparkSession
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in kpis}
    metrics = published_metrics(
        written["stage_volume"],
        written["monthly_win_rate"],
        written["won_by_region"],
        written["monthly_revenue"],
        written["days_to_close"],
        written["deal_totals"],
    )
    write_table(metrics, f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def run_dashboard_refresh(spark, folder: str, out_dir: str) -> DataFrame:
    """Read the deal export and its two lookups from ``folder`` with their declared
    types, and publish the dashboard under ``out_dir``."""
    from ledgerline.sources.tables import read_table

    return refresh_dashboard(
        read_table(spark, folder, "deals"),
        read_table(spark, folder, "sales_teams"),
        read_table(spark, folder, "products"),
        out_dir,
    )


def _month_start(month: Column) -> Column:
    return F.to_date(F.concat(month, F.lit("-01")))


def revenue_month_over_month(revenue: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with the change in percent.

    The previous month is found by joining the (small) monthly table to itself
    shifted by one calendar month, so a month after a gap has no previous value.
    """
    current = revenue.select("close_month", F.col("close_value").alias("revenue"))
    previous = revenue.select(
        month_bucket(F.add_months(_month_start(F.col("close_month")), 1)).alias("close_month"),
        F.col("close_value").alias("prev_revenue"),
    )
    change = F.when(
        F.col("prev_revenue") != 0,
        round1(
            (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double"))
            / F.col("prev_revenue").cast("double")
            * 100
        ),
    )
    return current.join(previous, "close_month", "left").select(
        "close_month", "revenue", "prev_revenue", change.alias("change_pct")
    )


def revenue_running_total(revenue: DataFrame) -> DataFrame:
    """Cumulative revenue by close month, overall and within each calendar year.

    The windows run over the monthly table, one row per month, never over deals.
    """
    upto = Window.orderBy("close_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_year = (
        Window.partitionBy(F.substring("close_month", 1, 4))
        .orderBy("close_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    value = F.col("close_value")
    return revenue.select(
        "close_month",
        value.alias("revenue"),
        F.sum(value).over(upto).cast("decimal(38,2)").alias("running_total"),
        F.sum(value).over(in_year).cast("decimal(38,2)").alias("year_to_date"),
    )


# Reference SQL (DuckDB dialect) stating what each KPI returns, over views
# named after the tables.  Tests compare the Spark jobs with these.
STAGE_VOLUME_SQL = """
WITH stages(stage_order, deal_stage) AS (
  VALUES (1, 'Prospecting'), (2, 'Engaging'), (3, 'Won'), (4, 'Lost'))
SELECT s.stage_order::INTEGER AS stage_order, s.deal_stage,
       (SELECT count(*) FROM deals d WHERE d.deal_stage = s.deal_stage)::BIGINT AS deals
FROM stages s ORDER BY stage_order
"""

MONTHLY_WIN_RATE_SQL = """
WITH m AS (
  SELECT strftime(close_date, '%Y-%m') AS close_month, count(*)::BIGINT AS deals,
         count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS wins
  FROM deals WHERE deal_stage IN ('Won', 'Lost') AND close_date IS NOT NULL
  GROUP BY 1),
r AS (SELECT *, round_even(wins::DOUBLE / deals * 100 * 10, 0) / 10 AS win_rate FROM m)
SELECT close_month, deals, wins, win_rate, avg(win_rate) OVER () AS avg_win_rate
FROM r ORDER BY close_month
"""

WON_BY_REGION_SQL = """
WITH c AS (
  SELECT t.regional_office AS region, count(*)::BIGINT AS deals
  FROM deals d JOIN sales_teams t ON d.sales_agent = t.sales_agent
  WHERE d.deal_stage = 'Won' AND t.regional_office IS NOT NULL GROUP BY 1)
SELECT region, deals,
       round_even(deals::DOUBLE / sum(deals) OVER () * 100 * 10, 0) / 10 AS share_pct
FROM c ORDER BY deals, region
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(close_date, '%Y-%m') AS close_month,
       sum(close_value)::DECIMAL(28,2) AS close_value
FROM deals
WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

DAYS_TO_CLOSE_SQL = """
SELECT p.product AS product_name,
       round_even(avg(date_diff('day', d.engage_date, d.close_date)) * 10, 0) / 10 AS avg_days
FROM deals d JOIN products p
  ON lower(replace(d.product, ' ', '')) = lower(replace(p.product, ' ', ''))
WHERE d.deal_stage = 'Won' AND d.engage_date IS NOT NULL AND d.close_date IS NOT NULL
GROUP BY 1 ORDER BY avg_days, product_name
"""

DEAL_TOTALS_SQL = """
SELECT count(*)::BIGINT AS total_deals,
       count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS won_deals
FROM deals
"""

REVENUE_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT strftime(close_date, '%Y-%m') AS close_month, sum(close_value)::DECIMAL(28,2) AS revenue
  FROM deals
  WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL
  GROUP BY 1)
SELECT m.close_month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN
         round_even((m.revenue::DOUBLE - p.revenue::DOUBLE) / p.revenue::DOUBLE * 1000, 0) / 10 END
         AS change_pct
FROM m LEFT JOIN m p
  ON p.close_month = strftime(CAST(m.close_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

REVENUE_RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT strftime(close_date, '%Y-%m') AS close_month, sum(close_value)::DECIMAL(28,2) AS revenue
  FROM deals
  WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL
  GROUP BY 1)
SELECT close_month, revenue,
       sum(revenue) OVER (ORDER BY close_month)::DECIMAL(38,2) AS running_total,
       sum(revenue) OVER (PARTITION BY substr(close_month, 1, 4) ORDER BY close_month)::DECIMAL(38,2)
         AS year_to_date
FROM m
"""
