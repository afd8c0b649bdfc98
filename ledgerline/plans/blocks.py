"""Building blocks of the dashboard and triage jobs, each as a job over the real tables.

Each function takes a session and the table folder and applies one step —
a projection, filter, lookup join, aggregate, window, sort or column
function — the way the larger jobs use it, so each step can be run and
inspected on its own.  Sorted results carry a ``position`` column, computed
over the already aggregated rows, so their order survives any later shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    days_between,
    month_bucket,
    percent,
    product_key,
    round1,
    to_flag,
    to_int_prefix,
)
from ledgerline.functions.json import fields_of, profile_json, with_contract_check
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans import intake, kpis, replies, scoring
from ledgerline.schemas import STAGES
from ledgerline.sources.tables import read_table


def _deals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deals")


def _with_position(df: DataFrame, *order) -> DataFrame:
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue projected to its canonical name, series and list price."""
    return read_table(spark, folder, "products").select(
        F.col("product").alias("product_name"), "series", F.col("sales_price").alias("list_price")
    )


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every deal with days in the pipeline and close month appended."""
    return _deals(spark, folder).withColumns(
        {
            "days_to_close": days_between("engage_date", "close_date"),
            "close_month": month_bucket("close_date"),
        }
    )


def filter_won(spark: SparkSession, folder: str) -> DataFrame:
    """Deals whose stage is exactly Won."""
    return _deals(spark, folder).where(kpis.is_won())


def filter_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Deals whose stage is exactly Won or Lost."""
    return _deals(spark, folder).where(kpis.is_closed())


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals with both a close month and a value, as revenue sums them."""
    return (
        _deals(spark, folder)
        .where(kpis.is_won())
        .withColumn("close_month", month_bucket("close_date"))
        .dropna(subset=["close_month", "close_value"])
    )


def fill_missing_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts aligned to the four stages, absent ones filled with 0 as bigint."""
    return kpis.stage_volume(kpis.deal_facts(_deals(spark, folder)))


def join_lookup_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every deal with its agent's regional office; unknown agents keep a null office."""
    teams = broadcast_if_small(read_table(spark, folder, "sales_teams").select("sales_agent", "regional_office"))
    return _deals(spark, folder).join(teams, "sales_agent", "left")


def join_normalized_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every deal with its product series, matched on the spelling key."""
    series = broadcast_if_small(
        read_table(spark, folder, "products").select(product_key("product").alias("_pkey"), "series")
    )
    return (
        _deals(spark, folder)
        .withColumn("_pkey", product_key("product"))
        .join(series, "_pkey", "left")
        .drop("_pkey")
    )


def join_canonical_name(spark: SparkSession, folder: str) -> DataFrame:
    """Won deals with the catalogue's spelling of their product; unmatched deals dropped."""
    names = broadcast_if_small(
        read_table(spark, folder, "products").select(
            product_key("product").alias("_pkey"), F.col("product").alias("product_name")
        )
    )
    return (
        _deals(spark, folder)
        .where(kpis.is_won())
        .withColumn("_pkey", product_key("product"))
        .join(names, "_pkey")
        .drop("_pkey")
    )


def agg_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-null deal stage, as written."""
    return (
        _deals(spark, folder)
        .where(F.col("deal_stage").isNotNull())
        .groupBy("deal_stage")
        .agg(F.count("*").alias("deals"))
    )


def agg_conditional_count(spark: SparkSession, folder: str) -> DataFrame:
    """Closed deals and wins per close month, counted in one aggregation."""
    return kpis.monthly_win_rate(kpis.deal_facts(_deals(spark, folder))).select(
        "close_month", "deals", "wins"
    )


def agg_mean_of_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The unweighted mean of the rounded monthly win rates, in one row."""
    monthly = kpis.monthly_win_rate(kpis.deal_facts(_deals(spark, folder)))
    return monthly.agg(
        (F.sum(F.col("win_rate").cast("decimal(12,1)")).cast("double") / F.count("*")).alias(
            "avg_win_rate"
        )
    )


def window_share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each office's share of the won deals that have an office."""
    return kpis.won_by_region(
        kpis.deal_facts(_deals(spark, folder)), read_table(spark, folder, "sales_teams")
    )


def sort_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue in chronological order, with its position."""
    return _with_position(kpis.monthly_revenue(kpis.deal_facts(_deals(spark, folder))), "close_month")


def sort_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Products by mean days to close, ties by name, with their position."""
    days = kpis.days_to_close(kpis.deal_facts(_deals(spark, folder)), read_table(spark, folder, "products"))
    return _with_position(days, "avg_days", "product_name")


def sort_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Stage counts in stage order, with their position."""
    counts = kpis.stage_volume(kpis.deal_facts(_deals(spark, folder)))
    stage_pos = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("deal_stage"))
    return _with_position(counts, stage_pos)


def union_intake_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The poll and all other feeds merged into one cleaning step, duplicates kept."""
    raw = read_table(spark, folder, "intake_raw")
    polled = F.coalesce(F.col("feed") == intake.FEED_POLL, F.lit(False))
    return intake.clean_intake(raw.where(polled).unionByName(raw.where(~polled), allowMissingColumns=True))


def fn_normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct deal product spelling with its join key."""
    return (
        _deals(spark, folder)
        .select("product")
        .distinct()
        .select("product", product_key("product").alias("product_key"))
    )


def fn_days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from engagement to close of every deal, negatives kept."""
    return _deals(spark, folder).select(
        "opportunity_id", days_between("engage_date", "close_date").alias("days_to_close")
    )


def fn_month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The close month of every deal as yyyy-MM."""
    return _deals(spark, folder).select("opportunity_id", month_bucket("close_date").alias("close_month"))


def fn_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Win percentage per agent, unrounded, dividing before multiplying."""
    return (
        _deals(spark, folder)
        .where(kpis.is_closed() & F.col("sales_agent").isNotNull())
        .groupBy("sales_agent")
        .agg(F.count_if(kpis.is_won()).alias("wins"), F.count("*").alias("closed"))
        .withColumn("win_pct", percent("wins", "closed"))
    )


def fn_round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """The same percentages rounded to one decimal, ties to even."""
    return fn_percent(spark, folder).withColumn("win_rate", round1("win_pct"))


def fn_format_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's text labels."""
    return kpis.summary_labels(_deals(spark, folder), read_table(spark, folder, "products"))


def fn_coerce_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flag text with its parsed and its truthy boolean."""
    raw = read_table(spark, folder, "intake_raw")
    texts = (
        raw.select(F.col("has_children").alias("text"))
        .unionByName(raw.select(F.col("owns_property").alias("text")))
        .unionByName(raw.select(F.col("has_business").alias("text")))
        .distinct()
    )
    return texts.select("text", to_flag("text").alias("parsed"), to_flag("text", "truthy").alias("truthy"))


def fn_parse_int_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct age text with the integer read from its start."""
    return (
        read_table(spark, folder, "intake_raw")
        .select("age")
        .distinct()
        .select(F.col("age").alias("text"), to_int_prefix("age").alias("age"))
    )


def fn_row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned delivery serialised as compact JSON, nulls kept."""
    return intake.clean_intake(read_table(spark, folder, "intake_raw")).select(
        "row_number", profile_json().alias("profile_json")
    )


def fn_build_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """System and user messages for every profile version."""
    return intake.prompts(intake.profile_versions_json(read_table(spark, folder, "intake_raw")))


def fn_parse_result(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply parsed into the four typed fields; null unless it meets the reply contract."""
    checked = with_contract_check(replies.distinct_replies(read_table(spark, folder, "model_replies")), "raw_response")
    return checked.select("reply_id", F.when(F.size("errors") == 0, fields_of("_reply")).alias("result"))


def model_batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """One reply per profile version from the offline scorer, in Arrow batches."""
    prompts = intake.prompts(intake.profile_versions_json(read_table(spark, folder, "intake_raw")))
    return scoring.score_prompts(prompts, scoring.offline_scorer, 1)


def triage_urgency(spark: SparkSession, folder: str) -> DataFrame:
    """The rule urgency of every profile version."""
    return intake.triage_batch(read_table(spark, folder, "intake_raw")).select(
        *intake.VERSION_KEY, "urgency_flag"
    )


def triage_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The rule instruments of every profile version."""
    return intake.triage_batch(read_table(spark, folder, "intake_raw")).select(
        *intake.VERSION_KEY, "recommended_instruments"
    )


def triage_rationale(spark: SparkSession, folder: str) -> DataFrame:
    """The rule rationale of every profile version."""
    return intake.triage_batch(read_table(spark, folder, "intake_raw")).select(
        *intake.VERSION_KEY, "rationale"
    )


# Reference SQL (DuckDB dialect) of the building blocks whose result SQL states plainly.
PROJECT_RENAME_SQL = """
SELECT product AS product_name, series, sales_price AS list_price FROM products
"""

DERIVE_COLUMNS_SQL = """
SELECT *, date_diff('day', engage_date, close_date)::INTEGER AS days_to_close,
       strftime(close_date, '%Y-%m') AS close_month
FROM deals
"""

FILTER_WON_SQL = "SELECT * FROM deals WHERE deal_stage = 'Won'"

FILTER_CLOSED_SQL = "SELECT * FROM deals WHERE deal_stage IN ('Won', 'Lost')"

DROP_MISSING_SQL = """
SELECT *, strftime(close_date, '%Y-%m') AS close_month FROM deals
WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL
"""

JOIN_LOOKUP_LEFT_SQL = """
SELECT d.sales_agent, d.opportunity_id, d.product, d.account, d.deal_stage, d.engage_date,
       d.close_date, d.close_value, t.regional_office
FROM deals d LEFT JOIN sales_teams t ON d.sales_agent = t.sales_agent
"""

JOIN_NORMALIZED_KEY_SQL = """
SELECT d.*, p.series
FROM deals d LEFT JOIN products p
  ON lower(replace(d.product, ' ', '')) = lower(replace(p.product, ' ', ''))
"""

JOIN_CANONICAL_NAME_SQL = """
SELECT d.*, p.product AS product_name
FROM deals d JOIN products p
  ON lower(replace(d.product, ' ', '')) = lower(replace(p.product, ' ', ''))
WHERE d.deal_stage = 'Won'
"""

AGG_VALUE_COUNTS_SQL = """
SELECT deal_stage, count(*)::BIGINT AS deals FROM deals WHERE deal_stage IS NOT NULL GROUP BY 1
"""

AGG_CONDITIONAL_COUNT_SQL = """
SELECT strftime(close_date, '%Y-%m') AS close_month, count(*)::BIGINT AS deals,
       count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS wins
FROM deals WHERE deal_stage IN ('Won', 'Lost') AND close_date IS NOT NULL GROUP BY 1
"""

AGG_MEAN_OF_RATES_SQL = """
WITH m AS (
  SELECT round_even(count(*) FILTER (WHERE deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS r
  FROM deals WHERE deal_stage IN ('Won', 'Lost') AND close_date IS NOT NULL
  GROUP BY strftime(close_date, '%Y-%m'))
SELECT avg(r) AS avg_win_rate FROM m
"""

SORT_BY_MONTH_SQL = """
SELECT strftime(close_date, '%Y-%m') AS close_month, sum(close_value)::DECIMAL(28,2) AS close_value,
       row_number() OVER (ORDER BY strftime(close_date, '%Y-%m'))::INTEGER AS position
FROM deals WHERE deal_stage = 'Won' AND close_date IS NOT NULL AND close_value IS NOT NULL
GROUP BY 1
"""

FN_NORMALIZE_KEY_SQL = """
SELECT product, lower(replace(product, ' ', '')) AS product_key FROM (SELECT DISTINCT product FROM deals)
"""

FN_DAYS_BETWEEN_SQL = """
SELECT opportunity_id, date_diff('day', engage_date, close_date)::INTEGER AS days_to_close FROM deals
"""

FN_MONTH_BUCKET_SQL = """
SELECT opportunity_id, strftime(close_date, '%Y-%m') AS close_month FROM deals
"""

FN_ROUND_HALF_EVEN_SQL = """
SELECT sales_agent, count(*) FILTER (WHERE deal_stage = 'Won')::BIGINT AS wins, count(*)::BIGINT AS closed,
       count(*) FILTER (WHERE deal_stage = 'Won')::DOUBLE / count(*) * 100 AS win_pct,
       round_even(count(*) FILTER (WHERE deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS win_rate
FROM deals WHERE deal_stage IN ('Won', 'Lost') AND sales_agent IS NOT NULL GROUP BY 1
"""
