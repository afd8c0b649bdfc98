"""Deal-export hygiene: enrichment, de-duplication, validation and the quality report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import days_between, fold_key, month_bucket, percent, product_key, round1
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.schemas import DEALS, STAGES, WON
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import table_path

DEAL_COLUMNS = [f.name for f in DEALS.fields]

# Rule codes of the validation, in reporting order.
ISSUE_CODES = [
    "stage_unknown",
    "agent_unknown",
    "product_unknown",
    "engage_missing",
    "close_missing",
    "close_before_engage",
    "value_missing",
]
DUPLICATE_CODE = "duplicate_row"


def enrich_deals(deals: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """Add regional office, product series, days to close and close month to every deal.

    Both lookups are left joins: a deal without a match keeps one row with
    nulls; a deal matching two team rows appears twice.  Agents match exactly,
    products by :func:`product_key`.
    """
    offices = broadcast_if_small(teams.select("sales_agent", "regional_office"))
    series = broadcast_if_small(
        products.select(product_key("product").alias("_pkey"), "series")
    )
    return (
        deals.join(offices, "sales_agent", "left")
        .withColumn("_pkey", product_key("product"))
        .join(series, "_pkey", "left")
        .select(
            *DEAL_COLUMNS,
            "regional_office",
            "series",
            days_between("engage_date", "close_date").alias("days_to_close"),
            month_bucket("close_date").alias("close_month"),
        )
    )


def dedup_deals(deals: DataFrame) -> DataFrame:
    """One row per opportunity, with how many identical copies the export held.

    Rows sharing an opportunity_id are identical copies, so grouping on all
    eight columns yields one row per opportunity.  Fixed-width hash
    aggregation collapses copies map-side before the shuffle, however many
    copies one opportunity has.
    """
    return deals.groupBy(*DEAL_COLUMNS).agg(F.count("*").alias("copies"))


def _issue(code: str, condition: Column) -> Column:
    return F.when(F.coalesce(condition, F.lit(False)), F.lit(code))


def flag_deals(deduped: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``issues``: the rule codes each deal breaks, in :data:`ISSUE_CODES` order."""
    agents = broadcast_if_small(
        teams.select("sales_agent").distinct().withColumn("_agent_known", F.lit(True)),
        bounded_by=teams,
    )
    keys = broadcast_if_small(
        products.select(product_key("product").alias("_pkey"))
        .distinct()
        .withColumn("_product_known", F.lit(True)),
        bounded_by=products,
    )
    stage = F.col("deal_stage")
    dated = F.col("engage_date").isNotNull() & F.col("close_date").isNotNull()
    issues = F.array_compact(
        F.array(
            _issue("stage_unknown", ~F.coalesce(stage.isin(*STAGES), F.lit(False))),
            _issue("agent_unknown", F.col("_agent_known").isNull()),
            _issue("product_unknown", F.col("_product_known").isNull()),
            _issue(
                "engage_missing",
                stage.isin("Engaging", "Won", "Lost") & F.col("engage_date").isNull(),
            ),
            _issue("close_missing", stage.isin("Won", "Lost") & F.col("close_date").isNull()),
            _issue(
                "close_before_engage", dated & (F.col("close_date") < F.col("engage_date"))
            ),
            _issue("value_missing", (stage == F.lit(WON)) & F.col("close_value").isNull()),
        )
    )
    return (
        deduped.join(agents, "sales_agent", "left")
        .withColumn("_pkey", product_key("product"))
        .join(keys, "_pkey", "left")
        .withColumn("issues", issues)
        .drop("_pkey", "_agent_known", "_product_known")
    )


def validate_deals(deals: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct opportunity with its eight columns and its issue codes."""
    return flag_deals(dedup_deals(deals), teams, products).select(*DEAL_COLUMNS, "issues")


def load_validated(
    deals: DataFrame, teams: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Validate the export and split it: clean deals and a quarantine with their codes.

    One pass writes both tables, as the two partitions ``table=clean`` and
    ``table=quarantine`` of ``out_dir``; the result is read back from them.
    """
    validated = validate_deals(deals, teams, products)
    target = F.when(F.size("issues") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    validated.withColumn("table", target).write.mode("overwrite").partitionBy("table").parquet(
        out_dir
    )
    return deals.sparkSession.read.parquet(out_dir).select(*DEAL_COLUMNS, "issues")


def _listed_spelling(df: DataFrame, column: str, names: DataFrame, key: Callable[[str], Column]) -> DataFrame:
    """Give ``column`` the listed spelling where only its key is listed; other values stay.

    ``names`` has the listed names in a column of the same name.  Of several
    with one key, the smallest by code point is taken.
    """
    listed = names.groupBy(key(column).alias("_key")).agg(F.sort_array(F.collect_set(column)).alias("_names"))
    joined = df.withColumn("_key", key(column)).join(broadcast_if_small(listed, bounded_by=names), "_key", "left")
    known = F.coalesce(F.array_contains("_names", F.col(column)), F.lit(True))
    mended = F.when(known, F.col(column)).otherwise(F.col("_names")[0])
    return joined.withColumns({column: mended, f"_{column}_repaired": ~known}).drop("_key", "_names")


def repair_deals(deals: DataFrame, teams: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct deals with misspelt stages, agents, products and accounts given their listed names.

    ``repaired`` names the changed columns.  A value that is listed as it
    stands never changes, so repairing the result again changes nothing.
    """
    stages = deals.sparkSession.createDataFrame([(s,) for s in STAGES], "deal_stage string")
    lists = {
        "deal_stage": (stages, fold_key),
        "sales_agent": (teams, fold_key),
        "product": (products, product_key),
        "account": (accounts, fold_key),
    }
    mended = deals.select(*DEAL_COLUMNS).distinct()
    for column, (names, key) in lists.items():
        mended = _listed_spelling(mended, column, names.select(column), key)
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{c}_repaired"), F.lit(c)) for c in lists]))
    return mended.select(*DEAL_COLUMNS, changed.alias("repaired"))


def write_repaired(
    deals: DataFrame, teams: DataFrame, products: DataFrame, accounts: DataFrame, out_dir: str
) -> DataFrame:
    """Write the repaired deals, with the lookups beside them, as a folder that every deal job can read."""
    tables = {"sales_teams": teams, "products": products, "accounts": accounts}
    write_table(repair_deals(deals, teams, products, accounts), table_path(out_dir, "deals"))
    for name, lookup in tables.items():
        write_table(lookup, table_path(out_dir, name))
    return deals.sparkSession.read.parquet(table_path(out_dir, "deals"))


def quality_report(deals: DataFrame, teams: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct deals breaking each rule, and repeated export rows, with shares.

    All eight counts come from one aggregation over the de-duplicated deals.
    """
    flagged = flag_deals(dedup_deals(deals), teams, products)
    counts = flagged.agg(
        F.sum("copies").alias("_rows"),
        F.count("*").alias("_distinct"),
        *[F.count_if(F.array_contains("issues", c)).alias(c) for c in ISSUE_CODES],
    )
    entries = [
        F.struct(F.lit(c).alias("code"), F.col(c).cast("long").alias("deals"))
        for c in ISSUE_CODES
    ]
    entries.append(
        F.struct(
            F.lit(DUPLICATE_CODE).alias("code"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("deals"),
        )
    )
    return counts.select("_distinct", F.inline(F.array(*entries))).select(
        "code", "deals", round1(percent("deals", "_distinct")).alias("share_pct")
    )


ENRICHED_SQL = """
SELECT d.opportunity_id, d.sales_agent, d.product, d.account, d.deal_stage, d.engage_date,
       d.close_date, d.close_value, t.regional_office, p.series,
       date_diff('day', d.engage_date, d.close_date)::INTEGER AS days_to_close,
       strftime(d.close_date, '%Y-%m') AS close_month
FROM deals d
LEFT JOIN sales_teams t ON d.sales_agent = t.sales_agent
LEFT JOIN products p ON lower(replace(d.product, ' ', '')) = lower(replace(p.product, ' ', ''))
"""

DEDUP_SQL = """
SELECT opportunity_id, any_value(sales_agent) AS sales_agent, any_value(product) AS product,
       any_value(account) AS account, any_value(deal_stage) AS deal_stage,
       any_value(engage_date) AS engage_date, any_value(close_date) AS close_date,
       any_value(close_value) AS close_value, count(*)::BIGINT AS copies
FROM deals GROUP BY opportunity_id
"""

_VALIDATED_CTE = """
WITH d AS (SELECT DISTINCT * FROM deals),
f AS (
  SELECT d.*,
    list_filter([
      CASE WHEN deal_stage IS NULL OR deal_stage NOT IN ('Prospecting','Engaging','Won','Lost')
           THEN 'stage_unknown' END,
      CASE WHEN sales_agent IS NULL
             OR sales_agent NOT IN (SELECT sales_agent FROM sales_teams WHERE sales_agent IS NOT NULL)
           THEN 'agent_unknown' END,
      CASE WHEN product IS NULL OR lower(replace(product, ' ', '')) NOT IN
             (SELECT lower(replace(product, ' ', '')) FROM products) THEN 'product_unknown' END,
      CASE WHEN deal_stage IN ('Engaging','Won','Lost') AND engage_date IS NULL
           THEN 'engage_missing' END,
      CASE WHEN deal_stage IN ('Won','Lost') AND close_date IS NULL THEN 'close_missing' END,
      CASE WHEN close_date < engage_date THEN 'close_before_engage' END,
      CASE WHEN deal_stage = 'Won' AND close_value IS NULL THEN 'value_missing' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM d)
"""

VALIDATED_SQL = _VALIDATED_CTE + "SELECT * FROM f"

QUALITY_REPORT_SQL = (
    _VALIDATED_CTE
    + """,
codes(code, pos) AS (VALUES ('stage_unknown',1),('agent_unknown',2),('product_unknown',3),
  ('engage_missing',4),('close_missing',5),('close_before_engage',6),('value_missing',7)),
n AS (SELECT count(DISTINCT opportunity_id) AS n, count(*) AS rows FROM deals),
c AS (
  SELECT code, (SELECT count(*) FROM f WHERE list_contains(f.issues, codes.code))::BIGINT AS deals
  FROM codes
  UNION ALL SELECT 'duplicate_row', (rows - n)::BIGINT FROM n)
SELECT code, deals, round_even(deals::DOUBLE / n * 100 * 10, 0) / 10 AS share_pct FROM c, n
"""
)


def roster_conflicts(deals: DataFrame, teams: DataFrame) -> DataFrame:
    """Agents listed more than once in the team table, with the deals each listing would claim.

    Exact-name joins count an agent's deals once per listing, so every such
    agent inflates team and regional totals.  ``kind`` is ``repeat`` when the
    listings agree on manager and office, else ``conflict``.
    """
    listed = teams.groupBy("sales_agent").agg(
        F.count("*").alias("listings"),
        F.array_sort(F.collect_set("manager")).alias("managers"),
        F.array_sort(F.collect_set(F.coalesce("regional_office", F.lit("")))).alias("offices"),
        F.count_distinct(F.struct("manager", "regional_office")).alias("_variants"),
    ).where(F.col("listings") > 1)
    per_agent = deals.groupBy("sales_agent").agg(
        F.count("*").alias("deals"), F.count_if(F.col("deal_stage") == WON).alias("won_deals")
    )
    return listed.join(per_agent, "sales_agent", "left").select(
        "sales_agent",
        F.when(F.col("_variants") > 1, F.lit("conflict")).otherwise(F.lit("repeat")).alias("kind"),
        F.col("listings").cast("long").alias("listings"),
        "managers",
        "offices",
        F.coalesce("deals", F.lit(0)).cast("long").alias("deals"),
        F.coalesce("won_deals", F.lit(0)).cast("long").alias("won_deals"),
    )


def value_outliers(deals: DataFrame, products: DataFrame, factor: float = 100.0) -> DataFrame:
    """Distinct won deals whose value exceeds ``factor`` times their catalogue list price.

    Such values were most likely entered in the wrong unit; they pass into
    revenue totals unchanged, so this report lists them for review.
    """
    catalogue = broadcast_if_small(
        products.select(
            product_key("product").alias("_pkey"),
            F.col("product").alias("product_name"),
            F.col("sales_price").alias("list_price"),
        )
    )
    won = dedup_deals(deals).where(
        (F.col("deal_stage") == WON) & F.col("close_value").isNotNull()
    )
    ratio = F.col("close_value").cast("double") / F.col("list_price").cast("double")
    return (
        won.withColumn("_pkey", product_key("product"))
        .join(catalogue, "_pkey")
        .where(F.col("list_price") > 0)
        .select(
            "opportunity_id",
            "sales_agent",
            "product_name",
            "close_date",
            "close_value",
            "list_price",
            ratio.alias("ratio"),
        )
        .where(F.col("ratio") > factor)
    )


ROSTER_CONFLICTS_SQL = """
WITH l AS (
  SELECT sales_agent, count(*)::BIGINT AS listings, list_sort(list_distinct(list(manager))) AS managers,
         list_sort(list_distinct(list(coalesce(regional_office, '')))) AS offices,
         count(DISTINCT (manager, regional_office)) AS variants
  FROM sales_teams GROUP BY 1 HAVING count(*) > 1),
d AS (
  SELECT sales_agent, count(*) AS deals, count(*) FILTER (WHERE deal_stage = 'Won') AS won_deals
  FROM deals GROUP BY 1)
SELECT l.sales_agent, CASE WHEN variants > 1 THEN 'conflict' ELSE 'repeat' END AS kind, listings,
       managers, offices, coalesce(d.deals, 0)::BIGINT AS deals, coalesce(d.won_deals, 0)::BIGINT AS won_deals
FROM l LEFT JOIN d ON l.sales_agent = d.sales_agent
"""

VALUE_OUTLIERS_SQL = """
WITH w AS (SELECT DISTINCT * FROM deals WHERE deal_stage = 'Won' AND close_value IS NOT NULL)
SELECT w.opportunity_id, w.sales_agent, p.product AS product_name, w.close_date, w.close_value,
       p.sales_price AS list_price, w.close_value::DOUBLE / p.sales_price::DOUBLE AS ratio
FROM w JOIN products p ON lower(replace(w.product, ' ', '')) = lower(replace(p.product, ' ', ''))
WHERE p.sales_price > 0 AND w.close_value::DOUBLE / p.sales_price::DOUBLE > 100
"""
