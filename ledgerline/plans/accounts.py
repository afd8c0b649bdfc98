"""Customer-account analytics: won revenue per account and sector, and parent-company roll-ups.

Deals belong to the account whose name equals theirs exactly.  Deals are
aggregated per account name before meeting the accounts table, so the join
sees at most one row per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import fold_key, percent, product_key, round1
from ledgerline.operators.hierarchy import resolve_ultimate_parent
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.kpis import is_closed, is_won


def _won_by_account(deals: DataFrame) -> DataFrame:
    return (
        deals.where(is_won() & F.col("account").isNotNull())
        .groupBy("account")
        .agg(F.count("*").alias("won_deals"), F.sum("close_value").alias("revenue"))
    )


def account_won_revenue(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won deals and exact won revenue per account with at least one win, with its sector."""
    return (
        _won_by_account(deals)
        .join(broadcast_if_small(accounts.select("account", "sector")), "account")
        .select(
            "account",
            "sector",
            F.col("won_deals").cast("long").alias("won_deals"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )


def sector_win_rate(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Win rate and won value per sector, sector names trimmed and lower-cased."""
    per_account = (
        deals.where(is_closed() & F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            F.count("*").alias("closed"),
            F.count_if(is_won()).alias("wins"),
            F.sum(F.when(is_won(), F.col("close_value"))).alias("won_value"),
        )
    )
    sectors = broadcast_if_small(
        accounts.select("account", fold_key("sector").alias("sector_key")).where(
            F.col("sector_key").isNotNull()
        )
    )
    return (
        per_account.join(sectors, "account")
        .groupBy("sector_key")
        .agg(
            F.sum("closed").cast("long").alias("closed"),
            F.sum("wins").cast("long").alias("wins"),
            F.coalesce(F.sum("won_value"), F.lit(0)).cast("decimal(28,2)").alias("won_value"),
        )
        .select(
            "sector_key",
            "closed",
            "wins",
            round1(percent("wins", "closed")).alias("win_rate"),
            "won_value",
        )
    )


def account_churn(deals: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Years in which an account had won deals while it had none in the year after.

    Only years whose next year ended before ``as_of`` count.  Accounts are told
    apart without case and outer spaces.  ``last_won_value`` is the value of
    all deals won on the year's last such day; ``returned`` tells whether the
    account won deals in a later year.
    """
    won = (
        deals.where(is_won() & (F.col("close_date") < F.lit(as_of)))
        .select("opportunity_id", fold_key("account").alias("account_key"), "close_date", "close_value")
        .where(F.col("account_key") != "")
        .distinct()
    )
    # Days first, so that an account with very many deals is summed by many tasks.
    days = won.groupBy("account_key", "close_date").agg(F.count("*").alias("_n"), F.sum("close_value").alias("_value"))
    years = days.groupBy("account_key", F.year("close_date").alias("year")).agg(
        F.sum("_n").alias("won_deals"), F.max(F.struct("close_date", "_value")).alias("_last")
    )
    next_year = F.lead("year").over(Window.partitionBy("account_key").orderBy("year"))
    return (
        years.withColumn("_next", next_year)
        .where(F.col("_next").isNull() | (F.col("_next") > F.col("year") + 1))
        .where(F.make_date(F.col("year") + 2, F.lit(1), F.lit(1)) <= F.lit(as_of))
        .select(
            "account_key",
            "year",
            "won_deals",
            F.col("_last.close_date").alias("last_won_date"),
            F.col("_last._value").cast("decimal(28,2)").alias("last_won_value"),
            F.col("_next").isNotNull().alias("returned"),
        )
    )


ACCOUNT_CHURN_SQL = """
WITH won AS (
    SELECT DISTINCT opportunity_id, lower(trim(account)) AS account_key, close_date, close_value,
           year(close_date)::INTEGER AS year
    FROM deals
    WHERE deal_stage = 'Won' AND close_date < DATE '2026-01-01' AND trim(account) <> ''
),
years AS (SELECT account_key, year, count(*) AS won_deals, max(close_date) AS last_won_date FROM won GROUP BY ALL)
SELECT y.account_key, y.year, won_deals, last_won_date,
       (SELECT sum(close_value) FROM won w
        WHERE w.account_key = y.account_key AND w.close_date = y.last_won_date)::DECIMAL(28,2) AS last_won_value,
       EXISTS (SELECT 1 FROM years z WHERE z.account_key = y.account_key AND z.year > y.year) AS returned
FROM years y
WHERE y.year <= 2024
  AND NOT EXISTS (SELECT 1 FROM years z WHERE z.account_key = y.account_key AND z.year = y.year + 1)
"""


def next_products(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue products that each customer hasn't bought, best offers first.

    An offer scores by how many customers bought it together with each product
    that the customer has; ``because_of`` is the one whose buyers bought the
    offer most often.  A customer's purchases are a list no longer than the
    catalogue, so only the counts per pair of products are shared.
    """
    catalogue = broadcast_if_small(products.select(product_key("product").alias("_pkey"), F.col("product").alias("product_name")))
    baskets = (
        deals.where(is_won())
        .select(fold_key("account").alias("account_key"), product_key("product").alias("_pkey"))
        .where(F.col("account_key") != "")
        .distinct()
        .join(catalogue, "_pkey")
        .groupBy("account_key")
        .agg(F.collect_set("product_name").alias("basket"))
    )
    pairs = (
        baskets.select(F.explode("basket").alias("product_name"), "basket")
        .select("product_name", F.explode("basket").alias("q"))
        .groupBy("product_name", "q")
        .agg(F.count("*").alias("both"))
    )
    buyers = pairs.where(F.col("product_name") == F.col("q")).select("q", F.col("both").alias("buyers"))
    partners = pairs.join(buyers, "q").groupBy("product_name").agg(
        F.collect_list(F.struct((-F.col("both") / F.col("buyers")).alias("rarity"), "q", "both")).alias("partners")
    )
    names = products.agg(F.collect_set("product")).scalar()
    mine = F.filter("partners", lambda p: F.array_contains("basket", p["q"]))
    offers = (
        baskets.select("account_key", "basket", F.explode(F.array_except(names, F.col("basket"))).alias("product_name"))
        .join(broadcast_if_small(partners, bounded_by=products), "product_name", "left")
        .select("account_key", "product_name", F.coalesce(mine, F.array()).alias("mine"))
    )
    best = Window.partitionBy("account_key").orderBy(F.desc("score"), "product_name")
    return offers.select(
        "account_key",
        "product_name",
        F.aggregate("mine", F.lit(0).cast("long"), lambda total, p: total + p["both"]).alias("score"),
        F.array_min("mine").getField("q").alias("because_of"),
    ).withColumn("offer_rank", F.row_number().over(best))


NEXT_PRODUCTS_SQL = """
WITH bought AS (
    SELECT DISTINCT lower(trim(d.account)) AS account_key, p.product
    FROM deals d JOIN products p ON lower(replace(p.product, ' ', '')) = lower(replace(d.product, ' ', ''))
    WHERE d.deal_stage = 'Won' AND trim(d.account) <> ''
),
pairs AS (
    SELECT a.product AS p, b.product AS q, count(*) AS n FROM bought a JOIN bought b USING (account_key) GROUP BY ALL
),
scored AS (
    SELECT c.account_key, p.product AS product_name, coalesce(sum(x.n), 0)::BIGINT AS score,
           first(x.q ORDER BY x.n / t.n::DOUBLE DESC, x.q) FILTER (x.n > 0) AS because_of
    FROM (SELECT DISTINCT account_key FROM bought) c
    CROSS JOIN products p
    LEFT JOIN bought own ON own.account_key = c.account_key AND own.product = p.product
    JOIN bought b ON b.account_key = c.account_key
    LEFT JOIN pairs x ON x.p = p.product AND x.q = b.product
    LEFT JOIN pairs t ON t.p = b.product AND t.q = b.product
    WHERE own.product IS NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY account_key ORDER BY score DESC, product_name)::INTEGER AS offer_rank
FROM scored
"""


def parent_rollup(accounts: DataFrame) -> DataFrame:
    """Each account's ultimate parent company, chain depth and whether the chain dangles."""
    resolved = resolve_ultimate_parent(accounts, "account", "subsidiary_of")
    return resolved.select(
        F.col("node").alias("account"),
        F.col("ultimate").alias("ultimate_parent"),
        F.col("depth").cast("int").alias("depth"),
        F.col("dangling").cast("boolean").alias("dangling"),
    )


def group_revenue(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won revenue rolled up from every member account to its ultimate parent.

    Members are counted from the roll-up; wins are pre-aggregated per account,
    so a large group costs one row per member in the final aggregation.
    """
    rollup = parent_rollup(accounts).where(F.col("ultimate_parent").isNotNull())
    members = rollup.groupBy("ultimate_parent").agg(F.count("*").alias("members"))
    won = (
        _won_by_account(deals)
        .join(broadcast_if_small(rollup.select("account", "ultimate_parent")), "account")
        .groupBy("ultimate_parent")
        .agg(F.sum("won_deals").alias("won_deals"), F.sum("revenue").alias("revenue"))
    )
    return members.join(won, "ultimate_parent", "left").select(
        "ultimate_parent",
        F.col("members").cast("long").alias("members"),
        F.coalesce(F.col("won_deals"), F.lit(0)).cast("long").alias("won_deals"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


ACCOUNT_WON_REVENUE_SQL = """
SELECT a.account, a.sector, count(*)::BIGINT AS won_deals,
       coalesce(sum(d.close_value), 0)::DECIMAL(28,2) AS revenue
FROM deals d JOIN accounts a ON d.account = a.account
WHERE d.deal_stage = 'Won'
GROUP BY a.account, a.sector
"""

SECTOR_WIN_RATE_SQL = """
SELECT lower(trim(a.sector)) AS sector_key,
       count(*)::BIGINT AS closed, count(*) FILTER (WHERE d.deal_stage = 'Won')::BIGINT AS wins,
       round_even(count(*) FILTER (WHERE d.deal_stage = 'Won')::DOUBLE / count(*) * 1000, 0) / 10 AS win_rate,
       coalesce(sum(d.close_value) FILTER (WHERE d.deal_stage = 'Won'), 0)::DECIMAL(28,2) AS won_value
FROM deals d JOIN accounts a ON d.account = a.account
WHERE d.deal_stage IN ('Won', 'Lost') AND a.sector IS NOT NULL
GROUP BY 1
"""

PARENT_ROLLUP_SQL = """
WITH RECURSIVE walk(account, cur, depth, path) AS (
  SELECT account, account, 0, [account] FROM accounts
  UNION ALL
  SELECT w.account, p.account, w.depth + 1, list_append(w.path, p.account)
  FROM walk w JOIN accounts c ON c.account = w.cur
  JOIN accounts p ON p.account = c.subsidiary_of
  WHERE NOT list_contains(w.path, p.account)),
last AS (
  SELECT account, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY account)
SELECT l.account,
       CASE WHEN cyc.account IS NULL THEN l.cur END AS ultimate_parent,
       CASE WHEN cyc.account IS NULL THEN l.depth::INTEGER END AS depth,
       CASE WHEN cyc.account IS NULL
            THEN (c.subsidiary_of IS NOT NULL AND c.subsidiary_of NOT IN (SELECT account FROM accounts))
            ELSE false END AS dangling
FROM last l JOIN accounts c ON c.account = l.cur
LEFT JOIN (SELECT DISTINCT l2.account FROM last l2 JOIN accounts c2 ON c2.account = l2.cur
           WHERE c2.subsidiary_of IN (SELECT account FROM accounts)) cyc ON cyc.account = l.account
"""

GROUP_REVENUE_SQL = (
    "WITH r AS (" + PARENT_ROLLUP_SQL + """),
g AS (SELECT ultimate_parent, count(*) AS members FROM r WHERE ultimate_parent IS NOT NULL GROUP BY 1),
w AS (
  SELECT r.ultimate_parent, count(*) AS won_deals, sum(d.close_value) AS revenue
  FROM deals d JOIN r ON d.account = r.account
  WHERE d.deal_stage = 'Won' AND r.ultimate_parent IS NOT NULL GROUP BY 1)
SELECT g.ultimate_parent, g.members::BIGINT AS members, coalesce(w.won_deals, 0)::BIGINT AS won_deals,
       coalesce(w.revenue, 0)::DECIMAL(28,2) AS revenue
FROM g LEFT JOIN w ON g.ultimate_parent = w.ultimate_parent
"""
)


def sector_days_to_close(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won deals and their days from engagement to close per customer sector.

    Days are summed per account first, so a large customer costs one row in
    the join; sector names are trimmed and lower-cased as in the win-rate report.
    """
    days = F.datediff("close_date", "engage_date")
    per_account = (
        deals.where(
            is_won() & F.col("engage_date").isNotNull() & F.col("close_date").isNotNull()
        )
        .groupBy("account")
        .agg(
            F.count("*").alias("n"),
            F.sum(days).alias("days_sum"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
        )
    )
    sectors = broadcast_if_small(
        accounts.select("account", fold_key("sector").alias("sector_key")).where(
            F.col("sector_key").isNotNull()
        )
    )
    return (
        per_account.join(sectors, "account")
        .groupBy("sector_key")
        .agg(
            F.sum("n").cast("long").alias("won_deals"),
            F.sum("days_sum").alias("_days"),
            F.min("min_days").alias("min_days"),
            F.max("max_days").alias("max_days"),
        )
        .select(
            "sector_key",
            "won_deals",
            round1(F.col("_days").cast("double") / F.col("won_deals").cast("double")).alias("avg_days"),
            "min_days",
            "max_days",
        )
    )


SECTOR_DAYS_TO_CLOSE_SQL = """
SELECT lower(trim(a.sector)) AS sector_key, count(*)::BIGINT AS won_deals,
       round_even(avg(date_diff('day', d.engage_date, d.close_date)) * 10, 0) / 10 AS avg_days,
       min(date_diff('day', d.engage_date, d.close_date))::INTEGER AS min_days,
       max(date_diff('day', d.engage_date, d.close_date))::INTEGER AS max_days
FROM deals d JOIN accounts a ON d.account = a.account
WHERE d.deal_stage = 'Won' AND d.engage_date IS NOT NULL AND d.close_date IS NOT NULL
  AND a.sector IS NOT NULL
GROUP BY 1
"""
