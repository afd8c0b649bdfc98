"""How likely each deal being worked is to be won, learned from closed deals.

A logistic regression over what is known while a deal is open: its agent,
product, account and month of engagement, and what the lookups say about them.
Names are hashed to a fixed number of features, so any name, new ones too,
gets a probability, and the model's size doesn't grow with the data.  The
penalty acts like a prior: a name moves the odds only as far as its number of
closed deals warrants, and one without any leaves them where the others put them.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import fold_key, product_key
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.kpis import is_closed, is_won
from ledgerline.session import work_dir
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import read_existing

CUTOFF = dt.date(2025, 10, 1)
# Weight of the prior: a name with four times this many closed deals moves the odds half as far as these deals show.
PRIOR_DEALS = 200.0
HASHED_FEATURES = 1 << 16
TRAITS = [
    "agent", "manager", "office", "product", "series", "price_level",
    "account", "sector", "country", "size_level", "engage_month",
]


class WinModel(NamedTuple):
    """What was learned: the regression (None without closed deals) and the plain win rate."""

    regression: PipelineModel | None
    win_rate: float


def _level(amount: str) -> Column:
    """Order of magnitude of an amount, as a name."""
    return F.when(F.col(amount) > 0, F.floor(F.log10(F.col(amount).cast("double"))).cast("string"))


def _lookup(table: DataFrame, key: Column, name: str, traits: dict[str, Column]) -> DataFrame:
    """One row per key; of several listings the smallest counts, whatever their order."""
    least = F.min(F.struct(*[c.alias(t) for t, c in traits.items()])).alias("_t")
    found = table.groupBy(key.alias(name)).agg(least).select(name, "_t.*")
    return broadcast_if_small(found, bounded_by=table)


def deal_traits(deals: DataFrame, teams: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct deals with stage, close date and the traits that are known while they are open."""
    once = deals.select(
        "opportunity_id",
        "deal_stage",
        "close_date",
        fold_key("sales_agent").alias("agent"),
        product_key("product").alias("product"),
        fold_key("account").alias("account"),
        F.date_format("engage_date", "MM").alias("engage_month"),
    ).distinct()
    agents = _lookup(
        teams, fold_key("sales_agent"), "agent", {"manager": F.col("manager"), "office": F.col("regional_office")}
    )
    catalogue = _lookup(
        products, product_key("product"), "product", {"series": F.col("series"), "price_level": _level("sales_price")}
    )
    customers = _lookup(
        accounts,
        fold_key("account"),
        "account",
        {"sector": fold_key("sector"), "country": fold_key("office_location"), "size_level": _level("employees")},
    )
    return once.join(agents, "agent", "left").join(catalogue, "product", "left").join(customers, "account", "left")


def learn(closed: DataFrame, prior_deals: float = PRIOR_DEALS) -> WinModel:
    """Fit the model to closed deals with their traits."""
    outcomes = closed.select(is_won().cast("double").alias("won"), *TRAITS)
    n, won = outcomes.agg(F.count("*"), F.sum("won")).first()
    if not n:
        return WinModel(None, 0.5)
    hasher = FeatureHasher(inputCols=TRAITS, categoricalCols=TRAITS, outputCol="features", numFeatures=HASHED_FEATURES)
    # Every pass of the fit reads the hashed rows, not the tables and joins behind them.
    path = work_dir(closed.sparkSession, "closed-deals")
    write_table(hasher.transform(outcomes).select("won", "features"), path)
    regression = LogisticRegression(
        labelCol="won", regParam=prior_deals / n, standardization=False, maxIter=50
    ).fit(closed.sparkSession.read.parquet(path))
    return WinModel(PipelineModel([hasher, regression]), won / n)


def save_model(spark: SparkSession, model: WinModel, path: str) -> None:
    """Store a model in a new folder."""
    if model.regression is not None:
        model.regression.save(f"{path}/regression")
    # Written last: a folder with a win rate holds a whole model.
    summary = spark.createDataFrame([(model.win_rate, model.regression is not None)], "win_rate double, learned boolean")
    write_table(summary, f"{path}/win-rate", "errorifexists")


def load_model(spark: SparkSession, path: str) -> WinModel | None:
    """The model stored at ``path``, or None."""
    summary = read_existing(spark, f"{path}/win-rate")
    if summary is None:
        return None
    win_rate, learned = summary.first()
    return WinModel(PipelineModel.load(f"{path}/regression") if learned else None, win_rate)


def score(traits: DataFrame, model: WinModel) -> DataFrame:
    """Add ``win_probability`` to deals with their traits."""
    if model.regression is None:
        return traits.withColumn("win_probability", F.lit(model.win_rate))
    scored = model.regression.transform(traits)
    return scored.withColumn("win_probability", vector_to_array("probability")[1]).select(*traits.columns, "win_probability")


def win_odds(
    deals: DataFrame, teams: DataFrame, products: DataFrame, accounts: DataFrame, out_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Win probability of every deal being worked, and of those closed since ``cutoff`` to test it on.

    Learns from the deals closed before ``cutoff`` and stores the model in
    ``out_dir``; if that holds one for this cutoff already, it is used as it
    is.  The scored deals and the errors on the held-out ones
    (:func:`held_out_errors`) are stored there too.
    """
    spark = deals.sparkSession
    traits = deal_traits(deals, teams, products, accounts)
    model_path = f"{out_dir}/model/cutoff={cutoff}"
    model = load_model(spark, model_path)
    if model is None:
        model = learn(traits.where(is_closed() & (F.col("close_date") < F.lit(cutoff))))
        save_model(spark, model, model_path)
    held_out = is_closed() & (F.col("close_date") >= F.lit(cutoff))
    asked = traits.where(held_out | (F.col("deal_stage") == "Engaging"))
    run = work_dir(spark, "win-odds-run")
    write_table(
        score(asked, model).select("opportunity_id", is_closed().alias("held_out"), "win_probability", "deal_stage"), run
    )
    scored = spark.read.parquet(run)
    write_table(held_out_errors(scored, model.win_rate), f"{out_dir}/errors/{run.rpartition('/')[2]}")
    return scored.select("opportunity_id", "held_out", "win_probability")


def held_out_errors(scored: DataFrame, win_rate: float) -> DataFrame:
    """Mean squared error on the held-out deals, beside that of the plain win rate for every deal."""
    outcome = is_won().cast("double")
    return scored.where("held_out").agg(
        F.count("*").alias("held_out_deals"),
        F.avg(F.pow(F.col("win_probability") - outcome, 2)).alias("model_error"),
        F.avg(F.pow(F.lit(win_rate) - outcome, 2)).alias("win_rate_error"),
    )
