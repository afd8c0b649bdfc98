"""Properties that hold whatever the data: partitioning does not change results,
logs only grow by new rows, re-runs replace their output, wins never exceed deals."""

from __future__ import annotations

import decimal

import pytest

from ledgerline.plans import jobs, replies
from ledgerline.sources.tables import read_table


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, decimal.Decimal):
            return str(v)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize(
    "name",
    ["kpi_monthly_win_rate", "manager_scorecard", "account_parent_rollup", "triage_agreement",
     "reply_repair_resolution", "intake_edit_history", "days_to_close_quantiles"],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    job = getattr(jobs, name)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_wins_never_exceed_deals(spark, sf001):
    for r in jobs.kpi_monthly_win_rate(spark, sf001).collect():
        assert 0 <= r.wins <= r.deals and 0.0 <= r.win_rate <= 100.0
    for r in jobs.manager_scorecard(spark, sf001).collect():
        assert r.wins <= r.closed <= r.deals


def test_left_lookups_keep_every_deal(spark, sf001):
    deals = read_table(spark, sf001, "deals").count()
    teams = read_table(spark, sf001, "sales_teams")
    # Only agents listed more than once can add rows.
    extra = (teams.groupBy("sales_agent").count().where("count > 1")
             .join(read_table(spark, sf001, "deals"), "sales_agent")
             .selectExpr("sum(count - 1)").first()[0] or 0)
    assert jobs.deals_enriched(spark, sf001).count() == deals + extra


def test_evidence_log_appends_only_new_replies(spark, sf001, scratch):
    raw = read_table(spark, sf001, "intake_raw")
    all_replies = read_table(spark, sf001, "model_replies")
    log = f"{scratch}/log"
    first = all_replies.where("reply_id % 2 = 0")
    assert replies.append_evidence(raw, first, log).count() == first.select("reply_id").distinct().count()
    files_before = set(spark.read.parquet(log).inputFiles())
    total = replies.append_evidence(raw, all_replies, log)
    assert total.count() == all_replies.select("reply_id").distinct().count()
    assert files_before <= set(spark.read.parquet(log).inputFiles())
    again = replies.append_evidence(raw, all_replies, log)
    assert again.count() == total.count()


def test_dashboard_refresh_replaces_previous_run(spark, sf0001, scratch):
    from ledgerline.plans import kpis

    args = [read_table(spark, sf0001, n) for n in ("deals", "sales_teams", "products")]
    first = _rows(kpis.refresh_dashboard(*args, scratch))
    second = _rows(kpis.refresh_dashboard(*args, scratch))
    assert first == second


def test_product_key_is_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.functions import product_key

    df = read_table(spark, sf001, "deals").select(product_key("product").alias("k"))
    assert df.where(~F.col("k").eqNullSafe(product_key("k"))).count() == 0


def test_rule_results_pass_the_reply_contract(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerline.functions.json import contract_errors
    from ledgerline.schemas import INSTRUMENTS

    results = jobs.intake_triage_batch(spark, sf001).where(F.col("client_name").isNotNull())
    as_reply = results.select(
        F.to_json(F.struct("client_name", "recommended_instruments", "rationale", "urgency_flag")).alias("reply"),
        "recommended_instruments",
    )
    checked = as_reply.select(
        F.size(contract_errors("reply")).alias("n_errors"),
        F.forall("recommended_instruments", lambda x: x.isin(*INSTRUMENTS)).alias("known"),
    )
    assert checked.where((F.col("n_errors") > 0) | ~F.col("known")).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_approximate_distinct_accounts_within_error(spark, data_dir, folder_name):
    from pyspark.sql import functions as F

    folder = str(data_dir / folder_name)
    approx = jobs.distinct_accounts_per_agent(spark, folder)
    exact = (read_table(spark, folder, "deals").where(F.col("sales_agent").isNotNull())
             .groupBy("sales_agent").agg(F.countDistinct("account").alias("exact")))
    joined = approx.join(exact, "sales_agent", "full")
    worst = joined.select(
        F.max(F.abs(F.col("accounts") - F.col("exact")) - F.greatest(F.lit(2.0), F.col("exact") * 0.05))
    ).first()[0]
    assert joined.where(F.col("accounts").isNull() | F.col("exact").isNull()).count() == 0
    assert worst <= 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_percentiles_within_rank_error(spark, data_dir, folder_name):
    import math

    folder = str(data_dir / folder_name)
    got = {r.model + str(r.reply_day): r for r in jobs.reply_latency_stats(spark, folder).collect()}
    pdf = read_table(spark, folder, "model_replies").dropDuplicates(["reply_id"]).toPandas()
    pdf["ms"] = (pdf.replied_at - pdf.requested_at).dt.total_seconds() * 1000
    pdf["day"] = pdf.replied_at.dt.tz_convert("UTC").dt.date if pdf.replied_at.dt.tz is not None else pdf.replied_at.dt.date
    for (model, day), g in pdf.groupby(["model", "day"]):
        values = sorted(g.ms)
        n = len(values)
        r = got[model + str(day)]
        assert r.replies == n
        assert r.max_ms == pytest.approx(values[-1], abs=1e-3)
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
