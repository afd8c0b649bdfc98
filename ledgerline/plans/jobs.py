"""Entry points: one function per job, taking a session and the folder holding the tables.

Each reads the Parquet tables it needs with their declared schemas, runs the
job and returns the result as a DataFrame.  Jobs that publish tables write
them under a fresh folder inside the shared checkpoint folder and return what
they wrote.  Those that can go on from their last run take ``keep``, a lasting
folder for their tables and checkpoints.
"""

from __future__ import annotations

import datetime as dt
import uuid

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import accounts, deals, forecast, intake, kpis, odds, replies, runs, sales, workload
from ledgerline.schemas import INTAKE_RAW
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_existing, read_table, table_path, table_stream_path

if TYPE_CHECKING:
    from ledgerline.plans.scoring import ScorerFactory


def _deals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deals")


def _place(spark: SparkSession, name: str, keep: str | None) -> str:
    """Where a job writes: its own folder inside ``keep``, or a fresh one."""
    return f"{keep.rstrip('/')}/{name}" if keep else work_dir(spark, name)


def kpi_stage_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.stage_volume(kpis.deal_facts(_deals(spark, folder)))


def kpi_monthly_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_win_rate(kpis.deal_facts(_deals(spark, folder)))


def kpi_won_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.won_by_region(
        kpis.deal_facts(_deals(spark, folder)), read_table(spark, folder, "sales_teams")
    )


def kpi_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_revenue(kpis.deal_facts(_deals(spark, folder)))


def kpi_days_to_close(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.days_to_close(
        kpis.deal_facts(_deals(spark, folder)), read_table(spark, folder, "products")
    )


def kpi_deal_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.deal_totals(kpis.deal_facts(_deals(spark, folder)))


def kpi_chart_labels(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.summary_labels(_deals(spark, folder), read_table(spark, folder, "products"))


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_month_over_month(kpis.monthly_revenue(kpis.deal_facts(_deals(spark, folder))))


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_running_total(kpis.monthly_revenue(kpis.deal_facts(_deals(spark, folder))))


def kpi_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.run_dashboard_refresh(spark, folder, work_dir(spark, "dashboard"))


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def deals_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return deals.enrich_deals(*_read(spark, folder, "deals", "sales_teams", "products"))


def deals_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return deals.dedup_deals(_deals(spark, folder))


def deals_load_validated(spark: SparkSession, folder: str) -> DataFrame:
    return deals.load_validated(
        *_read(spark, folder, "deals", "sales_teams", "products"), work_dir(spark, "deals-load")
    )


def deals_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired table; its folder takes the place of the export in every deal job."""
    tables = _read(spark, folder, "deals", "sales_teams", "products", "accounts")
    return deals.write_repaired(*tables, work_dir(spark, "deals-repaired"))


def deal_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return deals.quality_report(*_read(spark, folder, "deals", "sales_teams", "products"))


def team_roster_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return deals.roster_conflicts(*_read(spark, folder, "deals", "sales_teams"))


def deal_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return deals.value_outliers(*_read(spark, folder, "deals", "products"))


def agent_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.agent_win_rate(_deals(spark, folder))


def agent_tenure_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.agent_tenure_win_rate(_deals(spark, folder))


def manager_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return sales.manager_scorecard(*_read(spark, folder, "deals", "sales_teams"))


def region_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.region_monthly_revenue(*_read(spark, folder, "deals", "sales_teams"))


def region_monthly_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.region_monthly_win_rate(*_read(spark, folder, "deals", "sales_teams"))


def region_workload_history(spark: SparkSession, folder: str) -> DataFrame:
    return workload.region_workload(*_read(spark, folder, "deals", "sales_teams"))


def won_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return sales.won_revenue_by_region(*_read(spark, folder, "deals", "sales_teams"))


def top_agents_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_agents_by_revenue(*_read(spark, folder, "deals", "sales_teams"))


def agent_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return sales.agent_monthly_rank(_deals(spark, folder))


def stage_volume_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return sales.stage_volume_by_agent(_deals(spark, folder))


def distinct_accounts_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    return sales.distinct_accounts_per_agent(_deals(spark, folder))


def engage_cohort_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.engage_cohort_win_rate(_deals(spark, folder))


def engage_cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sales.engage_cohort_funnel(_deals(spark, folder))


def open_deal_aging(spark: SparkSession, folder: str) -> DataFrame:
    return sales.open_deal_aging(_deals(spark, folder))


def open_deal_value(spark: SparkSession, folder: str) -> DataFrame:
    return sales.open_deal_value(*_read(spark, folder, "deals", "sales_teams", "products"))


def open_deal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.open_deal_forecast(*_read(spark, folder, "deals", "products"))


def deal_win_odds(
    spark: SparkSession, folder: str, keep: str | None = None, cutoff: dt.date = odds.CUTOFF
) -> DataFrame:
    """With ``keep``, the model stored there for this cutoff scores the deals without learning again."""
    tables = _read(spark, folder, "deals", "sales_teams", "products", "accounts")
    return odds.win_odds(*tables, _place(spark, "win-odds", keep), cutoff)


def deal_win_odds_errors(
    spark: SparkSession, folder: str, keep: str | None = None, cutoff: dt.date = odds.CUTOFF
) -> DataFrame:
    """How far the win odds were off on the held-out deals, beside the plain win rate, per run."""
    tables = _read(spark, folder, "deals", "sales_teams", "products", "accounts")
    out_dir = _place(spark, "win-odds", keep)
    odds.win_odds(*tables, out_dir, cutoff)
    return spark.read.parquet(f"{out_dir}/errors/*")


def days_to_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sales.days_to_close_quantiles(*_read(spark, folder, "deals", "products"))


def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_realization(*_read(spark, folder, "deals", "products"))


def price_cycle_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return sales.price_cycle_correlation(*_read(spark, folder, "deals", "products"))


def product_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_monthly_volume(*_read(spark, folder, "deals", "products"))


def series_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sales.series_win_rate(*_read(spark, folder, "deals", "products"))


def unknown_agents(spark: SparkSession, folder: str) -> DataFrame:
    return sales.unknown_agents(*_read(spark, folder, "deals", "sales_teams"))


def unmatched_product_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return sales.unmatched_product_spellings(*_read(spark, folder, "deals", "products"))


def account_won_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_won_revenue(*_read(spark, folder, "deals", "accounts"))


def sector_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.sector_win_rate(*_read(spark, folder, "deals", "accounts"))


def sector_days_to_close(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.sector_days_to_close(*_read(spark, folder, "deals", "accounts"))


def account_churn(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return accounts.account_churn(_deals(spark, folder), as_of)


def account_next_products(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.next_products(*_read(spark, folder, "deals", "products"))


def account_parent_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.parent_rollup(read_table(spark, folder, "accounts"))


def account_group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.group_revenue(*_read(spark, folder, "deals", "accounts"))


def _intake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "intake_raw")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_replies")


def intake_clean(spark: SparkSession, folder: str) -> DataFrame:
    return intake.clean_intake(_intake(spark, folder))


def intake_clean_truthy(spark: SparkSession, folder: str) -> DataFrame:
    return intake.clean_intake(_intake(spark, folder), mode="truthy")


def intake_triage_batch(spark: SparkSession, folder: str) -> DataFrame:
    return intake.triage_batch(_intake(spark, folder))


def intake_catch_up(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """Versions that only the periodic re-read delivered, triaged.

    With ``keep``, versions that earlier runs of this job or of the triage
    stream stored there are left out, and this run's are stored.
    """
    table = _place(spark, "catch-up", keep)
    triaged = None
    for stored in (table, f"{keep}/intake-triage/output") if keep else ():
        rows = read_existing(spark, stored)
        if rows is not None:
            keys = rows.select(*intake.VERSION_KEY)
            triaged = keys if triaged is None else triaged.unionByName(keys)
    fresh = intake.catch_up(_intake(spark, folder), triaged)
    if not keep:
        return fresh
    target = f"{table}/run={uuid.uuid4().hex}"
    fresh.write.parquet(target)
    return spark.read.parquet(target)


def intake_monthly_runs(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """With ``keep``, months that ran before are not run again."""
    base = _place(spark, "monthly-triage", keep)
    return runs.run_months(_intake(spark, folder), f"{base}/results", f"{base}/log")


def intake_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    return intake.edit_history(_intake(spark, folder))


def duplicate_clients(spark: SparkSession, folder: str) -> DataFrame:
    return intake.duplicate_clients(_intake(spark, folder))


def intake_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return intake.quality_report(_intake(spark, folder))


def profile_json(spark: SparkSession, folder: str) -> DataFrame:
    return intake.profile_versions_json(_intake(spark, folder))


def triage_prompt_build(spark: SparkSession, folder: str) -> DataFrame:
    return intake.prompts(intake.profile_versions_json(_intake(spark, folder)))


def triage_results_upsert(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    from ledgerline.plans.results import upsert_results

    raw = _intake(spark, folder)
    return upsert_results(
        intake.current_results(raw), _place(spark, "results", keep), intake.clean_intake(raw) if keep else None
    )


def urgency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return intake.urgency_distribution(intake.current_results(_intake(spark, folder)))


def instrument_demand(spark: SparkSession, folder: str) -> DataFrame:
    return intake.instrument_demand(intake.current_results(_intake(spark, folder)))


def triage_json_export(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.plans.results import export_json_lines

    return export_json_lines(
        intake.triage_batch(_intake(spark, folder)), work_dir(spark, "triage-json")
    )


def reply_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    return replies.contract_check(_replies(spark, folder))


def reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    return replies.parse_valid(_replies(spark, folder))


def reply_vocabulary_check(spark: SparkSession, folder: str) -> DataFrame:
    return replies.vocabulary_check(_replies(spark, folder))


def reply_repair_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return replies.repair_resolution(_replies(spark, folder), work_dir(spark, "resolution"))


def reply_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return replies.failure_report(_replies(spark, folder))


def reply_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return replies.latency_stats(_replies(spark, folder))


def triage_evidence_log(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    return replies.append_evidence(
        _intake(spark, folder), _replies(spark, folder), _place(spark, "evidence", keep) + "/log"
    )


def triage_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return replies.agreement(_intake(spark, folder), _replies(spark, folder))


def model_urgency_drift(spark: SparkSession, folder: str) -> DataFrame:
    return replies.urgency_drift(_intake(spark, folder), _replies(spark, folder))


def triage_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    return replies.turnaround(_intake(spark, folder), _replies(spark, folder))


def unscored_versions(spark: SparkSession, folder: str) -> DataFrame:
    return replies.unscored_versions(_intake(spark, folder), _replies(spark, folder))


def repeat_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return replies.repeat_scoring(_intake(spark, folder), _replies(spark, folder))


def repeat_scoring_cost(spark: SparkSession, folder: str) -> DataFrame:
    return replies.repeat_scoring_cost(
        _intake(spark, folder), _replies(spark, folder), read_table(spark, folder, "reply_usage")
    )


def _stream_dirs(spark: SparkSession, name: str, keep: str | None) -> tuple[str, str]:
    base = _place(spark, name, keep)
    return f"{base}/output", f"{base}/checkpoint"


def deals_stream_win_rate(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    from ledgerline.streaming import deals as deal_streams

    table, checkpoint = _stream_dirs(spark, "deal-win-rate", keep)
    query = deal_streams.start_win_rate_stream(
        deal_streams.read_deal_stream(spark, table_stream_path(folder, "deals")),
        table,
        checkpoint,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.parquet(table)


def intake_new_rows_stream(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    from ledgerline.streaming import intake as streams

    sink, checkpoint = _stream_dirs(spark, "intake-new-rows", keep)
    query = streams.start_new_rows(
        streams.read_intake_stream(spark, table_stream_path(folder, "intake_raw")),
        sink,
        checkpoint,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return spark.read.schema(INTAKE_RAW).parquet(sink)


def intake_dedup_stream(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    from ledgerline.streaming import intake as streams

    changelog, checkpoint = _stream_dirs(spark, "intake-versions", keep)
    query = streams.start_version_dedup(
        streams.read_intake_stream(spark, table_stream_path(folder, "intake_raw")),
        changelog,
        checkpoint,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return streams.read_versions(spark, changelog)


def intake_hourly_arrivals(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    from ledgerline.streaming import intake as streams

    partials, checkpoint = _stream_dirs(spark, "intake-hourly", keep)
    query = streams.start_hourly_arrivals(
        streams.read_intake_stream(spark, table_stream_path(folder, "intake_raw")),
        partials,
        checkpoint,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return streams.read_hourly_arrivals(spark, partials)


def intake_triage_stream(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    from ledgerline.streaming import intake as streams

    results, checkpoint = _stream_dirs(spark, "intake-triage", keep)
    query = streams.start_triage_stream(
        streams.read_intake_stream(spark, table_stream_path(folder, "intake_raw")),
        results,
        checkpoint,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return streams.read_triage_results(spark, results)


def intake_triage_scored(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """Every version triaged by the offline stand-in model; with ``keep`` only new ones are sent to it."""
    from ledgerline.plans import scoring

    return scoring.triage_with_model(
        _intake(spark, folder), scoring.offline_scorer, _place(spark, "scored", keep)
    )


def intake_scored_stream(
    spark: SparkSession, folder: str, keep: str | None = None, scorer_factory: ScorerFactory | None = None
) -> DataFrame:
    """Profile versions answered by a model as they arrive; by default the offline stand-in.

    With ``keep``, versions that were answered before are not sent to the model again.
    """
    from ledgerline.plans import scoring
    from ledgerline.streaming import intake as streams
    from ledgerline.streaming import scored

    answers, checkpoint = _stream_dirs(spark, "intake-answers", keep)
    query = scored.start_scored_stream(
        streams.read_intake_stream(spark, table_stream_path(folder, "intake_raw")),
        answers,
        checkpoint,
        scorer_factory or scoring.offline_scorer,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return scored.read_scored(spark, answers)


def triage_lawyer_approval(
    spark: SparkSession, folder: str, reviews: str | None = None, keep: str | None = None
) -> DataFrame:
    """Triages released by the reviews that land in the folder ``reviews``, by default among the tables; the others wait."""
    from ledgerline.streaming import approval

    intake_triage_stream(spark, folder, keep=(base := _place(spark, "approval", keep)))
    drafts, final = f"{base}/intake-triage/output", f"{base}/final"
    query = approval.start_approval(
        approval.read_draft_stream(spark, drafts),
        approval.read_review_stream(spark, reviews or table_path(folder, "reviews")),
        final,
        f"{base}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return approval.read_with_status(spark, drafts, final)
