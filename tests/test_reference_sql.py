"""Each job whose result SQL can state is compared with its reference SQL run by DuckDB.

Both run over the same Parquet tables, at sf0.01 and on the folder of odd rows
(nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from ledgerline.plans import accounts, blocks, deals, forecast, jobs, kpis, sales, workload

TABLES = ["deals", "sales_teams", "products", "accounts", "intake_raw", "model_replies"]

BLOCK_CASES = {
    "project_rename": blocks.PROJECT_RENAME_SQL,
    "derive_columns": blocks.DERIVE_COLUMNS_SQL,
    "filter_won": blocks.FILTER_WON_SQL,
    "filter_closed": blocks.FILTER_CLOSED_SQL,
    "drop_missing": blocks.DROP_MISSING_SQL,
    "join_lookup_left": blocks.JOIN_LOOKUP_LEFT_SQL,
    "join_normalized_key": blocks.JOIN_NORMALIZED_KEY_SQL,
    "join_canonical_name": blocks.JOIN_CANONICAL_NAME_SQL,
    "agg_value_counts": blocks.AGG_VALUE_COUNTS_SQL,
    "agg_conditional_count": blocks.AGG_CONDITIONAL_COUNT_SQL,
    "agg_mean_of_rates": blocks.AGG_MEAN_OF_RATES_SQL,
    "sort_by_month": blocks.SORT_BY_MONTH_SQL,
    "fn_normalize_key": blocks.FN_NORMALIZE_KEY_SQL,
    "fn_days_between": blocks.FN_DAYS_BETWEEN_SQL,
    "fn_month_bucket": blocks.FN_MONTH_BUCKET_SQL,
    "fn_round_half_even": blocks.FN_ROUND_HALF_EVEN_SQL,
}

CASES = {
    "kpi_stage_volume": kpis.STAGE_VOLUME_SQL,
    "kpi_monthly_win_rate": kpis.MONTHLY_WIN_RATE_SQL,
    "kpi_won_by_region": kpis.WON_BY_REGION_SQL,
    "kpi_monthly_revenue": kpis.MONTHLY_REVENUE_SQL,
    "kpi_days_to_close": kpis.DAYS_TO_CLOSE_SQL,
    "kpi_deal_totals": kpis.DEAL_TOTALS_SQL,
    "revenue_month_over_month": kpis.REVENUE_MONTH_OVER_MONTH_SQL,
    "revenue_running_total": kpis.REVENUE_RUNNING_TOTAL_SQL,
    "deals_enriched": deals.ENRICHED_SQL,
    "deals_dedup": deals.DEDUP_SQL,
    "deals_load_validated": deals.VALIDATED_SQL,
    "deal_quality_report": deals.QUALITY_REPORT_SQL,
    "team_roster_conflicts": deals.ROSTER_CONFLICTS_SQL,
    "deal_value_outliers": deals.VALUE_OUTLIERS_SQL,
    "agent_win_rate": sales.AGENT_WIN_RATE_SQL,
    "agent_tenure_win_rate": sales.AGENT_TENURE_WIN_RATE_SQL,
    "manager_scorecard": sales.MANAGER_SCORECARD_SQL,
    "region_monthly_revenue": sales.REGION_MONTHLY_REVENUE_SQL,
    "region_monthly_win_rate": sales.REGION_MONTHLY_WIN_RATE_SQL,
    "won_revenue_by_region": sales.WON_REVENUE_BY_REGION_SQL,
    "top_agents_by_revenue": sales.TOP_AGENTS_BY_REVENUE_SQL,
    "agent_monthly_rank": sales.AGENT_MONTHLY_RANK_SQL,
    "stage_volume_by_agent": sales.STAGE_VOLUME_BY_AGENT_SQL,
    "engage_cohort_win_rate": sales.ENGAGE_COHORT_WIN_RATE_SQL,
    "engage_cohort_funnel": sales.ENGAGE_COHORT_FUNNEL_SQL,
    "open_deal_aging": sales.OPEN_DEAL_AGING_SQL,
    "open_deal_value": sales.OPEN_DEAL_VALUE_SQL,
    "open_deal_forecast": forecast.OPEN_DEAL_FORECAST_SQL,
    "price_realization": sales.PRICE_REALIZATION_SQL,
    "price_cycle_correlation": sales.PRICE_CYCLE_CORRELATION_SQL,
    "product_monthly_volume": sales.PRODUCT_MONTHLY_VOLUME_SQL,
    "series_win_rate": sales.SERIES_WIN_RATE_SQL,
    "unknown_agents": sales.UNKNOWN_AGENTS_SQL,
    "unmatched_product_spellings": sales.UNMATCHED_PRODUCT_SPELLINGS_SQL,
    "account_won_revenue": accounts.ACCOUNT_WON_REVENUE_SQL,
    "sector_win_rate": accounts.SECTOR_WIN_RATE_SQL,
    "sector_days_to_close": accounts.SECTOR_DAYS_TO_CLOSE_SQL,
    "account_churn": accounts.ACCOUNT_CHURN_SQL,
    "account_next_products": accounts.NEXT_PRODUCTS_SQL,
    "region_workload_history": workload.REGION_WORKLOAD_SQL,
    "account_parent_rollup": accounts.PARENT_ROLLUP_SQL,
    "account_group_revenue": accounts.GROUP_REVENUE_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


def _compare(df, duck, sql):
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    _compare(getattr(jobs, name)(spark, folder), duck, CASES[name])


@pytest.mark.parametrize("name", sorted(BLOCK_CASES))
def test_block_matches_reference_sql(spark, folder, duck, name):
    _compare(getattr(blocks, name)(spark, folder), duck, BLOCK_CASES[name])
