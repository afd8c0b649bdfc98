"""Dashboard KPIs on a small deal table built here, and agreement with the published numbers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import kpis

D = dt.date
# Invented agents and products for the test.
TEAMS = [("ann", "m1", "Central"), ("bo", "m1", "East"), ("cy", "m2", "West")]
PRODUCTS = [("GTX Pro", "GTX", Decimal("4821.00")), ("GTX Basic", "GTX", Decimal("550.00")),
            ("MG Special", "MG", Decimal("55.00")), ("GTK 500", "GTK", Decimal("26768.00"))]
DEALS = [
    ("X01", "ann", "GTXPro", None, "Won", D(2017, 1, 1), D(2017, 1, 11), "4800"),
    ("X02", "ann", "GTX Pro", None, "Won", D(2017, 1, 5), D(2017, 2, 5), "5000"),
    ("X03", "bo", "MG Special", None, "Lost", D(2017, 1, 2), D(2017, 1, 20), "0"),
    ("X04", "bo", "mg special", None, "Won", D(2017, 1, 10), D(2017, 1, 13), "50"),
    ("X05", "cy", "Unlisted", None, "Won", D(2017, 2, 1), D(2017, 2, 8), "700"),
    ("X06", "zed", "GTK 500", None, "Won", None, D(2017, 2, 20), "26000"),
    ("X07", "cy", "GTX Basic", None, "Lost", D(2017, 2, 1), D(2017, 3, 1), "0"),
    ("X08", "cy", "GTX Basic", None, "Engaging", D(2017, 3, 1), None, None),
    ("X09", "bo", "GTX Basic", None, "won", D(2017, 1, 1), D(2017, 1, 2), "500"),
    ("X10", "ann", "GTX Basic", None, "Won", D(2017, 1, 1), D(2017, 4, 1), None),
    ("X11", "bo", "GTX Basic", None, "Won", D(2017, 1, 1), None, "600"),
]


@pytest.fixture
def deal_frames(spark):
    from ledgerline.schemas import DEALS as DEAL_SCHEMA, PRODUCTS as PS, SALES_TEAMS as TS

    rows = [(*r[:7], Decimal(r[7]) if r[7] is not None else None) for r in DEALS]
    return (
        spark.createDataFrame(rows, DEAL_SCHEMA),
        spark.createDataFrame(TEAMS, TS),
        spark.createDataFrame(PRODUCTS, PS),
    )


def test_stage_volume_always_four(deal_frames):
    deals, _, _ = deal_frames
    got = [tuple(r) for r in kpis.stage_volume(kpis.deal_facts(deals)).collect()]
    assert got == [(1, "Prospecting", 0), (2, "Engaging", 1), (3, "Won", 7), (4, "Lost", 2)]


def test_monthly_win_rate_and_mean_of_rates(deal_frames):
    deals, _, _ = deal_frames
    rows = kpis.monthly_win_rate(kpis.deal_facts(deals)).collect()
    assert [(r.close_month, r.deals, r.wins, r.win_rate) for r in rows] == [
        ("2017-01", 3, 2, 66.7), ("2017-02", 3, 3, 100.0), ("2017-03", 1, 0, 0.0), ("2017-04", 1, 1, 100.0)
    ]
    assert all(r.avg_win_rate == pytest.approx(66.675) for r in rows)


def test_won_by_region_counts_not_revenue(deal_frames):
    deals, teams, _ = deal_frames
    got = [tuple(r) for r in kpis.won_by_region(kpis.deal_facts(deals), teams).collect()]
    assert got == [("West", 1, 16.7), ("East", 2, 33.3), ("Central", 3, 50.0)]


def test_monthly_revenue_skips_unvalued(deal_frames):
    deals, _, _ = deal_frames
    got = [tuple(r) for r in kpis.monthly_revenue(kpis.deal_facts(deals)).collect()]
    assert got == [("2017-01", Decimal("4850.00")), ("2017-02", Decimal("31700.00"))]


def test_days_to_close_by_catalogue_product(deal_frames):
    deals, _, products = deal_frames
    got = [tuple(r) for r in kpis.days_to_close(kpis.deal_facts(deals), products).collect()]
    assert got == [("MG Special", 3.0), ("GTX Pro", 20.5), ("GTX Basic", 90.0)]


def test_totals_count_every_row(deal_frames):
    deals, _, _ = deal_frames
    assert tuple(kpis.deal_totals(kpis.deal_facts(deals)).first()) == (11, 7)


def test_chart_labels(deal_frames):
    deals, _, products = deal_frames
    facts = kpis.deal_facts(deals)
    labels = {
        (r.metric, r.item): r.text
        for r in kpis.chart_labels(
            kpis.days_to_close(facts, products),
            kpis.monthly_win_rate(facts),
            kpis.monthly_revenue(facts),
            kpis.stage_volume(facts),
        ).collect()
    }
    assert labels[("days_to_close", "GTX Pro")] == "20 days"
    assert labels[("avg_win_rate", "")] == "Avg 66.7%"
    assert labels[("monthly_revenue", "2017-01")] == "$4,850"
    assert labels[("monthly_revenue", "2017-02")] == "$31,700"
    assert labels[("stage_volume", "Won")] == "7"


def test_summary_gives_the_same_kpis_as_raw_deals(deal_frames):
    deals, teams, products = deal_frames
    facts, summary = kpis.deal_facts(deals), kpis.summarize_deals(deals)
    part = {
        kpis.stage_volume: kpis.STAGE_SET, kpis.monthly_win_rate: kpis.MONTH_SET,
        kpis.won_by_region: kpis.AGENT_SET, kpis.monthly_revenue: kpis.MONTH_SET,
        kpis.days_to_close: kpis.PRODUCT_SET, kpis.deal_totals: kpis.STAGE_SET,
    }
    for fn, args in [
        (kpis.stage_volume, ()),
        (kpis.monthly_win_rate, ()),
        (kpis.won_by_region, (teams,)),
        (kpis.monthly_revenue, ()),
        (kpis.days_to_close, (products,)),
        (kpis.deal_totals, ()),
    ]:
        assert fn(facts, *args).collect() == fn(kpis.summary_part(summary, part[fn]), *args).collect()


def test_dashboard_refresh_matches_each_kpi(spark, sf0001, scratch):
    from ledgerline.plans import jobs

    published = {
        (r.metric, r.label): r.value
        for r in jobs.kpi_dashboard_refresh(spark, sf0001).collect()
    }
    expected = {}
    for metric, job, label, value in [
        ("stage_volume", jobs.kpi_stage_volume, "deal_stage", "deals"),
        ("monthly_win_rate", jobs.kpi_monthly_win_rate, "close_month", "win_rate"),
        ("won_by_region", jobs.kpi_won_by_region, "region", "deals"),
        ("monthly_revenue", jobs.kpi_monthly_revenue, "close_month", "close_value"),
        ("days_to_close", jobs.kpi_days_to_close, "product_name", "avg_days"),
    ]:
        for r in job(spark, sf0001).collect():
            expected[(metric, r[label])] = float(r[value])
    totals = jobs.kpi_deal_totals(spark, sf0001).first()
    expected[("total_deals", "")] = float(totals.total_deals)
    expected[("won_deals", "")] = float(totals.won_deals)
    assert published == expected
