"""Win odds: who gets one, how far they are off, and the stored model."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import jobs, odds


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_odds_cover_open_and_held_out_deals(spark, data_dir, tables, scratch, monkeypatch):
    folder = f"{data_dir}/{tables}"
    rows = jobs.deal_win_odds(spark, folder, keep=scratch).collect()
    deals = {r["opportunity_id"]: r for r in pq.read_table(f"{folder}/deals.parquet").to_pylist()}
    cutoff = dt.date(2025, 10, 1)
    closed = {i for i, r in deals.items() if r["deal_stage"] in ("Won", "Lost") and r["close_date"]}
    held_out = {i for i in closed if deals[i]["close_date"] >= cutoff}
    working = {i for i, r in deals.items() if r["deal_stage"] == "Engaging"}
    assert {(r.opportunity_id, r.held_out) for r in rows} == {(i, True) for i in held_out} | {(i, False) for i in working}
    assert len(rows) == len(held_out) + len(working)
    assert all(0 <= r.win_probability <= 1 for r in rows)

    # Deals alike in what is known while they are open have the same odds.
    alike = {}
    for r in rows:
        d = deals[r.opportunity_id]
        alike.setdefault(tuple(d[c] for c in ("sales_agent", "product", "account", "engage_date")), set()).add(r.win_probability)
    assert all(len(p) == 1 for p in alike.values())

    learned = [deals[i]["deal_stage"] == "Won" for i in closed - held_out]
    win_rate = sum(learned) / len(learned)
    won = {i: float(deals[i]["deal_stage"] == "Won") for i in held_out}
    plain = sum((win_rate - w) ** 2 for w in won.values()) / len(won)
    ours = sum((r.win_probability - won[r.opportunity_id]) ** 2 for r in rows if r.held_out) / len(won)
    assert ours <= 1.05 * plain

    # A later run uses the stored model and reports the same errors.
    monkeypatch.setattr(odds, "learn", None)
    reported = jobs.deal_win_odds_errors(spark, folder, keep=scratch).collect()
    assert len(reported) == 2
    for r in reported:
        assert (r.held_out_deals, r.model_error, r.win_rate_error) == (len(won), pytest.approx(ours), pytest.approx(plain))


def test_what_agents_win_shows_in_the_odds(spark):
    day = dt.date(2025, 1, 1)
    rows = [(f"{agent}{i}", agent, "P", None, "Won" if i % 10 < won else "Lost", day, day, None)
            for agent, won in (("Ada", 9), ("Bo", 2)) for i in range(1000)]
    rows += [(f"open{i}", agent, None, None, "Engaging", None, None, None) for i, agent in enumerate(["Ada", " BO ", "new", None])]
    from ledgerline.schemas import ACCOUNTS, DEALS, PRODUCTS, SALES_TEAMS

    empty = [spark.createDataFrame([], schema) for schema in (SALES_TEAMS, PRODUCTS, ACCOUNTS)]
    traits = odds.deal_traits(spark.createDataFrame(rows, DEALS), *empty)
    model = odds.learn(traits.where("close_date is not null"))
    got = {r.opportunity_id: r.win_probability for r in odds.score(traits.where("close_date is null"), model).collect()}
    assert got["open0"] > 0.7 and got["open1"] < 0.4
    assert 0.4 < got["open2"] < 0.7 and got["open2"] == got["open3"]
    nothing = odds.learn(traits.limit(0))
    assert [r.win_probability for r in odds.score(traits.limit(2), nothing).collect()] == [0.5, 0.5]
