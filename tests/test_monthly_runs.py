"""Monthly triage runs against a plain Python account of every run."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerline.plans import jobs, runs, scoring
from ledgerline.schemas import VERSION_KEY


def _plain_ledger(cleaned):
    """What each month's run does, from cleaned deliveries."""
    by_month = {}
    for r in cleaned:
        by_month.setdefault(f"{r.delivered_at:%Y-%m}", []).append(r)
    seen, current, out = set(), {}, []

    def order(r):
        profile = [(v is not None, v) for v in (r[k] for k in VERSION_KEY[1:])]
        return r.delivered_at, r.feed == "poll", profile

    for month in sorted(by_month):
        rows = by_month[month]
        versions = {tuple(r[k] for k in VERSION_KEY) for r in rows}
        latest = {}
        for r in rows:
            if r.row_number not in latest or order(r) > order(latest[r.row_number]):
                latest[r.row_number] = r
        now = {n: tuple(r[k] for k in VERSION_KEY) for n, r in latest.items()}
        added = sum(n not in current for n in now)
        replaced = sum(n in current and current[n] != v for n, v in now.items())
        current |= now
        out.append((month, len(rows), len(versions - seen), len(versions & seen), added, replaced, len(current)))
        seen |= versions
    return out


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_runs_continue_and_repeat(spark, data_dir, tables, scratch):
    folder = f"{data_dir}/{tables}"
    got = sorted(map(tuple, jobs.intake_monthly_runs(spark, folder, keep=scratch).collect()))
    assert got == _plain_ledger(jobs.intake_clean(spark, folder).collect())
    results, log = f"{scratch}/monthly-triage/results", f"{scratch}/monthly-triage/log"
    upserted = _sorted(jobs.triage_results_upsert(spark, folder))
    assert _sorted(runs.read_results(spark, results)) == upserted
    logged = Counter(tuple(r) for r in spark.read.parquet(log).select(*VERSION_KEY).collect())
    batch = {tuple(r)[:7] for r in jobs.intake_triage_batch(spark, folder).collect()}
    assert set(logged) == batch and set(logged.values()) == {1}

    # Repeating one run by hand, as after a crash, changes nothing; nor does repeating all.
    raw = spark.read.parquet(f"{folder}/intake_raw.parquet")
    month = got[3][0]
    runs.run_month(raw.where(f"date_format(delivered_at, 'yyyy-MM') = '{month}'"), month, results, log)
    assert sorted(map(tuple, runs.run_months(raw, results, log).collect())) == got
    assert _sorted(runs.read_results(spark, results)) == upserted
    assert spark.read.parquet(log).count() == len(batch)


def test_runs_with_a_model(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/intake_raw.parquet").where("delivered_at < '2025-03-01'")
    ledger = runs.run_months(raw, f"{scratch}/results", f"{scratch}/log", scoring.offline_scorer).collect()
    assert [r.run_month for r in sorted(ledger)] == ["2025-01", "2025-02"]
    rows = runs.read_results(spark, f"{scratch}/results").collect()
    assert rows and all(r.rationale.endswith("under the standard triage rules.") for r in rows)


def test_no_deliveries_no_runs(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/intake_raw.parquet").limit(0)
    assert runs.run_months(raw, f"{scratch}/results", f"{scratch}/log").count() == 0
