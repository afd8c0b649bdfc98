"""Triages reach the final table only after their review, in whatever order both arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.schemas import VERSION_KEY
from ledgerline.streaming import approval


def _version(r):
    return tuple(r[k] for k in VERSION_KEY)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reviews_release_triages(spark, data_dir, tables, scratch):
    folder, reviews = f"{data_dir}/{tables}", f"{scratch}/reviews"
    triaged = jobs.intake_triage_batch(spark, folder)
    drafts = {_version(r): r for r in triaged.collect()}
    key = F.pmod("row_number", F.lit(4))
    edit = F.when(key == 1, F.array(F.lit("Irrevocable Trust"))).alias("recommended_instruments")

    def land(rows, name):
        rows.select(*VERSION_KEY, edit).coalesce(1).write.parquet(f"{reviews}/{name}")

    def check(reviewed):
        rows = jobs.triage_lawyer_approval(spark, folder, reviews, keep=scratch).collect()
        assert {_version(r) for r in rows} == set(drafts) and len(rows) == len(drafts)
        for r in rows:
            draft = drafts[_version(r)]
            if r.row_number % 4 not in reviewed:
                assert (r.status, r.client_name, r.rationale, r.urgency_flag, r.recommended_instruments) == ("waiting", *[None] * 4)
                continue
            assert (r.client_name, r.rationale, r.urgency_flag) == (draft.client_name, draft.rationale, draft.urgency_flag)
            edited = r.row_number % 4 == 1
            assert r.status == ("edited" if edited else "approved")
            assert r.recommended_instruments == (["Irrevocable Trust"] if edited else draft.recommended_instruments)

    # These reviews are there before the first triage.
    land(triaged.where(key == 0), "first")
    check({0})
    # A later one releases what has waited since; repeated reviews change nothing.
    land(triaged.where(key < 2), "second")
    check({0, 1})
    check({0, 1})
    base = f"{scratch}/approval"
    waiting = approval.waiting_triages(spark, f"{base}/intake-triage/output", f"{base}/final").collect()
    assert {_version(r) for r in waiting} == {v for v in drafts if v[0] % 4 > 1}
    assert all(r.rationale for r in waiting)
