"""The scored stream pays for each answer once, whatever happens between its steps."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.plans import jobs, scoring
from ledgerline.streaming import intake as streams
from ledgerline.streaming import scored

ONCE = {"availableNow": True}


def _paid_scorer(bills: str, closed: str = ""):
    """A stand-in model, made up for the test, that bills each prompt in a folder of files.

    It cuts its first answer short on even sheet rows and every answer on
    multiples of 6.  While the file ``closed`` exists it refuses repairs.
    """

    def factory():
        answer = scoring.offline_scorer()

        def score(prompts: pd.DataFrame) -> pd.Series:
            repairing = prompts["user_message"].str.contains("did not meet the required format", regex=False)
            if repairing.any() and os.path.exists(closed):
                raise ConnectionError("the model is out of reach")
            profiles = [json.JSONDecoder().raw_decode(m, m.index("{"))[0] for m in prompts["user_message"]]
            with open(f"{bills}/{uuid.uuid4().hex}", "w") as file:
                file.writelines(json.dumps([int(r), p]) + "\n" for r, p in zip(repairing, profiles))
            row = pd.Series([p["row_number"] for p in profiles])
            cut = (row % 6 == 0) | ((row % 2 == 0) & ~repairing)
            replies = answer(prompts)
            return replies.where(~cut, replies.str[:30])

        return score

    return factory


def _bills(folder):
    return Counter(line for name in os.listdir(folder) for line in open(f"{folder}/{name}"))


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The intake table in three files, the last of which repeats the first."""
    root = tmp_path_factory.mktemp("landing")
    raw = spark.read.parquet(f"{sf0001}/intake_raw.parquet")
    for i, part in enumerate((0, 1, 0)):
        raw.where(f"row_number % 2 = {part}").coalesce(1).write.parquet(f"{root}/part{i}")
    return str(root)


def _run(spark, landing, store, checkpoint, factory):
    stream = streams.read_intake_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    scored.start_scored_stream(stream, store, checkpoint, factory, trigger=ONCE).awaitTermination()


def test_nothing_is_paid_twice(spark, landing, sf0001, tmp_path):
    bills, closed = tmp_path / "bills", tmp_path / "closed"
    bills.mkdir()
    closed.touch()
    factory = _paid_scorer(str(bills), str(closed))
    store, checkpoint = f"{tmp_path}/store", f"{tmp_path}/ck"
    # The first run stops between the answers and their repair.
    with pytest.raises(StreamingQueryException):
        _run(spark, landing, store, checkpoint, factory)
    assert _bills(bills)
    closed.unlink()
    _run(spark, landing, store, checkpoint, factory)
    _run(spark, landing, store, checkpoint, factory)
    _run(spark, landing, store, f"{tmp_path}/fresh-ck", factory)

    versions = {r.profile_json for r in jobs.profile_json(spark, sf0001).collect()}
    paid = _bills(bills)
    assert set(paid.values()) == {1}
    asked = Counter(json.dumps(json.loads(line)[1], separators=(",", ":"), ensure_ascii=False) for line in paid)
    assert set(asked) == versions

    ruled = {tuple(r)[:7]: r for r in jobs.intake_triage_batch(spark, sf0001).collect()}
    rows = scored.read_scored(spark, store).collect()
    assert {tuple(r)[:7] for r in rows} == set(ruled) and len(rows) == len(ruled)
    for r in rows:
        assert r.attempts == (1 if r.row_number % 2 else 2)
        if r.row_number % 6 == 0:
            assert (r.status, r.client_name, r.recommended_instruments, r.urgency_flag) == ("failed", None, None, None)
        else:
            rule = ruled[tuple(r)[:7]]
            assert (r.status, r.client_name, r.urgency_flag) == ("ok", rule.client_name or "", rule.urgency_flag)
            assert r.recommended_instruments == rule.recommended_instruments and r.rationale


def test_an_empty_store_has_no_results(spark, scratch):
    assert scored.read_scored(spark, f"{scratch}/none").count() == 0


def test_odd_rows_are_answered_once_each(spark, data_dir, scratch):
    got = jobs.intake_scored_stream(spark, f"{data_dir}/odd", keep=scratch).collect()
    again = jobs.intake_scored_stream(spark, f"{data_dir}/odd", keep=scratch).collect()
    want = {tuple(r)[:7] for r in jobs.intake_triage_batch(spark, f"{data_dir}/odd").collect()}
    assert {tuple(r)[:7] for r in got} == want and len(got) == len(want)
    assert sorted(map(str, again)) == sorted(map(str, got))
