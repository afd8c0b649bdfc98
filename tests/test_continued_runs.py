"""Jobs that keep a folder go on from their last run."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from ledgerline.plans import jobs, scoring
from ledgerline.schemas import INTAKE_RAW
from ledgerline.sources.tables import read_table
from ledgerline.streaming import intake as streams

# Invented deliveries of two sheet rows; the second run sees an edit of row 2 and a new row 4.
T0 = dt.datetime(2024, 3, 1, 12, 0)


def _delivery(row, name, age, feed, hours):
    values = {
        "row_number": row, "name": name, "age": age, "marital_status": "Single", "has_children": "FALSE",
        "owns_property": "FALSE", "has_business": "FALSE", "feed": feed, "delivered_at": T0 + dt.timedelta(hours=hours),
    }
    return tuple(values[f.name] for f in INTAKE_RAW.fields)


FIRST = [_delivery(2, "Ann Example", "40", "schedule", 0), _delivery(3, "Bo Example", "70", "poll", 0)]
SECOND = [_delivery(2, "Ann Example", "41", "schedule", 5), _delivery(4, "Cy Example", "30", "schedule", 5)]


@pytest.fixture
def folders(spark, scratch):
    out = []
    for name, rows in (("one", FIRST), ("two", SECOND)):
        spark.createDataFrame(rows, INTAKE_RAW).write.parquet(f"{scratch}/{name}/intake_raw.parquet")
        out.append(f"{scratch}/{name}")
    return out


def test_results_count_versions_of_all_runs(spark, folders, scratch):
    keep = f"{scratch}/keep"
    jobs.triage_results_upsert(spark, folders[0], keep)
    for _ in range(2):  # the same input again changes nothing
        after = jobs.triage_results_upsert(spark, folders[1], keep)
        assert {r.row_number: r.versions for r in after.collect()} == {2: 2, 3: 1, 4: 1}


def test_catch_up_leaves_out_what_it_triaged_before(spark, folders, scratch):
    keep = f"{scratch}/keep"
    got = [[(r.row_number, r.age) for r in jobs.intake_catch_up(spark, f, keep).orderBy("row_number").collect()]
           for f in (folders[0], folders[0], folders[1])]
    assert got == [[(2, 40)], [], [(2, 41), (4, 30)]]


def _no_calls():
    def score(prompts: pd.DataFrame) -> pd.Series:
        raise AssertionError("the model was asked again")

    return score


def test_answered_versions_are_not_sent_again(spark, folders, scratch):
    raw = read_table(spark, folders[0], "intake_raw")
    first = scoring.triage_with_model(raw, scoring.offline_scorer, f"{scratch}/scored").collect()
    again = scoring.triage_with_model(raw, _no_calls, f"{scratch}/scored").collect()
    assert len(first) == 2 and sorted(first) == sorted(again)


def test_stream_asks_the_model_once_per_version(spark, folders, scratch):
    results, replies = f"{scratch}/results", f"{scratch}/results-replies"
    for scorer in (scoring.offline_scorer, _no_calls):
        query = streams.start_triage_stream(
            streams.read_intake_stream(spark, f"{scratch}/*/intake_raw.parquet", max_files_per_trigger=1),
            results, f"{scratch}/ck", trigger={"availableNow": True}, scorer_factory=scorer,
        )
        query.awaitTermination()
        got = {(r.row_number, r.age): r.urgency_flag for r in streams.read_triage_results(spark, results).collect()}
        assert got == {(2, 40): "Low", (2, 41): "Low", (3, 70): "High", (4, 30): "Low"}
        assert spark.read.parquet(f"{replies}/*/*/attempt=1").count() == 4
