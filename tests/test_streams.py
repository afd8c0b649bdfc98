"""Streams over a landing folder split into several files, one file per micro-batch.

Each stream's final table must equal the batch job over the whole table,
also when one file is delivered twice, and a restart must add nothing.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.schemas import DEALS, INTAKE_RAW
from ledgerline.streaming import deals as deal_streams
from ledgerline.streaming import intake as streams

ONCE = {"availableNow": True}


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, decimal.Decimal):
            return str(v)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def landing(spark, sf001, tmp_path_factory):
    """intake_raw and deals split into three files each by a key; one intake file lands twice."""
    root = tmp_path_factory.mktemp("landing")
    raw = spark.read.schema(INTAKE_RAW).parquet(f"{sf001}/intake_raw.parquet")
    for i in range(3):
        raw.where(F.pmod("row_number", F.lit(3)) == i).coalesce(1).write.parquet(f"{root}/intake/part{i}")
    raw.where(F.pmod("row_number", F.lit(3)) == 0).coalesce(1).write.parquet(f"{root}/intake/again")
    deals = spark.read.schema(DEALS).parquet(f"{sf001}/deals.parquet")
    for i in range(3):
        deals.where(F.pmod(F.hash("opportunity_id"), F.lit(3)) == i).coalesce(1).write.parquet(
            f"{root}/deals/part{i}"
        )
    return root


def _run(start, *args):
    q = start(*args, trigger=ONCE)
    q.awaitTermination()


def test_triage_stream_equals_batch_and_survives_restart(spark, landing, sf001, scratch):
    src = streams.read_intake_stream(spark, f"{landing}/intake/*", max_files_per_trigger=1)
    results, ck = f"{scratch}/results", f"{scratch}/ck"
    q = streams.start_triage_stream(src, results, ck, trigger=ONCE, json_dir=f"{scratch}/json")
    q.awaitTermination()
    _run(streams.start_triage_stream, src, results, ck)
    got = streams.read_triage_results(spark, results)
    assert spark.read.json(f"{scratch}/json").count() == got.count()
    want = jobs.intake_triage_batch(spark, sf001)
    assert _rows(got.drop("rationale")) == _rows(want.drop("rationale"))


def test_dedup_stream_counts_every_delivery(spark, landing, sf001, scratch):
    src = streams.read_intake_stream(spark, f"{landing}/intake/part*", max_files_per_trigger=1)
    _run(streams.start_version_dedup, src, f"{scratch}/log", f"{scratch}/ck")
    _run(streams.start_version_dedup, src, f"{scratch}/log", f"{scratch}/ck")
    got = streams.read_versions(spark, f"{scratch}/log")
    from ledgerline.plans import intake

    want = intake.versions(intake.clean_intake(spark.read.schema(INTAKE_RAW).parquet(f"{sf001}/intake_raw.parquet")))
    assert _rows(got) == _rows(want)


def test_new_rows_stream_emits_each_row_once(spark, landing, sf001, scratch):
    src = streams.read_intake_stream(spark, f"{landing}/intake/*", max_files_per_trigger=1)
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    _run(streams.start_new_rows, src, sink, ck)
    _run(streams.start_new_rows, src, sink, ck)
    got = spark.read.schema(INTAKE_RAW).parquet(sink)
    want = spark.read.schema(INTAKE_RAW).parquet(f"{sf001}/intake_raw.parquet").where("feed = 'poll'").distinct()
    assert got.count() == want.count()
    assert _rows(got) == _rows(want)


def test_hourly_arrivals_equal_batch_counts(spark, landing, sf001, scratch):
    src = streams.read_intake_stream(spark, f"{landing}/intake/part*", max_files_per_trigger=1)
    _run(streams.start_hourly_arrivals, src, f"{scratch}/p", f"{scratch}/ck")
    _run(streams.start_hourly_arrivals, src, f"{scratch}/p", f"{scratch}/ck")
    got = streams.read_hourly_arrivals(spark, f"{scratch}/p")
    raw = spark.read.schema(INTAKE_RAW).parquet(f"{sf001}/intake_raw.parquet")
    from ledgerline.functions import utc_hour

    want = raw.groupBy(utc_hour("delivered_at").alias("window_start"), "feed").agg(
        F.count("*").alias("deliveries"), F.countDistinct("row_number").alias("sheet_rows")
    )
    assert _rows(got.drop("window_end")) == _rows(want.select("window_start", "feed", "deliveries", "sheet_rows"))


def test_deal_win_rate_stream_equals_batch(spark, landing, sf001, scratch):
    src = deal_streams.read_deal_stream(spark, f"{landing}/deals/*", max_files_per_trigger=1)
    table, ck = f"{scratch}/monthly", f"{scratch}/ck"
    _run(deal_streams.start_win_rate_stream, src, table, ck)
    _run(deal_streams.start_win_rate_stream, src, table, ck)
    got = spark.read.parquet(table)
    want = jobs.kpi_monthly_win_rate(spark, sf001).drop("avg_win_rate")
    assert _rows(got) == _rows(want)


def test_files_landing_after_a_run_are_picked_up_on_restart(spark, sf001, scratch):
    raw = spark.read.schema(INTAKE_RAW).parquet(f"{sf001}/intake_raw.parquet")
    land = f"{scratch}/land"
    results, ck = f"{scratch}/results", f"{scratch}/ck"
    parts = [raw.where(F.pmod("row_number", F.lit(3)) == i) for i in range(3)]
    for i in range(2):
        parts[i].coalesce(1).write.parquet(f"{land}/part{i}")
    _run(streams.start_triage_stream, streams.read_intake_stream(spark, f"{land}/*"), results, ck)
    first = streams.read_triage_results(spark, results).count()
    parts[2].coalesce(1).write.parquet(f"{land}/part2")
    _run(streams.start_triage_stream, streams.read_intake_stream(spark, f"{land}/*"), results, ck)
    got = streams.read_triage_results(spark, results)
    want = jobs.intake_triage_batch(spark, sf001)
    assert 0 < first < got.count()
    assert _rows(got.drop("rationale")) == _rows(want.drop("rationale"))


def test_fresh_checkpoint_keeps_earlier_results(spark, sf001, scratch):
    raw = spark.read.schema(INTAKE_RAW).parquet(f"{sf001}/intake_raw.parquet")
    land = f"{scratch}/land"
    for i in range(2):
        raw.where(F.pmod("row_number", F.lit(2)) == i).coalesce(1).write.parquet(f"{land}/part{i}")
    results = f"{scratch}/results"
    src = streams.read_intake_stream(spark, f"{land}/*", max_files_per_trigger=1)
    _run(streams.start_triage_stream, src, results, f"{scratch}/ck1")
    # The same files again under a new checkpoint, in one batch: nothing is lost or repeated.
    _run(streams.start_triage_stream, streams.read_intake_stream(spark, f"{land}/*"), results, f"{scratch}/ck2")
    got = streams.read_triage_results(spark, results)
    want = jobs.intake_triage_batch(spark, sf001)
    assert _rows(got.drop("rationale")) == _rows(want.drop("rationale"))


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    for name in ("deals", "intake_raw"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.deals_stream_win_rate, jobs.intake_dedup_stream):
        as_file, as_folder = job(spark, sf001), job(spark, scratch)
        assert as_file.count() > 0
        assert as_folder.exceptAll(as_file).isEmpty() and as_file.exceptAll(as_folder).isEmpty()
