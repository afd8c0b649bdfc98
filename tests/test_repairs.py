"""Repaired deals, duplicate clients and the cost of repeated scoring against plain Python."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import deals, intake, jobs
from ledgerline.schemas import DEALS, INTAKE_RAW, STAGES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _fold(text):
    return text.strip().lower()


def _squash(text):
    return text.replace(" ", "").lower()


def test_deals_get_listed_spellings(spark, folder, scratch):
    lists = {
        "deal_stage": (STAGES, _fold),
        "sales_agent": ([r["sales_agent"] for r in _rows(folder, "sales_teams")], _fold),
        "product": ([r["product"] for r in _rows(folder, "products")], _squash),
        "account": ([r["account"] for r in _rows(folder, "accounts")], _fold),
    }
    by_key = {c: {} for c in lists}
    for column, (names, key) in lists.items():
        for name in sorted(names, key=str.encode, reverse=True):
            by_key[column][key(name)] = name
    want = {}
    for deal in _rows(folder, "deals"):
        changed = []
        for column, (names, key) in lists.items():
            value = deal[column]
            if value is not None and value not in set(names) and key(value) in by_key[column]:
                deal[column] = by_key[column][key(value)]
                changed.append(column)
        want[deal["opportunity_id"]] = {**deal, "repaired": changed}
    out = jobs.deals_repaired(spark, folder)
    got = [r.asDict() for r in out.collect()]
    assert len(got) == len(want)
    assert {r["opportunity_id"]: r for r in got} == want
    assert any(r["repaired"] for r in got)

    # The folder takes the place of the export, and repairing it again changes nothing.
    place = out.inputFiles()[0].rpartition("/deals.parquet")[0]
    again = jobs.deals_repaired(spark, place).collect()
    assert not any(r.repaired for r in again)
    stages = {r.deal_stage: r.deals for r in jobs.kpi_stage_volume(spark, place).collect()}
    assert stages == {s: sum(r["deal_stage"] == s for r in got) for s in STAGES}


def test_of_several_names_with_one_key_the_smallest_is_taken(spark):
    names = spark.createDataFrame([("bo",), ("Bo",), (" BO",)], "sales_agent string")
    rows = [(str(i), a, None, None, None, None, None, None) for i, a in enumerate(["BO ", "bo", " BO", None, "Bob"])]
    empty = {c: spark.createDataFrame([], f"{c} string") for c in ("product", "account")}
    out = deals.repair_deals(spark.createDataFrame(rows, DEALS), names, empty["product"], empty["account"])
    assert [r.sales_agent for r in out.orderBy("opportunity_id").collect()] == [" BO", "bo", " BO", None, "Bob"]


def _name_key(name):
    if name.count(",") == 1:
        last, _, first = name.partition(",")
        name = f"{first} {last}"
    return re.sub(r"\s+", " ", name).strip().lower()


def test_clients_on_several_rows(spark, folder):
    current = intake.current_versions(jobs.intake_clean(spark, folder)).collect()
    clients = {}
    for r in sorted(current, key=lambda r: r.row_number):
        if r.name is not None and _name_key(r.name):
            clients.setdefault(_name_key(r.name), []).append((r.row_number, r.age))
    want = {k: ([n for n, _ in rows], [a for _, a in rows]) for k, rows in clients.items() if len(rows) > 1}
    got = jobs.duplicate_clients(spark, folder).collect()
    assert {r.name_key: (r.row_numbers, r.ages) for r in got} == want
    assert all(r.clients == len(r.row_numbers) for r in got) and len(got) == len(want)


def test_name_order_case_and_spacing_do_not_matter(spark):
    # Names made up for the test.
    names = ["Ada  Long", " long,ADA ", "Long, Ada", "Long, Ada, Dr", "O'Neil", "o'neil", "Zoë", "Zoe", ",", None, " "]
    rows = [(i, n, "1", None, None, None, None, "poll", None) for i, n in enumerate(names)]
    got = intake.duplicate_clients(spark.createDataFrame(rows, INTAKE_RAW)).collect()
    assert {r.name_key: r.row_numbers for r in got} == {"ada long": [0, 1, 2], "o'neil": [4, 5]}


def test_cost_of_repeated_scoring(spark, folder):
    evidence = {r.reply_id: r for r in jobs.triage_evidence_log(spark, folder).collect()}
    resolved = {r.request_id: r for r in jobs.reply_repair_resolution(spark, folder).collect()}
    usage = {r["reply_id"]: r for r in _rows(folder, "reply_usage")}
    calls = {}
    for r in evidence.values():
        calls.setdefault(r.request_id, []).append(r)
    versions = {}
    for request, replies in calls.items():
        head = min(replies, key=lambda r: (r.requested_at, r.reply_id))
        if head.profile_json is not None:
            versions.setdefault(head.profile_json, []).append((head.requested_at, request))
    want = {}
    for requests in versions.values():
        answered = False
        for at, request in sorted(requests):
            if answered:
                bills = [usage.get(r.reply_id, {}) for r in calls[request]]
                sums = []
                for field in ("prompt_tokens", "completion_tokens", "cost"):
                    known = [b[field] for b in bills if b.get(field) is not None]
                    sums.append(sum(known) if known else None)
                unbilled = sum(b.get("cost") is None for b in bills)
                r = resolved[request]
                want[request] = (request, r.row_number, r.model, at, len(bills), *sums, unbilled)
            answered |= resolved[request].status == "ok"
    got = jobs.repeat_scoring_cost(spark, folder)
    assert got.columns == ["request_id", "row_number", "model", "requested_at", "replies", "prompt_tokens",
                           "completion_tokens", "cost", "unbilled"]
    rows = got.collect()
    assert len(rows) == len(want) > 0
    spark_rows = {r.request_id: tuple(r) for r in rows}
    for request, expected in want.items():
        assert spark_rows[request][:3] + spark_rows[request][4:] == expected[:3] + expected[4:]
