"""Intake cleaning and rule triage: recorded cases, edge ages, and a plain-Python check over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import intake, jobs
from ledgerline.schemas import INSTRUMENTS, INTAKE_RAW, VERSION_KEY

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    full = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7] if len(r) > 7 else "poll",
         r[8] if len(r) > 8 else T0)
        for r in rows
    ]
    return spark.createDataFrame(full, INTAKE_RAW)


ALWAYS = {
    "Healthcare Directive (Living Will)",
    "Durable Power of Attorney (Financial)",
    "Healthcare Power of Attorney",
    "Beneficiary Designations Review",
}
# Profiles made up for the test, one for each rule that adds an instrument.
PROFILES = [
    ((11, "Retired tenant", "71", "Widowed", "no", "no", "no"), "High", {"Last Will and Testament"}),
    ((12, "Young shop owner", "29", "Single", "no", "no", "yes"), "High",
     {"Revocable Living Trust", "Pour-Over Will", "Business Succession Plan"}),
    ((13, "Home and toddler", "38", "Married", "yes", "yes", "no"), "Medium",
     {"Revocable Living Trust", "Pour-Over Will", "Guardianship Designation"}),
    ((14, "Tenant with grown children", "60", "Single", "yes", "no", "no"), "Medium", {"Last Will and Testament"}),
    ((15, "Student", "21", "Single", "no", "no", "no"), "Low", {"Last Will and Testament"}),
]


def test_triage_of_profiles(spark):
    out = intake.triage_batch(_raw(spark, [p[0] for p in PROFILES])).orderBy("row_number").collect()
    for row, (_, level, more) in zip(out, PROFILES, strict=True):
        assert row.urgency_flag == level
        assert set(row.recommended_instruments) == ALWAYS | more
        assert row.client_name == row.name
        assert 1 <= len(re.findall(r"[.!?](\s|$)", row.rationale)) <= 3


def test_rationale_names_only_the_deciding_rule(spark):
    row = intake.triage_batch(_raw(spark, [(16, "Owner", "50", "Married", "no", "yes", "yes")])).first()
    assert row.urgency_flag == "High"
    assert "owns a business" in row.rationale and "between 45 and 64" not in row.rationale


def test_prompts_name_every_choice_and_end_with_the_profile(spark):
    raw = _raw(spark, [p[0] for p in PROFILES])
    rows = intake.prompts(intake.profile_versions_json(raw)).collect()
    assert len(rows) == len(PROFILES) and len({r.system_message for r in rows}) == 1
    for name in [*INSTRUMENTS, "High", "Medium", "Low", "client_name", "recommended_instruments", "rationale", "urgency_flag"]:
        assert name in rows[0].system_message
    prefix = {r.user_message.removesuffix(r.profile_json) for r in rows}
    assert len(prefix) == 1 and all(r.user_message.endswith(r.profile_json) for r in rows)


@pytest.mark.parametrize(
    "age,level", [("44", "Low"), ("45", "Medium"), ("64", "Medium"), ("65", "High"), (None, "Low")]
)
def test_urgency_edges(spark, age, level):
    row = intake.triage_batch(_raw(spark, [(9, "x", age, "Single", "", "", "")])).first()
    assert row.urgency_flag == level


def test_cleaning_keeps_rows_and_is_idempotent(spark):
    rows = [
        (1, " Ann ", " 45 yrs", "Married", "TRUE", "no", None),
        (1, " Ann ", " 45 yrs", "Married", "TRUE", "no", None),
        (2, None, "unknown", None, "maybe", " ", "0"),
    ]
    once = intake.clean_intake(_raw(spark, rows))
    assert once.count() == 3
    again = intake.clean_intake(
        once.withColumns({c: F.col(c).cast("string") for c in ["age", *intake.FLAGS]})
    )
    assert once.drop("feed", "delivered_at").collect() == again.drop("feed", "delivered_at").collect()


def _py_flag(v):
    if v is None:
        return False
    t = v.strip().lower()
    return t != "" and t not in {"false", "f", "no", "n", "0"}


def _py_age(v):
    if v is None:
        return None
    m = re.match(r"\s*([+-]?[0-9]+)", v)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def _py_triage(p):
    age, kids, prop, biz = p["age"], p["has_children"], p["owns_property"], p["has_business"]
    old = age is not None and age >= 65
    if old or biz:
        level = "High"
    elif (age is not None and 45 <= age <= 64) or (p["marital_status"] == "Married" and prop):
        level = "Medium"
    else:
        level = "Low"
    trust = prop or biz
    picks = [not trust or old, trust, False, trust, True, True, True, True, biz,
             kids and age is not None and age < 55]
    return level, [n for n, w in zip(INSTRUMENTS, picks) if w]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_batch_triage_matches_plain_python(spark, data_dir, folder_name):
    folder = str(data_dir / folder_name)
    raw = spark.read.parquet(f"{folder}/intake_raw.parquet").toPandas()
    expected = {}
    for r in raw.itertuples():
        p = {
            "row_number": int(r.row_number),
            "name": r.name,
            "age": _py_age(r.age),
            "marital_status": r.marital_status,
            "has_children": _py_flag(r.has_children),
            "owns_property": _py_flag(r.owns_property),
            "has_business": _py_flag(r.has_business),
        }
        key = tuple(p[k] for k in VERSION_KEY)
        expected[key] = _py_triage(p)
    got = {
        tuple(r[k] for k in VERSION_KEY): (r.urgency_flag, list(r.recommended_instruments))
        for r in jobs.intake_triage_batch(spark, folder).collect()
    }
    assert got == expected


def test_profile_json_round_trips(spark, sf001):
    rows = jobs.profile_json(spark, sf001).collect()
    cleaned = {
        tuple(r[k] for k in VERSION_KEY)
        for r in jobs.intake_clean(spark, sf001).collect()
    }
    parsed = set()
    for r in rows:
        obj = json.loads(r.profile_json)
        assert list(obj) == VERSION_KEY
        assert " " not in r.profile_json.replace(obj["name"] or "", "").replace(obj["marital_status"] or "", "")
        parsed.add(tuple(obj[k] for k in VERSION_KEY))
    assert parsed == cleaned


def test_catch_up_is_schedule_only_and_skips_triaged(spark):
    later = T0 + dt.timedelta(hours=5)
    rows = [
        (1, "a", "30", "Single", "", "", "", "poll", T0),
        (1, "a", "30", "Single", "", "", "", "schedule", later),
        (2, "b", "70", "Single", "", "", "", "schedule", later),
        (3, None, None, None, None, None, None, "schedule", later),
    ]
    raw = _raw(spark, rows)
    got = {r.row_number for r in intake.catch_up(raw).collect()}
    assert got == {2, 3}
    done = intake.catch_up(raw).where("row_number = 3").select(*VERSION_KEY)
    assert {r.row_number for r in intake.catch_up(raw, done).collect()} == {2}


def test_results_upsert_replaces_with_newer_version(spark, scratch):
    from ledgerline.plans.results import upsert_results

    table = f"{scratch}/results"
    first = _raw(spark, [(1, "a", "30", "Single", "", "", "", "poll", T0)])
    edited = _raw(spark, [(1, "a", "70", "Single", "", "", "", "poll", T0 + dt.timedelta(days=1))])
    r1 = upsert_results(intake.current_results(first), table).collect()
    assert r1[0].urgency_flag == "Low"
    r2 = upsert_results(intake.current_results(edited), table).collect()
    assert r2[0].urgency_flag == "High"
    # Merging the older input again changes nothing.
    r3 = upsert_results(intake.current_results(first), table).collect()
    assert r3 == r2


def test_current_version_prefers_poll_at_same_instant(spark):
    rows = [
        (1, "a", "30", "Single", "", "", "", "schedule", T0),
        (1, "a", "70", "Single", "", "", "", "poll", T0),
    ]
    row = intake.current_results(_raw(spark, rows)).first()
    assert row.urgency_flag == "High" and row.versions == 2


def test_edit_history_treats_null_as_a_value(spark):
    rows = [
        (1, "a", "30", "Single", "", "", "", "poll", T0),
        (1, "a", None, "Single", "", "", "", "schedule", T0 + dt.timedelta(hours=1)),
        (2, "b", "30", "Single", "", "", "", "poll", T0),
    ]
    out = intake.edit_history(_raw(spark, rows)).collect()
    assert [(r.row_number, r.versions, r.changed_fields) for r in out] == [(1, 2, ["age"])]


def test_distributions_cover_every_level_and_instrument(spark, sf001):
    levels = jobs.urgency_distribution(spark, sf001).collect()
    assert [r.urgency_flag for r in levels] == ["High", "Medium", "Low"]
    demand = jobs.instrument_demand(spark, sf001).collect()
    assert [r.instrument for r in demand] == INSTRUMENTS
    assert demand[2].clients == 0


def _py_quality(values, nonstandard):
    nulls = blanks = padded = odd = 0
    for v in values:
        if v is None:
            nulls += 1
            continue
        t = v.strip()
        if t == "":
            blanks += 1
            continue
        padded += v != t
        odd += nonstandard(t)
    return nulls, blanks, padded, odd


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quality_report_matches_plain_python(spark, data_dir, folder_name):
    folder = str(data_dir / folder_name)
    raw = spark.read.parquet(f"{folder}/intake_raw.parquet").toPandas()
    raw = raw.astype(object).where(raw.notna(), None)
    rules = {
        "name": lambda t: any(not (c.isalpha() or c in " '-.") for c in t),
        "age": lambda t: re.fullmatch(r"[0-9]{1,3}", t) is None,
        "marital_status": lambda t: t not in intake.MARITAL_STATUSES,
        **{f: (lambda t: t.lower() not in ("true", "false")) for f in intake.FLAGS},
    }
    got = {r.field: (r.rows, r.null_rows, r.blank_rows, r.padded_rows, r.nonstandard_rows)
           for r in jobs.intake_quality_report(spark, folder).collect()}
    want = {f: (len(raw), *_py_quality(list(raw[f]), rule)) for f, rule in rules.items()}
    assert got == want


def test_typed_flags_keep_their_meaning_in_both_modes(spark):
    df = spark.createDataFrame(
        [(1, "a", 30, "Single", True, False, None), (2, "b", 40, "Single", False, True, True)],
        "row_number long, name string, age int, marital_status string, "
        "has_children boolean, owns_property boolean, has_business boolean",
    )
    for mode in ("parse", "truthy"):
        got = [tuple(r) for r in intake.clean_intake(df, mode).select(*intake.FLAGS).collect()]
        assert got == [(True, False, False), (False, True, True)]
        once = intake.clean_intake(df, mode)
        assert intake.clean_intake(once, mode).collect() == once.collect()


def test_merge_prefers_poll_version_at_the_same_instant_across_runs(spark, scratch):
    from ledgerline.plans.results import upsert_results

    table = f"{scratch}/results"
    polled = _raw(spark, [(1, "a", "70", "Single", "", "", "", "poll", T0)])
    scheduled = _raw(spark, [(1, "a", "30", "Single", "", "", "", "schedule", T0)])
    upsert_results(intake.current_results(polled), table)
    after = upsert_results(intake.current_results(scheduled), table).collect()
    assert after[0].urgency_flag == "High"
    table2 = f"{scratch}/results2"
    upsert_results(intake.current_results(scheduled), table2)
    after2 = upsert_results(intake.current_results(polled), table2).collect()
    assert after2[0].urgency_flag == "High"
