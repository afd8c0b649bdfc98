"""Model-reply checks against a plain-Python reading of the output contract."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.plans import replies
from ledgerline.schemas import INSTRUMENTS, MODEL_REPLIES

FIELDS = ["client_name", "recommended_instruments", "rationale", "urgency_flag"]


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def py_errors(text):
    """The contract, read plainly: strict JSON, one object, typed fields."""
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except (ValueError, _Dup, TypeError):
        return ["malformed"]
    if not isinstance(obj, dict):
        return ["malformed"]
    errors = []
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            errors.append(f"missing:{f}")
        elif f == "recommended_instruments":
            if not (isinstance(v, list) and all(isinstance(x, str) for x in v)):
                errors.append(f"type:{f}")
        elif not isinstance(v, str):
            errors.append(f"type:{f}")
        elif f == "urgency_flag" and v not in ("High", "Medium", "Low"):
            errors.append("urgency_value")
    return errors


def _replies(spark, texts):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"r{i}", i, 1, t, t, "m", s) for i, s in enumerate(texts)]
    return spark.createDataFrame(rows, MODEL_REPLIES)


VALID = {"client_name": "A", "recommended_instruments": [INSTRUMENTS[0]], "rationale": "Ok.",
         "urgency_flag": "High"}


def _with(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

# Replies made up for the test, each one bending the contract in one way.
CASES = [
    (json.dumps(VALID), []),
    (json.dumps({**VALID, "extra": 1}), []),
    (_with(recommended_instruments=[]), []),
    (_with(recommended_instruments=["last will and testament"]), []),
    (json.dumps(VALID)[:-5], ["malformed"]),
    ('{"client_name": "A", "client_name": "B", "recommended_instruments": [], "rationale": "x", "urgency_flag": "Low"}', ["malformed"]),
    ("```json\n" + json.dumps(VALID) + "\n```", ["malformed"]),
    ("", ["malformed"]),
    (json.dumps(VALID) + " trailing", ["malformed"]),
    (json.dumps([VALID]), ["malformed"]),
    (_with(client_name=_DROP), ["missing:client_name"]),
    (_with(rationale=None), ["missing:rationale"]),
    (_with(client_name=5), ["type:client_name"]),
    (_with(recommended_instruments="Will"), ["type:recommended_instruments"]),
    (_with(recommended_instruments=["Will", 3]), ["type:recommended_instruments"]),
    (_with(recommended_instruments=["Will", None]), ["type:recommended_instruments"]),
    (_with(urgency_flag="high"), ["urgency_value"]),
    (_with(urgency_flag="Urgent"), ["urgency_value"]),
    (_with(urgency_flag=2), ["type:urgency_flag"]),
    (_with(client_name=None, urgency_flag="LOW"), ["missing:client_name", "urgency_value"]),
    (json.dumps(VALID, indent=2, ensure_ascii=True), []),
]


def test_contract_cases(spark):
    out = replies.contract_check(_replies(spark, [c[0] for c in CASES])).orderBy("reply_id").collect()
    assert [list(r.errors) for r in out] == [c[1] for c in CASES]
    assert [r.valid for r in out] == [not c[1] for c in CASES]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_contract_matches_plain_python_on_whole_table(spark, data_dir, folder_name):
    path = str(data_dir / folder_name / "model_replies.parquet")
    pdf = spark.read.parquet(path).select("reply_id", "raw_response").toPandas()
    expected = {int(r.reply_id): py_errors(r.raw_response) for r in pdf.itertuples()}
    got = {
        r.reply_id: list(r.errors)
        for r in replies.contract_check(spark.read.schema(MODEL_REPLIES).parquet(path)).collect()
    }
    assert got == expected


def test_vocabulary_and_parse(spark):
    texts = [
        _with(recommended_instruments=[INSTRUMENTS[1], "Pet Trust", "Pet Trust", "last will and testament"]),
        _with(recommended_instruments=[]),
        "not json",
    ]
    df = _replies(spark, texts)
    vocab = {r.reply_id: (r.unknown_terms, r.in_vocabulary) for r in replies.vocabulary_check(df).collect()}
    assert vocab == {0: (["Pet Trust", "last will and testament"], False), 1: ([], True)}
    parsed = {r.reply_id: r for r in replies.parse_valid(df).collect()}
    assert set(parsed) == {0, 1}
    assert parsed[0].recommended_instruments[1:3] == ["Pet Trust", "Pet Trust"]


def test_repair_resolution_keeps_failures(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(seconds=5)
    rows = [
        (1, "q1", 7, 1, t, t, "m", "cut {"),
        (2, "q1", 7, 2, later, later, "m", json.dumps(VALID)),
        (3, "q2", 8, 1, t, t, "m", "```"),
        (3, "q2", 8, 1, t, t, "m", "```"),
        (4, "q3", 9, 1, t, t, "m", json.dumps(VALID)),
        (5, "q3", 9, 2, later, later, "m", _with(urgency_flag="Low")),
    ]
    out = {r.request_id: r for r in replies.repair_resolution(spark.createDataFrame(rows, MODEL_REPLIES)).collect()}
    assert (out["q1"].status, out["q1"].accepted_attempt, out["q1"].attempts) == ("ok", 2, 2)
    assert (out["q2"].status, out["q2"].accepted_reply_id, out["q2"].attempts) == ("failed", None, 1)
    assert (out["q3"].accepted_attempt, out["q3"].urgency_flag) == (1, "High")


def test_scored_delivery_prefers_poll_and_is_not_after_request(spark):
    from ledgerline.schemas import INTAKE_RAW

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    intake_rows = [
        (1, "old", "30", "Single", "", "", "", "poll", t),
        (1, "sched", "30", "Single", "", "", "", "schedule", t + dt.timedelta(hours=1)),
        (1, "poll", "30", "Single", "", "", "", "poll", t + dt.timedelta(hours=1)),
        (1, "future", "30", "Single", "", "", "", "poll", t + dt.timedelta(hours=3)),
    ]
    reqs = spark.createDataFrame(
        [("a", 1, t + dt.timedelta(hours=2)), ("b", 1, t - dt.timedelta(hours=1)), ("c", 1, t + dt.timedelta(hours=1))],
        "request_id string, row_number long, requested_at timestamp",
    )
    out = {
        r.request_id: r.match_name
        for r in replies.scored_deliveries(reqs, spark.createDataFrame(intake_rows, INTAKE_RAW)).collect()
    }
    assert out == {"a": "poll", "b": None, "c": "poll"}


def test_urgency_drift_adds_up_to_agreement(spark, sf001):
    from ledgerline.plans import jobs

    agree = jobs.triage_agreement(spark, sf001).collect()
    drift = jobs.model_urgency_drift(spark, sf001).collect()
    for model in {r.model for r in agree}:
        assert sum(r.requests for r in drift if r.model == model) == sum(
            r.requests for r in agree if r.model == model
        )
        assert sum(r.disagreements for r in drift if r.model == model) == sum(
            r.requests for r in agree if r.model == model and r.rule_urgency != r.model_urgency
        )
    assert all(r.week_start.weekday() == 0 for r in drift)


# Generated replies (made up for the test): each field is absent or takes a
# random JSON value, and the text may be indented, escaped, cut off, given a
# duplicate key or followed by junk.
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=8) | st.sampled_from(["High", "Medium", "Low", "high", ""] + INSTRUMENTS[:3]),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=6,
)
_MISSING = object()
_REPLY = st.fixed_dictionaries(
    {f: st.one_of(st.just(_MISSING), _JSON_VALUES) for f in FIELDS},
    optional={"extra": _JSON_VALUES},
)


@st.composite
def _reply_text(draw):
    obj = {k: v for k, v in draw(_REPLY).items() if v is not _MISSING}
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans()))
    twist = draw(st.sampled_from(["none", "none", "none", "cut", "dup", "junk", "forged", "space"]))
    if twist == "cut" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif twist == "dup" and obj:
        key = next(iter(obj))
        text = text[:-1] + ("," if len(obj) else "") + json.dumps(key) + ":1}"
    elif twist == "junk":
        text = text + draw(st.sampled_from([" x", "]", ",0", "}", "\n```"]))
    elif twist == "forged":  # would close an enclosing array by itself
        text = text + draw(st.sampled_from([",0]", ",0] and more"]))
    elif twist == "space":
        text = "\n  " + text + " \t\n"
    return text


@settings(
    max_examples=15,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(texts=st.lists(_reply_text(), min_size=10, max_size=25))
def test_generated_replies_match_plain_contract(spark, texts):
    out = replies.contract_check(_replies(spark, texts)).orderBy("reply_id").collect()
    for r in out:
        assert list(r.errors) == py_errors(texts[r.reply_id]), texts[r.reply_id]
