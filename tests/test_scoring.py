"""Model scoring with stub scorers that break known rows."""

from __future__ import annotations

import json

import pandas as pd

from ledgerline.plans import scoring


def _breaking_factory():
    """A stub model: cuts its first answer off for even sheet rows and repairs when asked."""

    def score(prompts: pd.DataFrame) -> pd.Series:
        good = scoring.offline_scorer()(prompts)
        out = []
        for msg, reply in zip(prompts["user_message"], good):
            profile = json.JSONDecoder().raw_decode(msg, msg.index("{"))[0]
            repairing = "did not meet the required format" in msg
            if profile["row_number"] % 2 == 0 and not repairing:
                out.append(reply[:20])
            elif profile["row_number"] % 7 == 0:
                out.append("not json at all")
            else:
                out.append(reply)
        return pd.Series(out)

    return score


def test_repair_once_and_keep_failures(spark, sf0001, scratch):
    from ledgerline.sources.tables import read_table

    out = scoring.triage_with_model(read_table(spark, sf0001, "intake_raw"), _breaking_factory, scratch)
    rows = out.collect()
    assert rows
    for r in rows:
        if r.row_number % 7 == 0:
            assert (r.status, r.client_name) == ("failed", None)
        else:
            assert r.status == "ok"
            assert r.attempts == (2 if r.row_number % 2 == 0 else 1)
            assert r.unknown_terms == []
    first = spark.read.parquet(f"{scratch}/attempt=1").count()
    assert first == len(rows)


def test_offline_scorer_agrees_with_rules(spark, sf0001, scratch):
    from ledgerline.plans import jobs

    scored = {(r.row_number, r.profile_json): (r.urgency_flag, r.recommended_instruments)
              for r in jobs.intake_triage_scored(spark, sf0001).collect()}
    prompts = {r.profile_json for r in jobs.profile_json(spark, sf0001).collect()}
    assert {k[1] for k in scored} == prompts
    from ledgerline.schemas import VERSION_KEY

    ruled = {
        tuple(r[k] for k in VERSION_KEY): (r.urgency_flag, r.recommended_instruments)
        for r in jobs.intake_triage_batch(spark, sf0001).collect()
    }
    for (_, pj), value in scored.items():
        p = json.loads(pj)
        assert ruled[tuple(p[k] for k in VERSION_KEY)] == value


def test_batch_size_caps_prompts_per_call(spark, sf0001):
    from ledgerline.plans import intake
    from ledgerline.sources.tables import read_table

    def factory():
        def score(prompts):
            assert len(prompts) <= 7
            return pd.Series(["{}"] * len(prompts))

        return score

    prompts = intake.prompts(intake.profile_versions_json(read_table(spark, sf0001, "intake_raw")))
    scored = scoring.score_prompts(prompts, factory, 1, batch_size=7)
    assert scored.count() == prompts.count()


def test_a_filter_on_errors_parses_each_reply_once(spark):
    from ledgerline.functions.json import with_contract_check

    # A made-up reply; the filter moves below the check and takes along what it refers to.
    replies = spark.createDataFrame([("{}",)], "raw_response string")
    failed = with_contract_check(replies, "raw_response").where("size(errors) > 0").select("raw_response")
    plan = failed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1
    assert failed.count() == 1


def test_the_scorer_gets_the_messages_and_columns_pass_unchanged(spark):
    def factory():
        return lambda prompts: pd.Series([None if u == "b" else s + u for s, u in zip(prompts.system_message, prompts.user_message)])

    large = 2**53 + 1  # not exact as a double
    rows = [(large, "x", "s", "a"), (None, None, "s", "b"), (3, "z", None, "b")]
    prompts = spark.createDataFrame(rows, "row_number long, profile_json string, system_message string, user_message string")
    got = {tuple(r) for r in scoring.score_prompts(prompts.coalesce(1), factory, 2).collect()}
    assert got == {(large, "x", "s", "a", "sa", 2), (None, None, "s", "b", None, 2), (3, "z", None, "b", None, 2)}
