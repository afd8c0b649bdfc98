"""As-of matching against a pairwise reference, with one key holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.operators.asof import latest_at_or_before


def _brute(events, cands):
    out = {}
    for eid, k, t in events:
        best = None
        for cid, ck, ct, pref in cands:
            if ck == k and ct <= t and (best is None or (ct, pref, cid) > best):
                best = (ct, pref, cid)
        out[eid] = best[2] if best else None
    return out


def test_hot_key_split_across_slices_matches_pairwise(spark):
    rng = random.Random(7)
    # Key 0 holds most rows; times collide often so ties are exercised.
    cands = [(i, 0 if rng.random() < 0.7 else rng.randrange(1, 20), rng.randrange(0, 400), rng.randrange(0, 2))
             for i in range(1500)]
    events = [(i, 0 if rng.random() < 0.7 else rng.randrange(1, 25), rng.randrange(0, 400)) for i in range(1500)]
    # Give candidate ids a total order inside each (time, preference) tie.
    ev = spark.createDataFrame(events, "event_id long, k long, t long")
    cd = spark.createDataFrame(cands, "cand_id long, k long, t long, pref int")
    got = latest_at_or_before(
        ev, cd, key="k", event_time="t", candidate_time="t", candidate_cols=["cand_id"],
        prefer=[F.col("pref"), F.col("cand_id")], slice_width=25,
    )
    result = {r.event_id: r.match_cand_id for r in got.collect()}
    assert len(result) == len(events)
    assert result == _brute(events, cands)


def test_burst_within_one_slice_is_cut_finer(spark):
    rng = random.Random(11)
    # Key 0 bursts inside one wide slice; the low threshold forces the finer cut.
    cands = [(i, 0 if rng.random() < 0.8 else rng.randrange(1, 5), rng.randrange(0, 5000), rng.randrange(0, 2))
             for i in range(800)]
    events = [(i, 0 if rng.random() < 0.8 else rng.randrange(1, 6), rng.randrange(0, 5000)) for i in range(800)]
    ev = spark.createDataFrame(events, "event_id long, k long, t long")
    cd = spark.createDataFrame(cands, "cand_id long, k long, t long, pref int")
    got = latest_at_or_before(
        ev, cd, key="k", event_time="t", candidate_time="t", candidate_cols=["cand_id"],
        prefer=[F.col("pref"), F.col("cand_id")], slice_width=1_000_000, hot_slice_rows=100,
    )
    result = {r.event_id: r.match_cand_id for r in got.collect()}
    assert result == _brute(events, cands)


def test_finer_cut_of_uneven_slices_keeps_time_order(spark):
    rng = random.Random(13)
    # Crowded and quiet slices of one key take turns, and the width is no multiple of the finer one.
    for origin in (10**15 + 7, -(10**6)):
        def moment():
            return origin + 5001 * rng.randrange(0, 12) + (rng.randrange(0, 5001) if rng.random() < 0.5 else 5000)

        cands = [(i, 0, moment() if i % 3 else origin + rng.randrange(0, 5001), 0) for i in range(300)]
        events = [(i, 0, moment()) for i in range(900)]
        ev = spark.createDataFrame(events, "event_id long, k long, t long")
        cd = spark.createDataFrame(cands, "cand_id long, k long, t long, pref int")
        got = latest_at_or_before(
            ev, cd, key="k", event_time="t", candidate_time="t", candidate_cols=["cand_id"],
            prefer=[F.col("pref"), F.col("cand_id")], slice_width=5001, hot_slice_rows=100,
        )
        assert {r.event_id: r.match_cand_id for r in got.collect()} == _brute(events, cands)
