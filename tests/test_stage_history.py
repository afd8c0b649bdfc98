"""Stage history from successive exports, made up for the test, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerline.plans import stage_history


def _plain(exports):
    periods, current = [], {}
    for day, export in exports:
        for deal, stage in export.items():
            if deal in current and current[deal][0] == stage:
                continue
            if deal in current:
                periods.append((deal, *current[deal], day))
            current[deal] = (stage, day)
    return sorted([*periods, *((deal, *open_, None) for deal, open_ in current.items())], key=str)


def _load(spark, export, day, history):
    rows = [(d, s, "x") for d, s in export.items()]
    rows += rows[:3]  # copies
    stage_history.load_export(spark.createDataFrame(rows, "opportunity_id string, deal_stage string, product string"), day, history)


def test_history_equals_plain_python(spark, scratch):
    assert stage_history.read_history(spark, scratch).count() == 0
    rng = random.Random(4)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=30 * i) for i in range(5)]
    exports = [(day, {f"D{n}": rng.choice(["Won", "won", "Engaging", None]) for n in range(20 + 10 * i)}) for i, day in enumerate(days)]
    for day, export in exports:
        _load(spark, export, day, scratch)
    want = _plain(exports)
    for _ in range(2):
        assert sorted(map(tuple, stage_history.read_history(spark, scratch).collect()), key=str) == want
        _load(spark, exports[-1][1], days[-1], scratch)  # the latest again
    with pytest.raises(ValueError):
        _load(spark, exports[0][1], days[0], scratch)


def test_an_export_is_read_once_by_a_load(spark, scratch):
    log = f"{scratch}/log"

    def noted(batches):
        for batch in batches:
            with open(log, "a") as file:
                file.write("x" * len(batch))
            yield batch

    deals = spark.createDataFrame([(f"D{n}", "Won") for n in range(50)], "opportunity_id string, deal_stage string")
    for month in (1, 2):
        stage_history.load_export(deals.mapInPandas(noted, deals.schema), dt.date(2024, month, 1), f"{scratch}/history")
    assert len(open(log).read()) == 2 * 50


def test_a_history_with_ended_periods_in_their_own_folder_goes_on(spark, scratch):
    first, second, third = (dt.date(2024, month, 1) for month in (1, 2, 3))
    for folder, day, row, columns in (
        ("open", first, ("D1", "Engaging", first), "valid_from date"),
        ("open", second, ("D1", "Won", second), "valid_from date"),
        ("ended", second, ("D1", "Engaging", first, second), "valid_from date, valid_to date"),
    ):
        rows = spark.createDataFrame([row], f"opportunity_id string, deal_stage string, {columns}")
        rows.write.parquet(f"{scratch}/{folder}/export_day={day}")
    _load(spark, {"D1": "Lost"}, third, scratch)
    got = sorted(map(tuple, stage_history.read_history(spark, scratch).collect()), key=str)
    assert got == [("D1", "Engaging", first, second), ("D1", "Lost", third, None), ("D1", "Won", second, third)]
