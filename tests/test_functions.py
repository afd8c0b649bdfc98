"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import (
    days_between,
    month_bucket,
    percent,
    product_key,
    round1,
    to_flag,
    to_int_prefix,
    utc_day,
    utc_hour,
)


def test_flags_parse_and_truthy(spark):
    cases = [
        (None, False, False),
        ("", False, False),
        ("true", True, True),
        ("TRUE", True, True),
        ("1", True, True),
        ("maybe", True, True),
        ("yes", True, True),
        ("false", False, True),
        ("FALSE", False, True),
        ("0", False, True),
        ("no", False, True),
        ("N", False, True),
        (" ", False, True),
        ("  No\t", False, True),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(to_flag("v").alias("p"), to_flag("v", "truthy").alias("t")).collect()
    assert [(r.p, r.t) for r in got] == [(c[1], c[2]) for c in cases]


def test_age_prefix(spark):
    cases = [
        ("68", 68),
        (" 45 yrs", 45),
        ("32.9", 32),
        ("1e2", 1),
        ("-3", -3),
        ("+7", 7),
        ("007", 7),
        (None, None),
        ("", None),
        ("abc", None),
        ("unknown", None),
        ("99999999999", None),
        ("2147483647", 2147483647),
        ("2147483648", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = [r.a for r in df.select(to_int_prefix("v").alias("a")).collect()]
    assert got == [c[1] for c in cases]


def test_product_key_keeps_tabs_and_hyphens(spark):
    df = spark.createDataFrame(
        [("GTX Pro",), ("GTXPro",), ("gtx  pro ",), ("GTX-Pro",), ("GTX\tPro",), (None,)], "p string"
    )
    got = [r.k for r in df.select(product_key("p").alias("k")).collect()]
    assert got == ["gtxpro", "gtxpro", "gtxpro", "gtx-pro", "gtx\tpro", None]


def test_round1_ties_to_even_and_percent(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (1, 0), (5, 8), (3, 8)], "a long, b long")
    got = [r.r for r in df.select(round1(percent("a", "b")).alias("r")).collect()]
    # 6.25 -> 6.2, 62.5 -> 62.5, 37.5 -> 37.5 (already one decimal); 1/0 -> null
    assert got == [6.2, 33.3, 66.7, None, 62.5, 37.5]


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2017, 1, 1), dt.date(2017, 1, 11)), (dt.date(2017, 2, 1), dt.date(2017, 1, 30)),
         (None, dt.date(2017, 3, 1))],
        "a date, b date",
    )
    got = df.select(days_between("a", "b").alias("d"), month_bucket("b").alias("m")).collect()
    assert [(r.d, r.m) for r in got] == [(10, "2017-01"), (-2, "2017-01"), (None, "2017-03")]


def test_utc_buckets_ignore_session_zone(spark):
    ts = dt.datetime(2025, 3, 4, 23, 59, 59, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2025, 3, 4)
    assert row.h == int(dt.datetime(2025, 3, 4, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
