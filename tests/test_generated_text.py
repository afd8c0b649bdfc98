"""Cleaning functions on generated text, against plain-Python versions of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import product_key, to_flag, to_int_prefix

# Text built from the pieces that matter to the rules: digits, signs, spaces of
# several kinds, letters, flag words and punctuation.
PIECES = st.sampled_from(
    ["0", "7", "42", "-", "+", " ", "\t", " ", " ", ".", "e", "yrs", "true", "FALSE",
     "no", "N", "f", "1", "maybe", "é", "ß", "GTX", "Pro", "-Pro", "99999999999"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=50, max_size=200)


def py_age(v):
    m = re.match(r"\s*([+-]?[0-9]+)", v)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def py_flag(v):
    t = re.sub(r"^\s+|\s+$", "", v).lower()
    return t != "" and t not in {"false", "f", "no", "n", "0"}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_generated_text_matches_plain_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        "v",
        to_int_prefix("v").alias("age"),
        to_flag("v").alias("flag"),
        to_flag("v", "truthy").alias("truthy"),
        product_key("v").alias("key"),
    ).collect()
    for r in rows:
        assert r.age == py_age(r.v), r.v
        assert r.flag == py_flag(r.v), r.v
        assert r.truthy == (r.v != ""), r.v
        assert r.key == r.v.replace(" ", "").lower(), r.v
