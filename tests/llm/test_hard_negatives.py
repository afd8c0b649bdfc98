"""Hard-negative mining against plain Python over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import multiply


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (65, 37, 129), (5, 0, 7), (100, 129, 67)])
def test_products_are_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    for high in (300, 2**27):
        a, b = rng.integers(-high, high, (m, k)), rng.integers(-high, high, (k, n))
        assert (multiply(a, b) == a @ b).all()


def _mined(rows):
    rows = {
        (i, label, tuple(math.floor(256 * x) for x in v))
        for i, label, v, _ in rows
        if i is not None and label is not None and v is not None
        and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows]
        positives = sorted((s, j) for s, j, other in scored if other == label and j != i)[:5]
        for high, p in positives:
            near = sorted((s, j) for s, j, other in scored if other != label and 80 * -high <= 100 * -s <= 100 * -high)
            out += [(i, p, rank, j, -high, -s) for rank, (s, j) in enumerate(near[:5], 1)]
    return sorted(out)


def test_mining_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(3)]
    rows = []
    for i in range(420):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [c + rng.gauss(0, 0.4) for c in centre], "x"))
    rows += [(1000 + i, i % 2, centres[0], "copy") for i in range(60)]  # ties in score
    rows += rows[5:40]  # repeated rows
    rows += [(500, 1, None, "a"), (510, None, centres[0], "b"), (520, 1, [], "c"), (530, 2, [1.0, None], "d"),
             (540, 0, [math.nan, 1.0], "e"), (550, 0, [math.inf], "f"), (560, 1, centres[1][:7], "g"), (None, 1, centres[1], "h")]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, anchor_id string").repartition(3)
    want = _mined(rows)
    assert len(want) > 500
    for cells in (hard_negatives.PORTION_CELLS, 700):
        monkeypatch.setattr(hard_negatives, "PORTION_CELLS", cells)
        got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, got)) == want
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
