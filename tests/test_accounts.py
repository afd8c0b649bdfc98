"""Parent-chain resolution against a plain walk of the chains, including cycles and dangling links."""

from __future__ import annotations


from ledgerline.plans import accounts
from ledgerline.schemas import ACCOUNTS


def walk(parents):
    out = {}
    for start in parents:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = parents[cur]
            if nxt is None:
                out[start] = (cur, depth, False)
                break
            if nxt not in parents:
                out[start] = (cur, depth, True)
                break
            if nxt in seen:
                out[start] = (None, None, False)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return out


def _frame(spark, parents):
    rows = [(a, None, None, None, None, None, p) for a, p in parents.items()]
    return spark.createDataFrame(rows, ACCOUNTS)


def test_chains_cycles_and_dangling(spark):
    # Company names made up for the test.
    parents = {
        "a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "e", "g": "f", "h": "g", "i": "h",
        "x": "y", "y": "x", "z": "x",          # a two-cycle and a node hanging off it
        "s": "s",                               # its own parent
        "m": "gone", "n": "m",                  # a chain ending at an unknown name
        "t": "a ",                              # trailing space names no account
    }
    got = {r.account: (r.ultimate_parent, r.depth, r.dangling)
           for r in accounts.parent_rollup(_frame(spark, parents)).collect()}
    assert got == walk(parents)


def test_whole_tables_match_the_walk(spark, data_dir):
    for name in ["sf0.01", "odd"]:
        pdf = spark.read.parquet(str(data_dir / name / "accounts.parquet")).toPandas()
        parents = {r.account: r.subsidiary_of for r in pdf.itertuples()}
        got = {r.account: (r.ultimate_parent, r.depth, r.dangling)
               for r in accounts.parent_rollup(spark.read.schema(ACCOUNTS).parquet(
                   str(data_dir / name / "accounts.parquet"))).collect()}
        assert got == walk(parents)
