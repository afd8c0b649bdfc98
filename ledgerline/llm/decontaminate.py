"""Benchmark passages inside documents, found by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole item
if it is shorter.  Of each window the smallest hash of ``GRAM`` consecutive words
is its fingerprint; a document window with the same words has the same one, so
looking up every document window's fingerprint among the benchmark's misses no
shared passage.  Hits are then extended to their windows' words and compared
exactly.

Only the benchmark's fingerprints are broadcast, in parts of a fixed size if
they are many; finding hits never shuffles documents with their text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written
from ledgerline.operators.lookups import broadcast_if_small

WINDOW = 10
GRAM = 5
# Fingerprints broadcast at once, 8 bytes each.
BROADCAST_FINGERPRINTS = 1_000_000

WORD = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"  # the commonest letters first: they are tried in this order
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _over_next(values: str, n: int, combine) -> Column:
    """``combine`` of each element and its ``n - 1`` followers, which are null past the end."""
    return F.transform(values, lambda v, i: combine(v, *[F.get(values, i + k) for k in range(1, n)]) if n > 1 else combine(v))


def _with_fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``prints``: per window length, the fingerprint of the window at each word of ``words``.

    Hashes ignore the case of all letters; the exact comparison comes later.
    Explode the result with an outer function: for others the optimizer adds a
    size filter below the explosion, which would compute every array again.
    """
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    df = df.withColumn("grams", _over_next("hashes", GRAM, F.xxhash64))
    # The least of six neighbours, by way of pairs.
    df = df.withColumn("pairs", _over_next("grams", 2, F.least))
    whole = F.transform("pairs", lambda v, i: F.least(v, F.get("pairs", i + 2), F.get("pairs", i + 4)))
    prints = [
        F.struct(F.lit(n).alias("n"), (whole if n == WINDOW else _over_next("hashes", n, F.xxhash64)).alias("hashes"))
        for n in lengths
    ]
    return df.withColumn("prints", F.array(*prints))


def _window_text(start: str, n: str) -> Column:
    return F.translate(F.array_join(F.slice("words", F.col(start), F.col(n)), " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of all items: length ``n``, ``print``, exact ``window`` and the ``items`` that hold it."""
    items = benchmark.select("item_id", _words("text").alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    exploded = (
        _with_fingerprints(items, list(range(1, WINDOW + 1)))
        .select("item_id", "words", "length", F.explode_outer("prints").alias("p"))
        .where("p.n = length")
        .select("item_id", "words", F.col("length").alias("n"), F.posexplode_outer("p.hashes").alias("at", "print"))
        .where("at + n <= size(words)")
        .withColumn("start", F.col("at") + 1)
    )
    return exploded.select("item_id", "n", "print", _window_text("start", "n").alias("window")).groupBy(
        "n", "print", "window"
    ).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _row_key(id_col: str = "doc_id") -> list[Column]:
    """What a document's hits are kept under; rows that agree on both have the same hits."""
    return [F.col(id_col), F.xxhash64("text").alias("text_hash")]


def _looked_up(
    docs: DataFrame, windows: DataFrame, broadcast_rows: int, every_row: bool = False
) -> DataFrame:
    """Document windows whose fingerprint the benchmark has: ``start``, ``n`` and the exact ``window``.

    With ``every_row`` each row of ``docs`` also has one result with ``head``
    set, which may lack a window, so that ``n_words`` needs no second reading.
    """
    prints = windows.select("n", "print").distinct().withColumn("known", F.lit(True))
    lengths = sorted(r.n for r in windows.select("n").distinct().collect()) or [WINDOW]  # ten at most
    parts = max(1, math.ceil(windows.count() / broadcast_rows))
    source = docs.select(*_row_key(), _words("text").alias("words"))
    found = None
    for part in range(parts):
        wanted = prints if parts == 1 else prints.where(F.pmod("print", F.lit(parts)) == part)
        heads = every_row and part == 0
        first = (F.col("n") == lengths[0]) & (F.coalesce("at", F.lit(0)) == 0) if heads else F.lit(False)
        rows = (
            _with_fingerprints(source, lengths)
            .select("doc_id", "text_hash", "words", F.explode_outer("prints").alias("p"))
            .select("doc_id", "text_hash", "words", "p.n", F.posexplode_outer("p.hashes").alias("at", "print"))
            .join(F.broadcast(wanted), ["n", "print"], "left" if heads else "inner")
            .withColumn("head", first)
            .where("known or head")
            .withColumn("start", F.col("at") + 1)
            .select(
                "doc_id",
                "text_hash",
                "head",
                F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
                "start",
                "n",
                F.when(F.col("known"), _window_text("start", "n")).alias("window"),
            )
        )
        found = rows if found is None else found.union(rows)
    return found


def _hits(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Words covered and items met per document, of the windows that agree word by word."""
    exact = found.join(windows.select("n", "window", "items"), ["n", "window"])
    span = F.struct("start", (F.col("start") + F.col("n")).alias("end"))
    spans = F.array_sort(F.collect_set(span))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("words"),
        ),
    )
    return exact.groupBy("doc_id", "text_hash").agg(
        covered.getField("words").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = BROADCAST_FINGERPRINTS) -> DataFrame:
    """Documents that contain benchmark windows.

    Returns ``doc_id``, ``text_hash``, ``n_hit`` (words inside a window) and
    ``items`` (sorted ids, as strings, of the items whose windows occur).
    """
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    # Written first: else the optimizer compares texts before it looks fingerprints up, and builds them for every window.
    return _hits(written(_looked_up(docs, windows, broadcast_rows), "benchmark-lookups"), windows)


def contamination(docs: DataFrame, benchmark: DataFrame, broadcast_rows: int = BROADCAST_FINGERPRINTS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    A null or empty text has no words and no hits; an empty benchmark hits nothing.
    """
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    found = written(_looked_up(docs, windows, broadcast_rows, every_row=True), "benchmark-lookups")
    hits = _hits(found.where("window is not null"), windows).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_hit", "items"
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return found.where("head").join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark window; all columns stay.

    Null and empty texts contain none, and repeated rows stay or go together.
    Documents are shuffled only if those to drop are too many to broadcast.
    """
    hits = benchmark_hits(docs, benchmark).select(
        F.col("doc_id").alias("__hit_id"), F.col("text_hash").alias("__hit_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("__hit_id")) & (F.xxhash64("text") == F.col("__hit_hash"))
    return docs.join(broadcast_if_small(written(hits, "contaminated")), same, "left_anti")
