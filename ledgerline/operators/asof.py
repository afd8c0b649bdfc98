"""As-of matching: for each event, the latest row of another table at or before it.

Spark has no as-of join.  Joining on the key and filtering on time would emit
every (event, candidate) pair of a key; instead both sides are unioned and
sorted by time within the key, and a running ``last(..., ignorenulls)``
carries the latest candidate forward to each event.

A single key may hold a large share of all rows, so each key's timeline is
cut into fixed-width time slices (a day by default), each handled by its own
task: a hot key spreads over as many tasks as it has slices.  Each slice
computes its running match locally; events that found no candidate in their
own slice take the last candidate of the key's earlier slices, found from a
per-slice summary with one row per (key, slice).  A slice that still holds
too many rows (a burst within one day) is cut again into narrower slices.
The input feeds the slice counts, the per-slice running match and the
summary, so it is checkpointed once to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.session import checkpoint_root


def latest_at_or_before(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    event_time: str,
    candidate_time: str,
    candidate_cols: list[str],
    prefer: list[Column] | None = None,
    prefix: str = "match_",
    slice_width: int | None = None,
    hot_slice_rows: int = 1_000_000,
) -> DataFrame:
    """Attach to every event the candidate with the same ``key`` and the greatest
    ``candidate_time`` not after ``event_time``.

    ``prefer`` orders candidates that share a time: the last one in that order
    wins.  The chosen candidate's ``candidate_cols`` and time are added with
    ``prefix``; they are null when no candidate qualifies.  ``slice_width`` is
    the slice length in the time's own unit: microseconds for timestamps
    (default one day), the value itself for numeric times (default 1000).
    A (key, slice) holding more than ``hot_slice_rows`` rows is cut again into
    slices :data:`HOT_SPLIT` times narrower.
    """
    prefer = prefer or []
    cand_struct = F.struct(
        F.col(candidate_time).alias(f"{prefix}{candidate_time}"),
        *[F.col(c).alias(f"{prefix}{c}") for c in candidate_cols],
    )
    cand_type = candidates.select(cand_struct.alias("s")).schema["s"].dataType
    event_type = events.select(F.struct(*events.columns).alias("s")).schema["s"].dataType
    tie_names = [f"_tie{i}" for i in range(len(prefer))]

    # Rows without a key or a time can never match; they are set aside so the
    # two branches below see the same null-free input and share its shuffle.
    has_event = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    keyless = events.where(~has_event)
    events = events.where(has_event)
    candidates = candidates.where(F.col(key).isNotNull() & F.col(candidate_time).isNotNull())

    cand_side = candidates.select(
        F.col(key).alias("_key"),
        F.col(candidate_time).alias("_t"),
        F.lit(0).alias("_side"),
        *[p.alias(n_) for p, n_ in zip(prefer, tie_names)],
        F.lit(None).cast(event_type).alias("_event"),
        cand_struct.alias("_cand"),
    )
    event_side = events.select(
        F.col(key).alias("_key"),
        F.col(event_time).alias("_t"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(cand_side.schema[n_].dataType).alias(n_) for n_ in tie_names],
        F.struct(*events.columns).alias("_event"),
        F.lit(None).cast(cand_type).alias("_cand"),
    )
    is_timestamp = isinstance(cand_side.schema["_t"].dataType, T.TimestampType)
    width = slice_width or (_DAY_MICROS if is_timestamp else 1000)
    position = F.unix_micros("_t") if is_timestamp else F.col("_t").cast("long")
    # Both branches below read the sliced union; it is checkpointed so its
    # inputs are computed once and a lost executor costs no recomputation.
    checkpoint_root(events.sparkSession)
    fine = max(width // HOT_SPLIT, 1)
    coarse = (
        cand_side.unionByName(event_side)
        .withColumn("_pos", position)
        .withColumn("_offset", F.expr(f"pmod(_pos, {width}L)"))
        .withColumn("_coarse", F.expr(f"(_pos - _offset) div {width}L"))
        .checkpoint()
    )
    # A slice id is the coarse slice followed by the part within it, so ids
    # grow with time whether or not a slice is cut finer.  Hot slices number
    # at most rows / hot_slice_rows; they are broadcast if they prove few.
    hot = (
        coarse.groupBy("_key", "_coarse")
        .count()
        .where(F.col("count") > hot_slice_rows)
        .select("_key", "_coarse", F.lit(True).alias("_hot"))
    )
    parts = -(-width // fine)
    part = F.when(F.col("_hot"), F.expr(f"_offset div {fine}L")).otherwise(F.lit(0))
    unioned = (
        coarse.join(broadcast_if_small(hot), ["_key", "_coarse"], "left")
        .withColumn("_slice", F.col("_coarse") * F.lit(parts) + part)
        .drop("_hot", "_pos", "_offset", "_coarse")
    )

    # Candidates sort before events of the same instant ("not after"), and
    # among candidates of one instant the preferred one comes last.
    order = ["_t", "_side", *tie_names]
    running = (
        Window.partitionBy("_key", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = unioned.withColumn("_local", F.last("_cand", ignorenulls=True).over(running))

    # Per (key, slice) present on either side: its last candidate, if any; then
    # for each slice the last candidate of the key's earlier slices.  The
    # summary is aggregated from the windowed rows, which are already
    # partitioned by (key, slice), so the costly input is shuffled once; it
    # has one row per (key, slice), and its window runs over a key's slices.
    # A slice's last candidate is the running match of its last row; reading
    # it from the window's output keeps both branches on one shuffle.
    per_slice = local.groupBy("_key", "_slice").agg(
        F.max_by("_local", F.struct(*order)).alias("_last")
    )
    earlier = (
        Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_slice.select(
        "_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")
    ).where(F.col("_carry").isNotNull())
    matched = (
        local.where(F.col("_side") == 1)
        .join(carry, ["_key", "_slice"], "left")
        .select("_event.*", F.coalesce("_local", "_carry").alias("_match"))
        .select(*events.columns, "_match.*")
    )
    unmatched = keyless.select(
        *events.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in cand_type.fields]
    )
    return matched.unionByName(unmatched)

_DAY_MICROS = 86_400_000_000
# How many times narrower the slices of an over-full (key, slice) are cut.
HOT_SPLIT = 1024
