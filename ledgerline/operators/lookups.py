"""Lookup joins against dimension tables.

The lookups (sales teams, the product catalogue, accounts) are joined to the
deal fact table.  A lookup is broadcast only after a bounded count proves it
small; a larger one falls back to a shuffle join, where adaptive execution
splits skewed partitions of the fact side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every executor.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded
    whatever the table's size.  ``bounded_by`` is a frame known to have at
    least as many rows as ``df`` (the input of a ``distinct`` or grouping),
    counted instead so the check needs no shuffle.
    """
    probe = df if bounded_by is None else bounded_by
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def reindex_domain(
    counts: DataFrame, key: str, domain: list[str], order_col: str, fill: dict[str, int]
) -> DataFrame:
    """Align per-key results to a fixed list: every listed key appears once, others vanish.

    ``order_col`` receives the 1-based position in ``domain``; missing measures
    take the values in ``fill``.
    """
    spine = counts.sparkSession.createDataFrame(
        [(i + 1, v) for i, v in enumerate(domain)], f"{order_col} int, {key} string"
    )
    joined = spine.join(counts, key, "left")
    return joined.select(
        order_col,
        key,
        *[
            F.coalesce(F.col(c), F.lit(v)).cast(counts.schema[c].dataType).alias(c)
            for c, v in fill.items()
        ],
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` match no row of ``right``, nulls comparing equal."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")
