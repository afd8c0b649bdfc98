"""Resolution of parent chains (company -> parent company -> ... -> ultimate parent).

Pointer jumping: every unresolved node keeps a pointer and the number of
steps it covers; each round replaces the pointer by the pointer's pointer, so
a chain of length L resolves in about log2(L) rounds, each one join.  A chain
longer than the number of nodes must revisit a node, which marks a cycle.
State is checkpointed every round so lineage stays short and a lost executor
costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.session import checkpoint_root

_OUT = ["node", "ultimate", "depth", "dangling"]


def resolve_ultimate_parent(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """For each row of ``nodes``, follow ``parent`` links to the last node reached.

    Returns ``node, ultimate, depth, dangling``: ``depth`` counts the steps;
    ``dangling`` is true when the chain ends at a parent naming no node; a chain
    that revisits a node gives null ``ultimate`` and ``depth`` and false ``dangling``.
    Links match exactly.  ``node`` values must be unique.
    """
    checkpoint_root(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    known = links.select(F.col("node").alias("parent"), F.lit(True).alias("_known"))
    typed = links.join(broadcast_if_small(known), "parent", "left")
    total = typed.count()

    # status: 'done' (resolved, possibly with a null ultimate for cycles) or 'open'.
    state = typed.select(
        "node",
        F.when(F.col("_known").isNull(), "done").otherwise("open").alias("status"),
        F.when(F.col("_known").isNull(), F.col("node")).alias("ultimate"),
        F.when(F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.when(F.col("_known").isNull(), F.col("parent").isNotNull())
        .otherwise(F.lit(False))
        .alias("dangling"),
        F.when(F.col("_known").isNotNull(), F.col("parent")).alias("ptr"),
        F.lit(False).alias("cycle"),
    ).checkpoint()

    while state.where(F.col("status") == "open").limit(1).count() > 0:
        target = state.select(
            F.col("node").alias("ptr"),
            F.col("status").alias("t_status"),
            F.col("ultimate").alias("t_ultimate"),
            F.col("depth").alias("t_depth"),
            F.col("dangling").alias("t_dangling"),
            F.col("ptr").alias("t_ptr"),
            F.col("cycle").alias("t_cycle"),
        )
        open_rows = state.where(F.col("status") == "open").join(
            broadcast_if_small(target), "ptr", "left"
        )
        steps = F.col("depth") + F.col("t_depth")
        target_done = F.col("t_status") == "done"
        is_cycle = F.col("t_cycle") | (~target_done & (steps > F.lit(total)))
        advanced = open_rows.select(
            "node",
            F.when(target_done | is_cycle, "done").otherwise("open").alias("status"),
            F.when(is_cycle, None).otherwise(
                F.when(target_done, F.col("t_ultimate"))
            ).alias("ultimate"),
            F.when(is_cycle, None).otherwise(steps).alias("depth"),
            F.when(is_cycle, False).otherwise(
                F.when(target_done, F.col("t_dangling")).otherwise(False)
            ).alias("dangling"),
            F.when(target_done | is_cycle, None).otherwise(F.col("t_ptr")).alias("ptr"),
            is_cycle.alias("cycle"),
        )
        state = state.where(F.col("status") == "done").unionByName(advanced).checkpoint()

    return state.select(*_OUT)
