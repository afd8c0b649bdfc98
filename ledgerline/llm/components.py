"""Connected components of a large graph by contraction.

In every round each node points to the smallest of its neighbours and itself,
in an order drawn anew per round, and edges are rewritten to those targets.
The graph shrinks by a constant factor per round, so rounds grow with the
logarithm of its size and no node's neighbours are ever gathered: a hub costs
one partially aggregated minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the undirected edges ``(a, b)``.

    Two nodes share a root exactly if a path joins them; which member is the
    root is arbitrary.  Edges with a null end are ignored; loops name single nodes.
    """
    edges = written(edges.select("a", "b").where("a is not null and b is not null").distinct(), "edges")
    steps: list[DataFrame] = []
    while True:
        salt = F.lit(len(steps))

        def ordered(node: str):
            return F.struct(F.xxhash64(node, salt).alias("order"), F.col(node).alias("name"))

        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = written(
            both.groupBy("a")
            .agg(F.min(ordered("b")).alias("least"))
            .select(F.col("a").alias("node"), F.least("least", ordered("a")).getField("name").alias("target")),
            "contraction",
        )
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("target").alias("x"))
        right = step.select(F.col("node").alias("b"), F.col("target").alias("y"))
        edges = written(
            edges.join(left, "a")
            .join(right, "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
        if edges.isEmpty():
            break
    # A target keeps moving in later rounds; the last round's targets are roots.
    roots = steps.pop().select("node", F.col("target").alias("root"))
    while steps:
        later = roots.select(F.col("node").alias("target"), "root")
        roots = steps.pop().join(later, "target", "left").select("node", F.coalesce("root", "target").alias("root"))
    return roots
