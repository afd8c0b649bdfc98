"""Token counts of a corpus for every context limit, from one exact length histogram.

Documents are counted by their encoded length once.  Sums over the histogram
from its long end then answer, for any limit: how many documents fit, how many
tokens remain when longer documents are cut at the limit, and which quantile
of the documents the limit is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """``length`` and ``n_documents``: documents of each encoded length; a null length counts as 0."""
    return lengths.groupBy(F.coalesce(F.col(length_col), F.lit(0)).cast("long").alias("length")).agg(
        F.count("*").alias("n_documents")
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals of the corpus for each occurring length taken as the context limit.

    Between two occurring lengths the counts don't change and ``tokens_kept``
    grows by ``n_longer`` per token, so these rows answer every limit.
    ``quantile`` is the share of documents that fit.  An empty corpus gives no rows.

    The sums run inside blocks of lengths; only the blocks' totals, one row per
    1024 tokens of the longest document, meet in one place.
    """
    rows = histogram.select(
        "length",
        "n_documents",
        F.expr(f"length div {BLOCK}").alias("block"),
        (F.col("length") * F.col("n_documents")).alias("tokens"),
    )
    longer_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("docs"), F.sum("tokens").alias("toks")).select(
        "block",
        F.coalesce(F.sum("docs").over(longer_blocks), F.lit(0)).alias("docs_beyond"),
        F.coalesce(F.sum("toks").over(longer_blocks), F.lit(0)).alias("tokens_beyond"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("toks").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = rows.join(blocks, "block").select(
        "length",
        "n_documents",
        "all_docs",
        "all_tokens",
        (F.coalesce(F.sum("n_documents").over(longer), F.lit(0)) + F.col("docs_beyond")).alias("n_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_beyond")).alias("tokens_longer"),
    )
    kept = F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("n_longer")
    return suffix.select(
        F.col("length").alias("context_limit"),
        "n_documents",
        (F.col("all_docs") - F.col("n_longer")).alias("n_fitting"),
        "n_longer",
        kept.alias("tokens_kept"),
        (F.col("all_tokens") - kept).alias("tokens_cut"),
        ((F.col("all_docs") - F.col("n_longer")) / F.col("all_docs")).alias("quantile"),
    )
