"""Sinks.

Batch outputs are written with ``overwrite`` so a re-run replaces the previous
one.  Micro-batch outputs go to one folder per batch id, also in overwrite
mode: a replayed batch rewrites its own folder instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing what is there by default."""
    df.write.mode(mode).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, nulls kept as ``null``, replacing the folder."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/batch_id=N``; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_changelog_latest(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str]
) -> DataFrame:
    """Read a per-batch changelog and keep the newest row of every key.

    Keys compare null-safely, as grouping does.  The newest row is taken with
    ``max`` over (batch_id, values), which aggregates partially before the
    shuffle, so a key updated in every micro-batch costs no single task more
    than its share.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max(F.struct("batch_id", *values)).alias("_newest")
    return (
        spark.read.schema(full)
        .parquet(path)
        .groupBy(*keys)
        .agg(newest)
        .select(*keys, *[F.col(f"_newest.{v}").alias(v) for v in values])
        .select(*schema.fieldNames())
    )
