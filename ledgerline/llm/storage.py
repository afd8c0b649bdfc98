"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
