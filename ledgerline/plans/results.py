"""The triage results table and its exports.

Spark has no MERGE without a table format, so the results table is kept as
numbered generations: a merge reads the newest generation, resolves each
sheet row to its newest result and writes the next generation.  Readers take
the newest complete generation; an interrupted merge leaves the previous one
in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import intake
from ledgerline.schemas import TRIAGE_RESULT, VERSION_KEY
from ledgerline.sources.sinks import write_json_lines, write_table
from ledgerline.sources.tables import read_existing

_GEN = "generation="


def _generations(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith(_GEN) and fs.exists(done):
            found.append(int(name[len(_GEN):]))
    return sorted(found)


def read_results(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete generation of the results table, or None if there is none."""
    gens = _generations(spark, table)
    if not gens:
        return None
    return spark.read.parquet(f"{table}/{_GEN}{gens[-1]:06d}")


def upsert_results(incoming: DataFrame, table: str, versions: DataFrame | None = None) -> DataFrame:
    """Merge current results into the table keyed by row_number and return the new state.

    A newer version replaces the stored result; merging the same input again
    writes an identical generation.  ``versions`` (the version key of every
    delivery in this run) is kept beside each generation, so that the
    ``versions`` column counts the distinct ones of all runs.
    """
    spark = incoming.sparkSession
    gens = _generations(spark, table)
    existing = read_results(spark, table)
    merged = intake.merge_results(existing, incoming)
    name = f"{_GEN}{(gens[-1] + 1 if gens else 1):06d}"
    if versions is not None:
        seen = versions.select(*VERSION_KEY)
        if gens:
            before = read_existing(spark, f"{table}/versions/{_GEN}{gens[-1]:06d}")
            seen = seen if before is None else seen.unionByName(before)
        write_table(seen.distinct(), f"{table}/versions/{name}")
        counts = (
            spark.read.parquet(f"{table}/versions/{name}")
            .groupBy(F.col("row_number").alias("_row"))
            .agg(F.count("*").alias("_versions"))
        )
        merged = (
            merged.join(counts, F.col("row_number").eqNullSafe(F.col("_row")), "left")
            .withColumn("versions", F.coalesce("_versions", "versions"))
            .drop("_row", "_versions")
        )
    target = f"{table}/{name}"
    write_table(merged, target)
    return spark.read.parquet(target).select(*intake.RESULT_COLUMNS)


EXPORT_SCHEMA = T.StructType(
    [T.StructField("row_number", T.LongType()), T.StructField("output", TRIAGE_RESULT)]
)


def export_json_lines(results: DataFrame, folder: str) -> DataFrame:
    """Write one ``{"row_number": .., "output": {..}}`` object per line, replacing the folder."""
    write_json_lines(intake.export_rows(results), folder)
    return results.sparkSession.read.schema(EXPORT_SCHEMA).json(folder)
