"""Table readers.

Every reader declares its schema, so no job pays for inference and a drifting
export fails loudly instead of changing types.  Parquet reads keep Catalyst's
column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.schemas import TABLES
from ledgerline.session import work_dir


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a file or a folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_stream_path(folder: str, name: str) -> str:
    """The same location as a pattern, which a file stream reads whether it is a file or a folder."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    declared = schema or TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(folder, name))


def read_existing(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    date_cols: tuple[str, ...] = (),
    null_values: tuple[str, ...] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV export.

    A large file is read by many tasks, unless ``multi_line`` says that fields
    may hold line breaks: such a file has to be read from its start by one task.

    With ``schema`` the columns get those types; without it types are inferred
    and ``date_cols`` are parsed as dates.  Quotes inside fields are doubled,
    so the escape character is the quote itself.  Only blank cells are null
    unless ``null_values`` lists more tokens.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    for token in null_values:
        df = df.select(
            *[
                F.when(F.col(f.name) == token, None).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType)
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    if schema is None and date_cols:
        df = df.withColumns({c: F.to_date(F.col(c)) for c in date_cols})
    return df


def read_sheet_export(
    spark: SparkSession, path: str, columns: list[str], one_sheet: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read exported sheet files (headed CSV) as text, numbering rows as the sheet does.

    Every column is read as text, so cleaning decides the types.  The header
    is sheet row 1, so the first data row is 2.  Each file is a sheet, or with
    ``one_sheet`` all files are parts of one, in the order of their names.  A
    file whose cells may hold line breaks (``multi_line``) is read by one task.

    The rows are written once with the place where each was read.  Counts per
    part of a file then give every part's first row number, so rows are
    numbered where they are and never put in order together.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    staged = work_dir(spark, "sheet-rows")
    (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .schema(schema)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .write.parquet(staged)
    )
    rows = spark.read.parquet(staged)
    parts = rows.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count("*").alias("_rows"))
    sheet = Window.partitionBy(F.lit(0) if one_sheet else F.col("_file"))
    before = sheet.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_file", "_block", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset")
    )
    return rows.join(broadcast_if_small(offsets), ["_file", "_block"]).select(
        (F.col("_pos") + F.col("_offset") + 2).alias("row_number"), *columns
    )
