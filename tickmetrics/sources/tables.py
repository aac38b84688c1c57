"""Locating and reading the landed Parquet tables.

Every table lives as ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  The folder is always an argument; nothing here names a fixed
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmetrics.sources.bar_files import read_valid, valid_files
from tickmetrics.sources.files import located


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Batch read of one landed table; ``schema`` pins the types when given."""
    path = table_path(tables_dir, name)
    files = valid_files(spark, path)
    if files is not None:  # a metric table that has been rewritten
        return read_valid(spark, path, files)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(path)
    if dict(table.dtypes).get("batch_id", "bigint") != "bigint":
        # a table written per batch has the id in its folders' names, where it is read as an int
        table = table.withColumn("batch_id", F.col("batch_id").cast("long"))
    return table


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one landed table with a fixed schema.

    A table stored as a folder is read from there.  The file source takes
    folders only, so a table stored as one file is picked out of its folder by
    name (``pathGlobFilter``).
    """
    path = table_path(tables_dir, name)
    files, found = located(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
