"""Readers for the stored tables: ``<tables_dir>/<name>.parquet`` with the schemas of ``schemas``."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillscope.sources.schemas import TABLES

#: Folders of a keyed table, and the one of rows without a time.
DAY, NO_DAY = "stored_day", "none"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema, never inferred. A column that the files lack is NULL."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None):
    """The same table as a file stream: new files in the folder become new micro-batches."""
    reader = spark.readStream.schema(TABLES[name])
    path = table_path(tables_dir, name)
    if os.path.isfile(path):
        # A table stored as one file: stream its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Paths of a table's files as a stream; the files themselves are not opened."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path).select("path")


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet; any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: list[str], time: str | None = None) -> DataFrame:
    """Append to the Parquet table at ``path`` the rows whose ``key`` it does not hold yet; return the table.

    Incoming rows are first reduced to one per key, then anti-joined with the keys already stored, so running
    the same load again (after a failure or on purpose) adds nothing. ``time`` names a column that is always the same for
    a key. The table then has a folder for each of its days, and only the key columns in the folders of the incoming days are read.
    """
    incoming = rows.dropDuplicates(key)
    if time is None:
        stored = read_existing(spark, path, rows.schema)
        if stored is not None:
            incoming = incoming.join(stored.select(*key).distinct(), key, "left_anti")
        incoming.write.mode("append").parquet(path)
    else:
        day = F.coalesce(F.to_date(time).cast("string"), F.lit(NO_DAY))
        schema = StructType([*rows.schema.fields, StructField(DAY, StringType())])
        stored = read_existing(spark, path, schema)
        if stored is not None:
            # One value for each day that the load touches.
            days = [r[0] for r in rows.select(day).distinct().collect()]
            incoming = incoming.join(stored.where(F.col(DAY).isin(days)).select(*key).distinct(), key, "left_anti")
        incoming.withColumn(DAY, day).write.mode("append").partitionBy(DAY).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
