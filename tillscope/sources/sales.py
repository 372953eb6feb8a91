"""The sales table as a named SQL view, with a description of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tillscope.sources.tables import table_path

_DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

COLUMNS_SCHEMA = StructType([
    StructField("position", IntegerType(), False), StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False), StructField("is_date", BooleanType(), False),
])


def describe_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in stored order: position, name, short SQL type name and whether it is a date."""
    rows = [(i, f.name, f.dataType.simpleString(), f.dataType.simpleString() in _DATE_TYPES)
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def register_sales(spark: SparkSession, sales: DataFrame, name: str = "retail_sales") -> DataFrame:
    """Expose ``sales`` to SQL as ``name``, replacing any earlier view of that name."""
    sales.createOrReplaceTempView(name)
    return spark.table(name)


def sales_scan(spark: SparkSession, tables_dir: str, name: str = "retail_sales") -> DataFrame:
    """Register the sales table as ``name`` with the columns that it is stored with, and describe them."""
    sales = register_sales(spark, spark.read.parquet(table_path(tables_dir, "retail_sales")), name)
    return describe_columns(spark, sales)
