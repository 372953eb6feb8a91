"""Ingest jobs: the curated sales table (batch and streaming), the span table stream and live load windows.

Each job writes under a fresh folder of the session's shared folder unless given folders;
tables and checkpoints there survive executor loss and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import ingest
from tillscope.session import run_folder
from tillscope.sources.tables import read_table
from tillscope.streaming import jobs


def sales_ingest_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validate the raw sales loads, quarantine bad rows and upsert current lines into the curated table.

    ``root`` is the curated table's folder; running again over the same loads leaves it unchanged.
    """
    root = root or run_folder(spark, "curated_sales")
    raw = read_table(spark, tables_dir, "retail_sales")
    return ingest.upsert(spark, root, raw, ingest.next_version(spark, root))


def stream_sales_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The curated sales table built by the streaming merge (table and checkpoint under ``folder``)."""
    folder = folder or run_folder(spark, "stream_sales")
    return jobs.stream_sales_ingest(spark, tables_dir, os.path.join(folder, "curated"),
                                    os.path.join(folder, "checkpoint"))


def stream_span_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The span table built by the streaming ingest (table and checkpoint under ``folder``)."""
    folder = folder or run_folder(spark, "stream_spans")
    return jobs.stream_span_ingest(spark, tables_dir, os.path.join(folder, "spans"),
                                   os.path.join(folder, "checkpoint"))


def stream_load_metrics(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Final ten-second windows of the live load-test metrics stream (state and output under ``folder``)."""
    folder = folder or run_folder(spark, "stream_load_metrics")
    return jobs.stream_load_metrics(spark, tables_dir, os.path.join(folder, "windows"),
                                    os.path.join(folder, "checkpoint"))


def stream_call_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The per-call energy log built from streams of calls, tracker rows and samples."""
    folder = folder or run_folder(spark, "stream_call_log")
    return jobs.stream_call_log(spark, tables_dir, folder)


# --- DuckDB statements of the same results -------------------------------------------------

SALES_INGEST_MERGE_SQL = """
SELECT line_id, transaction_id, sold_at, store_number, sku, upper(trim(product_class_code)) AS product_class_code,
       customer_id, qty, unit_price, discount, sale_value, on_promo, loaded_at
FROM retail_sales
WHERE NOT (qty = 0 OR discount < 0 OR discount > 1 OR loaded_at < sold_at
           OR abs(sale_value - qty * unit_price * (1 - discount)) > 0.01)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1"""

STREAM_SALES_INGEST_SQL = SALES_INGEST_MERGE_SQL
