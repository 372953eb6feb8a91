"""Curated sales table: validate raw loads, quarantine bad rows and keep the latest version of each line.

The curated table is a sequence of committed versions under one root folder, partitioned by
the month of sale:

* ``<root>/data/version=<n>/month=<yyyy-mm>``: the lines of one month as written by merge ``n``;
* ``<root>/commits``: rows (version, month, data_version) naming, for every month a merge
  touched, the version whose folder now holds that month (-1: the month became empty). The
  table at version ``v`` is, per month, the latest entry of a version up to ``v``. A merge
  counts only once its rows exist, so a merge that died half-way is invisible and is redone;
* ``<root>/quarantine/version=<n>``: the invalid rows of merge ``n`` with a reason.

A merge rewrites only the months its new rows fall in plus the months those lines currently
sit in (a line can move to another month); finding the latter reads just ``line_id`` and
``sold_at`` of the current table. Late loads touch a few recent months, so a merge costs those
months, not the whole table. Within the touched months the merge is a grouped ``max_by`` on
``loaded_at`` per ``line_id``: a line is replaced only by a newer version. Replaying a merge
rewrites the same folders from the same earlier state and commits the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillscope.functions.columns import class_code
from tillscope.operators.dedup import latest_rows
from tillscope.sources.schemas import RETAIL_SALES
from tillscope.sources.tables import read_existing

# A stored sale value may differ from qty * unit_price * (1 - discount) by at most a cent.
VALUE_TOLERANCE = "0.01"
_COMMITS = StructType([StructField("version", LongType(), False), StructField("month", StringType(), False),
                       StructField("data_version", LongType(), False)])


def invalid_reason(qty="qty", discount="discount", sold_at="sold_at", loaded_at="loaded_at",
                   unit_price="unit_price", sale_value="sale_value") -> Column:
    """Why a raw sales row is rejected (the first failing rule), or NULL for a valid row."""
    expected = F.col(qty) * F.col(unit_price) * (F.lit(1) - F.col(discount))
    off = F.abs(F.col(sale_value) - expected) > F.lit(VALUE_TOLERANCE).cast("decimal(4,2)")
    return (F.when(F.col(qty) == 0, F.lit("zero_qty"))
            .when((F.col(discount) < 0) | (F.col(discount) > 1), F.lit("discount_out_of_range"))
            .when(F.col(loaded_at) < F.col(sold_at), F.lit("loaded_before_sold"))
            .when(off, F.lit("value_mismatch")))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with a normalized class code, invalid rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", invalid_reason())
    valid = (tagged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("product_class_code", class_code("product_class_code")))
    return valid.select(*RETAIL_SALES.fieldNames()), tagged.where(F.col("reason").isNotNull()).select(*RETAIL_SALES.fieldNames(), "reason")


def merge_latest(current: DataFrame | None, valid: DataFrame) -> DataFrame:
    """One row per line: the latest ``loaded_at`` among the current table and the new valid rows."""
    rows = valid if current is None else current.unionByName(valid)
    return latest_rows(rows, "line_id", "loaded_at").select(*RETAIL_SALES.fieldNames())


def sale_month(sold_at="sold_at") -> Column:
    return F.date_format(F.col(sold_at), "yyyy-MM")


def _months_at(spark: SparkSession, root: str, version: int | None = None) -> tuple[int | None, dict[str, int]]:
    """The latest committed version (up to ``version`` if given) and, for each month, the version that holds its data then; -1 for none.

    Commits are reduced to a row per month before they reach the driver, however many merges there have been.
    """
    commits = read_existing(spark, f"{root}/commits", _COMMITS)
    if commits is None:
        return None, {}
    if version is not None:
        commits = commits.where(F.col("version") <= version)
    months = commits.groupBy("month").agg(F.max("version").alias("version"), F.max_by("data_version", "version").alias("data_version")).collect()
    return max((r.version for r in months), default=None), {r.month: r.data_version for r in months}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The last committed version; None before the first merge."""
    return _months_at(spark, root)[0]


def _month_paths(held: dict[str, int], root: str, months: list[str] | None = None) -> list[str]:
    return [f"{root}/data/version={dv}/month={m}" for m, dv in sorted(held.items())
            if dv >= 0 and (months is None or m in months)]


def _read_months(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], RETAIL_SALES)
    return spark.read.schema(RETAIL_SALES).parquet(*paths)


def read_curated(spark: SparkSession, root: str, version: int | None = None,
                 months: list[str] | None = None) -> DataFrame | None:
    """The committed table at ``version`` (default: the latest), optionally only some months.

    None before the first merge; reading only some months reads only their folders.
    """
    found, held = _months_at(spark, root, version)
    return None if found is None else _read_months(spark, _month_paths(held, root, months))


def upsert(spark: SparkSession, root: str, raw: DataFrame, version: int) -> DataFrame:
    """Merge one load into the curated table as version ``version`` and return the table at it.

    The starting state is the latest committed version below ``version``, so replaying a
    version after a restart starts from the same input and writes the same result.
    """
    earlier, held = _months_at(spark, root, version - 1)
    valid, invalid = validate(raw)
    known_bad = read_quarantine(spark, root)
    if known_bad is not None:  # a load that runs again brings no new bad rows
        invalid = invalid.subtract(known_bad.where(F.col("version") < version).select(*invalid.columns))
    invalid.write.mode("overwrite").parquet(f"{root}/quarantine/version={version}")
    months = valid.select(sale_month().alias("m"))
    if earlier is not None:
        current = _read_months(spark, _month_paths(held, root))
        moved_from = (current.select("line_id", "sold_at")
                      .join(valid.select("line_id").distinct(), "line_id", "left_semi")
                      .select(sale_month().alias("m")))
        months = months.unionByName(moved_from)
    touched = sorted(r.m for r in months.distinct().collect() if r.m is not None)
    before = _read_months(spark, _month_paths(held, root, touched)) if earlier is not None else None
    merged = merge_latest(before, valid).withColumn("month", sale_month())
    folder = f"{root}/data/version={version}"
    # Small months get one file each, large ones are shared out.
    merged.hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(folder)
    committed, at_version = _months_at(spark, root, version)
    if committed != version:
        stored = spark.read.schema(StructType([*RETAIL_SALES.fields, StructField("month", StringType())])).parquet(folder)
        written = {r.month for r in stored.select("month").distinct().collect()}
        # One row per touched month, plus a marker so that a merge touching nothing still counts.
        rows = [(version, m, version if m in written else -1) for m in touched] + [(version, "", -1)]
        spark.createDataFrame(rows, _COMMITS).write.mode("append").parquet(f"{root}/commits")
        at_version = held | {m: data_version for _, m, data_version in rows}
    return _read_months(spark, _month_paths(at_version, root))


def next_version(spark: SparkSession, root: str) -> int:
    latest = latest_version(spark, root)
    return 0 if latest is None else latest + 1


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """All quarantined rows with their reason and the merge ``version`` that rejected them."""
    schema = StructType(RETAIL_SALES.fields + [StructField("reason", StringType()), StructField("version", LongType())])
    return read_existing(spark, f"{root}/quarantine", schema)
