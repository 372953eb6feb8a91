"""Current versions of append-only rows.

The sales table is loaded append-only: a line can arrive again later (a new version) or twice
(an exact copy). The current line is the row with the latest ``loaded_at`` per ``line_id``;
rows equal in (``line_id``, ``loaded_at``) are copies, so any of them will do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    TimestampNTZType, TimestampType,
)

_FIXED_WIDTH = (BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType,
                TimestampNTZType, TimestampType)


def _fixed_width(dtype) -> bool:
    if isinstance(dtype, DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, _FIXED_WIDTH)


def latest_rows(df: DataFrame, key: str, version: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the values of the row with the largest ``version``.

    When every carried column is fixed-width the aggregate is ``max_by`` per column, which Spark
    runs as a hash aggregate with a map-side partial step: copies of a hot key collapse before
    the shuffle. Variable-width columns travel together in one struct (a sort aggregate, still
    with a partial step). Per-column picks agree because rows tied on ``version`` are copies.
    """
    columns = [c for c in (columns if columns is not None else df.columns) if c != key]
    if version not in columns:
        columns = columns + [version]
    types = {f.name: f.dataType for f in df.schema.fields}
    ordering = F.col(version)
    if all(_fixed_width(types[c]) for c in columns):
        aggs = [F.max_by(c, ordering).alias(c) for c in columns if c != version]
        aggs.append(F.max(version).alias(version))
        return df.groupBy(key).agg(*aggs)
    packed = F.max_by(F.struct(*columns), ordering).alias("_row")
    return df.groupBy(key).agg(packed).select(key, "_row.*")


def current_lines(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current sales lines carrying only ``columns`` (all by default) plus ``line_id`` and ``loaded_at``."""
    return latest_rows(sales.select(*dict.fromkeys(["line_id", "loaded_at"] + list(columns or sales.columns))),
                       "line_id", "loaded_at", columns)


def current_lines_where(sales: DataFrame, condition: Column) -> DataFrame:
    """Current lines that satisfy ``condition``, for a selective condition on the line's own values.

    Only the (line_id, loaded_at) pairs of the whole table are shuffled to find each line's latest
    version; the full rows shuffled are just those meeting ``condition``. A row is kept when it is
    its line's latest version, so a line whose newest version no longer meets the condition drops
    out. Copies of the kept row collapse in the final step.
    """
    latest = sales.groupBy("line_id").agg(F.max("loaded_at").alias("_latest"))
    candidates = sales.where(condition)
    kept = (candidates.join(latest, "line_id")
            .where(F.col("loaded_at") == F.col("_latest"))
            .drop("_latest"))
    return latest_rows(kept, "line_id", "loaded_at")
