"""Exact quantiles of groups of any size.

A built-in exact percentile holds every distinct value of a group in one task. Here values are counted
first, the counts are dealt out by ranges of group and value, and only totals of those ranges are
lined up. They tell in which range a quantile lies; just there the counts are summed in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import shared_dir


def quantiles(rows: DataFrame, by: Sequence[str], value: str, shares: Sequence[float], between: bool) -> DataFrame:
    """For each group the list ``quantiles`` of ``value`` at ``shares``; NULL values are left out, NULL is a group.

    With ``between``, position (n - 1) * share of the n ascending values, interpolated between its neighbours, as
    double. Without, the smallest value that at least that share of the values do not exceed, in its own type.
    """
    shared_dir(rows.sparkSession)
    counts = (rows.where(F.col(value).isNotNull()).groupBy(F.struct(F.lit(0), *by).alias("group"), F.col(value).alias("value"))
              .agg(F.count("*").alias("n")))
    # Ranges are drawn anew whenever they are computed, so they are kept.
    ranged = counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy("group", "part").agg(F.sum("n").alias("size"))
    group = Window.partitionBy("group")
    parts = parts.withColumn("total", F.sum("size").over(group)).withColumn(
        "before", F.sum("size").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))

    def positions(share: float) -> list:
        if between:
            place = (F.col("total") - 1) * F.lit(float(share))
            return [F.floor(place), F.ceil(place)]
        return [F.greatest(F.ceil(F.col("total") * F.lit(float(share))), F.lit(1)) - 1]

    sought = F.posexplode(F.array(*[p.cast("long") for share in shares for p in positions(share)])).alias("item", "position")
    wanted = parts.select("group", "part", "before", "total", "size", sought).where("position >= before AND position < before + size")
    here = ranged.join(wanted.select("group", "part", "before").distinct(), ["group", "part"])
    in_part = Window.partitionBy("group", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = here.select("group", "part", "value", "n", (F.col("before") + F.sum("n").over(in_part)).alias("reached"))
    found = (reached.join(wanted.select("group", "part", "total", "item", "position"), ["group", "part"])
             .where(F.col("position").between(F.col("reached") - F.col("n"), F.col("reached") - 1))
             .groupBy("group").agg(F.first("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("item", "value"))).alias("at")))

    def quantile(i: int, share: float):
        if not between:
            return F.col("at")[i]
        low, high = F.col("at")[2 * i].cast("double"), F.col("at")[2 * i + 1].cast("double")
        place = (F.col("total") - 1) * F.lit(float(share))
        return low + (high - low) * (place - F.floor(place))

    return found.select(*[F.col("group")[c].alias(c) for c in by], F.array(*[quantile(i, s) for i, s in enumerate(shares)]).alias("quantiles"))
