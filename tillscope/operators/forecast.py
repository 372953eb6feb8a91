"""Daily revenue of every store, some weeks ahead.

A store's own level comes from its last year. What all stores share is learned from their total, where it
shows above the noise: how a day of the week differs from the mean, and how the same weeks of earlier
years stood against the year before them, which holds season and growth alike.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.dedup import current_lines
from tillscope.session import shared_dir

#: Days of a year of whole weeks.
YEAR = 364
#: Lines at which a factor counts half; with fewer it stays nearer to 1.
ENOUGH = 400


def _pulled(factor: float, lines: float) -> float:
    return 1 + (factor - 1) * lines / (lines + ENOUGH)


def day_factors(totals: Mapping[dt.date, tuple[float, int]], first: dt.date, days: int) -> dict[dt.date, float]:
    """Expected revenue of each of ``days`` days from ``first`` over the mean day of the year before, from (revenue, lines) of earlier days."""
    def span(start: dt.date, length: int) -> tuple[float, int]:
        found = [totals.get(start + dt.timedelta(i), (0.0, 0)) for i in range(length)]
        return sum(r for r, _ in found) / length, sum(n for _, n in found)

    begin = min(totals, default=first)
    ratios, weight = [], 0
    start = first - dt.timedelta(YEAR)
    while start - dt.timedelta(YEAR) >= begin:
        (then, lines), (before, _) = span(start, days), span(start - dt.timedelta(YEAR), YEAR)
        if before > 0 and then > 0:
            ratios.append(then / before)
            weight += lines
        start -= dt.timedelta(YEAR)
    season = _pulled(sum(ratios) / len(ratios), weight) if ratios else 1.0
    by_weekday: dict[int, list[tuple[float, int]]] = {}
    for day, found in totals.items():
        by_weekday.setdefault(day.weekday(), []).append(found)
    means = {w: (sum(r for r, _ in f) / len(f), sum(n for _, n in f)) for w, f in by_weekday.items()}
    mean = sum(m for m, _ in means.values()) / max(1, len(means))
    weekday = {w: _pulled(m / mean, n) if mean > 0 and m > 0 else 1.0 for w, (m, n) in means.items()}
    return {day: season * weekday.get(day.weekday(), 1.0) for day in (first + dt.timedelta(i) for i in range(days))}


def store_forecast(sales: DataFrame, days: int = 28) -> DataFrame:
    """Forecast and actual revenue of every store on the last ``days`` days of the table, learned from the days before.

    Only stores with an earlier line are forecast. A day without lines has an actual revenue of 0. Totals by
    calendar day reach the Spark driver, which do not grow with the number of stores or lines.
    """
    shared_dir(sales.sparkSession)
    daily = (current_lines(sales, ["store_number", "sold_at", "sale_value"]).groupBy("store_number", F.to_date("sold_at").alias("day"))
             .agg(F.sum("sale_value").cast("decimal(28,2)").alias("revenue"), F.count("*").alias("lines")).checkpoint())
    totals = {r["day"]: (float(r["revenue"]), r["lines"]) for r in daily.groupBy("day").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")).collect()}
    first = max(totals, default=dt.date(1970, 1, 1)) - dt.timedelta(days - 1)
    factors = day_factors({d: t for d, t in totals.items() if d < first}, first, days)
    ahead = daily.sparkSession.createDataFrame(list(factors.items()), "day date, factor double")
    level = F.sum(F.when(F.col("day") >= F.lit(first - dt.timedelta(YEAR)), F.col("revenue")).otherwise(0)).cast("double") / YEAR
    stores = daily.where(F.col("day") < F.lit(first)).groupBy("store_number").agg(level.alias("level"))
    # A store times the few days ahead.
    expected = stores.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days - 1))))).join(F.broadcast(ahead), "day")
    actual = daily.where(F.col("day") >= F.lit(first)).select("store_number", "day", "revenue")
    return expected.join(actual, ["store_number", "day"], "left").select(
        "store_number", "day", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("actual"), (F.col("level") * F.col("factor")).alias("forecast"))
