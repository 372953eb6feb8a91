"""Sales questions over the append-only sales table.

Every question is asked of the *current* lines (see ``dedup``). Money stays decimal until a
ratio or mean is taken, so sums are exact and repeatable. Shares and overall means use scalar
subqueries (``DataFrame.scalar``): a one-value side job instead of an unpartitioned window.
Windows are only ever run over aggregated rows (days, months, stores), never raw lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import class_code
from tillscope.operators.dedup import current_lines, current_lines_where
from tillscope.operators.quantiles import quantiles

MONEY = "decimal(28,2)"


def _month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    year, mon = (int(x) for x in month.split("-"))
    start = dt.datetime(year, mon, 1)
    end = dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def in_month(ts: Column | str, month: str) -> Column:
    """Half-open range on a timestamp: it reaches the Parquet scan as two pushed filters."""
    start, end = _month_bounds(month)
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def month_sales(sales: DataFrame, month: str) -> DataFrame:
    """All current lines sold in ``month`` ('YYYY-MM'), with every stored column."""
    cur = current_lines_where(sales, in_month("sold_at", month))
    return cur.select(*sales.columns)


def month_daily_trend(sales: DataFrame, month: str) -> DataFrame:
    """Daily revenue, units and lines within ``month``, with revenue accumulated over the month."""
    cur = current_lines_where(sales.select("line_id", "loaded_at", "sold_at", "sale_value", "qty"),
                              in_month("sold_at", month))
    daily = (cur.groupBy(F.to_date("sold_at").alias("day"))
             .agg(F.sum("sale_value").cast(MONEY).alias("revenue"),
                  F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines")))
    # At most 31 rows, all in one month: the window is partitioned by that month.
    w = Window.partitionBy(F.trunc("day", "month")).orderBy("day")
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast(MONEY))


def running_total(sales: DataFrame) -> DataFrame:
    """Per store and sales day: revenue and its running sum over the store's history."""
    cur = current_lines(sales, ["store_number", "sold_at", "sale_value"])
    daily = (cur.groupBy("store_number", F.to_date("sold_at").alias("day"))
             .agg(F.sum("sale_value").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("store_number").orderBy("day")
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast(MONEY))


def date_text_filter(sales: DataFrame, op: str = "LIKE", value: str = "%2025-11%") -> DataFrame:
    """Current lines whose sale time, written 'yyyy-MM-dd HH:mm:ss', compares with ``value``.

    ``op`` is LIKE (case-insensitive, % and _ wildcards), '=', '>' or '<' on the text.
    """
    cur = current_lines(sales, ["sold_at"])
    text = F.date_format("sold_at", "yyyy-MM-dd HH:mm:ss")
    ops = {"LIKE": lambda t: t.ilike(value), "=": lambda t: t == value,
           ">": lambda t: t > value, "<": lambda t: t < value}
    return cur.where(ops[op.upper()](text)).select("line_id", "sold_at")


def _top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest ``measure``, ties to the smaller ``key``; a distributed top-k."""
    top = df.orderBy(F.desc(measure), F.asc(key)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(measure), F.asc(key))))


def most_popular_sku(sales: DataFrame, k: int = 1) -> DataFrame:
    units = current_lines(sales, ["sku", "qty"]).groupBy("sku").agg(F.sum("qty").alias("units"))
    return _top_k(units, "units", "sku", k).select("rank", "sku", "units")


def top_store_by_volume(sales: DataFrame, k: int = 1) -> DataFrame:
    units = (current_lines(sales, ["store_number", "qty"])
             .groupBy("store_number").agg(F.sum("qty").alias("units")))
    return _top_k(units, "units", "store_number", k).select("rank", "store_number", "units")


def total_revenue(sales: DataFrame) -> DataFrame:
    return (current_lines(sales, ["sale_value"])
            .agg(F.sum("sale_value").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def exact_mean(amount) -> Column:
    """Mean of a decimal column as double: the exact sum over the count, where ``avg`` would round to a few decimals first."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))


def avg_transaction_value(sales: DataFrame) -> DataFrame:
    """Mean basket value, a basket being all current lines of one transaction."""
    baskets = (current_lines(sales, ["transaction_id", "sale_value"])
               .groupBy("transaction_id").agg(F.sum("sale_value").alias("value")))
    return baskets.agg(F.count(F.lit(1)).alias("transactions"),
                       exact_mean("value").alias("avg_value"))


def revenue_statistics(sales: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolation quartiles and max of line revenue."""
    current = current_lines(sales, ["sale_value"])
    v = F.col("sale_value").cast("double")
    s = current.agg(F.count(F.lit(1)).alias("n"), exact_mean("sale_value").alias("mean"),
                    F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    q = quantiles(current, [], "sale_value", [0.25, 0.5, 0.75], between=True)
    # Both sides are one row at most.
    return s.join(q, F.lit(True), "left").select(
        "n", "mean", "std", "min", *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))], "max")


def _daily_revenue(sales: DataFrame) -> DataFrame:
    cur = current_lines(sales, ["sold_at", "sale_value"])
    return (cur.groupBy(F.to_date("sold_at").alias("day"))
            .agg(F.sum("sale_value").cast(MONEY).alias("revenue")))


def _monthly_revenue(sales: DataFrame) -> DataFrame:
    cur = current_lines(sales, ["sold_at", "sale_value"])
    return (cur.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month_start"))
            .agg(F.sum("sale_value").cast(MONEY).alias("revenue")))


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month with the change from the month just before.

    The previous month is found by an equi-join on the month start shifted by one month, so a
    month without sales gives NULL rather than the revenue of an older month.
    """
    monthly = _monthly_revenue(sales)
    prev = monthly.select(F.add_months("month_start", 1).alias("month_start"),
                          F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, "month_start", "left")
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(29,2)")
    pct = F.try_divide(change.cast("double") * 100, F.col("prev_revenue").cast("double"))
    return out.select("month_start", "revenue", "prev_revenue", change.alias("change"),
                      F.when(F.col("prev_revenue") != 0, pct).alias("pct_change"))


#: A calendar grain's periods: where the period of a day begins, and where the next one and the one a year later begin.
GRAINS = {
    "day": (lambda d: d, lambda p: F.date_add(p, 1), lambda p: F.date_add(p, 364)),
    "week": (lambda d: F.trunc(d, "week"), lambda p: F.date_add(p, 7), lambda p: F.date_add(p, 364)),
    "month": (lambda d: F.trunc(d, "month"), lambda p: F.add_months(p, 1), lambda p: F.add_months(p, 12)),
    "quarter": (lambda d: F.trunc(d, "quarter"), lambda p: F.add_months(p, 3), lambda p: F.add_months(p, 12)),
    "year": (lambda d: F.trunc(d, "year"), lambda p: F.add_months(p, 12), lambda p: F.add_months(p, 12)),
}


def revenue_calendar(sales: DataFrame, grains: Sequence[str] = tuple(GRAINS)) -> DataFrame:
    """Revenue and units of every store, and of all stores (store_number NULL), by calendar period, beside the period before and the one a year before.

    ``grains`` are some of day, week (from Monday), month, quarter and year. A year before a day or week is 364
    days, so weekdays agree. Lines are summed by store and day once; each period then sends its revenue
    to itself and to the two periods that are compared with it, and one grouping brings them together.
    """
    daily = (current_lines(sales, ["store_number", "sold_at", "sale_value", "qty"]).groupBy("store_number", F.to_date("sold_at").alias("day"))
             .agg(F.sum("sale_value").alias("revenue"), F.sum("qty").alias("units")))
    starts = F.array(*[F.struct(F.lit(g).alias("grain"), GRAINS[g][0](F.col("day")).alias("start")) for g in grains])
    periods = (daily.select("store_number", "revenue", "units", F.inline(starts))
               .groupingSets([["grain", "start", "store_number"], ["grain", "start"]], "grain", "start", "store_number")
               .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("units").alias("units")))

    def later(step: int) -> Column:
        start = F.lit(None).cast("date")
        for g in grains:
            start = F.when(F.col("grain") == g, GRAINS[g][step](F.col("start"))).otherwise(start)
        return start

    sent = periods.select("grain", "store_number", "revenue", "units", F.posexplode(F.array("start", later(1), later(2))).alias("from", "period_start"))
    of = [F.max(F.when(F.col("from") == i, F.col("revenue"))).alias(c) for i, c in enumerate(("revenue", "prev_revenue", "year_ago_revenue"))]
    together = (sent.groupBy("grain", "period_start", "store_number").agg(*of, F.max(F.when(F.col("from") == 0, F.col("units"))).alias("units"))
                .where(F.col("revenue").isNotNull()))

    def change(then: str) -> Column:
        return F.try_divide((F.col("revenue") - F.col(then)).cast("double") * 100, F.col(then).cast("double"))

    return together.select("grain", "period_start", "store_number", "revenue", "units", "prev_revenue", "year_ago_revenue",
                           change("prev_revenue").alias("pct_change"), change("year_ago_revenue").alias("pct_year"))


def customer_retention(sales: DataFrame) -> DataFrame:
    """For each month's new customers, how many buy again in every later month, and what they spend.

    Only lines of known customers with a quantity above 0 count. Every cohort has a row for each month up to
    the last one with such a line, also where nobody came back.
    """
    month = F.trunc(F.to_date("sold_at"), "month")
    lines = current_lines(sales, ["customer_id", "sold_at", "sale_value", "qty"]).where("customer_id IS NOT NULL AND qty > 0")
    bought = lines.groupBy("customer_id", month.alias("month")).agg(F.sum("sale_value").alias("revenue"))
    # A customer has at most one row a month here.
    bought = bought.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    after = F.months_between("month", "cohort_month").cast("int")
    active = bought.groupBy("cohort_month", after.alias("months_after")).agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    last = active.agg(F.max(F.add_months("cohort_month", F.col("months_after"))).alias("last"))
    cohorts = active.where("months_after = 0").select("cohort_month", F.col("active").alias("customers"), F.explode(
        F.sequence(F.lit(0), F.months_between(last.scalar(), "cohort_month").cast("int"))).alias("months_after"))
    return cohorts.join(active, ["cohort_month", "months_after"], "left").select(
        "cohort_month", "months_after", "customers", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def revenue_restatement(sales: DataFrame, days_after: Sequence[int] = (0, 7, 30, 90)) -> DataFrame:
    """Each month's revenue as it was known so many days after the month's end, beside what is known now.

    A line belongs to the month that its version of that moment says. lines_late had no version by then,
    lines_corrected had another value. Moments after the table's last load are left out.
    """
    month = lambda sold: F.trunc(F.to_date(sold), "month")
    # A line has few versions; they are compared with one another in its own row.
    lines = (sales.select("line_id", "loaded_at", "sold_at", "sale_value").distinct().groupBy("line_id")
             .agg(F.array_sort(F.collect_list(F.struct("loaded_at", "sold_at", "sale_value"))).alias("versions")))
    months = F.array_distinct(F.transform("versions", lambda v: month(v["sold_at"])))
    cases = lines.select("versions", F.explode(months).alias("month_start")).select("*", F.explode(F.array(*map(F.lit, days_after))).alias("days_after"))
    moment = F.date_add(F.add_months("month_start", 1), F.col("days_after")).cast("timestamp_ntz")
    then = F.try_element_at(F.filter("versions", lambda v: v["loaded_at"] < moment), F.lit(-1))
    states = (cases.where(moment <= sales.agg(F.max("loaded_at")).scalar())
              .select("month_start", "days_after", then.alias("then"), F.element_at("versions", -1).alias("now")))
    was, is_ = (F.coalesce(month(F.col(f"{s}.sold_at")) == F.col("month_start"), F.lit(False)) for s in ("then", "now"))
    value = lambda held, s: F.coalesce(F.sum(F.when(held, F.col(f"{s}.sale_value"))), F.lit(0)).cast(MONEY)
    out = states.groupBy("month_start", "days_after").agg(
        value(was, "then").alias("revenue_then"), value(is_, "now").alias("revenue_now"), F.count_if(is_).alias("_lines"),
        F.count_if(is_ & F.col("then").isNull()).alias("lines_late"), F.count_if(is_ & (F.col("then.sale_value") != F.col("now.sale_value"))).alias("lines_corrected"))
    change = F.try_divide((F.col("revenue_now") - F.col("revenue_then")).cast("double") * 100, F.col("revenue_then").cast("double"))
    return out.where("_lines > 0").select("month_start", "days_after", "revenue_then", "revenue_now", change.alias("pct_change"), "lines_late", "lines_corrected")


def revenue_moving_average(sales: DataFrame, days: int = 7) -> DataFrame:
    """Trailing calendar-window mean of daily revenue over the days with sales.

    Each sales day is sent to the ``days`` window ends it belongs to and the ends are grouped:
    a distributed aggregation instead of one ordered window over the whole calendar.
    """
    daily = _daily_revenue(sales)
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"), "day", "revenue")
    ends = (spread.groupBy(F.date_add("day", F.col("offset")).alias("day"))
            .agg(F.max(F.when(F.col("offset") == 0, F.col("revenue"))).alias("revenue"),
                 F.count(F.lit(1)).cast("int").alias("days_in_window"),
                 exact_mean("revenue").alias("ma_7")))
    return ends.where(F.col("revenue").isNotNull())


def store_comparison(sales: DataFrame) -> DataFrame:
    """Revenue, units, share of all revenue and revenue rank of every store (ties share a rank)."""
    cur = current_lines(sales, ["store_number", "sale_value", "qty"])
    stores = (cur.groupBy("store_number")
              .agg(F.sum("sale_value").cast(MONEY).alias("revenue"), F.sum("qty").alias("units")))
    total = stores.agg(F.sum("revenue")).scalar()
    # One row per store: the store dimension, not the line count, bounds this window.
    rank = F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int")
    return stores.select("store_number", "revenue", "units",
                         F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"),
                         rank.alias("rank"))


def class_performance(sales: DataFrame) -> DataFrame:
    cur = current_lines(sales, ["product_class_code", "sale_value", "qty"])
    classes = (cur.groupBy(class_code("product_class_code").alias("product_class_code"))
               .agg(F.sum("sale_value").cast(MONEY).alias("revenue"), F.sum("qty").alias("units"),
                    F.count(F.lit(1)).alias("lines")))
    total = classes.agg(F.sum("revenue")).scalar()
    return classes.withColumn(
        "revenue_share", F.try_divide(F.col("revenue").cast("double"), total.cast("double")))


def weekday_pattern(sales: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday, 1 = Monday to 7 = Sunday, with a weekend flag."""
    daily = _daily_revenue(sales)
    wd = (F.weekday("day") + 1).cast("int")
    return (daily.groupBy(wd.alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"), exact_mean("revenue").alias("avg_daily_revenue"))
            .withColumn("is_weekend", F.col("weekday") >= 6))


def revenue_outliers(sales: DataFrame, z: float = 3.0) -> DataFrame:
    """Store-days whose revenue is more than ``z`` sample deviations from the store's daily mean."""
    cur = current_lines(sales, ["store_number", "sold_at", "sale_value"])
    days = (cur.groupBy("store_number", F.to_date("sold_at").alias("day"))
            .agg(F.sum("sale_value").cast(MONEY).alias("revenue")))
    rev = F.col("revenue").cast("double")
    stats = days.groupBy("store_number").agg(F.avg(rev).alias("store_mean"),
                                             F.stddev_samp(rev).alias("store_std"))
    out = days.join(stats, "store_number")
    dev = F.col("revenue").cast("double") - F.col("store_mean")
    return (out.where((F.col("store_std") > 0) & (F.abs(dev) > z * F.col("store_std")))
            .select("store_number", "day", "revenue", "store_mean", "store_std",
                    (dev / F.col("store_std")).alias("z_score")))


def top_skus_per_class(sales: DataFrame, k: int = 5) -> DataFrame:
    """Per product class the ``k`` SKUs with the most revenue, ties to the smaller SKU.

    ``row_number() <= k`` lets Spark insert a partial per-task top-k before the shuffle.
    """
    cur = current_lines(sales, ["product_class_code", "sku", "sale_value"])
    rev = (cur.groupBy(class_code("product_class_code").alias("product_class_code"), "sku")
           .agg(F.sum("sale_value").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("product_class_code").orderBy(F.desc("revenue"), F.asc("sku"))
    return (rev.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("product_class_code", "rank", "sku", "revenue"))


def promotion_impact(sales: DataFrame) -> DataFrame:
    """Mean units and revenue per line on and off promotion, and the lift in units, by class."""
    cur = current_lines(sales, ["product_class_code", "on_promo", "qty", "sale_value"])
    on, off = F.col("on_promo"), ~F.col("on_promo")
    out = (cur.where(F.col("on_promo").isNotNull())
           .groupBy(class_code("product_class_code").alias("product_class_code"))
           .agg(F.avg(F.when(on, F.col("qty"))).alias("promo_units"),
                F.avg(F.when(off, F.col("qty"))).alias("base_units"),
                exact_mean(F.when(on, F.col("sale_value"))).alias("promo_revenue"),
                exact_mean(F.when(off, F.col("sale_value"))).alias("base_revenue")))
    return out.withColumn("units_lift", F.try_divide("promo_units", "base_units"))


def sales_seasonality(sales: DataFrame) -> DataFrame:
    """Mean revenue of each calendar month over the mean of all year-months with sales."""
    monthly = _monthly_revenue(sales)
    overall = monthly.agg(F.avg(F.col("revenue").cast("double"))).scalar()
    return (monthly.groupBy(F.month("month_start").alias("month"))
            .agg(F.count(F.lit(1)).alias("periods"), F.avg(F.col("revenue").cast("double")).alias("avg_revenue"))
            .withColumn("season_index", F.try_divide(F.col("avg_revenue"), overall)))


def customer_preferences(sales: DataFrame) -> DataFrame:
    """Each known customer's top product class by units (ties to the smaller class) and its share."""
    cur = current_lines(sales, ["customer_id", "product_class_code", "qty"])
    per_class = (cur.where(F.col("customer_id").isNotNull() & F.col("product_class_code").isNotNull())
                 .groupBy("customer_id", class_code("product_class_code").alias("cls"))
                 .agg(F.sum("qty").alias("units")))
    # A customer has one row per class here, so each window partition is tiny.
    w = Window.partitionBy("customer_id")
    ranked = (per_class
              .withColumn("total_units", F.sum("units").over(w))
              .withColumn("_pos", F.row_number().over(w.orderBy(F.desc("units"), F.asc("cls")))))
    return (ranked.where(F.col("_pos") == 1)
            .select("customer_id", F.col("cls").alias("top_class"), F.col("units").alias("top_units"),
                    "total_units",
                    F.when(F.col("total_units") > 0,
                           F.col("units").cast("double") / F.col("total_units")).alias("share")))


def discount_effectiveness(sales: DataFrame) -> DataFrame:
    """Least-squares slope and Pearson correlation of units on discount, by class."""
    cur = current_lines(sales, ["product_class_code", "discount", "qty"])
    x, y = F.col("discount").cast("double"), F.col("qty").cast("double")
    stats = (cur.groupBy(class_code("product_class_code").alias("product_class_code"))
             .agg(F.count(F.lit(1)).alias("lines"), F.covar_pop(x, y).alias("cxy"),
                  F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy")))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    corr = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select("product_class_code", "lines", slope.alias("slope"), corr.alias("correlation"))


def natural_join_example(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two candidate results sharing one column: revenue per store and class, units per class."""
    cur = current_lines(sales, ["store_number", "product_class_code", "sale_value", "qty"])
    cls = class_code("product_class_code").alias("product_class_code")
    a = cur.groupBy("store_number", cls).agg(F.sum("sale_value").cast(MONEY).alias("revenue"))
    b = cur.groupBy(class_code("product_class_code").alias("product_class_code")).agg(F.sum("qty").alias("units"))
    return a, b
