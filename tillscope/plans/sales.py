"""Sales-question jobs over ``<tables_dir>/retail_sales.parquet``.

Each job returns a lazy DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL
over a view named ``retail_sales``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators import baskets, consensus, forecast, sales as ops
from tillscope.operators.dedup import current_lines
from tillscope.sources.sales import sales_scan as scan_sales
from tillscope.sources.tables import read_table

MONTH = "2025-11"


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_sales")


def sales_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the sales table as ``retail_sales`` and describe its columns."""
    return scan_sales(spark, tables_dir)


def month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.month_sales(_sales(spark, tables_dir), MONTH)


def month_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.month_daily_trend(_sales(spark, tables_dir), MONTH)


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.running_total(_sales(spark, tables_dir))


def date_text_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.date_text_filter(_sales(spark, tables_dir), "LIKE", "%2025-11%")


def most_popular_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.most_popular_sku(_sales(spark, tables_dir), 1)


def top_store_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_store_by_volume(_sales(spark, tables_dir), 1)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.total_revenue(_sales(spark, tables_dir))


def revenue_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_calendar(_sales(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_retention(_sales(spark, tables_dir))


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_restatement(_sales(spark, tables_dir))


def basket_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.basket_affinity(_sales(spark, tables_dir))


def store_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.store_forecast(_sales(spark, tables_dir))


def avg_transaction_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_transaction_value(_sales(spark, tables_dir))


def revenue_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_statistics(_sales(spark, tables_dir))


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_trend(_sales(spark, tables_dir))


def revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_moving_average(_sales(spark, tables_dir), 7)


def store_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.store_comparison(_sales(spark, tables_dir))


def class_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.class_performance(_sales(spark, tables_dir))


def weekday_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekday_pattern(_sales(spark, tables_dir))


def revenue_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.revenue_outliers(_sales(spark, tables_dir), 3.0)


def top_skus_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_skus_per_class(_sales(spark, tables_dir), 5)


def promotion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.promotion_impact(_sales(spark, tables_dir))


def sales_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_seasonality(_sales(spark, tables_dir))


def customer_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_preferences(_sales(spark, tables_dir))


def discount_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.discount_effectiveness(_sales(spark, tables_dir))


def natural_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store and class joined to units per class on the shared class column."""
    a, b = ops.natural_join_example(_sales(spark, tables_dir))
    return consensus.natural_join([a, b]).select("store_number", "product_class_code", "revenue", "units")


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consensus.column_cardinality(_sales(spark, tables_dir), limit=1000)


def result_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50,000 current lines by revenue (descending, then line id)."""
    cur = current_lines(_sales(spark, tables_dir), ["sale_value"])
    capped = consensus.result_cap(cur.select("line_id", "sale_value"), 50_000,
                                  [F.desc("sale_value"), F.asc("line_id")])
    pos = F.row_number().over(Window.orderBy(F.desc("sale_value"), F.asc("line_id"))).cast("int")
    return capped.select(pos.alias("pos"), "line_id", "sale_value")


# --- DuckDB statements of the same results -------------------------------------------------

_CUR = """WITH cur AS (
  SELECT * FROM retail_sales
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)"""

MONTH_SALES_SQL = _CUR + """
SELECT * FROM cur
WHERE sold_at >= TIMESTAMP '2025-11-01' AND sold_at < TIMESTAMP '2025-12-01'"""

MONTH_DAILY_TREND_SQL = _CUR + """,
d AS (SELECT CAST(sold_at AS DATE) AS day, SUM(sale_value) AS revenue, SUM(qty) AS units, COUNT(*) AS lines
      FROM cur WHERE sold_at >= TIMESTAMP '2025-11-01' AND sold_at < TIMESTAMP '2025-12-01' GROUP BY 1)
SELECT day, revenue, units, lines, SUM(revenue) OVER (ORDER BY day) AS running_revenue FROM d"""

RUNNING_TOTAL_SQL = _CUR + """,
d AS (SELECT store_number, CAST(sold_at AS DATE) AS day, SUM(sale_value) AS revenue FROM cur GROUP BY 1, 2)
SELECT store_number, day, revenue,
       SUM(revenue) OVER (PARTITION BY store_number ORDER BY day) AS running_revenue FROM d"""

DATE_TEXT_FILTER_SQL = _CUR + """
SELECT line_id, sold_at FROM cur WHERE strftime(sold_at, '%Y-%m-%d %H:%M:%S') ILIKE '%2025-11%'"""

MOST_POPULAR_SKU_SQL = _CUR + """,
u AS (SELECT sku, SUM(qty) AS units FROM cur GROUP BY sku)
SELECT row_number() OVER (ORDER BY units DESC, sku) AS rank, sku, units FROM u
ORDER BY units DESC, sku LIMIT 1"""

TOP_STORE_BY_VOLUME_SQL = _CUR + """,
u AS (SELECT store_number, SUM(qty) AS units FROM cur GROUP BY store_number)
SELECT row_number() OVER (ORDER BY units DESC, store_number) AS rank, store_number, units FROM u
ORDER BY units DESC, store_number LIMIT 1"""

TOTAL_REVENUE_SQL = _CUR + """
SELECT SUM(sale_value) AS revenue, COUNT(*) AS lines FROM cur"""

AVG_TRANSACTION_VALUE_SQL = _CUR + """,
t AS (SELECT transaction_id, SUM(sale_value) AS value FROM cur GROUP BY 1)
SELECT COUNT(*) AS transactions, AVG(CAST(value AS DOUBLE)) AS avg_value FROM t"""

REVENUE_STATISTICS_SQL = _CUR + """
SELECT COUNT(*) AS n, AVG(CAST(sale_value AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(sale_value AS DOUBLE)) AS std,
       MIN(CAST(sale_value AS DOUBLE)) AS min,
       quantile_cont(CAST(sale_value AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(sale_value AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(sale_value AS DOUBLE), 0.75) AS q3,
       MAX(CAST(sale_value AS DOUBLE)) AS max
FROM cur"""

REVENUE_TREND_SQL = _CUR + """,
m AS (SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month_start, SUM(sale_value) AS revenue FROM cur GROUP BY 1)
SELECT m.month_start, m.revenue, p.revenue AS prev_revenue, m.revenue - p.revenue AS change,
       CASE WHEN p.revenue <> 0 THEN 100 * CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
         AS pct_change
FROM m LEFT JOIN m AS p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)"""

REVENUE_CALENDAR_SQL = _CUR + """,
g AS (SELECT grain, CAST(CASE grain WHEN 'day' THEN date_trunc('day', sold_at) WHEN 'week' THEN date_trunc('week', sold_at)
        WHEN 'month' THEN date_trunc('month', sold_at) WHEN 'quarter' THEN date_trunc('quarter', sold_at)
        ELSE date_trunc('year', sold_at) END AS DATE) AS period_start, store_number, sale_value, qty
      FROM cur CROSS JOIN (SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain)),
r AS (SELECT grain, period_start, store_number, SUM(sale_value) AS revenue, CAST(SUM(qty) AS BIGINT) AS units,
        CAST(period_start - CASE grain WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY
          WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 12 MONTH END AS DATE) AS before,
        CAST(period_start - CASE WHEN grain IN ('day', 'week') THEN INTERVAL 364 DAY ELSE INTERVAL 12 MONTH END AS DATE) AS year_ago
      FROM g GROUP BY GROUPING SETS ((grain, period_start, store_number), (grain, period_start)))
SELECT r.grain, r.period_start, r.store_number, r.revenue, r.units, p.revenue AS prev_revenue, y.revenue AS year_ago_revenue,
       CASE WHEN p.revenue <> 0 THEN 100 * CAST(r.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS pct_change,
       CASE WHEN y.revenue <> 0 THEN 100 * CAST(r.revenue - y.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) END AS pct_year
FROM r LEFT JOIN r AS p ON p.grain = r.grain AND p.period_start = r.before AND p.store_number IS NOT DISTINCT FROM r.store_number
LEFT JOIN r AS y ON y.grain = r.grain AND y.period_start = r.year_ago AND y.store_number IS NOT DISTINCT FROM r.store_number"""

CUSTOMER_RETENTION_SQL = _CUR + """,
b AS (SELECT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS m, SUM(sale_value) AS revenue
      FROM cur WHERE customer_id IS NOT NULL AND qty > 0 GROUP BY 1, 2),
f AS (SELECT customer_id, MIN(m) AS cohort_month FROM b GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS customers FROM f GROUP BY 1),
g AS (SELECT cohort_month, customers, CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT MAX(m) FROM b)) + 1)) AS INTEGER) AS months_after FROM n),
a AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_after, COUNT(*) AS active, SUM(revenue) AS revenue FROM b JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_after, customers, COALESCE(active, 0) AS active, COALESCE(active, 0) / customers AS retention, COALESCE(revenue, 0) AS revenue
FROM g LEFT JOIN a USING (cohort_month, months_after)"""

REVENUE_RESTATEMENT_SQL = """
WITH v AS (SELECT DISTINCT line_id, loaded_at, CAST(date_trunc('month', sold_at) AS DATE) AS m, sale_value FROM retail_sales),
d AS (SELECT m, days_after, m + INTERVAL 1 MONTH + days_after * INTERVAL 1 DAY AS moment
      FROM (SELECT DISTINCT m FROM v), (SELECT unnest([0, 7, 30, 90]) AS days_after)),
k AS (SELECT * FROM d WHERE moment <= (SELECT MAX(loaded_at) FROM retail_sales)),
now AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
past AS (SELECT k.m AS month_start, k.days_after, v.* FROM k JOIN v ON v.loaded_at < k.moment
         QUALIFY row_number() OVER (PARTITION BY k.m, k.days_after, v.line_id ORDER BY v.loaded_at DESC) = 1),
a AS (SELECT month_start, days_after, SUM(sale_value) AS revenue_then FROM past WHERE m = month_start GROUP BY 1, 2),
b AS (SELECT k.m AS month_start, k.days_after, SUM(now.sale_value) AS revenue_now, COUNT(*) FILTER (WHERE past.line_id IS NULL) AS lines_late,
             COUNT(*) FILTER (WHERE past.sale_value <> now.sale_value) AS lines_corrected
      FROM k JOIN now ON now.m = k.m LEFT JOIN past ON past.month_start = k.m AND past.days_after = k.days_after AND past.line_id = now.line_id GROUP BY 1, 2)
SELECT month_start, days_after, COALESCE(revenue_then, 0) AS revenue_then, revenue_now,
       CASE WHEN revenue_then <> 0 THEN 100 * CAST(revenue_now - revenue_then AS DOUBLE) / CAST(revenue_then AS DOUBLE) END AS pct_change, lines_late, lines_corrected
FROM b LEFT JOIN a USING (month_start, days_after)"""

BASKET_AFFINITY_SQL = _CUR + """,
i AS (SELECT DISTINCT transaction_id, sku FROM cur WHERE qty > 0),
n AS (SELECT sku, COUNT(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS baskets_both
      FROM i AS a JOIN i AS b ON a.transaction_id = b.transaction_id AND a.sku < b.sku GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT sku_a, sku_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b, baskets_both / a.n AS confidence_ab, baskets_both / b.n AS confidence_ba,
       CAST(baskets_both AS DOUBLE) * (SELECT COUNT(DISTINCT transaction_id) FROM i) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN n AS a ON a.sku = sku_a JOIN n AS b ON b.sku = sku_b"""

REVENUE_MOVING_AVERAGE_SQL = _CUR + """,
d AS (SELECT CAST(sold_at AS DATE) AS day, SUM(sale_value) AS revenue FROM cur GROUP BY 1)
SELECT a.day, a.revenue, CAST(COUNT(*) AS INTEGER) AS days_in_window, AVG(CAST(b.revenue AS DOUBLE)) AS ma_7
FROM d AS a JOIN d AS b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.revenue"""

STORE_COMPARISON_SQL = _CUR + """,
s AS (SELECT store_number, SUM(sale_value) AS revenue, SUM(qty) AS units FROM cur GROUP BY 1)
SELECT store_number, revenue, units,
       CAST(revenue AS DOUBLE) / SUM(CAST(revenue AS DOUBLE)) OVER () AS share,
       CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM s"""

CLASS_PERFORMANCE_SQL = _CUR + """
SELECT upper(trim(product_class_code)) AS product_class_code, SUM(sale_value) AS revenue, SUM(qty) AS units,
       COUNT(*) AS lines,
       CAST(SUM(sale_value) AS DOUBLE) / (SELECT CAST(SUM(sale_value) AS DOUBLE) FROM cur) AS revenue_share
FROM cur GROUP BY 1"""

WEEKDAY_PATTERN_SQL = _CUR + """,
d AS (SELECT CAST(sold_at AS DATE) AS day, SUM(sale_value) AS revenue FROM cur GROUP BY 1),
w AS (SELECT CAST(isodow(day) AS INTEGER) AS weekday, COUNT(*) AS days,
             AVG(CAST(revenue AS DOUBLE)) AS avg_daily_revenue FROM d GROUP BY 1)
SELECT weekday, days, avg_daily_revenue, weekday >= 6 AS is_weekend FROM w"""

REVENUE_OUTLIERS_SQL = _CUR + """,
d AS (SELECT store_number, CAST(sold_at AS DATE) AS day, SUM(sale_value) AS revenue FROM cur GROUP BY 1, 2),
s AS (SELECT store_number, AVG(CAST(revenue AS DOUBLE)) AS store_mean,
             STDDEV_SAMP(CAST(revenue AS DOUBLE)) AS store_std FROM d GROUP BY 1)
SELECT d.store_number, d.day, d.revenue, s.store_mean, s.store_std,
       (CAST(d.revenue AS DOUBLE) - s.store_mean) / s.store_std AS z_score
FROM d JOIN s USING (store_number)
WHERE s.store_std > 0 AND abs(CAST(d.revenue AS DOUBLE) - s.store_mean) > 3 * s.store_std"""

TOP_SKUS_PER_CLASS_SQL = _CUR + """,
r AS (SELECT upper(trim(product_class_code)) AS product_class_code, sku, SUM(sale_value) AS revenue
      FROM cur GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_class_code ORDER BY revenue DESC, sku) AS INTEGER)
               AS rank FROM r)
SELECT product_class_code, rank, sku, revenue FROM k WHERE rank <= 5"""

PROMOTION_IMPACT_SQL = _CUR + """,
p AS (SELECT upper(trim(product_class_code)) AS product_class_code,
             AVG(CASE WHEN on_promo THEN qty END) AS promo_units,
             AVG(CASE WHEN NOT on_promo THEN qty END) AS base_units,
             AVG(CASE WHEN on_promo THEN CAST(sale_value AS DOUBLE) END) AS promo_revenue,
             AVG(CASE WHEN NOT on_promo THEN CAST(sale_value AS DOUBLE) END) AS base_revenue
      FROM cur WHERE on_promo IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN base_units <> 0 THEN promo_units / base_units END AS units_lift FROM p"""

SALES_SEASONALITY_SQL = _CUR + """,
m AS (SELECT year(sold_at) AS y, month(sold_at) AS mo, SUM(sale_value) AS revenue FROM cur GROUP BY 1, 2)
SELECT CAST(mo AS INTEGER) AS month, COUNT(*) AS periods, AVG(CAST(revenue AS DOUBLE)) AS avg_revenue,
       AVG(CAST(revenue AS DOUBLE)) / (SELECT AVG(CAST(revenue AS DOUBLE)) FROM m) AS season_index
FROM m GROUP BY mo"""

CUSTOMER_PREFERENCES_SQL = _CUR + """,
c AS (SELECT customer_id, upper(trim(product_class_code)) AS cls, SUM(qty) AS units FROM cur
      WHERE customer_id IS NOT NULL AND product_class_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, cls) AS pos,
             SUM(units) OVER (PARTITION BY customer_id) AS total_units FROM c)
SELECT customer_id, cls AS top_class, units AS top_units, total_units,
       CASE WHEN total_units > 0 THEN CAST(units AS DOUBLE) / CAST(total_units AS DOUBLE) END AS share
FROM r WHERE pos = 1"""

DISCOUNT_EFFECTIVENESS_SQL = _CUR + """,
x AS (SELECT upper(trim(product_class_code)) AS product_class_code, CAST(discount AS DOUBLE) AS x,
             CAST(qty AS DOUBLE) AS y FROM cur),
s AS (SELECT product_class_code, COUNT(*) AS lines, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy
      FROM x GROUP BY 1)
SELECT product_class_code, lines, CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation
FROM s"""

NATURAL_JOIN_SQL = _CUR + """,
a AS (SELECT store_number, upper(trim(product_class_code)) AS product_class_code, SUM(sale_value) AS revenue
      FROM cur GROUP BY 1, 2),
b AS (SELECT upper(trim(product_class_code)) AS product_class_code, SUM(qty) AS units FROM cur GROUP BY 1)
SELECT a.store_number, a.product_class_code, a.revenue, b.units
FROM a JOIN b ON a.product_class_code IS NOT DISTINCT FROM b.product_class_code"""

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_values, COUNT(DISTINCT {c}) > 1000 AS over_limit "
    f"FROM retail_sales"
    for c in ["line_id", "transaction_id", "sold_at", "store_number", "sku", "product_class_code", "customer_id",
              "qty", "unit_price", "discount", "sale_value", "on_promo", "loaded_at"])

RESULT_CAP_SQL = _CUR + """
SELECT CAST(row_number() OVER (ORDER BY sale_value DESC, line_id) AS INTEGER) AS pos, line_id, sale_value
FROM cur ORDER BY sale_value DESC, line_id LIMIT 50000"""
