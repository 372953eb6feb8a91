"""Sales questions against DuckDB statements of the same results, and small hand-made cases."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import tables_dir
from frames import assert_same_rows, duck

from tillscope.operators import baskets, sales as ops
from tillscope.plans import sales as jobs
from tillscope.sources.schemas import RETAIL_SALES

CASES = [
    ("month_sales", ["line_id"]),
    ("month_daily_trend", ["day"]),
    ("running_total", ["store_number", "day"]),
    ("date_text_filter", ["line_id"]),
    ("most_popular_sku", ["rank"]),
    ("top_store_by_volume", ["rank"]),
    ("total_revenue", None),
    ("avg_transaction_value", None),
    ("revenue_statistics", None),
    ("revenue_trend", ["month_start"]),
    ("revenue_calendar", ["grain", "period_start", "store_number"]),
    ("basket_affinity", ["sku_a", "sku_b"]),
    ("customer_retention", ["cohort_month", "months_after"]),
    ("revenue_restatement", ["month_start", "days_after"]),
    ("revenue_moving_average", ["day"]),
    ("store_comparison", ["store_number"]),
    ("class_performance", ["product_class_code"]),
    ("weekday_pattern", ["weekday"]),
    ("revenue_outliers", ["store_number", "day"]),
    ("top_skus_per_class", ["product_class_code", "rank"]),
    ("promotion_impact", ["product_class_code"]),
    ("sales_seasonality", ["month"]),
    ("customer_preferences", ["customer_id"]),
    ("discount_effectiveness", ["product_class_code"]),
    ("natural_join", ["store_number", "product_class_code"]),
    ("column_cardinality", ["column_name"]),
    ("result_cap", ["pos"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, name, key):
    d = tables_dir("sf0.01")
    got = getattr(jobs, name)(spark, d)
    want = duck(getattr(jobs, f"{name.upper()}_SQL"), d)
    assert_same_rows(got, want, key)


@pytest.mark.parametrize("scale", ["odd"])
def test_odd_rows(spark, scale):
    d = tables_dir(scale)
    for name, key in CASES:
        got = getattr(jobs, name)(spark, d)
        want = duck(getattr(jobs, f"{name.upper()}_SQL"), d)
        assert_same_rows(got, want, key)


def _line(line_id, loaded, sold, qty, value, store=1, sku="SK000001", cls="BEV", cust=None, promo=False, disc="0.00"):
    return (line_id, 1, sold, store, sku, cls, cust, qty, Decimal("1.00"), Decimal(disc), Decimal(value), promo, loaded)


def test_latest_version_wins_and_copies_collapse(spark):
    t0 = dt.datetime(2025, 11, 3, 10)
    rows = [
        _line(1, t0, t0, 1, "1.00"),
        _line(1, t0 + dt.timedelta(days=3), t0, 5, "5.00"),   # newer version of line 1
        _line(2, t0, t0, 2, "2.00"),
        _line(2, t0, t0, 2, "2.00"),                           # exact copy
        _line(3, t0, t0 + dt.timedelta(days=1), -1, "-1.00"),  # a return
    ]
    sales = spark.createDataFrame(rows, RETAIL_SALES)
    out = ops.total_revenue(sales).first()
    assert out["revenue"] == Decimal("6.00") and out["lines"] == 3
    trend = ops.month_daily_trend(sales, "2025-11").orderBy("day").collect()
    assert [(r["day"].day, r["revenue"], r["running_revenue"]) for r in trend] == [
        (3, Decimal("7.00"), Decimal("7.00")), (4, Decimal("-1.00"), Decimal("6.00"))]


def test_month_filter_uses_current_version(spark):
    t0 = dt.datetime(2025, 10, 31, 21)
    rows = [
        _line(1, t0, t0, 1, "1.00"),
        _line(1, t0 + dt.timedelta(hours=5), dt.datetime(2025, 11, 1, 9), 1, "1.00"),  # moved into November
        _line(2, t0, dt.datetime(2025, 11, 2, 9), 1, "1.00"),
        _line(2, t0 + dt.timedelta(days=1), dt.datetime(2025, 12, 2, 9), 1, "1.00"),  # moved out
    ]
    sales = spark.createDataFrame(rows, RETAIL_SALES)
    assert [r["line_id"] for r in ops.month_sales(sales, "2025-11").collect()] == [1]


def test_date_text_like_and_equals(spark):
    t = dt.datetime(2021, 11, 1)
    sales = spark.createDataFrame([_line(1, t, t, 1, "1.00")], RETAIL_SALES)
    assert ops.date_text_filter(sales, "LIKE", "%2021-11%").count() == 1
    assert ops.date_text_filter(sales, "=", "2021-11-01").count() == 0


def test_running_total_ties_share_a_day(spark):
    t = dt.datetime(2024, 1, 1, 9)
    rows = [_line(1, t, t, 1, "1.00"), _line(2, t, t, 2, "2.00"), _line(3, t, t + dt.timedelta(days=1), 4, "4.00")]
    out = ops.running_total(spark.createDataFrame(rows, RETAIL_SALES)).orderBy("day").collect()
    assert [r["running_revenue"] for r in out] == [Decimal("3.00"), Decimal("7.00")]


def test_revenue_trend_gap_month_has_no_previous(spark):
    rows = [_line(1, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), 1, "10.00"),
            _line(2, dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5), 1, "20.00")]
    out = {r["month_start"].month: r for r in ops.revenue_trend(spark.createDataFrame(rows, RETAIL_SALES)).collect()}
    assert out[3]["prev_revenue"] is None and out[3]["pct_change"] is None


def test_result_does_not_depend_on_partitioning(spark):
    d = tables_dir("sf0.01")
    base = jobs.store_comparison(spark, d).orderBy("store_number").collect()
    sales = jobs._sales(spark, d).repartition(13)
    again = ops.store_comparison(sales).orderBy("store_number").collect()
    assert base == again


def test_mean_is_not_rounded_before_it_becomes_a_double(spark):
    from pyspark.sql import functions as F

    from tillscope.operators.sales import exact_mean
    amounts = spark.sql("SELECT CAST(v AS DECIMAL(18,2)) AS v FROM VALUES (0.01), (0.01), (0.03), (NULL) AS t(v)")
    assert abs(amounts.agg(exact_mean("v")).first()[0] - 0.05 / 3) < 1e-15
    assert amounts.where(F.lit(False)).agg(exact_mean("v")).first()[0] is None


def test_sales_scan_describes_the_stored_columns(spark, scratch):
    assert [r.data_type for r in jobs.sales_scan(spark, tables_dir("sf0.001")).collect()] == [f.dataType.simpleString() for f in RETAIL_SALES]
    spark.sql("SELECT 1L AS line_id, DATE'2025-01-01' AS extra").write.parquet(f"{scratch}/retail_sales.parquet")
    assert [tuple(r) for r in jobs.sales_scan(spark, scratch).collect()] == [(1, "line_id", "bigint", False), (2, "extra", "date", True)]


def test_pairs_of_very_large_baskets(spark):
    # Made up for the test: few products in many baskets, one basket that holds them all, and a return.
    held = {t: {f"SK{(t * k) % 23:06d}" for k in range(1, 2 + t % 7)} for t in range(60)} | {99: {f"SK{i:06d}" for i in range(40)}}
    rows = [_line(1000 * t + i, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1), 1, "1.00", sku=s) for t, skus in held.items() for i, s in enumerate(sorted(skus))]
    rows = [(r[0], r[0] // 1000, *r[2:]) for r in rows] + [(9, 0, *_line(9, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1), -1, "-1.00", sku="SK000022")[2:])]
    found = {(r.sku_a, r.sku_b): (r.baskets_both, r.baskets_a, r.baskets_b, r.lift) for r in
             baskets.basket_affinity(spark.createDataFrame(rows, RETAIL_SALES), together=3).collect()}
    skus = sorted(set().union(*held.values()))
    n = {s: sum(s in b for b in held.values()) for s in skus}
    both = {(a, b): sum(a in h and b in h for h in held.values()) for a in skus for b in skus if a < b}
    assert found == {(a, b): (k, n[a], n[b], pytest.approx(k * len(held) / (n[a] * n[b]))) for (a, b), k in both.items() if k >= 5} and found
