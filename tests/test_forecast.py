"""The forecast of daily store revenue: better than the mean of the last year, and blind to the days that it forecasts."""

import datetime as dt

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from tillscope.operators import forecast
from tillscope.sources.tables import read_table


def root_mean_square(differences):
    return (differences ** 2).mean() ** 0.5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_beats_the_plain_mean_and_ignores_test_days(spark, scale):
    sales = read_table(spark, tables_dir(scale), "retail_sales").cache()
    found = forecast.store_forecast(sales).toPandas()
    last = sales.agg(F.max(F.to_date("sold_at"))).first()[0]
    first = last - dt.timedelta(27)
    assert found.day.min() == first and found.day.max() == last and (found.groupby("store_number").size() == 28).all()
    altered = sales.withColumns({c: F.when(F.to_date("sold_at") >= F.lit(first), F.col(c) * 3 + 1).otherwise(F.col(c)).cast(sales.schema[c].dataType) for c in ("sale_value", "qty")})
    again = forecast.store_forecast(altered).toPandas()
    key = ["store_number", "day"]
    assert found.sort_values(key).forecast.tolist() == pytest.approx(again.sort_values(key).forecast.tolist(), rel=1e-12)
    year = sales.dropDuplicates(["line_id", "loaded_at"]).where(F.to_date("sold_at") < F.lit(first)).where(F.to_date("sold_at") >= F.lit(first - dt.timedelta(364)))
    # The latest version of each line, found plainly.
    newest = year.toPandas().sort_values("loaded_at").groupby("line_id").tail(1)
    plain = found.store_number.map((newest.groupby("store_number").sale_value.sum().astype(float) / 364)).fillna(0)
    actual = found.actual.astype(float)
    assert root_mean_square(found.forecast - actual) <= 1.02 * root_mean_square(plain - actual)
    if scale == "sf0.1":
        daily = found.assign(actual=actual, plain=plain).groupby("day")[["actual", "plain", "forecast"]].sum()
        assert root_mean_square(daily.forecast - daily.actual) <= 0.95 * root_mean_square(daily.plain - daily.actual)


def test_factors_follow_weekdays_season_and_growth():
    # Made up for the test: Saturdays sell double, Decembers half as much again, and each year 10 % more.
    start = dt.date(2022, 1, 1)
    sold = lambda d: (2 if d.weekday() == 5 else 1) * (1.5 if d.month == 12 else 1) * 1.1 ** ((d - start).days / 365) * 1000
    totals = {d: (sold(d), 10_000) for d in (start + dt.timedelta(i) for i in range(1430))}
    first = max(totals) + dt.timedelta(1)
    factors = forecast.day_factors(totals, first, 28)
    level = sum(r for d, (r, _) in totals.items() if d >= first - dt.timedelta(364)) / 364
    assert all(f * level == pytest.approx(sold(d), rel=0.06) for d, f in factors.items())
    assert set(forecast.day_factors({}, first, 3).values()) == {1.0}


def test_empty_table(spark):
    assert forecast.store_forecast(read_table(spark, tables_dir("odd"), "retail_sales").limit(0)).collect() == []
