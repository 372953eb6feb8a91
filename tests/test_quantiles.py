"""Exact quantiles against numpy, for groups of all sizes."""

import numpy as np
import pytest

from tillscope.operators.quantiles import quantiles


@pytest.mark.parametrize("between", [True, False])
def test_quantiles(spark, between):
    random = np.random.default_rng(3)
    # Made up for the test: one group has most rows, one has ties only, one a single row, one no value.
    groups = {"big": random.normal(size=5000).round(2).tolist(), "ties": [4.0] * 300, "one": [7.5], None: [3.0, 1.0, 2.0, None], "none": [None]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {r.g: r["quantiles"] for r in quantiles(rows, ["g"], "v", shares, between).collect()}
    method = "linear" if between else "inverted_cdf"
    expected = {g: np.quantile([v for v in values if v is not None], shares, method=method).tolist() for g, values in groups.items() if g != "none"}
    assert set(found) == set(expected) and all(found[g] == pytest.approx(expected[g]) for g in expected)
    whole = quantiles(rows, [], "v", shares, between).collect()
    everything = [v for values in groups.values() for v in values if v is not None]
    assert len(whole) == 1 and whole[0]["quantiles"] == pytest.approx(np.quantile(everything, shares, method=method).tolist())
