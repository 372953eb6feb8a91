"""Load-test jobs against DuckDB statements of the same results, and small hand-made series."""

import math

import pytest
from conftest import tables_dir
from frames import assert_same_rows, duck
from tillscope.plans import loadtest as jobs
from tillscope.sources.schemas import CLOCK_SERIES

CASES = [
    ("clock_series_scan", ["series", "test_run", "line_no"]),
    ("utilization_scan", ["test_run", "line_no"]),
    ("scenario_scan", ["test_run"]),
    ("thread_counts", None),
    ("inter_arrival", None),
    ("clock_unwrap", ["test_run", "line_no"]),
    ("peak_load_rows", ["test_run", "line_no"]),
    ("peak_intervals", ["test_run", "interval_no"]),
    ("interval_join", ["test_run", "interval_no", "line_no"]),
    ("interval_demand", ["test_run", "interval_no"]),
    ("capacity_report", ["test_run"]),
    ("asymptotic_bounds", ["test_run", "N"]),
    ("complete_scenarios", ["test_run"]),
    ("block_downsample", ["test_run", "block_no"]),
    ("minute_utilization", ["scenario", "minute"]),
    ("request_log_ingest", None),
    ("request_report", ["test_run", "label"]),
    ("request_errors", ["test_run", "label", "responseCode", "responseMessage"]),
    ("load_over_time", ["test_run", "label", "series", "bucket_ms"]),
    ("mean_response_time", ["test_run"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, name, key, scale):
    d = tables_dir(scale)
    got = getattr(jobs, name)(spark, d)
    want = duck(getattr(jobs, f"{name.upper()}_SQL"), d)
    assert_same_rows(got, want, key)


def _rank_ok(values, got, p, n):
    exact = max(1, math.ceil(p * n - 1e-9))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    slack = max(1, int(0.01 * n))
    return any(abs(r - exact) <= slack for r in ranks)


def test_approximate_percentiles_stay_within_rank_error(spark):
    d = tables_dir("sf0.01")
    exact = duck("SELECT DISTINCT * FROM request_log", d)
    for row in jobs.request_percentiles_approx(spark, d).collect():
        values = sorted(exact[(exact.test_run == row.test_run) & (exact.label == row.label)].elapsed.tolist())
        assert row.requests == len(values)
        for p, c in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            assert _rank_ok(values, row[c], p, len(values)), (row, c)


def test_capacity_bounds_hold_and_rows_are_ordered(spark):
    d = tables_dir("sf0.01")
    rows = jobs.capacity_report(spark, d).collect()
    assert rows
    for r in rows:
        if r.D > 0 and r.D_max > 0:
            assert r.thr_low <= r.thr_up + 1e-12 and r.resp_low <= r.resp_up + 1e-12
    assert [(r.N, r.test_run) for r in rows] == sorted((r.N, r.test_run) for r in rows)
    curves = jobs.asymptotic_bounds(spark, d).collect()
    assert len(curves) == 60 * len(rows)
    assert all(c.thr_low <= c.thr_up + 1e-12 and c.resp_low <= c.resp_up + 1e-12 for c in curves)


def _series(spark, rows):
    return spark.createDataFrame([(1, "2_1", i + 1, clock, "threads", v) for i, (clock, v) in enumerate(rows)],
                                 CLOCK_SERIES)
