"""Load-test jobs over the request logs, clock series and host monitor files of ``<tables_dir>``.

Tables: ``request_log``, ``active_threads``, ``response_times`` and ``host_utilization``. Every
job covers all tests at once; the test id is a grouping key, never a loop on the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import capacity, loadtest, timeseries
from tillscope.session import run_folder
from tillscope.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def clock_series_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active-user and response-time series in one table, clock as milliseconds of day."""
    return timeseries.clock_series_scan(_t(spark, tables_dir, "active_threads"),
                                        _t(spark, tables_dir, "response_times"))


def utilization_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host samples with lenient percent parsing and an absent second GPU read as 0."""
    return (timeseries.utilization_scan(_t(spark, tables_dir, "host_utilization"))
            .select("test_run", "line_no", "clock_ms", "cpu", "gpu1", "gpu2"))


def scenario_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User count and fan-out of every test found in any of the four load-test tables."""
    return capacity.scenario_scan(*[_t(spark, tables_dir, n) for n in
                                    ("request_log", "active_threads", "response_times", "host_utilization")])


def thread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.thread_counts(_t(spark, tables_dir, "request_log"))


def inter_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.inter_arrival(_t(spark, tables_dir, "request_log"))


def clock_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.clock_unwrap(_t(spark, tables_dir, "active_threads"))


def peak_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.peak_load_rows(_t(spark, tables_dir, "active_threads"))


def peak_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.peak_intervals(_t(spark, tables_dir, "active_threads"))


def interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.utilization_in_intervals(_t(spark, tables_dir, "active_threads"),
                                             _t(spark, tables_dir, "host_utilization"))


def interval_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.interval_demand(_t(spark, tables_dir, "active_threads"), _t(spark, tables_dir, "response_times"),
                                    _t(spark, tables_dir, "host_utilization"))


def capacity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured throughput and response time at peak load beside the queueing-network bounds.

    Tests that lack one of the three series have no interval demand and no row; they are all
    written to a table that a warning names, instead of failing the report.
    """
    threads, responses, util = (_t(spark, tables_dir, n) for n in ("active_threads", "response_times",
                                                                   "host_utilization"))
    report_incomplete(capacity.complete_scenarios(threads, responses, util))
    return capacity.capacity_report(threads, responses, util, _t(spark, tables_dir, "request_log"))


def report_incomplete(flags: DataFrame) -> DataFrame:
    """Write every test without all three series to a table, log its place and row count, and return it."""
    spark = flags.sparkSession
    folder = run_folder(spark, "incomplete_tests")
    flags.where(~F.col("complete")).write.parquet(folder)
    incomplete = spark.read.schema(flags.schema).parquet(folder)
    n = incomplete.count()
    if n:
        log.warning("%d load tests lack a series needed for the capacity report and are left out; they are listed in %s", n, folder)
    return incomplete


def asymptotic_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.asymptotic_bounds(capacity.measured_capacity(
        *(_t(spark, tables_dir, n) for n in ("active_threads", "response_times", "host_utilization", "request_log"))))


def complete_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.complete_scenarios(_t(spark, tables_dir, "active_threads"),
                                       _t(spark, tables_dir, "response_times"),
                                       _t(spark, tables_dir, "host_utilization"))


def block_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.block_downsample(_t(spark, tables_dir, "host_utilization"))


def minute_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.minute_utilization(_t(spark, tables_dir, "host_utilization"))


def request_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned request log partitioned by test and return the table read back.

    ``out_dir`` defaults to a fresh folder under the session's shared folder.
    """
    out_dir = out_dir or run_folder(spark, "request_log")
    clean = loadtest.request_log_ingest(_t(spark, tables_dir, "request_log"))
    # Rows of a test are brought together, and large tests cut again, so a test has few files whatever its size.
    clean.hint("rebalance", "test_run").write.mode("overwrite").partitionBy("test_run").parquet(out_dir)
    back = spark.read.schema(clean.schema).parquet(out_dir)
    return back.select(*clean.columns)


def request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.request_report(_t(spark, tables_dir, "request_log"))


def request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.request_errors(_t(spark, tables_dir, "request_log"))


def request_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.request_percentiles_approx(_t(spark, tables_dir, "request_log"))


def load_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.load_over_time(_t(spark, tables_dir, "request_log"))


def mean_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadtest.mean_response_time(_t(spark, tables_dir, "request_log"))


# --- DuckDB statements of the same results -------------------------------------------------

# Valid clock 'HH:MM:SS,f' and its milliseconds of day.
_CLOCK_RE = "'^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]),([0-9]{1,3})$'"


def _clock(c: str) -> str:
    parts = [f"CAST(regexp_extract({c}, {_CLOCK_RE}, {i}) AS BIGINT)" for i in range(1, 5)]
    return (f"CASE WHEN regexp_matches({c}, {_CLOCK_RE}) THEN "
            f"(({parts[0]} * 60 + {parts[1]}) * 60 + {parts[2]}) * 1000 + {parts[3]} END")


def _pct(c: str) -> str:
    d = f"TRY_CAST(replace({c}, ',', '.') AS DOUBLE)"
    return f"CASE WHEN isnan({d}) OR isinf({d}) THEN NULL ELSE {d} END"


def _timed(table: str, cols: str, min_fall: int) -> str:
    """Valid-clock rows of ``table`` with time_ms: a day added per fall of more than ``min_fall`` ms."""
    return f"""(SELECT *, clock_ms + 86400000 * SUM(fall) OVER (PARTITION BY test_run ORDER BY line_no) AS time_ms,
         FIRST_VALUE(clock_ms) OVER (PARTITION BY test_run ORDER BY line_no) AS first_ms
  FROM (SELECT *, CASE WHEN clock_ms < LAG(clock_ms) OVER (PARTITION BY test_run ORDER BY line_no) - {min_fall}
                       THEN 1 ELSE 0 END AS fall
        FROM (SELECT test_run, line_no, {_clock('elapsed_time')} AS clock_ms, {cols} FROM {table})
        WHERE clock_ms IS NOT NULL))"""


_UTIL = f"""(SELECT u.test_run, u.scenario, u.line_no, u.elapsed_time, {_pct('cpu')} AS cpu, {_pct('gpu1')} AS gpu1,
         CASE WHEN a.absent THEN 0.0 ELSE {_pct('gpu2')} END AS gpu2
  FROM host_utilization u JOIN (SELECT test_run, COUNT(gpu2) = 0 AS absent FROM host_utilization GROUP BY 1) a
  USING (test_run))"""

_REQ = "(SELECT DISTINCT * FROM request_log)"

CLOCK_SERIES_SCAN_SQL = f"""
SELECT 'active_threads' AS series, test_run, line_no, {_clock('elapsed_time')} AS clock_ms, value FROM active_threads
UNION ALL
SELECT 'response_times', test_run, line_no, {_clock('elapsed_time')}, value FROM response_times"""

UTILIZATION_SCAN_SQL = f"""
SELECT test_run, line_no, {_clock('elapsed_time')} AS clock_ms, cpu, gpu1, gpu2 FROM {_UTIL}"""

SCENARIO_SCAN_SQL = """
SELECT test_run, scenario, CAST(split_part(scenario, '_', 1) AS INTEGER) AS users,
       CAST(split_part(scenario, '_', 2) AS INTEGER) AS nodes
FROM (SELECT test_run, scenario FROM request_log UNION SELECT test_run, scenario FROM active_threads
      UNION SELECT test_run, scenario FROM response_times UNION SELECT test_run, scenario FROM host_utilization)"""

THREAD_COUNTS_SQL = f"SELECT test_run, timeStamp, allThreads FROM {_REQ}"

INTER_ARRIVAL_SQL = f"""
SELECT test_run, threadName, timeStamp, elapsed,
       (timeStamp - MIN(timeStamp) OVER (PARTITION BY test_run)) / 1000.0 AS since_first_s,
       (timeStamp - LAG(timeStamp) OVER (PARTITION BY test_run ORDER BY timeStamp, threadName, elapsed)) / 1000.0
         AS gap_s
FROM {_REQ}"""

CLOCK_UNWRAP_SQL = f"""
SELECT test_run, line_no, GREATEST(0, time_ms - first_ms) AS elapsed_ms FROM {_timed('active_threads', 'value', 0)}"""

PEAK_LOAD_ROWS_SQL = """
SELECT test_run, line_no, value FROM active_threads
WHERE (test_run, value) IN (SELECT test_run, MAX(value) FROM active_threads GROUP BY 1)"""

_PEAKS = f"""peaks AS (
  SELECT test_run, time_ms, line_no FROM {_timed('active_threads', 'value', 43200000)} t
  WHERE value = (SELECT MAX(value) FROM {_timed('active_threads', 'value', 43200000)} m WHERE m.test_run = t.test_run)),
brk AS (
  SELECT *, SUM(CASE WHEN time_ms - prev > 150000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY test_run ORDER BY time_ms, line_no) + 1 AS interval_no
  FROM (SELECT *, LAG(time_ms) OVER (PARTITION BY test_run ORDER BY time_ms, line_no) AS prev FROM peaks)),
iv AS (
  SELECT test_run, CAST(interval_no AS INTEGER) AS interval_no, MIN(time_ms) AS t0_ms, MAX(time_ms) AS t1_ms,
         CAST(floor(MIN(time_ms) / 60000) * 60000 AS BIGINT) AS start_ms,
         CAST(ceil(MAX(time_ms) / 60000) * 60000 AS BIGINT) AS end_ms
  FROM brk GROUP BY 1, 2)"""

PEAK_INTERVALS_SQL = f"WITH {_PEAKS}\nSELECT * FROM iv"

INTERVAL_JOIN_SQL = f"""WITH {_PEAKS}
SELECT iv.test_run, iv.interval_no, u.line_no, u.time_ms
FROM iv JOIN {_timed(_UTIL, 'cpu', 43200000)} u ON u.test_run = iv.test_run AND u.time_ms BETWEEN iv.start_ms AND iv.end_ms"""

INTERVAL_DEMAND_SQL = f"""WITH {_PEAKS},
r AS (SELECT iv.test_run, iv.interval_no, COUNT(*) AS n,
             CAST(floor(MAX(x.time_ms) / 1000) - floor(MIN(x.time_ms) / 1000) AS BIGINT) AS T,
             AVG(x.value) / 1000 AS resp
      FROM iv JOIN {_timed('response_times', 'value', 43200000)} x
        ON x.test_run = iv.test_run AND x.time_ms BETWEEN iv.start_ms AND iv.end_ms
      GROUP BY 1, 2 HAVING COUNT(*) >= 2),
u AS (SELECT iv.test_run, iv.interval_no, AVG(x.cpu) / 100 AS cpu, AVG(x.gpu1) / 100 AS gpu1, AVG(x.gpu2) / 100 AS gpu2
      FROM iv JOIN {_timed(_UTIL, 'cpu, gpu1, gpu2', 43200000)} x
        ON x.test_run = iv.test_run AND x.time_ms BETWEEN iv.start_ms AND iv.end_ms
      GROUP BY 1, 2),
j AS (SELECT r.*, COALESCE(u.cpu, 0) AS cpu, COALESCE(u.gpu1, 0) AS gpu1, COALESCE(u.gpu2, 0) AS gpu2
      FROM r LEFT JOIN u USING (test_run, interval_no))
SELECT test_run, interval_no, n, T, resp, cpu, gpu1, gpu2, (cpu + gpu1 + gpu2) * T / n AS D,
       GREATEST(cpu, gpu1, gpu2) * T / n AS D_max
FROM j"""

COMPLETE_SCENARIOS_SQL = """
SELECT *, has_threads AND has_responses AND has_utilization AS complete
FROM (SELECT test_run, test_run IN (SELECT test_run FROM active_threads) AS has_threads,
             test_run IN (SELECT test_run FROM response_times) AS has_responses,
             test_run IN (SELECT test_run FROM host_utilization) AS has_utilization
      FROM (SELECT test_run FROM active_threads UNION SELECT test_run FROM response_times
            UNION SELECT test_run FROM host_utilization))"""

BLOCK_DOWNSAMPLE_SQL = f"""
WITH u AS (SELECT *, CAST(floor((line_no - 1) / 10) + 1 AS INTEGER) AS block_no FROM {_UTIL}),
t AS (SELECT test_run, line_no, GREATEST(0, time_ms - first_ms) / 1000.0 AS s
      FROM {_timed('host_utilization', 'cpu', 0)}),
b AS (SELECT u.test_run, block_no, COUNT(*) AS rows, arg_min(t.s, CASE WHEN t.s IS NOT NULL THEN u.line_no END) AS start_s,
             AVG(cpu) AS cpu, AVG(gpu1) AS gpu1, AVG(gpu2) AS gpu2
      FROM u LEFT JOIN t USING (test_run, line_no) GROUP BY 1, 2)
SELECT test_run, block_no, rows, start_s,
       CASE WHEN start_s IS NOT NULL THEN printf('%02d:%02d:%02d', CAST(floor(start_s) AS BIGINT) // 3600,
            CAST(floor(start_s) AS BIGINT) % 3600 // 60, CAST(floor(start_s) AS BIGINT) % 60) END AS label,
       cpu, gpu1, gpu2
FROM b"""

MINUTE_UTILIZATION_SQL = f"""
WITH t AS {_timed(_UTIL, 'scenario, cpu, gpu1, gpu2', 43200000)},
m AS (SELECT test_run, scenario,
             CAST(floor((time_ms - MIN(time_ms) OVER (PARTITION BY scenario)) / 60000) AS BIGINT) AS minute,
             cpu, gpu1, gpu2 FROM t),
p AS (SELECT scenario, test_run, minute, AVG(cpu) AS cpu, AVG(gpu1) AS gpu1, AVG(gpu2) AS gpu2 FROM m GROUP BY 1, 2, 3)
SELECT scenario, minute, AVG(cpu) AS cpu, AVG(gpu1) AS gpu1, AVG(gpu2) AS gpu2, COUNT(*) AS tests FROM p GROUP BY 1, 2"""

REQUEST_LOG_INGEST_SQL = f"""
SELECT *, CAST(split_part(scenario, '_', 1) AS INTEGER) AS users, CAST(split_part(scenario, '_', 2) AS INTEGER) AS nodes,
       timeStamp + elapsed AS end_ms, elapsed >= 1800000 AS timed_out,
       CASE WHEN regexp_matches(responseCode, '^[0-9]+$') THEN TRY_CAST(responseCode AS INTEGER) END AS response_code_num
FROM {_REQ}"""

REQUEST_REPORT_SQL = f"""
WITH g AS (
  SELECT test_run, label, COUNT(*) AS samples, AVG(elapsed) AS mean_ms, MIN(elapsed) AS min_ms, MAX(elapsed) AS max_ms,
         stddev_pop(elapsed) AS std_ms,
         quantile_disc(elapsed, 0.5) AS median_ms, quantile_disc(elapsed, 0.9) AS p90_ms,
         quantile_disc(elapsed, 0.95) AS p95_ms, quantile_disc(elapsed, 0.99) AS p99_ms,
         100.0 * COUNT(*) FILTER (WHERE NOT success) / COUNT(*) AS error_pct,
         (MAX(timeStamp + elapsed) - MIN(timeStamp)) / 1000.0 AS span_s, SUM(bytes) AS b, SUM(sentBytes) AS sb
  FROM {_REQ} GROUP BY 1, 2)
SELECT test_run, label, samples, mean_ms, min_ms, max_ms, std_ms, median_ms, p90_ms, p95_ms, p99_ms, error_pct,
       samples / NULLIF(span_s, 0) AS throughput, b / 1024 / NULLIF(span_s, 0) AS received_kb_s,
       sb / 1024 / NULLIF(span_s, 0) AS sent_kb_s
FROM g"""

LOAD_OVER_TIME_SQL = f"""
WITH r AS (SELECT *, timeStamp + elapsed AS e FROM {_REQ})
SELECT test_run, label, 'active_users' AS series, e // 100 * 100 AS bucket_ms, AVG(allThreads) AS value FROM r GROUP BY ALL
UNION ALL SELECT test_run, label, 'response_ms', e // 500 * 500, AVG(elapsed) FROM r GROUP BY ALL
UNION ALL SELECT test_run, label, 'tps', e // 10000 * 10000, COUNT(*) / 10.0 FROM r GROUP BY ALL
UNION ALL SELECT test_run, label, 'bytes_per_s', e // 1000 * 1000, CAST(SUM(bytes) AS DOUBLE) FROM r GROUP BY ALL"""

MEAN_RESPONSE_TIME_SQL = f"""
SELECT test_run, CAST(split_part(MIN(scenario), '_', 1) AS INTEGER) AS users,
       CAST(split_part(MIN(scenario), '_', 2) AS INTEGER) AS nodes, COUNT(*) AS requests,
       AVG(elapsed) / 1000 AS avg_response_s
FROM {_REQ} WHERE label = 'ask_agent' GROUP BY test_run"""

REQUEST_ERRORS_SQL = f"""
WITH r AS {_REQ},
t AS (SELECT test_run, label, COUNT(*) AS n FROM r GROUP BY 1, 2)
SELECT r.test_run, r.label, r.responseCode, r.responseMessage, COUNT(*) AS errors,
       COUNT(*) FILTER (WHERE r.elapsed >= 1800000) AS timeouts, 100.0 * COUNT(*) / MIN(t.n) AS pct_of_requests
FROM r JOIN t USING (test_run, label) WHERE NOT r.success
GROUP BY r.test_run, r.label, r.responseCode, r.responseMessage"""

CAPACITY_REPORT_SQL = f"""
WITH d AS ({INTERVAL_DEMAND_SQL}),
t AS (SELECT test_run, SUM(n) AS sn, SUM(T) AS st, AVG(resp) AS resp_real, AVG(D) AS D, MAX(D_max) AS D_max,
             AVG(cpu) AS cpu_avg, AVG(gpu1) AS gpu1_avg, AVG(gpu2) AS gpu2_avg
      FROM d GROUP BY test_run HAVING SUM(T) <> 0),
nn AS (SELECT test_run, MAX(value) AS N FROM active_threads WHERE {_clock('elapsed_time')} IS NOT NULL GROUP BY 1),
sc AS (SELECT DISTINCT test_run, scenario FROM request_log)
SELECT t.test_run, sc.scenario, nn.N, sn / st AS thr_real, resp_real, D, D_max,
       nn.N / (nn.N * D + 40) AS thr_low,
       CASE WHEN D_max = 0 THEN nn.N / (D + 40) ELSE LEAST(1 / D_max, nn.N / (D + 40)) END AS thr_up,
       GREATEST(D, nn.N * D_max - 40) AS resp_low, nn.N * D AS resp_up, cpu_avg, gpu1_avg, gpu2_avg
FROM t JOIN nn USING (test_run) LEFT JOIN sc USING (test_run)
ORDER BY nn.N, t.test_run"""

ASYMPTOTIC_BOUNDS_SQL = f"""
WITH c AS ({CAPACITY_REPORT_SQL})
SELECT test_run, CAST(k AS INTEGER) AS N, k / (k * D + 40) AS thr_low,
       CASE WHEN D_max = 0 THEN k / (D + 40) ELSE LEAST(1 / D_max, k / (D + 40)) END AS thr_up,
       GREATEST(D, k * D_max - 40) AS resp_low, k * D AS resp_up
FROM c, range(1, 61) r(k)"""
