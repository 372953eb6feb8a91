"""Curated sales merge, span stream and live load windows: results, reruns and restarts."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from conftest import tables_dir
from frames import assert_same_rows, duck

from tillscope.operators import ingest
from tillscope.plans import ingest as jobs
from tillscope.plans import traces as trace_jobs
from tillscope.sources.schemas import RETAIL_SALES
from tillscope.streaming import jobs as streams


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_ingest_merge_matches_duckdb_and_reruns_unchanged(spark, scratch, scale):
    d = tables_dir(scale)
    root = os.path.join(scratch, "curated")
    got = jobs.sales_ingest_merge(spark, d, root)
    want = duck(jobs.SALES_INGEST_MERGE_SQL, d)
    assert_same_rows(got, want, ["line_id"])
    again = jobs.sales_ingest_merge(spark, d, root)
    assert_same_rows(again, want, ["line_id"])
    bad = ingest.read_quarantine(spark, root)
    assert bad.where("reason IS NULL").count() == 0
    assert bad.where("version > 0").count() == 0  # the second run brings no new bad rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_sales_ingest_matches_batch_merge(spark, scratch, scale):
    d = tables_dir(scale)
    got = jobs.stream_sales_ingest(spark, d, os.path.join(scratch, "stream"))
    assert_same_rows(got, duck(jobs.STREAM_SALES_INGEST_SQL, d), ["line_id"])


def _line(line_id, loaded, qty, value, disc="0.00", cls=" bev "):
    sold = dt.datetime(2025, 1, 1, 10)
    return (line_id, 1, sold, 1, "SK000001", cls, None, qty, Decimal("1.00"), Decimal(disc), Decimal(value), False,
            loaded)


def test_stream_restart_keeps_newest_version_and_quarantines(spark, scratch):
    src = os.path.join(scratch, "loads", "retail_sales.parquet")
    t0 = dt.datetime(2025, 1, 2)
    first = [_line(1, t0 + dt.timedelta(days=5), 2, "2.00"), _line(2, t0, 1, "1.00"), _line(3, t0, 0, "0.00"),
             _line(4, t0, 1, "0.50")]
    # Arrives later but is an older version of line 1, plus a new version of line 2.
    second = [_line(1, t0, 9, "9.00"), _line(2, t0 + dt.timedelta(days=1), 3, "2.70", disc="0.10")]
    spark.createDataFrame(first, RETAIL_SALES).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    folder = os.path.join(scratch, "run")
    out = jobs.stream_sales_ingest(spark, os.path.dirname(src), folder)
    assert sorted(r.line_id for r in out.collect()) == [1, 2]
    spark.createDataFrame(second, RETAIL_SALES).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    out = jobs.stream_sales_ingest(spark, os.path.dirname(src), folder)  # restart on the same checkpoint
    rows = {r.line_id: (r.qty, r.product_class_code) for r in out.collect()}
    assert rows == {1: (2, "BEV"), 2: (3, "BEV")}
    reasons = {r.line_id: r.reason for r in ingest.read_quarantine(spark, os.path.join(folder, "curated")).collect()}
    assert reasons == {3: "zero_qty", 4: "value_mismatch"}


def test_replaying_a_batch_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "cur")
    raw = spark.createDataFrame([_line(1, dt.datetime(2025, 1, 2), 1, "1.00")], RETAIL_SALES)
    ingest.upsert(spark, root, raw, 0)
    ingest.upsert(spark, root, raw, 0)
    assert ingest.latest_version(spark, root) == 0
    assert spark.read.parquet(os.path.join(root, "commits")).where("month = ''").count() == 1
    assert ingest.read_curated(spark, root).count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_span_ingest_matches_batch(spark, scratch, scale):
    d = tables_dir(scale)
    folder = os.path.join(scratch, "spans")
    got = jobs.stream_span_ingest(spark, d, folder)
    want = duck(trace_jobs.SPAN_INGEST_SQL, d)
    assert_same_rows(got.select(*want.columns), want, ["span_id"])
    assert jobs.stream_span_ingest(spark, d, folder).count() == len(want)


def test_stream_load_metrics_counts_exact_and_percentiles_in_rank(spark, scratch):
    d = tables_dir("sf0.01")
    got = {(r.test_run, r.label, r.window_start): r for r in jobs.stream_load_metrics(spark, d, scratch).collect()}
    rows = duck("SELECT DISTINCT * FROM request_log", d)
    rows["w"] = (rows.timeStamp + rows.elapsed) // streams.WINDOW_MS * streams.WINDOW_MS
    groups = rows.groupby(["test_run", "label", "w"])
    assert len(got) == groups.ngroups
    for (test, label, w), g in groups:
        r = got[(test, label, w)]
        values = sorted(g.elapsed.tolist())
        n = len(values)
        assert r.requests == n and r.errors == int((~g.success).sum())
        assert math.isclose(r.mean_ms, sum(values) / n)
        for p, v in [(0.9, r.p90_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            exact = max(1, math.ceil(p * n - 1e-9))
            slack = max(1, int(0.01 * n))
            assert any(abs(i + 1 - exact) <= slack for i, x in enumerate(values) if x == v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_call_log_matches_batch_and_restarts_cleanly(spark, scratch, scale):
    d = tables_dir(scale)
    folder = os.path.join(scratch, "calls")
    want = duck(trace_jobs.CALL_ENERGY_LOG_SQL, d)
    assert_same_rows(jobs.stream_call_log(spark, d, folder), want, ["id_tool"])
    assert_same_rows(jobs.stream_call_log(spark, d, folder), want, ["id_tool"])


def test_late_samples_reach_their_call(spark, scratch):
    from tillscope.sources.schemas import CALL_SAMPLES, EMISSIONS, REQUEST_LOG, TOOL_CALLS
    src = os.path.join(scratch, "src")
    t = dt.datetime(2026, 1, 1, 10)
    spark.createDataFrame([("c1", "r1", None, 1, "analyzing_data", t, 2.0)], TOOL_CALLS).write.parquet(
        os.path.join(src, "tool_calls.parquet", "p=1"))
    spark.createDataFrame([], EMISSIONS).write.parquet(os.path.join(src, "emissions.parquet", "p=1"))
    spark.createDataFrame([], REQUEST_LOG).write.parquet(os.path.join(src, "request_log.parquet"))
    spark.createDataFrame([("c1", 1, t, 10.0, 20.0, None)], CALL_SAMPLES).write.parquet(
        os.path.join(src, "call_samples.parquet", "p=1"))
    folder = os.path.join(scratch, "run")
    first = jobs.stream_call_log(spark, src, folder).first()
    assert first.cpu_utilization == 10.0 and first.total_energy is None
    spark.createDataFrame([("c1", 2, t, 30.0, float("nan"), 40.0)], CALL_SAMPLES).write.parquet(
        os.path.join(src, "call_samples.parquet", "p=2"))
    spark.createDataFrame([("emissions_r1_c1.csv", 1, t, 1.5, 0.1, 0.1, 1.0, 2.0, 3.0, 6.0)], EMISSIONS).write.parquet(
        os.path.join(src, "emissions.parquet", "p=2"))
    rows = jobs.stream_call_log(spark, src, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.cpu_utilization, r.gpu_utilization, r.execution_time, r.total_energy) == (20.0, 30.0, 1.5, 6.0)


def test_merge_rewrites_only_touched_months_and_follows_moved_lines(spark, scratch):
    root = os.path.join(scratch, "cur")

    def line(line_id, sold, loaded):
        return (line_id, 1, sold, 1, "SK000001", "BEV", None, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"),
                False, loaded)

    jan, feb, mar = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5), dt.datetime(2025, 3, 5)
    first = [line(1, jan, jan), line(2, feb, feb), line(3, mar, mar)]
    ingest.upsert(spark, root, spark.createDataFrame(first, RETAIL_SALES), 0)
    # Line 1 moves from January to March; January becomes empty; February is not touched.
    moved = [line(1, mar, mar + dt.timedelta(days=1))]
    out = ingest.upsert(spark, root, spark.createDataFrame(moved, RETAIL_SALES), 1)
    assert sorted((r.line_id, r.sold_at.month) for r in out.collect()) == [(1, 3), (2, 2), (3, 3)]
    commits = {(r.month, r.data_version) for r in spark.read.parquet(os.path.join(root, "commits"))
               .where("version = 1 AND month <> ''").collect()}
    assert commits == {("2025-01", -1), ("2025-03", 1)}
    assert sorted(r.line_id for r in ingest.read_curated(spark, root, 0).collect()) == [1, 2, 3]


def test_stream_load_metrics_with_lateness_bound(spark, scratch):
    d = tables_dir("sf0.01")
    bounded = streams.stream_load_metrics(spark, d, os.path.join(scratch, "w"), os.path.join(scratch, "c"),
                                          lateness="30 days")
    exact = jobs.stream_load_metrics(spark, d, os.path.join(scratch, "x"))
    # A month of allowed lateness covers these tests, so the bounded state gives the same windows.
    assert sorted(tuple(r)[:5] for r in bounded.collect()) == sorted(tuple(r)[:5] for r in exact.collect())


def test_passed_windows_leave_the_state(spark, scratch):
    from pyspark.sql import functions as F
    src = os.path.join(scratch, "requests")
    hours = spark.range(6).select(F.lit("t").alias("test_run"), F.lit("l").alias("label"), (F.col("id") * 3_600_000).alias("timeStamp"),
                                  F.lit(5).cast("long").alias("elapsed"), F.lit(True).alias("success"))
    for i in range(6):
        hours.where(F.col("timeStamp") == i * 3_600_000).coalesce(1).write.mode("append").parquet(src)
    rows = spark.readStream.schema(hours.schema).option("maxFilesPerTrigger", 1).parquet(src)
    rows = rows.withColumn("end", F.timestamp_millis(F.col("timeStamp") + F.col("elapsed"))).withWatermark("end", "1 minute")
    query = (streams.load_window_metrics(rows, end_time="end").writeStream.outputMode("update").format("noop")
             .option("checkpointLocation", os.path.join(scratch, "state")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) >= 6
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2


def test_a_broken_file_holds_up_nothing_and_is_retried(spark, scratch):
    from tillscope.sources.schemas import CALL_SAMPLES, EMISSIONS, REQUEST_LOG, TOOL_CALLS
    src, folder = os.path.join(scratch, "src"), os.path.join(scratch, "run")
    t = dt.datetime(2026, 1, 1, 10)
    for name, rows, schema in (("tool_calls", [("c1", "r1", None, 1, "analyzing_data", t, 2.0)], TOOL_CALLS), ("emissions", [], EMISSIONS),
                               ("call_samples", [("c1", 1, t, 10.0, 20.0, None)], CALL_SAMPLES), ("request_log", [], REQUEST_LOG)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"{name}.parquet"))
    calls = os.path.join(src, "tool_calls.parquet")
    part = os.path.join(calls, next(f for f in os.listdir(calls) if f.startswith("part-")))
    with open(part, "rb") as f:
        good = f.read()
    os.remove(os.path.join(calls, f".{os.path.basename(part)}.crc"))
    with open(part, "wb") as f:
        f.write(b"a broken file, made up for the test")
    assert jobs.stream_call_log(spark, src, folder).collect() == []
    assert spark.read.parquet(os.path.join(folder, "landed", "call_samples")).count() == 1
    # The stream of the broken file goes on with later ones.
    spark.createDataFrame([("c2", "r1", None, 2, "analyzing_data", t, 2.0)], TOOL_CALLS).coalesce(1).write.mode("append").parquet(calls)
    assert [r.id_tool for r in jobs.stream_call_log(spark, src, folder).collect()] == ["c2"]
    with open(part, "wb") as f:
        f.write(good)
    assert {r.id_tool: r.cpu_utilization for r in jobs.stream_call_log(spark, src, folder).collect()} == {"c1": 10.0, "c2": None}
    # Only the call that something arrived for was computed again.
    updates = spark.read.parquet(os.path.join(folder, "log", "updates"))
    assert sorted((r.batch, r.id_tool) for r in updates.collect()) == [(1, "c2"), (2, "c1")]


def test_appends_read_only_the_days_that_they_touch(spark, scratch):
    from pyspark.sql import functions as F

    from tillscope.sources.tables import append_new_keys
    table = os.path.join(scratch, "keyed")
    rows = lambda *r: spark.createDataFrame(r, "key long, at timestamp_ntz, note string")
    day = lambda d: dt.datetime(2025, 1, d, 12)
    append_new_keys(spark, rows((1, day(1), "a"), (2, day(2), "a"), (3, None, "a"), (3, None, "a")), table, ["key"], time="at")
    # A file that cannot be read, made up for the test, lies in a day that the next load does not touch.
    broken = next(os.path.join(f, n) for f, _, names in os.walk(table) for n in names if "2025-01-01" in f and n.startswith("part-"))
    os.remove(os.path.join(os.path.dirname(broken), f".{os.path.basename(broken)}.crc"))
    with open(broken, "rb+") as f:
        good = f.read()
        f.truncate(9)
    append_new_keys(spark, rows((2, day(2), "b"), (4, day(3), "b"), (3, None, "b")), table, ["key"], time="at")
    with open(broken, "wb") as f:
        f.write(good)
    found = append_new_keys(spark, rows((1, day(1), "c")), table, ["key"], time="at")
    assert found.columns == ["key", "at", "note"]
    assert sorted((r.key, r.note) for r in found.where(F.col("key") > 0).collect()) == [(1, "a"), (2, "a"), (3, "a"), (4, "b")]


def test_windows_continue_from_their_snapshot_and_state_is_on_disk(spark, scratch):
    from tillscope.sources.schemas import REQUEST_LOG
    source, out = os.path.join(scratch, "request_log.parquet"), os.path.join(scratch, "out")
    request = lambda start, ms, thread: (1, "1_3", start, ms, "ask_agent", "200", "OK", thread, "text", True, None, 1, 1, 1, 1, "u", 1, 0, 1)

    def arrive(*rows):
        spark.createDataFrame(rows, REQUEST_LOG).coalesce(1).write.mode("append").parquet(source)
        return {r.window_start: (r.requests, r.mean_ms) for r in streams.stream_load_metrics(spark, scratch, out, os.path.join(scratch, "c")).collect()}

    assert arrive(request(0, 10, "a"), request(10_000, 20, "a")) == {0: (1, 10.0), 10_000: (1, 20.0)}
    assert arrive(request(0, 30, "b"), request(10_000, 20, "a")) == {0: (2, 20.0), 10_000: (1, 20.0)}
    assert arrive(request(50_000, 5, "a")) == {0: (2, 20.0), 10_000: (1, 20.0), 50_000: (1, 5.0)}
    assert spark.read.parquet(os.path.join(out, "complete")).count() == 3
    state = os.path.join(scratch, "c", "state")
    assert any(name.endswith(".zip") or name.endswith(".changelog") for _, _, names in os.walk(state) for name in names)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
