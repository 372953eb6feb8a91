"""Incremental jobs on Structured Streaming: curated sales, the span table and live load-test windows.

Each job reads its table as a file stream, keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` with writes that are idempotent per batch id, so a restart
that replays the last batch neither loses nor repeats rows. ``availableNow`` runs process
everything present and stop, which is how the tests and scheduled runs use them; a long-lived
job passes ``trigger={"processingTime": ...}`` instead.
"""

from __future__ import annotations

import hashlib
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tillscope.operators import inference, ingest, telemetry, traces
from tillscope.sources.schemas import TABLES
from tillscope.sources.tables import DAY, append_new_keys, read_existing, read_stream, read_table, stream_files

# Width of the live load-test windows, in ms of request end time.
WINDOW_MS = 10_000
# Rank accuracy of the per-window latency percentiles: rank error at most 1/ACCURACY of the window.
ACCURACY = 10_000


def _start(query_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def _wait(q: StreamingQuery) -> StreamingQuery:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _run(query_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return _wait(_start(query_writer, checkpoint, trigger))


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; others keep the session's setting."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stream_sales_ingest(spark: SparkSession, tables_dir: str, root: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each arriving micro-batch of raw sales loads into the curated table at ``root``.

    Batch ``n`` becomes snapshot version ``n`` (see ``tillscope.operators.ingest``), so a replayed
    batch rewrites the same snapshot. Returns the latest committed snapshot.
    """
    raw = read_stream(spark, tables_dir, "retail_sales", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest.upsert(batch.sparkSession, root, batch, batch_id)

    _run(raw.writeStream.foreachBatch(merge), checkpoint, trigger)
    return ingest.read_curated(spark, root)


def stream_span_ingest(spark: SparkSession, tables_dir: str, table: str, checkpoint: str,
                       trigger: dict | None = None) -> DataFrame:
    """Add each micro-batch's new spans to the span table; re-exports and replays add nothing.

    Duplicates are found against the stored span ids rather than in streaming state with a
    watermark, so a span exported days late is never dropped.
    """
    spans = read_stream(spark, tables_dir, "agent_spans")

    def add(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(batch.sparkSession, traces.span_ingest(batch), table, ["span_id"], time="start_time")

    _run(spans.writeStream.foreachBatch(add), checkpoint, trigger)
    return spark.read.parquet(table).drop(DAY)


def load_window_metrics(requests: DataFrame, width_ms: int = WINDOW_MS, accuracy: int = ACCURACY,
                        end_time: str | None = None) -> DataFrame:
    """Per test, label and tumbling window of request end time: counts, errors, mean and approximate percentiles.

    Works on a static or a streaming frame of distinct requests. ``end_time`` names a timestamp
    column of request ends that has a watermark; windows that it has passed then leave the
    streaming state. Requests without an end time are left out in that case.
    """
    end = F.col("timeStamp") + F.col("elapsed")
    start = (F.floor(end / width_ms) * width_ms).cast("long")
    window = F.window(end_time, f"{width_ms} milliseconds") if end_time else start
    q = F.percentile_approx("elapsed", [0.9, 0.95, 0.99], accuracy)
    agg = requests.groupBy("test_run", "label", window.alias("_window")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("success")).alias("errors"),
        F.avg("elapsed").alias("mean_ms"), q.alias("_q"))
    start = F.unix_millis("_window.start") if end_time else F.col("_window")
    return agg.select("test_run", "label", start.alias("window_start"), "requests", "errors", "mean_ms",
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p90_ms", "p95_ms", "p99_ms"])])


def stream_load_metrics(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, lateness: str | None = None) -> DataFrame:
    """Live ten-second windows of every load test, kept in the checkpointed state store.

    Exact repeats are dropped in streaming state. Without ``lateness`` no row is ever dropped
    as late and the state keeps every window and row key; with ``lateness`` (say "1 hour") a
    watermark on request end time bounds both, dropping rows later than that. State lives in
    RocksDB on the executors' disks, so it may outgrow their memory. Each batch's updated windows
    are written under its batch id; the final windows are the last update of each window.
    """
    requests = read_stream(spark, tables_dir, "request_log")
    if lateness:
        requests = (requests.withColumn("_end", F.timestamp_millis(F.col("timeStamp") + F.col("elapsed")))
                    .withWatermark("_end", lateness).dropDuplicatesWithinWatermark())
    else:
        requests = requests.dropDuplicates()
    windows = load_window_metrics(requests, end_time="_end" if lateness else None)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch={batch_id}"))

    with disk_state(spark):
        query = _start(windows.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)
    _wait(query)
    return final_windows(spark, out_dir)


WINDOW_KEY, WINDOW_VALUES = ["test_run", "label", "window_start"], ["requests", "errors", "mean_ms", "p90_ms", "p95_ms", "p99_ms"]


def final_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last written update of each window."""
    return latest_updates(spark, out_dir, WINDOW_KEY).select(*WINDOW_KEY, *WINDOW_VALUES)


def latest_updates(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    """The row of the last update of each ``key``, from ``out_dir``/updates/batch=<number>.

    They are also stored as a snapshot, so the next call reads that and the updates after it, not all updates
    ever written. A snapshot counts once a row in ``complete`` says up to which batch it reaches.
    """
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    complete = read_existing(spark, os.path.join(out_dir, "complete"), "batch long")
    upto = -1 if complete is None else complete.agg(F.max("batch")).first()[0]
    last = updates.agg(F.max("batch")).first()[0]
    values = [c for c in updates.columns if c not in (*key, "batch")]
    target = lambda batch: os.path.join(out_dir, "snapshots", str(batch))
    if last is not None and last > upto:
        new = updates.where(F.col("batch") > upto)
        if upto >= 0:
            new = new.unionByName(spark.read.parquet(target(upto)).withColumn("batch", F.lit(upto)))
        latest = new.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_w"))
        latest.select(*key, "_w.*").write.mode("overwrite").parquet(target(last))
        spark.range(last, last + 1).toDF("batch").coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "complete"))
        upto = last
    return spark.read.parquet(target(upto)) if upto >= 0 else updates.drop("batch")


CALL_LOG_COLUMNS = ["tool_name", "id", "id_tool", "timestamp", "test_run", "users", "nodes", "execution_time", "total_energy", "cpu_energy",
                    "gpu_energy", "ram_energy", "emissions_rate", "cpu_utilization", "gpu_utilization"]
# Streams of the per-call log, and the call that a row of each belongs to; the request log is a static table.
CALL_OF = {"tool_calls": F.col, "call_samples": F.col, "emissions": lambda _: F.regexp_extract("source_file", r"_([^_]+)\.csv$", 1)}


class Landing:
    """Copies of a table's arriving files in ``folder``/landed/<name>, a sub-folder for each micro-batch.

    A replayed batch overwrites its own sub-folder, so no row is held twice. A file that cannot be read is set
    aside, and the stream goes on; ``retry`` reads such files again, until they have been repaired.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, folder: str):
        self.spark, self.tables_dir, self.name, self.folder = spark, tables_dir, name, folder
        self.target, self.aside = os.path.join(folder, "landed", name), os.path.join(folder, "aside", name)

    def _land(self, files: list[str], batch: str) -> bool:
        try:
            self.spark.read.schema(TABLES[self.name]).parquet(*files).write.mode("overwrite").parquet(os.path.join(self.target, f"batch={batch}"))
        except Exception:  # whatever is wrong with a file, others must not wait for it
            return False
        return True

    def _note(self, rows: list[tuple[str, bool]]) -> None:
        self.spark.createDataFrame(rows, "path string, landed boolean").coalesce(1).write.mode("append").parquet(self.aside)

    def start(self, trigger: dict | None) -> StreamingQuery:
        def land(batch: DataFrame, batch_id: int) -> None:
            files = [r.path for r in batch.collect()]
            if files and not self._land(files, str(batch_id)):
                good = [f for i, f in enumerate(files) if self._land([f], f"{batch_id}-{i}")]
                # The folder of a failed write of all files must hold nothing.
                self.spark.createDataFrame([], TABLES[self.name]).write.mode("overwrite").parquet(os.path.join(self.target, f"batch={batch_id}"))
                self._note([(f, False) for f in files if f not in good])

        return _start(stream_files(self.spark, self.tables_dir, self.name).writeStream.foreachBatch(land),
                      os.path.join(self.folder, "checkpoints", self.name), trigger)

    def retry(self) -> None:
        noted = read_existing(self.spark, self.aside, "path string, landed boolean")
        waiting = [] if noted is None else [r.path for r in noted.groupBy("path").agg(F.max("landed").alias("landed")).where("NOT landed").collect()]
        repaired = [(f, True) for f in waiting if self._land([f], "again-" + hashlib.sha256(f.encode()).hexdigest()[:16])]
        if repaired:
            self._note(repaired)

    def rows(self) -> DataFrame:
        """Everything landed, with its ``batch``."""
        schema = StructType([*TABLES[self.name].fields, StructField("batch", StringType())])
        found = read_existing(self.spark, self.target, schema)
        return self.spark.createDataFrame([], schema) if found is None else found


def refresh_call_log(spark: SparkSession, tables_dir: str, landings: list[Landing], out_dir: str) -> DataFrame:
    """Compute the log rows of the calls that newly landed rows belong to, store them as an update, and return the whole log."""
    done = read_existing(spark, os.path.join(out_dir, "refreshed"), "name string, batch string, refresh long")
    number = 0 if done is None else done.agg(F.max("refresh")).first()[0] + 1
    held = {landing.name: landing.rows() for landing in landings}
    seen = set() if done is None else {(r.name, r.batch) for r in done.collect()}
    new = [(name, r.batch, number) for name, rows in held.items() for r in rows.select("batch").distinct().collect() if (name, r.batch) not in seen]
    if new or done is None:
        keyed = {name: rows.withColumn("_call", CALL_OF[name]("call_id")) for name, rows in held.items()}
        touched = None
        for name, rows in keyed.items():
            calls = rows.where(F.col("batch").isin([b for n, b, _ in new if n == name])).select("_call")
            touched = calls if touched is None else touched.union(calls)
        touched = touched.distinct()
        of = {name: rows.join(touched, "_call", "left_semi").select(*TABLES[name].fieldNames()) for name, rows in keyed.items()}
        log = telemetry.call_energy_log(of["tool_calls"].dropDuplicates(["call_id"]), of["emissions"], of["call_samples"], read_table(spark, tables_dir, "request_log"))
        log.write.mode("overwrite").parquet(os.path.join(out_dir, "updates", f"batch={number}"))
        spark.createDataFrame(new or [("", "", number)], "name string, batch string, refresh long").coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "refreshed"))
    return latest_updates(spark, out_dir, ["id_tool"])


def stream_call_log(spark: SparkSession, tables_dir: str, folder: str, trigger: dict | None = None,
                    refresh: float = 60.0) -> DataFrame:
    """Per-call energy and utilization log from streams of calls, tracker rows and samples.

    The streams run side by side, each landing its rows (see ``Landing``). Every ``refresh`` seconds, and when
    the streams have ended, the rows of those calls are computed again that something has arrived for, so a tracker row or
    sample that arrives after its call still reaches it. A file that cannot be read holds up nothing and is tried
    again at each call of this job. A stream that stops for another reason is started again at
    the next refresh; if it still fails at the end, its error is raised once the log is written.
    """
    landings = [Landing(spark, tables_dir, name, folder) for name in CALL_OF]
    for landing in landings:
        landing.retry()
    queries = [landing.start(trigger) for landing in landings]
    while True:
        until = time.monotonic() + refresh
        while any(q.isActive for q in queries) and time.monotonic() < until:
            time.sleep(0.1)
        running = any(q.isActive for q in queries)
        log = refresh_call_log(spark, tables_dir, landings, os.path.join(folder, "log"))
        if not running:
            break
        queries = [landing.start(trigger) if q.exception() else q for landing, q in zip(landings, queries, strict=True)]
    for q in queries:
        if q.exception():
            raise q.exception()
    return log.select(*CALL_LOG_COLUMNS)


# Verdicts by span, kept until their calls are known.
_VERDICTS = StructType([StructField("span_id", StringType()), StructField("id_tool", StringType()), StructField("start_time", TimestampType()),
                        StructField("score", IntegerType()), StructField("label", StringType())])


def finished_runs(spans: DataFrame, quiet: str = "30 minutes", lateness: str = "0 seconds") -> DataFrame:
    """The spans of each run once nothing more of it has been exported for ``quiet``, as the column ``spans`` of one row.

    A run's spans wait in the state of the stream until the newest export time, less ``lateness``, is that far
    past them. A span that is exported later still makes a row of its own. Exports may arrive
    out of order by ``lateness``.
    """
    return (spans.withWatermark("exported_at", lateness)
            .groupBy("agentrun_id", F.session_window("exported_at", quiet))
            .agg(F.collect_list(F.struct(*spans.columns)).alias("spans")).select("agentrun_id", "spans"))


def stream_eval_log(spark: SparkSession, tables_dir: str, folder: str, judge, trigger: dict | None = None,
                    quiet: str = "30 minutes", lateness: str = "0 seconds") -> DataFrame | None:
    """As runs finish, judge their spans with ``judge`` (a caller-supplied model) and append the 14-column evaluation log.

    A run counts as finished when none of its spans has been exported for ``quiet`` (see ``finished_runs``); runs
    that are still open stay in the checkpointed state for a later call. Spans with an empty input
    or reply are skipped, and verdicts are stored by span. Verdicts whose call, linked through the
    ``call_id`` attribute, is known by then are logged with its energy and utilization, one row
    per call with the verdict of its latest judged span; the others wait for a later batch or
    run. A replayed batch or a restart adds nothing, and a batch whose judge calls fail records
    the error text instead of stopping the stream. None if no span has been judged yet.
    """
    spans = read_stream(spark, tables_dir, "agent_spans")
    table, judged = os.path.join(folder, "eval_log"), os.path.join(folder, "verdicts")

    def log_known(session: SparkSession) -> DataFrame | None:
        verdicts = read_existing(session, judged, _VERDICTS)
        if verdicts is None:
            return None
        calls = telemetry.call_energy_log(*[read_table(session, tables_dir, n)
                                            for n in ("tool_calls", "emissions", "call_samples", "request_log")])
        latest = verdicts.groupBy("id_tool").agg(F.max_by(F.struct("score", "label"), F.struct("start_time", "span_id")).alias("_v"))
        rows = calls.join(latest, "id_tool").select(
            *[F.col(f"_v.{c}").alias(c) if c in ("score", "label") else F.col(c) for c in telemetry.LOG_COLUMNS])
        return append_new_keys(session, rows, table, ["id_tool"], time="timestamp")

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        usable = (batch.select(F.inline("spans")).where((F.length(F.trim(F.coalesce("input", F.lit("")))) > 0)
                                                       & (F.length(F.trim(F.coalesce("output", F.lit("")))) > 0))
                  .withColumn("id_tool", F.col("attributes").getItem("call_id"))
                  .where(F.col("id_tool").isNotNull()))
        known = read_existing(session, judged, _VERDICTS)
        if known is not None:
            usable = usable.join(known.select("span_id"), "span_id", "left_anti")
        links = traces.unique_spans(usable).select("span_id", "id_tool", "start_time")
        verdicts = inference.judge_classify(usable, judge).join(links, "span_id")
        append_new_keys(session, verdicts.select(*[F.col(f.name).cast(f.dataType) for f in _VERDICTS]), judged, ["span_id"], time="start_time")
        log_known(session)

    with disk_state(spark):
        query = _start(finished_runs(spans, quiet, lateness).writeStream.outputMode("append").foreachBatch(judge_batch),
                       os.path.join(folder, "checkpoint"), trigger)
    _wait(query)
    return log_known(spark)
