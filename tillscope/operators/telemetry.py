"""Per-call telemetry of the assistant: energy tracker readings, utilization samples and summaries.

A tool call links to its energy tracker file only through the file name
``emissions_<run_id>_<call_id>.csv``; a file may hold a rerun's second row, and only its first
row describes the call. Utilization samples are aggregated per call before any join, so the
join sides are one row per call. Summaries work on a long form (call, metric, value) so that one
grouped aggregation covers every metric.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import LOADTEST_PATH_PATTERN, nan_to_null, safe_div, scenario_nodes, scenario_users
from tillscope.operators.quantiles import quantiles
from tillscope.operators.traces import NOT_PARSABLE, ROUTER, judged_spans, latest_evaluation, positive_rail, trajectory_audit, unique_spans

ENERGY_COLUMNS = ["cpu_energy", "gpu_energy", "ram_energy", "emissions_rate"]
# Metrics of the per-scenario summary, and of the long form of the call log.
SUMMARY_METRICS = ["execution_time", "total_energy", "cpu_energy", "gpu_energy", "ram_energy", "cpu_utilization",
                   "gpu_utilization"]
LOG_METRICS = ["execution_time", "total_energy", "cpu_energy", "gpu_energy", "ram_energy", "emissions_rate",
               "cpu_utilization", "gpu_utilization"]
# Metrics of the judge log.
JUDGE_METRICS = ["execution_seconds", "energy_kwh"]
ENERGY_METRICS = ["total_energy", "cpu_energy", "gpu_energy", "ram_energy"]
# A deviation is replaced by so much of the mean when the coefficient of variation is missing or above it.
CV_CAP = 0.9
# Display order of tools and judge metrics.
TOOL_ORDER = ["decide_tool", "lookup_sales_data", "analyzing_data", "create_visualization"]
METRIC_ORDER = ["execution_seconds", "energy_kwh"]

LOG_COLUMNS = ["tool_name", "id", "id_tool", "timestamp", "execution_time", "score", "label", "total_energy",
               "cpu_energy", "gpu_energy", "ram_energy", "emissions_rate", "cpu_utilization", "gpu_utilization"]


def tracker_file(run_id, call_id) -> Column:
    return F.concat(F.lit("emissions_"), F.col(run_id), F.lit("_"), F.col(call_id), F.lit(".csv"))


def first_readings(emissions: DataFrame) -> DataFrame:
    """The first row (smallest ``row_no``) of every tracker file; copies of it are interchangeable."""
    reading = F.struct("duration", "energy_consumed", *ENERGY_COLUMNS)
    return (emissions.groupBy("source_file").agg(F.min_by(reading, F.col("row_no")).alias("_r"))
            .select("source_file", "_r.*"))


def _with_reading(calls: DataFrame, emissions: DataFrame) -> DataFrame:
    keyed = calls.withColumn("source_file", tracker_file("run_id", "call_id"))
    readings = first_readings(emissions).withColumn("matched", F.lit(True))
    return keyed.join(readings, "source_file", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def emissions_enrich(calls: DataFrame, emissions: DataFrame) -> DataFrame:
    """Every call with its tracker file's first reading; calls without a file keep NULL measures."""
    out = _with_reading(calls, emissions)
    return out.select("call_id", "run_id", "tool_name", F.col("duration").alias("execution_time"),
                      F.col("energy_consumed").alias("total_energy"), *ENERGY_COLUMNS, "matched")


def _sample_gpu() -> Column:
    """Mean of a sample's usable GPU values (neither NULL nor NaN), NULL when it has none."""
    g1, g2 = nan_to_null("gpu1"), nan_to_null("gpu2")
    n = g1.isNotNull().cast("int") + g2.isNotNull().cast("int")
    return F.when(n > 0, (F.coalesce(g1, F.lit(0.0)) + F.coalesce(g2, F.lit(0.0))) / n)


def invocation_utilization(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Per call: sample count, mean and median CPU and GPU utilization while it ran."""
    per_sample = samples.select("call_id", nan_to_null("cpu").alias("cpu"), _sample_gpu().alias("gpu"))
    stats = per_sample.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("cpu").alias("cpu_mean"), F.median("cpu").alias("cpu_median"),
        F.avg("gpu").alias("gpu_mean"), F.median("gpu").alias("gpu_median"))
    out = calls.select("call_id", "tool_name").join(stats, "call_id", "left")
    return out.select("call_id", "tool_name", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
                      "cpu_mean", "cpu_median", "gpu_mean", "gpu_median")


def scenarios_of_tests(requests: DataFrame) -> DataFrame:
    """(test_run, users, nodes) of every load test in the request log; one small row per test."""
    return (requests.groupBy("test_run").agg(F.min("scenario").alias("scenario"))
            .select("test_run", scenario_users("scenario").alias("users"), scenario_nodes("scenario").alias("nodes")))


def call_energy_log(calls: DataFrame, emissions: DataFrame, samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Per call: tracker reading, mean utilization while it ran and the scenario of its load test."""
    util = (samples.select("call_id", nan_to_null("cpu").alias("cpu"), _sample_gpu().alias("gpu"))
            .groupBy("call_id").agg(F.avg("cpu").alias("_cpu"), F.avg("gpu").alias("_gpu")))
    out = (_with_reading(calls, emissions)
           .join(util, "call_id", "left")
           .join(scenarios_of_tests(requests), "test_run", "left"))
    routed = F.col("tool_name") == ROUTER
    return out.select(
        "tool_name", F.col("run_id").alias("id"), F.col("call_id").alias("id_tool"),
        F.col("started_at").alias("timestamp"), "test_run",
        F.when(F.col("test_run").isNotNull(), F.col("users")).alias("users"),
        F.when(F.col("test_run").isNotNull(), F.col("nodes")).alias("nodes"),
        F.col("duration").alias("execution_time"), F.col("energy_consumed").alias("total_energy"),
        "cpu_energy", "gpu_energy", "ram_energy", "emissions_rate",
        F.when(~routed, F.col("_cpu")).alias("cpu_utilization"),
        F.when(~routed, F.col("_gpu")).alias("gpu_utilization"))


def call_labels(spans: DataFrame, evals: DataFrame) -> DataFrame:
    """Logged judge label and score per call id, through the spans whose attributes name the call.

    Evaluations are first reduced to one per span, then to one per call (latest timestamp, then
    higher score, then smaller label).
    """
    links = (unique_spans(spans).select("span_id", F.col("attributes").getItem("call_id").alias("id_tool"))
             .where(F.col("id_tool").isNotNull()))
    ev = (evals.where(F.col("span_id").isNotNull())
          .select("span_id", "timestamp", "score", "label", "explanation").distinct()
          .join(links, "span_id"))
    return latest_evaluation(ev.drop("span_id"), key="id_tool")


def eval_log_rows(log: DataFrame, spans: DataFrame, evals: DataFrame) -> DataFrame:
    """Call-log rows in the 14-column evaluation-log order, with logged judge labels where linked."""
    labelled = log.join(call_labels(spans, evals), "id_tool", "left")
    return labelled.select(*LOG_COLUMNS)


def run_cost_report(calls: DataFrame, emissions: DataFrame, requests: DataFrame) -> DataFrame:
    """What answering a question costs, by users and fan-out of the load test: duration and energy of whole runs.

    Runs outside load tests form the group of NULLs. A run enters the energy figures only if all its calls have a
    reading. routing_share is the router's part of the energy; energy_per_valid_run divides all energy by
    the measured runs that kept the intended tool order.
    """
    start = F.unix_micros(F.col("started_at").cast("timestamp")) / 1e6
    energy = _with_reading(calls, emissions).select("run_id", "test_run", "tool_name", "energy_consumed", start.alias("start"), (start + F.col("execution_time")).alias("end"))
    runs = energy.groupBy("run_id").agg(
        F.max("test_run").alias("test_run"), (F.max("end") - F.min("start")).alias("seconds"), (F.count("energy_consumed") == F.count("*")).alias("measured"),
        F.sum("energy_consumed").alias("energy"), F.sum(F.when(F.col("tool_name") == ROUTER, F.col("energy_consumed"))).alias("routing"))
    runs = (runs.join(trajectory_audit(calls).select("run_id", "valid"), "run_id")
            .join(scenarios_of_tests(requests), "test_run", "left"))
    of = lambda c: F.sum(F.when(F.col("measured"), F.coalesce(c, F.lit(0.0))))
    totals = runs.groupBy("users", "nodes").agg(
        F.count("*").alias("runs"), F.count_if("measured").alias("measured_runs"), F.avg("seconds").alias("mean_seconds"),
        of("energy").alias("_energy"), of("routing").alias("_routing"), F.count_if(F.col("measured") & F.col("valid")).alias("_valid"))
    slow = quantiles(runs, ["users", "nodes"], "seconds", [0.95], between=False).toDF("_users", "_nodes", "_q")
    return totals.join(slow, F.col("users").eqNullSafe(F.col("_users")) & F.col("nodes").eqNullSafe(F.col("_nodes")), "left").select(
        "users", "nodes", "runs", "measured_runs", "mean_seconds", F.col("_q")[0].alias("p95_seconds"), safe_div("_energy", "measured_runs").alias("mean_energy"),
        safe_div("_routing", "_energy").alias("routing_share"), safe_div("_energy", "_valid").alias("energy_per_valid_run"))


def fanout_payoff(spans: DataFrame, evals: DataFrame, calls: DataFrame, emissions: DataFrame) -> DataFrame:
    """Whether more parallel candidates pay off: judged quality beside time and energy per call, by tool and fan-out.

    The fan-out is an attribute of a run's root span; runs without one form the group of NULL. Calls without a reading
    and spans without a verdict are left out of the means and shares that need them; undefined figures are NULL.
    """
    fanout = unique_spans(spans, "agent_run").groupBy("agentrun_id").agg(F.max(F.col("attributes").getItem("fanout").try_cast("int")).alias("fanout"))
    of_run = lambda rows, run: rows.join(fanout.withColumnRenamed("agentrun_id", "_run"), F.col(run) == F.col("_run"), "left")
    cost = of_run(_with_reading(calls, emissions), "run_id").groupBy("tool_name", "fanout").agg(
        F.count("*").alias("calls"), F.avg("execution_time").alias("mean_seconds"), F.avg("energy_consumed").alias("mean_energy"))
    quality = of_run(judged_spans(spans, evals).where(F.col("verdict") != NOT_PARSABLE), "agentrun_id").groupBy(
        F.col("tool_name").alias("_tool"), F.col("fanout").alias("_fanout")).agg(
        F.count("*").alias("judged"), F.count_if(F.col("verdict") == positive_rail("tool_name")).alias("positive"))
    share = safe_div("positive", "judged")
    return (cost.join(quality, (F.col("tool_name") == F.col("_tool")) & F.col("fanout").eqNullSafe(F.col("_fanout")), "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("judged", "positive")})
            .select("tool_name", "fanout", "calls", "mean_seconds", "mean_energy", "judged", "positive", share.alias("positive_share"),
                    F.try_divide("mean_energy", share).alias("energy_per_positive")))


def repeated_questions(spans: DataFrame, calls: DataFrame, emissions: DataFrame) -> DataFrame:
    """What an answer cache would save: per question, the runs that began after another run had answered it, their time and energy.

    Questions are compared in lower case with white space evened out; runs without one are left out. A run that
    has not ended answers nothing.
    """
    runs = unique_spans(spans, "agent_run").groupBy("agentrun_id").agg(
        F.min(F.struct("start_time", "span_id", "end_time", "input")).alias("root")).select("agentrun_id", "root.*")
    text = F.trim(F.regexp_replace(F.lower("input"), r"\s+", " "))
    asked = runs.select("agentrun_id", "start_time", "end_time", text.alias("question")).where("question <> ''")
    answered = asked.groupBy(F.col("question").alias("_question")).agg(F.count("*").alias("runs"), F.min("end_time").alias("first_end"))
    again = asked.join(answered, F.col("question") == F.col("_question")).where(F.col("first_end") < F.col("start_time"))
    spent = _with_reading(calls, emissions).groupBy("run_id").agg(F.sum("execution_time").alias("seconds"), F.sum("energy_consumed").alias("energy"))
    saved = again.join(spent, F.col("agentrun_id") == F.col("run_id"), "left").groupBy("question").agg(
        F.count("*").alias("avoidable_runs"), F.sum("seconds").alias("seconds"), F.sum("energy").alias("energy"))
    return answered.join(saved, F.col("question") == F.col("_question"), "left").select(
        F.col("_question").alias("question"), "runs", F.coalesce("avoidable_runs", F.lit(0)).cast("long").alias("avoidable_runs"),
        F.coalesce("seconds", F.lit(0.0)).alias("avoidable_seconds"), F.coalesce("energy", F.lit(0.0)).alias("avoidable_energy"))


# --- summaries ----------------------------------------------------------------------------

def long_form(df: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    """One row per input row and metric with a non-NULL, non-NaN value: ids, metric, value."""
    stacked = df.select(*ids, *[nan_to_null(F.col(m).cast("double")).alias(m) for m in metrics])
    return (stacked.unpivot(ids, metrics, "metric", "value")
            .where(F.col("value").isNotNull()))


def capped_std(s: Column, mean: Column, cap: float = CV_CAP) -> tuple[Column, Column]:
    """(cv, std): cv = s / mean (NULL when s is NULL or mean is 0); std = s, or cap * mean when cv is NULL
    or above ``cap``, and never below 0."""
    cv = F.when(s.isNotNull() & (mean != 0), s / mean)
    std = F.when(cv.isNull() | (cv > cap), mean * cap).otherwise(s)
    return cv, F.greatest(std, F.lit(0.0))


def summarize(long: DataFrame, by: list[str], capped: bool, cap: float = CV_CAP) -> DataFrame:
    """Mean and sample deviation of ``value`` per ``by`` and metric; with ``capped`` also cv and the std capped by ``cap``."""
    agg = long.groupBy(*by, "metric").agg(F.avg("value").alias("mean_value"),
                                          F.stddev_samp("value").alias("_s"))
    # A single value has no sample deviation.
    agg = agg.withColumn("_s", nan_to_null("_s"))
    if not capped:
        return agg.withColumnRenamed("_s", "std_value")
    cv, std = capped_std(F.col("_s"), F.col("mean_value"), cap)
    return agg.select(*by, "metric", "mean_value", std.alias("std_value"), cv.alias("cv"))


def metric_summary(log: DataFrame, metrics: Sequence[str] = tuple(SUMMARY_METRICS), labels: Mapping[str, str] | None = None,
                   cap: float = CV_CAP) -> DataFrame:
    """Per user count, fan-out, tool and metric of calls in load tests: mean, std capped by ``cap`` and cv.

    ``labels`` gives metrics the names that a report shows; others keep their column's name.
    """
    rows = log.where(F.col("test_run").isNotNull())
    out = summarize(long_form(rows, ["users", "nodes", "tool_name"], list(metrics)), ["users", "nodes", "tool_name"], capped=True, cap=cap)
    return (out.select("tool_name", "users", "nodes", "metric", "mean_value", "std_value", "cv")
            .replace(dict(labels or {}), subset=["metric"]))


def metrics_unpivot(log: DataFrame) -> DataFrame:
    """The call log in long form: one row per call and non-NULL metric."""
    return long_form(log, ["id_tool", "tool_name", "users", "nodes"], LOG_METRICS).select(
        "id_tool", "tool_name", "users", "nodes", "metric", "value")


def load_test_judgements(evals: DataFrame) -> DataFrame:
    """Distinct judge-log rows written by load tests, with users and fan-out from the path."""
    path = F.col("source_path")
    return (evals.distinct().where(path.rlike(LOADTEST_PATH_PATTERN))
            .withColumn("users", F.regexp_extract(path, LOADTEST_PATH_PATTERN, 1).cast("int"))
            .withColumn("nodes", F.regexp_extract(path, LOADTEST_PATH_PATTERN, 2).cast("int")))


def cross_scenario_summary(evals: DataFrame) -> DataFrame:
    """Uncapped mean and sample deviation of judged-call time and energy per tool, fan-out and users."""
    rows = load_test_judgements(evals)
    out = summarize(long_form(rows, ["tool_name", "nodes", "users"], JUDGE_METRICS), ["tool_name", "nodes", "users"],
                    capped=False)
    return out.select("tool_name", "nodes", "users", "metric", "mean_value", "std_value")


def summary_pivot(summary: DataFrame) -> DataFrame:
    """One row per tool and scenario, mean and deviation columns per judge metric."""
    pivoted = (summary.groupBy("tool_name", "users", "nodes").pivot("metric", JUDGE_METRICS)
               .agg(F.first("mean_value").alias("mean"), F.first("std_value").alias("std")))
    cols = []
    for m in JUDGE_METRICS:
        cols += [F.col(f"{m}_mean").alias(f"mean_{m}"), F.col(f"{m}_std").alias(f"std_{m}")]
    return pivoted.select("tool_name", "users", "nodes", *cols)


def _position(value: Column, order: list[str], other: int | None = None) -> Column:
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), value).cast("int")
    return pos if other is None else F.when(pos > 0, pos).otherwise(F.lit(other))


def ordered_summary(summary: DataFrame, tools: list[str] | None = None,
                    metrics: list[str] | None = None) -> DataFrame:
    """Summary rows of the listed tools, numbered in the caller's tool order and metric order.

    The numbering is a global order; the rows are one per tool, scenario and metric, so the
    single sorted partition stays small.
    """
    tools, metrics = tools or TOOL_ORDER, metrics or METRIC_ORDER
    rows = (summary.where(F.col("tool_name").isin(*tools))
            .withColumn("tool_pos", _position(F.col("tool_name"), tools))
            .withColumn("metric_pos", _position(F.col("metric"), metrics, len(metrics) + 1)))
    w = Window.orderBy("tool_pos", "metric_pos", "metric", "users", "nodes")
    return rows.select(F.row_number().over(w).cast("long").alias("row_no"), "tool_name", "tool_pos", "metric",
                       "metric_pos", "users", "nodes", "mean_value", "std_value")


def energy_by_load(summary: DataFrame) -> DataFrame:
    """Mean energy per call of each energy metric, tool and fan-out, numbered by ascending users."""
    rows = summary.where(F.col("metric").isin(*ENERGY_METRICS))
    w = Window.partitionBy("metric", "tool_name", "nodes").orderBy("users")
    return rows.select("metric", "tool_name", "nodes", "users", "mean_value",
                       F.row_number().over(w).cast("int").alias("pos"))


def stats_union(scenario: DataFrame, overall: DataFrame) -> DataFrame:
    """Per-scenario rows then cross-scenario rows, matched by column name; missing columns are NULL."""
    a = scenario.withColumn("source", F.lit("scenario"))
    b = overall.withColumn("source", F.lit("overall"))
    out = a.unionByName(b, allowMissingColumns=True)
    return out.select("source", "tool_name", "users", "nodes", "metric", "mean_value", "std_value", "cv")


def scenario_compare(evals: DataFrame) -> DataFrame:
    """Judged-call time and energy of each tool per fan-out setting, with the capped deviation."""
    rows = load_test_judgements(evals).withColumn(
        "group_name", F.concat(F.col("tool_name"), F.lit(" (fanout "), F.col("nodes").cast("string"), F.lit(")")))
    out = summarize(long_form(rows, ["group_name"], JUDGE_METRICS), ["group_name"], capped=True)
    return out.select("group_name", "metric", "mean_value", "std_value", "cv")
