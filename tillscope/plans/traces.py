"""Trace-evaluation jobs over the assistant's spans, tool calls, energy files, samples and judge log.

Tables: ``agent_spans``, ``tool_calls``, ``emissions``, ``call_samples``, ``tool_evaluations``,
``prompts`` and ``request_log`` under ``<tables_dir>``. The ``*_SQL`` constants state results in
DuckDB SQL over views of the same names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import inference, routing, telemetry, traces
from tillscope.session import run_folder
from tillscope.sources.schemas import EVAL_LOG
from tillscope.sources.tables import append_new_keys, read_existing, read_table

# Fan-out of the question expansion: pairs taken from a grid of ten themes by ten variations.
FANOUT = 5
THEMES = 10
VARIATIONS = 10


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def span_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add newly exported spans to the span table (one row per span id) and return the table.

    ``out_dir`` is the span table's folder; a rerun over the same exports adds nothing.
    """
    out_dir = out_dir or run_folder(spark, "spans")
    clean = traces.span_ingest(_t(spark, tables_dir, "agent_spans"))
    return append_new_keys(spark, clean, out_dir, ["span_id"], time="start_time")


def span_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.span_select(_t(spark, tables_dir, "agent_spans"))


def span_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.span_annotate(_t(spark, tables_dir, "agent_spans"), _t(spark, tables_dir, "tool_evaluations"))


def ordinal_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.ordinal_attach(_t(spark, tables_dir, "agent_spans"), _t(spark, tables_dir, "tool_calls"))


def emissions_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.emissions_enrich(_t(spark, tables_dir, "tool_calls"), _t(spark, tables_dir, "emissions"))


def invocation_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.invocation_utilization(_t(spark, tables_dir, "tool_calls"), _t(spark, tables_dir, "call_samples"))


def judge_label_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.judge_label_parse(_t(spark, tables_dir, "tool_evaluations"))


def judge_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.judge_label_agreement(_t(spark, tables_dir, "tool_evaluations"))


def run_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.run_transcripts(_t(spark, tables_dir, "tool_calls"))


def trajectory_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.trajectory_audit(_t(spark, tables_dir, "tool_calls"))


def eval_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.eval_log_scan(_t(spark, tables_dir, "tool_evaluations"))


def reply_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.reply_cleanup(_t(spark, tables_dir, "agent_spans"))


def chart_config_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.chart_config_extract(_t(spark, tables_dir, "agent_spans"))


def tool_choice_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.tool_choice_resolve(_t(spark, tables_dir, "agent_spans"))


def route_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_replay(_t(spark, tables_dir, "agent_spans"))


def code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.code_check(_t(spark, tables_dir, "agent_spans"))


def prompt_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable prompt expanded into the first five (theme, variation) pairs of the grid."""
    prompts = _t(spark, tables_dir, "prompts")
    usable = prompts.where(F.col("prompt").isNotNull() & (F.length(F.trim("prompt")) > 0))
    n = min(FANOUT, THEMES * VARIATIONS)
    pairs = usable.select("prompt_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("pair_no"))
    return pairs.select("prompt_id", F.col("pair_no").cast("int"),
                        (F.floor((F.col("pair_no") - 1) / VARIATIONS) + 1).cast("int").alias("theme_no"),
                        ((F.col("pair_no") - 1) % VARIATIONS + 1).cast("int").alias("variation_no"))


def _call_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.call_energy_log(_t(spark, tables_dir, "tool_calls"), _t(spark, tables_dir, "emissions"),
                                     _t(spark, tables_dir, "call_samples"), _t(spark, tables_dir, "request_log"))


def call_energy_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append calls not yet logged to the per-call energy log (one row per call id); return the log."""
    out_dir = out_dir or run_folder(spark, "call_energy_log")
    return append_new_keys(spark, _call_log(spark, tables_dir), out_dir, ["id_tool"], time="timestamp")


def eval_log_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append calls not yet in the 14-column evaluation log, with logged judge labels; return the log."""
    out_dir = out_dir or run_folder(spark, "eval_log")
    rows = telemetry.eval_log_rows(_call_log(spark, tables_dir), _t(spark, tables_dir, "agent_spans"),
                                   _t(spark, tables_dir, "tool_evaluations"))
    return append_new_keys(spark, rows, out_dir, ["id_tool"], time="timestamp")


def run_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.run_cost_report(_t(spark, tables_dir, "tool_calls"), _t(spark, tables_dir, "emissions"), _t(spark, tables_dir, "request_log"))


def fanout_payoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.fanout_payoff(*[_t(spark, tables_dir, n) for n in ("agent_spans", "tool_evaluations", "tool_calls", "emissions")])


def repeated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.repeated_questions(*[_t(spark, tables_dir, n) for n in ("agent_spans", "tool_calls", "emissions")])


def trace_evaluation(spark: SparkSession, tables_dir: str, judge: inference.Model, out_dir: str) -> DataFrame:
    """Judge the spans of every finished run with ``judge`` (a caller-supplied model) and append their calls to the evaluation log at ``out_dir``.

    A run is finished when its ``agent_run`` span has ended. A judged span belongs to the call that its attributes name,
    else to the call at the same place within its run and tool. A call that is logged already is neither judged nor
    logged again; of several spans of one call the last one counts. Returns the log, one row per call.
    """
    spans = _t(spark, tables_dir, "agent_spans")
    finished = traces.unique_spans(spans, "agent_run").where(F.col("end_time").isNotNull()).select("agentrun_id").distinct()
    named = traces.unique_spans(spans, *traces.SPAN_TOOL).select("span_id", "start_time", F.col("attributes").getItem("call_id").alias("named"))
    placed = traces.ordinal_attach(spans, _t(spark, tables_dir, "tool_calls")).select("span_id", F.col("call_id").alias("placed"))
    links = (named.join(placed, "span_id", "left").select("span_id", "start_time", F.coalesce("named", "placed").alias("id_tool"))
             .where(F.col("id_tool").isNotNull()))
    logged = read_existing(spark, out_dir, EVAL_LOG)
    if logged is not None:
        links = links.join(logged.select("id_tool"), "id_tool", "left_anti")
    judged = inference.judge_classify(spans.join(finished, "agentrun_id", "left_semi").join(links.select("span_id"), "span_id", "left_semi"), judge)
    verdicts = (judged.join(links, "span_id").groupBy("id_tool")
                .agg(F.max_by(F.struct("score", "label"), F.struct("start_time", "span_id")).alias("_v")))
    rows = _call_log(spark, tables_dir).join(verdicts, "id_tool").select(
        *[F.col(f"_v.{c}").alias(c) if c in ("score", "label") else F.col(c) for c in telemetry.LOG_COLUMNS])
    return append_new_keys(spark, rows, out_dir, ["id_tool"], time="timestamp")


def metrics_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.metrics_unpivot(_call_log(spark, tables_dir))


def _metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.metric_summary(_call_log(spark, tables_dir))


def metric_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-scenario summary, written partitioned by users (replacing earlier output) and read back."""
    return summary_export(spark, tables_dir, out_dir)


def summary_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Write the per-scenario summary partitioned by users and return the folder read back.

    ``mode='overwrite'`` replaces everything earlier in the folder; ``'append'`` adds files.
    """
    out_dir = out_dir or run_folder(spark, "metric_summary")
    summary = _metric_summary(spark, tables_dir)
    (summary.write.mode(mode).option("partitionOverwriteMode", "static")
     .partitionBy("users").parquet(out_dir))
    back = spark.read.schema(summary.schema).parquet(out_dir)
    return back.select(*summary.columns)


def cross_scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.cross_scenario_summary(_t(spark, tables_dir, "tool_evaluations"))


def summary_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.summary_pivot(cross_scenario_summary(spark, tables_dir))


def ordered_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.ordered_summary(cross_scenario_summary(spark, tables_dir))


def energy_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.energy_by_load(_metric_summary(spark, tables_dir))


def stats_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.stats_union(_metric_summary(spark, tables_dir), cross_scenario_summary(spark, tables_dir))


def scenario_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.scenario_compare(_t(spark, tables_dir, "tool_evaluations"))


# --- DuckDB statements of the same results -------------------------------------------------

_SPANS = "(SELECT * FROM agent_spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1)"

SPAN_INGEST_SQL = f"""
SELECT span_id, agentrun_id, parent_id, name, span_kind, start_time, end_time, status_code, input, output,
       attributes['call_id'] AS call_id, attributes['tool'] AS tool,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000) AS BIGINT) AS duration_ms, exported_at
FROM {_SPANS}"""

_SELECT = f"""(SELECT span_id, agentrun_id,
         CASE name WHEN 'tool_choice' THEN 'decide_tool' WHEN 'sql_query_gen' THEN 'lookup_sales_data'
                   WHEN 'data_analysis' THEN 'analyzing_data' ELSE 'create_visualization' END AS tool_name,
         start_time, input, output
  FROM {_SPANS}
  WHERE name IN ('tool_choice', 'sql_query_gen', 'data_analysis', 'gen_visualization')
    AND (name <> 'tool_choice' OR output IS NOT NULL))"""

SPAN_SELECT_SQL = f"SELECT * FROM {_SELECT}"

SPAN_ANNOTATE_SQL = f"""
WITH ev AS (SELECT span_id, label, score FROM (SELECT DISTINCT span_id, timestamp, score, label, explanation
                                               FROM tool_evaluations WHERE span_id IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY timestamp DESC, score DESC, label, explanation) = 1)
SELECT s.span_id, s.tool_name, ev.label, ev.score, ev.span_id IS NOT NULL AS annotated
FROM {_SELECT} s LEFT JOIN ev USING (span_id)"""

RUN_COST_REPORT_SQL = """
WITH e AS (SELECT source_file, arg_min(energy_consumed, row_no) AS energy FROM emissions GROUP BY 1),
c AS (SELECT t.*, e.energy FROM tool_calls t LEFT JOIN e ON e.source_file = 'emissions_' || run_id || '_' || call_id || '.csv'),
w AS (SELECT run_id, tool_name, row_number() OVER (PARTITION BY run_id ORDER BY step_no) AS n,
             list_position(['lookup_sales_data', 'analyzing_data', 'create_visualization'], tool_name) AS r
      FROM tool_calls WHERE tool_name <> 'decide_tool'),
v AS (SELECT run_id, list(r ORDER BY n) AS path FROM w GROUP BY 1),
s AS (SELECT test_run, CAST(split_part(MIN(scenario), '_', 1) AS INTEGER) AS users, CAST(split_part(MIN(scenario), '_', 2) AS INTEGER) AS nodes
      FROM request_log GROUP BY 1),
r AS (SELECT run_id, MAX(test_run) AS test_run, COUNT(energy) = COUNT(*) AS measured, SUM(energy) AS energy,
             COALESCE(SUM(energy) FILTER (WHERE tool_name = 'decide_tool'), 0) AS routing,
             MAX(epoch_us(started_at) / 1e6 + execution_time) - MIN(epoch_us(started_at) / 1e6) AS seconds
      FROM c GROUP BY 1)
SELECT users, nodes, COUNT(*) AS runs, COUNT(*) FILTER (WHERE measured) AS measured_runs, AVG(seconds) AS mean_seconds,
       quantile_disc(seconds, 0.95) AS p95_seconds, AVG(energy) FILTER (WHERE measured) AS mean_energy,
       SUM(routing) FILTER (WHERE measured) / SUM(energy) FILTER (WHERE measured) AS routing_share,
       SUM(energy) FILTER (WHERE measured) / NULLIF(COUNT(*) FILTER (WHERE measured AND path IN ([1], [1, 2], [1, 3], [1, 2, 3])), 0) AS energy_per_valid_run
FROM r LEFT JOIN v USING (run_id) LEFT JOIN s USING (test_run) GROUP BY 1, 2"""

ORDINAL_ATTACH_SQL = f"""
WITH s AS (SELECT span_id, agentrun_id, tool_name,
                  row_number() OVER (PARTITION BY agentrun_id, tool_name ORDER BY start_time, span_id) AS pos,
                  COUNT(*) OVER (PARTITION BY agentrun_id, tool_name) AS n FROM {_SELECT}),
c AS (SELECT run_id, tool_name, call_id, row_number() OVER (PARTITION BY run_id, tool_name ORDER BY step_no) AS pos,
             COUNT(*) OVER (PARTITION BY run_id, tool_name) AS n FROM tool_calls)
SELECT s.span_id, s.agentrun_id, s.tool_name, CAST(s.pos AS INTEGER) AS pos,
       CASE WHEN s.n = c.n THEN c.call_id END AS call_id, COALESCE(s.n = c.n, false) AS matched
FROM s LEFT JOIN c ON c.run_id = s.agentrun_id AND c.tool_name = s.tool_name AND c.pos = s.pos"""

_FIRST = """(SELECT * FROM emissions QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no) = 1)"""

EMISSIONS_ENRICH_SQL = f"""
SELECT c.call_id, c.run_id, c.tool_name, e.duration AS execution_time, e.energy_consumed AS total_energy,
       e.cpu_energy, e.gpu_energy, e.ram_energy, e.emissions_rate, e.source_file IS NOT NULL AS matched
FROM tool_calls c LEFT JOIN {_FIRST} e ON e.source_file = 'emissions_' || c.run_id || '_' || c.call_id || '.csv'"""



def _num(x: str) -> str:
    """The value, or NULL for NaN (any NaN bit pattern: neither finite nor infinite)."""
    return f"CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END"


_SAMPLE = f"""(SELECT call_id, {_num('cpu')} AS cpu,
         (COALESCE({_num('gpu1')}, 0) + COALESCE({_num('gpu2')}, 0))
         / NULLIF(({_num('gpu1')} IS NOT NULL)::INT + ({_num('gpu2')} IS NOT NULL)::INT, 0) AS gpu
  FROM call_samples)"""

INVOCATION_UTILIZATION_SQL = f"""
SELECT c.call_id, c.tool_name, COUNT(s.call_id) AS samples, AVG(s.cpu) AS cpu_mean, median(s.cpu) AS cpu_median,
       AVG(s.gpu) AS gpu_mean, median(s.gpu) AS gpu_median
FROM tool_calls c LEFT JOIN {_SAMPLE} s USING (call_id) GROUP BY c.call_id, c.tool_name"""

RUN_TRANSCRIPTS_SQL = """
SELECT run_id, CAST(COUNT(*) AS INTEGER) AS n_calls, list(tool_name ORDER BY step_no) AS tools,
       list(call_id ORDER BY step_no) AS call_ids, list(execution_time ORDER BY step_no) AS execution_times,
       SUM(execution_time) AS total_execution_time
FROM tool_calls GROUP BY run_id"""

TRAJECTORY_AUDIT_SQL = """
WITH t AS (SELECT run_id, step_no, tool_name,
                  CASE tool_name WHEN 'lookup_sales_data' THEN 1 WHEN 'analyzing_data' THEN 2
                                 WHEN 'create_visualization' THEN 3 END AS r
           FROM tool_calls WHERE tool_name <> 'decide_tool'),
w AS (SELECT *, LAG(r) OVER (PARTITION BY run_id ORDER BY step_no) AS prev_r,
             FIRST_VALUE(tool_name) OVER (PARTITION BY run_id ORDER BY step_no) AS first_tool FROM t),
g AS (SELECT run_id, string_agg(tool_name, '>' ORDER BY step_no) AS path, CAST(COUNT(*) AS INTEGER) AS n_tools,
             bool_and(r IS NOT NULL AND (prev_r IS NULL OR r > prev_r)) AND MIN(first_tool) = 'lookup_sales_data'
               AND COUNT(*) FILTER (WHERE r IS NULL) = 0 AS valid
      FROM w GROUP BY run_id)
SELECT r.run_id, COALESCE(g.path, '') AS path, COALESCE(g.n_tools, 0) AS n_tools, COALESCE(g.valid, false) AS valid
FROM (SELECT DISTINCT run_id FROM tool_calls) r LEFT JOIN g USING (run_id)"""

_PATH_RE = "'^loadtests/([0-9]+)_([0-9]+)/run_([0-9]+)/'"

EVAL_LOG_SCAN_SQL = f"""
SELECT tool_name, span_id, timestamp, execution_seconds, score, label, explanation, energy_kwh,
       CASE WHEN regexp_matches(source_path, {_PATH_RE}) THEN CAST(regexp_extract(source_path, {_PATH_RE}, 1) AS INTEGER) END AS users,
       CASE WHEN regexp_matches(source_path, {_PATH_RE}) THEN CAST(regexp_extract(source_path, {_PATH_RE}, 2) AS INTEGER) END AS nodes,
       CASE WHEN regexp_matches(source_path, {_PATH_RE}) THEN CAST(regexp_extract(source_path, {_PATH_RE}, 3) AS BIGINT) END AS test_run
FROM tool_evaluations"""

_TRIM = "regexp_replace({x}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


REPLY_CLEANUP_SQL = f"""
SELECT span_id, name, mode,
       CASE mode WHEN 'sql' THEN {_trim("replace(replace(replace(" + _trim("output") + ", '```sql', ''), '```', ''), '`', '')")}
                 WHEN 'code' THEN {_trim("replace(replace(output, '```python', ''), '```', '')")}
                 ELSE lower({_trim("output")}) END AS cleaned
FROM (SELECT *, CASE name WHEN 'sql_query_gen' THEN 'sql' WHEN 'gen_visualization' THEN 'code'
                          WHEN 'tool_choice' THEN 'label' ELSE 'summary' END AS mode
      FROM {_SPANS} WHERE name IN ('sql_query_gen', 'gen_visualization', 'tool_choice', 'data_analysis'))"""

PROMPT_FANOUT_SQL = """
SELECT prompt_id, CAST(p AS INTEGER) AS pair_no, CAST((p - 1) // 10 + 1 AS INTEGER) AS theme_no,
       CAST((p - 1) % 10 + 1 AS INTEGER) AS variation_no
FROM prompts, range(1, 6) t(p) WHERE prompt IS NOT NULL AND trim(prompt) <> ''"""

_LOG = f"""(SELECT c.tool_name, c.run_id AS id, c.call_id AS id_tool, c.started_at AS timestamp, c.test_run,
         CASE WHEN c.test_run IS NOT NULL THEN sc.users END AS users,
         CASE WHEN c.test_run IS NOT NULL THEN sc.nodes END AS nodes,
         e.duration AS execution_time, e.energy_consumed AS total_energy, e.cpu_energy, e.gpu_energy, e.ram_energy,
         e.emissions_rate,
         CASE WHEN c.tool_name <> 'decide_tool' THEN u.cpu END AS cpu_utilization,
         CASE WHEN c.tool_name <> 'decide_tool' THEN u.gpu END AS gpu_utilization
  FROM tool_calls c
  LEFT JOIN {_FIRST} e ON e.source_file = 'emissions_' || c.run_id || '_' || c.call_id || '.csv'
  LEFT JOIN (SELECT call_id, AVG(cpu) AS cpu, AVG(gpu) AS gpu FROM {_SAMPLE} GROUP BY 1) u USING (call_id)
  LEFT JOIN (SELECT test_run, CAST(split_part(MIN(scenario), '_', 1) AS INTEGER) AS users,
                    CAST(split_part(MIN(scenario), '_', 2) AS INTEGER) AS nodes
             FROM request_log GROUP BY 1) sc ON sc.test_run = c.test_run)"""

CALL_ENERGY_LOG_SQL = f"SELECT * FROM {_LOG}"

EVAL_LOG_APPEND_SQL = f"""
WITH links AS (SELECT span_id, attributes['call_id'] AS id_tool FROM {_SPANS} WHERE attributes['call_id'] IS NOT NULL),
ev AS (SELECT id_tool, label, score FROM (SELECT DISTINCT l.id_tool, e.timestamp, e.score, e.label, e.explanation
                                         FROM tool_evaluations e JOIN links l USING (span_id))
       QUALIFY row_number() OVER (PARTITION BY id_tool ORDER BY timestamp DESC, score DESC, label, explanation) = 1)
SELECT l.tool_name, l.id, l.id_tool, l.timestamp, l.execution_time, ev.score, ev.label, l.total_energy, l.cpu_energy,
       l.gpu_energy, l.ram_energy, l.emissions_rate, l.cpu_utilization, l.gpu_utilization
FROM {_LOG} l LEFT JOIN ev USING (id_tool)"""

_LOG_METRICS = ["execution_time", "total_energy", "cpu_energy", "gpu_energy", "ram_energy", "emissions_rate",
                "cpu_utilization", "gpu_utilization"]

METRICS_UNPIVOT_SQL = f"""
SELECT id_tool, tool_name, users, nodes, metric, value
FROM (UNPIVOT (SELECT id_tool, tool_name, users, nodes, {', '.join(_LOG_METRICS)} FROM {_LOG})
      ON {', '.join(_LOG_METRICS)} INTO NAME metric VALUE value)
WHERE (isfinite(value) OR isinf(value))"""

_SUMMARY_METRICS = ["execution_time", "total_energy", "cpu_energy", "gpu_energy", "ram_energy", "cpu_utilization",
                    "gpu_utilization"]

_SCENARIO = f"""(SELECT tool_name, users, nodes, metric, mean_value,
         GREATEST(CASE WHEN cv IS NULL OR cv > 0.9 THEN mean_value * 0.9 ELSE s END, 0) AS std_value, cv
  FROM (SELECT *, CASE WHEN s IS NOT NULL AND mean_value <> 0 THEN s / mean_value END AS cv
        FROM (SELECT tool_name, users, nodes, metric, AVG(value) AS mean_value, stddev_samp(value) AS s
              FROM (UNPIVOT (SELECT tool_name, users, nodes, {', '.join(_SUMMARY_METRICS)} FROM {_LOG}
                             WHERE test_run IS NOT NULL)
                    ON {', '.join(_SUMMARY_METRICS)} INTO NAME metric VALUE value)
              WHERE (isfinite(value) OR isinf(value)) GROUP BY ALL)))"""

METRIC_SUMMARY_SQL = f"SELECT * FROM {_SCENARIO}"
SUMMARY_EXPORT_SQL = METRIC_SUMMARY_SQL

_JUDGED = f"""(SELECT *, CAST(regexp_extract(source_path, {_PATH_RE}, 1) AS INTEGER) AS users,
         CAST(regexp_extract(source_path, {_PATH_RE}, 2) AS INTEGER) AS nodes
  FROM (SELECT DISTINCT * FROM tool_evaluations) WHERE regexp_matches(source_path, {_PATH_RE}))"""

_OVERALL = f"""(SELECT tool_name, nodes, users, metric, AVG(value) AS mean_value, stddev_samp(value) AS std_value
  FROM (UNPIVOT (SELECT tool_name, nodes, users, execution_seconds, energy_kwh FROM {_JUDGED})
        ON execution_seconds, energy_kwh INTO NAME metric VALUE value)
  WHERE (isfinite(value) OR isinf(value)) GROUP BY ALL)"""

CROSS_SCENARIO_SUMMARY_SQL = f"SELECT * FROM {_OVERALL}"

SUMMARY_PIVOT_SQL = f"""
SELECT tool_name, users, nodes,
       MAX(mean_value) FILTER (WHERE metric = 'execution_seconds') AS mean_execution_seconds,
       MAX(std_value) FILTER (WHERE metric = 'execution_seconds') AS std_execution_seconds,
       MAX(mean_value) FILTER (WHERE metric = 'energy_kwh') AS mean_energy_kwh,
       MAX(std_value) FILTER (WHERE metric = 'energy_kwh') AS std_energy_kwh
FROM {_OVERALL} GROUP BY ALL"""

ORDERED_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY tool_pos, metric_pos, metric, users, nodes) AS row_no, tool_name, tool_pos, metric,
       metric_pos, users, nodes, mean_value, std_value
FROM (SELECT *, CAST(list_position(['decide_tool', 'lookup_sales_data', 'analyzing_data', 'create_visualization'],
                                   tool_name) AS INTEGER) AS tool_pos,
             CAST(COALESCE(list_position(['execution_seconds', 'energy_kwh'], metric), 3) AS INTEGER) AS metric_pos
      FROM {_OVERALL}
      WHERE tool_name IN ('decide_tool', 'lookup_sales_data', 'analyzing_data', 'create_visualization'))"""

ENERGY_BY_LOAD_SQL = f"""
SELECT metric, tool_name, nodes, users, mean_value,
       CAST(row_number() OVER (PARTITION BY metric, tool_name, nodes ORDER BY users) AS INTEGER) AS pos
FROM {_SCENARIO} WHERE metric IN ('total_energy', 'cpu_energy', 'gpu_energy', 'ram_energy')"""

STATS_UNION_SQL = f"""
SELECT 'scenario' AS source, tool_name, users, nodes, metric, mean_value, std_value, cv FROM {_SCENARIO}
UNION ALL
SELECT 'overall', tool_name, users, nodes, metric, mean_value, std_value, NULL FROM {_OVERALL}"""

SCENARIO_COMPARE_SQL = f"""
SELECT group_name, metric, mean_value,
       GREATEST(CASE WHEN cv IS NULL OR cv > 0.9 THEN mean_value * 0.9 ELSE s END, 0) AS std_value, cv
FROM (SELECT *, CASE WHEN s IS NOT NULL AND mean_value <> 0 THEN s / mean_value END AS cv
      FROM (SELECT group_name, metric, AVG(value) AS mean_value, stddev_samp(value) AS s
            FROM (UNPIVOT (SELECT tool_name || ' (fanout ' || nodes || ')' AS group_name, execution_seconds, energy_kwh
                           FROM {_JUDGED})
                  ON execution_seconds, energy_kwh INTO NAME metric VALUE value)
            WHERE (isfinite(value) OR isinf(value)) GROUP BY ALL))"""

# Judge rails per tool, the positive rail first, for the statements below.
_RAILS = [("decide_tool", "correct", "incorrect"), ("lookup_sales_data", "correct", "incorrect"),
          ("analyzing_data", "clear", "unclear"), ("create_visualization", "runnable", "not_runnable")]
_NW = "[^\\\\p{L}\\\\p{N}_]"


def _word(w: str) -> str:
    return f"regexp_matches(explanation, '(?i)(^|{_NW}){w}({_NW}|$)')"


def _rail_case(tool: str, pos: str, neg: str) -> str:
    alts = "|".join(sorted((pos, neg), key=len, reverse=True))
    found = f"regexp_extract_all(explanation, '(?im)^[ \\\\t\\\\f\\\\x0B\\\\r]*label:[ \\\\t\\\\f\\\\x0B\\\\r]*({alts})[ \\\\t\\\\f\\\\x0B\\\\r]*$', 1)"
    return (f"WHEN tool_name = '{tool}' THEN CASE WHEN len({found}) > 0 THEN lower({found}[-1]) "
            f"WHEN {_word(pos)} AND NOT {_word(neg)} THEN '{pos}' "
            f"WHEN {_word(neg)} AND NOT {_word(pos)} THEN '{neg}' END")


_PARSED = f"""(SELECT tool_name, span_id, timestamp, explanation, label,
         COALESCE(CASE {' '.join(_rail_case(*r) for r in _RAILS)} END, 'NOT_PARSABLE') AS parsed_label
  FROM (SELECT DISTINCT * FROM tool_evaluations))"""

JUDGE_LABEL_PARSE_SQL = f"""
SELECT *, CAST(CASE {' '.join(f"WHEN tool_name = '{t}' AND parsed_label = '{p}' THEN 1" for t, p, _ in _RAILS)}
               ELSE 0 END AS INTEGER) AS parsed_score
FROM {_PARSED}"""

JUDGE_LABEL_AGREEMENT_SQL = f"""
SELECT tool_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE label = parsed_label) AS agree,
       COUNT(*) FILTER (WHERE label = 'NOT_PARSABLE') AS logged_unparsable,
       COUNT(*) FILTER (WHERE parsed_label = 'NOT_PARSABLE') AS parsed_unparsable,
       COUNT(*) FILTER (WHERE label = parsed_label) / COUNT(*) AS agree_rate
FROM {_PARSED} GROUP BY tool_name"""

_ENERGY = "e AS (SELECT source_file, arg_min(energy_consumed, row_no) AS energy FROM emissions GROUP BY 1)"

FANOUT_PAYOFF_SQL = f"""
WITH {_ENERGY},
f AS (SELECT agentrun_id, MAX(TRY_CAST(attributes['fanout'] AS INTEGER)) AS fanout FROM agent_spans WHERE name = 'agent_run' GROUP BY 1),
c AS (SELECT tool_name, fanout, COUNT(*) AS calls, AVG(execution_time) AS mean_seconds, AVG(energy) AS mean_energy
      FROM tool_calls LEFT JOIN f ON agentrun_id = run_id LEFT JOIN e ON source_file = 'emissions_' || run_id || '_' || call_id || '.csv' GROUP BY 1, 2),
p AS (SELECT * FROM {_PARSED} WHERE span_id IS NOT NULL),
l AS (SELECT t.span_id, t.explanation FROM (SELECT DISTINCT span_id, timestamp, score, label, explanation FROM tool_evaluations WHERE span_id IS NOT NULL) t
      QUALIFY row_number() OVER (PARTITION BY span_id ORDER BY timestamp DESC, score DESC, label, explanation) = 1),
j AS (SELECT DISTINCT s.span_id, s.agentrun_id, s.tool_name, p.parsed_label FROM {_SELECT} s JOIN l USING (span_id)
      JOIN p ON p.span_id = s.span_id AND p.explanation = l.explanation AND p.tool_name = s.tool_name WHERE p.parsed_label <> 'NOT_PARSABLE'),
q AS (SELECT tool_name, fanout, COUNT(*) AS judged, COUNT(*) FILTER (WHERE parsed_label IN ('correct', 'clear', 'runnable')) AS positive
      FROM j LEFT JOIN f USING (agentrun_id) GROUP BY 1, 2)
SELECT c.*, COALESCE(judged, 0) AS judged, COALESCE(positive, 0) AS positive, positive / NULLIF(judged, 0) AS positive_share,
       mean_energy / NULLIF(positive / NULLIF(judged, 0), 0) AS energy_per_positive
FROM c LEFT JOIN q ON q.tool_name = c.tool_name AND q.fanout IS NOT DISTINCT FROM c.fanout"""

REPEATED_QUESTIONS_SQL = f"""
WITH {_ENERGY},
r AS (SELECT agentrun_id, start_time, end_time, trim(regexp_replace(lower(input), '\\s+', ' ', 'g')) AS question FROM agent_spans WHERE name = 'agent_run'
      QUALIFY row_number() OVER (PARTITION BY agentrun_id ORDER BY start_time, span_id) = 1),
a AS (SELECT *, EXISTS (SELECT 1 FROM r AS o WHERE o.question = r.question AND o.agentrun_id <> r.agentrun_id AND o.end_time < r.start_time) AS avoidable
      FROM r WHERE question <> ''),
c AS (SELECT run_id, SUM(execution_time) AS seconds, SUM(energy) AS energy
      FROM tool_calls LEFT JOIN e ON source_file = 'emissions_' || run_id || '_' || call_id || '.csv' GROUP BY 1)
SELECT question, COUNT(*) AS runs, COUNT(*) FILTER (WHERE avoidable) AS avoidable_runs,
       COALESCE(SUM(seconds) FILTER (WHERE avoidable), 0) AS avoidable_seconds, COALESCE(SUM(energy) FILTER (WHERE avoidable), 0) AS avoidable_energy
FROM a LEFT JOIN c ON run_id = agentrun_id GROUP BY 1"""
