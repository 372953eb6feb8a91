"""Trace-evaluation jobs against DuckDB statements, and rule-based jobs against plain Python versions."""

import ast
import datetime as dt
import difflib
import re

import pytest
from conftest import tables_dir
from frames import assert_same_rows, duck

from tillscope.operators import routing, telemetry, traces
from tillscope.plans import traces as jobs
from tillscope.sources.schemas import AGENT_SPANS, TABLES, TOOL_EVALUATIONS

CASES = [
    ("span_ingest", ["span_id"]),
    ("span_select", ["span_id"]),
    ("span_annotate", ["span_id"]),
    ("ordinal_attach", ["span_id"]),
    ("emissions_enrich", ["call_id"]),
    ("invocation_utilization", ["call_id"]),
    ("run_transcripts", ["run_id"]),
    ("trajectory_audit", ["run_id"]),
    ("run_cost_report", ["users", "nodes"]),
    ("fanout_payoff", ["tool_name", "fanout"]),
    ("repeated_questions", ["question"]),
    ("eval_log_scan", None),
    ("judge_label_parse", None),
    ("judge_label_agreement", ["tool_name"]),
    ("reply_cleanup", ["span_id"]),
    ("prompt_fanout", ["prompt_id", "pair_no"]),
    ("call_energy_log", ["id_tool"]),
    ("eval_log_append", ["id_tool"]),
    ("metrics_unpivot", ["id_tool", "metric"]),
    ("metric_summary", ["users", "nodes", "tool_name", "metric"]),
    ("summary_export", ["users", "nodes", "tool_name", "metric"]),
    ("cross_scenario_summary", ["tool_name", "nodes", "users", "metric"]),
    ("summary_pivot", ["tool_name", "users", "nodes"]),
    ("ordered_summary", ["row_no"]),
    ("energy_by_load", ["metric", "tool_name", "nodes", "users"]),
    ("stats_union", None),
    ("scenario_compare", ["group_name", "metric"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, name, key, scale):
    d = tables_dir(scale)
    got = getattr(jobs, name)(spark, d)
    want = duck(getattr(jobs, f"{name.upper()}_SQL"), d)
    assert_same_rows(got, want, key)


def test_appends_are_idempotent(spark, scratch):
    d = tables_dir("odd")
    first = jobs.eval_log_append(spark, d, scratch + "/log").count()
    again = jobs.eval_log_append(spark, d, scratch + "/log")
    assert again.count() == first == again.select("id_tool").distinct().count()
    spans = jobs.span_ingest(spark, d, scratch + "/spans").count()
    assert jobs.span_ingest(spark, d, scratch + "/spans").count() == spans


def test_a_run_with_an_unmeasured_call_stays_out_of_energy(spark):
    # Made up for the test: run a has readings for both calls, run b for one of two.
    at = dt.datetime(2026, 1, 1, 10)
    calls = spark.createDataFrame([("a1", "a", None, 1, "decide_tool", at, 1.0), ("a2", "a", None, 2, "lookup_sales_data", at + dt.timedelta(seconds=1), 3.0),
                                   ("b1", "b", None, 1, "decide_tool", at, 1.0), ("b2", "b", None, 2, "lookup_sales_data", at, 10.0)], TABLES["tool_calls"])
    reading = lambda run, call, energy: (f"emissions_{run}_{call}.csv", 1, at, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, energy)
    emissions = spark.createDataFrame([reading("a", "a1", 1.0), reading("a", "a2", 3.0), reading("b", "b2", 100.0)], TABLES["emissions"])
    found = telemetry.run_cost_report(calls, emissions, spark.createDataFrame([], TABLES["request_log"])).collect()
    assert [tuple(r) for r in found] == [(None, None, 2, 1, 7.0, 10.0, 4.0, 0.25, 4.0)]


def test_judge_reliability(spark):
    # Made up for the test: six verdicts on SQL, one tool without any verdict, one with equal verdicts only.
    sql = [("correct", True)] * 3 + [("correct", False), ("incorrect", False), ("incorrect", True), ("NOT_PARSABLE", True)]
    rows = [("lookup_sales_data", *r) for r in sql] + [("create_visualization", "NOT_PARSABLE", False), ("analyzing_data", "clear", True)]
    judged = spark.createDataFrame([(str(i), tool, verdict) for i, (tool, verdict, _) in enumerate(rows)] + [("x", "decide_tool", "correct")],
                                   "span_id string, tool_name string, verdict string")
    passed = spark.createDataFrame([(str(i), p) for i, (_, _, p) in enumerate(rows)], "span_id string, passed boolean")
    found = {r.tool_name: tuple(r)[1:] for r in traces.judge_reliability(judged, passed).collect()}
    chance = (4 * 4 + 2 * 2) / 36
    assert found == {"lookup_sales_data": (7, 1, 3, 1, 1, 1, pytest.approx(4 / 6), pytest.approx((4 / 6 - chance) / (1 - chance))),
                     "create_visualization": (1, 1, 0, 0, 0, 0, None, None), "analyzing_data": (1, 0, 1, 0, 0, 0, 1.0, None)}


def test_trace_evaluation_logs_each_call_once(spark, scratch):
    d = tables_dir("sf0.01")
    judge = lambda prompt: "label: correct" if "SELECT" in prompt else "label: unclear"  # a stand-in for a model
    log = jobs.trace_evaluation(spark, d, judge, scratch + "/log")
    rows = log.collect()
    assert rows and log.columns == telemetry.LOG_COLUMNS and len({r.id_tool for r in rows}) == len(rows)
    ended = {r.agentrun_id for r in spark.read.parquet(d + "/agent_spans.parquet").where("name = 'agent_run' AND end_time IS NOT NULL").collect()}
    assert {r.id for r in rows} <= ended and {r.label for r in rows} == {"correct", "unclear", "NOT_PARSABLE"}

    def asked_again(prompt):
        raise AssertionError("a logged call is judged again")

    assert sorted(jobs.trace_evaluation(spark, d, asked_again, scratch + "/log").collect()) == sorted(rows)


def test_summary_with_labels_and_another_cap(spark):
    log = spark.createDataFrame([("t", 1, 3, 3, v) for v in (1.0, 1.0, 10.0)], "tool_name string, test_run long, users int, nodes int, total_energy double")
    found = {cap: telemetry.metric_summary(log, ["total_energy"], {"total_energy": "Total"}, cap).first() for cap in (0.5, 2.0)}
    assert found[0.5].metric == "Total" and found[0.5].std_value == 2.0 and found[2.0].std_value == pytest.approx(27 ** 0.5)


def test_summary_export_overwrite_and_append(spark, scratch):
    d = tables_dir("sf0.01")
    once = jobs.summary_export(spark, d, scratch + "/s").count()
    assert jobs.summary_export(spark, d, scratch + "/s").count() == once
    assert jobs.summary_export(spark, d, scratch + "/s", mode="append").count() == 2 * once


# --- plain Python statements of the rule-based jobs ------------------------------------------

def _parse_label(tool, text):
    rails = traces.RAILS.get(tool)
    if rails is None or text is None:
        return traces.NOT_PARSABLE
    pos, neg = rails
    found = None
    for line in re.split(r"\r\n|\r|\n", text):
        t = line.strip(" \t\f\v\r").lower()
        if t.startswith("label:"):
            v = t[len("label:"):].strip(" \t\f\v\r")
            if v in (pos, neg):
                found = v
    if found:
        return found
    words = set(re.findall(r"[^\W]+", text.lower()))
    has_pos, has_neg = pos in words, neg in words
    if has_pos != has_neg:
        return pos if has_pos else neg
    return traces.NOT_PARSABLE


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_judge_label_parse_matches_python(spark, scale):
    d = tables_dir(scale)
    raw = duck("SELECT DISTINCT * FROM tool_evaluations", d)
    def key(row):
        return tuple("" if v is None else v for v in row)

    want = sorted(((r.tool_name, r.explanation, _parse_label(r.tool_name, r.explanation)) for r in raw.itertuples()),
                  key=key)
    got = sorted(((r.tool_name, r.explanation, r.parsed_label) for r in jobs.judge_label_parse(spark, d).collect()),
                 key=key)
    assert [g[2] for g in got] == [w[2] for w in want]


def test_judge_label_rules_on_made_up_replies(spark):
    # Replies made up for the test.
    t = dt.datetime(2026, 1, 1)
    rows = [("decide_tool", None, t, 1.0, 0, "NOT_PARSABLE", text, None, "adhoc/x.csv") for text in [
        "The choice is incorrect.", "Label: correct\nmore\n  LABEL:  incorrect  ", "correct or incorrect",
        "correctness is fine", None, "label: correct\r\n"]]
    rows.append(("create_visualization", None, t, 1.0, 0, "x", "It is not_runnable here.", None, "adhoc/x.csv"))
    got = [r.parsed_label for r in traces.judge_label_parse(spark.createDataFrame(rows, TOOL_EVALUATIONS))
           .orderBy("explanation").collect()]
    want = sorted([(r[6], _parse_label(r[0], r[6])) for r in rows], key=lambda x: (x[0] is not None, x[0] or ""))
    assert got == [w[1] for w in want]
    assert "incorrect" in got and got.count("NOT_PARSABLE") == 3


def _resolve(text):
    words = routing.ROUTES
    if text in words:
        return text, True
    best = max(words, key=lambda w: (difflib.SequenceMatcher(None, w, text, autojunk=False).ratio(),
                                     -words.index(w)))
    ratio = difflib.SequenceMatcher(None, best, text, autojunk=False).ratio()
    return (best if ratio >= routing.MIN_RATIO else None), False


def test_tool_choice_resolve_matches_python(spark):
    d = tables_dir("odd")
    raw = duck("SELECT DISTINCT span_id, output FROM agent_spans WHERE name = 'tool_choice' AND output IS NOT NULL", d)
    want = {}
    for r in raw.itertuples():
        word, exact = _resolve(r.output.strip(" \t\r\n").lower())
        want[r.span_id] = (word or routing.DEFAULT_ROUTE, exact)
    got = {r.span_id: (r.resolved, r.exact) for r in jobs.tool_choice_resolve(spark, d).collect()}
    assert got == want


def test_route_replay_matches_python(spark):
    d = tables_dir("sf0.01")
    raw = duck("""SELECT * FROM (SELECT DISTINCT span_id, agentrun_id, start_time, output FROM agent_spans
                  WHERE name = 'tool_choice') ORDER BY agentrun_id, start_time, span_id""", d)
    want = []
    for run, group in raw.groupby("agentrun_id", sort=True):
        taken = []
        for step, r in enumerate(group.itertuples(), start=1):
            choice = None if r.output is None else _resolve(r.output.strip(" \t\r\n").lower())[0]
            effective = "end" if choice in (None, "end") or choice in taken else choice
            taken.append(effective)
            want.append((run, step, r.span_id, choice, effective))
            if effective == "end":
                break
    got = sorted(tuple(r) for r in jobs.route_replay(spark, d).collect())
    assert got == sorted(want)


def _parsable(text):
    if text is None:
        return False
    code = text.replace("```python", "").replace("```", "").strip()
    if not code:
        return False
    try:
        ast.parse(code)
    except SyntaxError:
        return False
    return True


def test_code_check_matches_python(spark):
    d = tables_dir("sf0.01")
    raw = duck("SELECT DISTINCT span_id, output FROM agent_spans WHERE name = 'gen_visualization'", d)
    want = {r.span_id: ("parsable" if _parsable(r.output) else "not_parsable") for r in raw.itertuples()}
    got = {r.span_id: r.label for r in jobs.code_check(spark, d).collect()}
    assert got == want and set(got.values()) == {"parsable", "not_parsable"}


def _chart(output, goal):
    if output is None:
        return (None, None, None, None, None)
    cfg = {}
    for line in re.split(r"\r\n|\r|\n", output):
        if ":" in line:
            k, v = line.split(":", 1)
            cfg[k.strip(" \t\r\n").lower()] = v.strip(" \t\r\n")
    keys = ["chart_type", "x_axis", "y_axis", "title"]
    if all(k in cfg for k in keys):
        return tuple(cfg[k] for k in keys) + (False,)
    return ("line", "date", "value", goal, True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_config_matches_python(spark, scale):
    d = tables_dir(scale)
    spans = duck("SELECT DISTINCT span_id, agentrun_id, name, input, output FROM agent_spans", d)
    goals = {r.agentrun_id: r.input for r in spans[spans.name == "agent_run"].itertuples()}
    want = {r.span_id: _chart(r.output, goals.get(r.agentrun_id)) for r in spans[spans.name == "chart_config"].itertuples()}
    got = {r.span_id: (r.chart_type, r.x_axis, r.y_axis, r.title, r.fallback)
           for r in jobs.chart_config_extract(spark, d).collect()}
    assert got == want


def test_chart_config_later_duplicates_win(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # A made-up chart reply with a repeated key and a colon inside the title.
    reply = "Chart_Type: bar\nx_axis: store\ny_axis: revenue\nchart_type : pie\nnoise line\ntitle: Q1: stores"
    rows = [("s1", "r1", None, "agent_run", "CHAIN", t, t, "OK", "the question", None, None, t),
            ("s2", "r1", "s1", "chart_config", "LLM", t, t, "OK", "", reply, None, t)]
    out = traces.chart_config_extract(spark.createDataFrame(rows, AGENT_SPANS)).first()
    assert (out.chart_type, out.x_axis, out.y_axis, out.title, out.fallback) == ("pie", "store", "revenue",
                                                                                 "Q1: stores", False)


def test_span_names_are_filtered_at_the_scan(spark, capsys):
    spans = spark.read.parquet(f"{tables_dir()}/agent_spans.parquet")
    for job in (traces.span_select, traces.reply_cleanup, routing.tool_choice_resolve):
        job(spans).explain("formatted")
        pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
        assert "name" in pushed
