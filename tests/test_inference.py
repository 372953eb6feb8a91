"""Model-backed jobs with stand-in models made up for the test: prompts, replies, judging and fusing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tillscope.operators import inference
from tillscope.sources.schemas import AGENT_SPANS, PROMPTS, TABLES
from tillscope.streaming import jobs as streams

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_batch_generate_fills_template_and_reports_errors(spark):
    def model(prompt):  # stand-in model: echoes, and fails on one made-up word
        if "boom" in prompt:
            raise ValueError("model down")
        return prompt.upper()

    prompts = spark.createDataFrame([(1, "revenue by store"), (2, "boom"), (3, None)], PROMPTS)
    out = {r.prompt_id: r for r in inference.batch_generate(prompts, "Q: %s", ["prompt"], model).collect()}
    assert out[1].request == "Q: revenue by store" and out[1].reply == "Q: REVENUE BY STORE" and out[1].error is None
    assert out[2].reply is None and out[2].error.startswith("ValueError")
    assert out[3].request == "Q: " and out[3].duration_s >= 0


def test_batch_generate_uses_a_batch_call_when_offered(spark):
    class Batched:  # stand-in model with a batch call
        def __call__(self, prompt):
            raise AssertionError("single calls are not expected")

        def generate_batch(self, prompts):
            return [f"{len(p)}" for p in prompts]

    prompts = spark.createDataFrame([(1, "ab"), (2, "abcd")], PROMPTS)
    got = sorted(r.reply for r in inference.batch_generate(prompts, "%s", ["prompt"], Batched()).collect())
    assert got == ["2", "4"]


def _span(sid, run, name, inp, out, start=0):
    return (sid, run, None, name, "LLM", T + dt.timedelta(seconds=start), T, "OK", inp, out, None, T)


def test_judge_classify_and_fuse(spark):
    rows = [_span("s1", "r1", "sql_query_gen", "q", "SELECT 1 FROM retail_sales"),
            _span("s2", "r1", "sql_query_gen", "q", "DROP TABLE x"),
            _span("s3", "r1", "data_analysis", "d", "  Revenue Rose  ", 1),
            _span("s4", "r1", "data_analysis", "d", "Stores differ", 2),
            _span("s5", "r1", "tool_choice", "p", None)]
    spans = spark.createDataFrame(rows, AGENT_SPANS)

    def judge(prompt):  # stand-in judge: likes SELECT statements and clear analyses
        if "Tool: lookup_sales_data" in prompt:
            return "label: correct" if "SELECT" in prompt else "It is incorrect.\nlabel: incorrect"
        return "clear or unclear, hard to say"

    got = {r.span_id: (r.label, r.score) for r in inference.judge_classify(spans, judge).collect()}
    assert got == {"s1": ("correct", 1), "s2": ("incorrect", 0), "s3": ("NOT_PARSABLE", 0),
                   "s4": ("NOT_PARSABLE", 0)}

    def fuser(prompt):  # stand-in model: returns the merged text as it came
        return "  " + prompt.split("\n", 1)[1] + "\n"

    fused = inference.fuse_analyses(spans, fuser).first()
    assert fused.analyses == 2 and fused.summary == "revenue rose  \n---\nstores differ"


def test_stream_eval_log_judges_once_per_call(spark, scratch):
    import os
    import shutil

    from conftest import tables_dir

    from tillscope.streaming import jobs as streams

    src = os.path.join(scratch, "tables")
    os.makedirs(src)
    for name in ("agent_spans", "tool_calls", "emissions", "call_samples", "request_log"):
        shutil.copy(os.path.join(tables_dir("sf0.01"), f"{name}.parquet"), src)

    def judge(prompt):  # stand-in judge made up for the test
        return "label: correct" if "SELECT" in prompt else "label: incorrect"

    # Runs end when others are exported much later: one more span, made up for the test, lets all others end.
    spans = os.path.join(src, "agent_spans.parquet")
    exports = spark.read.parquet(spans)
    last = exports.orderBy(F.desc("exported_at")).limit(1).withColumns({"exported_at": F.col("exported_at") + F.expr("INTERVAL 2 DAYS"), "agentrun_id": F.lit("open"), "span_id": F.lit("open")})
    exports.union(last).write.parquet(os.path.join(src, "exports"))
    os.remove(spans)
    os.rename(os.path.join(src, "exports"), spans)

    folder = os.path.join(scratch, "run")
    log = streams.stream_eval_log(spark, src, folder, judge)
    rows = log.collect()
    ids = [r.id_tool for r in rows]
    assert rows and len(ids) == len(set(ids)) and log.columns[:3] == ["tool_name", "id", "id_tool"]
    assert {r.label for r in rows} <= {"correct", "incorrect", "clear", "unclear", "runnable", "not_runnable",
                                       "NOT_PARSABLE"}
    assert streams.stream_eval_log(spark, src, folder, judge).count() == len(rows)

    # Calls that are stored only after their spans were judged still get their verdicts.
    late, calls = os.path.join(scratch, "late"), os.path.join(src, "tool_calls.parquet")
    held = spark.read.parquet(calls).limit(0).toPandas()
    os.rename(calls, os.path.join(src, "held.parquet"))
    held.to_parquet(calls)
    assert streams.stream_eval_log(spark, src, late, judge).count() == 0
    os.replace(os.path.join(src, "held.parquet"), calls)
    assert streams.stream_eval_log(spark, src, late, judge).count() == len(rows)


def test_runs_are_judged_when_they_are_quiet(spark, scratch):
    # Made up for the test: run a is exported in two parts, one of its spans a day late; run b stays open at first.
    start = dt.datetime(2026, 1, 1, 10)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)

    def span(run, call, minute, output="SELECT 1"):
        return (f"s{call}", run, None, "sql_query_gen", "LLM", start, start, "OK", "question", output, {"call_id": call}, at(minute))

    source = os.path.join(scratch, "agent_spans.parquet")
    for name, schema, rows in (("tool_calls", TABLES["tool_calls"], [(c, c[0], None, 1, "lookup_sales_data", start, 1.0) for c in ("a1", "a2", "a3", "a4", "b1", "c1")]),
                               ("emissions", TABLES["emissions"], []), ("call_samples", TABLES["call_samples"], []), ("request_log", TABLES["request_log"], [])):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))

    def arrive(*rows):
        spark.createDataFrame(rows, TABLES["agent_spans"]).coalesce(1).write.mode("append").parquet(source)
        log = streams.stream_eval_log(spark, scratch, os.path.join(scratch, "run"), lambda prompt: "label: correct", quiet="30 minutes")
        return sorted(r.id_tool for r in log.collect()) if log is not None else []

    assert arrive(span("a", "a1", 0), span("a", "a2", 20, output=" ")) == []
    assert arrive(span("a", "a3", 45), span("b", "b1", 60)) == []  # a is not quiet yet
    assert arrive(span("b", "b1", 76)) == ["a1", "a3"]  # the empty reply is skipped
    assert arrive(span("a", "a4", 1500)) == ["a1", "a3", "b1"]
    assert arrive(span("c", "c1", 3000)) == ["a1", "a3", "a4", "b1"]
    assert arrive(span("a", "a4", 6000)) == ["a1", "a3", "a4", "b1", "c1"]  # exported again


def test_questions_answered_end_to_end(spark):
    from decimal import Decimal

    from tillscope.plans import answers
    from tillscope.sources.schemas import RETAIL_SALES

    t = dt.datetime(2025, 3, 1, 9)
    sales = spark.createDataFrame([
        (1, 1, t, 1, "SK000001", "BEV", None, 2, Decimal("1.00"), Decimal("0.00"), Decimal("2.00"), False, t),
        (2, 2, t, 2, "SK000002", "SNK", None, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), False, t)],
        RETAIL_SALES)
    prompts = spark.createDataFrame([(1, "Units by store?"), (2, "   "), (3, None)], PROMPTS)

    def model(prompt):  # stand-in model made up for the test, one reply kind per stage
        if prompt.startswith("Write one SQL"):
            odd = any(f"variation {v}." in prompt for v in (1, 3, 5))
            return ("```sql\nSELECT store_number, SUM(qty) AS units FROM retail_sales GROUP BY store_number;\n```"
                    if odd else "SELECT store_number, COUNT(*) AS lines FROM retail_sales GROUP BY store_number")
        if prompt.startswith("Analyze"):
            return "Store 1 sells more."
        if prompt.startswith("Merge"):
            return "  Store 1 Leads  "
        return "chart_type: bar\nx_axis: store_number\ny_axis: units\ntitle: Units by store"

    out = answers.answer_questions(spark, prompts, sales, model, fanout=3).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.prompt_id, r.candidates, r.ok_candidates, r.merged_rows) == (1, 3, 3, 2)
    assert r.context.splitlines()[0] == "store_number,units,lines"
    assert r.summary == "store 1 leads"
    assert (r.chart_type, r.x_axis, r.y_axis, r.title, r.fallback) == ("bar", "store_number", "units",
                                                                      "Units by store", False)
