"""Assistant traces: span cleanup, the spans judges evaluate, judge labels and tool trajectories.

Spans are exported at least once, so every job starts from one row per ``span_id``. Runs are
small groups (tens of calls), so per-run lists and windows stay small; the judge log's NULL
``span_id`` rows are filtered out before any grouping on that key, so they never form a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import LOADTEST_PATH_PATTERN, col, trim_ws

# Span name of each tool step that a judge evaluates, and the tool it stands for.
SPAN_TOOL = {
    "tool_choice": "decide_tool",
    "sql_query_gen": "lookup_sales_data",
    "data_analysis": "analyzing_data",
    "gen_visualization": "create_visualization",
}

# Judge rails per tool, the positive rail first.
RAILS = {
    "decide_tool": ("correct", "incorrect"),
    "lookup_sales_data": ("correct", "incorrect"),
    "analyzing_data": ("clear", "unclear"),
    "create_visualization": ("runnable", "not_runnable"),
}
NOT_PARSABLE = "NOT_PARSABLE"

# Intended order of the working tools in a run; decide_tool routes between them.
TOOL_RANK = {"lookup_sales_data": 1, "analyzing_data": 2, "create_visualization": 3}
ROUTER = "decide_tool"

# Letters, digits and underscore make up a word.
_WORD = r"[\p{L}\p{N}_]"
_HSPACE = r"[ \t\f\x0B\r]*"


def unique_spans(spans: DataFrame, *names: str) -> DataFrame:
    """One row per ``span_id``, of the spans with one of ``names`` if any are given.

    Rows sharing an id are identical re-exports, so the names are filtered first: the filter reaches
    the scan and other spans' prompts and replies are never shuffled.
    """
    return (spans.where(F.col("name").isin(*names)) if names else spans).dropDuplicates(["span_id"])


def span_ingest(spans: DataFrame) -> DataFrame:
    """Clean span rows: ``call_id`` and ``tool`` lifted from attributes, duration in whole ms."""
    attr = F.col("attributes")
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    duration = F.when(F.col("end_time").isNotNull(), (micros / 1000).cast("long"))
    return unique_spans(spans).select(
        "span_id", "agentrun_id", "parent_id", "name", "span_kind", "start_time", "end_time", "status_code",
        "input", "output", attr.getItem("call_id").alias("call_id"), attr.getItem("tool").alias("tool"),
        duration.alias("duration_ms"), "exported_at")


def span_tool(name) -> Column:
    expr = None
    for span_name, tool in SPAN_TOOL.items():
        expr = (F.when(col(name) == span_name, F.lit(tool)) if expr is None
                else expr.when(col(name) == span_name, F.lit(tool)))
    return expr


def span_select(spans: DataFrame) -> DataFrame:
    """Spans the judges evaluate, with their tool; routing spans without a reply are left out."""
    rows = unique_spans(spans, *SPAN_TOOL)
    rows = rows.where((F.col("name") != "tool_choice") | F.col("output").isNotNull())
    return rows.select("span_id", "agentrun_id", span_tool("name").alias("tool_name"), "start_time", "input", "output")


def latest_evaluation(evals: DataFrame, key: str = "span_id") -> DataFrame:
    """Per ``key``: label, score and explanation of the latest judge row (then higher score, smaller label, explanation)."""
    rows = evals.where(F.col(key).isNotNull()).select(key, "timestamp", "score", "label", "explanation").distinct()
    w = Window.partitionBy(key).orderBy(F.col("timestamp").desc_nulls_last(), F.col("score").desc_nulls_last(),
                                        F.col("label").asc_nulls_last(), F.col("explanation").asc_nulls_last())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(key, "label", "score", "explanation")


def span_annotate(spans: DataFrame, evals: DataFrame) -> DataFrame:
    """Each evaluated span with the logged judge label and score, if any."""
    selected = span_select(spans).select("span_id", "tool_name")
    ev = latest_evaluation(evals).withColumn("annotated", F.lit(True))
    return (selected.join(ev, "span_id", "left")
            .select("span_id", "tool_name", "label", "score",
                    F.coalesce(F.col("annotated"), F.lit(False)).alias("annotated")))


def ordinal_attach(spans: DataFrame, calls: DataFrame) -> DataFrame:
    """Pair the i-th evaluated span of a run and tool with its i-th call, where the counts agree."""
    s = span_select(spans).select("span_id", "agentrun_id", "tool_name", "start_time")
    ws = Window.partitionBy("agentrun_id", "tool_name").orderBy("start_time", "span_id")
    s = (s.withColumn("pos", F.row_number().over(ws))
         .withColumn("_spans", F.count(F.lit(1)).over(Window.partitionBy("agentrun_id", "tool_name"))))
    wc = Window.partitionBy("agentrun_id", "tool_name").orderBy("step_no", "call_id")
    c = (calls.select(F.col("run_id").alias("agentrun_id"), "tool_name", "call_id", "step_no")
         .withColumn("pos", F.row_number().over(wc))
         .withColumn("_calls", F.count(F.lit(1)).over(Window.partitionBy("agentrun_id", "tool_name")))
         .drop("step_no"))
    joined = s.join(c, ["agentrun_id", "tool_name", "pos"], "left")
    matched = F.coalesce(F.col("_spans") == F.col("_calls"), F.lit(False))
    return joined.select("span_id", "agentrun_id", "tool_name", F.col("pos").cast("int").alias("pos"),
                         F.when(matched, F.col("call_id")).alias("call_id"), matched.alias("matched"))


def _rail_pattern(*alternatives: str) -> str:
    return "(" + "|".join(sorted(alternatives, key=len, reverse=True)) + ")"


def rail_label(tool: str, text: Column) -> Column:
    """The rail a judge reply names for ``tool`` by the fixed rule, or NULL when none can be told."""
    pos, neg = RAILS[tool]
    label_line = rf"(?im)^{_HSPACE}label:{_HSPACE}{_rail_pattern(pos, neg)}{_HSPACE}$"
    found = F.regexp_extract_all(text, F.lit(label_line), 1)
    last_label = F.lower(F.try_element_at(found, F.lit(-1)))

    def word(w: str) -> Column:
        return text.rlike(rf"(?i)(?<!{_WORD}){w}(?!{_WORD})")

    only = (F.when(word(pos) & ~word(neg), F.lit(pos))
            .when(word(neg) & ~word(pos), F.lit(neg)))
    return F.when(F.size(found) > 0, last_label).otherwise(only)


def verdict(tool_name, reply) -> Column:
    """The label that a judge's reply on a step of ``tool_name`` gives by the fixed rule, or NOT_PARSABLE."""
    parsed = F.lit(None).cast("string")
    for tool in RAILS:
        parsed = F.when(col(tool_name) == tool, rail_label(tool, col(reply))).otherwise(parsed)
    return F.coalesce(parsed, F.lit(NOT_PARSABLE))


def positive_rail(tool_name) -> Column:
    return F.create_map(*[x for t, (p, _) in RAILS.items() for x in (F.lit(t), F.lit(p))])[col(tool_name)]


def judged_spans(spans: DataFrame, evals: DataFrame) -> DataFrame:
    """Each evaluated span with a logged evaluation, and the verdict that the latest one's explanation gives."""
    rows = span_select(spans).select("span_id", "agentrun_id", "tool_name").join(latest_evaluation(evals).select("span_id", "explanation"), "span_id")
    return rows.select("span_id", "agentrun_id", "tool_name", verdict("tool_name", "explanation").alias("verdict"))


def judge_reliability(judged: DataFrame, passed: DataFrame) -> DataFrame:
    """Per tool, how a judge's verdicts agree with facts: counts by verdict and fact, accuracy, and kappa, the agreement beyond chance.

    ``judged`` comes from ``judged_spans``; ``passed`` has the boolean ``passed`` for each ``span_id``, and other spans
    are left out. Spans without a verdict are counted apart. Accuracy and kappa are NULL where they are undefined.
    """
    rows = judged.join(passed, "span_id")
    parsed, positive = F.col("verdict") != NOT_PARSABLE, F.col("verdict") == positive_rail("tool_name")
    counts = rows.groupBy("tool_name").agg(
        F.count("*").alias("judged"), F.count_if(~parsed).alias("no_verdict"),
        F.count_if(positive & F.col("passed")).alias("true_positive"), F.count_if(positive & ~F.col("passed")).alias("false_positive"),
        F.count_if(parsed & ~positive & F.col("passed")).alias("false_negative"), F.count_if(parsed & ~positive & ~F.col("passed")).alias("true_negative"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("true_positive", "false_positive", "false_negative", "true_negative"))
    n = tp + fp + fn + tn
    accuracy = F.try_divide(tp + tn, n)
    # (a - e) / (1 - e), times the square of n, so that an undefined kappa is a division by exactly 0.
    chance = (tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)
    return counts.withColumns({"accuracy": accuracy, "kappa": F.try_divide((tp + tn) * n - chance, n * n - chance)})


def judge_label_parse(evals: DataFrame) -> DataFrame:
    """Derive each judge reply's label by the fixed rule and its 0/1 score."""
    rows = evals.distinct().select("tool_name", "span_id", "timestamp", "explanation", "label")
    rows = rows.withColumn("parsed_label", verdict("tool_name", "explanation"))
    score = F.when(F.col("parsed_label") == positive_rail("tool_name"), 1).otherwise(0)
    return rows.withColumn("parsed_score", score.cast("int"))


def judge_label_agreement(evals: DataFrame) -> DataFrame:
    """Per tool, how often the logged label equals the label derived by the fixed rule."""
    parsed = judge_label_parse(evals)
    agg = parsed.groupBy("tool_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("parsed_label")).alias("agree"),
        F.count_if(F.col("label") == NOT_PARSABLE).alias("logged_unparsable"),
        F.count_if(F.col("parsed_label") == NOT_PARSABLE).alias("parsed_unparsable"))
    return agg.withColumn("agree_rate", F.col("agree") / F.col("rows"))


def _ordered_calls(calls: DataFrame) -> DataFrame:
    """Per run, its calls as an array of structs in step order."""
    step = F.struct("step_no", "call_id", "tool_name", "execution_time")
    return calls.groupBy("run_id").agg(F.array_sort(F.collect_list(step)).alias("_calls"))


def run_transcripts(calls: DataFrame) -> DataFrame:
    """Per run: all calls in step order as lists of tools, call ids and execution times."""
    runs = _ordered_calls(calls)
    c = F.col("_calls")
    return runs.select(
        "run_id", F.size(c).cast("int").alias("n_calls"), c.getField("tool_name").alias("tools"),
        c.getField("call_id").alias("call_ids"), c.getField("execution_time").alias("execution_times"),
        F.aggregate(c.getField("execution_time"), F.lit(0.0), lambda acc, x: acc + x).alias("total_execution_time"))


def trajectory_audit(calls: DataFrame) -> DataFrame:
    """Flag runs whose working tools do not follow lookup, analyze, visualize strictly forward."""
    runs = _ordered_calls(calls)
    tools = F.filter(F.col("_calls").getField("tool_name"), lambda t: t != ROUTER)
    rank_map = F.create_map(*[x for t, r in TOOL_RANK.items() for x in (F.lit(t), F.lit(r))])
    ranks = F.transform(F.col("tools"), lambda t: rank_map[t])
    increasing = F.forall(F.sequence(F.lit(2), F.greatest(F.size("tools"), F.lit(2))),
                          lambda i: (F.size("tools") < 2) | (F.try_element_at(F.col("_ranks"), i)
                                                            > F.try_element_at(F.col("_ranks"), i - 1)))
    valid = ((F.size("tools") > 0) & (F.try_element_at(F.col("tools"), F.lit(1)) == "lookup_sales_data")
             & F.forall(F.col("_ranks"), lambda r: r.isNotNull()) & increasing)
    return (runs.select("run_id", tools.alias("tools"))
            .withColumn("_ranks", ranks)
            .select("run_id", F.array_join("tools", ">").alias("path"), F.size("tools").cast("int").alias("n_tools"),
                    F.coalesce(valid, F.lit(False)).alias("valid")))


def eval_log_scan(evals: DataFrame) -> DataFrame:
    """Judge log rows as they are, with users, fan-out and test id parsed from the file path."""
    path = F.col("source_path")
    ok = path.rlike(LOADTEST_PATH_PATTERN)

    def part(i: int, dtype: str) -> Column:
        return F.when(ok, F.regexp_extract(path, LOADTEST_PATH_PATTERN, i).try_cast(dtype))

    return evals.select("tool_name", "span_id", "timestamp", "execution_seconds", "score", "label", "explanation",
                        "energy_kwh", part(1, "int").alias("users"), part(2, "int").alias("nodes"),
                        part(3, "long").alias("test_run"))


def reply_cleanup(spans: DataFrame) -> DataFrame:
    """Model replies cleaned by kind: fences stripped from SQL and code, labels and summaries lower-cased."""
    modes = {"sql_query_gen": "sql", "gen_visualization": "code", "tool_choice": "label", "data_analysis": "summary"}
    rows = unique_spans(spans, *modes)
    mode = F.create_map(*[x for k, v in modes.items() for x in (F.lit(k), F.lit(v))])[F.col("name")]
    out = F.col("output")
    cleaned = (F.when(F.col("mode") == "sql", clean_sql(out))
               .when(F.col("mode") == "code", clean_code(out))
               .otherwise(F.lower(trim_ws(out))))
    return rows.withColumn("mode", mode).select("span_id", "name", "mode", cleaned.alias("cleaned"))


def clean_sql(text) -> Column:
    t = trim_ws(text)
    t = F.replace(t, F.lit("```sql"), F.lit(""))
    t = F.replace(t, F.lit("```"), F.lit(""))
    t = F.replace(t, F.lit("`"), F.lit(""))
    return trim_ws(t)


def clean_code(text) -> Column:
    t = F.replace(col(text), F.lit("```python"), F.lit(""))
    t = F.replace(t, F.lit("```"), F.lit(""))
    return trim_ws(t)


def _key_is(key: str):
    return lambda pair: pair.getField("k") == key


# Default chart when a config reply lacks a key: a line chart of value over date titled by the question.
DEFAULT_CHART = ("line", "date", "value")
CHART_KEYS = ("chart_type", "x_axis", "y_axis", "title")


def chart_fields(reply: Column, goal: Column) -> list[Column]:
    """Columns chart_type, x_axis, y_axis, title and fallback parsed from a chart-config reply.

    Lines with a colon give key (text before the first colon, trimmed, lower-cased) and value
    (the rest, trimmed); later duplicates win. Without all four keys the config is the default
    line chart titled by ``goal``. A NULL reply gives NULLs.
    """
    lines = F.filter(F.split(reply, r"\r\n|\r|\n"), lambda s: F.instr(s, ":") > 0)
    pairs = F.transform(lines, lambda s: F.struct(
        F.lower(trim_ws(F.substring_index(s, ":", 1))).alias("k"),
        trim_ws(F.regexp_extract(s, r"(?s)^[^:]*:(.*)$", 1)).alias("v")))
    last = {k: F.try_element_at(F.filter(pairs, _key_is(k)), F.lit(-1)).getField("v") for k in CHART_KEYS}
    complete = reply.isNotNull()
    for k in CHART_KEYS:
        complete = complete & last[k].isNotNull()
    defaults = dict(zip(CHART_KEYS, [F.lit(v) for v in DEFAULT_CHART] + [goal]))
    picked = [F.when(reply.isNull(), F.lit(None).cast("string"))
              .when(complete, last[k]).otherwise(defaults[k]).alias(k) for k in CHART_KEYS]
    return picked + [F.when(reply.isNotNull(), ~complete).alias("fallback")]


def chart_config_extract(spans: DataFrame) -> DataFrame:
    """Chart type, axes and title from each chart-config reply; a default line chart when a key is missing."""
    goals = unique_spans(spans, "agent_run").groupBy("agentrun_id").agg(F.first("input").alias("_goal"))
    rows = unique_spans(spans, "chart_config").select("span_id", "agentrun_id", "output")
    out = rows.join(goals, "agentrun_id", "left")
    return out.select("span_id", "agentrun_id", *chart_fields(F.col("output"), F.col("_goal")))
