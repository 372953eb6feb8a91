"""Model calls over DataFrames: fill a prompt template per row, get replies, judge spans, fuse analyses.

The model is supplied by the caller: any picklable callable ``model(prompt: str) -> str`` that
can run on the executors (a client for a served model, say). If it also has
``generate_batch(prompts: list[str]) -> list[str]`` that is used for each Arrow batch instead of
one call per row. Prompts are built JVM-side with ``format_string``; only the model call itself
runs in Python, in an Arrow-batched pandas UDF, and a failing call yields an error text rather
than failing the task, so one bad row does not stop the batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillscope.functions.columns import trim_ws
from tillscope.operators.traces import RAILS, positive_rail, span_select, unique_spans, verdict

Model = Callable[[str], str]

REPLY = StructType([StructField("reply", StringType()), StructField("duration_s", DoubleType()),
                    StructField("error", StringType())])

# Default prompt of a judge: the tool, the step's input and the reply under review.
JUDGE_TEMPLATE = ("You review one step of an assistant that answers sales questions.\n"
                  "Tool: %s\nInput:\n%s\nOutput:\n%s\n"
                  "Answer with one line 'label: <rail>' where rail is one of: %s.")
# Default prompt that merges the fan-out analyses of one run.
FUSE_TEMPLATE = "Merge these analyses of the same question into one short summary:\n%s"


def _call_all(model: Model, prompts: list[str | None]) -> list[tuple[str | None, float | None, str | None]]:
    batch = getattr(model, "generate_batch", None)
    todo = [p for p in prompts if p is not None]
    if batch is not None and todo:
        start = time.perf_counter()
        try:
            replies = iter(batch(todo))
            each = (time.perf_counter() - start) / len(todo)
            return [(None, None, None) if p is None else (next(replies), each, None) for p in prompts]
        except Exception:  # the whole batch failed: fall back to one call per row, below
            pass
    out = []
    for p in prompts:
        if p is None:
            out.append((None, None, None))
            continue
        start = time.perf_counter()
        try:
            out.append((model(p), time.perf_counter() - start, None))
        except Exception as exc:  # one failing call is reported, not raised
            out.append((None, time.perf_counter() - start, f"{type(exc).__name__}: {exc}"))
    return out


def generate(model: Model) -> Callable[[Column], Column]:
    """A column function: prompt text in, struct (reply, duration_s, error) out."""
    @pandas_udf(REPLY)
    def call(prompts: pd.Series) -> pd.DataFrame:
        rows = _call_all(model, [None if p is None or p is pd.NA else p for p in prompts])
        return pd.DataFrame(rows, columns=["reply", "duration_s", "error"])
    # A call costs time and its reply may differ, so no plan may repeat it.
    return call.asNondeterministic()


def batch_generate(df: DataFrame, template: str, columns: list[str], model: Model) -> DataFrame:
    """Every row with ``request`` (``template`` filled by ``columns`` via ``%s``) and the model's reply.

    Adds ``request``, ``reply``, ``duration_s`` (seconds of the call) and ``error`` (NULL on success).
    """
    request = F.format_string(template, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    out = df.withColumn("request", request).withColumn("_r", generate(model)(F.col("request")))
    return out.select(*[c for c in df.columns if c != "request"], "request", "_r.reply", "_r.duration_s", "_r.error")


def _rails_text(tool: Column) -> Column:
    cases = None
    for t, (pos, neg) in RAILS.items():
        text = F.lit(f"{pos}, {neg}")
        cases = F.when(tool == t, text) if cases is None else cases.when(tool == t, text)
    return cases


def judge_classify(spans: DataFrame, model: Model, template: str = JUDGE_TEMPLATE) -> DataFrame:
    """Each evaluated span labelled by a judge model, parsed by the fixed rule, with its 0/1 score."""
    selected = span_select(spans).withColumn("_rails", _rails_text(F.col("tool_name")))
    judged = batch_generate(selected, template, ["tool_name", "input", "output", "_rails"], model)
    out = judged.withColumn("label", verdict("tool_name", "reply"))
    return out.select("span_id", "agentrun_id", "tool_name", F.col("reply").alias("explanation"), "label",
                      F.when(F.col("label") == positive_rail("tool_name"), 1).otherwise(0).cast("int").alias("score"),
                      "duration_s", "error")


def fuse_analyses(spans: DataFrame, model: Model, template: str = FUSE_TEMPLATE) -> DataFrame:
    """Per run: its fan-out analyses in start order, reduced by the model to one trimmed, lower-case summary.

    A run has one analysis per fan-out branch (up to ten), so each gathered list is small.
    """
    analyses = unique_spans(spans, "data_analysis").where(F.col("output").isNotNull())
    per_run = (analyses.groupBy("agentrun_id")
               .agg(F.array_sort(F.collect_list(F.struct("start_time", "span_id", "output"))).alias("_a"))
               .select("agentrun_id", F.size("_a").alias("analyses"),
                       F.array_join(F.col("_a").getField("output"), "\n---\n").alias("_joined")))
    fused = batch_generate(per_run, template, ["_joined"], model)
    return fused.select("agentrun_id", "analyses", F.lower(trim_ws("reply")).alias("summary"), "duration_s", "error")
