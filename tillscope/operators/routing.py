"""Routing replies and generated programs: the small per-row Python helpers of the trace jobs.

Two checks need Python itself: the similarity ratio of gestalt pattern matching (``difflib``)
to map a free-text routing reply to a tool name, and the Python parser to decide whether a
generated chart program is syntactically valid. Both run as Arrow-batched pandas UDFs on the
executors over one column; everything around them is DataFrame code.
"""

from __future__ import annotations

import ast
import difflib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tillscope.functions.columns import trim_ws
from tillscope.operators.traces import clean_code, unique_spans

# Valid routing targets, in tie-breaking order, and the target taken when nothing is close.
ROUTES = ["lookup_sales_data", "analyzing_data", "create_visualization", "end"]
DEFAULT_ROUTE = "end"
MIN_RATIO = 0.6

_MATCH = StructType([StructField("word", StringType()), StructField("ratio", DoubleType()),
                     StructField("exact", BooleanType())])


def closest(text: str | None, words: list[str]) -> tuple[str | None, float | None, bool | None]:
    """(best word, its ratio 2M/T, exact) for one text; the first word wins ties."""
    if text is None:
        return None, None, None
    if text in words:
        return text, 1.0, True
    best, best_ratio = None, -1.0
    for w in words:
        r = difflib.SequenceMatcher(None, w, text, autojunk=False).ratio()
        if r > best_ratio:
            best, best_ratio = w, r
    return best, best_ratio, False


def _closest_udf(words: list[str]):
    @pandas_udf(_MATCH)
    def match(texts: pd.Series) -> pd.DataFrame:
        out = [closest(None if t is None or t is pd.NA else t, words) for t in texts]
        return pd.DataFrame(out, columns=["word", "ratio", "exact"])
    return match


def with_route(rows: DataFrame, text: str, words: list[str] | None = None, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``rows`` with the struct ``_m`` (word, ratio, exact, matched) of the closest route for the trimmed, lower-case ``text``.

    Most replies are a route's very name. Only the distinct other ones are compared in Python.
    """
    words = words or ROUTES
    other = rows.where(F.col(text).isNotNull() & ~F.col(text).isin(words)).select(F.col(text).alias("_other")).distinct()
    compared = other.withColumn("_c", _closest_udf(words)(F.col("_other")))
    near = F.struct(F.col("_c.word").alias("word"), F.col("_c.ratio").alias("ratio"), F.lit(False).alias("exact"), (F.col("_c.ratio") >= min_ratio).alias("matched"))
    same = F.struct(F.col(text).alias("word"), F.lit(1.0).alias("ratio"), F.lit(True).alias("exact"), F.lit(True).alias("matched"))
    return (rows.join(compared, F.col(text) == F.col("_other"), "left")
            .withColumn("_m", F.when(F.col(text).isin(words), same).when(F.col("_c").isNotNull(), near)).drop("_other", "_c"))


def _choices(spans: DataFrame) -> DataFrame:
    rows = unique_spans(spans, "tool_choice")
    return rows.select("span_id", "agentrun_id", "start_time", "output",
                       F.lower(trim_ws("output")).alias("_text"))


def tool_choice_resolve(spans: DataFrame) -> DataFrame:
    """Each routing reply mapped to the closest valid route, or to the default when none is close."""
    rows = with_route(_choices(spans).where(F.col("output").isNotNull()), "_text")
    resolved = F.when(F.col("_m.matched"), F.col("_m.word")).otherwise(F.lit(DEFAULT_ROUTE))
    return rows.select("span_id", "agentrun_id", F.col("output").alias("raw"), resolved.alias("resolved"),
                       F.col("_m.exact").alias("exact"))


def route_replay(spans: DataFrame) -> DataFrame:
    """The route actually taken at each routing step of each run under the current guards.

    A step ends the run when its reply matches no route, asks to end, or names a tool already
    taken earlier in the run (the loop guard). Steps after the first end are unreachable. All
    of it is windows over one run's routing steps, a group of a few rows.
    """
    rows = with_route(_choices(spans), "_text")
    choice = F.when(F.col("output").isNotNull() & F.col("_m.matched"), F.col("_m.word"))
    run = Window.partitionBy("agentrun_id").orderBy("start_time", "span_id")
    steps = rows.select("agentrun_id", "span_id", "start_time", choice.alias("choice"),
                        F.row_number().over(run).cast("int").alias("step"))
    seen = Window.partitionBy("agentrun_id", "choice").orderBy("step")
    ends = (F.col("choice").isNull() | (F.col("choice") == DEFAULT_ROUTE)
            | (F.row_number().over(seen) > 1))
    steps = steps.withColumn("effective", F.when(ends, F.lit(DEFAULT_ROUTE)).otherwise(F.col("choice")))
    first_end = F.min(F.when(F.col("effective") == DEFAULT_ROUTE, F.col("step"))).over(
        Window.partitionBy("agentrun_id"))
    kept = steps.withColumn("_first_end", first_end).where(
        F.col("_first_end").isNull() | (F.col("step") <= F.col("_first_end")))
    return kept.select("agentrun_id", "step", "span_id", "choice", "effective")


def parses(code: str | None) -> bool:
    """Whether ``code`` is a non-blank, syntactically valid Python module; nothing is executed."""
    if code is None or not code.strip():
        return False
    try:
        ast.parse(code, mode="exec")
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return False
    return True


@pandas_udf(BooleanType())
def _parses(codes: pd.Series) -> pd.Series:
    return pd.Series([parses(None if c is None or c is pd.NA else c) for c in codes], dtype=bool)


def code_check(spans: DataFrame) -> DataFrame:
    """Label each generated chart program 'parsable' or 'not_parsable' by its syntax alone."""
    rows = unique_spans(spans, "gen_visualization")
    ok = _parses(clean_code("output"))
    return (rows.withColumn("_ok", F.coalesce(ok, F.lit(False)))
            .select("span_id", "agentrun_id",
                    F.when(F.col("_ok"), F.lit("parsable")).otherwise(F.lit("not_parsable")).alias("label"),
                    F.col("_ok").cast("int").alias("score")))
