"""Generated SQL candidates of sales questions: run them, rate them, merge each run's results.

The assistant answers a question by generating several SQL candidates (one span each). Here
every distinct candidate text is run once by Spark against the current sales lines, which are
first written once as a table in the shared folder (so each candidate scans a pruned,
de-duplicated table instead of redoing the de-duplication). Candidates that differ only in a
value that they compare with are one query. Only SQL texts, statuses and counts pass through the
Spark driver; all results are written in one form to the shared folder, where the merges read them.

Per-run merging is a fold over that run's successful candidates in generation order, with the
distinct-value and join-size guards of ``tillscope.operators.consensus``; all runs take a step
at once. The context block of a run shows the merged result's first rows (the block is bounded
by design) as CSV text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.operators import consensus
from tillscope.operators.dedup import current_lines
from tillscope.operators.routing import code_check
from tillscope.operators.traces import clean_sql, judge_reliability as judged_reliability, judged_spans, unique_spans
from tillscope.session import run_folder
from tillscope.sources.tables import read_table

SALES_VIEW = "retail_sales"
# Bounds of a run's context block: rows shown and characters in all.
CONTEXT_ROWS = 50
CONTEXT_CHARS = 4000
PARALLELISM = 8


def register_current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current sales lines once under the shared folder and expose them as ``retail_sales``."""
    return register_sales_lines(spark, read_table(spark, tables_dir, "retail_sales"))


def register_sales_lines(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Write the current lines of ``sales`` once under the shared folder and expose them as ``retail_sales``."""
    folder = run_folder(spark, "current_sales")
    current_lines(sales).write.parquet(folder)
    table = spark.read.parquet(folder)
    table.createOrReplaceTempView(SALES_VIEW)
    return table


def candidate_sql(spans: DataFrame) -> DataFrame:
    """One row per distinct SQL-generation span: its run, start time and cleaned SQL text."""
    rows = unique_spans(spans, "sql_query_gen")
    return rows.select("span_id", "agentrun_id", "start_time", F.col("attributes").getItem("call_id").alias("call_id"),
                       candidate_text(F.col("output")).alias("sql"))


def candidate_text(reply) -> Column:
    """SQL text of a generation reply: fences and backticks removed, one trailing ';' dropped."""
    cleaned = clean_sql(reply)
    return F.when(cleaned.endswith(";"), cleaned.substr(F.lit(1), F.length(cleaned) - 1)).otherwise(cleaned)


def candidate_statuses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every candidate with its status and row count; the results are written below ``out_dir``, or else just counted."""
    register_current_sales(spark, tables_dir)
    cands = candidate_sql(read_table(spark, tables_dir, "agent_spans"))
    names_table = F.lower(F.col("sql")).contains(SALES_VIEW)
    texts = [r.sql for r in cands.where(names_table).select("sql").distinct().collect()]
    status = consensus.run_candidates(spark, texts, PARALLELISM, out_dir)
    no_table = F.col("sql").isNull() | ~names_table
    return cands.join(status, "sql", "left").select(
        "span_id", "agentrun_id", "start_time", "call_id", "sql", F.when(no_table, F.lit("no_table")).otherwise(F.col("status")).alias("status"),
        F.when(~no_table, F.col("rows")).alias("rows"), "columns", "result")


def candidate_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status ('ok', 'empty', 'error', 'no_table') and row count of every generated SQL candidate."""
    return candidate_statuses(spark, tables_dir).select("span_id", "agentrun_id", "status", "rows")


def judge_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the judge's verdicts on generated SQL and chart programs agree with whether the SQL runs and the program parses."""
    spans = read_table(spark, tables_dir, "agent_spans")
    passed = (candidate_queries(spark, tables_dir).select("span_id", (F.col("status") == "ok").alias("passed"))
              .union(code_check(spans).select("span_id", F.col("label") == "parsable")))
    return judged_reliability(judged_spans(spans, read_table(spark, tables_dir, "tool_evaluations")), passed)


def candidate_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fan-out size of the lookup call: calls, candidates, successful ones and their rate."""
    st = candidate_statuses(spark, tables_dir).where(F.col("call_id").isNotNull())
    per_call = st.groupBy("call_id").agg(F.count(F.lit(1)).alias("candidates"),
                                         F.count_if(F.col("status") == "ok").alias("ok"))
    out = per_call.groupBy(F.col("candidates").cast("int").alias("fanout")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("candidates").alias("candidates"),
        F.sum("ok").alias("ok_candidates"), F.count_if(F.col("ok") > 0).alias("calls_with_ok"))
    return out.select("fanout", "calls", "candidates", "ok_candidates",
                      (F.col("ok_candidates") / F.col("candidates")).alias("ok_rate"), "calls_with_ok")


def merged_results(spark: SparkSession, ok: DataFrame, key: str, order: list[str], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Merge the results of each ``key``'s successful candidates, in ``order``, under the guards.

    ``ok`` has one row per successful candidate of ``run_candidates``, whose results are below ``out_dir``. Keys with the same results are merged once.
    Returns each key with ``results``, ``columns``, ``n`` (rows), ``merged``, ``skipped`` and ``result``, and the rows by ``result``.
    """
    groups = written(ok.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*order, "result")))["result"].alias("results")), "result-sequences")
    results = ok.select("result", "columns").dropDuplicates(["result"])
    if groups.isEmpty():
        rows = spark.createDataFrame([], consensus.ROWS)
    else:
        rows = spark.read.schema(consensus.ROWS).parquet(f"{out_dir}/*")
    merged, rows = consensus.fold_results(results, rows, groups.select("results").distinct())
    return groups.join(merged, "results"), rows


def _run_merges(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    folder = run_folder(spark, "candidate_results")
    ok = written(candidate_statuses(spark, tables_dir, folder).where(F.col("status") == "ok"), "successful-candidates")
    return merged_results(spark, ok, "agentrun_id", ["start_time", "span_id"], folder)


def consensus_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: how many successful candidates were merged, which were skipped and why, and the result's shape."""
    merged, _ = _run_merges(spark, tables_dir)
    return merged.select("agentrun_id", F.size("results").alias("ok_candidates"), "merged", "skipped", "columns", F.col("n").alias("rows"))


def render_contexts(merged: DataFrame, rows: DataFrame, max_rows: int = CONTEXT_ROWS, max_chars: int = CONTEXT_CHARS) -> DataFrame:
    """``merged`` with ``context``, a CSV header and the result's first rows in the order of their text, cut to ``max_chars``, and ``shown_rows``."""
    header = F.array_join("columns", ",")
    # Rows in a fixed order, so that the same result always gives the same text.
    in_order = Window.partitionBy("result").orderBy("line")
    lines = (rows.join(merged.select("result", F.length(header).alias("head")).dropDuplicates(["result"]), "result")
             .select("result", "head", F.array_join("cells", ",").alias("line"))
             .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= max_rows)
             .withColumn("chars", F.col("head") + F.sum(F.length("line") + 1).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("chars") <= max_chars))
    blocks = lines.groupBy("result").agg(F.array_sort(F.collect_list(F.struct("place", "line")))["line"].alias("lines"))
    shown = F.coalesce("lines", F.array().cast("array<string>"))
    return merged.join(blocks, "result", "left").withColumns({
        "shown_rows": F.size(shown), "context": F.array_join(F.concat(F.array(header), shown), "\n")})


def result_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the merged query result as one bounded CSV text block for the analysis prompt."""
    return render_contexts(*_run_merges(spark, tables_dir)).select(
        "agentrun_id", F.col("n").alias("rows"), "shown_rows", F.when(F.col("shown_rows") < F.col("n"), "yes").otherwise("no").alias("truncated"), "context")
