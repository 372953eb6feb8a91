"""Answering sales questions end to end with a caller-supplied language model.

The stages are tables, not a loop over questions: every usable prompt fans out into theme and
variation pairs, the model writes one SQL candidate per pair, every distinct candidate runs
once against the current sales lines, each question's successful results are folded with
natural joins under the size guards and rendered as a bounded context block, the model
analyzes that context once per pair, the analyses of a question are fused into one summary,
and a chart config is asked for and parsed. Model replies are checkpointed right after each
model stage, so no model call is repeated when a later stage is recomputed or an executor is
lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.columns import trim_ws
from tillscope.llm.tables import written
from tillscope.operators import consensus, inference
from tillscope.operators.traces import chart_fields
from tillscope.plans import questions
from tillscope.session import run_folder, shared_dir

# Prompts of the three model stages; %s are filled in order from the listed columns.
SQL_TEMPLATE = ("Write one SQL query over the table retail_sales with columns %s that answers the "
                "question below, for analysis theme %s, variation %s.\nQuestion: %s")
ANALYSIS_TEMPLATE = "Analyze the query result below for the question, theme %s.\nQuestion: %s\nResult:\n%s"
CHART_TEMPLATE = ("Give a chart config for the question below as lines 'chart_type:', 'x_axis:', 'y_axis:' "
                  "and 'title:'.\nQuestion: %s\nResult:\n%s")
FANOUT = 5
VARIATIONS = 10


def _pairs(prompts: DataFrame, fanout: int) -> DataFrame:
    usable = prompts.where(F.col("prompt").isNotNull() & (F.length(F.trim("prompt")) > 0))
    pairs = usable.select("prompt_id", "prompt", F.explode(F.sequence(F.lit(1), F.lit(fanout))).alias("pair_no"))
    return pairs.select("prompt_id", "prompt", F.col("pair_no").cast("int"),
                        (F.floor((F.col("pair_no") - 1) / VARIATIONS) + 1).cast("int").alias("theme_no"),
                        ((F.col("pair_no") - 1) % VARIATIONS + 1).cast("int").alias("variation_no"))


def answer_questions(spark: SparkSession, prompts: DataFrame, sales: DataFrame, model,
                     fanout: int = FANOUT) -> DataFrame:
    """Per usable prompt: candidates, merged result size, context block, fused summary and chart config."""
    shared_dir(spark)
    pairs = _pairs(prompts, fanout).withColumn("_columns", F.lit(", ".join(sales.columns)))
    generated = inference.batch_generate(pairs, SQL_TEMPLATE, ["_columns", "theme_no", "variation_no", "prompt"],
                                         model)
    cands = generated.select("prompt_id", "prompt", "pair_no", "theme_no",
                             questions.candidate_text(F.col("reply")).alias("sql")).checkpoint()

    questions.register_sales_lines(spark, sales)
    names_table = F.lower(F.col("sql")).contains(questions.SALES_VIEW)
    texts = [r.sql for r in cands.where(names_table).select("sql").distinct().collect()]
    folder = run_folder(spark, "answer_candidates")
    status = consensus.run_candidates(spark, texts, questions.PARALLELISM, folder)
    ok = cands.join(status.where(F.col("status") == "ok"), "sql")

    merged = questions.merged_results(spark, written(ok, "answer-results"), "prompt_id", ["pair_no"], folder)
    contexts = written(questions.render_contexts(*merged).select("prompt_id", F.size("results").alias("ok_candidates"), F.col("n").alias("merged_rows"), "context"), "contexts")
    asked = (cands.groupBy("prompt_id", "prompt").agg(F.count(F.lit(1)).alias("candidates"))
             .join(contexts, "prompt_id", "left")
             .withColumn("_context", F.coalesce("context", F.lit("(no result)"))))

    analysis_in = asked.join(cands.select("prompt_id", "pair_no", "theme_no"), "prompt_id")
    analyses = inference.batch_generate(analysis_in, ANALYSIS_TEMPLATE, ["theme_no", "prompt", "_context"], model)
    analyses = analyses.select("prompt_id", "pair_no", "reply").checkpoint()
    gathered = (analyses.where(F.col("reply").isNotNull()).groupBy("prompt_id")
                .agg(F.array_join(F.array_sort(F.collect_list(F.struct("pair_no", "reply"))).getField("reply"),
                                  "\n---\n").alias("_joined")))
    fused = inference.batch_generate(gathered, inference.FUSE_TEMPLATE, ["_joined"], model)
    summaries = fused.select("prompt_id", F.lower(trim_ws("reply")).alias("summary")).checkpoint()

    charts = inference.batch_generate(asked, CHART_TEMPLATE, ["prompt", "_context"], model)
    charts = charts.select("prompt_id", *chart_fields(F.col("reply"), F.col("prompt"))).checkpoint()

    return (asked.join(summaries, "prompt_id", "left").join(charts, "prompt_id", "left")
            .select("prompt_id", "candidates", F.coalesce("ok_candidates", F.lit(0)).alias("ok_candidates"),
                    "merged_rows", "context", "summary", "chart_type", "x_axis", "y_axis", "title", "fallback"))
