"""Mix sources to target weights: choose documents so that each source's words add up to its target.

Whole copies of a source cover as much of its target as they can. For the words that remain,
documents are counted by exact length; each length gives its share, and a bounded knapsack over
the counts that are left closes the gap to the word. Which documents of a length are taken is
settled by a seeded order, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.sources.tables import table_path

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
SEED = 17
#: Words left to the knapsack; everything above is given out by length before it.
KNAPSACK_WORDS = 4096
#: Documents of one source and length are ordered in so many independent groups.
GROUPS = 256


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight; none gets over ``most`` times its size, and what is above goes to the others."""
    caps = [most * s for s in sizes]
    left, result = share * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i, cap in enumerate(caps) if cap > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= caps[i]]
        for i in full or open_:
            result[i] = float(caps[i]) if full else weights[i] * unit
        left -= sum(caps[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return result


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size (ascending, over 0) to take for ``budget`` words, or for the nearest number that can be reached."""
    taken = np.floor(counts * (budget / max(1, int((sizes * counts).sum())))).astype(np.int64)
    taken = np.minimum(taken, counts)
    left = budget - int((taken * sizes).sum())
    for i in range(len(sizes) - 1, -1, -1):
        more = min(int(counts[i] - taken[i]), max(0, left - KNAPSACK_WORDS) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    # Bit b of `reach`: b words can be made. Counts are split into powers of two.
    reach, steps, within = 1, [], (1 << (2 * left + 1)) - 1
    for i, size in enumerate(map(int, sizes)):
        spare, n = int(counts[i] - taken[i]), 1
        while spare and size <= 2 * left and not reach >> left & 1:
            n = min(n, spare)
            steps.append((i, n, reach))
            reach |= (reach << (n * size)) & within
            spare, n = spare - n, 2 * n
    made = (reach & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = reach >> (left + 1)
    if above and (above & -above).bit_length() < left - made:
        made = left + (above & -above).bit_length()
    for i, n, before in reversed(steps):
        if not before >> made & 1:
            taken[i] += n
            made -= n * int(sizes[i])
    return taken


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, id_column: str = "doc_id",
        text_column: str = "text", source_column: str = "source", carry: Sequence[str] = ()) -> DataFrame:
    """For each document its size in words, its source's size and target, and the copies and words that the mix takes.

    Sources are weighted in code-point order (NULL is a source, the last one), repeating
    ``weights``; there is one row per source on the driver. Columns in ``carry`` come back as the
    struct ``row``. A text that is NULL or has no words has size 0 and is taken 0 times. Repeated
    rows count as documents of their own. Result columns: id, size, source_size, target, copies, taken.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    order = F.xxhash64(F.col(id_column), F.col(text_column), F.lit(SEED))
    kept = [F.struct(*[F.col(c) for c in carry]).alias("row")] if carry else []
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size"),
                        order.alias("order"), F.pmod(order, F.lit(GROUPS)).alias("group"), *kept)
    counts = written(sized.groupBy("source", "size", "group").agg(F.count("*").alias("n")), "mix-lengths")
    found = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect()
    found = sorted(((r["source"], r["size"]) for r in found), key=lambda r: (r[0] is None, r[0] or ""))
    aims = targets([s for _, s in found], [weights[i % len(weights)] for i in range(len(found))], share, MAX_COPIES)
    goals = []
    for i, ((source, total), aim) in enumerate(zip(found, aims, strict=True)):
        whole = min(int(aim // total), MAX_COPIES) if total else 0
        goals.append((i, source, total, aim, whole, round(aim) - whole * total if whole < MAX_COPIES else 0))
    goal = spark.createDataFrame(goals, "source_no int, source string, source_size long, target double, whole long, budget long")

    def chosen(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        lengths["picked"] = fit(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["budget"].iloc[0]))
        return lengths[["source_no", "size", "picked"]]

    counted = counts.join(goal, counts["source"].eqNullSafe(goal["source"])).select("source_no", "size", "group", "n", "budget")
    picks = (counted.where("size > 0 AND budget > 0").groupBy("source_no", "size").agg(F.sum("n").alias("n"), F.first("budget").alias("budget"))
             .groupBy("source_no").applyInPandas(chosen, "source_no int, size long, picked long"))
    earlier = Window.partitionBy("source_no", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    open_ = (counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(picks, ["source_no", "size"])
             .where("picked > before").select("source_no", "size", "group", (F.col("picked") - F.col("before")).alias("open")))
    in_group = Window.partitionBy("source_no", "size", "group").orderBy("order", "id")
    extra = F.when(F.col("place") <= F.col("open"), 1).otherwise(0)
    return (sized.join(goal, sized["source"].eqNullSafe(goal["source"])).drop(goal["source"])
            .withColumn("place", F.row_number().over(in_group)).join(open_, ["source_no", "size", "group"], "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).cast("long"))
            .select("id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), *(["row"] if carry else [])))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
