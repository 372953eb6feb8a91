"""How filters interact: what each step of every order of a chain of filters removes, and what it costs.

A row's outcome at every step of every order depends only on which filters it fails. So each such
mask has one big integer with a 64-bit field for every step and figure; times the number of rows, the
integers of a part add up to all of its figures at once, and no field can overflow into the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.sources.tables import table_path

FIELD = 64
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
WORD = r"[^\x20\x09-\x0D]+"


@lru_cache(maxsize=None)
def orders(n: int) -> tuple[tuple[int, ...], ...]:
    """All orders of ``n`` filters."""
    return tuple(permutations(range(n)))


@lru_cache(maxsize=None)
def packed(fails: tuple[bool, ...], good: bool, toxic: bool) -> int:
    """One row's figures at all steps of all orders, as one integer; the first order's first step is lowest."""
    fields = []
    for order in orders(len(fails)):
        gone = False
        for step in order:
            here = fails[step] and not gone
            redundant = fails[step] and gone
            gone = gone or here
            fields += [not gone, here, redundant, fails[step] and sum(fails) == 1, here and good, here and toxic]
    return sum(1 << (FIELD * i) for i, one in enumerate(fields) if one)


def unpacked(total: int, n: int) -> Iterator[tuple[int, ...]]:
    """The sums in ``total``: order, step and the figures of each step of the orders of ``n`` filters."""
    size = FIELD // 8
    data = total.to_bytes(size * len(FIGURES) * len(orders(n)) * n, "little")
    for i in range(0, len(data) // size, len(FIGURES)):
        yield i // len(FIGURES) // n, i // len(FIGURES) % n, *(int.from_bytes(data[j * size:(j + 1) * size], "little") for j in range(i, i + len(FIGURES)))


def interactions(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every step of every order of ``filters`` does, for each part.

    ``counts`` has a row for each combination of part, failed filters and marks: the string ``part``, a
    boolean column for each of ``filters`` (true: the row fails it), the booleans ``good`` and ``toxic``, and
    the number ``n`` of such rows; NULL booleans count as false, and repeated combinations add up. With k
    filters a part has at most 2 ** (k + 2) combinations. Names of filters are joined to name an order.
    """
    def audited(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(r[-1]) * packed(tuple(map(bool, r[:-3])), bool(r[-3]), bool(r[-2])) for r in rows[[*filters, "good", "toxic", "n"]].itertuples(index=False))
        table = pd.DataFrame(unpacked(total, len(filters)), columns=["order", "place", *FIGURES])
        table["filter"] = [orders(len(filters))[o][p] for o, p in zip(table["order"], table["place"], strict=True)]
        table["shapley"] = table.groupby("filter")["removed"].transform("sum")
        table["filter_order"] = ["".join(filters[f] for f in orders(len(filters))[o]) for o in table["order"]]
        return table.assign(part=rows["part"].iloc[0], step=table["place"] + 1)[["part", "filter_order", "step", *FIGURES, "shapley"]]

    flags = [F.coalesce(F.col(f"`{f}`"), F.lit(False)).alias(f) for f in (*filters, "good", "toxic")]
    combined = counts.select(F.coalesce("part", F.lit("")).alias("part"), *flags, "n").groupBy("part", *filters, "good", "toxic").agg(F.sum("n").alias("n"))
    return combined.groupBy("part").applyInPandas(
        audited, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in (*FIGURES, "shapley")))


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that need only the text. A: under 200 words. B: fewer than half of the words are distinct.
    C: more than 2 % capital letters. D: a sign that prose does without."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """How many documents of each part fail which of the text filters and E, being a copy of a document with a smaller id.

    ``labels`` has the id, and ``quality`` and ``toxic`` as 0 or 1. A NULL text is an empty one, and empty texts
    are copies of each other. A NULL id is smaller than others; of rows with equal id and text, all but one are copies.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), *[fails.alias(f) for f, fails in text_failures(text).items()])
    known = written(rows.join(marks, "id", "left").withColumns({m: F.coalesce(m, F.lit(False)) for m in ("good", "toxic")}), "text-failures")
    kind = ["part", "A", "B", "C", "D", "good", "toxic"]
    # Every document counts as a copy, but for the first one of each text, which is counted again as none.
    firsts = known.groupBy("digest").agg(F.min(F.struct("id", *kind)).alias("first")).groupBy(*[F.col(f"first.{k}").alias(k) for k in kind]).agg(F.count("*").alias("n"))
    return (known.groupBy(*kind).agg(F.count("*").alias("n")).withColumn("E", F.lit(True))
            .unionByName(firsts.withColumn("E", F.lit(False)))
            .unionByName(firsts.select(*kind, (-F.col("n")).alias("n"), F.lit(True).alias("E"))))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effect of each filter on the documents of every source, at each place in every order of five filters."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return interactions(failure_counts(docs, labels), "ABCDE")
