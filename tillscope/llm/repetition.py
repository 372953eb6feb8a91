"""Quality rules on repetition inside a text, found with a suffix array over its words.

Suffixes of all texts of a slice are sorted by prefix doubling; the longest common prefixes of
neighbours are the depths of the intervals whose prefixes are the maximal repeated runs. Each
word position gets the longest run that starts there and occurs again in the same text (also
overlapping itself), and the union of those runs tells how much of the text is repetition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.words import SPACED, Texts, mixed, span_codes, spans, sums, texts, words
from tillscope.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
#: A run of fewer words that occurs again is ordinary language.
MIN_RUN = 5
#: Percent of the words that may lie in repeated runs.
MAX_COVERED = 20
#: Words of the longest run that may occur again; a longer one is a copied passage.
MAX_RUN = 100


def longest_repeats(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from there that occurs again in its text.

    codes: equal for equal words of one text only. ends: where the text of each word ends.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(codes, kind="stable")
    new = np.concatenate(([True], codes[order][1:] != codes[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    same_run = [rank.astype(np.int32)]  # by k: words with equal values begin the same 2**k words
    open_ = np.flatnonzero(~(new & np.concatenate((new[1:], [True]))))
    while len(open_):
        at = order[open_]
        then = at + (1 << (len(same_run) - 1))
        key = rank[at] * (n + 1) + np.where(then < ends[at], rank[np.minimum(then, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[open_], key = at[by], key[by]
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[open_]] = open_[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        same_run.append(rank.astype(np.int32))
        open_ = open_[~(new & np.concatenate((new[1:], [True])))]
    left, right = order[:-1], order[1:]
    near = np.flatnonzero(same_run[0][left] == same_run[0][right])
    left, right = left[near], right[near]
    common = np.zeros(len(near), np.int64)
    for k in reversed(range(len(same_run))):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        common += (inside & (same_run[k][np.minimum(a, n - 1)] == same_run[k][np.minimum(b, n - 1)])) << k
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _repeated_lines(part: Texts) -> np.ndarray:
    """By text: lines with a word that equal an earlier line of it."""
    starts, ends = spans(part.data != 10, part.offsets)
    if not len(starts):
        return np.zeros(len(part.offsets) - 1, np.int64)
    filled = np.concatenate(([0], np.cumsum(SPACED.allowed[part.data])))
    text = np.searchsorted(part.offsets, starts, "right") - 1
    keep = filled[ends] > filled[starts]
    lines = span_codes(SPACED.codes[part.data], starts, ends)[keep]
    text = text[keep]
    _, first = np.unique(mixed(lines + text.astype(np.uint64)), return_index=True)
    n = len(part.offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def measure(part: Texts) -> dict[str, np.ndarray]:
    """The counts of ``repetition`` for each text of a slice."""
    found = words(part, SPACED)
    text = found.text_of()
    begins = (part.data & 0xC0) != 0x80
    symbol = np.isin(part.data, np.frombuffer(SYMBOLS, np.uint8))
    run = longest_repeats(mixed(found.codes + text.astype(np.uint64)), found.first[text + 1])
    at = np.arange(len(run))
    reach = np.maximum.accumulate(np.where(run >= MIN_RUN, at + run, 0)) if len(run) else run
    longest = np.zeros(len(part.offsets) - 1, np.int64)
    np.maximum.at(longest, text, run)
    return {
        "n_words": np.diff(found.first),
        "word_chars": sums(begins & SPACED.allowed[part.data], part.offsets),
        "n_symbols": sums(symbol, part.offsets),
        "n_dup_lines": _repeated_lines(part),
        "n_repeat_words": sums(reach > at, found.first),
        "longest_repeat": longest,
    }


def repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of words, symbols and repetition of every text, and whether the rules keep it.

    A text fails the base rules with fewer than 10 words or more than 20 % of them in runs of five
    or more words that occur again; it is also dropped if one such run is longer than 100 words.
    Texts are compared with themselves only. NULL and empty texts have zero counts and fail.
    Repeated rows each give a row.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                found = measure(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.rows.start, part.rows.stop - part.rows.start),
                     *(pa.array(found[c].astype(np.int64)) for c in counts)], ["id", *counts])

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_COVERED * F.col("n_words"))
    return (rows.mapInArrow(measured, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= MAX_RUN))
            .withColumnRenamed("id", id_column))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and the keep decision for every document."""
    return repetition(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat")
