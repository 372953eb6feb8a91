"""Find benchmark passages in documents.

Each benchmark item is a set of windows of ten words. All words of a window must occur in a document
that holds it, so the rarest one is a sufficient prefix to join on: words are ordered by their
count in the documents, the documents' words are matched with the windows' rarest ones, the place
of that word in its window tells where the window would begin and end, and only windows inside the
text are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.llm.words import ALPHANUMERIC, texts, words
from tillscope.sources.tables import table_path

WINDOW = 10
#: Windows that one pass over the documents looks for; a larger benchmark takes more passes.
WINDOWS_AT_ONCE = 200_000
#: Places compared at once.
PLACES = 1 << 20


class Anchors(NamedTuple):
    """Windows by ascending code of their rarest word. place: that word's place in the window; words: padded with 0; common: maps each code's low bits to whether any window has it."""

    codes: np.ndarray
    place: np.ndarray
    length: np.ndarray
    words: np.ndarray
    items: np.ndarray
    common: np.ndarray


def _marks(codes: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << 20, bool)
    marks[codes & np.uint64((1 << 20) - 1)] = True
    return marks


def _known(codes: np.ndarray, known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places of ``codes`` that are in ``known`` (ascending)."""
    at = np.flatnonzero(marks[codes & np.uint64((1 << 20) - 1)])
    return at[known[np.minimum(np.searchsorted(known, codes[at]), len(known) - 1)] == codes[at]] if len(known) else at[:0]


def windows(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct windows of all items as (item, words)."""
    rows = items.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                found = words(part, ALPHANUMERIC)
                rows = [(item, found.codes[i:min(i + WINDOW, b)].view(np.int64))
                        for item, a, b in zip(batch.column(0)[part.rows.start:part.rows.stop].to_pylist(), found.first[:-1], found.first[1:], strict=True)
                        for i in range(a, max(b - WINDOW + 1, min(a + 1, b)))]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["item", "words"])

    return rows.mapInArrow(cut, "item string, words array<long>").distinct()


def _anchors(docs: DataFrame, part: DataFrame) -> Anchors:
    """At most about WINDOWS_AT_ONCE windows come to the driver."""
    rows = part.toPandas()
    length = rows["words"].str.len().to_numpy(np.int64)
    table = np.zeros((len(rows), WINDOW), np.uint64)
    table[np.arange(WINDOW) < length[:, None]] = np.concatenate(rows["words"].tolist()).view(np.uint64)
    vocabulary = np.unique(table[np.arange(WINDOW) < length[:, None]])
    marks = _marks(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                codes = words(text, ALPHANUMERIC).codes
                total += np.bincount(np.searchsorted(vocabulary, codes[_known(codes, vocabulary, marks)]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = docs.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[counts["word"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    often = np.where(np.arange(WINDOW) < length[:, None], frequency[np.minimum(np.searchsorted(vocabulary, table), len(vocabulary) - 1)], np.iinfo(np.int64).max)
    place = often.argmin(1)
    codes = table[np.arange(len(table)), place]
    by = np.argsort(codes, kind="stable")
    return Anchors(codes[by], place[by], length[by], table[by], rows["item"].to_numpy(object)[by], _marks(codes))


def _matches(codes: np.ndarray, first: np.ndarray, text: np.ndarray, anchors: Anchors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words and numbers of the windows that occur."""
    at = _known(codes, anchors.codes, anchors.common)
    low, high = np.searchsorted(anchors.codes, codes[at]), np.searchsorted(anchors.codes, codes[at], "right")
    pairs = np.concatenate(([0], np.cumsum(high - low)))
    i = 0
    while i < len(at):
        j = max(i + 1, int(np.searchsorted(pairs, pairs[i] + PLACES, "right")) - 1)
        n = (high - low)[i:j]
        window = np.repeat(low[i:j] - (pairs[i:j] - pairs[i]), n) + np.arange(int(n.sum()))
        start = np.repeat(at[i:j], n) - anchors.place[window]
        of = np.repeat(text[at[i:j]], n)
        keep = (start >= first[of]) & (start + anchors.length[window] <= first[of + 1])
        start, window = start[keep], window[keep]
        for k in range(WINDOW):
            same = (anchors.length[window] <= k) | (codes[np.minimum(start + k, len(codes) - 1)] == anchors.words[window, k])
            start, window = start[same], window[same]
        yield start, window
        i = j


def find_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``passages``: n_words, runs (first word and end of each run of words in benchmark windows, flat) and items (ids as text).

    A window is ten consecutive words of an item; an item of fewer words is one window. Items without
    an id or without words are left out; NULL and empty texts have no words. Repeated rows each keep
    theirs. A column ``passages`` of ``docs`` is replaced.
    """
    docs = docs.drop("passages")
    found = written(windows(benchmark, item_column, item_text_column), "benchmark-windows")
    parts = -(-found.count() // WINDOWS_AT_ONCE)
    only_text = docs.select(F.col(text_column).cast("string").alias("text"))
    kind = "passages struct<n_words: long, runs: array<int>, items: array<string>>"
    schema = docs.select("*", F.lit(None).cast(kind.split(" ", 1)[1]).alias("passages")).schema
    result = docs.select("*", F.lit(None).cast(schema["passages"].dataType).alias("passages"))
    place = docs.columns.index(text_column)
    for k in range(max(1, parts)):
        anchors = _anchors(only_text, found.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == k)) if parts else None
        shared = docs.sparkSession.sparkContext.broadcast(anchors)

        def marked(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before = batch.column(len(batch.columns) - 1).to_pylist()
                for part in texts(batch.column(place).cast(pa.string())):
                    words_ = words(part, ALPHANUMERIC)
                    text, hit = words_.text_of(), np.zeros(len(words_.codes) + 1, np.int64)
                    items = [set(p["items"]) if p else set() for p in before[part.rows]]
                    for a, p in zip(words_.first, before[part.rows], strict=False):
                        np.add.at(hit, a + np.array(p["runs"] if p else [], np.int64), np.resize([1, -1], len(p["runs"]) if p else 0))
                    for start, window in _matches(words_.codes, words_.first, text, shared.value) if shared.value else ():
                        np.add.at(hit, start, 1)
                        np.add.at(hit, start + shared.value.length[window], -1)
                        for t, item in zip(text[start].tolist(), shared.value.items[window], strict=True):
                            items[t].add(item)
                    covered = np.cumsum(hit)[:-1] > 0
                    edge = np.concatenate(([False], covered[:-1])) if len(covered) else covered
                    edge[words_.first[:-1][words_.first[:-1] < len(edge)]] = False
                    starts = np.flatnonzero(covered & ~edge)
                    after = np.concatenate((covered[1:], [False])) if len(covered) else covered
                    after[words_.first[1:][words_.first[1:] > 0] - 1] = False
                    ends = np.flatnonzero(covered & ~after) + 1
                    runs = [[] for _ in items]
                    for t, a, b in zip(text[starts].tolist(), starts, ends, strict=True):
                        runs[t] += [int(a - words_.first[t]), int(b - words_.first[t])]
                    new = [{"n_words": int(n), "runs": r, "items": sorted(i)} for n, r, i in zip(np.diff(words_.first), runs, items, strict=True)]
                    rows = batch.slice(part.rows.start, len(items))
                    yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(new, _PASSAGES)], rows.schema.names)

        result = result.mapInArrow(marked, schema)
    return result


_PASSAGES = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def hit_words(passages: str = "passages") -> Column:
    """Number of words in benchmark windows."""
    runs = F.col(f"{passages}.runs")
    return F.aggregate(F.sequence(F.lit(0), F.size(runs)), F.lit(0).cast("long"),
                       lambda total, i: total + F.coalesce(F.get(runs, i) * F.when(i % 2 == 1, 1).otherwise(-1), F.lit(0)))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))).select(
        "doc_id", F.col("passages.n_words").alias("n_words"), hit_words().alias("n_hit"), F.col("passages.items").alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
