"""Quality score of a text from its statistics.

Random Fourier features approximate a Gaussian kernel over a text's statistics. Each partition sums
its share of the normal equations, so that one small solve gives the ridge weights however many
texts are labelled; scores of texts that a fold's weights have not seen are then calibrated by
isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.folds import fold
from tillscope.llm.tables import written
from tillscope.llm.words import SPACED_LOWER, Texts, mixed, span_codes, sums, texts, words
from tillscope.sources.tables import table_path

FEATURES = 256
RIDGE = 1e-3
#: Parts of the labelled texts; each part is calibrated with weights from the others.
PARTS = 3
#: Steps of the calibration's input.
STEPS = 400
THRESHOLD = 0.3
STATISTICS = ("log words", "word length", "signs", "bars", "exclamation marks", "capitals", "digits", "full stops and commas",
              "line ends", "words equal to the one before", "different words", "words ending in a sign", "bytes beyond ASCII", "words of one character")


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


_CAPITALS, _DIGITS = _bytes(bytes(range(65, 91))), _bytes(b"0123456789")
_SIGNS, _STOPS = _bytes(b"#*$%&<>@^_=+~\\/{}[]"), _bytes(b".,")


def statistics(part: Texts) -> np.ndarray:
    """One row per text with the values that STATISTICS names; shares are of its words or bytes, and an empty text has zeros."""
    found, data = words(part, SPACED_LOWER), part.data
    n, size = np.maximum(np.diff(found.first), 1), np.maximum(np.diff(part.offsets), 1)
    text, lengths = found.text_of(), found.ends - found.starts
    same = np.zeros(len(text), bool)
    same[1:] = (found.codes[1:] == found.codes[:-1]) & (text[1:] == text[:-1])
    _, first = np.unique(mixed(found.codes + text.astype(np.uint64)), return_index=True)
    last = data[found.ends - 1]
    count = lambda table: sums(table[data], part.offsets)
    return np.column_stack((
        np.log1p(np.diff(found.first)), np.log1p(sums(lengths, found.first) / n), np.sqrt(count(_SIGNS) / size), np.sqrt(count(_bytes(b"|")) / n),
        np.sqrt(count(_bytes(b"!")) / n), np.sqrt(count(_CAPITALS) / size), np.sqrt(count(_DIGITS) / size), np.sqrt(count(_STOPS) / n),
        np.sqrt(count(_bytes(b"\n")) / n), np.sqrt(sums(same, found.first) / n), np.bincount(text[first], minlength=len(n)) / n,
        np.sqrt(sums(_SIGNS[last], found.first) / n), sums(data > 127, part.offsets) / size, sums(lengths == 1, found.first) / n))


class Model(NamedTuple):
    """Scale of the statistics, weights of the features, and the calibration as points of a rising line."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    shares: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        return np.interp(features(values, self.centre, self.spread) @ self.weights, self.points, self.shares)


def features(values: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Cosines at fixed random frequencies; their products approximate a Gaussian kernel of the scaled statistics."""
    random = np.random.default_rng(5)
    scaled = np.clip((values - centre) / spread, -5, 5)
    frequencies = random.normal(0, 1 / np.sqrt(values.shape[1]), (values.shape[1], FEATURES - 1))
    waves = np.cos(scaled @ frequencies + random.uniform(0, 2 * np.pi, FEATURES - 1)) * np.sqrt(2 / FEATURES)
    return np.column_stack((np.ones(len(values)), waves))


def rising(counts: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Shares of hits that never fall from one step to the next, nearest to the observed ones (pooled adjacent violators)."""
    pools: list[list[float]] = []
    for i, (n, k) in enumerate(zip(counts, hits, strict=True)):
        pools.append([n, k, i])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, k, i = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + k, i]
    shares, at = np.empty(len(counts)), 0
    for n, k, end in pools:
        shares[at:int(end) + 1], at = k / n, int(end) + 1
    return shares


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.array(batch.column(0).flatten(), np.float64).reshape(-1, len(STATISTICS))
    return values, np.array(batch.column(1), np.float64), np.array(batch.column(2), np.int64)


def fit(labelled: DataFrame) -> Model | None:
    """Learn from rows of (values, label 0 or 1, part below PARTS); None if there are none."""
    width = len(STATISTICS)
    moments = labelled.select([f(F.col("values")[i]).alias(f"{f.__name__}{i}") for i in range(width) for f in (F.avg, F.stddev_pop)] + [F.count("*").alias("n")]).first()
    if not moments["n"]:
        return None
    centre = np.array([moments[f"avg{i}"] for i in range(width)])
    spread = np.maximum([moments[f"stddev_pop{i}"] for i in range(width)], 1e-3)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, FEATURES, FEATURES + 1))
        for batch in batches:
            values, label, part = _rows(batch)
            for i in range(PARTS):
                own = features(values[part == i], centre, spread)
                total[i] += own.T @ np.column_stack((own, label[part == i]))
        grid = total.reshape(-1, FEATURES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(grid), dtype=np.int32)), pa.array(list(grid))], ["line", "sums"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": rows["line"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    lines = labelled.mapInArrow(summed, "line int, sums array<double>").groupBy("line").applyInPandas(added, "line int, sums array<double>").toPandas()
    total = np.stack(lines.sort_values("line")["sums"]).reshape(PARTS, FEATURES, FEATURES + 1)

    def solve(equations: np.ndarray) -> np.ndarray:
        penalty = RIDGE * max(equations[0, 0], 1) * np.eye(FEATURES)
        penalty[0, 0] = 1e-9
        return np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])

    weights, others = solve(total.sum(0)), np.stack([solve(total.sum(0) - t) for t in total])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, STEPS))
        for batch in batches:
            values, label, part = _rows(batch)
            guess = np.einsum("ij,ij->i", features(values, centre, spread), others[part])
            step = np.clip((guess + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(int)
            counts += [np.bincount(step, minlength=STEPS), np.bincount(step, label, STEPS)]
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["step", "n", "hits"])

    steps = (labelled.mapInArrow(placed, "step long, n double, hits double").groupBy("step").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
             .orderBy("step").toPandas())
    points = (steps["step"].to_numpy() + 0.5) / STEPS * 2 - 0.5
    return Model(centre, spread, weights, points, rising(steps["n"].to_numpy(), steps["hits"].to_numpy()))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Quality of every text, from 0 to 1; higher means that label 1 is likelier.

    ``labels`` has an id and ``label`` (0 or 1; other values are left out); statistics of all labelled texts
    are learned from. Empty and NULL texts are scored like any other, by statistics of zero. Without
    labels every score is 0.5. Repeated rows each give a row. Result columns: id, score.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows.start:part.rows.stop], pa.array(list(statistics(part)), pa.list_(pa.float64()))], ["id", "values"])

    known = written(rows.mapInArrow(measured, f"id {kind}, values array<double>"), "text-statistics")
    labels = labels.where(F.col("label").isin(0, 1)).select(F.col(id_column).alias("label_id"), "label")
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    model = fit(written(known.join(labels, F.col("id") == F.col("label_id")).select("values", "label", part.alias("part")), "labelled-statistics"))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(1).flatten(), np.float64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values) if model else np.full(len(values), 0.5))], ["id", "score"])

    return known.mapInArrow(scored, f"id {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return score_quality(spark.read.parquet(table_path(tables_dir, "documents")), labels).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
