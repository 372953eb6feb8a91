"""Whitening of embeddings: coordinates along the leading components, with unit variance and no correlation.

Moments are summed over the partitions of the distinct vectors; only a matrix as wide as a vector reaches
the driver. There the spectrum is sliced: how many pivots of an LDL' factorisation of the shifted matrix
are positive tells how many eigenvalues lie above the shift. Halving intervals isolates each leading
eigenvalue, Rayleigh quotient iteration finds it, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.sources.tables import table_path

COMPONENTS = 4
#: Entries become whole multiples of one part in so many.
SCALE = 256


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``: the positive pivots of the shifted matrix, by Sylvester's law.

    Pivots are taken from the whole diagonal; where it is small beside the rest, a pair of rows
    makes one pivot, which has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        i = int(diagonal.argmax())
        others = np.abs(rest)
        np.fill_diagonal(others, 0)
        p, q = divmod(int(others.argmax()), len(rest))
        if diagonal[i] >= 0.64 * others[p, q]:
            pivot = [i]
            if not diagonal[i]:
                break
            above += int(rest[i, i] > 0)
        else:
            pivot = [p, q]
            above += 1
        columns = np.delete(rest[:, pivot], pivot, axis=0)
        rest = np.delete(np.delete(rest, pivot, axis=0), pivot, axis=1) - columns @ np.linalg.solve(rest[np.ix_(pivot, pivot)], columns.T)
    return above


def _iterate(matrix: np.ndarray, low: float, high: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near the middle of an interval and its unit vector, orthogonal to those ``found``."""
    size = max(np.abs(matrix).max(), np.finfo(float).tiny)
    value, vector, last = (low + high) / 2, start, np.inf
    for step in range(60):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + 4 * np.finfo(float).eps * size * np.eye(len(matrix)), vector)
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - quotient * vector)
        # The first steps keep to the middle, so that the vector turns towards the interval's own eigenvalue.
        value = quotient if step > 1 else value
        if step > 2 and error >= last / 2 and error < 1e-11 * size * len(matrix):
            break
        last = error
    return float(quotient), vector


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and a row for each unit eigenvector.

    Each vector's largest entry is positive. Of equal eigenvalues, any orthogonal vectors are given.
    """
    width = len(matrix)
    if not matrix.any():
        return np.zeros(min(count, width)), np.eye(min(count, width), width)
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    close = max(top, np.finfo(float).tiny) * 1e-13 * width
    values, vectors = np.zeros(0), np.zeros((0, width))
    start = np.random.default_rng(3).normal(size=width)
    for number in range(1, min(count, width) + 1):
        low, high = -top - close, top + close
        n_low, n_high = width, 0
        while True:
            if n_low == number and n_high == number - 1 or high - low <= close:
                value, vector = _iterate(matrix, low, high, vectors, start)
                if high - low <= close or (low <= value <= high and count_above(matrix, value - close) >= number > count_above(matrix, value + close)):
                    break
            middle = (low + high) / 2
            n = count_above(matrix, middle)
            low, n_low, high, n_high = (middle, n, high, n_high) if n >= number else (low, n_low, middle, n)
        values = np.append(values, max(value, 0.0))
        vectors = np.vstack((vectors, vector * np.sign(vector[np.abs(vector).argmax()])))
    return values, vectors


class Whitening(NamedTuple):
    """Number, sums and mean of the distinct vectors; rows that take a centred vector to its coordinates; variances and their total."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float
    identity_error: float


def scaled_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Id and scaled whole-number vector ``x`` of every row with a vector of finite entries of the commonest length.

    Rows with another length, an empty or a NULL vector, or a NULL or non-finite entry are left out. Result columns: id, x.
    """
    vector = F.col(vector_column).cast("array<double>")
    whole = rows.select(F.col(id_column).alias("id"), vector.alias("v")).where(
        "size(v) > 0 AND forall(v, c -> c IS NOT NULL AND abs(c) < double('Infinity'))")
    common = whole.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.where(F.size("v") == (common["width"] if common else 0)).select("id", F.transform("v", lambda c: F.floor(c * SCALE)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _summed(vectors: DataFrame, moments: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of a small matrix that ``moments`` gives for some of them; tasks send one line each for every row of it."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(moments(_matrix(batch.column(0))) for batch in batches if len(batch))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["line", "sums"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": rows["line"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    kind = "line int, sums array<double>"
    lines = vectors.select("x").mapInArrow(partial, kind).groupBy("line").applyInPandas(added, kind).toPandas()
    return np.stack(lines.sort_values("line")["sums"])


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct values of ``x``; None without any."""
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    sums = [r["s"] for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).orderBy("pos").collect()]
    if not sums:
        return None
    n = distinct.count()
    mean = np.array([float(s / n) for s in sums])
    matrix = _summed(distinct, lambda x: (x - mean).T @ (x - mean)) / n
    values, vectors_ = leading((matrix + matrix.T) / 2, count)
    total = float(np.trace(matrix))
    # Variance that is only rounding has no direction.
    used = values > 1e-12 * total
    axes = vectors_[used] / np.sqrt(values[used])[:, None]
    error = 0.0
    if len(axes):
        found = _summed(distinct, lambda x: np.column_stack(((x - mean) @ axes.T, np.ones(len(x)))).T @ ((x - mean) @ axes.T)) / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(axes))).max())
    return Whitening(n, np.array([int(s) % (1 << 64) for s in sums], np.uint64).view(np.int64), mean, axes, values[used], total, error)


def whiten(rows: DataFrame, count: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the ``count`` components of most variance, learned from the distinct vectors.

    Entries are taken as whole multiples of 1/256, rounded down. Which rows are left out, ``scaled_vectors`` says;
    repeated rows each give a row but are learned from once. Components beyond the vectors' variance are missing,
    so equal vectors have none. Result columns: id, n (distinct vectors), deviation (squared distance
    from the mean, times n squared; exact, NULL beyond 2**62), whitened, explained (share of the variance by component), identity_error
    (largest difference between the covariance of the coordinates and the identity).
    """
    vectors = scaled_vectors(rows, id_column, vector_column)
    model = fit(vectors, count)
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                centred = x - model.mean
                exact = (((x * model.n) - model.sums) ** 2).sum(axis=1)
                fits = ((centred * model.n) ** 2).sum(axis=1) < 2.0 ** 62
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact, mask=~fits), pa.array(list(centred @ model.axes.T), pa.list_(pa.float64()))],
                                                 ["id", "deviation", "whitened"])

    n, shares, error = (model.n, (model.values / model.total if model.total else model.values).tolist(), model.identity_error) if model else (0, [], 0.0)
    return vectors.mapInArrow(projected, schema).select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each usable embedding and each of the four leading components."""
    found = whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select("id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "coordinate")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", F.col("coordinate").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")
