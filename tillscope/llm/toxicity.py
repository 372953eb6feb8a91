"""Toxicity score of a text by its words and their beginnings.

A logistic regression over the words that tell most is fitted so that swapping an identity term for
another of its kind in a labelled text hardly changes the score. Neutral mentions of a group then
don't count as toxic, even where labelled toxic texts mention it more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.folds import fold
from tillscope.llm.tables import written
from tillscope.llm.words import ALPHANUMERIC, Texts, mixed, span_codes, texts, words
from tillscope.sources.tables import table_path

#: Terms that name groups of people; a term is swapped for the next one in its line.
IDENTITIES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("she", "he"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight"), ("lesbian", "heterosexual"), ("transgender", "cisgender"),
    ("immigrants", "natives"), ("immigrant", "native"), ("african", "european", "american", "mexican", "chinese", "indian"),
    ("old", "young"), ("blind", "sighted"), ("deaf", "hearing"),
)
#: Labelled texts to learn from at most, chosen by a hash of their ids.
SAMPLE = 20_000
TERMS = 512
BEGINNINGS = (4, 5, 6)
RIDGE = 0.3
SWAP_PENALTY = 10.0
THRESHOLD = 0.5


def terms(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all lower-case words and of their first 4, 5 and 6 bytes, and the number of each one's text."""
    found = words(part, ALPHANUMERIC)
    text, values = found.text_of(), ALPHANUMERIC.codes[part.data]
    codes, of = [found.codes], [text]
    for size in BEGINNINGS:
        longer = found.ends - found.starts > size
        starts = found.starts[longer]
        codes.append(mixed(span_codes(values, starts, starts + size) + np.uint64(size)))
        of.append(text[longer])
    return np.concatenate(codes), np.concatenate(of)


def present(part: Texts, chosen: np.ndarray) -> np.ndarray:
    """Matrix of texts by ``chosen`` terms (ascending codes): 1 where the term occurs."""
    codes, text = terms(part)
    result = np.zeros((len(part.offsets) - 1, len(chosen)), np.float32)
    if len(chosen) and len(codes):
        at = np.minimum(np.searchsorted(chosen, codes), len(chosen) - 1)
        hit = chosen[at] == codes
        result[text[hit], at[hit]] = 1
    return result


def swapped(text: str | None, identities: Sequence[Sequence[str]] = IDENTITIES) -> str:
    """The text with each identity term replaced by the next of its line."""
    other = {term: line[(i + 1) % len(line)] for line in identities for i, term in enumerate(line)}
    return re.sub(r"[A-Za-z]+", lambda m: other.get(m.group().lower(), m.group()), text or "")


def _codes_of(terms_: Iterable[str]) -> np.ndarray:
    return np.unique(np.concatenate([terms(p)[0] for p in texts(pa.array(sorted(terms_)))] or [np.zeros(0, np.uint64)]))


def solve(x: np.ndarray, label: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Logistic weights, the constant first. ``change``: by how much swapping alters each row of ``x``; score changes are penalised."""
    x = np.column_stack((np.ones(len(x)), x))
    change = np.column_stack((np.zeros(len(change)), change))
    fixed = SWAP_PENALTY * change.T @ change + RIDGE * np.eye(x.shape[1])
    fixed[0, 0] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed, x.T @ (label - p) - fixed @ w)
        w += step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-5:
            break
    return w


def fit(labelled: DataFrame, identities: Sequence[Sequence[str]] = IDENTITIES) -> tuple[np.ndarray, np.ndarray]:
    """Ascending codes of the chosen terms and their weights, after the constant, from at most SAMPLE rows of (text, label)."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = np.array(batch.column(1), np.int64)
            for part in texts(batch.column(0), 1 << 22):
                codes, text = terms(part)
                _, once = np.unique(mixed(codes + text.astype(np.uint64)), return_index=True)
                found, which = np.unique(codes[once], return_inverse=True)
                toxic = np.bincount(which, label[part.rows][text[once]], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(which, minlength=len(found))), pa.array(toxic)], ["term", "n", "toxic"])

    rows, hits = labelled.select(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(1)
    # How far the texts with a term differ from all texts in their share of toxic ones (chi-squared).
    expected = F.col("n") * (hits / rows)
    table = labelled.mapInArrow(counted, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    tells = (table.where("n > 1").withColumn("differs", (F.col("toxic") - expected) ** 2 / (expected + 1e-9) / (1 - F.col("n") / (rows + 1)))
             .orderBy(F.desc("differs"), "term").limit(TERMS).toPandas())
    chosen = np.union1d(tells["term"].to_numpy(np.int64).view(np.uint64), _codes_of({t for line in identities for t in line}))

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1)
            for part in texts(batch.column(0)):
                x = present(part, chosen)
                other = next(texts(pa.array([swapped(t, identities) for t in batch.column(0)[part.rows.start:part.rows.stop].to_pylist()], pa.string()), 1 << 40))
                change = x - present(other, chosen)
                pack = lambda m: pa.array([np.flatnonzero(r).astype(np.int32) for r in m], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([label[part.rows.start:part.rows.stop], pack(x), pack(change > 0), pack(change < 0)], ["label", "has", "loses", "gains"])

    found = labelled.mapInArrow(marked, "label int, has array<int>, loses array<int>, gains array<int>").toPandas()

    def matrix(column: str) -> np.ndarray:
        result = np.zeros((len(found), len(chosen)), np.float32)
        result[np.repeat(np.arange(len(found)), found[column].str.len()), np.concatenate(found[column].tolist()).astype(int)] = 1
        return result

    return chosen, solve(matrix("has"), found["label"].to_numpy(float), matrix("loses") - matrix("gains"))


def score_toxicity(docs: DataFrame, labels: DataFrame, identities: Sequence[Sequence[str]] = IDENTITIES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Toxicity of every text, from 0 to 1; higher means that label 1 is likelier.

    ``labels`` has an id and ``label`` (0 or 1; other values are left out). NULL and empty texts get the
    score of a text without any telling word, and so does every text if nothing is labelled. Repeated
    rows each give a row. Result columns: id, score.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = (labels.where(F.col("label").isin(0, 1)).select(F.col(id_column).alias("label_id"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("label_id"), "label_id", "label").limit(SAMPLE))
    chosen, weights = fit(written(rows.join(F.broadcast(sample), F.col("id") == F.col("label_id")).select("text", "label"), "labelled-texts"), identities)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                score = 1 / (1 + np.exp(-np.clip(weights[0] + present(part, chosen) @ weights[1:], -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows.start:part.rows.stop], pa.array(score)], ["id", "score"])

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones outside the held-out fifth."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(spark.read.parquet(table_path(tables_dir, "documents")), labels).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
