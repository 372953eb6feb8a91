"""Language of a text, by Bayes' rule over what the text, its markup and its address say.

The likelihood of a text is learned from all texts by their declared languages. How far a declared
language and an address suffix can be trusted is counted against what the texts themselves say. A
host's prior is smoothed towards its parent domain's, and that towards the corpus's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import written
from tillscope.llm.words import ALPHANUMERIC, Texts, mixed, span_codes, texts, words
from tillscope.sources.tables import table_path

#: Hashed features: whole words and their first three and last three bytes.
FEATURES = 1 << 16
#: Bytes of text whose features are counted at once.
COUNTED_BYTES = 1 << 22
#: The features of a text depend on each other; together they count as no more than so many independent ones.
EVIDENCE = 40
#: Texts of a parent domain that weigh as much as a host's own ones.
SMOOTHING = 20.0
MIN_CONFIDENCE = 0.5


def _features(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(part, ALPHANUMERIC)
    values, text = ALPHANUMERIC.codes[part.data], found.text_of()
    first = mixed(span_codes(values, found.starts, np.minimum(found.starts + 3, found.ends)) + np.uint64(1))
    last = mixed(span_codes(values, np.maximum(found.ends - 3, found.starts), found.ends) + np.uint64(2))
    return (np.concatenate((found.codes, first, last)) & np.uint64(FEATURES - 1)).astype(np.int64), np.tile(text, 3)


def identify(rows: DataFrame) -> DataFrame:
    """``rows`` of (row, text, declared, suffix, host) with the columns language, confidence and kept, without the text.

    ``row`` is a struct that comes back as it is. Any of the others may be NULL: then it says nothing. A
    text without a word, or whose best language has a probability under one half, isn't kept. Without
    any declared language nothing can be learned: language is NULL and nothing is kept.
    """
    spark = rows.sparkSession
    primary = F.lower(F.regexp_extract(F.trim("declared"), "^[A-Za-z]{2,3}", 0))
    rows = rows.withColumn("declared", F.when(primary != "", primary))
    languages = sorted(r["declared"] for r in rows.where("declared IS NOT NULL").select("declared").distinct().collect())
    number = {x: i for i, x in enumerate(languages)}

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array([number.get(x, -1) for x in batch.column(1).to_pylist()])
            for part in texts(batch.column(0), COUNTED_BYTES):
                feature, text = _features(part)
                of = known[part.rows][text]
                seen, n = np.unique((of * FEATURES + feature)[of >= 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["place", "n"])

    # Only the features that a language has are kept, so rare ones take little room.
    lines = []
    if languages:
        counts = rows.select("text", "declared").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas().sort_values("place")
        place, n = counts["place"].to_numpy(np.int64), counts["n"].to_numpy(float)
        first = np.searchsorted(place, np.arange(len(languages) + 1) * FEATURES)
        for i, (start, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
            total = np.log(n[start:end].sum() + 0.1 * FEATURES)
            lines.append(((place[start:end] - i * FEATURES).astype(np.int32), (np.log(n[start:end] + 0.1) - total).astype(np.float32), np.float32(np.log(0.1) - total)))
    shared = spark.sparkContext.broadcast(lines)

    def line(features: np.ndarray, logs: np.ndarray, other: np.float32) -> np.ndarray:
        """Log-probability of every feature in one language."""
        full = np.full(FEATURES, other)
        full[features] = logs
        return full

    kept = rows.select("row", "text", "declared", F.lower("suffix").alias("suffix"), F.lower("host").alias("host"))
    schema = kept.drop("text").withColumns({"says": F.lit(None).cast("array<double>"), "words": F.lit(None).cast("long")}).schema

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(1)):
                feature, text = _features(part)
                n = np.bincount(text, minlength=len(part.offsets) - 1)
                says = np.stack([np.bincount(text, line(*x)[feature], len(n)) for x in shared.value], 1) if languages else np.zeros((len(n), 0))
                says *= np.minimum(1, EVIDENCE / np.maximum(n, 1))[:, None]
                own = batch.slice(part.rows.start, len(n))
                yield pa.RecordBatch.from_arrays([own.column(0), *own.columns[2:], pa.array(list(says), pa.list_(pa.float64())), pa.array(n)], schema.names)

    said = written(kept.mapInArrow(judged, schema), "language-evidence")
    if not languages:
        return said.select("row", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    best = lambda c: (F.array_position(c, F.array_max(c)) - 1).cast("int")
    votes = said.where("words > 0").withColumn("l", best(F.col("says")))
    parent = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    size, indexes = len(languages), F.sequence(F.lit(0), F.lit(len(languages) - 1))

    def shares(column: Column, name: str) -> DataFrame:
        """Number of texts in each language, by ``column``."""
        one = votes.where(column.isNotNull()).groupBy(column.alias(name), "l").count()
        pairs = one.groupBy(name).agg(F.map_from_entries(F.collect_list(F.struct("l", "count"))).alias("m"))  # no more entries than languages
        return pairs.select(name, F.transform(indexes, lambda i: F.coalesce(F.col("m")[i], F.lit(0)).cast("double")).alias(f"by_{name}"))

    total = np.zeros(size)
    for r in votes.groupBy("l").count().collect():
        total[r["l"]] = r["count"]
    overall = F.array(*[F.lit(float(x)) for x in (total + 0.5) / (total.sum() + 0.5 * size)])
    counts = F.array(*[F.lit(float(x)) for x in total])
    # P(declared | language) and P(suffix | language); every value may also stand by mistake.
    joined = said.withColumn("parent", F.when(parent != "", parent))
    for column, name in ((F.col("declared"), "declared"), (F.col("suffix"), "suffix"), (F.when(parent != "", parent), "parent"), (F.col("host"), "host")):
        joined = joined.join(shares(column, name), name, "left")
    at = lambda name, i: F.coalesce(F.get(f"by_{name}", i), F.lit(0.0))
    given = lambda name, i: F.when(F.col(f"by_{name}").isNull(), 0.0).otherwise(F.log((at(name, i) + 0.5) / (F.get(counts, i) + 1)))
    whole = lambda name: F.coalesce(F.aggregate(f"by_{name}", F.lit(0.0), lambda a, b: a + b), F.lit(0.0))
    prior = lambda i: ((at("host", i) + SMOOTHING * (at("parent", i) + SMOOTHING * F.get(overall, i)) / (whole("parent") + SMOOTHING)) / (whole("host") + SMOOTHING))
    fused = joined.withColumn("fused", F.transform(indexes, lambda i: F.get("says", i) + given("declared", i) + given("suffix", i) + F.log(prior(i))))
    top_ = F.array_max("fused")
    names = F.array(*[F.lit(x) for x in languages])
    confidence = 1 / F.aggregate("fused", F.lit(0.0), lambda a, b: a + F.exp(b - top_))
    return fused.select("row", F.get(names, best(F.col("fused"))).alias("language"), confidence.alias("confidence"),
                        ((F.col("words") > 0) & (confidence >= MIN_CONFIDENCE)).alias("kept"))


def page_evidence(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> list[Column]:
    """Columns text, declared, suffix and host of web pages."""
    html = F.regexp_replace(F.col(html_column), r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " ")
    host = F.regexp_extract(F.col(url_column), r"(?s)^.*?://([^/?#:]*)", 1)
    return [F.regexp_replace(html, r"<[^>]*>|&\w+;", " ").alias("text"), F.regexp_extract(html_column, r"(?i)<html[^>]*\slang=[\"']?([A-Za-z-]+)", 1).alias("declared"),
            F.regexp_extract(host, r"\.([A-Za-z]+)$", 1).alias("suffix"), host.alias("host")]


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and of every web page, judged together.

    A document's declared language is its ``lang`` and its host is its source; a page's are read from its
    markup and address. Either doc_id or page_id is set.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("long").alias("page_id")).alias("row"), "text", F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    pages = pages.select(F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("page_id").cast("long").alias("page_id")).alias("row"), *page_evidence(pages))
    return identify(docs.unionByName(pages)).select("row.*", "language", "confidence", "kept")
