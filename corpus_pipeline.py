"""From raw documents to token ids, in five stages.

Texts in no recognised language go, one of each group of near copies stays, texts that hold
benchmark passages go, sources are mixed to their target weights, and what is left is written as token ids.
Each stage reads what the one before has written, so a stage can be run again on its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.decontamination import find_passages
from tillscope.llm.language import identify
from tillscope.llm.mixing import mix
from tillscope.llm.similarity import similar_documents
from tillscope.llm.tables import written
from tillscope.llm.tokens import stored_tokens
from tillscope.sources.tables import table_path


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _code(docs: DataFrame) -> Column:
    """A code that only equal rows share. A NULL adds nothing to a hash, so each column also says whether it is NULL."""
    return F.xxhash64(*[part for c in _columns(docs) for part in (c.isNull(), c)])


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as the column ``row``, beside its ``text`` and ``key``, so that no column can clash with those of a stage."""
    return docs.select(_code(docs).alias("key"), F.col("text").cast("string").alias("text"), F.struct(*_columns(docs)).alias("row"))


def _rows(kept: DataFrame) -> DataFrame:
    return kept.select("row.*")


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised, judged by text, declared language and source.

    NULL, empty and wordless texts go. Equal rows are judged alike, and each of them stays or goes.
    """
    evidence = docs.select(_code(docs).alias("row"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    rejected = written(identify(evidence).where("NOT kept").select(F.col("row").alias("key")).distinct(), "unrecognised")
    return _rows(_whole(docs).join(rejected, "key", "left_anti"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams are at least 80 % the same, and one of equal rows.

    Texts without words are in no group: all stay, but for equal rows. Which document stays doesn't depend on its id.
    """
    whole = _whole(docs)
    found = written(similar_documents(whole.select("key", "text"), id_column="key"), "near-copies")
    others = written(found.where("id <> component_id").select(F.col("id").alias("key")).distinct(), "other-copies")
    repeated = written(found.where("id = component_id").groupBy(F.col("id").alias("key")).count().where("count > 1").select("key"), "repeated-rows")
    once = whole.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return _rows(whole.join(others.union(repeated), "key", "left_anti").union(once))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item. Texts without words hold none; equal rows are judged alike."""
    found = find_passages(_whole(docs).select("key", "text"), spark.read.parquet(table_path(tables_dir, "benchmark")))
    holding = written(found.where(F.size("passages.runs") > 0).select("key").distinct(), "benchmark-copies")
    return _rows(_whole(docs).join(holding, "key", "left_anti"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it. Texts without words are taken 0 times; equal rows count as documents of their own."""
    mixed = mix(docs.select(_code(docs).alias("doc_id"), "text", "source", F.struct(*_columns(docs)).alias("whole")), carry=["whole"]).where("copies > 0")
    return mixed.select("row.whole", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("whole.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token ids."""
    return stored_tokens(docs)


STAGES = [
    ("language ID", recognised_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID output", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
