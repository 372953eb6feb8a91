"""Every stage of the pipeline on odd documents: columns of all names, NULLs, repeated rows, empty and very long texts."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _key string, key int, row string, passages string, `a.b` int"
# Made up for the test.
EN = " ".join(f"word{i}" for i in range(80))
FR = " ".join(f"mot{i}" for i in range(80))
ROWS = {1: (EN, "en", "a"), 2: (EN + " end", "en", "a"), 3: (None, None, "en"), 4: ("", "en", None), 5: (FR, "fr", "b"), 6: ("x y " * 60_000, "en", "b"),
        7: (" \n", None, None), 8: (FR[:200] + " " + " ".join(f"item{i}" for i in range(12)), "fr", "b"), None: (EN.upper() + " more words here", "en", "a")}


@pytest.fixture()
def tables(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(f"Item{i}" for i in range(11))), (None, EN)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.fixture()
def docs(spark):
    rows = [(i, *r, "k", 1, None, "p", 2) for i, r in ROWS.items()]
    return spark.createDataFrame(rows + [rows[0], rows[4]], SCHEMA)


def ids(kept, docs):
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = kept.collect()
    assert all((r["_key"], r["key"], r["row"], r["passages"], r["a.b"]) == ("k", 1, None, "p", 2) and r.text == ROWS[r.doc_id][0] for r in found)
    return sorted((r.doc_id or 0) for r in found)


def test_language(spark, docs, tables):
    # Rows that differ only in which column is NULL are not confused: 3, 4 and 7 go for want of words.
    assert ids(pipeline.recognised_language(spark, docs, tables), docs) == [0, 1, 1, 2, 5, 5, 6, 8]


def test_one_of_each(spark, docs, tables):
    found = ids(pipeline.one_of_each(spark, docs, tables), docs)
    assert len([i for i in found if i in (0, 1, 2)]) == 1 and [i for i in found if i > 2] == [3, 4, 5, 6, 7, 8]


def test_benchmark(spark, docs, tables):
    assert ids(pipeline.without_benchmark(spark, docs, tables), docs) == [0, 1, 1, 2, 3, 4, 5, 5, 6, 7]


def test_mix(spark, docs, tables):
    found = ids(pipeline.mixed_sources(spark, docs, tables), docs)
    assert found and not {3, 4, 7} & set(found) and max(found.count(i) for i in (2, 5, 6, 8)) <= 4


def test_token_ids(spark, docs, tables):
    found = pipeline.token_ids(spark, docs, tables).orderBy("start").collect()
    assert len(found) == len(ROWS) + 2 and [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]


def test_stages_take_empty_tables(spark, docs, tables):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).collect() == []
