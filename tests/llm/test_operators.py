"""Every corpus operator on small made-up documents with NULLs, repeated rows and clashing columns, and on an empty table."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from tillscope.llm import decontamination, language, mixing, quality, repetition, scoring, similarity, tokens, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, source string, score double, size long, row string, id long, passages string"
LONG = " ".join(f"w{i}" for i in range(60))
# Made up for the test.
ROWS = [(1, LONG, "en", "a"), (2, LONG + " end", "en", "a"), (2, LONG + " end", "en", "a"), (3, None, None, None), (4, "", "en", "b"), (None, "the cat", "en", None),
        (5, "the same words " * 40, "en", "b"), (6, "le chat et le chien", "fr", "b"), (7, "x " + " ".join(f"w{i}" for i in range(20, 31)), None, "c")]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = [(*r, 0.5, 3, "x", 8, "y") for r in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, SCHEMA)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repetition(docs):
    found = collected(repetition.repetition(docs).select("doc_id", "n_words", "n_repeat_words", "kept"))
    assert len(found) == docs.count()
    if found:
        assert (5, 120, 120, False) in found and (1, 60, 0, True) in found and (3, 0, 0, False) in found


def test_a_long_copied_passage_is_enough_to_drop_a_text(spark):
    # Made up for the test: 110 words stand twice in 2,000, far below the limit on repeated words.
    words = [f"w{i}" for i in range(1890)]
    texts = [" ".join(words + words[:n]) for n in (90, 110)]
    found = repetition.repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.base_failed, r.longest_repeat, r.kept) for r in found] == [(False, 90, True), (False, 110, False)]


def test_passages(spark, docs):
    items = spark.createDataFrame([(10, " ".join(f"W{i}" for i in range(20, 31))), (11, "chien"), (12, None), (None, "cat")], "item_id long, text string")
    found = decontamination.find_passages(docs, items)
    assert found.columns[:-1] == docs.columns[:-1] and found.count() == docs.count()
    got = {r[0]: (r[1], r[2]) for r in found.select("doc_id", decontamination.hit_words(), "passages.items").collect()}
    if got:
        assert got[1] == (11, ["10"]) and got[7] == (11, ["10"]) and got[6] == (1, ["11"]) and got[3] == (0, []) and got[None] == (0, [])


def test_similar_documents(docs):
    found = collected(similarity.similar_documents(docs).select("id", "component_id"))
    assert len(found) == docs.count()
    if found:
        assert [r for r in found if r[0] in (1, 2)] == [(1, 1), (2, 1), (2, 1)] and (3, 3) in found and (6, 6) in found


def test_mix(docs):
    found = mixing.mix(docs, carry=docs.columns).collect()
    assert len(found) == docs.count()
    taken, target = {}, {}
    for r in found:
        assert r.taken <= 2 * r.size
        taken[r.row.source], target[r.row.source] = taken.get(r.row.source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in taken)


def test_tokens(docs):
    found = sorted(tokens.stored_tokens(docs).collect(), key=lambda r: r.start)
    assert len(found) == docs.count()
    coder = tokens.Encoder(tokens.tokenizer_file()).tokenizer
    at = 0
    for (doc_id, text, *_), r in zip(sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)), found, strict=False):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [0]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(data))
        at += len(ids)


def test_classifiers(spark, docs):
    # 1 is clean, 5 is not; a label that is neither 0 nor 1 says nothing.
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 0), (6, None), (99, 1)], "doc_id long, label int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        for known in (labels, labels.limit(0)):
            found = score(docs, known).collect()
            assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


def test_languages(docs):
    evidence = docs.select(F.struct("doc_id").alias("row"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    found = {r.row.doc_id: r for r in language.identify(evidence).collect()}
    if found:
        assert found[6].language == "fr" and found[1].language == "en" and not found[3].kept and not found[4].kept and found[1].kept


def test_text_scores(docs):
    found = {r.id: r for r in scoring.score_texts(docs, "doc_id IS NOT NULL").collect()}
    if found:
        words = [len(re.findall(r"\S+", r[1] or "")) + 1 for r in ROWS if r[0] is not None]
        assert found[1].train_tokens == sum(words) and found[1].n_tokens == 61 == found[1].n_known and found[None].n_known == 2
        assert all(r.score < 0 and r.base_score < 0 for r in found.values()) and found[3].bits_per_byte is None


@pytest.mark.parametrize("empty", [False, True])
def test_urls(spark, empty):
    rows = [(1, "https://www.Example.com/en/a?b"), (2, "http://x.example.com/en/"), (3, "http://good.org/"), (4, "http://bad.org/#x"), (5, None), (6, "no address"), (7, "ftp://a.net/es/")]
    links = [(rows[0][1], rows[2][1]), (rows[3][1], rows[6][1]), (None, None), ("x", "y")]
    pages = spark.createDataFrame([] if empty else [(*r, "h") for r in rows], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, spark.createDataFrame([] if empty else links, "source string, target string")).collect()}
    assert found == ({} if empty else {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("x.example.com", "/en/", "example.com/en/", "block"), 3: ("good.org", "/", None, "allow"),
        4: ("bad.org", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("a.net", "/es/", "net/es/", "block")})


def test_links_in_pages(spark):
    pages = spark.createDataFrame([("http://a", '<a href="/in"><a HREF=\'https://b.org/x\'>'), ("http://c", None)], "url string, html string")
    assert collected(urls.page_links(pages)) == [("http://a", "https://b.org/x")]


def test_text_scores_know_every_word_and_the_word_before(spark, monkeypatch):
    # Made up for the test: "b" follows "a" and "d" follows "c"; a tree of few words leaves most of them outside.
    rows = [(i, " ".join(["a b c d"] * 5 + [f"often{i % 7}"] * (1 + i % 7 * 3)), True) for i in range(70)] + [(100, "a b", False), (101, "a d", False), (102, "often6", False), (103, "often0", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    scores = lambda: {r.id: r.score for r in scoring.score_texts(docs, "train").collect()}
    whole = scores()
    assert whole[100] > whole[101] + 0.5
    monkeypatch.setattr(scoring, "TOGETHER", 200)  # shares out what follows common words
    shared = scores()
    assert len(shared) == len(rows) and shared[100] > shared[101] + 0.5
    monkeypatch.setattr(scoring, "TREE_WORDS", 4)
    few = scores()
    assert few[102] > few[103] + 0.5


def test_text_scores_leave_no_shuffle_files_of_written_tables(docs, monkeypatch):
    name, seen, written = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", {}, scoring.written
    monkeypatch.setattr(scoring, "written", lambda rows, job: seen.setdefault(job, docs.sparkSession.conf.get(name)) and written(rows, job))
    before = docs.sparkSession.conf.get(name)
    scoring.score_texts(docs, "doc_id IS NOT NULL").collect()
    assert {"token-counts", "text-scores"} <= set(seen) and set(seen.values()) == {"true"} and docs.sparkSession.conf.get(name) == before


def test_every_declared_language_is_learned(spark):
    # Made up for the test: 230 languages of ten words each; the last one has the fewest texts.
    codes = [a + b for a in "abcdefghij" for b in "abcdefghijklmnopqrstuvw"]
    text = lambda c: " ".join(f"{c}{i}{c}" for i in range(10))
    rows = [(f"{c}{k}", text(c), c) for c in codes for k in range(1 if c == codes[-1] else 2)] + [("new", text(codes[-1]), None)]
    evidence = spark.createDataFrame(rows, "row string, text string, declared string").select(
        F.struct("row").alias("row"), "text", "declared", F.lit(None).cast("string").alias("suffix"), F.lit(None).cast("string").alias("host"))
    found = {r.row.row: r.language for r in language.identify(evidence).collect()}
    assert found["new"] == codes[-1] and all(found[f"{c}0"] == c for c in codes)
