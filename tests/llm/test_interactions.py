"""The filter audit against a plain simulation of every order."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tillscope.llm import interactions

LONG = " ".join(f"word{i}" for i in range(250))
# Made up for the test: copies across parts, a NULL text beside an empty one, capitals, signs and repeated words.
ROWS = [(5, LONG, "a"), (2, LONG, "b"), (9, LONG, None), (1, None, "a"), (3, "", "b"), (4, LONG + " #", ""), (6, LONG.upper(), "a"), (7, "same " * 300, "b"),
        (8, "same " * 300 + "%", "a"), (10, "É B　c", "c"), (11, LONG + " x" * 20, "a")]
LABELS = [(5, 1, 0), (2, 1, 1), (9, 0, 1), (6, 1, 1), (8, None, 1), (1, 1, None), (77, 1, 1)]


def simulated():
    quality, toxic = {i: q == 1 for i, q, _ in LABELS}, {i: t == 1 for i, _, t in LABELS}
    fails = {}
    for i, text, _ in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = "".join(f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text), "E": any((t or "") == text and j < i for j, t, _ in ROWS)}.items() if failed)
    result, by_filter = {}, Counter()
    for part in {p or "" for _, _, p in ROWS}:
        ids = [i for i, _, p in ROWS if (p or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                redundant = sum(f in fails[i] for i in ids) - len(gone)
                left -= gone
                by_filter[part, f] += len(gone)
                result[part, order, step] = (len(left), len(gone), redundant, sum(fails[i] == f for i in ids),
                                             sum(quality.get(i, False) for i in gone), sum(toxic.get(i, False) for i in gone))
    return {(p, o, s): (*r, by_filter[p, o[s - 1]]) for (p, o, s), r in result.items()}


def test_every_step_of_every_order(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, source string, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = interactions.interactions(interactions.failure_counts(docs, labels), "ABCDE").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == simulated() and len(found) == 4 * 600


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, "x", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = interactions.failure_counts(docs, labels)
    assert {r.E: r.n for r in counts.groupBy("E").agg(F.sum("n").alias("n")).collect()} == {False: 1, True: 2}
    assert interactions.interactions(interactions.failure_counts(docs.limit(0), labels), "ABCDE").collect() == []


def test_fields_hold_very_large_counts(spark):
    n = 1 << 60
    counts = spark.createDataFrame([("a", True, False, True, False, n), ("a", True, True, False, False, n - 1), (None, False, None, None, None, 1)],
                                   "part string, x boolean, y boolean, good boolean, toxic boolean, n long")
    found = {tuple(r[:3]): tuple(r[3:]) for r in interactions.interactions(counts, ["x", "y"]).collect()}
    # y first: it removes the second kind of row, and x what is left.
    assert found["a", "yx", 1] == (n, n - 1, 0, 0, 0, 0, n - 1)
    assert found["a", "yx", 2] == (0, n, n - 1, n, n, 0, 3 * n - 1)
    assert found["", "xy", 2] == (1, 0, 0, 0, 0, 0, 0)
