"""Groups of similar documents against a comparison of all pairs."""

import random

import pytest

from tillscope.llm import components, similarity


def made_up_texts():
    """Made up for the test: near copies at all distances, a passage that many texts share, chains of copies, short and odd texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = pick.choices(words, k=60)
    rows = []
    for _ in range(60):
        base = pick.choices(words, k=pick.choice([3, 8, 40, 150, 400]))
        rows.append(base)
        for _ in range(pick.choice([0, 1, 3])):
            base = list(base)
            for _ in range(pick.choice([1, 1, len(base) // 60 + 1, len(base) // 25 + 1])):
                base[pick.randrange(len(base))] = pick.choice(words)
            rows.append(base)
    rows += [pick.choices(words, k=90) + passage + pick.choices(words, k=90) for _ in range(80)]
    rows += [passage * 3 + pick.choices(words, k=2) for _ in range(30)]
    return [" ".join(r) for r in rows] + [None, "", " \n", "one", "ONE", "one two", "one two", "one two three four", "one two three four five"]


@pytest.mark.parametrize("size,percent", [(5, 80), (3, 90)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    lowest = list(range(len(texts)))

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    links = 0
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                links += a != sets[j]
                x, y = sorted((root(i), root(j)))
                lowest[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.id: (r.n_ngrams, r.component_id) for r in similarity.similar_documents(docs, size, percent).collect()}
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)} and links > 50


def test_only_ids_that_choose_texts_are_broadcast(spark, monkeypatch):
    plans, write = [], similarity.written

    def noted(rows, job):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, job)

    monkeypatch.setattr(similarity, "written", noted)
    monkeypatch.setattr(components, "written", noted)
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    noted(similarity.similar_documents(docs), "similar")
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    assert joins and [line for line in joins if "Broadcast" in line and "LeftSemi" not in line] == []
