"""Piece ids against those that the library gives for whole texts."""

import random

import pytest
import sentencepiece

from tillscope.llm import pieces

# Made up for the test: odd white space, marks, end tokens as text, control characters, many scripts and long runs.
PARTS = [" ", "  ", "     ", "\n", "\t", "▁", "▁▁", "a", "word", "The", "1", "2024", "é", "é", "ﬁ", " ", "　", "日本", "語", "🙂", "</s>", "<s>", "<0x0A>", "\x00", "\r\n", ".", "'s", "אב", "٣", "ก็"]


@pytest.fixture(scope="module")
def model():
    return pieces.model_file()


def odd_texts(n):
    pick = random.Random(6)
    return ["", None, " ", "▁", "a" * 5000, "word " * 3000, " " * 999] + ["".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(n)]


def test_ids_and_texts_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coder = pieces.Segmenter(model)
    coder.MOST = 5000  # the table is emptied on the way
    rows = [t or "" for t in odd_texts(20_000)]
    expected = library.encode(rows, add_eos=True)
    assert coder.by_word
    assert [ids.tolist() for i in range(0, len(rows), 500) for ids in coder.encode(rows[i:i + 500])] == expected
    coder = pieces.Segmenter(model)
    coder.by_word = False
    assert [ids.tolist() for ids in coder.encode(rows[:500])] == expected[:500]


def test_round_trip_of_a_table(spark, model):
    rows = [(i if i % 7 else None, text, "x") for i, text in enumerate(odd_texts(300))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.encode_pieces(docs, model, decoded=True).collect()
    key = lambda r: (r[0] or -1, r[1])
    assert sorted([(r.id, r.decoded) for r in found], key=key) == sorted([(i, (t or "").replace("▁", " ")) for i, t, _ in rows], key=key)
    assert all(r.ids[-1] == 2 for r in found)
    assert pieces.encode_pieces(docs.limit(0), model).collect() == []
