"""The array code inside tasks, compared with plain Python on small made-up texts."""

import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillscope.llm import mixing, quality, repetition, scoring, similarity, tokens, toxicity
from tillscope.llm.words import ALPHANUMERIC, SPACED, texts, words

# Made up for the test: empty, NULL, odd white space, many languages, control characters and long runs.
ODD = ["", None, " ", "  a", "a  b\n\n c\t d  ", "x　a 　b\xa0c", "it's don't' 'quoted' he''s", "<|endoftext|> a<|endoftext|>b", "\r\n a\r\nb",
       "é é  é\n é", "12 a1 1.5, 3-4 $5", "日本 語", "\x00a \x1f b", "🙂 a🙂 b", "a" * 3000, "go go go go go go go go", "one two three four five six\none two three four five six\n\n"]


@pytest.mark.parametrize("size", [1, 50, 1 << 20])
def test_words_match_regular_expressions(size):
    parts = list(texts(pa.array(ODD), size))
    for letters, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
        got = [p.data[a:b].tobytes().decode() for p in parts for a, b in zip(*words(p, letters)[:2], strict=True)]
        assert got == [w for t in ODD for w in re.findall(pattern, t or "")]
    assert sum(len(p.offsets) - 1 for p in parts) == len(ODD)


def test_repetition_counts_match_windows():
    found = [repetition.measure(p) for p in texts(pa.array(ODD), 100)]
    got = np.concatenate([f["n_repeat_words"] for f in found]).tolist()
    for text, n in zip(ODD, got, strict=True):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        assert n == len({j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)})
    assert np.concatenate([f["n_dup_lines"] for f in found])[-1] == 1


def test_ids_equal_those_of_whole_texts():
    coder = tokens.Encoder(tokens.tokenizer_file())
    coder.MOST = 5000  # words are forgotten on the way
    pick = random.Random(9)
    # Made up for the test: white space of all kinds beside letters, digits, signs and added tokens.
    signs = [*" \t\n\r\v\f\x1c\x1f\x85\xa0\u1680\u2003\u2028\u200b\u3000\ufeff\x00", *"  \n\n", *"ab'st12.,$#é٣e語🙂", "'s", "'ll", "the", "<|endoftext|>", "\u0301"]
    rows = [t or "" for t in ODD] + ["a\n\nb", "\n\t٣e'"] + ["".join(pick.choices(signs, k=pick.randint(1, 14))) for _ in range(40_000)]
    for at in range(0, len(rows), 1000):
        parts = [coder.encode(p) for p in texts(pa.array(rows[at:at + 1000]), 5000)]
        ids, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
        expected = [found.ids + [tokens.END_ID] for found in coder.tokenizer.encode_batch(rows[at:at + 1000], add_special_tokens=False)]
        assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == list(itertools.chain(*expected))


@pytest.mark.parametrize("n", [1, 5, 1023, 1025, 700_000])
def test_blocks_decode_to_what_was_packed(n):
    ids = (np.random.default_rng(n).pareto(0.5, n) % 50_000).astype(np.uint32)
    table = tokens.Frequencies(*np.unique(ids, return_counts=True))
    block = tokens.pack(ids, table)
    assert (tokens.unpack(block, table) == ids).all()
    with pytest.raises(ValueError):
        tokens.unpack(block | {"ids_crc32": block["ids_crc32"] ^ 1}, table)


def test_knapsack_reaches_the_budget():
    draw = np.random.default_rng(2)
    for _ in range(50):
        sizes = np.unique(draw.integers(1, 3000, 60))
        counts = draw.integers(1, 40, len(sizes))
        budget = int(draw.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and abs(budget - (taken * sizes).sum()) <= sizes.min()
    assert mixing.fit(np.array([4, 7]), np.array([2, 1]), 11).tolist() == [1, 1]
    assert mixing.fit(np.array([5, 120]), np.array([1, 1]), 118).tolist() == [0, 1]


def test_targets_share_out_what_is_above_a_cap():
    found = mixing.targets([100, 100, 0, 1000], [3, 1, 2, 3], 1.5, 2)
    assert found[0] == 200 and found[2] == 0 and sum(found) == pytest.approx(1800) and found[1] == 200 and found[3] == pytest.approx(1400)


def test_similar_sets_share_a_block():
    draw = np.random.default_rng(4)
    for n in (9, 20, 150, 2000):
        for _ in range(20):
            one = draw.integers(0, 1 << 63, n, dtype=np.uint64)
            differ = int(n * 0.1)
            other = np.concatenate((one[differ:], draw.integers(0, 1 << 63, differ // 2, dtype=np.uint64)))
            if 100 * (n - differ) < 80 * (n + differ // 2):
                continue
            keys, owner, deal, spare = similarity.block_keys(np.concatenate((one, other)), np.array([n, len(other)]), 80)
            # Each leaves out the last codes of every deal.
            last = {(o, d): keys[(owner == o) & (deal == d)] for o in (0, 1) for d in set(deal.tolist())}
            kept = [np.concatenate([np.sort(k)[:max(0, len(k) - spare[(owner == o) & (deal == d)].max(initial=0))] for (p, d), k in last.items() if p == o]) for o in (0, 1)]
            assert len(np.intersect1d(*kept))


def test_calibration_never_falls():
    assert quality.rising(np.array([1, 1, 2, 1]), np.array([0, 1, 0, 1])).tolist() == [0, pytest.approx(1 / 3), pytest.approx(1 / 3), 1]


def test_swapping_identity_terms_hardly_changes_a_score():
    # Made up for the test: here only the insult should count, though insults mention one group more often.
    rows = ["muslim people cook", "christian people cook", "awful muslim people", "awful christian people"] * 5 + ["awful muslim people"] * 20
    label = np.array(["awful" in r for r in rows], float)
    chosen = np.unique(np.concatenate([toxicity.terms(p)[0] for p in texts(pa.array(rows))]))
    of = lambda t: toxicity.present(next(texts(pa.array(t), 1 << 20)), chosen)
    w = toxicity.solve(of(rows), label, of(rows) - of([toxicity.swapped(r) for r in rows]))
    score = lambda t: (1 / (1 + np.exp(-(w[0] + of([t]) @ w[1:]))))[0]
    assert abs(score("muslim people cook") - score("christian people cook")) < 0.02
    assert score("awful christian people") > 0.5 > score("muslim people cook")


def test_probabilities_of_all_words_in_the_tree_add_up_to_one():
    column = pa.array(["a b a c a", "b a"])
    part = next(texts(column))
    of = scoring.word_symbols(part)
    codes, n = np.unique(of.code, return_counts=True)
    tree = scoring.build_tree(np.append(codes, scoring.ESCAPE), np.append(n, 1))
    leaves, given = np.arange(len(tree.codes)), scoring.Given(*(np.zeros(0, k) for k in (np.uint64, np.int32, np.int64)))
    place = np.concatenate((tree.place[tree.find(of.code)[0]], leaves))
    near, far = (np.concatenate((x, np.full(len(leaves), x[1]))) for x in (of.near, of.far))
    logs = scoring.predicted(near, far, place, np.arange(len(place)) < len(of.code), given, tree)
    total = (10 ** logs[len(of.code):]).sum()
    assert total == pytest.approx(1)


def test_equal_steps_are_predicted_once(monkeypatch):
    part = next(texts(pa.array(["a b c d " * 50] * 20)))
    of = scoring.word_symbols(part)
    tree = scoring.build_tree(*np.unique(of.code, return_counts=True))
    steps, log10 = [], scoring.Mixer.log10
    monkeypatch.setattr(scoring.Mixer, "log10", lambda mixer, counts, *way: steps.append(len(counts[0][0])) or log10(mixer, counts, *way))
    given = scoring.Given(*(np.zeros(0, k) for k in (np.uint64, np.int32, np.int64)))
    logs = scoring.predicted(of.near, of.far, tree.place[tree.find(of.code)[0]], np.ones(len(of.code), bool), given, tree)
    assert len(logs) == len(of.code) == 4020 and (logs < 0).all() and sum(steps) < 50
