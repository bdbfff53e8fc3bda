"""Hard negatives, token counts and spelling groups against brute force on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import hard_negatives
from blotter.llm.hard_negatives import mine_hard_negatives, segment_summary
from blotter.llm.jobs import tokenizer_definition
from blotter.llm.spelling import Acceptor, group_spellings, near_words, word_counts
from blotter.llm.token_counts import SETTLED, PreTokens, count_tokens


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def near_pairs(words):
    return {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_composed_acceptors_match_brute_force():
    pick = random.Random(1)
    for letters, longest in (("ab", 6), ("abc", 5), ("a", 40)):
        for _ in range(150):
            words = sorted({"".join(pick.choices(letters, k=pick.randint(0, longest))) for _ in range(pick.randint(1, 25))})
            found = list(Acceptor(words).pairs())
            assert len(found) == len(set(found))
            assert {p for a, b in found for p in ((a, b), (b, a))} == near_pairs(words)


def test_equal_endings_share_their_states():
    words = sorted(a + b for a in ("", "re", "un") for b in ("do", "dot", "dots", "make"))
    assert len(Acceptor(words).states) < 8
    # A chain of any length is one arc.
    assert len(Acceptor(["a" * 100_000, "a" * 100_001]).states) == 3


def test_near_words_match_brute_force_on_every_level(spark):
    pick = random.Random(2)
    stems = ["abcdefgh" * 2, "abcdefxy", "éèabcdabcd"]
    words = {"".join(pick.choice(stems))[: pick.randint(7, 16)] for _ in range(30)}
    for word in list(words) * 6:
        at = pick.randrange(len(word))
        words.add(word[:at] + pick.choice(["", "a", "é", word[at] * 2]) + word[at + pick.randint(0, 1) :])
    frame = spark.createDataFrame([(w, 1 + i) for i, w in enumerate(sorted(words))], "word string, n long")
    for part_words in (20_000, 3):
        found = [(r.word, r.near) for r in near_words(frame, part_words).collect()]
        assert len(found) == len(set(found)) and set(found) == near_pairs(words)


def test_forms_and_roots(spark):
    rows = [("separate", 5000), ("seperate", 400), ("seperrate", 30), ("seperrrate", 2), ("different", 50), ("differant", 6)]
    rows += [("aaaaaaa", 2), ("aaaaaab", 20), ("aaaaaac", 20), (None, 9), ("seperrate", 10)]
    found = {r.word: r for r in group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert None not in found and found["seperrate"].n == 40
    assert (found["seperate"].form, found["seperrate"].form) == ("separate", "seperate")
    assert found["seperrrate"].form == "seperrate" and {found[w].root for w in found if w.startswith("sep")} == {"separate"}
    assert found["differant"].form is None and found["differant"].n_near == 1 and found["differant"].root == "differant"
    assert found["aaaaaaa"].form == "aaaaaab" and found["aaaaaaa"].form_n == 20


def test_words_of_odd_rows(spark, odd_docs, no_docs):
    assert {(r.word, r.n) for r in word_counts(odd_docs, 5).collect() if r.word in ("whole", "größe")} == {("whole", 4)}
    run = "Z" * 50_000
    long = spark.createDataFrame([(f"{run} {run} {run}a {run}a",)], "text string")
    assert [r.n_near for r in group_spellings(word_counts(long)).collect()] == [1, 1]
    assert group_spellings(word_counts(no_docs)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_definition())


def test_token_counts_match_the_library(spark, tokenizer):
    pick = random.Random(3)
    parts = ["the", " the", "n't", "'", "'s", "  ", "\n\n ", "\t", "é", "ß1", "😀", "ꟑ", "ՠ", "<|endoftext|>", "<|endof", "!?", "42", "x" * 300]
    rows = [(i, "".join(pick.choices(parts, k=pick.randint(0, 30)))) for i in range(400)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_definition()).collect()
    expected = {i: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected and len(found) == len(rows)


def test_settled_characters_are_split_as_the_tokenizer_does(tokenizer):
    known = PreTokens(tokenizer_definition())
    settled = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000 and SETTLED.fullmatch(chr(i))]
    assert len(settled) > 30_000
    for c in settled:
        text = f"a{c}1{c}! {c}{c}x"
        assert known.split(text) == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def test_token_counts_of_odd_rows(odd_docs, no_docs):
    found = [(r.doc_id, r.n_tokens) for r in count_tokens(odd_docs, tokenizer_definition()).collect()]
    assert len(found) == 11 and found.count((9, 3)) == 2 and {(4, 0), (5, 0)} < set(found)
    assert count_tokens(no_docs, tokenizer_definition()).count() == 0


def negatives_by_force(rows, is_anchor, positives, negatives):
    sound = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            whole = [int(np.floor(256 * x)) for x in vector]
            sound[i] = min(sound.get(i, (label, vector, whole)), (label, vector, whole))
    found = []
    for a, (label, _, vector) in sound.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, _, v) in sound.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if sound[i][0] == label][:positives]:
            fits = [i for i in order if sound[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:negatives])]
    return sorted(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    pick = random.Random(4)
    rows = [(i, pick.randint(0, 2), [float(pick.randint(-3, 3)) / 4 for _ in range(7)]) for i in range(300)]
    # Copies of one vector, missing and non-finite parts, a repeated id and a shorter vector.
    rows += [(i, i % 3, [0.5] * 7) for i in range(300, 420)]
    rows += [(500, None, [1.0] * 7), (501, 1, None), (502, 1, [1.0, None] * 3), (503, 1, [float("nan")] * 7), (504, 1, [float("inf")] * 7)]
    rows += [(20, 0, [0.25] * 7), (505, 2, [1.0] * 5), (None, 1, [1.0] * 7)]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    expected = negatives_by_force(rows, lambda i: i % 20 == 0, 4, 6)
    for block in (2048, 5):
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
        found = mine_hard_negatives(frame.repartition(5), F.col("vec_id") % 20 == 0, 4, 6)
        assert sorted(map(tuple, found.collect())) == expected
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_segments_bound_every_score():
    vectors = np.random.default_rng(5).normal(size=(60, 13)).round(1)
    exact = vectors @ vectors.T
    for segments in (1, 4, 13, 50):
        mean, spread = segment_summary(vectors, segments)
        assert (mean @ mean.T - spread @ spread.T <= exact + 1e-9).all()
        assert (mean @ mean.T + spread @ spread.T >= exact - 1e-9).all()
