"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import spelling


def one_edit(a, b):
    cuts = lambda w: {(w[:i], w[i + 1:]) for i in range(len(w))}
    if len(a) == len(b):
        return a != b and bool(cuts(a) & cuts(b))
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return len(longer) == len(shorter) + 1 and any(x + y == shorter for x, y in cuts(longer))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("tile", [3, 1_000])
def test_forms_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randrange(1, 9))) for _ in range(500)} | {"x" * 3_000, "x" * 3_001, "x" * 2_999 + "y"}
    counts = {w: 5 ** pick.randrange(8) + pick.randrange(2) for w in words}
    table = spark.createDataFrame([(w, n, "k") for w, n in counts.items()], "word string, n int, key string")
    assert sorted(map(tuple, spelling.spelling_forms(table).collect()), key=str) == sorted(expected(counts), key=str)


def test_edit_positions():
    words = ["banana", "bananas", "banano", "bandana", "banan", "anana", "cherry"]
    a, b, at = spelling.one_edit_apart(words, np.zeros(len(words)))
    assert {(words[i], words[j], int(p)) for i, j, p in zip(a, b, at)} == {
        ("banana", "bananas", 6), ("banana", "banano", 5), ("banana", "bandana", 3), ("banana", "banan", 5), ("banana", "anana", 0),
        ("banano", "banan", 5)}


def test_words_of_whole_texts(spark):
    texts = [None, "", "Straßen straßen STRAßEN Straßen,straßen5Straßem", "short " * 9, "wordend " * 5_000, "ÄPFELCHEN äpfelchen " * 5, "a_b" * 9]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    assert Counter(map(tuple, spelling.frequent_words(docs).collect())) == Counter(
        [("straßen", 5), ("wordend", 5_000), ("Äpfelchen", 5), ("äpfelchen", 5)])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
