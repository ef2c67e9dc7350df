"""Spelling variants against a version that compares every two words."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.spelling import cheapest_apart, near_words, spelling_variants


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@settings(deadline=None)
@given(st.sets(st.integers(0, 12), min_size=3), st.data())
def test_cheapest_apart(places, data):
    places = sorted(places)
    costs = [data.draw(st.integers(0, 5)) for _ in places]
    a, b = cheapest_apart(places, costs)
    cost = dict(zip(places, costs))
    assert b - a >= 2
    assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def test_all_near_words_are_found(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("aabc", k=rng.randrange(4, 8))) for _ in range(500)}
    words |= {"xaxaxaxa", "xaxaxax", "xaxaxaxaxa", "aaaaa", "aaaaaa", "ééééé", "éééé"}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = Counter((r.word, r.n, r.other, r.other_n) for r in near_words(table).collect())
    assert got == Counter((a, len(a), b, len(b)) for a in words for b in words if _one_apart(a, b))


def test_forms_and_roots(spark, empty):
    # Made-up spellings: each of the first three words leads to the next, and two rivals of one word are equally frequent.
    counts = {"colou": 3, "colour": 6, "colours": 20, "grasp": 8, "graspp": 4, "xgrasp": 16, "ygrasp": 16, "alone": 5,
              "rare": 9, "seldom": 2, "États": 3}
    rows = [(i, f"{w.upper() if i % 2 and w.isascii() else w}.", "x") for i, w in enumerate(w for w, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (None, None, None), (1, "", "x")], "doc_id long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {
        "colou": ("colour", "colours", 3, 1, 6), "colour": ("colours", "colours", 6, 2, 20),
        "colours": (None, "colours", 20, 1, None), "grasp": ("xgrasp", "xgrasp", 8, 3, 16),
        "graspp": ("grasp", "xgrasp", 4, 1, 8), "xgrasp": (None, "xgrasp", 16, 2, None),
        "ygrasp": (None, "ygrasp", 16, 2, None), "alone": (None, "alone", 5, 0, None), "États": (None, "États", 3, 0, None),
    }
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, shortest=3)
