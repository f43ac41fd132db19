"""Spelling groups against comparing all words."""

import random
import re
from collections import Counter

import pytest

from salesmart.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, some in near.items():
        best = min(some, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w
    return {w: (forms[w], root(w), counts[w], len(near[w]), counts[forms[w]] if forms[w] else None) for w in counts}


def found(words):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_groups(words).collect()}


@pytest.mark.parametrize("letters, frequent", [("ab", 100_000), ("ab", 40), ("abcé", 100_000), ("aeiou", 100)])
def test_groups_equal_brute_force(spark, monkeypatch, letters, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    pick = random.Random(5)
    counts = {"".join(pick.choices(letters, k=pick.choice([5, 5, 6, 6, 7, 8, 9, 14, 15]))): pick.choice([3, 4, 8, 50, 700])
              for _ in range(600)}
    counts |= {"z" * 3000: 9, "z" * 2999: 4, "z" * 20 + "y" + "z" * 20: 3, "z" * 41: 6}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(words) == brute_force(counts)


def test_words_of_texts(spark):
    texts = ["Hello hello, HELLO! helo", "Été ÉTÉÉÉ étéÉÉ étéÉÉ étéÉÉ", None, "", "hello-hello hello1helloo", "the the the"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    expected = Counter(re.findall("[a-zÀ-ÿ]{5,}", " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)))
    assert {r["word"]: r["n"] for r in spelling.count_words(docs).collect()} == {w: n for w, n in expected.items() if n >= 3}


def test_empty_table(spark):
    assert found(spelling.count_words(spark.createDataFrame([], "text string"))) == {}
