"""Spelling variants against a comparison of all pairs of words."""
import random
from collections import Counter

import pytest

from capstack.llm.spelling import spelling_variants, word_runs


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words, factor=10):
    n = {w: k for w, k in Counter(filter(None, words)).items() if len(w) >= 7 and k >= 2}
    rows, forms = {}, {}
    for word in n:
        near = sorted((x for x in n if is_near(word, x)), key=lambda x: (-n[x], x))
        forms[word] = near[0] if near and n[near[0]] >= factor * n[word] else None
        rows[word] = n[word], len(near)
    roots = {}
    for word in n:
        roots[word] = word
        while forms[roots[word]]:
            roots[word] = forms[roots[word]]
    return sorted((w, forms[w] or "", roots[w], *rows[w], n.get(forms[w], 0)) for w in n)


def found(spark, words, **options):
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0)
                  for r in spelling_variants(table, **options).collect())


@pytest.mark.parametrize("letters, longest", [("ab", 10), ("aé", 9)])
def test_equals_comparing_all_pairs(spark, letters, longest):
    chance = random.Random(3)
    words = ["".join(chance.choices(letters, k=chance.randint(6, longest))) for _ in range(400)]
    words = [w for w in words for _ in range(int(chance.paretovariate(0.5)) % 300 + 1)] + [None, ""]
    assert found(spark, words) == expected(words)


def test_chains_and_long_words(spark):
    base = "abcdefghijklmnopqrstuvwxyzabcdefghijklmn"  # 40 letters, where the two ways of comparing meet
    long = "acgt" * 40
    words = (["although"] * 2000 + ["althugh"] * 200 + ["althagh"] * 20 + ["althaghh"] * 2 + [base, base[:-1], base + "x", "x" + base] * 2
             + [long, long[:70] + long[71:], long[:-1] + "x", "x" + long, long[:80] + "x" + long[81:]] * 3 + ["a" * 60, "a" * 61, "a" * 62] * 2)
    assert found(spark, words) == expected(words)


def test_runs_of_letters(spark, documents):
    docs = documents([(1, "ABCdefgÀé, abcdefghi3abcdefg short"), (2, None), (3, "")])
    assert [tuple(r) for r in word_runs(docs).collect()] == [(1, "abcdefgÀé"), (1, "abcdefghi"), (1, "abcdefg")]


def test_without_words(spark):
    assert found(spark, []) == found(spark, [None, "short", "onlyonce"]) == []
    with pytest.raises(ValueError):
        found(spark, ["whatever"] * 2, factor=1)
