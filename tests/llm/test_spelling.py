"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from landfall.llm import spelling
from landfall.llm.storage import share_package


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, ratio):
    form, near = {}, {}
    for w, n in counts.items():
        close = sorted((-m, x) for x, m in counts.items() if one_edit(w, x))
        near[w] = len(close)
        form[w] = close[0][1] if close and -close[0][0] >= ratio * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, near[w], counts.get(form[w]))
    return out


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(5)
    words = {"aaaa" * 25: 90, "aaaa" * 25 + "b": 3, "aaabbb": 50, "aabbb": 4, "aaabb": 4, "ÿöøé": 7, "ÿöøè": 70, "öøè": 700}
    for n in (20_000, 1_500, 90, 8, 1):
        words |= {"".join(rng.choices("abcdé", k=rng.randint(4, 7))): n + rng.randint(0, 2) for _ in range(150)}
    return words


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 64])
def test_variants_equal_a_comparison_of_all_words(spark, counts, monkeypatch, most_blocks):
    share_package(spark)
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    monkeypatch.setattr(spelling, "PLACES_AT_ONCE", 101)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.variants(words, 10).collect()}
    assert got == plain(counts, 10)


def test_words_of_odd_texts(corpus):
    docs = corpus([None, "", "Straße straSSe éclairs ÉCLAIRS", "straße STRASSE x-éclairs", "ab1cdĀef"])
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, least_letters=2, least_count=1).collect()}
    assert got == Counter({"straße": 2, "strasse": 2, "éclairs": 2, "Éclairs": 1, "ab": 1, "cd": 1, "ef": 1})
    assert spelling.variants(spelling.count_words(docs.limit(0))).count() == 0
