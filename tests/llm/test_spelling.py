"""Spelling variants against a comparison of all words, on small made-up words."""

from __future__ import annotations

import collections
import random

import pytest

from deltafeed.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts, factor=5):
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda o: (-counts[o], o))
            if counts[best] >= factor * counts[word]:
                form[word] = best
    result = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        result.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(result, key=str)


def made_up_counts(seed):
    """Words of few letters, so that anagrams, repeated letters and many near words occur."""
    draw = random.Random(seed)
    counts = {}
    while len(counts) < 400:
        word = "".join(draw.choices("abéß" if draw.random() < 0.7 else "etaoinÿÀ", k=draw.randint(1, 7)))
        counts[word] = draw.choice([5, 6, 25, 30, 125, 700, 3125, 10**10])
    return counts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_variants_equal_a_comparison_of_all_words(spark, seed):
    counts = made_up_counts(seed)
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, form string")
    found = sorted((tuple(r) for r in spelling.group_variants(spark, words).collect()), key=str)
    assert found == brute(counts)
    assert max(len({r[2] for r in found if r[1]}), 0) > 0


def test_chains_of_forms_end_at_the_last_one(spark):
    chain = ["aaaaaaaaaa"[:k] + "b" * (10 - k) for k in range(11)]
    counts = {word: 5**k for k, word in enumerate(chain)}
    found = spelling.group_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {r["root"] for r in found.collect()} == {chain[-1]}


def test_words_of_whole_texts(spark):
    texts = ["Straße, STRASSE x1y É×÷é", None, "", " \n", "ab" * 50_000, "Straße, STRASSE x1y É×÷é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = collections.Counter(tuple(r) for r in spelling.words_of(docs).collect())
    words = ["straße", "strasse", "x", "y", "É×÷é"]
    assert found == collections.Counter([(k, w) for k in (0, 5) for w in words] + [(4, "ab" * 50_000)])
    rows = spelling.group_spellings(spark, docs.where("false"))
    assert rows.collect() == []
