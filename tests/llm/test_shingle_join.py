"""The shingle join against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from deltafeed.llm import shingle_join
from deltafeed.llm.words import joined_bytes
import pyarrow as pa

SCHEMA = "doc_id bigint, text string, size bigint, component string, hub bigint"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def brute(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and component[a] != component[b] and linked(sets[a], sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return sorted((d, len(sets[d]), component[d]) for d in sets)


def made_up_rows(seed):
    """Clean texts, edited copies whose original is neither first nor last, shared passages, and odd texts."""
    draw = random.Random(seed)
    prose = lambda n: [draw.choice("ka lo mi ren tu sa vor ne pli do ga hu".split()) + str(draw.randint(0, 60)) for _ in range(n)]
    passage = prose(60)
    texts = [None, "", " \n\t", "Word", "word", "two Words", "one two three", "one two three four", "ONE two three four", " ".join(prose(30_000))]
    for size in (5, 8, 20, 60, 300, 900):
        original = prose(size)
        for _ in range(12):
            copy = list(original)
            for _ in range(draw.randint(0, max(1, size // 40))):
                at = draw.randrange(len(copy))
                copy[at : at + draw.randint(0, 2)] = prose(1)
            texts.append(" ".join(copy))
        texts.append(" ".join(original).upper())
        texts += [" ".join(prose(size) + passage) for _ in range(3)]
    texts += texts[20:24]
    ids = draw.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, tile", [(1, 4 << 10), (2, 4), (3, 4 << 10)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(shingle_join, "TILE_KIB", tile)
    monkeypatch.setattr(shingle_join, "MEMBERS_PER_TASK", 5)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*row, 1, "clash", 2) for row in rows], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in shingle_join.join_documents(spark, docs).collect()) == brute(rows)


def test_linked_sets_share_a_bucket():
    """Sets at the edge of the threshold, of every small size and some large ones."""
    draw = random.Random(5)
    tried = 0
    for size in [*range(1, 60), 100, 250, 700, 2000]:
        words = [f"w{draw.randrange(10**9)}" for _ in range(size + 3)]
        for _ in range(6):
            other = list(words)
            while linked(shingles(" ".join(words)), shingles(" ".join(other))):
                last = list(other)
                at = draw.choice([0, len(other) - 1, draw.randrange(len(other))])
                other[at : at + draw.randint(0, 1)] = [f"x{draw.randrange(10**9)}"] * draw.randint(0, 1)
                if len(other) < 4:
                    break
            data, offsets = joined_bytes(pa.array([" ".join(words), " ".join(last)]))
            first, second = shingle_join.bucket_keys(data, offsets)["buckets"].to_pylist()
            assert set(first) & set(second)
            tried += last != words
    assert tried > 200


def test_tree_finds_every_point_that_the_bound_lets_through():
    draw = np.random.default_rng(7)
    base = draw.integers(0, 9, (40, 16))
    counts = np.maximum(np.repeat(base, 9, axis=0) + draw.integers(-1, 2, (360, 16)) * (draw.random((360, 16)) < 0.2), 0).astype(np.int32)
    sizes = counts.sum(axis=1)
    tree = shingle_join.CountTree(counts, sizes)
    for row in range(0, 360, 7):
        bound = np.minimum(counts, counts[row]).sum(axis=1)
        expected = np.flatnonzero(shingle_join.linked(bound, sizes, sizes[row]))
        assert sorted(tree.search(counts[row], sizes[row])) == list(expected)


def test_no_documents_have_no_components(spark):
    assert shingle_join.join_documents(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_texts_that_are_looked_up_reach_the_join(spark):
    """No text is missed, and nearly all others are told apart before they are shuffled."""
    texts = spark.range(-3000, 3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    rows = spark.createDataFrame([(k * 7 - 2900, k) for k in range(400)] + [(99_999, 0)], "id bigint, task int")
    passed = {r[0] for r in texts.where(shingle_join.may_be_among(rows)(texts["doc_id"])).select("doc_id").collect()}
    wanted = {k * 7 - 2900 for k in range(400)}
    assert wanted <= passed and len(passed) < 2 * len(wanted)
    assert sorted((r["id"], r["text"]) for r in shingle_join.texts_of(texts, rows).collect()) == [(k, f"text {k}") for k in sorted(wanted)]
    without = shingle_join.texts_without(texts, rows.selectExpr("id AS doc_id"))
    assert sorted(r["doc_id"] for r in without.collect()) == sorted(set(range(-3000, 3000)) - wanted)
