"""Repeated rows among near duplicates, and the reach of toxicity's lexicon, on made-up texts."""

from __future__ import annotations

import collections
import math

import numpy as np

from deltafeed.llm import near_duplicates, toxicity
from deltafeed.llm.words import numbered
from tests.llm.test_corpus import prose


def test_one_of_several_equal_rows_stays(spark):
    same, other, copied = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, same, "x"), (1, same, "x"), (2, same, "x"), (3, copied, "x"), (4, other, "y"), (4, copied, "y"), (5, None, "z"), (5, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, dropped_id string")
    kept = near_duplicates.drop_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[3], rows[4], rows[6]], key=repr)


def test_neighbouring_words_are_whole_at_any_length():
    long = "b" * 500
    for text, before in [(f"a {long} ", long), (f"{long}!{long} ", f"{long}!{long}"), ("a" + " " * 300, "a"), ("  ", None), ("", None), ("x !!", "x")]:
        assert toxicity.word_before(text, len(text)) == before
    text = f"{long} grommet, {long}"
    start = len(long) + 1
    assert toxicity.phrases(text, start, start + 7) == [f"{long} grommet", f"grommet {long}"]


def test_every_telling_term_enters_the_lexicon_with_its_weight(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    # Made-up labels: every fourth text is toxic, and 25 words stand in toxic texts only (i and l are one letter).
    insults = " ".join(f"gromm{chr(97 + k)}t" for k in range(26))
    rows = [(k, prose(k, 30) + (f" {insults}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))

    docs = collections.Counter((w, t) for _, text, t in rows for w in {w.translate(toxicity.FOLDED) for w in text.split() if len(w) > 2})
    words, toxic, clean = {w for w, _ in docs}, 50, 150
    expected = {}
    for w in words:
        a, b = docs[w, 1], docs[w, 0]
        mean = (a + b) * toxic / (toxic + clean)
        gain = (a * math.log(a / mean) if a else 0) + (b * math.log(b / (a + b - mean)) if b else 0)
        if a > mean and gain > math.log(len(words)):
            expected[w] = math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
    assert len(expected) >= 25 and lexicon.weights.keys() == expected.keys()
    assert all(math.isclose(lexicon.weights[w], expected[w]) for w in expected)


def test_without_labels_no_text_is_called_toxic(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(r["score"] < 0.5 for r in toxicity.score_texts(docs, ["doc_id"], lexicon).collect())
    assert toxicity.score_texts(docs.limit(0), ["doc_id"], lexicon).count() == 0


def test_keys_are_numbered_in_their_order():
    keys = np.random.default_rng(1).integers(0, 50, 400).astype(np.uint64) << np.uint64(58)
    for some in (keys, keys[:1], keys[:0]):
        index, which = numbered(some)
        values, expected = np.unique(some, return_inverse=True)
        assert some[index].tolist() == values.tolist() and which.tolist() == expected.tolist()
