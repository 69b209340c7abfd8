"""Phrase mining against a plain count of all phrases, on small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from deltafeed.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(rows, per_lang, min_count):
    """Every phrase counted at every length, then scored and dropped one by one."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i : i + size]
            for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * a >= 80 * found[p[i : i + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:per_lang], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_rows(seed):
    """Texts from a few words with fixed phrases among them, odd spacing, and null and empty values."""
    draw = random.Random(seed)
    words = ["ka", "Lo", "mi", "é", "TU", "x-y", " ", "É", "😀"]
    fixed = ["new York city hall", "ad hoc", "ka ka", "to be or not"]
    rows = [(None, "en"), ("", "en"), (" \t\n;;", None), ("word", "xx"), ("ka " * 3000, "en")]
    for _ in range(120):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(1, 60))]
        rows.append(("".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "\x0b"]) for p in parts), draw.choice(["en", "en", "de", None])))
    return rows + rows[10:14]


@pytest.mark.parametrize("seed, shards, min_count, per_lang", [(1, 4, 30, 2000), (2, 3, 5, 7), (3, 1, 12, 50)])
def test_phrases_equal_a_full_count(spark, seed, shards, min_count, per_lang):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(k if k % 50 else None, t, lang, 1, "clash") for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.collocations(spark, docs, per_lang, min_count, shards)
    expected = brute(rows, per_lang, min_count)
    assert expected
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_crowded_places_change_no_count(spark):
    """With only a few places, most phrases look frequent, and the result is the same."""
    rows = made_up_rows(4)
    docs = spark.createDataFrame([(k, t, lang, 1, "") for k, (t, lang) in enumerate(rows)], SCHEMA)
    for places in (2, 64, 1 << 16):
        assert sorted(tuple(r) for r in phrases.collocations(spark, docs, 100, 9, places=places).collect()) == brute(rows, 100, 9)


def test_larger_corpora_flag_no_larger_share_of_phrases(spark, monkeypatch):
    """Phrases that are not frequent stay out of the exact count, however many words there are."""
    draw, shares, count_exactly = random.Random(5), [], phrases.count_exactly
    monkeypatch.setattr(phrases, "MIN_PLACES", 1 << 10)

    def spy(texts, known, places):
        shares.append((known != phrases.NEVER).mean())
        return count_exactly(texts, known, places)

    monkeypatch.setattr(phrases, "count_exactly", spy)
    for size in (200, 3200):
        # Made-up words, each used about four times.
        rows = [(k, " ".join(f"w{draw.randrange(size * 25)}" for _ in range(100)), "en", 1, "") for k in range(size)]
        assert [r["words"] for r in phrases.phrase_counts(spark, spark.createDataFrame(rows, SCHEMA)).collect() if r["words"]] == []
    assert max(shares) < 0.01


def test_long_phrases_wait_for_all_their_parts():
    """A phrase is counted for a full cycle only if the scans before it could see every part."""
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 40, 3000).astype(np.uint32) << 5 | (draw.random(3000) < 0.1)
    known = draw.choice(np.array([1, 2, 3, 4, phrases.NEVER], np.uint8), 1 << 12)
    starts = {size: dict(zip(begins.tolist(), since.tolist())) for size, begins, _, since in phrases.possible_phrases(codes, known, len(known))}
    assert starts[4]
    assert all(since >= max(starts[size - 1][b], starts[size - 1][b + 1]) for size in (3, 4) for b, since in starts[size].items())


def test_words_that_name_a_language_are_counted_apart(spark):
    rows = [("es es de es " * 12, "en"), ("en en de en " * 9, "es"), ("en es " * 11, "de")]
    docs = spark.createDataFrame([(k, t, lang, 1, "") for k, (t, lang) in enumerate(rows)], SCHEMA).coalesce(1)
    assert sorted(tuple(r) for r in phrases.collocations(spark, docs, 100, 5).collect()) == brute(rows, 100, 5)


def test_scores_beyond_64_bits_stay_exact(spark, monkeypatch):
    a, l, r = 3 * 10**13 + 1, 7 * 10**13, 6 * 10**13 + 11
    counts = spark.createDataFrame([("en", "", 0, l + r), ("en", "b", 1, l), ("en", "c", 1, r), ("en", "b c", 2, a)], "lang string, phrase string, words int, n bigint")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    (row,) = phrases.collocations(spark, None).collect()
    assert (row["score"], row["a"], row["l"], row["r"], row["n"]) == (2_000_000 * a // (l + r), a, l, r, l + r)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], SCHEMA)).collect() == []


def test_packed_phrases_and_places_come_back_whole():
    """Counts beyond 32 bits, empty phrases and several languages, over several parts."""
    langs, texts, n = ["en", "de", "en", "en", "de"], ["a b", "é", "", "a b c", ""], [1, 300, 1 << 40, 7, 2]
    rows = pa.RecordBatch.from_arrays([pa.array(langs), pa.array(texts), pa.array(n)], names=["lang", "phrase", "n"])
    keys = np.arange(10, 15, dtype=np.uint64)
    packed = phrases.packed_phrases([keys, keys], [rows, rows], 3)
    found = [
        (packed.column("lang")[k].as_py(), *row.values())
        for k in range(len(packed))
        for row in phrases.unpacked_phrases(*(packed.column(c)[k].as_py() for c in ("phrases", "bytes")), packed.column("packed")[k]).to_pylist()
    ]
    assert sorted(found) == sorted(zip(langs, texts, (2 * k for k in n)))
    places = np.array([0, 0, 5, 300, 65535, 65536, 65537, 190_000])
    sent = phrases.packed_places([places], 1 << 16)
    assert [p + (part << 16) for part, gaps in zip(sent.column("part").to_pylist(), sent.column("places")) for p in phrases.unpacked_places(gaps)] == sorted(set(places.tolist()))


def test_frequent_phrases_are_sent_in_few_rows(spark, monkeypatch):
    """The rows that are shuffled follow the number of tasks and parts, not that of the phrases in them."""
    sent, pack = spark.sparkContext.accumulator(0), phrases.packed_phrases

    def spy(*given):
        packed = pack(*given)
        sent.add(len(packed))
        return packed

    monkeypatch.setattr(phrases, "packed_phrases", spy)
    draw = random.Random(6)
    rows = [(k, " ".join(f"w{draw.randrange(60)}" for _ in range(400)), "en", 1, "") for k in range(400)]
    counts = phrases.phrase_counts(spark, spark.createDataFrame(rows, SCHEMA).repartition(2))
    assert counts.count() > 3000
    assert 0 < sent.value <= 2 * 4
