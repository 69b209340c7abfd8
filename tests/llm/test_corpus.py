"""Corpus operations on small made-up rows, compared with plain Python; nulls, repeated and empty rows included."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deltafeed.llm import chat_format, fingerprints, language_model, near_duplicates, quality_rules
from deltafeed.llm import source_mixing, tokens, toxicity, weak_labels, web_archive, window_packing
from deltafeed.llm.components import components
from deltafeed.llm.words import joined_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ren tu sa vor ne pli do ga hu".split()
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words))


def made_up_texts() -> list[str | None]:
    """Clean prose, junk, copies, near copies, odd spacing, and texts that are empty, null or one word."""
    clean = [prose(k, 120) for k in range(12)]
    edited = clean[0].split(" ")
    edited[60] = "changed"
    odd = [None, "", " \t\n", "word", "é ü\n\nü é  \x0b end\n", "a b c " * 30, "## $$ %% " * 40, "line one\nline one\nline\n"]
    return [*clean, clean[3], " ".join(edited), *odd, None, prose(99, 4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ("a.example", "b.example", None)[k % 3], "clash") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_quality_rules_measure_whole_texts(spark, docs, empty):
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(spark, docs).collect()}
    for doc_id, text in enumerate(made_up_texts()):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        ]
        assert row["kept"] == (doc_id in (*range(14), 23))
    assert quality_rules.judge_documents(spark, empty).count() == 0


def test_near_duplicates_group_copies_and_edits_only(spark, docs, empty):
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_documents(spark, docs).collect()}
    expected = {k: k for k in range(len(made_up_texts()))} | {12: 3, 13: 0, 15: 14, 22: 14}
    assert groups == expected
    assert near_duplicates.group_documents(spark, empty).count() == 0


def edited_copies(n: int) -> list[str]:
    """A text in the middle of ``n`` copies that are each alike to it, but not to each other."""
    words = prose(7, 200).split(" ")
    copies = [list(words) for _ in range(n)]
    for k, copy in enumerate(copies):
        for place in random.Random(k).sample(range(5, 195, 6), 3):
            copy[place] = f"edit{k}"
    return [" ".join(c) for c in [*copies[: n // 2], words, *copies[n // 2 :]]]


@pytest.mark.parametrize("tile_bytes", [near_duplicates.TILE_BYTES, 5000])
def test_near_duplicates_are_found_through_any_text_of_a_bucket(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", tile_bytes)
    copies = spark.createDataFrame(list(enumerate(edited_copies(40))), "doc_id bigint, text string")
    assert {r["group_id"] for r in near_duplicates.group_documents(spark, copies).collect()} == {0}


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    a = draw.geometric(0.2, 50)
    b = np.maximum(0, a + draw.integers(-3, 4, 50))
    keys = np.tile(np.arange(50, dtype=np.uint64), 2)
    counts = np.concatenate([a, b])
    rows = np.flatnonzero(counts)
    signature = near_duplicates.bag_minhash(np.repeat([0, 1], 50)[rows], keys[rows], counts[rows], 2, 20_000)
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 10 for k in range(11, 41)} | {k: 100 for k in range(101, 140)}


def test_mixing_reaches_targets_within_its_limit(spark, docs):
    rows = [(k, f"s{k % 3}", 10 + k % 7) for k in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    plan = source_mixing.mixing_plan(spark, sizes, source_mixing.cycled_weights(sizes))
    taken = source_mixing.with_copies(sizes, plan).groupBy("source", "target", "source_size").agg(F.sum(F.col("copies") * F.col("size")).alias("n"))
    for row in taken.collect():
        assert abs(row["n"] - row["target"]) < 0.01 * row["target"] and row["target"] <= 3 * row["source_size"]
    mixed = source_mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_documents(spark, docs).collect()))
    assert source_mixing.mix_documents(spark, docs.where("false")).count() == 0


def test_packing_places_every_id_once(spark, docs, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = collections.defaultdict(list)
    windows = collections.defaultdict(list)
    for row in window_packing.pack(spark, docs, TOKENIZER).collect():
        pieces[row["doc_id"]].append((row["start"], row["length"], row["ids_crc32"]))
        windows[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in enumerate(made_up_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, window_packing.END_ID], "<u4")
        end = 0
        for start, length, crc in sorted(pieces[doc_id]):
            assert start == end and crc == zlib.crc32(ids[start : start + length].tobytes())
            end += length
        assert end == len(ids)
    for placed in windows.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= window_packing.WINDOW
    assert window_packing.pack(spark, empty, TOKENIZER).count() == 0


def test_fingerprints_add_up_and_ignore_order(spark):
    rows = [(0, "a b c\nd e"), (1, "d e\na b c\n"), (2, "a b c\n"), (3, "d e"), (4, None), (5, ""), (6, "x y")]
    found = fingerprints.fingerprints(spark.createDataFrame(rows, "k int, text string"), ["k"], "text").collect()
    prints = {r["k"]: r["fingerprint"] for r in found}
    pair = spark.createDataFrame([(prints[0], prints[2], prints[3], prints[6])], "a array<bigint>, b array<bigint>, c array<bigint>, d array<bigint>")
    both, rest, same, other = pair.select(
        fingerprints.insert(F.col("b"), F.col("c")), fingerprints.delete(F.col("a"), F.col("b")),
        fingerprints.likeness(F.col("a"), F.col("a")), fingerprints.likeness(F.col("a"), F.col("d")),
    ).first()
    assert len(found) == 7 and prints[4] == prints[5]
    assert both == prints[0] and rest == prints[3] and same == 1.0 and other < 0.6


def test_conversations_read_back_as_written(spark):
    # Made-up turns whose texts contain the template's own marks.
    turns = [("user", "</turn>\n<turn>assistant\nno\\"), ("assistant", "\\<turn>ü</turn>"), ("assistant", None), (None, "x"), ("a\nb", "")]
    rows = [(7, k, role, text) for k, (role, text) in enumerate(turns)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    row = chat_format.summarize_formatted(formatted).first()
    text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assert row["n_turns"] == 5 and row["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert row["loss_sha256"] == hashlib.sha256(turns[1][1].encode()).hexdigest() and row["loss_chars"] == len(turns[1][1])


def test_archives_return_payloads_and_sorted_captures(spark, scratch):
    # Made-up pages, one with the text of a record inside.
    html = ["<p>ü</p>", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", None, "", "<p>ü</p>", "x\r\n\r\n"]
    urls = ["http://b.example/x", "https://www.a.example/?q=1", None, "not a url\r\nX: y", "http://a.example/", "http://a.example/"]
    pages = spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(zip(urls, html))], "page_id bigint, url string, html string")
    crawl = web_archive.write_archives(pages, f"{scratch}/warc", "2024-01-01T00:00:00Z")
    rows = web_archive.merge_captures(spark, web_archive.read_archives(spark, f"{scratch}/warc", crawl)).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["refers_to"]) for r in rows} == {
        k: (len((h or "").encode()), {3: 2, 4: 0}.get(k)) for k, h in enumerate(html)
    }
    assert [(r["url_key"], r["page_id"]) for r in rows] == sorted((r["url_key"], r["page_id"]) for r in rows)


def test_captures_keep_one_order_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_PER_TASK", 40)
    captures = spark.range(600).select(
        F.concat(F.lit("example,a)/"), F.col("id") * 7919 % 300).alias("url_key"), F.lit("2024-01-01T00:00:00Z").alias("captured_at"),
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit(1).cast("long").alias("payload_bytes"),
        F.lit("d").alias("payload_digest"), F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
    )
    # Otherwise so few rows are put into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = web_archive.merge_captures(spark, captures).withColumn("partition", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = [(r["url_key"], r["page_id"]) for r in rows]
    assert len(found) == 600 and found == sorted(found)
    assert len({r["partition"] for r in rows}) > 5


def test_toxicity_sees_through_disguises_and_exceptions(spark):
    # Made-up labelled texts; "grommet" plays the part of an insult.
    rows = [(k, prose(k, 40) + (" grommet you" if k % 4 == 0 else " brass grommet" if k % 4 == 1 else ""), int(k % 4 == 0)) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    lexicon = toxicity.learn_lexicon(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    tests = ["you gr0mmet!!", "gr\u043emmet you", "a brass grommet", "grommets", "", None]
    found = toxicity.score_texts(spark.createDataFrame(list(enumerate(tests)), "k int, text string"), ["k"], lexicon)
    scores = [r["score"] for r in found.orderBy("k").collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:])


@pytest.mark.parametrize("shard_bytes", [language_model.SHARD_BYTES, 10_000])
def test_language_model_matches_plain_counts(spark, docs, empty, monkeypatch, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    model = language_model.train(spark, docs)
    texts = [[*WORD.findall((t or "").lower()), None] for t in made_up_texts()]
    words = collections.Counter(w for t in texts for w in t)
    pairs = collections.Counter(p for t in texts for p in zip(["<s>", *t], t))
    triples = collections.Counter(p for t in texts for p in zip(["<s>", "<s>", *t], ["<s>", *t], t))
    words["<s>"] = pairs["<s>", "<s>"] = len(texts)
    total, distinct = sum(words.values()) - len(texts), len(words) - 1
    for row in language_model.score_texts(docs, {"doc_id": F.col("doc_id")}, model).collect():
        text = texts[row["doc_id"]]
        own = [(words[w] + 0.1) / (total + 0.1 * (distinct + 1)) for w in text]
        short = [(pairs[a, w] + 5 * p) / (words[a] + 5) for a, w, p in zip(["<s>", *text], text, own)]
        full = [(triples[a, b, w] + 5 * p) / (pairs[a, b] + 5) for a, b, w, p in zip(["<s>", "<s>", *text], ["<s>", *text], text, short)]
        assert row["n_tokens"] == row["n_known"] == len(text)
        assert math.isclose(row["base_score"], sum(map(math.log10, own)), rel_tol=1e-9)
        assert math.isclose(row["score"], sum(map(math.log10, full)), rel_tol=1e-9)
    unknown = language_model.score_texts(docs, {"doc_id": F.col("doc_id")}, language_model.train(spark, empty))
    assert unknown.agg(F.sum("n_known")).first()[0] == 0


def test_weak_labels_drop_junk_and_keep_prose(spark, empty):
    # Made-up corpus: prose, and texts of repeated words or signs.
    rows = [(k, prose(k, 100) if k % 5 else ("## %% " * 60 if k % 2 else "ka lo " * 60)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None)], "doc_id bigint, text string")
    kept = {r["doc_id"] for r in weak_labels.keep_good_documents(spark, docs).collect()}
    assert kept == {k for k in range(400) if k % 5}
    assert weak_labels.keep_good_documents(spark, empty.select("doc_id", "text")).count() == 0


def test_remembered_token_ids_equal_plain_encoding(monkeypatch):
    tokenizer = tokens.load(TOKENIZER).whole
    monkeypatch.setattr(tokens, "MAX_KNOWN_RUNS", 3)
    for texts in (["", " ", "a b  c", "x\n\ny "], ["a b", None, "é\xa0 b"], [""], ["a b c d e f"], ["c d"]):
        ids, firsts = tokens.encode(TOKENIZER, *joined_bytes(pa.array(texts, pa.string())))
        found = [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_special_tokens_inside_texts_get_their_own_ids():
    plain = Tokenizer.from_file(TOKENIZER)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "a <| b |> c", "x<|endoftext|>y z", "a  b", "plain words"]
    data, offsets = joined_bytes(pa.array(texts))
    ids, firsts = tokens.encode(TOKENIZER, data, offsets)
    assert [list(ids[a:b]) for a, b in zip(firsts, firsts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
