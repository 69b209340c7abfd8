"""A quality classifier that learns from heuristics instead of labels.

Several labellers look at a document's measures and call it good, call it bad
or abstain. Expectation-maximisation over the counts of all vote patterns in the
corpus estimates how often each labeller is right, and from that the
probability that a document with given votes is good. These probabilities are
the labels for a linear scorer over hashed words, word shapes and repetitions,
which then judges every document by its whole text.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.quality_rules import measures
from deltafeed.llm.words import chunks, joined_bytes, map_texts, mix, owners, span_hashes, within, word_spans

# Labeller: (measure, bad below, good from, good up to, bad above); in between it abstains.
LABELLERS = {
    "length": ("n_words", 30, 60, None, None),
    "symbols": ("n_symbols", None, None, 0.05, 0.3),
    "shouting": ("n_shouts", None, None, 0.02, 0.3),
    "repetition": ("n_repeat_words", None, None, 0.1, 0.5),
    "word_length": ("word_chars", 1.5, 3.0, 9.0, 14.0),
}
GOOD, BAD, ABSTAIN = 0, 1, 2

# Weight of the belief that labellers rarely call good documents bad, as a multiple of the corpus.
TRUST = 3.0

# Documents that the scorer learns from; more are thinned out by a hash of their id.
MAX_TRAINING = 15_000

HASH_BITS = 18
EPOCHS = 4
RATE = 0.5


def votes(measured: dict[str, np.ndarray]) -> np.ndarray:
    """One number per document that holds all votes, the first labeller's as its lowest digit in base 3."""
    pattern = np.zeros(len(measured["n_words"]), np.int64)
    for k, (name, bad_below, good_from, good_to, bad_above) in enumerate(LABELLERS.values()):
        value = measured[name] / (1 if name == "n_words" else np.maximum(measured["n_words"], 1))
        good = (value >= (good_from if good_from is not None else -1)) & (value <= (good_to if good_to is not None else np.inf))
        bad = value < (bad_below if bad_below is not None else -1)
        bad |= value > (bad_above if bad_above is not None else np.inf)
        pattern += np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)) * 3**k
    return pattern


def good_probabilities(counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each vote pattern, the probability that such a document is good.

    ``counts`` has the documents of each pattern. Labellers err independently;
    an abstention says nothing. Kinds of bad documents differ, so most of them are
    called bad by one labeller alone. A strong prior therefore says that a labeller
    rarely calls a good document bad; it also settles corpora without bad ones.
    """
    patterns = np.array(list(itertools.product(range(3), repeat=len(LABELLERS))))[:, ::-1]
    called_bad, called_good = patterns == BAD, patterns == GOOD
    weight, trust = 0.02 * counts.sum() + 1, TRUST * counts.sum() + 1
    share, false_alarm, detected = 0.9, np.full(len(LABELLERS), 0.01), np.full(len(LABELLERS), 0.3)
    for _ in range(rounds):
        good = np.log(share) + called_bad @ np.log(false_alarm) + called_good @ np.log(1 - false_alarm)
        bad = np.log(1 - share) + called_bad @ np.log(detected) + called_good @ np.log(1 - detected)
        probability = 1 / (1 + np.exp(np.clip(bad - good, -50, 50)))
        sure, unsure = counts * probability, counts * (1 - probability)
        share = (sure.sum() + 0.9 * weight) / (counts.sum() + weight)
        false_alarm = (sure @ called_bad + 0.01 * trust) / (sure @ (called_bad | called_good) + trust)
        detected = (unsure @ called_bad + 0.3 * weight) / (unsure @ (called_bad | called_good) + weight)
    return probability


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three hashed features of each word, and each text's first word (with one more entry for the end).

    They are the word, its shape (first byte's kind and last two bytes' if they
    are not letters) and whether it stood among the four words before.
    """
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return np.empty((0, 3), np.int64), firsts
    words = span_hashes(data, starts, ends)
    kinds = np.arange(256)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 3, 1
    first, last = kinds[data[starts]], kinds[data[ends - 1]]
    previous = kinds[data[np.maximum(ends - 2, starts)]]
    shape = mix((first << 16 | previous << 8 | last).astype(np.uint64) + np.uint64(1))
    owner, repeated = owners(firsts), np.zeros(len(words), np.uint64)
    for back in range(1, 5):
        repeated[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
    hashed = np.column_stack([words, shape, mix(repeated + np.uint64(977))])
    return (hashed >> np.uint64(64 - HASH_BITS)).astype(np.int64), firsts


def _logits(weights: np.ndarray, hashed: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return weights[-1] + within(weights[hashed].sum(axis=1), firsts) / np.maximum(np.diff(firsts), 1)


def fit_scorer(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of hashed features and, last, the offset: logistic regression by AdaGrad over batches of texts."""
    weights, squares = np.zeros((1 << HASH_BITS) + 1), np.full((1 << HASH_BITS) + 1, 1e-8)
    data, offsets = joined_bytes(texts)
    parts = [(lo, hi, *features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])) for lo, hi in chunks(offsets, 1 << 18)]
    for epoch in range(EPOCHS):
        for lo, hi, hashed, firsts in parts:
            error = 1 / (1 + np.exp(-_logits(weights, hashed, firsts))) - labels[lo:hi]
            share = np.repeat(error / np.maximum(np.diff(firsts), 1), np.diff(firsts))
            gradient = np.bincount(hashed.ravel(), np.repeat(share, 3), len(weights)) / (hi - lo)
            gradient[-1] = error.mean()
            squares += gradient**2
            weights -= RATE * gradient / np.sqrt(squares)
    return weights


def learn_scorer(spark: SparkSession, docs: DataFrame) -> np.ndarray:
    """Train the scorer on ``docs`` (doc_id, text); the votes of all documents are counted."""
    pattern = "pattern bigint"
    voted = map_texts(docs, {"doc_id": F.col("doc_id")}, F.col("text"), lambda *text: {"pattern": votes(measures(*text))}, pattern)
    found = voted.groupBy("pattern").count().collect()
    counts = np.zeros(3 ** len(LABELLERS))
    counts[[row["pattern"] for row in found]] = [row["count"] for row in found]
    if not counts.any():
        return np.zeros((1 << HASH_BITS) + 1)
    probabilities = good_probabilities(counts)
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, MAX_TRAINING / counts.sum()) * (1 << 30))

    def fit(sample: pa.Table) -> pa.Table:
        texts = sample.column("text").combine_chunks()
        data, offsets = joined_bytes(texts)
        labels = [probabilities[votes(measures(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]))] for lo, hi in chunks(offsets)]
        return pa.table({"weights": [fit_scorer(texts, np.concatenate(labels)).astype(np.float32).tobytes()]})

    fitted = docs.where(sampled).select("text", F.lit(0).alias("all")).groupBy("all").applyInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros((1 << HASH_BITS) + 1)


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good; texts without words get 0."""

    def score(data, offsets):
        hashed, firsts = features(data, offsets)
        return {"score": np.where(np.diff(firsts) > 0, 1 / (1 + np.exp(-_logits(weights, hashed, firsts))), 0.0)}

    return map_texts(docs, {"doc_id": F.col("doc_id")}, F.col("text"), score, "score double")


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score is at least 0.5."""
    weights = learn_scorer(spark, docs)
    place = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            data, offsets = joined_bytes(batch.column(place))
            for lo, hi in chunks(offsets):
                hashed, firsts = features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                good = (_logits(weights, hashed, firsts) >= 0) & (np.diff(firsts) > 0)
                yield batch.slice(lo, hi - lo).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def run_weak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of all ``documents`` and whether each is good enough to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, learn_scorer(spark, docs)).withColumn("kept", F.col("score") >= 0.5)
