"""Scores texts for toxicity with a weighted lexicon that is learned from labelled documents.

A term's weight is the log ratio of its frequency in toxic and in clean
documents; only terms that differ beyond chance are kept. Before matching,
letters that look alike and digits or signs that stand in for letters are folded
together, so a disguised term still matches. One Aho-Corasick automaton finds
all terms in a text. Exception phrases are a term with the word before or after
it that occur in clean documents; a term inside one does not count. The sum of
weights, divided by the root of the text's length, becomes a probability through
a logistic curve fitted to the same labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.session import ensure_checkpoint_dir

# Labelled documents to learn from; more are thinned out by a hash of their id.
MAX_LABELLED = 20_000

# Documents that an exception phrase must occur in.
MIN_EXCEPTION_DOCS = 3

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written for letters; i, l and 1 are one letter.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "!": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}
FULL_WIDTH = {chr(0xFF21 + k): chr(97 + k % 32) for k in range(58) if k % 32 < 26}
FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES | FULL_WIDTH)
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
WORD = re.compile(r"[^\W_]+(?:[@$!|]+[^\W_]+)*")


@dataclass(frozen=True)
class Lexicon:
    """Weights by folded term, exception phrases (two folded words), and the curve from sum to probability."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float = 1.0
    offset: float = 0.0


def plain(text: str | None) -> str:
    """The text in lower case without invisible characters; null is empty."""
    return INVISIBLE.sub("", (text or "")).lower()


def matches(automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and term of every term that stands as a word in a plain text."""
    for last, term in automaton.iter(text.translate(FOLDED)):
        start = last + 1 - len(term)
        # Folding keeps places, so the text itself tells where a word ends: "term!!" does, "terms" does not.
        if not (text[start - 1 : start].isalpha() or text[last + 1 : last + 2].isalpha()):
            yield start, last + 1, term


def word_before(text: str, end: int) -> str | None:
    """The last whole word before ``end``, looked for in windows that double until they hold its start."""
    width = 40
    while True:
        low = max(0, end - width)
        words = list(WORD.finditer(text, low, end))
        # Signs join the parts of a word, so only something else in front shows that the word is whole.
        if low == 0 or (words and text[low : words[-1].start()].strip("@$!|")):
            return words[-1].group() if words else None
        width *= 2


def phrases(text: str, start: int, end: int) -> list[str]:
    """The term between ``start`` and ``end`` with the word before it and with the word after it."""
    term = text[start:end].translate(FOLDED)
    before, after = word_before(text, start), WORD.search(text, end)
    found = [f"{before.translate(FOLDED)} {term}"] if before else []
    return found + [f"{term} {after.group().translate(FOLDED)}"] if after else found


def automaton_of(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in lexicon.weights:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def evidence(lexicon: Lexicon, automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Sum of the weights of all terms outside exception phrases, over the root of the text's length."""
    text = plain(text)
    if not lexicon.weights or not text:
        return 0.0
    total = 0.0
    for start, end, term in matches(automaton, text):
        if not lexicon.exceptions or lexicon.exceptions.isdisjoint(phrases(text, start, end)):
            total += lexicon.weights[term]
    return total / math.sqrt(len(text) + 100)


def _per_document(labelled: DataFrame, terms_of) -> DataFrame:
    """Toxic and clean documents that each of the strings from ``terms_of(text)`` occurs in."""

    def run(batches):
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                texts, marks = (column.to_pylist() for column in part.columns)
                rows = [(term, toxic) for text, toxic in zip(texts, marks) for term in set(terms_of(plain(text)))]
                terms, toxic = zip(*rows) if rows else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic, pa.int64())], names=["term", "toxic"])

    found = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(run, "term string, toxic bigint")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def fit_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    x = np.column_stack([values, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.01, 0.01])
        w = w + np.linalg.solve(hessian, x.T @ (labels - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from the documents that ``labels`` (doc_id, toxic) names.

    Null labels are left out. Without any toxic or any clean document there are
    no terms, and every text gets about the share of toxic labels as its score;
    without any label at all that is a third. The lexicon holds every term and
    phrase that passes its test, so only the labelled documents bound its size.
    """
    labels = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled_id"), "toxic")
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    labelled = labelled.checkpoint()
    toxic, n = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic = toxic or 0
    if not 0 < toxic < n:
        return Lexicon({}, frozenset(), offset=math.log((toxic + 0.5) / (n - toxic + 1)))

    counts = _per_document(labelled, lambda text: (w.translate(FOLDED) for w in WORD.findall(text) if len(w) > 2)).checkpoint()
    expected = F.col("docs") * F.lit(toxic / n)
    gain = F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (F.col("docs") - expected))
    ).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / F.lit(toxic + 1.0)) - F.log((F.col("clean") + 0.5) / F.lit(n - toxic + 1.0))
    # So many terms are tried that chance alone gives gains up to the log of their number.
    least = math.log(max(2, counts.count()))
    terms = counts.withColumn("docs", F.col("toxic") + F.col("clean")).where((F.col("toxic") > expected) & (gain > least))
    terms = terms.select("term", weight.alias("weight"))
    lexicon = Lexicon({row.term: row.weight for row in terms.collect()}, frozenset())

    def phrases_of(text):
        automaton = cached(lexicon)
        return (p for start, end, _ in matches(automaton, text) for p in phrases(text, start, end)) if lexicon.weights else ()

    harmless = _per_document(labelled, phrases_of).where((F.col("clean") >= MIN_EXCEPTION_DOCS) & (F.col("clean") * toxic > F.col("toxic") * (n - toxic)))
    lexicon = Lexicon(lexicon.weights, frozenset(row.term for row in harmless.collect()))
    measured = score_texts(labelled, ["toxic"], lexicon, raw=True).toPandas()
    slope, offset = fit_curve(measured["score"].to_numpy(), measured["toxic"].to_numpy(float))
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, offset)


_automata: dict[int, tuple[Lexicon, ahocorasick.Automaton]] = {}


def cached(lexicon: Lexicon) -> ahocorasick.Automaton:
    """The lexicon's automaton, built once in each process."""
    if id(lexicon) not in _automata:
        _automata.clear()
        _automata[id(lexicon)] = (lexicon, automaton_of(lexicon))
    return _automata[id(lexicon)][1]


def score_texts(docs: DataFrame, keys: list[str], lexicon: Lexicon, raw: bool = False) -> DataFrame:
    """``keys`` and a ``score`` from 0 to 1 for each whole text (or the evidence itself if ``raw``).

    Null and empty texts have no evidence and get the curve's lowest score.
    """

    def run(batches):
        automaton = cached(lexicon)
        for batch in batches:
            values = np.array([evidence(lexicon, automaton, text.as_py()) for text in batch.column(len(keys))], float)
            if not raw:
                values = 1 / (1 + np.exp(-np.clip(lexicon.slope * values + lexicon.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], pa.array(values)], names=[*keys, "score"])

    rows = docs.select(*keys, "text")
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(run, f"{kinds}, score double")


def held_out(doc_id, folds: int = 5):
    """Whether a document belongs to the part that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a lexicon learned from the labels outside the held-out part."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = score_texts(docs, ["doc_id"], learn_lexicon(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
