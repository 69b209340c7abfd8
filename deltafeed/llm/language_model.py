"""A trigram language model, trained on documents and used to score others.

Counts of words and then of word triples are gathered by Spark and written as
shards to the shared folder. Every shard has the words of one range of hashes
and a trie of the pairs in another, with all triples that end in these pairs.
Both levels of the trie have their contexts, Elias-Fano pointers to each one's
successors, the successors, and a code for the count of each. The successors of
a context of two words are stored as their places among the successors of its
second word, which are small numbers. Scoring tasks map these files into memory
and search each triple's last word among the successors of the shorter context,
then its place there among those of the longer one. Pairs are spread by a hash
of both words, so a frequent word has its successors in all shards.

Texts end with an end token. A word's own probability is (c + 0.1) / (N + 0.1 (V + 1)).
With one word of context, and then with two, PRIOR times the probability with
less context is added to the n-gram's count, and the sum is divided by the count
of the context plus PRIOR.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm import elias_fano
from deltafeed.llm.words import chunks, distinct, joined_bytes, mix, numbered, span_hashes, word_spans
from deltafeed.session import run_dir

PRIOR = 5.0
ADDED = 0.1

# Bits that tell contexts of two words apart inside a bucket of about one; one unknown context in 65,536 is mistaken.
CONTEXT_BITS = 16

EXACT_COUNTS = 128

# Bytes of text whose counts go into one shard, and tokens counted at once in a task.
SHARD_BYTES = 10 << 20
COUNT_TOKENS = 1 << 21

# Words are told apart by the upper 48 bits of their hashes, those of n-grams by the upper 40.
WORD_BITS = np.uint64(0xFFFFFFFFFFFF0000)
GRAM_BITS = np.uint64(0xFFFFFFFFFF000000)

BEGIN, END = np.uint64(1 << 24), np.uint64(2 << 24)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the token before it, and where each text's tokens begin (with one more entry for the end)."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    tokens = np.insert(span_hashes(data, starts, ends) & WORD_BITS, firsts[1:], END)
    firsts = firsts + np.arange(len(firsts))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[firsts[:-1]] = BEGIN
    return before, tokens, firsts


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Ranges of hashes are numbered in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _packed(values: np.ndarray) -> bytes:
    """Ascending numbers as their differences, byte by byte, so that the many zero bytes stand together."""
    steps = np.diff(values, prepend=values[:1] * 0)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(data: pa.Scalar, kind: str) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def after_first(values: np.ndarray, firsts: np.ndarray, beginning) -> np.ndarray:
    """The value of the token before each token, or ``beginning`` for a text's first one."""
    moved = np.empty_like(values)
    moved[1:] = values[:-1]
    moved[firsts[:-1]] = beginning
    return moved


def triple_hashes(earlier: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return pair_hashes(pair_hashes(before, tokens), earlier)


def gather_counts(docs: DataFrame, shards: int, size: int) -> DataFrame:
    """Counts of words (``size`` 1) or triples (3) by shard; each task adds up what it can before it sends.

    A row has its distinct words once, and its n-grams, in order, as numbers of these words.
    """

    def packed(parts):
        grams = np.concatenate(parts, axis=1)
        parts.clear()
        order, first = distinct(triple_hashes(*grams) if size == 3 else grams[0])
        grams, counts = grams[:, order[first]], np.diff(first, append=len(order))
        shard = shard_of(pair_hashes(*grams[1:]) if size == 3 else grams[0], shards)
        order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = []
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            part = order[bounds[k] : bounds[k + 1]]
            words, numbers = np.unique(grams[:, part], return_inverse=True)
            numbers = numbers.reshape(size, -1).astype("u2" if len(words) <= 1 << 16 else "u4")
            order_ = np.argsort(numbers[0], kind="stable")
            first, rest = numbers[0, order_], numbers[1:, order_]
            rows.append((k, _packed(words), _packed(first), rest.tobytes(), counts[part][order_].astype("u4").tobytes()))
        kinds = [pa.int64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["shard", "words", "firsts", "rests", "counts"])

    def run(batches):
        # A worker that scored texts before lets go of that model's files.
        _load.cache_clear()
        parts, held = [], 0
        for batch in batches:
            data, offsets = joined_bytes(batch.column(0))
            for lo, hi in chunks(offsets):
                before, tokens, firsts = token_hashes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                if size > 1:
                    before, tokens = before & GRAM_BITS, tokens & GRAM_BITS
                parts.append(np.stack([after_first(before, firsts, BEGIN), before, tokens][-size:]))
                held += len(tokens)
                if held >= COUNT_TOKENS:
                    yield packed(parts)
                    held = 0
        if held:
            yield packed(parts)

    return docs.select("text").mapInArrow(run, "shard bigint, words binary, firsts binary, rests binary, counts binary")


def _gathered(rows: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a shard, one row for each of their places, and their counts."""
    grams, counts = [], []
    for words, firsts, rests, count in zip(*(rows.column(c) for c in ("words", "firsts", "rests", "counts"))):
        counts.append(np.frombuffer(count.as_buffer(), "u4").astype(np.int64))
        kind = f"u{len(firsts.as_buffer()) // len(counts[-1])}"
        numbers = np.concatenate([_unpacked(firsts, kind), np.frombuffer(rests.as_buffer(), kind)]).reshape(size, -1)
        grams.append(_unpacked(words, "u8")[numbers])
    return np.concatenate(grams, axis=1), np.concatenate(counts)


def _coded(counts: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Counts as numbers of their few distinct values.

    Counts from EXACT_COUNTS on are quantised in steps of ten per cent, so that
    one byte holds the number.
    """
    steps = np.round(np.log(np.maximum(counts, EXACT_COUNTS) / EXACT_COUNTS) / np.log(1.1))
    counts = np.where(counts < EXACT_COUNTS, counts, (EXACT_COUNTS * 1.1**steps).astype(np.int64))
    values, codes = np.unique(counts, return_inverse=True)
    return {f"{name}_values": values, f"{name}_codes": codes.astype(np.min_scalar_type(len(values)))}


def _decoded(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    """The counts at some indices; those at -1 are 0."""
    return np.where(at >= 0, arrays[f"{name}_values"][arrays[f"{name}_codes"][at]], 0)


def _save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file; a task that runs again replaces it."""
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path)
    columns = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, names=list(arrays))
    draft = f"{path}/.{name}.{np.random.default_rng().integers(1 << 62)}"
    with where.open_output_stream(draft) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    where.move(draft, f"{path}/{name}")


@lru_cache(maxsize=4096)
def _load(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """The arrays of a file, mapped into memory where the folder is mounted; None if nothing was written there."""
    where, path = fs.FileSystem.from_uri(folder)
    if where.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
        return None
    local = isinstance(where, fs.LocalFileSystem)
    source = pa.memory_map(f"{path}/{name}") if local else where.open_input_file(f"{path}/{name}")
    batch = pa.ipc.open_file(source).get_batch(0)
    return {n: batch.column(k).values.to_numpy() for k, n in enumerate(batch.schema.names)}


def _part(arrays: dict[str, np.ndarray], name: str) -> dict[str, np.ndarray]:
    return {k: arrays[f"{name}_{k}"] for k in ("low", "bits", "zeros", "buckets")}


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct key and its summed counts, in order of the keys."""
    order, first = distinct(keys)
    return order[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _places(hashes: np.ndarray, n: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and low part (``width`` bits) of hashes of which ``n`` are stored, about one to a bucket."""
    bits = max(1, int(n).bit_length())
    return hashes >> np.uint64(64 - bits), hashes >> np.uint64(64 - width - bits) & np.uint64((1 << width) - 1)


def _encode_hashes(sorted_hashes: np.ndarray, width: int = 32) -> dict[str, np.ndarray]:
    n = len(sorted_hashes)
    return elias_fano.encode(*_places(sorted_hashes, n, width), 1 << max(1, n.bit_length()))


def _find_hashes(part: dict[str, np.ndarray], hashes: np.ndarray, width: int = 32) -> np.ndarray:
    buckets, lows = _places(hashes, len(part["low"]), width)
    return elias_fano.find(part, buckets.astype(np.int64), lows)


def within_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The hashes of one shard, spread over all 64-bit numbers."""
    return mix(hashes ^ np.uint64(shards))


class Model:
    """A trained model in the shared folder, with its number of tokens and distinct words."""

    def __init__(self, folder: str, shards: int, tokens: int = 0, distinct: int = 0):
        self.folder, self.shards, self.tokens, self.distinct = folder, shards, tokens, distinct

    def counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word (sorted) occurs in the training texts."""
        counts = np.zeros(len(words), np.int64)
        bounds = np.searchsorted(shard_of(words, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(bounds)):
            arrays = _load(self.folder, f"words-{shard}")
            if arrays is None:
                continue
            part = slice(bounds[shard], bounds[shard + 1])
            at = _find_hashes(_part(arrays, "words"), within_shard(words[part], self.shards))
            counts[part] = np.where(at >= 0, arrays["counts"][at], 0)
        return counts

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))

    def gram_counts(self, earlier: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each triple's last two words, and all three, follow each other in the training texts."""
        earlier, before, tokens = (words & GRAM_BITS for words in (earlier, before, tokens))
        pairs, triples = np.zeros((2, len(tokens)), np.int64)
        shard = shard_of(pair_hashes(before, tokens), self.shards)
        # In the order in which contexts are stored, each is looked up once and near the one before it.
        order = np.argsort(before)
        order = order[np.argsort(shard[order].astype(np.min_scalar_type(self.shards)), kind="stable")]
        bounds = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for k in np.flatnonzero(np.diff(bounds)):
            arrays = _load(self.folder, f"grams-{k}")
            if arrays is None:
                continue
            part = order[bounds[k] : bounds[k + 1]]
            contexts = before[part]
            new = np.append(True, contexts[1:] != contexts[:-1])
            context = _find_hashes(_part(arrays, "contexts"), contexts[new])[np.cumsum(new) - 1]
            at = elias_fano.find(_part(arrays, "successors"), context, tokens[part] >> np.uint64(32))
            pairs[part] = _decoded(arrays, "pairs", at)
            known = np.flatnonzero(at >= 0)
            part, place = part[known], at[known] - elias_fano.begins(_part(arrays, "successors"), context[known])
            longer = _find_hashes(_part(arrays, "longer"), pair_hashes(earlier[part], before[part]), CONTEXT_BITS)
            triples[part] = _decoded(arrays, "triples", elias_fano.find(_part(arrays, "places"), longer, place))
        return pairs, triples


def train(spark: SparkSession, docs: DataFrame) -> Model:
    """Count all words, pairs and triples of ``docs``, and write the model under the shared folder."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_dir(spark, "language-model"))
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    folder = folder.replace("file:/", "file:///", 1) if not folder.startswith("file://") else folder

    def write_words(gathered: pa.Table) -> pa.Table:
        shard = gathered.column("shard")[0].as_py()
        (words,), counts = _gathered(gathered, 1)
        words = within_shard(words, shards)
        first, counts = _sums(words, counts)
        encoded = _encode_hashes(words[first])
        _save(folder, f"words-{shard}", {**{f"words_{k}": v for k, v in encoded.items()}, "counts": counts})
        return pa.table({"tokens": [int(counts.sum())], "words": [len(counts)]})

    made = gather_counts(docs, shards, 1).groupBy("shard").applyInArrow(write_words, "tokens bigint, words bigint")
    tokens, distinct = made.agg(F.sum("tokens"), F.sum("words")).first()

    def write_grams(gathered: pa.Table) -> pa.Table:
        shard = gathered.column("shard")[0].as_py()
        grams, counts = _gathered(gathered, 3)
        first, counts = _sums(triple_hashes(*grams), counts)
        order = np.lexsort((grams[2, first], grams[1, first]))
        (earlier, before, last), counts = grams[:, first[order]], counts[order]
        starts = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (last[1:] != last[:-1])))
        contexts, context = np.unique(before[starts], return_inverse=True)
        place = np.arange(len(starts)) - np.searchsorted(context, context)
        place = np.repeat(place, np.diff(np.append(starts, len(last))))
        longer, of_longer = np.unique(pair_hashes(earlier, before), return_inverse=True)
        order = np.argsort(of_longer << 32 | place)
        parts = {
            "contexts": _encode_hashes(contexts), "successors": elias_fano.encode(context, last[starts] >> np.uint64(32), len(contexts)),
            "longer": _encode_hashes(longer, CONTEXT_BITS), "places": elias_fano.encode(of_longer[order], place[order], len(longer)),
        }
        levels = {f"{name}_{k}": v for name, part in parts.items() for k, v in part.items()}
        _save(folder, f"grams-{shard}", levels | _coded(np.add.reduceat(counts, starts), "pairs") | _coded(counts[order], "triples"))
        return pa.table({"triples": [len(counts)]})

    gather_counts(docs, shards, 3).groupBy("shard").applyInArrow(write_grams, "triples bigint").agg(F.sum("triples")).first()
    return Model(folder, shards, tokens or 0, distinct or 0)


def score_texts(docs: DataFrame, keys: dict[str, Column], model: Model) -> DataFrame:
    """``keys`` and the scores of each whole text: decimal logarithms of its probability by words alone and with up to two words of context.

    Null and empty texts consist of the end token. With an empty model every
    token is unknown.
    """
    names = list(keys)

    def score(before, tokens, firsts):
        first, word = numbered(tokens)
        counts = model.counts(tokens[first])[word]
        own = model.word_probability(counts)
        earlier = after_first(before, firsts, BEGIN)
        first, triple = numbered(triple_hashes(earlier, before, tokens))
        pairs, triples = (c[triple] for c in model.gram_counts(earlier[first], before[first], tokens[first]))
        # Texts begin as often as they end. The context of a token is what ended at the token before it.
        texts = model.counts(np.array([END]))[0]
        shorter = (pairs + PRIOR * own) / (after_first(counts, firsts, texts) + PRIOR)
        logs = np.log10((triples + PRIOR * shorter) / (after_first(pairs, firsts, texts) + PRIOR))
        return {
            "n_tokens": np.diff(firsts), "n_known": np.add.reduceat((counts > 0).astype(np.int64), firsts[:-1]),
            "base_score": np.add.reduceat(np.log10(own), firsts[:-1]), "score": np.add.reduceat(logs, firsts[:-1]),
        }

    def run(batches):
        for batch in batches:
            data, offsets = joined_bytes(batch.column(len(names)))
            for lo, hi in chunks(offsets, 4 << 20):
                part = score(*token_hashes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]))
                kept = [c.slice(lo, hi - lo) for c in batch.columns[: len(names)]]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, part.values())], names=[*names, *part])

    rows = docs.select(*(c.alias(n) for n, c in keys.items()), "text")
    kinds = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    return rows.mapInArrow(run, f"{kinds}, n_tokens bigint, n_known bigint, base_score double, score double")


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a model of those outside the held-out tenth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = train(spark, docs.where(~held_out))
    scores = score_texts(docs, {"doc_id": F.col("doc_id"), "held_out": held_out}, model)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
