"""Finds the phrases of two to four words whose words belong together.

Frequent phrases are found by dynamic itemset counting. The corpus is dealt into
a few shards that are scanned one after another, round and round. Words and
pairs are counted from the first shard on. As soon as both phrases that a longer
one consists of have been seen often enough, the longer one is counted too, from
the next shard on, until it has been counted for one full cycle.

Texts are turned into word codes once, and the scans read only those. Phrases
are counted by hash in a table that grows with the corpus and lies in parts,
each added up in a task of its own. Phrases that share a place can only look too
frequent. A last scan therefore counts the phrases that look frequent exactly,
by their text, and no others are ever shuffled as text. They are sent in sorted
lists, in which phrases that begin alike take little room.

A phrase is scored by how often its parts occur without each other, at the
weakest of its cuts. Phrases that mostly occur inside a longer one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged
from deltafeed.llm.words import chunks, joined_bytes, mix, owners, span_hashes, window_hashes, word_spans
from deltafeed.operators.incremental import top_k_per_group
from deltafeed.session import run_dir

MAX_WORDS = 4
MIN_COUNT = 30
PHRASES_PER_LANG = 2000
UNKNOWN_LANG = "und"

# A phrase with at least this share (in per cent) of its occurrences inside one longer phrase is left out.
COVERED_PERCENT = 80

# Parts that the corpus is dealt into; counting stops between them to take up longer phrases.
SHARDS = 4

# The table of counts has a place (one byte) for about this many words of the corpus, and at least MIN_PLACES.
WORDS_PER_PLACE = 3
MIN_PLACES = 1 << 20

# The table is added up in parts of this many places, so that two bytes tell a place within its part.
PART_PLACES = 1 << 16

# Every task looks up frequent phrases in a table of at most this many bytes.
MAX_KNOWN = 1 << 26
NEVER = 255

# Phrases that look frequent are added up in about one part for this many words of the corpus.
WORDS_PER_PART = 1 << 20

# Phrases that a task collects before it adds up equal ones and sends them.
SENT_PLACES = 4 << 20
SENT_PHRASES = 1 << 20

# Phrases end at these characters; spaces and tabs only part words.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True

# Bytes in lower case (A-Z only), with everything that parts words as a space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A") : ord("Z") + 1] += 32
FOLDED[PIECE_END] = 0x20


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space between them, and where each begins."""
    lengths = ends - starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[np.repeat(begins, lengths) + inside] = data[np.repeat(starts, lengths) + inside]
    return joined, begins


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The spans of ``data`` as strings."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    taken = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


class Words:
    """All words in a run of texts, hashed together with their language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: pa.Array):
        self.data = FOLDED[data]
        self.starts, self.ends, firsts = word_spans(self.data, offsets)
        self.text = owners(firsts)
        breaks = np.cumsum(PIECE_END[data], dtype=np.int32)[self.starts]
        self.begins_piece = np.ones(len(self.starts), bool)
        self.begins_piece[1:] = (breaks[1:] != breaks[:-1]) | (self.text[1:] != self.text[:-1])
        languages = langs.dictionary_encode()
        self.languages, self.language = languages.dictionary, languages.indices.to_numpy()[self.text]
        names, bounds = joined_bytes(self.languages)
        # Mixed once more, so that a word that is the name of a language is not taken for the language.
        self.language_hashes = mix(span_hashes(names, bounds[:-1], bounds[1:]))
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) + self.language_hashes[self.language])

    @property
    def codes(self) -> np.ndarray:
        """The words in 32 bits each; the lowest bit tells whether a piece begins."""
        return (self.hashes >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | self.begins_piece


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of (lang, text) rows, in runs of texts."""
    for batch in batches:
        data, offsets = joined_bytes(batch.column(1))
        for lo, hi in chunks(offsets):
            yield Words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], batch.column(0).slice(lo, hi - lo))


def possible_phrases(codes: np.ndarray, known: np.ndarray, places: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(size, first words, places, since) of all phrases whose parts are frequent, by their number of words.

    ``known`` is the scan from which on the phrases of a place are frequent,
    and ``since`` the one from which on all parts of a phrase are. Words and
    pairs are all possible from the start.
    """
    begins_piece = (codes & 1).astype(bool)
    words = (codes >> 1).astype(np.uint64)
    begins, since = np.arange(len(words)), np.zeros(len(words), np.uint8)
    for size in range(1, MAX_WORDS + 1):
        if size == 2:
            begins = np.flatnonzero(~begins_piece[1:])
            since = np.zeros(len(begins), np.uint8)
        elif size > 2:
            shorter = np.full(len(words) + 1, NEVER, np.uint8)
            # A place may be frequent for another phrase, before this one is even counted.
            shorter[begins] = np.maximum(known[place % len(known)], since)
            both = np.maximum(shorter[:-1], shorter[1:])
            begins = np.flatnonzero(both != NEVER)
            since = both[begins]
        place = (window_hashes(words, begins, size) % np.uint64(places)).astype(np.int64)
        yield size, begins, place, since


def packed_places(found: list[np.ndarray], part_places: int) -> pa.RecordBatch:
    """How often each place occurs, as one row per part of the table.

    Places are sent as the low and then the high bytes of the gaps between them; most high bytes are 0.
    """
    places, n = np.unique(np.concatenate(found), return_counts=True)
    parts, firsts = np.unique(places // part_places, return_index=True)
    gaps, n = np.diff(places, prepend=0), np.minimum(n, 255).astype(np.uint8)
    gaps[firsts] = places[firsts] % part_places
    low, high = gaps.astype(np.uint8), (gaps >> 8).astype(np.uint8)
    spans = list(zip(firsts, [*firsts[1:], len(places)]))
    columns = [[low[lo:hi].tobytes() + high[lo:hi].tobytes() for lo, hi in spans], [n[lo:hi].tobytes() for lo, hi in spans]]
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "places", "counts"])


def unpacked_places(gaps: pa.Scalar) -> np.ndarray:
    """The places within a part that ``packed_places`` sent."""
    low, high = np.frombuffer(gaps.as_buffer(), np.uint8).reshape(2, -1).astype(np.int64)
    return np.cumsum(low + (high << 8))


def scan_shard(coded: DataFrame, totals: DataFrame | None, known, scan: int, shards: int, places: int, min_count: int) -> DataFrame:
    """``totals`` with the phrases that scan number ``scan`` counts in the word codes of one shard.

    (part, places, counts, reached): all counts of each part of the table, up
    to 255 (``places`` is null), and the places that are frequent since this scan.
    """
    part_places = min(PART_PLACES, places)
    enough = min(min_count, 255)

    def count(batches):
        found, size = [], 0
        for batch in batches:
            for codes in batch.column(0):
                for words, _, place, since in possible_phrases(np.frombuffer(codes.as_buffer(), np.uint32), known.value, places):
                    if words > 2:
                        place = place[(since <= scan) & (scan < since.astype(np.int64) + shards)]
                    elif scan >= shards:
                        continue
                    found.append(place)
                    size += len(place)
                if size >= SENT_PLACES:
                    yield packed_places(found, part_places)
                    found, size = [], 0
        if size:
            yield packed_places(found, part_places)

    def add(rows: pa.Table) -> pa.Table:
        before, total = np.zeros(part_places, np.int64), np.zeros(part_places, np.int64)
        for inside, n in zip(rows.column("places"), rows.column("counts")):
            n = np.frombuffer(n.as_buffer(), np.uint8)
            if inside.is_valid:
                total[unpacked_places(inside)] += n
            else:
                before += n
        total += before
        reached = np.flatnonzero((total >= enough) & (before < enough)).astype(np.uint16)
        columns = [rows.column("part").slice(0, 1), pa.array([None], pa.binary()), pa.array([np.minimum(total, 255).astype(np.uint8).tobytes()], pa.binary()), pa.array([reached.tobytes()], pa.binary())]
        return pa.table(columns, names=["part", "places", "counts", "reached"])

    counted = coded.select("codes").mapInArrow(count, "part int, places binary, counts binary")
    if totals is not None:
        counted = counted.unionByName(totals.select("part", "places", "counts"))
    added = counted.groupBy("part").applyInArrow(add, "part int, places binary, counts binary, reached binary")
    return staged(coded.sparkSession, added, "phrase-places")


def frequent_places(coded: DataFrame, min_count: int, shards: int, places: int) -> np.ndarray:
    """The scan from which on the phrases of each place are frequent, or NEVER.

    Includes the places of all phrases that occur at least ``min_count`` times,
    and some others. In a very large table, several places share an entry.
    """
    context = coded.sparkSession.sparkContext
    part_places = min(PART_PLACES, places)
    known, totals, newest = np.full(min(places, MAX_KNOWN), NEVER, np.uint8), None, 0
    for scan in range((MAX_WORDS - 1) * shards):
        if scan >= newest + shards:
            break
        table = context.broadcast(known)
        totals = scan_shard(coded.where(F.col("shard") == scan % shards), totals, table, scan, shards, places, min_count)
        for part, reached in totals.where(F.length("reached") > 0).select("part", "reached").toLocalIterator():
            entries = (part * part_places + np.frombuffer(reached, np.uint16).astype(np.int64)) % len(known)
            known[entries] = np.minimum(known[entries], scan + 1)
            newest = scan + 1
        table.destroy()
    return known


def packed_phrases(keys: list[np.ndarray], found: list[pa.RecordBatch], parts: int) -> pa.RecordBatch:
    """How often each phrase occurs, as one row for the phrases of a language in each part.

    ``packed`` holds the counts, byte by byte, and then the sorted phrases, each with a line end.
    """
    keys, first, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    rows = pa.Table.from_batches(found)
    n = np.bincount(same, rows.column("n").to_numpy()).astype(np.int64)
    lang = rows.column("lang").combine_chunks().dictionary_encode()
    rows = pa.table({"lang": lang.indices, "phrase": rows.column("phrase")}).take(pa.array(first))
    rows = rows.append_column("n", pa.array(n)).append_column("part", pa.array((keys % np.uint64(parts)).astype(np.int32)))
    rows = rows.sort_by([("lang", "ascending"), ("part", "ascending"), ("phrase", "ascending")])
    langs, part, n = (rows.column(name).to_numpy() for name in ("lang", "part", "n"))
    text, offsets = joined_bytes(pc.binary_join_element_wise(rows.column("phrase").combine_chunks(), "", "\n"))
    firsts = np.flatnonzero((np.diff(langs, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    spans = list(zip(firsts, [*firsts[1:], len(n)]))
    packed = [
        pa.compress(n[lo:hi].view(np.uint8).reshape(-1, 8).T.tobytes() + text[offsets[lo] : offsets[hi]].tobytes(), "zstd", asbytes=True)
        for lo, hi in spans
    ]
    phrases, sizes = ([int(b[hi] - b[lo]) for lo, hi in spans] for b in (np.arange(len(n) + 1), offsets))
    columns = [lang.dictionary.take(pa.array(langs[firsts])), pa.array(part[firsts]), pa.array(phrases), pa.array(sizes), pa.array(packed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "part", "phrases", "bytes", "packed"])


def unpacked_phrases(phrases: int, size: int, packed: pa.Scalar) -> pa.Table:
    """(phrase, n) of one row of ``packed_phrases``."""
    data = np.frombuffer(pa.decompress(packed.as_buffer(), phrases * 8 + size, "zstd"), np.uint8)
    n = np.ascontiguousarray(data[: phrases * 8].reshape(8, -1).T).view(np.int64).ravel()
    text = data[phrases * 8 :]
    ends = np.flatnonzero(text == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return pa.table({"phrase": _slices(text, starts, ends - starts), "n": n})


def count_exactly(texts: DataFrame, known: np.ndarray, places: int) -> DataFrame:
    """(lang, phrase, words, n) of every phrase that looks frequent; a phrase of no words counts all words."""
    frequent = texts.sparkSession.sparkContext.broadcast(known)
    parts = max(1, places * WORDS_PER_PLACE // WORDS_PER_PART)

    def count(batches):
        known, keys, found, held = frequent.value, [], [], 0

        def add(key, languages, phrases, n):
            keys.append(key)
            found.append(pa.RecordBatch.from_arrays([languages, phrases, pa.array(n)], names=["lang", "phrase", "n"]))

        for run in runs(batches):
            words = np.bincount(run.language, minlength=len(run.languages))
            add(run.language_hashes, run.languages, pa.array([""] * len(words)), words)
            lengths = run.ends - run.starts
            joined, word_at = _joined_words(run.data, run.starts, run.ends)
            for size, begins, place, _ in possible_phrases(run.codes, known, places):
                begins = begins[known[place % len(known)] != NEVER]
                key, first, n = np.unique(window_hashes(run.hashes, begins, size), return_index=True, return_counts=True)
                begin, last = begins[first], begins[first] + size - 1
                text = _slices(joined, word_at[begin], word_at[last] + lengths[last] - word_at[begin])
                add(key, run.languages.take(pa.array(run.language[begin])), text, n)
                held += len(key)
            if held >= SENT_PHRASES:
                yield packed_phrases(keys, found, parts)
                keys.clear(), found.clear()
                held = 0
        if keys:
            yield packed_phrases(keys, found, parts)

    def total(rows: pa.Table) -> pa.Table:
        lists = map(unpacked_phrases, *(rows.column(name).to_pylist() for name in ("phrases", "bytes")), rows.column("packed"))
        added = pa.concat_tables(lists).group_by("phrase").aggregate([("n", "sum")])
        phrase = added.column("phrase")
        words = pc.if_else(pc.equal(phrase, ""), 0, pc.add(pc.count_substring(phrase, " "), 1))
        lang = pa.repeat(rows.column("lang")[0], len(added))
        return pa.table({"lang": lang, "phrase": phrase, "words": words.cast(pa.int32()), "n": added.column("n_sum")})

    counted = texts.mapInArrow(count, "lang string, part int, phrases bigint, bytes bigint, packed binary")
    return counted.groupBy("lang", "part").applyInArrow(total, "lang string, phrase string, words int, n bigint")


def coded_words(texts: DataFrame, shards: int) -> DataFrame:
    """(shard, words, codes): the corpus as packed word codes, dealt into shards run by run."""

    def code(batches):
        for number, run in enumerate(runs(batches), TaskContext.get().partitionId()):
            codes = run.codes
            columns = [pa.array([number % shards], pa.int32()), pa.array([len(codes)], pa.int64()), pa.array([codes.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "words", "codes"])

    path = run_dir(texts.sparkSession, "phrase-words")
    texts.mapInArrow(code, "shard int, words bigint, codes binary").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.schema("words bigint, codes binary, shard int").parquet(path)


def phrase_counts(
    spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, shards: int = SHARDS, places: int | None = None
) -> DataFrame:
    """(lang, phrase, words, n): how often each phrase of up to four words occurs, if that is ``min_count`` or more.

    A row with no words counts all words of the language. Null texts count as
    empty, and documents without a language share UNKNOWN_LANG. Repeated rows
    count again. ``places`` (a multiple of PART_PLACES, or fewer) is the size of
    the table of counts; by default, it is in proportion to the number of words.
    """
    texts = docs.where(docs["text"].isNotNull()).select(F.coalesce(docs["lang"], F.lit(UNKNOWN_LANG)).alias("lang"), docs["text"])
    coded = coded_words(texts, shards)
    if places is None:
        words = coded.agg(F.sum("words")).first()[0] or 0
        places = max(MIN_PLACES, (words // WORDS_PER_PLACE // PART_PLACES + 1) * PART_PLACES)
    counts = count_exactly(texts, frequent_places(coded, min_count, shards, places), places)
    return staged(spark, counts.where((F.col("words") == 0) | (F.col("n") >= min_count)), "phrase-counts")


def _part(first, count):
    """``count`` words of a phrase's array of words from number ``first`` (from 1) on, as text."""
    return F.array_join(F.slice("parts", first, count), " ")


def collocations(
    spark: SparkSession, docs: DataFrame, per_lang: int = PHRASES_PER_LANG, min_count: int = MIN_COUNT, shards: int = SHARDS,
    places: int | None = None,
) -> DataFrame:
    """The ``per_lang`` best phrases of each language, ranked by score.

    (lang, rank, phrase, a, l, r, n, score): a, l and r count the phrase and the
    two parts of its weakest cut, n all words of the language, and score is
    floor(2,000,000 a / (l + r)). Ties go to the more frequent phrase, then to
    the first in byte order. An empty table gives no rows.
    """
    counts = phrase_counts(spark, docs, min_count, shards, places)
    totals = counts.where("words = 0").select("lang", "n")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    frequent = counts.where(F.col("words").between(1, MAX_WORDS - 1))
    left, right = (
        frequent.select(F.col("lang"), F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side)) for side in ("l", "r")
    )
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("l_part"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("r_part")
    )
    # Whole-number division of decimals is exact; the product can pass 64 bits.
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    scored = (
        cuts.join(left, ["lang", "l_part"]).join(right, ["lang", "r_part"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " first -> array_join(slice(parts, first, size), ' '))))"
    )
    covering = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * COVERED_PERCENT)
    )
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = top_k_per_group(kept.drop("longer"), ["lang"], order, per_lang, salt_on=["phrase"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.join(totals, "lang").select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language of ``documents``."""
    return collocations(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
