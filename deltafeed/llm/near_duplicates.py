"""Groups documents whose texts are equal or nearly equal.

Texts are compared as multisets of five-word shingles; two texts are near
duplicates when their weighted Jaccard similarity is at least THRESHOLD.

BagMinHash gives each distinct text a signature. Every shingle owns Poisson
processes over the levels of its count, in ranges that double, and a range is
halved after each of its points. A point counts for a text if its level is not
above the shingle's count there; each place of the signature keeps the earliest
point that falls on it. Two texts agree in a place with a probability equal to
their weighted Jaccard similarity, and points that come too late to matter are
never made.

Bands of the signature put texts that may be alike into buckets. Each text is
first compared, shingle by shingle, with the first text (the hub) of one of its
buckets, which connects most of a large group at little cost. In buckets whose
texts are then still in different groups, all pairs from different groups are
compared. So every two texts that share a bucket are compared or connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.components import components
from deltafeed.llm.staging import staged
from deltafeed.llm.words import chunks, joined_bytes, map_texts, mix, owners, span_hashes, windows, word_spans

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 26
BAND_PLACES = 5

# A hub with more texts to compare is sent to several tasks, each with about this many.
TEXTS_PER_TASK = 500

# The texts of a larger bucket are dealt into tiles of about this many bytes; a task compares two tiles.
TILE_BYTES = 4 << 20


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of all distinct shingles, sorted by text and hash.

    A text with fewer than five words is one shingle; one without words has none.
    """
    starts, ends, firsts = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    keys, begins = windows(hashes, firsts, SHINGLE_WORDS)
    owner = owners(firsts)
    texts = owner[begins]
    short = np.diff(firsts) < SHINGLE_WORDS
    few = np.flatnonzero(short[owner]) if len(owner) else np.empty(0, np.int64)
    if len(few):
        place = (few - firsts[owner[few]]).astype(np.uint64)
        sums = np.zeros(len(short), np.uint64)
        np.add.at(sums, owner[few], mix(hashes[few] + place))
        rows = np.unique(owner[few])
        keys, texts = np.append(keys, mix(sums[rows])), np.append(texts, rows)
    packed, counts = np.unique(texts.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20), return_counts=True)
    return (packed >> np.uint64(44)).astype(np.int64), packed & np.uint64((1 << 44) - 1), counts


def bag_minhash(texts: np.ndarray, keys: np.ndarray, counts: np.ndarray, n_texts: int, places: int) -> np.ndarray:
    """The signature of each text: the time of the earliest point on each place (infinite for texts without shingles)."""
    earliest = np.full(n_texts * places, np.inf)
    parts, low, size = [], 0, 1
    while (reached := np.flatnonzero(counts > low)).size:
        seeds = mix(keys[reached] * np.uint64(2 * places + 1) + np.uint64(low))
        parts.append((texts[reached], seeds, counts[reached], np.full(len(reached), low), np.full(len(reached), size)))
        low, size = low + size, max(1, low + size)
    if not parts:
        return earliest.reshape(n_texts, places)
    text, seed, count, low, size = (np.concatenate(column) for column in zip(*parts))
    time = np.zeros(len(text))
    while len(text):
        seed = mix(seed + np.uint64(1))
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / size
        where = mix(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        place = (where % np.uint64(places)).astype(np.int64)
        level = low + ((where >> np.uint64(32)) % size.astype(np.uint64)).astype(np.int64)
        valid = level < count
        np.minimum.at(earliest, text[valid] * places + place[valid], time[valid])
        alive = time < earliest.reshape(n_texts, places).max(axis=1)[text]
        text, seed, count, low, size, time = (c[alive] for c in (text, seed, count, low, size, time))
        split = size > 1
        half = np.where(split, size // 2, size)
        upper = np.flatnonzero(split & (low + half < count))
        text, count, time = (np.append(c, c[upper]) for c in (text, count, time))
        seed = np.append(seed, mix(seed[upper] ^ np.uint64(0x5851F42D4C957F2D)))
        low, size = np.append(low, low[upper] + half[upper]), np.append(half, half[upper])
    return earliest.reshape(n_texts, places)


def band_keys(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Per text, one 64-bit key for each band of its signature; texts without words have none."""
    n_texts = len(offsets) - 1
    signature = bag_minhash(*shingles(data, offsets), n_texts, BANDS * BAND_PLACES)
    bits = signature.view(np.uint64).reshape(n_texts, BANDS, BAND_PLACES)
    keys = np.zeros((n_texts, BANDS), np.uint64)
    for k in range(BAND_PLACES):
        keys = mix(keys + bits[:, :, k])
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    full = np.isfinite(signature[:, 0])
    bounds = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
    return {"bands": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[full].ravel()))}


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``hub``, ``member``) of documents whose similarity reaches the threshold.

    Each hub's text is sent once to every task that compares it, ahead of its
    members, which pass by one after another.
    """
    tasks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / TEXTS_PER_TASK).cast("int").alias("tasks"))
    member = pairs.join(tasks, "hub").select(
        F.col("member").alias("id"), "hub", F.pmod(F.xxhash64("member"), F.col("tasks")).cast("int").alias("task")
    )
    hub = tasks.select(F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    sent = texts.join(member.unionByName(hub).hint("shuffle_hash"), texts["doc_id"] == F.col("id"))
    sent = sent.select("hub", "task", "id", "text").repartition("hub", "task")
    sent = sent.sortWithinPartitions("hub", "task", F.col("id") != F.col("hub"))

    def run(batches):
        group, hub_keys, hub_counts = None, None, None
        for batch in batches:
            hubs, tasks, ids = (batch.column(k).to_numpy() for k in range(3))
            data, offsets = joined_bytes(batch.column(3))
            found = []
            for lo, hi in chunks(offsets):
                text, keys, counts = shingles(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                bounds = np.searchsorted(text, np.arange(hi - lo + 1))
                for row in range(lo, hi):
                    part = slice(bounds[row - lo], bounds[row - lo + 1])
                    if hubs[row] == ids[row]:
                        group, hub_keys, hub_counts = (hubs[row], tasks[row]), keys[part], counts[part]
                        continue
                    assert group == (hubs[row], tasks[row])
                    at = np.minimum(np.searchsorted(hub_keys, keys[part]), len(hub_keys) - 1)
                    both = np.minimum(hub_counts[at], counts[part])[hub_keys[at] == keys[part]].sum()
                    if both >= THRESHOLD * (hub_counts.sum() + counts[part].sum() - both):
                        found.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(hubs[found]), pa.array(ids[found])], names=["hub", "member"])

    return sent.mapInArrow(run, "hub bigint, member bigint")


def links_between(groups: np.ndarray, text: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of alike texts that join different ``groups``, given each text's group and the shingles of all texts.

    Texts that a link has connected are not compared any more.
    """
    n = len(groups)
    groups = np.unique(groups, return_inverse=True)[1]
    distinct, keys = np.unique(keys, return_inverse=True)
    totals = np.bincount(text, counts, n)
    bounds = np.searchsorted(text, np.arange(n + 1))
    of_hub = np.zeros(len(distinct), np.int64)
    hubs, members = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for hub in range(n):
        if (groups[hub:] == groups[hub]).all():
            break
        own, rest = slice(bounds[hub], bounds[hub + 1]), slice(bounds[hub + 1], None)
        of_hub[keys[own]] = counts[own]
        both = np.bincount(text[rest] - hub - 1, np.minimum(of_hub[keys[rest]], counts[rest]), n - hub - 1)
        of_hub[keys[own]] = 0
        alike = both >= THRESHOLD * (totals[hub] + totals[hub + 1 :] - both)
        found = np.flatnonzero(alike & (groups[hub + 1 :] != groups[hub])) + hub + 1
        groups[np.isin(groups, groups[found])] = groups[hub]
        hubs.append(np.full(len(found), hub))
        members.append(found)
    return np.concatenate(hubs), np.concatenate(members)


def compare_buckets(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """The links (``hub``, ``member``) between different groups of a bucket.

    ``entries`` has the ``bucket``, ``doc_id``, ``size`` and ``component`` of
    each text in a bucket. The largest group of a bucket is compared with the
    others but not with itself, and of buckets with the same texts one is enough.
    """
    each = [F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.bit_xor(F.xxhash64("doc_id")).alias("mixed")]
    parts = entries.groupBy("bucket", "component").agg(F.sum("size").alias("size"), *each)
    split = parts.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"),
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), F.bit_xor("mixed").alias("mixed"),
    ).where("parts > 1")
    split = split.groupBy("n", "least", "most", "mixed").agg(F.min(F.struct("bucket", "main", "size")).alias("first")).select("first.*")
    split = split.select(
        "bucket", F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.size")) / TILE_BYTES).alias("others"), F.ceil(F.col("main.size") / TILE_BYTES).alias("mains"),
    )
    # Tiles of the other groups are numbered first; they meet all tiles, those of the main group only them.
    is_main, mixed = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    tile = F.when(is_main, F.col("others") + F.pmod(mixed, "mains")).otherwise(F.pmod(mixed, "others"))
    last = F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))
    dealt = entries.join(split, "bucket").withColumn("tile", tile).withColumn("partner", F.explode(F.sequence(F.lit(0), last)))
    dealt = dealt.where("tile <> partner").select(
        "bucket", F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"), F.col("doc_id").alias("id"), "component"
    )
    sent = texts.join(dealt.hint("shuffle_hash"), texts["doc_id"] == F.col("id")).select("bucket", "low", "high", "id", "component", "text")

    def run(rows: pa.Table) -> pa.Table:
        # Small groups come first, so that a large one is not compared text by text.
        _, group, sizes = np.unique(rows.column("component").to_numpy(), return_inverse=True, return_counts=True)
        rows = rows.take(pa.array(np.lexsort((group, sizes[group])))).combine_chunks()
        data, offsets = joined_bytes(rows.column("text").combine_chunks())
        parts = []
        for lo, hi in chunks(offsets):
            text, keys, counts = shingles(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            parts.append((text + lo, keys, counts))
        hubs, members = links_between(rows.column("component").to_numpy(), *(np.concatenate(c) for c in zip(*parts)))
        ids = rows.column("id").to_numpy()
        return pa.table({"hub": ids[hubs], "member": ids[members]})

    return sent.groupBy("bucket", "low", "high").applyInArrow(run, "hub bigint, member bigint")


def link_texts(spark: SparkSession, texts: DataFrame, signed: DataFrame) -> DataFrame:
    """Components of near-duplicate texts, given each text's ``doc_id``, ``size`` in bytes and ``bands``."""
    entries = signed.select("doc_id", "size", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    entries = staged(spark, entries.join(shared, "bucket"), "near-duplicate-buckets")
    nearest = entries.groupBy(F.col("doc_id").alias("member")).agg(F.min("hub").alias("hub")).where("hub < member")
    links = staged(spark, compare(nearest, texts), "near-duplicate-links")
    groups = components(spark, links.toDF("a", "b"))
    grouped = entries.join(groups, entries["doc_id"] == groups["node"], "left").select(
        "bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")
    )
    more = staged(spark, compare_buckets(grouped, texts), "near-duplicate-links")
    return groups if more.isEmpty() else components(spark, links.unionByName(more).toDF("a", "b"))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _grouped(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``group_id`` of every row."""
    text = F.coalesce(docs["text"], F.lit(""))
    columns = {"doc_id": docs["doc_id"], "digest": _digest(docs["text"]), "size": F.octet_length(text).cast("long")}
    signed = map_texts(docs, columns, docs["text"], band_keys, "bands array<bigint>")
    signed = staged(spark, signed, "near-duplicate-signatures")
    copies = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    distinct = signed.join(copies, signed["doc_id"] == copies["first_id"], "left_semi").dropDuplicates(["doc_id"])
    groups = link_texts(spark, docs.select("doc_id", "text"), distinct)
    named = copies.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("group_id")
    )
    return signed.join(named, "digest").select("doc_id", "digest", "group_id")


def group_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the least doc_id among the document and its (near) duplicates.

    Every row of ``docs`` gets one row. Equal texts always share a group, null
    and empty ones too. An empty table gives no rows; other columns are not read.
    """
    return _grouped(spark, docs).drop("digest")


def drop_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller doc_id in their group.

    Of rows with the same doc_id and text, any one stays. Different texts under
    one doc_id are judged apart; if they are alike, both may stay.
    """
    groups = _grouped(spark, docs.select("doc_id", "text"))
    others = groups.where("doc_id <> group_id").select("doc_id", "digest").hint("shuffle_hash")
    same = (docs["doc_id"] == others["doc_id"]) & (_digest(docs["text"]) == others["digest"])
    kept = docs.join(others, same, "left_anti")
    if groups.where("doc_id = group_id").groupBy("doc_id", "digest").count().where("count > 1").isEmpty():
        return kept
    digest = "_".join(["digest", *docs.columns])
    return kept.withColumn(digest, _digest(F.col("text"))).dropDuplicates(["doc_id", digest]).drop(digest)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate group of every row of ``documents``."""
    return group_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
