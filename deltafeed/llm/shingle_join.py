"""Joins documents that share nearly all of their four-word shingles.

Two documents are linked if the shingles they share are at least 85 % of the
shingles that either of them has. The join is exact; it returns each document's
component, not every pair of copies.

Count vectors. Shingles are hashed into groups, and a document becomes a point
that counts its shingles per group. Two documents share no more shingles than
the sum of the smaller count in each group. An R-tree over the points, whose
nodes keep the greatest count per group below them, finds all documents that
this bound lets through; only those are compared shingle by shingle.

One tree cannot hold a corpus, so documents are first dealt into buckets, each of
which gets a tree of its own. With more groups than linked documents can have
shingles that are not shared, some group must hold the same shingles in both.
If at most D groups differ, the fullest group without a difference is among the
D + 1 fullest ones of both documents. The contents of a document's D + 1 fullest
groups are therefore its buckets, and every link lies inside one.

Copies are joined first. Then each document is compared with the first one of
its buckets, which connects most of a large group of near copies. Trees are only
built for buckets whose documents are then still apart.

Only texts that are compared are shuffled. A table of bits tells most others apart
while they are read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deltafeed.llm.components import components
from deltafeed.llm.staging import staged
from deltafeed.llm.words import chunks, joined_bytes, map_texts, mix, owners, span_hashes, windows, word_spans

SHINGLE_WORDS = 4

# Linked documents share at least this part, in per cent, of their joint shingles.
SHARED_PERCENT = 85

# Documents compared with one hub in one task.
MEMBERS_PER_TASK = 500

# A bucket's documents are dealt into tiles of about this many KiB; a task holds two tiles.
TILE_KIB = 4 << 10

# Children of a node of the R-tree.
FANOUT = 16

# Shingles per group, at most, of the count vectors that stand for documents before their texts are looked at.
POINT_SHINGLES = 2

# Buckets are told apart by 48 bits. Should two coincide, their documents only share a tree.
BUCKET_SHIFT = np.uint64(16)

# Buckets that a document names, smallest first, so that two documents need not be compared in each bucket they share.
NAMED_BUCKETS = 8

# Bits per document in the table that tells which texts are needed, and bits of the largest table (64 MB).
BITS_PER_ID = 16
MAX_BITS = 1 << 29

# Spark's bitmap functions deal bits into rows of this many.
BITS_PER_ROW = 1 << 15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's different shingles, sorted by text and hash, and each text's first one.

    A text with fewer than four words is one shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    owner = owners(firsts)
    keys, begins = windows(hashes, firsts, SHINGLE_WORDS)
    texts = owner[begins]
    counts = np.diff(firsts)
    for size in range(1, SHINGLE_WORDS):
        rows = np.flatnonzero(counts == size)
        if len(rows):
            whole = hashes[firsts[rows][:, None] + np.arange(size)]
            key = np.full(len(rows), size, np.uint64)
            for k in range(size):
                key = mix(key + whole[:, k])
            keys, texts = np.append(keys, key), np.append(texts, rows)
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    keys, texts = keys[new], texts[new]
    return keys, np.searchsorted(texts, np.arange(len(offsets)))


def count_vectors(keys: np.ndarray, firsts: np.ndarray, groups: int) -> np.ndarray:
    """The number of shingles per group, one row for each set."""
    n = len(firsts) - 1
    at = owners(firsts) * groups + (mix(keys) >> np.uint64(32)).astype(np.int64) % groups
    return np.bincount(at, minlength=n * groups).reshape(n, groups).astype(np.int32)


def describe(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text, its number of shingles, two sums that tell different sets apart, and its count vector."""
    keys, firsts = shingle_sets(data, offsets)
    low, high = mix(keys), mix(keys ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.zeros((2, len(keys) + 1), np.uint64)
    np.cumsum(low, out=sums[0, 1:])
    np.cumsum(high, out=sums[1, 1:])
    one, two = np.diff(sums[:, firsts], axis=1).view(np.int64)
    groups = np.array([max(16, 1 << int((n - 1) // POINT_SHINGLES).bit_length()) if n else 0 for n in np.diff(firsts)], np.int64)
    bounds = np.concatenate([[0], np.cumsum(groups)])
    owner = owners(firsts)
    counts = np.bincount(bounds[owner] + (mix(keys) >> np.uint64(32)).astype(np.int64) % groups[owner], minlength=bounds[-1])
    counts = np.minimum(counts, 255).astype(np.uint8)
    points = [counts[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    return {"n_shingles": np.diff(firsts), "one": one, "two": two, "point": pa.array(points, pa.binary())}


def _levels(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each class of sizes begins, and how many shingles two linked documents up to its end may not share.

    A class ends where its first size could not be linked any more, so linked
    documents are in the same class or in neighbouring ones.
    """
    begins = [0, 1]
    while begins[-1] <= largest or len(begins) < 4:
        begins.append(begins[-1] * 100 // SHARED_PERCENT + 1)
    begins.append(begins[-1] * 100 // SHARED_PERCENT + 1)
    begins = np.array(begins)
    apart = (100 - SHARED_PERCENT) * 2 * (begins[1:] - 1) // (100 + SHARED_PERCENT)
    return begins[:-1], apart


def bucket_keys(data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """The buckets of each text: the contents of its fullest groups, in its own class of sizes and the next."""
    keys, firsts = shingle_sets(data, offsets)
    sizes = np.diff(firsts)
    begins, apart = _levels(int(sizes.max(initial=1)))
    own = np.searchsorted(begins, sizes, "right") - 1
    found, found_text = [], []
    for level in (own, own + 1):
        differing = np.where(sizes > 0, apart[level], -1)
        groups = np.where(sizes > 0, differing * 3 // 2 + 1, 0)
        starts = np.concatenate([[0], np.cumsum(groups)])
        text = owners(firsts)
        salted = mix(keys + level.astype(np.uint64)[text])
        group = starts[text] + ((salted >> np.uint64(20)) % groups.astype(np.uint64)[text]).astype(np.int64)
        counts = np.bincount(group, minlength=starts[-1])
        order = np.argsort(group, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(salted[order], dtype=np.uint64)])
        bounds = np.concatenate([[0], np.cumsum(counts)])
        contents = sums[bounds[1:]] - sums[bounds[:-1]]
        of_text = owners(starts)
        fullest = np.lexsort((-counts, of_text))
        place = np.arange(len(fullest)) - starts[of_text]
        chosen = fullest[place <= differing[of_text]]
        number = (chosen - starts[of_text[chosen]]).astype(np.uint64)
        found.append(mix(mix(contents[chosen] + number) + level.astype(np.uint64)[of_text[chosen]]))
        found_text.append(of_text[chosen])
    found, found_text = np.concatenate(found), np.concatenate(found_text)
    order = np.argsort(found_text, kind="stable")
    bounds = np.searchsorted(found_text[order], np.arange(len(offsets))).astype(np.int32)
    return {"buckets": pa.ListArray.from_arrays(pa.array(bounds), pa.array((found[order] >> BUCKET_SHIFT).view(np.int64)))}


def linked(shared, left, right):
    """Whether documents with ``left`` and ``right`` shingles are linked if they share ``shared``."""
    return 100 * shared >= SHARED_PERCENT * (left + right - shared)


class CountTree:
    """An R-tree over count vectors that finds the points which may share enough with a given one."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        # Points of similar size, and then of similar first counts, share a node.
        self.order = np.lexsort((*counts.T[:3], sizes * 8 // max(1, int(sizes.max()))))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            counts, sizes = self.levels[-1]
            firsts = np.arange(0, len(sizes), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, firsts), np.minimum.reduceat(sizes, firsts)))

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Points that share enough with a point of these counts, as far as the bound can tell."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth, (most, least) in enumerate(reversed(self.levels), 1):
            nodes = nodes[linked(np.minimum(most[nodes], counts).sum(axis=1), size, least[nodes])]
            if depth < len(self.levels):
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[-1 - depth][1])]
        return self.order[nodes]


def links_between(groups: np.ndarray, keys: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of linked documents that join different ``groups``, given the shingle sets of all of them.

    Documents that a link has connected are not compared any more.
    """
    sizes = np.diff(firsts)
    counts = count_vectors(keys, firsts, 1 << max(4, int(sizes.mean() / 8).bit_length()))
    tree = CountTree(counts, sizes)
    groups = np.unique(groups, return_inverse=True)[1]
    left, right = [], []
    for row in range(len(sizes)):
        own = keys[firsts[row] : firsts[row + 1]]
        for other in tree.search(counts[row], sizes[row]):
            if groups[other] != groups[row]:
                theirs = keys[firsts[other] : firsts[other + 1]]
                shared = (own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs).sum()
                if linked(shared, len(own), len(theirs)):
                    groups[groups == groups[other]] = groups[row]
                    left.append(row)
                    right.append(other)
    return np.array(left, np.int64), np.array(right, np.int64)


def may_be_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test for whether an id may be one of the ``id`` column of ``ids``.

    It misses none of them and lets few others through, so that a join after it
    need not shuffle all texts.
    """
    bits = min(MAX_BITS, (ids.count() * BITS_PER_ID // BITS_PER_ROW + 1) * BITS_PER_ROW)

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast("bigint")), F.lit(bits)) + 1

    places = ids.select(place(F.col("id")).alias("place"))
    rows = places.groupBy(F.bitmap_bucket_number("place").alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")))
    table = np.zeros((bits // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for row, part in rows.toLocalIterator():
        table[row - 1] = np.frombuffer(part, np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda column: is_set(place(column))


def texts_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the text of the document that their ``id`` names."""
    return texts.where(may_be_among(rows)(texts["doc_id"])).join(rows, texts["doc_id"] == rows["id"])


def texts_without(texts: DataFrame, left_out: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is not in ``left_out``."""
    found = may_be_among(left_out.select(F.col("doc_id").alias("id")))(texts["doc_id"])
    return texts.where(~found).unionByName(texts.where(found).join(left_out, "doc_id", "left_anti"))


def compare_with_hubs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``hub``, ``member``) that are linked.

    A hub with many members is sent to several tasks, ahead of its members,
    which pass by one after another.
    """
    tasks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("tasks"))
    members = pairs.join(tasks, "hub").select(
        F.col("member").alias("id"), "hub", F.pmod(F.xxhash64("member"), F.col("tasks")).cast("int").alias("task")
    )
    hubs = tasks.select(F.col("hub").alias("id"), "hub", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    sent = texts_of(texts, staged(texts.sparkSession, members.unionByName(hubs), "shingle-hubs"))
    sent = sent.select("hub", "id", "text", "task").repartition("hub", "task")
    sent = sent.sortWithinPartitions("hub", "task", F.col("id") != F.col("hub"))

    def run(batches):
        hub_keys = None
        for batch in batches:
            hubs, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, offsets = joined_bytes(batch.column(2))
            found = []
            for lo, hi in chunks(offsets):
                keys, firsts = shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                for row in range(lo, hi):
                    own = keys[firsts[row - lo] : firsts[row - lo + 1]]
                    if hubs[row] == ids[row]:
                        hub_keys = own
                        continue
                    shared = (hub_keys[np.minimum(np.searchsorted(hub_keys, own), len(hub_keys) - 1)] == own).sum()
                    if linked(shared, len(hub_keys), len(own)):
                        found.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(hubs[found]), pa.array(ids[found])], names=["hub", "member"])

    return sent.mapInArrow(run, "hub bigint, member bigint")


def with_partner(rows: pa.Table) -> pa.Table:
    """The documents of a bucket that may be linked with one of another component, as far as their points can tell.

    Numbers of groups are powers of two, so longer points fold into the shortest.
    Two documents that both name a smaller bucket are left to that one. The
    smallest bucket that they share therefore always compares them.
    """
    points = [np.frombuffer(point, np.uint8) for point in rows.column("point").to_pylist()]
    groups = min(map(len, points))
    counts = np.stack([point.reshape(-1, groups).sum(axis=0, dtype=np.int32) for point in points])
    sizes, groups = rows.column("n_shingles").to_numpy(), rows.column("component").to_numpy()
    bucket = rows.column("bucket")[0].as_py()
    named = np.full((len(rows), NAMED_BUCKETS), bucket)
    for row, buckets in enumerate(rows.column("named").to_pylist()):
        named[row, : len(buckets)] = buckets
    tree = CountTree(counts, sizes)
    kept = np.zeros(len(rows), bool)
    for row in range(len(rows)):
        others = tree.search(counts[row], sizes[row])
        others = others[groups[others] != groups[row]]
        for smaller in named[row][named[row] < bucket]:
            others = others[(named[others] != smaller).all(axis=1)]
        kept[row] = len(others) > 0
    return rows.select(["bucket", "low", "high", "id", "component"]).filter(pa.array(kept))


def compare_buckets(entries: DataFrame, texts: DataFrame, points: DataFrame) -> DataFrame:
    """The links (``hub``, ``member``) between documents of a bucket that are still in different components.

    ``entries`` has the ``bucket``, ``doc_id``, ``size`` and ``component`` of each
    document. Documents of a bucket's largest component are compared with the
    others but not with each other, and of buckets with the same documents one is enough.
    Texts are only sent where the points of two documents allow a link.
    """
    each = [F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.bit_xor(F.xxhash64("doc_id")).alias("mixed")]
    parts = entries.groupBy("bucket", "component").agg(F.sum("size").alias("size"), *each)
    apart = parts.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"),
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), F.bit_xor("mixed").alias("mixed"),
    ).where("parts > 1")
    apart = apart.groupBy("n", "least", "most", "mixed").agg(F.min(F.struct("bucket", "main", "size")).alias("first")).select(
        "first.bucket", F.col("first.main.component").alias("main"),
        F.ceil((F.col("first.size") - F.col("first.main.size")) / TILE_KIB).alias("others"),
        F.ceil(F.col("first.main.size") / TILE_KIB).alias("mains"),
    )
    entries = staged(texts.sparkSession, entries.select("bucket", "doc_id", "component").join(apart, "bucket"), "shingle-apart")
    named = entries.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_set("bucket")), 1, NAMED_BUCKETS).alias("named"))
    points = points.join(named, "doc_id")
    # Tiles of the other components come first. They meet every tile; those of the largest component meet only them.
    is_main, mixed = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    tile = F.when(is_main, F.col("others") + F.pmod(mixed, "mains")).otherwise(F.pmod(mixed, "others"))
    last = F.col("others") - 1 + F.when(is_main, 0).otherwise(F.col("mains"))
    dealt = entries.withColumn("tile", tile).withColumn("partner", F.explode(F.sequence(F.lit(0), last)))
    dealt = dealt.where("tile <> partner").select(
        "bucket", F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"), F.col("doc_id").alias("id"), "component"
    )
    task = ["bucket", "low", "high"]
    placed = dealt.join(points, dealt["id"] == points["doc_id"]).select(*task, "id", "component", "n_shingles", "point", "named")
    near = placed.groupBy(*task).applyInArrow(with_partner, "bucket bigint, low bigint, high bigint, id bigint, component bigint")
    near = staged(texts.sparkSession, near, "shingle-partners")
    sent = texts_of(texts, near).select(*task, "id", "component", "text")

    def run(rows: pa.Table) -> pa.Table:
        data, offsets = joined_bytes(rows.column("text").combine_chunks())
        keys, firsts = [], [np.zeros(1, np.int64)]
        for lo, hi in chunks(offsets):
            found, bounds = shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            keys.append(found)
            firsts.append(bounds[1:] + firsts[-1][-1])
        left, right = links_between(rows.column("component").to_numpy(), np.concatenate(keys), np.concatenate(firsts))
        ids = rows.column("id").to_numpy()
        return pa.table({"hub": ids[left], "member": ids[right]})

    return sent.groupBy(*task).applyInArrow(run, "hub bigint, member bigint")


def link_texts(spark: SparkSession, texts: DataFrame, left_out: DataFrame, points: DataFrame) -> DataFrame:
    """Components of linked documents among those that are not ``left_out``.

    ``texts`` has the ``doc_id`` and ``text`` of all documents. ``left_out`` has the
    ``doc_id`` of those without shingles and of all but one for each set of shingles.
    ``points`` has every document's ``n_shingles`` and count vector, ``point``.
    """
    distinct = texts_without(texts, left_out)
    columns = {"doc_id": distinct["doc_id"], "size": F.ceil(F.octet_length(distinct["text"]) / 1024)}
    entries = map_texts(distinct, columns, distinct["text"], bucket_keys, "buckets array<bigint>")
    entries = entries.select("doc_id", "size", F.explode("buckets").alias("bucket")).repartition("bucket")
    shared = Window.partitionBy("bucket")
    entries = entries.select("*", F.min("doc_id").over(shared).alias("hub"), F.max("doc_id").over(shared).alias("last")).where("hub < last")
    entries = staged(spark, entries.drop("last"), "shingle-buckets")
    nearest = entries.groupBy(F.col("doc_id").alias("member")).agg(F.min("hub").alias("hub")).where("hub < member")
    links = staged(spark, compare_with_hubs(nearest, texts), "shingle-links")
    groups = components(spark, links.toDF("a", "b"))
    grouped = entries.join(groups, entries["doc_id"] == groups["node"], "left").select(
        "bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")
    )
    more = staged(spark, compare_buckets(grouped, texts, points), "shingle-links")
    return groups if more.isEmpty() else components(spark, links.unionByName(more).toDF("a", "b"))


def join_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's number of different shingles and its component.

    The component is the smallest doc_id that links lead to, the document's own
    included. Documents without words are linked with nothing. Every row of
    ``docs`` gives one row; doc_id must be a key. An empty table gives no rows.
    """
    sets = map_texts(docs, {"doc_id": docs["doc_id"]}, docs["text"], describe, "n_shingles bigint, one bigint, two bigint, point binary")
    sets = staged(spark, sets, "shingle-sets")
    alike = ["n_shingles", "one", "two"]
    copies = staged(spark, sets.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id")), "shingle-copies")
    # Usually few documents are copies, so few texts have to be looked up among their ids.
    left_out = staged(spark, sets.join(copies, alike, "left").where("first_id IS NULL OR doc_id <> first_id").select("doc_id"), "shingle-left-out")
    groups = link_texts(spark, docs.select("doc_id", "text"), left_out, sets.select("doc_id", "n_shingles", "point"))
    named = copies.join(groups, F.col("first_id") == F.col("node"), "left").select(*alike, F.coalesce("component", "first_id").alias("c"))
    return sets.join(named, alike, "left").select("doc_id", "n_shingles", F.coalesce("c", "doc_id").alias("component_id"))


def run_shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every row of ``documents``."""
    return join_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
