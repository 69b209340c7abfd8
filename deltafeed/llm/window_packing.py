"""Packs tokenized documents into training windows of at most WINDOW tokens.

Each document's ids, ended by END_ID, are cut into full windows and a rest; the
rest is cut again every PIECE tokens. Karmarkar-Karp differencing then shares
the rests among as few windows as their tokens need: every rest begins as a
partition of its own, and the two partitions with the largest imbalance are
merged, the fullest windows of one with the emptiest of the other, until one
is left. Its windows are nearly equal. If the fullest is still too full, the
number of windows rises and the rests are shared again.
"""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged
from deltafeed.llm.tokens import encode
from deltafeed.llm.words import chunks, joined_bytes

WINDOW = 2048
PIECE = 512
END_ID = 1

# Rests are shared in groups of about this many, so that no group grows with the corpus.
GROUP = 1500

TOKENIZE_BYTES = 4 << 20

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def cut_tokens(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """The pieces of every document's whole text, with a checksum of their ids (little-endian, 32 bits each)."""

    def run(batches):
        for batch in batches:
            data, offsets = joined_bytes(batch.column(1))
            for lo, hi in chunks(offsets, TOKENIZE_BYTES):
                ids, firsts = encode(tokenizer_path, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                ids = np.insert(ids, firsts[1:], END_ID).astype("<u4")
                firsts = firsts + np.arange(len(firsts))
                rows = []
                for k, doc_id in enumerate(batch.column(0).slice(lo, hi - lo).to_pylist()):
                    total = int(firsts[k + 1] - firsts[k])
                    rest = total - total % window
                    for start in (*range(0, rest, window), *range(rest, total, piece)):
                        length = min(window if start < rest else piece, total - start)
                        part = ids[firsts[k] + start : firsts[k] + start + length]
                        rows.append((doc_id, start, length, zlib.crc32(part.tobytes()), total))
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def difference(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Share lengths among windows by differencing; returns each one's window and the fullest window's total."""
    left, right = list(range(len(lengths))), [-1] * len(lengths)  # a node is one length, or two nodes in one window
    heap = []
    for k, length in enumerate(lengths):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[-1], nodes[-1] = length, k
        heap.append((-int(length), k, sums, nodes))
    heapq.heapify(heap)
    made = len(lengths)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        left.extend(nodes[both].tolist())
        right.extend(others[both].tolist())
        nodes = np.maximum(nodes, others)
        nodes[both] = np.arange(len(left) - len(both), len(left))
        order = np.argsort(sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        made += 1
        heapq.heappush(heap, (-int(sums[-1] - sums[0]), made, sums - sums[0], nodes))
    window = np.zeros(len(lengths), np.int64)
    for number, node in enumerate(heap[0][3].tolist()):
        stack = [node] if node >= 0 else []
        while stack:
            node = stack.pop()
            if right[node] < 0:
                window[node] = number
            else:
                stack += [left[node], right[node]]
    return window, int(np.bincount(window, lengths, windows).max())


def share(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each length, with as few windows as differencing can fill without exceeding the capacity."""
    windows = -(-int(lengths.sum()) // capacity)
    while True:
        window, fullest = difference(lengths, windows)
        if fullest <= capacity:
            return window
        windows += max(1, windows * (fullest - capacity) // (2 * capacity))


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """Place every piece in a window: ``sequence_id`` and its ``offset`` there, from 0 and without gaps.

    Null and empty texts consist of the end id alone. Rows that repeat a doc_id
    are packed like other documents. An empty table gives no pieces. Other
    columns are not read.
    """
    pieces = staged(spark, cut_tokens(docs, tokenizer_path, window, piece), "packed-pieces")
    groups = max(1, pieces.where(F.col("length") < window).count() // GROUP)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable").reset_index(drop=True)
        full = rows["length"].to_numpy() == window
        number = np.zeros(len(rows), np.int64)
        if not full.all():
            number[~full] = share(rows["length"].to_numpy()[~full], window)
        number[full] = np.arange(full.sum()) + (number[~full].max() + 1 if not full.all() else 0)
        rows["sequence_id"] = rows["part"] + number * groups
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("part")
    return pieces.select("*", part).groupBy("part").applyInPandas(place, f"{PIECES}, sequence_id bigint, offset bigint")


def run_window_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all ``documents``; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
