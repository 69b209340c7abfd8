"""Sorted numbers in little space, after Elias and Fano.

The low part of each number, up to 32 bits, is stored as it is. The rest, its bucket, is
stored as a bit string: a one for each number and a zero at the end of each
bucket. Where a bucket's numbers lie follows from the places of zeros.
"""

from __future__ import annotations

import numpy as np


def encode(buckets: np.ndarray, lows: np.ndarray, n_buckets: int) -> dict[str, np.ndarray]:
    """Arrays for numbers that are sorted by bucket and low part."""
    bits = np.zeros(-(-(n_buckets + len(buckets) + 1) // 64) * 64, np.uint8)
    bits[buckets.astype(np.int64) + np.arange(len(buckets))] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words), dtype=np.int64)])
    kind = np.min_scalar_type(int(lows.max()) if len(lows) else 0)
    return {"low": lows.astype(kind), "bits": words, "zeros": zeros, "buckets": np.array([n_buckets])}


def _zero_place(part: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """The place of the k-th zero (from 0) in the bit string."""
    word = np.searchsorted(part["zeros"], k, "right") - 1
    left = (k - part["zeros"][word]).astype(np.uint8)
    bits, place = ~part["bits"][word], word * 64
    for step in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(bits & np.uint64((1 << step) - 1))
        beyond = left >= count
        left -= count * beyond
        moved = beyond.astype(np.uint8) * np.uint8(step)
        bits >>= moved
        place += moved
    return place


def _ones_from(part: dict[str, np.ndarray], place: np.ndarray) -> np.ndarray:
    """How many ones follow each other from a place on, up to the next zero."""
    inside = place & 63
    rest = ~(part["bits"][place >> 6] >> inside.astype(np.uint64))
    ones = np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    longer = np.flatnonzero(ones >= 64 - inside)
    if len(longer):
        before = place[longer]
        rank = part["zeros"][before >> 6] + (before & 63) - np.bitwise_count(
            part["bits"][before >> 6] & ((np.uint64(1) << (before & 63).astype(np.uint64)) - np.uint64(1))
        )
        ones[longer] = _zero_place(part, rank) - before
    return ones


def begins(part: dict[str, np.ndarray], buckets: np.ndarray) -> np.ndarray:
    """The index of each bucket's first number."""
    return np.where(buckets > 0, _zero_place(part, np.maximum(buckets - 1, 0)) + 1, 0) - buckets


def find(part: dict[str, np.ndarray], buckets: np.ndarray, lows: np.ndarray) -> np.ndarray:
    """The index of each number given by its bucket and low part, or -1; a negative bucket has none.

    The search stays inside the bucket and halves it with each step.
    """
    found = np.full(len(buckets), -1, np.int64)
    inside = np.flatnonzero((buckets >= 0) & (buckets < part["buckets"][0]))
    bucket, low = buckets[inside].astype(np.int64), lows[inside].astype(np.uint32)
    first_bit = np.where(bucket > 0, _zero_place(part, np.maximum(bucket - 1, 0)) + 1, 0)
    start = first_bit - bucket
    last = start + _ones_from(part, first_bit)
    end = last.copy()
    open_ = np.flatnonzero(end - start > 1)
    while len(open_):
        middle = (start[open_] + end[open_]) // 2
        above = part["low"][middle] > low[open_]
        start[open_], end[open_] = np.where(above, start[open_], middle), np.where(above, middle, end[open_])
        open_ = open_[end[open_] - start[open_] > 1]
    hit = np.flatnonzero(start < last)
    hit = hit[part["low"][start[hit]] == low[hit]]
    found[inside[hit]] = start[hit]
    return found
