"""Fingerprints of documents as sums over their paragraphs.

A paragraph (a line, cut every PIECE_WORDS words if it is longer) is hashed to
a wide vector of 0s and 1s, and a document's fingerprint is the sum of its
paragraphs' vectors, each place modulo 2**31. The order of paragraphs does not
matter, and paragraphs can be inserted into or deleted from a fingerprint
without the rest of the text. Fingerprints of texts that share paragraphs point
the same way, which ``likeness`` measures. Everything is built from SQL
functions and one aggregation, without reading a text twice.

A fingerprint is an array of longs. Each holds two places of 31 bits; the last
one counts the paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_WORDS = 5
PIECE_PATTERN = r"(?:[^\x20\x09-\x0D]+[\x20\x09]*){1,%d}" % PIECE_WORDS

HASHES = 1
NUMBERS = 32 * HASHES
PLACE = (1 << 31) - 1
CLEARED = PLACE | PLACE << 32


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the ``fingerprint`` of each text.

    ``keys`` must tell rows apart; texts with equal keys are summed as one.
    Null and empty texts have no paragraphs, so their fingerprints are zeros.
    """
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECE_PATTERN), F.lit(0))
    rows = texts.select(*keys, F.explode_outer(pieces).alias("piece")).select(
        *keys, "piece", *(F.xxhash64("piece", F.lit(k)).alias(f"hash{k}") for k in range(HASHES))
    )
    one_bit_each = F.lit(1 | 1 << 32)
    sums = [
        F.sum(F.when(F.col("piece").isNotNull(), F.shiftrightunsigned(f"hash{k}", bit).bitwiseAND(one_bit_each)).otherwise(F.lit(0)))
        for k in range(HASHES)
        for bit in range(32)
    ]
    names = [f"sum{k}" for k in range(NUMBERS)]
    summed = rows.groupBy(*keys).agg(*(s.alias(n) for s, n in zip(sums, names)), F.count("piece").alias("pieces"))
    return summed.select(*keys, F.array(*names, "pieces").alias("fingerprint"))


def insert(left: Column, right: Column) -> Column:
    """The fingerprint of two texts' paragraphs taken together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(CLEARED)))


def delete(left: Column, right: Column) -> Column:
    """The fingerprint that is left when ``right``'s paragraphs are taken out of ``left``."""
    borrow = F.lit(1 << 31)
    return F.zip_with(left, right, lambda a, b: (a.bitwiseOR(borrow) - b).bitwiseAND(F.lit(CLEARED)))


def as_text(value: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(value, lambda n: F.lower(F.hex(n))), ".")


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 (no paragraph in common) to 1 (equal).

    It is the cosine of the two sums, with every 0 counted as -1. Two texts
    without paragraphs are alike, one without is unlike any other.
    """

    counts = [F.element_at(value, NUMBERS + 1).cast("double") for value in (left, right)]
    pairs = F.zip_with(F.slice(left, 1, NUMBERS), F.slice(right, 1, NUMBERS), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    zeros = F.struct(*(F.lit(0.0).alias(name) for name in ("ab", "aa", "bb")))

    def add(sums, pair):
        low = [2 * pair[side].bitwiseAND(F.lit(PLACE)) - count for side, count in zip("ab", counts)]
        high = [2 * F.shiftright(pair[side], 32) - count for side, count in zip("ab", counts)]
        products = {"ab": (0, 1), "aa": (0, 0), "bb": (1, 1)}
        return F.struct(*((sums[n] + low[i] * low[j] + high[i] * high[j]).alias(n) for n, (i, j) in products.items()))

    def cosine(sums):
        return F.when((sums["ab"] <= 0) | (sums["aa"] * sums["bb"] == 0), F.lit(0.0)).otherwise(
            F.least(F.lit(1.0), sums["ab"] / F.sqrt(sums["aa"] * sums["bb"]))
        )

    return F.when(left == right, F.lit(1.0)).otherwise(F.aggregate(pairs, zeros, add, cosine))
