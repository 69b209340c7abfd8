"""Words, lines and hashes of whole text columns, computed over their UTF-8 bytes with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. All
functions take ``data``, the joined bytes of several texts, and ``offsets``,
where each text begins in it (with one more entry for the end).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The words of a text for Spark's regexp functions; agrees with SEPARATOR below.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

# Texts are handled in runs of about this many bytes, so that work arrays stay small.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (with one more entry for the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each distinct key begins in it.

    Equal keys stand in any order, which takes less time than a stable order.
    """
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return order, np.flatnonzero(new)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of each distinct key, in order of the keys, and which of them each key is."""
    order, begins = distinct(keys)
    which = np.empty(len(keys), np.int64)
    which[order] = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(keys)))
    return order[begins], which


def within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set (or the sum of values) inside each text."""
    sums = np.zeros(len(flags) + 1, float if flags.dtype.kind == "f" else np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def owners(firsts: np.ndarray) -> np.ndarray:
    """The text that each word (or other item) belongs to, from the texts' first items."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words inside one text, and the word each begins with."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + count]) * np.uint64(_BASE)
    lasts = np.repeat(firsts[1:], np.diff(firsts))[:count]
    begins = np.flatnonzero(np.arange(count) + size <= lasts)
    return mix(total[begins]), begins


def window_hashes(hashes: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` words that begin at the given words."""
    total = np.zeros(len(begins), np.uint64)
    for k in range(size):
        total = (total + hashes[begins + k]) * np.uint64(_BASE)
    return mix(total)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and each text's offset; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into row ranges of about ``size`` bytes; a longer text is a range of its own."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def map_texts(
    docs: DataFrame,
    columns: dict[str, Column],
    text: Column,
    function: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add columns computed from whole texts.

    ``function`` gets the bytes and offsets of a run of texts and returns the
    new columns, one value per text. The result has ``columns`` and then the
    columns of ``schema`` in that order.
    """
    names = list(columns)
    made = [part.strip().rsplit(" ", 1)[0].strip() for part in schema.split(",")]

    def run(batches):
        for batch in batches:
            data, offsets = joined_bytes(batch.column(len(names)))
            for lo, hi in chunks(offsets):
                part = function(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                kept = [batch.column(k).slice(lo, hi - lo) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([*kept, *(c if isinstance(c, pa.Array) else pa.array(c) for c in map(part.get, made))], names=[*names, *made])

    rows = docs.select(*(c.alias(f"k{i}") for i, c in enumerate(columns.values())), text.alias("t"))
    kinds = ", ".join(f"`{n}` {rows.schema[i].dataType.simpleString()}" for i, n in enumerate(names))
    return rows.mapInArrow(run, f"{kinds}, {schema}")


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
