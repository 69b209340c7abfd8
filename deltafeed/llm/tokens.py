"""Token ids of whole text columns with a byte-level BPE tokenizer file.

The tokenizer splits a text at white space before it merges bytes, so a run of
white space with the word after it always gives the same ids. A Python worker
therefore encodes each distinct run once, remembers its ids for the texts that
follow, and numpy puts the ids together. Texts with white space outside ASCII or
with a special token of the tokenizer are encoded whole.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from deltafeed.llm.words import SEPARATOR, span_hashes

# First two bytes of white space outside ASCII, which can join with a following space.
WIDE_SPACES = [0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380]

# A worker forgets all runs once it knows more than this many, so its memory stays bounded.
MAX_KNOWN_RUNS = 1 << 20


class Runs(NamedTuple):
    """Encoded runs: their hashes in order, and where in ``ids`` each one's ids lie."""

    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


NO_RUNS = Runs(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32))
_known: dict[str, Runs] = {}


class Encoder(NamedTuple):
    """A tokenizer for whole texts and one for runs of them."""

    whole: Tokenizer
    runs: Tokenizer  # takes special tokens as plain text
    widths: np.ndarray  # the number of bytes that each id stands for
    special: list[bytes]  # special tokens, which whole texts may contain
    watched: np.ndarray  # flags pairs of bytes that may begin a wide space or a special token


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    whole, runs = Tokenizer.from_file(path), Tokenizer.from_file(path)
    runs.encode_special_tokens = True
    widths = np.zeros(whole.get_vocab_size(), np.int64)
    for token, number in whole.get_vocab().items():
        widths[number] = len(token)  # the vocabulary writes each byte as one character
    special = [token.content.encode() for token in whole.get_added_tokens_decoder().values()]
    watched = np.zeros(1 << 16, bool)
    watched[WIDE_SPACES] = True
    watched[[token[0] << 8 | token[1] for token in special]] = True
    return Encoder(whole, runs, widths, special, watched)


def _ids(tokenizer: Tokenizer, data: np.ndarray) -> np.ndarray:
    text = data.tobytes().decode("utf-8")
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def encode_runs(path: str, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of the given runs, where each run's ids begin among them, and how many it has."""
    tokenizer, widths = load(path).runs, load(path).widths
    # Runs that begin with white space and end with a word keep their ids when joined; the few others go alone.
    joined = np.flatnonzero(SEPARATOR[data[starts]] & ~SEPARATOR[data[starts + sizes - 1]])
    parts = [_ids(tokenizer, data[spread(starts[joined], sizes[joined])])]
    counts = np.zeros(len(starts), np.int64)
    bounds = np.searchsorted(np.cumsum(widths[parts[0]]), np.cumsum(sizes[joined]), "left") + 1
    counts[joined] = np.diff(bounds, prepend=0)
    alone = np.setdiff1d(np.arange(len(starts)), joined)
    texts = [data[starts[k] : starts[k] + sizes[k]].tobytes().decode("utf-8") for k in alone]
    for k, found in zip(alone, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        parts.append(np.array(found.ids, np.uint32))
        counts[k] = len(parts[-1])
    places = np.zeros(len(starts), np.int64)
    order = np.concatenate([joined, alone])
    places[order] = np.cumsum(counts[order]) - counts[order]
    return np.concatenate(parts), places, counts


def learn_runs(path: str, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Runs:
    """All runs known after encoding those of ``keys`` (hashes in order) that were not known before."""
    known = _known.get(path, NO_RUNS)
    if len(known.keys) > MAX_KNOWN_RUNS:
        known = NO_RUNS
    new = np.arange(len(keys))
    if len(known.keys):
        at = np.minimum(np.searchsorted(known.keys, keys), len(known.keys) - 1)
        new = np.flatnonzero(known.keys[at] != keys)
    if len(new):
        ids, places, counts = encode_runs(path, data, starts[new], sizes[new])
        all_keys = np.concatenate([known.keys, keys[new]])
        order = np.argsort(all_keys, kind="stable")
        known = Runs(
            all_keys[order],
            np.concatenate([known.places, places + len(known.ids)])[order],
            np.concatenate([known.counts, counts])[order],
            np.concatenate([known.ids, ids]),
        )
    _known[path] = known
    return known


def encode(path: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts joined, and where each text's ids begin (with one more entry for the end)."""
    encoder = load(path)
    space = np.zeros(len(data) + 1, bool)
    space[:-1] = SEPARATOR[data]
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    follows = np.zeros(len(data) + 1, bool)
    follows[1:] = space[:-1]
    cuts = np.flatnonzero((space & ~follows | text_start)[: len(data)])
    ends = np.append(cuts[1:], len(data))[: len(cuts)]

    keys, first, which = np.unique(span_hashes(data, cuts, ends), return_index=True, return_inverse=True)
    runs = learn_runs(path, data, keys, cuts[first], (ends - cuts)[first])
    at = np.searchsorted(runs.keys, keys)[which]

    firsts = np.searchsorted(cuts, offsets)
    lengths = runs.counts[at]
    totals = np.concatenate([[0], np.cumsum(lengths)])[firsts]
    ids = runs.ids[spread(runs.places[at], lengths)]
    pairs = np.flatnonzero(encoder.watched[data[:-1].astype(np.uint16) << 8 | data[1:]])
    apart = {}
    for k in np.unique(np.searchsorted(offsets, pairs, "right") - 1):
        text = data[offsets[k] : offsets[k + 1]]
        own = pairs[np.searchsorted(pairs, offsets[k]) : np.searchsorted(pairs, offsets[k + 1])]
        wide = np.isin(data[own].astype(np.uint16) << 8 | data[np.minimum(own + 1, len(data) - 1)], WIDE_SPACES).any()
        if wide or any(token in text.tobytes() for token in encoder.special):
            apart[k] = _ids(encoder.whole, text)
    if apart:
        texts = [apart.get(k, ids[a:b]) for k, (a, b) in enumerate(zip(totals[:-1], totals[1:]))]
        ids, totals = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return ids, totals
