r"""Formats conversations as training text and reads them back.

Every turn becomes ``<turn>role``, a line break, the text and ``</turn>`` with
a line break. A backslash in a text and the ``<`` of either mark get a backslash
in front, so no text can open or close a turn, and removing the backslashes
restores it exactly. The loss mask covers the texts of one role.

Long conversations are written as several rows, each with whole turns, so the
work is done batch by batch in constant memory. For each batch the lengths of
all segments are computed first; their running sums say where each header and
text goes, and one buffer takes all bytes.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deltafeed.llm.tokens import spread
from deltafeed.llm.words import joined_bytes

TRAINED_ROLE = "assistant"
OPEN, BREAK, CLOSE = b"<turn>", b"\n", b"</turn>\n"

ESCAPED_TEXT = r"(\\|</?turn>)"
ESCAPED_ROLE = r"(\\|\n|</?turn>)"
TURN = re.compile(rb"<turn>((?:[^\\\n]++|\\.)*+)\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
ESCAPE = re.compile(rb"\\(.)", re.DOTALL)

# A row of the output holds about this many bytes, or a single longer turn.
PART_BYTES = 1 << 20

FORMATTED = "conv_id bigint, text string, loss_starts array<bigint>, loss_ends array<bigint>"


def assemble(segments: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Join columns of byte strings row by row into one buffer.

    Each segment is a column's joined bytes and offsets; a column of one value
    is repeated on every row. Returns the buffer and where each segment of each
    row begins in it, as rows by segments, with the end as a last column.
    """
    rows = max(len(offsets) - 1 for _, offsets in segments)
    lengths = np.stack([np.broadcast_to(np.diff(offsets), rows) for _, offsets in segments], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    buffer = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for k, (data, offsets) in enumerate(segments):
        source = data if len(offsets) - 1 == rows else np.tile(data, rows)
        buffer[spread(starts[:, k], lengths[:, k])] = source
    return buffer, np.column_stack([starts, ends[:, -1]])


def format_turns(conversations: pa.Array, roles: pa.Array, texts: pa.Array, trained_role: str) -> pa.RecordBatch:
    """Format turns that follow each other; rows end where the conversation changes or PART_BYTES are full."""
    fixed = [(np.frombuffer(mark, np.uint8), np.array([0, len(mark)])) for mark in (OPEN, BREAK, CLOSE)]
    role = joined_bytes(pc.replace_substring_regex(roles.fill_null(""), ESCAPED_ROLE, r"\\\1"))
    text = joined_bytes(pc.replace_substring_regex(texts.fill_null(""), ESCAPED_TEXT, r"\\\1"))
    buffer, places = assemble([fixed[0], role, fixed[1], text, fixed[2]])
    ids = conversations.to_numpy(zero_copy_only=False)
    changes = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    full = np.flatnonzero(np.diff(places[:, 0] // PART_BYTES)) + 1
    firsts = np.unique(np.concatenate([[0], changes, full])).astype(np.int64)
    offsets = np.append(places[firsts, 0], len(buffer))
    trained = np.flatnonzero(pc.equal(roles, trained_role).fill_null(False).to_numpy(zero_copy_only=False))
    part = np.searchsorted(firsts, trained, "right") - 1
    bounds = pa.array(np.searchsorted(part, np.arange(len(firsts) + 1)), pa.int32())
    spans = [pa.ListArray.from_arrays(bounds, pa.array(places[trained, k] - offsets[part])) for k in (3, 4)]
    formatted = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(buffer))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[firsts]), formatted.cast(pa.string()), *spans], names=["conv_id", "text", "loss_starts", "loss_ends"]
    )


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Conversations as text with their loss masks (byte positions in the row's text).

    Takes conv_id, turn, role and text; turns are put in order, equal and null
    turn numbers by role and text. Null roles and texts count as empty. A
    conversation's rows follow each other in one partition. An empty table
    gives no rows.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield format_turns(*(batch.column(k) for k in range(3)), trained_role)

    return ordered.mapInArrow(run, FORMATTED)


def unescape(data: bytes) -> bytes:
    return ESCAPE.sub(rb"\1", data)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe each with one row.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    The rows of a conversation must follow each other, as format_conversations
    leaves them; they are hashed as they pass.
    """

    def run(batches):
        current, done = None, []

        def close():
            if current is not None:
                conv_id, turns, all_turns, loss_chars, loss, chars = current
                done.append((conv_id, turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            for conv_id, text, starts, ends in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if current is None or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                data = text.encode("utf-8")
                for turn in TURN.finditer(data):
                    current[1] += 1
                    current[2].update(unescape(turn[1]) + b"\n" + unescape(turn[2]) + b"\n")
                for start, end in zip(starts, ends):
                    trained = unescape(data[start:end])
                    current[3] += len(trained.decode("utf-8"))
                    current[4].update(trained)
                current[5] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(run, schema)
