"""Conversations as training text with a loss mask, assembled column by column.

A turn becomes ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a
line feed. Inside roles and texts, every ``<|`` gets a backslash after the ``<``,
and one that has backslashes there already gets one more, so no text can pass
for a mark and every text can be restored.

For each Arrow batch, numpy computes the lengths of all pieces, their places in
the output and the index of every byte; headers, texts and ends are then copied
into one buffer, which becomes the output column without further copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded, text_buffer

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TEXT_BYTES = 2 << 20

PART_SCHEMA = "conv_id bigint, part bigint, n_turns bigint, text binary, loss_starts array<bigint>, loss_ends array<bigint>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _scatter(out: np.ndarray, pieces: pa.Array, places: np.ndarray) -> None:
    """Copy every string of ``pieces`` to its place in ``out``."""
    data, offsets = text_buffer(pieces)
    lengths = np.diff(offsets)
    out[np.arange(len(data)) + np.repeat(places - offsets[:-1], lengths)] = data


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted turns as one byte array, each turn's offset (and the end), and where its text begins and ends."""
    # A line feed would end the role early; as an escaped mark it cannot.
    roles = pc.replace_substring(escape(roles.fill_null("")), "\n", "<|n|>")
    heads = pc.binary_join_element_wise(START, roles, "\n", "")
    bodies = escape(texts.fill_null(""))
    tails = pa.array([f"{END}\n"] * len(bodies))
    lengths = np.stack([np.diff(text_buffer(p)[1]) for p in (heads, bodies, tails)], axis=1)
    places = np.append(0, np.cumsum(lengths))
    out = np.empty(places[-1], dtype=np.uint8)
    for i, pieces in enumerate((heads, bodies, tails)):
        _scatter(out, pieces, places[i:-1:3])
    return out, places[::3], places[1:-1:3], places[2:-1:3]


def format_conversations(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as formatted parts of conversations.

    Ordered by ``part``, the texts of a conversation's parts make up its whole
    text; most have one part. ``loss_starts`` and ``loss_ends`` are the byte
    ranges of a part that a model should learn to write: the assistant's texts.
    Turns are ordered by ``turn``, then role and text, nulls first. Null roles and
    texts count as empty. Other columns are ignored.

    Rows are sorted by conversation and turn across all tasks, so even a very
    long conversation is formatted by many of them.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in bounded(batches, "text", TEXT_BYTES):
            out, places, begins, ends = assemble(batch.column("role"), batch.column("text"))
            conv = batch.column("conv_id")
            known, ids = conv.is_valid().to_numpy(zero_copy_only=False), conv.fill_null(0).to_numpy()
            firsts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (known[1:] != known[:-1])))
            bounds = np.append(firsts, len(ids))
            learned = np.flatnonzero(pc.equal(batch.column("role").fill_null(""), LEARNED_ROLE).to_numpy(zero_copy_only=False))
            spans = pa.array(np.searchsorted(learned, bounds).astype(np.int32))
            base = np.repeat(places[firsts], np.diff(bounds))[learned]
            text = pa.Array.from_buffers(
                pa.binary(), len(firsts), [None, pa.py_buffer(places[bounds].astype(np.int32)), pa.py_buffer(out)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    conv.take(pa.array(firsts)),
                    pa.array(part + np.arange(len(firsts))),
                    pa.array(np.diff(bounds)),
                    text,
                    pa.ListArray.from_arrays(spans, pa.array(begins[learned] - base)),
                    pa.ListArray.from_arrays(spans, pa.array(ends[learned] - base)),
                ],
                names=["conv_id", "part", "n_turns", "text", "loss_starts", "loss_ends"],
            )
            part += len(firsts)

    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.select("conv_id", "role", "text").mapInArrow(formatted, PART_SCHEMA)


def read_turns(text: bytes) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted part."""
    turns = text.decode("utf-8").split(f"{END}\n")[:-1]
    heads = [t.removeprefix(START).partition("\n") for t in turns]
    roles = unescape(pa.array([role.replace("<|n|>", "\n") for role, _, _ in heads], pa.string()))
    return list(zip(roles.to_pylist(), unescape(pa.array([t for _, _, t in heads], pa.string())).to_pylist(), strict=True))


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their parts.

    Per conv_id: n_turns; turns_sha256 over every turn's role, line feed, text,
    line feed; loss_chars and loss_sha256 of all text under the loss mask; and
    formatted_chars. A digest needs a conversation's bytes in order, so they pass
    through one task, part by part.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current[0]:
                    if current is not None:
                        done.append((current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]))
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"]):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                masked = [row["text"][a:b].decode() for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True)]
                for text in unescape(pa.array(masked, pa.string())).to_pylist():
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(row["text"].decode())
            if done:
                yield table(done)
                done = []
        if current is not None:
            yield table([(current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5])])

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    )
