"""Conversations as single training texts, assembled column by column."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.groups import whole_groups
from feedwright.llm.texts import packed, row_key

#: A turn is TURN role TEXT content END.  Roles and contents can't hold these:
#: a backslash is doubled, and ``<|`` gets one in between.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Bytes of text that are assembled at once; a longer conversation is assembled alone.
CHUNK_BYTES = 4 << 20


def _escaped(texts: pa.Array) -> pa.Array:
    doubled = pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\")
    return pc.replace_substring(doubled, "<|", "<\\|")


def unescaped(text: str) -> str:
    """A role or content as it was before formatting."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and contents of a formatted conversation."""
    turns = (turn.removeprefix(TURN).split(TEXT, 1) for turn in formatted.split(END)[:-1])
    return [(unescaped(role), unescaped(text)) for role, text in turns]


def assembled(columns: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Joins packed columns row by row into one buffer.

    Returns the buffer and where each piece begins: a row for each column, and the
    ends of all rows last.
    """
    sizes = np.array([np.diff(offsets) for _, offsets in columns])
    ends = np.cumsum(sizes.sum(axis=0))
    begins = np.vstack([np.cumsum(sizes, axis=0) - sizes + ends - sizes.sum(axis=0), ends])
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for (data, offsets), begin, size in zip(columns, begins, sizes):
        out[np.repeat(begin - offsets[:-1], size) + np.arange(len(data))] = data
    return out, begins


def _conversations(turns: pa.Table, learned: str) -> pa.RecordBatch:
    n = turns.num_rows
    role, text = (turns.column(c).combine_chunks() for c in ("role", "text"))
    fixed = lambda value: (np.tile(np.frombuffer(value.encode(), np.uint8), n), np.arange(n + 1) * len(value))
    data, begins = assembled([fixed(TURN), packed(_escaped(role)), fixed(TEXT), packed(_escaped(text)), fixed(END)])
    keys = [turns.column(k).to_numpy() for k in ("k1", "k2")]
    first = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))
    offsets = np.append(begins[0][first], len(data))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    mine = np.flatnonzero(pc.fill_null(pc.equal(role, learned), False).to_numpy(zero_copy_only=False))
    chat = np.searchsorted(first, mine, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begins[i][mine] - offsets[chat]) for i in (3, 4)], ["lo", "hi"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(chat, np.arange(len(first) + 1)).astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays([turns.column("id").combine_chunks().take(pa.array(first)), formatted.cast(pa.string()), loss],
                                      ["id", "formatted", "loss"])


def format_conversations(turns: DataFrame, id_column: str = "conv_id", order: str = "turn", learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``id_column``, ``formatted`` and ``loss``.

    ``turns`` has the columns ``role`` and ``text`` too.  ``loss`` lists the byte
    spans (``lo``, ``hi``) of ``formatted`` that hold the escaped texts of the role
    ``learned``.  Turns stand in ``order``, equal ones by role and text.  Null
    roles and texts are empty; turns with a null id form a conversation.  A
    conversation is one text, and so is put together by one task.
    """
    rows = turns.select(*row_key(id_column), F.col(id_column).alias("id"), F.col(order).alias("turn"), "role", "text")

    def put_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = lambda b: pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False)
        return (_conversations(group, learned) for group in whole_groups(batches, ["k1", "k2"], CHUNK_BYTES, sizes))

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "turn", "role", "text")
            .mapInArrow(put_together, f"id {kind}, formatted string, loss array<struct<lo: bigint, hi: bigint>>")
            .withColumnRenamed("id", id_column))
