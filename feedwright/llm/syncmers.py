"""Document fingerprints from closed syncmers."""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedwright.llm.texts import chunks, eight_bytes, mixed, packed, sliding_min

#: Bytes of a k-mer and of the inner strings that decide whether it is an anchor.
KMER = 23
INNER = 8

#: Anchors that a fingerprint keeps: those with the smallest hashes.
KEPT = 64

_ANCHOR = np.dtype([("hash", "<u4"), ("at", "<u4")])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closed syncmers of packed texts: number of the text, byte position in it, and hash.

    A k-mer is an anchor if the smallest of its inner strings is the first or the
    last.  That depends on the k-mer alone, so texts that share a passage share
    its anchors wherever it stands.  A text without anchors, such as one shorter
    than a k-mer, gets one anchor for the whole text; an empty text has none.
    """
    count = len(data) - KMER + 1
    at = np.empty(0, np.int64)
    hashes = np.empty(0, np.uint64)
    if count > 0:
        word = eight_bytes(data)
        inner = mixed(word)
        least = sliding_min(inner, KMER - INNER + 1)
        at = np.flatnonzero((inner[:count] == least) | (inner[KMER - INNER:] == least))
        at = at[np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + KMER - 1, "right")]
        hashes = mixed(mixed(mixed(word[at]) + word[at + 8]) + word[at + KMER - INNER])
    text = np.searchsorted(offsets, at, "right") - 1
    bare = np.flatnonzero((np.bincount(text, minlength=len(offsets) - 1) == 0) & (np.diff(offsets) > 0))
    if len(bare):
        whole = [int.from_bytes(data[offsets[i]:offsets[i + 1]].tobytes(), "little") % ((1 << 61) - 1) for i in bare]
        text, at = np.append(text, bare), np.append(at, offsets[bare])
        hashes = np.append(hashes, mixed(np.array(whole, np.uint64)))
    return text, at - offsets[text], hashes


def _fingerprints(texts: pa.Array) -> list[str]:
    data, offsets = packed(texts)
    text, at, hashes = anchors(data, offsets)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((at, short, text))
    text, at, short = text[order], at[order], short[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (short[1:] != short[:-1])
    text, at, short = text[new], at[new], short[new]
    first = np.searchsorted(text, np.arange(len(offsets)))
    out = np.empty(len(text), _ANCHOR)
    out["hash"], out["at"] = short, at
    raw = out.tobytes()
    return [base64.b64encode(raw[8 * a:8 * min(b, a + KEPT)]).decode() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` as the string column ``name``.

    A fingerprint holds up to ``KEPT`` anchors, a 32-bit hash and a byte position
    each, in base64.  The anchors with the smallest hashes are a fair sample of
    all anchors of the text.  Equal texts have equal fingerprints; null and empty
    texts have an empty one.  A column ``name`` that exists is replaced.
    """
    columns = [c for c in docs.columns if c != name]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            found = pa.array(_fingerprints(part.column("text")), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), found], ["row", "text", "fingerprint"])

    rest = F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in columns if c != text))
    rows = docs.select(rest.alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(add, f"row {kind}, text string, fingerprint string").select(
        *(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in columns), F.col("fingerprint").alias(name))


def anchor_positions(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every anchor of every ``text``: ``id_column``, ``hash`` and ``position`` (in bytes).

    Texts that share a passage have its anchors in common, at the same distances,
    so a join on ``hash`` finds short passages in long texts, which fingerprints
    are too small for.  There is about one anchor to eight bytes.
    """
    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            row, at, hashes = anchors(*packed(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(at)],
                                             ["id", "hash", "position"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(found, f"id {kind}, hash bigint, position bigint").withColumnRenamed("id", id_column)


def likeness(left: str, right: str) -> float:
    """Estimated share, 0 to 1, of the anchors of two texts that they have in common and in the same order.

    Among the ``KEPT`` smallest hashes of both texts together, counts those that
    both have, as far as their positions rise in both texts.
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), _ANCHOR) for x in (left, right))
    both = np.union1d(a["hash"], b["hash"])[:KEPT]
    _, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    common = a["hash"][i] <= both[-1]
    ends: list[int] = []  # ends[n]: smallest position at which n + 1 anchors in order can end
    for at in b["at"][j[common]][np.argsort(a["at"][i[common]], kind="stable")].tolist():
        n = bisect_right(ends, at)
        ends[n:n + 1] = [at]
    return len(ends) / len(both)


@F.pandas_udf(DoubleType())
def likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    """:func:`likeness` of two fingerprint columns; null counts as empty."""
    return pd.Series([likeness(a or "", b or "") for a, b in zip(left, right)], dtype=float)
