"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.groups import in_cells, whole_groups
from feedwright.llm.suffix_array import equal_windows
from feedwright.llm.texts import chunks, eight_bytes, mixed, packed, row_key, sliding_min
from feedwright.plans.common import table
from feedwright.session import scratch_path, work_root

#: Bytes whose smallest hash in a window decides where the window is compared.
ANCHOR = 32

#: Windows that a stretch holds at most.
STRETCH = 1024

#: Bytes of stretches whose suffixes are sorted together.
SORT_BYTES = 4 << 20

#: Different stretches that one group may hold; a larger group is split.
GROUP_STRETCHES = 1 << 13


def _stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest anchor hash.

    Returns each run's text, first window's start (in ``data``), number of windows,
    hash, and whether windows within the run may be equal.
    """
    none = np.empty(0, np.int64)
    if len(data) < window:
        return none, none, none, none.astype(np.uint64), none.astype(bool)
    word = eight_bytes(data)
    n = len(data) - ANCHOR + 1
    hashes = mixed(word[:n] * np.uint64(3) + mixed(word[8:8 + n]))
    hashes = mixed(hashes + mixed(word[16:16 + n] * np.uint64(5) + mixed(word[24:24 + n])))
    width = window - ANCHOR + 1
    least = sliding_min(hashes, width)
    # An anchor is the least of some window around it; equal windows of one run have two equal ones in a row.
    margin = np.full(width - 1, ~np.uint64(0))
    anchors = np.flatnonzero(hashes == ~sliding_min(np.concatenate([margin, ~least, margin]), width))
    echoes = anchors[1:][hashes[anchors[1:]] == hashes[anchors[:-1]]]
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    fits = np.diff(offsets) >= window
    new[offsets[:-1][fits]] = True
    edge = np.zeros(len(least) + 1, np.int8)  # to tell the windows that lie in one text
    np.add.at(edge, offsets[:-1][fits], 1)
    np.add.at(edge, offsets[1:][fits] - window + 1, -1)
    inside = np.cumsum(edge)[:-1] > 0
    new[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    first, count = first[inside[first]], count[inside[first]]
    parts = -(-count // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + STRETCH * nth
    count = np.minimum(np.repeat(count, parts) - STRETCH * nth, STRETCH)
    echoed = np.searchsorted(echoes, first + count + width - 1) > np.searchsorted(echoes, first, "right")
    return np.searchsorted(offsets, first, "right") - 1, first, count, least[first], echoed


def _places(docs: DataFrame, window: int) -> DataFrame:
    """Every stretch of every text: its anchor hash, its own hash, and where it is."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            data, offsets = packed(part.column("text"))
            text, first, count, anchor, echoed = _stretches(data, offsets, window)
            raw = data.tobytes()
            spans = map(slice, first.tolist(), (first + count + window - 1).tolist())
            own = np.fromiter(map(xxhash.xxh3_64_intdigest, map(raw.__getitem__, spans)), np.uint64, len(first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(own.view(np.int64)),
                 part.column("k1").take(pa.array(text)), part.column("k2").take(pa.array(text)),
                 pa.array(first - offsets[text]), pa.array(count.astype(np.int32)), pa.array(echoed)],
                ["anchor", "stretch", "k1", "k2", "at", "windows", "echoed"])

    return docs.select("k1", "k2", "text").mapInArrow(find, "anchor bigint, stretch bigint, k1 bigint, k2 bigint, at bigint, windows int, echoed boolean")


_KIND = ("anchor", "stretch", "members", "copies")


def _cut_out(wanted: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The bytes of the ``wanted`` stretches, from the texts that they were found in."""
    lists = wanted.groupBy("k1", "k2").agg(F.collect_list(F.struct("anchor", "stretch", "members", "copies", "at", "windows")).alias("cuts"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            data, offsets = packed(part.column("text"))
            cuts = part.column("cuts")
            row = np.repeat(np.arange(part.num_rows), pc.list_value_length(cuts).to_numpy())
            flat = cuts.flatten()
            at = flat.field("at").to_numpy() + offsets[row]
            end = at + flat.field("windows").to_numpy() + window - 1
            raw = data.tobytes()
            found = pa.array(map(raw.__getitem__, map(slice, at.tolist(), end.tolist())), pa.binary())
            yield pa.RecordBatch.from_arrays([*(flat.field(c) for c in _KIND), found], [*_KIND, "bytes"])

    # With all columns, this shuffle of the texts is the same as that of the final join, and runs once.
    return docs.join(lists, ["k1", "k2"]).mapInArrow(
        cut, "anchor bigint, stretch bigint, members bigint, copies bigint, bytes binary")


def _repeats(found: pa.Table, window: int) -> pa.RecordBatch:
    """Of each stretch, the runs of windows that occur more than once among ``found``.

    A stretch that came with several cells counts once, and is compared with all.
    """
    key = np.stack([found.column(c).to_numpy() for c in ("anchor", "stretch")])
    found = found.take(pa.array(np.unique(key, axis=1, return_index=True)[1])).combine_chunks()
    anchor, stretch, copies = (found.column(c).to_numpy() for c in ("anchor", "stretch", "copies"))
    blob = found.column("bytes").combine_chunks().cast(pa.large_binary())
    text = b"".join(blob.to_pylist())
    size = pc.binary_length(blob).to_numpy()
    begin, count = np.cumsum(size) - size, size - window + 1
    owner = np.repeat(np.arange(len(size)), count)
    starts = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[owner]
    order, group = equal_windows(text, starts, window)
    of = np.searchsorted(begin, order, "right") - 1
    often = np.bincount(group, copies[of])[group] > 1 if len(group) else np.empty(0, bool)
    marked = np.zeros(len(text) + 2, np.int8)
    marked[order[often] + 1] = 1
    change = np.diff(marked)  # a stretch's last bytes start no window, so no run goes on into the next
    lo, hi = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    of = np.searchsorted(begin, lo, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[of]), pa.array(stretch[of]), pa.array(lo - begin[of]), pa.array(hi - begin[of])],
        ["anchor", "stretch", "lo", "hi"])


def repeated_spans(docs: DataFrame, window: int = 400) -> DataFrame:
    """Byte spans of ``docs`` (``k1``, ``k2``, ``text`` and others) covered by repeated windows.

    Returns ``k1``, ``k2`` and ``spans``, an array of (lo, hi) in order without
    overlap, for each key with any.  All windows that are equal share the smallest
    hash of their 32-byte strings, so windows are compared only with those of the
    same anchor hash.  Equal stretches of such windows are sorted once and count
    as often as they occur.
    """
    path = scratch_path(docs.sparkSession, "stretches")
    _places(docs, window).write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    kinds = places.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.max("echoed").alias("echoed"), F.min(F.struct("k1", "k2", "at", "windows")).alias("one"))
    anchors = (kinds.groupBy("anchor").agg(F.sum("copies").alias("places"), F.max("echoed").alias("echoed"),
                                            F.count("*").alias("members"))
               .where("places > 1 or echoed").select("anchor", "members"))
    wanted = kinds.join(anchors, "anchor").select("anchor", "stretch", "members", "copies", "one.*")
    key = ["anchor", "p", "q"]
    cells = in_cells(_cut_out(wanted, docs, window), F.col("members"), F.col("stretch"), GROUP_STRETCHES)

    def by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = whole_groups(batches, key, SORT_BYTES, lambda b: pc.binary_length(b.column("bytes")).to_numpy())
        return (_repeats(group, window) for group in groups)

    repeats = cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        by_cell, "anchor bigint, stretch bigint, lo bigint, hi bigint")
    found = places.join(repeats, ["anchor", "stretch"]).select(
        "k1", "k2", F.struct((F.col("at") + F.col("lo")).alias("lo"), (F.col("at") + F.col("hi") + window - 1).alias("hi")).alias("span"))
    return found.groupBy("k1", "k2").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def _marked(docs: DataFrame, id_column: str, text: str, window: int) -> DataFrame:
    """Every document's ``text`` (null: empty), its repeated ``spans`` or null, and its other columns as ``row``."""
    work_root(docs.sparkSession)
    rest = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c != text))
    keyed = docs.select(*row_key(id_column, text), F.coalesce(text, F.lit("")).alias("text"), rest.alias("row"))
    return keyed.join(repeated_spans(keyed, window), ["k1", "k2"], "left").select("row", "text", "spans")


def _kept(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The bytes outside the spans, their offsets by text, and each text's length and number of removed runs."""
    data, offsets = packed(part.column("text"))
    spans = part.column("spans")
    row = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    flat = spans.flatten()
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, flat.field("lo").to_numpy() + offsets[row], 1)
    np.add.at(edge, flat.field("hi").to_numpy() + offsets[row], -1)
    gone = np.cumsum(edge[:-1]) > 0
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = gone[begins]
    upto = lambda mask: np.concatenate([[0], np.cumsum(mask)])[offsets]
    return data[~gone], upto(~gone), np.diff(offsets), np.diff(upto(starts))


def drop_repeated_text(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 400) -> DataFrame:
    """``docs`` without the text that is covered by ``window``-byte strings found more than once.

    All occurrences go, the first one too.  Characters cut through at an edge go
    with what is removed.  Every row stays, with an empty text if nothing is left
    of it; a null text becomes empty.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            kept, at, *_ = _kept(part)
            raw = kept.tobytes()
            texts = [raw[a:b].decode("utf-8", "ignore") for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    marked = _marked(docs, id_column, text, window)
    kind = marked.schema["row"].dataType.simpleString()
    return marked.mapInArrow(cut, f"row {kind}, text string").select(
        *(F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to repeated 400-byte strings, and the rest with its digest.

    The digest is of the remaining bytes; in ``text``, characters cut through at an edge are gone.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            kept, at, size, runs = _kept(part)
            raw = kept.tobytes()
            rest = [raw[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            digests, texts = zip(*((hashlib.sha256(r).hexdigest(), r.decode("utf-8", "ignore")) for r in rest))
            yield pa.RecordBatch.from_arrays(
                [part.column("row").field("doc_id"), pa.array(size), pa.array(size - np.diff(at)), pa.array(runs), pa.array(digests), pa.array(texts)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return _marked(docs, "doc_id", "text", 400).mapInArrow(
        measure, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string")
