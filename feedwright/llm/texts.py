"""Texts as packed UTF-8 bytes, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def row_key(*columns: str | Column) -> list[Column]:
    """Two 64-bit hashes, ``k1`` and ``k2``, that name a row by its values.

    Rows share a key only if all their values are equal, so a key identifies a
    document even where ids are null or repeat.
    """
    return [F.xxhash64(*columns).alias("k1"), F.xxhash64(F.lit("k2"), *columns).alias("k2")]


def chunks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` whose ``column`` holds about ``limit`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def packed(texts: pa.Array, end: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by ``end``, and the n + 1 offsets.

    A null text counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if end:
        texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()),
                                            pa.scalar(end, pa.large_string()))
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def joined_words(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Words of texts that each end in white space, joined by single spaces.

    Returns the joined bytes, each word's start in them (and the total length
    last), and for every text the number of its first word (and all words last).
    Word ``i`` is ``joined[starts[i]:starts[i + 1] - 1]``.
    """
    white = WHITE[data]
    before = np.empty_like(white)
    before[:1] = True
    before[1:] = white[:-1]
    first = np.flatnonzero(~white & before)
    last = np.flatnonzero(white & ~before)
    kept = data[~white | ~before]
    starts = np.concatenate([[0], np.cumsum(last - first + 1)])
    kept[starts[1:] - 1] = 0x20
    return kept.tobytes(), starts, np.searchsorted(first, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well mixed; equal values stay equal."""
    out = values * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    out, span = values, 1
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(out) - (width - span)], out[width - span:]) if span < width else out


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number (``len(data) - 7`` of them)."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, 0, (1,))
