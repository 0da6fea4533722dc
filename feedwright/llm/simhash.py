"""Near-duplicate documents by SimHash, linked through a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.components import connected
from feedwright.llm.groups import in_cells, whole_groups
from feedwright.llm.texts import LOWER, chunks, joined_words, packed, row_key
from feedwright.plans.common import table
from feedwright.session import work_root

BITS = 64
SEED = 42

#: Fingerprints that one cell of the join may hold; a larger cell is split.
CELL_ROWS = 1 << 14

#: Spreads the 8 bits of a byte over the 8 bytes of a number, to add them up.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    data, offsets = packed(texts, end="\n")
    joined, starts, first = joined_words(LOWER[data], offsets)
    counts = np.diff(first)
    at = np.arange(first[-1])
    end = np.minimum(at + words, np.repeat(first[1:], counts))
    whole = (end - at == words) | ((at == np.repeat(first[:-1], counts)) & np.repeat(counts < words, counts))
    at, end = at[whole], end[whole]
    spans = map(slice, starts[at].tolist(), (starts[end] - 1).tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
                         np.uint64, len(at))

    out = np.zeros(len(counts), np.uint64)
    shingles = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
    full = shingles > 0
    if not full.any():
        return out
    shingles = shingles[full]
    begin = np.concatenate([[0], np.cumsum(shingles)[:-1]])
    runs = -(-shingles // 255)  # so many fit into a byte's sum
    run_begin = np.concatenate([[0], np.cumsum(runs)[:-1]])
    inside = np.arange(runs.sum()) - np.repeat(run_begin, runs)
    cuts = np.repeat(begin, runs) + 255 * inside
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.empty((len(shingles), 8, 8), bool)
    for k in range(8):
        sums = np.add.reduceat(_SPREAD[by_byte[:, k]], cuts).view(np.uint8).reshape(-1, 8)
        bits[:, k] = 2 * np.add.reduceat(sums.astype(np.int64), run_begin) > shingles[:, None]
    out[full] = np.packbits(bits, axis=2, bitorder="little").reshape(-1, 8).view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """The columns of ``docs`` but ``text``, and its SimHash as the long ``simhash``.

    A-Z are lower-cased and words are runs without ASCII white space.  A bit is
    set if over half the hashes of all ``words``-word shingles have it; a shorter
    text is one shingle, and a text without words (or null) has fingerprint 0.
    """
    kept = [f for f in docs.schema if f.name not in (text, "simhash")]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            codes = _fingerprints(part.column(text), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(codes)],
                                             [*(f.name for f in kept), "simhash"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "simhash bigint"])
    return docs.select(*(f"`{f.name}`" for f in kept), text).mapInArrow(add, schema)


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a`` and ``b``; ``parent`` holds each member's smallest member."""
    while len(a):
        x, y = parent[a], parent[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def trie_links(codes: np.ndarray, cells: np.ndarray, budget: int, front: int = 1 << 15,
               small: int = 64) -> np.ndarray:
    """For each code the index of a code linked to it, directly or through others.

    ``codes`` are sorted within each cell of equal ``cells``; only codes of one
    cell are compared.  Each cell is a binary trie whose nodes are ranges of its
    codes.  Pairs of nodes go down together, bit by bit, and count the bits that
    differ; a pair over ``budget`` is dropped with all that lies below it.  Pairs
    of few codes are compared outright.  At most about ``front`` pairs wait on
    each level, so memory stays bounded however many codes are alike.
    """
    parent = np.arange(len(codes))
    lo = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(codes) else parent
    hi = np.append(lo[1:], len(codes))
    ones = [np.concatenate([[0], np.cumsum((codes >> np.uint64(b)) & np.uint64(1))]).astype(np.int32)
            for b in range(BITS)]
    waiting = [(BITS - 1, lo, hi, lo, hi, np.zeros(len(lo), np.int8))] if len(codes) else []
    while waiting:
        bit, a0, a1, b0, b1, spent = waiting.pop()
        if len(a0) > front:
            half = len(a0) // 2
            waiting += [(bit, *(x[part] for x in (a0, a1, b0, b1, spent)))
                        for part in (slice(half), slice(half, None))]
            continue
        pairs = (a1 - a0).astype(np.int64) * (b1 - b0)
        done = (pairs <= small) | (bit < 0)
        if done.any():
            n, wide = pairs[done], (b1 - b0)[done]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(a0[done], n) + k // np.repeat(wide, n)
            j = np.repeat(b0[done], n) + k % np.repeat(wide, n)
            near = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= budget)
            _unite(parent, i[near], j[near])
        a0, a1, b0, b1, spent = (x[~done] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        am, bm = (y - (ones[bit][y] - ones[bit][x]) for x, y in ((a0, a1), (b0, b1)))
        own = a0 == b0
        down = [np.concatenate(x) for x in zip(
            (a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
            (am[~own], a1[~own], b0[~own], bm[~own], spent[~own] + 1))]
        live = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= budget)
        waiting.append((bit - 1, *(x[live] for x in down)))
    return parent


def _agreeing(count: int, budget: int) -> list[int]:
    """Bit masks such that codes within ``budget`` bits agree on all of one mask.

    The 64 bits are cut into blocks; ``budget`` differing bits spoil at most so
    many blocks, so the others agree.  More codes get more blocks, and so longer
    masks and smaller cells.
    """
    for blocks in range(budget + 1, budget + 5):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        masks = [sum(x) for x in combinations(block, blocks - budget)]
        if count >> min(m.bit_count() for m in masks) < CELL_ROWS // 4:
            break
    return masks


def near_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct ``simhash`` values within ``max_bits``.

    Codes within reach of each other are connected by a path of links, not by a
    link for each pair, so a group of n near copies gives about n rows.  Each
    cell holds the codes that agree on one mask; a cell of over ``CELL_ROWS`` is
    dealt into parts, and each pair of parts is joined in a cell of its own.
    """
    codes = codes.select("simhash").distinct()
    masks = _agreeing(codes.count(), max_bits)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    placed = codes.select("simhash", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "bits")).select(
        "simhash", "mask", F.col("simhash").bitwiseAND(F.col("bits")).alias("cell"))
    large = placed.groupBy("mask", "cell").agg(F.count("*").alias("members")).where(F.col("members") > CELL_ROWS)
    dealt = in_cells(placed.join(large, ["mask", "cell"], "left"), F.col("members"), F.col("simhash"), CELL_ROWS)
    key = ["mask", "cell", "p", "q"]

    def links(found: pa.Table) -> pa.RecordBatch:
        code = found.column("simhash").to_numpy().view(np.uint64)
        ids = [found.column(k).to_numpy() for k in key]
        new = np.zeros(len(code), bool)
        for x in ids:
            new[1:] |= x[1:] != x[:-1]
        cells = np.cumsum(new)
        order = np.lexsort((code, cells))
        code = code[order]
        to = trie_links(code, cells, max_bits)
        far = to != np.arange(len(to))
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (code[far], code[to[far]])], ["u", "v"])

    def by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(links, whole_groups(batches, key, CELL_ROWS, lambda b: np.ones(b.num_rows, int)))

    dealt = dealt.select("simhash", *key)
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(by_cell, "u bigint, v bigint")


def _groups(codes: DataFrame, max_bits: int, first) -> DataFrame:
    """For every ``simhash``, the smallest ``first`` among all that it is linked to, as ``head``."""
    own = codes.groupBy("simhash").agg(F.min(first).alias("head"))
    roots = connected(near_links(codes, max_bits)).withColumnRenamed("node", "simhash")
    rooted = own.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    heads = rooted.groupBy("root").agg(F.min("head").alias("head"))
    return rooted.select("simhash", "root").join(heads, "root").select("simhash", "head")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id_column``, ``simhash`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id that a document reaches through
    links.  Null ids count only where a component has no other.  Empty texts have
    fingerprint 0 and are linked like any other; no documents give no rows.
    """
    work_root(docs.sparkSession)
    codes = fingerprints(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), words=words).checkpoint()
    groups = _groups(codes, max_bits, F.col("id"))
    return codes.join(groups, "simhash").select(
        F.col("id").alias(id_column), "simhash", F.col("head").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows that are equal in id and text one stays.  All columns are returned.
    """
    work_root(docs.sparkSession)
    key = row_key(id_column, text)
    codes = fingerprints(docs.select(F.col(id_column).alias("id"), *key, F.col(text).alias("text")), words=words).checkpoint()
    heads = _groups(codes, max_bits, F.struct(F.col("id").isNull().alias("no_id"), "id", "k1", "k2"))
    named = docs.select(F.struct("*").alias("row"), *key)
    kept = named.join(heads.select("head.k1", "head.k2").distinct(), ["k1", "k2"], "left_semi")
    return kept.dropDuplicates(["k1", "k2"]).select("row.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
