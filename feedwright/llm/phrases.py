"""Phrases whose words go together, mined with an index of the word sequence of each shard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.texts import LOWER, chunks, mixed, packed
from feedwright.plans.common import table
from feedwright.session import scratch_path

#: Words of the longest phrase.
DEPTH = 4

#: Bytes of text that one index holds, unless a single text is longer.
SHARD_BYTES = 4 << 20

#: Bits of the filter that tells which word pairs may be frequent (4 MB at any size of corpus).
FILTER_BITS = 1 << 25

#: How each byte is read: 0 part of a word, 1 between words, 2 between pieces of text.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class ShardIndex:
    """The word sequence of some texts, with all its places in the order of the words that follow.

    ``words`` has the different words with their language, ``sequence`` their numbers in
    text order with 0 between pieces.  ``order`` sorts the places by the next ``DEPTH``
    words, so all places of a phrase are neighbours: an interval of the order.  ``step``
    leads from a place's rank to the rank of the place one word later; read backwards it
    is the last-to-first mapping of the Burrows-Wheeler transform.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        data, offsets = packed(texts, end="\n")
        data = LOWER[data]
        kind = _KIND[data]
        edge = np.diff(np.concatenate([[False], kind == 0]).astype(np.int8))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # Each word with one byte behind it, so that the words lie next to each other.
        kept = kind == 0
        kept[ends] = True
        data[ends] = 0x20
        at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        spelled = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[kept])])
        lang = langs.dictionary_encode()
        of = lang.indices.to_numpy()[np.searchsorted(offsets, starts, "right") - 1].astype(np.int64)
        coded = spelled.dictionary_encode()
        both, number = np.unique(coded.indices.to_numpy().astype(np.int64) * len(lang.dictionary) + of, return_inverse=True)
        self.words = coded.dictionary.take(pa.array(both // max(len(lang.dictionary), 1)))
        self.lang_names, self.lang = lang.dictionary, both % max(len(lang.dictionary), 1)
        breaks = np.searchsorted(np.flatnonzero(kind == 2), starts)
        piece = np.concatenate([[0], np.cumsum(np.diff(breaks) > 0)]) if len(starts) else np.empty(0, np.int64)
        self.sequence = np.zeros(len(starts) + (piece[-1] if len(starts) else 0) + DEPTH, np.int64)
        self.sequence[np.arange(len(starts)) + piece] = number + 1

        # Two words decide first, then two such pairs.
        ahead = lambda rank, by: rank << 32 | np.concatenate([rank[by:], np.zeros(by, np.int64)])
        pair = np.unique(ahead(self.sequence, 1), return_inverse=True)[1]
        self.order = np.argsort(ahead(pair, 2))
        rank = np.empty_like(self.order)
        rank[self.order] = np.arange(len(rank))
        self.step = rank[np.minimum(self.order + 1, len(rank) - 1)]

    def intervals(self, allowed: np.ndarray | None = None, depth: int = DEPTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to ``depth`` words: first rank and size of the interval of each phrase.

        All intervals are extended by one word to the left at once: a place belongs to a
        longer phrase if the place after it belongs to a phrase of the step before, and
        intervals end where the first word or that phrase changes.  With ``allowed``, a
        flag for each rank, only phrases whose every pair of words has it are followed.
        """
        first = self.sequence[self.order]
        whole, phrase = first > 0, first
        for words in range(1, depth + 1):
            if words > 1:
                whole = (first > 0) & whole[self.step]
                if allowed is not None:
                    whole &= allowed
                phrase = phrase[self.step]
            new = np.ones(len(first), bool)
            new[1:] = (first[1:] != first[:-1]) | (phrase[1:] != phrase[:-1])
            starts = np.flatnonzero(new)
            phrase = np.cumsum(new)
            sizes = np.diff(np.append(starts, len(first)))
            kept = whole[starts]
            yield words, starts[kept], sizes[kept]

    def numbers(self, starts: np.ndarray, words: int) -> list[np.ndarray]:
        """The numbers of the first ``words`` words at the given ranks."""
        return [self.sequence[self.order[starts] + k] - 1 for k in range(words)]


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[ShardIndex]:
    return (ShardIndex(part.column("text"), part.column("lang")) for part in chunks(batches, "text", SHARD_BYTES))


def _pair_hashes(index: ShardIndex) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two arrays of word numbers: the hashes by which all shards know the pairs."""
    data, at = packed(index.words.cast(pa.large_string()))
    nth = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    digit = np.cumprod(np.full(nth.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    own = np.add.reduceat((data + np.uint64(1)) * digit[nth], at[:-1]) if len(data) else np.empty(0, np.uint64)
    langs = np.array([xxhash.xxh3_64_intdigest(name) for name in index.lang_names.to_pylist()], np.uint64)
    own = mixed(own + langs[index.lang])
    return lambda one, two: mixed(own[one] + mixed(own[two] * np.uint64(3)))


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits in which every pair of words found ``least`` times has its bit set.

    Other pairs may share a bit with one of these, so the filter saves work but decides nothing.
    """
    def pairs(index: ShardIndex) -> pa.RecordBatch:
        *_, (words, starts, sizes) = index.intervals(depth=2)
        hashes = _pair_hashes(index)(*index.numbers(starts, words))
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(sizes)], ["pair", "places"])

    slot = F.pmod("pair", F.lit(FILTER_BITS))
    often = docs.mapInArrow(lambda batches: map(pairs, _shards(batches)), "pair bigint, places bigint").groupBy("pair").agg(F.sum("places").alias("places"))
    blocks = often.where(F.col("places") >= least).groupBy(F.floor(slot / 64).cast("int").alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))).alias("bits"))
    found = blocks.toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found.column("block").to_numpy()] = found.column("bits").to_numpy()
    return bits


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """How often phrases of 1 to ``DEPTH`` words occur in ``docs`` (``lang``, ``text``).

    Returns ``lang``, ``phrase`` (its words joined by spaces), ``words`` and ``places``.  All
    words are there, and all longer phrases that occur ``least`` times; the empty phrase
    occurs once for each word of the language.

    Each shard of texts is indexed twice.  The first time only pairs of words are counted,
    and summed over all shards.  The second time phrases are followed only as long as
    each of their pairs can be frequent.
    """
    bits = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))

    def rows(lang: pa.Array, phrase: pa.Array, places: np.ndarray) -> pa.RecordBatch:
        key = pc.binary_join_element_wise(lang.cast(pa.large_string()), phrase.cast(pa.large_string()), pa.scalar("\n", pa.large_string()))
        return pa.RecordBatch.from_arrays([key.cast(pa.string()), pa.array(places)], ["key", "places"])

    def count(index: ShardIndex) -> Iterator[pa.RecordBatch]:
        here = index.sequence[index.order]
        after = index.sequence[np.minimum(index.order + 1, len(here) - 1)]
        pair = np.flatnonzero((here > 0) & (after > 0))
        slot = _pair_hashes(index)(here[pair] - 1, after[pair] - 1).view(np.int64) % FILTER_BITS
        allowed = np.zeros(len(here), bool)
        allowed[pair] = bits.value[slot // 64] >> (slot % 64) & 1 > 0
        total = np.bincount(index.lang[here[here > 0] - 1], minlength=len(index.lang_names))
        yield rows(index.lang_names, pa.array([""] * len(total), pa.string()), total)
        for words, starts, sizes in index.intervals(allowed):
            numbers = index.numbers(starts, words)
            spelled = pc.binary_join_element_wise(*(index.words.take(pa.array(n)) for n in numbers), pa.scalar(b"", pa.large_binary()))
            yield rows(index.lang_names.take(pa.array(index.lang[numbers[0]])), pc.binary_slice(spelled, 0, -1), sizes)

    # One short key for language and phrase keeps the shuffle small; no phrase has a line break.
    counts = docs.mapInArrow(lambda batches: chain.from_iterable(map(count, _shards(batches))), "key string, places bigint")
    phrase = F.substring_index("key", "\n", -1)
    return counts.groupBy("key").agg(F.sum("places").alias("places")).select(
        F.expr("left(key, char_length(key) - char_length(substring_index(key, '\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"),
        F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ", -1))).alias("words"), "places")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language whose words belong together.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs.  Candidates are phrases of 2 to ``DEPTH`` words that occur ``least``
    times or more.  A phrase is cut in two where it holds together least: its score is a million
    times 2a / (l + r), the share of its places ``a`` in those of its parts, ``l`` and ``r``.
    Candidates are dropped if a longer one around them has 80 % of their places.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  A null text has no words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    path = scratch_path(spark, "phrases")
    phrase_counts(texts, least).where((F.col("places") >= least) | (F.col("words") == 0)).write.parquet(path)
    counts = spark.read.parquet(path)
    phrases = counts.where("words > 1").withColumn("split", F.split("phrase", " ", -1))
    part = lambda start, length: F.array_join(F.slice("split", start, length), " ")

    # The next longer phrases decide: whatever lies around these is no more frequent.
    inner = F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1)))
    around = phrases.where("words > 2").select("lang", inner.alias("phrase"), "places").groupBy("lang", "phrase").agg(
        F.max("places").alias("around"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(F.expr("around IS NULL OR 100 * around < 80 * places"))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("places").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    places = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("places").alias(name))
    scored = cuts.join(places("left", "l"), ["lang", "left"]).join(places("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("2000000 * CAST(a AS decimal(20)) div (l + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Ranked in parts first, so that no task gets all phrases of a large language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    top = best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    n = counts.where("words = 0").select("lang", F.col("places").alias("n"))
    return top.join(n, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return collocations(table(spark, folder, "documents"))
