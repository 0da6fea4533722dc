"""Mixing sources to target weights by drawing blocks of documents for output shards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.texts import row_key
from feedwright.plans.common import table

#: Blocks that each source is cut into.
BLOCKS = 1024

#: Times that a document may be taken.
MOST = 3


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST) -> list[float]:
    """Splits the sum of ``sizes`` by ``weights``, none over ``most`` times its own size.

    What is over goes to the others by their weights, until none is above.
    """
    target, left, rest = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, float(sum(sizes))
    while left:
        share = rest / sum(weights[i] for i in left)
        full = {i for i in left if weights[i] * share > most * sizes[i]}
        for i in full or left:
            target[i] = float(most * sizes[i]) if full else weights[i] * share
        rest -= sum(target[i] for i in full)
        left = left - full if full else set()
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deals ``quotas`` (blocks by source) out to ``shards`` rows of nearly equal sums.

    A tree halves the shards; each node draws the left half's blocks from its own
    without replacement, so every shard is a fair sample and all quotas are exact.
    """
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def _drawn(words: np.ndarray, target: float, rng: np.random.Generator) -> list[int]:
    """Blocks in the order in which they are taken, for ``target`` words in all.

    Whole passes over all blocks come first, each in an order of its own.  In the
    last pass a block that would go over the target is passed over.
    """
    total = int(words.sum())
    passes = int(target // total) if total else 0
    taken = [b for _ in range(passes) for b in rng.permutation(len(words)).tolist()]
    left = target - passes * total
    for block in rng.permutation(np.flatnonzero(words)).tolist() if passes < MOST else []:
        if words[block] <= left:
            taken.append(block)
            left -= words[block]
    return taken


def planned_mix(docs: DataFrame, size: Column, weigh: Callable[[list], list[float]], source: str = "source",
                id_column: str = "doc_id", text: str = "text", shards: int = 64, seed: int = 0) -> DataFrame:
    """``docs`` as ``row``, with its ``size``, what its source has and is to give, and the ``shards`` that take it.

    ``weigh`` gets the sources in order, null last, and returns their weights.
    ``shards`` lists an output shard for each time that a document is taken.  The
    hash of id and text deals a source's documents into blocks, so a mix is the
    same whenever it is made.  Sources are few: the driver holds ``BLOCKS``
    numbers for each, and no document.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), *row_key(id_column, text)), F.lit(BLOCKS)).cast("int")
    sized = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), block.alias("block"), size.cast("long").alias("size"))
    words: dict = {}
    for name, b, total in sized.groupBy("source", "block").agg(F.sum("size")).collect():
        words.setdefault(name, np.zeros(BLOCKS, np.int64))[b] = total
    names = sorted(words, key=lambda s: (s is None, s or ""))
    sizes = [int(words[n].sum()) for n in names]
    targets = capped_targets(sizes, weigh(names))

    rng = np.random.default_rng(seed)
    taken = [_drawn(words[n], t, rng) for n, t in zip(names, targets)]
    quotas = split_quotas(np.array([len(t) for t in taken], np.int64), shards, rng)
    draws = []
    for i, name in enumerate(names):
        to: list[list[int]] = [[] for _ in range(BLOCKS)]
        for b, shard in zip(taken[i], np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            to[b].append(shard)
        draws += [(name, b, sizes[i], targets[i], shard) for b, shard in enumerate(to)]
    plan = docs.sparkSession.createDataFrame(draws, "name string, b int, source_size long, target double, shards array<int>")
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("b"))).select(
        "row", "size", "source_size", "target", "shards")


def mixed_documents(docs: DataFrame, size: Column, weigh: Callable[[list], list[float]], source: str = "source",
                    id_column: str = "doc_id", text: str = "text", shards: int = 64, seed: int = 0) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that it is taken, shard by shard in a shuffled order."""
    plan = planned_mix(docs, size, weigh, source, id_column, text, shards, seed)
    order = F.xxhash64(F.lit(seed), F.col(f"row.`{id_column}`"), F.col(f"row.`{text}`"), "shard")
    return (plan.select("row", F.explode("shards").alias("shard")).withColumn("order", order)
            .repartition(shards, "shard").sortWithinPartitions("shard", "order").select("row.*"))


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def five_two_one(sources: list) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn, and the shards they go to.

    ``shards`` lists them comma-joined, one for each time that the document is taken.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return planned_mix(docs, word_count(), five_two_one).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
        F.array_join(F.col("shards").cast("array<string>"), ",").alias("shards"))
