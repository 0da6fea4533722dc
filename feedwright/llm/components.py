"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import work_root


def _hooked(pairs: DataFrame) -> DataFrame:
    """Links every ``v`` and its ``u`` to the smallest ``v`` that ``u`` is paired with."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(least, "u")


def connected(edges: DataFrame) -> DataFrame:
    """Components of the graph of ``edges`` (columns ``u``, ``v``, both long).

    Returns ``node`` and ``root``, the smallest node of its component, for every
    node that has an edge and isn't the root itself.  An edge of a node to itself
    counts for nothing; no edges give no rows.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours over to its smallest neighbour, then its smaller ones.  The number
    of rounds grows with the logarithm of the longest path.  Only one row of
    counts per round reaches the driver; each round is checkpointed.
    """
    work_root(edges.sparkSession)
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        larger = (_hooked(both).where("v > u")
                  .select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct())
        smaller = _hooked(larger)
        edges = (smaller.select("u", F.col("least").alias("v"))
                 .union(smaller.where("v != least").select("v", "least"))
                 .distinct().checkpoint())
