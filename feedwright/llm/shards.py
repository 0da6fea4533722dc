"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.plans.common import table
from feedwright.session import work_root


def balanced_shards(rows: DataFrame, size: Column, order: list[str | Column], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Rows are put in ``order`` over the whole table and cut where running sizes
    reach equal targets, so shards are contiguous and differ by about one row's
    size.  ``size`` is positive.  Rows that are equal in ``order`` are told apart
    by their place in the input.  A shard stays empty where one row spans it.

    Each task sums its own range of rows; the running sum over these totals gives
    every task where it starts.  The ranges are checkpointed, so that totals and
    rows agree if a task is run again.  Rows are shuffled with all their columns:
    give the ones that are needed.
    """
    work_root(rows.sparkSession)
    keys = [*order, F.col("__tie")]
    ranged = (rows.withColumns({"__size": size.cast("long"), "__tie": F.monotonically_increasing_id()})
              .repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumns({"__part": F.spark_partition_id(), "__nth": F.monotonically_increasing_id()}).checkpoint())
    parts = ranged.groupBy("__part").agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__part", F.sum("bytes").over(before).alias("__bytes"), F.sum("rows").over(before).alias("__rows"))
    total = parts.agg(F.sum("bytes").alias("__total"))
    inside = Window.partitionBy("__part").orderBy("__nth")
    upto = F.coalesce("__bytes", F.lit(0)) + F.sum("__size").over(inside) - F.col("__size")
    nth = F.coalesce("__rows", F.lit(0)) + F.row_number().over(inside) - 1
    placed = (ranged.join(F.broadcast(starts), "__part").join(F.broadcast(total))
              .withColumns({"shard": F.floor(upto.cast("decimal(38,0)") * shards / F.col("__total")).cast("int"), "__row": nth}))
    firsts = placed.groupBy("shard").agg(F.min("__row").alias("__first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *(f"`{c}`" for c in rows.columns if c not in ("shard", "slot")), "shard", (F.col("__row") - F.col("__first")).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 24 of nearly equal size, in order of ``doc_id``.

    A document's size is its text in UTF-8 and 8 bytes for its length.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = balanced_shards(rows, F.col("size"), ["doc_id", "text_crc32", "size"], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
