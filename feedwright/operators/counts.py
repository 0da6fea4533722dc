"""Counts per key, for batch frames and running streaming counts.

The count is a two-phase hash aggregate: each task first combines its own rows
per key, so a hot key (one device sending a third of all lines) reaches the
shuffle as one partial count per task, never as its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import format_message


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str | None = None,
    delay: str | None = None,
    name: str = "total",
) -> DataFrame:
    """Rows per distinct key tuple; null and empty keys are groups of their own.

    With ``event_time`` and ``delay`` the frame declares a watermark first.  The
    grouping has no event-time column, so in complete mode the watermark evicts
    nothing and late rows are still counted.
    """
    if event_time is not None:
        df = df.withWatermark(event_time, delay or "0 seconds")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_message(counts: DataFrame, label: str = "Type", total: str = "total") -> DataFrame:
    """Add ``value``: the published ``label:total`` text of each count row."""
    return counts.withColumn("value", format_message(label, total))


def count_with_nulls(df: DataFrame, key: str, flag_null: str, name: str) -> DataFrame:
    """Rows per ``key`` and, as ``name``, how many of them have ``flag_null`` null."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(flag_null).isNull()).alias(name),
    )
