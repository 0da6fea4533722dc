"""Replaying recorded feeds into topics and landing folders, in arrival order.

A recorded topic (a table of records) or a recorded folder (a table of file
lines) is fed back piece by piece: each piece is published or landed, then the
consuming job runs over what has arrived.  Pieces are calendar days or a
cut-off time, so a replay shows exactly the micro-batches and restarts a live
feed would have produced.  Staging the recording by day is one Spark job; each
piece then reads only its own day (partition pruning).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_period(ts: Column | str, period: str = "day") -> Column:
    """The first UTC day of the ``day`` or ``month`` holding a timestamp."""
    day = utc_day(ts)
    if period == "day":
        return day
    if period == "month":
        return F.trunc(day, "MM")
    raise ValueError("period must be 'day' or 'month'")


def stage_by_day(records: DataFrame, folder: str, time_col: str = "timestamp",
                 period: str = "day") -> list[dt.date]:
    """Write ``records`` to ``folder`` partitioned by UTC day (or month) of ``time_col``.

    Returns the periods that hold records, oldest first: one value per
    calendar period, so the list stays small however many records it holds.
    """
    period_col = utc_period(time_col, period)
    records.withColumn("_day", period_col).write.mode("overwrite").partitionBy("_day").parquet(folder)
    days = records.select(period_col.alias("_day")).distinct().collect()
    return sorted(r[0] for r in days if r[0] is not None)


def staged_day_folder(folder: str, day: dt.date) -> str:
    """The folder :func:`stage_by_day` wrote one day's records to."""
    return f"{folder}/_day={day.isoformat()}"


def staged_day(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """The records staged for one day, without the day column."""
    return spark.read.parquet(folder).where(F.col("_day") == F.lit(day)).drop("_day")


def replay_days(
    days: list[dt.date],
    feed: Callable[[int, dt.date], None],
    run: Callable[[int, dt.date], None],
) -> None:
    """For each day in ``days`` order: ``feed`` that day's records, then ``run``."""
    for i, day in enumerate(days):
        feed(i, day)
        run(i, day)


def split_at(df: DataFrame, time_col: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` and rows at or after it (a null time goes first)."""
    t = F.col(time_col)
    before = df.where(t.isNull() | (t < F.lit(cutoff)))
    after = df.where(t >= F.lit(cutoff))
    return before, after


def midpoint(df: DataFrame, time_col: str) -> dt.datetime:
    """The time halfway between the earliest and latest value of ``time_col``."""
    lo_hi = df.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first()
    lo, hi = lo_hi[0], lo_hi[1]
    if lo is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    mid = (lo + hi) // 2 + 1
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mid)
