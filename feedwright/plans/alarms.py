"""Tickets for the crew from the stream of alarm events.

The first alarm of a device and Type opens a ticket, and alarms within the ticket's
length belong to it without extending it.  The stream keeps how many alarms came at
each moment, so its state is spread over all tasks however many alarms one device
sends.  A late alarm may shift all later tickets, so these are told from the counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans.events import EVENTS, HOUR_US, taken_in
from feedwright.session import scratch_path
from feedwright.sources import folder_names, read_back
from feedwright.sources.files import ANY_AGE
from feedwright.streaming import run_available, to_batches

ALARMS = "id string, Type string, dateTime timestamp, alarms bigint"
TICKETS = "id string, Type string, opened timestamp, latest timestamp, alarms bigint"

#: Ticket lengths in a span; the alarms of a device and Type are worked on span by span.
SPAN = 32

#: Stands for the opening before the first one.
_NEVER = -(1 << 62)


def _last_openings(length: int) -> Callable:
    """For each moment ``upto`` which a span's first ticket could open, the ``last`` opening in the span."""
    @F.pandas_udf("upto array<bigint>, last array<bigint>")
    def told(spans: pd.Series, alarms: pd.Series) -> pd.DataFrame:
        rows = []
        for span, times in zip(spans, alarms):
            following = np.searchsorted(times, times + length)
            last = np.where(following < len(times), following, np.arange(len(times)))
            for _ in range(SPAN.bit_length()):  # each time twice as many tickets ahead
                last = last[last]
            entries = np.searchsorted(times, span + length) + 1  # later alarms can't be the first to open one
            last, upto = times[last[:entries]], times[:entries]
            ends = np.append(last[1:] != last[:-1], True)
            rows.append((upto[ends], last[ends]))
        return pd.DataFrame(rows, columns=["upto", "last"])
    return told


def _openings_before(length: int) -> Callable:
    """The latest opening before each span, given the ``upto`` and ``last`` of all spans in order."""
    @F.pandas_udf("array<bigint>")
    def told(uptos: pd.Series, lasts: pd.Series) -> pd.Series:
        rows = []
        for spans in zip(uptos, lasts):
            before = [_NEVER]
            for upto, last in zip(*spans):
                at = np.searchsorted(upto, before[-1] + length)
                before.append(last[at] if at < len(last) else before[-1])
            rows.append(before[:-1])
        return pd.Series(rows)
    return told


def _pieces(length: int) -> Callable:
    """The tickets that a span's alarms belong to, with the latest and the number of those alarms."""
    @F.pandas_udf("opened array<bigint>, latest array<bigint>, alarms array<bigint>")
    def told(befores: pd.Series, alarms: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        rows = []
        for before, times, number in zip(befores, alarms, numbers):
            opened = [before]
            while (i := np.searchsorted(times, opened[-1] + length)) < len(times):
                opened.append(times[i])
            ticket = np.searchsorted(opened, times, "right") - 1
            first = np.flatnonzero(np.diff(ticket, prepend=-1))
            rows.append((np.array(opened)[ticket[first]], np.append(times[first[1:] - 1], times[-1]), np.add.reduceat(number, first)))
        return pd.DataFrame(rows, columns=["opened", "latest", "alarms"])
    return told


def alarm_tickets(alarms: DataFrame, hours: int = 24) -> DataFrame:
    """Tickets of at most ``hours`` from ``alarms``: one row per ``id``, ``Type`` and ``dateTime`` with their number.

    Each ticket depends on the one before, through all of a device's history.  So that
    one task needn't hold it, every span first tells which opening would be its last,
    for each moment at which its first ticket could open; these few values are chained,
    and then every span's tickets are known from the opening before it.
    """
    length = hours * HOUR_US
    device = ["id", "Type"]
    at = F.unix_micros("dateTime")
    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    spans = (alarms.select(*device, (at - F.pmod(at, F.lit(SPAN * length))).alias("span"), at.alias("at"), "alarms")
             .groupBy(*device, "span").agg(in_order("at", "alarms").alias("found")))
    before = (spans.select(*device, "span", _last_openings(length)("span", "found.at").alias("told"))
              .select(*device, "span", "told.*").groupBy(*device).agg(in_order("span", "upto", "last").alias("all"))
              .select(*device, F.inline(F.arrays_zip(
                  F.col("all.span").alias("span"), _openings_before(length)("all.upto", "all.last").alias("before")))))
    found = (spans.join(before, [*device, "span"])
             .select(*device, _pieces(length)("before", "found.at", "found.alarms").alias("told"))
             .select(*device, F.inline(F.arrays_zip("told.opened", "told.latest", "told.alarms"))))
    return found.groupBy(*device, "opened").agg(F.max("latest").alias("latest"), F.sum("alarms").alias("alarms")).select(
        *device, *(F.timestamp_micros(c).alias(c) for c in ("opened", "latest")), "alarms")


def follow_alarms(spark: SparkSession, intake: str, work: str, message: str = "Alert", hours: int = 24) -> DataFrame:
    """Tickets after the events that came into the event table since the last run.

    Alarms are the events whose Message is ``message``.  Their counts are in
    ``<work>/checkpoint``.  Each micro-batch writes those that it changed to
    ``<work>/counts``; one that is retried replaces its own.
    """
    events = spark.readStream.schema(EVENTS).option("maxFileAge", ANY_AGE).parquet(f"{intake}/part=events")
    counts = (events.where(F.col("Message") == message).groupBy("id", "Type", "dateTime")
              .agg(F.count(F.lit(1)).alias("alarms")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/counts/batch={number}")

    run_available(to_batches(counts, f"{work}/checkpoint", write, mode="update"), spark,
                  int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A count only grows, so the largest is the latest.
    latest = read_back(spark, f"{work}/counts", ALARMS).groupBy("id", "Type", "dateTime").agg(F.max("alarms").alias("alarms"))
    return alarm_tickets(latest, hours)


def device_alarm_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Alarm tickets, at most one per device and Type in 24 hours."""
    intake = taken_in(spark, folder, "device_alarm_tickets")
    if "part=events" not in folder_names(spark, intake):
        return spark.createDataFrame([], TICKETS)
    return follow_alarms(spark, intake, scratch_path(spark, "device_alarm_tickets"))


# DuckDB statement of the tickets, given the event table as ``events``.
ALARM_TICKETS_SQL = """
WITH RECURSIVE alarms AS (
  SELECT id, "Type", dateTime FROM events WHERE Message = 'Alert'
), tickets AS (
  SELECT id, "Type", min(dateTime) AS opened FROM alarms GROUP BY ALL
  UNION ALL
  SELECT t.id, t."Type", min(a.dateTime) FROM tickets t
  JOIN alarms a ON a.id = t.id AND a."Type" = t."Type" AND a.dateTime >= t.opened + INTERVAL 24 HOURS
  GROUP BY t.id, t."Type"
)
SELECT a.id, a."Type", t.opened, max(a.dateTime) AS latest, count(*) AS alarms
FROM alarms a ASOF JOIN tickets t ON a.id = t.id AND a."Type" = t."Type" AND a.dateTime >= t.opened
GROUP BY ALL
"""
