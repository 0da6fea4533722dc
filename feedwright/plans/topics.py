"""Keyed topic jobs: inspection, key counts, publishing, and the schema report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import decode_text, format_key
from feedwright.operators import count_by, decode_key_value, parse_events
from feedwright.plans.common import recorded, table
from feedwright.plans.events import keep_table, newest_table
from feedwright.schemas import COUNT, RECORD, SENSOR_EVENT, WEATHER, describe_schema
from feedwright.session import scratch_path
from feedwright.sources import (
    Topic,
    create_topic,
    mirror,
    publish,
    read_back,
    read_csv_stream,
    read_topic,
    read_topic_table,
)
from feedwright.streaming import run_available, to_folder
from feedwright.streaming.replay import midpoint, split_at

ASSET_TOPIC = "assets.notes"


def keyed_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per decoded key, and how many of them are tombstones (null value)."""
    records = table(spark, folder, "keyed_records")
    return records.groupBy(decode_text("key").alias("key")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )


def inspect_topic(spark: SparkSession, source: Topic, work: str,
                  show_schema: bool = True) -> DataFrame:
    """Stream a topic's keys and values as text into ``<work>/inspected``; read it back.

    The raw record schema is printed before the query starts.  Missing offsets
    fail the query rather than being skipped.
    """
    records = read_topic(spark, source, fail_on_data_loss=True)
    if show_schema:
        records.printSchema()
    run_available(to_folder(decode_key_value(records), f"{work}/inspected",
                            f"{work}/checkpoints/inspect"))
    return read_back(spark, f"{work}/inspected", "key string, value string")


def topic_inspection(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset-topic record's key and value as text, streamed from the earliest."""
    work = scratch_path(spark, "topic_inspection")
    source = recorded(spark, folder, "keyed_records", ASSET_TOPIC)
    return inspect_topic(spark, source, work)


def keyed_batch_publish(spark: SparkSession, folder: str, target: str = "assets.copy") -> DataFrame:
    """Publish every keyed record to a new topic in one batch; read the topic back."""
    work = scratch_path(spark, "keyed_batch_publish")
    topic = Topic(target, folder=f"{work}/topics/{target}")
    publish(table(spark, folder, "keyed_records"), topic, key="key", value="value")
    return read_topic_table(spark, topic).select("key", "value", "topic")


def numbered_record_publish(spark: SparkSession, folder: str, prefix: str = "title ",
                            text: str = "data from topic", target: str = "titles") -> DataFrame:
    """One record per keyed record: key ``prefix`` + its offset, value ``text``."""
    work = scratch_path(spark, "numbered_record_publish")
    topic = Topic(target, folder=f"{work}/topics/{target}")
    rows = table(spark, folder, "keyed_records").select(
        format_key(prefix, "offset").alias("key"), F.lit(text).alias("value"))
    publish(rows, topic, key="key", value="value")
    return read_topic_table(spark, topic).select(
        decode_text("key").alias("key"), decode_text("value").alias("value"))


def latest_notes(records: DataFrame) -> DataFrame:
    """The latest record of every key (null keys left out): key, value, updated.

    A null value stands for a deleted key; it is kept, so that an older record that
    comes late doesn't bring the key back.
    """
    latest = F.max_by(F.struct("value", "timestamp"),
                      F.struct("timestamp", "topic", "partition", "offset"))
    return (records.where(F.col("key").isNotNull()).groupBy("key").agg(latest.alias("latest"))
            .select("key", "latest.value", F.col("latest.timestamp").alias("updated")))


def follow_notes(spark: SparkSession, source: Topic, work: str) -> DataFrame:
    """The notes that hold after the records that came into ``source`` since the last run."""
    keep_table(spark, latest_notes(read_topic(spark, source)), work)
    notes = newest_table(spark, f"{work}/table", "key binary, value binary, updated timestamp")
    return notes.where(F.col("value").isNotNull())


def asset_latest_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's latest note, kept up to date from the keyed topic across a stop."""
    work = scratch_path(spark, "asset_latest_notes")
    records = table(spark, folder, "keyed_records")
    source = create_topic(spark, Topic(ASSET_TOPIC, folder=f"{work}/topics/{ASSET_TOPIC}"))
    for part in split_at(records, "timestamp", midpoint(records, "timestamp")):
        mirror(part, source)
        notes = follow_notes(spark, source, work)
    return notes


def offset_gaps(records: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """Runs of offsets that a topic partition lacks between its lowest and highest.

    Offsets are compared within stretches of ``stretch`` offsets, and the ends of
    neighbouring stretches with each other, so one long partition makes many tasks.
    """
    place = ["topic", "partition"]
    offsets = records.select(*place, F.floor(F.col("offset") / stretch).alias("stretch"), "offset")
    within = offsets.select(
        *place, "offset",
        F.lag("offset").over(Window.partitionBy(*place, "stretch").orderBy("offset")).alias("last"))
    ends = offsets.groupBy(*place, "stretch").agg(
        F.min("offset").alias("offset"), F.max("offset").alias("highest"))
    between = ends.select(
        *place, "offset",
        F.lag("highest").over(Window.partitionBy(*place).orderBy("stretch")).alias("last"))
    return within.unionByName(between).where(F.col("offset") - F.col("last") > 1).select(
        *place,
        (F.col("last") + 1).alias("first_missing"),
        (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("last") - 1).alias("missing"))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offsets of the sensor and asset topics, one row per gap."""
    place = ["topic", "partition", "offset"]
    return offset_gaps(table(spark, folder, "sensor_records").select(*place).unionByName(
        table(spark, folder, "keyed_records").select(*place)))


def describe_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of the record, event, count and weather streams.

    The schemas come from the streaming plans themselves (the topic stream
    over the recorded records, its parse and count, and a weather CSV stream
    over the folder), which are defined but never started, so nothing is read.
    """
    records = read_topic(spark, recorded(spark, folder, "sensor_records", "sensors.raw"))
    events = parse_events(records)
    counts = count_by(events, ["Type"], event_time="dateTime", delay="10 minutes")
    weather = read_csv_stream(spark, folder)
    schemas = {
        "record": records.schema,
        "sensor_event": events.schema,
        "count": counts.schema,
        "weather": weather.schema,
    }
    for name, declared in (("record", RECORD), ("sensor_event", SENSOR_EVENT),
                           ("count", COUNT), ("weather", WEATHER)):
        got = [(f.name, f.dataType) for f in schemas[name].fields]
        want = [(f.name, f.dataType) for f in declared.fields]
        if got != want:
            raise RuntimeError(f"stream {name} has schema {got}, expected {want}")
    return describe_schema(spark, schemas)


# DuckDB statements of what the jobs above return (views named after the recorded tables).
PUBLISHED_COPY_SQL = """
SELECT key, value, 'assets.copy' AS topic FROM keyed_records
"""

NUMBERED_RECORDS_SQL = """
SELECT 'title ' || CAST("offset" AS VARCHAR) AS key, 'data from topic' AS value
FROM keyed_records
"""

LATEST_NOTES_SQL = """
SELECT key, value, timestamp AS updated FROM (
  SELECT *, row_number() OVER (
    PARTITION BY key ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) AS nth
  FROM keyed_records WHERE key IS NOT NULL)
WHERE nth = 1 AND value IS NOT NULL
"""

OFFSET_GAPS_SQL = """
SELECT topic, partition, last + 1 AS first_missing, "offset" - 1 AS last_missing,
  "offset" - last - 1 AS missing
FROM (
  SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS last
  FROM (SELECT topic, partition, "offset" FROM sensor_records
        UNION SELECT topic, partition, "offset" FROM keyed_records))
WHERE "offset" - last > 1
"""

SCHEMA_REPORT_SQL = """
SELECT * FROM (VALUES
  ('record', 1, 'key', 'binary'), ('record', 2, 'value', 'binary'),
  ('record', 3, 'topic', 'string'), ('record', 4, 'partition', 'int'),
  ('record', 5, 'offset', 'bigint'), ('record', 6, 'timestamp', 'timestamp'),
  ('record', 7, 'timestampType', 'int'),
  ('sensor_event', 1, 'id', 'string'), ('sensor_event', 2, 'dateTime', 'timestamp'),
  ('sensor_event', 3, 'Type', 'string'), ('sensor_event', 4, 'Message', 'string'),
  ('count', 1, 'Type', 'string'), ('count', 2, 'total', 'bigint'),
  ('weather', 1, 'Date', 'string'), ('weather', 2, 'TmaxF', 'string'),
  ('weather', 3, 'TminF', 'string'), ('weather', 4, 'TmeanF', 'string'),
  ('weather', 5, 'PrcpIn', 'string'), ('weather', 6, 'SnowIn', 'string'),
  ('weather', 7, 'CDD', 'string'), ('weather', 8, 'HDD', 'string'),
  ('weather', 9, 'GDD', 'string')
) AS t(stream, position, name, type)
"""
