"""Gateway log files: land them, turn each line into a sensor-topic record, count.

A gateway drops one log file per day into a folder.  The ingest stream picks
up new files, publishes each line unchanged as one unkeyed record of the
sensor topic, and remembers in its checkpoint which files it has sent, so a
restart never sends a file twice.  The running Type count then consumes that
topic like any other producer's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import parse_events
from feedwright.plans.common import table
from feedwright.plans.events import clean_fields, fault
from feedwright.plans.sensor import (
    COUNT_TOPIC,
    SENSOR_TOPIC,
    last_snapshot,
    run_count,
    type_count_writer,
)
from feedwright.session import scratch_path
from feedwright.sources import Topic, create_topic, land_lines, read_lines_stream, read_topic_table
from feedwright.streaming import run_available, to_topic
from feedwright.streaming.replay import midpoint, split_at


def ingest_writer(spark: SparkSession, landing: str, topic: Topic, checkpoint: str):
    """Stream new files in ``landing`` into ``topic``, one record per line."""
    lines = read_lines_stream(spark, landing)
    records = lines.select(F.col("value").cast("binary").alias("value"))
    return to_topic(records, topic, checkpoint, mode="append", value="value")


def _land_in_two_waves(spark: SparkSession, folder: str, work: str):
    """Yield after landing each half of the recorded files, by arrival time."""
    lines = table(spark, folder, "device_log_lines")
    first, second = split_at(lines, "arrived", midpoint(lines, "arrived"))
    for part in (first, second):
        land_lines(part, f"{work}/landing")
        yield


def device_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of dropped gateway files published as sensor-topic records: key, value."""
    work = scratch_path(spark, "device_log_ingest")
    topic = create_topic(spark, Topic(SENSOR_TOPIC, folder=f"{work}/topics/{SENSOR_TOPIC}"))
    for _ in _land_in_two_waves(spark, folder, work):
        run_available(ingest_writer(spark, f"{work}/landing", topic, f"{work}/checkpoints/ingest"))
    return read_topic_table(spark, topic).select("key", "value")


def device_log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """From dropped files through the sensor topic to published Type counts."""
    work = scratch_path(spark, "device_log_counts")
    topic = create_topic(spark, Topic(SENSOR_TOPIC, folder=f"{work}/topics/{SENSOR_TOPIC}"))
    output = create_topic(spark, Topic(COUNT_TOPIC, folder=f"{work}/topics/{COUNT_TOPIC}"))
    for _ in _land_in_two_waves(spark, folder, work):
        run_available(ingest_writer(spark, f"{work}/landing", topic, f"{work}/checkpoints/ingest"))
        run_count(spark, type_count_writer(spark, topic, output, f"{work}/checkpoints/counts",
                                           snapshots=f"{work}/snapshots"))
    return last_snapshot(spark, f"{work}/snapshots")


def lost_events(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Usable events in gateway log ``lines`` whose exact bytes no topic record has, each line once.

    A byte-order mark at the start of a file isn't part of its first line.  Lines with U+FFFD
    have lost bytes and can't be sent again.  ``file_name`` and ``line_no`` tell where a line
    arrived first; its bytes and the clean event fields follow.
    """
    marked = (F.col("line_no") == 1) & F.startswith("line", F.lit("\ufeff"))
    line = F.when(marked, F.substring("line", 2, 2**31 - 1)).otherwise(F.col("line"))
    logged = (
        lines.where(~F.contains("line", F.lit("\ufffd")))
        .select("arrived", "file_name", "line_no", line.cast("binary").alias("value"))
        .groupBy("value").agg(F.min(F.struct("arrived", "file_name", "line_no")).alias("first"))
    )
    missing = logged.join(records.select("value").distinct(), "value", "left_anti")
    events = parse_events(missing, keep=["first", "value"])
    usable = fault(F.col("value"), F.col("dateTime"), F.col("id"), F.col("Type")).isNull()
    return events.where(usable).select("first.file_name", "first.line_no", "value", *clean_fields(F.lit(True)))


def log_event_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Events that gateways logged but the sensor topic never received."""
    return lost_events(table(spark, folder, "device_log_lines"), table(spark, folder, "sensor_records"))


# DuckDB statements of what the jobs above return (views named after the recorded tables).
INGESTED_RECORDS_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(line) AS value FROM device_log_lines
"""

LINE_TYPE_COUNTS_SQL = """
SELECT "Type", total, coalesce("Type", 'null') || ':' || CAST(total AS VARCHAR) AS value
FROM (SELECT string_split(line, ',')[3] AS "Type", count(*) AS total
      FROM device_log_lines GROUP BY 1)
"""
