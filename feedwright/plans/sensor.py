"""Sensor feed jobs: parsing, per-key counts, and the running Type count.

Batch jobs read the recorded ``sensor_records`` topic as a table.  The running
count is a Structured Streaming query: topic records are parsed, counted per
Type under a 10-minute event-time delay, and every micro-batch publishes the
complete table of counts as ``Type:total`` records to an output topic.  The
grouping has no event-time column, so the delay evicts nothing and late rows
are still counted; the state holds one row per Type.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwright.functions import (
    decode_text,
    format_key,
    lenient_timestamp,
    split_fields,
    token_at,
)
from feedwright.operators import (
    count_by,
    count_with_nulls,
    decode_key_value,
    decode_value,
    parse_events,
    with_message,
)
from feedwright.plans.common import table
from feedwright.sources import Topic, create_topic, folder_names, mirror, read_back, read_topic
from feedwright.streaming import (
    TopicRowWriter,
    run_available,
    start,
    to_batches,
    to_topic,
    to_writer,
)

SENSOR_TOPIC = "sensors.raw"
COUNT_TOPIC = "sensors.counts"
DELAY = "10 minutes"
# The running count keeps one state row per Type, and only partial counts reach
# its shuffle, so a few state partitions do for thousands of Types.  For far
# more, give a larger number on the first run: a checkpoint keeps its number.
COUNT_STATE_PARTITIONS = 2
# A kept snapshot row: the count table of one micro-batch.
SNAPSHOT = "Type string, total bigint, value string, batch_id int"


def sensor_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded sensor record parsed: partition, offset and the four event fields."""
    return parse_events(table(spark, folder, "sensor_records"), keep=("partition", "offset"))


def sensor_events_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One parsed event per record, malformed lines kept as nulls."""
    return sensor_events(spark, folder)


def sensor_type_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Records per parsed Type, over the whole recording in one batch."""
    return count_by(sensor_events(spark, folder), ["Type"])


def sensor_type_time_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Records per Type, and how many of them have no readable event time."""
    return count_with_nulls(sensor_events(spark, folder), "Type", "dateTime", "bad_times")


def sensor_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per device id (the first field of a line)."""
    return count_by(sensor_events(spark, folder), ["id"])


def sensor_type_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (Type, Message) pair."""
    return count_by(sensor_events(spark, folder), ["Type", "Message"])


def sensor_device_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (device id, Type) pair; partial counts absorb the hot device."""
    return count_by(sensor_events(spark, folder), ["id", "Type"])


# ---------------------------------------------------------------- streaming


def type_counts_stream(records: DataFrame, delay: str = DELAY) -> DataFrame:
    """The running count per Type of a stream of topic records, with ``value`` text."""
    return event_type_counts(parse_events(records), delay)


def event_type_counts(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """The running count per Type of a stream of parsed events, with ``value`` text."""
    return with_message(count_by(events, ["Type"], event_time="dateTime", delay=delay))


def type_count_writer(
    spark: SparkSession,
    source: Topic,
    output: Topic | None,
    checkpoint: str,
    snapshots: str | None = None,
    batch_label: Callable[[int], int] | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_records_per_batch: int | None = None,
    start_time: dt.datetime | None = None,
    delay: str = DELAY,
    per_row: bool = False,
) -> DataStreamWriter:
    """The running Type count from ``source`` to ``output``, ready to start.

    Reads ``source`` from ``starting_offsets`` (tolerating lost offsets unless
    ``fail_on_data_loss``), parses every record and counts per Type under the
    event-time ``delay``; see :func:`count_sink` for the outputs.
    """
    records = read_topic(
        spark,
        source,
        starting_offsets=starting_offsets,
        fail_on_data_loss=fail_on_data_loss,
        max_records_per_batch=max_records_per_batch,
        start_time=start_time,
    )
    return count_sink(type_counts_stream(records, delay), output, checkpoint,
                      snapshots=snapshots, batch_label=batch_label, per_row=per_row)


def count_sink(
    counts: DataFrame,
    output: Topic | None,
    checkpoint: str,
    snapshots: str | None = None,
    batch_label: Callable[[int], int] | None = None,
    per_row: bool = False,
) -> DataStreamWriter:
    """Where a running count goes, in complete mode, ready to start.

    Each micro-batch publishes the complete count table to ``output`` as
    unkeyed ``Type:total`` records (``output=None`` keeps snapshots only).
    With ``snapshots``, the same table is also kept as Parquet under
    ``<snapshots>/batch_id=<n>``, where ``n`` is the batch id or
    ``batch_label(batch id)``; a retried batch overwrites its own snapshot.
    Offsets and counts live in ``checkpoint``.  With ``per_row`` (folder
    topics only) the records are published by a row writer running on the
    executors instead, and no snapshots are kept.
    """
    if per_row:
        if output is None or output.on_kafka:
            raise ValueError("the row writer publishes to folder topics only")
        tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]
        writer = TopicRowWriter(output.folder, output.name, value="value", tag=tag)
        return to_writer(counts, writer, checkpoint, mode="complete")

    keep = None
    if snapshots is not None:
        def keep(batch: DataFrame, batch_id: int) -> None:
            label = batch_label(batch_id) if batch_label else batch_id
            batch.select("Type", "total", "value").write.mode("overwrite").parquet(
                f"{snapshots}/batch_id={label}"
            )

    if output is None:
        if keep is None:
            raise ValueError("a count with no output topic needs a snapshots folder")
        return to_batches(counts, checkpoint, keep, mode="complete")
    return to_topic(counts, output, checkpoint, mode="complete", value="value",
                    name=None, on_batch=keep)


def run_count(spark: SparkSession, writer: DataStreamWriter,
              state_partitions: int = COUNT_STATE_PARTITIONS) -> StreamingQuery:
    """Run a count query over everything available now, with its state partitions."""
    return run_available(writer, spark, state_partitions)


def start_count(spark: SparkSession, writer: DataStreamWriter,
                available_now: bool = False,
                state_partitions: int = COUNT_STATE_PARTITIONS) -> StreamingQuery:
    """Start a count query with its state partitions."""
    return start(writer, spark, state_partitions, available_now=available_now)


def last_snapshot(spark: SparkSession, snapshots: str) -> DataFrame:
    """The count table of the latest micro-batch kept under ``snapshots``.

    The latest batch is found from the folder names, so only its own snapshot
    is read, however many batches came before.
    """
    labels = [int(n.split("=", 1)[1]) for n in folder_names(spark, snapshots)
              if n.startswith("batch_id=")]
    table_schema = SNAPSHOT.rsplit(",", 1)[0]
    if not labels:
        return spark.createDataFrame([], table_schema)
    return read_back(spark, f"{snapshots}/batch_id={max(labels)}", table_schema)


def mirror_recording(spark: SparkSession, records: DataFrame, folder: str,
                     name: str = SENSOR_TOPIC, records_per_file: int | None = None) -> Topic:
    """A folder topic holding a recorded topic's records as they were."""
    topic = Topic(name, folder=folder, records_per_file=records_per_file)
    mirror(records, topic, segment="recorded")
    return topic


def run_type_counts(spark: SparkSession, source: Topic, work: str, **options) -> DataFrame:
    """Run the count over everything ``source`` holds now; return the final table."""
    output = create_topic(spark, Topic(COUNT_TOPIC, folder=f"{work}/topics/{COUNT_TOPIC}"))
    run_count(
        spark,
        type_count_writer(spark, source, output, f"{work}/checkpoints/counts",
                          snapshots=f"{work}/snapshots", **options)
    )
    return last_snapshot(spark, f"{work}/snapshots")


# ------------------------------------------------- single-operator jobs


def decoded_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor record's payload as text (bytes read as UTF-8, unvalidated)."""
    return decode_value(table(spark, folder, "sensor_records"))


def decoded_keys_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset record's key and value as text, in one batch."""
    return decode_key_value(table(spark, folder, "keyed_records"))


def payload_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every comma-separated field of every sensor payload, by position from 0.

    A null payload has no fields; an empty one has one empty field.
    """
    records = table(spark, folder, "sensor_records")
    return records.select(
        "partition", "offset",
        F.posexplode(split_fields(decode_text("value"))).alias("position", "token"))


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The first four fields of each payload by index, null past the end."""
    records = table(spark, folder, "sensor_records")
    tokens = split_fields(decode_text("value"))
    return records.select("partition", "offset", tokens.alias("_t")).select(
        "partition", "offset", *[token_at("_t", i).alias(f"field{i}") for i in range(4)])


def event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload's second field and the UTC timestamp read from it (or null)."""
    records = table(spark, folder, "sensor_records")
    text = token_at(split_fields(decode_text("value")), 1)
    return records.select("partition", "offset", text.alias("text"),
                          lenient_timestamp(text).alias("dateTime"))


def count_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``Type:total`` message of every Type over the whole recording."""
    return with_message(count_by(sensor_events(spark, folder), ["Type"])).select("value")


def numbered_keys(spark: SparkSession, folder: str, prefix: str = "title ",
                  text: str = "data from topic") -> DataFrame:
    """A record key per asset record, ``prefix`` + offset, beside a constant value."""
    return table(spark, folder, "keyed_records").select(
        format_key(prefix, "offset").alias("key"), F.lit(text).alias("value"))


# ------------------------------------------------------- DuckDB statements
# DuckDB statements over the recorded tables (views named after them) that
# state what the jobs above return.  Payload bytes are decoded with
# replacement, which leaves ids and types unchanged.

SENSOR_FIELDS_SQL = """
SELECT string_split(decode(value, 'replace'), ',') AS f, "timestamp"
FROM sensor_records
"""

EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
     THEN try_cast(replace(f[2], 'T', ' ') AS TIMESTAMP) END
"""

TYPE_COUNTS_SQL = f"""
SELECT f[3] AS "Type", count(*) AS total
FROM ({SENSOR_FIELDS_SQL}) GROUP BY 1
"""

TYPE_COUNT_MESSAGES_SQL = f"""
SELECT "Type", total, coalesce("Type", 'null') || ':' || CAST(total AS VARCHAR) AS value
FROM ({TYPE_COUNTS_SQL})
"""

TYPE_TIME_QUALITY_SQL = f"""
SELECT f[3] AS "Type", count(*) AS total,
       count(*) FILTER (WHERE ({EVENT_TIME_SQL}) IS NULL) AS bad_times
FROM ({SENSOR_FIELDS_SQL}) GROUP BY 1
"""

DEVICE_COUNTS_SQL = f"""
SELECT f[1] AS id, count(*) AS total FROM ({SENSOR_FIELDS_SQL}) GROUP BY 1
"""

DEVICE_TYPE_COUNTS_SQL = f"""
SELECT f[1] AS id, f[3] AS "Type", count(*) AS total FROM ({SENSOR_FIELDS_SQL}) GROUP BY 1, 2
"""

COUNTS_FROM_APRIL_SQL = f"""
SELECT "Type", total, coalesce("Type", 'null') || ':' || CAST(total AS VARCHAR) AS value
FROM (SELECT f[3] AS "Type", count(*) AS total FROM ({SENSOR_FIELDS_SQL})
      WHERE "timestamp" >= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY 1)
"""

DAILY_SNAPSHOTS_SQL = f"""
WITH p AS (SELECT f[3] AS t, CAST(timezone('UTC', "timestamp") AS DATE) AS d
           FROM ({SENSOR_FIELDS_SQL})),
     days AS (SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS BIGINT) AS batch_id
              FROM (SELECT DISTINCT d FROM p)),
     per AS (SELECT t, d, count(*) AS n FROM p GROUP BY t, d)
SELECT days.batch_id, per.t AS "Type", CAST(sum(per.n) AS BIGINT) AS total
FROM days JOIN per ON per.d <= days.d
GROUP BY days.batch_id, per.t
"""

PUBLISHED_SNAPSHOTS_SQL = f"""
SELECT CAST(NULL AS BLOB) AS key,
       coalesce("Type", 'null') || ':' || CAST(total AS VARCHAR) AS value
FROM ({DAILY_SNAPSHOTS_SQL})
"""

MONTHLY_SNAPSHOTS_SQL = f"""
WITH p AS (SELECT f[3] AS t, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS d
           FROM ({SENSOR_FIELDS_SQL})),
     months AS (SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS BIGINT) AS batch_id
                FROM (SELECT DISTINCT d FROM p)),
     per AS (SELECT t, d, count(*) AS n FROM p GROUP BY t, d)
SELECT months.batch_id, per.t AS "Type", CAST(sum(per.n) AS BIGINT) AS total
FROM months JOIN per ON per.d <= months.d
GROUP BY months.batch_id, per.t
"""

COUNT_MESSAGES_SQL = f"""
SELECT value FROM ({TYPE_COUNT_MESSAGES_SQL})
"""

PUBLISHED_COUNTS_SQL = f"""
SELECT CAST(NULL AS BLOB) AS key, value FROM ({TYPE_COUNT_MESSAGES_SQL})
"""

MISROUTED_COUNTS_SQL = """
SELECT "Type", total, coalesce("Type", 'null') || ':' || CAST(total AS VARCHAR) AS value
FROM (SELECT string_split(decode(value, 'replace'), ',')[3] AS "Type", count(*) AS total
      FROM keyed_records GROUP BY 1)
"""
