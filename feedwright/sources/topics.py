"""Message topics: read them as streams or tables, and publish records to them.

A :class:`Topic` lives either on a Kafka cluster (``servers``) or in a folder of
Parquet files (``folder``).  Both carry the same record schema
(``feedwright.schemas.RECORD``), so every job runs unchanged on either.  Kafka
needs Spark's Kafka connector on the classpath; the folder transport needs only
a file system every executor can reach, which makes it the choice for replays,
tests and air-gapped sites.

In a folder, each publish adds one *segment*: a sub-folder of Parquet files.
Records written by the folder transport carry no partition or offset (null),
the publish time as ``timestamp`` and ``timestampType`` 0.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.schemas import RECORD
from feedwright.sources.files import ANY_AGE


@dataclass(frozen=True)
class Topic:
    """A named topic on Kafka (``servers``) or in a folder (``folder``).

    ``records_per_file`` caps the records in one file of a folder segment; a
    reader can then bound the records per micro-batch by a file count.
    ``pattern`` limits a folder topic to file names matching a glob, so a
    recording kept as one Parquet file beside others can be read in place.
    """

    name: str
    servers: str | None = None
    folder: str | None = None
    records_per_file: int | None = None
    pattern: str | None = None

    def __post_init__(self) -> None:
        if (self.servers is None) == (self.folder is None):
            raise ValueError("a topic needs exactly one of servers or folder")

    @property
    def on_kafka(self) -> bool:
        return self.servers is not None


def _kafka_reader(reader, topic: Topic):
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", topic.servers)
        .option("subscribe", topic.name)
    )


def _folder_reader(reader, topic: Topic):
    reader = reader.schema(RECORD).option("recursiveFileLookup", "true").format("parquet")
    if topic.pattern:
        reader = reader.option("pathGlobFilter", topic.pattern)
    return reader


def recorded_topic(spark: SparkSession, path: str, name: str) -> Topic:
    """A read-only folder topic over a recorded table of records, without copying it.

    ``path`` is the recording: a folder of Parquet files, or a single Parquet
    file (then read from its folder through a file-name pattern).
    """
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return Topic(name, folder=path)
    parent, _, file_name = path.rstrip("/").rpartition("/")
    return Topic(name, folder=parent or ".", pattern=file_name)


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_records_per_batch: int | None = None,
    start_time: dt.datetime | None = None,
) -> DataFrame:
    """The topic as an unbounded stream of records.

    ``starting_offsets`` is ``earliest`` (the whole backlog, repeatable) or
    ``latest`` (only records arriving after the query first starts).  A folder
    has no offsets, so there ``latest`` means records published at or after
    ``start_time``, the moment the query first started, which the caller keeps
    with the query's checkpoint.  ``max_records_per_batch`` bounds each
    micro-batch (Kafka's ``maxOffsetsPerTrigger``; for a folder, whole files of
    ``records_per_file`` records).  Without ``fail_on_data_loss``, offsets or
    files that are gone are passed over.
    """
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError("starting_offsets must be 'earliest' or 'latest'")
    reader = spark.readStream
    if topic.on_kafka:
        reader = (
            _kafka_reader(reader, topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
        )
        if max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_batch))
        return reader.load()

    reader = (
        _folder_reader(reader, topic)
        .option("maxFileAge", ANY_AGE)
        .option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
    )
    if max_records_per_batch:
        if not topic.records_per_file or topic.records_per_file > max_records_per_batch:
            raise ValueError(
                "a folder topic bounds micro-batches by whole files; publish it with "
                "records_per_file at most max_records_per_batch"
            )
        reader = reader.option(
            "maxFilesPerTrigger", max(1, max_records_per_batch // topic.records_per_file)
        )
    records = reader.load(topic.folder)
    if starting_offsets == "latest":
        if start_time is None:
            raise ValueError("a folder topic read from 'latest' needs the query's start_time")
        records = records.where(F.col("timestamp") >= F.lit(start_time))
    return records


def read_topic_table(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything the topic holds now, as a bounded table of records."""
    if topic.on_kafka:
        return (
            _kafka_reader(spark.read, topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return _folder_reader(spark.read, topic).load(topic.folder)


def _as_binary(c: Column | str | None) -> Column:
    if c is None:
        return F.lit(None).cast("binary")
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("binary")


def create_topic(spark: SparkSession, topic: Topic) -> Topic:
    """Make sure a folder topic exists, so a stream can start on it while empty."""
    if not topic.on_kafka and not topic.pattern:
        spark.createDataFrame([], RECORD).write.mode("overwrite").parquet(
            f"{topic.folder}/seg-empty"
        )
    return topic


def publish(
    df: DataFrame,
    topic: Topic,
    value: Column | str = "value",
    key: Column | str | None = None,
    segment: str | None = None,
) -> None:
    """Append one record per row of a bounded frame to ``topic``.

    ``key`` and ``value`` are cast to bytes; a null key publishes unkeyed
    records.  Any write error raises.  For a folder topic ``segment`` names the
    segment: publishing the same segment again replaces it, so a retried
    micro-batch is not written twice.
    """
    out = df.select(_as_binary(key).alias("key"), _as_binary(value).alias("value"))
    if topic.on_kafka:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .save()
        )
        return
    records = out.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    _write_segment(records, topic, segment)


def mirror(records: DataFrame, topic: Topic, segment: str | None = None, parts: int | None = None) -> None:
    """Copy whole records (all seven columns) into a folder topic, as a mirror does.

    Used to replay a topic dump into a topic: partition, offset and broker time
    are kept as they were.  With ``parts`` the records are dealt out evenly over so
    many folders ``part=<n>`` of the segment, each of which can be read as a topic.
    """
    if topic.on_kafka:
        raise ValueError("mirror writes folder topics; publish key and value to Kafka")
    whole = records.select(*[F.col(f.name).cast(f.dataType) for f in RECORD.fields])
    if parts:
        whole = whole.withColumn("part", F.monotonically_increasing_id() % int(parts))
    _write_segment(whole, topic, segment, ["part"] if parts else [])


def _write_segment(records: DataFrame, topic: Topic, segment: str | None, folders: Sequence[str] = ()) -> None:
    if topic.pattern:
        raise ValueError(f"topic {topic.name} is a recording read in place; it takes no writes")
    writer = records.write.mode("overwrite").partitionBy(*folders)
    if topic.records_per_file:
        writer = writer.option("maxRecordsPerFile", topic.records_per_file)
    writer.parquet(f"{topic.folder}/seg-{segment or uuid.uuid4().hex}")
