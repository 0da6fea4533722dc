"""Streaming sinks: console, topics, folders and user writers.

Every sink takes its checkpoint folder, output mode and trigger, so each query
keeps its own offsets and state and resumes where it stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedwright.sources.topics import Topic, publish


def _common(df: DataFrame, checkpoint: str, mode: str, name: str | None) -> DataStreamWriter:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer


def to_console(df: DataFrame, checkpoint: str, mode: str = "append",
               name: str | None = None, rows: int = 20) -> DataStreamWriter:
    """Print the first ``rows`` rows of each micro-batch (for people watching a job, not for reading back).

    Only these rows reach the driver, however large the micro-batch is.
    """
    def show(batch: DataFrame, number: int) -> None:
        print(f"{'-' * 43}\nBatch: {number}\n{'-' * 43}")
        # Sorting by place leaves the order as it is, but has every task read all of its rows
        # before it sends the first few; stateful queries save their state only then.
        batch.orderBy(F.monotonically_increasing_id()).show(rows, truncate=False)

    return to_batches(df, checkpoint, show, mode=mode, name=name)


def to_topic(
    df: DataFrame,
    topic: Topic,
    checkpoint: str,
    mode: str = "append",
    value: str = "value",
    key: str | None = None,
    name: str | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Publish each row of a stream as one record with ``value`` (and ``key``).

    In complete mode every micro-batch publishes the whole result again,
    changed groups or not.  On Kafka this is Spark's Kafka sink.  On a folder
    topic each micro-batch becomes one segment named after the query's
    checkpoint and batch id, so a replayed batch replaces its own segment
    instead of publishing twice.  ``on_batch`` receives each batch as well, for
    a second readable copy of what was published.  Write errors fail the query.
    """
    if topic.on_kafka and on_batch is None:
        cols = [df[value].cast("binary").alias("value")]
        if key is not None:
            cols.insert(0, df[key].cast("binary").alias("key"))
        return (
            _common(df.select(*cols), checkpoint, mode, name)
            .format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
        )
    tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def emit(batch: DataFrame, batch_id: int) -> None:
        if on_batch is None:
            publish(batch, topic, value=value, key=key, segment=f"{tag}-{batch_id:012d}")
            return
        batch.persist()
        try:
            publish(batch, topic, value=value, key=key, segment=f"{tag}-{batch_id:012d}")
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return _common(df, checkpoint, mode, name).foreachBatch(emit)


def to_folder(df: DataFrame, folder: str, checkpoint: str, fmt: str = "parquet",
              name: str | None = None, **options: str) -> DataStreamWriter:
    """Append each row once to files in ``folder`` (Spark's exactly-once file sink).

    ``fmt`` is any file format (parquet, csv, json, text); ``options`` go to
    its writer, e.g. ``header="false"`` for CSV.
    """
    writer = _common(df, checkpoint, "append", name).format(fmt).option("path", folder)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer


def to_batches(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
               mode: str = "append", name: str | None = None) -> DataStreamWriter:
    """Hand each micro-batch to ``handle(batch, batch_id)`` as a bounded frame."""
    return _common(df, checkpoint, mode, name).foreachBatch(handle)


def to_writer(df: DataFrame, writer: object, checkpoint: str, mode: str = "append",
              name: str | None = None) -> DataStreamWriter:
    """Run a user writer on the executors for every row.

    ``writer`` has ``open(partition_id, epoch_id) -> bool``, ``process(row)`` and
    ``close(error)``; open runs once per partition and micro-batch.  This is the
    row-at-a-time path: prefer :func:`to_batches` for bulk output.
    """
    return _common(df, checkpoint, mode, name).foreach(writer)
