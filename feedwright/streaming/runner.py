"""Running streaming queries: bounded catch-up runs and groups of queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State in RocksDB on executor disk, of which each micro-batch saves its changes only.
_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside and are put back afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def state_partitions(spark: SparkSession, partitions: int) -> AbstractContextManager[None]:
    """Queries started inside keep their state in ``partitions`` partitions, off the heap.

    A stateful query takes its partition count and the kind of its state store from
    the session when it first starts, and keeps them in its checkpoint for good.
    State sized by groups (one row per event type) needs few partitions however much
    data flows through; the session's count, sized for batch shuffles, would make
    every micro-batch run and save that many state tasks.
    """
    return settings(spark, {"spark.sql.shuffle.partitions": str(int(partitions)), **_ROCKSDB})


def start(writer: DataStreamWriter, spark: SparkSession | None = None,
          partitions: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start a query, with ``partitions`` state partitions when given."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    if partitions is None:
        return writer.start()
    if spark is None:
        raise ValueError("state partitions need the session")
    with state_partitions(spark, partitions):
        return writer.start()


def shared_lookups(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams of files that run inside look up their files in a few tasks for each core.

    Before it reads a micro-batch, such a stream looks up its files in a job of its own,
    by default with a task, and so a report to the driver, for nearly every file.  The
    report leaves out which machines hold a file, as no task is placed by that.
    """
    tasks = spark.sparkContext.defaultParallelism * 4
    return settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks),
                            "spark.sql.sources.ignoreDataLocality": "true"})


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Start a query that reads all data available now, then stops.

    Offsets and state are committed to the checkpoint as usual, so the next
    run on the same checkpoint continues where this one ended.  A failure of
    the query raises here.
    """
    with shared_lookups(spark or SparkSession.active()):
        query = start(writer, spark, partitions, available_now=True)
        query.awaitTermination()
    return query


def await_all(queries: Iterable[StreamingQuery], poll_s: float = 0.2) -> None:
    """Block until every query stops; raise as soon as any of them fails.

    Queries that run together over one stream are watched as a group, so a
    failed query is never hidden behind one that is still running: the others
    are stopped and the failure is raised.
    """
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                done = q.awaitTermination(poll_s)
            except Exception:
                for other in pending:
                    if other is not q and other.isActive:
                        other.stop()
                raise
            if done:
                pending.remove(q)


def full_progress(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run inside keep the progress report of every micro-batch, not of the last 100."""
    return settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)})


def batch_sizes(query: StreamingQuery) -> list[int]:
    """Input rows of each micro-batch in the query's progress log; see :func:`full_progress`."""
    return [int(p["numInputRows"]) for p in query.recentProgress]


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB on executor disk instead of the JVM heap.

    For counts with many groups (a long tail of junk types, or per-device
    keys).  Set it before a query first starts: the checkpoint records the
    provider, and a restarted query keeps the one it began with.
    """
    for name, value in _ROCKSDB.items():
        spark.conf.set(name, value)
