"""Streaming sinks, runners and replays of recorded feeds."""

from feedwright.streaming.runner import (
    await_all,
    batch_sizes,
    full_progress,
    run_available,
    shared_lookups,
    start,
    state_partitions,
    use_rocksdb_state,
)
from feedwright.streaming.sinks import (
    to_batches,
    to_console,
    to_folder,
    to_topic,
    to_writer,
)
from feedwright.streaming.writers import TopicRowWriter

__all__ = [
    "TopicRowWriter",
    "await_all",
    "batch_sizes",
    "full_progress",
    "run_available",
    "shared_lookups",
    "start",
    "state_partitions",
    "to_batches",
    "to_console",
    "to_folder",
    "to_topic",
    "to_writer",
    "use_rocksdb_state",
]
