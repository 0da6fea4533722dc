"""feedwright: event-stream jobs on Spark.

Reads message topics, CSV folders and text files; parses delimited sensor lines
into typed events; keeps restartable running counts; publishes results to topics,
folders or the console; and trains, ranks, saves and applies MLlib models on the
weather feed.  Every job is a DataFrame plan, so the same code runs on a laptop
and on a cluster.
"""

from feedwright import schemas
from feedwright.session import scratch_path, work_root

__all__ = ["schemas", "scratch_path", "work_root"]
