"""Helpers shared by the jobs: reading recorded tables and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.sources import Topic, recorded_topic


def table_path(folder: str, name: str) -> str:
    """Where the recorded table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` kept in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def recorded(spark: SparkSession, folder: str, name: str, topic: str) -> Topic:
    """The recorded table ``name`` as a folder topic called ``topic``, read in place."""
    return recorded_topic(spark, table_path(folder, name), topic)
