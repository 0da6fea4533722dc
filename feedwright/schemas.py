"""Schemas of the feeds, and a schema report that reads no data.

Every schema is declared in code and applied on read; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A topic record, as a topic reader returns it.
RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A parsed sensor line: id,dateTime,Type,Message.
SENSOR_EVENT = StructType(
    [
        StructField("id", StringType()),
        StructField("dateTime", TimestampType()),
        StructField("Type", StringType()),
        StructField("Message", StringType()),
    ]
)

# The running count per event type.
COUNT = StructType([StructField("Type", StringType()), StructField("total", LongType())])

# Columns of a daily weather CSV file, all read as text and bound by position.
WEATHER_COLUMNS = ("Date", "TmaxF", "TminF", "TmeanF", "PrcpIn", "SnowIn", "CDD", "HDD", "GDD")
WEATHER = StructType([StructField(c, StringType()) for c in WEATHER_COLUMNS])

# A lines table: one row per line of a file in a landing folder.
LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

REPORT = "stream string, position int, name string, type string"


def describe_schema(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """One row per column of each named schema: (stream, position, name, type).

    Positions count from 1 in column order and types use Spark's short
    lower-case names (``bigint``, ``timestamp``...).  Only schemas are read,
    so the report costs nothing whatever the size of the feeds.
    """
    rows = [
        (stream, pos, field.name, field.dataType.simpleString())
        for stream, schema in schemas.items()
        for pos, field in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, REPORT)
