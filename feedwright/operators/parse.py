"""Lenient parse of comma-separated sensor lines into typed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions import decode_text, lenient_timestamp, split_fields, token_at

EVENT_COLUMNS = ("id", "dateTime", "Type", "Message")


def decode_value(records: DataFrame, column: str = "value") -> DataFrame:
    """Keep only the payload, decoded from bytes to text."""
    return records.select(decode_text(column).alias(column))


def decode_key_value(records: DataFrame) -> DataFrame:
    """Key and value of each record as text; null stays null, empty stays empty."""
    return records.select(decode_text("key").alias("key"), decode_text("value").alias("value"))


def parse_events(
    records: DataFrame,
    column: str = "value",
    keep: Sequence[str] = (),
    sep: str = ",",
) -> DataFrame:
    """One event row per input row: ``id, dateTime, Type, Message``.

    ``column`` holds a line as bytes or text.  Fields 1, 3 and 4 are id, Type
    and Message; field 2 is the event time (see ``lenient_timestamp``).  Extra
    fields are dropped and missing ones are null, so malformed lines survive as
    nulls instead of failing the job.  ``keep`` names input columns copied in
    front of the event columns.  Works on batch and streaming frames alike.
    """
    tokens = split_fields(decode_text(column), sep)
    keep = list(keep)
    return records.select(*keep, tokens.alias("_tokens")).select(
        *keep,
        token_at("_tokens", 0).alias("id"),
        lenient_timestamp(token_at("_tokens", 1)).alias("dateTime"),
        token_at("_tokens", 2).alias("Type"),
        token_at("_tokens", 3).alias("Message"),
    )
