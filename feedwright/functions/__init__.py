"""Column expressions for records and sensor lines; all run inside the JVM."""

from feedwright.functions.records import (
    decode_text,
    format_key,
    format_message,
    lenient_timestamp,
    split_fields,
    token_at,
)

__all__ = [
    "decode_text",
    "format_key",
    "format_message",
    "lenient_timestamp",
    "split_fields",
    "token_at",
]
