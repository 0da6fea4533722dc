"""DataFrame-to-DataFrame operators; each works on batch and streaming input
(the model search, which fits models, takes bounded frames)."""

from feedwright.operators.counts import count_by, count_with_nulls, with_message
from feedwright.operators.features import (
    FEATURES,
    LABEL,
    hash_side,
    hash_split,
    random_sides,
    to_number,
    weather_features,
)
from feedwright.operators.parse import (
    EVENT_COLUMNS,
    decode_key_value,
    decode_value,
    parse_events,
)

__all__ = [
    "EVENT_COLUMNS",
    "FEATURES",
    "LABEL",
    "count_by",
    "count_with_nulls",
    "decode_key_value",
    "decode_value",
    "hash_side",
    "hash_split",
    "parse_events",
    "random_sides",
    "to_number",
    "weather_features",
    "with_message",
]
