"""Scalar column functions for decoding, splitting and formatting records.

They are plain Spark column expressions, so they stay inside whole-stage code
generation and never send rows to Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable event time: a calendar date, alone or followed by a space or T and
# hh:mm:ss with up to six fraction digits.  Anything else reads as null.
_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(c: Column | str) -> Column:
    """Bytes to text as UTF-8, without validation.

    A plain cast keeps every row: invalid bytes neither fail the job nor drop
    the record, unlike ``decode`` which raises on them.
    """
    return _col(c).cast("string")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split text at every ``sep`` into an array, keeping empty trailing fields.

    Quotes and white space are ordinary characters; nothing is trimmed.
    """
    return F.split(_col(c), re.escape(sep), -1)


def token_at(tokens: Column | str, index: int) -> Column:
    """Element ``index`` (from 0) of an array, or null past its end."""
    return F.get(_col(tokens), index)


def lenient_timestamp(c: Column | str) -> Column:
    """Text to a UTC timestamp, or null when it is not a real date and time.

    Accepts ``YYYY-MM-DD`` (midnight) or that date followed by a space or ``T``
    and ``HH:MM:SS`` with up to six fraction digits.  Impossible dates such as
    February 30 give null.  The text is read as UTC whatever the session's
    time zone.
    """
    text = _col(c)
    full = F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.when(text.rlike(_EVENT_TIME), F.concat(full, F.lit("Z")).try_cast("timestamp"))


def format_message(label: Column | str, count: Column | str, sep: str = ":") -> Column:
    """``label<sep>count`` as text; a null label is written as ``null``."""
    return F.concat(
        F.coalesce(_col(label).cast("string"), F.lit("null")),
        F.lit(sep),
        F.coalesce(_col(count).cast("string"), F.lit("null")),
    )


def format_key(prefix: str, number: Column | str) -> Column:
    """A record key: ``prefix`` followed by a number in decimal, unpadded."""
    return F.concat(F.lit(prefix), _col(number).cast("string"))
