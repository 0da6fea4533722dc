"""Small record and line tables built by the tests."""

import calendar
import datetime as dt
import re

from feedwright.schemas import LINES, RECORD

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 1, 1, tzinfo=UTC)

# Sensor lines made up for the tests: four of one type and a later one of another.
SAMPLE = [
    "204,2025-03-11 08:15:40,Humidity,Above limit",
    "377,2025-03-11 08:16:05,Humidity,Back to normal",
    "204,2025-03-12 21:40:00,Humidity,Above limit",
    "51,2025-03-12 21:40:31,Humidity,Sensor restarted",
    "377,2025-09-02 06:05:09,Vibration,Bearing 3",
]


def records(spark, values, times=None, topic="sensors.raw", keys=None):
    """Topic records with the given payloads; broker times default to one per minute."""
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times else BASE + dt.timedelta(minutes=i)
        raw = v if isinstance(v, (bytes, type(None))) else v.encode("utf-8")
        key = keys[i] if keys else None
        key = key.encode("utf-8") if isinstance(key, str) else key
        rows.append((key, raw, topic, 0, i, ts, 0))
    return spark.createDataFrame(rows, RECORD)


def lines(spark, files):
    """A lines table from {file_name: [line, ...]}, all arriving at BASE."""
    rows = [(name, BASE, n, line) for name, body in files.items()
            for n, line in enumerate(body, start=1)]
    return spark.createDataFrame(rows, LINES)


# Plain-Python statement of the lenient parse, for comparisons.
TIME = re.compile(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?", re.ASCII)


def text(raw):
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def event_micros(field):
    if field is None or not TIME.fullmatch(field):
        return None
    try:
        t = dt.datetime.fromisoformat(field.replace("T", " "))
    except ValueError:
        return None
    return calendar.timegm(t.timetuple()) * 1_000_000 + t.microsecond


def parse(raw):
    raw = raw.encode() if isinstance(raw, str) else raw
    line = text(raw)
    if line is None:
        return (None, None, None, None)
    f = line.split(",") + [None] * 4
    return (f[0], event_micros(f[1]), f[2], f[3])
