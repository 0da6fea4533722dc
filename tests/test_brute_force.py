"""Jobs compared row by row with plain-Python versions on the sf0.01 recordings."""

import collections

from pyspark.sql import functions as F

from feedwright.plans import sensor, topics
from helpers import parse, text

def test_parse_matches_plain_python(spark, sf001):
    records = spark.read.parquet(f"{sf001}/sensor_records.parquet").select(
        "partition", "offset", "value").collect()
    want = collections.Counter((r.partition, r.offset, *parse(r.value)) for r in records)
    got_rows = sensor.sensor_events_parse(spark, sf001).select(
        "partition", "offset", "id", F.unix_micros("dateTime").alias("t"), "Type", "Message"
    ).collect()
    got = collections.Counter(tuple(r) for r in got_rows)
    assert got == want


def test_type_message_counts_match_plain_python(spark, sf001):
    records = spark.read.parquet(f"{sf001}/sensor_records.parquet").select("value").collect()
    want = collections.Counter((p[2], p[3]) for p in map(parse, (r.value for r in records)))
    got = {(r.Type, r.Message): r.total
           for r in sensor.sensor_type_message_counts(spark, sf001).collect()}
    assert got == dict(want)


def test_key_counts_match_plain_python(spark, sf001):
    records = spark.read.parquet(f"{sf001}/keyed_records.parquet").collect()
    want = collections.defaultdict(lambda: [0, 0])
    for r in records:
        k = want[text(r.key)]
        k[0] += 1
        k[1] += r.value is None
    got = {r.key: [r.total, r.tombstones] for r in topics.keyed_key_counts(spark, sf001).collect()}
    assert got == dict(want)


def _csv_fields(line):
    """Fields of one CSV line: commas inside double quotes kept, quotes removed."""
    import csv

    row = next(csv.reader([line]))
    row = [v if v != "" else None for v in row] + [None] * 9
    return tuple(row[:9])


def _side(fields, seed=1):
    import xxhash

    h = 42
    for v in (f"split-seed:{seed}", *fields):
        if v is not None:
            h = xxhash.xxh64_intdigest(v.encode("utf-8"), seed=h)
    signed = h - (1 << 64) if h >= 1 << 63 else h
    return "train" if (signed % 10_000) / 10_000 < 0.8 else "holdout"


def test_weather_split_matches_plain_python(spark, sf001):
    from feedwright.plans import weather

    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet").collect()
    want = collections.Counter()
    for r in lines:
        if r.line_no == 1 or r.line.strip() == "":
            continue
        fields = _csv_fields(r.line)
        want[fields + (_side(fields),)] += 1
    got = collections.Counter(tuple(r) for r in weather.weather_split(spark, sf001).collect())
    assert got == want
