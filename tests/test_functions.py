import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwright.functions import (
    decode_text,
    format_key,
    format_message,
    lenient_timestamp,
    split_fields,
    token_at,
)

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-10-19 04:27:36", dt.datetime(2023, 10, 19, 4, 27, 36, tzinfo=UTC)),
        ("2023-10-19", dt.datetime(2023, 10, 19, tzinfo=UTC)),
        ("2023-10-19T04:27:36", dt.datetime(2023, 10, 19, 4, 27, 36, tzinfo=UTC)),
        ("2023-10-19 04:27:36.123456", dt.datetime(2023, 10, 19, 4, 27, 36, 123456, tzinfo=UTC)),
        ("2023-10-19 04:27:36.1234567", None),
        ("2023-02-30 00:00:00", None),
        ("2023", None),
        ("2023-10", None),
        ("04:27:36", None),
        ("1e9", None),
        ("n/a", None),
        (" 2023-10-19", None),
        ("2023-10-19 ", None),
        ("2023-10-19 04:27", None),
        ("2023-10-9", None),
        ("2023-10-19 04:27:36+02:00", None),
        ("2023/10/19", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(
        lenient_timestamp("s").alias("t")).first().t
    if expected is None:
        assert got is None
    else:
        assert got.astimezone(UTC) == expected


def test_lenient_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        micros = spark.createDataFrame([("2023-10-19 04:27:36",)], "s string").select(
            F.unix_micros(lenient_timestamp("s")).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2023, 10, 19, 4, 27, 36, tzinfo=UTC).timestamp()) * 1_000_000


def test_split_and_token_at(spark):
    rows = spark.createDataFrame(
        [("a,b,,",), ("",), (None,), ('6,x,"a,b"',), ("no comma",)], "s string")
    got = rows.select(split_fields("s").alias("t")).select(
        *[token_at("t", i).alias(f"f{i}") for i in range(5)]).collect()
    assert [tuple(r) for r in got] == [
        ("a", "b", "", "", None),
        ("", None, None, None, None),
        (None, None, None, None, None),
        ("6", "x", '"a', 'b"', None),
        ("no comma", None, None, None, None),
    ]


def test_split_other_separator_is_literal(spark):
    got = spark.createDataFrame([("a|b.c",)], "s string").select(
        split_fields("s", "|").alias("t")).first().t
    assert got == ["a", "b.c"]


def test_format_message_and_key(spark):
    rows = spark.createDataFrame([("Leak", 4), (None, 11), ("", 3)], "t string, n bigint")
    assert [r.m for r in rows.select(format_message("t", "n").alias("m")).collect()] == [
        "Leak:4", "null:11", ":3"]
    keys = spark.range(3).select(format_key("note-", "id").alias("k")).collect()
    assert [r.k for r in keys] == ["note-0", "note-1", "note-2"]


def test_decode_text_keeps_invalid_bytes(spark):
    # Made-up payload with bytes that are not valid UTF-8.
    rows = spark.createDataFrame([(bytearray(b"1,x,\xff\xfeA,B"),), (None,), (bytearray(b""),)],
                                 "v binary")
    got = rows.select(decode_text("v").alias("s")).collect()
    assert got[0].s.startswith("1,x,") and got[0].s.endswith("A,B")
    assert got[1].s is None and got[2].s == ""
