"""Laws of the jobs on the small copy of the recordings with nulls and repeats."""

import os

import pytest
from pyspark.sql import functions as F

from feedwright.plans import sensor, topics


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd recording")
    return folder


def _rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").count()


def _as_dict(df, key, value="total"):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_batch_counts_add_up(spark, odd):
    n = _rows(spark, odd, "sensor_records")
    assert sensor.sensor_events_parse(spark, odd).count() == n
    by_type = _as_dict(sensor.sensor_type_counts_batch(spark, odd), ["Type"])
    by_device = _as_dict(sensor.sensor_device_counts(spark, odd), ["id"])
    pairs = sensor.sensor_device_type_counts(spark, odd)
    assert sum(by_type.values()) == n and sum(by_device.values()) == n
    over_id = _as_dict(pairs.groupBy("Type").agg(F.sum("total").alias("total")), ["Type"])
    over_type = _as_dict(pairs.groupBy("id").agg(F.sum("total").alias("total")), ["id"])
    assert over_id == by_type and over_type == by_device
    messages = sensor.sensor_type_message_counts(spark, odd)
    assert _as_dict(messages.groupBy("Type").agg(F.sum("total").alias("total")), ["Type"]) == by_type
    quality = sensor.sensor_type_time_quality(spark, odd).collect()
    assert all(0 <= r.bad_times <= r.total for r in quality)
    # A two-field line ("id,time") has a readable time but no Type, so the
    # null Type can hold rows with a good time.
    parsed = sensor.sensor_events_parse(spark, odd)
    good_untyped = parsed.where(F.col("Type").isNull() & F.col("dateTime").isNotNull()).count()
    untyped = next(r for r in quality if r.Type is None)
    assert untyped.total - untyped.bad_times == good_untyped


def test_key_counts_add_up(spark, odd):
    n = _rows(spark, odd, "keyed_records")
    keys = topics.keyed_key_counts(spark, odd).collect()
    assert sum(r.total for r in keys) == n
    assert all(0 <= r.tombstones <= r.total for r in keys)
