import datetime as dt

from pyspark.sql import functions as F

from feedwright.operators import count_by, count_with_nulls, parse_events, with_message
from feedwright.operators.parse import decode_key_value
from feedwright.schemas import COUNT, SENSOR_EVENT
from helpers import SAMPLE, UTC, records


def test_parse_sample(spark):
    events = parse_events(records(spark, SAMPLE))
    assert [(f.name, f.dataType) for f in events.schema.fields] == \
        [(f.name, f.dataType) for f in SENSOR_EVENT.fields]
    first = events.orderBy("dateTime").first()
    assert first.Type == "Humidity" and first.dateTime == dt.datetime(2025, 3, 11, 8, 15, 40)


def test_parse_malformed_lines(spark):
    values = [None, "", "2,not-a-time,Leak,Valve open", "3,2023-10-19 04:27:36",
              "4,2023-10-19 04:27:36,,", "5,2023-10-19,Leak,Valve open,extra",
              '6,2023-02-30 00:00:00,"a,b"', "text without commas"]
    got = [tuple(r) for r in parse_events(records(spark, values), keep=("offset",))
           .orderBy("offset").collect()]
    t = dt.datetime
    assert got == [
        (0, None, None, None, None),
        (1, "", None, None, None),
        (2, "2", None, "Leak", "Valve open"),
        (3, "3", t(2023, 10, 19, 4, 27, 36), None, None),
        (4, "4", t(2023, 10, 19, 4, 27, 36), "", ""),
        (5, "5", t(2023, 10, 19), "Leak", "Valve open"),
        (6, "6", None, '"a', 'b"'),
        (7, "text without commas", None, None, None),
    ]


def test_parse_keeps_row_count_and_exact_text(spark):
    # Made-up lines with case, white space and Unicode-form variants of a type.
    values = ["1,2026-01-01,Fumes,a", "2,2026-01-01,Fumes ,a", "3,2026-01-01,fumes,a",
              "4,2026-01-01,Café,a", "5,2026-01-01,Café,a", "6,2026-01-01,Door\t,a"]
    counts = count_by(parse_events(records(spark, values)), ["Type"])
    assert counts.count() == 6


def test_count_sample(spark):
    counts = with_message(count_by(parse_events(records(spark, SAMPLE)), ["Type"]))
    got = [(f.name, f.dataType) for f in counts.select("Type", "total").schema.fields]
    assert got == [(f.name, f.dataType) for f in COUNT.fields]
    assert sorted(r.value for r in counts.collect()) == ["Humidity:4", "Vibration:1"]


def test_misrouted_records_count_as_null(spark):
    values = ["text without commas"] * 11
    keys = [f"note-{i}" for i in range(11)]
    counts = with_message(count_by(parse_events(records(spark, values, keys=keys)), ["Type"]))
    assert [r.value for r in counts.collect()] == ["null:11"]
    pairs = decode_key_value(records(spark, values, keys=keys)).collect()
    assert sorted(r.key for r in pairs) == sorted(keys)


def test_null_and_empty_are_groups(spark):
    values = [None, "", "a,b", "a,b,", "a,b,", "x,y,T,m"]
    got = {r.Type: (r.total, r.bad) for r in
           count_with_nulls(parse_events(records(spark, values)), "Type", "dateTime", "bad")
           .collect()}
    assert got == {None: (3, 3), "": (2, 2), "T": (1, 1)}


def test_count_plan_stays_in_jvm_with_partial_aggregation(spark):
    counts = count_by(parse_events(records(spark, SAMPLE)), ["Type"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("HashAggregate") >= 2


def test_watermark_does_not_drop_in_batch(spark):
    times = [dt.datetime(2026, 1, 1, tzinfo=UTC)] * 5
    counts = count_by(parse_events(records(spark, SAMPLE, times)), ["Type"],
                      event_time="dateTime", delay="10 minutes")
    assert sum(r.total for r in counts.collect()) == 5
    assert counts.where(F.col("Type") == "Humidity").first().total == 4


def test_tokens_by_position(spark, tmp_path):
    from feedwright.plans import sensor

    folder = str(tmp_path)
    records(spark, ["a,b,c", "", None, "x"]).write.parquet(f"{folder}/sensor_records.parquet")
    got = sorted((r.offset, r.position, r.token) for r in sensor.payload_tokens(spark, folder).collect())
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (1, 0, ""), (3, 0, "x")]
    fields = {r.offset: tuple(r)[2:] for r in sensor.payload_fields(spark, folder).collect()}
    assert fields[0] == ("a", "b", "c", None) and fields[2] == (None, None, None, None)
    times = {r.offset: r.text for r in sensor.event_times(spark, folder).collect()}
    assert times == {0: "b", 1: None, 2: None, 3: None}


def test_command_line_runs_a_job(spark, tmp_path):
    from feedwright.__main__ import main

    folder = str(tmp_path / "rec")
    records(spark, SAMPLE).write.parquet(f"{folder}/sensor_records.parquet")
    out = str(tmp_path / "out")
    main(["sensor.sensor_type_counts_batch", folder, "--show", "0", "--out", out])
    got = {r.Type: r.total for r in spark.read.parquet(out).collect()}
    assert got == {"Humidity": 4, "Vibration": 1}
