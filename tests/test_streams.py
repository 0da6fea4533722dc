import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedwright.operators import parse_events
from feedwright.plans.sensor import last_snapshot, mirror_recording, run_count, run_type_counts, type_count_writer
from feedwright.sources import Topic, mirror, read_topic_table
from feedwright.streaming import await_all, run_available, shared_lookups, to_batches
from helpers import BASE, SAMPLE, UTC, records


def day(n, minute=0):
    return BASE + dt.timedelta(days=n, minutes=minute)


def totals(df):
    return {r.Type: r.total for r in df.collect()}


def test_single_batch(spark, work):
    source = mirror_recording(spark, records(spark, SAMPLE), f"{work}/topics/in")
    out = run_type_counts(spark, source, work)
    assert sorted(r.value for r in out.collect()) == ["Humidity:4", "Vibration:1"]
    published = read_topic_table(spark, Topic("sensors.counts", folder=f"{work}/topics/sensors.counts"))
    assert sorted(r.value.decode() for r in published.collect()) == ["Humidity:4", "Vibration:1"]
    assert published.where(F.col("key").isNotNull()).count() == 0


def test_count_of_many_types_over_a_restart(spark, work):
    source = Topic("sensors.raw", folder=f"{work}/topics")
    for run in range(2):
        values = [f"{i},2026-01-01,T{i},m" for i in range(run * 5000, run * 5000 + 10_000)]
        mirror(records(spark, values), source, segment=f"run{run}")
        writer = type_count_writer(spark, source, None, f"{work}/checkpoint", snapshots=f"{work}/snapshots")
        run_count(spark, writer, state_partitions=3)
    found = {r.Type: r.total for r in last_snapshot(spark, f"{work}/snapshots").collect()}
    assert found == {f"T{i}": 2 if 5000 <= i < 10_000 else 1 for i in range(15_000)}
    assert {n for n in os.listdir(f"{work}/checkpoint/state/0") if n.isdigit()} == {"0", "1", "2"}


def test_failure_of_one_query_surfaces(spark, work):
    source = mirror_recording(spark, records(spark, SAMPLE), f"{work}/topics/in")
    from feedwright.sources import read_topic

    def explode(batch, batch_id):
        raise ValueError("sink down")

    stream = read_topic(spark, source)
    good = to_batches(stream, f"{work}/ck/good", lambda b, i: None)
    bad = to_batches(stream, f"{work}/ck/bad", explode)
    with pytest.raises(Exception):
        await_all([w.trigger(availableNow=True).start() for w in (good, bad)])
    with pytest.raises(Exception):
        run_available(to_batches(read_topic(spark, source), f"{work}/ck/bad2", explode))


def test_row_writer_publishes_each_snapshot(spark, work):
    from feedwright.plans.sensor import type_count_writer

    source = mirror_recording(spark, records(spark, SAMPLE[:2]), f"{work}/topics/in")
    output = Topic("sensors.counts", folder=f"{work}/topics/out")
    ck = f"{work}/ck"
    run_available(type_count_writer(spark, source, output, ck, per_row=True))
    from feedwright.sources import mirror
    mirror(records(spark, SAMPLE[2:]), source, segment="more")
    run_available(type_count_writer(spark, source, output, ck, per_row=True))
    got = sorted(r.value.decode() for r in read_topic_table(spark, output).collect())
    assert got == ["Humidity:2", "Humidity:4", "Vibration:1"]


def test_recorded_topic_in_place(spark, work):
    from feedwright.sources import read_topic, recorded_topic
    from feedwright.streaming import to_folder

    recs = records(spark, SAMPLE)
    recs.coalesce(1).write.parquet(f"{work}/as_dir.parquet")
    single = [p for p in os.listdir(f"{work}/as_dir.parquet") if p.endswith(".parquet")]
    topic_dir = recorded_topic(spark, f"{work}/as_dir.parquet", "t")
    topic_file = recorded_topic(spark, f"{work}/as_dir.parquet/{single[0]}", "t")
    assert topic_dir.pattern is None and topic_file.pattern == single[0]
    for i, topic in enumerate((topic_dir, topic_file)):
        run_available(to_folder(read_topic(spark, topic), f"{work}/out{i}", f"{work}/ck{i}"))
        assert spark.read.parquet(f"{work}/out{i}").exceptAll(recs).count() == 0
        assert spark.read.parquet(f"{work}/out{i}").count() == len(SAMPLE)


def test_console_sink_runs(spark, work):
    from feedwright.sources import read_topic
    from feedwright.streaming import to_console

    source = mirror_recording(spark, records(spark, SAMPLE), f"{work}/topics/in")
    query = run_available(to_console(read_topic(spark, source), f"{work}/ck", rows=2))
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(SAMPLE)


def test_console_sends_only_the_rows_it_shows_to_the_driver(spark, work):
    from feedwright.streaming import to_console

    spark.range(3000).selectExpr("id", "sha2(string(id), 512) || repeat(sha2(string(-id), 512), 9) AS text").write.parquet(f"{work}/in")
    rows = spark.readStream.schema("id bigint, text string").parquet(f"{work}/in")
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "1m")  # the texts have 3.8 MB
    try:
        run_available(to_console(rows, f"{work}/ck", rows=2))
    finally:
        conf.remove("spark.driver.maxResultSize")


def test_console_shows_running_counts_over_several_batches(spark, work, capsys):
    from feedwright.streaming import to_console

    for n in (3, 4):
        spark.range(n).write.mode("append").parquet(f"{work}/in")
        counts = spark.readStream.schema("id bigint").parquet(f"{work}/in").groupBy("id").count()
        run_available(to_console(counts, f"{work}/ck", mode="complete", rows=1))
    shown = capsys.readouterr().out
    assert "Batch: 0" in shown and "Batch: 1" in shown and shown.count("only showing top 1 row") == 2
    run_available(to_console(counts, f"{work}/ck", mode="complete", rows=9))
    spark.range(1).write.mode("append").parquet(f"{work}/in")
    run_available(to_console(counts, f"{work}/ck", mode="complete", rows=9))
    last = capsys.readouterr().out
    assert [last.count(f"|{i}  |{n}    |") for i, n in enumerate((3, 2, 2, 1))] == [1] * 4


def test_file_lookups_leave_out_which_machines_hold_a_file(spark):
    name = "spark.sql.sources.ignoreDataLocality"
    with shared_lookups(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name) == "false"


def test_recorded_topic_takes_no_writes(spark, work):
    from feedwright.sources import publish, recorded_topic

    records(spark, SAMPLE).coalesce(1).write.parquet(f"{work}/rec.parquet")
    name = [p for p in os.listdir(f"{work}/rec.parquet") if p.endswith(".parquet")][0]
    topic = recorded_topic(spark, f"{work}/rec.parquet/{name}", "t")
    with pytest.raises(ValueError):
        publish(records(spark, SAMPLE), topic)


def test_kafka_count_writer_is_built_without_a_broker(spark, work):
    # The connector is only needed once a query starts; building the plan
    # checks that the count and its Kafka sink fit together.
    from feedwright.plans.sensor import count_sink, event_type_counts
    from feedwright.operators import parse_events
    from feedwright.sources import read_topic

    kafka = Topic("sensors.counts", servers="localhost:9092")
    folder_source = mirror_recording(spark, records(spark, SAMPLE), f"{work}/topics/in")
    counts = event_type_counts(parse_events(read_topic(spark, folder_source)))
    writer = count_sink(counts, kafka, f"{work}/ck")
    assert writer is not None
    with pytest.raises(ValueError):
        Topic("both", servers="x:1", folder="/tmp/x")


def test_files_that_arrive_with_old_dates_are_read(spark, work):
    # Moved and copied files keep their dates, which may lie weeks behind the newest file's.
    import time

    from feedwright.sources import read_csv_stream, read_lines_stream, read_topic
    from feedwright.streaming import to_folder

    def dated(path, days):
        old = time.time() - days * 86_400
        os.utime(path, (old, old))

    def put(name, text, days):
        os.makedirs(f"{work}/in", exist_ok=True)
        with open(f"{work}/{name}", "w") as f:
            f.write(text)
        dated(f"{work}/{name}", days)
        os.rename(f"{work}/{name}", f"{work}/in/{name}")

    topic = Topic("t", folder=f"{work}/topic")

    def segment(n, days):
        records(spark, SAMPLE[:2]).coalesce(1).write.parquet(f"{work}/seg{n}")
        name = [p for p in os.listdir(f"{work}/seg{n}") if p.endswith(".parquet")][0]
        dated(f"{work}/seg{n}/{name}", days)
        os.makedirs(f"{work}/topic", exist_ok=True)
        os.rename(f"{work}/seg{n}/{name}", f"{work}/topic/{n}.parquet")

    def run():
        streams = {"csv": read_csv_stream(spark, f"{work}/in"), "lines": read_lines_stream(spark, f"{work}/in"),
                   "topic": read_topic(spark, topic)}
        for name, stream in streams.items():
            run_available(to_folder(stream, f"{work}/out-{name}", f"{work}/ck-{name}"))
        return {name: spark.read.parquet(f"{work}/out-{name}").count() for name in streams}

    put("a.csv", "Date,T\n2026-01-01,1\n", 0)
    segment(1, 0)
    assert run() == {"csv": 1, "lines": 2, "topic": 2}
    put("b.csv", "Date,T\n2026-01-02,2\n", 30)
    segment(2, 30)
    assert run() == {"csv": 2, "lines": 4, "topic": 4}


def test_row_writers_of_two_queries_keep_both_outputs(spark, work):
    from feedwright.plans.sensor import type_count_writer

    output = Topic("sensors.counts", folder=f"{work}/topics/out")
    for name, part in (("a", SAMPLE[:4]), ("b", SAMPLE[4:])):
        source = mirror_recording(spark, records(spark, part), f"{work}/topics/{name}")
        run_available(type_count_writer(spark, source, output, f"{work}/ck-{name}", per_row=True))
    published = read_topic_table(spark, output).collect()
    assert sorted(r.value.decode() for r in published) == ["Humidity:4", "Vibration:1"]
    with pytest.raises(ValueError):
        type_count_writer(spark, source, Topic("k", servers="localhost:9092"), f"{work}/ck", per_row=True)


def test_row_writer_publishes_complete_files_only(spark, work):
    from feedwright.streaming import TopicRowWriter

    def write(values, error=None):
        writer = TopicRowWriter(f"{work}/out", "t", tag="q")
        writer.open(0, 7)
        for value in values:
            writer.process({"value": value})
        if error:
            with pytest.raises(OSError):
                writer.close(error)
        else:
            writer.close(None)

    topic = Topic("t", folder=f"{work}/out")
    write(["lost"], OSError("made-up failure"))
    assert read_topic_table(spark, topic).count() == 0
    write(["a", "b"])
    write(["a", "b"])  # the same epoch again
    assert sorted(r.value for r in read_topic_table(spark, topic).collect()) == [b"a", b"b"]
