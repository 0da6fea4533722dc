"""The event table and the jobs kept up to date from it."""

import collections
import os
import re

import duckdb
import pytest
from helpers import BASE, dt, records
from helpers import lines as log_lines

from feedwright.plans import events, topics
from feedwright.sources import Topic, create_topic, mirror


def rows_of(df):
    return collections.Counter(
        tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def test_intake_names_the_first_fault_and_cleans_events(spark, work):
    # Lines made up for the test; the third is cut inside a character.
    lines = [
        "7,2026-01-01 10:00:00, CAFÉ , open\t",
        "7,2026-01-01 10:00:00, CAFÉ , open\t",
        b"7,2026-01-01,Caf\xc3",
        None,
        "7,2026-01-01,Leak",
        "7,2026-02-30,Leak,x",
        "7,2026-01-01,　,x",
        "8,2026-01-01,Leak,,",
    ]
    topic = records(spark, lines)
    events.take_in(topic.unionByName(topic), work + "/in")
    kept = {r.offset: r for r in events.event_table(spark, work + "/in").collect()}
    assert sorted(kept) == [0, 7]
    assert (kept[0].id, kept[0].Type, kept[0].Message) == ("7", "café", "open")
    assert kept[7].Message == ""
    aside = {r.offset: r.reason for r in events.quarantine(spark, work + "/in").collect()}
    assert aside == {1: "resent", 2: "encoding", 3: "fields", 4: "fields", 5: "time", 6: "blank"}


def test_reports_match_sql(spark, data_root, work):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        intake = f"{work}/{folder}"
        events.take_in(spark.read.parquet(f"{path}/sensor_records.parquet"), intake)
        con.execute("CREATE OR REPLACE VIEW events AS "
                    f"SELECT * FROM read_parquet('{intake}/part=events/*.parquet')")
        table = events.event_table(spark, intake)
        for got, sql in [
            (events.status_history(table), events.STATUS_HISTORY_SQL),
            (events.online_periods(table), events.ONLINE_PERIODS_SQL),
            (events.follow_periods(spark, intake, f"{work}/{folder}-live"),
             events.ONLINE_PERIODS_SQL),
            (events.hourly_trend(table), events.HOURLY_TREND_SQL),
            (events.power_status(table), events.POWER_STATUS_SQL),
            (events.active_devices(table), events.ACTIVE_DEVICES_SQL),
        ]:
            columns = ", ".join(
                f'epoch_us("{c}")' if t == "timestamp" else f'"{c}"' for c, t in got.dtypes)
            want = collections.Counter(con.sql(f"SELECT {columns} FROM ({sql})").fetchall())
            micros = got.selectExpr(
                *[f"unix_micros({c}) {c}" if t == "timestamp" else c for c, t in got.dtypes])
            assert rows_of(micros) == want and want


def test_a_status_may_last_for_months_and_events_are_shuffled_once(spark, work):
    days = ["01-05,x", "01-20,x", "02-03,x", "04-01,x", "04-02,y", "06-01,y", "06-02,x"]
    events.take_in(records(spark, [f"7,2026-{d[:5]} 00:00:0{i},Door,{d[6:]}" for i, d in enumerate(days)]), f"{work}/in")
    history = events.status_history(events.event_table(spark, f"{work}/in"))
    found = [(r.seq, r.Message, f"{r.since:%m-%d}", r.until and f"{r.until:%m-%d}", r.reports) for r in sorted(history.collect(), key=lambda r: r.seq)]
    assert found == [(1, "x", "01-05", "04-02", 4), (2, "y", "04-02", "06-02", 2), (3, "x", "06-02", None, 1)]
    plan = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning\(", plan)) <= 3


def test_state_of_online_periods_is_spread_like_shuffles(spark, work):
    events.take_in(records(spark, ["7,2026-01-01,Leak,x", "8,2026-01-01,Leak,x", "8,2026-01-01,Leak,y"]), f"{work}/in")
    assert sorted(r.events for r in events.follow_periods(spark, f"{work}/in", work).collect()) == [1, 2]
    parts = [n for n in os.listdir(f"{work}/checkpoint/state/0") if n.isdigit()]
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions")) > 2


def test_online_periods_join_when_a_late_event_closes_the_gap(spark, work):
    def at(hours, offset):
        when = (BASE + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
        return records(spark, [f"7,{when},Leak,{offset}"])

    events.take_in(at(0, 1).unionByName(at(48, 2)).selectExpr(
        "key", "value", "topic", "partition", "monotonically_increasing_id() offset",
        "timestamp", "timestampType"), work + "/first")
    events.take_in(at(24, 3), work + "/late")
    landing = work + "/both"
    events.event_table(spark, work + "/first").write.parquet(landing + "/part=events")
    assert sorted(r.events for r in events.follow_periods(spark, landing, work).collect()) == [1, 1]
    events.event_table(spark, work + "/late").write.mode("append").parquet(landing + "/part=events")
    assert [r.events for r in events.follow_periods(spark, landing, work).collect()] == [3]


def test_late_note_does_not_revive_a_deleted_key(spark, work):
    source = create_topic(spark, Topic("notes", folder=work + "/topic"))
    hour = [BASE + dt.timedelta(hours=h) for h in range(4)]
    mirror(records(spark, ["old", None, ""], [hour[0], hour[2], hour[0]], keys=["a", "a", ""]), source)
    assert [(bytes(r.key), bytes(r.value)) for r in
            topics.follow_notes(spark, source, work).collect()] == [(b"", b"")]
    mirror(records(spark, ["late", "new"], [hour[1], hour[3]], keys=["a", "b"]), source)
    assert sorted(bytes(r.key) for r in
                  topics.follow_notes(spark, source, work).collect()) == [b"", b"b"]


def test_gaps_within_and_between_stretches(spark):
    offsets = [3, 3, 4, 7, 25, 26, 40]
    table = spark.createDataFrame([("t", 0, o) for o in offsets],
                                  "topic string, partition int, offset long")
    want = [("t", 0, 5, 6, 2), ("t", 0, 8, 24, 17), ("t", 0, 27, 39, 13)]
    for stretch in (4, 10, 1_000_000):
        assert sorted(map(tuple, topics.offset_gaps(table, stretch).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_reports_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(data_root, folder)
    for name in ("sensor_records", "keyed_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    assert rows_of(topics.topic_offset_gaps(spark, path)) == collections.Counter(
        con.sql(topics.OFFSET_GAPS_SQL).fetchall())
    notes = topics.asset_latest_notes(spark, path).selectExpr(
        "key", "value", "unix_micros(updated) updated")
    assert rows_of(notes) == collections.Counter(con.sql(
        f"SELECT key, value, epoch_us(updated) FROM ({topics.LATEST_NOTES_SQL})").fetchall())


def test_lost_events_are_whole_usable_and_unsent(spark):
    from feedwright.plans.device_logs import lost_events

    # Lines made up for the test.
    good, sent, marked = "7,2026-01-01, Leak ,x", "8,2026-01-01,Leak,x", "9,2026-01-01,Leak,"
    files = {"b.log": ["\ufeff" + marked, good, good, "# note", ""], "a.log": [sent, good, "5,2026-01-01,\ufffd,x", good.lower(), "\ufeff" + marked],
             "c.log": [marked, "6,n/a,Leak,x", " ,2026-01-01,Leak,x"]}
    topic = records(spark, [sent, None, sent])
    lost = lost_events(log_lines(spark, files), topic)
    got = {(r.file_name, r.line_no): (bytes(r.value).decode(), r.id, r.Type, r.Message) for r in lost.collect()}
    assert got == {
        ("a.log", 2): (good, "7", "leak", "x"), ("a.log", 4): (good.lower(), "7", "leak", "x"),
        ("a.log", 5): ("\ufeff" + marked, "\ufeff9", "leak", ""), ("b.log", 1): (marked, "9", "leak", "")}
    again = records(spark, [sent, *(value for value, *_ in got.values())])
    assert lost_events(log_lines(spark, files), again).count() == 0
