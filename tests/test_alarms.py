"""Alarm tickets, against SQL and a plain walk through the alarms."""

import collections
import os
import random

import duckdb
import pytest
from helpers import BASE, dt

from feedwright.plans import alarms, events

DAY = dt.timedelta(hours=24)


def micros(df):
    return collections.Counter(map(tuple, df.selectExpr(
        "id", "Type", "unix_micros(opened)", "unix_micros(latest)", "alarms").collect()))


def walked(rows):
    """Tickets of (id, Type, time, number) rows, one alarm after the other."""
    tickets = []
    for device, kind, at, number in sorted(rows):
        if not tickets or tickets[-1][:2] != [device, kind] or at >= tickets[-1][2] + DAY:
            tickets.append([device, kind, at, at, 0])
        tickets[-1][3:] = at, tickets[-1][4] + number
    us = lambda t: (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return collections.Counter((d, k, us(a), us(b), n) for d, k, a, b, n in tickets)


def test_tickets_match_a_plain_walk(spark):
    rng = random.Random(5)
    rows = {}
    for device, gap in enumerate([1, 5, 12, 23, 24, 25, 400, 3000]):
        at = BASE - dt.timedelta(days=rng.randint(0, 40_000))
        for _ in range(300):
            rows[str(device), rng.choice(["leak", "door"]), at] = rng.randint(1, 3)
            at += dt.timedelta(hours=gap) if rng.random() < 0.5 else dt.timedelta(seconds=rng.randint(1, 7200 * gap))
    rows = [(*key, number) for key, number in rows.items()]
    assert micros(alarms.alarm_tickets(spark.createDataFrame(rows, alarms.ALARMS))) == walked(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tickets_match_sql(spark, data_root, work, folder):
    events.take_in(spark.read.parquet(os.path.join(data_root, folder, "sensor_records.parquet")), work + "/in")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{work}/in/part=events/*.parquet')")
    want = con.sql('SELECT id, "Type", epoch_us(opened), epoch_us(latest), alarms '
                   f"FROM ({alarms.ALARM_TICKETS_SQL})").fetchall()
    assert micros(alarms.follow_alarms(spark, work + "/in", work)) == collections.Counter(want) and want


def test_late_alarms_shift_tickets_after_a_restart(spark, work):
    def arrive(*hours, message="Alert"):
        rows = [("t", 0, 0, "7", BASE + dt.timedelta(hours=h), "leak", message) for h in hours]
        spark.createDataFrame(rows, events.EVENTS).write.mode("append").parquet(work + "/in/part=events")

    def tickets():
        found = alarms.follow_alarms(spark, work + "/in", work).selectExpr("unix_micros(opened)", "alarms").collect()
        start = int(BASE.timestamp()) * 1_000_000
        return sorted(((at - start) // events.HOUR_US, number) for at, number in found)

    arrive(10, 10, 33, 34)
    arrive(0, message="alert")
    assert tickets() == [(10, 3), (34, 1)]
    assert tickets() == [(10, 3), (34, 1)]
    arrive(9, 10)
    assert tickets() == [(9, 4), (33, 2)]
