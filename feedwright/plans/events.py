"""The clean event table, and what is kept up to date from it.

The intake writes each usable sensor record once to an event table and every other
record to a quarantine with the reason.  Status history, online periods and hourly
trend read the event table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import decode_text, split_fields
from feedwright.functions.text import composed, strip_space
from feedwright.operators import parse_events
from feedwright.plans.common import table
from feedwright.plans.sensor import run_count
from feedwright.schemas import SENSOR_EVENT
from feedwright.session import scratch_path
from feedwright.sources import folder_names, read_back
from feedwright.sources.files import ANY_AGE
from feedwright.streaming import to_batches
from feedwright.streaming.runner import settings
from feedwright.streaming.replay import utc_period

PLACE = ["topic", "partition", "offset"]
EVENTS = ("topic string, partition int, offset bigint, id string, dateTime timestamp, "
          "Type string, Message string")
QUARANTINE = "topic string, partition int, offset bigint, reason string, raw binary"
PERIODS = "id string, started timestamp, ended timestamp, events bigint"
HOUR_US = 3_600_000_000


# ------------------------------------------------------------------- intake


def fault(value: Column, when: Column, device: Column, kind: Column) -> Column:
    """Why a record can't be used, or null: the first of encoding, fields, time, blank."""
    text = decode_text(value)
    return (
        F.when(~F.is_valid_utf8(text), "encoding")
        .when(value.isNull() | (F.size(split_fields(text)) < 4), "fields")
        .when(when.isNull(), "time")
        .when((strip_space(device) == "") | (strip_space(kind) == ""), "blank")
    )


def classified(records: DataFrame) -> DataFrame:
    """Each record once, parsed, with ``reason`` telling why it is no event (null: it is one).

    Copies of a record (equal topic, partition and offset) count once.  Of records
    with the same payload the earliest is the event and the others are ``resent``.
    The earliest is looked up by its place in the topic, so a payload that makes up
    much of the topic is spread over all tasks.
    """
    single = records.dropDuplicates(PLACE)
    parsed = parse_events(single, keep=[*PLACE, "timestamp", "value"])
    parsed = parsed.withColumn(
        "reason", fault(F.col("value"), F.col("dateTime"), F.col("id"), F.col("Type")))
    firsts = (
        parsed.where(F.col("reason").isNull())
        .groupBy("value").agg(F.min(F.struct("timestamp", *PLACE)).alias("first"))
        .select(*[F.col(f"first.{c}").alias(c) for c in PLACE], F.lit(True).alias("is_first"))
    )
    resent = F.col("reason").isNull() & F.col("is_first").isNull()
    return parsed.join(firsts, PLACE, "left").withColumn(
        "reason", F.when(resent, "resent").otherwise(F.col("reason"))).drop("is_first")


def clean_fields(usable: Column) -> list[Column]:
    """The event columns of parsed records as the event table has them; null where not ``usable``."""
    return [
        F.when(usable, strip_space(F.col("id"))).alias("id"),
        F.when(usable, F.col("dateTime")).alias("dateTime"),
        composed(F.when(usable, F.lower(strip_space(F.col("Type"))))).alias("Type"),
        F.when(usable, strip_space(F.col("Message"))).alias("Message"),
    ]


def take_in(records: DataFrame, folder: str) -> None:
    """Write the event table to ``<folder>/part=events`` and the rest to ``part=quarantine``."""
    usable = F.col("reason").isNull()
    classified(records).select(
        F.when(usable, "events").otherwise("quarantine").alias("part"),
        *PLACE,
        *clean_fields(usable),
        "reason",
        F.when(~usable, F.col("value")).alias("raw"),
    ).write.partitionBy("part").parquet(folder)


def event_table(spark: SparkSession, folder: str) -> DataFrame:
    """The events that :func:`take_in` wrote to ``folder``."""
    return read_back(spark, f"{folder}/part=events", EVENTS)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The records that :func:`take_in` set aside in ``folder``: place, reason and payload."""
    return read_back(spark, f"{folder}/part=quarantine", QUARANTINE)


def taken_in(spark: SparkSession, folder: str, job: str) -> str:
    """A new folder for ``job`` with the event table and quarantine of the recording in ``folder``."""
    intake = f"{scratch_path(spark, job)}/intake"
    take_in(table(spark, folder, "sensor_records"), intake)
    return intake


def sensor_event_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Event table and quarantine of the sensor topic together, one row per record."""
    intake = taken_in(spark, folder, "sensor_event_intake")
    events = event_table(spark, intake).unionByName(
        quarantine(spark, intake), allowMissingColumns=True)
    return events.select(*PLACE, *SENSOR_EVENT.names, "reason", "raw")


# ----------------------------------------------------------- status history


def status_history(events: DataFrame) -> DataFrame:
    """Runs of equal Messages per device and Type: seq, Message, since, until, reports.

    Runs are found within months, so a device with very many events is worked on by many
    tasks, and events are shuffled once.  A month's first run may go on from the month
    before; what it adds there is worked out from one row per month.
    """
    device = ["id", "Type"]
    month = [*device, "month"]
    in_month = Window.partitionBy(*month).orderBy("dateTime", *PLACE)
    whole_month = in_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_month = Window.partitionBy(*device).orderBy("month")

    starts = (
        events.withColumn("month", utc_period("dateTime", "month"))
        .withColumn("same", F.lag("Message").over(in_month) == F.col("Message"))
        .withColumn("at", F.row_number().over(in_month))
        .withColumn("end", F.count(F.lit(1)).over(whole_month) + 1)
        .where(~F.coalesce("same", F.lit(False)))
    )
    runs = starts.select(
        *month, "Message", F.row_number().over(in_month).alias("nth"), F.col("dateTime").alias("since"),
        F.lead("dateTime").over(in_month).alias("until"),
        (F.coalesce(F.lead("at").over(in_month), "end") - F.col("at")).alias("reports"))

    goes_on = F.coalesce(F.lag("last").over(by_month) == F.col("first.Message"), F.lit(False)).cast("int")
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    one_run = Window.partitionBy(*device, "earlier")  # months whose first runs are the same run
    months = (
        runs.groupBy(*month).agg(
            F.count(F.lit(1)).alias("runs"),
            F.max(F.when(F.col("nth") == 1, F.struct("Message", "since", "until", "reports"))).alias("first"),
            F.max(F.when(F.col("until").isNull(), F.col("Message"))).alias("last"))
        .withColumn("goes_on", goes_on)
        .withColumn("earlier", F.coalesce(earlier, F.lit(0)) - F.col("goes_on"))
        .withColumn("end", F.coalesce("first.until", F.lead("first.since").over(by_month)))
        .withColumn("whole", F.struct(F.max_by("end", "month").over(one_run).alias("until"),
                                      F.sum("first.reports").over(one_run).alias("reports")))
        .withColumn("rest", F.when(F.lead("goes_on").over(by_month) == 1, F.lead("whole").over(by_month))
                    .otherwise(F.struct(F.lead("first.since").over(by_month).alias("until"), F.lit(0).cast("long").alias("reports"))))
    )
    return (
        runs.join(months.select(*month, "goes_on", "earlier", "whole", "rest"), month)
        .where((F.col("nth") > 1) | (F.col("goes_on") == 0))
        .select(
            *device, (F.col("earlier") + F.col("nth")).alias("seq"), "Message", "since",
            F.when(F.col("nth") == 1, F.col("whole.until"))
            .otherwise(F.coalesce("until", "rest.until")).alias("until"),
            F.when(F.col("nth") == 1, F.col("whole.reports"))
            .when(F.col("until").isNull(), F.col("reports") + F.col("rest.reports"))
            .otherwise(F.col("reports")).alias("reports"))
    )


def sensor_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which Message held from when until when, for every device and Type."""
    return status_history(event_table(spark, taken_in(spark, folder, "sensor_status_history")))


# ------------------------------------------------------------- power status


def power_status(events: DataFrame, kind: str = "power") -> DataFrame:
    """Every event that isn't of Type ``kind``, with the Message its device last sent under that Type.

    Events are compared within days, and each day starts from the status that held before
    it, so a device with very many events is worked on by many tasks.
    """
    status = F.when(F.col("Type") == kind, F.struct("dateTime", *PLACE, "Message"))
    events = events.withColumn("day", utc_period("dateTime")).withColumn("status", status)
    # Ordered by time alone, so a status counts for all events of its own moment too.
    so_far = F.max("status").over(Window.partitionBy("id", "day").orderBy("dateTime"))
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("id", "day").agg(F.max("status").alias("last")).select(
        "id", "day", F.max("last").over(before).alias("carried"))
    held = events.withColumn("so_far", so_far).where(F.col("Type") != kind).join(carried, ["id", "day"])
    latest = F.coalesce("so_far", "carried")
    return held.select(*PLACE, *SENSOR_EVENT.names, latest["Message"].alias("power"), latest["dateTime"].alias("reported"))


def event_power_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every event beside the power status that its device had last reported."""
    return power_status(event_table(spark, taken_in(spark, folder, "event_power_status")))


# ----------------------------------------------------------- active devices


def active_devices(events: DataFrame) -> DataFrame:
    """Distinct devices per Type on each day with events, and in the 7 and 28 days that end with it.

    A device joins a period's count on a day with events and leaves it 7 or 28 days later,
    unless it has events again before; so the counts are running sums of who joins and leaves.
    """
    days = events.select("Type", "id", utc_period("dateTime").alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("Type", "id").orderBy("day"))
    stays = days.withColumn("again", again)
    change = lambda day, today, week, month: F.struct(
        day.alias("day"), F.lit(today).alias("today"), F.lit(week).alias("week"), F.lit(month).alias("month"))
    leaves = lambda length: F.least(F.date_add("day", length), F.col("again"))  # least() passes over nulls
    changes = stays.select("Type", F.inline(F.array(
        change(F.col("day"), 1, 1, 1), change(leaves(7), 0, -1, 0), change(leaves(28), 0, 0, -1))))
    by_day = changes.groupBy("Type", "day").agg(*[F.sum(c).alias(c) for c in ("today", "week", "month")])
    upto = Window.partitionBy("Type").orderBy("day")
    return by_day.select("Type", "day", F.col("today").alias("devices"), F.sum("week").over(upto).alias("devices_7d"),
                         F.sum("month").over(upto).alias("devices_28d")).where("devices > 0")


def active_device_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices report each Type per day, week and four weeks."""
    return active_devices(event_table(spark, taken_in(spark, folder, "active_device_trend")))


# ----------------------------------------------------------- online periods


def online_periods(events: DataFrame, silence: str = "24 hours") -> DataFrame:
    """Periods in which a device was never silent for longer than ``silence``.

    On a stream there is no watermark: a late event may extend a period or join two.
    """
    return events.groupBy("id", F.session_window("dateTime", silence).alias("period")).agg(
        F.min("dateTime").alias("started"),
        F.max("dateTime").alias("ended"),
        F.count(F.lit(1)).alias("events"),
    ).drop("period")


def newest_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table that the latest micro-batch wrote with :func:`keep_table`."""
    batches = [int(n.removeprefix("batch=")) for n in folder_names(spark, folder)]
    return read_back(spark, f"{folder}/batch={max(batches, default=0)}", schema)


def keep_table(spark: SparkSession, rows: DataFrame, work: str) -> None:
    """Bring the aggregated stream ``rows`` up to date with everything that has arrived.

    The state is in ``<work>/checkpoint``, and the whole table is written to
    ``<work>/table`` after each micro-batch; a batch that is retried replaces its own.
    The table grows with the number of keys, so its state has as many partitions as
    the session's shuffles.  Sessions are merged before they are shuffled, so tasks get
    the periods of a device, not its events.
    """
    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/table/batch={number}")

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with settings(spark, {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}):
        run_count(spark, to_batches(rows, f"{work}/checkpoint", write, mode="complete"), partitions)


def follow_periods(spark: SparkSession, intake: str, work: str,
                   silence: str = "24 hours") -> DataFrame:
    """Online periods after the events that came into the event table since the last run."""
    events = (spark.readStream.schema(EVENTS).option("maxFileAge", ANY_AGE)
              .parquet(f"{intake}/part=events"))
    keep_table(spark, online_periods(events, silence), work)
    return newest_table(spark, f"{work}/table", PERIODS)


def device_online_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Online periods of every device, split where it was silent for over a day."""
    intake = taken_in(spark, folder, "device_online_periods")
    if "part=events" not in folder_names(spark, intake):
        return spark.createDataFrame([], PERIODS)
    return follow_periods(spark, intake, scratch_path(spark, "device_online_periods"))


# ------------------------------------------------------------- hourly trend


def hourly_trend(events: DataFrame, hours: int = 168) -> DataFrame:
    """Events per Type and hour, beside the mean of the ``hours`` hours before."""
    hour = F.floor(F.unix_micros("dateTime") / HOUR_US)
    before = Window.partitionBy("Type").orderBy("hour").rangeBetween(-hours, -1)
    counts = events.groupBy("Type", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    return counts.select(
        "Type",
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"),
        "events",
        (F.coalesce(F.sum("events").over(before), F.lit(0)) / hours).alias("usual"),
    )


def sensor_hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Events per Type and hour of event time, beside the week before."""
    return hourly_trend(event_table(spark, taken_in(spark, folder, "sensor_hourly_trend")))


# DuckDB statements of what the jobs above return, given the event table as ``events``.
STATUS_HISTORY_SQL = """
WITH flagged AS (
  SELECT *, lag(Message) OVER w IS DISTINCT FROM Message AS starts
  FROM events WINDOW w AS (PARTITION BY id, "Type" ORDER BY dateTime, topic, partition, "offset")
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER
    (PARTITION BY id, "Type" ORDER BY dateTime, topic, partition, "offset") AS seq
  FROM flagged
), runs AS (
  SELECT id, "Type", seq, any_value(Message) AS Message, min(dateTime) AS since, count(*) AS reports
  FROM numbered GROUP BY ALL
)
SELECT id, "Type", seq, Message, since,
  lead(since) OVER (PARTITION BY id, "Type" ORDER BY seq) AS until, reports FROM runs
"""

ONLINE_PERIODS_SQL = """
WITH flagged AS (
  SELECT id, dateTime,
    coalesce(dateTime - lag(dateTime) OVER w > INTERVAL 24 HOURS, true) AS starts
  FROM events WINDOW w AS (PARTITION BY id ORDER BY dateTime)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY dateTime) AS seq FROM flagged
)
SELECT id, min(dateTime) AS started, max(dateTime) AS ended, count(*) AS events
FROM numbered GROUP BY id, seq
"""

HOURLY_TREND_SQL = """
WITH hours AS (
  SELECT "Type", date_trunc('hour', dateTime) AS hour, count(*) AS events FROM events GROUP BY ALL
)
SELECT a."Type", a.hour, a.events, coalesce(sum(b.events), 0) / 168 AS usual
FROM hours a LEFT JOIN hours b
  ON b."Type" = a."Type" AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 168 HOURS
GROUP BY ALL
"""

POWER_STATUS_SQL = """
SELECT e.topic, e.partition, e."offset", e.id, e.dateTime, e."Type", e.Message, p.Message AS power, p.dateTime AS reported
FROM events e LEFT JOIN events p ON p.id = e.id AND p."Type" = 'power' AND p.dateTime <= e.dateTime
WHERE e."Type" <> 'power'
QUALIFY row_number() OVER (PARTITION BY e.topic, e.partition, e."offset"
  ORDER BY p.dateTime DESC NULLS LAST, p.topic DESC, p.partition DESC, p."offset" DESC) = 1
"""

ACTIVE_DEVICES_SQL = """
WITH days AS (SELECT DISTINCT "Type", id, CAST(dateTime AS DATE) AS day FROM events)
SELECT a."Type", a.day, count(DISTINCT b.id) FILTER (b.day = a.day) AS devices,
  count(DISTINCT b.id) FILTER (b.day > a.day - 7) AS devices_7d, count(DISTINCT b.id) AS devices_28d
FROM (SELECT DISTINCT "Type", day FROM days) a
JOIN days b ON b."Type" = a."Type" AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY ALL
"""
