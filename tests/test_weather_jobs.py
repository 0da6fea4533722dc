"""Laws of the weather jobs on the sf0.01 recording."""

import datetime as dt
import math

import duckdb
import pytest
from helpers import lines
from pyspark.sql import functions as F

from feedwright.operators.features import to_number
from feedwright.plans import weather
from feedwright.schemas import WEATHER_COLUMNS
from feedwright.sources.files import csv_rows

TEXT = list(WEATHER_COLUMNS)


def test_echo_rows_and_split_sides(spark, sf001):
    echo = weather.weather_stream_echo(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    files = lines.select("file_name").distinct().count()
    blank = lines.where(F.trim(F.col("line")) == "").count()
    assert echo.count() == lines.count() - files - blank

    split = weather.weather_split(spark, sf001)
    assert split.count() == echo.count()
    assert split.drop("side").exceptAll(echo).count() == 0
    n = split.count()
    share = split.where(F.col("side") == "train").count() / n
    assert abs(share - 0.8) <= max(0.01, 3 * math.sqrt(0.16 / n))
    same = split.groupBy(*TEXT).agg(F.countDistinct("side").alias("k"))
    assert same.where("k > 1").count() == 0

    streamed = weather.weather_stream_split(spark, sf001)
    assert streamed.exceptAll(split).count() == 0 and split.exceptAll(streamed).count() == 0


def test_training_frame_and_features(spark, sf001):
    frame = weather.weather_training_frame(spark, sf001)
    assert frame.columns == ["TmaxF", "TminF", "TmeanF", "PrcpIn", "CDD", "HDD", "GDD", "SnowIn"]
    assert frame.where(" OR ".join(f"{c} IS NULL" for c in frame.columns)).count() == 0
    feats = weather.weather_features_job(spark, sf001)
    assert dict(feats.dtypes)["SnowIn"] == "double" and dict(feats.dtypes)["Date"] == "string"
    split = weather.weather_split(spark, sf001)
    labelled_train = weather.training_rows(split.drop("side")).count()
    assert frame.count() == labelled_train


def test_holdout_metrics_beat_the_mean(spark, sf001):
    m = weather.weather_holdout_metrics(spark, sf001).first()
    assert m.scored > 0 and m.rmse < m.baseline_rmse


def test_export_round_trip_and_stream_scoring(spark, sf001):
    out = weather.weather_model_export(spark, sf001)
    assert out.where(F.col("prediction").isNull() | F.col("reloaded").isNull()).count() == 0
    assert out.where(F.abs(F.col("prediction") - F.col("reloaded")) > 1e-9).count() == 0
    holdout = weather.weather_split(spark, sf001).where(F.col("side") == "holdout")
    assert out.count() == holdout.count()
    scored = weather.weather_stream_scoring(spark, sf001)
    assert scored.where(F.col("prediction").isNull()).count() == 0
    assert scored.count() == weather.weather_stream_echo(spark, sf001).count()


def test_search_reports(spark, sf001):
    board = weather.weather_leaderboard(spark, sf001).collect()
    assert board and board[0].rank == 1
    assert [r.cv_rmse for r in board] == sorted(r.cv_rmse for r in board)
    summary = weather.weather_leader_summary(spark, sf001).collect()
    assert {r.model_id for r in summary} == {board[0].model_id}
    assert weather.weather_holdout_metrics(spark, sf001).first().model_id == board[0].model_id
    # The ranking, times included, is that of the one search.
    assert weather.weather_model_search(spark, sf001).collect() == board
    assert summary[0].model_id.startswith(summary[0].kind + "_")


def test_snow_days_beat_the_share_of_snow(spark, sf001):
    scored = weather.weather_snow_day_prediction(spark, sf001).cache()
    rows = weather.weather_rows(spark, sf001)
    assert scored.select(*TEXT).exceptAll(weather.holdout_rows(rows)).count() == 0
    assert scored.count() == weather.holdout_rows(rows).count()
    assert scored.where("chance IS NULL OR chance NOT BETWEEN 0 AND 1").count() == 0
    share = weather.training_rows(rows).agg(F.avg((F.col("SnowIn") > 0).cast("int"))).first()[0]
    snow = (F.col("label") == "snow").cast("int")
    own, base = scored.where("label IS NOT NULL").agg(
        F.avg((F.col("chance") - snow) ** 2), F.avg((share - snow) ** 2)).first()
    assert own < base


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_months_match_sql(spark, data_root, folder, tmp_path):
    lines = spark.read.parquet(f"{data_root}/{folder}/weather_lines.parquet")
    origin = ["file_name", "arrived", "line_no"]
    csv_rows(lines, keep=origin).select(
        *origin, "Date", *[to_number(c).alias(c) for c in TEXT[1:]]).write.parquet(f"{tmp_path}/rows")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rows AS SELECT * FROM read_parquet('{tmp_path}/rows/*.parquet')")
    want = {r[:2]: r[2:] for r in con.sql(weather.STATION_MONTHS_SQL).fetchall()}
    once = weather.station_months(lines).collect()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in once}
    assert len(got) == len(once) and set(got) == set(want)
    for key, values in got.items():
        assert values == pytest.approx(want[key])


def test_forecast_beats_the_mean_and_sees_no_withheld_day(spark):
    # Made-up temperatures that follow the seasons; the second table differs on withheld days only.
    def table(late):
        day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
        value = lambda n: late if n >= 1500 - 90 else 50 - 30 * math.cos(n / 365.25 * 2 * math.pi)
        body = ["Date", *(f"{day(n)},,,{value(n)},,,,," for n in range(1500) if n != 1450)]
        return lines(spark, {"wx/A/all.csv": body, "wx/B/none.csv": ["Date", "2020-01-01,,,M"], "all.csv": body[:300]})

    forecasts = [{r.date: r.forecast for r in weather.temperature_forecast(table(late)).collect()} for late in (0, "M")]
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 89
    truth = {d: 50 - 30 * math.cos((d - dt.date(2020, 1, 1)).days / 365.25 * 2 * math.pi) for d in forecasts[0]}
    assert max(abs(truth[d] - f) for d, f in forecasts[0].items()) < 7
