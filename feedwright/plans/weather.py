"""Weather feed jobs: CSV stream, features, split, model search and scoring.

Daily weather CSV files land in a folder.  Their rows are read under the
declared nine-column text schema, cast to numbers, split 80/20 by a seeded
hash of each row, and used to search for a model of snowfall.  The leader is
saved with its feature filling and applied to held-out rows or to new files
as they land.

Streaming jobs land the recorded ``weather_lines`` table as files in a fresh work
folder first, the way a live folder would get them; batch jobs parse its lines in
place.  A search runs once for each input: its ranking and leader are saved, and all
jobs over the same training rows use them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.operators.features import FEATURES, LABEL, hash_side, to_number, weather_features
from feedwright.operators.models import (
    CLASS_CANDIDATES,
    DEFAULT_CANDIDATES,
    PREDICTION,
    Candidate,
    SearchResult,
    predict,
    search,
)
from feedwright.plans.common import table
from feedwright.schemas import WEATHER, WEATHER_COLUMNS
from feedwright.session import scratch_path, work_root
from feedwright.sources import land_lines, path_exists, read_back, read_csv_stream
from feedwright.sources.files import csv_rows
from feedwright.streaming import await_all, run_available, shared_lookups, start, to_folder
from feedwright.streaming.replay import midpoint, split_at

SEARCH_BUDGET_S = 5.0
SEED = 1
WEIGHTS = (0.8, 0.2)
TEXT = list(WEATHER_COLUMNS)
SCORED = ", ".join(f"{c} string" for c in TEXT) + ", prediction double"


def land_weather(spark: SparkSession, folder: str, work: str):
    """Land the recorded weather files under ``<work>/landing``, those that arrived first first.

    Yields after each half, so a stream can run in between.
    """
    lines = table(spark, folder, "weather_lines")
    for part in split_at(lines, "arrived", midpoint(lines, "arrived")):
        land_lines(part, f"{work}/landing")
        yield


def weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the recorded weather files."""
    return csv_rows(table(spark, folder, "weather_lines"))


def with_side(rows: DataFrame) -> DataFrame:
    """Rows and their side, ``train`` or ``holdout`` (80/20, seed 1, by row values)."""
    return rows.withColumn("side", hash_side(TEXT, WEIGHTS, SEED))


# ------------------------------------------------------------------ streams


def weather_stream_echo(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the CSV files as they land, emitted once across a restart."""
    work = scratch_path(spark, "weather_stream_echo")
    for _ in land_weather(spark, folder, work):
        run_available(to_folder(read_csv_stream(spark, f"{work}/landing"), f"{work}/echo",
                                f"{work}/checkpoints/echo"))
    return read_back(spark, f"{work}/echo", WEATHER)


def weather_stream_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the CSV stream as files land: training rows and hold-out rows to two sinks."""
    work = scratch_path(spark, "weather_stream_split")
    for _ in land_weather(spark, folder, work):
        rows = with_side(read_csv_stream(spark, f"{work}/landing"))
        with shared_lookups(spark):
            await_all([
                start(to_folder(rows.where(F.col("side") == side).drop("side"), f"{work}/{side}",
                                f"{work}/checkpoints/{side}"), available_now=True)
                for side in ("train", "holdout")
            ])
    train = read_back(spark, f"{work}/train", WEATHER).withColumn("side", F.lit("train"))
    holdout = read_back(spark, f"{work}/holdout", WEATHER).withColumn("side", F.lit("holdout"))
    return train.unionByName(holdout)


# ------------------------------------------------------------------- batch


def weather_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The weather rows with their measurements as doubles."""
    return weather_features(weather_rows(spark, folder))


def weather_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather row with its side of the 80/20 split."""
    return with_side(weather_rows(spark, folder))


def training_rows(rows: DataFrame) -> DataFrame:
    """Featured training-side rows that have a label (nulls in features kept)."""
    featured = weather_features(with_side(rows).where(F.col("side") == "train"))
    return featured.where(F.col(LABEL).isNotNull()).select(*FEATURES, LABEL)


def fill_means(train: DataFrame) -> DataFrame:
    """Null features replaced by the mean of that feature's values in ``train``.

    The means are one aggregate row (one number per feature), the same values
    the search's ``Imputer`` learns from these rows.
    """
    means = train.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    return train.select(
        *[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) for c in FEATURES],
        LABEL,
    )


def weather_training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training rows with null features filled by the training means.

    The rows are parsed once and stay cached for the searches that use them.
    """
    return fill_means(training_rows(weather_rows(spark, folder)).persist())


def saved_search(spark: SparkSession, train: DataFrame, candidates: Sequence[Candidate],
                 budget_s: float | None) -> SearchResult:
    """The search over these training rows: loaded if it has been run before, else run and saved.

    It is found by the rows' contents, the candidates and the budget, so other rows or
    parameters start a search of their own.  The rows are cached meanwhile, so they are
    parsed once.
    """
    train = train.select("*").persist()  # a frame of its own, so a cache of the caller's stays
    try:
        return _saved_search(spark, train, candidates, budget_s)
    finally:
        train.unpersist()


def _saved_search(spark: SparkSession, train: DataFrame, candidates: Sequence[Candidate],
                  budget_s: float | None) -> SearchResult:
    """:func:`saved_search` over cached rows."""
    row = F.xxhash64(*train.columns, *[F.col(c).isNull() for c in train.columns])
    contents = train.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first()
    name = hashlib.sha256(repr((tuple(contents), candidates, budget_s, SEED)).encode()).hexdigest()
    path = f"{work_root(spark)}/feedwright/searches/{name[:24]}"
    if not path_exists(spark, path):
        search(train, FEATURES, LABEL, candidates, budget_s=budget_s, seed=SEED).save(spark, path)
    return SearchResult.load(spark, path)


def _searched(spark: SparkSession, folder: str, budget_s: float | None):
    """The weather rows, the training rows among them, and the search over these."""
    rows = weather_rows(spark, folder)
    train = training_rows(rows)
    return rows, train, saved_search(spark, train, DEFAULT_CANDIDATES, budget_s)


def weather_model_search(spark: SparkSession, folder: str,
                         budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """Search for the best snowfall model within the budget; the models tried, best first."""
    _, _, result = _searched(spark, folder, budget_s)
    return result.leaderboard(spark)


def weather_leaderboard(spark: SparkSession, folder: str,
                        budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """Models tried by the search, ranked by cross-validated RMSE on training rows."""
    return weather_model_search(spark, folder, budget_s)


def weather_leader_summary(spark: SparkSession, folder: str,
                           budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """The leader's id, kind, parameters, and coefficients or feature importances."""
    _, _, result = _searched(spark, folder, budget_s)
    return result.summary(spark)


def score(model: PipelineModel, rows: DataFrame, name: str = PREDICTION) -> DataFrame:
    """The nine text fields of each row and the model's prediction of snowfall.

    The saved pipeline fills null features with its training means, so every
    row gets a prediction.  Works on batch and streaming rows.
    """
    numbers = rows.select(*[F.col(c).alias(f"_text_{c}") for c in TEXT],
                          *[to_number(c).alias(c) for c in FEATURES])
    return predict(model, numbers).select(
        *[F.col(f"_text_{c}").alias(c) for c in TEXT], F.col(PREDICTION).alias(name))


def holdout_rows(rows: DataFrame) -> DataFrame:
    """The hold-out side of the split, as text rows."""
    return with_side(rows).where(F.col("side") == "holdout").select(*TEXT)


def weather_holdout_scoring(spark: SparkSession, folder: str,
                            budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """The leader's snowfall prediction for every hold-out row."""
    rows, _, result = _searched(spark, folder, budget_s)
    return score(result.leader, holdout_rows(rows))


def weather_holdout_metrics(spark: SparkSession, folder: str,
                            budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """Hold-out RMSE of the leader beside that of always predicting the training mean."""
    rows, train, result = _searched(spark, folder, budget_s)
    mean_label = train.agg(F.avg(LABEL)).first()[0]
    scored = score(result.leader, holdout_rows(rows)).select(
        to_number(LABEL).alias("_y"), PREDICTION).where(F.col("_y").isNotNull())
    return scored.agg(
        F.lit(result.leader_id).alias("model_id"),
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.pow(F.col(PREDICTION) - F.col("_y"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("_y"), 2))).alias("baseline_rmse"),
    )


def save_leader(result: SearchResult, work: str) -> str:
    """Write the leader (with its feature filling) under its id; return the path."""
    path = f"{work}/models/{result.leader_id}"
    result.leader.write().overwrite().save(path)
    return path


def weather_model_export(spark: SparkSession, folder: str,
                         budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """Save the leader, load it back, and score hold-out rows with both copies."""
    rows, _, result = _searched(spark, folder, budget_s)
    work = scratch_path(spark, "weather_model_export")
    reloaded = PipelineModel.load(save_leader(result, work))
    numbers = holdout_rows(rows).select(*[F.col(c).alias(f"_text_{c}") for c in TEXT],
                                        *[to_number(c).alias(c) for c in FEATURES])
    first = result.leader.transform(numbers).select(
        *[f"_text_{c}" for c in TEXT], *FEATURES, F.col(PREDICTION).alias("_saved"))
    return reloaded.transform(first).select(
        *[F.col(f"_text_{c}").alias(c) for c in TEXT],
        F.col("_saved").alias(PREDICTION),
        F.col(PREDICTION).alias("reloaded"),
    )


def stream_scoring(spark: SparkSession, folder: str, model_path: str, work: str) -> DataFrame:
    """Score the weather files with the model saved at ``model_path`` as they land.

    The model is loaded once; files land in two waves with a stop between, and
    the stream's checkpoint keeps files from being scored twice.
    """
    model = PipelineModel.load(model_path)
    for _ in land_weather(spark, folder, work):
        rows = read_csv_stream(spark, f"{work}/landing")
        run_available(to_folder(score(model, rows), f"{work}/scored",
                                f"{work}/checkpoints/scored"))
    return read_back(spark, f"{work}/scored", SCORED)


def weather_stream_scoring(spark: SparkSession, folder: str,
                           budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """Score CSV files with the saved leader as they land, across a restart."""
    _, _, result = _searched(spark, folder, budget_s)
    work = scratch_path(spark, "weather_stream_scoring")
    return stream_scoring(spark, folder, save_leader(result, work), f"{work}/stream")


# ------------------------------------------------------------ snow or no snow


def weather_snow_day_prediction(spark: SparkSession, folder: str,
                                budget_s: float = SEARCH_BUDGET_S) -> DataFrame:
    """The chance of snow for every hold-out row, by the best classifier of snow or none.

    The classifiers are ranked by cross-validation on the training rows alone.
    """
    rows = weather_rows(spark, folder)
    train = training_rows(rows).withColumn(LABEL, (F.col(LABEL) > 0).cast("double"))
    leader = saved_search(spark, train, CLASS_CANDIDATES, budget_s).leader
    snow = to_number(LABEL)
    return score(leader, holdout_rows(rows), "chance").select(
        *TEXT,
        F.when(snow > 0, "snow").when(snow.isNotNull(), "none").alias("label"),
        "chance",
        F.when(F.col("chance") >= 0.5, "snow").otherwise("none").alias("prediction"),
    )


# ------------------------------------------------------------ station months


def station_days(lines: DataFrame) -> DataFrame:
    """The measures of each station's days (``station``, ``day``, ``row``), each day once.

    The station is the second part of the file's path.  Of several rows for a day the
    one that arrived last counts; rows without a real date are left out.
    """
    origin = ["file_name", "arrived", "line_no"]
    parts = F.split("file_name", "/", -1)
    date = F.regexp_replace("Date", r"\A\s+|\s+\z", "")
    measures = ["TmeanF", "PrcpIn", "SnowIn", "HDD"]
    return (
        csv_rows(lines, keep=origin)
        .select(
            F.when(F.size(parts) > 2, F.get(parts, F.lit(1))).alias("station"),
            F.when(date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date")).alias("day"),
            F.struct(*[to_number(c).alias(c) for c in measures]).alias("row"),
            F.struct("arrived", "file_name", "line_no").alias("origin"),
        )
        .where(F.col("day").isNotNull())
        .groupBy("station", "day").agg(F.max_by("row", "origin").alias("row"))
    )


def station_months(lines: DataFrame) -> DataFrame:
    """Weather per station and month, each day once, beside the station's normal temperature."""
    months = station_days(lines).groupBy("station", F.trunc("day", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("row.TmeanF").alias("tmean_f"),
        F.sum("row.PrcpIn").alias("prcp_in"),
        F.sum("row.SnowIn").alias("snow_in"),
        F.sum("row.HDD").alias("hdd"),
    )
    same_month = Window.partitionBy("station", F.month("month"))
    return months.withColumn("normal_f", F.avg("tmean_f").over(same_month))


def weather_station_months(spark: SparkSession, folder: str) -> DataFrame:
    """The weather files summed up per station and month."""
    return station_months(table(spark, folder, "weather_lines"))


# ------------------------------------------------------ temperature forecast

#: Days of the year to each side that share in a day's normal temperature.
NEARBY_DAYS = 10

#: Days by which the station's mean counts in it, for seasons with few rows.
MEAN_WEIGHT = 5


def temperature_forecast(lines: DataFrame, ahead: int = 90) -> DataFrame:
    """Forecasts of each station's last ``ahead`` calendar days from its days before, beside what was measured.

    The forecast is the station's normal temperature for the time of year: the mean over
    all years of the days around the date, drawn to the mean of the whole history where
    there are few.  Stations without a temperature in their history get no rows.
    """
    days = station_days(lines).where(F.col("station").isNotNull()).select("station", "day", F.col("row.TmeanF").alias("actual"))
    last = F.max("day").over(Window.partitionBy("station"))
    days = days.withColumn("withheld", F.col("day") > F.date_sub(last, ahead)).withColumn("season", F.dayofyear("day") % 366)
    seasons = days.where(~F.col("withheld") & F.col("actual").isNotNull()).groupBy("station", "season").agg(
        F.sum("actual").alias("total"), F.count("actual").alias("rows"))
    means = seasons.groupBy("station").agg((F.sum("total") / F.sum("rows")).alias("mean"))
    around = F.explode(F.sequence(F.col("season") - NEARBY_DAYS, F.col("season") + NEARBY_DAYS))
    normals = seasons.withColumn("season", around).groupBy("station", F.pmod("season", F.lit(366)).alias("season")).agg(
        F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    number = lambda name: F.coalesce(name, F.lit(0))
    return days.where("withheld").join(means, "station").join(normals, ["station", "season"], "left").select(
        "station", F.col("day").alias("date"), "actual",
        ((number("total") + MEAN_WEIGHT * F.col("mean")) / (number("rows") + MEAN_WEIGHT)).alias("forecast"))


def weather_temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's mean temperature forecast 90 days ahead."""
    return temperature_forecast(table(spark, folder, "weather_lines"))


# A DuckDB statement of the station months, given the lines' rows and origins as ``rows``.
STATION_MONTHS_SQL = r"""
WITH days AS (
  SELECT *, TRY_CAST(trim("Date") AS DATE) AS day,
    CASE WHEN len(string_split(file_name, '/')) > 2 THEN string_split(file_name, '/')[2] END AS station
  FROM rows WHERE regexp_full_match(trim("Date"), '\d{4}-\d{2}-\d{2}')
), latest AS (
  SELECT * FROM days WHERE day IS NOT NULL QUALIFY row_number() OVER
    (PARTITION BY station, day ORDER BY arrived DESC, file_name DESC, line_no DESC) = 1
), months AS (
  SELECT station, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
    avg(TmeanF) AS tmean_f, sum(PrcpIn) AS prcp_in, sum(SnowIn) AS snow_in, sum(HDD) AS hdd
  FROM latest GROUP BY ALL
)
SELECT *, avg(tmean_f) OVER (PARTITION BY station, month(month)) AS normal_f FROM months
"""
