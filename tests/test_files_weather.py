import math

from pyspark.sql import functions as F

from feedwright.operators.features import FEATURES, hash_split, to_number, weather_features
from feedwright.plans import weather
from feedwright.schemas import WEATHER_COLUMNS
from feedwright.sources import land_lines, read_csv_stream, read_csv_table
from feedwright.sources.lines import file_lines
from feedwright.sources.files import _files, csv_rows
from feedwright.streaming import run_available, to_folder
from helpers import lines

# Invented weather rows, including the markers T (trace) and M (missing).
WEATHER_FILE = [
    "Date,TmaxF,TminF,TmeanF,PrcpIn,SnowIn,CDD,HDD,GDD",
    "2016-01-07,30,18,24,0.21,2.1,0,41,0",
    "2016-01-08,M,20,27,T,0.0,0,38,0",
    "2016-01-09,33,21,27,0.05,M,0,38,0",
    "2016-07-04,88,68,78,0.00,0.0,13,0,28",
    "2016-07-05,85,65",
]


def test_csv_folder_reads_declared_schema(spark, work):
    odd = ["﻿date,tmax", '2016-01-10,"31", 20,,0.1,1.0,0,40,0,note with, commas',
           "", " ", "2016-01-11,30,20,25,0.1,1.0,0,40,0"]
    land_lines(lines(spark, {"wx/A/2016.csv": WEATHER_FILE, "wx/B/2016.csv": odd}),
               f"{work}/landing")
    rows = read_csv_table(spark, f"{work}/landing")
    assert rows.columns == list(WEATHER_COLUMNS)
    got = {tuple(r) for r in rows.collect()}
    assert len(rows.collect()) == 7
    assert ("2016-07-05", "85", "65", None, None, None, None, None, None) in got
    assert ("2016-01-10", "31", " 20", None, "0.1", "1.0", "0", "40", "0") in got
    streamed = read_csv_stream(spark, f"{work}/landing")
    run_available(to_folder(streamed, f"{work}/echo", f"{work}/ck"))
    assert {tuple(r) for r in spark.read.parquet(f"{work}/echo").collect()} == got


def test_lines_parsed_in_place_read_like_files(spark, work):
    # Made-up fields: a backslash before a closing quote, doubled quotes, quoted and unquoted nothing.
    table = lines(spark, {"wx/A/2016.csv": WEATHER_FILE,
                          "wx/B/2016.csv": ["h", '"a\\",5,6', '"x""y","",', "", "  ", " p , q"]})
    land_lines(table, f"{work}/landing")
    files = sorted(map(repr, read_csv_table(spark, f"{work}/landing").collect()))
    assert sorted(map(repr, csv_rows(table).collect())) == files and len(files) == 8
    # Line 1 is skipped even when it is blank.
    assert [r.Date for r in csv_rows(lines(spark, {"f": ["", "a,b"]})).collect()] == ["a"]


def test_lines_round_trip_keeps_every_byte(spark, work):
    from feedwright.sources import read_lines_stream

    body = ["﻿1,2026-01-01 00:00:00,Leak,Valve open", "# gateway comment", "",
            "2,x,Heat,High ", "2,x,Heat,High ", "�,odd", ""]
    land_lines(lines(spark, {"feeds/gw1/20260101.log": body}), f"{work}/landing")
    run_available(to_folder(read_lines_stream(spark, f"{work}/landing"), f"{work}/out",
                            f"{work}/ck"))
    got = sorted(r.value for r in spark.read.parquet(f"{work}/out").collect())
    assert got == sorted(body)


def test_a_large_file_is_read_by_several_tasks(spark, work):
    # Made-up log: a byte-order mark, blank lines, repeats, and one line longer than a range.
    body = ["\ufeff1,a", "", "", "2,b", "2,b", "x" * 700, *(f"{i},c" for i in range(300)), " "]
    land_lines(lines(spark, {"gw.log": body}), f"{work}/landing")
    files = _files(spark.read, f"{work}/landing")
    rows = file_lines(files, range_bytes=100).withColumn("task", F.spark_partition_id()).collect()
    assert [r.value.decode() for r in sorted(rows, key=lambda r: r.at)] == body
    assert len({r.task for r in rows}) > 2


def test_streams_skip_line_1_even_if_blank(spark, work):
    table = lines(spark, {"a.csv": ["", "1,2", "3"], "b.csv": [" ", "", "4,5"], "c.csv": ["h", "6\r"], "d.csv": ["x"], "e.csv": []})
    land_lines(table, f"{work}/landing")
    run_available(to_folder(read_csv_stream(spark, f"{work}/landing"), f"{work}/rows", f"{work}/ck"))
    assert sorted(r.Date for r in spark.read.parquet(f"{work}/rows").collect()) == ["1", "3", "4", "6"]
    headless = read_csv_table(spark, f"{work}/landing", header=False)
    assert sorted(r.Date for r in headless.collect()) == ["1", "3", "4", "6", "h", "x"]


def test_to_number(spark):
    values = ["30", " 0.21", "T", "M", "", None, "-3.5", ".5", "1e3", "NaN", "12a"]
    got = [r.x for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(to_number("s").alias("x")).collect()]
    assert got == [30.0, 0.21, None, None, None, None, -3.5, 0.5, None, None, None]


def test_features_cast_markers_to_null(spark):
    rows = spark.createDataFrame([tuple(line.split(",") + [None] * (9 - len(line.split(","))))
                                  for line in WEATHER_FILE[1:]],
                                 ",".join(f"{c} string" for c in WEATHER_COLUMNS))
    feats = weather_features(rows).collect()
    assert feats[1].TmaxF is None and feats[1].PrcpIn is None and feats[2].SnowIn is None
    assert sum(r.SnowIn is not None for r in feats) == 3
    assert feats[4].TmeanF is None


def test_hash_split_is_stable_disjoint_and_balanced(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("a"),
                                   (F.col("id") % 7).cast("string").alias("b"))
    one = hash_split(df, ["a", "b"])
    two = hash_split(df.repartition(13), ["a", "b"])
    assert one.exceptAll(two).count() == 0
    n = one.count()
    share = one.where(F.col("side") == "train").count() / n
    assert abs(share - 0.8) <= max(0.01, 3 * math.sqrt(0.16 / n))
    assert one.where(~F.col("side").isin("train", "holdout")).count() == 0
    dup = hash_split(df.union(df), ["a", "b"]).groupBy("a", "b").agg(
        F.countDistinct("side").alias("sides"))
    assert dup.where("sides > 1").count() == 0


def _synthetic(spark, n=3000):
    # Made-up daily weather: snow falls when it is cold and wet.
    t = (F.col("id") * 37 % 60).cast("double") + 5
    p = (F.col("id") * 11 % 9).cast("double") / 10
    snow = F.when(t <= 32, p * 10).otherwise(F.lit(0.0))
    df = spark.range(n).select(
        t.alias("TmaxF"), (t - 10).alias("TminF"), (t - 5).alias("TmeanF"), p.alias("PrcpIn"),
        F.greatest(t - 65, F.lit(0.0)).alias("CDD"), F.greatest(65 - t, F.lit(0.0)).alias("HDD"),
        F.greatest(t - 50, F.lit(0.0)).alias("GDD"), snow.alias("SnowIn"))
    return df.withColumn("TmaxF", F.when(F.col("TminF") % 13 == 0, None).otherwise(F.col("TmaxF")))


def test_training_frame_has_no_nulls(spark):
    data = _synthetic(spark, 400)
    filled = weather.fill_means(data)
    assert filled.where(" OR ".join(f"{c} IS NULL" for c in FEATURES)).count() == 0
    mean_tmax = data.agg(F.avg("TmaxF")).first()[0]
    nulls = data.where(F.col("TmaxF").isNull()).count()
    assert nulls > 0
    assert filled.where(F.col("TmaxF") == mean_tmax).count() >= nulls


def test_landed_files_keep_line_order(spark, work):
    body = [f"line {i:04d}" for i in range(500)]
    files = {f"feeds/gw{g}/2026010{g}.log": body for g in range(5)}
    folder = land_lines(lines(spark, files), f"{work}/landing")
    import glob

    written = glob.glob(f"{folder.replace('file:', '')}/*/*/*.txt")
    assert len(written) == 5
    for path in written:
        with open(path, encoding="utf-8") as f:
            assert f.read().splitlines() == body


def test_a_stream_of_many_files_starts_few_tasks(spark, work):
    land_lines(lines(spark, {f"{i}.csv": ["h", str(i)] for i in range(150)}), f"{work}/landing")
    query = run_available(to_folder(read_csv_stream(spark, f"{work}/landing"), f"{work}/rows", f"{work}/ck"))
    assert sorted(int(r.Date) for r in spark.read.parquet(f"{work}/rows").collect()) == list(range(150))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 100


def test_random_sides_cover_the_rows(spark):
    from feedwright.operators.features import random_sides

    df = spark.range(5000)
    sides = random_sides(df)
    assert sides.count() == 5000 and sides.select("id").distinct().count() == 5000
    share = sides.where(F.col("side") == "train").count() / 5000
    assert 0.75 < share < 0.85


def test_folder_helpers(spark, work):
    from feedwright.sources import folder_names, path_exists, read_back

    assert not path_exists(spark, f"{work}/nothing")
    assert folder_names(spark, f"{work}/nothing") == []
    assert read_back(spark, f"{work}/nothing", "a int").count() == 0
    spark.range(3).selectExpr("CAST(id AS INT) AS a").write.parquet(f"{work}/t/batch_id=1")
    spark.range(2).selectExpr("CAST(id AS INT) AS a").write.parquet(f"{work}/t/batch_id=2")
    assert sorted(folder_names(spark, f"{work}/t")) == ["batch_id=1", "batch_id=2"]
    assert read_back(spark, f"{work}/t", "a int, batch_id int").count() == 5


def test_quoted_fields_keep_their_text(spark, work):
    from pyspark.sql.types import StringType, StructType

    from feedwright.sources.files import read_csv_table

    # Made-up fields: a backslash before a closing quote, a doubled quote, quoted and unquoted nothing.
    with open(f"{work}/a.csv", "w") as f:
        f.write('h,h,h\n"a\\",5,6\n"x""y","",\n')
    schema = StructType().add("a", StringType()).add("b", StringType()).add("c", StringType())
    rows = {tuple(r) for r in read_csv_table(spark, f"{work}/a.csv", schema).collect()}
    assert rows == {("a\\", "5", "6"), ('x"y', "", None)}
