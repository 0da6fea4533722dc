"""Folders of files: CSV and text streams, and landing a lines table as files.

Readers look into sub-folders (``recursiveFileLookup``), so a landing folder
may be organised in any way; folder names are never read as columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.schemas import WEATHER
from feedwright.sources.lines import FILES, file_lines, write_files

#: Streams read every new file, however far its date lies behind the newest one's.
#: Moved and copied files keep their dates, and Spark's own limit is 7 days.
ANY_AGE = "36500d"

#: Quotes inside a quoted field are doubled, a backslash is a character like any
#: other, and only an empty field without quotes is null.
CSV_FIELDS = {"escape": '"', "nullValue": "\u0000"}

#: Lines that hold more than white space and control characters.
NOT_BLANK = r"[^\x00-\x20]"


def _files(reader, folder: str) -> DataFrame:
    return reader.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true").load(folder)


def _new_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None, max_file_age: str) -> DataFrame:
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _files(reader, folder)


def _parsed(line: str, schema: StructType) -> Column:
    return F.from_csv(line, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), CSV_FIELDS)


def _csv_file_rows(files: DataFrame, schema: StructType, header: bool) -> DataFrame:
    text = F.col("value").cast("string")
    if header:
        lines = file_lines(files).where("at > 0").select(text.alias("line"))
    else:
        lines = file_lines(files).select(F.when(F.col("at") == 0, F.ltrim(text, F.lit("\ufeff"))).otherwise(text).alias("line"))
    ended = F.regexp_replace("line", r"\r\z", "").alias("line")  # line feeds may follow carriage returns
    return lines.select(ended).where(F.col("line").rlike(NOT_BLANK)).select(_parsed("line", schema).alias("_fields")).select("_fields.*")


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = WEATHER,
    header: bool = True,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """New CSV files in ``folder`` as a stream, under a declared schema.

    With ``header`` line 1 of each file is skipped, whatever it holds; header names are
    ignored and fields bind by position.  Fields are split at commas outside
    double quotes with quotes removed and nothing trimmed; an empty unquoted
    field is null.  Short lines are padded with nulls and fields past the
    schema are dropped.  Lines that are empty or blank give no row.
    """
    return _csv_file_rows(_new_files(spark, folder, max_files_per_trigger, max_file_age), schema, header)


def read_csv_table(spark: SparkSession, folder: str, schema: StructType = WEATHER,
                   header: bool = True) -> DataFrame:
    """The CSV files in ``folder`` now, read as :func:`read_csv_stream` reads them."""
    return _csv_file_rows(_files(spark.read, folder), schema, header)


def csv_rows(lines: DataFrame, schema: StructType = WEATHER, keep: Sequence[str] = ()) -> DataFrame:
    """The rows that the files of a lines table hold, read as :func:`read_csv_stream` reads files.

    The lines are parsed where they are; line 1 of every file is skipped whatever it
    holds.  ``keep`` names columns of ``lines`` put in front of the fields.
    """
    body = lines.where(F.col("line_no") > 1).where(F.col("line").rlike(NOT_BLANK))
    return body.select(*keep, _parsed("line", schema).alias("_fields")).select(*keep, "_fields.*")


def read_lines_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """New text files in ``folder`` as a stream of lines (column ``value``).

    Every line is a row, blank ones included, with its text unchanged apart
    from the line feed: byte-order marks and repeated lines stay.  Large files
    are read by many tasks.
    """
    files = _new_files(spark, folder, max_files_per_trigger, max_file_age)
    return file_lines(files).select(F.col("value").cast("string").alias("value"))


def land_lines(
    lines: DataFrame,
    folder: str,
    file_col: str = "file_name",
    order_col: str = "line_no",
    line_col: str = "line",
    buckets: int = 32,
) -> str:
    """Write a lines table into ``folder`` as text files, one per file name.

    Each file holds its lines in ``order_col`` order, one per line.  All lines
    of a file go to one task (files are bounded: one source, one period) and
    are sorted there; many tasks write files side by side.  Files are spread
    over ``buckets`` sub-folders, and ``buckets`` folders in each of these, by a
    hash of their name.  So no folder holds many sub-folders, and a stream lists
    the landing folder in the driver instead of starting a listing job every
    trigger.  The files are written to a hidden folder first and then moved into
    ``folder`` with one rename, so a stream watching ``folder`` sees all of them
    or none.  Existing files are kept.  Returns the sub-folder that received the
    files.
    """
    spark = lines.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism * 4)
    tag = uuid.uuid4().hex[:12]
    incoming, landed = f"{folder}/_incoming-{tag}", f"{folder}/landed-{tag}"
    place = F.pmod(F.xxhash64(file_col), F.lit(int(buckets) ** 2))
    make_folder(spark, incoming)
    write_files(
        lines.select(
            F.concat_ws("/", F.floor(place / int(buckets)), place % int(buckets)).alias("place"),
            F.col(file_col).alias("file"), F.col(order_col).alias("order"), F.col(line_col).alias("line"),
        )
        .repartition(tasks, "file")
        .sortWithinPartitions("file", "order"),
        incoming,
    )
    move_folder(spark, incoming, landed)
    return landed


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path``, on any Hadoop-compatible file system."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(hpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder into a watched folder with one rename.

    Writers put a complete set of files elsewhere first; one rename then makes
    them all visible at once where the file system renames folders in one step,
    as HDFS and local disks do.  An object store copies file by file, so a stream
    that runs meanwhile may take them in several batches.
    """
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    src, dst = path(source), path(target)
    fs = src.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath))


def read_back(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows a job wrote to ``folder``, under a declared schema.

    A folder a stream never wrote to (no data arrived) reads as no rows.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (none if it does not exist)."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
