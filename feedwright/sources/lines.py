"""Lines of text files: read in byte ranges, so that many tasks share a large file, and written.

Spark's own text readers split files too, but drop a byte-order mark and don't tell
where a line stands, so neither unchanged lines nor "line 1 of each file" can be had
from them.  Here Spark lists the files and deals out the ranges; each task then opens
its files through Arrow's file systems (local and mounted disks, HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a file that one task reads at once.
RANGE_BYTES = 32 << 20

#: Bytes read at once to complete a range's last line.
TAIL_BYTES = 1 << 16

#: What Spark's binary file source tells of a file; its content is read only if it is selected.
FILES = "path string, modificationTime timestamp, length bigint, content binary"

LINES = "path string, at bigint, value binary"


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path``, as Spark writes it, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return LocalFileSystem(), "/" + (rest or scheme).lstrip("/")
    host, _, name = rest.lstrip("/").partition("/")
    store, root = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    return store, f"{root.rstrip('/')}/{name}"


def lines_in_range(path: str, start: int, size: int) -> tuple[int, list[bytes]]:
    """The lines that begin in a range of a file, without their line feeds, and where the first begins.

    The last line is read to its end, however far behind the range that lies.
    """
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        before = min(start, 1)
        file.seek(start - before)
        data = file.read(size + before)
        # A line begins behind each line feed, and at the start of the file.
        begin = data.find(b"\n") + 1 if before else 0
        if before and not begin or begin == len(data):
            return start, []
        parts = [data[begin:]]
        while not parts[-1].endswith(b"\n"):
            more = file.read(TAIL_BYTES)
            if not more:
                break
            parts.append(more[:more.find(b"\n") + 1] or more)
    lines = b"".join(parts).split(b"\n")
    return start - before + begin, lines if lines[-1] else lines[:-1]


def write_files(lines: DataFrame, folder: str) -> int:
    """Write one text file for each run of equal ``file`` in a partition of ``lines``; returns how many.

    ``lines`` has the columns ``place`` (a folder within ``folder``), ``file`` and ``line``.  A file
    is named after a hash of ``file``, and has a hidden name until it is complete, so a task that
    is run again replaces its own files.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        current, out, hidden, target, files = None, None, "", "", 0
        for batch in batches:
            for place, file, line in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or file != current:
                    if out is not None:
                        out.close()
                        store.move(hidden, target)
                    store.create_dir(f"{root}/{place}", recursive=True)
                    name = hashlib.sha256(str(file).encode()).hexdigest()
                    hidden, target = f"{root}/{place}/_{uuid.uuid4().hex}", f"{root}/{place}/{name}.txt"
                    current, out, files = file, store.open_output_stream(hidden, buffer_size=TAIL_BYTES), files + 1
                out.write((line or b"") + b"\n")
        if out is not None:
            out.close()
            store.move(hidden, target)
        yield pa.RecordBatch.from_arrays([pa.array([files], pa.int64())], ["files"])

    columns = lines.select("place", "file", F.col("line").cast("binary"))
    return columns.mapInArrow(write, "files bigint").agg(F.sum("files")).first()[0] or 0


def file_lines(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of ``files`` (``path``, ``length``), batch or stream: ``path``, ``at`` and ``value``.

    ``at`` is the line's first byte in the file, 0 for line 1.  ``value`` has the line's bytes
    unchanged but for the line feed that ends it; blank lines are lines too.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                first, lines = lines_in_range(path, start, range_bytes)
                sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(lines), pa.string()), pa.array(first + np.cumsum(sizes) - sizes), pa.array(lines, pa.binary())],
                    ["path", "at", "value"])

    ranges = files.where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    tasks = files.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(tasks).mapInArrow(read, LINES)
