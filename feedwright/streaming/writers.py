"""A row writer that publishes a stream's rows to a folder topic from the executors.

It is the ``ForeachWriter`` path: Spark calls ``open`` once per partition and
epoch, ``process`` for every row and ``close`` at the end, on the executors.
Rows are buffered in Arrow batches and written as one Parquet file per
query, partition and epoch, named after all three, so a retried epoch replaces
its own file and no other query's.  A file has a hidden name until it is
complete.  Prefer :func:`feedwright.streaming.to_topic` for bulk output; this writer
suits small outputs and custom per-row delivery.
"""

from __future__ import annotations

import datetime as dt
import sys
import uuid

from pyspark import cloudpickle

# Ship this module's code with the writer, so executors need not have the
# package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class TopicRowWriter:
    """Publish each row's ``value`` (and ``key``) to the folder topic ``folder``.

    ``tag`` names the query; queries that write to one topic need different tags.
    """

    def __init__(self, folder: str, topic: str, value: str = "value", key: str | None = None,
                 tag: str = "rows"):
        self.tag = tag
        self.folder = folder
        self.topic = topic
        self.value = value
        self.key = key

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        self._keys, self._values = [], []
        target = f"{_local(self.folder)}/seg-{self.tag}-{epoch_id:012d}/part-{partition_id:05d}.parquet"
        fs, path = pafs.FileSystem.from_uri(target) if "://" in target else (
            pafs.LocalFileSystem(), target)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self._schema = pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
            ("partition", pa.int32()), ("offset", pa.int64()),
            ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
        ])
        parent, _, name = path.rpartition("/")
        self._fs, self._path, self._hidden = fs, path, f"{parent}/_{uuid.uuid4().hex}-{name}"
        self._out = pq.ParquetWriter(self._hidden, self._schema, filesystem=fs)
        return True

    @staticmethod
    def _bytes(v):
        if v is None or isinstance(v, (bytes, bytearray)):
            return None if v is None else bytes(v)
        return str(v).encode("utf-8")

    def process(self, row) -> None:
        self._keys.append(self._bytes(row[self.key]) if self.key else None)
        self._values.append(self._bytes(row[self.value]))
        if len(self._values) >= _BATCH_ROWS:
            self._flush()

    def _flush(self) -> None:
        import pyarrow as pa

        n = len(self._values)
        if n == 0:
            return
        now = dt.datetime.now(dt.timezone.utc)
        batch = pa.record_batch([
            pa.array(self._keys, pa.binary()), pa.array(self._values, pa.binary()),
            pa.array([self.topic] * n, pa.string()), pa.nulls(n, pa.int32()),
            pa.nulls(n, pa.int64()), pa.array([now] * n, pa.timestamp("us", tz="UTC")),
            pa.array([0] * n, pa.int32()),
        ], schema=self._schema)
        self._out.write_batch(batch)
        self._keys, self._values = [], []

    def close(self, error) -> None:
        try:
            if error is None:
                self._flush()
        finally:
            self._out.close()
        if error is not None:
            self._fs.delete_file(self._hidden)
            raise error
        self._fs.move(self._hidden, self._path)
