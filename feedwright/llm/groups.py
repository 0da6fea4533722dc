"""Comparing the members of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, members: Column, item: Column, limit: int) -> DataFrame:
    """Deals large groups into parts, with a cell (``p``, ``q``) for each pair of parts.

    ``members`` is the size of a row's group (null: small) and ``item`` says which
    rows go together.  A group of up to ``limit`` rows is one cell; of a larger
    one, every two rows still meet in some cell, of about 2 * ``limit`` rows.
    """
    parts = F.coalesce(F.ceil(members / limit), F.lit(1)).cast("int")
    return (rows.withColumn("p", F.pmod(F.xxhash64(item), parts).cast("int"))
            .withColumn("q", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumns({"p": F.least("p", "q"), "q": F.greatest("p", "q")}))


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str], limit: int,
                 weights: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.Table]:
    """Tables of whole groups from rows that are sorted by ``key``.

    A table ends at the first change of group after ``limit`` weight.
    """
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy() for k in key]
        new = np.any([x[1:] != x[:-1] for x in values], axis=0)
        starts = (np.flatnonzero(new) + 1).tolist()
        if last is not None and last != [x[0] for x in values]:
            starts = [0, *starts]
        upto = np.concatenate([[0], np.cumsum(weights(batch), dtype=np.int64)])
        begin = 0
        for at in starts:
            if size + upto[at] - upto[begin] >= limit:
                yield pa.Table.from_batches([*held, batch.slice(begin, at - begin)])
                held, size, begin = [], 0, at
        held.append(batch.slice(begin))
        size += int(upto[-1] - upto[begin])
        last = [x[-1] for x in values]
    if held:
        yield pa.Table.from_batches(held)
