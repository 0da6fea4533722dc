import random

import pytest
from pyspark.sql import functions as F

from feedwright.llm.shards import balanced_shards

SCHEMA = "doc_id long, size long, shard string, text string"


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_contiguous_and_even(spark, shards):
    rng = random.Random(4)
    rows = [(rng.choice([None, i, 5]), rng.choice([8, 100, 3000]), "clash", None) for i in range(1500)]
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(6), F.col("size"), ["doc_id", "size"], shards)
    assert sorted(found.columns) == ["doc_id", "shard", "size", "slot", "text"]
    placed = sorted((r.shard, r.slot, -1 if r.doc_id is None else r.doc_id, r.size) for r in found.collect())
    want, upto, total = [], 0, sum(r[1] for r in rows)
    for doc, size in sorted((-1 if r[0] is None else r[0], r[1]) for r in rows):
        shard = upto * shards // total
        want.append((shard, sum(w[0] == shard for w in want), doc, size))
        upto += size
    assert placed == want


def test_one_large_row_and_none(spark):
    rows = [(1, 10, "", ""), (2, 1000, "", ""), (3, 10, "", "")]
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA), F.col("size"), ["doc_id"], 4).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in found} == {(1, 0, 0), (2, 0, 1), (3, 3, 0)}
    assert balanced_shards(spark.createDataFrame([], SCHEMA), F.col("size"), ["doc_id"], 4).collect() == []
