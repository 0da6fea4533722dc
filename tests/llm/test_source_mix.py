import random

import numpy as np
import pytest

from feedwright.llm import source_mix as mix

SCHEMA = "doc_id long, text string, source string, size int, shards string"


def made_up_documents():
    rng = random.Random(7)
    rows = [(i, "w " * rng.choice([0, 3, 50, 400]), rng.choice(["a", "a", "a", "b", "é", "z", None]), 1, "clash") for i in range(3000)]
    return rows + [(None, None, "z", None, None), (5000, " only  one ", "tiny", 1, ""), (5000, " only  one ", "tiny", 1, "")]


def test_targets_are_capped_and_reshared():
    assert mix.capped_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mix.capped_targets([10, 500, 500], [5, 2, 1]) == pytest.approx([30, 980 * 2 / 3, 980 / 3])
    assert mix.capped_targets([0, 7], [5, 2]) == [0, 7]
    assert mix.capped_targets([], []) == []


def test_quotas_are_exact_and_shards_even():
    quotas = np.array([1000, 0, 37, 2100])
    dealt = mix.split_quotas(quotas, 13, np.random.default_rng(1))
    assert dealt.shape == (13, 4) and dealt.sum(axis=0).tolist() == quotas.tolist() and dealt.min() >= 0
    assert np.ptp(dealt.sum(axis=1)) <= 2


def test_mix_comes_near_its_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = lambda d: mix.planned_mix(d, mix.word_count(), mix.five_two_one)
    found = plan(docs).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, plan(docs.repartition(7)).collect()))
    assert len(found) == len(rows)
    by_source = {}
    for r in found:
        assert r.size == len((r.row.text or "").split()) and len(r.shards) <= 3
        by_source.setdefault(r.row.source, []).append(r)
    for source, own in by_source.items():
        taken = sum(r.size * len(r.shards) for r in own)
        assert own[0].source_size == sum(r.size for r in own)
        assert taken <= own[0].target + 1e-6 and (source == "tiny" or taken >= own[0].target - 60)
    whole = mix.mixed_documents(docs, mix.word_count(), mix.five_two_one)
    assert whole.columns == docs.columns and whole.count() == sum(len(r.shards) for r in found)


def test_report_names_a_shard_for_each_time_taken(spark, tmp_path):
    spark.createDataFrame(made_up_documents(), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    dealt = {}
    for r in mix.mix_report(spark, str(tmp_path)).collect():
        shards = [int(s) for s in r.shards.split(",") if s]
        assert r.taken == r.size * len(shards)
        for shard in shards:
            dealt[shard] = dealt.get(shard, 0) + r.size
    assert set(dealt) == set(range(64))


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix.mixed_documents(empty, mix.word_count(), mix.five_two_one).collect() == []
