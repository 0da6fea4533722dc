"""The pipeline's stages on small tables with odd rows."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture()
def docs(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 120), rng.choice(["en", "de", None]), rng.choice(["web", "books", None]), None) for i in range(60)]
    odd = [(100, None, None, None, None), (101, "", "en", "web", 0), (102, "$ " * 300, "en", "web", 600), rows[3], rows[3],
           (None, rows[4][1], "en", "web", 5), (103, rows[5][1], "en", "books", 5)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_stages_hand_on_documents(spark, docs, tmp_path):
    kept = docs.withColumn("row", docs.doc_id).withColumn("spans", docs.lang)
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert set(columns) <= set(kept.columns) and kept.count() > 30, name
        assert kept.where("text LIKE '$ $%'").count() == 0
        if name == "near duplicates":
            assert kept.count() == kept.select("text").distinct().count()


def test_stages_take_an_empty_table(spark, tmp_path):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_passages_of_51_words_go_from_all_documents(spark, tmp_path):
    rng = random.Random(8)
    passage = prose(rng, 51)
    own = [(f"{prose(rng, 80)} {i}", f"{i} {prose(rng, 80)}") for i in range(6)]  # different right beside the passage
    assert 280 <= len(passage) < 400
    rows = [(i, f"{a}\n{passage}\n{b}", "en", "web", None) for i, (a, b) in enumerate(own)]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in cut} == {i: a + b for i, (a, b) in enumerate(own)}
    assert all(r.n_chars == len(r.text) for r in cut)
