import os
import random

import numpy as np
from pyspark.sql import functions as F

from feedwright.llm import quality_model as quality

DOCS = "doc_id long, text string, score int, statistics string"


def test_separates_made_up_junk(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
    rows, labels = [(-1, None, 0, ""), (-2, "", 0, ""), (None, "a text", 0, ""), (-3, "x" * 200_000, 0, "")], [(None, 1), (-1, None)]
    for i in range(1200):
        words = [word() for _ in range(rng.randint(20, 200))]
        if good := rng.random() < 0.7:
            text = " ".join(words)
        else:
            text = rng.choice([" ".join(words).upper(), "## ".join(words), " ".join(w for w in words for _ in range(5))])
        rows.append((i, text, 0, "clash"))
        labels.append((i, int(good)))
    docs, known = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality.quality_scores(docs, known, quality.remainder("doc_id", 4) == 2).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    truth = dict(labels)
    tested = [(r.score >= 0.7) == truth[r.doc_id] for r in found if r.held_out and r.doc_id is not None and r.doc_id >= 0]
    assert len(tested) > 200 and np.mean(tested) > 0.97


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text", 0, "")], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.quality_scores(docs, none, F.lit(False)).collect()] == [0.5]
    assert quality.quality_scores(docs.limit(0), none, F.lit(False)).collect() == []


def test_held_out_accuracy_on_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.quality_report(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    good, bad = (found[found.quality == q].predicted == q for q in (1, 0))
    assert good.mean() > 0.97 and bad.mean() > 0.9
