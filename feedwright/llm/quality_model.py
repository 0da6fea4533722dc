"""A quality classifier on document statistics: kernel ridge regression with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.texts import WHITE, chunks, joined_words, mixed, packed
from feedwright.plans.common import table
from feedwright.session import work_root

#: Random Fourier features, width of the Gaussian kernel in standard deviations, and ridge penalty.
FEATURES = 128
WIDTH = 3.0
PENALTY = 1.0

#: Parts of the labelled rows; each is scored by a model of the others to fit the calibration.
FOLDS = 4

_BYTES = {
    "capitals": range(0x41, 0x5B), "letters": range(0x61, 0x7B), "digits": range(0x30, 0x3A), "lines": b"\n",
    "stops": b".,;:'\"()-", "marks": b"!?", "symbols": b"#*$%&|<>@^~_=+/\\{}[]`", "other": range(0x80, 0x100),
}
STATISTICS = ("length", "word_length", "repeated_next", "repeated_pairs", *_BYTES)


def _statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text: shares of its bytes and of its words."""
    data, offsets = packed(texts, end="\n")
    _, starts, first = joined_words(data, offsets)
    size = np.maximum(np.diff(offsets) - 1, 1)
    words = np.diff(first)
    per_text = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed((~WHITE[data] * (data.astype(np.uint64) + np.uint64(1)))), out=total[1:])
    word_at = np.flatnonzero(~WHITE[data] & np.concatenate([[True], WHITE[data][:-1]]))
    hashes = total[word_at + np.diff(starts) - 1] - total[word_at]  # the same for words of the same letters
    text = np.repeat(np.arange(len(words)), words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    pairs = mixed(hashes + mixed(np.roll(hashes, 1)) + text.astype(np.uint64))
    order = np.argsort(pairs, kind="stable")
    seen = np.zeros(len(hashes), bool)
    seen[order[1:]] = pairs[order[1:]] == pairs[order[:-1]]
    some = np.maximum(words, 1)
    columns = [np.log1p(words), np.log((size + 20) / (words + 4)), per_text(again, first) / some, per_text(seen, first) / some]
    for values in _BYTES.values():
        table_ = np.zeros(256, bool)
        table_[list(values)] = True
        count = per_text(table_[data], offsets) - (1 if 0x0A in values else 0)
        columns.append(np.sqrt(count / (size + 10)))
    return np.stack(columns, axis=1)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``statistics`` of each whole text; null counts as empty."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            values = _statistics(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("row"), lists], ["row", "statistics"])

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "statistics")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(measure, f"row {kind}, statistics array<double>").select("row.*", "statistics").drop("_")


@dataclass
class QualityModel:
    """Scores rows of statistics; see :func:`fit_quality`."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration: raw scores and the shares of good texts that belong to them
    share: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(_fourier((statistics - self.centre) / self.scale) @ self.weights, self.raw, self.share)


def _fourier(x: np.ndarray) -> np.ndarray:
    """Features whose products approximate the Gaussian kernel of ``x``, and a constant."""
    rng = np.random.default_rng(0)
    waves = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.column_stack([np.cos(np.clip(x, -10, 10) @ waves + shifts) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def _arrays(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)


def _normal_equations(rows: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For each fold the products of features with each other and with the label, summed over all rows."""
    wide = FEATURES + 1

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, wide, wide + 1))
        for batch in batches:
            if batch.num_rows:
                z = _fourier((_arrays(batch) - centre) / scale)
                both = np.column_stack([z, batch.column("label").to_numpy()])
                fold = batch.column("fold").to_numpy()
                for f in range(FOLDS):
                    total[f] += z[fold == f].T @ both[fold == f]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FOLDS * wide * (wide + 1))
        for batch in batches:
            for value in batch.column("sums"):
                total += np.frombuffer(value.as_buffer(), float)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    parts = rows.select("statistics", "label", "fold").mapInArrow(sums, "sums binary")
    few = parts.repartition(8).mapInArrow(added, "sums binary").collect()
    return sum(np.frombuffer(r.sums, float) for r in few).reshape(FOLDS, wide, wide + 1)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Learns from ``rows`` with ``statistics``, ``label`` (0 or 1) and ``fold`` (0 to ``FOLDS`` - 1).

    Ridge regression on random Fourier features needs only sums over the rows,
    which each task forms for its own.  Leaving a fold's sums out gives a model
    that hasn't seen it; its scores there, with the labels, fit the isotonic curve
    that turns a score into a share.  Without rows every score is 0.5.
    """
    moments = rows.select(*(F.get("statistics", F.lit(i)).alias(str(i)) for i in range(len(STATISTICS)))).agg(
        F.count("*"), *(f(str(i)) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS)))).first()
    n = len(STATISTICS)
    if not moments[0]:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre, scale = np.array(moments[1:n + 1], float), np.maximum(np.array(moments[n + 1:], float), 1e-3)
    sums = _normal_equations(rows, centre, scale)
    ridge = np.diag([PENALTY] * FEATURES + [1e-6])
    solve = lambda s: np.linalg.solve(s[:, :-1] + ridge, s[:, -1])
    unseen = np.array([solve(sums.sum(axis=0) - own) for own in sums])

    def raw_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = _fourier((_arrays(batch) - centre) / scale)
                raw = (z * unseen[batch.column("fold").to_numpy()]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.round(raw, 3)), batch.column("label")], ["raw", "label"])

    seen = rows.select("statistics", "fold", F.col("label").cast("double").alias("label")).mapInArrow(raw_scores, "raw double, label double")
    bins = seen.groupBy(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")).alias("raw")).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="at", labelCol="label", weightCol="weight").fit(
        VectorAssembler(inputCols=["raw"], outputCol="at").transform(bins))
    return QualityModel(centre, scale, solve(sums.sum(axis=0)), curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1))


def with_score(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` with ``score``, the likelihood of good quality, in place of ``statistics``."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(_arrays(batch)))], ["row", "score"])

    rest = [F.col(f"`{c}`") for c in rows.columns if c not in ("statistics", "score")]
    packed_rows = rows.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), "statistics")
    kind = packed_rows.schema["row"].dataType.simpleString()
    return packed_rows.mapInArrow(add, f"row {kind}, score double").select("row.*", "score").drop("_")


def remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of an id's text modulo ``parts``; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``held_out`` and ``score`` of every document.

    Learns from the ``quality`` of ``labels`` where ``held_out`` (a condition on
    the id) is false.  Ids without a label, null labels and null ids teach nothing.
    """
    work_root(docs.sparkSession)
    rows = text_statistics(docs.select(F.col(id_column), F.col(text).alias("text"))).checkpoint()
    fold = F.pmod(F.xxhash64(id_column), F.lit(FOLDS)).cast("int").alias("fold")
    known = labels.where("quality in (0, 1)").select(id_column, F.col("quality").cast("int").alias("label"))
    learned = rows.join(known, id_column).where(~held_out).select("statistics", "label", fold)
    scored = with_score(rows, fit_quality(learned))
    return scored.select(id_column, F.coalesce(held_out, F.lit(False)).alias("held_out"), "score")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    found = quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), remainder("doc_id", 4) == 2)
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
