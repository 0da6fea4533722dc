"""Weather rows to numbers, and the reproducible hash split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.schemas import WEATHER_COLUMNS

# Features of the snowfall model, and its label.  Date is not a feature.
FEATURES = ("TmaxF", "TminF", "TmeanF", "PrcpIn", "CDD", "HDD", "GDD")
LABEL = "SnowIn"

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def to_number(c: Column | str) -> Column:
    """Text to double, ignoring surrounding white space.

    Null, empty text, the markers ``M`` (missing) and ``T`` (trace) and any
    other text that is not a plain decimal number give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def weather_features(rows: DataFrame) -> DataFrame:
    """Date as text and the eight measurements as doubles; nothing imputed or dropped."""
    return rows.select(
        "Date", *[to_number(c).alias(c) for c in WEATHER_COLUMNS if c != "Date"]
    )


def hash_side(
    columns: Sequence[str],
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 1,
    names: Sequence[str] = ("train", "holdout"),
) -> Column:
    """The split side of a row, from a seeded hash of its ``columns``.

    The side depends only on the row's values and the seed, so reruns, other
    partitionings and streams agree, and identical rows share a side.  Unlike
    ``randomSplit`` it needs no sort and works on streaming frames.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    bucket = F.pmod(F.xxhash64(F.lit(f"split-seed:{seed}"), *[F.col(c) for c in columns]),
                    F.lit(10_000)) / F.lit(10_000.0)
    # Side i takes the buckets below the sum of the first i+1 weights.
    cumulative = []
    acc = 0.0
    for weight in weights[:-1]:
        acc += weight / total
        cumulative.append(acc)
    side = F.lit(names[-1])
    for edge, name in reversed(list(zip(cumulative, names[:-1]))):
        side = F.when(bucket < F.lit(edge), F.lit(name)).otherwise(side)
    return side


def hash_split(df: DataFrame, columns: Sequence[str] | None = None,
               weights: Sequence[float] = (0.8, 0.2), seed: int = 1,
               names: Sequence[str] = ("train", "holdout")) -> DataFrame:
    """``df`` with a ``side`` column; by default every column feeds the hash."""
    return df.withColumn("side", hash_side(columns or df.columns, weights, seed, names))


def random_sides(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 1,
                 names: Sequence[str] = ("train", "holdout")) -> DataFrame:
    """``df`` with a ``side`` column from Spark's ``randomSplit`` (batch frames only).

    Sides depend on the partitioning and row order of ``df``, so a rerun
    after a repartition can move rows; prefer :func:`hash_split`, which also
    works on streams.
    """
    parts = df.randomSplit(list(weights), seed)
    out = None
    for part, name in zip(parts, names):
        labelled = part.withColumn("side", F.lit(name))
        out = labelled if out is None else out.unionByName(labelled)
    return out
