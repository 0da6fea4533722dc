"""Prepares a training corpus from a table of documents, stage by stage.

Each stage gets the documents that the one before it has kept, and its result is
written before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import bpe, quality_rules, simhash, source_mix, suffix_dedup
from feedwright.plans.common import table
from feedwright.session import scratch_path


def keep_by_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers."""
    return quality_rules.passing_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 280 bytes or more, about 50 words, that occur more than once.

    ``n_chars`` is set to the length of what is left.
    """
    rest = suffix_dedup.drop_repeated_text(docs, window=280)
    return rest.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the shares that their sources are to have; some more than once, some not at all."""
    return source_mix.mixed_documents(docs, source_mix.word_count(), source_mix.five_two_one)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the token ids of their texts, and the text that these stand for."""
    return bpe.encode_texts(docs, bpe.vocabulary(), decoded="decoded")


STAGES = [
    ("quality rules", keep_by_quality_rules),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
