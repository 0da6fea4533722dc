"""License labels by diagonal voting of word k-grams against license templates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.llm.texts import LOWER, chunks, mixed, packed, row_key
from feedwright.plans.common import table

#: Phrases that name a license; where all words stand consecutively, the label holds.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening or characteristic sentences of public licenses, as usually quoted in files.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in "
                "compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "all-rights-reserved": "all rights reserved no part of this publication may be reproduced",
}

_CC = "this work is licensed under a creative commons attribution{} 4 0 international license"
_CC_TERMS = {"sa": "sharealike", "nd": "noderivatives", "nc": "noncommercial", "nc-sa": "noncommercial sharealike",
             "nc-nd": "noncommercial noderivatives"}

#: More texts by which licenses are named: short notices, other spellings, and licenses that
#: differ from one above by a word or two, so that each text gets the label that fits it best.
NOTICES = {
    "under the gnu general public license": "gpl",
    "under the gnu lesser general public license": "lgpl",
    "under the gnu affero general public license": "agpl",
    TEMPLATES["gpl"].replace("gnu general", "gnu lesser general"): "lgpl",
    TEMPLATES["gpl"].replace("gnu general", "gnu affero general"): "agpl",
    "under the terms of the mit license": "mit",
    "under the apache license": "apache-2",
    "under the bsd license": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "all rights reserved": "all-rights-reserved",
    "licensed under cc by 4 0": "cc-by",
    **{f"licensed under cc by {terms.replace('-', ' ')} 4 0": f"cc-by-{terms}" for terms in _CC_TERMS},
    **{_CC.format(" " + words): f"cc-by-{terms}" for terms, words in _CC_TERMS.items()},
    **{_CC.format(" " + words.replace("noncommercial", "non commercial").replace("sharealike", "share alike")
                  .replace("noderivatives", "no derivatives")): f"cc-by-{terms}" for terms, words in _CC_TERMS.items()},
}

#: Words of a k-gram; no phrase, template or notice is shorter.
GRAM = 3

#: Words that are handed on together.
BLOCK = 64

#: Diagonals at most so far apart belong to one match: words were added or left out between them.
DRIFT = 3

#: Share of a template's words that a match has to have in order, and that its k-grams have to cover
#: before the words are compared.
COVERAGE = 0.8
VOTES = 0.5

#: Bytes of words: ASCII letters and digits, and all of any other character.
_WORD = np.ones(256, bool)
_WORD[:128] = [chr(c).isalnum() for c in range(128)]
_BASE = 0x9E3779B97F4A7C15


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and the number of each text's first word (all words last)."""
    data, offsets = packed(texts, end="\n")
    data = LOWER[data]
    edge = np.diff(np.concatenate([[False], _WORD[data]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # Bytes are digits to an odd base; sums over a word are differences of running sums, scaled back.
    def powers(base: int) -> np.ndarray:
        out = np.full(len(data) + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE)[:-1], out=upto[1:])
    back = powers(pow(_BASE, -1, 1 << 64))
    return mixed((upto[ends] - upto[starts]) * back[starts]), np.searchsorted(starts, offsets)


def _grams(words: np.ndarray) -> np.ndarray:
    """A hash of the k-gram that starts at each word."""
    grams = np.zeros(max(len(words) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        grams = mixed(grams + words[k:len(grams) + k])
    return grams


def _aligned(words: list[int], template: list[int]) -> tuple[int, int, int]:
    """Most words of ``template`` that ``words`` have in the same order, and where the first and last of them are."""
    best, most = [(0, 0)] * (len(template) + 1), (0, 0, 0)
    for at, word in enumerate(words):
        before = best[0]
        for i, wanted in enumerate(template, 1):
            here = max(best[i], best[i - 1])
            if word == wanted:
                here = max(here, (before[0] + 1, before[1] if before[0] else at))
            before, best[i] = best[i], here
        if best[-1][0] > most[0]:
            most = (*best[-1], at)
    return most


def _verified(spans: list[dict], patterns: list[tuple[str, bool, list[int]]]) -> Iterator[tuple]:
    """Label, exactness, first word, number of words and coverage of each of a text's ``spans`` that holds, the best taken first."""
    quoted = []
    for span in spans:
        label, exact, pattern = patterns[span["pattern"]]
        if exact:
            yield label, True, span["start"], len(pattern), 1.0
            continue
        same, first, last = _aligned(span["words"], pattern)
        if same >= COVERAGE * len(pattern):
            quoted.append((-same, -same / len(pattern), label, span["start"] + first, span["start"] + last))
    taken = set()
    for _, coverage, label, first, last in sorted(quoted):
        span = range(first, last + 1)
        if taken.isdisjoint(span):
            taken.update(span)
            yield label, False, first, len(span), -coverage


def word_blocks(docs: DataFrame, reach: int) -> DataFrame:
    """The texts of ``docs`` (``k1``, ``k2``, ``text``) in blocks of ``BLOCK`` words.

    Returns ``k1``, ``k2``, the block's first word ``at``, ``grams`` with the hash of the
    k-gram that starts at each of its words, and ``words`` with the hashes of the words
    themselves and of ``reach`` more on both sides.  Places outside the text hold 0.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            words, first = _words(part.column("text"))
            grams = np.zeros_like(words)
            grams[:max(len(words) - GRAM + 1, 0)] = _grams(words)
            blocks = -(-np.diff(first) // BLOCK)
            texts = np.repeat(np.arange(len(blocks)), blocks)
            starts = (np.arange(len(texts)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
            for i in range(0, len(texts), 8192):
                text, at = texts[i:i + 8192], starts[i:i + 8192]

                def around(values: np.ndarray, before: int, short: int) -> pa.Array:
                    index = (first[text] + at)[:, None] + np.arange(-before, BLOCK + before)
                    inside = (index >= first[text][:, None]) & (index < first[text + 1][:, None] - short)
                    found = np.where(inside, values[np.clip(index, 0, len(values) - 1)], np.uint64(0)).view(np.int64)
                    return pa.ListArray.from_arrays(np.arange(len(text) + 1, dtype=np.int32) * found.shape[1], found.ravel())

                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(text)) for c in ("k1", "k2")), pa.array(at),
                                                  around(grams, 0, GRAM - 1), around(words, reach, 0)], ["k1", "k2", "at", "grams", "words"])

    return docs.select("k1", "k2", "text").mapInArrow(cut, "k1 bigint, k2 bigint, at bigint, grams array<bigint>, words array<bigint>")


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                    notices: dict[str, str] = NOTICES) -> DataFrame:
    """Places where ``docs`` (``k1``, ``k2``, ``text``) quote a phrase, a license template or a notice.

    Returns ``k1``, ``k2``, ``label``, ``exact`` (a whole phrase), ``first_word``,
    ``words`` and ``coverage``, the share of the template's words that were found.

    All word k-grams of the texts are joined with those of the templates.  Hits
    with the same offset between text and template form a diagonal; diagonals next to
    each other are merged, since words that were added or left out shift the rest.
    A phrase has to be whole on one diagonal.  Templates and notices are then compared
    with the text word by word and need ``COVERAGE``; where several fit the same
    words, the one with most words in common holds, or else the one with fewest missing.
    """
    named = [(text, label, True) for text, label in phrases.items()]
    named += [(text, label, False) for label, text in templates.items()] + [(text, label, False) for text, label in notices.items()]
    patterns, places = [], []
    for number, (text, label, exact) in enumerate(named):
        words = _words(pa.array([text]))[0]
        patterns.append((label, exact, words.view(np.int64).tolist()))
        places += [(gram, number, position, exact, len(words)) for position, gram in enumerate(_grams(words).view(np.int64).tolist())]
    known = docs.sparkSession.createDataFrame(places, "gram bigint, pattern int, position int, exact boolean, length int")
    reach = max((len(words) for *_, words in patterns), default=0)

    match = ["k1", "k2", "pattern", "exact", "length"]
    hits = (word_blocks(docs, reach).select("k1", "k2", "at", "words", F.posexplode("grams").alias("nth", "gram"))
            .join(F.broadcast(known), "gram"))  # as large as the templates, whatever the texts
    # The words that lie opposite the template are the same for all hits of a diagonal.
    opposite = F.slice("words", F.col("nth") - F.col("position") + reach + 1, F.col("length"))
    diagonals = hits.groupBy(*match, (F.col("at") + F.col("nth") - F.col("position")).alias("diagonal")).agg(
        F.collect_set("position").alias("found"), F.first(opposite).alias("words"))
    in_text = Window.partitionBy(*match).orderBy("diagonal")
    ahead = F.lead("diagonal").over(in_text) - F.col("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_text) > DRIFT), F.lit(True))
    own = F.when(ahead <= DRIFT, ahead.cast("int")).otherwise(F.col("length"))
    merged = (diagonals.withColumns({"apart": apart.cast("int"), "own": own}).withColumn("run", F.sum("apart").over(in_text))
              .groupBy(*match, "run").agg(
                  F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
                  F.array_sort(F.collect_list(F.struct("diagonal", F.slice("words", F.lit(1), F.col("own")).alias("words")))).alias("pieces")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("found", lambda p: F.sequence(p, p + (GRAM - 1))))))
    wanted = F.when(F.col("exact"), F.col("length")).otherwise(VOTES * F.col("length"))
    spans = merged.where(covered >= wanted).groupBy("k1", "k2").agg(F.collect_list(F.struct(
        "pattern", "start", F.flatten("pieces.words").alias("words"))).alias("spans"))

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            rows = [(row, *quote) for row, found in enumerate(part.column("spans").to_pylist()) for quote in _verified(found, patterns)]
            if rows:
                row, *values = zip(*rows)
                keys = [part.column(c).take(pa.array(row)) for c in ("k1", "k2")]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, values)],
                                                 ["k1", "k2", "label", "exact", "first_word", "words", "coverage"])

    return spans.mapInArrow(
        verified, "k1 bigint, k2 bigint, label string, exact boolean, first_word bigint, words bigint, coverage double")


def license_labels(docs: DataFrame, id_column: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                   templates: dict[str, str] = TEMPLATES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License labels of every document, from phrases and from quoted license texts.

    Returns ``id_column``, ``n_words``, the number of phrases (``n_base``) with the
    smallest and largest word at which one starts (null without any), their
    labels, all labels (both sorted and comma-joined), and ``score``, the largest
    coverage of any match or 0.  A null text has no words.
    """
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), *row_key(id_column, text))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            data, offsets = packed(part.column("text"), end="\n")
            word = _WORD[data]
            ends = np.concatenate([[0], np.cumsum(word[:-1] & ~word[1:])])[np.maximum(offsets - 1, 0)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "k1", "k2")), pa.array(np.diff(ends))],
                                             ["id", "k1", "k2", "n_words"])

    kind = keyed.schema["id"].dataType.simpleString()
    rows = keyed.mapInArrow(counted, f"id {kind}, k1 bigint, k2 bigint, n_words bigint")
    base = lambda value: F.when(F.col("exact"), value)
    names = lambda values: F.array_join(F.array_sort(F.collect_set(values)), ",")
    found = license_matches(keyed, phrases, templates, notices).groupBy("k1", "k2").agg(
        F.count(base(F.lit(1))).alias("n_base"), F.min(base(F.col("first_word"))).alias("first_word"),
        F.max(base(F.col("first_word"))).alias("last_word"), names(base(F.col("label"))).alias("base_labels"),
        names(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    return rows.join(found, ["k1", "k2"], "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(table(spark, folder, "documents"))
