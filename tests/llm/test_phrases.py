import random
import re
from collections import Counter, defaultdict

import pytest

from feedwright.llm import phrases


def expected(docs, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in often.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def mined(spark, docs, **options):
    frame = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "'x' AS phrase", "1 AS words")
    return sorted(map(tuple, phrases.collocations(frame, **options).collect()))


@pytest.mark.parametrize("most", [2000, 7])
def test_collocations_equal_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    rng = random.Random(3)
    words = ["new", "York", "city", "Ä", "é,", "a.", "the", "of", "b\n", "c\t", "x\x0b", "\x00", "de", " ", "?!"]
    docs = [(rng.choice(["en", "de", None, "und", ""]), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 120))))
            for _ in range(150)]
    docs += [("en", "once upon a time " * 40), ("en", None), (None, ""), ("en", " . , "), ("fr", "upon a time, once")] + docs[:9]
    got = mined(spark, docs, least=5, most=most)
    assert got == expected(docs, 5, most) and len(got) > 20


def test_a_filter_full_of_other_pairs_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    docs = [("en", "one two three. two three four " * 4 + f"r{i} s{i} t{i}") for i in range(40)]
    assert mined(spark, docs, least=30) == expected(docs, 30, 2000)


def test_words_count_in_shards_without_the_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 1)
    docs = [("en", "one two")] * 6 + [("en", "two"), ("en", "one. two")]
    assert mined(spark, docs, least=6) == expected(docs, 6, 2000) == [("en", 1, "one two", 6, 7, 8, 15, 800_000)]


def test_no_phrases(spark):
    assert mined(spark, []) == [] and mined(spark, [("en", None), (None, "a b")]) == []
