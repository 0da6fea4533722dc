import random
import re

from feedwright.llm import license_scan
from feedwright.llm.license_scan import NOTICES, PHRASES, TEMPLATES

SCHEMA = "doc_id long, text string, gram string, k1 int"


def plain_phrases(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(2)
    pieces = ["Under the MIT-License.", "under the mit", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by", "été",
              "plain words here", "\n", "ÀB3", "license version 2", "version", "2"]
    texts = [None, "", "  ", "mit", "cc by nc", "Under the MIT license under the mit license", "x" * 100_000 + " cc-by-nc"]
    texts += [" ".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(60)]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(4, texts[4], None, None), (None, texts[4], None, None)]
    found = license_scan.license_labels(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted([repr((r.doc_id, (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in found])
    assert got == sorted(repr((r[0], plain_phrases(r[1]))) for r in rows)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found)


def test_edited_license_texts_are_found(spark):
    words = TEMPLATES["bsd"].split()
    edited = words[:8] + ["really"] + words[8:14] + words[15:]
    texts = [" ".join(["lead in"] * 50 + edited + ["more"] * 30), " ".join(words[:8]), " ".join(reversed(words)),
             TEMPLATES["mit"].upper()]
    found = license_scan.license_labels(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: (r.labels, r.n_base) for r in found.collect()} == {0: ("bsd", 0), 1: ("", 0), 2: ("", 0), 3: ("mit", 0)}


def labels(spark, texts, **patterns):
    found = license_scan.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **patterns)
    return [r.labels for r in sorted(found.collect())]


def test_short_notices_are_found(spark):
    texts = {"This work is licensed under the GNU General Public License, version 3.": "gpl",
             "Some words. All rights reserved.": "all-rights-reserved", "Released under the BSD license": "bsd",
             "Licensed under the GNU Lesser General Public License": "lgpl", "All rights are reserved for members": ""}
    assert labels(spark, texts) == list(texts.values())


def test_licenses_that_differ_by_a_word_are_told_apart(spark):
    text = "Lead in. This work is licensed under a Creative Commons Attribution{} 4.0 International License. More."
    texts = {text.format(""): "cc-by", text.format("-NonCommercial"): "cc-by-nc", text.format("-Non-Commercial"): "cc-by-nc",
             text.format("-ShareAlike"): "cc-by-sa", text.format("") + text.format("-NonCommercial"): "cc-by,cc-by-nc",
             TEMPLATES["gpl"].replace("gnu general", "gnu lesser general"): "lgpl"}
    assert labels(spark, texts) == list(texts.values())


def in_common(words, template):
    """Most words of ``template`` that ``words`` have in the same order."""
    row = [0] * (len(template) + 1)
    for word in words:
        before = row
        row = [0]
        for j, wanted in enumerate(template):
            row.append(before[j] + 1 if word == wanted else max(before[j + 1], row[j]))
    return row[-1]


def test_quotes_match_a_search_of_every_window(spark):
    """A text made of one edited template has the label of the template that shares most words with it."""
    rng = random.Random(8)
    known = [(text.split(), label) for label, text in TEMPLATES.items()] + [(text.split(), label) for text, label in NOTICES.items()]
    texts, want = [], []
    for pattern, _ in known:
        for _ in range(3):
            words = list(pattern)
            if len(words) > 12:
                at = rng.randrange(4, len(words) - 4)
                words[at:at + rng.randint(0, 1)] = rng.choice([[], ["inserted"], ["two", "more"]])
            fits = [(same, same / len(p), label) for p, label in known if (same := in_common(words, p)) >= 0.8 * len(p)]
            best = max(fit[:2] for fit in fits)
            texts.append(" ".join(["lead"] * rng.randint(0, 9) + words + ["tail"] * rng.randint(0, 9)))
            want.append({label for *fit, label in fits if tuple(fit) == best})
    assert all(got in fits for got, fits in zip(labels(spark, texts, phrases={}), want, strict=True))


def test_no_documents(spark):
    assert license_scan.license_labels(spark.createDataFrame([], SCHEMA)).collect() == []
