import re
from collections import Counter
from itertools import permutations

from feedwright.llm.filter_audit import failure_combinations, filter_orders

LONG = " ".join(f"w{i}" for i in range(120))
# Texts made up so that every filter fails some of them, alone and together.
DOCS = [
    (1, "en", LONG), (2, "en", LONG), (3, "de", LONG), (4, None, ""), (5, "", None), (6, "en", "AB cd"), (7, "en", "AB cd"),
    (8, "en", LONG + " $"), (9, "de", "x " * 150), (10, "de", LONG.upper()), (11, "de", "ä\tb\x0bc\x0c|d " * 40), (12, "en", LONG),
    (None, "en", LONG), (None, "en", LONG), (6, "en", "AB cd"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (8, 1, 0), (8, 1, 0), (9, None, None), (99, 1, 1)]


def failures(doc, docs):
    number, _, text = doc
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    bad = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
           "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
           "E": number is not None and any(i is not None and i < number and (t or "") == text for i, _, t in docs)}
    return {letter for letter, fails in bad.items() if fails}


def expected(docs, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    rows, shares = {}, Counter()
    for part in {lang or "" for _, lang, _ in docs}:
        mine = [(d[0], failures(d, docs)) for d in docs if (d[1] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                failing = [d for d in mine if letter in d[1]]
                shares[part, letter] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {letter} for d in mine),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
    return {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in rows.items()}


def audit(spark, docs, labels):
    rows = filter_orders(failure_combinations(
        spark.createDataFrame(docs, "doc_id long, lang string, text string").selectExpr("*", "1 AS hash", "2 AS bits"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


def test_every_order_equals_running_the_filters(spark):
    assert audit(spark, DOCS, LABELS) == expected(DOCS, LABELS)


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], []) == {}
