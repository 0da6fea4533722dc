import random
import re
from collections import Counter

from feedwright.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, distance int"


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))).capitalize() if rng.random() < 0.08
                    else "".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(n))


def test_counts_and_outliers(spark):
    rng = random.Random(11)
    texts = [None, "", " \n ", "a b c d e f a b c d e", "x " * 40, "line one\nline one\n\n \nline one \n🙂 é\x0b#|<", "a b c d e " * 3]
    texts += ["\n".join(rng.choices(["a b c", "a", " ", "b c d e f g", "$$"], k=rng.randint(1, 30))) for _ in range(60)]
    clean = [prose(rng, rng.choice([12, 100, 700])) for _ in range(500)]
    junk = [" ".join(w + "###" for w in prose(rng, 200).split()) for _ in range(30)] + [prose(rng, 200).upper() for _ in range(30)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None]), "clash", 1)
            for i, t in enumerate([*texts, *clean, *junk])]
    rows += [(None, clean[0], None, None, None, None)] * 2
    found = rules.judged(spark.createDataFrame(rows, SCHEMA)).collect()
    got = Counter((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == Counter((r[0], *plain_counts(r[1])) for r in rows)
    kept = {r.id: r.kept for r in found}
    assert all(r.kept == (not r.base_failed and (r.distance is None or r.distance <= rules.CUTOFF)) for r in found)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    first = len(texts)
    assert all(kept[i] for i in range(first, first + len(clean)))
    assert not any(kept[i] for i in range(first + len(clean), first + len(clean) + len(junk)))
    passing = rules.passing_documents(spark.createDataFrame(rows, SCHEMA))
    assert passing.columns == ["doc_id", "text", "lang", "source", "n_words", "distance"]
    assert passing.count() == sum(r.kept and r.varied for r in found)


def test_symbols_between_words_and_repeated_lines(spark):
    rng = random.Random(5)
    lines = lambda n: [prose(rng, 12) for _ in range(n)]
    clean = [prose(rng, 200) for _ in range(300)]
    # Made-up junk: words with bars between them, and a short line after each other one.
    barred = [" | ".join(w for w in prose(rng, 200).split() if len(w) > 4) for _ in range(20)]
    menus = ["\n".join(f"{line}\nread more" for line in lines(30)) for _ in range(5)]
    refrains = ["\n".join([*lines(5), "read more", "read more"]) for _ in range(5)]
    texts = {"clean": clean, "barred": barred, "menu": menus, "refrain": refrains}
    rows = [(i, t, "en", "s", kind, 0) for kind, of_kind in texts.items() for i, t in enumerate(of_kind)]
    passing = rules.passing_documents(spark.createDataFrame(rows, SCHEMA))
    assert Counter(r.n_words for r in passing.collect()) == {"clean": 300, "refrain": 5}


def test_few_and_no_documents(spark):
    rows = [(1, "one two three four five six seven eight nine ten", "en", "s", "", 0), (2, "few", None, None, "", 0)]
    few = spark.createDataFrame(rows, SCHEMA)
    assert {r.id: (r.kept, r.distance) for r in rules.judged(few).collect()} == {1: (True, None), 2: (False, None)}
    assert rules.judged(few.limit(0)).collect() == []
