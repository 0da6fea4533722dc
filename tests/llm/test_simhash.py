import random
import re

import numpy as np
import pytest
import xxhash

from feedwright.llm import simhash
from feedwright.llm.components import connected

SCHEMA = "doc_id long, text string, simhash string, k1 int"


def plain_fingerprint(text, words=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall("[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, min(len(tokens), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, bits):
    """Smallest id reached over links, found by comparing all pairs."""
    best = {i: i for i, _ in codes}
    while True:
        new = {i: min(best[j] for j, d in codes if (c ^ d).bit_count() <= bits) for i, c in codes}
        if new == best:
            return best
        best = new


def made_up_texts():
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)] + ["Élan", "ÀB"]
    texts = [None, "", "   \n", "one", "One  two\tthree", "a b c d", "A B C D", "x " * 3000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(40, 400))]
        texts.append(" ".join(base))
        for _ in range(3):
            base[rng.randrange(len(base))] = "edited"
            texts.append("  ".join(base))
    return texts


def test_components_match_all_pairs(spark):
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(made_up_texts())]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    assert {i: r.simhash % 2**64 for i, r in found.items()} == dict(codes)
    assert {i: r.component_id for i, r in found.items()} == plain_components(codes, 4)


def test_one_document_of_each_group_stays(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(made_up_texts())]
    rows += [rows[8], rows[8], (None, rows[9][1], None, None), (None, "a text of its own here", None, 0)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "simhash", "k1"]
    codes = [(i, plain_fingerprint(t)) for i, t, *_ in rows[:-4]]
    want = sorted(set(plain_components(codes, 4).values())) + [None]
    assert sorted((r.doc_id for r in kept.collect()), key=lambda x: (x is None, x)) == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []


@pytest.mark.parametrize("small", [1, 64])
def test_trie_join_finds_every_link(small):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (40, 30, 3), dtype=np.uint64), axis=2)
    codes = np.unique((centres[:, None] ^ flips).ravel())
    to = simhash.trie_links(codes, np.zeros(len(codes), int), 4, front=100, small=small)
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 4
    group = np.arange(len(codes))
    while (new := np.array([group[row].min() for row in near])).tolist() != group.tolist():
        group = new
    assert to.tolist() == group.tolist()


def test_large_cells_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    codes = [1 << i for i in range(60)] + [(1 << 40) * k for k in range(900, 930)]
    rows = [(c,) for c in codes]
    edges = simhash.near_links(spark.createDataFrame(rows, "simhash long"))
    root = {r.node: r.root for r in connected(edges).collect()}
    want = plain_components([(c, c) for c in codes], 4)
    assert {c: root.get(c, c) for c in codes} == want


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "u long, v long")
    found = {r.node: r.root for r in connected(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, 1001: 1000}
