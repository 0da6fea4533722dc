import random

import pyarrow as pa

from feedwright.llm.syncmers import KMER, anchor_positions, anchors, likeness, with_fingerprint
from feedwright.llm.texts import packed


def prose(rng, n):
    return "".join(rng.choices("abcdefg é\n", k=n))


def anchored(text):
    _, at, hashes = anchors(*packed(pa.array([text])))
    return dict(zip(at.tolist(), hashes.tolist()))


def test_anchors_do_not_depend_on_their_surroundings():
    rng = random.Random(1)
    passage = prose(rng, 2000)
    alone = anchored(passage)
    lead = prose(rng, 777)
    inside = anchored(lead + passage + prose(rng, 500))
    shift, size = len(lead.encode()), len(passage.encode())
    assert {i - shift: h for i, h in inside.items() if shift <= i <= shift + size - KMER} == alone
    gaps = sorted(alone)
    assert max(b - a for a, b in zip(gaps, gaps[1:])) <= KMER - 8 + 1


def test_fingerprints_and_likeness(spark):
    rng = random.Random(2)
    long, other = prose(rng, 30_000), prose(rng, 30_000)
    texts = [None, "", "a", "b", "tiny text", "a" * 5000, long, long, long[:15_000] + other[:15_000], other,
             long[15_000:] + long[:15_000], long + "x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert found.columns == ["doc_id", "text", "fingerprint"]
    f = {r.doc_id: r.fingerprint for r in found.collect()}
    assert f[0] == f[1] == "" and f[6] == f[7] and len({f[i] for i in range(11)}) == 9
    assert likeness(f[6], f[7]) == likeness("", "") == 1 and likeness("", f[2]) == likeness(f[2], f[3]) == 0
    assert likeness(f[6], f[9]) < 0.05 < 0.15 < likeness(f[6], f[8]) < 0.55
    assert likeness(f[6], f[11]) > 0.95 and 0.3 < likeness(f[6], f[10]) < 0.75


def test_a_short_passage_is_found_in_long_texts(spark):
    rng = random.Random(3)
    passage = prose(rng, 1000)
    leads = [prose(rng, 60_000), prose(rng, 20_000)]
    texts = [lead + passage + prose(rng, 40_000) for lead in leads]
    rows = anchor_positions(spark.createDataFrame([*enumerate(texts), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.position, r.hash % 2**64) for r in rows) == sorted((i, at, h) for i, t in enumerate(texts) for at, h in anchored(t).items())
    places = [{r.hash: r.position for r in rows if r.doc_id == i} for i in (0, 1)]
    shared = places[0].keys() & places[1].keys()
    shift = len(leads[0].encode()) - len(leads[1].encode())
    assert sum(places[0][h] - places[1][h] == shift for h in shared) >= len(anchored(passage))


def test_no_documents(spark):
    assert with_fingerprint(spark.createDataFrame([], "doc_id long, text string")).collect() == []
