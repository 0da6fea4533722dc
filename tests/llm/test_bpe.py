import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedwright.llm import bpe


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(bpe.vocabulary())
    t.no_truncation()
    t.no_padding()
    return t


def made_up_texts():
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABC ÉéßΣσςİ'0123²½\t\n\x1c\x85  !?#$%_-.́中文ก🙂👩🏽"
    texts = ["", " \n\t", "It's they'LL we've I'd", "ΟΔΟΣ ΣΑΣ", "a<|endoftext|>b <|startoftext|><|endoftext|>", "<|x|>",
             "é Å 가", "a" * 20_000, "ab" * 9000 + "c", "\x00\x01\x7f", "'s's''re"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(400)]
    texts += ["".join(rng.choices("etaoinshrd", k=12_000)) for _ in range(3)]
    return texts


def test_same_ids_as_the_library(library):
    codec = bpe.Encoder(bpe.vocabulary())
    decoder = bpe.Decoder(codec, spaced=True)
    for text in made_up_texts():
        want = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == want, text[:80]
        assert decoder.feed(ids, last=True).removesuffix(" ") == library.decode(ids, skip_special_tokens=False)


def test_tokens_are_stable_after_the_lookahead():
    codec = bpe.Encoder(bpe.vocabulary())
    rng = random.Random(8)
    for _ in range(30):
        word = [codec.inner[b] for b in rng.choices(b"etaoinshrdlu", k=3000)]
        assert list(codec.stream(word, 2 * codec.lookahead)) == codec._merge(word)


def test_long_texts_in_pieces_give_the_same_ids(library, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 7)
    monkeypatch.setattr(bpe, "BLOCK", 5)
    codec = bpe.Encoder(bpe.vocabulary())
    decoder = bpe.Decoder(codec, spaced=True)
    texts = made_up_texts()
    texts += ["".join(t.split()) for t in texts] + ["e\u0301" * 30, "\u1112\u1161\u11ab" * 9, "don't" * 9, "\t\t" + "we're" * 9, "!" * 30 + "'s"]
    for text in texts:
        ids = codec.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        assert decoder.text(ids) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("part", ["some words, ", "ha", "don't2", "中文。"])
def test_working_memory_does_not_grow_with_the_text(part):
    codec = bpe.Encoder(bpe.vocabulary())
    decoder = bpe.Decoder(codec)

    def peak(length):
        text = part * (length // len(part))
        tracemalloc.start()
        for _ in decoder.stream(codec.pieces(text)):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1000)
    assert peak(4 * bpe.PIECE) < 1.2 * peak(2 * bpe.PIECE) + 100_000


def test_decoding_byte_by_byte_gives_the_words():
    codec = bpe.Encoder(bpe.vocabulary())
    decoder = bpe.Decoder(codec)
    ids = np.frombuffer(codec.encode("Été 中文 🙂 end"), "<u4").tolist()
    assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], last=True) == "été 中文 🙂 end "


def test_round_trip_of_columns(spark):
    rows = [(1, "Some words, here!", "x"), (2, None, None), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    back = bpe.decode_tokens(bpe.encode_texts(docs, bpe.vocabulary()), bpe.vocabulary())
    assert {r.doc_id: r.decoded for r in back.collect()} == {1: "some words , here !", 2: "", 3: ""}
    at_once = bpe.encode_texts(docs.withColumn("decoded", docs.doc_id), bpe.vocabulary(), decoded="decoded")
    assert at_once.columns == back.columns == ["doc_id", "text", "tokens", "decoded"]
    assert sorted(at_once.collect()) == sorted(back.collect())
    assert bpe.encode_texts(docs.limit(0), bpe.vocabulary()).collect() == []


def test_report_matches_the_library(spark, library, tmp_path):
    texts = [*made_up_texts()[:40], None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in bpe.token_report(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
