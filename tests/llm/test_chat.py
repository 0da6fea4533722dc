import random

from feedwright.llm.chat import format_conversations, read_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, k1 string, formatted int"


def made_up_turns():
    # Chat turns made up for the test; some quote the template's own strings.
    rng = random.Random(3)
    pieces = ["hi", "\\", "<|end|>", "<|turn|>", "<|text|>", "<", "|", "\n", "é🙂", "<\\|end|>", " ", "\\\\<|"]
    rows = [(c, t, rng.choice(["user", "assistant", None, "a<|text|>b\n"]), "".join(rng.choices(pieces, k=rng.randint(0, 9))))
            for c in range(40) for t in range(rng.randint(1, 9))]
    return rows + [(100, 1, "assistant", None), (None, 2, "assistant", "x"), (None, 1, "user", "y" * 50_000),
                   (101, None, "user", "null turn first"), (101, 0, "assistant", "a"), (101, 0, "assistant", "a")]


def test_conversations_read_back(spark):
    rows = made_up_turns()
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(5)
    found = {r.conv_id: r for r in format_conversations(docs).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (-1 if r[1] is None else r[1], r[2] or ""))
        assert read_turns(row.formatted) == [(r[2] or "", r[3] or "") for r in turns]
        raw = row.formatted.encode()
        assert [unescaped(raw[s.lo:s.hi].decode()) for s in row.loss] == [r[3] or "" for r in turns if r[2] == "assistant"]


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
