"""Property tests: the lenient parse and the split against plain-Python versions."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.operators import parse_events
from feedwright.operators.features import hash_split
from helpers import parse, records

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
times = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030),
              st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-: T.", max_size=22),
)
field = st.one_of(st.text(alphabet='ab ,"\té', max_size=6), digits)
lines = st.one_of(
    st.none(),
    st.builds(lambda a, t, rest: ",".join([a, t, *rest]), digits, times,
              st.lists(field, max_size=4)),
    st.text(max_size=30),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=20, max_size=60))
def test_parse_agrees_with_python(spark, values):
    got = parse_events(records(spark, values), keep=("offset",)).select(
        "offset", "id", F.unix_micros("dateTime").alias("t"), "Type", "Message").collect()
    want = [(i, *parse(None if v is None else v.encode("utf-8"))) for i, v in enumerate(values)]
    assert sorted(tuple(r) for r in got) == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.text(max_size=5), st.one_of(st.none(), st.text(max_size=5))),
                min_size=10, max_size=40))
def test_split_ignores_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    one = {tuple(r) for r in hash_split(df, ["a", "b"]).collect()}
    two = {tuple(r) for r in hash_split(df.repartition(7), ["a", "b"]).collect()}
    assert one == two
    sides = {}
    for a, b, side in one:
        assert sides.setdefault((a, b), side) == side


@settings(max_examples=200, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.text(alphabet="ab\n\r\ufeff", max_size=40), st.integers(1, 12), st.integers(1, 5))
def test_ranges_share_out_every_line_once(tmp_path, text, size, tail):
    from feedwright.sources import lines

    raw = text.encode()
    (tmp_path / "a b%2F=.log").write_bytes(raw)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lines, "TAIL_BYTES", tail)
        ranges = [lines.lines_in_range(f"file:{tmp_path}/a b%2F=.log", at, size) for at in range(0, len(raw), size)]
    found = [line for _, part in ranges for line in part]
    assert found == (raw.removesuffix(b"\n").split(b"\n") if raw else [])
    for first, part in ranges:
        assert not part or raw[first:].startswith(b"\n".join(part)) and (first == 0 or raw[first - 1:first] == b"\n")
