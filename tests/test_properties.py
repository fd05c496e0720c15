"""Property tests: generated payloads against the plain-Python parsing rules, and the
skew-safe version numbering against a single window on random data."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from streamfold.functions.messages import parse, payload_status
from streamfold.operators.versions import number_versions, rank_column
from tests import payload_rules as rules

FIELD_NAMES = [name for name, _ in rules.FIELDS]
# Made-up payload pieces: field names (exact, mis-cased, unknown) and JSON values of every kind.
NAMES = st.sampled_from(FIELD_NAMES + ["Review_Rating", "REVIEW_ID", "lang", "reply_text"])
PRINTABLE = st.text(st.characters(min_codepoint=0x20, max_codepoint=0x2FF,
                                  blacklist_characters='"\\'), max_size=12)
NUMERIC_TEXT = st.one_of(st.integers(-10**12, 10**12).map(str),
                         st.decimals(-10**9, 10**9, places=2, allow_nan=False).map(str),
                         st.just("8.5.1"), st.just(" 8"))
SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(-2**40, 2**40),
    st.decimals(-10**6, 10**6, places=2, allow_nan=False).map(float),
    PRINTABLE, NUMERIC_TEXT)
VALUES = st.one_of(SCALARS, st.lists(st.integers(0, 9), max_size=3),
                   st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2))
OBJECTS = st.dictionaries(NAMES, VALUES, max_size=8).map(lambda d: json.dumps(d, ensure_ascii=False))
OTHERS = st.sampled_from(["", "null", "[1, 2]", '"just text"', "junk", '{"review_id": "x", '])
PAYLOADS = st.lists(st.one_of(OBJECTS, OBJECTS, OBJECTS, OTHERS, st.none()), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(PAYLOADS)
def test_parse_follows_the_rules(spark, payloads):
    rows = [(i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "i int, value binary")
    got = {r.i: (None if r.payload is None else tuple(r.payload), r.corrupt)
           for r in parse(df, "rating_playstore").collect()}
    statuses = {r.i: r.status for r in payload_status(df, "rating_playstore").collect()}
    for i, raw in rows:
        payload, corrupt, status = rules.parse_value(raw)
        assert got[i] == (payload, corrupt), payloads[i]
        assert statuses[i] == status, payloads[i]


VERSIONED = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 3)),
    min_size=1, max_size=80)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(VERSIONED, st.integers(1, 6), st.booleans())
def test_number_versions_equals_a_single_window(spark, rows, ranges, descending):
    df = spark.createDataFrame(rows, "k string, ver int, seq int")
    split = number_versions(df, ["k"], ["ver", "seq"], name="n", ranges=ranges, descending=descending)
    plain = rank_column(df, ["k"], ["ver", "seq"], name="n", descending=descending)
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
