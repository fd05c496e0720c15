"""Decoding, parsing, flattening and the producer-frame check."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamfold.functions.messages import (
    ProducerFrameError, decode, flatten, parse, payload_status, producer_frame, stamp,
)
from streamfold.functions.schemas import UnknownSchemaError, resolve_schema
from streamfold.plans import audits as A
from streamfold.plans import messages as M
from streamfold.session import utc
from tests import payload_rules as rules
from tests.compare import plan_text

HEADERS = "array<struct<key:string,value:binary>>"


@pytest.mark.parametrize("ddl", [
    "value string",
    "key string, value string",
    "key binary, value binary, topic string, partition int",
    "value string, partition bigint",
    f"value string, headers {HEADERS}",
])
def test_producer_frame_accepts(spark, ddl):
    df = spark.createDataFrame([], ddl)
    out = producer_frame(df)
    assert out.columns == df.columns
    if "partition" in df.columns:
        assert dict(out.dtypes)["partition"] == "int"


@pytest.mark.parametrize("ddl, message", [
    ("key string, val string", "value is a required column"),
    ("Value string", "value is a required column"),
    ("value int", "value has type int"),
    ("value string, offset bigint", "offset is not a topic envelope column"),
    ("key int, value string", "key has type int"),
])
def test_producer_frame_rejects(spark, ddl, message):
    with pytest.raises(ProducerFrameError, match=message):
        producer_frame(spark.createDataFrame([], ddl))


def test_producer_frame_keeps_rows(spark):
    """Made-up records: a tombstone, bytes that are no text, headers with and without a value."""
    rows = [(b"k", None, 3, None), (None, b"\xff\x00", None, []), (b"k", b"{}", 0, [("id", None), ("id", b"1")])]
    df = spark.createDataFrame(rows, f"key binary, value binary, partition bigint, headers {HEADERS}")
    assert producer_frame(df).collect() == df.collect()


# Made-up payloads covering every parsing rule, with the fields each should give.
EDGE_CASES = [
    ('{"s":"a","i":5,"d":8.5}', ("a", 5, Decimal(9)), False),
    ('{"s":"a","d":8.49}', ("a", None, Decimal(8)), False),
    ('{"s":"a","d":"8.5"}', ("a", None, Decimal(9)), False),
    ('{"s":"a","d":"8.5.1","i":3}', ("a", 3, None), True),
    ('{"s":"a","i":"5","d":1}', ("a", None, Decimal(1)), True),
    ('{"s":"a","i":4.5,"d":1}', ("a", None, Decimal(1)), True),
    ('{"s":"a","i":3000000000,"d":1}', ("a", None, Decimal(1)), True),
    ('{"s":"a","d":12345678901,"i":1}', ("a", 1, None), True),
    ("{'s':'a'}", ("a", None, None), False),
    ('{"S":"a","i":1}', (None, 1, None), False),
    ('{"s":12,"x":1}', ("12", None, None), False),
    ('{"s":{"a":1}}', ('{"a":1}', None, None), False),
    ("{}", (None, None, None), False),
    ('{"s":"a","i":', (None, None, None), True),
    ("junk", (None, None, None), True),
    ("null", (None, None, None), True),
    ('{"s":"a"} junk', (None, None, None), True),
    ('{"s":"a"}}', (None, None, None), True),
    ('{"s":"a"},{"s":"b"}', (None, None, None), True),
    ('{"s":"a"},"x":{}', (None, None, None), True),
    (' {"s":"a"} ', ("a", None, None), False),
    ('{"s":"a","d":"1,000"}', ("a", None, None), True),
    ('{"s":"a","d":"1e3"}', ("a", None, Decimal(1000)), False),
    ('[{"s":"a"}]', (None, None, None), True),
    ("", None, False),
    (None, None, False),
]


def test_parse_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(EDGE_CASES)], "i int, value string")
    out = {r.i: r for r in parse(df, "s string, i int, d decimal(10,0)").collect()}
    for i, (_, fields, corrupt) in enumerate(EDGE_CASES):
        got = out[i]
        assert (None if got.payload is None else tuple(got.payload)) == fields, EDGE_CASES[i]
        assert got.corrupt == corrupt, EDGE_CASES[i]


def _raw_messages(tables_dir):
    table = pq.read_table(os.path.join(tables_dir, "review_messages.parquet"))
    return table.to_pylist()


def test_parse_matches_rules_on_every_message(spark, sf_small):
    expected = Counter()
    for r in _raw_messages(sf_small):
        if r["topic"] in ("reviews.store.v1", "reviews.store.retry"):
            payload, corrupt, _ = rules.parse_value(r["value"])
            expected[(r["topic"], r["partition"], r["offset"], payload, corrupt)] += 1
    got = Counter(
        (r.topic, r.partition, r.offset, None if r.payload is None else tuple(r.payload), r.corrupt)
        for r in M.parse_payload_query(spark, sf_small).collect())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_validity_summary_matches_rules(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = Counter()
    for r in _raw_messages(tables_dir):
        expected[(r["topic"], rules.parse_value(r["value"])[2])] += 1
    rows = A.message_validity_summary_query(spark, tables_dir).collect()
    for row in rows:
        for status, column in [("tombstone", "tombstones"), ("empty", "empty"),
                               ("not_object", "not_object"), ("type_error", "type_error"),
                               ("clean", "clean")]:
            assert row[column] == expected[(row.topic, status)], (row.topic, status)
        assert row.messages == sum(row[c] for c in ("tombstones", "empty", "not_object", "type_error", "clean"))


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_type_errors_and_unknown_fields_match_rules(spark, request, tables):
    sf_small = request.getfixturevalue(tables)
    bad, unknown = Counter(), Counter()
    known = {name for name, _ in rules.FIELDS}
    for r in _raw_messages(sf_small):
        if r["topic"] not in ("reviews.store.v1", "reviews.store.retry") or not r["value"]:
            continue
        obj = rules.load_object(r["value"].decode("utf-8"))
        if obj is None:
            continue
        for name, failed in rules.field_failures(r["value"]).items():
            bad[name] += failed
        for name in set(obj) - known:
            unknown[name] += 1
    got_bad = {r.field: r.bad_values for r in A.payload_type_errors_query(spark, sf_small).collect()}
    assert got_bad == {name: bad[name] for name, _ in rules.FIELDS}
    got_unknown = {r.field: r.messages for r in A.payload_unknown_fields_query(spark, sf_small).collect()}
    assert got_unknown == dict(unknown)


def test_key_mismatch_and_late_messages(spark, sf_small):
    mismatches, late = Counter(), Counter()
    for r in _raw_messages(sf_small):
        if r["topic"] not in ("reviews.store.v1", "reviews.store.retry"):
            continue
        payload, _, _ = rules.parse_value(r["value"])
        review_id = payload[0] if payload else None
        key = r["key"].decode("utf-8") if r["key"] is not None else None
        if key is not None and review_id is not None and key != review_id:
            mismatches[(r["topic"], r["partition"], r["offset"], key, review_id)] += 1
        when = rules.review_time(payload[6] if payload else None)
        if when is not None:
            lag = (r["timestamp"] - when).total_seconds()
            if lag > 86_400:
                late[(r["topic"], r["partition"], r["offset"], review_id, int(lag // 1))] += 1
    got = Counter(tuple(r) for r in A.key_payload_mismatch_query(spark, sf_small).collect())
    assert got == mismatches
    got_late = Counter(tuple(r) for r in A.late_message_report_query(spark, sf_small).collect())
    assert got_late == late


def test_key_mismatches_parse_a_message_once(spark):
    # Messages made up for the test: missing keys, payloads and ids, damaged payloads, and one sent twice.
    rows = [(None, '{"review_id":"a"}'), ("a", None), ("a", ""), ("a", "junk"), ("a", '{"review_id":null}'),
            ("a", '{"review_id":"a"}'), ("A", '{"review_id":"a"}'), ("A", '{"review_id":"a"}'),
            ("", '{"review_id":"a","review_likes":"many"}'), ("b", '{"review_id":"a"} junk'),
            ("b", '{"review_id":"a","review_text":"\\q,"x":1}')]
    messages = spark.createDataFrame([("t", 0, at, key, value) for at, (key, value) in enumerate(rows)],
                                     "topic string, partition int, offset bigint, key string, value string")
    found = A.key_mismatches(messages)
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        (6, "A", "a"), (7, "A", "a"), (8, "", "a"), (10, "b", "a")]
    assert plan_text(found).count("from_json(") == 1


def test_decode_flatten_stamp(spark):
    rows = [(b"k1", b'{"review_id":"r1","review_rating":5,"value":1}'), (None, None), (b"k3", b"")]
    df = spark.createDataFrame(rows, "key binary, value binary")
    decoded = decode(df).collect()
    assert [r.key for r in decoded] == ["k1", None, "k3"]
    assert [r.value for r in decoded] == ['{"review_id":"r1","review_rating":5,"value":1}', None, ""]
    flat = flatten(parse(decode(df, ("key",)), "rating_playstore", flag=None))
    assert flat.columns == ["key"] + [n for n, _ in rules.FIELDS]
    stamped = stamp(flat, at=utc(2024, 7, 20)).collect()
    assert {r.current_timestamp for r in stamped} == {stamped[0].current_timestamp}
    assert stamped[0].review_id == "r1" and stamped[1].review_id is None


def test_unknown_schema_name_is_rejected():
    with pytest.raises(UnknownSchemaError):
        resolve_schema("no_such_schema")


def test_approximate_counts_are_close(spark, sf_small):
    raw = spark.read.parquet(os.path.join(sf_small, "review_messages.parquet"))
    exact = {r.topic: r.n for r in raw.groupBy("topic").agg(
        F.countDistinct(F.col("key").cast("string")).alias("n")).collect()}
    for r in A.approx_distinct_keys_per_topic_query(spark, sf_small).collect():
        assert abs(r.keys_estimate - exact[r.topic]) <= 0.05 * exact[r.topic]
    heavy = {r.key: r.messages_estimate for r in A.approx_heavy_keys_query(spark, sf_small).collect()}
    counts = Counter(r["key"].decode("utf-8") if r["key"] is not None else None
                     for r in _raw_messages(sf_small))
    total = sum(counts.values())
    for key, n in counts.items():
        if key is not None and n >= 0.01 * total:
            assert abs(heavy[key] - n) <= 0.05 * n
        if key is not None and n < 0.005 * total:
            assert key not in heavy


def test_legacy_rows_follow_the_field_map(spark, sf_small):
    legacy_names = {"reviewId": "review_id", "userName": "author_name", "content": "review_text",
                    "score": "review_rating", "thumbsUpCount": "review_likes",
                    "appVersion": "author_app_version", "at": "review_timestamp"}
    expected = Counter()
    for r in _raw_messages(sf_small):
        if r["topic"] != "reviews.store.legacy":
            continue
        raw = r["value"]
        if raw:
            obj = rules.load_object(raw.decode("utf-8"))
            renamed = None if obj is None else {legacy_names.get(k, "_" + k): v for k, v in obj.items()}
            text = None if renamed is None else __import__("json").dumps(renamed)
            payload, _, _ = rules.parse_value(text.encode("utf-8") if text else b"junk")
        else:
            payload = None
        key = r["key"].decode("utf-8") if r["key"] is not None else None
        expected[(key, *(payload or (None,) * 7))] += 1
    got = Counter(tuple(r) for r in M.legacy_review_rows_query(spark, sf_small).collect())
    assert got == expected


def test_registered_schemas_resolve_by_name(spark):
    from streamfold.functions.schemas import register_schema, registered_names
    # A made-up payload layout registered for the test.
    register_schema("test_reply_layout", "review_id STRING, agent STRING, score INT")
    assert "test_reply_layout" in registered_names()
    df = spark.createDataFrame([('{"review_id": "r", "agent": "a", "score": "x"}',)], "value string")
    row = parse(df, "test_reply_layout").first()
    assert tuple(row.payload) == ("r", "a", None) and row.corrupt


def test_corrupt_flag_alone_still_sees_type_errors(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in EDGE_CASES], "value string")
    flagged = parse(df, "s string, i int, d decimal(10,0)").select("corrupt").where("corrupt").count()
    assert flagged == sum(1 for _, _, corrupt in EDGE_CASES if corrupt)


def test_quarantine_rows_follow_the_rules(spark, sf_small):
    from streamfold.plans import table_runs
    expected = Counter()
    for r in _raw_messages(sf_small):
        if r["topic"] not in ("reviews.store.v1", "reviews.store.retry"):
            continue
        status = rules.parse_value(r["value"])[2]
        if status in ("not_object", "type_error"):
            key = r["key"].decode("utf-8") if r["key"] is not None else None
            expected[(r["topic"], r["partition"], r["offset"], key, r["value"].decode("utf-8"), status)] += 1
    got = Counter(tuple(r) for r in table_runs.corrupt_message_quarantine_query(spark, sf_small).collect())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_language_mix_follows_the_rules(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = Counter()
    for r in _raw_messages(tables_dir):
        if r["topic"] not in ("reviews.store.v1", "reviews.store.retry") or not r["value"]:
            continue
        obj = rules.load_object(r["value"].decode("utf-8"))
        when = None
        if obj is not None:
            stamp_text = rules._convert(obj.get("review_timestamp"), "str")
            when = rules.review_time(stamp_text)
        if when is not None:
            lang = rules._convert(obj.get("lang"), "str")
            expected[(when.date(), lang)] += 1
    got = {(r.day, r.lang): r.messages for r in A.review_language_mix_query(spark, tables_dir).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("text", [
    '{"review_id":"a"} junk', '{"review_id":"a"},"end":0}', '{"review_id":"a"},{"review_id":"b"}',
    '{"review_id":"a"}],"x":[0', '{"review_id":"a"}}', '[{"review_id":"a"}]'])
def test_nothing_may_follow_the_object(spark, text):
    # Payloads made up for the test: an object and something after it, also made to fit around a reader.
    messages = spark.createDataFrame([("t", text)], "topic string, value string")
    row = parse(messages, "rating_playstore").first()
    assert row.corrupt and row.payload.review_id is None
    assert payload_status(messages, "rating_playstore").first().status == "not_object"
    assert A.unknown_fields(messages).isEmpty()
    assert A.type_errors_by_field(messages).where("bad_values > 0").isEmpty()


def test_type_errors_follow_the_parser(spark):
    messages = spark.createDataFrame([('{"author_app_version":"1,000","review_likes":1}',)], "value string")
    assert [tuple(r) for r in A.type_errors_by_field(messages).where("bad_values > 0").collect()] == [
        ("author_app_version", 1)]
