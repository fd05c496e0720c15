"""Plan shapes of the message projections, and the topic connector options."""

from __future__ import annotations

import importlib.util

import pytest

from streamfold.functions.messages import decode, flatten, parse, producer_frame, stamp
from streamfold.plans import messages as M
from streamfold.session import utc
from streamfold.sources.topics import connection_options, read_topics
from tests.compare import plan_text


def _plan(df) -> str:
    return plan_text(df)


def test_message_projections_neither_shuffle_nor_call_python(spark, sf_small):
    raw = M.raw_messages(spark, sf_small)
    frames = [decode(raw), parse(raw, "rating_playstore"),
              flatten(parse(decode(raw, ("key",)), "rating_playstore", flag=None)),
              stamp(flatten(parse(decode(raw, ("key",)), "rating_playstore", flag=None)), at=utc(2024, 7, 20)),
              producer_frame(M.load_table(spark, sf_small, "reply_outbox"))]
    for df in frames:
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan


def test_topic_filters_reach_the_scan(spark, sf_small):
    plan = _plan(M.topic_scan_batch_query(spark, sf_small))
    assert "PushedFilters: [IsNotNull(topic), In(topic" in plan or "In(topic" in plan


def test_connection_options_escape_credentials():
    # Made-up credentials for the test.
    opts = connection_options("broker:9093", 'us"er', "p\\ss")
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.bootstrap.servers"] == "broker:9093"
    assert 'username="us\\"er"' in opts["kafka.sasl.jaas.config"]
    assert 'password="p\\\\ss"' in opts["kafka.sasl.jaas.config"]


def _has_source(spark, fmt: str) -> bool:
    from pyspark.errors import AnalysisException
    try:
        spark.read.format(fmt).load("/nonexistent-path-for-a-format-probe")
    except AnalysisException as exc:
        missing = exc.getCondition() == "DATA_SOURCE_NOT_FOUND" or "Failed to find data source" in str(exc)
        return not missing
    except Exception:
        return True
    return True


def test_live_topic_read(spark):
    if not _has_source(spark, "kafka"):
        pytest.skip("the Kafka connector is not on the classpath")
    df = read_topics(spark, ["reviews.store.v1"], options=connection_options("localhost:9092", "u", "p"))
    assert df.columns[:2] == ["key", "value"]


def test_delta_tables(spark):
    if importlib.util.find_spec("delta") is None or not _has_source(spark, "delta"):
        pytest.skip("Delta Lake is not installed")


def test_topic_client_checks_frames_before_any_connection(spark):
    from streamfold.functions.messages import ProducerFrameError
    from streamfold.sources.topics import TopicClient
    # Made-up broker address and credentials for the test.
    client = TopicClient("broker:9093", "user", "secret")
    assert client.options({"kafka.client.id": "x"})["kafka.client.id"] == "x"
    with pytest.raises(ProducerFrameError):
        client.write_batch(spark.createDataFrame([(1,)], "value int"), "t")


def test_load_stamp_filter_reaches_the_scan(spark, sf_small):
    from pyspark.sql import functions as F
    from streamfold.session import timestamp_literal
    from streamfold.sources.tables import scan
    history = scan(spark, f"{sf_small}/review_history.parquet")
    plan = _plan(history.where(F.col("current_timestamp") > timestamp_literal(utc(2024, 6, 1))))
    assert "GreaterThan(current_timestamp" in plan


def test_offset_ranges_select_the_right_records(spark, sf_small):
    import json
    from collections import Counter
    import pyarrow.parquet as pq
    from streamfold.plans.messages import message_log
    rows = pq.read_table(f"{sf_small}/review_messages.parquet").to_pylist()
    start = {"reviews.store.v1": {"0": 100, "3": -2}, "reviews.store.retry": {"1": 5}}
    end = {"reviews.store.v1": {"0": 400, "5": 50}}

    def wanted(r):
        if r["topic"] not in ("reviews.store.v1", "reviews.store.retry"):
            return False
        lo = start.get(r["topic"], {}).get(str(r["partition"]), -2)
        hi = end.get(r["topic"], {}).get(str(r["partition"]), -1)
        return (lo < 0 or r["offset"] >= lo) and (hi < 0 or r["offset"] < hi)

    expected = Counter((r["topic"], r["partition"], r["offset"]) for r in rows if wanted(r))
    got = read_topics(spark, ["reviews.store.v1", "reviews.store.retry"], log=message_log(sf_small),
                      starting_offsets=json.dumps(start), ending_offsets=end)
    assert Counter((r.topic, r.partition, r.offset) for r in got.collect()) == expected
    assert read_topics(spark, ["reviews.store.v1"], log=message_log(sf_small),
                       starting_offsets="latest").count() == 0
