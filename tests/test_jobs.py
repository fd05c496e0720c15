"""Tables, topics and the end-to-end jobs, run against files in a fresh scratch folder."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from streamfold.functions.messages import ProducerFrameError
from streamfold.functions.schemas import UnknownSchemaError
from streamfold.plans import jobs, reviews
from streamfold.plans.messages import flat_messages
from streamfold.plans import table_runs as TR
from streamfold.session import new_workspace, scratch_root, timestamp_literal, utc
from streamfold.sources.tables import (
    append, create_if_absent, load_table, running_stream_id, scan, stream_load_id, table_exists,
)
from streamfold.sources.topics import TopicLog, publish, read_topics, read_topics_stream
from streamfold.streaming import jobs as streams
from streamfold.streaming.runner import StreamCutShort, run_for, run_until_idle, to_batches, to_files
from tests.compare import plan_text, spark_rows


def _rows(df):
    return spark_rows(df)


def test_scan_and_exists(spark, sf_small):
    with pytest.raises(AnalysisException):
        scan(spark, os.path.join(sf_small, "no_such_table"))
    assert not table_exists(spark, os.path.join(sf_small, "no_such_table"))
    assert table_exists(spark, os.path.join(sf_small, "review_history.parquet"))
    empty = tempfile.mkdtemp(dir=scratch_root(spark))
    with pytest.raises(AnalysisException):
        table_exists(spark, empty)


def test_append_replay_is_not_duplicated(spark, sf_small):
    ws = new_workspace(spark, "append-replay")
    history = load_table(spark, sf_small, "review_history")
    append(history, f"{ws}/t", load_id=stream_load_id("ck", 0))
    append(history, f"{ws}/t", load_id=stream_load_id("ck", 0))
    append(history, f"{ws}/t", load_id=stream_load_id("ck", 1))
    assert scan(spark, f"{ws}/t").count() == 2 * history.count()
    assert scan(spark, f"{ws}/t").columns == history.columns


def test_table_append_doubles_only_the_overlap(spark, sf_small):
    history = load_table(spark, sf_small, "review_history")
    lo, hi = timestamp_literal(utc(2024, 5, 1)), timestamp_literal(utc(2024, 5, 15))
    overlap = history.where((F.col("current_timestamp") >= lo) & (F.col("current_timestamp") < hi))
    expected = _rows(history) + _rows(overlap)
    assert _rows(TR.table_append_query(spark, sf_small)) == expected


def test_first_load_never_overwrites(spark, sf_small):
    ws = new_workspace(spark, "first")
    history = load_table(spark, sf_small, "review_history")
    assert create_if_absent(reviews.latest_reviews(history), f"{ws}/c")
    assert not create_if_absent(load_table(spark, sf_small, "review_current"), f"{ws}/c")
    assert _rows(scan(spark, f"{ws}/c")) == _rows(reviews.latest_reviews(history))
    assert _rows(TR.table_first_load_query(spark, sf_small)) == _rows(reviews.latest_reviews(history))


def test_unknown_schema_fails_before_start(spark, sf_tiny):
    ws = new_workspace(spark, "unknown")
    with pytest.raises(UnknownSchemaError):
        jobs.ingest(spark, reviews.REVIEW_TOPICS, "no_such_schema", f"{ws}/b", f"{ws}/ck",
                    log_source=TR.message_stream_log(sf_tiny))
    assert not table_exists(spark, f"{ws}/b")
    assert not spark.streams.active


def test_ingest_restart_loses_and_repeats_nothing(spark, sf_small):
    ws = new_workspace(spark, "restart")
    raw = load_table(spark, sf_small, "review_messages").where(F.col("topic").isin(*reviews.REVIEW_TOPICS))
    cut = timestamp_literal(utc(2024, 5, 1))
    raw.where(F.col("timestamp") < cut).write.parquet(f"{ws}/landing/part-1")
    landing = TopicLog(path=f"{ws}/landing", options={"recursiveFileLookup": "true"})
    trigger = {"availableNow": True}
    jobs.ingest(spark, reviews.REVIEW_TOPICS, "rating_playstore", f"{ws}/b", f"{ws}/ck",
                log_source=landing, trigger=trigger)
    first = scan(spark, f"{ws}/b").count()
    raw.where(F.col("timestamp") >= cut).write.parquet(f"{ws}/landing/part-2")
    jobs.ingest(spark, reviews.REVIEW_TOPICS, "rating_playstore", f"{ws}/b", f"{ws}/ck",
                log_source=landing, trigger=trigger)
    jobs.ingest(spark, reviews.REVIEW_TOPICS, "rating_playstore", f"{ws}/b", f"{ws}/ck",
                log_source=landing, trigger=trigger)
    bronze = scan(spark, f"{ws}/b")
    assert 0 < first < bronze.count() == raw.count()
    without_stamp = bronze.drop("current_timestamp")
    assert _rows(without_stamp) == _rows(flat_messages(raw))


def test_refresh_first_load_then_upsert(spark, sf_small):
    ws = new_workspace(spark, "refresh")
    raw_path = os.path.join(sf_small, "review_history.parquet")
    first = jobs.refresh_current(spark, raw_path, f"{ws}/c", f"{ws}/c2", reviews.REVIEW_KEY,
                                 reviews.VERSION_ORDER)
    assert first == f"{ws}/c"
    history = load_table(spark, sf_small, "review_history")
    assert _rows(scan(spark, first)) == _rows(reviews.latest_reviews(history))
    second = jobs.refresh_current(spark, raw_path, first, f"{ws}/c2", reviews.REVIEW_KEY,
                                  reviews.VERSION_ORDER, null_safe=True, at=utc(2024, 7, 20))
    assert scan(spark, second).count() == scan(spark, first).count()


def test_a_load_committed_late_is_not_missed(spark):
    ws = new_workspace(spark, "late-load")
    # Loads made up for the test: stamps in seconds after noon.
    def load(review, second):
        rows = [(review, review, "t", 5, 0, None, "2024-05-01 00:00:00", utc(2024, 5, 1, 12, 0, second))]
        schema = ("key string, review_id string, review_text string, review_rating int, review_likes int,"
                  " author_app_version decimal(10,0), review_timestamp string, current_timestamp timestamp")
        return spark.createDataFrame(rows, schema)

    append(load("a", 20), f"{ws}/raw")
    append(load("old", 1).limit(0), f"{ws}/c0")
    states = []
    for run in (1, 2, 3):
        states.append(jobs.incremental_refresh(
            spark, f"{ws}/raw", states[-1] if states else f"{ws}/c0", f"{ws}/c{run}", f"{ws}/mark",
            ["review_id"], ["review_timestamp", "current_timestamp"], newer_by="review_timestamp", at=utc(2024, 6, run)))
        append(load("late", 15) if run == 1 else load("next", 30), f"{ws}/raw")
    found = [{r.review_id: r.current_timestamp.month * 100 + r.current_timestamp.day
              for r in scan(spark, state).collect()} for state in states]
    # Each load is read once: its row keeps the stamp of the run that brought it in.
    assert found == [{"a": 601}, {"a": 601, "late": 602}, {"a": 601, "late": 602, "next": 603}]


def test_incremental_refresh_records_its_watermark(spark, sf_small):
    ws = new_workspace(spark, "incremental")
    raw_path = os.path.join(sf_small, "review_history.parquet")
    current = os.path.join(sf_small, "review_current.parquet")
    out1 = jobs.incremental_refresh(spark, raw_path, current, f"{ws}/c1", f"{ws}/w",
                                    reviews.REVIEW_KEY, reviews.VERSION_ORDER,
                                    newer_by="review_timestamp", since=utc(2024, 6, 1), at=utc(2024, 7, 20))
    newest_stamp = load_table(spark, sf_small, "review_history").agg(F.max("current_timestamp")).first()[0]
    assert jobs.read_watermark(spark, f"{ws}/w") == newest_stamp
    out2 = jobs.incremental_refresh(spark, raw_path, out1, f"{ws}/c2", f"{ws}/w",
                                    reviews.REVIEW_KEY, reviews.VERSION_ORDER,
                                    newer_by="review_timestamp", at=utc(2024, 7, 21))
    assert _rows(scan(spark, out2)) == _rows(scan(spark, out1))


def test_publish_checks_before_writing(spark, sf_small):
    ws = new_workspace(spark, "publish")
    log = TopicLog(path=f"{ws}/topic")
    outbox = load_table(spark, sf_small, "reply_outbox")
    with pytest.raises(ProducerFrameError):
        publish(outbox.withColumnRenamed("value", "val"), "t", log=log)
    assert not table_exists(spark, f"{ws}/topic")
    assert publish(outbox, "t", log=log, partitions=6)
    back = read_topics(spark, ["t"], log=log).select("key", "value", "topic", "headers")
    expected = outbox.select("key", "value", F.lit("t").alias("topic"), "headers")
    assert _rows(back) == _rows(expected)


def test_published_rows_can_be_read_by_offset(spark):
    log = TopicLog(path=f"{new_workspace(spark, 'offsets')}/log")
    # Made-up records, published in two batches.
    for batch in (["a", "b"], ["c"]):
        publish(spark.createDataFrame([(v,) for v in batch], "value string").coalesce(1), "t", log=log)
    rows = {r.value: r.offset for r in read_topics(spark, ["t"], log=log).collect()}
    assert rows["a"] < rows["b"] < rows["c"]
    later = read_topics(spark, ["t"], log=log, starting_offsets={"t": {0: rows["b"]}})
    assert sorted(r.value for r in later.collect()) == ["b", "c"]


def test_a_new_stream_wins_over_the_changes_of_an_older_one(spark):
    path = f"{new_workspace(spark, 'changes')}/log"
    # Made-up stream names; whichever hash sorts first, the later change counts.
    for value, stream in enumerate(["s1", "s2", "s3", "s1"]):
        changes = spark.createDataFrame([("k", value)], "k string, v int")
        streams.write_changes(changes, path, stream, 9 - value)
        assert [tuple(r) for r in streams.read_changes(spark, path, ["k"]).collect()] == [("k", value)]


def test_state_publish_round_trip_is_exact(spark, sf_small):
    current = load_table(spark, sf_small, "review_current").where(F.col("review_id").isNotNull())
    expected = current.select(F.col("review_id").alias("key"), *[c for c in current.columns if c != "key"])
    assert _rows(TR.current_state_publish_query(spark, sf_small)) == _rows(expected)


def test_time_limit_stops_the_stream(spark, sf_tiny):
    ws = new_workspace(spark, "limit")
    stream = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    start = time.monotonic()
    ended = run_for(to_files(stream, f"{ws}/sink", f"{ws}/ck", trigger={"processingTime": "1 second"}), 4)
    assert not ended
    assert time.monotonic() - start < 60
    assert not spark.streams.active


def test_stream_queries_match_batch_results(spark, sf_small):
    raw = load_table(spark, sf_small, "review_messages")
    decoded = raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                         *[c for c in raw.columns if c not in ("key", "value")])
    assert _rows(TR.topic_scan_stream_query(spark, sf_small)) == _rows(decoded)
    dedup = TR.stream_dedup_messages_query(spark, sf_small)
    assert _rows(dedup) == _rows(decoded.dropDuplicates(["topic", "partition", "offset"]))


def test_streaming_state_does_not_depend_on_batching(spark, sf_small):
    ws = new_workspace(spark, "state-batches")
    raw = load_table(spark, sf_small, "review_messages")
    for i, (lo, hi) in enumerate([(None, utc(2024, 4, 1)), (utc(2024, 4, 1), utc(2024, 6, 1)), (utc(2024, 6, 1), None)]):
        part = raw
        if lo:
            part = part.where(F.col("timestamp") >= timestamp_literal(lo))
        if hi:
            part = part.where(F.col("timestamp") < timestamp_literal(hi))
        part.write.parquet(f"{ws}/landing/{i}")
    landing = TopicLog(path=f"{ws}/landing", options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    split = streams.current_state(spark, reviews.REVIEW_TOPICS, f"{ws}/state", f"{ws}/ck", log_source=landing)
    whole = TR.streaming_current_state_query(spark, sf_small)
    assert _rows(split) == _rows(whole)
    assert split.count() == split.select("review_id").distinct().count()


def test_hourly_counts_match_a_batch_count(spark, sf_small):
    raw = load_table(spark, sf_small, "review_messages")
    expected = {(r.topic, r.w.start): r.n for r in raw.groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
                .agg(F.count("*").alias("n")).collect()}
    got = {(r.topic, r.window_start): r.messages for r in TR.stream_hourly_topic_counts_query(spark, sf_small).collect()}
    assert got == expected


def test_ingest_can_quarantine_bad_payloads(spark, sf_small):
    ws = new_workspace(spark, "ingest-quarantine")
    jobs.ingest(spark, reviews.REVIEW_TOPICS, "rating_playstore", f"{ws}/b", f"{ws}/ck",
                log_source=TR.message_stream_log(sf_small), trigger={"availableNow": True},
                quarantine_path=f"{ws}/q")
    quarantined = scan(spark, f"{ws}/q")
    assert _rows(quarantined) == _rows(TR.corrupt_message_quarantine_query(spark, sf_small))
    raw = load_table(spark, sf_small, "review_messages").where(F.col("topic").isin(*reviews.REVIEW_TOPICS))
    assert scan(spark, f"{ws}/b").count() + quarantined.count() == raw.count()


def test_quarantining_ingest_does_not_cache_the_messages(spark, monkeypatch):
    ws = new_workspace(spark, "quarantine-uncached")
    topic = TopicLog(path=f"{ws}/topic")
    # Messages made up for this test: one fit, one that is no JSON.
    sent = spark.createDataFrame([("a", '{"review_id": "a"}'), ("b", "{cut")], "key string, value string")
    publish(sent, "reviews.store.v1", log=topic)
    plans = []

    def noted(df, *args, **kwargs):
        plans.append(plan_text(df))
        return append(df, *args, **kwargs)

    monkeypatch.setattr(jobs, "append", noted)
    jobs.ingest(spark, ["reviews.store.v1"], "rating_playstore", f"{ws}/b", f"{ws}/ck", log_source=topic,
                trigger={"availableNow": True}, quarantine_path=f"{ws}/q")
    assert [r.key for r in scan(spark, f"{ws}/q").collect()] == ["b"]
    assert [r.key for r in scan(spark, f"{ws}/b").collect()] == ["a"]
    assert len(plans) == 2
    assert not any("InMemory" in plan for plan in plans)


def test_refresh_can_set_invalid_rows_aside(spark, sf_small):
    ws = new_workspace(spark, "refresh-validate")
    raw_path = os.path.join(sf_small, "review_history.parquet")
    out = jobs.refresh_current(spark, raw_path, f"{ws}/c", f"{ws}/c2", reviews.REVIEW_KEY,
                               reviews.VERSION_ORDER, validate=reviews.validate_rows,
                               quarantine_path=f"{ws}/q")
    judged = reviews.validate_rows(load_table(spark, sf_small, "review_history"))
    assert _rows(scan(spark, f"{ws}/q")) == _rows(judged.where(F.col("reason").isNotNull()))
    fit = judged.where(F.col("reason").isNull()).drop("reason")
    assert _rows(scan(spark, out)) == _rows(reviews.latest_reviews(fit))
    assert scan(spark, out).where(F.col("review_id").isNull()).count() == 0


def test_streaming_state_picks_the_documented_winner(spark, sf_small):
    from streamfold.functions.messages import parse
    from streamfold.operators.versions import latest
    raw = load_table(spark, sf_small, "review_messages").where(F.col("topic").isin(*reviews.REVIEW_TOPICS))
    rows = parse(raw, "rating_playstore", flag=None).where(F.col("payload.review_id").isNotNull())
    flat = rows.select(*[F.col(f"payload.{c}").alias(c) for c in reviews.PAYLOAD_FIELDS],
                       "timestamp", "topic", "partition", "offset")
    winners = latest(flat, ["review_id"], ["review_timestamp", "timestamp", "topic", "partition", "offset"])
    expected = winners.select(*reviews.PAYLOAD_FIELDS, "topic", "partition", "offset")
    assert _rows(TR.streaming_current_state_query(spark, sf_small)) == _rows(expected)


def test_hourly_average_rating_uses_valid_ratings_only(spark, sf_small):
    from streamfold.functions.messages import parse
    raw = load_table(spark, sf_small, "review_messages")
    rating = F.col("payload.review_rating")
    expected = (parse(raw, "rating_playstore", flag=None)
                .groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
                .agg(F.count("*").alias("messages"), F.avg(F.when(rating.between(1, 5), rating)).alias("avg_rating"))
                .select("topic", F.col("w.start").alias("window_start"), "messages", "avg_rating"))
    assert _rows(TR.stream_hourly_topic_counts_query(spark, sf_small)) == _rows(expected)


def test_bounded_dedup_keeps_each_position_once(spark, sf_small):
    ws = new_workspace(spark, "dedup-within")
    streams.deduplicate(spark, reviews.ALL_REVIEW_TOPICS, f"{ws}/sink", f"{ws}/ck",
                        log_source=TR.message_stream_log(sf_small), trigger={"availableNow": True},
                        within="30 days")
    got = spark.read.parquet(f"{ws}/sink")
    assert got.count() == got.select("topic", "partition", "offset").distinct().count()
    raw = load_table(spark, sf_small, "review_messages")
    assert got.count() == raw.select("topic", "partition", "offset").distinct().count()


def test_failed_batch_is_retried_without_duplicates(spark, sf_small, monkeypatch):
    from pyspark.errors import StreamingQueryException
    ws = new_workspace(spark, "retry")
    raw = load_table(spark, sf_small, "review_messages").where(F.col("topic").isin(*reviews.REVIEW_TOPICS))
    cut = timestamp_literal(utc(2024, 5, 1))
    raw.where(F.col("timestamp") < cut).write.parquet(f"{ws}/landing/part-1")
    raw.where(F.col("timestamp") >= cut).write.parquet(f"{ws}/landing/part-2")
    landing = TopicLog(path=f"{ws}/landing", options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    real_append = jobs.append
    calls = []

    def append_then_fail_once(df, path, fmt="parquet", load_id=None):
        loaded = real_append(df, path, fmt, load_id=load_id)
        calls.append(load_id)
        if len(calls) == 2:
            raise RuntimeError("made-up failure after the write, before the batch commits")
        return loaded

    monkeypatch.setattr(jobs, "append", append_then_fail_once)
    with pytest.raises((StreamingQueryException, RuntimeError)):
        jobs.ingest(spark, reviews.REVIEW_TOPICS, "rating_playstore", f"{ws}/b", f"{ws}/ck",
                    log_source=landing, trigger={"availableNow": True})
    monkeypatch.setattr(jobs, "append", real_append)
    jobs.ingest(spark, reviews.REVIEW_TOPICS, "rating_playstore", f"{ws}/b", f"{ws}/ck",
                log_source=landing, trigger={"availableNow": True})
    bronze = scan(spark, f"{ws}/b").drop("current_timestamp")
    assert _rows(bronze) == _rows(flat_messages(raw))


def test_registered_topic_ingest_report(spark, sf_small):
    import pyarrow.parquet as pq
    from collections import Counter as Count
    from tests import payload_rules as rules
    messages = pq.read_table(os.path.join(sf_small, "review_messages.parquet")).to_pylist()
    per_topic, unparsed = Count(), Count()
    for r in messages:
        per_topic[r["topic"]] += 1
        if r["topic"] != "reviews.store.legacy" and rules.parse_value(r["value"])[2] != "clean":
            unparsed[r["topic"]] += 1
    got = {r.topic: tuple(r) for r in TR.multi_topic_schema_ingest_query(spark, sf_small).collect()}
    assert got["reviews.store.legacy"] == ("reviews.store.legacy", "rating_playstore_v0", "no_schema",
                                           per_topic["reviews.store.legacy"], None)
    for topic in reviews.REVIEW_TOPICS:
        assert got[topic] == (topic, "rating_playstore", "ingested", per_topic[topic], unparsed[topic])


def test_refresh_can_partition_the_new_state(spark, sf_small):
    ws = new_workspace(spark, "partitioned")
    raw_path = os.path.join(sf_small, "review_history.parquet")
    history = load_table(spark, sf_small, "review_history")
    with_rating = history.withColumn("review_rating", F.coalesce("review_rating", F.lit(0)))
    out = jobs.refresh_current(spark, raw_path, f"{ws}/c", f"{ws}/c2", reviews.REVIEW_KEY,
                               reviews.VERSION_ORDER, raw=with_rating, partition_by=("review_rating",))
    state = spark.read.parquet(out)
    assert _rows(state.select(*history.columns)) == _rows(reviews.latest_reviews(with_rating))
    plan = plan_text(state.where(F.col("review_rating") == 5))
    assert "PartitionFilters: [isnotnull(review_rating" in plan


def test_failed_ingest_skips_the_refresh(spark, sf_small):
    ws = new_workspace(spark, "gate")
    with pytest.raises(UnknownSchemaError):
        jobs.messages_to_current_state(
            spark, topics=reviews.REVIEW_TOPICS, schema_name="no_such_schema",
            log_source=TR.message_stream_log(sf_small), raw_path=f"{ws}/raw", checkpoint=f"{ws}/ck",
            current_path=os.path.join(sf_small, "review_current.parquet"), output_path=f"{ws}/current",
            keys=reviews.REVIEW_KEY, order=reviews.VERSION_ORDER)
    assert not table_exists(spark, f"{ws}/current")
    assert not table_exists(spark, f"{ws}/raw")


def test_hourly_counts_with_a_generous_watermark_miss_nothing(spark, sf_small):
    ws = new_workspace(spark, "hourly-watermark")
    bounded = streams.hourly_topic_counts(spark, reviews.ALL_REVIEW_TOPICS, f"{ws}/counts", f"{ws}/ck",
                                          log_source=TR.message_stream_log(sf_small),
                                          allowed_lateness="3650 days")
    assert _rows(bounded) == _rows(TR.stream_hourly_topic_counts_query(spark, sf_small))


def test_registered_current_states_use_the_registered_keys(spark, sf_small):
    from streamfold.operators.versions import latest
    ws = new_workspace(spark, "registered")
    schemas = load_table(spark, sf_small, "topic_schemas")
    jobs.ingest_registered_topics(spark, schemas, log_source=TR.message_stream_log(sf_small),
                                  raw_root=f"{ws}/raw", checkpoint_root=f"{ws}/checkpoints",
                                  trigger={"availableNow": True})
    states = jobs.refresh_registered_topics(spark, schemas, raw_root=f"{ws}/raw", current_root=f"{ws}/current")
    report = {r.schema_name: r for r in states.collect()}
    assert sorted(report) == ["rating_playstore", "review_reply"]
    assert (report["review_reply"].history_rows, report["review_reply"].current_rows) == (0, 0)
    row = report["rating_playstore"]
    assert row.key_columns == ["review_id"] and row.order_columns == ["review_timestamp"]
    raw = load_table(spark, sf_small, "review_messages").where(F.col("topic").isin(*reviews.REVIEW_TOPICS))
    assert row.history_rows == raw.count()
    state = scan(spark, row.path)
    history = scan(spark, row.path.replace("/current/", "/raw/"))
    assert _rows(state) == _rows(latest(history, ["review_id"], ["review_timestamp"]))


def test_stream_loads_map_to_delta_transactions():
    from streamfold.sources.tables import stream_transaction
    app, version = stream_transaction(stream_load_id("/lake/ck/ingest", 42))
    assert version == 42 and app.startswith("streamfold-")
    assert stream_transaction(stream_load_id("/lake/ck/ingest", 7))[0] == app
    assert stream_transaction("a0123456789abcdef") is None


def test_streaming_state_survives_a_restart(spark, sf_small):
    ws = new_workspace(spark, "state-restart")
    raw = load_table(spark, sf_small, "review_messages")
    cut = timestamp_literal(utc(2024, 5, 1))
    raw.where(F.col("timestamp") < cut).write.parquet(f"{ws}/landing/part-1")
    landing = TopicLog(path=f"{ws}/landing", options={"recursiveFileLookup": "true"})
    streams.current_state(spark, reviews.REVIEW_TOPICS, f"{ws}/state", f"{ws}/ck", log_source=landing)
    raw.where(F.col("timestamp") >= cut).write.parquet(f"{ws}/landing/part-2")
    restarted = streams.current_state(spark, reviews.REVIEW_TOPICS, f"{ws}/state", f"{ws}/ck",
                                      log_source=landing)
    assert _rows(restarted) == _rows(TR.streaming_current_state_query(spark, sf_small))


def test_drain_stops_at_the_limit_when_input_never_ends(spark):
    from streamfold.streaming.runner import run_until_idle
    ws = new_workspace(spark, "endless")
    stream = spark.readStream.format("rate").option("rowsPerSecond", 50).load()
    start = time.monotonic()
    run_until_idle(to_files(stream, f"{ws}/sink", f"{ws}/ck", trigger={"processingTime": "500 milliseconds"}), 5)
    assert time.monotonic() - start < 60
    assert not spark.streams.active


def test_batch_quarantine_keeps_every_message_once(spark, sf_small):
    ws = new_workspace(spark, "batch-quarantine")
    raw = load_table(spark, sf_small, "review_messages").where(F.col("topic").isin(*reviews.REVIEW_TOPICS))
    kept = jobs.quarantine_messages(spark, raw, "rating_playstore", f"{ws}/q")
    quarantined = scan(spark, f"{ws}/q")
    assert kept.count() + quarantined.count() == raw.count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) == {"not_object", "type_error"}


def test_reviews_derived_from_events_end_to_end(spark, sf_small):
    ws = new_workspace(spark, "events-reviews")
    events = load_table(spark, sf_small, "events")
    # Review payloads made up from the shared events table, published as main-topic messages.
    reviews_df = events.select(
        F.concat_ws("-", F.col("user_id").cast("string"), "event_type").alias("review_id"),
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("author_name"),
        F.concat("event_type", F.lit(" #"), F.col("event_id").cast("string")).alias("review_text"),
        (F.col("event_id") % 5 + 1).cast("int").alias("review_rating"),
        F.get_json_object("props", "$.k").cast("int").alias("review_likes"),
        (F.col("event_id") % 20).cast("decimal(10,0)").alias("author_app_version"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("review_timestamp"))
    envelope = reviews_df.select(
        F.col("review_id").cast("binary").alias("key"),
        F.to_json(F.struct(*reviews_df.columns)).cast("binary").alias("value"),
        F.lit("reviews.store.v1").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"))
    envelope.write.parquet(f"{ws}/landing")
    jobs.ingest(spark, ["reviews.store.v1"], "rating_playstore", f"{ws}/bronze", f"{ws}/ck",
                log_source=TopicLog(path=f"{ws}/landing"), trigger={"availableNow": True})
    current = jobs.refresh_current(spark, f"{ws}/bronze", f"{ws}/current", f"{ws}/current-2",
                                   reviews.REVIEW_KEY, reviews.VERSION_ORDER)
    state = scan(spark, current)
    figures = state.agg(F.count("*"), F.sum("review_rating"), F.sum("review_likes")).first()
    assert tuple(figures) == (750, 2253, 37832)


def test_publish_partitions_follow_the_row_or_the_key(spark):
    from streamfold.functions.messages import ENVELOPE_SCHEMA
    ws = new_workspace(spark, "partitions")
    log = TopicLog(path=f"{ws}/topic")
    # Made-up replies: two with an explicit partition, the rest placed by key.
    rows = [("k1", "v", 4), ("k2", "v", None), ("k2", "w", None), ("k3", "v", None), (None, "v", 1)]
    publish(spark.createDataFrame(rows, "key string, value string, partition bigint"), "t", log=log,
            partitions=6)
    stored = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{ws}/topic").collect()
    by_key = {}
    for r in stored:
        key = r.key.decode("utf-8") if r.key is not None else None
        assert 0 <= r.partition < 6
        by_key.setdefault(key, set()).add(r.partition)
    assert by_key["k1"] == {4} and by_key[None] == {1} and len(by_key["k2"]) == 1


def test_a_missing_stamp_column_is_an_error(spark, sf_small):
    history = load_table(spark, sf_small, "review_history").drop("current_timestamp")
    with pytest.raises(ValueError):
        reviews.state_as_of(history, utc(2024, 5, 1))
    with pytest.raises(ValueError):
        reviews.version_counts(history)


def test_an_incomplete_load_is_replaced(spark, sf_small):
    import pyarrow as pa
    import pyarrow.parquet as pq
    ws = new_workspace(spark, "partial")
    history = load_table(spark, sf_small, "review_history")
    load = stream_load_id("ck", 3)
    folder = f"{ws}/t/load_id={load}"
    os.makedirs(folder)
    # A made-up leftover of a failed attempt: some rows written, no commit marker.
    pq.write_table(pa.Table.from_pylist(history.limit(5).toPandas().to_dict("records")),
                   f"{folder}/part-leftover.parquet")
    append(history, f"{ws}/t", load_id=load)
    assert scan(spark, f"{ws}/t").count() == history.count()


def _landed_messages(spark, sf_small, folder, files):
    """The archived messages as so many files, each a micro-batch of its own."""
    load_table(spark, sf_small, "review_messages").repartition(files).write.parquet(folder)
    return TopicLog(path=folder, options={"maxFilesPerTrigger": "1"})


def test_cut_ingest_fails_and_leaves_the_state_alone(spark, sf_small):
    ws = new_workspace(spark, "cut")
    log = _landed_messages(spark, sf_small, f"{ws}/landing", 12)
    with pytest.raises(StreamCutShort):
        jobs.messages_to_current_state(
            spark, topics=["reviews.store.v1"], schema_name="rating_playstore", log_source=log,
            raw_path=f"{ws}/raw", checkpoint=f"{ws}/checkpoint", current_path=f"{ws}/current",
            output_path=f"{ws}/next", keys=["review_id"], order=["review_timestamp"],
            trigger={"processingTime": "2 seconds"}, max_seconds=7)
    assert not table_exists(spark, f"{ws}/current") and not table_exists(spark, f"{ws}/next")


def test_new_stream_at_an_old_checkpoint_path_loses_nothing(spark, sf_small):
    """Load ids belong to a stream: two streams numbered alike add to one table side by side."""
    ws = new_workspace(spark, "streams")
    log = _landed_messages(spark, sf_small, f"{ws}/landing", 2)
    ids = set()

    def handle(batch, batch_id):
        ids.add(stream_load_id(running_stream_id(batch), batch_id))

    for checkpoint in ("one", "one", "two"):
        run_until_idle(to_batches(read_topics_stream(spark, ["reviews.store.v1"], log=log), handle,
                                  f"{ws}/{checkpoint}", trigger={"availableNow": True}))
    assert len(ids) == 4
