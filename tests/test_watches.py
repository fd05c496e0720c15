"""Reports kept from streams, against plain Python over the same rows, and across restarts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from streamfold.functions.messages import ENVELOPE_SCHEMA
from streamfold.plans import watches
from streamfold.plans.reviews import REVIEW_TOPICS
from streamfold.session import new_workspace, utc
from streamfold.sources.topics import TopicLog, read_topics_stream
from streamfold.streaming.jobs import keep_result, read_changes
from tests import payload_rules as rules
from tests.compare import spark_rows

NOW = utc(2024, 7, 20)


@pytest.fixture(params=["sf_small", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def messages(tables_dir):
    """(message, payload, release) of the review topics' JSON objects."""
    for r in pq.read_table(f"{tables_dir}/review_messages.parquet").to_pylist():
        payload = rules.parse_value(r["value"])[0]
        if r["topic"] in REVIEW_TOPICS and payload is not None and payload[0] is not None:
            version = rules.load_object(r["value"].decode()).get("author_app_version")
            known = isinstance(version, str) and re.fullmatch(r"[0-9]{1,9}(\.[0-9]{1,9})+", version)
            yield r, payload, ".".join(str(int(n)) for n in version.split(".")[:2]) if known else None


def test_overdue_reviews(spark, tables):
    opened, replies = {}, defaultdict(list)
    for r, payload, _ in messages(tables):
        opened[payload[0]] = min(opened.get(payload[0], r["timestamp"]), r["timestamp"])
    for r in pq.read_table(f"{tables}/reply_outbox.parquet").to_pylist():
        reply = (rules.load_object(r["value"]) if r["value"] else None) or {}
        if isinstance(reply.get("replied_at"), str) and reply.get("review_id") is not None:
            replies[reply["review_id"]].append(rules.review_time(reply["replied_at"]))
    week = timedelta(days=7)
    expected = Counter((review, at, at + week) for review, at in opened.items() if at + week <= NOW
                       and not any(time and at <= time <= at + week for time in replies[review]))
    assert expected
    assert naive(spark_rows(watches.overdue_reviews_stream_query(spark, tables))) == naive(expected)


def naive(rows):
    return Counter(tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row) for row in rows.elements())


def slow_low_periods(ratings, now):
    """``ratings``: release to its (time, rating) in order."""
    found = Counter()
    for release, given in ratings.items():
        since = None
        for n in range(5, len(given) + 1):
            time, level = given[n - 1][0], sum(rating for _, rating in given[n - 5:n]) / 5
            if level < 2.5 and since is None:
                since = time
            elif level >= 2.5 and since is not None:
                found[release, since, since + timedelta(hours=72)] += time - since >= timedelta(hours=72)
                since = None
        if since is not None:
            found[release, since, since + timedelta(hours=72)] += since + timedelta(hours=72) <= now
    return +found


def test_release_alerts(spark, tables):
    first = {}
    for r, payload, release in messages(tables):
        if release and payload[3] in range(1, 6):
            place = (r["timestamp"], r["topic"], r["partition"], r["offset"], payload[3])
            first[release, payload[0]] = min(first.get((release, payload[0]), place), place)
    ratings = defaultdict(list)
    for (release, _), place in sorted(first.items(), key=lambda item: item[1]):
        ratings[release].append((place[0], place[4]))
    expected = slow_low_periods(ratings, NOW)
    assert naive(spark_rows(watches.release_rating_alerts_query(spark, tables))) == naive(expected)


def test_low_periods_of_made_up_ratings(spark):
    rng = random.Random(4)
    rows, ratings = [], defaultdict(list)
    for n in range(600):
        release = rng.choice(["1.0", "1.0", "1.0", "2.0"])
        time = datetime(2024, 5, 1) + timedelta(hours=5 * n)
        rating = rng.choice([1, 2, 5] if n % 100 < 50 else [1, 1, 3])
        ratings[release].append((time, rating))
        rows.append((release, f"r{n}", (time, "t", 0, n, rating)))
    table = spark.createDataFrame(rows, "release string, review_id string, first struct<timestamp: timestamp,"
                                        " topic: string, partition: int, offset: bigint, review_rating: int>")
    now = datetime(2024, 5, 1) + timedelta(hours=5 * 700)
    expected = slow_low_periods(ratings, now)
    assert len(expected) > 5
    assert naive(spark_rows(watches.low_periods(table, now))) == naive(expected)


def test_bursts(spark, tables):
    by_release = defaultdict(list)
    for r, payload, release in messages(tables):
        if release:
            by_release[release].append((r["timestamp"], payload[0], payload[3] in (1, 2)))
    expected = Counter()
    for release, given in by_release.items():
        group = []
        for row in [*sorted(given), None]:
            if group and (row is None or row[0] - group[-1][0] > timedelta(minutes=30)):
                reviews = {review for _, review, _ in group}
                if len(reviews) >= 3:
                    low = {review for _, review, low in group if low}
                    expected[release, group[0][0], group[-1][0], len(reviews), len(low)] += 1
                group = []
            if row:
                group.append(row)
    assert expected
    assert naive(spark_rows(watches.review_bursts_query(spark, tables))) == naive(expected)


def test_a_pause_of_exactly_the_limit_ends_no_burst(spark):
    times = [0, 30 * 60, 60 * 60, 90 * 60 + 1]
    rows = [("1.0", utc(2024, 5, 1) + timedelta(seconds=s), f"r{s}", False) for s in times]
    table = spark.createDataFrame(rows, "release string, timestamp timestamp, review_id string, low boolean")
    assert [row.reviews for row in watches.bursts(table).collect()] == [3]


def test_restarts_lose_and_repeat_nothing(spark, odd_dir):
    ws = new_workspace(spark, "restart")
    rows = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{odd_dir}/review_messages.parquet")
    log = TopicLog(path=f"{ws}/landing")
    for part in (1, 0):  # the later half arrives first
        rows.where(f"offset % 2 = {part}").write.mode("append").parquet(log.path)
        stream = read_topics_stream(spark, REVIEW_TOPICS, log=log)
        ratings = watches.follow_release_ratings(stream, f"{ws}/ratings", f"{ws}/ck-ratings")
        opened = watches.follow_reviews(stream, f"{ws}/opened", f"{ws}/ck-opened")
        sent = watches.follow_release_messages(stream, f"{ws}/messages", f"{ws}/ck-messages", {"availableNow": True})
    assert spark_rows(watches.low_periods(ratings, NOW)) == spark_rows(watches.release_rating_alerts_query(spark, odd_dir))
    assert spark_rows(watches.bursts(sent)) == spark_rows(watches.review_bursts_query(spark, odd_dir))
    first = {}
    for r, payload, _ in messages(odd_dir):
        first[payload[0]] = min(first.get(payload[0], r["timestamp"]), r["timestamp"])
    assert naive(spark_rows(opened)) == naive(Counter(first.items()))


def test_folded_changes_give_the_same_result(spark):
    ws = new_workspace(spark, "fold")
    spark.range(0).write.parquet(f"{ws}/in")
    for start in (0, 5, 8):
        spark.range(start, start + 6).write.mode("append").parquet(f"{ws}/in")
        counts = spark.readStream.schema("id bigint").parquet(f"{ws}/in").groupBy("id").count()
        found = keep_result(counts, ["id"], f"{ws}/out", f"{ws}/ck", fold_every=2)
    assert spark.read.parquet(f"{ws}/out-states").count() > 0
    expected = Counter((n, 1 + (n in (5, 8, 9, 10))) for n in range(14))
    assert spark_rows(found) == spark_rows(read_changes(spark, f"{ws}/out", ["id"])) == expected
