"""Replies beside reviews, summary tables and message volume, against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pyarrow.parquet as pq
import pytest

from streamfold.plans import current_state, replies, volume
from streamfold.plans.reviews import VERSION_ORDER
from streamfold.session import utc
from tests import payload_rules as rules
from tests.compare import spark_rows
from tests.test_watches import messages, naive

NOW = utc(2024, 7, 20)


@pytest.fixture(params=["sf_small", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def rows_of(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def reply_of(row):
    reply = (rules.load_object(row["value"]) if row["value"] else None) or {}
    return (reply.get("review_id"), rules.review_time(reply.get("replied_at")), reply.get("reply_text"), reply.get("agent"))


def version_key(row):
    return [(row[c] is not None, row[c].encode() if isinstance(row[c], str) else row[c] or 0)
            if not isinstance(row[c], datetime) else (True, row[c].timestamp()) for c in VERSION_ORDER]


def test_answered_versions(spark, tables):
    history = defaultdict(list)
    for row in rows_of(tables, "review_history"):
        history[row["review_id"]].append(row)
    expected = Counter()
    for row in rows_of(tables, "reply_outbox"):
        review, at, text, agent = reply_of(row)
        known = [r for r in history[review] if at and r["current_timestamp"] <= at] if review else []
        if known:
            then, last = max(known, key=version_key), max(history[review], key=version_key)
            found = (then["review_text"], then["review_rating"], then["review_likes"],
                     (then["review_text"], then["review_rating"]) != (last["review_text"], last["review_rating"]))
        else:
            found = (None,) * 4
        expected[(review, at, text, agent, *found)] += 1
    assert {key[-1] for key in expected} == {None, True, False}
    assert naive(spark_rows(replies.reply_review_version_query(spark, tables))) == naive(expected)


def test_waiting_curve(spark, tables):
    sent = defaultdict(list)
    for row in rows_of(tables, "reply_outbox"):
        review, at, *_ = reply_of(row)
        if review and at and at <= NOW:
            sent[review].append(at)
    waits = defaultdict(list)
    for row in rows_of(tables, "review_current"):
        opened = rules.review_time(row["review_timestamp"])
        if row["review_id"] is not None and opened and opened <= NOW:
            first = min((at for at in sent[row["review_id"]] if at >= opened), default=None)
            waits[row["review_rating"]].append((((first or NOW) - opened) // timedelta(days=1), first is not None))
    expected = {}
    for rating, given in waits.items():
        share = 1.0
        for day in sorted({day for day, replied in given if replied}):
            at_risk, replied = sum(d >= day for d, _ in given), sum(d == day and r for d, r in given)
            share *= 1 - replied / at_risk
            expected[rating, day] = (at_risk, replied, pytest.approx(share, abs=1e-9))
    found = {(r.review_rating, r.day): (r.at_risk, r.replied, r.open_share)
             for r in replies.reply_waiting_time_query(spark, tables).collect()}
    assert found == expected and found


def volumes(tables_dir, seconds):
    topics = defaultdict(Counter)
    for place in {(r["topic"], r["partition"], r["offset"], r["timestamp"]) for r in rows_of(tables_dir, "review_messages")}:
        time = place[3] if place[3].tzinfo else place[3].replace(tzinfo=timezone.utc)
        topics[place[0]][int(time.timestamp() // seconds)] += 1
    return {topic: (min(found), [found[n] for n in range(min(found), max(found) + 1)]) for topic, found in topics.items()}


def test_unusual_hours(spark, tables):
    expected = Counter()
    for topic, (start, counts) in volumes(tables, 3600).items():
        for n, count in enumerate(counts):
            alike = counts[n % 168::168]
            usual = median(alike)
            spread = median(abs(c - usual) for c in alike)
            if abs(count - usual) > 5 * max(spread, 1):
                hour = datetime.fromtimestamp((start + n) * 3600, timezone.utc)
                expected[topic, hour, count, float(usual), float(spread)] += 1
    assert naive(spark_rows(volume.unusual_message_hours_query(spark, tables))) == naive(expected)


def slow_split(counts):
    """Every split into periods of at least seven days, by cost, number and starts."""
    usual = median(counts)
    price = 14 * max(1, median(abs(c - usual) for c in counts))

    def splits(first):
        if first == len(counts):
            yield 0, 0, ()
        for after in range(first + 7, len(counts) + 1):
            mid = median(counts[first:after])
            own = price + sum(abs(c - mid) for c in counts[first:after])
            for cost, number, starts in splits(after):
                yield own + cost, number + 1, (first, *starts)

    return min(splits(0))[2]


def test_steady_periods():
    rng = random.Random(8)
    for days in (7, 13, 14, 22, 30, 36):
        for _ in range(6):
            level = [rng.choice([3, 10, 60]) for _ in range(5)]
            counts = [level[day // 8] + rng.randint(0, 3) for day in range(days)]
            assert tuple(first for first, _, _ in volume.steady_periods(counts)) == slow_split(counts)
    assert volume.steady_periods([5, 900, 5]) == [(0, 2, 5)]


def test_volume_shifts(spark, tables):
    found = defaultdict(list)
    for row in sorted(volume.message_volume_shifts_query(spark, tables).collect()):
        found[row.topic].append(row)
    days = volumes(tables, 86400)
    assert found.keys() == days.keys()
    for topic, (start, counts) in days.items():
        own = [((r.first_day - datetime(1970, 1, 1).date()).days - start, (r.last_day - datetime(1970, 1, 1).date()).days - start,
                r.typical_messages) for r in found[topic]]
        assert own == volume.steady_periods(counts)
        levels = [r.typical_messages for r in found[topic]]
        assert [r.change for r in found[topic]] == [None, *(b - a for a, b in itertools.pairwise(levels))]
