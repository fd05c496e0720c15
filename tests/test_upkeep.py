"""Upkeep of the history and the feedback reports, against SQL and plain Python."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from streamfold.operators.versions import number_versions
from streamfold.plans import feedback, jobs, table_runs, upkeep
from streamfold.plans.messages import quarantine_split
from streamfold.plans.reviews import REVIEW_KEY, VERSION_ORDER, state_as_of
from streamfold.session import new_workspace, utc
from streamfold.sources.daily import replace_days, scan_days
from streamfold.sources.tables import append, scan, write_new
from tests import payload_rules as rules
from tests.compare import plan_text, spark_rows

SQL_QUERIES = {
    "scd2_history": upkeep.scd2_history_query,
    "deleted_review_purge": upkeep.deleted_review_purge_query,
    "raw_table_compaction": upkeep.raw_table_compaction_query,
    "raw_history_retention": upkeep.raw_history_retention_query,
}
REVIEW_TOPICS = ("reviews.store.v1", "reviews.store.retry")


@pytest.fixture(params=["sf_tiny", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def _rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _review_messages(tables_dir: str) -> list[dict]:
    return [r for r in _rows(tables_dir, "review_messages") if r["topic"] in REVIEW_TOPICS]


def test_periods_give_the_state_of_any_time(spark, sf_tiny):
    periods = upkeep.scd2_history_query(spark, sf_tiny)
    history = spark.read.parquet(f"{sf_tiny}/review_history.parquet")
    at = utc(2024, 5, 10)
    moment = F.lit("2024-05-10T00:00:00Z").cast("timestamp")
    valid = periods.where((F.col("valid_from") <= moment)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    expected = state_as_of(history, at).where("review_id IS NOT NULL")
    assert spark_rows(valid.select(*upkeep.CONTENT)) == spark_rows(expected.select(*upkeep.CONTENT))


def test_greatest_so_far_holds_across_ranges(spark):
    # Made-up sequence: one key with most rows, values that rise and fall, a NULL now and then.
    rows = [("hot" if i % 10 else "cold", i, None if i % 17 == 0 else (i * 7919) % 1000)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    got = {(r.k, r.i): r.greatest_v for r in
           number_versions(df, ["k"], ["i"], descending=False, greatest=("v",), ranges=5).collect()}
    top: dict[str, int | None] = defaultdict(lambda: None)
    for k, i, v in rows:
        top[k] = v if top[k] is None else top[k] if v is None else max(top[k], v)
        assert got[k, i] == top[k]


def test_backfill_adds_each_missing_version_once(spark, tables):
    history = _rows(tables, "review_history")
    held = {tuple(r[c] for c in upkeep.CONTENT) for r in history}
    versions = set()
    for r in _review_messages(tables):
        payload = rules.parse_value(r["value"])[0] or (None,) * 7
        versions.add((None if r["key"] is None else r["key"].decode("utf-8"), *payload))
    result = upkeep.history_backfill_query(spark, tables)
    added = spark_rows(result.select(*upkeep.CONTENT)) - Counter(
        tuple(r[c] for c in upkeep.CONTENT) for r in history)
    assert added == Counter(versions - held)
    path = f"{new_workspace(spark, 'again')}/raw"
    append(result, path)
    upkeep.backfill(spark, upkeep.review_messages(spark, tables), path)
    assert scan(spark, path).count() == result.count()


def _repaired(raw: bytes):
    """The fields of a message under the corrected types, or None if it still does not fit."""
    payload = rules.load_object(raw.decode("utf-8"))
    if payload is None:
        return None
    out = []
    for name, kind in rules.FIELDS:
        value = payload.get(name)
        if kind == "int" and value is not None:
            limit = 2**63 if name == "review_likes" else 2**31
            text = value if isinstance(value, str) else json.dumps(value)
            if not re.fullmatch(r"-?[0-9]+", text) or not -limit <= int(text) < limit:
                return None
            value = int(text)
        elif value is not None and not isinstance(value, str):
            value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        out.append(value)
    return out


def test_replay_repairs_what_fits_now(spark, tables):
    expected = Counter()
    for r in _review_messages(tables):
        if rules.parse_value(r["value"])[2] in ("not_object", "type_error"):
            fields = _repaired(r["value"])
            expected[(r["topic"], r["partition"], r["offset"], "repaired" if fields else "rejected",
                      *(fields or [None] * 7))] += 1
    assert spark_rows(upkeep.quarantine_replay_query(spark, tables)) == expected


def test_quarantine_and_replay_parse_a_message_once(spark):
    # Messages made up for the test: missing, empty, broken, unfit (one sent twice) and sound payloads.
    values = [None, "", "junk", "null", '{"review_rating":"5"}', '{"review_rating":"5"}', '{"review_rating":"five"}',
              '{"review_rating":5}']
    messages = spark.createDataFrame(
        [(None, None if value is None else value.encode(), "t", 0, at) for at, value in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset bigint")
    kept, quarantined = quarantine_split(messages)
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 7]
    assert {(r.offset, r.value, r.reason) for r in quarantined.collect()} == {
        (2, "junk", "not_object"), (3, "null", "not_object"),
        *[(at, values[at], "type_error") for at in (4, 5, 6)]}
    stored = scan(spark, write_new(quarantined, f"{new_workspace(spark, 'judged')}/quarantine"))
    judged = {status: upkeep.reread(stored).where(F.col("status") == status) for status in ("repaired", "rejected")}
    assert {(r.offset, r.review_rating) for r in judged["repaired"].collect()} == {(4, 5), (5, 5)}
    assert {(r.offset, r.review_rating) for r in judged["rejected"].collect()} == {(2, None), (3, None), (6, None)}
    for rows in (kept, quarantined, *judged.values()):
        assert plan_text(rows).count("from_json(") == 1


def test_replies_fold_into_the_latest_of_each_review(spark, tables):
    names = ("review_id", "reply_text", "replied_at", "agent")
    best: dict = {}
    for r in _rows(tables, "reply_outbox"):
        reply = (rules.load_object(r["value"]) if r["value"] else None) or {}
        fields = {n: reply.get(n) for n in names}
        order = [(v is not None, (v or "").encode("utf-8"))
                 for v in (fields["replied_at"], fields["reply_text"], fields["agent"], r["key"])]
        if fields["review_id"] not in best or order > best[fields["review_id"]][0]:
            best[fields["review_id"]] = (order, (r["key"], *fields.values()))
    got = upkeep.replies_to_current_state_query(spark, tables)
    assert got.columns == ["key", *names, "current_timestamp"]
    assert spark_rows(got.drop("current_timestamp")) == Counter(row for _, row in best.values())


def test_release_ratings_match_plain_python(spark, tables):
    last: dict = {}
    for r in _review_messages(tables):
        payload = rules.parse_value(r["value"])[0]
        if payload is None or payload[0] is None or payload[3] not in range(1, 6):
            continue
        version = rules.load_object(r["value"].decode("utf-8")).get("author_app_version")
        if not isinstance(version, str) or not re.fullmatch(r"[0-9]{1,9}(\.[0-9]{1,9})+", version):
            continue
        release = tuple(int(n) for n in version.split(".")[:2])
        place = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        last[release, payload[0]] = max(last.get((release, payload[0]), (place, payload[3])),
                                        (place, payload[3]))
    ratings = defaultdict(list)
    for (release, _), (_, rating) in last.items():
        ratings[release].append(rating)
    got = {r.release: r for r in feedback.release_rating_change_query(spark, tables).collect()}
    assert len(got) == len(ratings) > 1
    before = None
    for release in sorted(ratings):
        row, mean = got["%d.%d" % release], sum(ratings[release]) / len(ratings[release])
        assert row.reviews == len(ratings[release]) and abs(row.avg_rating - mean) < 1e-9
        if before is None:
            assert row.previous_release is None and row.rating_change is None
        else:
            assert row.previous_release == before[0] and abs(row.rating_change - mean + before[1]) < 1e-9
        before = (row.release, mean)


def test_phrases_match_plain_python(spark, tables):
    reviews: dict = defaultdict(lambda: (set(), set()))
    for r in _rows(tables, "review_current"):
        if r["review_id"] is None or r["review_text"] is None or r["review_rating"] not in (1, 2, 4, 5):
            continue
        words = regex.findall(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*",
                              unicodedata.normalize("NFC", r["review_text"]).lower())
        for phrase in zip(words, words[1:], words[2:]):
            reviews[" ".join(phrase)][r["review_rating"] > 3].add(r["review_id"])
    expected = Counter((phrase, len(low), len(high)) for phrase, (low, high) in reviews.items())
    assert spark_rows(feedback.complaint_phrases_query(spark, tables)) == expected


def test_compacted_history_takes_further_loads(spark, sf_tiny):
    ws = new_workspace(spark, "grow")
    history = spark.read.parquet(f"{sf_tiny}/review_history.parquet")
    path = upkeep.compact_by_load_date(history, f"{ws}/history")
    for _ in range(2):  # a repeated micro-batch adds nothing
        append(history.limit(50), path, load_id="s0123456789abb000000000001")
    append(history.where("review_id IS NULL"), path)
    added = history.limit(50).unionByName(history.where("review_id IS NULL"))
    back = scan(spark, path)
    assert back.drop("load_date").exceptAll(history.unionByName(added)).isEmpty()
    assert back.count() == history.count() + added.count()
    assert back.where("load_date IS NULL OR load_date <> date(current_timestamp)").isEmpty()
    again = upkeep.compact_by_load_date(back, f"{ws}/again")
    assert scan(spark, again).exceptAll(back).isEmpty()
    with pytest.raises(ValueError):
        upkeep.compact_by_load_date(back, path)
    state = jobs.refresh_current(spark, path, f"{ws}/current", f"{ws}/next", REVIEW_KEY, VERSION_ORDER)
    assert scan(spark, state).columns == history.columns


def low_rated_words(tables_dir):
    for r in _rows(tables_dir, "review_current"):
        if r["review_id"] is not None and r["review_text"] is not None and r["review_rating"] in (1, 2):
            yield r["review_id"], Counter(regex.findall(r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*",
                                                        unicodedata.normalize("NFC", r["review_text"]).lower()))


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_themes_explain_complaints(spark, request, name):
    tables_dir = request.getfixturevalue(name)
    path = f"{new_workspace(spark, 'shares')}/shares"
    current = spark.read.parquet(f"{tables_dir}/review_current.parquet")
    rows = feedback.complaint_themes(current, path).collect()
    reviews = [(review, words) for review, words in low_rated_words(tables_dir) if words]
    overall = sum((words for _, words in reviews), Counter())
    assert {(r.theme, r.word) for r in rows} == {(k, word) for k in range(1, 11) for word in overall}
    assert min(r.weight for r in rows) > 0
    weights = {word: np.zeros(10) for word in overall}
    for r in rows:
        weights[r.word][r.theme - 1] = r.weight
    assert np.allclose(sum(weights.values()), 1, atol=1e-6)
    shares = defaultdict(list)
    for r in spark.read.parquet(path).collect():
        shares[r.review_id].append(np.array(r.shares))
    assert Counter({k: len(v) for k, v in shares.items()}) == Counter(review for review, _ in reviews)
    total, gain = sum(overall.values()), 0.0
    for review, words in reviews:
        best = max(sum(n * np.log(share @ weights[w]) for w, n in words.items()) for share in shares[review])
        gain += best - sum(n * np.log(overall[w] / total) for w, n in words.items())
    assert gain / total > 0.6


def test_themes_of_equal_and_of_no_input(spark, sf_tiny):
    current = spark.read.parquet(f"{sf_tiny}/review_current.parquet")
    ws = new_workspace(spark, "equal-themes")
    loud = current.withColumn("review_text", F.upper(F.concat(F.lit("... "), "review_text"))).repartition(5)
    first, second = ({(r.theme, r.word): r.weight for r in feedback.complaint_themes(rows, f"{ws}/{n}").collect()}
                     for n, rows in enumerate((current, loud)))
    assert first == pytest.approx(second, abs=1e-6)
    assert feedback.complaint_themes(current.limit(0), f"{ws}/none").isEmpty()


def test_thinned_history_gives_the_same_states(spark, tables):
    history = spark.read.parquet(f"{tables}/review_history.parquet")
    thin = upkeep.raw_history_retention_query(spark, tables)
    assert thin.count() < history.count()
    for time in (utc(2024, 5, 1), utc(2024, 5, 20), utc(2024, 8, 1)):
        assert spark_rows(state_as_of(thin, time)) == spark_rows(state_as_of(history, time))
    assert spark_rows(upkeep.thinned_history(thin, utc(2024, 5, 1))) == spark_rows(thin)


def test_history_with_a_wider_payload(spark, tables):
    wide, expected = upkeep.raw_table_new_schema_query(spark, tables), Counter()
    names = wide.columns[1:-1]
    for r in _rows(tables, "review_history"):
        version = r["author_app_version"]
        expected[(r["key"], *(str(version) if n == "author_app_version" and version is not None else r.get(n)
                              for n in names), r["current_timestamp"].replace(tzinfo=None))] += 1
    for r in _review_messages(tables):
        obj, fields = (rules.load_object(r["value"].decode()) if r["value"] else None) or {}, rules.parse_value(r["value"])[0]
        texts = {n: v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
                 for n, v in obj.items()}
        values = dict(zip((n for n, _ in rules.FIELDS), fields or [None] * 7, strict=True))
        values |= {n: texts.get(n) for n in ("author_app_version", "lang", "reply_text")}
        expected[(r["key"].decode() if r["key"] is not None else None, *(values[n] for n in names),
                  datetime(2024, 7, 20))] += 1
    found = Counter()
    for row, count in spark_rows(wide).items():
        found[(*row[:-1], row[-1].replace(tzinfo=None))] += count
    assert found == expected
    again = upkeep.with_payload(wide, upkeep.WIDE_PAYLOAD)
    assert again.schema.simpleString() == wide.schema.simpleString() and spark_rows(again) == spark_rows(wide)


def test_days_loaded_again(spark, tables):
    expected = Counter()
    for r in _review_messages(tables):
        day = r["timestamp"].date()
        if day >= date(2024, 5, 1) or r["topic"] == REVIEW_TOPICS[0]:
            expected[(r["key"].decode() if r["key"] is not None else None,
                      *(rules.parse_value(r["value"])[0] or [None] * 7), day)] += 1
    assert spark_rows(upkeep.daily_topic_load_query(spark, tables)) == expected


def test_replaced_days(spark):
    path = f"{new_workspace(spark, 'days')}/table"
    def rows(*days):
        return spark.createDataFrame([(n, date(2024, 5, day)) for n, day in days], "n int, load_date date")
    def held():
        return sorted((r.n, r.load_date.day) for r in scan_days(spark, path, rows((0, 1)).schema).collect())
    replace_days(rows((1, 1), (2, 2), (3, 3)), path)
    replace_days(rows((4, 3)), path, date(2024, 5, 2), date(2024, 5, 3))
    assert held() == [(1, 1), (4, 3)]
    with pytest.raises(Exception, match="not of the days"):
        replace_days(rows((5, 1), (6, 4)), path, date(2024, 5, 1), date(2024, 5, 1))
    assert held() == [(1, 1), (4, 3)]
    replace_days(rows((7, 1)).limit(0), path, date(2024, 5, 1), date(2024, 5, 1))
    assert held() == [(4, 3)]


def test_state_feed_holds_what_changed(spark, tables):
    fields = ("review_id", "author_name", "review_text", "review_rating", "review_likes", "author_app_version",
              "review_timestamp")
    def contents(rows):
        found = defaultdict(set)
        for r in rows:
            if r["review_id"] is not None:
                found[r["review_id"]].add(tuple(r[f] for f in fields))
        return found
    last = {}
    for r in _rows(tables, "review_messages"):
        if r["key"] is not None:
            place = (r["timestamp"], r["topic"], r["partition"], r["offset"])
            last[r["key"].decode()] = max(last.get(r["key"].decode(), (place, False)), (place, r["value"] is None))
    gone = {key for key, (_, deleted) in last.items() if deleted}
    refreshed = [r.asDict() for r in table_runs.silver_refresh_query(spark, tables).collect()]
    old = contents(_rows(tables, "review_current"))
    new = contents(r for r in refreshed if r["review_id"] not in gone and r["key"] not in gone)
    found = {r.key: r for r in upkeep.state_change_feed_query(spark, tables).collect()}
    assert found.keys() == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    for key, row in found.items():
        assert row.deleted == (key not in new)
        assert tuple(row[f] for f in fields) in new.get(key, {(None,) * 7})
    current = spark.read.parquet(f"{tables}/review_current.parquet")
    assert upkeep.state_changes(current, current).isEmpty()
