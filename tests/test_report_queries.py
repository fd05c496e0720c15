"""Message audits and current-state reports against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamfold.plans import current_state as C
from streamfold.plans import audits as A
from streamfold.plans import messages as M
from streamfold.plans import reviews as R
from streamfold.plans.sqltext import expected_result_sql
from tests.compare import assert_same_rows, plan_text
from tests.conftest import duck

QUERIES = {
    "decode_messages": M.decode_messages_query,
    "topic_scan_batch": M.topic_scan_batch_query,
    "duplicate_delivery_report": A.duplicate_delivery_report_query,
    "offset_gap_report": A.offset_gap_report_query,
    "duplicate_payload_resends": A.duplicate_payload_resends_query,
    "message_throughput_hourly": A.message_throughput_hourly_query,
    "payload_size_profile": A.payload_size_profile_query,
    "top_keys_by_messages": A.top_keys_by_messages_query,
    "message_header_values": A.message_header_values_query,
    "review_language_mix": A.review_language_mix_query,
    "table_scan": R.table_scan_query,
    "producer_frame": M.producer_frame_query,
    "rating_distribution": C.rating_distribution_query,
    "daily_review_stats": C.daily_review_stats_query,
    "author_activity": C.author_activity_query,
    "app_version_rating": C.app_version_rating_query,
    "top_liked_reviews": C.top_liked_reviews_query,
    "reply_coverage": C.reply_coverage_query,
    "reply_latency": C.reply_latency_query,
    "reply_agent_activity": C.reply_agent_activity_query,
}


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    df = QUERIES[name](spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), expected_result_sql(name))


def test_routed_publish_matches_sql(spark, sf_small):
    from streamfold.plans import table_runs
    sql = expected_result_sql("topic_publish_batch")
    for query in (table_runs.topic_publish_batch_query, table_runs.topic_publish_stream_query):
        assert_same_rows(query(spark, sf_small), duck(sf_small), sql)


# Characters with the Unicode White_Space property.
_WHITE_SPACE = ("\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
                + "".join(chr(c) for c in range(0x2000, 0x200B))
                + "\u2028\u2029\u202f\u205f\u3000")


def _normalize(text: str) -> str:
    import re
    import unicodedata
    lowered = unicodedata.normalize("NFC", text).lower()
    return re.sub("[" + re.escape(_WHITE_SPACE) + "]+", " ", lowered).strip(" ")


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_repeated_texts_match_a_plain_python_count(spark, request, tables):
    import os
    from collections import defaultdict

    import pyarrow.parquet as pq
    tables_dir = request.getfixturevalue(tables)
    rows = pq.read_table(os.path.join(tables_dir, "review_current.parquet")).to_pylist()
    ids, authors = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["review_id"] is None or r["review_text"] is None:
            continue
        norm = _normalize(r["review_text"])
        ids[norm].add(r["review_id"])
        if r["author_name"] is not None:
            authors[norm].add(r["author_name"])
    expected = {t: (len(ids[t]), len(authors[t])) for t in ids if len(ids[t]) >= 2}
    got = {r.norm_text: (r.reviews, r.authors) for r in C.repeated_review_texts_query(spark, tables_dir).collect()}
    assert got == expected


def test_text_normalisation_laws(spark):
    # Made-up texts: case, white-space runs (tab, no-break space), composed vs decomposed accent.
    df = spark.createDataFrame([("r1", "a", "Cafe\u0301  Bon"), ("r2", "b", "caf\u00e9\tbon "),
                                ("r3", "c", "CAF\u00c9\u00a0BON"), ("r4", "d", "caf\u00e9\u200bbon")],
                               "review_id string, author_name string, review_text string")
    got = {r.norm_text: (r.reviews, r.authors) for r in C.repeated_texts(df).collect()}
    assert got == {"caf\u00e9 bon": (3, 3)}


@pytest.mark.parametrize("tables", ["sf_tiny", "sf_small", "odd_dir"])
def test_rating_model_held_out_quality(spark, request, tables):
    from pyspark.sql import functions as F
    tables_dir = request.getfixturevalue(tables)
    current = spark.read.parquet(f"{tables_dir}/review_current.parquet")
    first = C.rating_from_text_query(spark, tables_dir)
    reviews = current.where(F.col("review_id").isNotNull())
    assert first.count() == reviews.count()
    assert first.where(~F.col("predicted_rating").between(1, 5) | F.col("predicted_rating").isNull()).count() == 0
    held = reviews.where(C.held_out(F.col("review_id")) & F.col("review_rating").between(1, 5)
                         & F.col("review_text").isNotNull())
    scored = held.join(first, "review_id")
    quality = scored.agg(
        F.avg((F.col("predicted_rating") == F.col("review_rating")).cast("double")).alias("accuracy"),
        F.avg(F.abs(F.col("predicted_rating") - F.col("review_rating"))).alias("mae")).first()
    assert quality.accuracy >= 0.55 and quality.mae <= 1.0
    again = C.rating_from_text_query(spark, tables_dir)
    assert sorted(first.collect()) == sorted(again.collect())


def test_likes_quantiles_are_within_rank_bounds(spark, sf_small):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{sf_small}/review_current.parquet").to_pylist()
    likes = sorted(r["review_likes"] for r in rows if r["review_id"] is not None and r["review_likes"] is not None)
    n = len(likes)
    got = C.approx_likes_quantiles_query(spark, sf_small).first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert value in likes
        below = sum(1 for x in likes if x < value)
        at_or_below = sum(1 for x in likes if x <= value)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_daily_author_estimates_are_close(spark, sf_small):
    from collections import defaultdict
    from streamfold.plans.messages import parse
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{sf_small}/review_messages.parquet").where(
        F.col("topic").isin("reviews.store.v1", "reviews.store.retry"))
    exact = defaultdict(set)
    for r in parse(raw, "rating_playstore").select("timestamp", "payload.author_name").collect():
        if r.author_name is not None:
            exact[r.timestamp.date()].add(r.author_name)
    got = {r.day: r.authors_estimate for r in A.approx_distinct_authors_daily_query(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for day, names in exact.items():
        assert abs(got[day] - len(names)) <= 0.05 * len(names)


def test_distinct_estimates_count_empty_text(spark):
    # Made-up names: NULL does not count, the empty one does.
    df = spark.createDataFrame([("t", "a"), ("t", ""), ("t", ""), ("t", None), ("u", ""), ("v", None)],
                               "g string, name string")
    got = df.groupBy("g").agg(A.distinct_estimate(F.col("name")).alias("n")).collect()
    assert {r.g: r.n for r in got} == {"t": 2, "u": 1, "v": 0}


def test_late_messages_parse_each_payload_once(spark, sf_small):
    assert plan_text(A.late_message_report_query(spark, sf_small)).count("from_json") == 1


def test_resends_agree_with_the_delivery_report(spark, sf_small):
    from pyspark.sql import functions as F
    per_topic = {r.topic: r["count"] for r in
                 A.duplicate_payload_resends_query(spark, sf_small).groupBy("topic").count().collect()}
    for r in A.duplicate_delivery_report_query(spark, sf_small).collect():
        assert per_topic.get(r.topic, 0) == r.resent


JOB_QUERIES = {
    "table_append": "table_append", "table_first_load": "table_first_load",
    "incremental_silver_refresh": "incremental_silver_refresh",
    "current_state_publish": "current_state_publish", "reply_publish_batch": "reply_publish_batch",
    "reply_publish_stream": "reply_publish_batch", "topic_scan_stream": "decode_messages",
    "stream_microbatch": "stream_microbatch", "stream_dedup_messages": "stream_dedup_messages",
    "silver_refresh": "scd1_upsert", "silver_refresh_rerun": "silver_refresh_rerun",
}
