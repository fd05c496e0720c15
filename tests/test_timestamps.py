"""Review-time parsing and UTC bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from streamfold.functions.timestamps import review_time, utc_date, utc_hour

# Made-up review-time texts and the UTC wall-clock time each should read as (None: unreadable).
CASES = [
    ("2024-05-09 07:53:18", datetime(2024, 5, 9, 7, 53, 18)),
    ("  2024-05-09 07:53:18\t", datetime(2024, 5, 9, 7, 53, 18)),
    ("\u00a02024-05-09 07:53:18\u3000", datetime(2024, 5, 9, 7, 53, 18)),
    ("2024-06-11 08:44:40.5", datetime(2024, 6, 11, 8, 44, 40, 500000)),
    ("2024-06-11 08:44:40.571110", datetime(2024, 6, 11, 8, 44, 40, 571110)),
    ("2024-06-11 08:44:40.5711101", None),
    ("2024-05-20T06:05:39Z", datetime(2024, 5, 20, 6, 5, 39)),
    ("2024-05-20T06:05:39", None),
    ("2024-05-20T06:05:39.5Z", None),
    ("1715262073174", "epoch-ms"),
    ("171526207317", "epoch-ms"),
    ("17152620731", None),
    ("17152620731740", None),
    ("2024-02-30 10:00:00", None),
    ("2024-05-09 24:00:00", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("yesterday", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_review_time_reads_each_layout_as_utc(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "i int, t string")
        out = df.select("i", F.unix_micros(review_time("t")).alias("micros"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        got = {r.i: r.micros for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for i, (text, expected) in enumerate(CASES):
        if expected is None:
            assert got[i] is None, text
        elif expected == "epoch-ms":
            assert got[i] == int(text) * 1000, text
        else:
            micros = (expected.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) \
                // timedelta(microseconds=1)
            assert got[i] == micros, text


def test_utc_buckets_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2024-05-09T23:30:00Z",)], "t string").select(review_time("t").alias("ts"))
        row = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(row.d) == "2024-05-09"
    assert row.h == (datetime(2024, 5, 9, 23) - datetime(1970, 1, 1)).total_seconds() * 1_000_000
