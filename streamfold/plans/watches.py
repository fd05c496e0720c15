"""Reports kept from running streams: reviews overdue for a reply, releases whose ratings stay low,
and bursts of reviews.

What a report needs from the messages is kept by a checkpointed stream, so each message is parsed
once and a restart resumes. The report is then drawn up as of a given time. No watermark drops a
late message: it corrects the next report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.messages import parse
from streamfold.functions.timestamps import review_time
from streamfold.operators.versions import number_versions
from streamfold.plans.feedback import rated_releases, released_messages
from streamfold.plans.reviews import REFRESH_AT, REVIEW_TOPICS
from streamfold.plans.table_runs import AVAILABLE_NOW, message_stream_log, outbox_stream
from streamfold.session import new_workspace, timestamp_literal
from streamfold.sources.topics import TopicLog, read_topics_stream
from streamfold.streaming.jobs import keep_result
from streamfold.streaming.runner import run_until_idle, to_files


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written once, for steps that read them several times."""
    path = f"{new_workspace(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Overdue reviews -----------------------------------------------------------------------------

def follow_reviews(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Keep the time of each review's first message from a stream of messages, as ``opened_at``."""
    reviews = parse(messages, "review_id STRING", flag=None).where("payload.review_id IS NOT NULL")
    opened = reviews.groupBy("payload.review_id").agg(F.min("timestamp").alias("opened_at"))
    return keep_result(opened, ["review_id"], path, checkpoint, trigger=trigger)


def follow_replies(outbox: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Keep the review and time of every reply from a stream of outbox rows."""
    replies = parse(outbox.select("value"), "review_reply", flag=None).select(
        "payload.review_id", review_time(F.col("payload.replied_at")).alias("replied_at"))
    replies = replies.where("review_id IS NOT NULL AND replied_at IS NOT NULL")
    run_until_idle(to_files(replies, path, checkpoint, trigger=trigger))
    return outbox.sparkSession.read.schema(replies.schema).parquet(path)


def overdue_reviews(opened: DataFrame, replies: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Reviews whose ``deadline`` has come without a reply since they were opened.

    Replies are matched from their side, so a review with very many of them can be split over
    tasks, and only one row of an answered review goes on.
    """
    due = (opened.withColumn("deadline", F.col("opened_at") + F.expr(f"INTERVAL {days * 24} HOURS"))
           .where(F.col("deadline") <= timestamp_literal(as_of)))
    answered = (replies.join(due, "review_id")
                .where(F.col("replied_at").between(F.col("opened_at"), F.col("deadline")))
                .select("review_id").distinct())
    return due.join(answered, "review_id", "left_anti").select("review_id", "opened_at", "deadline")


# Releases rated low --------------------------------------------------------------------------

RECENT_RATINGS = 5
LOW_LEVEL = 2.5


def follow_release_ratings(messages: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> DataFrame:
    """Keep each review's first rating of each release from a stream of messages."""
    first = F.min(F.struct("timestamp", "topic", "partition", "offset", "review_rating")).alias("first")
    ratings = rated_releases(messages).groupBy("release", "review_id").agg(first)
    return keep_result(ratings, ["release", "review_id"], path, checkpoint, trigger=trigger)


def low_periods(ratings: DataFrame, as_of: datetime, hours: int = 72) -> DataFrame:
    """Periods of at least ``hours`` in which the average of a release's latest five ratings was
    below 2.5, as ``low_since`` and ``alert_at``, when the hours were over.

    A rating is handed to the averages it belongs to, those of itself and of the next ones, so a
    release with most of the ratings is averaged in many tasks.
    """
    numbered = number_versions(_stored(ratings.select("release", "first.*"), "ratings"), ["release"],
                               ["timestamp", "topic", "partition", "offset"], name="place", descending=False)
    later = F.explode(F.sequence(F.lit(0), F.lit(RECENT_RATINGS)))
    spread = (numbered.select("release", "place", "timestamp", "review_rating", later.alias("after"))
              .withColumn("at", F.col("place") + F.col("after")))

    def is_low(*afters: int):
        rating = F.when(F.col("after").between(*afters), F.col("review_rating"))
        return (F.count(rating) == RECENT_RATINGS) & (F.coalesce(F.avg(rating), F.lit(LOW_LEVEL)) < LOW_LEVEL)

    levels = spread.groupBy("release", "at").agg(
        F.max(F.when(F.col("after") == 0, F.col("timestamp"))).alias("timestamp"),
        is_low(0, RECENT_RATINGS - 1).alias("low"), is_low(1, RECENT_RATINGS).alias("was_low"))
    turns = _stored(levels.where("timestamp IS NOT NULL AND low <> was_low").drop("was_low"), "turns")
    periods = number_versions(turns, ["release"], ["at"], name="turn", previous=("timestamp",),
                              previous_prefix="next_").where("low")
    now = timestamp_literal(as_of)
    alert = F.col("timestamp") + F.expr(f"INTERVAL {hours} HOURS")
    return (periods.where(alert <= F.least(F.coalesce("next_timestamp", now), now))
            .select("release", F.col("timestamp").alias("low_since"), alert.alias("alert_at")))


# Bursts --------------------------------------------------------------------------------------

def follow_release_messages(messages: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None) -> DataFrame:
    """Keep release, time, review and whether it is rated 1 or 2 from a stream of messages."""
    rows = released_messages(messages).where("review_id IS NOT NULL AND release IS NOT NULL").select(
        "release", "timestamp", "review_id", F.coalesce(F.col("review_rating").isin(1, 2), F.lit(False)).alias("low"))
    run_until_idle(to_files(rows, path, checkpoint, trigger=trigger))
    return messages.sparkSession.read.schema(rows.schema).parquet(path)


def bursts(messages: DataFrame, minutes: int = 30, least_reviews: int = 3) -> DataFrame:
    """Groups of a release's messages with no longer pause than ``minutes`` between them, if they
    hold at least ``least_reviews`` reviews.

    A message after a longer pause begins a group; every other belongs to the last one begun.
    """
    times = _stored(messages.select("release", "timestamp").distinct(), "times")
    pauses = number_versions(times, ["release"], ["timestamp"], name="place", descending=False,
                             previous=("timestamp",))
    begins = (F.col("previous_timestamp").isNull()
              | (F.col("timestamp") > F.col("previous_timestamp") + F.expr(f"INTERVAL {minutes} MINUTES")))
    marked = _stored(pauses.select("release", "timestamp", F.when(begins, F.col("timestamp")).alias("begun")), "marked")
    grouped = number_versions(marked, ["release"], ["timestamp"], name="place", descending=False,
                              greatest=("begun",))
    grouped = grouped.select("release", "timestamp", F.col("greatest_begun").alias("started_at"))
    reviews = (messages.join(grouped, ["release", "timestamp"]).groupBy("release", "started_at", "review_id")
               .agg(F.max("timestamp").alias("ended_at"), F.max("low").alias("low")))
    return (reviews.groupBy("release", "started_at")
            .agg(F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("reviews"),
                 F.count_if("low").alias("low_reviews"))
            .where(F.col("reviews") >= least_reviews))


# Queries over a folder of tables ------------------------------------------------------------

def _review_stream(spark: SparkSession, log: TopicLog) -> DataFrame:
    return read_topics_stream(spark, REVIEW_TOPICS, log=log)


def overdue_reviews_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews without a reply in their first week, from the streams of reviews and replies."""
    ws = new_workspace(spark, "overdue")
    opened = follow_reviews(_review_stream(spark, message_stream_log(tables_dir)), f"{ws}/opened", f"{ws}/ck-opened")
    replies = follow_replies(outbox_stream(spark, tables_dir), f"{ws}/replies", f"{ws}/ck-replies", AVAILABLE_NOW)
    return overdue_reviews(opened, replies, REFRESH_AT)


def release_rating_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases whose latest ratings averaged below 2.5 for three days, from the message stream."""
    ws = new_workspace(spark, "alerts")
    ratings = follow_release_ratings(_review_stream(spark, message_stream_log(tables_dir)), f"{ws}/ratings", f"{ws}/ck")
    return low_periods(ratings, REFRESH_AT)


def review_bursts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of reviews for one app release, from the message stream."""
    ws = new_workspace(spark, "bursts")
    return bursts(follow_release_messages(_review_stream(spark, message_stream_log(tables_dir)),
                                          f"{ws}/messages", f"{ws}/ck", AVAILABLE_NOW))
