"""Replies beside the reviews they answer: which version each answered, and how long reviews wait."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.messages import computed_once, parse
from streamfold.functions.timestamps import review_time
from streamfold.operators.versions import number_versions
from streamfold.plans.reviews import REFRESH_AT, STAMP, VERSION_ORDER, require_columns
from streamfold.session import new_workspace, timestamp_literal
from streamfold.sources.tables import load_table, scan, write_new


#: What a reply's row says of the review version it answered.
ANSWERED_FIELDS = ("review_text", "review_rating", "review_likes")


def reply_rows(outbox: DataFrame) -> DataFrame:
    """``review_id``, ``replied_at`` as a time, ``reply_text`` and ``agent`` of every outbox row."""
    parsed = parse(outbox.select("value"), "review_reply", flag=None)
    return computed_once(parsed, "payload.review_id", review_time(F.col("payload.replied_at")).alias("replied_at"),
                         "payload.reply_text", "payload.agent")


def answered_versions(outbox: DataFrame, history: DataFrame) -> DataFrame:
    """Every reply with the review's text, rating and likes as they stood when it was written, and
    whether text or rating were edited later.

    A review's state at a time is its newest version loaded by then. Replies and loads are put in
    one order of time per review, and each reply takes the newest version so far, so no reply is
    paired with all versions and a review with very many of either is spread over tasks.
    """
    spark = history.sparkSession
    ws = new_workspace(spark, "answered")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return scan(spark, write_new(rows, f"{ws}/{name}"), schema=rows.schema)

    replies = stored(reply_rows(outbox), "replies")
    dated = F.col("review_id").isNotNull() & F.col("replied_at").isNotNull()
    loads = stored(require_columns(history, *VERSION_ORDER).where("review_id IS NOT NULL")
                   .groupBy("review_id", F.col(STAMP).alias("time"))
                   .agg(F.max(F.struct(*VERSION_ORDER)).alias("version")), "loads")
    reply = F.struct("replied_at", "reply_text", "agent").alias("reply")
    # At one time, loads (0) come before replies (1).
    events = (loads.withColumn("kind", F.lit(0)).unionByName(
        replies.where(dated).select("review_id", F.col("replied_at").alias("time"), F.lit(1).alias("kind"), reply),
        allowMissingColumns=True))
    ordered = number_versions(stored(events, "events"), ["review_id"], ["time", "kind"], name="event",
                              descending=False, greatest=("version",))
    latest = loads.groupBy("review_id").agg(F.max("version").alias("latest"))
    answered = F.col("greatest_version")
    same = (answered["review_text"].eqNullSafe(F.col("latest.review_text"))
            & answered["review_rating"].eqNullSafe(F.col("latest.review_rating")))
    found = (ordered.where("kind = 1").join(latest, "review_id", "left")
             .select("review_id", "reply.*", *[answered[c].alias(c) for c in ANSWERED_FIELDS],
                     F.when(answered.isNotNull(), ~same).alias("edited_later")))
    others = replies.where(~dated)
    return found.unionByName(others, allowMissingColumns=True).select(
        "review_id", "replied_at", "reply_text", "agent", *ANSWERED_FIELDS, "edited_later")


def waiting_curve(current: DataFrame, outbox: DataFrame, as_of: datetime) -> DataFrame:
    """Per star rating and day of waiting: reviews still open by then, those answered that day, and
    the share left open, with reviews still waiting at ``as_of`` counted for as long as they have.

    ``open_share`` is the product of the daily shares left open (a Kaplan-Meier curve). Reviews
    are counted by rating and day first, so the running sums go over few rows.
    """
    now = timestamp_literal(as_of)
    reviews = (current.where("review_id IS NOT NULL")
               .select("review_id", "review_rating", review_time("review_timestamp").alias("opened_at"))
               .where(F.col("opened_at") <= now))
    replies = reply_rows(outbox).select("review_id", "replied_at").where(F.col("replied_at") <= now)
    first = (replies.join(reviews.select("review_id", "opened_at").distinct(), "review_id")
             .where("replied_at >= opened_at").groupBy("review_id", "opened_at")
             .agg(F.min("replied_at").alias("first_reply")))
    waited = F.unix_micros(F.coalesce("first_reply", now)) - F.unix_micros("opened_at")
    days = (reviews.join(first, ["review_id", "opened_at"], "left")
            .groupBy("review_rating", F.floor(waited / F.lit(86_400_000_000)).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("first_reply").alias("replied")))
    by_day = Window.partitionBy("review_rating").orderBy("day")
    at_risk = F.sum("reviews").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    answered = days.withColumn("at_risk", at_risk).where("replied > 0")
    left_open = F.product(1 - F.col("replied") / F.col("at_risk")).over(by_day)
    return answered.select("review_rating", "day", "at_risk", "replied", left_open.alias("open_share"))


# Queries over a folder of tables ------------------------------------------------------------

def reply_review_version_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queued reply with the review version it answered."""
    return answered_versions(load_table(spark, tables_dir, "reply_outbox"),
                             load_table(spark, tables_dir, "review_history"))


def reply_waiting_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long reviews wait for a reply, per star rating, those still open included."""
    return waiting_curve(load_table(spark, tables_dir, "review_current"), load_table(spark, tables_dir, "reply_outbox"),
                         REFRESH_AT)
