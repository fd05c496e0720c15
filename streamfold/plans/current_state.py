"""Reports over the current-state table (one row per review).

Rows without a review_id are not reviews and are left out of every report. Averages of
ratings use only valid star ratings (1 to 5); NULL and out-of-range ratings still count as
reviews wherever a report counts rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.messages import parse
from streamfold.functions.text import with_normalized_text
from streamfold.functions.timestamps import review_time, utc_date
from streamfold.operators.rating_model import predict_ratings, train_rating_model
from streamfold.sources.tables import load_table


def _reviews(current: DataFrame) -> DataFrame:
    return current.where(F.col("review_id").isNotNull())


def _valid_rating() -> Column:
    return F.when(F.col("review_rating").between(1, 5), F.col("review_rating"))


def _avg_rating() -> Column:
    return F.avg(_valid_rating()).alias("avg_rating")


def _total_likes() -> Column:
    return F.coalesce(F.sum("review_likes"), F.lit(0)).cast("bigint").alias("total_likes")


def rating_counts(current: DataFrame) -> DataFrame:
    """Reviews per star rating, NULL and out-of-range values kept as their own groups."""
    return _reviews(current).groupBy("review_rating").agg(F.count(F.lit(1)).alias("reviews"))


def daily_stats(current: DataFrame) -> DataFrame:
    """Per UTC review date: reviews, average valid rating, total likes. Unreadable times are skipped."""
    rows = _reviews(current).withColumn("day", utc_date(review_time("review_timestamp")))
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"), _avg_rating(), _total_likes())


def author_stats(current: DataFrame) -> DataFrame:
    """Per exact author display name: reviews, average valid rating, total likes."""
    return (_reviews(current).where(F.col("author_name").isNotNull())
            .groupBy("author_name").agg(F.count(F.lit(1)).alias("reviews"), _avg_rating(),
                                        _total_likes()))


def version_ratings(current: DataFrame) -> DataFrame:
    """Per app version (NULL as one group): reviews and average valid rating."""
    return _reviews(current).groupBy("author_app_version").agg(
        F.count(F.lit(1)).alias("reviews"), _avg_rating())


def most_liked(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-liked reviews, ties by review_id; planned as a per-partition top-k."""
    order = [F.col("review_likes").desc(), F.col("review_id").asc()]
    top = (_reviews(current).where(F.col("review_likes").isNotNull())
           .select("review_id", "review_likes", "review_rating", "author_name")
           .orderBy(*order).limit(k))
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), "review_id", "review_likes", "review_rating", "author_name")


def reply_share(current: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per star rating: reviews, reviews with a queued reply, and their share.

    A reply is an outbox row with a key and a value (retractions do not count). Reviews are
    joined to the distinct replied keys, so a review with many replies counts once.
    """
    replied_ids = (outbox.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                   .select(F.col("key").alias("review_id")).distinct()
                   .withColumn("_replied", F.lit(1)))
    reviews = _reviews(current).select("review_id", "review_rating")
    flagged = reviews.join(replied_ids, "review_id", "left")
    per_rating = flagged.groupBy("review_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("_replied").alias("replied"))
    return per_rating.withColumn("share", F.col("replied") / F.col("reviews"))


def likes_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of like counts (values from the input).

    ``percentile_approx`` merges per-partition sketches; relative rank error is 1/accuracy.
    """
    likes = _reviews(current).where(F.col("review_likes").isNotNull())
    q = F.percentile_approx("review_likes", [0.5, 0.9, 0.99], accuracy)
    return likes.agg(q.alias("q")).select(
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def repeated_texts(current: DataFrame) -> DataFrame:
    """Review texts (normalised) posted under two or more review ids, with their authors.

    Spark counts the two distinct sets in one pass: it first groups by text and value, then by
    text with map-side combining, so one text shared by a large share of all reviews is not
    gathered into a single task.
    """
    texts = _reviews(current).where(F.col("review_text").isNotNull()).select(
        "review_id", "author_name", "review_text")
    return (with_normalized_text(texts, "review_text", "norm_text").groupBy("norm_text")
            .agg(F.count_distinct("review_id").alias("reviews"),
                 F.count_distinct("author_name").alias("authors"))
            .where(F.col("reviews") >= 2))


def reply_latency(current: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per star rating: replied reviews, and the mean and longest delay in seconds from the
    review time to its first queued reply at or after it.

    A reply answers the review named by its key (or, without a key, by its payload); its time
    is the payload's ``replied_at``. Retractions (NULL values) and unreadable times are left
    out, and so are replies to an earlier edit, queued before the review time. The first reply
    is found with map-side combining, so a review with many replies adds one row.
    """
    replies = parse(outbox.where(F.col("value").isNotNull()), "review_reply", flag=None)
    answered = replies.select(
        F.coalesce(F.col("key"), F.col("payload.review_id")).alias("review_id"),
        review_time(F.col("payload.replied_at")).alias("replied_at"))
    answered = answered.where(F.col("review_id").isNotNull() & F.col("replied_at").isNotNull())
    reviews = _reviews(current).select(
        "review_id", "review_rating", review_time("review_timestamp").alias("reviewed_at"))
    joined = (reviews.join(answered, "review_id").where(F.col("replied_at") >= F.col("reviewed_at"))
              .groupBy("review_id", "review_rating", "reviewed_at")
              .agg(F.min("replied_at").alias("first_reply")))
    delay = (F.unix_micros("first_reply") - F.unix_micros("reviewed_at")) / F.lit(1_000_000)
    return joined.groupBy("review_rating").agg(
        F.count(F.lit(1)).alias("replied_reviews"),
        F.avg(delay).alias("avg_latency_seconds"),
        F.max(delay).alias("max_latency_seconds"))


# Topic that holds replies the publishing side could not deliver.
DEAD_LETTER_TOPIC = "reviews.replies.dlq"


def reply_agent_activity(outbox: DataFrame) -> DataFrame:
    """Per reply agent and UTC day of ``replied_at``: replies queued, distinct reviews they
    answer (by key, else by payload), and the share routed to the dead-letter topic.

    Retractions (NULL values) carry no agent and are left out, as are replies without an
    agent or a readable time.
    """
    replies = parse(outbox.where(F.col("value").isNotNull()), "review_reply", flag=None)
    rows = replies.select(
        F.col("payload.agent").alias("agent"),
        utc_date(review_time(F.col("payload.replied_at"))).alias("day"),
        F.coalesce(F.col("key"), F.col("payload.review_id")).alias("review_id"),
        (F.col("topic") == DEAD_LETTER_TOPIC).alias("to_dead_letter"))
    rows = rows.where(F.col("agent").isNotNull() & F.col("day").isNotNull())
    per_day = rows.groupBy("agent", "day").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.coalesce(F.col("to_dead_letter"), F.lit(False))).alias("_dead"))
    reviews = (rows.where(F.col("review_id").isNotNull()).select("agent", "day", "review_id").distinct()
               .groupBy("agent", "day").agg(F.count(F.lit(1)).alias("reviews")))
    joined = per_day.join(reviews, ["agent", "day"], "left")
    return joined.select("agent", "day", "replies", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                         (F.col("_dead") / F.col("replies")).alias("dead_letter_share"))


def held_out(review_id: Column) -> Column:
    """Reviews kept out of training to measure the rating model: ids ending in 0, 1 or 2."""
    return F.substring(review_id, -1, 1).isin("0", "1", "2")


def rating_from_text(current: DataFrame) -> DataFrame:
    """Predicted star rating for every current review, learned from review text.

    Trains on labelled reviews outside the held-out set and scores all reviews.
    """
    reviews = _reviews(current)
    model = train_rating_model(reviews.where(~held_out(F.col("review_id"))))
    return predict_ratings(model, reviews.select("review_id", "review_text")).select(
        "review_id", "predicted_rating")


# Queries over a folder of tables ------------------------------------------------------------

def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "review_current")


def rating_distribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews per star rating."""
    return rating_counts(_current(spark, tables_dir))


def daily_review_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review volume, average rating and likes by review date."""
    return daily_stats(_current(spark, tables_dir))


def author_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, average rating and likes per author name."""
    return author_stats(_current(spark, tables_dir))


def app_version_rating_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating and review count per app version."""
    return version_ratings(_current(spark, tables_dir))


def top_liked_reviews_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-liked current reviews."""
    return most_liked(_current(spark, tables_dir))


def reply_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current reviews with a queued reply, per star rating."""
    return reply_share(_current(spark, tables_dir), load_table(spark, tables_dir, "reply_outbox"))


def approx_likes_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of like counts."""
    return likes_quantiles(_current(spark, tables_dir))


def repeated_review_texts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review texts shared by several reviews, ignoring case, spacing and accent encoding."""
    return repeated_texts(_current(spark, tables_dir))


def reply_latency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between reviews and their first queued reply, per star rating."""
    return reply_latency(_current(spark, tables_dir), load_table(spark, tables_dir, "reply_outbox"))


def reply_agent_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies queued per agent and day, reviews answered and the dead-letter share."""
    return reply_agent_activity(load_table(spark, tables_dir, "reply_outbox"))


def rating_from_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star ratings predicted from review text for all current reviews."""
    return rating_from_text(_current(spark, tables_dir))
