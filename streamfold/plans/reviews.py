"""The app-review domain: topics, keys, version order, and jobs over the raw history and
current-state tables.

Raw history (one row per ingested message, append-only) and the current state (one row per
``review_id``) share one layout: the message key as text, the seven ``rating_playstore``
fields, and the load stamp ``current_timestamp``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.schemas import RATING_PLAYSTORE
from streamfold.functions.timestamps import review_time, utc_date
from streamfold.operators.merge import compare_states, merge_outcomes, upsert
from streamfold.operators.versions import latest, number_versions
from streamfold.session import timestamp_literal, utc
from streamfold.sources.tables import load_table, scan

# Topics carrying review payloads in the rating_playstore layout, and all review topics.
REVIEW_TOPICS = ("reviews.store.v1", "reviews.store.retry")
ALL_REVIEW_TOPICS = ("reviews.store.v1", "reviews.store.retry", "reviews.store.legacy")
REPLY_TOPIC = "reviews.replies.v1"
STATE_TOPIC = "reviews.state.v1"

REVIEW_KEY = ("review_id",)
STAMP = "current_timestamp"
PAYLOAD_FIELDS = tuple(RATING_PLAYSTORE.fieldNames())
# Newest version first: review time as text, then load stamp; the rest settle like-count
# updates (which repeat the review time) and any remaining ties.
VERSION_ORDER = ("review_timestamp", "current_timestamp", "review_likes", "author_name",
                 "review_text", "review_rating", "author_app_version", "key")
# Default time of a refresh in the bundled job parameters.
REFRESH_AT = utc(2024, 7, 20)


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Fail unless ``df`` has these columns. A missing ``current_timestamp`` column would
    otherwise resolve silently to the current-time function and give wrong results."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df


def latest_reviews(history: DataFrame) -> DataFrame:
    """The newest row of every review_id (one NULL-id row included) in the history."""
    return latest(require_columns(history, *VERSION_ORDER), REVIEW_KEY, VERSION_ORDER)


def ranked_versions(history: DataFrame) -> DataFrame:
    """Every history row with ``version_rank``: 1 for the newest row of its review_id."""
    return number_versions(history, REVIEW_KEY, VERSION_ORDER, name="version_rank")


def state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """The current state as it stood at load time ``as_of``: rows loaded later are ignored."""
    return latest_reviews(require_columns(history, STAMP).where(F.col(STAMP) <= timestamp_literal(as_of)))


def likes_changes(history: DataFrame) -> DataFrame:
    """Like-count change between consecutive versions of each review, oldest first.

    Exact repeats are removed first; rows without a review_id or a like count take no part.
    """
    rows = require_columns(history, STAMP).where(
        F.col("review_id").isNotNull() & F.col("review_likes").isNotNull()).distinct()
    numbered = number_versions(rows, REVIEW_KEY, VERSION_ORDER, name="_step", descending=False,
                               previous=("review_likes",), previous_prefix="_prev_")
    return numbered.select(
        "review_id", "review_timestamp", STAMP, "review_likes",
        (F.col("review_likes") - F.col("_prev_review_likes")).cast("int").alias("likes_delta"))


def edit_timeline(history: DataFrame) -> DataFrame:
    """The versions of each review that changed its text or rating, oldest first.

    Exact repeats and rows without a review_id are dropped; each remaining row is compared with
    the previous one of its review (like-count updates change neither field and are left
    out). The first version always appears, as the original.
    """
    rows = require_columns(history, STAMP).where(F.col("review_id").isNotNull()).distinct()
    numbered = number_versions(rows, REVIEW_KEY, VERSION_ORDER, name="version", descending=False,
                               previous=("review_text", "review_rating"), previous_prefix="_prev_")
    text_changed = ~F.col("review_text").eqNullSafe(F.col("_prev_review_text"))
    rating_changed = ~F.col("review_rating").eqNullSafe(F.col("_prev_review_rating"))
    first = F.col("version") == 1
    return numbered.where(first | text_changed | rating_changed).select(
        "review_id", "version", "review_timestamp", STAMP,
        F.col("_prev_review_rating").alias("previous_rating"), "review_rating",
        (text_changed & ~first).alias("text_changed"),
        (rating_changed & ~first).alias("rating_changed"))


def version_counts(history: DataFrame) -> DataFrame:
    """Per review_id: loaded versions, distinct versions, first and last load, top like count."""
    rows = require_columns(history, STAMP).where(F.col("review_id").isNotNull())
    cols = history.columns
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("review_id").agg(
        F.sum("_copies").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min(STAMP).alias("first_loaded"),
        F.max(STAMP).alias("last_loaded"),
        F.max("review_likes").alias("max_likes"))


def validate_rows(history: DataFrame) -> DataFrame:
    """Every history row with ``reason``: the first rule it breaks, NULL when fit for refresh.

    Rules in order: no_payload (all seven payload fields NULL), no_review_id, and
    rating_out_of_range (a rating outside 1 to 5).
    """
    require_columns(history, *PAYLOAD_FIELDS)
    empty = F.lit(True)
    for f in PAYLOAD_FIELDS:
        empty = empty & F.col(f).isNull()
    reason = (F.when(empty, "no_payload")
              .when(F.col("review_id").isNull(), "no_review_id")
              .when(F.col("review_rating").isNotNull() & ~F.col("review_rating").between(1, 5),
                    "rating_out_of_range"))
    return history.withColumn("reason", reason)


# Rows loaded more than this many seconds after their review time count as a week late.
WEEK_SECONDS = 7 * 86_400


def load_delays(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the load stamp: rows with a readable review time, the approximate
    median and 90th percentile of their delay in seconds (load stamp minus review time), and
    how many arrived more than a week late.

    The percentiles come from mergeable per-partition sketches (relative rank error
    1/accuracy), so a day holding most rows does not gather its values in one task.
    """
    rows = require_columns(history, STAMP).select(
        utc_date(STAMP).alias("day"),
        ((F.unix_micros(STAMP) - F.unix_micros(review_time("review_timestamp"))) / F.lit(1_000_000))
        .alias("delay"))
    rows = rows.where(F.col("delay").isNotNull())
    quantiles = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"),
        F.count_if(F.col("delay") > WEEK_SECONDS).alias("over_a_week")).select(
        "day", "rows", F.col("_q")[0].alias("median_delay_seconds"),
        F.col("_q")[1].alias("p90_delay_seconds"), "over_a_week")


def normalized_times(history: DataFrame) -> DataFrame:
    """Review id, the free-text review time, and that time read as a UTC timestamp."""
    return history.select("review_id", "review_timestamp",
                          review_time("review_timestamp").alias("review_time"))


# Queries over a folder of tables ------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "review_history")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "review_current")


def rank_versions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version numbers of every raw history row, newest first per review."""
    return ranked_versions(_history(spark, tables_dir))


def latest_per_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest raw history row of every review."""
    return latest_reviews(_history(spark, tables_dir))


def _upsert_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _current(spark, tables_dir), latest_reviews(_history(spark, tables_dir))


def scd1_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state after upserting the newest raw rows (matched rows overwritten)."""
    target, source = _upsert_inputs(spark, tables_dir)
    return upsert(target, source, REVIEW_KEY, at=REFRESH_AT)


def merge_update_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state with matched rows overwritten by the newest raw rows; nothing inserted."""
    target, source = _upsert_inputs(spark, tables_dir)
    return upsert(target, source, REVIEW_KEY, insert=False, at=REFRESH_AT)


def merge_insert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state plus the newest raw rows of reviews it lacks; nothing overwritten."""
    target, source = _upsert_inputs(spark, tables_dir)
    return upsert(target, source, REVIEW_KEY, update=False, at=REFRESH_AT)


def null_safe_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert where NULL review ids match each other."""
    target, source = _upsert_inputs(spark, tables_dir)
    return upsert(target, source, REVIEW_KEY, null_safe=True, at=REFRESH_AT)


def guarded_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-safe upsert that never replaces a row with an older review time."""
    target, source = _upsert_inputs(spark, tables_dir)
    return upsert(target, source, REVIEW_KEY, null_safe=True, newer_by="review_timestamp",
                  at=REFRESH_AT)


def upsert_outcomes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether an upsert keeps, updates or inserts each review."""
    target, source = _upsert_inputs(spark, tables_dir)
    return merge_outcomes(target, source, REVIEW_KEY)


def current_state_diff_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current state versus the newest raw rows, per review."""
    old, new = _upsert_inputs(spark, tables_dir)
    return compare_states(old, new, REVIEW_KEY, ("key",) + PAYLOAD_FIELDS)


def current_state_as_of_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state rebuilt as of load time 2024-05-01 00:00 UTC."""
    return state_as_of(_history(spark, tables_dir), utc(2024, 5, 1))


def likes_change_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like-count deltas between consecutive raw versions of each review."""
    return likes_changes(_history(spark, tables_dir))


def review_edit_timeline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and rating edits of every review in the raw history."""
    return edit_timeline(_history(spark, tables_dir))


def review_version_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw version counts and load times per review."""
    return version_counts(_history(spark, tables_dir))


def load_delay_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far loaded history rows trail their review time, per day of load."""
    return load_delays(_history(spark, tables_dir))


def review_timestamp_normalize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text review times of the raw history read as UTC timestamps."""
    return normalized_times(_history(spark, tables_dir))


def table_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the raw history table, read by its path."""
    return scan(spark, f"{tables_dir.rstrip('/')}/review_history.parquet")
