"""The jobs run over a folder of tables, each in a fresh workspace, returning what they wrote.

Each function takes ``(spark, tables_dir)``: the review topics are read from the archived
``review_messages`` table (as a batch or as a stream), the history and current state from
``review_history`` and ``review_current``. Outputs, checkpoints and sinks go to a new folder
under the shared scratch root (``spark.checkpoint.dir``), and the returned DataFrame reads
them back, so the folder is left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.messages import DECODED_ENVELOPE_SCHEMA
from streamfold.functions.schemas import RATING_PLAYSTORE
from streamfold.plans import jobs
from streamfold.plans.reviews import (
    ALL_REVIEW_TOPICS, REFRESH_AT, REPLY_TOPIC, REVIEW_KEY, REVIEW_TOPICS, STAMP, STATE_TOPIC,
    VERSION_ORDER, require_columns, validate_rows,
)
from streamfold.operators.versions import latest
from streamfold.session import new_workspace, timestamp_literal, utc
from streamfold.sources.tables import append, create_if_absent, load_table, scan
from streamfold.sources.topics import TopicLog, publish, publish_stream, read_topics
from streamfold.streaming import jobs as streams
from streamfold.streaming.runner import DEFAULT_TRIGGER

AVAILABLE_NOW = {"availableNow": True}
# Timestamps in published JSON keep microseconds and an explicit offset.
_JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Time limit of the bounded streaming example, in seconds.
SHORT_LIMIT_SECONDS = 120


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, table: str) -> str:
    """A path pattern that matches just this table, kept as one file or as a folder of files.

    A stream's source takes a single file only through a pattern.
    """
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def message_stream_log(tables_dir: str, table: str = "review_messages") -> TopicLog:
    """The archived topics as a stream source."""
    return TopicLog(path=table_glob(tables_dir, table))


def bronze_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the review topics into a new history table and read it back."""
    ws = new_workspace(spark, "bronze-ingest")
    jobs.ingest(spark, REVIEW_TOPICS, "rating_playstore", f"{ws}/bronze", f"{ws}/checkpoint",
                log_source=message_stream_log(tables_dir), trigger=DEFAULT_TRIGGER)
    return scan(spark, f"{ws}/bronze")


def silver_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the whole history into the current state and read the new state back."""
    ws = new_workspace(spark, "silver-refresh")
    out = jobs.refresh_current(spark, _table_path(tables_dir, "review_history"),
                               _table_path(tables_dir, "review_current"), f"{ws}/current",
                               REVIEW_KEY, VERSION_ORDER, at=REFRESH_AT)
    return scan(spark, out)


def silver_refresh_rerun_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh twice on unchanged history; the second run starts from the first one's state."""
    ws = new_workspace(spark, "silver-rerun")
    raw = _table_path(tables_dir, "review_history")
    first = jobs.refresh_current(spark, raw, _table_path(tables_dir, "review_current"),
                                 f"{ws}/current-1", REVIEW_KEY, VERSION_ORDER, at=REFRESH_AT)
    second = jobs.refresh_current(spark, raw, first, f"{ws}/current-2", REVIEW_KEY,
                                  VERSION_ORDER, at=utc(2024, 7, 21))
    return scan(spark, second)


def incremental_silver_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh from history rows loaded after 2024-06-01 only, never regressing a review."""
    ws = new_workspace(spark, "incremental-refresh")
    out = jobs.incremental_refresh(
        spark, _table_path(tables_dir, "review_history"), _table_path(tables_dir, "review_current"),
        f"{ws}/current", f"{ws}/watermark", REVIEW_KEY, VERSION_ORDER,
        newer_by="review_timestamp", since=utc(2024, 6, 1), at=REFRESH_AT)
    return scan(spark, out)


def multi_topic_schema_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each topic with its registered schema; report ingested and skipped topics."""
    ws = new_workspace(spark, "schema-ingest")
    return jobs.ingest_registered_topics(
        spark, load_table(spark, tables_dir, "topic_schemas"),
        log_source=message_stream_log(tables_dir), raw_root=f"{ws}/raw",
        checkpoint_root=f"{ws}/checkpoints", trigger=AVAILABLE_NOW)


def registered_current_states_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each topic with its registered schema, then fold each schema's history into its
    own current state with the registered key and order columns; one report row per schema."""
    ws = new_workspace(spark, "registered-states")
    schemas = load_table(spark, tables_dir, "topic_schemas")
    jobs.ingest_registered_topics(spark, schemas, log_source=message_stream_log(tables_dir),
                                  raw_root=f"{ws}/raw", checkpoint_root=f"{ws}/checkpoints",
                                  trigger=AVAILABLE_NOW)
    return jobs.refresh_registered_topics(spark, schemas, raw_root=f"{ws}/raw",
                                          current_root=f"{ws}/current", at=REFRESH_AT).drop("path")


def corrupt_message_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the review topics into a history table, diverting malformed or mistyped
    messages to a quarantine table with their raw text; read the quarantine back."""
    ws = new_workspace(spark, "quarantine")
    jobs.ingest(spark, REVIEW_TOPICS, "rating_playstore", f"{ws}/bronze", f"{ws}/checkpoint",
                log_source=message_stream_log(tables_dir), trigger=AVAILABLE_NOW,
                quarantine_path=f"{ws}/quarantine")
    return scan(spark, f"{ws}/quarantine")


def silver_row_validation_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the current state from the history rows fit for it, and flag every row; rejected
    rows go, with their reason, to a quarantine table."""
    ws = new_workspace(spark, "row-validation")
    history = require_columns(load_table(spark, tables_dir, "review_history"), STAMP)
    jobs.refresh_current(spark, _table_path(tables_dir, "review_history"),
                         _table_path(tables_dir, "review_current"), f"{ws}/current", REVIEW_KEY,
                         VERSION_ORDER, at=REFRESH_AT, raw=history, validate=validate_rows,
                         quarantine_path=f"{ws}/quarantine")
    return validate_rows(history).select("key", "review_id", "review_rating", STAMP, "reason")


def _replies_read_back(spark: SparkSession, replies: TopicLog) -> DataFrame:
    return read_topics(spark, [REPLY_TOPIC], log=replies).select("key", "value", "topic", "headers")


def reply_publish_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reply outbox to the replies topic in one batch and read the topic back."""
    ws = new_workspace(spark, "reply-batch")
    replies = TopicLog(path=f"{ws}/topic")
    publish(load_table(spark, tables_dir, "reply_outbox"), REPLY_TOPIC, log=replies, partitions=6)
    return _replies_read_back(spark, replies)


def reply_publish_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reply outbox as a stream to the replies topic and read the topic back."""
    ws = new_workspace(spark, "reply-stream")
    replies = TopicLog(path=f"{ws}/topic")
    query = publish_stream(outbox_stream(spark, tables_dir), REPLY_TOPIC, f"{ws}/checkpoint",
                           log=replies, partitions=6, trigger=AVAILABLE_NOW)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return _replies_read_back(spark, replies)


# Topics a reply can be routed to by its own topic column.
REPLY_TOPICS = (REPLY_TOPIC, "reviews.replies.dlq")


def outbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = load_table(spark, tables_dir, "reply_outbox").schema
    return spark.readStream.schema(schema).parquet(table_glob(tables_dir, "reply_outbox"))


def topic_publish_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the outbox with each row routed by its own topic (NULL to the replies topic);
    read every reply topic back."""
    ws = new_workspace(spark, "routed-batch")
    log = TopicLog(path=f"{ws}/topics")
    publish(load_table(spark, tables_dir, "reply_outbox"), None, log=log, partitions=6,
            default_topic=REPLY_TOPIC)
    return read_topics(spark, REPLY_TOPICS, log=log).select("key", "value", "topic", "headers")


def topic_publish_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the outbox as a stream with each row routed by its own topic; read back."""
    ws = new_workspace(spark, "routed-stream")
    log = TopicLog(path=f"{ws}/topics")
    query = publish_stream(outbox_stream(spark, tables_dir), None, f"{ws}/checkpoint", log=log,
                           partitions=6, trigger=AVAILABLE_NOW, default_topic=REPLY_TOPIC)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_topics(spark, REPLY_TOPICS, log=log).select("key", "value", "topic", "headers")


STATE_FIELDS = [*RATING_PLAYSTORE.fieldNames(), STAMP]


def state_records(rows: DataFrame) -> DataFrame:
    """Current reviews as keyed JSON records for the state topic."""
    return rows.select(F.col("review_id").alias("key"), F.to_json(F.struct(*STATE_FIELDS), _JSON_TIME).alias("value"))


def parsed_state_records(records: DataFrame) -> DataFrame:
    """Key and value of state records, then the fields parsed from the value."""
    schema = T.StructType([*RATING_PLAYSTORE.fields, T.StructField(STAMP, T.TimestampType())])
    parsed = records.select("key", "value", F.from_json("value", schema, _JSON_TIME).alias("p"))
    return parsed.select("key", "value", *[F.col(f"p.{f}").alias(f) for f in STATE_FIELDS])


def current_state_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every current review as a keyed JSON record and parse the records back."""
    topic = TopicLog(path=f"{new_workspace(spark, 'state-publish')}/topic")
    current = load_table(spark, tables_dir, "review_current").where(F.col("review_id").isNotNull())
    publish(state_records(current), STATE_TOPIC, log=topic)
    return parsed_state_records(read_topics(spark, [STATE_TOPIC], log=topic)).drop("value")


def topic_scan_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three review topics read as a stream into a sink, read back when drained."""
    ws = new_workspace(spark, "scan-stream")
    streams.mirror(spark, ALL_REVIEW_TOPICS, f"{ws}/sink", f"{ws}/checkpoint",
                   log_source=message_stream_log(tables_dir), trigger=AVAILABLE_NOW)
    return spark.read.schema(DECODED_ENVELOPE_SCHEMA).parquet(f"{ws}/sink")


def stream_microbatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main review topic streamed to a file sink on a 10-second trigger."""
    ws = new_workspace(spark, "microbatch")
    streams.mirror(spark, ["reviews.store.v1"], f"{ws}/sink", f"{ws}/checkpoint",
                   log_source=message_stream_log(tables_dir), trigger=DEFAULT_TRIGGER)
    return spark.read.schema(DECODED_ENVELOPE_SCHEMA).parquet(f"{ws}/sink")


def stream_time_limited_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main review topic consumed for at most 120 seconds, then stopped."""
    ws = new_workspace(spark, "time-limited")
    streams.mirror(spark, ["reviews.store.v1"], f"{ws}/sink", f"{ws}/checkpoint",
                   log_source=message_stream_log(tables_dir), trigger=DEFAULT_TRIGGER,
                   drain=False, max_seconds=SHORT_LIMIT_SECONDS)
    return spark.read.schema(DECODED_ENVELOPE_SCHEMA).parquet(f"{ws}/sink")


def stream_dedup_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All review topics streamed with repeated deliveries of a position dropped."""
    ws = new_workspace(spark, "dedup")
    streams.deduplicate(spark, ALL_REVIEW_TOPICS, f"{ws}/sink", f"{ws}/checkpoint",
                        log_source=message_stream_log(tables_dir), trigger=AVAILABLE_NOW)
    return spark.read.schema(DECODED_ENVELOPE_SCHEMA).parquet(f"{ws}/sink")


def streaming_current_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every review maintained from the message stream."""
    ws = new_workspace(spark, "stream-state")
    return streams.current_state(spark, REVIEW_TOPICS, f"{ws}/state", f"{ws}/checkpoint",
                                 log_source=message_stream_log(tables_dir))


def stream_hourly_topic_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly message counts and average valid rating per topic from the stream."""
    ws = new_workspace(spark, "hourly")
    return streams.hourly_topic_counts(spark, ALL_REVIEW_TOPICS, f"{ws}/counts",
                                       f"{ws}/checkpoint", log_source=message_stream_log(tables_dir))


def table_append_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append two overlapping slices of the history (loaded before 2024-05-15, and from
    2024-05-01 on) to a new table without deduplication; read the table back."""
    ws = new_workspace(spark, "append")
    history = load_table(spark, tables_dir, "review_history")
    append(history.where(F.col(STAMP) < timestamp_literal(utc(2024, 5, 15))), f"{ws}/table")
    append(history.where(F.col(STAMP) >= timestamp_literal(utc(2024, 5, 1))), f"{ws}/table")
    return scan(spark, f"{ws}/table")


def table_first_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the current state from the newest history rows, then try again with the stored
    current state: the second call finds the table and writes nothing."""
    ws = new_workspace(spark, "first-load")
    target = f"{ws}/current"
    newest = latest(load_table(spark, tables_dir, "review_history"), REVIEW_KEY, VERSION_ORDER)
    create_if_absent(newest, target)
    create_if_absent(load_table(spark, tables_dir, "review_current"), target)
    return scan(spark, target)
