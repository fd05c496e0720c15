"""Queries that shape raw topic records: decoding them, parsing payloads against a schema,
flattening them into history rows, and mapping the legacy payload layout. The audits of the
same records live in ``streamfold.plans.audits``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.messages import (
    decode, flatten, parse, payload_status, producer_frame, settled, stamp,
)
from streamfold.functions.schemas import RATING_PLAYSTORE
from streamfold.plans.reviews import REVIEW_TOPICS, STAMP
from streamfold.session import utc
from streamfold.sources.tables import load_table
from streamfold.sources.topics import TopicLog, read_topics

MESSAGES_TABLE = "review_messages"


def message_log(tables_dir: str) -> TopicLog:
    """The archived review topics kept as a table in ``tables_dir``."""
    return TopicLog(path=f"{tables_dir.rstrip('/')}/{MESSAGES_TABLE}.parquet")


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived topic record, bytes as stored."""
    return load_table(spark, tables_dir, MESSAGES_TABLE)


def review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of the topics that carry rating_playstore payloads."""
    return raw_messages(spark, tables_dir).where(F.col("topic").isin(*REVIEW_TOPICS))


# Older review payload layout: its field names, and the rating_playstore field each carries.
LEGACY_TOPIC = "reviews.store.legacy"
LEGACY_FIELDS = {
    "reviewId": "review_id",
    "userName": "author_name",
    "content": "review_text",
    "score": "review_rating",
    "thumbsUpCount": "review_likes",
    "appVersion": "author_app_version",
    "at": "review_timestamp",
}


# Core transforms -----------------------------------------------------------------------------

def parsed_messages(messages: DataFrame, schema=RATING_PLAYSTORE) -> DataFrame:
    """Position, parsed payload and corrupt flag of every message."""
    return parse(messages, schema).select("topic", "partition", "offset", "payload", "corrupt")


def flat_messages(messages: DataFrame, schema=RATING_PLAYSTORE, keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Key as text (or the ``keep`` columns), then the payload fields; unparseable payloads give NULLs."""
    return flatten(parse(decode(messages, ("key",)), schema, flag=None), keep=keep)


def legacy_rows(messages: DataFrame) -> DataFrame:
    """Legacy-layout payloads as rating_playstore rows: key as text, then the seven fields.

    Each legacy field is parsed with the type of the field it maps to, by the same permissive
    rules as current payloads, so the rows can be appended to the same history table.
    """
    by_name = {f.name: f.dataType for f in RATING_PLAYSTORE.fields}
    legacy = T.StructType([T.StructField(old, by_name[new]) for old, new in LEGACY_FIELDS.items()])
    parsed = parse(decode(messages, ("key",)), legacy, flag=None)
    lifted = {new: F.col(f"payload.{old}") for old, new in LEGACY_FIELDS.items()}
    return parsed.select("key", *[lifted[name].alias(name) for name in RATING_PLAYSTORE.fieldNames()])


def quarantine_split(messages: DataFrame, schema=RATING_PLAYSTORE) -> tuple[DataFrame, DataFrame]:
    """Split messages into (kept, quarantined).

    Quarantined: a non-empty payload that is not a JSON object or holds a mistyped field;
    these keep their raw text plus ``reason``. Everything else is kept, tombstones included.
    """
    status = payload_status(messages, schema, into="_status").withColumn("_status", settled(F.col("_status")))
    bad = F.col("_status").isin("not_object", "type_error")
    quarantined = decode(status.where(bad)).select(
        "topic", "partition", "offset", "key", "value", F.col("_status").alias("reason"))
    kept = status.where(~bad).drop("_status")
    return kept, quarantined


# Queries over a folder of tables ------------------------------------------------------------

def decode_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw records with key and value decoded to text."""
    return decode(raw_messages(spark, tables_dir))


def parse_payload_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review payloads parsed with rating_playstore, corrupt ones flagged."""
    return parsed_messages(review_messages(spark, tables_dir))


def flatten_payload_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages as flat rows: key, then the seven payload fields."""
    return flat_messages(review_messages(spark, tables_dir))


STAMP_AT: datetime = utc(2024, 7, 20)


def stamp_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat review rows stamped with a fixed load time."""
    return stamp(flat_messages(review_messages(spark, tables_dir)), STAMP, at=STAMP_AT)


def producer_frame_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply outbox checked against the outbound envelope and cast for publishing."""
    return producer_frame(load_table(spark, tables_dir, "reply_outbox"))


def topic_scan_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded read of the two review topics, earliest to latest offsets, decoded."""
    return read_topics(spark, REVIEW_TOPICS, log=message_log(tables_dir),
                       starting_offsets="earliest", ending_offsets="latest")


def legacy_review_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the legacy review topic mapped onto the current payload fields."""
    return legacy_rows(raw_messages(spark, tables_dir).where(F.col("topic") == LEGACY_TOPIC))


