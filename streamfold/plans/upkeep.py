"""Upkeep of the raw history and the current state: validity periods, removal of deleted reviews,
backfill after an outage, replay of quarantined messages, and compaction.

Every job writes new tables or adds to existing ones; none rewrites a table in place, so readers
keep a complete table throughout.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.messages import as_text, parse, settled, stamp
from streamfold.functions.schemas import RATING_PLAYSTORE
from streamfold.functions.timestamps import utc_date
from streamfold.operators.versions import number_versions
from streamfold.plans import jobs
from streamfold.plans.messages import flat_messages, quarantine_split, raw_messages, review_messages
from streamfold.plans.reviews import (
    PAYLOAD_FIELDS, REFRESH_AT, REPLY_TOPIC, REVIEW_KEY, REVIEW_TOPICS, STAMP, STATE_TOPIC, VERSION_ORDER,
    latest_reviews, require_columns, state_as_of,
)
from streamfold.plans.table_runs import (
    AVAILABLE_NOW, message_stream_log, parsed_state_records, state_records,
)
from streamfold.session import new_workspace, timestamp_literal, utc
from streamfold.sources.daily import EARLIEST, LATEST, replace_days, scan_days
from streamfold.sources.tables import (
    COMPACTED_LOAD, DATE_COLUMN, append, load_folder, load_table, scan, table_exists,
    with_load_date, write_new,
)
from streamfold.sources.topics import TopicLog, publish, read_topics

CONTENT = ("key", *PAYLOAD_FIELDS)


# Validity periods ----------------------------------------------------------------------------

def validity_periods(history: DataFrame) -> DataFrame:
    """One row per review and longest period in which its current state kept the same content,
    with ``valid_from`` and ``valid_to`` (NULL for the period still running).

    The state at any time is the newest row loaded by then, so a late row that is older than the
    state it finds opens no period. Reviews without an id are left out. A review that holds a
    large share of the history is spread over tasks in every step, and steps are stored, as each
    reads its input more than once.
    """
    ws = new_workspace(history.sparkSession, "periods")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return scan(rows.sparkSession, write_new(rows, f"{ws}/{name}"), schema=rows.schema)

    rows = require_columns(history, *VERSION_ORDER).where(F.col("review_id").isNotNull())
    loads = stored(rows.groupBy("review_id", STAMP).agg(F.max(F.struct(*VERSION_ORDER)).alias("newest")),
                   "loads")
    ordered = number_versions(loads, REVIEW_KEY, [STAMP], name="load", descending=False,
                              greatest=("newest",))
    content = F.struct(*[F.col(c) if c == "review_id" else F.col(f"newest.{c}") for c in CONTENT])
    states = stored(ordered.where(F.col("newest") == F.col("greatest_newest"))
                    .select("review_id", F.col(STAMP).alias("valid_from"), content.alias("content")),
                    "states")
    compared = number_versions(states, REVIEW_KEY, ["valid_from"], name="state", descending=False,
                               previous=("content",))
    changed = stored(compared.where(~F.col("content").eqNullSafe(F.col("previous_content")))
                     .select("review_id", "valid_from", "content"), "changes")
    closed = number_versions(changed, REVIEW_KEY, ["valid_from"], name="period",
                             previous=("valid_from",), previous_prefix="next_")
    return closed.select("content.*", "valid_from", F.col("next_valid_from").alias("valid_to"))


# Deleted reviews -----------------------------------------------------------------------------

def deleted_keys(messages: DataFrame) -> DataFrame:
    """Message keys whose last message is a tombstone, as ``deleted_key``."""
    last = F.max(F.struct("timestamp", "topic", "partition", "offset",
                          F.col("value").isNull().alias("deleted"))).alias("last")
    keyed = messages.where(F.col("key").isNotNull())
    return keyed.groupBy(as_text("key").alias("deleted_key")).agg(last).where("last.deleted").select(
        "deleted_key")


def without_deleted(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """The rows whose review id and message key are both not among the deleted keys."""
    for column in ("review_id", "key"):
        rows = rows.join(deleted, F.col(column) == F.col("deleted_key"), "left_anti")
    return rows


# Backfill ------------------------------------------------------------------------------------

def backfill(spark: SparkSession, messages: DataFrame, raw_path: str, at: datetime | None = None,
             fmt: str = "parquet") -> None:
    """Append to the history every distinct message version that it lacks, stamped with ``at``.

    Versions are compared on key and payload, NULL equal to NULL. Running it again adds nothing.
    """
    held = scan(spark, raw_path, fmt).select(*CONTENT).distinct()
    missing = flat_messages(messages).select(*CONTENT).distinct().subtract(held)
    append(stamp(missing, STAMP, at), raw_path, fmt)


# Quarantine ----------------------------------------------------------------------------------

# Types a replay gives to fields that the registered schema was too narrow for.
CORRECTED_TYPES = {"author_app_version": T.StringType(), "review_likes": T.LongType()}
CORRECTED_SCHEMA = T.StructType([T.StructField(f.name, CORRECTED_TYPES.get(f.name, f.dataType))
                                 for f in RATING_PLAYSTORE.fields])
WHOLE_NUMBER = r"^-?[0-9]+\z"


def reread(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages with ``status`` and the payload fields in the corrected types.

    Whole numbers may also come as text. ``repaired`` messages are JSON objects whose fields all
    fit now; the others are ``rejected`` and have NULL fields.
    """
    as_written = T.StructType([T.StructField(f.name, T.StringType()) for f in CORRECTED_SCHEMA.fields])
    parsed = parse(quarantined, as_written, flag="_unfit")
    fits, fields = ~F.col("_unfit"), []
    for f in CORRECTED_SCHEMA.fields:
        value = F.col(f"payload.{f.name}")
        if not isinstance(f.dataType, T.StringType):
            given = value
            value = F.when(given.rlike(WHOLE_NUMBER), given.try_cast(f.dataType))
            fits = fits & (given.isNull() | value.isNotNull())
        fields.append((f.name, value))
    judged = parsed.withColumn("_fits", settled(fits))
    return judged.select(*quarantined.columns,
                         F.when(F.col("_fits"), "repaired").otherwise("rejected").alias("status"),
                         *[F.when(F.col("_fits"), value).alias(name) for name, value in fields])


def replay_quarantine(spark: SparkSession, quarantine_path: str, repaired_path: str,
                      rejected_path: str, at: datetime | None = None) -> None:
    """Append repaired messages to a history table with the corrected schema, and write those
    still rejected, raw text and reason kept, as the next quarantine table."""
    judged = reread(scan(spark, quarantine_path))
    repaired = judged.where(F.col("status") == "repaired").drop("status", "value", "reason")
    append(stamp(repaired, STAMP, at), repaired_path)
    write_new(judged.where(F.col("status") == "rejected").drop("status", *PAYLOAD_FIELDS), rejected_path)


# Compaction ----------------------------------------------------------------------------------

def compact_by_load_date(history: DataFrame, output_path: str, fmt: str = "parquet") -> str:
    """Rewrite the history by UTC load date (``load_date``) as a new table at ``output_path``.

    Rows are rebalanced by date first: Spark splits large dates and joins small ones to its
    advisory partition size, so the files of a date follow its size, not its number of loads.
    Later loads can be appended to the new table, and it can be compacted again.
    """
    if table_exists(history.sparkSession, output_path, fmt):
        raise ValueError(f"there is a table at {output_path} already")
    dated = with_load_date(history, STAMP).hint("rebalance", DATE_COLUMN)
    if fmt == "delta":
        return write_new(dated, output_path, fmt, (DATE_COLUMN,))
    write_new(dated, load_folder(output_path, COMPACTED_LOAD), fmt, (DATE_COLUMN,))
    return output_path


# Retention -----------------------------------------------------------------------------------

def thinned_history(history: DataFrame, until: datetime) -> DataFrame:
    """The history with the rows loaded up to ``until`` reduced to the current state of that time.

    A review's newest row by then is all that any later refresh needs of them.
    """
    later = history.where(F.col(STAMP) > timestamp_literal(until))
    return state_as_of(history, until).unionByName(later)


# Wider payloads ------------------------------------------------------------------------------

#: The review payload with app versions as written and two fields that producers send besides.
WIDE_PAYLOAD = T.StructType([
    *[T.StructField(f.name, T.StringType()) if f.name == "author_app_version" else f for f in RATING_PLAYSTORE.fields],
    T.StructField("lang", T.StringType()), T.StructField("reply_text", T.StringType())])


def with_payload(history: DataFrame, payload: T.StructType) -> DataFrame:
    """History rows with the fields of another payload schema: cast where present, NULL where new."""
    held = set(history.columns)
    fields = [(F.col(f.name) if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in payload.fields]
    return history.select("key", *fields, STAMP)


# Changes of the state ------------------------------------------------------------------------

def state_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """A record for each review whose content differs between two states, as the state topic takes it:
    its latest new row, or a tombstone if the new state lacks it.

    Content is the distinct combinations of payload fields, compared by digest; stamps and message
    keys don't count.
    """
    digest = F.sha2(F.to_json(F.struct(*PAYLOAD_FIELDS)), 256).alias("content")
    sides = [rows.where("review_id IS NOT NULL").select("review_id", digest, F.lit(side).alias("is_new"))
             for side, rows in ((False, old), (True, new))]
    held = sides[0].unionByName(sides[1]).groupBy("review_id", "content").agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old"))
    in_one = (F.col("new") > 0) != (F.col("old") > 0)
    changed = (held.groupBy("review_id")
               .agg(F.max(in_one).alias("changed"), F.max(F.col("new") > 0).alias("present")).where("changed"))
    rows = latest_reviews(new).join(changed.where("present").select("review_id"), "review_id", "left_semi")
    tombstones = changed.where("NOT present").select(F.col("review_id").alias("key"),
                                                     F.lit(None).cast("string").alias("value"))
    return state_records(rows).unionByName(tombstones)


# Queries over a folder of tables ------------------------------------------------------------

def scd2_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every review, from the raw history."""
    return validity_periods(load_table(spark, tables_dir, "review_history"))


def deleted_review_purge_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history and the current state without reviews deleted at the source, and read
    both back."""
    ws = new_workspace(spark, "purge")
    deleted = scan(spark, write_new(deleted_keys(raw_messages(spark, tables_dir)), f"{ws}/deleted"),
                   schema=T.StructType([T.StructField("deleted_key", T.StringType())]))
    kept = []
    for name in ("review_history", "review_current"):
        rows = load_table(spark, tables_dir, name)
        path = write_new(without_deleted(rows, deleted), f"{ws}/{name}")
        kept.append(scan(spark, path, schema=rows.schema).select(F.lit(name).alias("table_name"),
                                                                 *CONTENT, STAMP))
    return kept[0].unionByName(kept[1])


def history_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the message versions that a copy of the history lacks, and read it back."""
    raw = f"{new_workspace(spark, 'backfill')}/raw"
    append(load_table(spark, tables_dir, "review_history"), raw)
    backfill(spark, review_messages(spark, tables_dir), raw, at=REFRESH_AT)
    return scan(spark, raw)


def quarantine_replay_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine misfit review messages, replay them with the corrected schema, and report what
    became of each."""
    ws = new_workspace(spark, "replay")
    _, quarantined = quarantine_split(review_messages(spark, tables_dir))
    append(quarantined, f"{ws}/quarantine")
    replay_quarantine(spark, f"{ws}/quarantine", f"{ws}/repaired", f"{ws}/rejected", at=REFRESH_AT)
    place = ["topic", "partition", "offset"]
    repaired = scan(spark, f"{ws}/repaired").select(
        *place, F.lit("repaired").alias("status"), *PAYLOAD_FIELDS)
    rejected = scan(spark, f"{ws}/rejected").select(
        *place, F.lit("rejected").alias("status"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in CORRECTED_SCHEMA.fields])
    return repaired.unionByName(rejected)


def raw_table_compaction_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw history by load date and read it back."""
    history = load_table(spark, tables_dir, "review_history")
    path = compact_by_load_date(history, f"{new_workspace(spark, 'compaction')}/history")
    return scan(spark, path, schema=with_load_date(history, STAMP).schema)


def replies_to_current_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reply outbox, ingest the reply topic, and read back each review's latest reply."""
    ws = new_workspace(spark, "replies")
    path = jobs.replies_to_current_state(
        spark, load_table(spark, tables_dir, "reply_outbox"), REPLY_TOPIC,
        log_source=TopicLog(path=f"{ws}/topic"), raw_path=f"{ws}/raw", checkpoint=f"{ws}/checkpoint",
        current_path=f"{ws}/current", partitions=6, trigger={"availableNow": True})
    return scan(spark, path)


def raw_history_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce the raw history up to May 2024 to the state of that time, and read the new table back."""
    history = load_table(spark, tables_dir, "review_history")
    path = write_new(thinned_history(history, utc(2024, 5, 1)), f"{new_workspace(spark, 'retention')}/history")
    return scan(spark, path, schema=history.schema)


def raw_table_new_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the raw history to the wider payload schema, ingest the review topics into it, and read it back."""
    ws = new_workspace(spark, "wider")
    append(with_payload(load_table(spark, tables_dir, "review_history"), WIDE_PAYLOAD), f"{ws}/history")
    jobs.ingest(spark, REVIEW_TOPICS, WIDE_PAYLOAD, f"{ws}/history", f"{ws}/checkpoint", at=REFRESH_AT,
                log_source=message_stream_log(tables_dir), trigger=AVAILABLE_NOW)
    return scan(spark, f"{ws}/history")


def daily_topic_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the main review topic up to May 2024, then both topics from May on, twice; read the table back."""
    path = f"{new_workspace(spark, 'daily-load')}/history"
    messages = review_messages(spark, tables_dir).withColumn("load_date", utc_date("timestamp"))

    def load(arrived: DataFrame, first_day: date = EARLIEST, last_day: date = LATEST) -> DataFrame:
        days = arrived.where(F.col("load_date").between(F.lit(first_day), F.lit(last_day)))
        rows = flat_messages(days, keep=("key", "load_date")).select("key", *PAYLOAD_FIELDS, "load_date")
        replace_days(rows, path, first_day, last_day)
        return rows

    load(messages.where(F.col("topic") == REVIEW_TOPICS[0]), last_day=date(2024, 5, 31))
    for _ in range(2):
        rows = load(messages, first_day=date(2024, 5, 1))
    return scan_days(spark, path, rows.schema)


def state_change_feed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the current state without reviews deleted at the source, publish what changed to the state
    topic, and parse the records back."""
    ws = new_workspace(spark, "state-feed")
    root = tables_dir.rstrip("/")
    old = load_table(spark, tables_dir, "review_current")
    refreshed = jobs.refresh_current(spark, f"{root}/review_history.parquet", f"{root}/review_current.parquet",
                                     f"{ws}/refreshed", REVIEW_KEY, VERSION_ORDER, at=REFRESH_AT)
    kept = without_deleted(scan(spark, refreshed, schema=old.schema), deleted_keys(raw_messages(spark, tables_dir)))
    new = scan(spark, write_new(kept, f"{ws}/current"), schema=old.schema)
    topic = TopicLog(path=f"{ws}/topic")
    publish(state_changes(old, new), STATE_TOPIC, log=topic)
    records = parsed_state_records(read_topics(spark, [STATE_TOPIC], log=topic))
    return records.select("key", F.col("value").isNull().alias("deleted"), *PAYLOAD_FIELDS, STAMP)
