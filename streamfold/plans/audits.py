"""Audits of raw topic records: payload quality, delivery duplicates and gaps, lateness,
sizes, headers, skewed keys and distinct-count estimates, checked before the records feed the
history table.

Every audit is one or two aggregations with map-side combining; none holds a whole group in
one task, and the only ``limit`` is the top-20 report's, planned as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.messages import (
    as_text, computed_once, decode, parse, payload_status, settled,
)
from streamfold.functions.schemas import RATING_PLAYSTORE, resolve_schema
from streamfold.functions.timestamps import review_time, utc_date, utc_hour
from streamfold.operators.sketches import heavy_hitters
from streamfold.operators.versions import number_versions
from streamfold.plans.messages import raw_messages, review_messages


# Payloads over this many bytes exceed a broker's default message limit.
LARGE_PAYLOAD_BYTES = 65_536


def validity_summary(messages: DataFrame, schema=RATING_PLAYSTORE) -> DataFrame:
    """Per topic: all messages, then tombstones, empty, not_object, type_error and clean."""
    status = payload_status(messages.select("topic", "value"), schema)
    counts = [F.count_if(F.col("status") == s).alias(s if s != "tombstone" else "tombstones")
              for s in ("tombstone", "empty", "not_object", "type_error", "clean")]
    return status.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), *counts)


def type_errors_by_field(messages: DataFrame, schema=RATING_PLAYSTORE) -> DataFrame:
    """Per schema field, how many JSON-object payloads hold a value unfit for its type.

    Every field is read twice, as text and in its declared type: an unfit value is there in the
    first and missing in the second.
    """
    struct = resolve_schema(schema)
    as_strings = T.StructType([T.StructField(f.name, T.StringType()) for f in struct.fields])
    loose = parse(messages.select("value"), as_strings, into="loose", flag=None)
    typed = parse(loose, struct, into="typed", flag=None)
    # Fields of what is no object are missing from both, so no filter repeats the parsing.
    wide = typed.agg(*[F.count_if(F.col(f"loose.{f.name}").isNotNull() & F.col(f"typed.{f.name}").isNull())
                       .alias(f.name) for f in struct.fields])
    return wide.unpivot([], [f.name for f in struct.fields], "field", "bad_values")


def unknown_fields(messages: DataFrame, schema=RATING_PLAYSTORE) -> DataFrame:
    """Top-level payload field names the schema does not declare, with the messages holding them."""
    known = resolve_schema(schema).fieldNames()
    # Only what is no object is corrupt when no field is asked for.
    judged = parse(messages.select("value"), T.StructType([]), flag="no_object")
    names = F.when(~F.col("no_object"), F.array_distinct(F.json_object_keys(as_text("value"))))
    fields = judged.select(F.explode(names).alias("field"))
    return fields.where(~F.col("field").isin(*known)).groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"))


def key_mismatches(messages: DataFrame, schema=RATING_PLAYSTORE) -> DataFrame:
    """Messages whose key and payload review_id are both set and differ exactly."""
    keyed = decode(messages.where(F.col("key").isNotNull()), ("key",))
    # The whole schema is read: in damaged payloads the other fields decide what is still an object.
    return parse(keyed, schema, flag=None).select(
        "topic", "partition", "offset", F.col("key").alias("message_key"),
        settled(F.col("payload.review_id")).alias("payload_review_id"),
    ).where(F.col("message_key") != F.col("payload_review_id"))


def record_digest() -> Column:
    """SHA-256 of a message's key and value, NULL apart from empty: what stands for a record when
    copies are looked for, so that payloads need not be shuffled."""
    return F.sha2(F.concat_ws("/", *[F.coalesce(F.sha2(part, 256), F.lit("null"))
                                     for part in ("key", "value")]), 256).alias("record")


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic: rows, distinct positions, replayed copies, and producer re-sends.

    A position is (topic, partition, offset); copies at one position are identical, so
    re-sends are positions beyond the distinct (key, value) pairs.
    """
    positions = (messages.select("topic", "partition", "offset", record_digest())
                 .groupBy("topic", "partition", "offset")
                 .agg(F.count(F.lit(1)).alias("copies"), F.min("record").alias("record")))
    per_record = positions.groupBy("topic", "record").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("positions"))
    return per_record.groupBy("topic").agg(
        F.sum("copies").alias("rows"), F.sum("positions").alias("positions"),
        F.sum(F.col("copies") - F.col("positions")).alias("replayed"),
        F.sum(F.col("positions") - 1).alias("resent"))


def resends(messages: DataFrame) -> DataFrame:
    """Producer re-sends: every position whose (key, value) bytes, NULL equal to NULL, already
    appeared at an earlier position of the same topic, with the position it repeats.

    Replayed copies of one position count once. Copies are ordered by message time, then
    partition and offset; numbering is skew-safe, so one payload re-sent very many times is
    split across tasks.
    """
    positions = (messages.select("topic", "partition", "offset", "key", "timestamp", record_digest())
                 .groupBy("topic", "partition", "offset")
                 .agg(F.min("key").alias("key"), F.min("record").alias("record"),
                      F.min("timestamp").alias("timestamp")))
    numbered = number_versions(positions, ["topic", "record"],
                               ["timestamp", "partition", "offset"], name="copy", descending=False,
                               previous=("partition", "offset", "timestamp"),
                               previous_prefix="previous_")
    gap = F.floor((F.unix_micros("timestamp") - F.unix_micros("previous_timestamp")) / F.lit(1_000_000))
    return numbered.where(F.col("copy") > 1).select(
        "topic", "partition", "offset", as_text("key").alias("key"), "previous_partition",
        "previous_offset", gap.cast("bigint").alias("seconds_since_previous"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, and offsets missing in the range."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    report = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"))
    return report.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))


def late_messages(messages: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Messages published more than ``max_lag_seconds`` after the review time they carry."""
    parsed = parse(messages, "review_id STRING, review_timestamp STRING", flag=None)
    lag_micros = F.unix_micros("timestamp") - F.unix_micros(review_time("payload.review_timestamp"))
    rows = computed_once(parsed, "topic", "partition", "offset", "payload.review_id",
                         lag_micros.alias("lag"))
    return rows.where(F.col("lag") > max_lag_seconds * 1_000_000).select(
        "topic", "partition", "offset", "review_id",
        F.floor(F.col("lag") / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour of message time: messages, and distinct positions."""
    per_position = messages.groupBy(
        "topic", utc_hour("timestamp").alias("hour"), "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_position.groupBy("topic", "hour").agg(
        F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("positions"))


def payload_sizes(messages: DataFrame, limit_bytes: int = LARGE_PAYLOAD_BYTES) -> DataFrame:
    """Per topic: payload count and byte-size statistics, and payloads above ``limit_bytes``."""
    sized = messages.where(F.col("value").isNotNull()).select(
        "topic", F.octet_length("value").cast("bigint").alias("size"))
    return sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"), F.avg("size").alias("avg_bytes"),
        F.count_if(F.col("size") > limit_bytes).alias("over_64k"))


def top_keys(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most messages, ties by key; share is of all rows, NULL keys included."""
    keyed = messages.select(as_text("key").alias("key"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    counts = keyed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("key").asc()))
    return top.select(rank.alias("rank"), "key", "messages",
                      (F.col("messages") / total).alias("share"))


def header_inventory(messages: DataFrame) -> DataFrame:
    """Per header name: messages carrying it, distinct non-NULL values, and NULL values.

    Distinct values are counted from distinct (name, value) pairs shuffled on both columns, so
    a header whose values are all different (a trace id) does not land in one task.
    """
    names = F.transform("headers", lambda h: h["key"])
    entries = messages.select(names.alias("names"), F.posexplode("headers").alias("pos", "h"))
    earlier = F.slice("names", 1, F.col("pos"))
    first_in_row = ~F.exists(earlier, lambda x: x.eqNullSafe(F.col("h.key")))
    flat = entries.select(F.col("h.key").alias("header_key"), F.col("h.value").alias("value"),
                          first_in_row.alias("first_in_row"))
    counts = flat.groupBy("header_key").agg(
        F.count_if("first_in_row").alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    values = (flat.where(F.col("value").isNotNull()).select("header_key", "value").distinct()
              .groupBy("header_key").agg(F.count(F.lit(1)).alias("distinct_values")))
    joined = counts.join(values, counts["header_key"].eqNullSafe(values["header_key"]), "left")
    return joined.select(counts["header_key"], "messages",
                         F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                         "null_values")


# Sketch size for distinct counts: 2^16 slots, about 0.4% relative error on large counts;
# small counts are kept exactly (coupon list and set modes).
SKETCH_LG_K = 16


def language_mix(messages: DataFrame) -> DataFrame:
    """Per UTC day of review time, messages per value of the payload's undeclared ``lang``
    field (NULL when absent). Messages whose review time cannot be read are left out."""
    parsed = parse(messages, "review_timestamp STRING, lang STRING", flag=None)
    rows = parsed.select(utc_date(review_time(F.col("payload.review_timestamp"))).alias("day"),
                         F.col("payload.lang").alias("lang"))
    return rows.where(F.col("day").isNotNull()).groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("messages"))


def distinct_estimate(col: Column) -> Column:
    """Estimated number of distinct non-NULL texts, from mergeable per-partition sketches.

    The sketch passes over empty text, so that is counted beside it.
    """
    sketched = F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))
    return (sketched + F.coalesce(F.max((col == "").cast("int")), F.lit(0))).cast("double")


def distinct_keys_estimate(messages: DataFrame) -> DataFrame:
    """Per topic, an estimate of distinct non-NULL message keys."""
    return messages.groupBy("topic").agg(distinct_estimate(as_text("key")).alias("keys_estimate"))


def daily_authors_estimate(messages: DataFrame, schema=RATING_PLAYSTORE) -> DataFrame:
    """Per UTC day of message time, an estimate of distinct non-NULL author names."""
    rows = parse(messages, schema, flag=None).select(
        utc_date("timestamp").alias("day"), F.col("payload.author_name").alias("author"))
    return rows.where(F.col("author").isNotNull()).groupBy("day").agg(
        distinct_estimate(F.col("author")).alias("authors_estimate"))


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Message keys carrying at least ``share`` of all rows (NULL keys count in the total).

    Candidates come from a mergeable sketch of frequent items; only those are then counted,
    exactly, so the full set of distinct keys is never shuffled. The figure is the exact count.
    """
    keyed = messages.select(as_text("key").alias("key"))
    return heavy_hitters(keyed, "key", share).select(
        "key", F.col("count").cast("double").alias("messages_estimate"))


# Queries over a folder of tables ------------------------------------------------------------

def message_validity_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic counts of tombstone, empty, malformed, mistyped and clean messages."""
    return validity_summary(raw_messages(spark, tables_dir))


def payload_type_errors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload field, review messages with a value unfit for its type."""
    return type_errors_by_field(review_messages(spark, tables_dir))


def payload_unknown_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared payload field names on the review topics and how often they occur."""
    return unknown_fields(review_messages(spark, tables_dir))


def key_payload_mismatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages whose key differs from the payload's review_id."""
    return key_mismatches(review_messages(spark, tables_dir))


def duplicate_delivery_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic replayed and re-sent record counts."""
    return delivery_report(raw_messages(spark, tables_dir))


def duplicate_payload_resends_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer re-sends per topic, each with the position it repeats."""
    return resends(raw_messages(spark, tables_dir))


def offset_gap_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition offset range, record count and missing offsets."""
    return offset_gaps(raw_messages(spark, tables_dir))


def late_message_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages published more than a day after their review time."""
    return late_messages(review_messages(spark, tables_dir))


def message_throughput_hourly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct positions per topic and hour."""
    return hourly_throughput(raw_messages(spark, tables_dir))


def payload_size_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload size statistics per topic."""
    return payload_sizes(raw_messages(spark, tables_dir))


def top_keys_by_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest message keys."""
    return top_keys(raw_messages(spark, tables_dir))


def message_header_values_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of header names and their values."""
    return header_inventory(raw_messages(spark, tables_dir))


def approx_distinct_keys_per_topic_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct message keys per topic."""
    return distinct_keys_estimate(raw_messages(spark, tables_dir))


def approx_distinct_authors_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct review authors per day of message time."""
    return daily_authors_estimate(review_messages(spark, tables_dir))


def review_language_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages per day and payload language tag."""
    return language_mix(review_messages(spark, tables_dir))


def approx_heavy_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys carrying at least one percent of all records."""
    return heavy_keys(raw_messages(spark, tables_dir))
