"""End-to-end jobs: messages into the history table, history into the current state, and
records out to topics.

``ingest`` is one Structured Streaming query: decode, parse against a schema chosen by name,
flatten, stamp once per micro-batch, append. Each micro-batch is appended under a load id
derived from the stream's id and batch id, so a batch that Spark replays after a failure is
not appended twice.

``refresh_current`` rebuilds the current state: newest history row per key, then either a
first load (when no current-state table exists) or an upsert written to a new path. The
current state is never rewritten in place, so a failed refresh leaves the previous state
readable, and the job never reads and overwrites the same files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.messages import ENVELOPE_SCHEMA, flatten, parse, payload_status, stamp
from streamfold.functions.schemas import resolve_schema, schema_from
from streamfold.operators.merge import merge_into_table, upsert
from streamfold.operators.versions import latest
from streamfold.plans.messages import quarantine_split
from streamfold.session import from_micros, timestamp_literal
from streamfold.sources.tables import (
    DATE_COLUMN, LOAD_COLUMN, append, running_stream_id, scan, stream_load_id, table_exists, write_new,
)
from streamfold.sources.topics import (
    TopicLog, log_reader, publish, read_topics, read_topics_stream,
)
from streamfold.streaming.runner import (
    DEFAULT_LIMIT_SECONDS, DEFAULT_TRIGGER, run_for, run_until_idle, to_batches,
)

log = logging.getLogger(__name__)

STAMP = "current_timestamp"


def ingest(spark: SparkSession, topics: Iterable[str], schema_name, raw_path: str,
           checkpoint: str, *, log_source: TopicLog | None = None, trigger: dict | None = None,
           max_seconds: float = DEFAULT_LIMIT_SECONDS, drain: bool = True,
           at: datetime | None = None, options: dict | None = None, fmt: str = "parquet",
           quarantine_path: str | None = None) -> bool:
    """Stream ``topics`` into the history table at ``raw_path``; returns True on success.

    The schema name is resolved first, so an unknown name fails before anything starts. Every
    message becomes one row (key as text, payload fields, load stamp): tombstones, malformed
    payloads and repeated deliveries included. With ``quarantine_path``, messages whose
    payload is malformed or mistyped go to that table instead, raw text and reason kept, in
    the same micro-batch. With ``drain`` the query stops once everything available has been
    committed, and raises ``StreamCutShort`` if ``max_seconds`` pass before that; otherwise it
    runs until they pass. Either way it is stopped by then. ``at`` fixes the stamp instead of using processing time.
    """
    schema = resolve_schema(schema_name)
    stream = read_topics_stream(spark, topics, log=log_source, options=options)

    def as_rows(messages: DataFrame) -> DataFrame:
        return stamp(flatten(parse(messages, schema, flag=None)), STAMP, at)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        load = stream_load_id(running_stream_id(batch), batch_id)
        if quarantine_path is None:
            append(as_rows(batch), raw_path, fmt, load_id=load)
            return
        # Each table reads the messages anew: cached partitions take many times their stored size.
        kept, quarantined = quarantine_split(batch, schema)
        append(quarantined, quarantine_path, fmt, load_id=load)
        append(as_rows(kept), raw_path, fmt, load_id=load)

    writer = to_batches(stream, append_batch, checkpoint, trigger=trigger or DEFAULT_TRIGGER)
    log.info("ingest of %s into %s started (checkpoint %s)", list(topics), raw_path, checkpoint)
    if drain:
        run_until_idle(writer, max_seconds)
    else:
        run_for(writer, max_seconds)
    log.info("ingest into %s stopped", raw_path)
    return True


def refresh_current(spark: SparkSession, raw_path: str, current_path: str, output_path: str,
                    keys: Sequence[str], order: Sequence[str], *, at: datetime | None = None,
                    null_safe: bool = False, newer_by: str | None = None,
                    raw: DataFrame | None = None, fmt: str = "parquet",
                    validate: Callable[[DataFrame], DataFrame] | None = None,
                    quarantine_path: str | None = None,
                    partition_by: tuple[str, ...] = ()) -> str:
    """Fold the history into the current state and return the path of the new state.

    Reads the whole history (or ``raw`` when given), keeps the newest row per key, and
    - when no table is at ``current_path``, writes those rows there unchanged (first load);
    - for a Delta table, merges them into it in place;
    - otherwise upserts them into it and writes the result to ``output_path``.

    ``validate`` adds a ``reason`` column (NULL for fit rows); rejected rows are appended to
    ``quarantine_path`` with their reason and take no part in the refresh. ``partition_by``
    lays the new state out in folders by those columns.
    """
    history = raw if raw is not None else scan(spark, raw_path, fmt).drop(DATE_COLUMN)
    if validate is not None:
        judged = validate(history)
        if quarantine_path is not None:
            append(judged.where(F.col("reason").isNotNull()), quarantine_path, fmt)
        history = judged.where(F.col("reason").isNull()).drop("reason")
    newest = latest(history, keys, order)
    if not table_exists(spark, current_path, fmt):
        log.info("no current state at %s; first load", current_path)
        write_new(newest, current_path, fmt, partition_by)
        return current_path
    if fmt == "delta":
        # A table format with row-level changes is merged in place; only changed files move.
        log.info("merging the newest rows of %s into %s in place", raw_path, current_path)
        merge_into_table(newest, f"delta.`{current_path}`", keys, null_safe=null_safe,
                         newer_by=newer_by, stamp_col=STAMP, at=at)
        return current_path
    merged = upsert(scan(spark, current_path, fmt), newest, keys, null_safe=null_safe,
                    newer_by=newer_by, stamp_col=STAMP, at=at)
    log.info("upserting the newest rows of %s into %s; new state at %s",
             raw_path, current_path, output_path)
    write_new(merged, output_path, fmt, partition_by)
    return output_path


WATERMARK_SCHEMA = T.StructType([T.StructField("watermark", T.TimestampType()),
                                 T.StructField("recent_loads", T.ArrayType(T.StringType()))])


def read_watermark(spark: SparkSession, path: str) -> datetime | None:
    """The load time up to which earlier incremental refreshes consumed the history."""
    if not table_exists(spark, path):
        return None
    return scan(spark, path).agg(F.max("watermark")).first()[0]


def _last_refresh(spark: SparkSession, path: str) -> tuple[datetime | None, list[str] | None]:
    """The watermark, and the loads near it that were read by then."""
    if not table_exists(spark, path):
        return None, None
    runs = scan(spark, path, schema=WATERMARK_SCHEMA).where("watermark IS NOT NULL")
    # Of runs that reached the same time, the last had read the most loads.
    last = (runs.orderBy(F.desc("watermark"), F.size("recent_loads").desc())
            .select(F.unix_micros("watermark"), "recent_loads").first())
    return (from_micros(last[0]), last[1]) if last else (None, None)


def incremental_refresh(spark: SparkSession, raw_path: str, current_path: str, output_path: str,
                        watermark_path: str, keys: Sequence[str], order: Sequence[str], *,
                        newer_by: str, since: datetime | None = None,
                        at: datetime | None = None, fmt: str = "parquet",
                        late_by: timedelta = timedelta(days=1)) -> str:
    """Refresh from only the history rows loaded after the last recorded watermark.

    The watermark comes from ``watermark_path`` (or ``since`` on the first run); the filter on
    the load stamp reaches the file scan, so older files and row groups are skipped. A load may
    be committed after a refresh but carry an earlier stamp: it is still read if its stamp is at
    most ``late_by`` before the watermark, as the loads already read from that time on are
    recorded too. The upsert is null-safe and guarded by ``newer_by``, so a late or replayed row
    never replaces a newer one. A Delta state is merged in place, any other written to
    ``output_path``; the path of the new state is returned.
    """
    mark, known_loads = _last_refresh(spark, watermark_path)
    mark = mark or since
    log.info("incremental refresh from %s, rows loaded after %s", raw_path, mark)
    history = spark.read.format(fmt).load(raw_path)
    if STAMP not in history.columns:
        raise ValueError(f"the history at {raw_path} has no {STAMP} column")
    has_loads = LOAD_COLUMN in history.columns
    fresh = history
    if mark:
        unread = F.col(STAMP) > timestamp_literal(mark)
        if has_loads and known_loads is not None:
            unread |= (F.col(STAMP) > timestamp_literal(mark - late_by)) & ~F.col(LOAD_COLUMN).isin(known_loads)
        fresh = history.where(unread)
    newest = latest(fresh.drop(LOAD_COLUMN, DATE_COLUMN), keys, order)
    if fmt == "delta":
        merge_into_table(newest, f"delta.`{current_path}`", keys, null_safe=True, newer_by=newer_by,
                         stamp_col=STAMP, at=at)
        output_path = current_path
    else:
        merged = upsert(scan(spark, current_path, fmt), newest, keys, null_safe=True,
                        newer_by=newer_by, stamp_col=STAMP, at=at, few_changes=True)
        write_new(merged, output_path, fmt)
    latest_stamp = fresh.agg(F.unix_micros(F.max(STAMP))).first()[0]
    reached = max(filter(None, (mark, from_micros(latest_stamp))), default=None)
    if reached:
        # At most the loads of ``late_by``, one every few seconds.
        near = history.where(F.col(STAMP) > timestamp_literal(reached - late_by))
        loads = F.collect_set(LOAD_COLUMN) if has_loads else F.lit(None).cast("array<string>")
        append(near.agg(loads.alias("recent_loads"))
               .select(timestamp_literal(reached).alias("watermark"), "recent_loads"), watermark_path)
    return output_path


def messages_to_current_state(spark: SparkSession, *, topics: Iterable[str], schema_name,
                              log_source: TopicLog | None, raw_path: str, checkpoint: str,
                              current_path: str, output_path: str, keys: Sequence[str],
                              order: Sequence[str], ingest_at: datetime | None = None,
                              refresh_at: datetime | None = None, trigger: dict | None = None,
                              max_seconds: float = DEFAULT_LIMIT_SECONDS,
                              options: dict | None = None, fmt: str = "parquet") -> str:
    """Ingest messages into the history table, then refresh the current state.

    The refresh runs only if all available messages were ingested; an ingest that fails or is
    cut short by the time limit raises and leaves the current state untouched. ``options`` go to
    the topic reader (connection settings), ``fmt`` is the format of both tables. Returns the
    path of the new current state.
    """
    ingest(spark, topics, schema_name, raw_path, checkpoint, log_source=log_source,
           trigger=trigger, max_seconds=max_seconds, at=ingest_at, options=options, fmt=fmt)
    return refresh_current(spark, raw_path, current_path, output_path, keys, order, at=refresh_at,
                           fmt=fmt)


def replies_to_current_state(spark: SparkSession, outbox: DataFrame, topic: str, *,
                             log_source: TopicLog | None, raw_path: str, checkpoint: str,
                             current_path: str, partitions: int = 1,
                             options: dict | None = None, fmt: str = "parquet",
                             trigger: dict | None = None,
                             max_seconds: float = DEFAULT_LIMIT_SECONDS) -> str:
    """Publish queued replies, ingest their topic, and keep each review's latest reply.

    The latest reply has the greatest ``replied_at``, then text, agent and key. ``options`` (the
    connection) go to the topic's writer and reader, ``fmt`` is the format of both tables. An
    ingest that fails or leaves records unread raises before the current table is written.
    Returns the path of the current table.
    """
    publish(outbox, topic, log=log_source, options=options, partitions=partitions)
    # A new stream on a live topic would otherwise start after what was just published.
    ingest(spark, [topic], "review_reply", raw_path, checkpoint, log_source=log_source,
           trigger=trigger, max_seconds=max_seconds, fmt=fmt,
           options={"startingOffsets": "earliest", **(options or {})})
    return refresh_current(spark, raw_path, current_path, f"{current_path}-next", ["review_id"],
                           ["replied_at", "reply_text", "agent", "key"], fmt=fmt)


def ingest_registered_topics(spark: SparkSession, topic_schemas: DataFrame, *,
                             log_source: TopicLog | None, raw_root: str, checkpoint_root: str,
                             trigger: dict | None = None,
                             max_seconds: float = DEFAULT_LIMIT_SECONDS,
                             at: datetime | None = None, options: dict | None = None,
                             fmt: str = "parquet") -> DataFrame:
    """Ingest every topic with the payload schema registered for it; report every topic.

    ``topic_schemas`` maps topic to ``schema_name`` and ``schema_ddl``. Topics sharing a schema
    name go to one history table, ``<raw_root>/<schema_name>``. Topics whose DDL is NULL, or
    with no mapping, are not ingested but reported as ``no_schema``. The report has one row
    per topic present in the log: status, message count, and unparsed messages (NULL, empty
    or corrupt payloads) for ingested topics. Without a log, the mapped topics are read from the
    broker that ``options`` connect to. ``fmt`` is the format of the history tables.
    """
    # The mapping is configuration, one row per topic, small enough to hold on the driver.
    mapping = topic_schemas.select("topic", "schema_name", "schema_ddl").collect()
    groups: dict[str, tuple[str, list[str]]] = {}
    for row in mapping:
        if row.schema_ddl is not None:
            groups.setdefault(row.schema_name, (row.schema_ddl, []))[1].append(row.topic)
    schemas = {name: schema_from(ddl) for name, (ddl, _) in groups.items()}
    for name, (_, topics) in sorted(groups.items()):
        ingest(spark, topics, schemas[name], f"{raw_root}/{name}", f"{checkpoint_root}/{name}",
               log_source=log_source, trigger=trigger, max_seconds=max_seconds, at=at,
               options=options, fmt=fmt)

    all_rows = (scan_log(spark, log_source) if log_source
                else read_topics(spark, [row.topic for row in mapping], options=options))
    ingested_topics = [t for _, (_, ts) in groups.items() for t in ts]
    parts = []
    for name, (_, topics) in sorted(groups.items()):
        judged = payload_status(all_rows.where(F.col("topic").isin(*topics)), schemas[name])
        parts.append(judged.groupBy("topic").agg(
            F.lit(name).alias("schema_name"), F.lit("ingested").alias("status"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("status") != "clean").alias("unparsed")))
    names = spark.createDataFrame([(r.topic, r.schema_name) for r in mapping],
                                  "topic string, mapped_schema string")
    skipped = (all_rows.where(~F.col("topic").isin(*ingested_topics)) if ingested_topics else all_rows)
    skipped = (skipped.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
               .join(F.broadcast(names), "topic", "left")
               .select("topic", F.col("mapped_schema").alias("schema_name"),
                       F.lit("no_schema").alias("status"), "messages",
                       F.lit(None).cast("bigint").alias("unparsed")))
    report = skipped
    for part in parts:
        report = report.unionByName(part)
    return report


def refresh_registered_topics(spark: SparkSession, topic_schemas: DataFrame, *, raw_root: str,
                              current_root: str, at: datetime | None = None) -> DataFrame:
    """Fold each registered schema's history table into its own current state.

    For every schema name with a field list, the history at ``<raw_root>/<schema_name>`` (as
    ``ingest_registered_topics`` writes it) is reduced to its newest row per key, keyed and
    ordered by the ``key_columns`` and ``order_columns`` that ``topic_schemas`` lists (the
    remaining columns break ties), and written to ``<current_root>/<schema_name>``: a first
    load, or an upsert into a new version when a state is already there. Returns one row per
    schema: schema name, key and order columns, history rows, current-state rows and where
    the state was written.
    """
    # The mapping is configuration, one row per topic, small enough to hold on the driver.
    mapping = topic_schemas.select("schema_name", "schema_ddl", "key_columns", "order_columns").collect()
    configs = {}
    for row in mapping:
        if row.schema_ddl is not None and row.key_columns:
            configs.setdefault(row.schema_name, (list(row.key_columns), list(row.order_columns or [])))
    report = []
    for name, (keys, order) in sorted(configs.items()):
        raw_path = f"{raw_root}/{name}"
        if not table_exists(spark, raw_path):
            continue
        current = f"{current_root}/{name}"
        written = refresh_current(spark, raw_path, current, f"{current}-next", keys, order, at=at)
        history_rows = scan(spark, raw_path).count()
        report.append((name, keys, order, history_rows, scan(spark, written).count(), written))
    schema = ("schema_name string, key_columns array<string>, order_columns array<string>, "
              "history_rows bigint, current_rows bigint, path string")
    return spark.createDataFrame(report, schema)


def scan_log(spark: SparkSession, log_source: TopicLog) -> DataFrame:
    """Every envelope row of a topic log, all topics, bytes as stored."""
    return log_reader(spark.read.schema(ENVELOPE_SCHEMA), log_source).load(log_source.path)


def quarantine_messages(spark: SparkSession, messages: DataFrame, schema, quarantine_path: str,
                        fmt: str = "parquet") -> DataFrame:
    """Append messages with malformed or mistyped payloads, raw text kept, to a quarantine
    table, and return the rest for ingestion."""
    kept, quarantined = quarantine_split(messages, schema)
    append(quarantined, quarantine_path, fmt)
    return kept
