"""Streaming jobs over message topics.

Stateless jobs (mirroring, decoding) write to a file sink, whose commit log makes each
micro-batch land exactly once. Stateful jobs keep their state in Spark's state store, keyed
and checkpointed, and emit changed rows every micro-batch (update mode) into a changelog
table: each batch writes its own load folder, and a replayed batch whose load committed is skipped.
Every so many batches the changelog is folded into a state table beside it, so that reading the
current result takes the newest state and the changes since, not every change ever made.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.messages import parse
from streamfold.functions.schemas import RATING_PLAYSTORE, resolve_schema
from streamfold.operators.versions import latest
from streamfold.sources.tables import (
    LOAD_COLUMN, append, running_stream_id, stream_load_id, table_exists,
)
from streamfold.sources.topics import TopicLog, read_topics_stream
from streamfold.streaming.runner import (
    DEFAULT_LIMIT_SECONDS, run_for, run_until_idle, to_batches, to_files,
)

POSITION = ("topic", "partition", "offset")
AVAILABLE_NOW = {"availableNow": True}
# When a changelog row was emitted; load ids order only the batches of one stream.
CHANGED_AT = "_changed_at"


def _run(writer, drain: bool, max_seconds: float) -> None:
    if drain:
        run_until_idle(writer, max_seconds)
    else:
        run_for(writer, max_seconds)


def mirror(spark: SparkSession, topics: Iterable[str], sink: str, checkpoint: str, *,
           log_source: TopicLog | None = None, trigger: dict | None = None,
           drain: bool = True, max_seconds: float = DEFAULT_LIMIT_SECONDS,
           options: dict | None = None) -> None:
    """Copy decoded records of ``topics`` into a file sink, micro-batch by micro-batch.

    Restarting on the same checkpoint resumes after the last committed batch.
    """
    stream = read_topics_stream(spark, topics, log=log_source, options=options)
    _run(to_files(stream, sink, checkpoint, trigger=trigger), drain, max_seconds)


def deduplicate(spark: SparkSession, topics: Iterable[str], sink: str, checkpoint: str, *,
                log_source: TopicLog | None = None, trigger: dict | None = None,
                max_seconds: float = DEFAULT_LIMIT_SECONDS, within: str | None = None,
                options: dict | None = None) -> None:
    """Copy decoded records into a file sink, dropping any record whose topic position was
    already seen in this or an earlier micro-batch.

    Seen positions live in the state store, so the check holds across restarts. By default
    the check is exact and the state grows with the number of distinct positions (a RocksDB
    state store keeps it on local disk). With ``within`` (for example ``"2 hours"``), a
    repeat is only recognised within that much message time of the first copy, and state
    older than the watermark is dropped, which bounds it.
    """
    stream = read_topics_stream(spark, topics, log=log_source, options=options)
    if within:
        unique = stream.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(list(POSITION))
    else:
        unique = stream.dropDuplicates(list(POSITION))
    run_until_idle(to_files(unique, sink, checkpoint, trigger=trigger), max_seconds)


def write_changes(batch: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Append one micro-batch of changed result rows, with its time, under its own load id."""
    append(batch.withColumn(CHANGED_AT, F.current_timestamp()), path,
           load_id=stream_load_id(stream, batch_id))


def _last_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    changes = spark.read.parquet(path)
    if table_exists(spark, _states(path)):
        states = spark.read.parquet(_states(path))
        newest = states.agg(F.max(LOAD_COLUMN)).first()[0]
        since = F.timestamp_micros(F.lit(int(newest[1:])))
        changes = (changes.where(F.col(CHANGED_AT) > since)
                   .unionByName(states.where(F.col(LOAD_COLUMN) == newest)))
    return latest(changes, keys, [CHANGED_AT, LOAD_COLUMN])


def _states(path: str) -> str:
    return f"{path.rstrip('/')}-states"


def read_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last emitted row per key of a changelog table, whichever stream emitted it."""
    return _last_changes(spark, path, keys).drop(CHANGED_AT, LOAD_COLUMN)


def fold_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Store the current result of a changelog table as its newest state, named by the time of
    the last change in it."""
    state = _last_changes(spark, path, keys).drop(LOAD_COLUMN)
    last = state.agg(F.unix_micros(F.max(CHANGED_AT))).first()[0]
    if last is not None:
        append(state, _states(path), load_id=f"t{last:020d}")


def keep_result(stream: DataFrame, keys: Sequence[str], path: str, checkpoint: str, *,
                trigger: dict | None = None, max_seconds: float = DEFAULT_LIMIT_SECONDS,
                fold_every: int = 100) -> DataFrame:
    """Run a streaming aggregation until its input is used up and return its result, one row per key.

    Changed rows go to the changelog at ``path``, which is folded every ``fold_every`` batches. A
    restart on the same checkpoint and path goes on from there.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, path, running_stream_id(batch), batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_changes(batch.sparkSession, path, keys)

    run_until_idle(to_batches(stream, handle, checkpoint, trigger=trigger or AVAILABLE_NOW,
                              output_mode="update"), max_seconds)
    return read_changes(stream.sparkSession, path, keys)


def current_state(spark: SparkSession, topics: Iterable[str], path: str, checkpoint: str, *,
                  log_source: TopicLog | None = None, schema=RATING_PLAYSTORE,
                  key: str = "review_id", version: str = "review_timestamp",
                  trigger: dict | None = None, options: dict | None = None,
                  max_seconds: float = DEFAULT_LIMIT_SECONDS) -> DataFrame:
    """Maintain the latest payload per key from a message stream; returns the state.

    The winner per key has the greatest ``version`` (compared as stored, NULL lowest), then
    the greatest message timestamp, topic, partition and offset. A streaming aggregation keeps
    one row per key in the state store, so the result does not depend on how the input is
    split into micro-batches, and a hot key is combined within each partition before the
    shuffle.
    """
    struct = resolve_schema(schema)
    others = [f.name for f in struct.fields if f.name not in (key, version)]
    stream = read_topics_stream(spark, topics, log=log_source, options=options)
    rows = parse(stream, struct, flag=None).where(F.col(f"payload.{key}").isNotNull())
    best = F.max(F.struct(
        F.col(f"payload.{version}").alias(version), F.col("timestamp").alias("_ts"),
        *[F.col(c) for c in POSITION], *[F.col(f"payload.{c}").alias(c) for c in others]))
    folded = rows.groupBy(F.col(f"payload.{key}").alias(key)).agg(best.alias("_best"))
    flat = folded.select(key, *[F.col(f"_best.{c}").alias(c) for c in others],
                         F.col(f"_best.{version}").alias(version),
                         *[F.col(f"_best.{c}").alias(c) for c in POSITION])
    state = keep_result(flat, [key], path, checkpoint, trigger=trigger, max_seconds=max_seconds)
    field_order = [f.name for f in struct.fields]
    return state.select(*field_order, *POSITION)


def hourly_topic_counts(spark: SparkSession, topics: Iterable[str], path: str, checkpoint: str, *,
                        log_source: TopicLog | None = None, schema=RATING_PLAYSTORE,
                        trigger: dict | None = None, options: dict | None = None,
                        max_seconds: float = DEFAULT_LIMIT_SECONDS,
                        allowed_lateness: str | None = None) -> DataFrame:
    """Messages and average valid rating per topic in hourly event-time windows.

    Windows are aligned to the UTC hour of the message timestamp. By default no watermark is
    set, so a row counts however late it arrives and the state keeps one row per (topic,
    hour). With ``allowed_lateness`` (for example ``"2 days"``) rows later than that behind
    the newest message time are dropped and older windows leave the state, which bounds it.
    """
    stream = read_topics_stream(spark, topics, log=log_source, options=options)
    if allowed_lateness:
        stream = stream.withWatermark("timestamp", allowed_lateness)
    rows = parse(stream, schema, flag=None)
    rating = F.col("payload.review_rating")
    counts = rows.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(F.when(rating.between(1, 5), rating)).alias("avg_rating"))
    flat = counts.select("topic", F.col("w.start").alias("window_start"), "messages", "avg_rating")
    return keep_result(flat, ["topic", "window_start"], path, checkpoint, trigger=trigger,
                       max_seconds=max_seconds)
