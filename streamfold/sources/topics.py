"""Reading and publishing message topics, in batch and as streams.

With ``log=None`` the calls go to Spark's Kafka connector (``format("kafka")``) using the
connection options from ``connection_options``. With a ``TopicLog`` they read or write a
folder of envelope rows instead (the columns a topic reader delivers), which is how the jobs
run against archived topic dumps and in tests without a broker: subscription becomes a filter
on ``topic`` and offset ranges become filters on ``partition`` and ``offset``, both pushed
down to the file scan.

Reads are decoded: key and value arrive as UTF-8 text. Publishing first applies the
producer-frame check, so a frame that would be rejected fails before anything is sent.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.functions.messages import ENVELOPE_SCHEMA, decode, producer_frame
from streamfold.sources.tables import append, running_stream_id, stream_load_id, table_exists

EARLIEST, LATEST = -2, -1


@dataclass(frozen=True)
class TopicLog:
    """A folder (or file) of envelope rows standing in for a set of topics.

    ``file_glob`` restricts the files read, which also lets a stream follow one file name
    inside a shared folder. Publishing adds a folder of files for each batch; one publisher at a
    time may write to a log, as offsets continue from those it finds.
    """
    path: str
    fmt: str = "parquet"
    file_glob: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def connection_options(bootstrap_servers: str, username: str, password: str,
                       login_module: str = "org.apache.kafka.common.security.plain.PlainLoginModule"
                       ) -> dict[str, str]:
    """Connector options for a SASL_SSL / PLAIN broker with host-name verification."""
    def quoted(text: str) -> str:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    jaas = f"{login_module} required username={quoted(username)} password={quoted(password)};"
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
        "kafka.ssl.endpoint.identification.algorithm": "https",
    }


def _offset_spec(spec: str | Mapping | None, default: int) -> tuple[int, dict]:
    """Normalise 'earliest' / 'latest' / JSON {topic: {partition: offset}} specs."""
    if spec is None:
        return default, {}
    if isinstance(spec, str):
        if spec == "earliest":
            return EARLIEST, {}
        if spec == "latest":
            return LATEST, {}
        spec = json.loads(spec)
    return default, {t: {int(p): int(o) for p, o in parts.items()} for t, parts in spec.items()}


def _offset_filter(starting, ending) -> Column | None:
    """Filter rows of a topic log to [starting, ending) per topic partition."""
    start_all, start_parts = _offset_spec(starting, EARLIEST)
    end_all, end_parts = _offset_spec(ending, LATEST)
    if start_all == LATEST:
        return F.lit(False)
    conds = []
    for topic in set(start_parts) | set(end_parts):
        for part in set(start_parts.get(topic, {})) | set(end_parts.get(topic, {})):
            lo = start_parts.get(topic, {}).get(part, EARLIEST)
            hi = end_parts.get(topic, {}).get(part, LATEST)
            here = (F.col("topic") == topic) & (F.col("partition") == part)
            keep = F.lit(True)
            if lo >= 0:
                keep = keep & (F.col("offset") >= lo)
            if hi >= 0:
                keep = keep & (F.col("offset") < hi)
            conds.append(~here | keep)
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def log_reader(reader, log: TopicLog):
    """A batch or stream reader set up for the log's files."""
    # Files of every published batch are read, without a column for their folder.
    reader = (reader.format(log.fmt).option("recursiveFileLookup", "true").options(**log.options))
    if log.file_glob:
        reader = reader.option("pathGlobFilter", log.file_glob)
    return reader


def read_topics(spark: SparkSession, topics: Iterable[str], *, log: TopicLog | None = None,
                starting_offsets: str | Mapping = "earliest", ending_offsets: str | Mapping = "latest",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Bounded read of ``topics`` between offsets, decoded to text. Caller options win."""
    topics = list(topics)
    if log is None:
        def as_option(spec):
            return spec if isinstance(spec, str) else json.dumps(spec)
        df = (spark.read.format("kafka")
              .option("subscribe", ",".join(topics))
              .option("includeHeaders", "true")
              .option("startingOffsets", as_option(starting_offsets))
              .option("endingOffsets", as_option(ending_offsets))
              .options(**(options or {}))
              .load())
        return decode(df)
    df = log_reader(spark.read.schema(ENVELOPE_SCHEMA), log).options(**(options or {})).load(log.path)
    df = df.where(F.col("topic").isin(topics))
    bounds = _offset_filter(starting_offsets, ending_offsets)
    if bounds is not None:
        df = df.where(bounds)
    return decode(df)


def read_topics_stream(spark: SparkSession, topics: Iterable[str], *, log: TopicLog | None = None,
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Unbounded read of ``topics`` as a streaming DataFrame, decoded to text.

    Caller options (``startingOffsets``, ``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``...)
    are applied last, so they win.
    """
    topics = list(topics)
    if log is None:
        df = (spark.readStream.format("kafka")
              .option("subscribe", ",".join(topics))
              .option("includeHeaders", "true")
              .options(**(options or {}))
              .load())
        return decode(df)
    df = (log_reader(spark.readStream.schema(ENVELOPE_SCHEMA), log)
          .options(**(options or {})).load(log.path))
    return decode(df.where(F.col("topic").isin(topics)))


def _next_offset(spark: SparkSession, log: TopicLog) -> int:
    """The first offset above all that the log holds."""
    if not table_exists(spark, log.path, log.fmt):
        return 0
    stored = log_reader(spark.read.schema(ENVELOPE_SCHEMA), log).load(log.path)
    return stored.agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]


def _store(frame: DataFrame, topic: str | None, partitions: int, log: TopicLog,
           load_id: str | None = None) -> None:
    """Add the rows to a topic log, with offsets that rise but may leave gaps."""
    first = _next_offset(frame.sparkSession, log)
    rows = _as_log_rows(frame, topic, partitions).withColumn(
        "offset", F.monotonically_increasing_id() + F.lit(first))
    append(rows, log.path, log.fmt, load_id=load_id)


def _as_log_rows(frame: DataFrame, topic: str | None, partitions: int) -> DataFrame:
    """Shape producer frames as envelope rows: what a broker would store for them."""
    cols = frame.columns
    key = F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")
    if topic is not None:
        target = F.lit(topic)
    elif "topic" in cols:
        target = F.col("topic")
    else:
        raise ValueError("no topic given and the frame has no topic column")
    by_key = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    part = F.coalesce(F.col("partition"), by_key) if "partition" in cols else by_key
    no_headers = F.lit(None).cast(ENVELOPE_SCHEMA["headers"].dataType)
    headers = F.col("headers") if "headers" in cols else no_headers
    return frame.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        target.alias("topic"),
        part.alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        headers.alias("headers"),
    )


def _route(frame: DataFrame, topic: str | None, default_topic: str | None) -> DataFrame:
    """With no fixed topic, rows go to their own ``topic``; NULL falls back to the default."""
    if topic is None and default_topic is not None:
        routed = F.coalesce(F.col("topic"), F.lit(default_topic)) if "topic" in frame.columns \
            else F.lit(default_topic)
        return frame.withColumn("topic", routed)
    return frame


def publish(df: DataFrame, topic: str | None, *, log: TopicLog | None = None,
            options: Mapping[str, str] | None = None, partitions: int = 1,
            default_topic: str | None = None) -> bool:
    """Write a producer frame to ``topic`` in one batch; True on success, raises otherwise.

    The ``topic`` argument overrides a ``topic`` column. Without it each row goes to the topic
    in its ``topic`` column, or to ``default_topic`` when that is NULL. A non-NULL
    ``partition`` picks the partition, otherwise the key does. NULL values are written as
    tombstones.
    """
    frame = _route(producer_frame(df), topic, default_topic)
    if log is None:
        writer = frame.write.format("kafka")
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.options(**(options or {})).save()
        return True
    _store(frame, topic, partitions, log)
    return True


def publish_stream(df: DataFrame, topic: str | None, checkpoint: str, *,
                   log: TopicLog | None = None, options: Mapping[str, str] | None = None,
                   partitions: int = 1, trigger: Mapping | None = None,
                   default_topic: str | None = None) -> StreamingQuery:
    """Start publishing a streaming producer frame; returns the running query.

    The frame is checked before the stream starts. ``checkpoint`` is the caller's. Topic
    routing is as in ``publish``.
    """
    frame = _route(producer_frame(df), topic, default_topic)
    if log is None:
        writer = frame.writeStream.format("kafka")
        if topic is not None:
            writer = writer.option("topic", topic)
    else:
        def store_batch(batch: DataFrame, batch_id: int) -> None:
            _store(batch, topic, partitions, log, stream_load_id(running_stream_id(batch), batch_id))

        writer = frame.writeStream.foreachBatch(store_batch)
    writer = writer.option("checkpointLocation", checkpoint).options(**(options or {}))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


@dataclass(frozen=True)
class TopicClient:
    """One broker connection profile (SASL_SSL / PLAIN) with batch and streaming reads and
    publishing. Extra keyword options are applied last, so they win over the defaults."""
    bootstrap_servers: str
    username: str
    password: str

    def options(self, extra: Mapping[str, str] | None = None) -> dict[str, str]:
        """Connector options of this profile, with ``extra`` applied last."""
        return {**connection_options(self.bootstrap_servers, self.username, self.password),
                **(extra or {})}

    def read_stream(self, spark: SparkSession, topics: Iterable[str], **options: str) -> DataFrame:
        """Unbounded, decoded read of ``topics``."""
        return read_topics_stream(spark, topics, options=self.options(options))

    def read_batch(self, spark: SparkSession, topics: Iterable[str], *,
                   starting_offsets: str | Mapping = "earliest",
                   ending_offsets: str | Mapping = "latest", **options: str) -> DataFrame:
        """Bounded, decoded read of ``topics`` between offsets."""
        return read_topics(spark, topics, starting_offsets=starting_offsets,
                           ending_offsets=ending_offsets, options=self.options(options))

    def write_stream(self, df: DataFrame, topic: str, checkpoint: str, **options: str) -> StreamingQuery:
        """Start publishing a streaming producer frame to ``topic``; returns the running query."""
        return publish_stream(df, topic, checkpoint, options=self.options(options))

    def write_batch(self, df: DataFrame, topic: str, **options: str) -> bool:
        """Publish a producer frame to ``topic`` in one batch; True on success."""
        return publish(df, topic, options=self.options(options))
