"""Session helpers: building a session, locating shared scratch space, fixed timestamps.

Jobs that write intermediate tables or stream checkpoints need a folder every executor
can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
helpers here read it from the running session and only fall back to a fresh local
folder when it is unset (a laptop or a test run).
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "streamfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    UTC session time, adaptive execution with skew-join splitting, streaming state kept in
    RocksDB (on local disk rather than the executor heap), and no web UI. Anything in
    ``conf`` wins over these defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only when it is unset does this
    register a local folder as the context's checkpoint folder (so ``DataFrame.checkpoint``
    works too) and use that; on a cluster its executors could not share it, so there an unset
    folder is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or context.getConf().get(_CHECKPOINT_CONF, None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="streamfold-"))
    return context.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the scratch root, for one job run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
        second: int = 0) -> datetime:
    """A timezone-aware UTC datetime, for job parameters such as load stamps."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    """The UTC datetime of microseconds since 1970; None for None."""
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def timestamp_literal(at: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone.

    Naive datetimes are taken as UTC.
    """
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    delta = at - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def stamp_column(at: datetime | None) -> Column:
    """Processing time (one value per query run) or a fixed instant when given."""
    return F.current_timestamp() if at is None else timestamp_literal(at)
