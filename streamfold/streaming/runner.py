"""Running streaming queries with a trigger, a checkpoint and a time limit.

A streaming query keeps running after ``awaitTermination(timeout)`` returns, so every helper
here stops the query in a ``finally`` block: when the helper returns, nothing is left running.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
DEFAULT_LIMIT_SECONDS = 3600


def configure(df: DataFrame, checkpoint: str, *, trigger: dict | None = None,
              output_mode: str = "append", query_name: str | None = None) -> DataStreamWriter:
    """A stream writer with a checkpoint (so a restart resumes) and a trigger."""
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer


def to_files(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
             trigger: dict | None = None, partition_by: tuple[str, ...] = ()) -> DataStreamWriter:
    """Stream into a file sink. The sink's own commit log makes each micro-batch land once."""
    writer = configure(df, checkpoint, trigger=trigger).format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def to_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, *,
               trigger: dict | None = None, output_mode: str = "append") -> DataStreamWriter:
    """Stream into a per-micro-batch handler that receives (batch DataFrame, batch id)."""
    return configure(df, checkpoint, trigger=trigger, output_mode=output_mode).foreachBatch(handler)


def run_for(writer: DataStreamWriter, max_seconds: float = DEFAULT_LIMIT_SECONDS) -> bool:
    """Start the query and let it run until it ends or ``max_seconds`` pass, then stop it.

    Returns True when the query ended on its own (for example an ``availableNow`` trigger that
    drained its input) and False when the limit stopped it. Errors in the query are raised.
    """
    query = writer.start()
    try:
        return bool(query.awaitTermination(max_seconds))
    finally:
        query.stop()


class StreamCutShort(TimeoutError):
    """The time limit stopped a stream before all of its input was processed."""


def run_until_idle(writer: DataStreamWriter,
                   max_seconds: float = DEFAULT_LIMIT_SECONDS) -> StreamingQuery:
    """Start the query, wait until all input available now has been processed and committed,
    then stop it. If the time limit comes first, what is committed stays and
    ``StreamCutShort`` is raised; a restart on the same checkpoint goes on from there."""
    query = writer.start()
    cut = threading.Event()

    def cut_short() -> None:
        cut.set()
        query.stop()

    timer = threading.Timer(max_seconds, cut_short)
    timer.daemon = True
    timer.start()
    try:
        query.processAllAvailable()
    finally:
        timer.cancel()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    if cut.is_set():
        raise StreamCutShort(f"stopped after {max_seconds} seconds with input left")
    return query
