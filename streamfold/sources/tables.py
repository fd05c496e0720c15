"""Path-addressed tables: scan, append, create-if-absent.

History tables written here are partitioned by a load id: every append, batch or
micro-batch, lands in its own ``load_id=...`` folder. A micro-batch derives its load id
from the stream's own id, kept in its checkpoint, and the batch id; when Spark replays a batch whose folder already
carries the writer's ``_SUCCESS`` commit marker, the append is skipped, so the batch is
written once, not twice. ``scan`` hides the load id. A compacted table is one large load laid out by date, and later
loads into it are laid out the same way.

Any Hadoop-compatible URI works. ``fmt`` selects the file format. Delta tables are appended
to at their root instead, and a micro-batch's load id becomes Delta's idempotent-write
pair (``txnAppId``, ``txnVersion``), so Delta itself skips a replayed batch.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamfold.functions.timestamps import utc_date

LOAD_COLUMN = "load_id"
# The load that a compaction writes, and the column by which it lays rows out in folders.
COMPACTED_LOAD = "compacted"
DATE_COLUMN = "load_date"
# Error conditions that mean "nothing is at this path" (the second is Delta's).
_ABSENT = {"PATH_NOT_FOUND", "DELTA_PATH_DOES_NOT_EXIST"}
_STREAM_LOAD = re.compile(r"^s([0-9a-f]{12})b(\d{12})$")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan(spark: SparkSession, path: str, fmt: str = "parquet",
         schema: T.StructType | None = None) -> DataFrame:
    """All rows and columns of the table at ``path``.

    A missing path raises; it is never mistaken for an empty table. Pass ``schema`` to read
    a table that may still be empty.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.drop(LOAD_COLUMN) if LOAD_COLUMN in df.columns else df


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table is at ``path``, False when nothing is there.

    Any other failure (unreadable files, an empty folder, missing permissions) is raised,
    so a broken table is never treated as absent and overwritten.
    """
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in _ABSENT:
            return False
        raise
    return True


def _new_load_id() -> str:
    return f"a{uuid.uuid4().hex}"


def running_stream_id(batch: DataFrame) -> str:
    """Id of the stream whose micro-batch is being handled.

    It lives in the checkpoint: a restart keeps it, and a new checkpoint, even at the path of an
    old one, starts a new id.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("not called from a stream's batch handler")
    return stream


def stream_load_id(stream: str, batch_id: int) -> str:
    """Load id of one micro-batch: stable across restarts of the same stream."""
    tag = hashlib.sha1(stream.encode("utf-8")).hexdigest()[:12]
    return f"s{tag}b{batch_id:012d}"


def _committed(spark: SparkSession, folder: str) -> bool:
    """Whether a completed write left its commit marker in ``folder``."""
    try:
        spark.read.format("text").load(f"{folder}/_SUCCESS")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def stream_transaction(load_id: str) -> tuple[str, int] | None:
    """The (application id, version) pair of a micro-batch load id, None for other loads."""
    match = _STREAM_LOAD.match(load_id)
    return (f"streamfold-{match.group(1)}", int(match.group(2))) if match else None


def load_folder(path: str, load_id: str) -> str:
    return f"{path.rstrip('/')}/{LOAD_COLUMN}={load_id}"


def with_load_date(df: DataFrame, stamp_col: str) -> DataFrame:
    """The rows with the UTC date of their load stamp, which must be one of their columns."""
    if stamp_col not in df.columns:
        raise ValueError(f"rows of a table laid out by date need a {stamp_col} column")
    return df.withColumn(DATE_COLUMN, utc_date(stamp_col))


def append(df: DataFrame, path: str, fmt: str = "parquet", load_id: str | None = None,
           stamp_col: str = "current_timestamp") -> str:
    """Append ``df`` to the history table at ``path`` without deduplication.

    Rows for a compacted table get the date of ``stamp_col`` and go to folders by it.

    The rows go to a new load folder. A repeated call with the same ``load_id`` whose earlier
    write completed is skipped; only an incomplete earlier attempt of that same load is
    replaced. Returns the load id.
    """
    load = load_id or _new_load_id()
    if fmt == "delta":
        writer = df.write.format("delta").mode("append")
        transaction = stream_transaction(load)
        if transaction is not None:
            writer = writer.option("txnAppId", transaction[0]).option("txnVersion", transaction[1])
        writer.save(path)
        return load
    folder = load_folder(path, load)
    if load_id is not None and _committed(df.sparkSession, folder):
        return load
    by_date = _committed(df.sparkSession, load_folder(path, COMPACTED_LOAD))
    writer = (with_load_date(df, stamp_col).write.partitionBy(DATE_COLUMN) if by_date else df.write)
    writer.format(fmt).mode("overwrite" if load_id is not None else "errorifexists").save(folder)
    return load


def create_if_absent(df: DataFrame, path: str, fmt: str = "parquet",
                     partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as a new table at ``path`` unless a table is already there.

    Returns True when it wrote. An existing table is never overwritten: the write itself runs
    in ``errorifexists`` mode, so a table created between the check and the write still wins.
    """
    if table_exists(df.sparkSession, path, fmt):
        return False
    write_new(df, path, fmt, partition_by)
    return True


def write_new(df: DataFrame, path: str, fmt: str = "parquet",
              partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new table at ``path``; fails if anything is already there.

    ``partition_by`` lays the table out in folders by those columns, so later filters on them
    skip whole folders.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
