"""Tables loaded by day, in which any range of days can be loaded again.

A run writes its rows to a folder of its own, by date, and is then entered in a list of runs with
the days it covers. A reader takes each day from the last run entered for it. So a run that fails
leaves its days as they were, a day left without rows is replaced too, and no file is overwritten.
One run at a time may load a table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.sources.tables import (
    DATE_COLUMN, LOAD_COLUMN, append, load_folder, scan, table_exists, write_new,
)

RUN_SCHEMA = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("load", T.StringType()),
                           T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType())])


#: Bounds of a run that covers everything up to, or from, some day on.
EARLIEST, LATEST = date(1000, 1, 1), date(9999, 12, 31)


def _runs_path(path: str) -> str:
    return f"{path.rstrip('/')}-runs"


def entered_runs(spark: SparkSession, path: str) -> list[Row]:
    """The runs that count, the latest first. Runs whose days were all loaded again are left out."""
    if not table_exists(spark, _runs_path(path)):
        return []
    counting: list[Row] = []
    for run in scan(spark, _runs_path(path), schema=RUN_SCHEMA).orderBy(F.desc("run")).collect():
        if not any(later.first_day <= run.first_day and run.last_day <= later.last_day for later in counting):
            counting.append(run)
    return counting


def replace_days(rows: DataFrame, path: str, first_day: date = EARLIEST, last_day: date = LATEST) -> None:
    """Make the rows the table's only ones from ``first_day`` to ``last_day``.

    Rows carry their day in ``load_date``; a row of another day, or of none, fails the run.
    """
    spark = rows.sparkSession
    inside = F.coalesce(F.col(DATE_COLUMN).between(F.lit(first_day), F.lit(last_day)), F.lit(False))
    day = F.when(inside, F.col(DATE_COLUMN)).otherwise(
        F.raise_error(F.lit("a row is not of the days to load")).cast("date"))
    load = f"d{uuid.uuid4().hex}"
    write_new(rows.withColumn(DATE_COLUMN, day).hint("rebalance", DATE_COLUMN), load_folder(path, load),
              partition_by=(DATE_COLUMN,))
    number = max((run.run for run in entered_runs(spark, path)), default=0) + 1
    append(spark.createDataFrame([(number, load, first_day, last_day)], RUN_SCHEMA), _runs_path(path))


def scan_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table, each day as the last run for it left it.

    ``schema`` is that of the rows. Only folders in force are read, as load and date name them.
    """
    in_force = F.lit(None).cast("string")
    for run in reversed(entered_runs(spark, path)):
        covered = F.col(DATE_COLUMN).between(F.lit(run.first_day), F.lit(run.last_day))
        in_force = F.when(covered, F.lit(run.load)).otherwise(in_force)
    stored = T.StructType([f for f in schema.fields if f.name != DATE_COLUMN]
                          + [T.StructField(LOAD_COLUMN, T.StringType()), T.StructField(DATE_COLUMN, T.DateType())])
    rows = spark.read.schema(stored).parquet(path).where(F.col(LOAD_COLUMN) == in_force)
    return rows.select(*schema.fieldNames())
