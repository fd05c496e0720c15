"""Intermediate tables in the shared folder, to cut lineage and to read a result more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamfold.session import new_workspace


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Writes the rows where every executor can read them, and reads them back.

    The copy outlives a lost executor, and whatever is built on it does not repeat the work.
    """
    path = f"{new_workspace(rows.sparkSession, 'llm')}/{label}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
