"""Values that hold a given share of all rows, without shuffling every distinct value.

Spark's ``approx_top_k`` keeps a mergeable sketch of frequent items for each partition. Its
counts err by at most a few rows in ``TRACKED``, far below any share asked for here, so the
items it puts first include every value that holds the share. These few candidates are broadcast
and counted exactly in one more pass with map-side combining.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items a sketch keeps counters for. Its error is about 3.5 / TRACKED of all rows.
TRACKED = 20_000


def frequent_candidates(df: DataFrame, column: str, k: int) -> DataFrame:
    """At most ``k`` values of ``column`` (NULLs ignored), most frequent first, as ``item``, with
    their estimated count as ``weight``."""
    top = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {k}, {TRACKED})").alias("top"))
    return top.select(F.inline("top")).toDF("item", "weight")


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows (NULLs count in the total),
    with their exact count as ``count``. ``share`` must be at least 0.001."""
    if share < 0.001:
        raise ValueError("a share below 0.001 is too close to the sketch's error")
    # At most 1/share values qualify; twice as many leave room for the sketch's error.
    candidates = frequent_candidates(df, column, math.ceil(2 / share)).select(
        F.col("item").alias(column))
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (df.select(column).join(F.broadcast(candidates), column, "left_semi")
              .groupBy(column).agg(F.count(F.lit(1)).alias("count")))
    return counts.where(F.col("count") >= total * F.lit(share))
