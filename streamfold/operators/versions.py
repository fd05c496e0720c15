"""Ordering the versions of a key: newest row per key, version numbers, previous values.

``latest`` keeps the first row of each key under a total order. Spark plans ``row_number() =
1`` with a partial group limit before the shuffle, so even a key holding a third of all rows
sends at most one row per input partition across the network.

``number_versions`` numbers every row and can carry the previous row's values. A plain window
would put every row of a hot key into one task, so keys holding more than one partition's
fair share are split into order-contiguous ranges with a range exchange, numbered range by
range in parallel, and stitched together with per-range offsets. That offsets table has at
most one row per range plus one per hot key, so broadcasting it is safe at any scale. The hot
rows are stored with their range number before both branches read them, as a range exchange
that ran twice could draw different boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.session import new_workspace


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Descending, NULLs last: the order in which a newer version comes first."""
    return [F.col(c).desc_nulls_last() for c in columns]


def oldest_first(columns: Sequence[str]) -> list[Column]:
    """The exact reverse of ``newest_first``."""
    return [F.col(c).asc_nulls_first() for c in columns]


def _check_keys(df: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise ValueError("at least one key column is required")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not found: {missing}")


def _total_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 descending: bool) -> list[Column]:
    """The listed order columns, then every other column, so no two distinct rows tie."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    cols = list(order) + rest
    return newest_first(cols) if descending else oldest_first(cols)


def _fresh(df: DataFrame, base: str) -> str:
    name, n = base, 0
    while name in df.columns:
        n += 1
        name = f"{base}{n}"
    return name


def rank_column(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                name: str = "version_rank", descending: bool = True) -> DataFrame:
    """Number the rows of each key 1, 2, ... in version order with a single window.

    Suitable when no key is large; ``number_versions`` is the skew-safe form.
    """
    _check_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*_total_order(df, keys, order, descending))
    return df.withColumn(name, F.row_number().over(window))


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The newest row of every key: order columns descending, NULLs last.

    Columns not listed in ``order`` break any remaining ties, so the result does not depend
    on input order. NULL keys form one group. Columns and their order are unchanged.
    """
    _check_keys(df, keys)
    rn = _fresh(df, "_version_rank")
    window = Window.partitionBy(*keys).orderBy(*_total_order(df, keys, order, True))
    return df.withColumn(rn, F.row_number().over(window)).where(F.col(rn) == 1).drop(rn)


def hot_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows. There are fewer than ``1 / share`` of them."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_rows") > total * F.lit(share)).select(*keys)


def number_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                    name: str = "version_rank", descending: bool = True,
                    previous: Sequence[str] = (), previous_prefix: str = "previous_",
                    greatest: Sequence[str] = (), greatest_prefix: str = "greatest_",
                    ranges: int | None = None) -> DataFrame:
    """Number the rows of every key in version order, skew-safely.

    Adds ``name`` (1 for the first row of its key in the chosen direction, no gaps or shared
    numbers) and, for each column in ``previous``, ``previous_prefix + column`` holding that
    column's value on the row before (NULL on a key's first row). Each column in ``greatest``
    gets ``greatest_prefix + column``, its greatest value so far. NULL keys form one group.
    Rows identical in every column take consecutive numbers in either order. A key is split
    when it holds more than 1/``ranges`` of the rows.
    """
    _check_keys(df, keys)
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _total_order(df, keys, order, descending)
    cols = df.columns

    flag = _fresh(df, "_hot")
    # Fewer than n keys can each hold more than 1/n of the rows, so this side is bounded.
    hot = hot_keys(df, keys, 1.0 / n).select(
        *[F.col(k).alias(f"_hot_key_{j}") for j, k in enumerate(keys)], F.lit(True).alias(flag))
    cond = [F.col(k).eqNullSafe(F.col(f"_hot_key_{j}")) for j, k in enumerate(keys)]
    marked = df.join(F.broadcast(hot), cond, "left").select(*cols, flag)

    def with_window_outputs(frame: DataFrame, window) -> DataFrame:
        out = frame.withColumn(name, F.row_number().over(window))
        for c in previous:
            out = out.withColumn(previous_prefix + c, F.lag(c).over(window))
        for c in greatest:
            so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            out = out.withColumn(greatest_prefix + c, F.max(c).over(so_far))
        return out

    cold = marked.where(F.col(flag).isNull()).drop(flag)
    cold = with_window_outputs(cold, Window.partitionBy(*keys).orderBy(*sort))

    bucket = _fresh(df, "_range")
    hot_rows = (marked.where(F.col(flag).isNotNull()).drop(flag)
                .repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *sort)
                .withColumn(bucket, F.spark_partition_id()))
    path = f"{new_workspace(spark, 'versions')}/ranges"
    hot_rows.write.parquet(path)
    hot_rows = spark.read.schema(hot_rows.schema).parquet(path)
    local = with_window_outputs(hot_rows, Window.partitionBy(*keys, bucket).orderBy(*sort))

    # One row per (hot key, range): its size and last values, then offsets from earlier ranges.
    seg_aggs = [F.count(F.lit(1)).alias("_seg_rows")]
    seg_aggs += [F.max_by(F.col(c), F.col(name)).alias(f"_seg_last_{i}") for i, c in enumerate(previous)]
    seg_aggs += [F.max(c).alias(f"_seg_greatest_{i}") for i, c in enumerate(greatest)]
    segments = local.groupBy(*keys, bucket).agg(*seg_aggs)
    across = Window.partitionBy(*keys).orderBy(bucket)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn(
        "_seg_offset",
        F.coalesce(F.sum("_seg_rows").over(earlier), F.lit(0)))
    for i, _ in enumerate(previous):
        segments = segments.withColumn(f"_seg_prev_{i}", F.lag(f"_seg_last_{i}").over(across))
    for i, _ in enumerate(greatest):
        segments = segments.withColumn(f"_seg_before_{i}", F.max(f"_seg_greatest_{i}").over(earlier))
    segments = segments.select(*[F.col(k).alias(f"_seg_key_{j}") for j, k in enumerate(keys)],
                               F.col(bucket).alias("_seg_range"), "_seg_offset",
                               *[f"_seg_prev_{i}" for i, _ in enumerate(previous)],
                               *[f"_seg_before_{i}" for i, _ in enumerate(greatest)])
    join_cond = [local[k].eqNullSafe(segments[f"_seg_key_{j}"]) for j, k in enumerate(keys)]
    join_cond.append(local[bucket] == segments["_seg_range"])
    stitched = local.join(F.broadcast(segments), join_cond, "inner")
    outputs = [F.col(c) for c in cols]
    outputs.append((F.col(name) + F.col("_seg_offset")).cast("int").alias(name))
    for i, c in enumerate(previous):
        outputs.append(F.when(F.col(name) == 1, F.col(f"_seg_prev_{i}"))
                       .otherwise(F.col(previous_prefix + c)).alias(previous_prefix + c))
    for i, c in enumerate(greatest):
        outputs.append(F.greatest(greatest_prefix + c, f"_seg_before_{i}").alias(greatest_prefix + c))
    hot_out = stitched.select(*outputs)
    return cold.unionByName(hot_out)
