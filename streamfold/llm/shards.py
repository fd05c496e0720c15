"""Rows dealt to weighted shards by rendezvous hashing of their keys.

Every shard draws a number for a key, from a hash of both and stretched by the shard's weight,
and the highest draw wins. A key's draws don't depend on one another, so a new shard takes over
only the keys it wins, a removed shard gives up only its own, and the rest stay where they are.
Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.scratch import stored

#: Hashes are read as numbers between 0 and 1 in steps of one part in this.
STEPS = 1 << 52


def draw(key: Column, shard: int, weight: float) -> Column:
    """A shard's draw for a key, with the shard's number beside it to settle ties."""
    chance = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(STEPS)) + F.lit(0.5)) / F.lit(float(STEPS))
    return F.struct((F.lit(-weight) / F.ln(chance)).alias("draw"), F.lit(shard).alias("shard"))


def winning_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, that a key belongs to; each gets keys in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = [draw(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def record_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """The id as text; a row without id goes by its text instead, so such rows spread as well."""
    return F.coalesce(F.concat(F.lit("id:"), F.col(f"`{id_col}`").cast("string")),
                      F.concat(F.lit("text:"), F.sha2(F.coalesce(f"`{text_col}`", F.lit("")), 256)))


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  text_col: str = "text", next_weight: float | None = None) -> DataFrame:
    """One row for each row of ``docs``: its id, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` counts the text's UTF-8 bytes (null: 0), ``slot`` is the row's place in its shard,
    from 0 without gaps, and ``grown_shard`` the shard it would have if one more of weight
    ``next_weight`` (default: the last shard's) were added. Rows that repeat an id share a shard
    and take a slot each. Other columns are not read; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = record_key(docs, id_col, text_col)
    grown = [*weights, next_weight or weights[-1]]
    rows = (docs.select(F.col(f"`{id_col}`").alias("id"), key.alias("key"),
                        F.octet_length(text).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
            .withColumn("shard", winning_shard(F.col("key"), weights))
            .withColumn("grown_shard", winning_shard(F.col("key"), grown)))
    return (number_rows(rows.drop("key"), "shard", "slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "grown_shard"))


def number_rows(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Numbers the rows of each group from 0 without gaps, however large a group or key is.

    The rows are stored, sorted by group within each file. A row's number is then its place in
    its file's share of the group, after the shares of the files before. No row is shuffled;
    only one count for each file and group is.
    """
    files = stored(rows.sortWithinPartitions(group), "numbered")
    placed = files.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_place"))
    before = Window.partitionBy(group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    shares = (placed.groupBy("_file", group).agg(F.min("_place").alias("_start"),
                                                 F.count(F.lit(1)).alias("_rows"))
              .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_start"))
              .select("_file", group, "_offset"))
    return (placed.join(shares, ["_file", group])
            .withColumn(name, F.col("_place") + F.col("_offset")).drop("_file", "_place", "_offset"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id",
                 text_col: str = "text", folder: str = "shard") -> None:
    """Writes the whole rows under ``path``, one folder for each shard; the folder must be new.

    Spark splits a large shard's rows over several files and joins small ones, by its advisory
    partition size. ``folder`` names the partition column, which ``docs`` must not have.
    """
    if folder in docs.columns:
        raise ValueError(f"the rows already have a column {folder}; choose another folder name")
    sharded = docs.withColumn(folder, winning_shard(record_key(docs, id_col, text_col), weights))
    sharded.hint("rebalance", folder).write.partitionBy(folder).parquet(path)
