"""Exact duplicates by combining equal texts in three steps, safe for very large groups.

Each task first combines the equal texts it holds, then the survivors meet in salted parts of
their digest's group, and last the parts' winners meet. No task ever sees more of a group than
one row for each task or part before it. Every step groups by the whole text beside its digest,
so texts that differ are never taken for copies. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def row_key(id_column: Column, text_hash: Column) -> Column:
    """One string that tells a row apart by its id, null or not, and a hash of its text."""
    return F.concat_ws(":", text_hash, F.coalesce(id_column.cast("string"), F.lit("null"))).alias("key")


def with_row_key(docs: DataFrame, id_col: str, text_hash: Column) -> DataFrame:
    """Each whole row as one column ``row``, safe from name clashes, beside its ``key``."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return docs.select(row.alias("row"), row_key(F.col(id_col), text_hash))


def keep_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``, one for each key; texts are shuffled once."""
    return rows.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      parts: int = 16,
                      digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row for each distinct text: ``digest``, ``text``, ``keep_id``, ``group_size``.

    ``keep_id`` is the smallest id of the group (null if all are), ``group_size`` its rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    salted = (rows.withColumn("digest", digest(F.col("text")))
              .withColumn("part", F.spark_partition_id() % parts)
              .groupBy("digest", "part", "text")
              .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows")))
    return salted.groupBy("digest", "text").agg(F.min("id").alias("keep_id"),
                                                F.sum("rows").alias("group_size"))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      parts: int = 16,
                      digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row for each row of ``docs``: its id, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Rows find their group by the digest and a second, independent hash, so the texts need not
    travel again; a large group's rows are spread by Spark's skew-join splitting. A row is kept
    if its id is its group's smallest; rows that repeat an id and its text share one answer, and
    a group whose ids are all null keeps them. An empty table gives an empty result, and columns
    other than the id and text are not read.
    """
    groups = (equal_text_groups(docs, id_col, text_col, parts, digest)
              .select("digest", F.xxhash64("text").alias("check"), "keep_id", "group_size"))
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"),
                       F.xxhash64(text).alias("check"))
    return (rows.join(groups, ["digest", "check"])
            .select(F.col("id").alias(id_col), "digest", "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of each distinct text, all columns as they were.

    Of rows that repeat both id and text, one stays.
    """
    rows = with_row_key(docs, id_col, sha256_hex(normalised(F.col(text_col))))
    winners = equal_text_groups(docs, id_col, text_col)
    return keep_rows(rows, winners.select(row_key(F.col("keep_id"), F.col("digest"))))
