"""Bounded samples of labelled rows, for fitting the text classifiers.

Only the fitting uses a sample; scoring always covers every row. A sample takes the rows with
the smallest hashes of their ids, so it is the same on every run and at every partitioning,
and it holds at most ``per_class`` rows of each label.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of ids are compared by this many equally likely values.
HASH_VALUES = 1 << 31
#: Longer texts are not learned from, as a few of them could fill the memory of the fitting process.
LONGEST_TEXT = 200_000


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable split into folds (null ids: 0)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(0))


def sampled_ids(labels: DataFrame, id_col: str, label_col: str, per_class: int) -> pd.DataFrame:
    """Columns ``id`` and ``label``: of each label the ``per_class`` ids with the smallest hashes.

    The labels' estimated sizes give a bound on the hash that a few more ids than needed stay
    below, so only those leave the tasks.
    """
    rows = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
            .where("id IS NOT NULL AND label IS NOT NULL")
            .withColumn("place", F.pmod(F.xxhash64("id"), F.lit(HASH_VALUES))))
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("id").alias("ids")).collect()
    below = F.lit(False)
    for label, ids in sizes:
        share = (1.3 * per_class + 50) / ids
        below |= (F.col("label") == F.lit(label)) & (F.col("place") < int(min(share, 1) * HASH_VALUES))
    found = rows.where(below).distinct().toPandas().sort_values(["label", "place", "id"])
    return found.groupby("label").head(per_class)[["id", "label"]]


def labelled_texts(labels: DataFrame, docs: DataFrame, id_col: str, text_col: str,
                   label_col: str, per_class: int) -> pd.DataFrame:
    """Columns ``text`` and ``label`` of up to ``per_class`` labelled documents of each label.

    Null labels, null texts and texts above ``LONGEST_TEXT`` characters are left out. Rows that
    repeat an id count once; if their texts differ, the first in text order is taken.
    """
    chosen = sampled_ids(labels, id_col, label_col, per_class)
    if chosen.empty:
        return pd.DataFrame({"text": [], "label": []})
    id_type, label_type = (table.schema[name].dataType.simpleString()
                           for table, name in ((labels, id_col), (labels, label_col)))
    wanted = docs.sparkSession.createDataFrame(chosen, f"id {id_type}, label {label_type}")
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .where(F.char_length("text") <= LONGEST_TEXT)
              .join(F.broadcast(wanted), "id")
              .groupBy("id", "label").agg(F.min("text").alias("text")).toPandas())
    return sample.sort_values(["id", "label"])[["text", "label"]].reset_index(drop=True)
