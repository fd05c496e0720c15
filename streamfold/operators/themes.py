"""Themes of many short texts: distributions over words, of which every text is a mixture.

The themes are those that make the texts' words likeliest, found by expectation maximisation. In
each round, every text's mixture is fitted to the themes so far, which shares its words out among
them, and a theme's words then add up to the next themes. Words and texts stay in tables
throughout; only the themes' ten or so totals pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.session import new_workspace

PART = "struct<word: string, amount: array<double>>"
#: Share of its weight that every theme spreads over all words by how often they occur.
BACKGROUND = 0.001


def mixtures(steps: int):
    """A column function from a text's words (``word``, ``count``, ``weights`` in each theme) to its
    ``shares`` of the themes and the ``parts`` of each word that fall to them."""
    @F.arrow_udf(f"struct<shares: array<double>, parts: array<{PART}>>")
    def fit(texts: pa.Array) -> pa.Array:
        words = texts.flatten()
        count = words.field("count").to_numpy(zero_copy_only=False).astype(float)
        weights = words.field("weights").flatten().to_numpy(zero_copy_only=False).reshape(len(count), -1)
        sizes = texts.value_lengths().to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes) - sizes
        shares = np.full((len(texts), weights.shape[1]), 1 / max(1, weights.shape[1]))
        for _ in range(steps):
            amounts = np.repeat(shares, sizes, axis=0) * weights
            amounts *= (count / amounts.sum(axis=1))[:, None]
            shares = np.add.reduceat(amounts, first, axis=0)
            shares /= shares.sum(axis=1, keepdims=True)
        amounts = np.repeat(shares, sizes, axis=0) * weights
        amounts *= (count / amounts.sum(axis=1))[:, None]

        def rows(table: np.ndarray) -> pa.Array:
            offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
            return pa.ListArray.from_arrays(offsets, table.ravel())

        parts = pa.StructArray.from_arrays([words.field("word"), rows(amounts)], ["word", "amount"])
        starts = np.append(first, len(count)).astype(np.int32)
        return pa.StructArray.from_arrays([rows(shares), pa.ListArray.from_arrays(starts, parts)], ["shares", "parts"])

    return fit


def learn_themes(words: DataFrame, themes: int = 10, rounds: int = 10, steps: int = 6) -> tuple[DataFrame, DataFrame]:
    """Themes of the texts in ``words``, one row for each ``text`` and distinct ``word`` with its ``count``.

    Returns the themes (``word`` and its ``weights``, all above 0, adding up to 1 over the words for
    each theme) and each text's ``shares`` of them. The first themes come from hashes of the words,
    so equal input gives equal themes. Every round's tables are stored.
    """
    spark = words.sparkSession
    ws = new_workspace(spark, "themes")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{ws}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{ws}/{name}")

    words = stored(words.select("text", "word", F.col("count").cast("double").alias("count")), "words")
    totals = words.groupBy("word").agg(F.sum("count").alias("count"))
    everything = words.agg(F.sum("count")).first()[0] or 1.0

    def scaled(amounts: DataFrame) -> DataFrame:
        """Amounts of each word in each theme as weights, with a little of the words' overall shares."""
        sums = amounts.agg(*[F.sum(F.col("amount")[k]) for k in range(themes)]).first()
        overall = F.col("count") / F.lit(everything)

        def weight(k: int) -> Column:
            own = F.col("amount")[k] / F.lit(sums[k]) if sums[k] else overall
            return (1 - BACKGROUND) * own + BACKGROUND * overall

        weights = F.array(*[weight(k) for k in range(themes)]).alias("weights")
        return amounts.join(totals, "word").select("word", weights)

    chance = [F.pmod(F.xxhash64("word", F.lit(k)), F.lit(1 << 20)) / F.lit(float(1 << 20)) for k in range(themes)]
    weights = stored(scaled(totals.select("word", F.array(*[F.col("count") * F.pow(F.lit(10.0), c) for c in chance])
                                          .alias("amount"))), "themes-0")
    fit = mixtures(steps)
    fitted = None
    for step in range(1, rounds + 1):
        texts = (words.join(weights, "word").groupBy("text")
                 .agg(F.collect_list(F.struct("word", "count", "weights")).alias("words")))
        fitted = stored(texts.select("text", fit(F.col("words")).alias("fit")).select("text", "fit.*"), f"texts-{step}")
        amounts = (fitted.select(F.explode("parts").alias("part")).groupBy("part.word")
                   .agg(F.array(*[F.sum(F.col("part.amount")[k]) for k in range(themes)]).alias("amount")))
        weights = stored(scaled(stored(amounts, f"amounts-{step}")), f"themes-{step}")
    return weights, fitted.select("text", "shares")
