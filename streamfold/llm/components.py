"""Connected components of a large set of links, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.scratch import stored


def link_roots(links: DataFrame) -> DataFrame:
    """For every ``node`` of the links ``a``-``b``, the ``root`` that its whole component shares.

    In each round every node moves to the neighbour (or itself) that a fresh random order puts
    first, and links between nodes that moved together vanish. The random order shrinks chains
    as fast as clusters, so the rounds grow with the logarithm of the component size. Rounds are
    stored in the shared folder; nothing is collected.
    """
    rounds: list[DataFrame] = []
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        order = F.xxhash64("to", F.lit(len(rounds)))
        both = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("to")))
        nearest = both.groupBy("node").agg(F.min(F.struct(order.alias("at"), "to")).alias("best"))
        own = F.struct(F.xxhash64("node", F.lit(len(rounds))).alias("at"), F.col("node").alias("to"))
        moves = stored(nearest.select("node", F.least("best", own)["to"].alias("root")), "moves")
        rounds.append(moves)
        ends = links
        for end in ("a", "b"):
            move = moves.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
            ends = ends.join(move, end)
        links = stored(ends.where("a_root <> b_root")
                       .select(F.least("a_root", "b_root").alias("a"),
                               F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (rounds.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return roots
