"""Exact top-k search by inner product, term at a time over whole blocks of vectors.

A query is a sparse row of weighted terms (its non-zero components). Going through the terms one
by one, each adds its weight times the term's postings into dense arrays of scores, one score for
every query and candidate of a block; the best of each block are selected by partition and the
blocks' winners are merged. Weights are integers, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 5000
BLOCK_TYPE = "ids binary, weights binary"
#: Scores that may pass this bound are added up with integers of any size.
SAFE = float(1 << 62)
#: Stands for every score from here on, and its negative for those as far below zero.
BEYOND = (1 << 63) - 1


def integer_weights(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector holds null, NaN or infinity.

    A result beyond 64 bits is an error.
    """
    def weight(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return (F.when(F.abs(scaled) < float(1 << 63), F.floor(scaled))
                .otherwise(F.raise_error(F.lit("a scaled vector component exceeds 64 bits"))))

    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                        | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~unusable, F.transform(vector, weight))


def _pack(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows of (id, weights) into blocks of ids and a padded matrix, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                lists = part["weights"]
                lengths = lists.value_lengths().to_numpy()
                matrix = np.zeros((len(part), int(lengths.max(initial=0))), dtype="<i8")
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"].to_numpy().astype("<i8").tobytes()]),
                     pa.array([matrix.tobytes()])], ["ids", "weights"])

    return run


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of every query (row) and candidate (column), one term after the other.

    A vector without a component for a term counts as zero there. Blocks whose scores might not
    fit 64 bits are scored with Python's integers, which is slow but exact; scores that do not fit
    become ``BEYOND`` or its negative.
    """
    terms = min(queries.shape[1], candidates.shape[1])
    peaks = [np.abs(block[:, :terms]).max(axis=0, initial=0).astype(float) for block in (queries, candidates)]
    if peaks[0] @ peaks[1] >= SAFE:
        queries, candidates = queries.astype(object), candidates.astype(object)
    scores = np.zeros((len(queries), len(candidates)), dtype=queries.dtype)
    for term in range(terms):
        asking = np.flatnonzero(queries[:, term])
        postings = candidates[:, term]
        if len(asking) < len(queries):
            scores[asking] += queries[asking, term, None] * postings
        else:
            scores += queries[:, term, None] * postings
    return scores if scores.dtype == np.int64 else np.clip(scores, -BEYOND, BEYOND).astype(np.int64)


def best_of_block(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates with a different id; equal scores go to smaller ids."""
    taken = []
    for row, (query, own) in enumerate(zip(query_ids, scores, strict=True)):
        allowed = np.flatnonzero(ids != query)
        if len(allowed) > k:
            values = own[allowed]
            least = np.partition(values, len(values) - k)[len(values) - k]
            allowed = allowed[values >= least]
            allowed = allowed[np.lexsort((ids[allowed], -own[allowed]))[:k]]
        taken.append((np.full(len(allowed), query), ids[allowed], own[allowed]))
    return tuple(np.concatenate(column) for column in zip(*taken, strict=True))


def merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best among the winners of several blocks."""
    query, ids, scores = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    begins = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
    rank = np.arange(len(query)) - np.repeat(begins, np.diff(begins, append=len(query)))
    best = order[rank < k]
    return query[rank < k], ids[best], scores[best]


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores one pair of blocks per row; winners of rows in a row with the same queries are merged."""

    def matrix(ids: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.frombuffer(ids, "<i8")
        return numbers, np.frombuffer(weights, "<i8").reshape(len(numbers), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, None
        for batch in batches:
            for row in range(len(batch)):
                block = batch["query_ids"][row].as_py()
                asked, queries = matrix(block, batch["query_weights"][row].as_py())
                ids, candidates = matrix(*(batch[c][row].as_py() for c in ("ids", "weights")))
                found = best_of_block(asked, ids, accumulate(queries, candidates), k)
                if current == block:
                    best = merged([best, found], k)
                    continue
                if current is not None:
                    yield winners(best)
                current, best = block, found
        if current is not None:
            yield winners(best)

    def winners(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "id", "score"])

    return run


def exact_top_k(queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id",
                vector_col: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for every query.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``. Components are floored after
    multiplying by ``scale``; one that then exceeds 64 bits is an error, and so is such a score
    among the best. A query never finds its own id. Ties go to the smaller id. Rows with a null id,
    or a vector that is null or holds null or non-finite numbers, take no part; repeated candidate
    rows count as often as they appear, repeated queries once. Only query blocks are copied, one
    copy for each of the candidates' partitions.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).cast("long").alias("id"),
                            integer_weights(F.col(vector_col), scale).alias("weights"))
                .where("id IS NOT NULL AND weights IS NOT NULL"))

    spread = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = F.pmod(F.xxhash64("ids"), F.lit(spread)).cast("int")
    candidates = usable(vectors).mapInArrow(_pack(CANDIDATE_BLOCK), BLOCK_TYPE)
    asked = (usable(queries).dropDuplicates(["id"]).mapInArrow(_pack(QUERY_BLOCK), BLOCK_TYPE)
             .select(F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights"),
                     F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("place")))
    # With the queries first, a task meets all its candidates for one block of queries in a row.
    # Spark's estimate leaves out the copies, so it might take them for small and broadcast them.
    found = (asked.join(candidates.withColumn("place", place).hint("merge"), "place").drop("place")
             .mapInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", F.when(F.abs("score") < BEYOND, F.col("score")).otherwise(
                F.raise_error(F.lit("one of the best scores exceeds 64 bits"))).alias("score")))
