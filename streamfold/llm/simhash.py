"""Near duplicates by SimHash: every pair of fingerprints within a few bits is found.

Fingerprints are compared in tiles, a whole tile against another at once with exclusive-or and
bit counts. Two fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` parts
of their bits, so the rows are first dealt out by each part in turn and only tiles that share a
value of it meet; inside, rows are ordered by population count, and tile pairs whose counts
differ by more than the radius are skipped. Neither step can lose a pair. A value that very many
fingerprints share is cut into blocks, and each two of them meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.components import link_roots
from streamfold.llm.exact_dedup import keep_rows, row_key, with_row_key
from streamfold.llm.scratch import stored
from streamfold.llm.texts import column_of

SEED = 42
TILE = 256
#: More fingerprints than this that share a value are cut into blocks of about this size.
MOST_TOGETHER = 20_000
PAIR_BASE = 100_000
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer
    words is one shingle; without a word the fingerprint is 0.
    """
    words = text.encode("utf-8", "replace").translate(LOWER_ASCII).split()
    if not words:
        return 0
    runs = [words[k:] for k in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*runs, strict=False))
    digests = b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
    ones = np.ones(len(bits), dtype=np.float32) @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(ones * 2 > len(bits)).tobytes(), "big")


def fingerprint_column(shingle_words: int) -> Callable[[Column], Column]:
    """A column function from whole texts to fingerprints, as signed 64-bit numbers."""

    def score(texts: list[str]) -> pa.Array:
        prints = [fingerprint(text, shingle_words) for text in texts]
        return pa.array(np.array(prints, dtype=np.uint64).view(np.int64), pa.int64())

    return column_of(score, "long")


def part_of(bits: Column, part: int, parts: int) -> Column:
    """One of ``parts`` nearly equal slices of the 64 bits."""
    low, high = 64 * part // parts, 64 * (part + 1) // parts
    return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links that join all fingerprints of two tiles which are connected by close pairs.

    Close pairs are replaced by one link from each row to its group's first row, so a tile pair
    full of near copies gives as many links as rows, not as pairs.
    """
    both = np.concatenate([left, right]) if right is not left else left
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    if right is left:
        np.fill_diagonal(near, False)
    rows, columns = np.nonzero(near)
    if not len(rows):
        return np.zeros((0, 2), dtype=np.uint64)
    columns = columns if right is left else columns + len(left)
    group = np.arange(len(both))
    while True:
        lowest = group.copy()
        np.minimum.at(lowest, rows, group[columns])
        np.minimum.at(lowest, columns, group[rows])
        lowest = lowest[lowest]
        if (lowest == group).all():
            break
        group = lowest
    moved = np.flatnonzero(both[group] != both)
    return np.stack([both[group[moved]], both[moved]], axis=1)


def dealt_parts(prints: DataFrame, radius: int, most: int = MOST_TOGETHER) -> DataFrame:
    """Every fingerprint once for each part of its bits, as ``part``, ``value``, ``block`` and ``bits``.

    Fingerprints that meet have all three equal. A value that more than ``most`` fingerprints share
    is cut into blocks, and each two blocks meet in a task of their own; a row then goes to one task
    for each block.
    """
    bits = F.col("bits")
    parts = F.array(*[F.struct(F.lit(part).alias("part"), part_of(bits, part, radius + 1).alias("value"))
                      for part in range(radius + 1)])
    rows = prints.select("bits", F.explode(parts).alias("at")).select("bits", "at.*")
    large = (rows.groupBy("part", "value").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > most)
             .select("part", "value", F.ceil(F.col("rows") / most).cast("long").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.greatest(own, other) * PAIR_BASE + F.least(own, other))
    return (rows.join(large, ["part", "value"], "left")
            .select("part", "value", "bits", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                                                       .otherwise(pairs)).alias("block")))


def _links_of_partition(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the tiles of one partition, sorted by (part, value, block, population count).

    Of earlier tiles only those are kept that end in the current tile's value and whose counts
    are still within the radius.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_tiles: list[tuple[tuple[int, ...], int, np.ndarray]] = []
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in ("part", "value", "block")], axis=1)
            bits = batch["bits"].to_numpy().view(np.uint64)
            counts = np.bitwise_count(bits)
            links = []
            for start in range(0, len(bits), TILE):
                tile = bits[start:start + TILE]
                last = start + len(tile) - 1
                first_key = tuple(keys[start])
                one_key = first_key == tuple(keys[last])
                open_tiles = [old for old in open_tiles
                              if old[0] == first_key and old[1] + radius >= counts[start]]
                links += [tile_links(old[2], tile, radius) for old in open_tiles]
                links.append(tile_links(tile, tile, radius))
                if not one_key:
                    open_tiles = []
                of_last = (keys[start:last + 1] == keys[last]).all(axis=1)
                open_tiles.append((tuple(keys[last]), int(counts[last]), tile[of_last]))
            pairs = np.concatenate([*links, np.zeros((0, 2), dtype=np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(pairs[:, k]).view(np.int64)) for k in (0, 1)],
                ["a", "b"])

    return run


def close_fingerprints(prints: DataFrame, bits_col: str, radius: int) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints which pairs within ``radius`` bits connect."""
    distinct = prints.select(F.col(bits_col).alias("bits")).where("bits IS NOT NULL").distinct()
    dealt = (dealt_parts(distinct, radius).repartition("part", "value", "block")
             .sortWithinPartitions("part", "value", "block", F.bit_count("bits"), "bits"))
    return dealt.mapInArrow(_links_of_partition(radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row for each row of ``docs``: its id, ``bits``, ``component_id``, ``key`` and ``kept``.

    ``bits`` is the fingerprint, ``component_id`` the smallest id that a chain of fingerprints
    within ``radius`` bits reaches. ``kept`` marks the row with that id, and ``key`` tells it
    apart from others (see ``exact_dedup.row_key``). Null texts count as empty; all texts without
    a word share fingerprint 0. Repeated rows each get their row and share one answer; null ids
    come last in a group. An empty table gives an empty result. Columns other than the id and
    text are not read.
    """
    text = F.col(text_col)
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                row_key(F.col(id_col), F.xxhash64(text)),
                                fingerprint_column(shingle_words)(text).alias("bits")),
                    "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    roots = link_roots(close_fingerprints(prints, "bits", radius))
    rooted = stored(prints.groupBy("bits").agg(first)
                    .join(roots.withColumnRenamed("node", "bits"), "bits", "left")
                    .select("bits", "first", F.coalesce("root", "bits").alias("root")), "roots")
    groups = rooted.groupBy("root").agg(F.min("first").alias("winner"))
    answers = rooted.join(groups, "root").select("bits", "winner")
    return (prints.join(answers, "bits")
            .select(F.col("id").alias(id_col), "bits", F.col("winner.id").alias("component_id"),
                    "key", (F.col("key") == F.col("winner.key")).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The first row by id of each group of near duplicates, all columns as they were.

    Of rows that repeat both id and text, one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius)
    rows = with_row_key(docs, id_col, F.xxhash64(F.col(text_col)))
    return keep_rows(rows, groups.where("kept").select("key"))
