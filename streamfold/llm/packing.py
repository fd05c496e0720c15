"""Packing pieces of text into as few fixed-length sequences as a local search can reach.

Pieces are first put, longest first, where they leave the least room. Then the sequences with
room left trade: a piece moves in, or one piece is exchanged for a longer one, or two for one
longer than both. Every trade adds to the fuller sequence at the cost of an emptier one, so the sum of
squared fills only grows, and the emptiest sequences run out of pieces and vanish.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

GROUP_PIECES = 50_000


class LengthIndex:
    """Pieces by length, with the lengths in use as bits of one number for quick searches."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[int]] = {}
        self.lengths = 0

    def add(self, length: int, item: int) -> None:
        self.by_length.setdefault(length, []).append(item)
        self.lengths |= 1 << length

    def remove(self, length: int, item: int) -> None:
        own = self.by_length[length]
        own.remove(item)
        if not own:
            self.lengths &= ~(1 << length)

    def longest_in(self, low: int, high: int) -> int:
        """The greatest length in use from ``low`` to ``high``, or -1."""
        found = (self.lengths & ((1 << (high + 1)) - 1)).bit_length() - 1
        return found if found >= low else -1

    def shortest_from(self, low: int) -> int:
        """The smallest length in use from ``low`` on, or -1."""
        rest = self.lengths >> low
        return low + (rest & -rest).bit_length() - 1 if rest else -1


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins filled longest piece first, each piece where it leaves the least room."""
    bins: list[list[int]] = []
    room = LengthIndex()
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        free = room.shortest_from(length)
        if free < 0:
            place, free = len(bins), capacity
            bins.append([])
        else:
            place = room.by_length[free][-1]
            room.remove(free, place)
        bins[place].append(item)
        room.add(free - length, place)
    return bins


def trade(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search between bins with room, fullest first, until no trade helps.

    A bin takes pieces from emptier ones only. What it gives back goes to the bin that gave.
    """
    size = lengths.tolist()
    fill = [sum(size[item] for item in own) for own in bins]
    improved = True
    while improved:
        improved = False
        order = sorted((k for k in range(len(bins)) if 0 < fill[k] < capacity), key=lambda k: -fill[k])
        pool, owner = LengthIndex(), {}
        for k in order:
            for item in bins[k]:
                pool.add(size[item], item)
                owner[item] = k
        for k in order:
            if not bins[k]:
                continue
            for item in bins[k]:
                pool.remove(size[item], item)
            while fill[k] < capacity and (found := _best_trade(k, bins[k], size, fill, capacity, pool, owner)):
                given, taken = found
                giver = owner[taken]
                gain = size[taken] - sum(size[item] for item in given)
                pool.remove(size[taken], taken)
                bins[giver].remove(taken)
                bins[k].append(taken)
                for item in given:
                    bins[k].remove(item)
                    bins[giver].append(item)
                    pool.add(size[item], item)
                    owner[item] = giver
                fill[k] += gain
                fill[giver] -= gain
                improved = True
    return [own for own in bins if own]


def _offers(own: list[int], size: list[int]) -> list[tuple[int, list[int]]]:
    """What a bin can give up for a longer piece: nothing, one piece or two, one offer for each
    combination of lengths, with their total length."""
    pieces = {size[item]: item for item in own}
    twice = {size[item]: item for item in own if pieces[size[item]] != item}
    one = [(length, [item]) for length, item in pieces.items()]
    two = [(a + b, [first, second]) for (a, first), (b, second) in itertools.combinations(pieces.items(), 2)]
    return [(0, []), *one, *two, *((2 * length, [pieces[length], item]) for length, item in twice.items())]


def _best_trade(bin_: int, own: list[int], size: list[int], fill: list[int], capacity: int,
                pool: LengthIndex, owner: dict[int, int]) -> tuple[list[int], int] | None:
    """The pieces to give and the piece to take that fill most of a bin's room, if any fits.

    The giver must hold less than the bin then does: filling a bin from a fuller one would undo
    earlier gains.
    """
    room = capacity - fill[bin_]
    best, best_gain = None, 0
    for freed, given in _offers(own, size):
        length = pool.longest_in(freed + best_gain + 1, freed + room)
        while length >= 0:
            # Of pieces this long, the one in the emptiest bin, so that bin runs out of pieces first.
            taken = min(pool.by_length[length], key=lambda item: fill[owner[item]])
            if fill[owner[taken]] < fill[bin_] + length - freed:
                best, best_gain = (given, taken), length - freed
                break
            length = pool.longest_in(freed + best_gain + 1, length - 1)
        if best_gain == room:
            break
    return best


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; offsets leave no gaps."""
    bins = trade(best_fit(lengths, capacity), lengths, capacity)
    where, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for k, own in enumerate(bins):
        where[own] = k
        offset[own] = np.concatenate([[0], np.cumsum(lengths[own])[:-1]])
    return where, offset


def pack_pieces(pieces: DataFrame, length_col: str = "length", capacity: int = 2048,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of a stored table of pieces.

    The rows are dealt evenly, whatever their values, into groups of about ``group_pieces`` that
    are packed side by side; compared with one search over all rows that costs about one
    sequence a group. Columns of those two names are replaced. An empty table stays empty; a
    length that is null, below 0 or above ``capacity`` is an error.
    """
    rows = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*rows.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [*batches]
        if not table:
            return
        group = pa.Table.from_batches(table)
        column = group[length_col]
        lengths = column.to_numpy().astype(np.int64) if not column.null_count else np.array([-1])
        if len(lengths) and (lengths.min() < 0 or lengths.max() > capacity):
            raise ValueError(f"{length_col} must lie between 0 and {capacity}")
        where, offset = pack(lengths, capacity)
        first = TaskContext.get().partitionId() << 32
        yield from (group.append_column("sequence_id", pa.array(where + first))
                    .append_column("offset", pa.array(offset)).to_batches())

    groups = max(1, -(-rows.count() // group_pieces))
    return rows.repartition(groups).mapInArrow(run, schema)
