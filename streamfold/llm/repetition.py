"""Passages of a text that repeat one phrase over and over, found by internal pattern matching.

A run is a stretch of words that repeats with a period. Blocks of 8, 16, 32, ... words are laid
over the text side by side. A run whose period is about as long as a block holds one whose next
occurrence lies one period on, so each block asks for its occurrences in the windows beside it:
a range of the suffix array holds all of a block's occurrences, and a wavelet tree over the
array counts those in a window and finds the first. Occurrences of a block in a window no longer
than itself are one or two, or form an arithmetic progression, which leaves three candidate
periods. Each is then checked against the text itself.

Many texts share one suffix array, with a word of its own at the end of each, so that numpy
handles a block of texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from streamfold.llm.texts import column_of

#: A run repeats its phrase at least so often, and holds at least so many words.
LEAST_REPEATS = 3
LEAST_WORDS = 24
#: The shortest block: every run has at least LEAST_WORDS words, enough for three of these.
SMALLEST_BLOCK = LEAST_WORDS // 3
RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"
RESULT_TYPE = f"struct<runs: array<{RUN_TYPE}>, collapsed: string>"
#: Characters of the texts that share a suffix array.
BLOCK_CHARS = 600_000


class Runs(NamedTuple):
    """Runs in order of start, then period; starts count words from the first."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class WaveletTree:
    """Counts and ordered lookups of values within ranges of an array of numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros_before, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            self.zeros_before.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            self.zeros.append(int(self.zeros_before[-1][-1]))
            values = np.concatenate([values[zero], values[~zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values of each range ``low`` to ``high`` (exclusive) are below ``value``."""
        found = np.zeros(len(low), dtype=np.int64)
        for level, (before, zeros) in enumerate(zip(self.zeros_before, self.zeros, strict=True)):
            one = (value >> (self.bits - 1 - level)) & 1 == 1
            low_zeros, high_zeros = before[low], before[high]
            found += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros + low - low_zeros, low_zeros)
            high = np.where(one, zeros + high - high_zeros, high_zeros)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each range that has ``rank`` smaller ones in it."""
        found = np.zeros(len(low), dtype=np.int64)
        for level, (before, zeros) in enumerate(zip(self.zeros_before, self.zeros, strict=True)):
            low_zeros, high_zeros = before[low], before[high]
            one = rank >= high_zeros - low_zeros
            found += one.astype(np.int64) << (self.bits - 1 - level)
            rank = np.where(one, rank - (high_zeros - low_zeros), rank)
            low = np.where(one, zeros + low - low_zeros, low_zeros)
            high = np.where(one, zeros + high - high_zeros, high_zeros)
        return found


class SharedPrefixes:
    """The suffixes of a sequence in order of their leading words, with the ranks that sorted them.

    ``ranks[k][i]`` tells the stretch of ``2 ** k`` words from ``i`` apart from different ones; it
    counts the suffixes that begin with a smaller stretch. Sorting stops at ``longest`` words.
    """

    def __init__(self, codes: np.ndarray, longest: int):
        self.size = len(codes)
        self.order = np.argsort(codes, kind="stable")
        self.ranks = [np.empty(self.size, dtype=np.int32)]
        slots = self._rank(np.arange(self.size), codes[self.order])
        while 2 << (len(self.ranks) - 1) <= longest:
            # Only suffixes that still share their rank are sorted on; they keep their slots in the order.
            rank, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            tied = self.order[slots]
            after = np.where(tied + step < self.size, rank[np.minimum(tied + step, self.size - 1)] + 1, 0)
            pairs = rank[tied].astype(np.int64) * (self.size + 1) + after
            sorting = np.argsort(pairs, kind="stable")
            self.order[slots] = tied[sorting]
            self.ranks.append(rank.copy())
            slots = self._rank(slots, pairs[sorting])

    def _rank(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Ranks the suffixes in these slots by their sorted keys; returns the slots of those still tied."""
        new = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(new, append=len(keys))
        self.ranks[-1][self.order[slots]] = np.repeat(slots[new], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def agree_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from each ``left`` on equal those from ``right`` (further on) on."""
        return self._agree(left, right, 1)

    def agree_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words just before each ``left`` equal those just before ``right``."""
        return self._agree(left, right, -1)

    def _agree(self, left: np.ndarray, right: np.ndarray, way: int) -> np.ndarray:
        shared = np.zeros(len(left), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, step = self.ranks[level], 1 << level
            going = np.arange(len(left))
            while len(going):
                at = (left[going] + shared[going] if way > 0 else left[going] - shared[going] - step)
                other = at + right[going] - left[going]
                inside = (at >= 0) & (other + step <= self.size)
                going, at, other = going[inside], at[inside], other[inside]
                going = going[rank[at] == rank[other]]
                shared[going] += step
                if level < len(self.ranks) - 1:
                    break
        return shared


def candidate_periods(text: SharedPrefixes, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text and the periods that runs around them may have.

    For every run there is at least one candidate with a place inside it and its smallest period.
    """
    tree = WaveletTree(text.order)
    places, periods = [], []
    for level in range(SMALLEST_BLOCK.bit_length() - 1, len(text.ranks)):
        size = 1 << level
        rank = text.ranks[level]
        starts = np.arange(0, text.size - size + 1, size)
        group_sizes = np.bincount(rank, minlength=text.size)
        starts = starts[group_sizes[rank[starts]] > 1]
        low = rank[starts].astype(np.int64)
        high = low + group_sizes[low]
        # The first windows hold periods shorter than the smallest block, the others up to twice the block.
        for near, far in ([(1, size), (size, 2 * size)] if size == SMALLEST_BLOCK else [(size, 2 * size)]):
            first = tree.count_below(low, high, np.minimum(starts + near, text.size))
            count = tree.count_below(low, high, np.minimum(starts + far, text.size)) - first
            for place in (0, 1):
                some = np.flatnonzero(count > place)
                found = tree.smallest(low[some], high[some], first[some] + place)
                places.append(starts[some])
                periods.append(found - starts[some])
            # A progression is itself a run of a short period, which ends, or begins, one long
            # period after the like run around the block does.
            many = np.flatnonzero(count > 2)
            here = starts[many]
            there = tree.smallest(low[many], high[many], first[many])
            short = tree.smallest(low[many], high[many], first[many] + 1) - there
            after = (there + text.agree_after(there, there + short)) - (here + text.agree_after(here, here + short))
            before = (there - text.agree_before(there, there + short)) - (here - text.agree_before(here, here + short))
            places += [here] * 3
            periods += [short, after, before]
    place, period = np.concatenate(places), np.concatenate(periods)
    sound = (period > 0) & (period <= longest // LEAST_REPEATS)
    return place[sound], period[sound]


def find_runs(codes: np.ndarray, longest: int) -> Runs:
    """All runs of a sequence of word numbers, of which no stretch of over ``longest`` repeats."""
    if longest < LEAST_WORDS:
        return Runs(*np.zeros((3, 0), dtype=np.int64))
    text = SharedPrefixes(codes, max(longest // LEAST_REPEATS, SMALLEST_BLOCK))
    place, period = candidate_periods(text, longest)
    pairs = np.unique(period * np.int64(text.size) + place)
    period, place = pairs // text.size, pairs % text.size
    start = place - text.agree_before(place, place + period)
    length = place + text.agree_after(place, place + period) + period - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    # Multiples of a run's period fit the same stretch; the smallest comes first.
    found = np.unique(np.stack([start[long], length[long], period[long]], axis=1), axis=0)
    smallest = np.ones(len(found), dtype=bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    start, length, period = found[smallest].T
    order = np.lexsort([period, start])
    return Runs(start[order], length[order], period[order])


def repeated_words(runs: Runs, words: int) -> np.ndarray:
    """Whether each word lies in a run after that run's first period."""
    edges = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edges, runs.start + runs.period, 1)
    np.add.at(edges, runs.start + runs.length, -1)
    return np.cumsum(edges[:-1]) > 0


def find_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the places in it between which those of each text lie."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    parts = split.flatten()
    # White space at either end of a text leaves an empty part there.
    is_word = pc.not_equal(pc.binary_length(parts), 0)
    words_before = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))])
    return parts.filter(is_word), words_before[split.offsets.to_numpy()]


def runs_in_texts(texts: list[str]) -> pa.Array:
    """The runs of each text, and the text with every run cut down to its first period."""
    words, edges = find_words(texts)
    sizes = np.diff(edges)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    # Each text ends in a word of its own, numbered below all others.
    codes = np.repeat(-1 - np.arange(len(texts)), sizes + 1)
    inside = np.ones(len(codes), dtype=bool)
    inside[first[1:] - 1] = False
    codes[inside] = words.dictionary_encode().indices.to_numpy()
    runs = find_runs(codes, int(sizes.max(initial=0)))
    owner = np.searchsorted(first, runs.start, side="right") - 1
    kept = ~repeated_words(runs, len(codes))[inside]
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    collapsed = pc.binary_join(pa.ListArray.from_arrays(
        pa.array(kept_before[edges], pa.int32()), words.filter(pa.array(kept))), " ")
    found = pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in (runs.start - first[owner], runs.length, runs.period)],
        ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), collapsed],
        ["runs", "collapsed"])


def repetition_column() -> Callable[[Column], Column]:
    """A column function from whole texts to their ``runs`` and the ``collapsed`` text.

    Words are what white space parts. A run has at least 24 words, repeats its phrase at least
    three times and cannot be made longer on either side. Null counts as empty; a text without
    runs comes back with single spaces between its words.
    """
    return column_of(runs_in_texts, RESULT_TYPE, BLOCK_CHARS)
