"""Texts as numpy arrays: code points, words and their hashes, and columns computed from them.

The text classifiers score a block of whole texts at a time instead of looping over words in
Python. A block is bounded by characters, so a worker's memory does not depend on the number
of rows Spark puts into one Arrow batch; one very long text is a block of its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000
#: No code point from here on is a letter.
TABLE_SIZE = 0x32400
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a block of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    text_start: np.ndarray


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: 2 for a letter, 1 for a mark, otherwise 0; and its lower-case form."""
    kinds = np.zeros(TABLE_SIZE + 1, dtype=np.int8)
    lower = np.arange(TABLE_SIZE + 1, dtype=np.uint32)
    for code in range(TABLE_SIZE):
        char = chr(code)
        kinds[code] = {"L": 2, "M": 1}.get(unicodedata.category(char)[0], 0)
        small = char.lower()
        if len(small) == 1:
            lower[code] = ord(small)
    return kinds, lower


def blocks(texts: Iterable[str | None], most_chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of at most ``most_chars`` characters or one text."""
    block, chars = [], 0
    for text in texts:
        text = text or ""
        if block and chars + len(text) > most_chars:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


def find_words(texts: list[str], visible: bool = False) -> Words:
    """Words of each text: runs of letters, or with ``visible`` runs of anything but white space.

    Marks belong to the letters around them; marks alone, as in an emoji, are no word. Letters
    come out in lower case unless ``visible`` asks for the characters as written.
    """
    joined = " ".join(texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if visible:
        inside = (codes > 32) & (codes != 0x85) & (codes != 0xA0)
    else:
        kind_of, lower = letter_tables()
        known = np.minimum(codes, TABLE_SIZE)
        kinds = kind_of[known]
        inside = kinds > 0
        codes = np.where(codes < TABLE_SIZE, lower[known], codes)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    if not visible and len(start):
        spelt = np.maximum.reduceat(kinds, start) == 2
        start, end = start[spelt], end[spelt]
    sizes = np.fromiter((len(text) + 1 for text in texts), dtype=np.int64, count=len(texts))
    text_start = np.concatenate([[0], np.cumsum(sizes)])
    first = np.searchsorted(start, text_start)
    return Words(codes, start, end - start, first, text_start)


def word_hashes(words: Words, prefix: int | None = None) -> np.ndarray:
    """A 64-bit hash of each whole word, or of its first ``prefix`` characters."""
    if not len(words.start):
        return np.zeros(0, dtype=np.uint64)
    length = np.minimum(words.length, prefix) if prefix else words.length
    offsets = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], length)
    codes = words.codes[np.repeat(words.start, length) + place].astype(np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(length.max(), HASH_BASE, dtype=np.uint64))
        mixed = np.add.reduceat((codes + np.uint64(1)) * powers[place], offsets[:-1])
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def column_of(score: Callable[[list[str]], pa.Array], returns: str,
              block_chars: int = BLOCK_CHARS) -> Callable[[Column], Column]:
    """A column function that applies ``score`` to whole texts, block by block."""

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        rows = (text.as_py() for text in texts)
        return pa.concat_arrays([score(block) for block in blocks(rows, block_chars)] or [score([])])

    return apply
