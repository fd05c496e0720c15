"""Token ids of whole texts with a byte-level BPE file, cut into pieces of bounded length."""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfold.llm.bpe import byte_letters
from streamfold.llm.texts import blocks

#: A run of white space with the word after it. The file's own pattern never joins text across
#: the start of such a run, so each can be encoded by itself, and remembered.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
PLAIN = re.compile(r" ?[\S\x1c-\x1f]+")
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 400_000
PIECES_TYPE = "array<struct<piece: int, start: long, length: long, crc32: long>>"


class TokenIds(dict):
    """Ids of pieces of text as little-endian 32-bit integers, each worked out when first met."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        # Ids of such a file follow the order of its merges, so they serve as merge ranks.
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in tokenizer["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")

        self.line_end = self.encoding.encode_ordinary("\n")[0]

    def __missing__(self, piece: str) -> bytes:
        found = self.encoding.encode_ordinary(piece)
        ids = struct.pack(f"<{len(found)}i", *found)
        if len(piece) <= 32:
            self[piece] = ids
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Encodes plain words together, one to a line, as single calls cost far more."""
        words = [piece for piece in pieces if len(piece) <= 32 and PLAIN.fullmatch(piece)]
        if not words:
            return
        ids = np.array(self.encoding.encode_ordinary("\n".join(words)), dtype="<i4")
        ends = [*np.flatnonzero(ids == self.line_end).tolist(), len(ids)]
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self[word] = data[4 * start:4 * end]
            start = end + 1

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; special tokens spelled out in them get their own ids."""
        if len(self) > REMEMBERED:
            self.clear()
        parts = [self.special_pattern.split(text) if self.special and "<" in text else [text]
                 for text in texts]
        found = [[PIECE.findall(part) for part in own[::2]] for own in parts]
        self.learn({piece for own in found for pieces in own for piece in pieces
                    if piece not in self})
        encoded = []
        for own, pieces in zip(parts, found, strict=True):
            ids = [b"".join(map(self.__getitem__, some)) for some in pieces]
            for k, special in enumerate(own[1::2]):
                ids[k] += self.special[special]
            encoded.append(b"".join(ids))
        return encoded


@lru_cache(maxsize=4)
def _token_ids(tokenizer_json: str) -> TokenIds:
    """One per worker process and file."""
    return TokenIds(json.loads(tokenizer_json))


def cut(size: int, longest: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a sequence: only the first may be shorter than ``longest``."""
    first = size % longest or min(size, longest)
    starts = [0, *range(first, size, longest)] if size else []
    return [(start, (first if start == 0 else longest)) for start in starts]


def token_pieces_column(tokenizer_path: str | os.PathLike, longest: int,
                        end_id: int = 0) -> Callable[[Column], Column]:
    """A column function from whole texts to their pieces of at most ``longest`` tokens.

    A text's ids are followed by ``end_id``; null counts as empty, which leaves that id alone.
    Each piece has its number, the tokens before it, its length and the CRC-32 of its ids as
    little-endian 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], dtype="<i4").tobytes()

    @F.arrow_udf(PIECES_TYPE)
    def apply(texts: pa.Array) -> pa.Array:
        known, rows, counts = _token_ids(tokenizer_json), [], [0]
        for block in blocks(text.as_py() for text in texts):
            for ids in known.encode_all(block):
                ids += end
                pieces = cut(len(ids) // 4, longest)
                rows += [(k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for k, (start, length) in enumerate(pieces)]
                counts.append(len(pieces))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        values = pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
            ["piece", "start", "length", "crc32"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), values)

    return apply
