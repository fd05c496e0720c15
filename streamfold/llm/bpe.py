"""Byte-pair encoding and decoding as streaming transducers over a tokenizer file.

Whether a merge takes place depends on the symbols to its right only through a chain of merges
of ever better rank, so a merge list has a finite *sufficient lookahead*: once that many symbols
have followed a token, no continuation can change it. Mostly far fewer settle it: the encoder knows
the last token of every beginning of a word, and once all tokens that may still come would follow
the same earlier ones, those are emitted. So it keeps only the unstable tail, whatever the length
of the word. The decoder turns ids into text and holds back no more than the bytes of one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfold.llm.texts import blocks

#: White space as tokenizer patterns see it: four control characters that Python adds are text.
VISIBLE = re.compile(r"[\S\x1c-\x1f]+")
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
REMEMBERED = 300_000
REMEMBERED_MOVES = 300_000
ENCODED_TYPE = "struct<ids: array<int>, decoded: string>"
DECODE_STEP = 4096


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for characters from 256 upwards.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str) -> int:
    """How many symbols after a token settle it, whatever follows them.

    A merge of (left, right) can only be undone from the right: a better-ranked merge takes
    ``right``, or the last part of ``right`` before that was complete. So its reach is the length
    of ``right`` plus the furthest reach of any better-ranked merge that begins with one of
    those last parts. Going through the merges from the best rank on finds all reaches in turn.
    """
    parts: dict[str, str] = {}
    furthest: dict[str, int] = {}
    lookahead = 0
    for left, right in merges:
        beyond, last = 0, right
        while last:
            beyond = max(beyond, furthest.get(last, 0))
            last = parts.get(last, "")
        reach = len(right.removesuffix(word_end)) + beyond
        furthest[left] = max(furthest.get(left, 0), reach)
        parts.setdefault(left + right, right)
        lookahead = max(lookahead, reach)
    return lookahead


class Tail(NamedTuple):
    """What is not settled yet of a word: a state of the encoder.

    ``growing`` holds beginnings of tokens that may still grow, oldest first, each with the number of
    symbols before it. For each symbol, ``tokens`` and ``begins`` hold the last token up to it and
    how many symbols come before that token. ``before`` is the last settled token, or -1.
    """

    growing: tuple[tuple[int, int], ...] = ()
    tokens: tuple[int, ...] = ()
    begins: tuple[int, ...] = ()
    before: int = -1


class StreamingEncoder:
    """Encodes texts with a word-level BPE file: canonical composition, lower case, word ends."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        ids: dict[str, int] = model["vocab"]
        word_end: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, word_end)
        self.width = max(ids.values()) + 1
        #: The rank of the merge of two neighbouring ids, as one number.
        self.ranks: dict[int, int] = {}
        #: The rank of the merge that makes a token, and the two tokens it joins; symbols have none.
        self.made = [-1] * self.width
        self.parts = [(i, i) for i in range(self.width)]
        self.inner = [ids[letter] for letter in byte_letters()]
        self.last = [ids[letter + word_end] for letter in byte_letters()]
        made = [*self.inner, *self.last]
        for rank, (left, right) in enumerate(merges):
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.ranks.setdefault(pair[0] * self.width + pair[1], rank)
            # A token that better merges always take apart is never made.
            if self.made[token] < 0 and self.stay_apart(*pair, until=rank):
                self.made[token], self.parts[token] = rank, pair
                made.append(token)
        self._build_tree(made)
        self.final = frozenset(self.last)
        self.states: list[Tail]
        self.numbers: dict[Tail, int]
        #: For a state and symbol, as one number: the next state and the tokens this settles.
        self.moves: dict[int, tuple[int, tuple[int, ...]]]
        self._forget()
        self.pattern = regex.compile(WORD_PATTERN)
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        self.special_pattern = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _build_tree(self, tokens: list[int]) -> None:
        """Steps from the beginnings of tokens, symbol by symbol, and the token that each one spells."""
        self.steps: dict[int, int] = {}
        self.spelled = [-1]
        for token in tokens:
            node, rest = 0, [token]
            while rest:
                part = rest.pop()
                if self.made[part] >= 0:
                    rest += reversed(self.parts[part])
                    continue
                key = node * self.width + part
                node = self.steps.get(key, 0)
                if not node:
                    node = self.steps[key] = len(self.spelled)
                    self.spelled.append(-1)
            self.spelled[node] = token

    def stay_apart(self, left: int, right: int, until: int = 1 << 60) -> bool:
        """Whether two neighbouring tokens come about without a merge across their border.

        Merges take place in order of rank. Going back from the finished tokens, the one made last
        is taken apart; the parts then at the border must not merge before it was made. Of equal
        merges the leftmost comes first.
        """
        ranks, made, width = self.ranks, self.made, self.width
        while ranks.get(left * width + right, until) >= until:
            if made[left] > made[right]:
                until, left = made[left], self.parts[left][1]
            elif made[right] >= 0:
                until, right = made[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def stable_tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a word of any length, each emitted once nothing to come can change it.

        All that is kept between symbols is the state the word so far has led to.
        """
        state = 0
        for symbol in symbols:
            state, settled = self.moves.get(state + symbol) or self._move(state, symbol)
            yield from settled

    def _move(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        """Works out, and remembers, where a symbol leads from a state and which tokens it settles."""
        following, settled = self._follow(self.states[state // self.width], symbol)
        if len(self.moves) >= REMEMBERED_MOVES:
            self._forget()
            return self._number(following), settled
        step = self.moves[state + symbol] = self._number(following), settled
        return step

    def _number(self, tail: Tail) -> int:
        """The number of a state, a multiple of ``width`` so that a symbol can be added to it."""
        found = self.numbers.get(tail)
        if found is None:
            found = self.numbers[tail] = len(self.states) * self.width
            self.states.append(tail)
        return found

    def _forget(self) -> None:
        self.states, self.numbers, self.moves = [Tail()], {Tail(): 0}, {}

    def _follow(self, state: Tail, symbol: int) -> tuple[Tail, tuple[int, ...]]:
        """The tail after one more symbol, and the tokens that are settled by it.

        A token follows those of the text before it, so the last token of every beginning of the
        word is all there is to know: the one that stays apart from the last token before it.
        """
        size = len(state.tokens)
        still, last = [], None
        for node, start in (*state.growing, (0, size)):
            node = self.steps.get(node * self.width + symbol)
            if node is None:
                continue
            still.append((node, start))
            token = self.spelled[node]
            if token >= 0 and last is None:
                previous = state.tokens[start - 1] if start else state.before
                if previous < 0 or self.stay_apart(previous, token):
                    last = token, start
        tokens, begins = (*state.tokens, last[0]), (*state.begins, last[1])
        if symbol in self.final:
            return Tail(), self._chain(tokens, begins, size + 1)
        # What comes next begins where a token is growing, or after this symbol; only the tokens that
        # lead up to one of these places can still be emitted.
        places = {start for _, start in still} | {size + 1}
        settled = self._shared(places, begins)
        before = (tokens[settled - 1] if settled else state.before) if settled in places else -1
        leading = set()
        for place in places:
            while place > settled and place not in leading:
                leading.add(place)
                place = begins[place - 1]
        kept = [(tokens[k - 1], begins[k - 1] - settled) if k in leading else (-1, 0)
                for k in range(settled + 1, size + 2)]
        return (Tail(tuple((node, start - settled) for node, start in still),
                     tuple(token for token, _ in kept), tuple(start for _, start in kept), before),
                self._chain(tokens, begins, settled))

    @staticmethod
    def _shared(places: set[int], begins: tuple[int, ...]) -> int:
        """The last place that the tokens up to each of the given places have in common as a border."""
        ends = set(places)
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(begins[furthest - 1])
        return ends.pop()

    @staticmethod
    def _chain(tokens: tuple[int, ...], begins: tuple[int, ...], end: int) -> tuple[int, ...]:
        """The tokens up to a place, in order."""
        found = []
        while end > 0:
            found.append(tokens[end - 1])
            end = begins[end - 1]
        return tuple(reversed(found))

    def _word(self, word: str) -> bytes:
        """Ids of one word, as little-endian 32-bit integers."""
        data = word.encode("utf-8", "replace")
        symbols = [self.inner[byte] for byte in data]
        symbols[-1] = self.last[data[-1]]
        ids = [*self.stable_tokens(symbols)]
        return struct.pack(f"<{len(ids)}i", *ids)

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run of visible characters, which may hold several words."""
        # A capital sigma turns into the same small letter at a word's end as elsewhere.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        known = self._words.get
        return b"".join([known(word) or self._recall(self._words, word, self._word)
                         for word in self.pattern.findall(text)])

    @staticmethod
    def _recall(memory: dict[str, bytes], key: str, make: Callable[[str], bytes]) -> bytes:
        """``make(key)``, remembered for short keys; a full memory starts afresh."""
        found = memory.get(key)
        if found is None:
            found = make(key)
            if len(key) <= 32:
                if len(memory) >= REMEMBERED:
                    memory.clear()
                memory[key] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if "<" in text and self.special_pattern.search(text):
            parts, end = [], 0
            for match in self.special_pattern.finditer(text):
                parts += [self.encode(text[end:match.start()]), self.special[match[0]]]
                end = match.end()
            return b"".join(parts) + self._visible(text[end:])
        return self._visible(text)

    def _visible(self, text: str) -> bytes:
        known, recall, make = self._chunks.get, self._recall, self._chunk
        return b"".join([known(chunk) or recall(self._chunks, chunk, make)
                         for chunk in VISIBLE.findall(text)])


class StreamingDecoder:
    """Turns ids into text bit by bit.

    A byte-level file's tokens stand for bytes, and a character may be spread over several. A
    file without a decoder has its tokens read as spelled, with a space between them; with
    ``restore`` it is read as bytes too, a word end becoming a space.
    """

    def __init__(self, tokenizer: dict, restore: bool = False):
        word_end = tokenizer["model"]["end_of_word_suffix"] or ""
        spelled = tokenizer["decoder"] is None and not restore
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.between = b" " if spelled else b""
        self.tokens: dict[int, bytes] = {}
        for token, i in {**tokenizer["model"]["vocab"], **special}.items():
            if spelled or token in special:
                self.tokens[i] = token.encode()
            else:
                stem = token.removesuffix(word_end) if word_end else token
                self.tokens[i] = bytes(byte_of[c] for c in stem) + b" " * (stem != token)

    def pieces(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids in order; joined together, the pieces are the whole text."""
        ids = list(ids) if not isinstance(ids, list) else ids
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.tokens.__getitem__
        for start in range(0, len(ids), DECODE_STEP):
            lead = self.between if start else b""
            yield machine.decode(lead + self.between.join(map(token, ids[start:start + DECODE_STEP])))
        yield machine.decode(b"", final=True)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.pieces(ids))


@lru_cache(maxsize=4)
def _transducers(tokenizer_json: str) -> tuple[StreamingEncoder, StreamingDecoder]:
    """One encoder and decoder per worker process and file."""
    tokenizer = json.loads(tokenizer_json)
    return StreamingEncoder(tokenizer), StreamingDecoder(tokenizer)


def encode_and_decode_column(tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function from whole texts to their ``ids`` and the text ``decoded`` from those.

    The file is read once where the job is planned and travels with it. Null counts as empty
    and gives no ids and an empty text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.arrow_udf(ENCODED_TYPE)
    def apply(texts: pa.Array) -> pa.Array:
        encoder, decoder = _transducers(tokenizer_json)
        done = []
        for block in chain(blocks(text.as_py() for text in texts), [[]]):
            ids = [np.frombuffer(encoder.encode(text), dtype="<i4") for text in block]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, "<i4")]), pa.int32()))
            decoded = pa.array([decoder.decode(own.tolist()) for own in ids], pa.string())
            done.append(pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"]))
        return pa.concat_arrays(done)

    return apply
