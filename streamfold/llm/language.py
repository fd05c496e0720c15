"""Language identification that also labels the spans of mixed-language texts.

The script of a word (read off its first letter's code point) narrows the candidates to the
languages written in it. Each candidate scores the word by its letter sequences, and a Viterbi
pass over the text's words finds the best labelling when every change of language costs a
penalty. A text's own language is the one that labels most of its letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from streamfold.llm.texts import Words, column_of, find_words, word_hashes

UNDETERMINED = "und"
SPAN_TYPE = "array<struct<start: int, length: int, lang: string>>"
RESULT_TYPE = f"struct<lang: string, score: double, spans: {SPAN_TYPE}>"
#: First code points of runs of scripts, in order; letters before the first count as Latin.
SCRIPT_STARTS = {
    0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "other indic",
    0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other",
    0x1E00: "latin", 0x1F00: "greek", 0x2000: "latin", 0x2C80: "other", 0x3040: "kana",
    0x3100: "han", 0x3130: "hangul", 0x3190: "han", 0xA000: "other", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB13: "other", 0xFF21: "latin",
    0xFF66: "kana", 0xFFA0: "hangul", 0x10000: "other", 0x20000: "han",
}
_STARTS = np.array(list(SCRIPT_STARTS), dtype=np.int64)
_NAMES = ["latin", *SCRIPT_STARTS.values()]
SCRIPTS = sorted(set(_NAMES))
_SCRIPT_OF_RUN = np.array([SCRIPTS.index(name) for name in _NAMES])
#: A script counts as a language's own when it holds at least this share of its letters.
OWN_SCRIPT = 0.02
#: Texts advance together through the Viterbi pass, so a larger block takes fewer steps.
BLOCK_CHARS = 3_000_000


@dataclass
class LanguageModel:
    """``grams`` holds log probabilities of hashed letter sequences, one column per language."""

    names: list[str]
    grams: np.ndarray
    scripts: np.ndarray
    switch_penalty: float


def gram_buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the sequences of one to three letters (word edges count as letters).

    Returns three buckets for every letter of every word, and where each word's letters begin.
    """
    length = words.length + 1
    offsets = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], length)
    codes = words.codes[np.minimum(np.repeat(words.start, length) + place, len(words.codes) - 1)]
    codes = codes.astype(np.uint32) + np.uint32(1)
    codes[offsets[1:] - 1] = 0
    before = np.where(place > 0, np.roll(codes, 1), 0).astype(np.uint32)
    earlier = np.where(place > 1, np.roll(codes, 2), 0).astype(np.uint32)
    with np.errstate(over="ignore"):
        pair = codes * np.uint32(2654435761) + before * np.uint32(40503)
        triple = (pair ^ (pair >> np.uint32(15))) + earlier * np.uint32(2246822519)
        triple ^= triple >> np.uint32(13)
        triple *= np.uint32(3266489917)
    hashes = np.stack([codes * np.uint32(2246822519), pair ^ np.uint32(0x5BD1E995), triple])
    hashes ^= hashes >> np.uint32(16)
    return (hashes % np.uint32(buckets)).astype(np.int64), offsets[:-1]


def word_scripts(words: Words) -> np.ndarray:
    first_letters = words.codes[words.start].astype(np.int64)
    return _SCRIPT_OF_RUN[np.searchsorted(_STARTS, first_letters, side="right")]


def train_languages(sample: pd.DataFrame, buckets: int = 1 << 15,
                    switch_penalty: float = 12.0) -> LanguageModel:
    """Fit on rows of ``text`` and ``label`` (the language).

    ``switch_penalty`` is what a change of language costs, in units of log probability: a few
    words in another language outweigh it, a single loan word does not.
    """
    names = sorted(sample["label"].unique())
    grams = np.full((buckets, len(names)), 0.5)
    scripts = np.zeros((len(SCRIPTS), len(names)))
    for k, name in enumerate(names):
        for text in sample.loc[sample["label"] == name, "text"]:
            words = find_words([text])
            if len(words.start):
                grams[:, k] += np.bincount(gram_buckets(words, buckets)[0].ravel(),
                                           minlength=buckets)
                scripts[:, k] += np.bincount(word_scripts(words), words.length,
                                             minlength=len(SCRIPTS))
    grams = np.log(grams / grams.sum(axis=0))
    shares = scripts / np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(names, grams.astype(np.float32), shares >= OWN_SCRIPT, switch_penalty)


def word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    """Score of every word in every language; a language that lacks the word's script is out.

    A word whose script no known language uses scores 0 in all of them. Each distinct word is
    scored once.
    """
    _, at, back = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    distinct = words._replace(start=words.start[at], length=words.length[at])
    buckets, offsets = gram_buckets(distinct, len(model.grams))
    letters = model.grams[buckets[0]] + model.grams[buckets[1]] + model.grams[buckets[2]]
    scores = np.add.reduceat(letters, offsets, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    candidates = model.scripts[word_scripts(distinct)]
    scores = np.where(candidates, scores, np.float32(-1e4))
    scores[~candidates.any(axis=1)] = 0
    return scores[back]


def best_labels(scores: np.ndarray, first: np.ndarray, switch_penalty: float) -> np.ndarray:
    """The labelling of each text's words with the highest total less the switch penalties.

    All texts advance together, word by word. Longer texts come first and words are laid out
    by their place in the text, so each step reads one slice that holds the texts still going.
    Ties keep the current language, then prefer the first.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    longest = int(count.max(initial=0))
    alive = np.searchsorted(-count[order], -np.arange(longest), side="left")
    begin = np.concatenate([[0], np.cumsum(alive)])
    place = np.arange(len(scores)) - np.repeat(first[:-1], count)
    slot = begin[place] + np.repeat(rank, count)
    laid = np.empty((scores.shape[1], len(scores)), dtype=np.float32)
    laid[:, slot] = scores.T
    leader = np.empty(len(scores), dtype=np.int16)
    stay = np.empty(laid.shape, dtype=bool)
    total = np.zeros((scores.shape[1], len(order)), dtype=np.float32)
    for step in range(longest):
        here = slice(begin[step], begin[step + 1])
        live = total[:, :alive[step]]
        leader[here] = live.argmax(axis=0)
        live -= live.max(axis=0)
        np.greater_equal(live, -switch_penalty, out=stay[:, here])
        np.maximum(live, -switch_penalty, out=live)
        live += laid[:, here]
    labels = np.empty(len(scores), dtype=np.int16)
    state = total.argmax(axis=0)
    texts = np.arange(len(order))
    for step in range(longest - 1, -1, -1):
        here = slice(begin[step], begin[step + 1])
        own = state[:alive[step]]
        labels[here] = own
        own[...] = np.where(stay[:, here][own, texts[:alive[step]]], own, leader[here])
    return labels[slot]


def identify(model: LanguageModel, texts: list[str]) -> pa.Array:
    """Language, score and labelled spans of each text.

    The score is the share of the letters that carry the text's language. A text without a
    letter is undetermined, with score 0 and no spans. Spans count characters of the text.
    """
    words = find_words(texts)
    size = len(texts)
    known = bool(model.names) and len(words.start) > 0
    labels = (best_labels(word_scores(model, words), words.first, model.switch_penalty)
              if known else np.zeros(0, dtype=np.int16))
    count = np.diff(words.first) if known else np.zeros(size, dtype=np.int64)
    text = np.repeat(np.arange(size), count)
    classes = max(1, len(model.names))
    letters = np.bincount(text * classes + labels, words.length if known else None,
                          minlength=size * classes).reshape(size, classes)
    winner = letters.argmax(axis=1)
    total = letters.sum(axis=1)
    score = letters.max(axis=1, initial=0) / np.maximum(total, 1)
    names = np.array([*model.names, UNDETERMINED], dtype=object)
    begins = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(begins[1:], len(labels)) - 1
    start = words.start[begins] - words.text_start[text[begins]]
    stop = (words.start[ends] + words.length[ends] if known else ends) - words.text_start[text[begins]]
    spans = pa.StructArray.from_arrays(
        [pa.array(start, pa.int32()), pa.array(stop - start, pa.int32()),
         pa.array(names[labels[begins]], pa.string())], ["start", "length", "lang"])
    offsets = np.searchsorted(text[begins], np.arange(size + 1))
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(total > 0, winner, len(model.names))], pa.string()),
         pa.array(score, pa.float64()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
        ["lang", "score", "spans"])


def language_column(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function from whole texts to a struct of ``lang``, ``score`` and ``spans``."""
    return column_of(lambda texts: identify(model, texts), RESULT_TYPE, BLOCK_CHARS)
