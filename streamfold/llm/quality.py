"""Quality scores from a logistic regression on hashed word n-grams.

A word counts as written and by its shape (letters by case, digits, marks kept), so unseen
words in a known kind of junk are recognised; a word that repeats its predecessor makes an
n-gram of its own. The weights follow the regularised leader (FTRL-proximal), which leaves
most of them at exactly zero, and a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from streamfold.llm.texts import HASH_BASE, Words, column_of, find_words, word_hashes

REPEATED = np.uint64(0x2545F4914F6CDD1D)


def word_shapes(words: Words) -> Words:
    """The same words with letters and digits replaced by their kind, runs of a kind as one."""
    codes = words.codes
    small = np.minimum(codes, 0x250)
    lower = np.zeros(0x251, dtype=np.uint32)
    for code in range(0x251):
        char = chr(code)
        lower[code] = ord("a" if char.islower() else "A" if char.isupper() else
                          "a" if char.isalpha() else "0" if char.isdigit() else char)
    kinds = np.where(codes < 0x250, lower[small], np.uint32(ord("a")))
    repeated = kinds == np.roll(kinds, 1)
    repeated[words.start] = False
    keep = ~repeated
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    start = kept_before[words.start]
    return words._replace(codes=kinds[keep], start=start,
                          length=kept_before[words.start + words.length] - start)


def ngram_features(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a block, the share of its text each makes up, and text offsets.

    Four features for every word: its shape, the word, and both joined to their predecessor.
    """
    words = find_words(texts, visible=True)
    hashes = []
    begins = np.zeros(len(words.start), dtype=bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    with np.errstate(over="ignore"):
        for salt, form in enumerate((words, word_shapes(words))):
            own = word_hashes(form) + np.uint64(salt)
            before = np.where(begins, np.uint64(0), np.roll(own, 1))
            pair = own * HASH_BASE + (before ^ (before >> np.uint64(31)))
            if salt == 0:
                pair = np.where(own == before, REPEATED, pair)
            hashes += [own, pair ^ (pair >> np.uint64(33))]
    size = np.diff(words.first)
    share = np.repeat(1.0 / np.maximum(size, 1), size)
    return ((np.stack(hashes, axis=1) % np.uint64(buckets)).astype(np.int64), share, words.first)


def _probability(logit: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(logit, -30, 30)))


class QualityModel:
    """Weights of a logistic regression, learned one text at a time with FTRL-proximal updates."""

    def __init__(self, buckets: int = 1 << 18, rate: float = 2.0, l1: float = 0.02,
                 l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        # The last entry belongs to the constant feature.
        self.linear = np.zeros(buckets + 1)
        self.squares = np.zeros(buckets + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        linear = self.linear[at]
        shrunk = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = (_probability(float(weights @ values)) - label) * values
        squares = self.squares[at] + gradient ** 2
        step = (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate
        self.linear[at] += gradient - step * weights
        self.squares[at] = squares


def train_quality(sample: pd.DataFrame, buckets: int = 1 << 18, passes: int = 4,
                  seed: int = 7) -> np.ndarray:
    """Weights fitted on rows of ``text`` and ``label`` (1 is good); the last one is the bias."""
    model = QualityModel(buckets)
    examples = []
    for text, label in zip(sample["text"], sample["label"], strict=True):
        features, share, _ = ngram_features([text], buckets)
        at, place = np.unique(features, return_inverse=True)
        values = np.bincount(place.ravel(), np.repeat(share, features.shape[1]), len(at))
        examples.append((np.append(at, buckets), np.append(values, 1.0), float(label)))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            model.learn(*examples[k])
    return model.weights(slice(None)).astype(np.float32)


def score_quality(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """Scores from 0 to 1, higher for better texts; a text without words scores the bias alone."""
    features, share, first = ngram_features(texts, len(weights) - 1)
    logits = np.full(len(texts), weights[-1], dtype=np.float64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        logits[full] += np.add.reduceat(weights[features].sum(axis=1) * share, first[full])
    return _probability(logits)


def quality_column(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function from whole texts to quality scores; null counts as empty."""
    return column_of(lambda texts: pa.array(score_quality(weights, texts), pa.float64()), "double")
