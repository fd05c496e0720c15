"""Toxicity scores from a small convolutional text classifier trained in numpy.

Every word is the sum of two hashed embeddings, its own and that of its leading letters, so a
spelling unseen in training still resembles its relatives. Filters one, two and three words
wide slide over the whole text, the strongest response of each filter is kept, and a logistic
layer turns those into a score. Each language then has its own threshold, placed between the
training scores of its two classes; the language is guessed from the words alone. Scores are
shifted so that 0.5 is the threshold of every language.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from streamfold.llm.texts import Words, blocks, column_of, find_words, word_hashes

WIDTHS = (1, 2, 3)
LEADING_LETTERS = 4
LANGUAGE_BUCKETS = 1 << 14
DOUBT = 2.0
NOISE = 0.05
#: Characters of the training sample taken at once, so that fitting needs little memory.
TRAINING_CHARS = 200_000


@dataclass
class ToxicityModel:
    """``rows`` leads from a hash bucket to its embedding, 0 for a word unseen in training.

    ``kernel`` has one group of columns for each width and place in the filter.
    """

    rows: np.ndarray
    embeddings: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    language_words: np.ndarray
    thresholds: np.ndarray

    def logits(self, words: Words) -> np.ndarray:
        rows = self.rows[word_buckets(words, len(self.rows))]
        vectors = self.embeddings[rows[0]] + self.embeddings[rows[1]]
        pooled, _ = pool(vectors @ self.kernel, words.first, self.filter_bias)
        return pooled @ self.output + self.output_bias

    def languages(self, words: Words) -> np.ndarray:
        """Index of each text's likeliest language by its word frequencies (0 without words)."""
        buckets = word_hashes(words) % np.uint64(len(self.language_words))
        return text_sums(self.language_words[buckets], words.first).argmax(axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1, where 0.5 is the threshold of the text's language."""
        words = find_words(texts)
        shifted = self.logits(words) - self.thresholds[self.languages(words)]
        return 1.0 / (1.0 + np.exp(-np.clip(shifted, -30, 30)))


def word_buckets(words: Words, buckets: int) -> np.ndarray:
    """Two hash buckets for each word: the word itself and its leading letters."""
    whole = word_hashes(words) % np.uint64(buckets)
    leading = word_hashes(words, LEADING_LETTERS) * np.uint64(3) % np.uint64(buckets)
    return np.stack([whole, leading]).astype(np.int64)


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of word rows for each text; zero for a text without words."""
    sums = np.zeros((len(first) - 1, values.shape[1]), dtype=np.float64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        sums[full] = np.add.reduceat(values, first[full], axis=0)
    return sums


def pool(projected: np.ndarray, first: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's strongest response of each filter, at least 0, and every response.

    ``projected`` holds every word multiplied by the kernel. Two blank words follow every text,
    and a filter that starts on one of them sees blanks only, so none reaches into the next text.
    """
    texts, pad = len(first) - 1, max(WIDTHS) - 1
    filters = len(bias) // len(WIDTHS)
    count = np.diff(first)
    rows = np.zeros((len(projected) + pad * texts, projected.shape[1]), dtype=np.float32)
    at = np.arange(len(projected)) + pad * np.repeat(np.arange(texts), count)
    rows[at] = projected
    responses = np.zeros((len(rows), len(bias)), dtype=np.float32)
    column = 0
    for k, width in enumerate(WIDTHS):
        own = responses[:, k * filters:(k + 1) * filters]
        for place in range(width):
            own[:len(rows) - place] += rows[place:, column:column + filters]
            column += filters
    blank = np.ones(len(rows), dtype=bool)
    blank[at] = False
    responses[blank] = 0
    responses += bias
    starts = first[:-1] + pad * np.arange(texts)
    best = np.maximum.reduceat(responses, starts, axis=0) if texts else responses[:0]
    return np.maximum(best, 0), responses


def train_toxicity(sample: pd.DataFrame, languages: pd.DataFrame, buckets: int = 1 << 20,
                   size: int = 12, filters: int = 8, epochs: int = 4, batch: int = 64,
                   rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fit the classifier on rows of ``text`` and ``label`` (1 is toxic).

    ``languages`` holds texts labelled with their language; they fix the vocabulary by which
    the thresholds tell languages apart. With one class only, every text scores as that class.
    """
    rng = np.random.default_rng(seed)
    names = sorted(languages["label"].unique()) or [""]
    language_words = _language_words(languages, names)
    places = sum(WIDTHS)
    kernel = rng.normal(0, size ** -0.5, (size, places * filters)).astype(np.float32)
    bias = np.zeros(len(WIDTHS) * filters, dtype=np.float32)
    output = rng.normal(0, 0.3, len(bias)).astype(np.float32)
    labels = sample["label"].to_numpy(dtype=np.float32)
    output_bias = np.zeros(1, dtype=np.float32)
    # Texts are cut into words once; a batch then only gathers its own.
    hashed, first = _hashed_sample(sample["text"], buckets)
    rows, embed = _first_embeddings(hashed, first, labels, buckets, size, rng)
    hashed = rows[hashed]
    params = [embed, kernel, bias, output, output_bias]
    squares = [np.full_like(p, 1e-2) for p in params]
    for _ in range(epochs if len(set(labels)) > 1 else 0):
        for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
            own = np.concatenate([hashed[:, first[i]:first[i + 1]] for i in chosen], axis=1)
            own_first = np.concatenate([[0], np.cumsum(np.diff(first)[chosen])])
            # Only the batch's own words change, so the step does not touch the whole vocabulary.
            used, own = np.unique(own, return_inverse=True)
            grads = _gradients([embed[used], *params[1:]], own.reshape(2, -1), own_first, labels[chosen])
            squares[0][used] += grads[0] * grads[0]
            embed[used] -= rate * grads[0] / np.sqrt(squares[0][used])
            for param, square, grad in zip(params[1:], squares[1:], grads[1:], strict=True):
                square += grad * grad
                param -= rate * grad / np.sqrt(square)
    model = ToxicityModel(rows, embed, kernel, bias, output, float(output_bias[0]), language_words,
                          np.zeros(len(names)))
    if len(set(labels)) < 2:
        only = labels[0] if len(labels) else 0
        model.output, model.output_bias = output * 0, 5.0 if only else -5.0
        return model
    found = [(model.logits(words), model.languages(words))
             for words in map(find_words, blocks(sample["text"], TRAINING_CHARS))]
    logits, language = (np.concatenate(column) for column in zip(*found, strict=True))
    model.thresholds = _thresholds(logits, labels, language, len(names))
    return model


def _hashed_sample(texts: pd.Series, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and where each text's begin, worked out block by block."""
    hashed, counts = [np.zeros((2, 0), dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
    for words in map(find_words, blocks(texts, TRAINING_CHARS)):
        hashed.append(word_buckets(words, buckets).astype(np.int32))
        counts.append(np.diff(words.first))
    return np.concatenate(hashed, axis=1), np.cumsum(np.concatenate(counts))


def _first_embeddings(hashed: np.ndarray, first: np.ndarray, labels: np.ndarray, buckets: int,
                      size: int,
                      rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The row of each bucket met in the sample, and the rows to start from; row 0 is silent.

    A row is as long as the bucket's texts surely lean to a class: its log odds of the toxic class
    less ``DOUBT`` standard errors, or 0 if less remains. A little noise on top lets the filters
    learn from words that lean to neither, as they may be toxic together.
    """
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    counts = np.zeros((2, buckets))
    for row in hashed:
        pairs = np.unique(row.astype(np.int64) * len(labels) + text)
        toxic = labels[pairs % len(labels)] > 0
        for k in (0, 1):
            counts[k] += np.bincount(pairs[toxic == k] // len(labels), minlength=buckets)
    share = np.maximum(np.bincount(labels.astype(int), minlength=2), 1) / max(len(labels), 1)
    odds = np.log((counts[1] + 0.5) / share[1]) - np.log((counts[0] + 0.5) / share[0])
    sure = np.abs(odds) - DOUBT * np.sqrt((1 / (counts + 0.5)).sum(axis=0))
    met = np.flatnonzero(counts.sum(axis=0))
    rows = np.zeros(buckets, dtype=np.int32)
    rows[met] = np.arange(1, len(met) + 1)
    lengths = (np.sign(odds) * np.maximum(sure, 0))[met]
    embed = np.zeros((len(met) + 1, size), dtype=np.float32)
    embed[1:] = np.outer(lengths, rng.normal(1, 0.3, size) * 0.3) + rng.normal(0, NOISE, (len(met), size))
    return rows, embed


def _language_words(languages: pd.DataFrame, names: list[str]) -> np.ndarray:
    """Log frequency of each word bucket in each language."""
    counts = np.full((LANGUAGE_BUCKETS, len(names)), 0.1)
    for k, name in enumerate(names):
        for words in map(find_words, blocks(languages.loc[languages["label"] == name, "text"])):
            hashed = (word_hashes(words) % np.uint64(LANGUAGE_BUCKETS)).astype(int)
            counts[:, k] += np.bincount(hashed, minlength=LANGUAGE_BUCKETS)
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _gradients(params: list[np.ndarray], buckets: np.ndarray, first: np.ndarray,
               labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss; only each filter's strongest place passes any back."""
    embed, kernel, bias, output, output_bias = params
    filters = len(bias) // len(WIDTHS)
    pad = max(WIDTHS) - 1
    vectors = embed[buckets[0]] + embed[buckets[1]]
    pooled, responses = pool(vectors @ kernel, first, bias)
    wrong = (1 / (1 + np.exp(-(pooled @ output + output_bias))) - labels) / len(labels)
    back = wrong[:, None] * output * (pooled > 0)
    embed_grad, kernel_grad = np.zeros_like(embed), np.zeros_like(kernel)
    starts = first[:-1] + pad * np.arange(len(labels))
    ends = np.append(starts[1:], len(responses))
    for text, (start, end) in enumerate(zip(starts, ends, strict=True)):
        strongest = responses[start:end].argmax(axis=0)
        column = 0
        for k, width in enumerate(WIDTHS):
            units = np.arange(k * filters, (k + 1) * filters)
            for place in range(width):
                word = strongest[units] + place
                inside = word < first[text + 1] - first[text]
                at = first[text] + word[inside]
                columns = column + np.flatnonzero(inside)
                grad = back[text, units[inside]]
                kernel_grad[:, columns] += vectors[at].T * grad
                change = kernel[:, columns].T * grad[:, None]
                np.add.at(embed_grad, buckets[0, at], change)
                np.add.at(embed_grad, buckets[1, at], change)
                column += filters
    return [embed_grad, kernel_grad, back.sum(axis=0), pooled.T @ wrong,
            np.array([wrong.sum()], dtype=np.float32)]


def _thresholds(logits: np.ndarray, labels: np.ndarray, languages: np.ndarray,
                count: int) -> np.ndarray:
    """For each language the cut with the fewest errors, in the middle of its widest gap.

    A language that lacks one of the classes uses the cut of all languages together.
    """
    def cut(scores: np.ndarray, truth: np.ndarray) -> float:
        order = np.argsort(scores, kind="stable")
        scores, truth = scores[order], truth[order]
        missed = np.concatenate([[0], np.cumsum(truth)])
        false = np.concatenate([np.cumsum((1 - truth)[::-1])[::-1], [0]])
        errors = missed + false
        edges = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
        gaps = np.where(errors == errors.min(), np.diff(edges), -1)
        best = int(gaps.argmax())
        return float((edges[best] + edges[best + 1]) / 2)

    overall = cut(logits, labels)
    cuts = np.full(count, overall)
    for language in range(count):
        own = languages == language
        if len(set(labels[own])) == 2:
            cuts[language] = cut(logits[own], labels[own])
    return cuts


def toxicity_column(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from whole texts to toxicity scores; null and empty texts get a score too."""
    return column_of(lambda texts: pa.array(model.score(texts), type=pa.float64()), "double")
