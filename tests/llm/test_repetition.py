"""Repeated passages: the runs found equal those of a search over every start and period."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfold.llm.repetition import SharedPrefixes, WaveletTree, repetition_column, runs_in_texts


def slow_runs(words):
    """Every maximal stretch with its smallest period, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    return " ".join(word for i, word in enumerate(words)
                    if not any(s + p <= i < s + n for s, n, p in runs))


def check(texts):
    for text, found in zip(texts, runs_in_texts(texts).to_pylist(), strict=True):
        words = text.split()
        runs = [(r["start"], r["length"], r["period"]) for r in found["runs"]]
        assert sorted(runs) == slow_runs(words)
        assert runs == sorted(runs, key=lambda r: (r[0], r[2]))
        assert found["collapsed"] == collapse(words, runs)


PHRASES = st.lists(st.tuples(st.text("ab", min_size=1, max_size=12), st.integers(1, 30)), max_size=6)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(PHRASES, min_size=1, max_size=4))
def test_runs_equal_a_full_search(texts):
    check([" ".join("".join(phrase * count for phrase, count in text)) for text in texts])


def test_nested_and_long_runs():
    rng = np.random.default_rng(5)
    inner = ["x"] * 9 + ["y"]
    texts = [inner * 12, (inner * 4 + ["z"]) * 5, ["w"] * 3000, ["a", "b"] * 12, ["a", "b"] * 11]
    for period in (1, 7, 8, 9, 15, 16, 17, 31, 64, 100):
        phrase = [str(n) for n in rng.integers(2 if period % 2 else 50, size=period)]
        for extra in (0, 1, period - 1):
            texts.append(["s"] * 3 + (phrase * 5)[:3 * period + extra] + ["e"] * 2)
    check([" ".join(text) for text in texts] * 2)


def test_wavelet_tree_counts_and_finds():
    rng = np.random.default_rng(2)
    values = rng.permutation(100)
    tree = WaveletTree(values)
    low = rng.integers(0, 99, 200)
    high = low + 1 + rng.integers(0, 100 - low)
    bound = rng.integers(0, 101, 200)
    assert tree.count_below(low, high, bound).tolist() == [
        (values[a:b] < v).sum() for a, b, v in zip(low, high, bound, strict=True)]
    rank = rng.integers(0, high - low)
    assert tree.smallest(low, high, rank).tolist() == [
        np.sort(values[a:b])[k] for a, b, k in zip(low, high, rank, strict=True)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 20))
def test_ranks_count_the_smaller_stretches(words, longest):
    text = SharedPrefixes(np.array(words), longest)
    for level, ranks in enumerate(text.ranks):
        stretches = [words[at:at + (1 << level)] for at in range(len(words))]
        assert ranks.tolist() == [sum(other < stretch for other in stretches) for stretch in stretches]
    assert sorted(text.order) == list(range(len(words)))
    assert (np.diff(text.ranks[-1][text.order]) >= 0).all()


def test_suffixes_told_apart_are_not_sorted_again(monkeypatch):
    sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda keys, **options: sizes.append(len(keys)) or argsort(keys, **options))
    SharedPrefixes(np.array([*range(100), 7, 8, 9]), 8)
    assert sizes == [103, 6, 4, 0]


def test_odd_texts_in_a_table(spark):
    texts = [None, "", " \n", "one", "a\x00b " * 30, "é é " * 24, "w " * 60_000]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = [row[0] for row in rows.select(repetition_column()(F.col("text"))).collect()]
    assert [len(f.runs) for f in found] == [0, 0, 0, 0, 1, 1, 1]
    assert [f.collapsed for f in found] == ["", "", "", "one", "a\x00b", "é é", "w"]
    assert rows.limit(0).select(repetition_column()(F.col("text"))).count() == 0


def test_only_ascii_white_space_parts_words():
    # Texts made up for the test, with white space at their ends, between words and of other kinds.
    texts = ["", " \t\n", "\v a\f\r b c ", "x\u0085y\x1cz", ("é　é  " + "\n🔥 ") * 12 + " end "]
    found = runs_in_texts(texts).to_pylist()
    assert [f["collapsed"] for f in found] == ["", "", "a b c", "x\u0085y\x1cz", "é　é 🔥 end"]
    assert [f["runs"] for f in found] == [[], [], [], [], [{"start": 0, "length": 24, "period": 2}]]
    assert runs_in_texts([]).to_pylist() == []
