"""Frequent-item candidates and heavy hitters against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from streamfold.operators.sketches import frequent_candidates, heavy_hitters


def _made_up_items(seed: int, n: int = 20000):
    """Made-up skewed items: a few heavy ones near the thresholds, a long tail, some NULLs."""
    rnd = random.Random(seed)
    heavy = {"h30": 0.30, "h05": 0.05, "h011": 0.011, "h009": 0.009, "h006": 0.006, "h004": 0.004}
    rows = []
    for item, share in heavy.items():
        rows += [item] * int(share * n)
    rows += [f"t{rnd.randrange(n)}" for _ in range(n - len(rows) - 200)]
    rows += [None] * 200
    rnd.shuffle(rows)
    return rows


def test_candidates_include_every_frequent_item(spark):
    rows = _made_up_items(3)
    df = spark.createDataFrame([(r,) for r in rows], "item string").repartition(13)
    k = 49
    candidates = {r.item: r.weight for r in frequent_candidates(df, "item", k).collect()}
    counts = Counter(r for r in rows if r is not None)
    assert len(candidates) <= k
    for item, n in counts.items():
        if n > len(rows) / (k + 1):
            assert item in candidates and candidates[item] <= n


def test_heavy_hitters_are_exact(spark):
    rows = _made_up_items(5)
    df = spark.createDataFrame([(r,) for r in rows], "item string").repartition(7)
    got = {r.item: r["count"] for r in heavy_hitters(df, "item", 0.01).collect()}
    counts = Counter(r for r in rows if r is not None)
    assert got == {item: n for item, n in counts.items() if n >= 0.01 * len(rows)}


def test_empty_partitions_are_harmless(spark):
    rows = [("a",)] * 30 + [("b",)] * 3
    df = spark.createDataFrame(rows, "item string").repartition(20)
    got = {r.item: r["count"] for r in heavy_hitters(df, "item", 0.2).collect()}
    assert got == {"a": 30}
