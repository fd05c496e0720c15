"""Exact and near duplicates against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfold.llm import simhash
from streamfold.llm.components import link_roots
from streamfold.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from streamfold.llm.simhash import (TILE, close_fingerprints, dealt_parts, drop_near_copies, fingerprint,
                                    near_duplicate_groups, tile_links)

# Made up for the test: copies that differ in white space, empty and null texts, repeated rows.
ROWS = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (9, ""), (8, None), (2, " "), (7, "a b"),
        (7, "a b"), (None, "alone"), (None, "a b"), (6, "long " * 5000), (1, "long " * 5000)]
SCHEMA = "doc_id long, text string"


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def grouped(parts):
    """Which nodes share a component, by plain union of the links."""
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in parts:
        root[find(a)] = find(b)
    return {frozenset(n for n in root if find(n) == find(m)) for m in root}


@pytest.mark.parametrize("digest", [None, lambda text: F.lit("same")])
def test_exact_copies_match_brute_force(spark, digest):
    """Also with a digest that tells no texts apart: whole texts decide."""
    options = {"digest": digest} if digest else {}
    got = mark_exact_copies(spark.createDataFrame(ROWS, SCHEMA), **options).collect()
    expected = []
    for doc_id, text in ROWS:
        same = [i for i, other in ROWS if normal(other) == normal(text)]
        keep = min((i for i in same if i is not None), default=None)
        expected.append((doc_id, keep, len(same), doc_id == keep))
    key = repr
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got], key=key) == sorted(
        expected, key=key)
    if digest is None:
        by_id = {r.doc_id: r.digest for r in got}
        assert by_id[3] == hashlib.sha256(b"a b").hexdigest()


def test_dropping_copies_keeps_whole_rows_once(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumn("key", F.lit("x")).withColumn(
        "row", F.col("doc_id") * 2).withColumn("digest", F.lit(None).cast("string"))
    kept = drop_exact_copies(rows)
    assert kept.columns == rows.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normal(t) for _, t in ROWS})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_exact_copies(empty).count() == 0
    assert drop_exact_copies(empty).count() == 0
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_copies(empty).count() == 0


def test_fingerprint_follows_its_definition(spark):
    text = "The Quick brown\tfox JUMPS over É the quick brown fox"
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)]
    hashes = spark.createDataFrame([(s,) for s in shingles], "s string").select(
        F.xxhash64("s").alias("h")).collect()
    expected = sum(1 << bit for bit in range(64)
                   if 2 * sum(r.h >> bit & 1 for r in hashes) > len(shingles))
    assert fingerprint(text, 3) == expected
    assert fingerprint("", 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("One", 3) == fingerprint("one", 3) != 0


def test_close_fingerprints_lose_no_pair(spark):
    """Random fingerprints with planted neighbours, several tiles long."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 1200, dtype=np.uint64)
    near = base[:400].copy()
    for k in range(len(near)):
        for bit in rng.choice(64, k % 5, replace=False):
            near[k] ^= np.uint64(1) << np.uint64(bit)
    bits = np.unique(np.concatenate([base, near]))
    pairs = [(int(a), int(b)) for a, b in itertools.combinations(bits.view(np.int64).tolist(), 2)
             if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    rows = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    links = close_fingerprints(rows, "bits", 3)
    assert grouped((r.a, r.b) for r in links.collect()) == grouped(pairs)
    assert len(pairs) == 240  # three in five of the neighbours differ in one to three bits


def test_tile_full_of_near_copies_gives_few_links():
    tile = np.array([1 << k for k in range(60)] + [0], dtype=np.uint64)
    links = tile_links(tile, tile, 3)
    assert len(links) == len(tile) - 1 < TILE


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201)]
    roots = link_roots(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in roots:
        groups.setdefault(row.root, set()).add(row.node)
    assert set(map(frozenset, groups.values())) == grouped(p for p in links if p[0] != p[1])


def test_near_copies_match_brute_force(spark):
    """Made-up documents with one word changed, chains included, and odd rows."""
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(12):
        text = list(rng.choice(words, 300))
        for copy in range(group % 4 + 1):
            text[int(rng.integers(300))] = f"new{copy}"
            rows.append((100 - len(rows), " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \t"), (None, "only one"), (None, "only one"), (203, "x")]
    prints = [fingerprint(text or "", 3) for _, text in rows]
    near = [(a, b) for a in range(len(rows)) for b in range(len(rows))
            if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = {}
    for group in grouped(near):
        ids = [rows[k][0] for k in group if rows[k][0] is not None]
        expected |= dict.fromkeys((rows[k][0] for k in group), min(ids, default=None))
    table = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(table).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == expected
    kept = drop_near_copies(table.withColumn("bits", F.lit(1))).collect()
    assert len(kept) == len(grouped(near))
    assert {r.doc_id for r in kept} == set(expected.values())


def test_values_shared_by_many_fingerprints_lose_no_link(spark):
    rng = np.random.default_rng(6)
    # All share their lower half, so two of the four parts bring every fingerprint together.
    seeds = rng.integers(0, 1 << 31, 150, dtype=np.int64)
    flips = np.int64(1) << rng.integers(0, 31, (150, 3)).astype(np.int64)
    near = np.concatenate([seeds, seeds ^ flips[:, 0], seeds ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]])
    bits = np.unique((near << 32) | 12345)
    links = {frozenset((a, b)) for k, a in enumerate(bits) for b in bits[k + 1:] if int(a ^ b).bit_count() <= 3}
    table = spark.createDataFrame([(int(b),) for b in bits], "bits bigint")
    dealt = dealt_parts(table, 3, most=40).collect()
    tasks = {}
    for row in dealt:
        tasks.setdefault((row.part, row.value, row.block), set()).add(row.bits)
    assert max(map(len, tasks.values())) < 130
    assert all(any(link <= task for task in tasks.values()) for link in links) and links


def test_near_copies_in_split_groups(spark, monkeypatch):
    texts = [f"alpha beta gamma delta {n} " + "word " * 200 for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    whole = {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(simhash.dealt_parts, "__defaults__", (5,))
    assert {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()} == whole
