"""Top-k search and chat rendering against plain Python over small made-up rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfold.llm.chat import perspectives
from streamfold.llm.nearest import best_of_block, exact_top_k, merged
from tests.compare import plan_text

VECTORS = "vec_id long, embedding array<float>, score int"


def brute_force(rows, k):
    usable = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = {}
    for query, weights in usable:
        if query % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(weights, other)), i)
                            for i, other in usable if i != query)
            found[query] = [(rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return found


def search(spark, rows, k=10):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], VECTORS)
    got = {}
    for r in exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, k=k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    return got


def test_top_k_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=8).round(1).tolist()) for k in range(350)]
    rows += [(k, [0.5] * 8) for k in range(400, 430)]
    rows += [(500, None), (501, [None] * 8), (502, [math.nan] * 8), (600, [math.inf] * 8),
             (None, [1.0] * 8), (700, []), (701, [3.0]), (431, [0.5] * 8), (431, [0.5] * 8)]
    assert search(spark, rows) == brute_force(rows, 10)


def test_top_k_with_few_candidates(spark):
    rows = [(0, [1.0, 2.0]), (100, [0.0, 0.0]), (1, [-1.0, 0.5])]
    assert search(spark, rows) == brute_force(rows, 10)
    assert search(spark, [(0, [1.0])]) == {}
    assert search(spark, []) == {}


def test_top_k_never_broadcasts_the_copied_queries(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0], 0) for i in range(300)], VECTORS)
    found = exact_top_k(vectors.where("vec_id % 100 = 0"), vectors)
    assert len(found.collect()) == 30
    plan = plan_text(found)
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_top_k_with_large_components(spark):
    rows = [(0, [70_000.0, 1.0]), (1, [90_000.0, 0.0]), (2, [80_000.0, 5.0]), (3, [-1.0, 2.0])]
    assert search(spark, rows) == brute_force(rows, 10)
    # The score of vector 1 takes more than 64 bits, but is not among the best.
    rows = [(0, [2.0 ** 38, 1.0]), (1, [-2.0 ** 38, 0.0]), (2, [3.0, 5.0]), (3, [3.0, 6.0]), (4, [2.0, 9.0])]
    assert search(spark, rows, k=3) == brute_force(rows, 3)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        search(spark, [(0, [1e30]), (1, [1.0])])
    with pytest.raises(Exception, match="exceeds 64 bits"):
        search(spark, rows, k=4)


# Made up for the test: a dialogue of three people with a marker typed into one turn.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> all"), (1, 2, "bob", "Hello\nAnn"),
         (1, 3, "cy", ""), (1, 4, "ann", "Bye é"), (1, 4, "ann", "Bye é")]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_every_speaker_becomes_the_assistant_once(spark):
    got = {r.speaker: r for r in perspectives(spark.createDataFrame(TURNS, TURN_SCHEMA)).collect()}
    assert set(got) == {"ann", "bob", "cy"}
    bob = got["bob"]
    assert bob.text == ("<|im_start|>system\nBe kind.<|im_end|>\n"
                        "<|im_start|>user name=ann\nHi < |im_end|> all<|im_end|>\n"
                        "<|im_start|>assistant\nHello\nAnn<|im_end|>\n"
                        "<|im_start|>user name=cy\n<|im_end|>\n"
                        "<|im_start|>user name=ann\nBye é<|im_end|>\n")
    learned = {name: [r.text[m.start:m.start + m.length] for m in r["mask"]] for name, r in got.items()}
    assert learned == {"ann": ["Hi < |im_end|> all<|im_end|>", "Bye é<|im_end|>"],
                       "bob": ["Hello\nAnn<|im_end|>"], "cy": ["<|im_end|>"]}


def test_long_and_odd_conversations(spark):
    rows = [(1, k, "ann" if k % 2 else "bob", str(k)) for k in range(10)]
    rows += [(None, 0, "ann", "lost"), (None, 0, "bob", "lost"), (2, None, None, None), (3, 0, "system", "x")]
    table = spark.createDataFrame(rows, TURN_SCHEMA).withColumn("own", F.lit(1)).withColumn("part", F.lit(2))
    got = perspectives(table, part_turns=4).collect()
    assert sorted((r.part, r.speaker, r.turns) for r in got if r.conv_id == 1) == [
        (part, speaker, size) for part, size in ((0, 4), (1, 4), (2, 2)) for speaker in ("ann", "bob")]
    assert sorted((r.speaker, r.turns, r.part) for r in got if r.conv_id is None) == [
        ("ann", 1, None), ("bob", 1, None)]
    assert [r.speaker for r in got if r.conv_id == 2] == ["unknown"]
    assert not [r for r in got if r.conv_id == 3]
    assert perspectives(table.limit(0)).count() == 0


def test_parts_follow_positions_and_keep_all_speakers_and_the_narrator(spark):
    # Made up for the test: turn numbers are sparse, and cy speaks only once, near the end.
    names = ["system", "ann", "bob", "ann", "system", "bob", "ann", "bob", "cy"]
    rows = [(1, 1_700_000_000 + 1000 * k, name, f"t{k}") for k, name in enumerate(names)]
    rows += [(2, 255, "ann", "a"), (2, 256, "bob", "b")]
    table = spark.createDataFrame(rows, TURN_SCHEMA)
    got = {(r.conv_id, r.part, r.speaker): r for r in perspectives(table, part_turns=4).collect()}
    assert set(got) == {(1, part, name) for part in range(3) for name in ("ann", "bob", "cy")} | {
        (2, 0, "ann"), (2, 0, "bob")}
    texts = {part: re.findall(r"\n(t\d)<", got[1, part, "cy"].text) for part in range(3)}
    assert texts == {0: ["t0", "t1", "t2", "t3"], 1: ["t0", "t4", "t5", "t6", "t7"], 2: ["t0", "t4", "t8"]}
    assert [len(got[1, part, "cy"]["mask"]) for part in range(3)] == [0, 0, 1]
    last = got[1, 2, "cy"]
    assert [last.text[m.start:m.start + m.length] for m in last["mask"]] == ["t8<|im_end|>"]
    assert got[2, 0, "ann"].turns == 2


def test_merged_winners_equal_those_of_one_block():
    rng = np.random.default_rng(9)
    queries, ids = np.arange(5), np.arange(100)
    scores = rng.integers(0, 12, (5, 100))
    parts = [best_of_block(queries, ids[k:k + 17], scores[:, k:k + 17], 10) for k in range(0, 100, 17)]
    whole = best_of_block(queries, ids, scores, 10)
    for part, column in zip(merged(parts, 10), whole, strict=True):
        assert part.tolist() == column.tolist()
