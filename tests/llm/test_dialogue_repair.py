"""Dialogue repair against a search over every sequence of edits, in one segment and in many."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from streamfold.llm.dialogue_repair import repair_report

LEGAL = re.compile(r"(s?(ua)+)?")
BLANKS = " \t\n\x0b\x0c\r"
# Texts made up for the test: whole, cut off, blank.
TEXTS = ["Yes.", "No!", "Why?", "cut", "off. \n", "half ,", "", " \t"]


def slow_repair(turns):
    """Cheapest and ASCII-least edits of (role, text) turns, with whole edit strings for each last role."""
    ways, seen = {"": (0, "", ())}, set()

    def added(found, cost, letter, role, text):
        """All ways to put one more turn after those found."""
        return [(role[0], (way[0] + cost, way[1] + letter, (*way[2], f"{role}:{text}")))
                for last, way in found if role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[last] and role]

    def with_inserts(found):
        one = [way for role in ("user", "assistant") for way in added(found, 2, "I", role, "")]
        return found + one + [way for role in ("user", "assistant") for way in added(one, 2, "I", role, "")]

    for role, text in turns:
        gone = not text.strip(BLANKS) or (role, text) in seen
        seen.add((role, text))
        before = with_inserts(list(ways.items()))
        after = [(last, (cost + 3, audit + "D", lines)) for last, (cost, audit, lines) in before]
        if not gone:
            extra = 0 if text.rstrip(BLANKS)[-1] in ".!?" else 1
            after += added(before, extra, "K", role, text)
            after += [way for new in ("user", "assistant") for way in added(before, 2 + extra, "R", new, text)]
        ways = {last: min(way for other, way in after if other == last) for last, _ in after}
    cost, audit, lines = min(way for _, way in with_inserts(list(ways.items()))
                             if LEGAL.fullmatch("".join(line[0] for line in way[2])))
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def dialogues(count, longest, seed):
    rng = random.Random(seed)
    for conv in range(count):
        for turn in range(rng.randint(1, longest)):
            yield conv, turn, rng.choice(["user", "assistant", "system", "tool", "user", "assistant"]), rng.choice(
                [*TEXTS, f"Line {turn}.", f"Line {turn}."])


@pytest.mark.parametrize(("longest", "segment"), [(7, 1024), (14, 3)])
def test_repairs_equal_a_full_search(spark, longest, segment):
    rows = list(dialogues(150, longest, longest))
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {row.conv_id: row for row in repair_report(table.repartition(3), segment_turns=segment).collect()}
    for conv, turns in itertools.groupby(rows, key=lambda row: row[0]):
        cost, audit, digest = slow_repair([row[2:] for row in turns])
        row = found[conv]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, digest)


def test_faults_of_odd_dialogues(spark):
    # Turns made up for the test.
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "no end"), (1, 7, "assistant", "x."),
            (None, None, None, None), (2, 0, "assistant", "Hello."), (3, 5, "system", "Be kind.")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    known = spark.createDataFrame([(1,), (9,), (1,), (None,)], "conv_id int")
    found = {row.conv_id: tuple(row)[1:7] for row in repair_report(table.withColumn("position", table.turn), known).collect()}
    assert found == {1: (3, 0, 1, 1, 2, 6), 9: (0,) * 6, None: (0, 1, 0, 0, 0, 3)}
    audits = {row.conv_id: row.audit for row in repair_report(table).collect()}
    assert audits == {1: "KDDK", 2: "IK", 3: "D", None: "D"}
    assert repair_report(table.limit(0)).count() == 0


def test_one_dialogue_with_most_turns(spark):
    rows = [(7, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(5000)]
    rows[2500:2501] = []
    rows += [(conv, 0, "user", "Hi.") for conv in range(100, 150)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    row = repair_report(table, segment_turns=100).where("conv_id = 7").first()
    assert (row.gaps, row.cost, row.illegal) == (1, 2, 1)
    assert row.audit == "K" * 2500 + "I" + "K" * 2499
