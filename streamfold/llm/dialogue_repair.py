"""The cheapest repair of damaged dialogues: system?, then user and assistant in turn.

A turn can be kept, given the other role or deleted, and empty turns can be inserted; every edit
has a cost, and of equally cheap repairs the one whose edit letters come first in ASCII order is
taken. While a dialogue is read, all that matters about the part before is which of four states
it ended in: nothing yet, system, user or assistant. Hirschberg's method finds the repair in
little memory: costs of reaching each state by the middle from the front, and of finishing from
each state from the back, give the state to cross the middle in; then each half is repaired the
same way between its two known states.

A very long dialogue is cut into segments. A segment boils down to the cost of getting from each
state to each other, so the same method picks the states between segments, and the segments are
then repaired apart from one another, in different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.scratch import stored
from streamfold.operators.versions import number_versions

BLANKS = " \t\n\x0b\x0c\r"
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: States that may follow each state.
NEXT = {EMPTY: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Empty turns to add after the last turn when it leaves a state.
CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
RETAG, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 40
SEGMENT_TURNS = 1024
TABLE_TYPE = "array<array<struct<cost: bigint, rank: bigint>>>"
PATH_TYPE = "struct<cost: bigint, states: array<int>>"
EDITS_TYPE = "array<struct<inserted: array<string>, edit: string, role: string>>"


class Reach(NamedTuple):
    """Cost of getting to a state, and the place of its edit letters among those to other states."""

    cost: int
    rank: int


#: How each of the four states is reached from one state, and a table of that for all four.
Vector = tuple[Reach, ...]
Table = tuple[Vector, ...]
NOWHERE = Reach(NEVER, 0)


@lru_cache(maxsize=None)
def turn_edits(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edit of one turn for each pair of states before and after: its cost and letters.

    A kind is the initial of the turn's role, in upper case if its text is cut off, or ``-`` for
    a turn that has to go.
    """
    found: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int, cost: int, letters: str) -> None:
        found[before, after] = min(found.get((before, after), (NEVER, "")), (cost, letters))

    own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind.lower())
    extra = TRUNCATED if kind.isupper() else 0
    for before in STATES:
        offer(before, before, DELETE, "D")
        for role, cost, letter in ((own, 0, "K"), (USER, RETAG, "R"), (ASSISTANT, RETAG, "R")):
            if kind == "-" or role is None:
                continue
            if role in NEXT[before]:
                offer(before, role, cost + extra, letter)
            elif role != SYSTEM:
                offer(before, role, cost + extra + INSERT, "I" + letter)
    return found


def ranked(costs: Sequence[int], letters: Sequence) -> Vector:
    """Costs beside the places of their letters in order; unreachable states come last."""
    order = sorted({key for cost, key in zip(costs, letters, strict=True) if cost < NEVER})
    return tuple(Reach(cost, order.index(key)) if cost < NEVER else NOWHERE
                 for cost, key in zip(costs, letters, strict=True))


@lru_cache(maxsize=None)
def turn_table(kind: str) -> Table:
    edits = turn_edits(kind)
    return tuple(ranked(*zip(*(edits.get((before, after), (NEVER, "")) for after in STATES), strict=True))
                 for before in STATES)


@lru_cache(maxsize=1 << 16)
def follow(vector: Vector, table: Table) -> tuple[int, Vector]:
    """The vector after one more step, and the cost that all its states have in common.

    Taking out the common cost leaves few different vectors, so most steps are remembered.
    """
    best = []
    for after in STATES:
        best.append(min((reach.cost + table[before][after].cost, (reach.rank, table[before][after].rank))
                        for before, reach in enumerate(vector)))
    costs, letters = zip(*((min(cost, NEVER), key) for cost, key in best), strict=True)
    common = min(costs)
    return common, ranked([cost - common if cost < NEVER else cost for cost in costs], letters)


def sweep(steps: Sequence[Table], start: int) -> tuple[int, Vector]:
    """Common cost and vector of all states after the steps, from one state before them."""
    total, vector = 0, tuple(Reach(0, 0) if state == start else NOWHERE for state in STATES)
    for step in steps:
        common, vector = follow(vector, step)
        total += common
    return total, vector


@lru_cache(maxsize=1 << 16)
def precede(costs: tuple[int, ...], table: Table) -> tuple[int, ...]:
    """Costs of finishing from each state, one step earlier, less what they have in common."""
    earlier = [min(NEVER, *(reach.cost + cost for reach, cost in zip(row, costs, strict=True)))
               for row in table]
    return tuple(cost - min(earlier) if cost < NEVER else cost for cost in earlier)


def crossings(steps: Sequence[Table], start: int, end: int) -> Iterator[int]:
    """The states after each step but the last on the best way from ``start`` to ``end``.

    Two ways from one state to different ones never have the same letters, and letters up to the
    middle decide before later ones do, so costs are all that is needed from the back.
    """
    if len(steps) < 2:
        return
    middle = len(steps) // 2
    _, front = sweep(steps[:middle], start)
    back = tuple(0 if state == end else NEVER for state in STATES)
    for step in reversed(steps[middle:]):
        back = precede(back, step)
    crossing = min(STATES, key=lambda state: (front[state].cost + back[state], front[state].rank))
    yield from crossings(steps[:middle], start, crossing)
    yield crossing
    yield from crossings(steps[middle:], crossing, end)


def segment_table(kinds: str) -> Table:
    """All ways through a segment as one step."""
    steps = [turn_table(kind) for kind in kinds]
    rows = []
    for start in STATES:
        total, vector = sweep(steps, start)
        rows.append(tuple(reach._replace(cost=reach.cost + total) if reach.cost < NEVER else reach
                          for reach in vector))
    return tuple(rows)


@lru_cache(maxsize=1 << 14)
def best_path(tables: tuple[Table, ...]) -> tuple[int, list[int]]:
    """The least cost of a whole dialogue and the states before, between and after its segments."""
    total, vector = sweep(tables, EMPTY)
    cost, _, _, end = min((reach.cost + INSERT * len(CLOSING[state]), reach.rank, CLOSING[state], state)
                          for state, reach in enumerate(vector))
    return cost + total, [EMPTY, *crossings(tables, EMPTY, end), end]


@lru_cache(maxsize=1 << 14)
def edits_between(kinds: str, start: int, end: int, last: bool) -> list[dict]:
    """The edits of a segment's turns, then one entry for turns added at the very end, if any."""
    found, before = [], start
    for kind, after in zip(kinds, [*crossings([turn_table(k) for k in kinds], start, end), end], strict=True):
        letters = turn_edits(kind)[before, after][1]
        inserted = [ROLES[USER if after == ASSISTANT else ASSISTANT]] if letters[0] == "I" else []
        found.append({"inserted": inserted, "edit": letters[-1],
                      "role": ROLES[after] if letters[-1] == "R" else None})
        before = after
    if last and CLOSING[end]:
        found.append({"inserted": ["user", "assistant"][-len(CLOSING[end]):], "edit": "", "role": None})
    return found


def segment_tables(kinds: pa.Array) -> pa.Array:
    tables = [[[reach._asdict() for reach in row] for row in segment_table(k.as_py())] for k in kinds]
    return pa.array(tables, pa.list_(pa.list_(pa.struct([("cost", pa.int64()), ("rank", pa.int64())]))))


def best_paths(tables: pa.Array) -> pa.Array:
    paths = [best_path(tuple(tuple(tuple(Reach(**reach) for reach in row) for row in table)
                             for table in dialogue.as_py())) for dialogue in tables]
    return pa.array([{"cost": cost, "states": states} for cost, states in paths],
                    pa.struct([("cost", pa.int64()), ("states", pa.list_(pa.int32()))]))


def segment_edits(kinds: pa.Array, start: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in (kinds, start, end, last)), strict=True)
    return pa.array([edits_between(*row) for row in rows],
                    pa.list_(pa.struct([("inserted", pa.list_(pa.string())), ("edit", pa.string()),
                                        ("role", pa.string())])))


def initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def numbered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its ``position`` in the dialogue, by number (nulls first), then role and text.

    Null roles and texts count as empty, and turns without a dialogue id form one dialogue.
    ``dialogue`` holds the id in a struct, which also joins on null. The rows are stored.
    """
    rows = turns.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("dialogue"),
                        F.col(f"`{turn_col}`").alias("turn"),
                        F.coalesce(f"`{role_col}`", F.lit("")).alias("role"),
                        F.coalesce(f"`{text_col}`", F.lit("")).alias("text"))
    return stored(number_versions(rows, ["dialogue"], ["turn", "role", "text"], name="position",
                                  descending=False, previous=["turn", "role"]), "numbered_turns")


def examined_turns(rows: DataFrame) -> DataFrame:
    """Numbered turns with their ``fault`` and whether their role may not follow the last (``illegal``).

    The first fault that applies counts: ``blank``, ``duplicate`` (an earlier turn has the same
    role and text) or ``truncated`` (the last visible character ends no sentence).
    """
    # Only positions and digests travel to find repeated turns, and a common turn is combined early.
    firsts = (rows.groupBy("dialogue", F.sha2(F.to_json(F.struct("role", "text")), 256))
              .agg(F.min("position").alias("position")).select("dialogue", "position", F.lit(True).alias("first")))
    visible = F.rtrim("text", F.lit(BLANKS))
    pair = F.concat(initial(F.col("previous_role")), initial(F.col("role")))
    return (rows.select("dialogue", "turn", "role", "position",
                        (visible == "").alias("blank"),
                        (~F.substring(visible, -1, 1).isin(".", "!", "?")).alias("truncated"),
                        ((F.col("position") > 1) & ~pair.isin("su", "ua", "au")).alias("illegal"),
                        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("previous_turn")))
                        .alias("new_turn"))
            .join(firsts, ["dialogue", "position"], "left")
            .withColumn("fault", F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
                        .when(F.col("truncated"), "truncated"))
            .select("dialogue", "position", "turn", "role", "fault", "illegal", "new_turn"))


def planned_edits(examined: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row for each segment: ``dialogue``, ``segment``, ``cost`` of the whole dialogue and ``edits``."""
    role = initial(F.col("role"))
    known = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    table_of, path_of = F.arrow_udf(segment_tables, TABLE_TYPE), F.arrow_udf(best_paths, PATH_TYPE)
    edits_of = F.arrow_udf(segment_edits, EDITS_TYPE)
    segments = stored(
        examined.groupBy("dialogue", F.expr(f"(position - 1) div {segment_turns}").alias("segment"))
        .agg(F.array_sort(F.collect_list(F.struct("position", kind.alias("kind")))).alias("turns"))
        .select("dialogue", "segment", F.array_join("turns.kind", "").alias("kinds")), "segments")
    paths = (segments.select("dialogue", "segment", table_of("kinds").alias("table"))
             .groupBy("dialogue").agg(F.array_sort(F.collect_list(F.struct("segment", "table"))).alias("tables"))
             .select("dialogue", path_of("tables.table").alias("path"))
             .select("dialogue", "path.cost", F.expr("size(path.states) - 2").alias("final"),
                     F.posexplode(F.expr("transform(slice(path.states, 1, size(path.states) - 1), (state, i) ->"
                                         " named_struct('enter', state, 'leave', path.states[i + 1]))"))
                     .alias("segment", "states")))
    return (segments.join(paths, ["dialogue", "segment"])
            .select("dialogue", "segment", "cost",
                    edits_of("kinds", "states.enter", "states.leave", F.col("segment") == F.col("final"))
                    .alias("edits")))


def repaired_turns(rows: DataFrame, edits: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """The turns of the repaired dialogues: ``dialogue``, ``position``, ``place``, ``role``, ``text``.

    Turns inserted before one have its position and come first by ``place``.
    """
    each = (edits.select("dialogue", "segment", F.posexplode("edits").alias("at", "change"))
            .select("dialogue", (F.col("segment") * segment_turns + F.col("at") + 1).cast("int").alias("position"),
                    "change"))
    added = F.transform("change.inserted", lambda role: F.struct(role.alias("role"), F.lit("").alias("text")))
    own = F.array(F.struct(F.coalesce("change.role", "role").alias("role"), F.col("text")))
    return (each.join(rows.select("dialogue", "position", "role", "text"), ["dialogue", "position"], "left")
            .select("dialogue", "position", F.posexplode(
                F.when(F.col("change.edit").isin("K", "R"), F.concat(added, own)).otherwise(added))
                .alias("place", "turn"))
            .select("dialogue", "position", "place", "turn.role", "turn.text"))


def dialogue_digests(turns: DataFrame) -> DataFrame:
    """sha256 of each dialogue's ``role:text`` lines, read in order without holding the dialogue."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for dialogue, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if running is None or dialogue != current:
                    done += [(current, running.hexdigest())] if running else []
                    current, running = dialogue, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield record(done, batch.schema)
        if running:
            yield record([(current, running.hexdigest())], batch.schema)

    def record(done: list, schema: pa.Schema) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[0] for row in done], schema.field("dialogue").type),
                                pa.array([row[1] for row in done], pa.string())], ["dialogue", "digest"])

    ordered = turns.repartition("dialogue").sortWithinPartitions("dialogue", "position", "place")
    return (ordered.select("dialogue", "role", "text")
            .mapInArrow(digests, f"dialogue {turns.schema['dialogue'].dataType.simpleString()}, digest string"))


def repair_report(turns: DataFrame, dialogues: DataFrame | None = None, id_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                  segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row for each dialogue: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and last, ``illegal`` turns whose role
    may not follow the one before. ``audit`` has a letter for each edit: K keep, R give the other
    role, D delete, I insert. Dialogues of ``dialogues`` that have no turns get zeros, an empty
    audit and the digest of an empty text.
    """
    rows = numbered_turns(turns, id_col, turn_col, role_col, text_col)
    examined = examined_turns(rows)
    edits = stored(planned_edits(examined, segment_turns), "edits")
    count = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = examined.groupBy("dialogue").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                                              *count.values(), F.count_if("illegal").alias("illegal"))
    letters = F.array_join(F.transform("edits", lambda change: F.concat(
        F.repeat(F.lit("I"), F.size(change["inserted"])), change["edit"])), "")
    audits = (edits.groupBy("dialogue").agg(F.max("cost").alias("cost"), F.array_sort(F.collect_list(
        F.struct("segment", letters.alias("letters")))).alias("parts"))
        .select("dialogue", "cost", F.array_join("parts.letters", "").alias("audit")))
    digests = dialogue_digests(repaired_turns(rows, edits, segment_turns))
    found = faults.join(audits, "dialogue").join(digests, "dialogue", "left")
    if dialogues is not None:
        known = dialogues.select(F.struct(F.col(f"`{id_col}`").alias("id")).alias("dialogue")).distinct()
        found = known.join(found, "dialogue", "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(F.col("dialogue.id").alias(id_col),
                        *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
