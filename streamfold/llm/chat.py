"""Chat training text from dialogues of any number of speakers, once from each one's view.

For every speaker the dialogue is rendered with that speaker as the assistant and everybody
else as a user with a name; only the assistant's words are marked for training. Built-in
functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.scratch import stored
from streamfold.operators.versions import number_versions

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
NARRATOR = "system"


def plain(text: Column) -> Column:
    """The text with a blank inside anything that looks like a turn marker; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|", "< |")


def perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 speaker_col: str = "role", text_col: str = "text",
                 part_turns: int = 256) -> DataFrame:
    """One row for each part of a conversation and each speaker of the whole conversation.

    Returns the conversation's id, ``part``, ``speaker``, the rendered ``text``, ``mask`` (start
    and length of every stretch to train on, in characters) and ``turns``, how many turns the
    text holds. The narrator ``system`` keeps that role in every view and gets none of its own.

    A part holds ``part_turns`` turns that follow each other, whatever their numbers, so an endless
    conversation is never gathered in one place; ordinary ones have a single part 0. Later parts
    begin with all that the narrator said before them, and a speaker who is silent in a part has an
    empty mask there. Rows that repeat entirely count once; several texts under one turn number
    follow each other by speaker and text. A turn without a conversation or number cannot be placed
    and is rendered by itself (``part`` null). A null speaker is named ``unknown``, and null texts
    are empty turns. An empty table gives an empty result, and other columns are not read.
    """
    rows = stored(turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        plain(F.coalesce(F.nullif(F.col(speaker_col), F.lit("")), F.lit("unknown"))).alias("speaker"),
        plain(F.col(text_col)).alias("text")).distinct(), "turns")
    said = F.struct("turn", "speaker", "text")
    told = F.col("speaker") == NARRATOR
    alone = F.col("conversation").isNull() | F.col("turn").isNull()
    placed = rows.where(~alone)

    def part_at(position: Column) -> Column:
        return F.floor((position - 1) / part_turns)

    parts = (number_versions(placed, ["conversation"], ["turn", "speaker", "text"], name="position",
                             descending=False)
             .groupBy("conversation", part_at(F.col("position")).alias("part"))
             .agg(F.array_sort(F.collect_list(said)).alias("said")))
    # One row for each part, so that the parts of a long conversation stay spread over the tasks.
    casts = (placed.groupBy("conversation")
             .agg(F.collect_set(F.when(~told, F.col("speaker"))).alias("speakers"),
                  F.array_sort(F.collect_set(F.when(told, said))).alias("told"),
                  part_at(F.count(F.lit(1))).alias("last"))
             .select("conversation", "speakers", "told",
                     F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part")))
    before = F.filter("told", lambda turn: turn < F.col("said")[0])
    views = (parts.join(casts, ["conversation", "part"])
             .select("conversation", "part", F.concat(before, "said").alias("said"),
                     F.explode("speakers").alias("own"))
             .unionByName(rows.where(alone & ~told).select(
                 "conversation", F.lit(None).cast("long").alias("part"), F.array(said).alias("said"),
                 F.col("speaker").alias("own"))))

    def head(turn: Column) -> Column:
        role = (F.when(turn["speaker"] == F.col("own"), "assistant")
                .when(turn["speaker"] == NARRATOR, NARRATOR)
                .otherwise(F.concat(F.lit("user name="), turn["speaker"])))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    rendered = views.withColumn("pieces", F.transform("said", lambda turn: F.struct(
        head(turn).alias("head"), F.concat(turn["text"], F.lit(TURN_END)).alias("body"),
        (turn["speaker"] == F.col("own")).alias("learn"))))
    sizes = rendered.withColumn("sizes", F.transform(
        "pieces", lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + 1))
    spans = F.transform("pieces", lambda p, i: F.struct(
        (F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda total, size: total + size)
         + F.char_length(p["head"])).alias("start"),
        F.char_length(p["body"]).alias("length"), p["learn"].alias("learn")))
    return sizes.select(
        F.col("conversation").alias(conversation_col), "part", F.col("own").alias("speaker"),
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n"),
                 F.lit("\n")).alias("text"),
        F.transform(F.filter(spans, lambda s: s["learn"]),
                    lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("mask"),
        F.size("said").alias("turns"))
