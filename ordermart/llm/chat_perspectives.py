"""Conversations retold from each participant's point of view, for training.

For every participant, that speaker becomes the assistant and all others named
users, and a mask marks the characters that the assistant says.  A dialogue
with three speakers so gives three training examples.  Turns of the system stay what they are.

The work is DataFrame operations throughout.  A conversation is rendered in
parts of ``PART_TURNS`` turns, so one that holds a large share of all turns is
spread over many tasks; short ones are one part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256
SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """Text that can't be read as a mark of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation, participant and part.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``speaker``, ``part``, ``messages`` (``role``, ``name``, ``text``), the rendered
    ``text``, and ``mask``: runs of characters (``chars``) that count for the loss (``train``) or don't, in
    order, which together are as long as ``text``.

    A NULL text is an empty message.  A turn without a speaker stays in the
    dialogue as a user without a name, who has no perspective of their own.
    Repeated rows count once; turns with the same number are ordered by speaker
    and text, and turns without one come first.  A conversation in which only the system speaks has
    no row.  A NULL ``conv_id`` is a conversation like any other.
    """
    rows = turns.select("conv_id", "turn", F.col("role").alias("name"), "text").distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long")
    parts = rows.groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("turn", "name", "text"))).alias("turns"))
    speakers = rows.where(F.col("name") != SYSTEM).select("conv_id", F.col("name").alias("speaker")).distinct()
    views = parts.alias("p").join(speakers.alias("s"), F.col("p.conv_id").eqNullSafe(F.col("s.conv_id"))).select("p.*", "speaker")

    def message(turn: Column) -> Column:
        own = F.coalesce(turn["name"] == F.col("speaker"), F.lit(False))
        system = F.coalesce(turn["name"] == SYSTEM, F.lit(False))
        role = F.when(own, "assistant").when(system, SYSTEM).otherwise("user")
        name = F.when(~own & ~system, turn["name"])
        return F.struct(role.alias("role"), name.alias("name"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    def head(m: Column) -> Column:
        name = F.when(m["name"].isNotNull(), F.concat(F.lit(" name="), _harmless(m["name"]))).otherwise("")
        return F.concat(F.lit(START), m["role"], name, F.lit("\n"))

    def body(m: Column) -> Column:
        return F.concat(_harmless(m["text"]), F.lit(END))

    def runs(m: Column) -> Column:
        spoken = m["role"] == "assistant"
        return F.array(
            F.struct(F.length(head(m)).alias("chars"), F.lit(False).alias("train")),
            F.struct(F.length(body(m)).alias("chars"), spoken.alias("train")),
            F.struct(F.lit(1).alias("chars"), F.lit(False).alias("train")),
        )

    return views.withColumn("messages", F.transform("turns", message)).select(
        "conv_id", "speaker", "part", "messages",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), body(m), F.lit("\n"))), "").alias("text"),
        F.flatten(F.transform("messages", runs)).alias("mask"),
    )
