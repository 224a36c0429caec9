"""Render dialogues once per participant, that participant being the assistant.

All other speakers become users with their names, and the loss mask covers exactly what the chosen
participant said.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Roles that instruct or narrate: no dialogue is rendered from their side.
NARRATORS = ("system",)
#: A longer dialogue is rendered in parts of so many turn numbers, unless told otherwise, so no row grows without bound.
TURNS_PER_PART = 256

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """`text` with a space inside any control mark it holds, so that it can't end its own turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _with_opening(turns: DataFrame) -> DataFrame:
    """`turns`, and in each later part of a dialogue its first instruction once more."""
    said = F.struct("turn", "role", "said")
    first = (
        turns.where(F.col("role").isin(*NARRATORS))
        .groupBy("conv_id")
        .agg(F.min(F.struct("part", said.alias("opening"))).alias("first"))
        .select("conv_id", F.col("first.part").alias("opened"), "first.opening")
    )
    later = turns.select("conv_id", "part").distinct().join(first, "conv_id").where("part > opened")
    return turns.unionByName(later.select("conv_id", "part", "opening.*"))


def render_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part: `text`, and `spans` (start, end) to learn from.

    `turns` has `conv_id`, `turn`, `role` and `text`.  Turns follow their number; unnumbered ones come
    first, and turns with the same number follow role and text.  A repeated row counts once.  A turn
    without a role is an unnamed user's; one without text is empty.  Conversations without participants give no rows.
    A part covers `turns_per_part` turn numbers, and each later part starts with the dialogue's first system turn.
    Positions count characters, and a span includes the mark that closes the turn.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)).cast("int")
    turns = turns.select("conv_id", part.alias("part"), "turn", "role", F.coalesce("text", F.lit("")).alias("said")).distinct()
    speakers = (
        turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*NARRATORS))
        .select("conv_id", F.col("role").alias("assistant"))
        .distinct()
    )
    own = F.coalesce(F.col("role") == F.col("assistant"), F.lit(False))
    name = (
        F.when(own, F.lit("assistant"))
        .when(F.col("role").isin(*NARRATORS), F.col("role"))
        .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), _plain(F.col("role"))), F.lit(""))))
    )
    head = F.concat(F.lit(OPEN), name, F.lit("\n"))
    segments = _with_opening(turns).join(speakers, "conv_id").select(
        "conv_id",
        "assistant",
        "part",
        F.struct("turn", "role", "said", head.alias("head"), F.concat(_plain(F.col("said")), F.lit(CLOSE)).alias("body"), own.alias("own")).alias("segment"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (
        segments.groupBy("conv_id", "assistant", "part")
        .agg(F.sort_array(F.collect_list("segment")).alias("segments"))
        .select(
            "conv_id",
            "assistant",
            "part",
            F.size("segments").alias("n_turns"),
            F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
            F.aggregate("segments", empty, step, lambda done: done["spans"]).alias("spans"),
        )
    )
