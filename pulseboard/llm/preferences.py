"""Preference pairs rendered for training.

Two versions of a conversation, one chosen and one rejected, share their first
turns. The longest common run of them is rendered once as the prompt, and what
follows becomes two completions. A mask tells which characters of each completion
the assistant wrote, and hence which are trained on.

Everything here is column expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands around a turn's text; the role goes between the first two.
OPENING, MIDDLE, CLOSING = "<|turn|>", "\n", "<|end|>\n"

SPANS = "array<struct<start: long, end: long>>"


def in_turns(rows: DataFrame, name: str) -> DataFrame:
    """Each conversation's distinct turns in order, as one array."""
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        rows.select("conv_id", turn.alias("t"))
        .distinct()
        .groupBy("conv_id")
        .agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: t.dropFields("turn")).alias(name))
    )


def rendered(turns: Column) -> Column:
    parts = F.transform(
        turns,
        lambda t: F.concat(F.lit(OPENING), t["role"], F.lit(MIDDLE), t["text"], F.lit(CLOSING)),
    )
    return F.array_join(parts, "")


def trained(turns: Column, role: str) -> Column:
    """Spans, in characters of the rendered turns, of a role's texts and their closings."""

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + len(OPENING) + len(MIDDLE)
        end = start + F.length(turn["text"]) + len(CLOSING)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(turn["role"] == role, F.concat(state["spans"], span))
            .otherwise(state["spans"])
            .alias("spans"),
        )

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, nothing, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, role: str = "assistant") -> DataFrame:
    """Pair the chosen and the rejected version of every conversation.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.
    Returns ``conv_id``, ``prompt_turns`` (how many turns are shared), ``prompt``,
    ``chosen`` and ``rejected`` (the rendered completions), and ``chosen_mask`` and
    ``rejected_mask`` (spans written by ``role``, the end exclusive).

    Versions are compared by role and text. If one is the start of the other, its
    completion is empty; both are if the versions are equal. Repeated rows count once;
    turns that share a number are ordered by role and text; a null turn number comes
    first; null roles and texts are empty. A conversation that only one table has, or
    whose id is null, makes no pair. Other columns are ignored.
    """
    pairs = in_turns(chosen, "a").join(in_turns(rejected, "b"), "conv_id")
    differs = F.zip_with("a", "b", lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, F.lit(True))
    shared = F.when(first > 0, first - 1).otherwise(F.size("a").cast("long"))
    split = pairs.withColumn("prompt_turns", shared)

    def after(side: str) -> Column:
        start = (F.col("prompt_turns") + 1).cast("int")
        return F.slice(side, start, F.greatest(F.size(side), F.lit(1)))

    parts = split.select(
        "conv_id",
        "prompt_turns",
        F.slice("a", F.lit(1), F.col("prompt_turns").cast("int")).alias("both"),
        after("a").alias("a"),
        after("b").alias("b"),
    )
    return parts.select(
        "conv_id",
        "prompt_turns",
        rendered(F.col("both")).alias("prompt"),
        rendered(F.col("a")).alias("chosen"),
        rendered(F.col("b")).alias("rejected"),
        trained(F.col("a"), role).alias("chosen_mask"),
        trained(F.col("b"), role).alias("rejected_mask"),
    )
