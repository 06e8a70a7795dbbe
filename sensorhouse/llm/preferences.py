"""Formatting preference pairs for chat training.

A pair holds a chosen and a rejected conversation that begin alike.  The turns
they share are rendered once, as the prompt.  What follows is rendered per side
as a completion, with the spans of the assistant's own words, so that a trainer
can mask everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(table: DataFrame, pair: str) -> DataFrame:
    """One row per pair: its turns in order, null roles and texts read as empty."""
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return table.select(F.col(pair).alias("pair"), turn.alias("said")).groupBy("pair").agg(
        F.sort_array(F.collect_list("said")).alias("turns")
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), turn["text"], F.lit("\n"))), "")


def _spans(turns: Column, trained_role: str) -> Column:
    """Half-open character spans of the trained role's texts in the rendered turns, each with its line break."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"]) + 1
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        spans = F.when(turn["role"] == trained_role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, *, pair: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """Render preference pairs from two tables of turns (``pair``, turn, role, text).

    Returns one row per pair found in both tables: ``pair``, shared_turns,
    prompt, chosen, rejected, chosen_spans and rejected_spans.  Two turns are
    the same when role and text are.  Pairs that do not differ have empty
    completions.  Null roles and texts count as empty, repeated turns are kept
    in order of turn, role and text, and turns without a pair id are left out.
    Pairs missing on one side, and empty tables, give no rows.  Other columns
    are not read.
    """
    sides = _turns(chosen.where(F.col(pair).isNotNull()), pair).withColumnRenamed("turns", "good").join(
        _turns(rejected.where(F.col(pair).isNotNull()), pair).withColumnRenamed("turns", "bad"), "pair"
    )
    same = F.zip_with(
        "good", "bad", lambda one, other: F.coalesce((one["role"] == other["role"]) & (one["text"] == other["text"]), F.lit(False))
    )
    # Where the sides first differ; past the end if they never do.
    at = F.array_position(same, False)
    shared = F.when(at == 0, F.size(same)).otherwise(at - 1).cast("int")
    split = sides.select("pair", "good", "bad", shared.alias("shared"))
    rest = {side: F.slice(side, F.col("shared") + 1, F.size(side)) for side in ("good", "bad")}
    return split.select(
        F.col("pair").alias(pair),
        F.col("shared").cast("long").alias("shared_turns"),
        _rendered(F.slice("good", F.lit(1), F.col("shared"))).alias("prompt"),
        _rendered(rest["good"]).alias("chosen"),
        _rendered(rest["bad"]).alias("rejected"),
        _spans(rest["good"], trained_role).alias("chosen_spans"),
        _spans(rest["bad"], trained_role).alias("rejected_spans"),
    )
