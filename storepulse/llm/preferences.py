"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """The turns of one side in order; repeated rows count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_set(F.when(F.col("side") == side, turn)))
    return F.transform(turns, lambda turn: turn.dropFields("turn"))


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def format_preferences(turns: DataFrame, key: str = "pair_id") -> DataFrame:
    """One row per pair: the key, the shared prompt and the two masked completions.

    ``turns`` has the key, side ("chosen" or "rejected"), turn (a number that
    orders the turns), role and text.  The longest run of turns with which both
    sides begin is rendered once, as the prompt.  Each completion is a list of
    rendered turns, and ``trained`` marks those by the assistant; the loss of
    the others is masked.

    Turns of one side with the same number follow each other by role, then text,
    and repeated rows count once.  A missing role counts as user and a missing text as empty.  Of sides that
    are equal, or where one continues the other, a completion has no turns.
    Rows without a key are left out.
    """
    sides = turns.filter(F.col(key).isNotNull()).groupBy(key).agg(
        _turns("chosen").alias("chosen"), _turns("rejected").alias("rejected"))
    differs = F.array_position(
        F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    shared = sides.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(
        F.least(F.size("chosen"), F.size("rejected"))).cast("int"))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("shared") + 1, F.size(side))
        return F.transform(rest, lambda turn: F.struct(
            _render(turn).alias("text"), (turn["role"] == "assistant").alias("trained"))).alias(side)

    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("shared")), _render), "")
    return shared.select(key, prompt.alias("prompt"), completion("chosen"), completion("rejected"))
