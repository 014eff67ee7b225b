"""Format preference pairs: one prompt, and a chosen and a rejected completion with masks.

The prompt is the longest run of turns that both conversations start with, rendered once.
All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered, before and after its text.
TURN_START, TURN_END = "<|{role}|>\n", "\n"


def _segments(turns: Column) -> Column:
    """Marker, text and end of every turn; only what the assistant says is trained on."""
    before, after = TURN_START.split("{role}")
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                piece(F.concat(F.lit(before), F.coalesce(t["role"], F.lit("")), F.lit(after)), F.lit(False)),
                piece(F.concat(F.coalesce(t["text"], F.lit("")), F.lit(TURN_END)), t["role"].eqNullSafe(F.lit("assistant"))),
            ),
        )
    )


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: id, ``prompt_turns``, ``prompt``, ``chosen`` and ``rejected``.

    ``turns`` has the columns of a conversation (turn, role, text), the pair's id, and
    ``side``, which is ``chosen`` or ``rejected``. A completion is a list of segments
    ``(text, trained)``; joined, they are the rendered rest of the conversation. Repeated
    rows count once. Null roles and texts render as empty and equal each other. Turns with
    equal numbers follow each other by role and text; null numbers come first. A side
    without turns, or one that the other continues, has no segments.
    """
    side = lambda name: F.sort_array(
        F.collect_set(F.when(F.col("side") == name, F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
    )
    both = turns.where(F.col("side").isin("chosen", "rejected")).groupBy(pair_col).agg(side("chosen").alias("a"), side("rejected").alias("b"))
    same = F.zip_with(
        "a", "b",
        lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    first = F.array_position(same, F.lit(False))
    shared = both.withColumn("prompt_turns", F.when(first > 0, first - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda name: _segments(F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0))))
    prompt = F.array_join(F.transform(_segments(F.slice("a", F.lit(1), F.col("prompt_turns"))), lambda s: s["text"]), "")
    return shared.select(pair_col, "prompt_turns", prompt.alias("prompt"), rest("a").alias("chosen"), rest("b").alias("rejected"))
