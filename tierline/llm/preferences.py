"""Preference pairs as training text: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|turn|>", "\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def rendered(turn: Column) -> Column:
    """A turn as text. Markers inside its own text are broken up, so that none can be forged."""
    own = lambda part: F.regexp_replace(F.coalesce(turn[part], F.lit("")), r"<\|", "< |")
    return F.concat(F.lit(START), own("role"), F.lit(BREAK), own("text"), F.lit(END))


def joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, rendered), "")


def mask(turns: Column) -> Column:
    """(start, end) of what to train on in the joined turns: the assistant's text with its end marker, in code points."""
    span = "array<struct<start:int,end:int>>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        role = F.regexp_replace(F.coalesce(turn["role"], F.lit("")), r"<\|", "< |")
        start, end = state["at"] + len(START + BREAK) + F.length(role), state["at"] + F.length(rendered(turn))
        more = F.array(F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], more)).otherwise(state["spans"])
        return F.struct(end.cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, state, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """A row for each pair of `turns` (pair_id, side, turn, role, text), side being chosen or rejected.

    Returns pair_id, n_shared (turns that both conversations begin with), prompt (those
    turns as text), chosen and rejected (the other turns), and for each of these a mask.

    Turns are in the order of `turn`, then role and text; repeated rows are repeated turns.
    NULL roles and texts are empty, but equal only to NULL. A pair with one side has an
    empty prompt and an empty other side; equal sides have two empty completions. Rows
    without pair_id form one pair. Rows of another side and further columns are ignored.
    """
    turn = F.struct("turn", "role", "text")
    sides = {side: F.array_sort(F.collect_list(F.when(F.col("side") == side, turn))).alias(side) for side in ("chosen", "rejected")}
    pairs = turns.where("side IN ('chosen', 'rejected')").groupBy("pair_id").agg(*sides.values())
    same = F.zip_with(
        "chosen",
        "rejected",
        lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    first = F.array_position(same, False)
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int")
    rest = {side: F.slice(side, F.col("n_shared") + 1, F.size(side)).alias(side) for side in sides}
    parts = pairs.withColumn("n_shared", shared).select(
        "pair_id", "n_shared", F.slice("chosen", F.lit(1), F.col("n_shared")).alias("prompt"), *rest.values()
    )
    return parts.select(
        "pair_id",
        "n_shared",
        joined(F.col("prompt")).alias("prompt"),
        *(joined(F.col(side)).alias(side) for side in sides),
        *(mask(F.col(side)).alias(f"{side}_mask") for side in sides),
    )
