"""Format pairs of chosen and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """A turn in chat markup; a null role or text is rendered as empty."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """One row per pair: ``(<pair_col>, prompt, chosen, rejected)``.

    ``turns`` has the columns ``<pair_col>, side`` (``chosen`` or ``rejected``),
    ``turn, role, text``; others are ignored.  The longest run of first turns that
    both conversations share is rendered once, as ``prompt``.  The rest of each
    side is an array of ``(text, trained)``: only turns of ``trained_role`` count
    for the loss.

    Turns are ordered by number, then role and text, those without a number
    first.  Two equal conversations have empty completions, a side without turns
    has none, and rows without a pair id or with another side are left out.  A
    pair's turns meet in one task because they end in one row.
    """
    turn = F.struct("turn", "role", "text")
    sides = (turns.where(F.col(pair_col).isNotNull()).where(F.col("side").isin("chosen", "rejected")).groupBy(pair_col)
             .agg(*[F.array_sort(F.collect_list(F.when(F.col("side") == side, turn))).alias(f"_{side}") for side in ("chosen", "rejected")]))

    def same(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull()

    differs = F.array_position(F.zip_with("_chosen", "_rejected", same), F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("_chosen")).cast("int")

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("_shared") + 1, F.size(side))
        return F.transform(rest, lambda t: F.struct(render(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("trained")))

    return (sides.withColumn("_shared", shared)
            .select(pair_col, F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("_shared")), render), "").alias("prompt"),
                    completion("_chosen").alias("chosen"), completion("_rejected").alias("rejected")))
