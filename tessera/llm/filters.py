"""Show how quality filters interact: what each one removes alone, after the others and in every order."""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tries import first_holders


def words_of(text: Column) -> Column:
    """The words between white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_filters(text: Column) -> dict[str, Column]:
    """True where a text is too short, repeats its words, shouts or holds symbols."""
    words = words_of(text)
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, filters: dict[str, Column], id_col: str = "doc_id", text_col: str = "text", out: str = "failed") -> DataFrame:
    """Replace the text by ``out``: bit ``i`` is set where the ``i``-th of ``filters`` fails, and the next bit on copies.

    A copy is a row whose text also stands under a smaller id.  Rows without an id
    are no copies.  An id on several rows with different texts counts as a first
    holder for all of them if it is one for any.
    """
    bits = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, out, "_first")]
    judged = docs.select(*kept, bits.alias("_bits"))
    firsts = first_holders(docs, id_col, text_col).withColumn("_first", F.lit(True))
    copy = F.when(F.col("_first").isNull() & F.col(id_col).isNotNull(), 1 << len(filters)).otherwise(0)
    return judged.join(firsts, id_col, "left").withColumn(out, F.col("_bits") + copy).drop("_bits", "_first")


def filter_orders(names: str) -> Column:
    """All orders of the filters and all their steps, with the bits of the filter at the step and of those before it."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": bit[order[k]], "before": sum(bit[x] for x in order[:k])}
             for order in permutations(names) for k in range(len(names))]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def audit_filters(failed: DataFrame, names: str, part_col: str = "part") -> DataFrame:
    """One row per part, order of the filters and step: how many documents stay, go, and would have gone anyway.

    ``failed`` has the bits of the filters that each document fails, in the order of
    the letters in ``names``, and ``quality`` and ``toxic`` labels, which may be
    null.  Documents are first counted by these values; the orders are worked out on
    the counts.  ``shapley`` adds up what the filter removes over all orders.
    """
    mask, own, before, n = (F.col(c) for c in ("failed", "own", "before", "n"))
    orders = 1
    for k in range(2, len(names) + 1):
        orders *= k
    cells = failed.groupBy(part_col, "failed", "quality", "toxic").agg(F.count(F.lit(1)).alias("n"))
    steps = cells.select("*", F.inline(filter_orders(names)))
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0

    def documents(condition: Column, name: str, weight: Column = n) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0)).cast("long").alias(name)

    return steps.groupBy(part_col, "filter_order", "step").agg(
        documents(~fails & ~gone, "kept"), documents(fails & ~gone, "removed"), documents(fails & gone, "redundant"),
        documents(mask == own, "unique_fails"), documents(fails & ~gone & (F.col("quality") == 1), "good_lost"),
        documents(fails & ~gone & (F.col("toxic") == 1), "toxic_lost"),
        documents(fails, "shapley", n * orders / F.bit_count(mask)))
