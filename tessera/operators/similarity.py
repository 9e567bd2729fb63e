"""For every row, the rows whose set of items is most like its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import persist_table


def first_in_group(df: DataFrame, key: str, order: list[str | Column], count: int, out: str = "rank") -> DataFrame:
    """The first ``count`` rows of each group, numbered from 1; every task drops the others before the shuffle."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col(out) <= count)


def subsets(items: str, kind: str) -> Column:
    """All non-empty subsets of an array, each in the array's order."""
    none = F.array(F.array().cast(f"array<{kind}>"))
    return F.slice(F.aggregate(items, none, lambda found, x: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(x))))), 2, 1 << 30)


def alike_sets(sets: DataFrame, count: int, short: int) -> DataFrame:
    """``(set, other, similarity)``: for each set the ``count`` others first in line, itself included.

    ``sets`` has ``(set, items, size)``, one row per distinct set.  Of all sets that
    hold a given subset, those with the fewest items come first for everyone who
    shares just that subset, so an index keeps only ``count`` sets for each subset,
    however many hold it.  Sets of more than ``short`` items have too many subsets
    and meet every set that shares an item with them.
    """
    kind = sets.schema["items"].dataType.elementType.simpleString()
    parts = persist_table(sets.where(F.col("size") <= short).select("set", "size", F.explode(subsets("items", kind)).alias("part")), "subsets")
    index = persist_table(first_in_group(parts, "part", ["size", "set"], count)
                          .select("part", F.col("set").alias("other"), F.col("size").alias("other_size")), "subset-index")
    met = parts.join(index, "part").select("set", "size", "other", "other_size", F.size("part").alias("shared"))

    items = sets.select("set", "size", F.explode("items").alias("item"))
    long = items.where(F.col("size") > short).select(F.col("set").alias("other"), F.col("size").alias("other_size"), "item")
    pairs = items.join(long, "item").groupBy("set", "size", "other", "other_size").agg(F.count(F.lit(1)).cast("int").alias("shared"))
    back = pairs.where(F.col("size") <= short).select(
        F.col("other").alias("set"), F.col("other_size").alias("size"), F.col("set").alias("other"), F.col("size").alias("other_size"), "shared")

    similarity = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    best = met.unionByName(pairs).unionByName(back).groupBy("set", "other").agg(F.max(similarity).alias("similarity"))
    return first_in_group(best, "set", [F.desc("similarity"), "other"], count).drop("rank")


def most_similar(df: DataFrame, id_col: str, items_col: str, count: int = 10, short: int = 8) -> DataFrame:
    """``(<id_col>, rank, other, similarity)``: for each id the ``count`` others with the greatest share of common items.

    Similarity is the number of common items over the number of items that either
    has; ties go to the smaller id.  Nulls and repeats among the items don't count.
    Rows of one id must be copies; rows without an id or without items have no
    partners.  Ids with equal sets are handled as one set, named by its smallest id.
    """
    items = F.array_sort(F.array_distinct(F.array_compact(items_col)))
    rows = persist_table(df.select(F.col(id_col).alias("id"), items.alias("items")).where("id is not null and size(items) > 0")
                         .dropDuplicates(["id"]), "item-sets")
    sets = persist_table(rows.groupBy("items").agg(F.min("id").alias("set")).withColumn("size", F.size("items")), "distinct-sets")
    named = persist_table(rows.join(sets, "items").select("id", "set"), "named-sets")
    # one more than asked for, because everyone comes first in the list of the own set
    members = persist_table(first_in_group(named, "set", ["id"], count + 1).select(F.col("set").alias("other"), F.col("id").alias("member")), "members")
    found = alike_sets(sets, count + 1, short).join(members, "other")
    lists = persist_table(first_in_group(found, "set", [F.desc("similarity"), "member"], count + 1).groupBy("set").agg(
        F.sort_array(F.collect_list(F.struct("rank", "member", "similarity"))).alias("found")), "alike")
    others = F.slice(F.filter("found", lambda x: x["member"] != F.col("id")), 1, count)
    return (named.join(lists, "set").select("id", F.posexplode(others).alias("at", "one"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("rank"), F.col("one.member").alias("other"), "one.similarity"))
