"""Order-aware aggregation: pivot to first values, ordered collection, array unions, nesting.

Every "first" is defined by an explicit ordering so that results do not
depend on partitioning.  Where the result is a scalar per group
(:func:`pivot_first`) the aggregate is ``min`` over a struct, which Spark
combines map-side, so a key holding a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(x) -> list:
    if x is None:
        return []
    if isinstance(x, (str, Column)):
        return [x]
    return list(x)


def pivot_first(df: DataFrame, keys, pivot_col: str, value_col: str, values=None, order_by=None,
                skip_null_values: bool = True, max_values: int = 10_000) -> DataFrame:
    """One row per key and one column per pivot value holding that cell's first value.

    "First" is the smallest ``order_by`` (ties broken by the smaller value);
    rows with a NULL value are skipped when ``skip_null_values``.  ``values``
    names the output columns and avoids a job to discover them; without it the
    distinct pivot values (more than ``max_values`` are an error) are found first, in
    sorted order.  Rows whose pivot value is not listed only make their key
    appear.  Without ``order_by`` a cell holds some non-NULL value of the cell,
    not a repeatable one.
    """
    if values is None:
        found = (df.select(pivot_col).distinct().orderBy(pivot_col).limit(max_values + 1).collect())
        if len(found) > max_values:
            raise ValueError(f"more than {max_values} pivot values; pass values explicitly")
        values = [r[0] for r in found]
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    aggs = []
    for val in values:
        cond = F.col(pivot_col).isNull() if val is None else F.col(pivot_col) == F.lit(val)
        if skip_null_values:
            cond = cond & F.col(value_col).isNotNull()
        if order:
            best = F.min(F.when(cond, F.struct(*order, F.col(value_col).alias("_v"))))["_v"]
        else:
            best = F.first(F.when(cond, F.col(value_col)), ignorenulls=True)
        aggs.append(best.alias(str(val)))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def ordered_collect(df: DataFrame, keys, item: Column, order: list, out: str) -> DataFrame:
    """Per key, all non-NULL ``item`` structs in ascending order; ``order`` are the columns that an item starts with.

    The rows are cut into ranges over keys and order, and each task sorts what a
    range holds of a group.  A group of any size is thus sorted in pieces; the last
    step only puts the pieces one after the other.
    """
    keys = _cols(keys)
    ranges = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    pieces = ranges.groupBy(*keys, "_range").agg(F.array_sort(F.collect_list(item)).alias("_piece"))
    joined = pieces.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_range", "_piece"))).alias("_pieces"))
    return joined.select(*keys, F.flatten("_pieces._piece").alias(out))


def group_collect(df: DataFrame, keys, col: str, order_by=None, out: str | None = None) -> DataFrame:
    """Gather ``col`` into one array per key in ``order_by`` order, keeping repeats.

    NULL values of ``col`` are skipped; a key whose values are all NULL gets
    ``[]``.  The whole group ends in one array value, so a group must fit in a
    task's memory.  Without ``order_by`` the order is whatever the shuffle
    delivers.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    if not order:
        return df.groupBy(*_cols(keys)).agg(F.collect_list(col).alias(out or col))
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(col).alias("_v"))
    gathered = ordered_collect(df, keys, F.when(F.col(col).isNotNull(), item), order, "_all")
    return gathered.select(*_cols(keys), F.transform("_all", lambda s: s["_v"]).alias(out or col))


def group_array_union(df: DataFrame, keys, col: str, order_by=None, out: str | None = None) -> DataFrame:
    """Merge a key's arrays into one without repeats, each element at its first occurrence.

    Elements are ordered by the row's ``order_by`` and then their array
    position (without ``order_by``, the position alone, so first-seen order
    then holds only within one row).  NULL arrays and NULL elements are
    skipped; a key with none gets ``[]``.  Repeats are removed per (key, element) *before* the per-key
    collection, so the shuffle into each key carries each distinct element once.
    """
    keys = _cols(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    exploded = df.select(*keys, *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                         F.posexplode(F.col(col)).alias("_pos", "_e")).where(F.col("_e").isNotNull())
    first = (exploded.groupBy(*keys, "_e")
             .agg(F.min(F.struct(*[F.col(f"_o{i}") for i in range(len(order))], F.col("_pos"))).alias("_first")))
    items = first.select(*keys, F.struct(F.col("_first"), F.col("_e")).alias("_item"))
    every_key = df.select(*keys, F.lit(None).cast(items.schema["_item"].dataType).alias("_item"))
    merged = items.unionByName(every_key).groupBy(*keys).agg(F.array_sort(F.collect_list("_item")).alias("_all"))
    return merged.select(*keys, F.transform("_all", lambda s: s["_e"]).alias(out or col))


def nest_rows(df: DataFrame, name: str, fields, header: dict | None = None, keys=(), order_by=None) -> DataFrame:
    """Fold rows into ``array<struct<fields>>`` named ``name`` beside constant header fields.

    One output row per key (one row in all without keys), with elements in
    ``order_by`` order.  Nothing passes through the driver; each output row
    must fit in a task's memory.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in _cols(order_by)]
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                    F.struct(*[F.col(f) for f in fields]).alias("_v"))
    if order:
        gathered = ordered_collect(df, keys, item, order, "_all")
    else:
        gathered = df.groupBy(*_cols(keys)).agg(F.array_sort(F.collect_list(item)).alias("_all"))
    grouped = gathered.select(*_cols(keys), F.transform("_all", lambda s: s["_v"]).alias(name))
    header = header or {}
    return grouped.select(*_cols(keys), *[F.lit(v).alias(k) for k, v in header.items()], name)
