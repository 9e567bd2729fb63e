"""Gapless positions inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(df: DataFrame, group_cols: list[str], key_cols: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, .. over the rows of each group, without one task ever holding a whole group.

    A hash of ``key_cols`` deals each group's rows into buckets.  A row's number
    is the size of the group's earlier buckets plus its place in its own bucket,
    so it depends on the keys alone and stays the same when a lost task runs
    again.  Rows that are equal in all ``key_cols`` share a bucket and are
    numbered in an arbitrary order; choose keys that tell rows apart.
    ``df`` is read twice: once for the bucket sizes, once for the rows.
    """
    buckets = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(buckets)))
    cells = [*group_cols, "_bucket"]
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*cells).agg(F.count(F.lit(1)).alias("_size"))
              .select(*cells, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    placed = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(*cells).orderBy(*key_cols)) - 1)
    return placed.join(starts, cells).withColumn(out, F.col("_start") + F.col("_place")).drop("_bucket", "_start", "_place")
