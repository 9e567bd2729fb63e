"""Equi-joins whose left side has many rows without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)``, for ``how`` ``left`` or ``inner``.

    Left rows without a key match nothing.  A shuffle join would still send them
    all to one task, so they take a path of their own past the join.  Keys that
    hold many rows are split by Spark's adaptive skew join.  The key names must
    differ between the two sides (rename one first).
    """
    if how not in ("inner", "left"):
        raise ValueError("spread_join supports inner and left joins")
    if left_key == right_key:
        raise ValueError("give the two join keys different names")
    matched = left.where(F.col(left_key).isNotNull()).join(right, F.col(left_key) == F.col(right_key), how)
    if how == "inner":
        return matched
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    return matched.unionByName(left.where(F.col(left_key).isNull()).select("*", *nothing))
