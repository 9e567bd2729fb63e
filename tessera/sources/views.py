"""Named session views."""

from __future__ import annotations

from pyspark.sql import DataFrame


def view_roundtrip(df: DataFrame, name: str, replace: bool = False) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and scan it back by name.

    Without ``replace``, a taken name is an error, as ``createTempView`` is.
    """
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df.sparkSession.table(name)
