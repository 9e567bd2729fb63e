"""Values over time as a stored table of periods that late rows can correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.buckets import BucketTable
from tessera.operators.merge import latest_by_key
from tessera.operators.ordering import next_in_group


class HistoryTable:
    """For each key, the periods in which ``value`` held, by the times ``at`` when it was observed.

    Of several rows for one key and time, the one with the greatest ``order`` counts,
    then the one with the greatest value.  Neighbouring equal values form one period.
    Every observation that counts is stored, with a mark on those that begin a
    period.  A late row can therefore split, shorten or join stored periods, and the
    result does not depend on how rows are spread over merges.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], at: str, value: str, order: list[str], buckets: int = 16):
        self.keys, self.at, self.value, self.order = list(keys), at, value, list(order)
        self.table = BucketTable(spark, root, self.keys, self.periods, buckets)

    def periods(self, rows: DataFrame) -> DataFrame:
        rows = latest_by_key(rows.select(*self.keys, self.at, self.value, *self.order), [*self.keys, self.at], [*self.order, self.value])
        rows = next_in_group(rows, self.keys, self.at, F.struct(self.value), "_before", back=True)
        starts = F.col("_before").isNull() | ~F.col(f"_before.{self.value}").eqNullSafe(F.col(self.value))
        rows = rows.withColumn("starts", starts).drop("_before")
        begun = next_in_group(rows.where("starts"), self.keys, self.at, F.col(self.at), "valid_to")
        return begun.unionByName(rows.where("not starts"), allowMissingColumns=True)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge observations and return all periods."""
        self.table.merge(rows)
        return self.read()

    def read(self) -> DataFrame | None:
        """``(keys.., value, valid_from, valid_to)``: one row per period; ``valid_to`` is NULL for the last one."""
        stored = self.table.read()
        return stored and stored.where("starts").select(*self.keys, self.value, F.col(self.at).alias("valid_from"), "valid_to")
