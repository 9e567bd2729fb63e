"""A stored table in hash buckets: a merge reads and rewrites only the buckets that received rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.tables import persist_table


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """The complete version folders under ``root``, oldest first, in any file system that Spark reads."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or [])


class BucketTable:
    """Rows in ``buckets`` buckets by a hash of ``keys``, stored under ``root``.

    ``combine`` turns the stored and the new rows of whole buckets into the rows to
    store.  If merging rows twice gives what merging them once gives, a repeated
    merge changes nothing.  A merge writes new folders for its buckets and then a
    small version table that names the folder of every bucket.  Readers see the
    newest finished version, so a merge that fails leaves the table as it was.
    One writer at a time; folders that no version needs any more are left in place.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], combine: Callable[[DataFrame], DataFrame], buckets: int = 16):
        self.spark, self.root, self.keys, self.combine = spark, root.rstrip("/"), list(keys), combine
        self.buckets, self.folders, self.schema, self.number = buckets, {}, None, 0
        self.touched: list[int] = []  # buckets that the last merge wrote
        if versions := finished_versions(spark, self.root):
            stored = spark.read.parquet(versions[-1]).first()
            self.buckets, self.folders, self.schema = stored.buckets, dict(stored.folders), StructType.fromJson(json.loads(stored.schema))
            self.number = int(versions[-1].rsplit("version-", 1)[1].split("-")[0])

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The stored rows, of all buckets or only of those given; None before the first merge."""
        if self.schema is None:
            return None
        folders = [f"{self.root}/{folder}" for bucket, folder in self.folders.items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` and return the whole table."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        if self.schema is not None:
            rows = persist_table(rows.select(*[c for c in self.schema.fieldNames() if c in rows.columns]), "arrivals")
            touched = [r[0] for r in rows.select(bucket).distinct().collect()]
            rows = self.read(touched).unionByName(rows, allowMissingColumns=True)
        merged = self.combine(rows)
        folder = f"data-{uuid.uuid4().hex}"
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        self.schema = merged.schema
        written = self.spark.read.schema(StructType([*self.schema.fields]).add("_bucket", "integer")).parquet(f"{self.root}/{folder}")
        self.touched = [r[0] for r in written.select("_bucket").distinct().collect()]
        self.folders |= {bucket: f"{folder}/_bucket={bucket}" for bucket in self.touched}
        self.number += 1
        version = self.spark.createDataFrame([(self.buckets, self.folders, self.schema.json())], "buckets int, folders map<int, string>, schema string")
        version.coalesce(1).write.parquet(f"{self.root}/version-{self.number:09d}-{uuid.uuid4().hex[:8]}")
        return self.read()
