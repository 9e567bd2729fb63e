"""Table access and scratch folders shared by the cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place hierarchy: ``areas`` (top levels) and ``places`` as one table.

    Repeated rows are kept; callers decide whether copies count.
    """
    cols = ["node_id", "name", "parent_id", "path", "depth"]
    areas = read_table(spark, data_dir, "areas").select(*cols)
    places = read_table(spark, data_dir, "places").select(*cols)
    return areas.unionByName(places)


def shared_dir(spark: SparkSession) -> str:
    """Root folder for intermediate tables, quarantines and stream state.

    This is the session's checkpoint folder (``spark.checkpoint.dir``), which on a
    cluster must be a shared file system.  Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, under :func:`shared_dir`, for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def persist_table(df: DataFrame, purpose: str, rows: int | None = None, file_rows: int = 100_000) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the shared dir and read it back.

    Cuts the lineage (a lost executor then recomputes from the written files,
    not from the whole upstream plan) and lets the result be reused by
    several downstream actions without recomputation.

    With ``rows``, about the most rows that there can be, the table gets one file
    for every ``file_rows`` of them instead of one for each shuffle partition.
    Each file costs a task and, on a local file system, a process that sets its mode.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(1 + rows // file_rows)
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
