"""File sinks and the per-partition writer hook."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row


def sink_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines into the folder ``path``; by default fail if it exists.

    NULL fields are left out of each line, as Spark's JSON writer does;
    timestamps keep their microseconds.
    """
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    df.write.mode(mode).option("timestampNTZFormat", exact).option("timestampFormat", f"{exact}XXX").json(path)


def sink_csv_single(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write exactly one CSV part file (with a header line) into the folder ``path``.

    ``repartition(1)`` keeps the upstream stage parallel and only funnels the
    final rows into the one writing task; ``coalesce(1)`` would run the whole
    upstream stage in one task.  A single file is a consumer's requirement and
    bounds throughput by one task, so keep it for outputs a person reads.
    """
    df.repartition(1).write.mode(mode).option("header", header).csv(path)


def sink_partitions(df: DataFrame, writer: Callable[[Iterable[Row]], None]) -> None:
    """Hand every partition's rows to ``writer`` on the executors.

    Task retries and speculative copies call ``writer`` again for the same
    rows, so ``writer`` must be idempotent (an upsert on a key, or a write to a
    file named after the partition that replaces any earlier attempt).
    """
    df.foreachPartition(writer)
