"""Row generators: one input row becomes zero or more output rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.paths import path_segments


def explode_range(df: DataFrame, col: str, chunk: int = 1_000_000) -> DataFrame:
    """Replace a count ``n`` in ``col`` by the rows ``0, 1, .., n`` (both ends included).

    The column keeps its name, type and position.  A NULL or negative count
    gives no rows (Spark's ``sequence(0, -2)`` would count down, hence the
    guard).

    Counts up to ``chunk`` expand in place, without a shuffle.  A larger count
    would make one task emit all of its rows, so it is first cut into pieces
    of ``chunk`` units that are hash-partitioned on (row, piece) across the
    cluster and expanded there (a deterministic spread, safe on task retry).
    Only rows above ``chunk`` take that path, and the filter selecting them
    reaches the scan.
    """
    n = F.col(col)
    kind = df.schema[col].dataType
    cols = df.columns

    def with_units(frame: DataFrame, units) -> DataFrame:
        return frame.select(*[F.explode(units).alias(col) if c == col else F.col(c) for c in cols])

    small = with_units(df.where(n.isNull() | (n <= chunk)), F.when(n >= 0, F.sequence(F.lit(0).cast(kind), n)))
    wide = n.cast("bigint")
    pieces = (df.where(n > chunk)
              .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(wide / chunk))))
              .repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_piece"))))
    lo = F.col("_piece") * F.lit(chunk)
    units = F.transform(F.sequence(lo, F.least(wide, lo + F.lit(chunk - 1))), lambda u: u.cast(kind))
    return small.unionByName(with_units(pieces, units))


def explode_path(df: DataFrame, col: str, out: str = "segment", pos: str | None = None,
                 sep: str = "/") -> DataFrame:
    """One row per segment of a materialised path (see :func:`path_segments`).

    With ``pos`` set, the segment's index (from 0) is added under that name.
    """
    segs = path_segments(F.col(col), sep)
    if pos is None:
        return df.withColumn(out, F.explode(segs))
    return df.select("*", F.posexplode(segs).alias(pos, out))
