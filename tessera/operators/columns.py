"""Projections, renames, record-type checks, null filling and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, *keep, **derived) -> DataFrame:
    """Select ``keep`` (names, ``"*"`` or columns), then add or replace ``derived`` columns."""
    out = df.select(*keep) if keep else df
    return out.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in derived.items()}) if derived else out


def rename_positional(df: DataFrame, names) -> DataFrame:
    """Rename every column by position; the list must name each column once."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


class RecordTypeError(TypeError):
    """A table does not fit a record type."""


def _check_fields(actual: T.StructType, expected: T.StructType, prefix: str, problems: list[str]) -> None:
    fields = {f.name: f for f in actual.fields}
    for f in expected.fields:
        path = f"{prefix}{f.name}"
        got = fields.get(f.name)
        if got is None:
            problems.append(f"missing field {path}")
        elif isinstance(f.dataType, T.StructType):
            if not isinstance(got.dataType, T.StructType):
                problems.append(f"{path}: expected a struct, found {got.dataType.simpleString()}")
            else:
                _check_fields(got.dataType, f.dataType, path + ".", problems)
        elif got.dataType != f.dataType and not _upcasts(got.dataType, f.dataType):
            problems.append(f"{path}: expected {f.dataType.simpleString()}, found {got.dataType.simpleString()}")


def _upcasts(src: T.DataType, dst: T.DataType) -> bool:
    """Conversions a typed view accepts without loss (narrower integers to wider ones, any to string)."""
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    if isinstance(dst, T.StringType):
        return True
    s = next((i for i, t in enumerate(order) if isinstance(src, t)), None)
    d = next((i for i, t in enumerate(order) if isinstance(dst, t)), None)
    return s is not None and d is not None and s <= d


def typed_view(df: DataFrame, schema: T.StructType, project: bool = False) -> DataFrame:
    """Check that ``df`` fits a record type, matching fields by name, recursively.

    A missing field or an incompatible type raises :class:`RecordTypeError`.
    Extra columns are allowed and kept, unless ``project`` is set, in which case
    the table is reduced to the record type's fields (in its order and types).
    The check reads only the schema, so it costs no job.
    """
    problems: list[str] = []
    _check_fields(df.schema, schema, "", problems)
    if problems:
        raise RecordTypeError("; ".join(problems))
    return df.to(schema) if project else df


def fill_numeric_nulls(df: DataFrame, value: float = 0.0, subset=None) -> DataFrame:
    """Replace NULL (and NaN in floating columns) in numeric columns; strings are left alone."""
    return df.na.fill(value, subset=subset)


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable (a distributed top-n)."""
    if order_by is None:
        return df.limit(n)
    cols = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    return df.orderBy(*cols).limit(n)


def arrays_to_columns(df: DataFrame, picks) -> DataFrame:
    """Spread fixed array positions into scalar columns named ``_1``, ``_2``, ...

    ``picks`` lists ``(column, index)`` pairs, or a bare column name for a
    scalar.  A NULL array, a NULL element or an index past the end gives NULL.
    """
    cols = []
    for i, p in enumerate(picks, start=1):
        if isinstance(p, str):
            cols.append(F.col(p).alias(f"_{i}"))
        else:
            name, idx = p
            cols.append(F.get(F.col(name), idx).alias(f"_{i}"))
    return df.select(*cols)
