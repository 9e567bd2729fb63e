"""Expressions over materialised paths such as ``/1/7/1000000003``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_trailing(path, sep: str = "/") -> Column:
    """``path`` without trailing separators (``/5/7//`` -> ``/5/7``)."""
    return F.regexp_replace(_col(path), f"(?:{_quote(sep)})+\\z", "")


def path_segments(path, sep: str = "/") -> Column:
    """Segments with the semantics of Java's ``String.split`` guarded by ``contains``.

    ``/5/7`` and ``/5/7/`` give ``["", "5", "7"]`` (leading empty segment kept,
    trailing ones dropped); a path of separators only gives ``[]``; a path
    without the separator (``""``, ``55``) or a NULL path gives ``[NULL]``.
    """
    p = _col(path)
    t = trim_trailing(p, sep)
    no_sep = p.isNull() | (F.instr(p, sep) == 0)
    return (
        F.when(no_sep, F.array(F.lit(None).cast("string")))
        .when(t == "", F.array().cast("array<string>"))
        .otherwise(F.split(t, _quote(sep), -1))
    )


def path_segment_count(path, sep: str = "/") -> Column:
    """``size(path_segments(path))`` without building the array."""
    p = _col(path)
    t = trim_trailing(p, sep)
    no_sep = p.isNull() | (F.instr(p, sep) == 0)
    return (
        F.when(no_sep, F.lit(1))
        .when(t == "", F.lit(0))
        .otherwise(F.length(t) - F.length(F.replace(t, F.lit(sep), F.lit(""))) + 1)
    )


def nonempty_segments(path, sep: str = "/") -> Column:
    """Non-empty segments of ``path`` after trailing separators are removed; NULL path gives ``[]``."""
    t = trim_trailing(_col(path), sep)
    return F.coalesce(
        F.filter(F.split(t, _quote(sep), -1), lambda s: s != ""),
        F.array().cast("array<string>"),
    )


def _quote(sep: str) -> str:
    """Regex-quote a literal separator (``split`` takes a pattern)."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
