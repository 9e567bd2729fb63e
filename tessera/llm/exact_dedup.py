"""Exact de-duplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER_ASCII = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; a null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), *LOWER_ASCII)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise=ascii_lower) -> DataFrame:
    """One row per input row: ``(<id_col>, keep_id, group_size, kept, text_sha256)``.

    Rows are grouped by the MD5 of their normalised text and, inside a hash
    group, by the text itself, so texts that only share a hash stay apart.
    The row with the ``smallest`` or ``largest`` id of a group is kept.  Both
    groupings are combined before the shuffle: a text held by a third of all
    rows sends one row per task.

    A null text equals the empty text.  Rows that repeat an id and its text are
    copies of each other, and all rows with the kept id are marked as kept.  A
    group without any id has a null ``keep_id`` and is kept whole.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), normalise(F.col(text_col)).alias("body"))
    rows = rows.select("id", "body", F.unhex(F.md5("body")).alias("hash"))
    texts = (rows.groupBy("hash", "body").agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    hashed = rows.select("id", "hash", F.sha2("body", 256).alias("text_sha256"))
    return (hashed.join(texts, ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, one per distinct text, with all their columns.

    Of rows that repeat both id and text, one stays.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    kept = (exact_duplicates(docs, id_col, text_col, keep).where("kept")
            .select(key.alias("key"), F.unhex("text_sha256").alias("hash")).distinct())
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"),
                       F.unhex(F.sha2(ascii_lower(F.col(text_col)), 256)).alias("hash"))
    return rows.join(kept, ["key", "hash"], "left_semi").dropDuplicates(["key", "hash"]).select("row.*")
