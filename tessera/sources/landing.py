"""The landing folder: whole files as ``(path, content)`` rows and their lines.

A landing folder holds one sub-folder per feed (``posts/``, ``people/``,
``employees/``, ``keyed/``, ``exports/``, ``feed/``).  :func:`scan_whole_files`
reads such a folder into the same ``(path, content, arrived_at)`` shape as the
``landing_files`` table, so every job below works on either.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import file_lines
from tessera.sources.tables import persist_table


def scan_whole_files(spark: SparkSession, glob: str, root: str | None = None, recursive: bool = True) -> DataFrame:
    """Read every file under ``glob`` (a folder or a pattern) as one row ``(path, content, arrived_at)``.

    Folders are searched recursively unless ``recursive`` is false.  ``path``
    is the decoded file path, relative to ``root`` when given; ``arrived_at``
    is the file's modification time.  Spark skips empty files and names
    starting with ``_`` or ``.``.
    """
    df = spark.read.text(glob, wholetext=True, recursiveFileLookup=recursive)
    return df.select(file_path(F.col("_metadata.file_path"), root).alias("path"), F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"))


def file_path(uri, root: str | None) -> F.Column:
    """The decoded path of a file's URI, relative to ``root`` when given."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    if root is None:
        return path
    store = r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"  # file:/x, file:///x and hdfs://host/x all name /x
    path = F.regexp_replace(path, store, "")
    prefix = re.sub(store, "", root).rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def scan_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` of every file below ``folder``, empty ones included, with paths relative to it.

    Spark's readers list empty files but give no rows for them, so the list of files
    that Spark holds on the driver anyway is compared with the paths that were read.
    The files are read once and written as a table.
    """
    found = persist_table(scan_whole_files(spark, folder, root=folder).select("path", "content"), "files")
    listed = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).inputFiles()
    listed = spark.createDataFrame(pa.table({"uri": pa.array(listed, pa.string())})).select(file_path(F.col("uri"), folder).alias("path"))
    return found.unionByName(listed.join(found, "path", "left_anti").withColumn("content", F.lit("")))


def feed_files(landing: DataFrame, folder: str) -> DataFrame:
    """Files under one top-level feed folder (``folder`` without slashes, e.g. ``"people"``)."""
    return landing.where(F.startswith(F.col("path"), F.lit(folder.strip("/") + "/")))


def feed_lines(landing: DataFrame, folder: str) -> DataFrame:
    """``(path, line_no, line)`` for every line of the files under ``folder``; ``line_no`` counts from 1.

    Lines are split on ``\\n``; the empty piece after a final newline is not a
    line, blank lines inside a file are.  Splitting happens inside each file's
    row, so no shuffle is needed.
    """
    files = feed_files(landing, folder)
    return files.select("path", F.posexplode(file_lines(F.col("content"))).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def non_blank(line) -> F.Column:
    """True for a line with at least one non-blank character."""
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c) != ""
