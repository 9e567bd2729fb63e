"""Bring this package to the executors, whose Python workers import it."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

SERVED: set[str] = set()


def provide_package(spark: SparkSession) -> None:
    """Add the package's modules to the application's Python files, once per application.

    Not needed where the package is installed on the cluster or given with ``--py-files``.
    """
    context = spark.sparkContext
    if context.applicationId in SERVED:
        return
    root = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for file in sorted(root.rglob("*.py")):
            z.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    SERVED.add(context.applicationId)
