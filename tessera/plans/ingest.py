"""The whole landing ingestion: every feed folder through its own reader into typed tables.

Each feed becomes one or two Parquet tables (rows, and set-aside lines where a
feed can be broken) under an output root.  A manifest records every table
once it is completely written, and a restarted run skips recorded tables, so
an interrupted ingestion resumes without redoing or duplicating work.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import is_json_object, sample_schema
from tessera.operators.schemas import spec_to_schema
from tessera.plans.employees import checked_lines
from tessera.plans.landing import feed_log_fields, load_posts
from tessera.operators.ordering import row_id
from tessera.sources.landing import feed_files, feed_lines, non_blank, scan_whole_files
from tessera.sources.tables import new_folder, read_table


def _catalog(spark: SparkSession, data_dir: str) -> dict[str, tuple[str | None, str | None]]:
    """``dataset -> (spec_json, sample_json)`` from the catalogue (a handful of metadata rows)."""
    rows = read_table(spark, data_dir, "dataset_catalog").select("dataset", "spec_json", "sample_json").collect()
    return {r["dataset"]: (r["spec_json"], r["sample_json"]) for r in rows}


def landing_tables(spark: SparkSession, landing: DataFrame, catalog: dict) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every output table, keyed by table name."""
    people_schema = sample_schema(catalog["people"][1])
    keyed_schema = sample_schema(catalog["keyed_records"][1])
    employee_schema = spec_to_schema(catalog["employees"][0])

    def json_rows(folder: str, schema, ok: bool) -> DataFrame:
        lines = feed_lines(landing, folder).where(non_blank("line"))
        good = is_json_object(F.col("line"))
        if ok:
            return lines.where(good).select("path", "line_no", F.from_json("line", schema).alias("r")).select(
                "path", "line_no", "r.*")
        return lines.where(~good)

    def employees(ok: bool) -> DataFrame:
        lines = checked_lines(feed_lines(landing, "employees").where(non_blank("line")), employee_schema)
        if ok:
            return lines.where(F.size("rejected") == 0).select("path", "line_no", "typed.*")
        return lines.where(F.size("rejected") > 0).select("path", "line_no", "line", "rejected")

    def exports() -> tuple[DataFrame, DataFrame]:
        names = feed_lines(landing, "exports/names").select("path", "line_no", F.col("line").alias("val1"))
        numbers = feed_lines(landing, "exports/numbers").select(
            F.col("path").alias("path2"), F.col("line_no").alias("line_no2"), F.col("line").alias("val2"))
        return row_id(names, "idx", ["path", "line_no"]), row_id(numbers, "idx", ["path2", "line_no2"])

    def pairs() -> DataFrame:
        names, numbers = exports()
        return names.join(numbers, "idx").select("idx", "val1", "val2")

    def unpaired() -> DataFrame:
        names, numbers = exports()
        return (names.join(numbers, "idx", "left_anti").select("path", "line_no", F.col("val1").alias("line"))
                .unionByName(numbers.join(names, "idx", "left_anti")
                             .select(F.col("path2").alias("path"), F.col("line_no2").alias("line_no"), F.col("val2").alias("line"))))

    return {
        "posts": lambda: load_posts(landing),
        "posts_quarantine": lambda: feed_files(landing, "posts").where(F.coalesce(F.col("content") == "", F.lit(True))).select("path", "content"),
        "people": lambda: json_rows("people", people_schema, True),
        "people_quarantine": lambda: json_rows("people", people_schema, False),
        "keyed": lambda: json_rows("keyed", keyed_schema, True),
        "keyed_quarantine": lambda: json_rows("keyed", keyed_schema, False),
        "employees": lambda: employees(True),
        "employees_quarantine": lambda: employees(False),
        "export_pairs": pairs,
        "export_unpaired": unpaired,
        "feed_lines": lambda: feed_log_fields(landing),
        "feed_quarantine": lambda: feed_lines(landing, "feed").where(F.coalesce(F.size(F.split("line", " ", 4)) < 4, F.lit(True))),
    }


def ingest_landing(spark: SparkSession, landing: DataFrame, catalog: dict, out_root: str,
                   parallel: int = 4) -> DataFrame:
    """Write every landing table under ``out_root`` (skipping those already recorded); return the manifest.

    The tables are independent, so up to ``parallel`` of them are written as
    concurrent Spark jobs.  Each finished table records itself in its own
    manifest folder (``_manifest/table=<name>``), written only after the
    table itself, so a restart skips exactly the tables that completed.
    """
    manifest = f"{out_root}/_manifest"
    try:
        done = {r["table"] for r in spark.read.parquet(manifest).select("table").collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        done = set()  # a first run

    def write(item) -> None:
        name, build = item
        target = f"{out_root}/{name}"
        build().write.mode("overwrite").parquet(target)
        rows = spark.read.parquet(target).count()
        (spark.createDataFrame([(target, rows)], "path string, rows bigint")
         .write.mode("overwrite").parquet(f"{manifest}/table={name}"))

    todo = [(n, b) for n, b in landing_tables(spark, landing, catalog).items() if n not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, todo))
    return spark.read.parquet(manifest).select("table", "path", "rows")


def landing_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole landing folder into typed tables and quarantines; one manifest row per table."""
    landing = read_table(spark, data_dir, "landing_files")
    return ingest_landing(spark, landing, _catalog(spark, data_dir), new_folder(spark, "landing-ingest"))


def ingest_folder(spark: SparkSession, folder: str, catalog: DataFrame, out_root: str) -> DataFrame:
    """Ingest a real landing folder: every file read whole, then :func:`ingest_landing`.

    ``catalog`` is the dataset catalogue table (``dataset, spec_json, sample_json``).
    """
    rows = catalog.select("dataset", "spec_json", "sample_json").collect()
    specs = {r["dataset"]: (r["spec_json"], r["sample_json"]) for r in rows}
    landing = scan_whole_files(spark, folder, root=folder)
    known = F.split("path", "/")[0].isin("posts", "people", "employees", "keyed", "exports", "feed")
    if landing.select("path").where(known).isEmpty() and not landing.select("path").isEmpty():
        raise ValueError(f"no file under {folder} belongs to a known feed")
    return ingest_landing(spark, landing, specs, out_root)
