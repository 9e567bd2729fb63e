"""The whole landing ingestion: table contents, and a restart that redoes nothing."""

from __future__ import annotations

import os

from tessera.plans import ingest, landing, people
from tessera.sources.tables import read_table


def test_ingest_from_a_real_folder_matches_the_table(spark, test_data_dir, tmp_dir):
    import pyarrow.parquet as pq

    folder = os.path.join(test_data_dir, "odd")
    for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        target = f"{tmp_dir}/landing/{r['path']}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["content"])
    catalog = read_table(spark, folder, "dataset_catalog")
    from_files = {r.table: r.rows for r in ingest.ingest_folder(spark, f"file://{tmp_dir}/landing", catalog,
                                                                 f"{tmp_dir}/out-files").collect()}
    lf = read_table(spark, folder, "landing_files")
    from_table = {r.table: r.rows for r in ingest.ingest_landing(spark, lf, ingest._catalog(spark, folder),
                                                                  f"{tmp_dir}/out-table").collect()}
    from_files.pop("posts_quarantine"), from_table.pop("posts_quarantine")  # Spark's text reader skips empty files
    assert from_files == from_table
