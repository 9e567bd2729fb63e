"""Every job that has DuckDB SQL stating its result, compared with DuckDB on the same tables (sf0.01 and odd rows)."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import pytest

from tessera.plans import ( landing, people,
                           places)

TABLES = ["landing_files", "dataset_catalog", "areas", "places", "contact_points", "company_activities",
          "ledger_entries", "account_currencies", "version_reports"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    return v


def canon(rows):
    return sorted(json.dumps([norm(x) for x in r], sort_keys=True, default=str) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_date_arithmetic_ignores_the_session_time_zone(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landing_files AS SELECT * FROM read_parquet('{folder}/landing_files.parquet')")
    want = canon(con.execute(landing.LATE_LANDING_FILES_SQL).fetchall())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Europe/Amsterdam", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert canon([tuple(r) for r in landing.late_landing_files(spark, folder).collect()]) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
