"""Jobs over ``company_activities``: activity codes (most important first) and industry codes per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.columns import arrays_to_columns
from tessera.operators.similarity import most_similar
from tessera.sources.sinks import sink_csv_single
from tessera.sources.tables import new_folder, read_table
from tessera.sources.views import view_roundtrip

ACTIVITY_COLUMNS = "_1 int, _2 int, _3 int, _4 int, _5 int, _6 int"


def activity_columns_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread activity codes 0-3, the employee count and industry code 0 into ``_1``..``_6``; write one CSV.

    The table is registered as a session view and scanned back by name, the
    six columns are written as exactly one CSV part file with a header
    (overwriting the target), and the rows returned are read back from it.
    """
    acts = read_table(spark, data_dir, "company_activities")
    view = view_roundtrip(acts, "company_activities_view", replace=True)
    wide = arrays_to_columns(view, [("activity_ids", 0), ("activity_ids", 1), ("activity_ids", 2),
                                    ("activity_ids", 3), "employees", ("sic_ids", 0)])
    path = new_folder(spark, "activity-columns")
    sink_csv_single(wide, path)
    return spark.read.schema(ACTIVITY_COLUMNS).option("header", True).csv(path)


ACTIVITY_COLUMNS_CSV_SQL = """
SELECT activity_ids[1] AS _1, activity_ids[2] AS _2, activity_ids[3] AS _3, activity_ids[4] AS _4,
       employees AS _5, sic_ids[1] AS _6
FROM company_activities
"""


def activity_code_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity code, the companies listing it and those listing it first.

    Company copies collapse in the (company, code) aggregation, which also
    removes a company listing one code twice.
    """
    acts = read_table(spark, data_dir, "company_activities")
    pairs = (acts.select("company_id", F.posexplode("activity_ids").alias("pos", "code"))
             .where(F.col("code").isNotNull())
             .groupBy("company_id", "code").agg(F.max((F.col("pos") == 0).cast("int")).alias("primary")))
    return pairs.groupBy("code").agg(F.count(F.lit(1)).alias("companies"),
                                     F.sum("primary").cast("bigint").alias("primary_companies"))


ACTIVITY_CODE_COMPANIES_SQL = """
WITH e AS (SELECT DISTINCT company_id, unnest(activity_ids) AS code, generate_subscripts(activity_ids, 1) AS pos
           FROM company_activities)
SELECT code, count(DISTINCT company_id) AS companies, count(DISTINCT company_id) FILTER (WHERE pos = 1) AS primary_companies
FROM e WHERE code IS NOT NULL GROUP BY code
"""


def company_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every company the ten companies with the most similar activity codes: prospects and competitors."""
    found = most_similar(read_table(spark, data_dir, "company_activities"), "company_id", "activity_ids")
    return found.withColumnRenamed("other", "lookalike_id")


COMPANY_LOOKALIKES_SQL = """
WITH e AS (SELECT DISTINCT company_id, unnest(activity_ids) AS code FROM company_activities),
c AS (SELECT * FROM e WHERE code IS NOT NULL),
n AS (SELECT company_id, count(*) AS n FROM c GROUP BY company_id),
p AS (SELECT a.company_id, b.company_id AS lookalike_id, count(*) AS shared
      FROM c a JOIN c b ON a.code = b.code AND a.company_id <> b.company_id GROUP BY ALL),
s AS (SELECT p.company_id, lookalike_id, shared / (a.n + b.n - shared) AS similarity
      FROM p JOIN n a ON a.company_id = p.company_id JOIN n b ON b.company_id = lookalike_id)
SELECT company_id, row_number() OVER (PARTITION BY company_id ORDER BY similarity DESC, lookalike_id)::INT AS rank, lookalike_id, similarity
FROM s QUALIFY rank <= 10
"""
