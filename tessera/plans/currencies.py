"""Jobs over ``account_currencies``: one row per load of an account's currency list.

``load_seq`` is unique and increases with load order.  Lists may be NULL or
empty and may hold NULL, repeated, lower-case or blank-prefixed codes, which
are kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.grouping import group_array_union, group_collect
from tessera.operators.ordering import dense_index
from tessera.sources.tables import read_table


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_currencies").select("load_seq", "acc", "ccy", "loaded_at")


def account_currency_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an account's lists into one list without repeats, in first-seen order (load order, then position)."""
    return group_array_union(_loads(spark, data_dir), "acc", "ccy", order_by=["load_seq"])


ACCOUNT_CURRENCY_UNION_SQL = """
WITH e AS (
  SELECT acc, load_seq, unnest(ccy) AS code, generate_subscripts(ccy, 1) AS pos
  FROM account_currencies WHERE ccy IS NOT NULL),
f AS (SELECT acc, code, min((load_seq, pos)) AS o FROM e WHERE code IS NOT NULL GROUP BY acc, code),
a AS (SELECT DISTINCT acc FROM account_currencies)
SELECT a.acc, coalesce(list(f.code ORDER BY f.o) FILTER (WHERE f.code IS NOT NULL), []::VARCHAR[]) AS ccy
FROM a LEFT JOIN f ON a.acc = f.acc GROUP BY a.acc
"""


def account_currency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather an account's lists, unchanged, into one list of lists in load order (NULL lists skipped)."""
    return group_collect(_loads(spark, data_dir), "acc", "ccy", order_by=["load_seq"], out="ccy_lists")


ACCOUNT_CURRENCY_LISTS_SQL = """
SELECT acc, coalesce(list(ccy ORDER BY load_seq) FILTER (WHERE ccy IS NOT NULL), []::VARCHAR[][]) AS ccy_lists
FROM account_currencies GROUP BY acc
"""


def account_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the loads 0, 1, 2, .. in ``load_seq`` order without one partition holding the table."""
    return dense_index(_loads(spark, data_dir).select("load_seq"), ["load_seq"], "idx")


ACCOUNT_DENSE_INDEX_SQL = """
SELECT load_seq, (row_number() OVER (ORDER BY load_seq) - 1)::BIGINT AS idx FROM account_currencies
"""


def currency_topk_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` codes held by the most distinct accounts (ties by code), ranked from 1.

    Account/code pairs are de-duplicated with map-side combining, counted per
    code, and only the top ``k`` reach a single task.
    """
    pairs = (_loads(spark, data_dir).select("acc", F.explode("ccy").alias("code"))
             .where(F.col("code").isNotNull()).distinct())
    top = pairs.groupBy("code").agg(F.count(F.lit(1)).alias("accounts")).orderBy(F.desc("accounts"), "code").limit(k)
    w = Window.orderBy(F.desc("accounts"), "code")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "code", "accounts")


CURRENCY_TOPK_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT acc, unnest(ccy) AS code FROM account_currencies),
c AS (SELECT code, count(*) AS accounts FROM p WHERE code IS NOT NULL GROUP BY code)
SELECT (row_number() OVER (ORDER BY accounts DESC, code))::INT AS rank, code, accounts
FROM c ORDER BY accounts DESC, code LIMIT 10
"""
