"""Jobs over ``ledger_entries``: credit expansion, exact costs, hashed keys, previews.

Rows with the same ``entry_id`` are exact copies of one entry.  Credits may be
NULL, negative or very large; costs may be NULL, NaN, negative or beyond
``decimal(38,18)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import cast_decimal
from tessera.functions.text import hash_key
from tessera.operators.columns import fill_numeric_nulls, preview, rename_positional, typed_view
from tessera.operators.generators import explode_range
from tessera.operators.merge import LatestTable, new_latest_table
from tessera.sources.tables import read_table

LEDGER_COLUMNS = ["entry_id", "account_id", "entry_date", "credit", "cost", "memo"]

# The record type of a ledger entry once its cost is an exact decimal.
COSTED_ENTRY = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("entry_date", T.StringType()),
    T.StructField("credit", T.IntegerType()),
    T.StructField("cost", T.DecimalType(38, 18)),
    T.StructField("memo", T.StringType()),
])


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_entries").select(*LEDGER_COLUMNS)


def credit_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each entry's credit count ``n`` by the unit rows ``0..n``; NULL or negative gives none."""
    return explode_range(_ledger(spark, data_dir), "credit")


CREDIT_UNITS_SQL = """
SELECT entry_id, account_id, entry_date, unnest(generate_series(0, credit))::INT AS credit, cost, memo
FROM ledger_entries WHERE credit >= 0
"""


def account_credit_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the number of unit rows credit expansion would produce, without producing them."""
    led = _ledger(spark, data_dir)
    has_units = F.col("credit") >= 0
    return led.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(has_units, F.col("credit").cast("bigint") + 1)), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.when(~F.coalesce(has_units, F.lit(False)), 1)).alias("entries_without_units"))


ACCOUNT_CREDIT_UNITS_SQL = """
SELECT account_id, coalesce(sum(CASE WHEN credit >= 0 THEN credit::BIGINT + 1 END), 0)::BIGINT AS units,
       count(*) FILTER (WHERE credit IS NULL OR credit < 0) AS entries_without_units
FROM ledger_entries GROUP BY account_id
"""


def costed_entries(ledger: DataFrame) -> DataFrame:
    """Zero-fill numeric NULLs and NaN costs, then make the cost an exact ``decimal(38,18)``."""
    filled = fill_numeric_nulls(ledger, 0.0, subset=["credit", "cost"])
    out = filled.withColumn("cost", cast_decimal("cost", 38, 18))
    return typed_view(out, COSTED_ENTRY)


def cost_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values with zero and turn the cost into an exact decimal."""
    return costed_entries(_ledger(spark, data_dir))


COST_DECIMAL_SQL = """
SELECT entry_id, account_id, entry_date, coalesce(credit, 0) AS credit,
       TRY_CAST(CAST(CASE WHEN cost IS NULL OR isnan(cost) THEN 0.0 ELSE cost END AS VARCHAR) AS DECIMAL(38,18)) AS cost,
       memo
FROM ledger_entries
"""


def exact_total(whole: Column, part: Column) -> Column:
    """``whole + part`` as ``decimal(38,18)``, NULL when it does not fit.

    Whole units and fractions are summed apart, so a partial sum beyond the type
    does no harm when the total fits.  The two are put together as text because
    decimal addition would round the last digit.
    """
    units = whole.cast("decimal(38,0)") + F.floor(part).cast("decimal(28,0)")
    rest = (part - F.floor(part)).cast("decimal(19,18)")
    below = (units < 0) & (rest > 0)  # -3 + 0.25 is written as -(2 + 0.75)
    size = F.when(below, -units - 1).otherwise(F.abs(units)).cast("decimal(38,0)").cast("string")
    digits = F.substring(F.when(below, F.lit(1) - rest).otherwise(rest).cast("decimal(19,18)").cast("string"), 3, 18)
    return F.concat(F.when(units < 0, F.lit("-")).otherwise(F.lit("")), size, F.lit("."), digits).try_cast("decimal(38,18)")


def account_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cost total per account over distinct entries, counting entries whose cost overflows.

    Copies are removed on ``(account_id, entry_id)`` first (hash-spread even
    for a hot account), then the per-account sums are combined map-side.
    """
    entries = costed_entries(_ledger(spark, data_dir)).dropDuplicates(["account_id", "entry_id"])
    whole = F.floor("cost")
    return entries.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("cost").isNull(), 1)).alias("overflow_entries"),
        F.coalesce(F.sum(whole), F.lit(0)).alias("_whole"),
        F.coalesce(F.sum((F.col("cost") - whole).cast("decimal(19,18)")), F.lit(0)).alias("_part"),
    ).select("account_id", "entries", "overflow_entries", exact_total(F.col("_whole"), F.col("_part")).alias("total"))


ACCOUNT_COST_TOTALS_SQL = """
WITH e AS (
  SELECT DISTINCT entry_id, account_id,
         TRY_CAST(CAST(CASE WHEN cost IS NULL OR isnan(cost) THEN 0.0 ELSE cost END AS VARCHAR) AS DECIMAL(38,18)) AS c
  FROM ledger_entries)
SELECT account_id, count(*) AS entries, count(*) FILTER (WHERE c IS NULL) AS overflow_entries,
       coalesce(sum(c), 0)::DECIMAL(38,18) AS total
FROM e GROUP BY account_id
"""


def ledger_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty entries with the smallest ``entry_id`` (a distributed top-n)."""
    return preview(_ledger(spark, data_dir), 20, order_by=["entry_id"])


LEDGER_FIRST_ROWS_SQL = """
SELECT entry_id, account_id, entry_date, credit, cost, memo FROM ledger_entries ORDER BY entry_id LIMIT 20
"""


def hashed_entries(ledger: DataFrame) -> DataFrame:
    """``(id, date, db_id)``: SHA-256 over the id's digits followed directly by the date text."""
    renamed = rename_positional(ledger.select("entry_id", "entry_date"), ["id", "date"])
    return renamed.withColumn("db_id", hash_key("id", "date"))


def upsert_entries(table: LatestTable, ledger: DataFrame) -> DataFrame:
    """Merge the entries that have a key into ``table`` and return its content.

    Should two entries share a key, the one with the greatest id, then date, stays.
    """
    rows = hashed_entries(ledger)
    return table.upsert(rows.where(F.col("db_id").isNotNull())).select(*rows.columns)


def ledger_hash_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every entry by ``sha256(id || date)`` and upsert it into a table keyed on that hash.

    Returns the table's content: one row per distinct non-NULL key.  Each task
    writes its share of the keys, and a retried task replaces its own file.
    """
    return upsert_entries(new_latest_table(spark, "ledger-store", "db_id", ["id", "date"]), _ledger(spark, data_dir))


LEDGER_HASH_KEY_UPSERT_SQL = """
SELECT DISTINCT entry_id AS id, entry_date AS date, sha256(entry_id::VARCHAR || entry_date) AS db_id
FROM ledger_entries WHERE entry_date IS NOT NULL
"""


def cost_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of costs (NULL and NaN excluded).

    ``percentile_approx`` keeps a mergeable sketch per partition, so the job is
    one pass with a tiny shuffle; rank error is at most ``1/accuracy`` of N.
    """
    qs = [0.25, 0.5, 0.75, 0.99]
    led = _ledger(spark, data_dir).where(F.col("cost").isNotNull() & ~F.isnan("cost"))
    est = led.agg(F.percentile_approx("cost", qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("cost"))))
