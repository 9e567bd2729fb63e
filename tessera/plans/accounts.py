"""Accounts over time: month-end balances, and the currency list in force on each entry's date.

Entry dates are text such as ``31/01/2025`` or ``5-1-2025``; some are missing or
name no real day.  Entries and currency lists may arrive late, and one account
may hold a large share of all entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.merge import LatestTable
from tessera.plans.ledger import costed_entries, exact_total
from tessera.sources.tables import new_folder, read_table

DAY = r"\A([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})\z"


def entry_day(text: str) -> Column:
    """The date written as day, month and four-digit year between ``/`` or ``-``; NULL for anything else."""
    trimmed = F.trim(F.col(text), F.lit(" "))
    return F.when(trimmed.rlike(DAY), F.regexp_replace(trimmed, DAY, "$4-$3-$1").try_cast("date"))


def month_balances(entries: DataFrame) -> DataFrame:
    """Entries, exact cost and balance of every account and month, from its first month with an entry to its last.

    ``entries`` holds ``account_id, month, cost`` once per entry.  They are summed by
    month before any window, so a window sees one row per month however many
    entries an account has.  ``counted`` is the number of entries in the balance.
    """
    whole = F.floor("cost")
    months = entries.groupBy("account_id", "month").agg(
        F.count(F.lit(1)).alias("entries"), F.sum(whole).alias("_whole"), F.sum((F.col("cost") - whole).cast("decimal(19,18)")).alias("_part"))
    account = Window.partitionBy("account_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(account), -1), "month")
    sums = months.select(
        "account_id", F.col("month").alias("_first"), "entries", exact_total(F.col("_whole"), F.col("_part")).alias("cost"),
        exact_total(F.sum("_whole").over(account), F.sum("_part").over(account)).alias("balance"),
        F.sum("entries").over(account).alias("counted"), until.alias("_until"))
    filled = sums.withColumn("month", F.explode(F.sequence("_first", "_until", F.expr("interval 1 month"))))
    own = F.col("month") == F.col("_first")
    return filled.select("account_id", "month", F.when(own, F.col("entries")).otherwise(0).alias("entries"),
                         F.when(own, F.col("cost")).otherwise(F.lit(0).cast("decimal(38,18)")).alias("cost"), "balance", "counted")


class BalanceTable:
    """Month-end balances stored under ``root``, which a later session can open again and merge into.

    The counted entries are stored too, so an entry that arrives again changes
    nothing.  A merge computes the balances of the accounts it received anew.  A
    month's row is replaced by one that counts more entries; a merge that failed
    half-way is mended by merging the same entries again.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.entries = LatestTable(spark, f"{root}/entries", "entry_id", ["account_id"], buckets)
        self.balances = LatestTable(spark, f"{root}/balances", ["account_id", "month"], ["counted"], buckets)

    def merge(self, entries: DataFrame) -> DataFrame:
        """Merge ``entry_id, account_id, month, cost`` and return all balances."""
        rows = entries.select("entry_id", "account_id", "month", "cost")
        touched = self.entries.upsert(rows).join(rows.select("account_id").distinct(), "account_id", "left_semi")
        self.balances.upsert(month_balances(touched))
        return self.read()

    def read(self) -> DataFrame | None:
        stored = self.balances.read()
        return stored and stored.select("account_id", "month", "entries", "cost", "balance")


def dated_costs(ledger: DataFrame) -> DataFrame:
    """Entries with their exact ``cost``, their ``month`` and the ``reason`` to set them aside (NULL for a usable entry)."""
    day = entry_day("entry_date")
    return costed_entries(ledger).withColumns({
        "month": F.trunc(day, "month"),
        "reason": F.when(day.isNull(), "no valid date").when(F.col("cost").isNull(), "cost too large")})


def account_month_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's balance at each month's end, kept in a stored table; unusable entries go to a quarantine."""
    entries = dated_costs(read_table(spark, data_dir, "ledger_entries").select("entry_id", "account_id", "entry_date", "credit", "cost", "memo"))
    entries.where("reason is not null").dropDuplicates(["entry_id"]).write.parquet(new_folder(spark, "ledger-quarantine"))
    return BalanceTable(spark, new_folder(spark, "account-balances")).merge(entries.where("reason is null"))


DATED_ENTRIES_SQL = """
e AS (
  SELECT DISTINCT entry_id, account_id, string_split(replace(trim(entry_date, ' '), '-', '/'), '/') AS p,
         regexp_matches(trim(entry_date, ' '), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4})$') AS fits,
         TRY_CAST(CAST(CASE WHEN cost IS NULL OR isnan(cost) THEN 0.0 ELSE cost END AS VARCHAR) AS DECIMAL(38,18)) AS c
  FROM ledger_entries),
d AS (SELECT entry_id, account_id, c, CASE WHEN fits THEN TRY_CAST(p[3] || '-' || p[2] || '-' || p[1] AS DATE) END AS day FROM e)
"""

ACCOUNT_MONTH_BALANCES_SQL = f"""
WITH {DATED_ENTRIES_SQL},
m AS (
  SELECT account_id, date_trunc('month', day)::DATE AS month, count(*) AS n, sum(c) AS cost
  FROM d WHERE day IS NOT NULL AND c IS NOT NULL GROUP BY ALL),
r AS (SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m GROUP BY account_id)
SELECT account_id, month, coalesce(n, 0)::BIGINT AS entries, coalesce(cost, 0)::DECIMAL(38,18) AS cost,
       (sum(coalesce(cost, 0)::DECIMAL(38,18)) OVER (PARTITION BY account_id ORDER BY month))::DECIMAL(38,18) AS balance
FROM r LEFT JOIN m USING (account_id, month)
"""


def lists_in_force(days: DataFrame, lists: DataFrame) -> DataFrame:
    """``(account_id, day, load_seq, ccy)``: the latest list loaded by the end of each of the given days.

    Both sides come down to one row per account and day before they meet in a
    window, so its size is bounded by the calendar, not by an account's entries.
    """
    loads = (lists.where("ccy is not null").groupBy(F.col("acc").alias("account_id"), F.to_date("loaded_at").alias("day"))
             .agg(F.max(F.struct("loaded_at", "load_seq", "ccy")).alias("_load")))
    asked = days.select("account_id", "day").distinct().withColumn("_asked", F.lit(True))
    both = asked.unionByName(loads, allowMissingColumns=True)
    so_far = Window.partitionBy("account_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max("_load").over(so_far)
    return both.withColumn("_latest", latest).where("_asked").select("account_id", "day", "_latest.load_seq", "_latest.ccy")


def ledger_entry_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger entry with the currency list that was in force for its account on its date."""
    entries = (read_table(spark, data_dir, "ledger_entries").select("entry_id", "account_id", entry_day("entry_date").alias("day"))
               .dropDuplicates(["entry_id"]))
    dated = entries.where("day is not null")
    found = dated.join(lists_in_force(dated, read_table(spark, data_dir, "account_currencies")), ["account_id", "day"], "left")
    return (found.unionByName(entries.where("day is null"), allowMissingColumns=True)
            .select("entry_id", "account_id", "day", "load_seq", "ccy"))


LEDGER_ENTRY_CURRENCIES_SQL = f"""
WITH {DATED_ENTRIES_SQL},
f AS (
  SELECT entry_id, max(struct_pack(t := loaded_at, s := load_seq, c := ccy)) AS best
  FROM d JOIN account_currencies ON acc = account_id AND ccy IS NOT NULL AND loaded_at < day + INTERVAL 1 DAY GROUP BY entry_id)
SELECT entry_id, account_id, day, best.s AS load_seq, best.c AS ccy FROM d LEFT JOIN f USING (entry_id)
"""
