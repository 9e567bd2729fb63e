"""Jobs over ``contact_points`` and ``company_activities``.

Contact rows are observations of a company's phone, mobile, fax, email or web
value.  Channels are matched exactly as stored ('Email' or ' phone' are other
channels).  One concern holds a large share of all rows, so every per-company
step is an aggregation that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import hash_key
from tessera.operators.components import connected_components
from tessera.operators.grouping import pivot_first
from tessera.operators.history import HistoryTable
from tessera.operators.merge import new_latest_table
from tessera.sources.tables import new_folder, persist_table, read_table

CHANNELS = ["email", "fax", "mobile", "phone", "web"]


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_points")


def first_contacts(contacts: DataFrame) -> DataFrame:
    """One row per company, one column per channel: the earliest-seen non-NULL value.

    Ties go to the earliest ``loaded_at``, then the smallest value.
    """
    return pivot_first(contacts, "company_id", "channel", "value", CHANNELS,
                       order_by=["seen_at", "loaded_at", "value"])


def contact_pivot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows turned into one row per company with the first value seen per channel."""
    return first_contacts(_contacts(spark, data_dir))


CONTACT_PIVOT_FIRST_SQL = """
SELECT company_id,
""" + ",\n".join(
    f"  min(struct_pack(s := seen_at, l := loaded_at, v := value)) FILTER (WHERE channel = '{c}' AND value IS NOT NULL).v AS {c}"
    for c in CHANNELS) + """
FROM contact_points GROUP BY company_id
"""


def contact_channel_pivot_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """First contact values per company over trimmed lower-case channel labels.

    ``recovered_cells`` counts the cells that matching the labels exactly would leave empty.
    """
    clean = F.lower(F.trim("channel", F.lit(" ")))
    given = F.col("value").isNotNull()
    first = [F.min(F.when((clean == c) & given, F.struct("seen_at", "loaded_at", "value")))["value"].alias(c) for c in CHANNELS]
    only_clean = [(F.max((clean == c) & given & (F.col("channel") != c)) & ~F.coalesce(F.max((F.col("channel") == c) & given), F.lit(False)))
                  for c in CHANNELS]
    recovered = sum((F.coalesce(cell.cast("int"), F.lit(0)) for cell in only_clean), F.lit(0))
    return _contacts(spark, data_dir).groupBy("company_id").agg(*first, recovered.alias("recovered_cells"))


CONTACT_CHANNEL_PIVOT_NORMALIZED_SQL = (
    "WITH t AS (SELECT *, lower(trim(channel, ' ')) AS clean FROM contact_points WHERE true) SELECT company_id,\n"
    + ",\n".join(f"min(struct_pack(s := seen_at, l := loaded_at, v := value)) FILTER (WHERE clean = '{c}' AND value IS NOT NULL).v AS {c}"
                 for c in CHANNELS) + ",\n("
    + " + ".join(f"(count(*) FILTER (WHERE clean = '{c}' AND value IS NOT NULL) > 0 AND count(*) FILTER (WHERE channel = '{c}' AND value IS NOT NULL) = 0)::INT"
                 for c in CHANNELS) + ")::INT AS recovered_cells FROM t GROUP BY company_id")


def company_email_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies connected by shared email addresses, each with its group's smallest id and size.

    A company is linked to the smallest company with the same address, so an
    address that very many share gives one link each, not one for each pair.
    """
    contacts = _contacts(spark, data_dir)
    address = F.lower(F.trim("value", F.lit(" ")))
    emails = persist_table(contacts.where(F.lower(F.trim("channel", F.lit(" "))) == "email").select("company_id", address.alias("address"))
                           .where("address <> ''").distinct(), "emails")
    first = persist_table(emails.groupBy("address").agg(F.min("company_id").alias("first")), "addresses")  # so that Spark can split the join
    groups = connected_components(emails.join(first, "address").where("company_id <> first"), "company_id", "first")
    members = (contacts.select("company_id").distinct().join(groups, F.col("company_id") == F.col("node"), "left")
               .select("company_id", F.coalesce("component", "company_id").alias("group_id")))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("companies"))
    return members.join(sizes, "group_id").select("company_id", "group_id", "companies")


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per company: its activity record and its first-seen phone, email and web."""
    acts = (read_table(spark, data_dir, "company_activities")
            .select("company_id", "employees", F.get("activity_ids", 0).alias("main_activity"))
            .dropDuplicates(["company_id"]))
    firsts = first_contacts(_contacts(spark, data_dir)).select("company_id", "phone", "email", "web")
    return acts.join(firsts, "company_id", "left").select(
        "company_id", "employees", "main_activity", "phone", "email", "web")


COMPANY_PROFILE_SQL = """
WITH a AS (SELECT DISTINCT company_id, employees, activity_ids[1] AS main_activity FROM company_activities),
f AS (
  SELECT company_id,
    min(struct_pack(s := seen_at, l := loaded_at, v := value)) FILTER (WHERE channel = 'phone' AND value IS NOT NULL).v AS phone,
    min(struct_pack(s := seen_at, l := loaded_at, v := value)) FILTER (WHERE channel = 'email' AND value IS NOT NULL).v AS email,
    min(struct_pack(s := seen_at, l := loaded_at, v := value)) FILTER (WHERE channel = 'web' AND value IS NOT NULL).v AS web
  FROM contact_points GROUP BY company_id)
SELECT a.company_id, a.employees, a.main_activity, f.phone, f.email, f.web
FROM a LEFT JOIN f ON a.company_id = f.company_id
"""


def contact_hash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated contacts into one row with a SHA-256 key, a count and the first sighting.

    The key is hashed after the aggregation, once per distinct contact.
    """
    rows = _contacts(spark, data_dir).where(F.col("channel").isNotNull() & F.col("value").isNotNull())
    grouped = rows.groupBy("company_id", "channel", "value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("seen_at").alias("first_seen"))
    return grouped.select("company_id", "channel", "value",
                          hash_key("company_id", "channel", "value", sep="|").alias("key_hash"),
                          "occurrences", "first_seen")


CONTACT_HASH_DEDUP_SQL = """
SELECT company_id, channel, value, sha256(company_id::VARCHAR || '|' || channel || '|' || value) AS key_hash,
       count(*) AS occurrences, min(seen_at) AS first_seen
FROM contact_points WHERE channel IS NOT NULL AND value IS NOT NULL
GROUP BY company_id, channel, value
"""


def contact_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contact observations into a current table: the latest value per company and channel.

    The newest ``seen_at`` wins, then the newest ``loaded_at``, then the
    greatest value, so a late-loaded old observation never replaces a newer
    one, and merging the same rows again is a no-op.
    """
    rows = (_contacts(spark, data_dir).where(F.col("channel").isNotNull() & F.col("value").isNotNull())
            .select("company_id", "channel", "value", "seen_at", "loaded_at"))
    table = new_latest_table(spark, "contact-current", ["company_id", "channel"], ["seen_at", "loaded_at", "value"])
    table.upsert(rows)
    return table.read().select("company_id", "channel", "value", "seen_at")


CONTACT_LATEST_UPSERT_SQL = """
SELECT company_id, channel, max(struct_pack(s := seen_at, l := loaded_at, v := value)).v AS value,
       max(struct_pack(s := seen_at, l := loaded_at, v := value)).s AS seen_at
FROM contact_points WHERE channel IS NOT NULL AND value IS NOT NULL
GROUP BY company_id, channel
"""


def contact_value_distinct_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct values per channel label (HyperLogLog++, relative error ``rsd``)."""
    rows = _contacts(spark, data_dir).where(F.col("channel").isNotNull() & F.col("value").isNotNull())
    return rows.groupBy("channel").agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_values"))


def company_heavy_contacts_approx(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Companies holding at least ``share`` of all contact rows, with their row counts.

    Counts are exact (a map-side combined count per company); the total is a
    scalar subquery over the same aggregate, which Spark computes once and
    reuses.  At most ``1/share`` companies can qualify.
    """
    counts = _contacts(spark, data_dir).groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total).select(
        "company_id", F.col("rows").cast("double").alias("rows_est"))


def contact_channel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw channel label as stored, its normalised form, and how many rows and companies use it.

    ``normalized`` is the label trimmed and lower-cased; ``known`` says whether
    that is one of the five channels.  Jobs that match channels exactly see
    only the rows whose raw label is already normalised; this shows what the
    others would add.
    """
    rows = _contacts(spark, data_dir)
    norm = F.lower(F.trim(F.col("channel")))
    return rows.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("company_id").alias("companies")
                                       ).select("channel", norm.alias("normalized"), "rows", "companies",
                                                F.coalesce(norm.isin(CHANNELS), F.lit(False)).alias("known"))


CONTACT_CHANNEL_LABELS_SQL = """
SELECT channel, lower(trim(channel)) AS normalized, count(*) AS rows, count(DISTINCT company_id) AS companies,
       coalesce(lower(trim(channel)) IN ('email', 'fax', 'mobile', 'phone', 'web'), false) AS known
FROM contact_points GROUP BY channel
"""


COMPANY_HEAVY_CONTACTS_APPROX_SQL = """
WITH c AS (SELECT company_id, count(*) AS n FROM contact_points GROUP BY company_id)
SELECT company_id, n::DOUBLE AS rows_est FROM c WHERE n >= 0.0075 * (SELECT sum(n) FROM c)
"""


def contact_history(spark: SparkSession, root: str) -> HistoryTable:
    """The stored history of contact values under ``root``; a new table if there is none."""
    return HistoryTable(spark, root, ["company_id", "channel"], "seen_at", "value", ["loaded_at"])


def contact_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a company had on a channel, with the period in which it held."""
    rows = _contacts(spark, data_dir).where(F.col("channel").isNotNull() & F.col("value").isNotNull())
    return contact_history(spark, new_folder(spark, "contact-history")).merge(rows)


CONTACT_VALUE_HISTORY_SQL = """
WITH w AS (
  SELECT company_id, channel, seen_at, max(struct_pack(l := loaded_at, v := value)).v AS value
  FROM contact_points WHERE channel IS NOT NULL AND value IS NOT NULL GROUP BY company_id, channel, seen_at),
p AS (SELECT *, lag(value) OVER (PARTITION BY company_id, channel ORDER BY seen_at) AS before FROM w)
SELECT company_id, channel, value, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY company_id, channel ORDER BY seen_at) AS valid_to
FROM p WHERE before IS NULL OR before <> value
"""


def standard_contacts(contacts: DataFrame) -> DataFrame:
    """Trim and lower-case ``channel``, and add the value's standard form ``clean`` and the ``reason`` where it has none.

    ``label`` keeps the channel as it was stored.  Dutch numbers become ``+31`` and nine digits, email addresses lose outer
    spaces and capitals, and web addresses come down to their host without ``www.``.
    """
    channel = F.lower(F.trim("channel", F.lit(" ")))
    digits = F.translate("value", " -()", "")
    text = F.lower(F.trim("value", F.lit(" ")))
    host = F.regexp_extract(text, r"\A(?:https?://)?(?:www\.)?([^/:?#]*)", 1)
    clean = (F.when(F.col("channel").isin("phone", "mobile", "fax"), F.when(digits.rlike(r"\A(\+31|0)[0-9]{9}\z"), F.concat(F.lit("+31"), F.right(digits, F.lit(9)))))
             .when(F.col("channel") == "email", F.when(text.rlike(r"\A[^@ ]+@[^@ ]+\z"), text))
             .when(F.col("channel") == "web", F.when((host != "") & ~F.contains(host, F.lit(" ")), host)))
    reason = (F.when(F.col("channel").isNull() | ~F.col("channel").isin(CHANNELS), "unknown channel").when(F.col("value").isNull(), "no value")
              .when(F.col("clean").isNull(), F.concat(F.lit("not usable as "), "channel")))
    return contacts.withColumn("label", F.col("channel")).withColumn("channel", channel).withColumn("clean", clean).withColumn("reason", reason)


def contact_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts in one comparable form, written as a table; rows without such a form go to a quarantine with the reason."""
    rows = standard_contacts(_contacts(spark, data_dir))
    rows.where("reason is not null").drop("clean").write.parquet(new_folder(spark, "contact-quarantine"))
    stored = rows.where("reason is null").groupBy("company_id", "channel", "clean", "value").agg(F.max("seen_at").alias("last_seen"))
    return persist_table(stored.groupBy("company_id", "channel", "clean").agg(
        F.count(F.lit(1)).alias("spellings"), F.max("last_seen").alias("last_seen")), "standard-contacts")


CONTACT_STANDARDIZE_SQL = r"""
WITH t AS (
  SELECT company_id, lower(trim(channel, ' ')) AS channel, value, seen_at, translate(value, ' -()', '') AS digits, lower(trim(value, ' ')) AS low
  FROM contact_points),
h AS (SELECT *, regexp_extract(low, '^(?:https?://)?(?:www\.)?([^/:?#]*)', 1) AS host FROM t),
c AS (
  SELECT *, CASE
    WHEN channel IN ('phone', 'mobile', 'fax') AND regexp_full_match(digits, '(\+31|0)[0-9]{9}') THEN '+31' || right(digits, 9)
    WHEN channel = 'email' AND regexp_full_match(low, '[^@ ]+@[^@ ]+') THEN low
    WHEN channel = 'web' AND host <> '' AND NOT contains(host, ' ') THEN host END AS clean
  FROM h)
SELECT company_id, channel, clean, count(DISTINCT value) AS spellings, max(seen_at) AS last_seen
FROM c WHERE clean IS NOT NULL GROUP BY company_id, channel, clean
"""


def month_end_restatements(contacts: DataFrame) -> DataFrame:
    """``(month, cells, added, changed)``: how late rows alter the value of each company and channel at a month's end.

    A row counts in the state known now from the month it was seen, and in the
    reported one from the month by which it was loaded too.  Rows come down to one
    per cell and month before any window.  A cell is then followed only where it
    changes, and the changes are summed up over the months, so cells aren't
    repeated for every month.
    """
    seen = F.trunc("seen_at", "month")
    rows = contacts.where("channel is not null and value is not null").select(
        "company_id", "channel", F.struct("seen_at", "loaded_at", "value").alias("row"), seen.alias("seen"),
        F.greatest(seen, F.trunc("loaded_at", "month")).alias("told"))
    uses = F.explode(F.array(F.struct(F.col("seen").alias("month"), F.col("row").alias("known"), F.lit(None).alias("reported")),
                             F.struct(F.col("told").alias("month"), F.lit(None).alias("known"), F.col("row").alias("reported"))))
    cells = (rows.select("company_id", "channel", uses.alias("use")).groupBy("company_id", "channel", F.col("use.month").alias("month"))
             .agg(F.max("use.known").alias("known"), F.max("use.reported").alias("reported")))
    cell = Window.partitionBy("company_id", "channel").orderBy("month")
    state = cells.select("company_id", "channel", "month", F.max("known").over(cell)["value"].alias("known"), F.max("reported").over(cell)["value"].alias("reported"))
    counted = {"cells": F.lit(True), "added": F.col("reported").isNull(), "changed": F.coalesce(F.col("known") != F.col("reported"), F.lit(False))}
    flags = state.select("company_id", "channel", "month", *[c.cast("bigint").alias(name) for name, c in counted.items()])
    steps = flags.select("month", *[(F.col(c) - F.lag(c, 1, 0).over(cell)).alias(c) for c in counted])
    calendar = rows.agg(F.min("seen").alias("first"), F.max("seen").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    months = calendar.join(steps.groupBy("month").agg(*[F.sum(c).alias(c) for c in counted]), "month", "left")
    return months.select("month", *[F.sum(F.coalesce(c, F.lit(0))).over(Window.orderBy("month")).alias(c) for c in counted])


def register_month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much contacts loaded late change each month-end state of the register after it was first reported."""
    return month_end_restatements(_contacts(spark, data_dir))


REGISTER_MONTH_END_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM contact_points WHERE channel IS NOT NULL AND value IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(seen_at)), date_trunc('month', max(seen_at)), INTERVAL 1 MONTH))::DATE AS month FROM r),
s AS (
  SELECT month, company_id, channel, max(struct_pack(s := seen_at, l := loaded_at, v := value)).v AS known,
         (max(struct_pack(s := seen_at, l := loaded_at, v := value)) FILTER (WHERE loaded_at < month + INTERVAL 1 MONTH)).v AS reported
  FROM m JOIN r ON seen_at < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month, count(*) AS cells, count(*) FILTER (WHERE reported IS NULL) AS added, count(*) FILTER (WHERE reported <> known) AS changed
FROM s GROUP BY month
"""
