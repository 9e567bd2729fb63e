"""Skew-safe paths (joins with null keys, hot-group sorting, spread range expansion, many-partition positions) give the plain results."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tessera.operators.joins import spread_join


def test_spread_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, 1 if i % 3 == 0 else (None if i % 7 == 0 else i % 11)) for i in range(400)],
                                 "id int, k int")
    right = spark.createDataFrame([(k, f"n{k}") for k in range(0, 11, 2)] + [(1, "one"), (1, "uno"), (None, "none")],
                                  "rk int, name string")
    for how in ("left", "inner"):
        plain = collections.Counter(tuple(r) for r in left.join(right, F.col("k") == F.col("rk"), how).collect())
        assert collections.Counter(tuple(r) for r in spread_join(left, right, "k", "rk", how).collect()) == plain


def test_groups_sorted_in_pieces_match_sql(spark, test_data_dir):
    import os

    import duckdb

    from tessera.operators.grouping import group_collect
    from tessera.plans import currencies
    from tessera.sources.tables import read_table

    folder = os.path.join(test_data_dir, "sf0.01")
    loads = read_table(spark, folder, "account_currencies")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW account_currencies AS SELECT * FROM read_parquet('{folder}/account_currencies.parquet')")
    got = {r.acc: [list(x) for x in r.lists] for r in group_collect(loads, ["acc"], "ccy", ["load_seq"], "lists").collect()}
    assert got == {a: [list(x) for x in lists] for a, lists in con.execute(currencies.ACCOUNT_CURRENCY_LISTS_SQL).fetchall()}


def test_credit_units_with_small_pieces_match_sql(spark, test_data_dir):
    import os

    import duckdb

    from tessera.operators.generators import explode_range
    from tessera.plans import ledger
    from tessera.sources.tables import read_table

    folder = os.path.join(test_data_dir, "odd")
    led = read_table(spark, folder, "ledger_entries").select(*ledger.LEDGER_COLUMNS)
    got = collections.Counter(tuple(r) for r in explode_range(led, "credit", chunk=37).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_entries AS SELECT * FROM read_parquet('{folder}/ledger_entries.parquet')")
    want = collections.Counter(tuple(r) for r in con.execute(ledger.CREDIT_UNITS_SQL).fetchall())
    norm = lambda c: collections.Counter({tuple("nan" if isinstance(v, float) and v != v else v for v in k): n
                                          for k, n in c.items()})
    assert norm(got) == norm(want)
