"""Balances that late entries correct, currency lists over time, and incidents at the edge of the gap."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tessera.plans import accounts, landing
from tessera.plans.contacts import standard_contacts

ENTRY = "entry_id bigint, account_id bigint, month date, cost decimal(38,18)"


def brute_balances(entries):
    """Every account's months from first to last: number of entries, cost and balance."""
    out = {}
    for account in {e[1] for e in entries}:
        own = [e for e in set(entries) if e[1] == account]
        month, last, balance = min(e[2] for e in own), max(e[2] for e in own), Decimal(0)
        while month <= last:
            costs = [e[3] for e in own if e[2] == month]
            balance += sum(costs)
            out[account, month] = (len(costs), sum(costs), balance)
            month = (month + dt.timedelta(days=31)).replace(day=1)
    return out


def test_balances_do_not_depend_on_how_entries_arrive(spark, tmp_dir):
    pick = random.Random(5)
    entries = [(i, pick.choice([1, 1, 1, 2, 3]), dt.date(2025, pick.choice([1, 2, 5, 6, 11]), 1), Decimal(pick.randint(-500, 500)) / 100)
               for i in range(60)]
    want = brute_balances(entries)
    for name, parts in {"at once": [entries], "late": [entries[20:], entries[:30], entries[50:]], "again": [entries, entries]}.items():
        for part in parts:  # each merge opens the stored table again
            table = accounts.BalanceTable(spark, f"{tmp_dir}/{name.replace(' ', '-')}", buckets=3)
            got = table.merge(spark.createDataFrame(part, ENTRY))
        assert {(r.account_id, r.month): (r.entries, r.cost, r.balance) for r in got.collect()} == want
        assert got.count() == len(want)


def test_entry_days(spark):
    cases = {" 5/1/2025 ": dt.date(2025, 1, 5), "05-01-2025": dt.date(2025, 1, 5), "31/02/2025": None, "5/1-2025": None, "5/1/25": None,
             "": None, None: None, "2025-01-05": None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert [r[0] for r in df.select(accounts.entry_day("t")).collect()] == list(cases.values())


def test_lists_loaded_later_do_not_count(spark):
    day = dt.date(2025, 3, 10)
    days = spark.createDataFrame([(1, day), (1, day - dt.timedelta(days=9)), (2, day)], "account_id bigint, day date")
    loads = [(1, 1, ["EUR"], dt.datetime(2025, 3, 2)), (2, 1, [], dt.datetime(2025, 3, 10, 23, 59, 59)), (3, 1, None, dt.datetime(2025, 3, 10, 23, 59, 59)),
             (4, 1, ["USD"], dt.datetime(2025, 3, 11))]
    got = accounts.lists_in_force(days, spark.createDataFrame(loads, "load_seq bigint, acc bigint, ccy array<string>, loaded_at timestamp_ntz"))
    assert {(r.account_id, r.day.day): (r.load_seq, r.ccy) for r in got.collect()} == {(1, 10): (2, []), (1, 1): (None, None), (2, 10): (None, None)}


def test_incidents_join_lines_of_all_files(spark):
    # made-up log lines: exactly ten minutes apart joins, a second more does not
    files = [("feed/a.txt", "2025-01-01T00:00:00 ERROR db down\n2025-01-01T00:20:01 ERROR db\n2025-01-01T00:01:00 error db x"),
             ("feed/b.txt", "2025-01-01T00:10:00 ERROR db down\n2025-01-01T00:10:00 ERROR db down\n2025-13-01T00:10:00 ERROR db\n2025-01-01T00:05:00 ERROR  db"),
             ("other/c.txt", "2025-01-01T00:15:00 ERROR db down")]
    got = landing.error_incidents(spark.createDataFrame(files, "path string, content string")).orderBy("started_at").collect()
    at = [dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 0, 10), dt.datetime(2025, 1, 1, 0, 20, 1)]
    assert [tuple(r) for r in got] == [("db", at[0], at[1], 3), ("db", at[2], at[2], 1)]


def test_contacts_in_standard_form(spark):
    # made-up contact values
    cases = [("Phone ", "(020) 123-4567", "+31201234567", None), ("fax", "+31 20 1234567", "+31201234567", None), ("mobile", "0031612345678", None, "not usable as mobile"),
             ("email", " A@B.nl ", "a@b.nl", None), ("email", "a@b@c", None, "not usable as email"), ("web", "HTTPS://www.Shop.nl:80/x", "shop.nl", None),
             ("web", "http://", None, "not usable as web"), ("pager", "1", None, "unknown channel"), (None, "1", None, "unknown channel"), ("web", None, None, "no value")]
    df = spark.createDataFrame([c[:2] for c in cases], "channel string, value string")
    assert [(r.clean, r.reason) for r in standard_contacts(df).collect()] == [c[2:] for c in cases]
