"""Most similar sets against all pairs, with sets longer than the index takes; late contacts at a month's end."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators.similarity import most_similar
from tessera.plans.contacts import month_end_restatements


def brute_partners(sets, count):
    out = []
    for a, own in sets.items():
        shared = [(-len(own & other) / len(own | other), b) for b, other in sets.items() if b != a and own & other]
        out += [(a, k, b, -s) for k, (s, b) in enumerate(sorted(shared)[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("short", [0, 2, 8])
def test_most_similar_equals_all_pairs(spark, short):
    pick = random.Random(3)
    rows = [(i, [pick.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, None]) for _ in range(pick.randint(0, 7))]) for i in range(80)]
    rows += [(100, None), (101, [77]), (102, [None]), (None, [1, 2]), *rows[:9]]
    sets = {i: {c for c in codes or [] if c is not None} for i, codes in rows if i is not None}
    got = most_similar(spark.createDataFrame(rows, "id bigint, codes array<int>"), "id", "codes", count=4, short=short)
    assert sorted(tuple(r) for r in got.collect()) == brute_partners({i: s for i, s in sets.items() if s}, 4)


def test_most_similar_of_an_empty_table(spark):
    assert most_similar(spark.createDataFrame([], "id bigint, codes array<string>"), "id", "codes").count() == 0


def test_late_contacts_restate_month_ends(spark):
    def at(month, day=1):
        return dt.datetime(2025, month, day)

    # made-up contacts: a value loaded two months late, one replaced late, a month without rows, one loaded after the last month
    rows = [(1, "web", "a", at(1), at(3)), (1, "fax", "b", at(1), at(1)), (1, "fax", "c", at(1, 9), at(2)), (1, "fax", "c", at(1, 9), at(2)),
            (2, "web", "d", at(4), at(9)), (2, None, "e", at(6), at(6)), (2, "web", None, at(6), at(6))]
    contacts = spark.createDataFrame(rows, "company_id bigint, channel string, value string, seen_at timestamp_ntz, loaded_at timestamp_ntz")
    got = {r.month.month: tuple(r)[1:] for r in month_end_restatements(contacts).collect()}
    assert got == {1: (2, 1, 1), 2: (2, 1, 0), 3: (2, 0, 0), 4: (3, 1, 0)}
    assert month_end_restatements(contacts.where("false")).count() == 0
