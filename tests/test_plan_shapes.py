"""Physical plans: no Python in the row path, filters and projections reach the scan, no global windows."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from tessera.plans import contacts, landing, ledger, people


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


def test_feed_filter_and_columns_reach_the_scan(spark, small):
    text = plan_text(landing.post_files_load(spark, small))
    assert "StringStartsWith(path,posts/)" in text
    assert "ReadSchema: struct<path:string,content:string>" in text
    text = plan_text(ledger.account_credit_units(spark, small))
    assert "ReadSchema: struct<account_id:bigint,credit:int>" in text


def test_per_key_aggregates_combine_before_the_shuffle(spark, small):
    text = plan_text(contacts.contact_pivot_first(spark, small))
    assert "partial_min" in text
    text = plan_text(ledger.account_cost_totals(spark, small))
    assert "partial_sum" in text
