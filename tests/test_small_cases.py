"""Hand-worked cases with nulls, re-sends, repeated promotions and an inverted period.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storecast.plans.ingest import jobs as ingest
from storecast.plans.sales import reports as sales
from tests.tables import promo, sale, store, write_tables

D = dt.date


@pytest.fixture(scope="module")
def case_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small-case"))
    rows = [sale(1, "2023-03-01", 7, 10), sale(2, "3/1/2023", 7, 5), sale(3, "2023-03-02", 7, None),
            sale(4, None, 7, 4), sale(5, "2023-03-04", 2, -3), sale(6, "2023-03-04", None, 8),
            sale(7, "2023-02-30", 7, 100), sale(1, "2023-03-01", 7, 10)]
    stores = [store(7, "Old", 1), store(7, "Harbor", 2), store(9, "Unused", 3)]
    periods = [promo(2, "3/1/2023", "3/2/2023", "DD"), promo(3, "3/1/2023", "3/2/2023", "DD"),
               promo(4, "3/4/2023", "3/4/2023", "Other"), promo(5, "3/10/2023", "3/11/2023", "UE"),
               promo(6, "3/4/2023", "3/1/2023", "UE")]
    return write_tables(folder, rows, stores, periods)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_sales_trend(spark, case_dir):
    assert rows(sales.store_sales_trend(spark, case_dir)) == [
        (2, "Store 2", D(2023, 3, 4), -3.0), (7, "Harbor", D(2023, 3, 1), 15.0),
        (7, "Harbor", D(2023, 3, 2), 0.0)]


def test_overall_sales_trend(spark, case_dir):
    assert rows(sales.overall_sales_trend(spark, case_dir)) == [
        (D(2023, 3, 1), 15.0), (D(2023, 3, 2), 0.0), (D(2023, 3, 4), 5.0)]


def test_store_totals_include_undated_and_invalid_dates(spark, case_dir):
    assert rows(sales.store_total_sales(spark, case_dir)) == [
        (2, Decimal("-3.0000"), 1), (7, Decimal("119.0000"), 5)]


def test_directory_and_default_follow_file_order(spark, case_dir):
    assert rows(sales.store_directory(spark, case_dir)) == [(2, "Store 2", 5, 2), (7, "Harbor", 1, 1)]
    assert rows(sales.default_store(spark, case_dir)) == [(7, "Harbor")]


def test_timeline_puts_undated_rows_last(spark, case_dir):
    got = rows(sales.store_sales_timeline(spark, case_dir).select("line_id", "position"))
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (7, 5)]


def test_quarantine_and_typed_table_split_distinct_ids(spark, case_dir):
    rejected = [r.line_id for r in ingest.rejected_sales_rows(spark, case_dir).collect()]
    typed = sorted(r.line_id for r in ingest.ingest_sales_feed(spark, case_dir).collect())
    assert rejected == [7]
    assert typed == [1, 2, 3, 4, 5, 6]


def test_unlisted_store(spark, case_dir):
    assert rows(sales.unlisted_sales_stores(spark, case_dir)) == [(2, 1, Decimal("-3.0000"))]


def test_weekday_profile_uses_training_days_and_iso_weekdays(spark, case_dir):
    from storecast.plans.baselines import reports as baselines
    # Store 7 has two days, so only 2023-03-01 (a Wednesday) is training; store 2 has none.
    assert rows(baselines.store_weekday_profile(spark, case_dir)) == [(7, 3, "Wednesday", 1, 15.0)]
