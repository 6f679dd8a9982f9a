"""Loading files in the original CSV layout.  All lines and tickets are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storecast.operators.tables import read_snapshot
from storecast.plans.ingest.csv_import import sales_csv_import
from storecast.sources.csv import PROMOTION_CSV_COLUMNS
from tests.tables import promo, sale, store, write_tables

DAY = dt.date(2023, 3, 1)
SALES = {2: "2023-03-01,7,10.5", 3: "2023-03-01,7,10.5", 4: '"3/2/2023","7",-1.25', 5: ",,", 6: "2023-03-01,8,"}
UNREAD_SALES = {10: "2023-02-30,7,4", 11: " 2023-03-03,7,4", 12: "2023-03-03,7,4,5", 13: "2023-03-03,7", 14: "2023-03-03,7.5,4",
                15: "2023-03-03,7,4.00001", 16: "2023-03-03,7,1e2", 17: "", 18: None, 19: "2023-03-03,x,4"}
STORES = {2: "7,Old name", 3: '7," Harbor, ""East"" "', 4: "9,", 5: ",No key", 6: "8,Lone", 7: "x,Bad", 8: "8"}
PROMOS = {2: "2/11/2023,2/26/2023,Free Item,Side,Fries,0,0,DD,Daily,,Delivery,National,USA",
          3: '2/11/2023,2/10/2023,Free Item,Side,Fries,0,0," DD",Daily,,Delivery,National,USA',
          4: "2/11/2023,2/26/2023,Overall Discount,,,seven,0.2,UE,Daily,,Delivery,National,USA", 5: "too,short"}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = write_tables(
        str(tmp_path_factory.mktemp("files")),
        [sale(1, "2023-03-01", 7, 10.5), sale(1, "2023-03-01", 7, 10.5), sale(2, "2023-03-02", 7, -1.25), sale(3, None, None, None),
         sale(4, "2023-03-01", 8, None), sale(5, "TBD", 7, 9), sale(6, "2023-03-05", 7, 1)],
        [store(7, ' Harbor, "East" ', 3), store(7, "Old name", 2), store(8, "Else", 4), store(9, None, 5)],
        [promo(2, "2/11/2023", "2/26/2023", "DD"), promo(3, "2/11/2023", "2/10/2023", "DD")])
    heads = {"sales_csv": "BUSINESS_DATE,STORE_KEY,NET_SALES_FINAL_USD_AMOUNT", "store_csv": "STORE_KEY,STORE_NAME",
             "promotions_csv": ",".join(PROMOTION_CSV_COLUMNS)}
    for name, lines in (("sales_csv", SALES | UNREAD_SALES), ("store_csv", STORES), ("promotions_csv", PROMOS)):
        # Two files, each with a header, as parts of one table.
        rows = [(1, heads[name]), *lines.items(), (100, heads[name])]
        spark.createDataFrame(rows, "line_no long, line string").write.parquet(f"{folder}/{name}.parquet")
    out = str(tmp_path_factory.mktemp("tables"))
    return sales_csv_import(spark, folder, out), lambda name: read_snapshot(spark, f"{out}/{name}")


def test_every_readable_sale_is_returned(loaded):
    assert sorted(tuple(r) for r in loaded[0].collect()) == [
        (2, DAY, 7, Decimal("10.5000")), (3, DAY, 7, Decimal("10.5000")), (4, dt.date(2023, 3, 2), 7, Decimal("-1.2500")),
        (5, None, None, None), (6, DAY, 8, None)]


def test_other_lines_are_set_aside_with_their_text(loaded):
    rows = {(r.file, r.line_no): r.line for r in loaded[1]("set_aside").collect()}
    assert rows == {("sales", n): line for n, line in UNREAD_SALES.items()} | {
        ("stores", 7): "x,Bad", ("stores", 8): "8", ("promotions", 4): PROMOS[4], ("promotions", 5): "too,short"}


def test_last_line_of_a_store_wins(loaded):
    assert sorted(tuple(r) for r in loaded[1]("stores").collect()) == [(7, ' Harbor, "East" '), (8, "Lone"), (9, None)]


def test_promotions_are_typed(loaded):
    rows = sorted((r.promo_id, r.end_date, r.is_valid, r.platform, r.day_of_week) for r in loaded[1]("promotions").collect())
    assert rows == [(2, dt.date(2023, 2, 26), True, "DD", None), (3, dt.date(2023, 2, 10), False, " DD", None)]


def test_differences_from_the_extracts(loaded):
    def rows(name):
        return sorted(tuple(r) for r in loaded[1](f"{name}_differences").collect())
    assert rows("sales") == [(DAY, 7, Decimal("10.5000"), 2, 1), (dt.date(2023, 3, 5), 7, Decimal("1.0000"), 0, 1)]
    assert rows("stores") == [(8, "Else", 0, 1), (8, "Lone", 1, 0)]
    assert [(r[0], r[8], *r[-2:]) for r in rows("promotions")] == [(3, " DD", 1, 0), (3, "DD", 0, 1)]
