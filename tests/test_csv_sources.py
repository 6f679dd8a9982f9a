"""Readers of the original CSV layout.  The file content is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storecast.operators.promotions import typed_promotions
from storecast.plans.ingest.jobs import sales_csv_differences
from storecast.sources import read_promotions_csv, read_sales_csv, read_stores_csv
from storecast.sources.csv import typed_sales_lines
from tests.tables import sale, write_tables

SALES = """BUSINESS_DATE,STORE_KEY,NET_SALES_FINAL_USD_AMOUNT,EXTRA
2023-03-01,7,10.5,x
3/2/2023,7,-1.25,y
,2,3,z
2023-02-30,2,4,w
"""
STORES = """STORE_KEY,STORE_NAME
7,Old
7,Harbor
9,Unused
"""
PROMOS = ("PROMOTION_START_DATE,PROMOTION_END_DATE,PROMOTION_TYPE,PROMOTION_OFFER,PROMOTION_ITEM,"
          "PROMOTION_CASH_AMOUNT,PROMOTION_PERCENTAGE,PLATFORM,FREQUENCY,PROMOTION_DAY_OF_WEEK,"
          "PROMOTION_CHANNEL,PROMOTION_COVERAGE,REGIONAL_COVERAGE\r\n"
          "2/11/2023,2/26/2023,Free Item,Side,Pickled Beets,0,0,DD,Daily,,Delivery,National,USA\r\n"
          "6/5/2023,6/8/2023,Overall Discount,,,7,0.35,UE,Weekday,Wednesday,Delivery,Regional,USA\r\n")


def test_sales_csv_keeps_file_order_and_text_dates(spark, tmp_path):
    p = tmp_path / "sales.csv"
    p.write_text(SALES)
    rows = sorted(read_sales_csv(spark, str(p)).collect(), key=lambda r: r.line_id)
    assert [r.line_id for r in rows] == [1, 2, 3, 4]
    assert [r.business_date for r in rows] == ["2023-03-01", "3/2/2023", None, "2023-02-30"]
    assert [r.net_sales_usd for r in rows] == [Decimal("10.5000"), Decimal("-1.2500"),
                                              Decimal("3.0000"), Decimal("4.0000")]


def test_store_csv_later_row_is_newer(spark, tmp_path):
    p = tmp_path / "store.csv"
    p.write_text(STORES)
    rows = sorted((r.store_key, r.store_name, r.record_no) for r in read_stores_csv(spark, str(p)).collect())
    assert rows == [(7, "Harbor", 2), (7, "Old", 1), (9, "Unused", 3)]


def test_promotions_csv_rows_start_at_line_two(spark, tmp_path):
    p = tmp_path / "promotions.csv"
    p.write_bytes(PROMOS.encode())
    rows = sorted(typed_promotions(read_promotions_csv(spark, str(p))).collect(), key=lambda r: r.promo_id)
    assert [r.promo_id for r in rows] == [2, 3]
    assert rows[1].start_date == dt.date(2023, 6, 5) and rows[1].n_days == 4
    assert rows[1].offer is None and rows[1].percentage == 0.35 and rows[1].platform == "UE"


def test_sales_lines_against_the_feed(spark, tmp_path):
    lines = ["BUSINESS_DATE,STORE_KEY,NET_SALES_FINAL_USD_AMOUNT", "2023-03-01,7,10.5", "2023-03-01,7,10.5",
             '"3/2/2023","7",-1.25', "3/2/2023,7,", ",7,3", "2023-02-30,7,4", " 2023-03-03,7,4", "2023-03-03,7,4,5",
             "2023-03-03,7", "2023-03-03,7.5,4", "2023-03-03,7,4.00001", "2023-03-03,7,1e2", "", "2023-03-04,9,2"]
    frame = spark.createDataFrame(list(enumerate([*lines, None], 1)), "line_no long, line string")
    assert sorted(tuple(r) for r in typed_sales_lines(frame).collect()) == [
        (2, dt.date(2023, 3, 1), 7, Decimal("10.5000")), (3, dt.date(2023, 3, 1), 7, Decimal("10.5000")),
        (4, dt.date(2023, 3, 2), 7, Decimal("-1.2500")), (5, dt.date(2023, 3, 2), 7, None),
        (6, None, 7, Decimal("3.0000")), (15, dt.date(2023, 3, 4), 9, Decimal("2.0000"))]

    # The feed lacks one of two equal sales, agrees on 2 March and has a day of its own.
    folder = write_tables(str(tmp_path), [
        sale(1, "2023-03-01", 7, 10.5), sale(1, "2023-03-01", 7, 10.5), sale(2, "2023-03-02", 7, -1.25),
        sale(3, "2023-03-02", 7, None), sale(4, "2023-03-04", 9, 2), sale(5, "2023-03-05", 9, None)])
    frame.write.parquet(f"{folder}/sales_csv.parquet")
    assert sorted(tuple(r) for r in sales_csv_differences(spark, folder).collect()) == [
        (7, dt.date(2023, 3, 1), 2, 1, Decimal("21.0000"), Decimal("10.5000"), Decimal("10.5000")),
        (9, dt.date(2023, 3, 5), 0, 1, Decimal("0.0000"), Decimal("0.0000"), Decimal("0.0000"))]
