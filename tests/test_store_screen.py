"""One store's screen, the overall forecast of a very short feed, and restarts, on made-up tickets."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storecast.functions.text import format_percent, format_usd
from storecast.operators.tables import merge_new_ids
from storecast.plans.forecasts import overall
from storecast.plans.forecasts.dashboard import store_dashboard
from storecast.plans.forecasts.stores import store_forecast
from storecast.plans.sales.reports import store_period_comparison
from storecast.streaming.jobs import BATCH_COL, compact_changes, read_current
from tests.tables import sale, store, write_tables


@pytest.fixture(scope="module")
def two_stores(tmp_path_factory):
    first = dt.date(2023, 1, 1)
    rows = [sale(10 * i + s, str(first + dt.timedelta(days=i)), s, 100 * s + i % 7) for i in range(40) for s in (1, 2)]
    return write_tables(str(tmp_path_factory.mktemp("two")), rows, [store(2, "Harbor", 1)])


def test_dashboard_shows_one_store(spark, two_stores):
    rows = store_dashboard(spark, two_stores, 2).collect()
    size = {}
    for r in rows:
        size[r.panel, r.trace] = size.get((r.panel, r.trace), 0) + 1
        assert r.title.endswith("for Harbor")
    assert size == {("trend", "Daily Sales"): 40, ("forecast", "Actual"): 40, ("forecast", "Forecast"): 130,
                    ("forecast", "Lower Bound"): 130, ("forecast", "Upper Bound"): 130,
                    ("metrics", "MAPE"): 1, ("metrics", "MdAPE"): 1, ("metrics", "Total Sales"): 1}
    text = {r.trace: r.text for r in rows if r.panel == "metrics"}
    assert text["Total Sales"] == f"Total Sales: ${sum(200 + i % 7 for i in range(40))}.00"
    assert store_dashboard(spark, two_stores, 99).count() == 0


def test_one_store_equals_its_rows_among_all(spark, two_stores):
    def rows(df):
        return sorted((r.ds, round(r.yhat, 6), round(r.yhat_upper, 6)) for r in df.where("store_key = 2").collect())
    assert rows(store_forecast(spark, two_stores, store_key=2)) == rows(store_forecast(spark, two_stores))


def test_overall_forecast_of_no_day_and_of_one(spark, tmp_path):
    one = write_tables(str(tmp_path / "one"), [sale(1, "2023-03-01", 1, 5)])
    first = dt.date(2023, 3, 1)
    rows = sorted((r.ds, r.y, r.yhat, r.is_future) for r in overall.overall_forecast(spark, one).collect())
    assert rows == [(first, 5.0, None, False), *((first + dt.timedelta(i), None, None, True) for i in range(1, 91))]
    assert [tuple(r) for r in overall.overall_holdout_metrics(spark, one).collect()] == [(1, 0, None, None)]
    none = write_tables(str(tmp_path / "none"), [sale(1, None, 1, 5)])
    assert overall.overall_forecast_metrics(spark, none).count() == 1


def test_period_comparison(spark, tmp_path):
    data = write_tables(str(tmp_path / "p"), [
        sale(1, "2023-10-01", 1, 30), sale(1, "2023-10-01", 1, 30), sale(2, "12/31/2022", 1, 20), sale(3, "2022-09-30", 1, 9),
        sale(4, "2023-11-01", 2, None)])
    rows = {r.store_key: (r.n_days, float(r.total_sales), r.prior_days, float(r.prior_sales), r.change_pct)
            for r in store_period_comparison(spark, data).collect()}
    assert rows == {1: (1, 30.0, 1, 20.0, 50.0), 2: (1, 0.0, 0, 0.0, None)}
    assert store_period_comparison(spark, data, "2023-12-01", "2023-11-01").count() == 0


def test_text_is_rounded_once(spark):
    row = spark.sql("select 1234.5649999996D v, -0.125D w").select(format_usd("v"), format_percent("w")).first()
    assert tuple(row) == ("$1234.56", "-0.13%")


def test_compaction_of_a_half_written_batch_loses_nothing(spark, tmp_path):
    log, snapshots = str(tmp_path / "log"), str(tmp_path / "snapshots")

    def write(key, value):
        spark.createDataFrame([(key, value, 5)], f"k long, v long, {BATCH_COL} long").write.mode("append").partitionBy(
            BATCH_COL).parquet(log)
    write(1, 10)
    compact_changes(spark, log, ["k"], snapshots)
    write(2, 20)
    assert {tuple(r) for r in read_current(spark, log, ["k"], snapshots).collect()} == {(1, 10), (2, 20)}


def test_merge_starts_over_after_a_killed_first_write(spark, tmp_path):
    path = str(tmp_path / "table")
    os.makedirs(f"{path}/_temporary/0")
    merge_new_ids(spark, spark.range(3), path, "id")
    merge_new_ids(spark, spark.range(5), path, "id")
    assert spark.read.parquet(path).agg(F.count("*"), F.sum("id")).first()[:] == (5, 10)
