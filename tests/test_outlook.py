"""Reconciled forecasts, the monthly outlook, promotion uplift, tuned settings and the load report.  All sales are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from storecast.plans.forecasts.outlook import monthly_sales_outlook, reconcile, reconciled_sales_forecast
from storecast.plans.forecasts.promotions import promotion_uplift
from storecast.plans.forecasts.stores import fit_store_models, store_forecast
from storecast.plans.forecasts.tuning import store_forecast_tuning
from storecast.plans.ingest.jobs import sales_load_report
from tests.tables import promo, sale, store, write_tables

FIRST, LAST = dt.date(2022, 6, 1), dt.date(2023, 12, 31)
DAYS = [FIRST + dt.timedelta(i) for i in range((LAST - FIRST).days + 1)]
PROMOTED = [d for d in DAYS if d.month in (3, 9) and d.day <= 14]
UPLIFT = 300


def sales(promoted_extra=UPLIFT):
    """Stores 1 and 2 sell daily, 3 closed in June 2023, 4 has one day; some sales have no store."""
    r = np.random.default_rng(5)
    rows = []
    for key in (1, 2, 3, None):
        for i, day in enumerate(DAYS):
            y = 500 * (key or 0.2) + 40 * day.weekday() + 10 * r.normal() + promoted_extra * (key == 1 and day in PROMOTED)
            if key != 3 or day < dt.date(2023, 6, 1):
                rows.append(sale((key or 9) * 10_000 + i, str(day), key, round(y, 2)))
    return [*rows, rows[0], sale(1, "12/30/2023", 4, 70), sale(2, "13/45/2023", 1, 5), sale(3, None, 1, 5)]


def promotions():
    return [promo(2, "3/1/2023", "3/14/2023", "DD"), promo(3, "3/1/2023", "3/14/2023", "UE"),
            promo(4, "9/1/2022", "9/14/2022", "DD"), promo(5, "9/1/2023", "9/14/2023", None),
            promo(6, "9/14/2023", "9/1/2023", "DD"), promo(7, "12/30/2023", "12/30/2023", "DD")]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    stores = [store(1, "One", 1, "TX"), store(1, "One", 2, " ca "), store(2, "Two", 3, "CA"), store(3, "Three", 4, " ")]
    return write_tables(str(tmp_path_factory.mktemp("outlook")), sales(), stores, promotions())


@pytest.fixture(scope="module")
def reconciled(spark, planted):
    return reconciled_sales_forecast(spark, planted).collect()


def test_store_forecasts_add_up(spark, planted, reconciled):
    by_day = defaultdict(dict)
    for r in reconciled:
        by_day[r.ds][r.level, r.store_key] = r
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    assert sorted(by_day) == [LAST + dt.timedelta(i) for i in range(1, 91)]
    for rows in by_day.values():
        assert set(rows) == {("overall", None), ("store", None), ("store", 1), ("store", 2), ("store", 4)}
        assert rows["store", 4].base_yhat is None
        total = rows.pop(("overall", None)).yhat
        assert total == pytest.approx(sum(r.yhat for r in rows.values()))
    alone = {(r.store_key, r.ds): r.yhat for r in store_forecast(spark, planted).where("is_future and store_key in (1, 2)").collect()}
    assert all(r.base_yhat == pytest.approx(alone[r.store_key, r.ds]) for r in reconciled if r.store_key in (1, 2))


def test_gap_is_shared_by_variance_and_agreeing_forecasts_stay(spark):
    day = dt.date(2024, 1, 1)
    rows = [("all", day, 130.0, 2.0), ("1", day, 60.0, 1.0), ("2", day, 40.0, 5.0),
            ("all", LAST, 100.0, 2.0), ("1", LAST, 60.0, 1.0), ("2", LAST, 40.0, 5.0)]
    found = {(r.series, r.ds): r for r in reconcile(spark.createDataFrame(rows, "series string, ds date, start double, half double")).collect()}
    assert [found[s, day].yhat for s in ("all", "1", "2")] == pytest.approx([126, 61, 65])
    assert [found[s, LAST].yhat for s in ("all", "1", "2")] == [100, 60, 40]
    # The same by the general least-squares formula: errors that keep the sum are projected out.
    gaps = np.array([1.0, -1.0, -1.0])
    cov = np.diag([4.0, 1.0, 25.0])
    left = cov - np.outer(cov @ gaps, gaps @ cov) / (gaps @ cov @ gaps)
    assert [found[s, day].yhat_upper - found[s, day].yhat for s in ("all", "1", "2")] == pytest.approx(np.sqrt(np.diag(left)))


def test_feeds_of_one_date_or_none_have_no_forecast(spark, tmp_path):
    one = write_tables(str(tmp_path / "one"), [sale(1, "2023-01-01", 1, 5), sale(2, "2023-01-01", 2, 5)])
    assert reconciled_sales_forecast(spark, one).count() == 0
    assert {(r.level, r.store_key, r.actual_sales, r.forecast_days) for r in monthly_sales_outlook(spark, one).collect()} == {
        ("overall", None, 10, 0), ("state", None, 10, 0), ("store", 1, 5, 0), ("store", 2, 5, 0)}
    none = write_tables(str(tmp_path / "none"))
    for query in (reconciled_sales_forecast, monthly_sales_outlook, promotion_uplift, store_forecast_tuning, sales_load_report):
        assert query(spark, none).count() == 0, query.__name__


def test_months_agree_on_every_level(spark, planted, reconciled):
    rows = {(r.level, r.state, r.store_key, r.month): r for r in monthly_sales_outlook(spark, planted).collect()}
    january = dt.date(2024, 1, 1)
    assert {k[:3] for k in rows if k[3] == january} == {
        ("overall", None, None), ("state", "CA", None), ("state", None, None), ("store", "CA", 1), ("store", "CA", 2),
        ("store", None, 4), ("store", None, None)}
    assert {r.month: r.forecast_days for r in rows.values() if r.forecast_days} == {
        january: 31, dt.date(2024, 2, 1): 29, dt.date(2024, 3, 1): 30}
    tickets = {s["line_id"]: s for s in sales()}.values()
    for month in {k[3] for k in rows}:
        for level in ("state", "store"):
            same = [r for k, r in rows.items() if k[0] == level and k[3] == month]
            overall = rows["overall", None, None, month]
            assert sum(r.actual_sales for r in same) == overall.actual_sales
            assert sum(r.forecast_sales for r in same) == pytest.approx(overall.forecast_sales)
    may = [t["net_sales_usd"] for t in tickets if (t["business_date"] or "").startswith("2023-05") and t["store_key"] == 3]
    assert rows["store", None, 3, dt.date(2023, 5, 1)].actual_sales == sum(may)
    assert rows["overall", None, None, january].forecast_sales == pytest.approx(
        sum(r.yhat for r in reconciled if r.level == "overall" and r.ds.month == 1))


def test_uplift_is_recovered_and_amounts_inside_promotions_dont_matter(spark, planted, tmp_path):
    rows = {(r.promo_id, r.store_key): r for r in promotion_uplift(spark, planted).collect()}
    assert set(rows) == {*((p, s) for p in (2, 3, 4) for s in (1, 2, 3)), (5, 1), (5, 2), (7, 1), (7, 2), (7, 4)}
    assert tuple(rows[2, 1])[3:] == tuple(rows[3, 1])[3:] and rows[3, 1].platform == "UE" and rows[5, 1].platform is None
    for promo_id in (2, 4, 5):
        found = rows[promo_id, 1]
        assert found.n_days == 14 and found.uplift == pytest.approx(14 * UPLIFT, rel=0.1)
        assert found.uplift_pct == pytest.approx(100 * (found.actual_sales / found.expected_sales - 1))
    assert abs(rows[2, 2].uplift) < 14 * UPLIFT / 10
    assert tuple(rows[7, 4])[3:] == (1, 70, None, None, None)
    other = write_tables(str(tmp_path), sales(promoted_extra=5000), promos=promotions())
    assert {(r.promo_id, r.store_key): r.expected_sales for r in promotion_uplift(spark, other).collect()} == pytest.approx(
        {key: r.expected_sales for key, r in rows.items()})


def test_tuned_settings_are_chosen_written_and_used(spark, planted, tmp_path):
    by_store = defaultdict(list)
    for r in store_forecast_tuning(spark, planted, str(tmp_path / "settings")).collect():
        by_store[r.store_key].append(r)
    assert set(by_store) == {1, 2} and all(len(rows) == 9 for rows in by_store.values())
    chosen = {}
    for key, rows in by_store.items():
        assert {r.n_days for r in rows} == {180}
        best, = [r for r in rows if r.chosen]
        assert best.rmse == min(r.rmse for r in rows)
        chosen[key] = best.trend_scale, best.seasonality_scale
    assert len({r.rmse for r in by_store[1]}) > 1
    models = fit_store_models(spark, planted, settings_root=str(tmp_path / "settings")).collect()
    assert {r.store_key: (r.changepoint_prior_scale, r.seasonality_prior_scale) for r in models} == {
        **chosen, 3: (0.05, 10), 4: (0.05, 10)}


def test_loads_report_unusable_tickets_and_restated_days(spark, tmp_path):
    first, second = dt.datetime(2023, 3, 5, 23, 59), dt.datetime(2023, 3, 6)
    rows = [sale(1, "2023-03-01", 1, 5, first), sale(1, "2023-03-01", 1, 5, first), sale(2, "2/30/2023", None, None, first),
            sale(3, "3/1/2023", 1, 7, second), sale(4, "2023-03-01", 1, None, second), sale(5, "2023-03-01", 8, 2, second),
            sale(6, None, 1, 4, second), sale(7, "2023-03-01", None, 4, second)]
    folder = write_tables(str(tmp_path), rows, [store(1, "One", 1), store(1, "One", 2)])
    assert sorted(tuple(r) for r in sales_load_report(spark, folder).collect()) == [
        (first.date(), 3, 2, 0, 1, 1, 0, 1, 0, 0, 0), (second.date(), 5, 5, 1, 0, 1, 1, 1, 1, 1, 7)]
