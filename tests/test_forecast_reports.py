"""Forecast reports on stores with very short and steady histories.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from storecast.plans.forecasts import stores
from tests.tables import sale, write_tables

FIRST = dt.date(2023, 2, 1)


@pytest.fixture(scope="module")
def short_stores(tmp_path_factory):
    """Store 1 has undated sales only, 2 one day, 3 two days, 4 three and 5 twenty, each day 100."""
    n_days = {2: 1, 3: 2, 4: 3, 5: 20}
    days = [(key, str(FIRST + dt.timedelta(i))) for key, n in n_days.items() for i in range(n)]
    rows = [sale(i, day, key, 100) for i, (key, day) in enumerate([(1, None), *days, (None, str(FIRST))])]
    return write_tables(str(tmp_path_factory.mktemp("short-stores")), [*rows, rows[-2]])


def test_status_names_the_reason(spark, short_stores):
    assert sorted(tuple(r) for r in stores.store_forecast_status(spark, short_stores).collect()) == [
        (1, 0, "too_short"), (2, 1, "too_short"), (3, 2, "too_short_for_holdout"), (4, 3, "ok"), (5, 20, "ok")]


def test_holdout_has_the_last_fifth_of_each_store(spark, short_stores):
    rows = sorted(stores.store_forecast_holdout(spark, short_stores).collect())
    assert [(r.store_key, r.ds) for r in rows] == [
        (4, FIRST + dt.timedelta(2)), *((5, FIRST + dt.timedelta(i)) for i in range(16, 20))]
    assert all(r.y == 100 and r.ape == pytest.approx(abs(r.y - r.yhat)) for r in rows)
    assert all(r.yhat == pytest.approx(100, rel=0.02) for r in rows if r.store_key == 5)


def test_coverage_counts_every_observed_day(spark, short_stores):
    rows = {r.store_key: r for r in stores.store_band_coverage(spark, short_stores).collect()}
    assert {key: r.n_days for key, r in rows.items()} == {3: 2, 4: 3, 5: 20}
    assert all(r.coverage == r.n_inside / r.n_days for r in rows.values())
