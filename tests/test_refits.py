"""Promotion regressors, stored model tables, backtests and learned bands, on planted series.  All sales are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from storecast.operators.model import fit_cutoffs, fit_series, past_cutoffs
from storecast.operators.features import ModelSpec
from storecast.operators.tables import snapshot_versions
from storecast.plans.forecasts import backtests
from storecast.plans.forecasts.promotions import store_forecast_with_promotions
from storecast.plans.forecasts.stores import model_changes, store_forecast, store_forecast_model_table
from tests.tables import promo, sale, write_tables

FIRST, LAST = dt.date(2021, 1, 1), dt.date(2023, 12, 31)
DAYS = [FIRST + dt.timedelta(i) for i in range((LAST - FIRST).days + 1)]
# DD promotions run for 10 days each month of the first two and a half years and in January 2024.
PROMOTED = {d for d in DAYS if d.day <= 10 and d < dt.date(2023, 7, 1)}
NOISE, UPLIFT = 50, 400


def planted_sales(changed_tail=False):
    """Stores 1 to 4 with three years, 5 with 200 days, 6 with one day and 7 without dates; store 1 gains from promotions."""
    r = np.random.default_rng(3)
    rows = []
    for store in (1, 2, 3, 4, 5):
        for i, day in enumerate(DAYS[-200:] if store == 5 else DAYS):
            y = 1000 * store + 80 * day.weekday() + NOISE * r.normal() + UPLIFT * (store == 1 and day in PROMOTED)
            if changed_tail and store == 2 and day > LAST - dt.timedelta(90):
                y = 5
            rows.append(sale(store * 10_000 + i, str(day), store, round(y, 2)))
    return [*rows, sale(1, "2023-01-01", 6, 5), sale(2, "N/A", 7, 5), sale(3, "2023-01-01", None, 5)]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    months = sorted({(d.year, d.month) for d in PROMOTED} | {(2024, 1)})
    promos = [promo(i + 2, f"{m}/1/{y}", f"{m}/10/{y}", "DD") for i, (y, m) in enumerate(months)]
    return write_tables(str(tmp_path_factory.mktemp("planted")), planted_sales(), promos=[
        *promos, promo(90, "2/1/2021", "1/1/2021", "UE"), promo(91, "1/1/2021", "12/31/2024", "Catering")])


def test_promotion_effect_is_recovered(spark, planted):
    rows = store_forecast_with_promotions(spark, planted).checkpoint()
    assert {r.store_key: r["count"] for r in rows.groupBy("store_key").count().collect()} == {
        **dict.fromkeys((1, 2, 3, 4), len(DAYS) + 90), 5: 290}
    flags = rows.agg(F.max("ue_active"), F.max("inhouse_active"), F.max(F.abs("ue_effect")), F.sum("dd_active"),
                     F.max(F.when(F.col("dd_active") == 0, F.abs("dd_effect")))).first()
    assert tuple(flags) == (0, 0, 0.0, 4 * (len(PROMOTED) + 10) + 10 + len(PROMOTED.intersection(DAYS[-200:])), 0.0)
    effect = {r.store_key: (r.low, r.high) for r in rows.where("dd_active = 1").groupBy("store_key").agg(
        F.min("dd_effect").alias("low"), F.max("dd_effect").alias("high")).collect()}
    assert all(high - low < 1e-6 for low, high in effect.values())
    assert abs(effect[1][0] - UPLIFT) < UPLIFT / 10 and all(abs(effect[s][0]) < UPLIFT / 10 for s in (2, 3, 4))


def test_model_table_gives_the_forecast_and_keeps_refits(spark, planted, tmp_path):
    root = str(tmp_path / "models")
    table = store_forecast_model_table(spark, planted, root)
    models = {r.store_key: r for r in table.collect()}
    assert {k: (m.status, m.n_obs, m.first_ds) for k, m in models.items() if k > 4} == {
        5: ("ok", 200, DAYS[-200]), 6: ("too_short", 1, dt.date(2023, 1, 1)), 7: ("too_short", 0, None)}
    assert models[6].beta is models[6].feature_names is models[7].y_scale is None
    m = models[2]
    assert len(m.feature_names) == len(m.beta) == len(set(m.feature_names)) == 26 + 16 + 1 and len(m.delta) == len(m.changepoints)
    from storecast.operators import calendar
    holidays = {}
    dates = spark.createDataFrame([(FIRST,), (LAST,)], "ds date")
    for r in calendar.holidays_covering(dates, "ds", 1).collect():
        holidays.setdefault(r.ds, set()).add(r.holiday)
    for r in store_forecast(spark, planted, store_key=2).where("day(ds) = 4").collect():
        t = (r.ds - m.first_ds).days / (m.last_ds - m.first_ds).days
        d = (r.ds - dt.date(1970, 1, 1)).days
        waves = [wave(2 * np.pi * i * d / p) for p, n in ((365.25, 10), (7, 3)) for i in range(1, n + 1) for wave in (np.sin, np.cos)]
        on = holidays.get(r.ds, set())
        x = np.array([*waves, *(name in on for name in m.feature_names[26:-1]), bool(on)], float)
        yhat = m.y_scale * (m.k * t + m.m + np.dot(m.delta, np.maximum(t - np.array(m.changepoints), 0)) + np.dot(m.beta, x))
        assert yhat == pytest.approx(r.yhat)
    again = store_forecast_model_table(spark, planted, root)
    assert len(snapshot_versions(spark, root)) == 2
    assert model_changes(table, again).where("abs(before - after) > 1e-9 or before is null or after is null").count() == 0
    moved = table.withColumn("k", F.when(F.col("store_key") == 3, F.col("k") + 1).otherwise(F.col("k")))
    assert [(r.store_key, r.name) for r in model_changes(table, moved).collect()] == [(3, "k")]


def test_each_cutoff_equals_a_fit_on_its_days_alone():
    r = np.random.default_rng(5)
    days = np.flatnonzero(r.random(900) < 0.8) + 18_000
    y, x = 100 + 10 * r.normal(size=len(days)), r.normal(size=(len(days), ModelSpec().n_features))
    cutoffs = past_cutoffs(days)
    assert cutoffs == [c for c in range(days[-1] - 900, days[-1], 90) if c >= days[0] + 365] and len(cutoffs) == 5
    shuffled = r.permutation(len(days))
    for m in fit_cutoffs(days[shuffled], y[shuffled], x[shuffled]):
        own = days <= m["cutoff"]
        alone = fit_series(days[own], y[own], x[own])
        assert m["n_obs"] == own.sum() and np.allclose(m["beta"], alone["beta"], atol=1e-6) and m["sigma"] == pytest.approx(alone["sigma"])
    assert past_cutoffs(np.array([0, 454])) == [] and past_cutoffs(np.array([0, 1, 455])) == [365]


def test_backtest_counts_every_day_after_the_first_cutoff(spark, planted):
    rows = {(r.store_key, r.horizon_from): r for r in backtests.store_forecast_backtest(spark, planted).collect()}
    cutoffs = (len(DAYS) - 1 - 365) // 90
    assert sorted(rows) == [(s, h) for s in (1, 2, 3, 4) for h in (1, 31, 61)]
    assert all(r.n_days == r.n_scored == 30 * cutoffs and 0 < r.mdape <= 100 * r.rmse / r.store_key for r in rows.values())
    assert all(r.rmse < 2 * NOISE and r.coverage > 0.6 for r in rows.values() if r.store_key == 2)


def test_learned_bands_hold_four_fifths_and_ignore_later_sales(spark, planted, tmp_path):
    rows = backtests.calibrated_store_forecast(spark, planted).collect()
    assert len(rows) == 4 * 180 and all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    assert {(r.days_ahead, r.is_future) for r in rows} == {(i, f) for i in range(1, 91) for f in (True, False)}
    tested = [r for r in rows if r.y is not None]
    # Store 1's promotions end shortly before, so its past errors say little about these days.
    assert 0.75 <= np.mean([r.yhat_lower <= r.y <= r.yhat_upper for r in tested if r.store_key > 1]) <= 0.85
    other = write_tables(str(tmp_path / "tail"), planted_sales(changed_tail=True))
    again = {r.ds: r for r in backtests.calibrated_store_forecast(spark, other).where("store_key = 2 and not is_future").collect()}
    for r in (r for r in tested if r.store_key == 2):
        assert again[r.ds].y == 5 and again[r.ds].yhat == pytest.approx(r.yhat) and again[r.ds].yhat_upper == pytest.approx(r.yhat_upper)
