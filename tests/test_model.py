"""The forecast model on a planted signal, and the solver's optimality conditions.

The series below are synthetic, generated for the test with a fixed seed.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storecast.operators import calendar
from storecast.operators.features import ModelSpec, trend_features
from storecast.operators.model import fit_models, lasso_path_solve
from storecast.operators.scoring import COMPONENTS
from storecast.plans.forecasts import pipeline as PL

SPEC = ModelSpec()
START = dt.date(2021, 1, 1)


def planted(n=1095, seed=3):
    rng = np.random.default_rng(seed)
    i = np.arange(n)
    ds = [START + dt.timedelta(days=int(k)) for k in i]
    y = (1000 + 0.3 * i + 0.5 * np.maximum(i - 500, 0) + 80 * np.sin(2 * np.pi * i / 7)
         + 150 * np.cos(2 * np.pi * i / 365.25) + rng.normal(0, 20, n))
    return ds, y


@pytest.fixture(scope="module")
def fitted(spark):
    ds, y = planted()
    frames = [pd.DataFrame({"store_key": 1, "ds": ds, "y": y}),
              pd.DataFrame({"store_key": 2, "ds": ds, "y": y * 3.0}),
              pd.DataFrame({"store_key": 3, "ds": ds[::3], "y": y[::3]}),
              pd.DataFrame({"store_key": 4, "ds": ds[:1], "y": y[:1]})]
    days = spark.createDataFrame(pd.concat(frames), "store_key long, ds date, y double")
    cal = calendar.holidays_covering(days, "ds", extra_years=1)
    series = PL.with_holidays(days, cal)
    models = fit_models(series, ["store_key"], SPEC).cache()
    fc = PL.forecast(series, models, cal, ["store_key"], SPEC, components=True).cache()
    return series, models, fc


def test_short_series_reported_not_fatal(fitted):
    _series, models, fc = fitted
    status = {r.store_key: r.status for r in models.collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "too_short"}
    assert fc.where("store_key = 4").count() == 0


def test_weekly_amplitude_recovered(fitted):
    _s, _m, fc = fitted
    w = [r.weekly for r in fc.where("store_key = 1 AND NOT is_future").select("weekly").collect()]
    amp = (max(w) - min(w)) / 2
    assert abs(amp - 80) / 80 < 0.05


def test_components_add_up_and_bands_hold(fitted):
    _s, _m, fc = fitted
    for r in fc.collect():
        assert math.isclose(sum(getattr(r, c) for c in COMPONENTS), r.yhat, rel_tol=1e-9, abs_tol=1e-6)
        assert r.yhat_lower <= r.yhat <= r.yhat_upper


def test_in_sample_band_covers_about_eighty_percent(fitted):
    _s, _m, fc = fitted
    past = fc.where("store_key = 1 AND NOT is_future")
    inside = past.where("y BETWEEN yhat_lower AND yhat_upper").count()
    assert 0.75 <= inside / past.count() <= 0.85


def test_ninety_future_days_with_widening_band(fitted):
    _s, _m, fc = fitted
    fut = fc.where("store_key = 1 AND is_future").orderBy("ds").collect()
    assert len(fut) == 90
    widths = [r.yhat_upper - r.yhat_lower for r in fut]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
    assert fut[0].ds == dt.date(2024, 1, 1)  # the day after the last of 1,095 observed days


def test_scaled_series_scales_forecast(fitted):
    _s, _m, fc = fitted
    a = {r.ds: r.yhat for r in fc.where("store_key = 1").collect()}
    b = {r.ds: r.yhat for r in fc.where("store_key = 2").collect()}
    assert all(math.isclose(b[d], 3 * a[d], rel_tol=1e-6) for d in a)


def test_store_alone_equals_store_in_batch(spark, fitted):
    series, models, _fc = fitted
    alone = fit_models(series.where("store_key = 3"), ["store_key"], SPEC).collect()[0]
    batch = models.where("store_key = 3").collect()[0]
    assert np.allclose(alone.beta, batch.beta) and math.isclose(alone.k, batch.k)


def test_yearly_off_for_short_span(spark):
    ds, y = planted(n=400)
    days = spark.createDataFrame(pd.DataFrame({"store_key": 1, "ds": ds, "y": y}),
                                 "store_key long, ds date, y double")
    cal = calendar.holidays_covering(days, "ds", extra_years=1)
    m = fit_models(PL.with_holidays(days, cal), ["store_key"], SPEC).collect()[0]
    assert m.yearly is False and m.weekly is True
    assert all(b == 0.0 for b in m.beta[:SPEC.n_yearly])


def test_changepoints_match_trend_features(spark, fitted):
    series, models, _fc = fitted
    days = series.select("store_key", "ds")
    tf = trend_features(days, days, ["store_key"], SPEC).select("store_key", "changepoints").distinct()
    native = {r.store_key: r.changepoints for r in tf.collect()}
    for m in models.where("status = 'ok'").collect():
        assert np.allclose(native[m.store_key], m.changepoints)


def test_lasso_solution_meets_optimality_conditions():
    rng = np.random.default_rng(0)
    for _ in range(20):
        p = int(rng.integers(2, 30))
        a = rng.normal(size=(60, p))
        a[:, 1:] += 0.9 * a[:, :1]
        q = a.T @ a
        b = rng.normal(size=p) * 10
        lam = float(rng.uniform(0.1, 5))
        x, done = lasso_path_solve(q, b, lam)
        assert done
        grad = q @ x - b
        nz = np.abs(x) > 1e-10
        assert np.allclose(grad[nz], -lam * np.sign(x[nz]), atol=1e-6)
        assert np.all(np.abs(grad[~nz]) <= lam + 1e-6)


def test_stored_models_rescore_to_the_same_forecast(spark, fitted, tmp_path):
    from storecast.operators.tables import read_snapshot, write_snapshot
    series, models, fc = fitted
    root = str(tmp_path / "models")
    write_snapshot(spark, models, root)
    cal = calendar.holidays_covering(series, "ds", extra_years=1)
    again = PL.forecast(series, read_snapshot(spark, root), cal, ["store_key"], SPEC)
    a = {(r.store_key, r.ds): (r.yhat, r.yhat_lower, r.yhat_upper) for r in again.collect()}
    b = {(r.store_key, r.ds): (r.yhat, r.yhat_lower, r.yhat_upper) for r in fc.collect()}
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k], rtol=1e-12, atol=1e-9) for k in a)


def test_native_scoring_matches_a_numpy_evaluation(fitted):
    _series, models, fc = fitted
    m = models.where("store_key = 3").first()
    rows = fc.where("store_key = 3").select("ds", "yhat", "holidays", "extra_regressors").collect()
    first, last = m.first_ds.toordinal(), m.last_ds.toordinal()
    epoch = dt.date(1970, 1, 1).toordinal()
    beta = np.array(m.beta)
    checked = 0
    for r in rows:
        if r.holidays != 0.0 or r.extra_regressors != 0.0:
            continue  # holiday dates add indicator terms; the plain dates suffice here
        t = (r.ds.toordinal() - first) / (last - first)
        trend = m.k * t + m.m + sum(d * max(t - s, 0.0) for d, s in zip(m.delta, m.changepoints))
        d = r.ds.toordinal() - epoch
        x = []
        for period, order in ((SPEC.yearly_period, SPEC.yearly_order),
                              (SPEC.weekly_period, SPEC.weekly_order)):
            for i in range(1, order + 1):
                x += [math.sin(2 * math.pi * i * d / period), math.cos(2 * math.pi * i * d / period)]
        seasonal = float(np.dot(beta[:len(x)], x))
        assert math.isclose(r.yhat, m.y_scale * (trend + seasonal), rel_tol=1e-9, abs_tol=1e-6)
        checked += 1
    assert checked > 300


def test_a_holiday_effect_is_its_whole_part_in_the_forecast(spark, fitted):
    from storecast.operators.scoring import holiday_effects
    series, models, fc = fitted
    effects = {(r.store_key, r.holiday): r.effect
               for r in holiday_effects(models, _named(series), ["store_key"], SPEC).collect()}
    assert len(effects) == 3 * len(SPEC.holiday_names)
    cal = calendar.holidays_covering(series, "ds", extra_years=1)
    named = calendar.add_holiday_names(fc.select("store_key", "ds", (F.col("holidays") + F.col("extra_regressors")).alias("h")),
                                       cal)
    hits = 0
    for r in named.where(F.size("holidays") == 1).collect():
        effect = effects[(r.store_key, r.holidays[0])]
        if effect is None:
            continue
        assert math.isclose(r.h, effect, rel_tol=1e-9, abs_tol=1e-6)
        hits += 1
    assert hits > 20


def _named(series):
    cal = calendar.holidays_covering(series, "ds", extra_years=1)
    return calendar.add_holiday_names(series.select("store_key", "ds"), cal)


def test_planted_holiday_drop_is_recovered_and_unseen_holidays_are_null(spark):
    from storecast.operators.model import fit_models
    from storecast.operators.scoring import holiday_effects
    from storecast.plans.forecasts.pipeline import with_holidays
    days = spark.sql("select 1L store_key, explode(sequence(date'2021-01-10', date'2023-11-30')) ds")
    cal = calendar.holidays_covering(days, "ds", extra_years=1)
    series = with_holidays(days, cal).withColumn("y", 1000 - 200.0 * F.col("is_holiday"))
    models = fit_models(series, ["store_key"], SPEC)
    found = {r.holiday: r.effect for r in holiday_effects(models, series, ["store_key"], SPEC).collect()}
    seen = {r.h for r in series.select(F.explode("holidays").alias("h")).distinct().collect()}
    assert seen and all((found[n] is not None) == (n in seen) for n in found)
    assert all(abs(found[n] + 200) < 20 for n in seen), found


def test_short_series_have_a_band_and_stopped_fits_say_so(monkeypatch):
    import storecast.operators.model as model
    x = np.zeros((40, SPEC.n_features))
    two = model.fit_series(np.array([0, 1]), np.array([100.0, 200.0]), x[:2], SPEC)
    assert two["status"] == "ok" and two["sigma"] * two["y_scale"] > 50
    monkeypatch.setattr(model, "MAX_ROUNDS", 1)
    y = np.random.default_rng(1).normal(100, 10, 40)
    assert model.fit_series(np.arange(40), y, x, SPEC)["status"] == "not_converged"
