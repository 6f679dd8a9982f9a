"""Error metrics on a worked example, both zero-handling modes."""

from __future__ import annotations

import math

from storecast.operators.metrics import error_metrics

PAIRS = [(100.0, 110.0), (200.0, 150.0), (0.0, 10.0), (50.0, 50.0), (-40.0, -20.0)]


def _one(spark, zeros):
    df = spark.createDataFrame([("a", y, p) for y, p in PAIRS], "k string, y double, yhat double")
    return error_metrics(df, ["k"], zeros=zeros).collect()[0]


def test_zeros_skipped(spark):
    r = _one(spark, "skip")
    assert r.n_pairs == 5 and r.n_scored == 4
    assert math.isclose(r.mape, 21.25) and math.isclose(r.mdape, 17.5)
    assert math.isclose(r.mse, 620.0) and math.isclose(r.rmse, 24.899799195977465)


def test_zeros_kept(spark):
    r = _one(spark, "inf")
    assert r.mape == float("inf") and math.isclose(r.mdape, 25.0)
    assert math.isclose(r.mse, 620.0)


def test_empty_percentage_set_gives_null(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0)], "k string, y double, yhat double")
    r = error_metrics(df, ["k"], zeros="inf").collect()[0]
    assert r.mape is None and r.mdape is None and r.mse == 0.0
