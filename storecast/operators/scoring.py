"""Scoring stored models natively: point forecasts, components and prediction bands.

A model row joins the dates to score on the series key; every term is an
ordinary column expression (the dot products are unrolled over the fixed
feature layout), so scoring stays inside whole-stage code generation and
needs no Python.

The band approximates the model's simulated uncertainty in closed form:
observation noise plus the variance of future trend changes, which arrive at
``S`` changepoints per unit of scaled time with Laplace sizes of mean
magnitude ``b``:  ``var = sigma^2 + 2 S b^2 h^3 / 3`` with ``h = max(t - 1, 0)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.operators.features import ModelSpec, feature_terms
from storecast.operators.model import usable_models
from storecast.session import sized_broadcast

COMPONENTS = ("trend", "yearly", "weekly", "holidays", "extra_regressors")

# Models sent to every task at most; each has about a hundred numbers, so this is under 100 MB.
BROADCAST_MODELS = 100_000


def _dot(coefs: str, start: int, terms: list[Column]) -> Column:
    """``sum_i coefs[start + i] * terms[i]``, unrolled; missing coefficients add 0."""
    total = F.lit(0.0)
    for i, term in enumerate(terms):
        c = F.try_element_at(F.col(coefs), F.lit(start + i + 1))
        total = total + F.coalesce(c * term, F.lit(0.0))
    return total


def scaled_time() -> Column:
    return F.datediff("ds", "first_ds") / F.datediff("last_ds", "first_ds")


def trend_value(spec: ModelSpec) -> Column:
    """Piecewise-linear trend in scaled units, unrolled over the changepoints."""
    t = F.col("t")
    total = F.col("k") * t + F.col("m")
    for j in range(1, spec.n_changepoints + 1):
        d = F.try_element_at(F.col("delta"), F.lit(j))
        s = F.try_element_at(F.col("changepoints"), F.lit(j))
        total = total + F.coalesce(d * F.greatest(t - s, F.lit(0.0)), F.lit(0.0))
    return total


def score(models: DataFrame, frame: DataFrame, keys: Sequence[str],
          spec: ModelSpec = ModelSpec(), components: bool = False, effects: bool = False) -> DataFrame:
    """Add ``yhat``, ``yhat_lower`` and ``yhat_upper`` (and components) to ``frame``.

    With ``components`` the five parts ``trend, yearly, weekly, holidays,
    extra_regressors`` are added too; ``holidays`` then replaces the input's
    holiday-name array.  With ``effects`` each regressor's part of ``yhat`` is added as
    ``<name>_effect``.  ``frame`` needs ``*keys, ds, holidays`` and the regressors; rows of
    series without a usable model are dropped.  The model table has one row per
    series; it is broadcast when its size allows, otherwise both sides shuffle
    on the key.
    """
    n_cp = F.size("delta").cast("double")
    mean_abs = F.aggregate("delta", F.lit(0.0), lambda acc, d: acc + F.abs(d)) / F.greatest(n_cp, F.lit(1.0))
    usable = usable_models(models).select(
        *keys, "first_ds", "last_ds", "y_scale", "k", "m", "changepoints", "delta", "beta", "sigma",
        (F.lit(2.0 / 3.0) * n_cp * mean_abs * mean_abs).alias("drift"))
    joined = frame.join(sized_broadcast(usable, BROADCAST_MODELS), list(keys))
    terms = feature_terms(spec)
    blocks = spec.blocks()
    with_t = joined.withColumn("t", scaled_time())
    parts = {"trend": trend_value(spec)}
    for name in ("yearly", "weekly", "holidays", "extra_regressors"):
        start, length = blocks[name]
        parts[name] = _dot("beta", start, terms[start:start + length])
    scale = F.col("y_scale")
    scored = with_t
    if effects:
        start, length = blocks["extra_regressors"]
        scored = scored.withColumns({f"{r.name}_effect": _dot("beta", start + i, [terms[start + i]]) * scale
                                     for i, r in enumerate(spec.regressors)})
    for name in COMPONENTS:
        scored = scored.withColumn(f"_{name}", parts[name] * scale)
    yhat = sum((F.col(f"_{n}") for n in COMPONENTS[1:]), F.col("_trend"))
    z = NormalDist().inv_cdf(0.5 + spec.interval_width / 2.0)
    h = F.greatest(F.col("t") - F.lit(1.0), F.lit(0.0))
    var = F.col("sigma") ** 2 + F.col("drift") * h * h * h
    half = F.lit(z) * scale * F.sqrt(var)
    scored = (scored.withColumn("yhat", yhat)
              .withColumn("yhat_lower", F.col("yhat") - half)
              .withColumn("yhat_upper", F.col("yhat") + half))
    drop = ["t", "first_ds", "last_ds", "y_scale", "k", "m", "changepoints", "delta", "beta",
            "sigma", "drift"]
    if components:
        # The holiday component takes the name of the input's holiday-name array.
        scored = scored.drop(*[n for n in COMPONENTS if n in frame.columns])
        for name in COMPONENTS:
            scored = scored.withColumnRenamed(f"_{name}", name)
    else:
        drop += [f"_{n}" for n in COMPONENTS]
    return scored.drop(*drop)


def holiday_effects(models: DataFrame, seen: DataFrame, keys: Sequence[str],
                    spec: ModelSpec = ModelSpec()) -> DataFrame:
    """``(*keys, holiday, effect)``: how a day changes, in sales units, by being that holiday.

    The effect is the name's own coefficient and that of the ``is_holiday`` flag,
    which every holiday shares.  ``seen`` holds the ``holidays`` of the fitted
    days; a holiday that a series never had has a null effect.  Only usable
    models are listed.
    """
    start, length = spec.blocks()["holidays"]
    names = F.array(*[F.lit(n) for n in spec.holiday_names])
    usable = usable_models(models)
    flag = F.element_at("beta", spec.feature_names.index("is_holiday") + 1).alias("_flag")
    had = seen.select(*keys, F.explode("holidays").alias("holiday")).distinct().withColumn("_had", F.lit(True))
    coefs = usable.select(*keys, "y_scale", flag,
                          F.posexplode(F.slice("beta", start + 1, length)).alias("_i", "_coef"))
    named = coefs.withColumn("holiday", F.element_at(names, F.col("_i") + 1))
    return named.join(had, [*keys, "holiday"], "left").select(
        *keys, "holiday", F.when(F.col("_had"), (F.col("_coef") + F.col("_flag")) * F.col("y_scale")).alias("effect"))
