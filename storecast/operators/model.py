"""Fitting the additive forecast model, one series per group, on executors.

The fit is the maximum a posteriori estimate of the published additive model
(Taylor and Letham, *Forecasting at Scale*, 2018):

    y/y_scale ~ Normal(k t + m + A delta + X beta, sigma)
    k, m ~ Normal(0, 5);  delta ~ Laplace(0, 0.05);  beta ~ Normal(0, 10);
    sigma ~ HalfNormal(0, 0.5)

Minimizing the negative log posterior alternates two exact steps: for fixed
``sigma`` the coefficients solve an L1-penalized least-squares problem on the
Gram matrix (the unpenalized-by-L1 coefficients are eliminated exactly and
the changepoint lasso is solved along its path; about 70 unknowns), and for fixed
coefficients ``sigma^2 = (sqrt(n^2 + 16 RSS) - n) / 8``.  Each group holds
one series' days, which the calendar bounds, so a group never grows with
ticket volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.operators.features import ModelSpec, with_feature_vector
from storecast.session import shuffle_partitions

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("yearly", T.BooleanType()),
    T.StructField("weekly", T.BooleanType()),
]

_SIGMA_FLOOR = 1e-6


def model_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    """The model table: the series key, then plain coefficient columns."""
    return T.StructType(list(key_fields) + MODEL_FIELDS)


# Rounds of the noise update after which a fit is reported as not converged.
MAX_ROUNDS = 200
# Series with fewer days have no residuals to estimate noise from.
NOISE_DAYS = 5
# A fit that stopped early still has usable coefficients; its status tells.
USABLE = ("ok", "not_converged")


def changepoint_rows(n: int, spec: ModelSpec) -> np.ndarray:
    """0-based row numbers of the changepoints of a series of ``n`` fitted days."""
    h = int(np.floor(n * spec.changepoint_range))
    s = min(spec.n_changepoints, h - 1)
    if s < 1:
        return np.zeros(0, dtype=int)
    return np.round(np.arange(1, s + 1) * (h - 1) / s).astype(int)


def lasso_path_solve(q: np.ndarray, b: np.ndarray, lam: float, max_steps: int = 500) -> tuple[np.ndarray, bool]:
    """Exactly minimize ``0.5 x'Qx - b'x + lam * |x|_1`` for positive definite ``Q``.

    Returns the solution and whether ``lam`` was reached within ``max_steps``.

    Follows the piecewise-linear solution path (homotopy) from the penalty at
    which the first coefficient enters down to ``lam``; each step solves one
    small linear system on the active set.
    """
    p = b.size
    x = np.zeros(p)
    c = b.astype(float).copy()           # correlations b - Qx
    if p == 0:
        return x, True
    level = float(np.max(np.abs(c)))
    if level <= lam:
        return x, True
    active = [int(np.argmax(np.abs(c)))]
    signs = np.zeros(p)
    signs[active[0]] = np.sign(c[active[0]])
    eps = 1e-12
    for _ in range(max_steps):
        a_idx = np.array(active)
        d_a = np.linalg.solve(q[np.ix_(a_idx, a_idx)], signs[a_idx])
        a = q[:, a_idx] @ d_a            # rate of change of c per unit of penalty decrease
        step = level - lam
        event, kind = None, None
        inactive = np.setdiff1d(np.arange(p), a_idx, assume_unique=True)
        if inactive.size:
            ci, ai = c[inactive], a[inactive]
            with np.errstate(divide="ignore", invalid="ignore"):
                g1 = np.where(1 - ai > eps, (level - ci) / (1 - ai), np.inf)
                g2 = np.where(1 + ai > eps, (level + ci) / (1 + ai), np.inf)
            g = np.minimum(np.where(g1 > eps, g1, np.inf), np.where(g2 > eps, g2, np.inf))
            j = int(np.argmin(g))
            if g[j] < step:
                step, event, kind = float(g[j]), int(inactive[j]), "join"
        with np.errstate(divide="ignore", invalid="ignore"):
            cross = np.where(np.abs(d_a) > 0, -x[a_idx] / d_a, np.inf)
        cross = np.where(cross > eps, cross, np.inf)
        if cross.size:
            j = int(np.argmin(cross))
            if cross[j] < step:
                step, event, kind = float(cross[j]), int(a_idx[j]), "leave"
        x[a_idx] += step * d_a
        c -= step * a
        level -= step
        if kind is None:
            return x, True
        if kind == "join":
            active.append(event)
            signs[event] = np.sign(c[event]) or 1.0
        else:
            active.remove(event)
            x[event] = 0.0
            signs[event] = 0.0
            if not active:
                level_new = float(np.max(np.abs(c)))
                if level_new <= lam:
                    return x, True
                j = int(np.argmax(np.abs(c)))
                active = [j]
                signs[j] = np.sign(c[j])
                level = level_new
    return x, False


def _penalized_solve(q: np.ndarray, b: np.ndarray, l1: np.ndarray) -> tuple[np.ndarray, bool]:
    """Minimize ``0.5 x'Qx - b'x + sum(l1 * |x|)`` where ``l1`` is one value on its support.

    Coefficients without an L1 term are eliminated exactly (Schur complement),
    leaving a small lasso over the penalized block, solved on its path.
    """
    pen = np.flatnonzero(l1 > 0)
    rest = np.flatnonzero(l1 <= 0)
    if pen.size == 0:
        return np.linalg.solve(q, b), True
    q_rr = q[np.ix_(rest, rest)]
    q_rp = q[np.ix_(rest, pen)]
    w = np.linalg.solve(q_rr, np.column_stack([q_rp, b[rest]]))
    q_red = q[np.ix_(pen, pen)] - q_rp.T @ w[:, :-1]
    q_red = 0.5 * (q_red + q_red.T) + np.eye(pen.size) * 1e-12 * np.trace(q_red)
    b_red = b[pen] - q_rp.T @ w[:, -1]
    x = np.zeros(b.size)
    x[pen], done = lasso_path_solve(q_red, b_red, float(l1[pen][0]))
    x[rest] = np.linalg.solve(q_rr, b[rest] - q_rp @ x[pen])
    return x, done


def fit_series(days: np.ndarray, y: np.ndarray, x: np.ndarray, spec: ModelSpec = ModelSpec(),
               gram: np.ndarray | None = None) -> dict:
    """Fit one series given epoch days, actuals and feature rows (any order).

    ``gram`` may hold ``x.T @ x`` if the caller has it already.
    """
    order = np.argsort(days, kind="stable")
    days, y, x = days[order].astype(float), y[order].astype(float), x[order]
    n = len(days)
    base = {"n_obs": n, "first_ds": int(days[0]) if n else None, "last_ds": int(days[-1]) if n else None, "y_scale": None,
            "k": None, "m": None, "changepoints": None, "delta": None, "beta": None, "sigma": None,
            "yearly": None, "weekly": None}
    if n < 2:
        return {**base, "status": "too_short"}
    first, last = days[0], days[-1]
    span = last - first
    t = (days - first) / span
    y_scale = float(np.max(np.abs(y)))
    if y_scale == 0.0:
        y_scale = 1.0
    ys = y / y_scale

    cp_t = t[changepoint_rows(n, spec)]
    a = np.maximum(t[:, None] - cp_t[None, :], 0.0)

    min_gap = float(np.min(np.diff(days)))
    yearly = spec.yearly if spec.yearly is not None else span >= 730
    weekly = spec.weekly if spec.weekly is not None else (span >= 14 and min_gap < 7)
    mask = np.ones(spec.n_features)
    blocks = spec.blocks()
    for name, on in (("yearly", yearly), ("weekly", weekly), ("holidays", spec.holidays)):
        start, length = blocks[name]
        if not on:
            mask[start:start + length] = 0.0

    trend = np.column_stack([t, np.ones(n), a])
    n_cp = cp_t.size
    p = trend.shape[1] + len(mask)
    ridge = np.zeros(p)
    ridge[0:2] = 1.0 / spec.trend_prior_scale ** 2
    seas = np.full(spec.n_features, 1.0 / spec.seasonality_prior_scale ** 2)
    h0, hl = blocks["holidays"]
    seas[h0:h0 + hl] = 1.0 / spec.holidays_prior_scale ** 2
    seas[blocks["extra_regressors"][0]:] = [1.0 / r.prior_scale ** 2 for r in spec.regressors]
    ridge[2 + n_cp:] = seas
    l1_unit = np.zeros(p)
    l1_unit[2:2 + n_cp] = 1.0 / spec.changepoint_prior_scale

    # The features' own products don't depend on the trend's scale, so they can be carried over.
    cross = trend.T @ x * mask
    g = np.block([[trend.T @ trend, cross], [cross.T, (x.T @ x if gram is None else gram) * np.outer(mask, mask)]])
    b = np.concatenate([trend.T @ ys, x.T @ ys * mask])
    yy = float(ys @ ys)
    sig_term = 1.0 / (2.0 * spec.sigma_prior_scale ** 2)

    def objective(theta, s2):
        rss = max(yy - 2 * theta @ b + theta @ g @ theta, 0.0)
        pen = 0.5 * np.sum(ridge * theta ** 2) + np.sum(l1_unit * np.abs(theta))
        return rss / (2 * s2) + 0.5 * n * np.log(s2) + sig_term * s2 + pen, rss

    theta = np.zeros(p)
    s2 = max(float(np.var(ys)), 1e-4)
    prev = np.inf
    status = "not_converged"
    for _ in range(MAX_ROUNDS):
        # For fixed sigma, scale the objective by sigma^2: 0.5 x'(G + s2 R)x - b'x + s2 l1|x|.
        q = g + s2 * np.diag(ridge)
        theta, solved = _penalized_solve(q, b, s2 * l1_unit)
        obj, rss = objective(theta, s2)
        # sigma step: minimise rss/(2 s2) + n ln(sigma) + sig_term s2 over s2.
        a4 = 4.0 * sig_term / 2.0
        s2_new = (np.sqrt(n * n + 4.0 * a4 * rss) - n) / (2.0 * a4)
        s2 = max(float(s2_new), _SIGMA_FLOOR ** 2)
        obj, _ = objective(theta, s2)
        if solved and abs(prev - obj) <= 1e-10 * max(1.0, abs(obj)):
            status = "ok"
            break
        prev = obj
    if n < NOISE_DAYS:
        # A trend passes through so few days exactly; their own spread stands for the noise.
        s2 = max(s2, float(np.var(ys, ddof=1)))

    return {**base, "status": status,
            "y_scale": y_scale, "k": float(theta[0]), "m": float(theta[1]),
            "changepoints": [float(v) for v in cp_t],
            "delta": [float(v) for v in theta[2:2 + n_cp]],
            "beta": [float(v) for v in theta[2 + n_cp:]],
            "sigma": float(np.sqrt(s2)), "yearly": bool(yearly), "weekly": bool(weekly)}


def ship_package_by_value() -> None:
    """Send this package's code with the Python function instead of importing it on workers.

    Executors then need only NumPy and pandas, whether or not the package is
    installed there.
    """
    import storecast
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(storecast)


# Days between the past cutoffs of a series, and days of history that a cutoff needs.
CUTOFF_STEP = 90
CUTOFF_SPAN = 365


def past_cutoffs(days: np.ndarray) -> list[int]:
    """The past days, ascending, at which a series of ascending ``days`` is fitted again.

    They lie ``CUTOFF_STEP`` days apart, counted back from the last day, with
    ``CUTOFF_SPAN`` days of history and two observed days at least.
    """
    found = np.arange(days[-1] - CUTOFF_STEP, days[0] + CUTOFF_SPAN - 1, -CUTOFF_STEP)[::-1]
    return [int(c) for c in found if np.searchsorted(days, c, "right") >= 2]


def fit_cutoffs(days: np.ndarray, y: np.ndarray, x: np.ndarray, spec: ModelSpec = ModelSpec()) -> list[dict]:
    """Fit one series up to each past cutoff and up to its last day; adds ``cutoff`` to each model.

    The products of the features are added up from cutoff to cutoff, so each day
    enters them once.
    """
    order = np.argsort(days, kind="stable")
    days, y, x = days[order], y[order], x[order]
    gram, start, models = np.zeros((x.shape[1], x.shape[1])), 0, []
    for cutoff in [*past_cutoffs(days), int(days[-1])]:
        end = int(np.searchsorted(days, cutoff, "right"))
        gram = gram + x[start:end].T @ x[start:end]
        models.append({**fit_series(days[:end], y[:end], x[:end], spec, gram), "cutoff": cutoff})
        start = end
    return models


def _group_fitter(keys: Sequence[str], spec: ModelSpec, at_cutoffs: bool):
    epoch = pd.Timestamp("1970-01-01")
    settings = [f.name for f in fields(ModelSpec) if f.name in keys]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        own = replace(spec, **{name: pdf[name].iloc[0] for name in settings})
        days = (pd.to_datetime(pdf["ds"]) - epoch).dt.days.to_numpy()
        x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, spec.n_features))
        fitter = fit_cutoffs if at_cutoffs else lambda *series: [fit_series(*series)]
        rows = fitter(days, pdf["y"].to_numpy(dtype=float), x, own)
        for row in rows:
            row |= {k: pdf[k].iloc[0] for k in keys}
            row |= {c: (epoch + pd.Timedelta(days=row[c])).date() for c in ("first_ds", "last_ds", "cutoff") if c in row}
        return pd.DataFrame(rows)

    return fit


def fit_models(series: DataFrame, keys: Sequence[str], spec: ModelSpec = ModelSpec(),
               partitions: int | None = None, at_cutoffs: bool = False) -> DataFrame:
    """Fit one model per series; returns the model table (one row per key).

    ``series`` needs ``*keys, ds, y, holidays`` and the model's regressors.  The
    rows are hash-partitioned on the key into a fixed number of partitions first,
    so adaptive coalescing cannot pack every small series into one task; each
    task then streams its groups through the Python fit.

    With ``at_cutoffs`` each series is also fitted up to each of its past cutoffs,
    and the table has one row per key and ``cutoff``.

    A key named like a prior scale of ``ModelSpec`` sets it for its series, so a series can be
    fitted with several settings, or each with its own.
    """
    if not keys:
        raise ValueError("fit_models needs a series key; add a constant key for one series")
    ship_package_by_value()
    n_parts = partitions or shuffle_partitions(series.sparkSession)
    # Features are built after the shuffle, which then moves only the days themselves.
    spread = series.select(*keys, "ds", "y", "holidays", *(r.name for r in spec.regressors)).repartition(n_parts, *keys)
    feats = with_feature_vector(spread, spec).select(*keys, "ds", "y", "x")
    key_fields = [series.schema[k] for k in keys] + [T.StructField("cutoff", T.DateType())] * at_cutoffs
    schema = model_schema(key_fields)
    out = feats.groupBy(*keys).applyInPandas(_group_fitter(keys, spec, at_cutoffs), schema)
    names = F.when(F.col("beta").isNotNull(), F.array(*map(F.lit, spec.feature_names)))
    return out.select(*schema.names, names.alias("feature_names"))


def usable_models(models: DataFrame) -> DataFrame:
    """Models that were fitted (enough days)."""
    return models.where(F.col("status").isin(*USABLE))
