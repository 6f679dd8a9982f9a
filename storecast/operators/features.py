"""Model features: Fourier seasonality, holiday indicators, the holiday regressor, trend terms.

The forecast model is additive:

    yhat = y_scale * (k*t + m + sum_j delta_j * max(t - s_j, 0) + x . beta)

``t`` is time scaled to [0, 1] over the fitted days, ``s_j`` the changepoints
and ``x`` a feature vector laid out by the model's settings: 20 yearly terms, 6
weekly terms, one 0/1 indicator per holiday name and one value per named
regressor.  A regressor is any numeric column that the rows bring, known for
future dates too; the default is the 0/1 ``is_holiday``.  All features are column
expressions, so they are computed where the rows are and the same definitions
serve fitting and scoring.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.operators.calendar import holiday_names


@dataclass(frozen=True)
class Regressor:
    """A further column of the series that the model gives an effect, with that effect's prior scale."""

    name: str
    prior_scale: float = 10.0


@dataclass(frozen=True)
class ModelSpec:
    """Model settings; the defaults are those of the published additive model."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    trend_prior_scale: float = 5.0
    seasonality_prior_scale: float = 10.0
    holidays_prior_scale: float = 10.0
    regressors: tuple[Regressor, ...] = (Regressor("is_holiday"),)
    sigma_prior_scale: float = 0.5
    yearly_period: float = 365.25
    yearly_order: int = 10
    weekly_period: float = 7.0
    weekly_order: int = 3
    yearly: bool | None = None  # None: chosen from the series' span
    weekly: bool | None = None  # None: chosen from span and spacing
    holidays: bool = True       # named holiday effects
    interval_width: float = 0.8

    @property
    def n_yearly(self) -> int:
        return 2 * self.yearly_order

    @property
    def n_weekly(self) -> int:
        return 2 * self.weekly_order

    @property
    def holiday_names(self) -> list[str]:
        return holiday_names()

    @property
    def feature_names(self) -> list[str]:
        """Names of the feature vector's terms, in layout order."""
        waves = [f"{kind}_{wave}_{i}" for kind, order in (("yearly", self.yearly_order), ("weekly", self.weekly_order))
                 for i in range(1, order + 1) for wave in ("sin", "cos")]
        return waves + self.holiday_names + [r.name for r in self.regressors]

    @property
    def n_features(self) -> int:
        return len(self.feature_names)

    def blocks(self) -> dict[str, tuple[int, int]]:
        """0-based ``(start, length)`` of each component in the feature vector."""
        y, w, h = self.n_yearly, self.n_weekly, len(self.holiday_names)
        return {"yearly": (0, y), "weekly": (y, w), "holidays": (y + w, h),
                "extra_regressors": (y + w + h, len(self.regressors))}


def epoch_days(ds: Column | str) -> Column:
    """Days since 1970-01-01 as a double."""
    c = F.col(ds) if isinstance(ds, str) else ds
    return F.unix_date(c).cast("double")


def fourier_terms(ds: Column | str, period: float, order: int) -> list[Column]:
    """``[sin(2*pi*1*d/P), cos(2*pi*1*d/P), ..., cos(2*pi*order*d/P)]``."""
    d = epoch_days(ds)
    out = []
    for i in range(1, order + 1):
        arg = d * F.lit(2.0 * math.pi * i / period)
        out += [F.sin(arg), F.cos(arg)]
    return out


def yearly_terms(ds: Column | str, spec: ModelSpec = ModelSpec()) -> list[Column]:
    return fourier_terms(ds, spec.yearly_period, spec.yearly_order)


def weekly_terms(ds: Column | str, spec: ModelSpec = ModelSpec()) -> list[Column]:
    return fourier_terms(ds, spec.weekly_period, spec.weekly_order)


def holiday_indicator_terms(holidays: Column | str, spec: ModelSpec = ModelSpec()) -> list[Column]:
    """One 0/1 term per holiday name, from the row's array of holiday names."""
    h = F.col(holidays) if isinstance(holidays, str) else holidays
    return [F.array_contains(h, name).cast("double") for name in spec.holiday_names]


def feature_terms(spec: ModelSpec = ModelSpec(), ds: str = "ds", holidays: str = "holidays") -> list[Column]:
    """The feature vector's terms, in layout order."""
    return (yearly_terms(ds, spec) + weekly_terms(ds, spec) + holiday_indicator_terms(holidays, spec)
            + [F.col(r.name).cast("double") for r in spec.regressors])


def with_feature_vector(df: DataFrame, spec: ModelSpec = ModelSpec(), out: str = "x") -> DataFrame:
    """Add the feature vector as an array column (the fit's input)."""
    return df.withColumn(out, F.array(*feature_terms(spec)))


def trend_features(frame: DataFrame, fit_days: DataFrame, keys: Sequence[str],
                   spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Scaled time, changepoints and the changepoint basis on each frame date.

    ``fit_days`` are the days a model is fitted on (one row per key and
    ``ds``); they fix ``t``'s origin and scale and the changepoints: with
    ``H = floor(0.8 n)`` and ``S = min(25, H - 1)``, changepoint j is ``t`` at
    0-based day ``round_half_even(j (H - 1) / S)``.  Series of one day are absent.
    """
    if not keys:
        raise ValueError("trend_features needs a series key; add a constant key for one series")
    w = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    days = (fit_days.select(*keys, "ds")
            .withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .withColumn("_first", F.min("ds").over(whole))
            .withColumn("_last", F.max("ds").over(whole)))
    h = F.floor(F.col("_n") * F.lit(spec.changepoint_range))
    s = F.least(F.lit(spec.n_changepoints), h - 1)
    cp_index = F.transform(
        F.sequence(F.lit(1), F.greatest(s, F.lit(0))),
        lambda j: F.bround(j * (h - 1) / s, 0).cast("int"))
    # A one-day series has no span; it is dropped below, so its t stays null.
    t = F.try_divide(F.datediff("ds", "_first"), F.datediff("_last", "_first"))
    days = days.withColumn("_t", t).withColumn(
        "_is_cp", F.when(s >= 1, F.array_contains(cp_index, F.col("_i"))).otherwise(F.lit(False)))
    per_key = (days.groupBy(*keys)
               .agg(F.first("_n").alias("_n"), F.min("ds").alias("_first"),
                    F.max("ds").alias("_last"),
                    F.sort_array(F.collect_list(F.when(F.col("_is_cp"), F.col("_t"))))
                    .alias("changepoints"))
               .where(F.col("_n") >= 2))
    joined = frame.join(per_key, list(keys))
    t_frame = F.datediff("ds", "_first") / F.datediff("_last", "_first")
    return (joined.withColumn("t", t_frame)
            .withColumn("basis", F.transform("changepoints",
                                             lambda c: F.greatest(F.col("t") - c, F.lit(0.0))))
            .drop("_n", "_first", "_last"))
