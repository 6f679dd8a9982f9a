"""The forecasting pipeline shared by the store and overall reports.

    tickets -> daily series (+ holiday names and flag)
            -> fit, one Python group per series -> model table (written)
            -> dates to score (observed days, and 90 days past an origin)
            -> native scoring -> forecast table

The model table is written before scoring: it is the lineage cut that keeps a
lost executor from re-running the fit, and it is the table a nightly run
keeps.  The series is checkpointed for the same reason, since the fit and the
scoring frame both read it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators import calendar, series as S
from storecast.operators import sales as S_sales
from storecast.operators.features import ModelSpec
from storecast.operators.model import fit_models, usable_models
from storecast.operators.scoring import score
from storecast.plans import inputs
from storecast.operators.tables import write_and_read_snapshot
from storecast.session import scratch_path

OVERALL_KEY = "series"
HORIZON_DAYS = 90


def with_holidays(df: DataFrame, cal: DataFrame) -> DataFrame:
    """Add ``holidays`` (sorted names on the date) and the 0/1 ``is_holiday``."""
    named = calendar.add_holiday_names(df, cal)
    return named.withColumn("is_holiday", (F.size("holidays") > 0).cast("int"))


def store_series_from(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-store daily series with holiday features from typed tickets, and its calendar.

    The calendar spans the series' years plus one, so a 90-day horizon past
    the last day is covered.  The store-days are checkpointed: the fit and the
    scoring frame both read them.
    """
    days = S_sales.daily_store_sales(sales).select("store_key", "ds", "y").checkpoint(eager=True)
    cal = calendar.holidays_covering(days, "ds", extra_years=1).checkpoint(eager=True)
    return with_holidays(days, cal), cal


def overall_series_from(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The business-wide daily series under a constant series key, and its calendar."""
    days = S_sales.daily_total_sales(sales).select(
        F.lit("all").alias(OVERALL_KEY), "ds", "y").checkpoint(eager=True)
    cal = calendar.holidays_covering(days, "ds", extra_years=1).checkpoint(eager=True)
    return with_holidays(days, cal), cal


def store_series(spark: SparkSession, data_dir: str,
                 store_key: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-store daily series of the raw extract (see ``store_series_from``).

    With ``store_key``, only that store's tickets are read, so only it is fitted.
    """
    return store_series_from(inputs.sales_rows(spark, data_dir, store_key))


def overall_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The business-wide daily series of the raw extract."""
    return overall_series_from(inputs.sales_rows(spark, data_dir))


def fit_and_write(spark: SparkSession, fit_rows: DataFrame, keys: Sequence[str],
                  spec: ModelSpec, model_root: str | None = None, at_cutoffs: bool = False) -> DataFrame:
    """Fit the models, write the model table as a new snapshot and return it as read back."""
    root = model_root or scratch_path(spark, "models")
    return write_and_read_snapshot(spark, fit_models(fit_rows, keys, spec, at_cutoffs=at_cutoffs), root)


def horizon_frame(models: DataFrame, keys: Sequence[str], periods: int = HORIZON_DAYS,
                  origin_col: str = "last_ds") -> DataFrame:
    """``periods`` days after each fitted model's origin date, marked future."""
    usable = usable_models(models).select(*keys, F.col(origin_col).alias("last_ds"))
    return S.future_dates(usable, keys, periods).withColumn("is_future", F.lit(True))


def observed_frame(series: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Observed days of the series that have a usable model, marked past."""
    ok = usable_models(models).select(*keys)
    return (series.join(ok, list(keys), "left_semi")
            .select(*keys, "ds", "y").withColumn("is_future", F.lit(False)))


def forecast(series: DataFrame, models: DataFrame, cal: DataFrame, keys: Sequence[str],
             spec: ModelSpec, periods: int = HORIZON_DAYS, components: bool = False,
             add_regressors: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Observed days plus the horizon, scored: ``*keys, ds, y, is_future, yhat, ...``.

    ``add_regressors`` adds the values of the model's further regressors to dated
    rows, past and future ones; the result then has each regressor's effect too.
    """
    past = observed_frame(series, models, keys)
    future = horizon_frame(models, keys, periods).withColumn("y", F.lit(None).cast("double"))
    frame = with_holidays(past.unionByName(future), cal)
    scored = score(models, add_regressors(frame) if add_regressors else frame, keys, spec, components=components,
                   effects=add_regressors is not None)
    return scored.drop("is_holiday") if components else scored.drop("holidays", "is_holiday")


def training_rows(series: DataFrame, keys: Sequence[str], fraction: float = 0.8) -> DataFrame:
    """The series with ``is_train`` (first ``floor(fraction n)`` rows) and row numbers."""
    return S.split_train_test(series, keys, fraction)
