"""The business-wide forecast: one series (all tickets, stores or not), fitted on all history.

The large step is the distributed sum of tickets to one row per day; the few
thousand daily rows then take the same path as a store series, as one group
under a constant series key.  In-sample metrics compare every observed day
with its fitted value; the holdout variant fits on the first 80% of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.dates import format_date
from storecast.functions.text import format_usd
from storecast.operators.features import ModelSpec
from storecast.operators.metrics import error_metrics
from storecast.operators.model import usable_models
from storecast.operators.scoring import COMPONENTS, score
from storecast.operators.series import future_frame
from storecast.plans.forecasts import pipeline as PL
from storecast.plans.forecasts.stores import forecast_layers
from storecast.operators.tables import write_and_read_snapshot
from storecast.session import scratch_path

KEYS = [PL.OVERALL_KEY]
SPEC = ModelSpec()


def _overall_rows(spark: SparkSession, data_dir: str, components: bool = False,
                  out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "overall-forecast")
    series, cal = PL.overall_series(spark, data_dir)
    models = PL.fit_and_write(spark, series, KEYS, SPEC, f"{out_dir}/models")
    fc = PL.forecast(series, models, cal, KEYS, SPEC, components=components)
    # Too few days for a model: the same dates are still listed, without a forecast.
    unfitted = series.select(*KEYS, "ds", "y").join(usable_models(models), KEYS, "left_anti")
    future = future_frame(unfitted, KEYS, PL.HORIZON_DAYS, include_history=False)
    for dates in (unfitted.withColumn("is_future", F.lit(False)), future):
        fc = fc.unionByName(dates, allowMissingColumns=True)
    return write_and_read_snapshot(spark, fc, f"{out_dir}/forecast")


def overall_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observed days and 90 future days of the business with forecast and 80% band."""
    fc = _overall_rows(spark, data_dir, out_dir=out_dir)
    return fc.select("ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_future")


def overall_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MAPE, MdAPE, MSE and RMSE of the overall fit, zero actuals kept."""
    fc = _overall_rows(spark, data_dir).where(~F.col("is_future"))
    m = error_metrics(fc, [], zeros="inf")
    return m.select("n_pairs", "mape", "mdape", "mse", "rmse")


def overall_metrics_zeros_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MAPE and MdAPE of the overall fit over non-zero actuals."""
    fc = _overall_rows(spark, data_dir).where(~F.col("is_future"))
    return error_metrics(fc, [], zeros="skip").select("n_scored", "mape", "mdape")


def overall_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the first 80% of days, score MAPE and MdAPE on the rest."""
    series, _cal = PL.overall_series(spark, data_dir)
    split = PL.training_rows(series, KEYS).checkpoint(eager=True)
    models = PL.fit_and_write(spark, split.where(F.col("is_train")), KEYS, SPEC)
    test = split.where(~F.col("is_train")).select(*KEYS, "ds", "y", "holidays", "is_holiday")
    # Days without a prediction still count as test days.
    scored = test.select("ds", "y").join(score(models, test, KEYS, SPEC).select("ds", "yhat"), "ds", "left")
    m = error_metrics(scored, [], zeros="skip")
    return m.select(F.col("n_pairs").alias("n_test"), "n_scored", "mape", "mdape")


def overall_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90 future days as display text: date, forecast, lower and upper bound."""
    fc = _overall_rows(spark, data_dir).where(F.col("is_future"))
    row_no = F.row_number().over(Window.partitionBy(*KEYS).orderBy("ds"))
    return fc.select(row_no.cast("int").alias("row_no"), format_date("ds").alias("date"),
                     format_usd("yhat").alias("forecast"),
                     format_usd("yhat_lower").alias("lower_bound"),
                     format_usd("yhat_upper").alias("upper_bound"))


def overall_forecast_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, forecast and band values of the overall series, one layer per row."""
    return forecast_layers(_overall_rows(spark, data_dir), KEYS).drop(*KEYS)


def overall_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly, weekly, holiday and regressor parts of the overall forecast."""
    fc = _overall_rows(spark, data_dir, components=True)
    return fc.select("ds", *COMPONENTS, "yhat")
