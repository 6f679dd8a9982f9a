"""Which trend and seasonality settings would have forecast each store's past best.

Every pair of settings is a series of its own, so the fits of one store spread over
the cluster.  Each is fitted at the store's past cutoffs and judged by the 90 days after
them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.operators.scoring import score
from storecast.operators.tables import write_snapshot
from storecast.plans.forecasts import pipeline as PL
from storecast.plans.forecasts.backtests import tested_days
from storecast.plans.forecasts.stores import KEYS, SPEC, TUNED
from storecast.session import scratch_path

TREND_SCALES = (0.005, 0.05, 0.5)
SEASONALITY_SCALES = (0.1, 1.0, 10.0)


def with_candidates(df: DataFrame) -> DataFrame:
    """Each row once for every pair of settings."""
    pairs = [F.struct(*(F.lit(value).alias(name) for name, value in zip(TUNED, pair)))
             for pair in product(TREND_SCALES, SEASONALITY_SCALES)]
    return df.select("*", F.inline(F.array(*pairs)))


def store_forecast_tuning(spark: SparkSession, data_dir: str, settings_root: str | None = None) -> DataFrame:
    """Error of each store's past forecasts under every pair of settings, with the best one marked.

    The chosen settings are written as a new snapshot under ``settings_root``, where
    ``fit_store_models`` finds them.  Stores without a past cutoff are left out.
    """
    trend, seasonality = TUNED
    series, _cal = PL.store_series(spark, data_dir)
    models = PL.fit_and_write(spark, with_candidates(series), [*KEYS, *TUNED], SPEC, at_cutoffs=True)
    scored = score(models, with_candidates(tested_days(series, models)), [*KEYS, *TUNED, "cutoff"], SPEC)
    errors = scored.groupBy(*KEYS, *TUNED).agg(
        F.count("*").alias("n_days"), F.sqrt(F.avg((F.col("y") - F.col("yhat")) ** 2)).alias("rmse"))
    is_default = (F.col(trend) == SPEC.changepoint_prior_scale) & (F.col(seasonality) == SPEC.seasonality_prior_scale)
    best_first = Window.partitionBy(*KEYS).orderBy("rmse", is_default.desc(), trend, seasonality)
    ranked = errors.withColumn("chosen", F.row_number().over(best_first) == 1).checkpoint()
    write_snapshot(spark, ranked.where("chosen").select(*KEYS, *TUNED), settings_root or scratch_path(spark, "store-settings"))
    return ranked.select(*KEYS, F.col(trend).alias("trend_scale"), F.col(seasonality).alias("seasonality_scale"),
                         "n_days", "rmse", "chosen")
