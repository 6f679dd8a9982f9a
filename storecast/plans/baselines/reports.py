"""A naive weekday-mean forecast: the reference level any fitted model should beat.

For each store's held-out days (the last 20% by row count) the stand-in
prediction is the mean of its training days with the same weekday, with a
plus or minus 20% band.  Weekdays are days since 1970-01-01 modulo 7, which
is the same in every engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.errors import abs_pct_error, squared_error
from storecast.operators import series as S
from storecast.operators.metrics import exact_median
from storecast.plans import inputs

KEYS = ["store_key"]


def weekday_mean_pairs(days: DataFrame) -> DataFrame:
    """Held-out store-days with the training weekday mean as ``yhat``."""
    split = S.split_train_test(days.select("store_key", "ds", "y"), KEYS)
    split = split.withColumn("_wd", F.pmod(F.unix_date("ds"), F.lit(7)))
    means = (split.where(F.col("is_train")).groupBy("store_key", "_wd")
             .agg(F.avg("y").alias("yhat")))
    test = split.where(~F.col("is_train")).select("store_key", "ds", "y", "_wd")
    return test.join(means, ["store_key", "_wd"]).drop("_wd")


def store_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sales per store and weekday over its training days.

    This is the weekly level the baseline predicts and the weekly seasonality
    of a fitted model should reproduce.  ``weekday`` is ISO (1 is Monday).
    """
    split = S.split_train_test(inputs.store_days(spark, data_dir).select("store_key", "ds", "y"),
                               KEYS)
    iso_weekday = (F.pmod(F.unix_date("ds") + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    train = split.where(F.col("is_train")).select(
        "store_key", iso_weekday.alias("weekday"), F.date_format("ds", "EEEE").alias("weekday_name"),
        "y")
    return (train.groupBy("store_key", "weekday", "weekday_name")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("y").alias("mean_y")))


def weekday_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions with a 20% band on each store's held-out days."""
    pairs = weekday_mean_pairs(inputs.store_days(spark, data_dir))
    return pairs.select("store_key", "ds", "y", "yhat",
                        (F.col("yhat") * F.lit(0.8)).alias("yhat_lower"),
                        (F.col("yhat") * F.lit(1.2)).alias("yhat_upper"))


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and MdAPE (zeros skipped and kept), MSE and RMSE of the weekday-mean baseline."""
    pairs = weekday_mean_pairs(inputs.store_days(spark, data_dir))
    scored = (pairs.withColumn("_ape", abs_pct_error("y", "yhat", "skip"))
              .withColumn("_ape_all", abs_pct_error("y", "yhat", "inf")))
    out = scored.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("_ape").alias("mape"), exact_median("_ape").alias("mdape"),
        F.avg("_ape_all").alias("mape_all"), exact_median("_ape_all").alias("mdape_all"),
        F.avg(squared_error("y", "yhat")).alias("mse"))
    return out.withColumn("rmse", F.sqrt("mse"))


def approx_baseline_mdape(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the baseline's percentage errors, from a bounded sketch.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at
    most ``n / accuracy``, so very long series need no full sort.
    """
    pairs = weekday_mean_pairs(inputs.store_days(spark, data_dir))
    scored = pairs.withColumn("_ape", abs_pct_error("y", "yhat", "skip")).where(
        F.col("_ape").isNotNull())
    return scored.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.percentile_approx("_ape", 0.5, accuracy).alias("approx_mdape"))
