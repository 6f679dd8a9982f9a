"""The forecast model's inputs, exposed as tables for inspection and reuse.

Each table is exactly what the model sees: the holiday names and flag per
date, the Fourier terms, the per-store choice of seasonalities, the dates a
forecast covers and the scaled time and changepoints of each store's trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.dates import parse_business_date
from storecast.operators import calendar, series as S
from storecast.operators.features import ModelSpec, trend_features, weekly_terms, yearly_terms
from storecast.plans import inputs
from storecast.plans.forecasts.pipeline import HORIZON_DAYS
from storecast.sources import read_pos_sales

KEYS = ["store_key"]
SPEC = ModelSpec()


def forecast_dates(spark: SparkSession, data_dir: str, periods: int = HORIZON_DAYS) -> DataFrame:
    """Every distinct valid sales date plus the ``periods`` days after the latest."""
    raw = read_pos_sales(spark, data_dir)
    dates = raw.select(parse_business_date("business_date").alias("ds")).where(
        F.col("ds").isNotNull()).distinct()
    last = dates.agg(F.max("ds").alias("last_ds")).where(F.col("last_ds").isNotNull())
    future = last.select(F.explode(F.sequence(F.date_add("last_ds", 1),
                                              F.date_add("last_ds", periods))).alias("ds"))
    return dates.unionByName(future)


def seasonality_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly (20) and weekly (6) Fourier terms for every date a forecast needs."""
    dates = forecast_dates(spark, data_dir)
    return dates.select("ds", F.array(*yearly_terms("ds", SPEC)).alias("yearly"),
                        F.array(*weekly_terms("ds", SPEC)).alias("weekly"))


def holiday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the sorted US holiday names on it and the 0/1 flag."""
    dates = forecast_dates(spark, data_dir)
    cal = calendar.holidays_covering(dates, "ds", extra_years=0)
    named = calendar.add_holiday_names(dates, cal)
    return named.select("ds", "holidays", (F.size("holidays") > 0).cast("int").alias("is_holiday"))


def seasonality_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: span, smallest gap, and whether yearly and weekly terms apply."""
    return S.seasonality_choice(inputs.store_days(spark, data_dir), KEYS).select(
        "store_key", F.col("span_days").cast("int"), "min_gap_days", "yearly", "weekly")


def forecast_date_frame(spark: SparkSession, data_dir: str, periods: int = HORIZON_DAYS) -> DataFrame:
    """Per store with two or more days: its days plus the 90 after the last, flagged."""
    days = inputs.store_days(spark, data_dir).select("store_key", "ds")
    ext = days.groupBy("store_key").agg(F.count(F.lit(1)).alias("n"), F.max("ds").alias("last_ds"))
    ok = ext.where(F.col("n") >= 2)
    past = days.join(ok.select("store_key"), "store_key", "left_semi").withColumn(
        "is_future", F.lit(False))
    future = S.future_dates(ok, KEYS, periods).withColumn("is_future", F.lit(True))
    frame = past.unionByName(future)
    cal = calendar.holidays_covering(days, "ds", extra_years=1)
    return calendar.flag_holidays(frame, cal).select("store_key", "ds", "is_future", "is_holiday")


def store_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled time, changepoints and changepoint basis on each store's forecast dates."""
    days = inputs.store_days(spark, data_dir).select("store_key", "ds")
    frame = forecast_date_frame(spark, data_dir).select("store_key", "ds")
    return trend_features(frame, days, KEYS, SPEC).select(
        "store_key", "ds", "t", "changepoints", "basis")


def holdout_alignment_as_coded(spark: SparkSession, data_dir: str,
                               periods: int = HORIZON_DAYS) -> DataFrame:
    """Which forecast date each held-out day meets when pairs are taken from the end.

    The prediction frame is the training dates followed by ``periods`` days
    after the last of them; the k-th last held-out day meets the k-th last
    frame position, whatever its date.
    """
    split = S.split_train_test(inputs.store_days(spark, data_dir).select("store_key", "ds"), KEYS)
    split = split.where(F.col("n_train") >= 2)
    last_train = (split.where(F.col("is_train")).groupBy("store_key")
                  .agg(F.max("ds").alias("last_train_ds")))
    test = (split.where(~F.col("is_train"))
            .withColumn("frame_pos", F.col("n_train") + F.lit(periods) - F.col("n_rows")
                        + F.col("row_no")))
    train_dates = split.where(F.col("is_train")).select(
        "store_key", F.col("row_no").alias("frame_pos"), F.col("ds").alias("train_ds"))
    joined = (test.join(last_train, "store_key")
              .join(train_dates, ["store_key", "frame_pos"], "left"))
    frame_ds = F.when(F.col("frame_pos") <= F.col("n_train"), F.col("train_ds")).otherwise(
        F.date_add("last_train_ds", (F.col("frame_pos") - F.col("n_train")).cast("int")))
    return joined.select(
        "store_key", F.col("ds").alias("test_ds"), frame_ds.alias("frame_ds"),
        (F.col("frame_pos") - F.col("row_no")).cast("int").alias("row_offset"),
        F.datediff(frame_ds, F.col("ds")).alias("day_offset"))
