"""Shared inputs of the plans, derived from the raw extracts with Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators import calendar, sales
from storecast.sources import read_pos_sales, read_promo_periods, read_store_master


def sales_rows(spark: SparkSession, data_dir: str, store_key: int | None = None) -> DataFrame:
    """Distinct tickets with a parsed date; malformed date text reads as no date.

    ``store_key`` keeps one store's tickets, by a filter on the scan.
    """
    raw = read_pos_sales(spark, data_dir)
    return sales.typed_sales(raw if store_key is None else raw.where(F.col("store_key") == store_key))


def store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store_master(spark, data_dir)


def promo_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_promo_periods(spark, data_dir)


def store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days ``(store_key, ds, y, n_rows)`` of the distinct dated tickets."""
    return sales.daily_store_sales(sales_rows(spark, data_dir))


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-wide days ``(ds, y, n_rows)``; tickets without a store count too."""
    return sales.daily_total_sales(sales_rows(spark, data_dir))


def sales_calendar(spark: SparkSession, data_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """US holidays from the first sales year to the year after the last."""
    if dates is None:
        dates = sales_rows(spark, data_dir).select(F.col("business_date").alias("ds"))
    return calendar.holidays_covering(dates, "ds", extra_years=1)
