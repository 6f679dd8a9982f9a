"""Forecasts of all stores and of the whole business that agree with each other, by day and by month.

The stores' forecasts, made one by one, don't add up to the forecast of the
whole business.  The difference on each date is shared out by how uncertain
each forecast is: least squares weighted by the variances of their bands.  A
steady store hardly moves, and forecasts that agree stay as they are.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.calendar import holidays_covering
from storecast.operators.features import ModelSpec
from storecast.operators.sales import MONEY_TOTAL, current_store_records, zero_if_null_sum
from storecast.operators.scoring import score
from storecast.plans import inputs
from storecast.plans.forecasts import pipeline as PL
from storecast.session import sized_broadcast

SPEC = ModelSpec()
# Keys of the series without a store key of their own.
OVERALL, NO_STORE = "all", "none"
# A store is forecast if it sold anything in this many days up to the latest date.
ACTIVE_DAYS = 90


def all_series(sales: DataFrame) -> DataFrame:
    """Daily sales ``(series, ds, y)`` of each store, of tickets without a store and of the whole business."""
    days = sales.where("business_date is not null").groupBy(
        F.coalesce(F.col("store_key").cast("string"), F.lit(NO_STORE)).alias("series"), F.col("business_date").alias("ds")).agg(
        zero_if_null_sum("net_sales_usd").alias("total")).checkpoint()
    overall = days.groupBy(F.lit(OVERALL).alias("series"), "ds").agg(F.sum("total").alias("total"))
    return days.union(overall).select("series", "ds", F.col("total").cast("double").alias("y"))


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Make the series of each ``ds`` add up to the one named ``OVERALL``: adds ``yhat``, ``yhat_lower`` and ``yhat_upper``.

    ``forecasts`` has ``series, ds, start, half``: a forecast and half the width of its band.
    With the gap between the overall forecast and the sum of the others, each takes a share
    of it by its squared width.  Bands get narrower, since each forecast now knows of the others.
    """
    is_overall = F.col("series") == OVERALL
    sign = F.when(is_overall, -1.0).otherwise(1.0)
    by_day = forecasts.groupBy("ds").agg(F.sum(-sign * F.col("start")).alias("gap"), F.sum(F.col("half") ** 2).alias("spread"))
    share = F.coalesce(F.try_divide(F.col("half") ** 2, "spread"), F.lit(0.0))
    reach = F.col("half") * F.sqrt(F.greatest(1 - share, F.lit(0.0)))
    # A forecast period has few dates, so their sums go to every task.
    return forecasts.join(sized_broadcast(by_day), "ds").withColumn("yhat", F.col("start") + sign * share * F.col("gap")).withColumns(
        {"yhat_lower": F.col("yhat") - reach, "yhat_upper": F.col("yhat") + reach}).drop("gap", "spread")


def reconciled_forecast(sales: DataFrame) -> DataFrame:
    """The forecast of ``reconciled_sales_forecast`` from typed tickets."""
    series = all_series(sales)
    latest, n_dates = series.where(F.col("series") == OVERALL).agg(F.max("ds"), F.count("*")).first()
    extent = series.groupBy("series").agg(F.max("ds").alias("last_ds"), F.max(F.abs("y")).alias("size"))
    # One date has no trend to follow, so a feed of one date gives no forecast.
    active = extent.where(F.lit(n_dates >= 2) & (F.col("last_ds") > F.date_sub(F.lit(latest), ACTIVE_DAYS))).checkpoint()

    cal = holidays_covering(series, "ds", extra_years=1).checkpoint()
    models = PL.fit_and_write(series.sparkSession, PL.with_holidays(series.join(
        sized_broadcast(active.select("series")), "series", "left_semi"), cal), ["series"], SPEC)
    dates = active.select("series", "size", F.explode(F.sequence(
        F.date_add(F.lit(latest), 1), F.date_add(F.lit(latest), PL.HORIZON_DAYS))).alias("ds"))
    scored = score(models, PL.with_holidays(dates, cal), ["series"], SPEC).select(
        "series", "ds", F.col("yhat").alias("base_yhat"), ((F.col("yhat_upper") - F.col("yhat_lower")) / 2).alias("half"))
    # Nothing but its size is known of a store with a single day: it starts at 0 and takes what the others leave over.
    unknown = F.lit(NormalDist().inv_cdf(0.5 + SPEC.interval_width / 2)) * F.col("size")
    base = dates.join(scored, ["series", "ds"], "left").select(
        "series", "ds", "base_yhat", F.coalesce("base_yhat", F.lit(0.0)).alias("start"), F.coalesce("half", unknown).alias("half"))
    named = reconcile(base.checkpoint())
    return named.select(
        F.when(F.col("series") == OVERALL, "overall").otherwise("store").alias("level"),
        F.when(~F.col("series").isin(OVERALL, NO_STORE), F.col("series")).cast("long").alias("store_key"),
        "ds", "base_yhat", "yhat", "yhat_lower", "yhat_upper")


def reconciled_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 90 days of the whole business and of every store that sold in the last 90, adding up on every date.

    ``base_yhat`` is the forecast of a series by itself.  Sales without a store are a
    store with a null key.
    """
    return reconciled_forecast(inputs.sales_rows(spark, data_dir))


def monthly_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and forecast by calendar month of every store, every state and the whole business.

    All levels are sums of the same store-months, so they agree.  Sales without a
    store, and stores without a state, are in the null state.
    """
    sales = inputs.sales_rows(spark, data_dir)
    actual = sales.where("business_date is not null").groupBy("store_key", F.trunc("business_date", "month").alias("month")).agg(
        zero_if_null_sum("net_sales_usd").alias("actual_sales"))
    ahead = reconciled_forecast(sales).where("level = 'store'").groupBy("store_key", F.trunc("ds", "month").alias("month")).agg(
        F.sum("yhat").alias("forecast_sales"), F.count("*").cast("int").alias("forecast_days"))
    states = current_store_records(inputs.store_master(spark, data_dir)).select(
        "store_key", F.nullif(F.upper(F.trim("state")), F.lit("")).alias("state"))
    months = actual.unionByName(ahead, allowMissingColumns=True).join(sized_broadcast(states), "store_key", "left")

    def item(level, state, store_key):
        return F.struct(F.lit(level).alias("level"), state.cast("string").alias("state"), store_key.cast("long").alias("store_key"))

    none, state, store_key = F.lit(None), F.col("state"), F.col("store_key")
    items = F.array(item("overall", none, none), item("state", state, none), item("store", state, store_key))
    # Every forecast store has the same dates, so a month's most are its distinct ones.
    return months.select(F.explode(items).alias("item"), "month", "actual_sales", "forecast_sales", "forecast_days").groupBy(
        "item.level", "item.state", "item.store_key", "month").agg(
        F.coalesce(F.sum("actual_sales"), F.lit(0)).cast(MONEY_TOTAL).alias("actual_sales"),
        F.coalesce(F.sum("forecast_sales"), F.lit(0.0)).alias("forecast_sales"),
        F.coalesce(F.max("forecast_days"), F.lit(0)).alias("forecast_days"))
