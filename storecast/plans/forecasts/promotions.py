"""Store forecasts that know the promotion calendar, and what promotions added to past sales."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.platforms import LISTED_PLATFORMS
from storecast.operators.features import ModelSpec, Regressor
from storecast.operators.promotions import match_on_date, promotion_days, typed_promotions
from storecast.operators.scoring import score
from storecast.plans import inputs
from storecast.plans.forecasts import pipeline as PL
from storecast.plans.forecasts import stores
from storecast.plans.forecasts.stores import KEYS
from storecast.session import sized_broadcast

# One 0/1 regressor for each listed platform.
FLAGS = {f"{name.lower()}_active": name for name, _, _ in LISTED_PLATFORMS}
SPEC = replace(ModelSpec(), regressors=(*ModelSpec().regressors, *map(Regressor, FLAGS)))


def with_active_platforms(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add a 0/1 flag for each listed platform: whether one of its promotions covers ``ds``."""
    by_day = promotion_days(promotions).groupBy("ds").agg(
        *(F.max((F.col("platform") == name).cast("int")).alias(flag) for flag, name in FLAGS.items()))
    return df.join(sized_broadcast(by_day), "ds", "left").na.fill(0, list(FLAGS))


def store_forecast_with_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store forecast with what each platform's running promotions add to a day, in USD."""
    promotions = typed_promotions(inputs.promo_periods(spark, data_dir))
    series, cal = PL.store_series(spark, data_dir)
    models = PL.fit_and_write(spark, with_active_platforms(series, promotions), KEYS, SPEC)
    rows = PL.forecast(series, models, cal, KEYS, SPEC, add_regressors=lambda df: with_active_platforms(df, promotions))
    effects = [F.col(f"{flag}_effect").alias(flag.replace("_active", "_effect")) for flag in FLAGS]
    return rows.select("store_key", "ds", "y", "is_future", *FLAGS, *effects, "yhat", "yhat_lower", "yhat_upper")


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual sales of every store during each promotion, beside those expected without any.

    Each store's model is fitted on its days outside of all promotions and predicts
    the days inside.  A store with fewer than two such days has no expectation.
    Promotions of equal dates are summed once, so their figures are the same.
    """
    promotions = typed_promotions(inputs.promo_periods(spark, data_dir)).where("is_valid")
    periods = promotions.select("start_date", "end_date").distinct()
    days = periods.select("*", F.explode(F.sequence("start_date", "end_date")).alias("ds"))
    promoted = sized_broadcast(days.select("ds").distinct())
    series, _cal = PL.store_series(spark, data_dir)
    models = PL.fit_and_write(spark, series.join(promoted, "ds", "left_anti"), KEYS, stores.SPEC)

    inside = series.join(promoted, "ds", "left_semi")
    expected = score(models, inside, KEYS, stores.SPEC).select("store_key", "ds", "yhat")
    found = match_on_date(inside.select("store_key", "ds", "y").join(expected, ["store_key", "ds"], "left"),
                          days.select("start_date", "end_date", "ds"), "ds")
    sums = found.groupBy("start_date", "end_date", "store_key").agg(
        F.count("*").alias("n_days"), F.sum("y").alias("actual_sales"), F.sum("yhat").alias("expected_sales"))
    uplift = F.col("actual_sales") - F.col("expected_sales")
    percent = F.when(F.col("expected_sales") > 0, uplift / F.col("expected_sales") * 100)
    return sums.join(sized_broadcast(promotions.select("promo_id", "platform", "start_date", "end_date")),
                     ["start_date", "end_date"]).select(
        "promo_id", "store_key", "platform", "n_days", "actual_sales", "expected_sales",
        uplift.alias("uplift"), percent.alias("uplift_pct"))
