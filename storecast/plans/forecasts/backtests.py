"""Forecasts made from past days, compared with what was sold, and bands learned from their errors.

Every store is fitted again at cutoffs 90 days apart, counted back from its last
day.  A cutoff's model predicts the 90 days after it, so each later day is
predicted once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.metrics import error_metrics
from storecast.operators.model import CUTOFF_STEP, ship_package_by_value
from storecast.operators.scoring import score
from storecast.plans.forecasts import pipeline as PL
from storecast.plans.forecasts.stores import KEYS, SPEC

HORIZON_STEP = 30
# Other stores' errors weigh as much as this many of a store's own.
POOL_WEIGHT = 10
BAND = 0.8
# Days after which an error counts half, since models get better with the history they have.
HALF_LIFE = 180
# Error ratios are counted in bins whose bounds grow by a sixteenth of a doubling.
BINS_A_DOUBLING = 16


def tested_days(series: DataFrame, models: DataFrame) -> DataFrame:
    """Store-days after a store's first cutoff, with the ``cutoff`` before them and the ``days_ahead`` of it.

    Stores without a past cutoff are left out; ``latest_cutoff`` is the store's last one.
    """
    spans = models.groupBy("store_key").agg(F.min("cutoff").alias("_first"), F.max("cutoff").alias("_last")).where("_first < _last")
    back = (F.floor(F.datediff("_last", "ds") / CUTOFF_STEP) + 1).cast("int") * CUTOFF_STEP
    return (series.join(spans, "store_key").where("ds > _first")
            .withColumn("cutoff", F.date_sub("_last", back))
            .withColumn("latest_cutoff", F.date_sub("_last", CUTOFF_STEP))
            .withColumn("days_ahead", F.datediff("ds", "cutoff")).drop("_first", "_last"))


def horizon_from() -> Column:
    """First of the 30 days ahead that a row belongs to: 1, 31 or 61."""
    return (F.floor((F.col("days_ahead") - 1) / HORIZON_STEP) * HORIZON_STEP + 1).cast("int")


def store_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each store's past forecasts by how far ahead they looked, all cutoffs together."""
    series, _cal = PL.store_series(spark, data_dir)
    models = PL.fit_and_write(spark, series, KEYS, SPEC, at_cutoffs=True)
    scored = score(models, tested_days(series, models), [*KEYS, "cutoff"], SPEC).withColumn("horizon_from", horizon_from())
    inside = F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")).alias("coverage")
    found = error_metrics(scored, ["store_key", "horizon_from"], zeros="skip", further=[inside])
    return found.select("store_key", "horizon_from", F.col("n_pairs").alias("n_days"), "n_scored", "mape", "mdape", "rmse", "coverage")


def _pooled_width(counts: pd.DataFrame) -> pd.DataFrame:
    """For each starting day, the band width that covers the errors of all stores up to it.

    ``counts`` has one horizon's errors by day and bin, and an empty count on every
    starting day.
    """
    table = counts.pivot_table(index="ds", columns="bin", values="n", aggfunc="sum", fill_value=0).sort_index()
    ages = np.array([(table.index[-1] - day).days for day in table.index])
    known = (table.to_numpy() * 2.0 ** (-ages[:, None] / HALF_LIFE)).cumsum(axis=0).cumsum(axis=1)
    upper = 2.0 ** ((table.columns.to_numpy() + 1) / BINS_A_DOUBLING)
    # Before any error is known, the model's own band stands.
    width = np.where(known[:, -1] > 0, upper[(known >= BAND * known[:, -1:]).argmax(axis=1)], 1.0)
    found = pd.DataFrame({"start": table.index, "horizon_from": counts["horizon_from"].iloc[0], "pool_width": width})
    return found[found["start"].isin(counts.loc[counts["is_start"], "ds"])]


def band_widths(errors: DataFrame, starts: DataFrame) -> DataFrame:
    """``(store_key, start, horizon_from, width)``: by what to multiply the model's own band.

    ``errors`` has ``store_key, ds, horizon_from`` and ``ratio``, an error in half
    widths of the model's band.  For each row of ``starts`` (``store_key, start``),
    only errors dated up to ``start`` count, old ones less: the store's own, mixed with
    those of all stores, which weigh the less the more the store has.  The stores' errors are
    counted in bins by date first, so no task holds them all.
    """
    ship_package_by_value()
    weight = F.pow(F.lit(2.0), F.datediff("ds", "start") / HALF_LIFE)
    own = errors.join(starts, "store_key").where("ds <= start").groupBy("store_key", "start", "horizon_from").agg(
        F.sum(weight).alias("n"), F.percentile("ratio", F.lit(BAND), F.ceil(weight * 1000)).alias("own_width"))
    bins = F.floor(F.log2(F.greatest("ratio", F.lit(1e-6))) * BINS_A_DOUBLING).cast("int")
    counts = errors.groupBy("horizon_from", "ds", bins.alias("bin")).agg(F.count("*").alias("n")).withColumn("is_start", F.lit(False))
    horizons = F.array(*(F.lit(h) for h in range(1, CUTOFF_STEP, HORIZON_STEP)))
    asked = starts.select("start").distinct().select(
        F.explode(horizons), "start", F.lit(0), F.lit(0).cast("long"), F.lit(True))
    pool = counts.union(asked).groupBy("horizon_from").applyInPandas(
        _pooled_width, "start date, horizon_from int, pool_width double")
    known = F.coalesce("n", F.lit(0.0))
    mixed = (known * F.coalesce("own_width", F.lit(0.0)) + POOL_WEIGHT * F.col("pool_width")) / (known + POOL_WEIGHT)
    return starts.join(F.broadcast(pool), "start").join(own, ["store_key", "start", "horizon_from"], "left").select(
        "store_key", "start", "horizon_from", mixed.alias("width"))


def calibrated_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's next 90 days, and its last 90 as forecast before them, with bands learned from earlier errors."""
    series, cal = PL.store_series(spark, data_dir)
    models = PL.fit_and_write(spark, series, KEYS, SPEC, at_cutoffs=True)
    tested = tested_days(series, models).withColumn("is_future", F.lit(False))
    last = tested.select("store_key", F.date_add("latest_cutoff", CUTOFF_STEP).alias("last_ds")).distinct()
    future = PL.with_holidays(last.select("store_key", F.col("last_ds").alias("cutoff"), F.explode(F.sequence(
        F.date_add("last_ds", 1), F.date_add("last_ds", PL.HORIZON_DAYS))).alias("ds")), cal).withColumns(
        {"is_future": F.lit(True), "days_ahead": F.datediff("ds", "cutoff")})
    scored = score(models, tested.unionByName(future, allowMissingColumns=True), [*KEYS, "cutoff"], SPEC).withColumns(
        {"horizon_from": horizon_from(), "half": (F.col("yhat_upper") - F.col("yhat_lower")) / 2}).checkpoint()

    rows = scored.where("is_future or cutoff = latest_cutoff").withColumnRenamed("cutoff", "start")
    errors = scored.where("not is_future").select("store_key", "ds", "horizon_from", (F.abs(F.col("y") - F.col("yhat")) / F.col("half")).alias("ratio"))
    widths = band_widths(errors, rows.select("store_key", "start").distinct().checkpoint())
    reach = F.col("half") * F.col("width")
    return rows.join(widths, ["store_key", "start", "horizon_from"]).select(
        "store_key", "ds", "is_future", F.col("days_ahead").cast("int"), "y", "yhat", (F.col("yhat") - reach).alias("yhat_lower"),
        (F.col("yhat") + reach).alias("yhat_upper"))
