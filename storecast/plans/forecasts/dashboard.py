"""The store screen for one chosen store: its sales trend, its forecast and the metrics panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.text import format_percent, format_usd
from storecast.operators import sales
from storecast.operators.metrics import error_metrics
from storecast.plans import inputs
from storecast.plans.forecasts.pipeline import store_series_from
from storecast.plans.forecasts.stores import KEYS, forecast_layers, forecast_rows, predicted_holdout
from storecast.plans.sales.reports import default_store

# Metric shown, its column, and its line of text with the formatted value.
PANEL = (("MAPE", "mape", "Mean Absolute Percentage Error (MAPE): ", format_percent),
         ("MdAPE", "mdape", "Median Absolute Percentage Error (MdAPE): ", format_percent),
         ("Total Sales", "total_sales", "Total Sales: ", format_usd))


def store_dashboard(spark: SparkSession, data_dir: str, store_key: int | None = None) -> DataFrame:
    """All three panels of one store as one table, a row per point or metric.

    Without ``store_key`` the store of the first ticket is shown.  Only the
    chosen store's tickets are read, once for all panels, and only it is fitted.  Errors are null for
    a store that is too short to score; a store without sales gives no rows.
    """
    if store_key is None:
        store_key = next((r["store_key"] for r in default_store(spark, data_dir).collect()), -1)
    sums = sales.sales_per_day(inputs.sales_rows(spark, data_dir, store_key)).checkpoint(eager=True)
    totals = sales.label_stores(sales.store_totals(sums), inputs.store_master(spark, data_dir)).checkpoint(eager=True)
    series, cal = store_series_from(sums)
    trend = sales.daily_store_sales(sums).select(
        F.lit("trend").alias("panel"), F.lit("Daily Sales").alias("trace"), "ds", F.col("y").alias("value"))
    forecast = forecast_layers(forecast_rows(spark, series, cal), KEYS).select(
        F.lit("forecast").alias("panel"), F.col("layer").alias("trace"), "ds", "value")
    points = trend.unionByName(forecast).withColumn("text", F.lit(None).cast("string"))
    errors = error_metrics(predicted_holdout(spark, series), KEYS).select("store_key", "mape", "mdape")
    scored = totals.join(errors, "store_key", "left")
    panel = reduce(DataFrame.unionByName, [_metric(scored, *metric) for metric in PANEL])
    titles = F.create_map(*map(F.lit, ("trend", "Sales Trend for ", "forecast", "Sales Forecast for ",
                                       "metrics", "Metrics for ")))
    title: Column = F.concat(titles[F.col("panel")], F.col("store_label"))
    return points.unionByName(panel).crossJoin(F.broadcast(totals.select("store_label").limit(1))).select(
        "panel", "trace", "ds", "value", title.alias("title"), "text")


def _metric(scored: DataFrame, trace: str, column: str, words: str, form) -> DataFrame:
    return scored.select(
        F.lit("metrics").alias("panel"), F.lit(trace).alias("trace"), F.lit(None).cast("date").alias("ds"),
        F.col(column).cast("double").alias("value"), F.concat(F.lit(words), form(column)).alias("text"))
