"""The nightly refresh: load new sales, refit every forecast, score, write all tables.

Steps, each writing a table under ``out_dir``:

1. merge the feed into the typed sales table and the quarantine (by ``line_id``),
   the store extract into the store dimension, and type the promotion calendar;
2. fit every store on all its days, forecast 90 days, write models and forecast;
3. fit every store on its first 80% of days and write its holdout metrics;
4. fit the business-wide series, forecast, write its models, forecast and
   in-sample metrics.

Later steps read the tables written by earlier ones.  The sales table and the
quarantine grow by merging on ``line_id``, so rerunning over the same feed adds
no ticket twice; every other table is written as a new numbered snapshot, so
a rerun keeps the earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.operators import sales as SA
from storecast.operators.metrics import error_metrics
from storecast.operators.promotions import typed_promotions
from storecast.operators.scoring import score
from storecast.plans.forecasts import pipeline as PL
from storecast.plans.forecasts.stores import KEYS as STORE_KEYS, SPEC
from storecast.plans.ingest.jobs import load_sales_batch, merge_store_records
from storecast.operators.tables import read_snapshot, write_and_read_snapshot, write_snapshot
from storecast.session import scratch_path, sized_partitions
from storecast.sources import read_pos_sales, read_promo_periods, read_store_master

OVERALL_KEYS = [PL.OVERALL_KEY]


def summed_table(spark: SparkSession, path: str) -> DataFrame:
    """The sales table at ``path`` added up per store and date, so that later steps need not read its tickets.

    A task keeps the sums of all store-days that it meets, so each gets a bounded number of tickets.
    """
    tickets = spark.read.parquet(path)
    return SA.sales_per_day(tickets.repartition(sized_partitions(spark, tickets.count()), "line_id"))


def refresh(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run every step; returns the written table paths by name."""
    paths = {name: f"{out_dir}/{name}" for name in (
        "sales", "quarantine", "stores", "promotions", "store_models", "store_forecast",
        "store_holdout_models", "store_metrics", "overall_models", "overall_forecast",
        "overall_metrics")}

    load_sales_batch(spark, read_pos_sales(spark, data_dir), paths["sales"], paths["quarantine"])
    stores = merge_store_records(spark, read_store_master(spark, data_dir), paths["stores"])
    write_snapshot(spark, typed_promotions(read_promo_periods(spark, data_dir)), paths["promotions"])
    sales = summed_table(spark, paths["sales"]).checkpoint(eager=True)

    series, cal = PL.store_series_from(sales)
    models = PL.fit_and_write(spark, series, STORE_KEYS, SPEC, paths["store_models"])
    fc = SA.label_stores(PL.forecast(series, models, cal, STORE_KEYS, SPEC), stores)
    write_snapshot(spark, fc, paths["store_forecast"])

    split = PL.training_rows(series, STORE_KEYS).checkpoint(eager=True)
    hold = PL.fit_and_write(spark, split.where(F.col("is_train")), STORE_KEYS, SPEC,
                            paths["store_holdout_models"])
    test = split.where(~F.col("is_train")).select("store_key", "ds", "y", "holidays", "is_holiday")
    metrics = error_metrics(score(hold, test, STORE_KEYS, SPEC), STORE_KEYS, zeros="skip")
    totals = SA.store_totals(sales).select("store_key", "total_sales")
    write_snapshot(spark, SA.label_stores(metrics.join(totals, "store_key", "left"), stores),
                   paths["store_metrics"])

    o_series, o_cal = PL.overall_series_from(sales)
    o_models = PL.fit_and_write(spark, o_series, OVERALL_KEYS, SPEC, paths["overall_models"])
    o_fc = PL.forecast(o_series, o_models, o_cal, OVERALL_KEYS, SPEC)
    o_in = write_and_read_snapshot(spark, o_fc, paths["overall_forecast"]).where(~F.col("is_future"))
    write_snapshot(spark, error_metrics(o_in, OVERALL_KEYS, zeros="inf"), paths["overall_metrics"])
    return paths


def nightly_forecast_refresh(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Run the refresh and list the tables it wrote with their row counts."""
    out_dir = out_dir or scratch_path(spark, "nightly")
    paths = refresh(spark, data_dir, out_dir)
    rows = []
    for name, path in paths.items():
        appended = name in ("sales", "quarantine")
        df = spark.read.parquet(path) if appended else read_snapshot(spark, path)
        rows.append((name, path, df.count()))
    schema = T.StructType([T.StructField("table", T.StringType()),
                           T.StructField("path", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)
