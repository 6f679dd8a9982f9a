"""Batch ingest of the three raw inputs.

* Sales: tickets are typed (strict date parsing), de-duplicated on
  ``line_id`` and merged into the typed sales table; tickets whose date text is
  malformed go to a quarantine table instead.  Merging is by ``line_id``, so a
  rerun or a restart after a failure adds nothing twice.
* Store master: each extract is merged into the store dimension by
  ``store_key``, the highest ``record_no`` winning, so batches may arrive in
  any order.
* Promotions: the calendar is typed and written whole, repeated rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.dates import is_invalid_date_text, parse_business_date
from storecast.operators import promotions as P
from storecast.operators import sales as S
from storecast.operators.tables import merge_new_ids, read_snapshot, write_snapshot
from storecast.plans import inputs
from storecast.session import scratch_path, sized_broadcast
from storecast.sources import read_pos_sales
from storecast.sources.csv import typed_sales_lines

SALES_COLUMNS = ("line_id", "business_date", "store_key", "net_sales_usd", "loaded_at")


def load_sales_batch(spark: SparkSession, raw_batch: DataFrame, table_path: str,
                     quarantine_path: str) -> None:
    """Merge one batch of raw tickets into the typed sales table and the quarantine.

    The two sides are separate plans over the batch, each pruned to what it
    writes: the accepted side de-duplicates without the date text (a hash
    aggregate), the quarantine filters to malformed dates before it
    de-duplicates.  Nothing of the batch is cached.
    """
    merge_new_ids(spark, S.accepted_sales(raw_batch), table_path, "line_id")
    merge_new_ids(spark, S.rejected_sales(raw_batch), quarantine_path, "line_id")


def merge_store_records(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Upsert store records by ``store_key`` keeping the highest ``record_no``."""
    current = read_snapshot(spark, root)
    merged = batch if current is None else current.unionByName(batch)
    write_snapshot(spark, S.current_store_records(merged), root)
    return read_snapshot(spark, root)


def ingest_sales_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the whole feed into a sales table (and quarantine) and return the table."""
    out_dir = out_dir or scratch_path(spark, "sales-ingest")
    table, quarantine = f"{out_dir}/sales", f"{out_dir}/quarantine"
    load_sales_batch(spark, read_pos_sales(spark, data_dir), table, quarantine)
    return spark.read.parquet(table).select(*SALES_COLUMNS)


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets whose date text is present but not a valid date."""
    return S.rejected_sales(read_pos_sales(spark, data_dir))


def sales_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day's load: what arrived, what is unusable, and which store-days it restated.

    A load restates a store-day when it brings tickets for one that an earlier load
    had already reported, so the store's forecast is out of date.  Tickets are
    summed to the store-days of each load first; only those sums are compared.
    """
    tickets = read_pos_sales(spark, data_dir).select(
        "line_id", F.to_date("loaded_at").alias("load_date"), "store_key", "net_sales_usd",
        parse_business_date("business_date").alias("ds"), F.col("business_date").isNull().alias("undated"),
        is_invalid_date_text("business_date").alias("invalid_date"))
    single = tickets.groupBy(*tickets.columns).agg(F.count("*").alias("copies"))
    brought = single.groupBy("load_date", "store_key", "ds").agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_tickets"), F.count_if("undated").alias("n_undated"),
        F.count_if("invalid_date").alias("n_invalid_date"), F.count_if(F.col("net_sales_usd").isNull()).alias("n_no_amount"),
        S.zero_if_null_sum("net_sales_usd").alias("sales"))

    listed = inputs.store_master(spark, data_dir).select("store_key", F.lit(True).alias("listed")).distinct()
    first_load = F.min("load_date").over(Window.partitionBy("store_key", "ds"))
    restated = F.col("store_key").isNotNull() & F.col("ds").isNotNull() & (F.col("load_date") > first_load)
    known = brought.withColumn("restated", restated).join(sized_broadcast(listed), "store_key", "left")
    no_store = F.col("store_key").isNull()
    sums = {"n_no_store": no_store, "n_unlisted": ~no_store & F.col("listed").isNull()}
    return known.groupBy("load_date").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_tickets").alias("n_tickets"), F.sum("n_undated").alias("n_undated"),
        F.sum("n_invalid_date").alias("n_invalid_date"),
        *(F.sum(F.when(rows, F.col("n_tickets")).otherwise(0)).alias(name) for name, rows in sums.items()),
        F.sum("n_no_amount").alias("n_no_amount"), F.count_if("restated").alias("restated_days"),
        F.count_distinct(F.when(F.col("restated"), F.col("store_key"))).alias("restated_stores"),
        S.zero_if_null_sum(F.when(F.col("restated"), F.col("sales"))).alias("restated_sales"))


def sales_csv_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days whose sales count or total differ between the original sales files and the feed.

    ``sales_csv`` holds the files' lines.  Both sides are summed to store-days
    before they meet; a side without sales on a day counts as 0.
    """
    files = typed_sales_lines(spark.read.parquet(f"{data_dir}/sales_csv.parquet"))
    sides = [P.store_day_totals(rows).select("store_key", "ds", F.col("n_rows").alias(f"{side}_rows"),
                                             F.col("total").alias(f"{side}_sales"))
             for side, rows in (("csv", files), ("feed", inputs.sales_rows(spark, data_dir)))]
    both = sides[0].join(sides[1], ["store_key", "ds"], "full").na.fill(0)
    money = [F.coalesce(c, F.lit(0)).cast(S.MONEY_TOTAL).alias(c) for c in ("csv_sales", "feed_sales")]
    return both.select("store_key", "ds", "csv_rows", "feed_rows", *money).withColumn(
        "difference", (F.col("csv_sales") - F.col("feed_sales")).cast(S.MONEY_TOTAL)).where(
        "csv_rows != feed_rows or difference != 0")


def ingest_store_master(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current store dimension, one record per store, written as a snapshot."""
    out_dir = out_dir or scratch_path(spark, "store-dimension")
    return merge_store_records(spark, inputs.store_master(spark, data_dir), out_dir)


def ingest_promotions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed promotion table, written as a snapshot."""
    out_dir = out_dir or scratch_path(spark, "promotions")
    write_snapshot(spark, P.typed_promotions(inputs.promo_periods(spark, data_dir)), out_dir)
    return read_snapshot(spark, out_dir)
