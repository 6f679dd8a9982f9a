"""Sales reports: trends, totals, the store selector and per-store series views.

These are the store and overall sales screens turned into tables covering
every store at once.  All aggregates are partial-then-final; windows run over
store-days (one store's calendar) or over the store list, never over tickets
of one store in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.dates import parse_business_date
from storecast.functions.text import format_usd
from storecast.operators import calendar, sales, series
from storecast.plans import inputs
from storecast.session import sized_broadcast, sized_partitions
from storecast.sources import read_pos_sales

DEFAULT_STORE_KEY = 1007
RECENT_DAYS = 28


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net sales of every store with its display label."""
    days = inputs.store_days(spark, data_dir)
    labelled = sales.label_stores(days, inputs.store_master(spark, data_dir))
    return labelled.select("store_key", "store_label", "ds", "y")


def overall_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net sales of the whole business, tickets without a store included."""
    return inputs.business_days(spark, data_dir).select("ds", "y")


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores found in sales, in order of first appearance, with display labels.

    A re-sent ticket repeats its store and ``line_id``, so the smallest
    ``line_id`` per store is taken over the raw feed: a partial aggregation
    with no de-duplication shuffle.  ``position`` ranks the store list (one
    row per store) by first ticket; the list is dimension-sized.
    """
    first = sales.distinct_stores(read_pos_sales(spark, data_dir))
    labelled = sales.label_stores(first, inputs.store_master(spark, data_dir))
    pos = F.row_number().over(Window.orderBy("first_line_id", "store_key"))
    return labelled.select("store_key", "store_label", "first_line_id", pos.alias("position"))


def default_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store shown first: the store of the earliest ticket in file order."""
    raw = read_pos_sales(spark, data_dir).where(F.col("store_key").isNotNull())
    first = raw.agg(F.min_by("store_key", "line_id").alias("store_key"))
    first = first.where(F.col("store_key").isNotNull())
    labelled = sales.label_stores(first, inputs.store_master(spark, data_dir))
    return labelled.select("store_key", "store_label")


def unlisted_sales_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that sell but have no store master record."""
    totals = sales.store_totals(inputs.sales_rows(spark, data_dir))
    known = inputs.store_master(spark, data_dir).select("store_key").distinct()
    return (totals.join(known, "store_key", "left_anti")
            .select("store_key", "n_rows", "total_sales"))


def single_store_sales(spark: SparkSession, data_dir: str,
                       store_key: int = DEFAULT_STORE_KEY) -> DataFrame:
    """Every distinct ticket of one store; the store filter reaches the Parquet scan."""
    raw = read_pos_sales(spark, data_dir).where(F.col("store_key") == F.lit(store_key))
    return (sales.typed_sales(raw)
            .select("line_id", "business_date", "net_sales_usd", "loaded_at"))


def store_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net sales per store over its whole history, dated or not."""
    return sales.store_totals(inputs.sales_rows(spark, data_dir)).select(
        "store_key", "total_sales", "n_rows")


def store_series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, span, gaps and training size of each store's daily series."""
    ext = series.series_extent(inputs.store_days(spark, data_dir), ["store_key"])
    n_train = F.floor(F.col("n_days") * F.lit(0.8)).cast("long")
    return ext.select("store_key", "n_days", "first_ds", "last_ds", "missing_days",
                      n_train.alias("n_train"), (n_train >= 2).alias("can_fit"))


def store_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's daily series with the US holiday flag."""
    days = inputs.store_days(spark, data_dir)
    cal = us_holiday_calendar(spark, data_dir)
    return calendar.flag_holidays(days, cal).select("store_key", "ds", "y", "is_holiday")


def overall_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business-wide daily series with the US holiday flag."""
    days = inputs.business_days(spark, data_dir)
    cal = us_holiday_calendar(spark, data_dir)
    return calendar.flag_holidays(days, cal).select("ds", "y", "is_holiday")


def store_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store-day numbered in date order and marked train (first 80%) or test."""
    split = series.split_train_test(inputs.store_days(spark, data_dir), ["store_key"])
    return split.select("store_key", "ds", "y", F.col("row_no").cast("int"), "is_train")


def last_n_store_days(spark: SparkSession, data_dir: str, n: int = RECENT_DAYS) -> DataFrame:
    """The most recent ``n`` store-days of each store."""
    tail = series.tail_rows(inputs.store_days(spark, data_dir), ["store_key"], n)
    return tail.select("store_key", "ds", "y", F.col("rank_from_end").cast("int"))


def first_n_store_days(spark: SparkSession, data_dir: str, n: int = RECENT_DAYS) -> DataFrame:
    """The first ``n`` store-days of each store."""
    head = series.head_rows(inputs.store_days(spark, data_dir), ["store_key"], n)
    return head.select("store_key", "ds", "y", F.col("row_no").cast("int"))


def store_sales_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's tickets in date order (undated last, then by ``line_id``).

    The position comes from one global sort, so no store or day is ever
    ranked inside one task: tickets are range-partitioned on the sort key
    (a hot store or day is split over many partitions), each partition's
    start is the sum of the sizes before it, and a ticket's position is its
    global index minus that of its store's first ticket.  The sorted frame is
    checkpointed, so the range boundaries and indices stay fixed if an
    executor is lost.
    """
    rows = inputs.sales_rows(spark, data_dir).where(F.col("store_key").isNotNull())
    order = ["store_key", "_undated", "business_date", "line_id"]
    keyed = rows.select("store_key", "line_id", "business_date", "net_sales_usd",
                        F.col("business_date").isNull().alias("_undated"))
    ranged = (keyed.repartitionByRange(sized_partitions(spark, read_pos_sales(spark, data_dir).count()), *order)
              .sortWithinPartitions(*order))
    indexed = ranged.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    # monotonically_increasing_id holds the partition id above bit 33 and
    # the row number within the partition below it.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = indexed.join(sized_broadcast(starts), "_pid").withColumn(
        "_g", F.col("_start") + local)
    first = ranked.groupBy("store_key").agg(F.min("_g").alias("_first"))
    out = ranked.join(sized_broadcast(first), "store_key")
    return out.select("store_key", "line_id", "business_date", "net_sales_usd",
                      (F.col("_g") - F.col("_first") + F.lit(1)).cast("long").alias("position"))


def top_stores_by_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest total net sales, ties by key."""
    totals = sales.store_totals(inputs.sales_rows(spark, data_dir))
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc(), "store_key"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= k)
    labelled = sales.label_stores(top, inputs.store_master(spark, data_dir))
    return labelled.select(F.col("rank").cast("int"), "store_key", "store_label", "total_sales")


def store_sales_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: label, ticket count, total and the total as display text."""
    totals = sales.store_totals(inputs.sales_rows(spark, data_dir))
    labelled = sales.label_stores(totals, inputs.store_master(spark, data_dir))
    return labelled.select("store_key", "store_label", "n_rows", "total_sales",
                           format_usd("total_sales").alias("total_text"))


def active_stores_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of selling stores and distinct tickets per date."""
    rows = sales.dated_store_sales(inputs.sales_rows(spark, data_dir))
    return (rows.groupBy(F.col("business_date").alias("ds"))
            .agg(F.count_distinct("store_key").alias("n_stores"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_active_stores_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of selling stores per date from a mergeable HLL sketch.

    The sketch needs no de-duplication of tickets (a re-sent ticket repeats a
    store already counted), so the raw feed is scanned once with no shuffle of
    rows; each task ships one small sketch per date.  Small counts are exact.
    """
    raw = read_pos_sales(spark, data_dir)
    ds = parse_business_date("business_date")
    rows = raw.select(ds.alias("ds"), "store_key").where(
        F.col("ds").isNotNull() & F.col("store_key").isNotNull())
    return (rows.groupBy("ds")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("store_key", 12)).alias("approx_stores")))


def holiday_sales_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sales on US holidays against other days, per store."""
    days = inputs.store_days(spark, data_dir)
    cal = us_holiday_calendar(spark, data_dir)
    flagged = calendar.flag_holidays(days, cal)
    hol = F.col("is_holiday") == 1
    agg = flagged.groupBy("store_key").agg(
        F.count(F.when(hol, 1)).alias("n_holiday_days"),
        F.count(F.when(~hol, 1)).alias("n_other_days"),
        F.avg(F.when(hol, F.col("y"))).alias("holiday_avg"),
        F.avg(F.when(~hol, F.col("y"))).alias("other_avg"))
    ratio = F.when(F.col("other_avg") != 0, F.col("holiday_avg") / F.col("other_avg"))
    return agg.withColumn("ratio", ratio)


def us_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """US federal holidays for every sales year plus the next year."""
    raw = read_pos_sales(spark, data_dir)
    dates = raw.select(parse_business_date("business_date").alias("ds"))
    return calendar.holidays_covering(dates, "ds", extra_years=1)


def store_period_comparison(spark: SparkSession, data_dir: str, start_date: str = "2023-10-01",
                            end_date: str = "2023-12-31") -> DataFrame:
    """Each store's sales from ``start_date`` to ``end_date`` beside the same dates a year before.

    Both dates count.  Stores with tickets in either period are listed; the
    change is null if the store sold nothing a year before.
    """
    start, end = F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date))
    ds = F.col("business_date")
    now, before = ds.between(start, end), ds.between(F.add_months(start, -12), F.add_months(end, -12))
    rows = sales.dated_store_sales(inputs.sales_rows(spark, data_dir)).where((start <= end) & (now | before))

    def days(inside):
        return F.count_distinct(F.when(inside, ds))

    totals = rows.groupBy("store_key").agg(
        days(now).alias("n_days"), sales.zero_if_null_sum(F.when(now, F.col("net_sales_usd"))).alias("total_sales"),
        days(before).alias("prior_days"),
        sales.zero_if_null_sum(F.when(before, F.col("net_sales_usd"))).alias("prior_sales"))
    total, prior = F.col("total_sales").cast("double"), F.col("prior_sales").cast("double")
    change = F.when(F.col("prior_sales") != 0, (total - prior) / prior * 100)
    return sales.label_stores(totals, inputs.store_master(spark, data_dir)).select(
        "store_key", "store_label", "n_days", "total_sales", "prior_days", "prior_sales", change.alias("change_pct"))
