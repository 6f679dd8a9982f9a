"""Promotion operators: typing the calendar and matching sales to promotion periods.

A promotion covers every date from its start to its end, inclusive.  Matching
is an interval join, expressed as an equi-join: each valid promotion is
expanded to its days (a small table, at most the calendar span per
promotion), and sales join it on the date.  The expanded table is broadcast
once its size is checked, so the ticket table is never shuffled for the match.
Overlapping and repeated promotions match a row once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.dates import parse_us_date
from storecast.functions.platforms import platform_rank
from storecast.operators.sales import MONEY_TOTAL, dated_store_sales, zero_if_null_sum
from storecast.session import sized_broadcast

PROMOTION_COLUMNS = ("promo_id", "start_date", "end_date", "promo_type", "offer", "item",
                     "cash_amount", "percentage", "platform", "frequency", "day_of_week",
                     "channel", "coverage", "regional_coverage")


def typed_promotions(promo_periods: DataFrame) -> DataFrame:
    """Promotions with ids, parsed dates, a validity flag and the day count.

    ``promo_id`` is the calendar row number; repeated rows stay separate
    promotions.  A period is valid when both dates are present and the end is
    not before the start.
    """
    start = parse_us_date("start_date")
    end = parse_us_date("end_date")
    typed = promo_periods.select(
        F.col("promo_row").alias("promo_id"), start.alias("start_date"), end.alias("end_date"),
        *[c for c in PROMOTION_COLUMNS[3:]])
    valid = (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
             & (F.col("end_date") >= F.col("start_date")))
    n_days = F.when(valid, F.datediff("end_date", "start_date") + 1).otherwise(0).cast("int")
    return typed.withColumn("is_valid", F.coalesce(valid, F.lit(False))).withColumn("n_days", n_days)


def promotion_days(promotions: DataFrame) -> DataFrame:
    """``(promo_id, platform, ds)`` for every day of every valid promotion."""
    return (promotions.where(F.col("is_valid"))
            .select("promo_id", "platform",
                    F.explode(F.sequence("start_date", "end_date")).alias("ds")))


def match_on_date(facts: DataFrame, days: DataFrame, date_col: str) -> DataFrame:
    """Join facts to promotion days on the date; the day table is broadcast when small."""
    keyed = days.withColumnRenamed("ds", "_promo_day")
    return (facts.join(sized_broadcast(keyed), F.col(date_col) == F.col("_promo_day"))
            .drop("_promo_day"))


def promotion_sales(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each dated store ticket once per promotion covering its date."""
    rows = dated_store_sales(sales).select("line_id", "store_key", "business_date", "net_sales_usd")
    return match_on_date(rows, promotion_days(promotions), "business_date").select(
        "line_id", "store_key", "business_date", "net_sales_usd", "promo_id", "platform")


def platform_promotion_sales(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Matches of promotions on a listed platform (exact text), with its display rank."""
    listed = promotions.where(platform_rank("platform").isNotNull())
    return promotion_sales(sales, listed).withColumn(
        "platform_rank", platform_rank("platform").cast("int"))


def store_promotion_grid(stores: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every store paired with every promotion: ``(store_key, promo_id, platform)``.

    The promotion list enters as one array from a scalar subquery and is
    exploded per store, so the pairing is a generator over a broadcast value,
    and its output is exactly the stores-by-promotions table the views list.
    """
    ids = promotions.select(F.sort_array(F.collect_list(
        F.struct("promo_id", "platform")))).scalar()
    return stores.select("store_key", F.explode(ids).alias("p")).select(
        "store_key", "p.promo_id", "p.platform")


def empty_promotions(store_days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Pairs of store and promotion without a sale in the period: ``store_key, promo_id, platform``.

    ``store_days`` has the distinct ``(store_key, ds)`` of all tickets, undated ones
    with a null date.
    """
    stores = store_days.where(F.col("store_key").isNotNull()).select("store_key").distinct()
    hit = match_on_date(store_days, promotion_days(promotions), "ds").select("store_key", "promo_id").distinct()
    return store_promotion_grid(stores, promotions).join(hit, ["store_key", "promo_id"], "left_anti")


def sales_in_layers(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each dated store ticket once by itself and once per promotion covering its date.

    The promotions of a date are one array, so the tickets are read once for all
    layers.  ``promo_id`` and ``platform`` are null on the ticket's own row.
    """
    own = F.struct(F.lit(None).cast("long").alias("promo_id"), F.lit(None).cast("string").alias("platform"))
    by_day = promotion_days(promotions).groupBy(F.col("ds").alias("_promo_day")).agg(
        F.collect_list(F.struct("promo_id", "platform")).alias("_promos"))
    rows = dated_store_sales(sales).select("line_id", "store_key", "business_date", "net_sales_usd")
    joined = rows.join(sized_broadcast(by_day), F.col("business_date") == F.col("_promo_day"), "left")
    layers = F.when(F.col("_promos").isNull(), F.array(own)).otherwise(F.concat(F.array(own), "_promos"))
    return joined.select(*rows.columns, F.explode(layers).alias("_layer")).select(*rows.columns, "_layer.*")


def store_day_promotions(store_days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Store-days (pre-aggregated tickets) matched to the promotions covering them.

    Aggregates per promotion start from here: the fact table is summed to
    store-days once, and only those rows meet the promotion days.
    """
    return match_on_date(store_days, promotion_days(promotions), "ds")


def surrounding_days(promotions: DataFrame) -> DataFrame:
    """``(promo_id, platform, ds, phase)`` for each valid promotion's days and as many before and after it."""
    days = F.sequence(F.date_sub("start_date", F.col("n_days")), F.date_add("end_date", F.col("n_days")))
    phase = F.when(F.col("ds") < F.col("start_date"), "before").when(F.col("ds") > F.col("end_date"), "after")
    return promotions.where("is_valid").select("*", F.explode(days).alias("ds")).select(
        "promo_id", "platform", "ds", phase.otherwise("during").alias("phase"))


def promotion_phases(store_days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Days with sales and their mean total before, during and after each promotion.

    One row per promotion and store with sales during it.  Days without sales
    count in no mean, and a phase without any has a null mean.
    """
    phases = ("before", "during", "after")
    counts = [F.count_if(F.col("phase") == p).alias(f"{p}_days") for p in phases]
    sums = [F.sum(F.when(F.col("phase") == p, F.col("total"))).cast("double").alias(f"_{p}") for p in phases]
    found = match_on_date(store_days, surrounding_days(promotions), "ds").groupBy(
        "promo_id", "store_key", "platform").agg(*counts, *sums)
    return found.where("during_days > 0").select(
        "promo_id", "store_key", "platform", *(f"{p}_days" for p in phases),
        *(F.try_divide(f"_{p}", f"{p}_days").alias(f"{p}_avg") for p in phases))


def promotion_summary(store_days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion: matching tickets, distinct stores and their total; zeros when none."""
    m = store_day_promotions(store_days, promotions)
    per_promo = m.groupBy("promo_id").agg(
        F.sum("n_rows").alias("_rows"),
        F.count_distinct("store_key").alias("_stores"),
        F.sum("total").alias("_total"))
    return (promotions.select("promo_id", "platform", "start_date", "end_date")
            .join(per_promo, "promo_id", "left")
            .select("promo_id", "platform", "start_date", "end_date",
                    F.coalesce("_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("_stores", F.lit(0)).cast("long").alias("n_stores"),
                    F.coalesce("_total", F.lit(0)).cast(MONEY_TOTAL).alias("total_sales")))


def store_day_totals(sales: DataFrame) -> DataFrame:
    """Store-days with ticket count and exact decimal total ``(store_key, ds, n_rows, total)``."""
    return (dated_store_sales(sales)
            .groupBy("store_key", F.col("business_date").alias("ds"))
            .agg(F.count(F.lit(1)).alias("n_rows"), zero_if_null_sum("net_sales_usd").alias("total")))
