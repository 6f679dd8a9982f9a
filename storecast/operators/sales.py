"""Sales fact operators: typing, de-duplication, daily sums, totals and store labels.

Tickets can be delivered more than once; copies share ``line_id`` and are
identical, so one copy is kept.  The de-duplication shuffles on ``line_id``,
which spreads evenly whatever the store skew, into partitions of a bounded
number of tickets, since each task keeps its tickets' ids; every later aggregate is
partial-then-final, so the flagship store never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.functions.dates import is_invalid_date_text, parse_business_date
from storecast.functions.text import label
from storecast.session import sized_broadcast, sized_partitions

MONEY_TOTAL = "decimal(28,4)"


def distinct_tickets(raw: DataFrame) -> DataFrame:
    """One row per ``line_id``; re-sent copies are identical, so any copy will do."""
    return raw.dropDuplicates(["line_id"])


def typed_sales(raw: DataFrame) -> DataFrame:
    """Distinct tickets with ``business_date`` parsed to a date.

    Keeps every distinct ticket; ``date_text`` holds the original text and
    ``date_invalid`` marks text that is present but no valid date.
    """
    typed = raw.select("line_id",
                       parse_business_date("business_date").alias("business_date"),
                       "store_key", "net_sales_usd", "loaded_at",
                       F.col("business_date").alias("date_text"),
                       is_invalid_date_text("business_date").alias("date_invalid"))
    # Copies are rare: counting ids before the shuffle would only fill memory.
    return distinct_tickets(typed.repartition(sized_partitions(raw.sparkSession, raw.count()), "line_id"))


def accepted_sales(raw: DataFrame) -> DataFrame:
    """The typed sales table: distinct tickets whose date is null or valid."""
    return (typed_sales(raw).where(~F.col("date_invalid"))
            .select("line_id", "business_date", "store_key", "net_sales_usd", "loaded_at"))


def rejected_sales(raw: DataFrame) -> DataFrame:
    """The quarantine: distinct tickets whose date text is not a valid date.

    Copies are identical, so the filter runs before the de-duplication and
    only the rejected rows are shuffled.
    """
    bad = raw.where(is_invalid_date_text("business_date"))
    return (distinct_tickets(bad)
            .select("line_id", "business_date", "store_key", "net_sales_usd", "loaded_at"))


def zero_if_null_sum(c: Column | str) -> Column:
    """Sum where nulls add 0 and an all-null group sums to 0, kept in decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL)


def sales_per_day(sales: DataFrame) -> DataFrame:
    """Typed tickets added up to one row per store and date; undated ones stand under a null date.

    Daily sums and totals taken from these few rows equal those of the tickets,
    so reports that need both read the tickets once.
    """
    return sales.groupBy("store_key", "business_date").agg(zero_if_null_sum("net_sales_usd").alias("net_sales_usd"))


def dated_store_sales(sales: DataFrame) -> DataFrame:
    """Typed rows that belong to a store and have a date."""
    return sales.where(F.col("store_key").isNotNull() & F.col("business_date").isNotNull())


def daily_store_sales(sales: DataFrame) -> DataFrame:
    """Store-days ``(store_key, ds, y, n_rows)``; days without rows are absent.

    ``y`` is the exact decimal sum cast to double once, so it does not depend
    on row order or partitioning.
    """
    return (dated_store_sales(sales)
            .groupBy("store_key", F.col("business_date").alias("ds"))
            .agg(zero_if_null_sum("net_sales_usd").cast("double").alias("y"),
                 F.count(F.lit(1)).alias("n_rows")))


def daily_total_sales(sales: DataFrame) -> DataFrame:
    """Business-wide daily sales ``(ds, y, n_rows)``; null-store rows count."""
    return (sales.where(F.col("business_date").isNotNull())
            .groupBy(F.col("business_date").alias("ds"))
            .agg(zero_if_null_sum("net_sales_usd").cast("double").alias("y"),
                 F.count(F.lit(1)).alias("n_rows")))


def store_totals(sales: DataFrame) -> DataFrame:
    """Per store: total over all its distinct tickets, dated or not, and the row count."""
    return (sales.where(F.col("store_key").isNotNull())
            .groupBy("store_key")
            .agg(zero_if_null_sum("net_sales_usd").alias("total_sales"),
                 F.count(F.lit(1)).alias("n_rows")))


def distinct_stores(sales: DataFrame) -> DataFrame:
    """Stores found in sales with the smallest ``line_id`` (file order) of each."""
    return (sales.where(F.col("store_key").isNotNull())
            .groupBy("store_key")
            .agg(F.min("line_id").alias("first_line_id")))


def current_store_records(store_master: DataFrame) -> DataFrame:
    """One record per store: the one with the highest ``record_no``, columns unchanged."""
    latest = (store_master.groupBy("store_key")
              .agg(F.max_by(F.struct("store_name", "state", "record_no", "updated_at"),
                            "record_no").alias("r")))
    return latest.select("store_key", "r.store_name", "r.state", "r.record_no", "r.updated_at")


def store_label_column(name: Column | str, key: Column | str = "store_key") -> Column:
    """The display label: the current name, else ``Store <key>``."""
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce(n, label("Store %s", key))


def label_stores(df: DataFrame, store_master: DataFrame) -> DataFrame:
    """Add ``store_label`` to rows keyed by ``store_key``.

    The store dimension is reduced to one row per store first and joined as a
    broadcast only after its size is checked.
    """
    names = current_store_records(store_master).select("store_key", F.col("store_name").alias("_name"))
    return (df.join(sized_broadcast(names), "store_key", "left")
            .withColumn("store_label", store_label_column("_name"))
            .drop("_name"))
