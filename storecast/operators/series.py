"""Daily series operators: numbering, the 80/20 split, heads, tails and extents.

A series is one row per observed date, keyed by ``keys`` (``["store_key"]``
for stores, ``[]`` for the whole business).  Windows are partitioned by the
series key, so each window holds one series' days -- bounded by the calendar,
not by ticket volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def number_rows(series: DataFrame, keys: Sequence[str], date_col: str = "ds",
                out: str = "row_no") -> DataFrame:
    """1-based chronological position within each series."""
    return series.withColumn(out, F.row_number().over(_by(keys).orderBy(date_col)))


def split_train_test(series: DataFrame, keys: Sequence[str], fraction: float = 0.8,
                     date_col: str = "ds") -> DataFrame:
    """Mark the first ``floor(fraction * n)`` rows of each series as training.

    Adds ``row_no``, ``n_rows``, ``n_train`` and ``is_train``.  The split
    counts rows, not elapsed days.
    """
    n = F.count(F.lit(1)).over(_by(keys))
    return (number_rows(series, keys, date_col)
            .withColumn("n_rows", n)
            .withColumn("n_train", F.floor(F.col("n_rows") * F.lit(fraction)).cast("long"))
            .withColumn("is_train", F.col("row_no") <= F.col("n_train")))


def head_rows(series: DataFrame, keys: Sequence[str], n: int | Column,
              date_col: str = "ds") -> DataFrame:
    """The first ``n`` rows of each series with ``row_no`` from 1."""
    limit = n if isinstance(n, Column) else F.lit(n)
    return number_rows(series, keys, date_col).where(F.col("row_no") <= limit)


def tail_rows(series: DataFrame, keys: Sequence[str], n: int | Column,
              date_col: str = "ds") -> DataFrame:
    """The last ``n`` rows of each series with ``rank_from_end`` from 1."""
    limit = n if isinstance(n, Column) else F.lit(n)
    ranked = series.withColumn(
        "rank_from_end", F.row_number().over(_by(keys).orderBy(F.col(date_col).desc())))
    return ranked.where(F.col("rank_from_end") <= limit)


def series_extent(series: DataFrame, keys: Sequence[str], date_col: str = "ds") -> DataFrame:
    """Per series: day count, first and last date, missing days inside the span."""
    return (series.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.min(date_col).alias("first_ds"),
                 F.max(date_col).alias("last_ds"))
            .withColumn("missing_days",
                        (F.datediff("last_ds", "first_ds") + 1 - F.col("n_days")).cast("long")))


def seasonality_choice(series: DataFrame, keys: Sequence[str], date_col: str = "ds") -> DataFrame:
    """Which seasonalities a series supports, from its span and spacing.

    Yearly needs two years of span; weekly needs two weeks and at least one
    pair of observations less than a week apart.  Series of one day are absent.
    """
    gap = F.datediff(F.col(date_col), F.lag(date_col).over(_by(keys).orderBy(date_col)))
    stats = (series.select(*keys, date_col, gap.alias("_gap"))
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.datediff(F.max(date_col), F.min(date_col)).alias("span_days"),
                  F.min("_gap").cast("int").alias("min_gap_days")))
    return (stats.where(F.col("_n") >= 2).drop("_n")
            .withColumn("yearly", F.col("span_days") >= 730)
            .withColumn("weekly", (F.col("span_days") >= 14) & (F.col("min_gap_days") < 7)))


def future_dates(last_dates: DataFrame, keys: Sequence[str], periods: int = 90,
                 last_col: str = "last_ds") -> DataFrame:
    """The ``periods`` consecutive dates after each series' last date."""
    if periods <= 0:
        return last_dates.select(*keys, F.col(last_col).alias("ds")).limit(0)
    seq = F.sequence(F.date_add(F.col(last_col), 1), F.date_add(F.col(last_col), periods))
    return last_dates.select(*keys, F.explode(seq).alias("ds"))


def future_frame(series: DataFrame, keys: Sequence[str], periods: int = 90,
                 include_history: bool = True) -> DataFrame:
    """Observed dates (``is_future`` false) plus ``periods`` days after the last one."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("last_ds"))
    future = future_dates(last, keys, periods).withColumn("is_future", F.lit(True))
    if not include_history:
        return future
    past = series.select(*keys, "ds").withColumn("is_future", F.lit(False))
    return past.unionByName(future)
