"""Forecast error metrics over paired actuals and predictions.

Pairs are rows with ``y`` and ``yhat``.  Percentage errors skip zero actuals
by default; the unguarded variant keeps them as +Infinity (0/0 is skipped).
Medians are exact (the middle two average on an even count); the state is one
series' pairs, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions.errors import abs_pct_error, squared_error


def exact_median(c: Column | str) -> Column:
    """Exact median, averaging the middle two; infinities sort above all numbers."""
    return F.median(c)


def error_metrics(pairs: DataFrame, keys: Sequence[str], zeros: str = "skip",
                  y: str = "y", yhat: str = "yhat", further: Sequence[Column] = ()) -> DataFrame:
    """Per series: ``n_pairs, n_scored, mape, mdape, mse, rmse`` and the ``further`` aggregates.

    ``n_scored`` counts the pairs that enter the percentage errors.
    """
    ape = abs_pct_error(y, yhat, zeros)
    grouped = pairs.withColumn("_ape", ape).groupBy(*keys)
    out = grouped.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count("_ape").alias("n_scored"),
        F.avg("_ape").alias("mape"),
        exact_median("_ape").alias("mdape"),
        F.avg(squared_error(y, yhat)).alias("mse"), *further)
    return out.withColumn("rmse", F.sqrt("mse"))


def pair_from_end(actuals: DataFrame, predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair the k-th last actual with the k-th last prediction of the same series.

    Dates are ignored; this is how a screen that slices the prediction table's
    tail compares held-out days.  Both sides are numbered within their series
    (windows over one series' days) and joined on the number.
    """
    w_a = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    a = actuals.withColumn("_k", F.row_number().over(w_a))
    p = (predictions.withColumn("_k", F.row_number().over(w_a))
         .withColumnRenamed("ds", "frame_ds"))
    return a.join(p, [*keys, "_k"]).drop("_k")
