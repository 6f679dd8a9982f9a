"""Column functions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storecast.functions import abs_pct_error, format_usd, parse_business_date, platform_rank


def test_business_date_parsing_is_strict(spark):
    cases = [("2021-04-09", dt.date(2021, 4, 9)), ("4/9/2021", dt.date(2021, 4, 9)),
             ("12/31/2022", dt.date(2022, 12, 31)), ("2022-02-30", None), ("", None),
             (" 2021-04-09", None), ("2021-04-09 ", None), ("2021-4-9", None),
             ("31/12/2022", None), ("20220415", None), ("2021/07/04", None),
             ("N/A", None), ("#" * 300, None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_business_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_format_usd_rounds_half_up_and_puts_sign_after_symbol(spark):
    df = spark.createDataFrame([(-1234.5,), (0.125,), (2.675,), (1000000.0,), (None,)], "v double")
    got = [r[0] for r in df.select(format_usd("v")).collect()]
    assert got == ["$-1234.50", "$0.13", "$2.68", "$1000000.00", None]


def test_format_usd_on_decimal(spark):
    df = spark.createDataFrame([("-0.005",), ("12345.6789",)], "s string").select(
        F.col("s").cast("decimal(28,4)").alias("v"))
    assert [r[0] for r in df.select(format_usd("v")).collect()] == ["$-0.01", "$12345.68"]


def test_abs_pct_error_modes(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 10.0), (0.0, 0.0)], "y double, yhat double")
    skip = [r[0] for r in df.select(abs_pct_error("y", "yhat", "skip")).collect()]
    inf = [r[0] for r in df.select(abs_pct_error("y", "yhat", "inf")).collect()]
    assert skip == [10.0, None, None]
    assert inf == [10.0, float("inf"), None]


def test_platform_rank_is_exact_text(spark):
    df = spark.createDataFrame([("DD",), ("UE",), ("Inhouse",), ("ue",), (" DD",), ("Catering",)],
                               "p string")
    assert [r[0] for r in df.select(platform_rank("p")).collect()] == [1, 2, 3, None, None, None]
