"""The original CSV layout: ``sales.csv``, ``store.csv`` and ``promotions.csv``.

CSV schemas bind by position, so every file is read as text with its header
and columns are then selected by their header names; extra columns are
ignored.  A CSV scan has no row number, so file order is rebuilt from the file
path, the split offset and the row's position inside its split: the distinct
splits (a few per file) are ranked on a small aggregate, never with a global
window over the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.dates import parse_business_date
from storecast.session import sized_broadcast
from storecast.sources.tables import POS_SALES_SCHEMA, PROMO_PERIODS_SCHEMA

# Header names of the original files, mapped to the library's column names.
SALES_CSV_COLUMNS = {
    "BUSINESS_DATE": "business_date",
    "STORE_KEY": "store_key",
    "NET_SALES_FINAL_USD_AMOUNT": "net_sales_usd",
}
STORE_CSV_COLUMNS = {"STORE_KEY": "store_key", "STORE_NAME": "store_name"}
PROMOTION_CSV_COLUMNS = {
    "PROMOTION_START_DATE": "start_date",
    "PROMOTION_END_DATE": "end_date",
    "PROMOTION_TYPE": "promo_type",
    "PROMOTION_OFFER": "offer",
    "PROMOTION_ITEM": "item",
    "PROMOTION_CASH_AMOUNT": "cash_amount",
    "PROMOTION_PERCENTAGE": "percentage",
    "PLATFORM": "platform",
    "FREQUENCY": "frequency",
    "PROMOTION_DAY_OF_WEEK": "day_of_week",
    "PROMOTION_CHANNEL": "channel",
    "PROMOTION_COVERAGE": "coverage",
    "REGIONAL_COVERAGE": "regional_coverage",
}

_ROW_BITS = 33  # rows per split addressable by the low bits of monotonically_increasing_id


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("mode", "FAILFAST").csv(path))


def _with_file_order(df: DataFrame, first: int = 1) -> DataFrame:
    """Add ``_file_order``: ascending in file order across files and splits."""
    tagged = df.select("*",
                       F.col("_metadata.file_path").alias("_fp"),
                       F.col("_metadata.file_block_start").alias("_fb"),
                       F.col("_metadata.file_modification_time").alias("_fm"),
                       F.monotonically_increasing_id().alias("_mid"))
    splits = tagged.groupBy("_fp", "_fb").agg(F.min("_mid").alias("_first_mid"))
    ranked = splits.withColumn(
        "_split_rank", F.row_number().over(Window.orderBy("_fp", "_fb")) - 1)
    out = tagged.join(sized_broadcast(ranked), ["_fp", "_fb"])
    order = (F.col("_split_rank").cast("long") * F.lit(1 << _ROW_BITS)
             + (F.col("_mid") - F.col("_first_mid")) + F.lit(first))
    return out.withColumn("_file_order", order).drop("_fb", "_mid", "_first_mid", "_split_rank")


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    missing = [h for h in mapping if h not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return df.select(*[F.col(h).alias(n) for h, n in mapping.items()],
                     *[c for c in df.columns if c.startswith("_")])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales CSV as raw ticket rows shaped like ``pos_sales``.

    ``line_id`` ascends in file order from 1; it is the row's position for a
    file read as one split, and stays unique and ordered across splits.
    ``loaded_at`` is the file's modification time; the date stays text, to be
    parsed strictly.
    """
    df = _with_file_order(_rename(_read_text_csv(spark, path), SALES_CSV_COLUMNS))
    types = {f.name: f.dataType for f in POS_SALES_SCHEMA.fields}
    return df.select(
        F.col("_file_order").alias("line_id"),
        F.nullif(F.col("business_date"), F.lit("")).alias("business_date"),
        F.col("store_key").cast(types["store_key"]).alias("store_key"),
        F.col("net_sales_usd").cast(types["net_sales_usd"]).alias("net_sales_usd"),
        F.col("_fm").cast("timestamp_ntz").alias("loaded_at"),
    )


def _whole_number(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))


def _decimal(c: Column) -> Column:
    """A number with at most four decimals."""
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})$"), c.try_cast("decimal(18,4)"))


def _fraction(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), c.try_cast("double"))


# How a field's text is read, by column; other columns stay text.
FIELD_READERS = {"business_date": parse_business_date, "store_key": _whole_number, "net_sales_usd": _decimal,
                 "cash_amount": _decimal, "percentage": _fraction}


def typed_lines(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Files kept as a table of lines: ``line_no``, ``line``, ``readable`` and the typed ``columns``.

    ``columns`` maps the header names, in file order, to column names.  A line is
    readable if it has exactly these fields and each is empty or can be read as its
    column's type.  The files' header lines are left out; equal lines stay separate.
    """
    names = list(columns.values())
    fields = F.from_csv("line", ", ".join(f"{n} string" for n in (*names, "_unread")),
                        {"escape": '"', "columnNameOfCorruptRecord": "_unread"})
    # As a generator's output the fields are cut once a line; filters on them would repeat an expression.
    split = lines.select("line_no", "line", F.explode(F.array(F.when(F.col("line") != "", fields))).alias("f"))
    is_header = reduce(and_, (F.col(f"f.{n}") == header for header, n in columns.items()))
    text = split.where(~F.coalesce(is_header, F.lit(False))).select(
        "line_no", "line", (F.col("f").isNotNull() & F.col("f._unread").isNull()).alias("whole"),
        *(F.nullif(F.col(f"f.{n}"), F.lit("")).alias(n) for n in names))
    typed = {n: FIELD_READERS.get(n, lambda c: c)(F.col(n)) for n in names}
    readable = reduce(and_, (F.col(n).isNull() | c.isNotNull() for n, c in typed.items()), F.col("whole"))
    return text.select("line_no", "line", readable.alias("readable"), *(c.alias(n) for n, c in typed.items()))


def typed_sales_lines(lines: DataFrame) -> DataFrame:
    """Sales of files kept as a table of lines: ``line_no``, ``business_date``, ``store_key``, ``net_sales_usd``.

    Headers and unreadable lines are left out; equal lines are separate sales.
    """
    return typed_lines(lines, SALES_CSV_COLUMNS).where("readable").drop("line", "readable")


def read_stores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Store CSV as store master records; a later row of a key is newer."""
    df = _with_file_order(_rename(_read_text_csv(spark, path), STORE_CSV_COLUMNS))
    return df.select(
        F.col("store_key").cast("long").alias("store_key"),
        F.col("store_name"),
        F.lit(None).cast("string").alias("state"),
        F.col("_file_order").alias("record_no"),
        F.col("_fm").cast("timestamp_ntz").alias("updated_at"),
    )


def read_promotions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Promotion CSV as calendar rows; ``promo_row`` is the file line number.

    The header is line 1, so the first promotion has ``promo_row`` 2.
    """
    df = _with_file_order(_rename(_read_text_csv(spark, path), PROMOTION_CSV_COLUMNS), first=2)
    types = {f.name: f.dataType for f in PROMO_PERIODS_SCHEMA.fields}
    cols = [F.col("_file_order").alias("promo_row")]
    for name in PROMOTION_CSV_COLUMNS.values():
        cols.append(F.col(name).cast(types[name]).alias(name))
    return df.select(*cols)
