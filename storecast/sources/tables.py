"""Parquet extracts of the three raw inputs.

Each input lives as ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Reads select columns by name so that extra columns in an extract are
ignored and Parquet pushes filters and projections down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Point-of-sale tickets; business_date is still raw text here.
POS_SALES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("business_date", T.StringType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("net_sales_usd", T.DecimalType(18, 4)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The typed sales table that ingest keeps: one row per ticket, its date null or valid.
TYPED_SALES_SCHEMA = T.StructType([
    T.StructField("business_date", T.DateType()) if f.name == "business_date" else f for f in POS_SALES_SCHEMA.fields])

# Store master records; a store may have several, the highest record_no is current.
STORE_MASTER_SCHEMA = T.StructType([
    T.StructField("store_key", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Promotion calendar rows, dates as M/d/yyyy text.
PROMO_PERIODS_SCHEMA = T.StructType([
    T.StructField("promo_row", T.LongType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("offer", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("cash_amount", T.DecimalType(18, 4)),
    T.StructField("percentage", T.DoubleType()),
    T.StructField("platform", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("coverage", T.StringType()),
    T.StructField("regional_coverage", T.StringType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_pos_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticket rows, re-sends and malformed dates included."""
    return _conform(read_table(spark, data_dir, "pos_sales"), POS_SALES_SCHEMA)


def read_store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store master records, all versions."""
    return _conform(read_table(spark, data_dir, "store_master"), STORE_MASTER_SCHEMA)


def read_promo_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw promotion calendar rows."""
    return _conform(read_table(spark, data_dir, "promo_periods"), PROMO_PERIODS_SCHEMA)
