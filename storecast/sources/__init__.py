"""Readers for the raw inputs: Parquet extracts and the original CSV files."""

from storecast.sources.csv import read_promotions_csv, read_sales_csv, read_stores_csv
from storecast.sources.tables import (
    POS_SALES_SCHEMA,
    PROMO_PERIODS_SCHEMA,
    STORE_MASTER_SCHEMA,
    read_pos_sales,
    read_promo_periods,
    read_store_master,
    read_table,
)

__all__ = [
    "POS_SALES_SCHEMA",
    "PROMO_PERIODS_SCHEMA",
    "STORE_MASTER_SCHEMA",
    "read_pos_sales",
    "read_promo_periods",
    "read_promotions_csv",
    "read_sales_csv",
    "read_store_master",
    "read_stores_csv",
    "read_table",
]
