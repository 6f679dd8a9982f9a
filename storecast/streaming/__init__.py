"""Structured Streaming jobs that keep sales tables and aggregates current."""

from storecast.streaming.jobs import (
    compact_changes,
    read_current,
    read_sales_stream,
    start_daily_store_sales,
    start_daily_total_sales,
    start_promotion_sales,
    start_sales_ingest,
    start_store_directory,
)

__all__ = [
    "compact_changes",
    "read_current",
    "read_sales_stream",
    "start_daily_store_sales",
    "start_daily_total_sales",
    "start_promotion_sales",
    "start_sales_ingest",
    "start_store_directory",
]
