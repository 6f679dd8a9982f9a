"""Physical plan shapes that the design relies on."""

from __future__ import annotations
from storecast.plans.sales import reports as sales


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_filter_reaches_the_scan(spark, odd_dir):
    text = plan_text(sales.single_store_sales(spark, odd_dir, store_key=1007))
    assert "PushedFilters: [IsNotNull(store_key), EqualTo(store_key,1007)]" in text


def test_trend_scan_reads_only_needed_columns(spark, odd_dir):
    text = plan_text(sales.overall_sales_trend(spark, odd_dir))
    assert "ReadSchema: struct<line_id:bigint,business_date:string,net_sales_usd:decimal(18,4)>" in text


def _dedup_is_hashed(text: str) -> bool:
    return ("HashAggregate(keys=[line_id" in text
            and "SortAggregate(key=[line_id" not in text)


def test_ingest_accepted_side_is_a_hash_aggregate(spark, odd_dir):
    from storecast.operators.sales import accepted_sales
    from storecast.sources import read_pos_sales
    assert _dedup_is_hashed(plan_text(accepted_sales(read_pos_sales(spark, odd_dir))))
