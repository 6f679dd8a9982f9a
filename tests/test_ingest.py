"""Ingest merges: batch order and reruns do not change the tables.  Rows are made up."""

from __future__ import annotations

import pyarrow as pa

from storecast.operators import tables
from storecast.operators.tables import ID_RANGES, id_ranges, merge_new_ids, present_ids, read_snapshot
from storecast.plans.ingest.jobs import load_sales_batch, merge_store_records
from tests.tables import POS_SALES, STORE_MASTER, sale, store


def test_store_dimension_is_independent_of_batch_order(spark, tmp_path):
    recs = [store(1, "A", 1), store(1, "A2", 5), store(2, "B", 2), store(2, None, 7), store(3, "C", 3)]
    a = spark.createDataFrame(pa.Table.from_pylist(recs[:2], schema=STORE_MASTER).to_pandas())
    b = spark.createDataFrame(pa.Table.from_pylist(recs[2:], schema=STORE_MASTER).to_pandas())
    merge_store_records(spark, a, str(tmp_path / "x"))
    one = merge_store_records(spark, b, str(tmp_path / "x"))
    merge_store_records(spark, b, str(tmp_path / "y"))
    two = merge_store_records(spark, a, str(tmp_path / "y"))
    got = sorted((r.store_key, r.store_name, r.record_no) for r in one.collect())
    assert got == sorted((r.store_key, r.store_name, r.record_no) for r in two.collect())
    assert got == [(1, "A2", 5), (2, None, 7), (3, "C", 3)]
    assert read_snapshot(spark, str(tmp_path / "x")).count() == 3


def test_sales_rerun_adds_nothing(spark, tmp_path):
    batch = [sale(1, "2023-03-01", 7, 10), sale(2, "bad", 7, 5), sale(1, "2023-03-01", 7, 10)]
    df = spark.createDataFrame(pa.Table.from_pylist(batch, schema=POS_SALES).to_pandas())
    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "q")
    load_sales_batch(spark, df, table, quarantine)
    load_sales_batch(spark, df, table, quarantine)
    assert [r.line_id for r in spark.read.parquet(table).collect()] == [1]
    assert [r.line_id for r in spark.read.parquet(quarantine).collect()] == [2]


def test_ranges_hold_every_id_and_little_else(spark):
    ids = [3, *range(1000, 1100), *range(5_000_000, 9_000_000, 100_000), 10 ** 12]
    found = id_ranges(spark.createDataFrame([(i,) for i in ids], "id long"), "id")
    assert len(found) <= ID_RANGES and all(any(low <= i <= high for low, high in found) for i in ids)
    assert sum(high - low for low, high in found) < 10 ** 7
    assert id_ranges(spark.range(0), "id") == [] and id_ranges(spark.range(7, 8), "id") == [(7, 7)]


def test_large_batches_merge_once_too(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_MAX_ROWS", 2)
    path = str(tmp_path / "table")
    merge_new_ids(spark, spark.range(0, 100, 2), path, "id")
    merge_new_ids(spark, spark.range(50, 150), path, "id")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [*range(0, 50, 2), *range(50, 150)]


def test_merge_reads_only_files_with_ids_near_the_batch(spark, tmp_path):
    path = str(tmp_path / "table")
    for start in range(0, 50_000, 10_000):
        merge_new_ids(spark, spark.range(start, start + 10_000, 1, 1), path, "id")
    batch = spark.createDataFrame([(12_345,), (49_999,), (50_001,)], "id long")
    present = present_ids(spark.read.parquet(path), batch, "id")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = present._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "And(GreaterThanOrEqual(id,12345),LessThanOrEqual(id,12345))" in plan.partition("PushedFilters: ")[2]
    assert sorted(r.id for r in present.collect()) == [12_345, 49_999]
    merge_new_ids(spark, batch, path, "id")
    assert spark.read.parquet(path).count() == 50_001
