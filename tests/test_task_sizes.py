"""Tasks that keep ticket ids in memory get a bounded number of tickets, however large the feed is."""

from __future__ import annotations

import re

import pytest

from storecast import session
from storecast.plans.forecasts.nightly import summed_table
from storecast.plans.ingest.csv_import import row_differences
from storecast.plans.ingest.jobs import ingest_sales_feed
from storecast.plans.sales import reports as sales
from storecast.sources import read_pos_sales
from tests.test_plans import plan_text


@pytest.fixture
def n_tasks(spark, odd_dir, monkeypatch) -> int:
    """Tasks that the feed needs when each may hold 20 tickets."""
    monkeypatch.setattr(session, "TASK_MAX_ROWS", 20)
    n = -(-read_pos_sales(spark, odd_dir).count() // 20)
    assert n > int(spark.conf.get("spark.sql.shuffle.partitions"))
    return n


def test_partitions_follow_the_rows(spark):
    assert session.sized_partitions(spark, 0) == session.sized_partitions(spark, 60_000) == 1
    assert session.sized_partitions(spark, 400_000) == int(spark.conf.get("spark.sql.shuffle.partitions")) == 8
    assert session.sized_partitions(spark, 400_000_001) == 801


def test_ingest_writes_a_file_per_bounded_task(spark, odd_dir, tmp_path, n_tasks):
    ingest_sales_feed(spark, odd_dir, str(tmp_path))
    assert len(list((tmp_path / "sales").glob("*.parquet"))) > n_tasks / 2


def test_nightly_sums_are_kept_by_bounded_tasks(spark, tmp_path, n_tasks):
    path = str(tmp_path / "sales")
    spark.range(20 * n_tasks).selectExpr("id AS line_id", "id % 3 AS store_key", "DATE'2023-03-01' AS business_date",
                                         "CAST(2 AS DECIMAL(18, 4)) AS net_sales_usd").write.parquet(path)
    sums = summed_table(spark, path)
    assert re.search(rf"hashpartitioning\(line_id#\d+L?, {n_tasks}\), REPARTITION_BY_NUM", plan_text(sums))
    assert sum(r.net_sales_usd for r in sums.collect()) == 40 * n_tasks


def test_timeline_is_ranked_by_bounded_tasks(spark, odd_dir, n_tasks):
    assert sales.store_sales_timeline(spark, odd_dir).rdd.getNumPartitions() > n_tasks / 2


def test_differences_are_counted_by_bounded_tasks(spark, n_tasks):
    rows = spark.range(5).selectExpr("id", "id % 2 AS odd")
    found = row_differences(rows, rows.where("id > 0"), 20 * n_tasks)
    assert f", {n_tasks}), REPARTITION_BY_NUM" in plan_text(found)
    assert [tuple(r) for r in found.collect()] == [(0, 0, 1, 0)]
