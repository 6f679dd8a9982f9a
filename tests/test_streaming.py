"""Streaming jobs: re-sends across batches, late rows and restarts.  Rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from storecast.streaming import jobs
from tests.tables import POS_SALES, sale

LATE = dt.datetime(2023, 4, 20, 6, 0)


def land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=POS_SALES), os.path.join(folder, name))


def daily_store_sales(spark, folder):
    """Ingest what has landed, then bring the daily sales up to date; returns the finished aggregate query."""
    table, quarantine = f"{folder}/sales", f"{folder}/quarantine"
    jobs.start_sales_ingest(spark, f"{folder}/in", table, quarantine, f"{folder}/ingest").awaitTermination()
    query = jobs.start_daily_store_sales(spark, table, f"{folder}/out", f"{folder}/ckpt")
    query.awaitTermination()
    return query


def test_daily_store_sales_survive_restart_and_resends(spark, tmp_path):
    land(f"{tmp_path}/in", "b1.parquet", [sale(1, "2023-03-01", 7, 10), sale(2, "3/1/2023", 7, 5),
                                          sale(3, "bad", 7, 50), sale(4, None, 7, 1)])
    daily_store_sales(spark, tmp_path)
    land(f"{tmp_path}/in", "b2.parquet", [sale(1, "2023-03-01", 7, 10), sale(5, "2023-03-01", 7, 2, LATE),
                                          sale(6, "2023-03-02", 8, None, LATE), *(sale(i, "2023-03-02", 8, 1) for i in range(7, 40))])
    query = daily_store_sales(spark, tmp_path)
    got = sorted(tuple(r) for r in jobs.read_current(spark, f"{tmp_path}/out", ["store_key", "ds"]).collect())
    assert got == [(7, dt.date(2023, 3, 1), 17.0, 3), (8, dt.date(2023, 3, 2), 33.0, 34)]
    assert [r.line_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [3]
    # The state holds the two store-days, not the tickets.
    states = [op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]]
    assert states and max(states) == 2


def test_store_directory_counts_tickets_in_quarantine(spark, tmp_path):
    table, quarantine, out = (f"{tmp_path}/{n}" for n in ("sales", "quarantine", "out"))
    land(f"{tmp_path}/in", "b1.parquet", [sale(4, "bad", 7, 1), sale(5, None, 7, 1), sale(5, None, 7, 1), sale(6, "2023-03-01", None, 1)])
    jobs.start_sales_ingest(spark, f"{tmp_path}/in", table, quarantine, f"{tmp_path}/ingest").awaitTermination()
    jobs.start_store_directory(spark, table, quarantine, out, f"{tmp_path}/ckpt").awaitTermination()
    assert [tuple(r) for r in jobs.read_current(spark, out, ["store_key"]).collect()] == [(7, 4, 2)]


def test_ingest_stream_quarantines_and_merges_once(spark, tmp_path):
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    table, quarantine = str(tmp_path / "sales"), str(tmp_path / "q")
    land(landing, "b1.parquet", [sale(1, "2023-03-01", 7, 10), sale(2, "TBD", 7, 5)])
    jobs.start_sales_ingest(spark, landing, table, quarantine, ckpt).awaitTermination()
    land(landing, "b2.parquet", [sale(1, "2023-03-01", 7, 10), sale(3, "4/9/2021", None, 1)])
    jobs.start_sales_ingest(spark, landing, table, quarantine, ckpt).awaitTermination()
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 3]
    assert [r.business_date for r in spark.read.parquet(quarantine).collect()] == ["TBD"]


def test_ingest_reads_landed_tickets_once(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "sales", "q", "ckpt")]
    for name, rows in (("b1.parquet", [sale(1, "2023-03-01", 7, 10), sale(2, "TBD", 7, 5)]),
                       ("b2.parquet", [sale(2, "TBD", 7, 5), sale(3, "2023-03-01", 7, 10), sale(4, "n/a", 7, 5)])):
        land(paths[0], name, rows)
        query = jobs.start_sales_ingest(spark, *paths)
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(rows)
    assert sorted(r.line_id for r in spark.read.parquet(paths[2]).collect()) == [2, 4]


def test_compacted_log_gives_the_same_current_result(spark, tmp_path):
    out, compacted = str(tmp_path / "out"), str(tmp_path / "compacted")
    land(f"{tmp_path}/in", "b1.parquet", [sale(1, "2023-03-01", 7, 10), sale(2, "2023-03-02", 8, 4)])
    daily_store_sales(spark, tmp_path)
    jobs.compact_changes(spark, out, ["store_key", "ds"], compacted)
    land(f"{tmp_path}/in", "b2.parquet", [sale(1, "2023-03-01", 7, 10), sale(3, "2023-03-01", 7, 5, LATE)])
    daily_store_sales(spark, tmp_path)
    keys = ["store_key", "ds"]
    plain = sorted(tuple(r) for r in jobs.read_current(spark, out, keys).collect())
    folded = sorted(tuple(r) for r in jobs.read_current(spark, out, keys, compacted).collect())
    assert plain == folded == [(7, dt.date(2023, 3, 1), 15.0, 2), (8, dt.date(2023, 3, 2), 4.0, 1)]
    jobs.compact_changes(spark, out, keys, compacted)
    again = sorted(tuple(r) for r in jobs.read_current(spark, out, keys, compacted).collect())
    assert again == plain
