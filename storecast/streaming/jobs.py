"""Streaming jobs over the ticket feed, kept current as load batches land.

The feed arrives as Parquet files in a landing folder, one or more per load
batch; the file source reads them in arrival order.  Every job is
restartable from its checkpoint folder, which must be on shared storage.

* ``start_sales_ingest`` appends each micro-batch's new tickets to the typed
  sales table and its malformed-date tickets to the quarantine.  Tickets are
  merged by ``line_id`` against what the tables already hold, so a replayed
  or re-sent batch adds nothing twice.  It keeps no streaming state.
* The aggregate jobs read the typed sales table itself as a stream: each append
  of the ingest is their next input.  A ticket stands there once, so they keep
  no ticket ids; their state has one row per key of the result (on disk, in
  RocksDB).  They aggregate without a watermark, so that late tickets still
  update their day, and emit changed keys in update mode.
  Each micro-batch appends its changed rows to a log table partitioned by
  the batch id; the current result is the latest row per key
  (``read_current``).  Replaying a batch appends the same values again, so
  the result is exact after any restart.
* ``compact_changes`` folds the log into a snapshot of the current result.
  Readers given the snapshot folder start from the newest snapshot and read
  only the log partitions of later batches, so a read no longer grows with
  the whole history of the log.  The older log partitions are then no longer
  needed by readers; the job never deletes them itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storecast.functions.dates import is_invalid_date_text, parse_business_date
from storecast.operators import promotions as P
from storecast.operators.sales import MONEY_TOTAL, zero_if_null_sum
from storecast.operators.tables import merge_new_ids, read_snapshot, write_snapshot
from storecast.session import checkpoint_root, sized_broadcast
from storecast.sources.tables import POS_SALES_SCHEMA, TYPED_SALES_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COL = "_batch_id"


def read_sales_stream(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder (a path or glob of Parquet files) as a stream of raw tickets."""
    reader = spark.readStream.schema(POS_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _typed(stream: DataFrame) -> DataFrame:
    return stream.select("line_id", parse_business_date("business_date").alias("ds"),
                         "store_key", "net_sales_usd", "loaded_at",
                         F.col("business_date").alias("date_text"),
                         is_invalid_date_text("business_date").alias("date_invalid"))


def _use_disk_state(spark: SparkSession) -> None:
    # Store-days grow with the business; keep them on local disk, not in memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _default_checkpoint(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streaming/{name}"


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(BATCH_COL).parquet(path))
    return write


def _latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), BATCH_COL).alias("_v"), F.max(BATCH_COL).alias(BATCH_COL))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], BATCH_COL)


def _current_with_batch(spark: SparkSession, path: str, keys: Sequence[str],
                        compacted_root: str | None) -> DataFrame:
    log = spark.read.parquet(path)
    snap = read_snapshot(spark, compacted_root) if compacted_root else None
    if snap is None:
        return _latest_per_key(log, keys)
    upto = snap.agg(F.max(BATCH_COL)).first()[0]
    if upto is not None:
        # A literal bound on the partition column, so older batches are pruned.  The
        # snapshot's last batch may have been half written then, so it is read again.
        log = log.where(F.col(BATCH_COL) >= F.lit(upto))
    return _latest_per_key(snap.unionByName(log), keys)


def read_current(spark: SparkSession, path: str, keys: Sequence[str],
                 compacted_root: str | None = None) -> DataFrame:
    """The current result of an aggregate job: the latest logged row per key.

    With ``compacted_root``, the newest snapshot written by ``compact_changes``
    stands in for every batch it covers.
    """
    return _current_with_batch(spark, path, keys, compacted_root).drop(BATCH_COL)


def compact_changes(spark: SparkSession, path: str, keys: Sequence[str],
                    compacted_root: str) -> str:
    """Write the current result, with the batch each row came from, as a new snapshot."""
    return write_snapshot(spark, _current_with_batch(spark, path, keys, compacted_root),
                          compacted_root)


def _start_aggregate(spark: SparkSession, agg: DataFrame, name: str, out_path: str,
                     checkpoint: str | None, trigger: dict | None) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint or _default_checkpoint(spark, name))
              .foreachBatch(_append_changes(out_path)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(name).start()


def _accepted_tickets(spark: SparkSession, table_path: str, max_files: int | None) -> DataFrame:
    """The typed sales table as a stream of its appends, with ``ds`` for the business date."""
    _use_disk_state(spark)
    reader = spark.readStream.schema(TYPED_SALES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path).withColumnRenamed("business_date", "ds")


def start_daily_store_sales(spark: SparkSession, table_path: str, out_path: str,
                            checkpoint: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``(store_key, ds, y, n_rows)`` of the typed sales table current."""
    rows = _accepted_tickets(spark, table_path, max_files_per_trigger).where(
        F.col("store_key").isNotNull() & F.col("ds").isNotNull())
    agg = rows.groupBy("store_key", "ds").agg(
        zero_if_null_sum("net_sales_usd").cast("double").alias("y"),
        F.count(F.lit(1)).alias("n_rows"))
    return _start_aggregate(spark, agg, "daily_store_sales", out_path, checkpoint, trigger)


def start_daily_total_sales(spark: SparkSession, table_path: str, out_path: str,
                            checkpoint: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep business-wide ``(ds, y, n_rows)`` current; tickets without a store count."""
    rows = _accepted_tickets(spark, table_path, max_files_per_trigger).where(F.col("ds").isNotNull())
    agg = rows.groupBy("ds").agg(zero_if_null_sum("net_sales_usd").cast("double").alias("y"),
                                 F.count(F.lit(1)).alias("n_rows"))
    return _start_aggregate(spark, agg, "daily_total_sales", out_path, checkpoint, trigger)


def start_store_directory(spark: SparkSession, table_path: str, quarantine_path: str, out_path: str,
                          checkpoint: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each seen store's first ``line_id`` and ticket count current, tickets in quarantine included."""
    _use_disk_state(spark)
    tables = [_accepted_tickets(spark, table_path, max_files_per_trigger),
              read_sales_stream(spark, quarantine_path, max_files_per_trigger)]
    accepted, rejected = (t.select("store_key", "line_id") for t in tables)
    agg = accepted.union(rejected).where(F.col("store_key").isNotNull()).groupBy("store_key").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("n_rows"))
    return _start_aggregate(spark, agg, "store_directory", out_path, checkpoint, trigger)


def start_promotion_sales(spark: SparkSession, table_path: str, promotions: DataFrame,
                          out_path: str, checkpoint: str | None = None,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-promotion ticket counts and totals current.

    ``promotions`` is the typed promotion table (static); its days are joined
    to the stream of tickets on the date.
    """
    rows = _accepted_tickets(spark, table_path, max_files_per_trigger).where(
        F.col("store_key").isNotNull() & F.col("ds").isNotNull())
    days = P.promotion_days(promotions).withColumnRenamed("ds", "_promo_day")
    matched = rows.join(sized_broadcast(days), F.col("ds") == F.col("_promo_day"))
    agg = matched.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        zero_if_null_sum("net_sales_usd").cast(MONEY_TOTAL).alias("total_sales"))
    return _start_aggregate(spark, agg, "promotion_sales", out_path, checkpoint, trigger)


def start_sales_ingest(spark: SparkSession, landing: str, table_path: str,
                       quarantine_path: str, checkpoint: str | None = None,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each micro-batch's new tickets to the typed table or the quarantine."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Kept with their parsed dates, the tickets are read once for both tables.
        text = F.when(F.col("date_invalid"), F.col("date_text")).alias("date_text")
        kept = batch.select("line_id", "ds", "store_key", "net_sales_usd", "loaded_at", "date_invalid", text).checkpoint()

        # Copies are identical rows, so each side is filtered first and then
        # de-duplicated on its own columns only.
        def side(belongs: Column, date: str) -> DataFrame:
            return kept.where(belongs).select("line_id", F.col(date).alias("business_date"), "store_key",
                                              "net_sales_usd", "loaded_at")

        accepted, rejected = side(~F.col("date_invalid"), "ds"), side(F.col("date_invalid"), "date_text")
        merge_new_ids(spark, accepted.dropDuplicates(["line_id"]), table_path, "line_id", ids=accepted.select("line_id"))
        merge_new_ids(spark, rejected.dropDuplicates(["line_id"]), quarantine_path, "line_id")

    stream = _typed(read_sales_stream(spark, landing, max_files_per_trigger))
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint or _default_checkpoint(spark, "sales_ingest"))
              .foreachBatch(merge)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.queryName("sales_ingest").start()

