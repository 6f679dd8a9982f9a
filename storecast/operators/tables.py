"""Writing result tables so that a rerun or a restart never loses or repeats rows.

Fact tables grow by merging batches keyed by an id: ids already present are
found with a broadcast of a small batch's ids probing one column of the table,
so the table itself is not shuffled, and only new rows are appended.  A batch
too large for that is compared with the probed ids directly.
The probe reads only the parts of the table whose ids lie where the batch's do:
the batch's ids are covered by a few ranges, which Parquet compares with the
bounds it keeps of each row group.  So a batch of new tickets with some re-sent
old ones costs little more than its own size, however large the table is.
Spark's commit protocol makes each append all-or-nothing, so a batch that
failed halfway is simply merged again.

Derived tables (dimensions, models, forecasts, metrics) are written whole as
numbered snapshot folders; readers take the newest committed one.  A write
never replaces an existing folder, so reruns keep history and nothing a
caller owns is deleted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.session import BROADCAST_MAX_ROWS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark table (its ``_SUCCESS`` marker)."""
    fs, jpath = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")
    return bool(fs.exists(jpath)) and bool(fs.exists(marker))


def merge_new_ids(spark: SparkSession, batch: DataFrame, path: str, key: str,
                  partition_by: list[str] | None = None, ids: DataFrame | None = None) -> None:
    """Append the rows of ``batch`` whose ``key`` is not in the table at ``path`` yet.

    ``batch`` must hold one row per key, a whole number.  It is computed once and
    kept in the checkpoint folder while it is compared, unless ``ids`` gives its
    keys (repeated ones too) from rows that are kept already.  The table is Parquet,
    optionally partitioned, and is created on first use.
    """
    if _has_files(spark, path):
        if ids is None:
            batch = batch.checkpoint(eager=True)
            ids = batch.select(key)
        batch = batch.join(present_ids(spark.read.parquet(path), ids, key), key, "left_anti")
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Ranges that cover a batch's ids, at most.
ID_RANGES = 32


def _stretches(ids: DataFrame, key: str) -> list[tuple[int, int, int]]:
    """Least id, greatest id and number of ids in each of ``ID_RANGES`` squared equal stretches that has any, ascending.

    So the driver gets a bounded number of rows.
    """
    least, greatest = ids.agg(F.min(key), F.max(key)).first()
    if least is None:
        return []
    width = (greatest - least) // ID_RANGES ** 2 + 1
    stretches = ids.groupBy(F.floor((F.col(key) - least) / width)).agg(F.min(key), F.max(key), F.count(key))
    return sorted((low, high, n) for _, low, high, n in stretches.collect())


def _ranges(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])[:ID_RANGES - 1]
    bounds = [0, *sorted(gaps), len(spans)] if spans else []
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(bounds, bounds[1:])]


def id_ranges(ids: DataFrame, key: str) -> list[tuple[int, int]]:
    """Up to ``ID_RANGES`` ascending ranges that hold every id, apart from each other at the widest gaps."""
    return _ranges(_stretches(ids, key))


def present_ids(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ids of ``table`` in the ranges of ``ids``, so all that both have.

    Few ``ids`` are sent to the scan, which then gives no others.
    """
    spans = _stretches(ids, key)
    near = reduce(or_, (F.col(key).between(low, high) for low, high in _ranges(spans)), F.lit(False))
    found = table.where(near).select(key)
    few = sum(n for _, _, n in spans) <= BROADCAST_MAX_ROWS
    return found.join(F.broadcast(ids), key, "left_semi") if few else found


def _has_files(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    # A write that was killed leaves its working folder, whose name marks it as hidden.
    return any(st.getPath().getName()[0] not in "_." for st in fs.listStatus(jpath))


def _version_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """Snapshot numbers under ``root`` mapped to whether the snapshot is committed."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return {}
    out = {}
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            out[int(name[1:])] = table_exists(spark, f"{root.rstrip('/')}/{name}")
    return out


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot numbers under ``root``, ascending."""
    return sorted(v for v, done in _version_folders(spark, root).items() if done)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed snapshot under ``root``, or None when there is none."""
    versions = snapshot_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v{versions[-1]:08d}")


def write_snapshot(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot under ``root`` and return its folder.

    The new number is past every existing folder, committed or not, so no
    earlier snapshot (or leftover of a failed write) is ever replaced.
    """
    existing = _version_folders(spark, root)
    nxt = max(existing, default=0) + 1
    path = f"{root.rstrip('/')}/v{nxt:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_read_snapshot(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new snapshot and return it as read back (a lineage cut)."""
    return spark.read.parquet(write_snapshot(spark, df, root))
