"""Files that tasks write themselves: archives and token files in a shared folder.

The folder must be reachable from every executor.  It may be a plain path or a
URI of any store pyarrow can open (``file:``, ``hdfs:``, ``s3:``, ``gs:``).

A task that runs again after a lost executor, or twice under speculation,
writes under a new name each time.  Only the names that successful tasks return
are listed in the folder's manifest, a small Parquet table with one row per
file, so leftovers of failed tasks are never read.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    return pafs.FileSystem.from_uri(uri)


def new_part(fs: pafs.FileSystem, path: str, partition: int, suffix: str) -> str:
    """A fresh file name in ``path`` for one attempt of one task."""
    fs.create_dir(path, recursive=True)
    return f"part-{partition:05d}-{uuid.uuid4().hex}{suffix}"


def write_manifest(parts: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the files, keep what they return, and read it back."""
    parts.write.parquet(f"{folder}/manifest")
    return read_manifest(parts.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per committed file of ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def one_file_per_task(manifest: DataFrame) -> DataFrame:
    """Deal the manifest's rows evenly over tasks, one file each."""
    return manifest.repartition(max(1, manifest.count()))
