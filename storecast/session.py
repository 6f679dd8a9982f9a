"""Session helpers: building a session, the shared checkpoint folder, sized broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast to every task.  Beyond it the
# join falls back to a shuffle join, which adaptive execution may still turn
# into a broadcast once it has measured the real size.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that a task holds at most, on average, where it has to keep what it reads
# in memory, and the fewest that are worth a task of their own.
TASK_MAX_ROWS = 500_000
TASK_MIN_ROWS = 50_000


def build_session(app_name: str = "storecast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffles; skew-join
    handling splits oversized partitions; the session time zone is UTC so that
    dates never shift.  On a cluster, leave ``master`` unset and size the
    shuffle partitions to the data (about 128 MB of shuffle data each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming progress there, so it must be a folder
    every executor can reach (HDFS, object storage).  It is read from the
    session (or the folder given to ``SparkContext.setCheckpointDir``); a job
    never invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small.

    The count runs on the small side only.  When it exceeds ``max_rows`` the
    frame is returned unhinted, so the planner uses a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to spread per-series work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def sized_partitions(spark: SparkSession, n_rows: int) -> int:
    """Partitions for ``n_rows`` rows: as many as the session's, but never so few that a task's share grows with the rows.

    Adaptive execution sizes partitions by their compressed bytes, which says
    little about the memory that an aggregation needs for their rows.
    """
    return max(1, -(-n_rows // TASK_MAX_ROWS), min(shuffle_partitions(spark), n_rows // TASK_MIN_ROWS))
