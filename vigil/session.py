"""Session set-up, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor. Service and
# date dimensions stay far below it; beyond it the join falls back to a
# shuffle join, where adaptive execution can still split skewed keys.
BROADCAST_MAX_ROWS = 200_000


def build_session(master: str = "local[*]", app_name: str = "vigil", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way every job here expects to run."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Checkpoint files go once no plan refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; a
    missing setting is an error there. In local mode, where driver and
    executors share one machine, a fresh temporary folder is set when none is
    configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="vigil-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/vigil-{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    A stage written this way is computed once, survives the loss of any
    executor, and gives the planner the table's real size, so that later joins
    broadcast it only when it is small and split skewed keys otherwise. It takes
    a fraction of the room of a checkpoint, and readers take only their columns.
    The folder stays as long as results may read it; expire the checkpoint
    folder as you would for any job's checkpoints.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, from a bounded scan (``limit``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, so that a
    dimension that grows past the bound is joined by shuffle instead of being shipped
    to every executor.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
