"""Where jobs keep durable intermediate data.

Jobs that cut lineage, keep streaming progress or write outputs need a
folder every executor can reach. The cluster names it in the session
setting ``spark.checkpoint.dir``; this module reads it from the session. On a
cluster it never falls back to a machine-local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: Rows in a file of a gathered checkpoint.
FILE_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    In local mode every executor runs on this machine, so an unset folder
    is replaced by a fresh one here; on a cluster it must be set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by all executors")
    return root


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the session's checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "lineage"))


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executor
    that computed it.
    """
    ensure_context_checkpoint(spark)
    return df.checkpoint(eager=True)


def gathered(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``checkpointed`` in as few files as the rows need, but one for each core.

    A checkpoint has a file for each partition, so a small table that comes
    out of a shuffle can take hundreds of nearly empty ones. On a local disk
    Spark's executors start a process for each file, to set its permissions.
    The rows are computed in all partitions and held by the executors until
    they are written.
    """
    held = df.persist()
    try:
        files = max(spark.sparkContext.defaultParallelism, -(-held.count() // FILE_ROWS))
        return checkpointed(spark, held.coalesce(files))
    finally:
        held.unpersist()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder, for outputs that must survive a restart."""
    return os.path.join(checkpoint_root(spark), "cadence", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint folder for one run's scratch data."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")
