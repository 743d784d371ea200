"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should use with these jobs.  Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions and
# turns joins whose side turns out small into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # shuffle partitions of about 256 MB after coalescing; start wide so that
    # a full-span load over many terabytes still gets small enough tasks
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    # streams combine the events of a session before they shuffle them
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and staging: ``spark.checkpoint.dir``.

    On a cluster it must be set to a folder every executor can reach.  Only a
    local session without it gets a fresh temporary folder, set as the
    checkpoint folder for the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running casemesh jobs")
    root = tempfile.mkdtemp(prefix="casemesh-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run's output."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
