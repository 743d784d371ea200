"""Cutting a plan's lineage at a reliable checkpoint in the shared folder, and freeing what finished steps left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemesh.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the session's checkpoint folder, so lost executors repeat no earlier work."""
    work_root(df.sparkSession)
    return df.checkpoint()


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files, and checkpoints where it is set to, of results that are out of use.

    Spark does so when the driver's JVM collects garbage.  A driver with memory
    to spare may not for half an hour, while each step of a loop fills disks.
    """
    spark.sparkContext._jvm.System.gc()
