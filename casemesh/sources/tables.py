"""Named raw tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemesh.schemas import SOURCE_SCHEMAS

RAW_TABLES = tuple(SOURCE_SCHEMAS)


class Feeds:
    """Access to the raw tables of one deployment folder.

    Table names match ignoring case.  Reads are lazy and column pruning and
    filter pushdown reach the Parquet scan, so a job that uses three columns
    of an 85-column table reads only those three.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name.lower()}.parquet"

    def stream_path(self, name: str) -> str:
        """The table's path for a stream, which takes a table of one file only as a pattern."""
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.lower() in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


def feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(spark, folder)
