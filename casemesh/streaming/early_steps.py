"""Link approval steps to their cases while both arrive as streams.

A step may arrive before its case and then waits for it.  Linking is a
stream-to-stream semi join, so a case with many versions takes each of its
steps once; steps whose wait ran out are what an outer join leaves unmatched.
Known cases stay in the state for good, as a step may come at any later time;
steps leave it with their link or at the end of their wait.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.ids import case_id
from casemesh.functions.times import parse_compact_seconds
from casemesh.schemas import LOG_SCHEMA, SOURCE_SCHEMAS
from casemesh.session import fresh_folder
from casemesh.sources.tables import Feeds
from casemesh.streaming.clock import from_clock, to_clock

SHARES = 8  # parts that the steps of each case are dealt into, so that no long-running case fills one task


def _timed(rows: DataFrame, key: str, time: str, *more: str) -> DataFrame:
    found = rows.select(F.col(key), parse_compact_seconds(time).alias("time"), *more).where(F.col(key).isNotNull() & F.col("time").isNotNull())
    return found.withColumn("time", to_clock("time"))


def _sides(steps: DataFrame, cases: DataFrame, max_delay: str, wait_days: int) -> tuple[DataFrame, DataFrame, Column]:
    """Steps, case versions and the test that a step belongs to a case.

    A step's event time is the end of its wait: Spark frees a row's state by
    its event time.  The second makes rows that are late by exactly
    ``max_delay`` count."""
    steps = _timed(steps, "LSH", "SPSJ", "CZMC", "UUID").withColumn("share", F.pmod(F.xxhash64("UUID", "time"), F.lit(SHARES)))
    steps = steps.withColumn("until", F.timestamp_seconds(F.unix_seconds("time") + wait_days * 86400))
    steps = steps.withWatermark("until", f"{max_delay} {24 * wait_days} hours 1 second")
    cases = _timed(cases, "ID", "GXSJ").withColumnRenamed("time", "case_time").withWatermark("case_time", f"{max_delay} 1 second")
    cases = cases.withColumn("case_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return steps, cases, (F.col("LSH") == F.col("ID")) & (F.col("share") == F.col("case_share")) & (F.col("case_time") <= F.col("until"))


def linked_steps(steps: DataFrame, cases: DataFrame, max_delay: str = "2 days", wait_days: int = 30) -> DataFrame:
    """Log rows of the steps whose case is known, or becomes known within ``wait_days`` of the step.

    Both inputs are streams whose rows arrive at most ``max_delay`` after their
    own time, otherwise in any order.  Repeated steps are kept.  Rows without a
    key or a readable time are ignored.
    """
    left, right, match = _sides(steps, cases, max_delay, wait_days)
    time = from_clock("time")
    return left.join(right, match, "left_semi").select(
        F.lit(None).cast("long").alias("id"), time.alias("create_time"), time.alias("update_time"),
        case_id(F.lit(S.SOURCE_JMLT), F.col("LSH")).alias("case_id"), F.col("CZMC").alias("log_description"),
    )


def expired_steps(steps: DataFrame, cases: DataFrame, max_delay: str = "2 days", wait_days: int = 30) -> DataFrame:
    """The steps whose case did not arrive within ``wait_days``, once that is certain."""
    left, right, match = _sides(steps, cases, max_delay, wait_days)
    return left.join(right, match, "left").where("ID is null").select("UUID", "LSH", "CZMC", from_clock("time").alias("step_time"))


def append_available(rows: DataFrame, output: str, checkpoint: str) -> None:
    """Process what the streams behind ``rows`` hold now, appending the result to Parquet files in ``output``.

    Offsets and state are in ``checkpoint`` and the files of each batch are
    listed in ``output`` as one step, so a restart neither loses nor repeats rows.
    """
    query = rows.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    query.outputMode("append").trigger(availableNow=True).start().awaitTermination()


def run_early_steps(spark: SparkSession, steps_path: str, cases_path: str, root: str, max_delay: str = "2 days", wait_days: int = 30) -> None:
    """Bring the tables ``linked`` and ``expired`` below ``root`` up to date with all files there are now."""
    for name, job in (("linked", linked_steps), ("expired", expired_steps)):
        steps = spark.readStream.schema(SOURCE_SCHEMAS["v_spjg"]).parquet(steps_path)
        cases = spark.readStream.schema(SOURCE_SCHEMAS["v_sjxx"]).parquet(cases_path)
        append_available(job(steps, cases, max_delay, wait_days), f"{root}/{name}", f"{root}/_checkpoints/{name}")


def early_steps_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both tables, all files in one batch so that no row is late; return the linked log rows."""
    feeds, root = Feeds(spark, folder), fresh_folder(spark, "early-steps")
    run_early_steps(spark, feeds.stream_path("v_spjg"), feeds.stream_path("v_sjxx"), root)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/linked")
