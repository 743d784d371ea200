"""One alert whenever an open police-community case has seen no progress for some days.

Versions and approval steps of a case form sessions: a session ends once no
event follows within the silent time.  Spark closes it as the watermark
passes, which is when the alert is due.  The status then comes from the
session's newest version or, where it has steps only, from the case's last
known status, which is all that is kept of a case between its sessions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.times import parse_compact_seconds
from casemesh.plans.cases import CASE_COLUMNS, jmlt_case_versions
from casemesh.schemas import SOURCE_SCHEMAS, ddl
from casemesh.session import fresh_folder
from casemesh.settings import RunContext
from casemesh.sinks.store import TableSpec, TableStore
from casemesh.sources.tables import Feeds
from casemesh.streaming.cases_stream import applied
from casemesh.streaming.clock import from_clock, to_clock

CLOSED = 3
ALERTS = TableSpec("silent_case_alerts", ddl("case_key string, silent_since timestamp_ntz, status int"))
STATUSES = TableSpec("silent_case_statuses", ddl("case_key string, status int"), keyed_sources=(S.SOURCE_JMLT,))


def silent_periods(steps: DataFrame, cases: DataFrame, tags: DataFrame, ctx: RunContext, silent_days: int = 30, max_delay: str = "2 days") -> DataFrame:
    """Starts of silent periods: case_key, silent_since and newest, the case's newest version since the period before.

    ``steps`` and ``cases`` are streams whose rows arrive at most ``max_delay``
    after their own time, otherwise in any order.  A period is silent if no
    event follows ``silent_since`` up to and including ``silent_days`` later.
    Rows without a key or a readable time are ignored.
    """
    version = F.struct("update_time", *(c for c in CASE_COLUMNS if c != "update_time"))
    versions = jmlt_case_versions(cases, tags, None, ctx).select(F.col("resource_id").alias("case_key"), F.col("update_time").alias("time"), version.alias("newest"))
    moves = steps.select(F.col("LSH").alias("case_key"), parse_compact_seconds("SPSJ").alias("time"))
    events = versions.unionByName(moves, allowMissingColumns=True).where("case_key is not null and time is not null")
    events = events.withColumn("time", to_clock("time")).withWatermark("time", max_delay)
    # hours, as the length of a day depends on the time zone; times are whole
    # seconds, so with a microsecond more an event at the very end still counts
    session = F.session_window("time", f"{24 * silent_days} hours 1 microsecond")
    ended = events.groupBy(session, "case_key").agg(F.max("time").alias("last"), F.max("newest").alias("newest"))
    return ended.select("case_key", from_clock("last").alias("silent_since"), "newest")


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Plan queries on a finished micro-batch adaptively.

    Spark turns that off in a stream's session, as the stream's state must keep
    its partitions.  Without it, the store's rows aren't brought together by
    partition, and every task writes a file of its own to each of them."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def add_alerts(store: TableStore, stream: str):
    """The ``foreachBatch`` function: alert for the periods of cases not closed, then keep the newest statuses.

    Both tables record the batch.  A batch replayed after a restart takes up
    where it broke off, and the statuses are still those before it if its
    alerts are missing."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        with adaptive_plans(batch.sparkSession):
            add(batch, batch_id)

    def add(batch: DataFrame, batch_id: int) -> None:
        marker = {"stream": stream, "batch": batch_id}
        meta = {"_source": F.lit(S.SOURCE_JMLT), "_key": F.col("case_key"), "_ts": F.col("silent_since")}
        periods = batch.select("case_key", "silent_since", F.when(F.col("newest").isNotNull(), F.struct("newest.status")).alias("found")).withColumns(meta).persist()
        if not applied(store, ALERTS.name, stream, batch_id):
            before = store.read(STATUSES).select("case_key", F.struct("status").alias("known"))
            latest = F.last("found", ignorenulls=True).over(Window.partitionBy("case_key").orderBy("silent_since"))
            status = F.coalesce(latest, F.col("known"))["status"]
            alerts = periods.join(before, "case_key", "left").withColumn("status", status).where(~F.col("status").eqNullSafe(F.lit(CLOSED)))
            store.append(ALERTS, alerts.select(*ALERTS.stored_schema.names), marker)
        if not applied(store, STATUSES.name, stream, batch_id):
            known = periods.where("found is not null").withColumn("status", F.col("found.status"))
            store.upsert_rows(STATUSES, known.select(*STATUSES.stored_schema.names), ["_ts"], marker)
        periods.unpersist()

    return apply


def run_silent_cases(
    spark: SparkSession, steps_path: str, cases_path: str, tags: DataFrame, store: TableStore, checkpoint: str, ctx: RunContext, silent_days: int = 30, max_delay: str = "2 days"
) -> None:
    """Process all files there are now, then stop; the alerts are in the store's table ``ALERTS``."""
    steps = spark.readStream.schema(SOURCE_SCHEMAS["v_spjg"]).parquet(steps_path)
    cases = spark.readStream.schema(SOURCE_SCHEMAS["v_sjxx"]).parquet(cases_path)
    periods = silent_periods(steps, cases, tags, ctx, silent_days, max_delay)
    query = periods.writeStream.foreachBatch(add_alerts(store, checkpoint)).option("checkpointLocation", checkpoint)
    query.outputMode("append").trigger(availableNow=True).start().awaitTermination()


def stalled_case_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both tables, all files in one batch so that no row is late; return the alerts."""
    feeds, root = Feeds(spark, folder), fresh_folder(spark, "silent-cases")
    store = TableStore(spark, root)
    run_silent_cases(spark, feeds.stream_path("v_spjg"), feeds.stream_path("v_sjxx"), feeds.t_manage_jmlt_jf_code, store, f"{root}/_checkpoints/alerts", S.standard_context(spark))
    return store.read(ALERTS)
