"""Append police-community approval steps to the case log table as they
arrive, linked to the cases already loaded.

The case table is held fixed while the stream runs (a stream-static join).
Each micro-batch is linked with the same skew-safe join as the batch load
and appended as one commit that records the batch id; a replayed batch is
skipped, so with the checkpointed offsets every step is written exactly once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.times import parse_compact_seconds
from casemesh.plans.cases import case_links
from casemesh.plans.logs import jmlt_log_rows
from casemesh.plans.loads import LOGS
from casemesh.schemas import LOG_SCHEMA, SOURCE_SCHEMAS
from casemesh.session import fresh_folder
from casemesh.settings import RunContext
from casemesh.sinks.store import TableStore
from casemesh.sources.tables import Feeds

log = logging.getLogger(__name__)


def append_log_batch(store: TableStore, cases: DataFrame, stream: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if any(isinstance(m, dict) and m.get("stream") == stream and m.get("batch") == batch_id for m in store.applied(LOGS.name)):
            log.info("batch %s of %s already committed; skipped", batch_id, stream)
            return
        rows = jmlt_log_rows(batch, cases, None)
        staged = store.stage(LOGS, rows.where(F.col("create_time").isNotNull()))
        linked = staged.df.count()
        keys = cases.select(F.col("resource_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
        timed = batch.where(parse_compact_seconds("SPSJ").isNotNull())
        unlinked = timed.groupBy("LSH").agg(F.count(F.lit(1)).alias("_n")).join(keys, F.col("LSH") == F.col("_k"), "left_anti")
        without_case = int(unlinked.agg(F.sum("_n")).first()[0] or 0)
        marker = {"stream": stream, "batch": batch_id, "rows": linked, "steps_without_case": without_case}
        store.append(LOGS, staged, marker=marker)

    return apply


def run_logs_stream(spark: SparkSession, source_folder: str, cases: DataFrame, store: TableStore, checkpoint: str) -> None:
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["v_spjg"])
        .parquet(source_folder)
    )
    query = (
        stream.writeStream.foreachBatch(append_log_batch(store, cases, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def jmlt_logs_stream_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Stream the approval steps against the whole case table; return the log rows written."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    root = fresh_folder(spark, "stream")
    store = TableStore(spark, root)
    cases_folder = f"{root}/_cases"
    case_links(feeds, ctx).select("id", "resource_id").write.parquet(cases_folder)
    cases = spark.read.parquet(cases_folder)
    run_logs_stream(spark, feeds.stream_path("v_spjg"), cases, store, f"{root}/_checkpoints/logs")
    return store.read(LOGS).select(*LOG_SCHEMA.names)
