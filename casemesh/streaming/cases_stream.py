"""Keep the unified case table current from the police-community case feed
read as a stream of row versions.

Each micro-batch is mapped exactly as the batch load maps it and upserted
into the stored case table on ``(case_source, resource_id)``: the newest
``update_time`` wins, ties go to the greatest row.  That rule does not
depend on arrival order or batching, so rows may come in any order.  Each
commit records the stream's batch id; a batch replayed after a restart finds
its id committed and is skipped, so a restart neither loses nor repeats
rows, and the checkpoint keeps the source offsets.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.plans.cases import CASE_COLUMNS, jmlt_case_rows
from casemesh.plans.loads import CASE_ORDER, CASES
from casemesh.functions.times import parse_compact_seconds
from casemesh.schemas import SOURCE_SCHEMAS
from casemesh.session import fresh_folder
from casemesh.settings import RunContext
from casemesh.sinks.store import TableStore
from casemesh.sources.tables import Feeds

log = logging.getLogger(__name__)


def applied(store: TableStore, table: str, stream: str, batch_id: int) -> bool:
    """Whether a commit of the table already holds this batch of the stream."""
    return any(isinstance(m, dict) and m.get("stream") == stream and m.get("batch") == batch_id for m in store.applied(table))


def upsert_case_batch(store: TableStore, ctx: RunContext, tags: DataFrame, stream: str):
    """The ``foreachBatch`` function: map, drop rows without id or update time, upsert."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if applied(store, CASES.name, stream, batch_id):
            log.info("batch %s of %s already committed; skipped", batch_id, stream)
            return
        mapped = jmlt_case_rows(batch, tags, None, ctx)
        usable = mapped.where(F.col("resource_id").isNotNull() & F.col("update_time").isNotNull())
        staged = store.stage(CASES, usable)
        ignored = batch.where(F.col("ID").isNull() | parse_compact_seconds("GXSJ").isNull()).count()
        marker = {"stream": stream, "batch": batch_id, "ignored_rows": int(ignored)}
        store.upsert_rows(CASES, staged, CASE_ORDER, marker=marker)

    return apply


def run_cases_stream(
    spark: SparkSession,
    source_folder: str,
   
    tags: DataFrame,
    store: TableStore,
    checkpoint: str,
    ctx: RunContext,
) -> None:
    """Process every file of the table at ``source_folder`` available now, then stop."""
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["v_sjxx"])
        .parquet(source_folder)
    )
    query = (
        stream.writeStream.foreachBatch(upsert_case_batch(store, ctx, tags, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def jmlt_cases_stream_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Stream the police-community case feed into a new case table; return its source-1 rows."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    root = fresh_folder(spark, "stream")
    store = TableStore(spark, root)
    run_cases_stream(spark, feeds.stream_path("v_sjxx"), feeds.t_manage_jmlt_jf_code, store, f"{root}/_checkpoints/cases", ctx)
    return store.read(CASES).where(F.col("case_source") == S.SOURCE_JMLT).select(*CASE_COLUMNS)
