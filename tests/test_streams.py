"""Streaming loads: same rows as the batch loads, and a restart repeats nothing."""

import uuid

from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.plans.cases import CASE_COLUMNS, jmlt_case_rows, jmlt_upserted
from casemesh.plans.loads import CASES
from casemesh.session import work_root
from casemesh.sinks.store import TableStore
from casemesh.sources.tables import Feeds
from casemesh.streaming.cases_stream import run_cases_stream

from conftest import data_dir

CTX = S.RunContext.for_run_date(S.STANDARD_RUN_DATE)


def test_case_stream_equals_batch_upsert_and_restart_is_idempotent(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    root = f"{work_root(spark)}/stream-{uuid.uuid4().hex[:8]}"
    store = TableStore(spark, root)
    checkpoint = f"{root}/_checkpoints/cases"
    run_cases_stream(spark, feeds.stream_path("v_sjxx"), feeds.t_manage_jmlt_jf_code, store, checkpoint, CTX)
    first = sorted(tuple(r) for r in store.read(CASES).collect())
    # the same checkpoint: nothing new to read, nothing written twice
    run_cases_stream(spark, feeds.stream_path("v_sjxx"), feeds.t_manage_jmlt_jf_code, store, checkpoint, CTX)
    assert sorted(tuple(r) for r in store.read(CASES).collect()) == first

    batch = jmlt_case_rows(feeds.v_sjxx, feeds.t_manage_jmlt_jf_code, None, CTX).where(F.col("update_time").isNotNull())
    expected = sorted(tuple(r) for r in jmlt_upserted(batch).select(*CASE_COLUMNS).collect())
    assert first == expected
