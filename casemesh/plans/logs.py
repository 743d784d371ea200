"""Log pipelines: committee-feed mediation and investigation records and
police-community approval steps into the unified case log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.operators.conform import conform
from casemesh.operators.skew import hot_key_join
from casemesh.plans.cases import case_links
from casemesh.schemas import LOG_SCHEMA
from casemesh.settings import LoadWindow, RunContext
from casemesh.sources.tables import Feeds
from casemesh.sources.window import window_scan


def union_logs(tjjl: DataFrame, dcjl: DataFrame, window: LoadWindow | None = None) -> DataFrame:
    """Mediation (``tjjl``) and investigation (``dcjl``) records stacked as
    ``(AJBH, create_time, log_description, kind)``, repeats kept.

    With a window, each table is first cut to the whole days of the window
    on its own date column.
    """
    days = window.to_days() if window is not None else None
    med = window_scan(tjjl.select("AJBH", "TJRQ", "TJJL"), "TJRQ", days, "date", parsed="create_time")
    inv = window_scan(dcjl.select("AJBH", "DCRQ", "DCJL"), "DCRQ", days, "date", parsed="create_time")
    return med.select("AJBH", "create_time", F.col("TJJL").alias("log_description"), F.lit("tjjl").alias("kind")).unionByName(
        inv.select("AJBH", "create_time", F.col("DCJL").alias("log_description"), F.lit("dcjl").alias("kind"))
    )


def link_cf_logs(records: DataFrame, cases: DataFrame, how: str = "inner") -> DataFrame:
    """Each record with every case (any feed) whose ``case_num`` is its ``AJBH``; orphans drop, or stay with ``how="left"``."""
    linked = cases.select(F.col("id").alias("case_id"), F.col("case_num").alias("_case_num"))
    return records.join(linked, F.col("AJBH") == F.col("_case_num"), how).drop("_case_num")


def link_jmlt_logs(steps: DataFrame, cases: DataFrame, how: str = "inner") -> DataFrame:
    """Each approval step with every case whose ``resource_id`` is its ``LSH``; orphans drop, or stay with ``how="left"``.

    One long-running case can own a large share of all steps, so the join
    splits hot case ids off (:func:`casemesh.operators.skew.hot_key_join`).
    """
    linked = cases.select(F.col("id").alias("case_id"), F.col("resource_id").alias("_rid"))
    return hot_key_join(steps, linked, "LSH", "_rid", how).drop("_rid")


def cf_log_rows(tjjl: DataFrame, dcjl: DataFrame, cases: DataFrame, window: LoadWindow | None, how: str = "inner") -> DataFrame:
    """Committee-feed records dated in the window's whole days, linked to their cases.

    Meta: source 2 and the record's own time (the replaced window).  With
    ``how="left"``, records without a case stay with a NULL ``case_id``."""
    linked = link_cf_logs(union_logs(tjjl, dcjl, window), cases, how)
    return conform(
        linked,
        LOG_SCHEMA,
        {"create_time": "create_time", "update_time": "create_time", "case_id": "case_id", "log_description": "log_description"},
        extra={"_source": F.lit(S.SOURCE_CF), "_key": F.lit(None).cast("string"), "_ts": F.col("create_time")},
    )


def jmlt_log_rows(spjg: DataFrame, cases: DataFrame, window: LoadWindow | None, how: str = "inner") -> DataFrame:
    """Approval steps timed in the window, linked to their cases.  Meta: source 1, step time; ``how`` as in :func:`cf_log_rows`."""
    steps = window_scan(spjg.select("LSH", "SPSJ", "CZMC"), "SPSJ", window, "compact", parsed="_spsj")
    linked = link_jmlt_logs(steps, cases, how)
    return conform(
        linked,
        LOG_SCHEMA,
        {"create_time": "_spsj", "update_time": "_spsj", "case_id": "case_id", "log_description": "CZMC"},
        extra={"_source": F.lit(S.SOURCE_JMLT), "_key": F.lit(None).cast("string"), "_ts": F.col("_spsj")},
    )


# ------------------------------------------------------------------ jobs
def union_logs_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return union_logs(f.t_sjkj_rmtj_tjjl, f.t_sjkj_rmtj_dcjl)


def link_cf_logs_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    cases = case_links(f, ctx or S.standard_context(spark))
    return link_cf_logs(union_logs(f.t_sjkj_rmtj_tjjl, f.t_sjkj_rmtj_dcjl), cases).select(
        "AJBH", "create_time", "log_description", "case_id"
    )


def link_jmlt_logs_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    cases = case_links(f, ctx or S.standard_context(spark))
    return link_jmlt_logs(f.v_spjg.select("UUID", "LSH", "SPSJ"), cases).select("UUID", "LSH", "SPSJ", "case_id")


def cf_logs_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Committee-feed records dated in the window, linked to the whole case table."""
    f = Feeds(spark, folder)
    cases = case_links(f, ctx or S.standard_context(spark))
    return cf_log_rows(f.t_sjkj_rmtj_tjjl, f.t_sjkj_rmtj_dcjl, cases, window).select(*LOG_SCHEMA.names)


def jmlt_logs_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Approval steps timed in the window, linked to the whole case table."""
    f = Feeds(spark, folder)
    cases = case_links(f, ctx or S.standard_context(spark))
    return jmlt_log_rows(f.v_spjg, cases, window).select(*LOG_SCHEMA.names)
