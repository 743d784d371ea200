"""Participant pipelines: the handling organisation and user of each case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import codes
from casemesh.functions.times import ts_literal
from casemesh.operators.conform import conform
from casemesh.operators.lookups import bounded_broadcast, join_org_by_place
from casemesh.plans.cases import cf_case_rows, jmlt_case_rows
from casemesh.schemas import PARTICIPANT_SCHEMA
from casemesh.settings import LoadWindow, RunContext
from casemesh.sources.tables import Feeds
from casemesh.sources.window import window_scan


def link_cf_case_unit(cases: DataFrame, ajbl: DataFrame, window: LoadWindow) -> DataFrame:
    """``(case_id, AJBH, SLDW)``: each loaded committee case with the source
    rows of its case number accepted in the same window."""
    units = window_scan(ajbl.select("AJBH", "SLDW", "SLRQ"), "SLRQ", window, "dashed").select("AJBH", "SLDW")
    keyed = cases.select(F.col("id").alias("case_id"), F.col("case_num").alias("_case_num"))
    return keyed.join(units, F.col("_case_num") == F.col("AJBH"), "inner").select("case_id", "AJBH", "SLDW")


def join_case_org(units: DataFrame, org_map: DataFrame) -> DataFrame:
    """Distinct ``(case_id, org_id)``: each case unit with every organisation at its committee's place."""
    orgs = bounded_broadcast(org_map.select(F.col("id").alias("org_id"), F.col("twh")))
    return units.join(orgs, F.col("SLDW") == F.col("twh"), "inner").select("case_id", "org_id").distinct()


def route_participant(orgs: DataFrame, site: S.SiteConfig = S.DEFAULT_SITE) -> DataFrame:
    """``(org_id, user_id)``: the handling user of every organisation."""
    return orgs.select(F.col("id").alias("org_id"), codes.route_user(F.col("id"), site).alias("user_id"))


def drop_unlinked(participants: DataFrame) -> DataFrame:
    return participants.where(F.col("case_id").isNotNull())


def cf_participant_pairs(cases: DataFrame, ajbl: DataFrame, committees: DataFrame, orgs: DataFrame, window: LoadWindow, ctx: RunContext) -> DataFrame:
    """Participant rows of the window's committee cases, repeats and unlinked rows still in."""
    units = link_cf_case_unit(cases, ajbl, window)
    org_map = bounded_broadcast(join_org_by_place(orgs, committees).select(F.col("id").alias("org_id"), "twh"))
    pairs = units.join(org_map, F.col("SLDW") == F.col("twh"), "inner")
    return conform(
        pairs,
        PARTICIPANT_SCHEMA,
        {
            "create_time": ts_literal(ctx.run_ts),
            "update_time": ts_literal(ctx.run_ts),
            "user_id": codes.route_user("org_id", ctx.site),
            "org_id": "org_id",
            "case_id": "case_id",
            "flag": 1,
        },
    )


def case_participants(cases: DataFrame, committees: DataFrame, orgs: DataFrame, ctx: RunContext) -> DataFrame:
    """The organisations at each committee case's place, for every time the case was entered.

    ``cases`` are loaded committee cases; only their id, committee and time are
    used, each combination once before the join.  Meta: source 2 and the time
    of the entry, the window a rerun replaces.  ``_first`` marks one row per
    ``(case_id, org_id)``.
    """
    entries = cases.where(F.col("id").isNotNull()).select(F.col("id").alias("case_id"), "resource_id", "create_time").distinct()
    org_map = bounded_broadcast(join_org_by_place(orgs, committees).select(F.col("id").alias("org_id"), "twh").distinct())
    pairs = entries.join(org_map, F.col("resource_id") == F.col("twh"), "inner")
    times = pairs.groupBy("case_id", "org_id").agg(F.array_sort(F.collect_set(F.struct("create_time"))).alias("times"))
    times = times.select("case_id", "org_id", F.posexplode("times").alias("_at", "_entry"))
    return conform(
        times,
        PARTICIPANT_SCHEMA,
        {
            "create_time": ts_literal(ctx.run_ts),
            "update_time": ts_literal(ctx.run_ts),
            "user_id": codes.route_user("org_id", ctx.site),
            "org_id": "org_id",
            "case_id": "case_id",
            "flag": 1,
        },
        extra={"_source": F.lit(S.SOURCE_CF), "_key": F.lit(None).cast("string"), "_ts": F.col("_entry.create_time"), "_first": F.col("_at") == 0},
    )


def cf_participant_rows(ajbl: DataFrame, committees: DataFrame, orgs: DataFrame, window: LoadWindow, ctx: RunContext) -> DataFrame:
    """One row per ``(case_id, org_id)`` of the window's committee cases."""
    cases = cf_case_rows(ajbl, committees, window, ctx)
    return case_participants(cases, committees, orgs, ctx).where("_first").drop("_first")


def jmlt_participant_rows(cases: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per distinct id of the police-community cases of a load, routed to the
    site's default organisation and user.  Meta: source 1, key ``case_id``."""
    ids = cases.select(F.col("id").alias("case_id")).where(F.col("case_id").isNotNull()).distinct()
    site = ctx.site
    return conform(
        ids,
        PARTICIPANT_SCHEMA,
        {
            "create_time": ts_literal(ctx.run_ts),
            "update_time": ts_literal(ctx.run_ts),
            "user_id": site.jmlt_user_id,
            "org_id": site.jmlt_org_id,
            "case_id": "case_id",
            "flag": 1,
        },
        extra={"_source": F.lit(S.SOURCE_JMLT), "_key": F.col("case_id").cast("string"), "_ts": ts_literal(ctx.run_ts)},
    )


# ------------------------------------------------------------------ jobs
def cf_participants_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    rows = cf_participant_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, f.t_organization, window, ctx)
    return rows.select(*PARTICIPANT_SCHEMA.names)


def drop_unlinked_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window, ctx)
    pairs = cf_participant_pairs(cases, f.t_sjkj_rmtj_ajbl, f.t_twh_code, f.t_organization, window, ctx)
    return drop_unlinked(pairs)


def jmlt_participants_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = jmlt_case_rows(f.v_sjxx, f.t_manage_jmlt_jf_code, window, ctx)
    return jmlt_participant_rows(cases, ctx).select(*PARTICIPANT_SCHEMA.names)


def link_cf_case_unit_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window, ctx)
    return link_cf_case_unit(cases, f.t_sjkj_rmtj_ajbl, window)


def join_case_org_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window, ctx)
    units = link_cf_case_unit(cases, f.t_sjkj_rmtj_ajbl, window)
    return join_case_org(units, join_org_by_place(f.t_organization, f.t_twh_code))


def join_org_by_place_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return join_org_by_place(f.t_organization, f.t_twh_code)


def route_participant_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_participant(Feeds(spark, folder).t_organization)
