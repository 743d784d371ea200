"""People pipelines: parties of both feeds into the unified people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import codes, protect
from casemesh.functions.ages import age_from_id
from casemesh.functions.times import parse_compact_seconds, ts_literal
from casemesh.operators.conform import conform
from casemesh.operators.lookups import join_dictionary
from casemesh.plans.cases import case_links, cf_case_rows
from casemesh.schemas import PEOPLE_SCHEMA
from casemesh.settings import LoadWindow, RunContext
from casemesh.sources.tables import Feeds
from casemesh.sources.window import window_scan


def link_cf_people(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Each committee-feed party with every loaded case whose ``case_num`` is
    its ``AJBH``; parties of cases not loaded drop."""
    linked = cases.select(
        F.col("id").alias("case_id"), F.col("case_num").alias("_case_num"), F.col("create_time").alias("case_create_time")
    )
    return parties.join(linked, F.col("AJBH") == F.col("_case_num"), "inner").drop("_case_num")


def link_jmlt_people(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Each police-community party with every case whose ``resource_id`` is its
    ``AJID``; parties without a loaded case stay once with NULL ``case_id``."""
    linked = cases.select(F.col("id").alias("case_id"), F.col("resource_id").alias("_rid"))
    return parties.join(linked, F.col("AJID") == F.col("_rid"), "left").drop("_rid")


def cf_people_rows(parties: DataFrame, cases: DataFrame, dictionary: DataFrame, ctx: RunContext) -> DataFrame:
    """Committee-feed parties of the given cases, protected, with meta.

    ``cases`` are the committee cases of the load; parties pair with them by
    case number and with the ethnicity dictionary (misses drop).  ID numbers
    and phones are encrypted, each with its own seed.  Meta: source 2 and
    the parent case's ``create_time``, which decides the window a rerun
    replaces.
    """
    linked = link_cf_people(parties, cases)
    with_nation = join_dictionary(linked, dictionary, on="MZ")
    return conform(
        with_nation,
        PEOPLE_SCHEMA,
        {
            "create_time": ts_literal(ctx.run_ts),
            "update_time": ts_literal(ctx.run_ts),
            "clazz": codes.party_role("DSRDW", on_null=0),
            "type": codes.to_int("DSRLX"),
            "name": "XMMC",
            "identity_type": codes.identity_type("DSRZJLX"),
            "identity_num": protect.encrypt("DSRZJHM", ctx.id_seed),
            "phone": protect.encrypt("DSRLXDH", ctx.phone_seed),
            "place_detail": "DSRDZ",
            "age": age_from_id("NL", ctx.as_of).cast("string"),
            "nation": "DM",
            "case_id": "case_id",
        },
        extra={"_source": F.lit(S.SOURCE_CF), "_key": F.lit(None).cast("string"), "_ts": F.col("case_create_time")},
    )


def jmlt_people_rows(parties: DataFrame, cases: DataFrame, dictionary: DataFrame, window: LoadWindow, ctx: RunContext) -> DataFrame:
    """Police-community parties updated in ``window``, linked where their case is loaded.

    ID numbers stay in clear and phones are only Base64-encoded: that is
    this feed's stored format (:func:`protect_jmlt_people` applies the
    committee feed's encryption instead).  Meta: source 1, the party ``ID``
    as key and the parsed ``GXSJ`` as version.
    """
    rows = window_scan(parties, "GXSJ", window, "compact", parsed="_gxsj")
    linked = link_jmlt_people(rows, cases)
    with_nation = join_dictionary(linked, dictionary, on="MZ")
    return conform(
        with_nation,
        PEOPLE_SCHEMA,
        {
            "create_time": parse_compact_seconds("CJSJ"),
            "update_time": ts_literal(ctx.run_ts),
            "clazz": codes.party_role("RYLB", on_null=None),
            "type": 0,
            "name": "GXRXM",
            "identity_type": codes.identity_type("GXRZJLX"),
            "identity_num": "GXRZJH",
            "gender": codes.gender("GXRXB"),
            "phone": protect.encode("GXRLXFS"),
            "place_detail": "GXRDZ",
            "age": age_from_id("GXRZJH", ctx.as_of).cast("string"),
            "nation": "DM",
            "position": "ZY",
            "case_id": "case_id",
        },
        extra={"_source": F.lit(S.SOURCE_JMLT), "_key": F.col("ID"), "_ts": F.col("_gxsj")},
    )


# ------------------------------------------------------------------ jobs
def cf_people_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Parties of the committee cases loaded for the window, protected."""
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window, ctx)
    return cf_people_rows(f.t_sjkj_rmtj_ajdsr, cases, f.v_zd, ctx).select(*PEOPLE_SCHEMA.names)


def jmlt_people_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Police-community parties updated in the window, against the whole case table."""
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = case_links(f, ctx)
    return jmlt_people_rows(f.v_sjgxr, cases, f.v_zd, window, ctx).select(*PEOPLE_SCHEMA.names)


def link_cf_people_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    cases = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window, ctx)
    return link_cf_people(f.t_sjkj_rmtj_ajdsr.select("AJBH", "XMMC"), cases).select(
        "AJBH", "XMMC", "case_id", "case_create_time"
    )


def link_jmlt_people_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    cases = case_links(f, ctx or S.standard_context(spark))
    return link_jmlt_people(f.v_sjgxr.select("ID", "AJID"), cases).select("ID", "AJID", "case_id")


def protect_jmlt_people(parties: DataFrame, ctx: RunContext) -> DataFrame:
    """Police-community ID numbers and phones encrypted as the committee feed's are."""
    return parties.select(
        "ID",
        protect.encrypt("GXRZJH", ctx.id_seed).alias("identity_num"),
        protect.encrypt("GXRLXFS", ctx.phone_seed).alias("phone"),
    )


def protect_jmlt_people_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    return protect_jmlt_people(f.v_sjgxr, ctx or S.standard_context(spark))
