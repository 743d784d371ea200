"""Case pipelines: committee feed, police-community feed and petition sheets
into the unified 25-column case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import codes
from casemesh.functions.ids import case_id
from casemesh.functions.times import parse_compact_minutes, parse_compact_seconds, parse_dashed_or_date, ts_literal
from casemesh.operators.addresses import resolve_addresses
from casemesh.operators.conform import conform
from casemesh.operators.dedup import distinct_rows, latest_by_key
from casemesh.operators.lookups import join_committee, join_dispute_tag
from casemesh.schemas import CASE_SCHEMA
from casemesh.settings import LoadWindow, RunContext
from casemesh.sources import sheets
from casemesh.sources.tables import Feeds
from casemesh.sources.window import window_scan

CASE_COLUMNS = CASE_SCHEMA.names
# load-meta columns carried next to the target columns until the write
META = ("_source", "_key", "_ts")

_AJBL_USED = ["AJBH", "SLRQ", "FSRQ", "SLDW", "TJJG", "JFLX", "JFJJ", "XZQH", "TJY"]
_SJXX_USED = ["ID", "AJBH", "AJXL", "FSSJ", "FSDD", "AJMS", "CJSJ", "GXSJ", "BLZT", "SJZT", "TJZT", "CJRXM"]


def cf_case_rows(ajbl: DataFrame, committees: DataFrame, window: LoadWindow | None, ctx: RunContext, count_as: str | None = None) -> DataFrame:
    """Committee-feed cases accepted in ``window``, with load-meta columns.

    ``SLRQ`` in window -> inner join to the committee's region path (unknown
    committees drop) -> mapping -> whole-row de-duplication.  Meta: source 2,
    key ``case_num``, window time ``create_time``.  A column ``count_as`` holds
    how many equal rows each row stands for.
    """
    rows = window_scan(ajbl.select(*_AJBL_USED), "SLRQ", window, "dashed", parsed="_slrq")
    joined = join_committee(rows, committees)
    site = ctx.site
    mapped = conform(
        joined,
        CASE_SCHEMA,
        {
            "id": case_id(F.lit(S.SOURCE_CF), F.col("AJBH")),
            "create_time": F.col("_slrq"),
            "update_time": ts_literal(ctx.run_ts),
            "case_num": "AJBH",
            "case_description": "JFJJ",
            "case_type": "JFLX",
            "place_code": "place_code",
            "place_detail": "XZQH",
            "occurrence_time": parse_dashed_or_date("FSRQ"),
            "method": 2,
            "create_user_id": site.create_user_id,
            "create_user_name": "TJY",
            "status": codes.cf_status("TJJG"),
            "doc_status": 0,
            "case_source": S.SOURCE_CF,
            "resource_id": "SLDW",
        },
    )
    if count_as:
        return with_case_meta(mapped.groupBy(*mapped.columns).agg(F.count(F.lit(1)).alias(count_as)))
    return with_case_meta(distinct_rows(mapped))


def jmlt_case_versions(sjxx: DataFrame, tags: DataFrame, window: LoadWindow | None, ctx: RunContext) -> DataFrame:
    """Police-community case rows updated in ``window`` as mapped, repeats kept; ``sjxx`` may be a stream.

    ``GXSJ`` in window -> left join to the distinct dispute lookup (a code
    with two tags gives two rows) -> mapping.
    """
    rows = window_scan(sjxx.select(*_SJXX_USED), "GXSJ", window, "compact", parsed="_gxsj")
    joined = join_dispute_tag(rows, tags)
    site = ctx.site
    return conform(
        joined,
        CASE_SCHEMA,
        {
            "id": case_id(F.lit(S.SOURCE_JMLT), F.col("ID")),
            "create_time": parse_compact_seconds("CJSJ"),
            "update_time": F.col("_gxsj"),
            "case_num": "AJBH",
            "case_description": "AJMS",
            "case_type": codes.case_type_fallback("tag_code", "AJXL"),
            "place_code": F.lit(site.jmlt_place_code),
            "place_detail": "FSDD",
            "occurrence_time": parse_compact_minutes("FSSJ"),
            "method": 2,
            "evidence_description": F.lit(site.jmlt_evidence_description),
            "create_user_id": site.create_user_id,
            "create_user_name": "CJRXM",
            "status": codes.jmlt_status("BLZT", "SJZT"),
            "result": codes.jmlt_result("TJZT"),
            "doc_status": 0,
            "case_source": S.SOURCE_JMLT,
            "resource_id": "ID",
        },
    )


def jmlt_case_rows(sjxx: DataFrame, tags: DataFrame, window: LoadWindow | None, ctx: RunContext) -> DataFrame:
    """Distinct police-community cases updated in ``window``, with load-meta columns.

    Versions of one ``ID`` with different content stay separate rows here;
    the upsert keeps the newest.
    """
    return with_case_meta(distinct_rows(jmlt_case_versions(sjxx, tags, window, ctx)))


def petition_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of the petition sheets with a petition number, the last
    row in ``(file, sheet, row_num)`` order winning per number."""
    rows = sheets.data_rows(sheet_rows).select(
        "file", "sheet", "row_num", "cells", sheets.cell(sheets.CELL_NUMBER).alias("case_num")
    )
    accepted = rows.where(F.col("case_num").isNotNull() & (F.col("case_num") != ""))
    return latest_by_key(accepted, ["case_num"], ["file", "sheet", "row_num"])


def rejected_petition_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows without a petition number: they cannot be keyed and are not loaded."""
    num = sheets.cell(sheets.CELL_NUMBER)
    return sheets.data_rows(sheet_rows).where(num.isNull() | (num == ""))


def petition_case_rows(sheet_rows: DataFrame, dictionary: DataFrame, ctx: RunContext, resolve_places: bool = True) -> DataFrame:
    """One case per petition number, with the resolved region path of its address.

    ``resolve_places=False`` leaves ``place_code`` NULL and skips address
    resolution, for jobs that only link records to cases by their keys."""
    latest = petition_rows(sheet_rows).withColumn("_address", sheets.cell(sheets.CELL_ADDRESS))
    if resolve_places:
        places = resolve_addresses(latest.select(F.col("_address").alias("address")), dictionary)
        joined = latest.join(places, F.col("_address") == F.col("address"), "left")
    else:
        joined = latest.withColumn("place_code", F.lit(None).cast("string"))
    mapped = conform(
        joined,
        CASE_SCHEMA,
        {
            "id": case_id(F.lit(S.SOURCE_XF), F.col("case_num")),
            "create_time": ts_literal(ctx.run_ts),
            "update_time": ts_literal(ctx.run_ts),
            "case_num": "case_num",
            "case_description": sheets.cell(sheets.CELL_REQUEST),
            "case_type": sheets.cell(sheets.CELL_TYPE),
            "place_code": F.when(F.col("_address").isNotNull(), F.col("place_code")),
            "place_detail": "_address",
            "method": 2,
            "create_user_name": sheets.cell(sheets.CELL_REGISTRAR),
            "status": codes.to_int(sheets.cell(sheets.CELL_STATUS)),
            "case_source": S.SOURCE_XF,
            "resource_id": "_address",
        },
    )
    return with_case_meta(mapped)


def with_case_meta(cases: DataFrame) -> DataFrame:
    """Add ``_source``, ``_key`` (natural key) and ``_ts`` (window/version time)."""
    key = F.when(F.col("case_source") == S.SOURCE_JMLT, F.col("resource_id")).otherwise(F.col("case_num"))
    ts = F.when(F.col("case_source") == S.SOURCE_JMLT, F.col("update_time")).otherwise(F.col("create_time"))
    return cases.withColumns({"_source": F.col("case_source"), "_key": key, "_ts": ts})


def target_columns(df: DataFrame, schema=CASE_SCHEMA) -> DataFrame:
    return df.select(*schema.names)


def jmlt_upserted(rows: DataFrame) -> DataFrame:
    """The stored state the police-community upsert leaves: one row per
    ``(case_source, resource_id)``, the latest ``update_time`` winning and
    ties going to the greatest row in column order; NULL keys rejected."""
    keyed = rows.where(F.col("resource_id").isNotNull())
    return latest_by_key(keyed, ["case_source", "resource_id"], ["update_time", *CASE_COLUMNS])


def case_table(feeds: Feeds, ctx: RunContext, window: LoadWindow = S.WHOLE_SPAN, resolve_places: bool = True) -> DataFrame:
    """The case table after loading all three feeds over ``window``, with meta.

    Committee cases are replaced by window (all rows kept), police-community
    cases are upserted per source id, petitions per petition number.
    ``resolve_places=False`` skips petition address resolution (``place_code``
    NULL for petitions) for jobs that use only ids, keys, times and status.
    """
    cf = cf_case_rows(feeds.t_sjkj_rmtj_ajbl, feeds.t_twh_code, window, ctx)
    jm = jmlt_upserted(jmlt_case_rows(feeds.v_sjxx, feeds.t_manage_jmlt_jf_code, window, ctx))
    xf = petition_case_rows(feeds.xf_sheet_rows, feeds.v_zd, ctx, resolve_places)
    return cf.unionByName(jm).unionByName(xf)


def case_links(feeds: Feeds, ctx: RunContext, window: LoadWindow = S.WHOLE_SPAN) -> DataFrame:
    """The case table's columns that child rows link by: id, case_source, case_num, resource_id, create_time.

    Long case texts don't move: committee rows compare by a digest of theirs,
    and of the police-community versions only the columns that order them
    before the text are read.
    """
    ajbl = feeds.t_sjkj_rmtj_ajbl.withColumn("JFJJ", F.sha2("JFJJ", 256))
    columns = ["id", "case_source", "case_num", "resource_id", "create_time"]
    cf = cf_case_rows(ajbl, feeds.t_twh_code, window, ctx).select(*columns)
    rows = window_scan(feeds.v_sjxx.select("ID", "AJBH", "CJSJ", "GXSJ"), "GXSJ", window, "compact", parsed="_gxsj").where(F.col("ID").isNotNull())
    newest = F.max(F.struct("_gxsj", parse_compact_seconds("CJSJ").alias("create_time"), F.col("AJBH").alias("case_num"))).alias("_newest")
    jm = rows.groupBy(F.col("ID").alias("resource_id")).agg(newest).select("resource_id", "_newest.*")
    jm = jm.withColumns({"id": case_id(F.lit(S.SOURCE_JMLT), F.col("resource_id")), "case_source": F.lit(S.SOURCE_JMLT)}).select(*columns)
    xf = petition_case_rows(feeds.xf_sheet_rows, feeds.v_zd, ctx, resolve_places=False).select(*columns)
    return cf.unionByName(jm).unionByName(xf)


def case_keys(feeds: Feeds, ctx: RunContext, window: LoadWindow = S.WHOLE_SPAN) -> DataFrame:
    """The case table's link columns with the status, which needs whole rows to settle ties."""
    return case_table(feeds, ctx, window, resolve_places=False).select(
        "id", "case_source", "case_num", "resource_id", "create_time", "status"
    )


# ------------------------------------------------------------------ jobs
def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(spark, folder)


def cf_cases_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Committee-feed cases accepted in the window, in the unified case schema."""
    f = _feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    return target_columns(cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window, ctx))


def jmlt_cases_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Police-community cases updated in the window, every distinct version."""
    f = _feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    return target_columns(jmlt_case_rows(f.v_sjxx, f.t_manage_jmlt_jf_code, window, ctx))


def petition_cases_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """One unified case per petition number from the sheet rows."""
    f = _feeds(spark, folder)
    ctx = ctx or S.standard_context(spark)
    return target_columns(petition_case_rows(f.xf_sheet_rows, f.v_zd, ctx))


def case_table_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    f = _feeds(spark, folder)
    return target_columns(case_table(f, ctx or S.standard_context(spark)))


def filter_source(cases: DataFrame, source: int) -> DataFrame:
    """One feed's rows of the case table, unchanged, repeats kept."""
    return cases.where(F.col("case_source") == source)


def filter_source_job(spark: SparkSession, folder: str, source: int = S.SOURCE_CF, ctx: RunContext | None = None) -> DataFrame:
    """The committee feed's rows of the case table loaded over the whole span."""
    f = _feeds(spark, folder)
    return target_columns(filter_source(case_table(f, ctx or S.standard_context(spark)), source))
