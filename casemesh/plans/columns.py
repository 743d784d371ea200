"""Column jobs over whole raw tables: time parsing, ages, protection, code
rules, lookups and de-duplication, each returning the input's key columns
with the derived values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import codes, protect
from casemesh.functions.ages import age_from_birthdate_text, age_from_id
from casemesh.functions.places import place_path
from casemesh.functions.times import parse_compact_minutes, parse_compact_seconds
from casemesh.operators.addresses import resolve_addresses
from casemesh.operators.dedup import distinct_rows
from casemesh.operators.lookups import distinct_lookup, join_committee, join_dictionary, join_dispute_tag
from casemesh.settings import LoadWindow, RunContext
from casemesh.sources import sheets
from casemesh.sources.tables import Feeds
from casemesh.sources.window import window_scan


def _ctx(spark, ctx):
    return ctx or S.standard_context(spark)


def normalize_second_times_job(spark: SparkSession, folder: str) -> DataFrame:
    sjxx = Feeds(spark, folder).v_sjxx
    return sjxx.select(
        "ID", "CJSJ", "GXSJ", parse_compact_seconds("CJSJ").alias("cjsj_ts"), parse_compact_seconds("GXSJ").alias("gxsj_ts")
    )


def normalize_minute_times_job(spark: SparkSession, folder: str) -> DataFrame:
    sjxx = Feeds(spark, folder).v_sjxx
    return sjxx.select("ID", "FSSJ", parse_compact_minutes("FSSJ").alias("fssj_ts"))


def derive_age_from_id_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    as_of = _ctx(spark, ctx).as_of
    return Feeds(spark, folder).v_sjgxr.select("ID", "GXRZJH", age_from_id("GXRZJH", as_of).alias("age"))


def derive_age_from_birthdate_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    as_of = _ctx(spark, ctx).as_of
    return Feeds(spark, folder).v_sjgxr.select("ID", "CSRQ", age_from_birthdate_text("CSRQ", as_of).alias("age"))


def encrypted_parties(ajdsr: DataFrame, ctx: RunContext) -> DataFrame:
    """``(AJBH, identity_num, phone)`` with ID numbers and phones encrypted, one seed each."""
    return ajdsr.select(
        "AJBH",
        protect.encrypt("DSRZJHM", ctx.id_seed).alias("identity_num"),
        protect.encrypt("DSRLXDH", ctx.phone_seed).alias("phone"),
    )


def encrypt_columns_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return encrypted_parties(Feeds(spark, folder).t_sjkj_rmtj_ajdsr, _ctx(spark, ctx))


def decrypt_columns_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    ctx = _ctx(spark, ctx)
    enc = encrypted_parties(Feeds(spark, folder).t_sjkj_rmtj_ajdsr, ctx)
    return protect.decrypt_columns(enc, {"identity_num": ctx.id_seed, "phone": ctx.phone_seed})


def encoded_phones(sjgxr: DataFrame) -> DataFrame:
    return sjgxr.select("ID", "GXRLXFS", protect.encode("GXRLXFS").alias("phone"))


def encode_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_phones(Feeds(spark, folder).v_sjgxr)


def decode_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    enc = encoded_phones(Feeds(spark, folder).v_sjgxr)
    return enc.select("ID", protect.decode("phone").alias("phone"))


def build_place_path_job(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).t_organization.select("id", place_path().alias("place_key"))


def cast_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).t_sjkj_rmtj_ajdsr.select("AJBH", "DSRLX", codes.to_int("DSRLX").alias("party_type"))


def recode_party_job(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).v_sjgxr.select(
        "ID",
        codes.party_role("RYLB", on_null=None).alias("clazz"),
        codes.identity_type("GXRZJLX").alias("identity_type"),
        codes.gender("GXRXB").alias("gender"),
    )


def cf_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).t_sjkj_rmtj_ajbl.select("AJBH", "TJJG", codes.cf_status("TJJG").alias("status"))


def jmlt_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).v_sjxx.select("ID", "BLZT", "SJZT", codes.jmlt_status("BLZT", "SJZT").alias("status"))


def jmlt_result_job(spark: SparkSession, folder: str) -> DataFrame:
    return Feeds(spark, folder).v_sjxx.select("ID", "TJZT", codes.jmlt_result("TJZT").alias("result"))


def case_type_fallback_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    joined = join_dispute_tag(f.v_sjxx.select("ID", "AJXL"), f.t_manage_jmlt_jf_code)
    return joined.select("ID", "AJXL", "tag_code", codes.case_type_fallback("tag_code", "AJXL").alias("case_type"))


def join_committee_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return join_committee(f.t_sjkj_rmtj_ajbl.select("AJBH", "SLDW"), f.t_twh_code).select("AJBH", "SLDW", "place_code")


def join_dispute_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    joined = join_dispute_tag(f.v_sjxx.select("ID", "AJXL"), f.t_manage_jmlt_jf_code)
    return joined.select("ID", "AJXL", F.col("tag_name").alias("name"), "tag_code")


def join_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return join_dictionary(f.v_sjgxr.select("ID", "MZ"), f.v_zd, on="MZ").select("ID", "MZ", "DM", "MC")


def distinct_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lookup(Feeds(spark, folder).t_manage_jmlt_jf_code)


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(Feeds(spark, folder).v_sjgxr)


def sheet_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_ingest(Feeds(spark, folder).xf_sheet_rows)


def resolve_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    rows = f.xf_sheet_rows.where(F.col("row_num") > 0).select(sheets.cell(sheets.CELL_ADDRESS).alias("address"))
    return resolve_addresses(rows, f.v_zd)


def row_count(ajbl: DataFrame, committees: DataFrame, window: LoadWindow) -> DataFrame:
    """Committee cases in the window that have a known committee, counted
    once per matching committee row, before any de-duplication."""
    rows = window_scan(ajbl.select("SLRQ", "SLDW"), "SLRQ", window, "dashed")
    return join_committee(rows, committees).agg(F.count(F.lit(1)).alias("rows"))


def row_count_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN) -> DataFrame:
    f = Feeds(spark, folder)
    return row_count(f.t_sjkj_rmtj_ajbl, f.t_twh_code, window)
