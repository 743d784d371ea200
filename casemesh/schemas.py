"""Declared schemas of the raw feed tables and of the unified targets."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def ddl(text: str) -> T.StructType:
    """Turn a ``name type, ...`` list into a StructType with nullable fields."""
    fields = []
    for part in text.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


def _strings(names: str, typed: dict | None = None) -> str:
    typed = typed or {}
    return ", ".join(f"{n} {typed.get(n, 'string')}" for n in names.split())


# ---------------------------------------------------------------- raw feeds
AJBL_COLUMNS = (
    "JFLX JFLY XZQH SLRQ FSRQ SADSRSL SAJE SJTSQTQK SJNMGJFQK BH SLDW SLR TJY TJJG AJNDJB "
    "JFJHQK AJYC XYLX LXQK LXFS SFSFQR SFMY HFXS HFRQ AJZT AJBH JFJJ XYNR"
)
AJDSR_COLUMNS = "AJBH DSRDW DSRLX DSRZJLX DSRZJHM XMMC DSRLXDH MZ NL DSRDZ"
TJJL_COLUMNS = "AJBH TJRQ TJDD TJYXM DSR CJR JLR TJJL"
DCJL_COLUMNS = "AJBH DCRQ DCJL"
SJXX_COLUMNS = (
    "ID WGID AJBH AJLY AJDL AJXL FSSJ FSDD AJMS AJZT CJR CJSJ GXR GXSJ BLZT SCBS BLYJ CJRXM "
    "GXRXM LCSLID SJC SJMC SJRS AJZL FSDDDWX FSDDDWY LYSJID LYSJLX HANDLER_TYPE END_CASE_USER_ID "
    "END_CASE_USER_NAME END_CASE_USER_ROLE END_CASE_USER_ORG_ID CJYHNAME PCBH YJJB ZPLD PSNR LDHM "
    "BGMT BGSJ LXFS DJR BLNR QYBM BSDX SCHOOL_ID SJZT SFDSP SFSD SDR SDRXM SDSJ SFYDJDSF SFXCCL "
    "DJQYID GCQYID ZTSSDX ZTSSDXID JTJBR JTJBRXM JFGM SJDW SWTDW JFLX LCLX TJR SFQR SFHJ ISTRAFFIC "
    "FROMPHONE HWFL PHONESERIALID SFGQ GQR GQRXM ADDTYPE TJZT GQSJ CALLERLOCATION BJSFHX XJLX "
    "SFZDJA GQYY TJY"
)
SJGXR_COLUMNS = (
    "ID AJID GXRXM GXRZJLX GXRZJH GXRLXFS GXRDZ CJR CJSJ GXR GXSJ SCBS GXRXB XL RYLB MZ SFYH CSRQ ZY"
)
SPJG_COLUMNS = (
    "UUID LSH DLZH SPSJ SPYJ SPZT GZXID GZXMC SJJGMC DLXM FPSJ SPRSSJGJB SPRSSJS CZMC CZLX "
    "SPRSSJGJBMC DLZHMC SPRSSJSMC PRE_END_TIME TIME_LIMIT CZSJ XCZLX GCQYID CKZT YJFL"
)
ZD_COLUMNS = "ID DM MC SM LXJP YXX PX"

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "t_sjkj_rmtj_ajbl": ddl(_strings(AJBL_COLUMNS, {"SAJE": "bigint"})),
    "t_sjkj_rmtj_ajdsr": ddl(_strings(AJDSR_COLUMNS)),
    "t_sjkj_rmtj_tjjl": ddl(_strings(TJJL_COLUMNS)),
    "t_sjkj_rmtj_dcjl": ddl(_strings(DCJL_COLUMNS)),
    "v_sjxx": ddl(_strings(SJXX_COLUMNS, {"SJRS": "bigint"})),
    "v_sjgxr": ddl(_strings(SJGXR_COLUMNS)),
    "v_spjg": ddl(_strings(SPJG_COLUMNS)),
    "v_zd": ddl(_strings(ZD_COLUMNS)),
    "t_twh_code": ddl("twh string, place_code string"),
    "t_manage_jmlt_jf_code": ddl("name string, code string, tag_code string"),
    "t_organization": ddl(
        "id bigint, create_time timestamp_ntz, update_time timestamp_ntz, name string, type int, "
        "province string, city string, county string, town string, village string, "
        "address string, charge_person string, phone string, parent_id bigint, del_flag int, "
        "seal_path string, xf_org_id string, xf_parent_id string"
    ),
    "xf_sheet_rows": ddl("file string, sheet string, row_num int, cells array<string>"),
}

# ------------------------------------------------------------------ targets
CASE_SCHEMA = ddl(
    "id bigint, create_time timestamp_ntz, update_time timestamp_ntz, case_num string, "
    "case_description string, case_type string, place_code string, place_detail string, "
    "occurrence_time timestamp_ntz, request string, method int, evidence_description string, "
    "create_user_id bigint, status int, result int, doc_status int, case_resource string, "
    "resource_id string, create_user_name string, case_source int, case_level int, "
    "involved_people string, repeat_visit int, other_situation int, special_instructions string"
)
PEOPLE_SCHEMA = ddl(
    "id bigint, create_time timestamp_ntz, update_time timestamp_ntz, clazz int, type int, "
    "name string, identity_type int, identity_num string, gender int, phone string, "
    "place_code string, place_detail string, credit_code string, legal_representative string, "
    "age string, nation string, position string, case_id bigint"
)
LOG_SCHEMA = ddl(
    "id bigint, create_time timestamp_ntz, update_time timestamp_ntz, case_id bigint, "
    "log_description string"
)
PARTICIPANT_SCHEMA = ddl(
    "id bigint, create_time timestamp_ntz, update_time timestamp_ntz, user_id bigint, "
    "org_id bigint, case_id bigint, flag int"
)

TARGET_SCHEMAS = {
    "t_mediation_case": CASE_SCHEMA,
    "t_mediation_case_people": PEOPLE_SCHEMA,
    "t_mediation_case_log": LOG_SCHEMA,
    "t_mediation_participant": PARTICIPANT_SCHEMA,
}

REPORT_COUNTS = ddl("target_table string, case_source int, rows_written bigint")
