"""Golden rows for the loads, on small made-up inputs (window 2023-07-17)."""

import datetime as dt

import pytest

from casemesh.plans.cases import cf_case_rows, jmlt_case_rows, jmlt_upserted
from casemesh.plans.logs import cf_log_rows, jmlt_log_rows
from casemesh.plans.participants import cf_participant_rows, jmlt_participant_rows
from casemesh.plans.people import cf_people_rows, jmlt_people_rows
from casemesh.schemas import SOURCE_SCHEMAS
from casemesh.settings import LoadWindow, RunContext

WINDOW = LoadWindow.of("2023-07-17 00:00:00", "2023-07-18 00:00:00")
CTX = RunContext(run_ts=dt.datetime(2023, 7, 18, 1), as_of=dt.date(2023, 7, 18), id_seed="id-seed", phone_seed="phone-seed")


def table(spark, name, rows):
    schema = SOURCE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def cf(spark):
    ajbl = table(spark, "t_sjkj_rmtj_ajbl", [
        dict(AJBH="cf1", SLRQ="2023-07-17 09:00:00", SLDW="W1", TJJG="成功"),
        dict(AJBH="cf1", SLRQ="2023-07-17 09:00:00", SLDW="W1", TJJG="成功"),
        dict(AJBH="cf2", SLRQ="2023-07-17 10:00:00", SLDW="W2", TJJG="不成功"),
        dict(AJBH="cf3", SLRQ="2023-07-17 11:00:00", SLDW="W3", TJJG=None),
        dict(AJBH="cf4", SLRQ="2023-07-17 12:00:00", SLDW="W9", TJJG="成功"),
        dict(AJBH="cf5", SLRQ="2023-07-17 00:00:00", SLDW="W1", TJJG="成功"),
        dict(AJBH="cf6", SLRQ="2023-07-18 00:00:00", SLDW="W1", TJJG="成功"),
        dict(AJBH="cf7", SLRQ=None, SLDW="W1", TJJG="成功"),
    ])
    twh = table(spark, "t_twh_code", [dict(twh="W1", place_code="P,C,D,,"), dict(twh="W2", place_code="P,C,D,T,"), dict(twh="W3", place_code="P,C,,,")])
    orgs = table(spark, "t_organization", [
        dict(id=221, province="P", city="C", county="D"),
        dict(id=300, province="P", city="C", county="D", town="T", village=""),
        dict(id=400, province="P", city="C"),
    ])
    return ajbl, twh, orgs


def test_cf_cases(spark, cf):
    ajbl, twh, _ = cf
    rows = {r.case_num: r for r in cf_case_rows(ajbl, twh, WINDOW, CTX).collect()}
    assert sorted(rows) == ["cf1", "cf2", "cf3", "cf5"]
    assert rows["cf1"].status == 3 and rows["cf2"].status == 4 and rows["cf3"].status == 3
    assert rows["cf1"].case_source == 2 and rows["cf1"].method == 2 and rows["cf1"].doc_status == 0
    assert rows["cf1"].update_time == CTX.run_ts and rows["cf1"].resource_id == "W1"
    open_window = LoadWindow.of(WINDOW.begin, WINDOW.end, "open")
    assert "cf5" not in {r.case_num for r in cf_case_rows(ajbl, twh, open_window, CTX).collect()}


def test_cf_participants(spark, cf):
    ajbl, twh, orgs = cf
    got = {(r.case_id, r.org_id, r.user_id) for r in cf_participant_rows(ajbl, twh, orgs, WINDOW, CTX).collect()}
    ids = {r.case_num: r.id for r in cf_case_rows(ajbl, twh, WINDOW, CTX).collect()}
    assert got == {(ids["cf1"], 221, 19200), (ids["cf2"], 300, 10296), (ids["cf5"], 221, 19200)}


@pytest.fixture(scope="module")
def jmlt(spark):
    base = dict(CJSJ="20230717101500", GXSJ="20230717101500", AJMS="text")
    specs = [
        ("jm1", "01", "0", "4", None), ("jm2", "02", "2", None, "0"), ("jm3", "99", "1", "3", None),
        ("jm4", None, "1", "4", "9"), ("jm5", "01", "1", "8", None), ("jm6", "01", "1", "9", None), ("jm7", "01", None, "1", None),
    ]
    sjxx = table(spark, "v_sjxx", [dict(base, ID=i, AJXL=x, BLZT=b, SJZT=s, TJZT=t) for i, x, b, s, t in specs])
    tags = table(spark, "t_manage_jmlt_jf_code", [
        dict(name="a", code="01", tag_code="T1"), dict(name="a", code="01", tag_code="T1"), dict(name="b", code="02", tag_code=None),
    ])
    return sjxx, tags


def test_jmlt_cases(spark, jmlt):
    sjxx, tags = jmlt
    rows = {r.resource_id: r for r in jmlt_case_rows(sjxx, tags, WINDOW, CTX).collect()}
    expect = {
        "jm1": (1, None, "T1"), "jm2": (3, 1, "02"), "jm3": (2, None, "99"), "jm4": (7, 1, None),
        "jm5": (3, None, "T1"), "jm6": (None, None, "T1"), "jm7": (None, None, "T1"),
    }
    assert {k: (r.status, r.result, r.case_type) for k, r in rows.items()} == expect
    parts = jmlt_participant_rows(jmlt_case_rows(sjxx, tags, WINDOW, CTX), CTX).collect()
    assert len(parts) == 7 and {(p.org_id, p.user_id, p.flag) for p in parts} == {(203, 12310, 1)}


def test_people(spark, cf, jmlt):
    ajbl, twh, _ = cf
    zd = table(spark, "v_zd", [dict(LXJP="MZ", DM="01"), dict(LXJP="XB", DM="01"), dict(LXJP="XB", DM="02")])
    # made-up parties and ID numbers
    ajdsr = table(spark, "t_sjkj_rmtj_ajdsr", [
        dict(AJBH="cf1", DSRDW="申请人", MZ="01", NL="35"),
        dict(AJBH="cf2", DSRDW=None, MZ="01"),
        dict(AJBH="cf1", DSRDW="申请人", MZ="02"),
        dict(AJBH="cf4", DSRDW="申请人", MZ="01"),
    ])
    cases = cf_case_rows(ajbl, twh, WINDOW, CTX)
    got = sorted((r.clazz, r.identity_type, r.age, r.nation, r.gender) for r in cf_people_rows(ajdsr, cases, zd, CTX).collect())
    assert got == [(0, 0, None, "01", None), (1, 0, "-1", "01", None)]

    sjxx, tags = jmlt
    sjgxr = table(spark, "v_sjgxr", [
        dict(ID="p1", AJID="jm1", RYLB=None, MZ="01", GXRZJH="000000199007180010", GXRXB="9", GXSJ="20230717101500"),
        dict(ID="p2", AJID="missing", RYLB="被申请人", MZ="01", GXSJ="20230717101500"),
        dict(ID="p3", AJID="jm1", RYLB="申请人", MZ=None, GXSJ="20230717101500"),
    ])
    all_cases = jmlt_upserted(jmlt_case_rows(sjxx, tags, WINDOW, CTX))
    rows = {r.name: r for r in jmlt_people_rows(sjgxr.withColumn("GXRXM", sjgxr.ID), all_cases, zd, WINDOW, CTX).collect()}
    assert sorted(rows) == ["p1", "p2"]
    assert (rows["p1"].clazz, rows["p1"].age, rows["p1"].gender, rows["p1"].type) == (None, "33", 2, 0)
    assert (rows["p2"].clazz, rows["p2"].gender, rows["p2"].case_id) == (2, 0, None)


def test_logs(spark, cf, jmlt):
    ajbl, twh, _ = cf
    sjxx, tags = jmlt
    tjjl = table(spark, "t_sjkj_rmtj_tjjl", [dict(AJBH="cf1", TJRQ="2023-07-17", TJJL="note"), dict(AJBH="cf4", TJRQ="2023-07-17", TJJL="note")])
    dcjl = table(spark, "t_sjkj_rmtj_dcjl", [dict(AJBH="cf1", DCRQ="2023-07-17", DCJL="note")])
    cases = cf_case_rows(ajbl, twh, WINDOW, CTX).unionByName(jmlt_upserted(jmlt_case_rows(sjxx, tags, WINDOW, CTX)))
    logs = cf_log_rows(tjjl, dcjl, cases, WINDOW).collect()
    assert len(logs) == 2 and {r.create_time for r in logs} == {dt.datetime(2023, 7, 17)}
    spjg = table(spark, "v_spjg", [dict(LSH="jm1", SPSJ="20230717101560", CZMC="approve")])
    steps = jmlt_log_rows(spjg, cases, WINDOW).collect()
    assert [(r.create_time, r.log_description) for r in steps] == [(dt.datetime(2023, 7, 17, 10, 15, 59), "approve")]


def test_session_time_zone_does_not_shift_windows_or_run_times(spark, cf):
    ajbl, twh, _ = cf
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = {r.case_num: r for r in cf_case_rows(ajbl, twh, WINDOW, CTX).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(rows) == ["cf1", "cf2", "cf3", "cf5"]
    assert rows["cf5"].create_time == dt.datetime(2023, 7, 17) and rows["cf1"].update_time == CTX.run_ts
