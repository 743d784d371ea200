"""Column rules against hand-derived vectors.

All ID numbers and phone numbers here are made up for the tests (they use
non-existent area codes and an unassigned prefix)."""

import datetime as dt

from pyspark.sql import functions as F

from casemesh.functions import codes, protect
from casemesh.functions.ages import age_from_birthdate_text, age_from_id
from casemesh.functions.ids import case_id
from casemesh.functions.places import place_path
from casemesh.functions.times import parse_compact_minutes, parse_compact_seconds, parse_dashed_or_date


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_second_times(spark):
    got = one_col(spark, ["20230717101560", "20230230101500", "20230717240000", "202307171015", "x", "", None, "0"], parse_compact_seconds)
    assert got[0] == dt.datetime(2023, 7, 17, 10, 15, 59)
    assert got[1:] == [None] * 7


def test_minute_times(spark):
    got = one_col(spark, ["202307171015", "20230717101500", "202302301015", "202307172400", None], parse_compact_minutes)
    assert got == [dt.datetime(2023, 7, 17, 10, 15), None, None, None, None]


def test_dashed_or_date(spark):
    got = one_col(spark, ["2023-07-17 09:00:00", "2023-07-17", "2023-7-17", "2023-02-30", " 2023-07-17", None], parse_dashed_or_date)
    assert got == [dt.datetime(2023, 7, 17, 9), dt.datetime(2023, 7, 17), None, None, None, None]


def test_age_from_id(spark):
    as_of = dt.date(2023, 7, 18)
    values = [
        "000000199007180010", "000000900718001", "000000 19900718 001X", "000000199007190010",
        "000000199013010010", "000000203001010010", "000000ABCDEFGH0010", "35", None,
    ]
    got = one_col(spark, values, lambda c: age_from_id(c, as_of))
    assert got == [33, 33, 33, 32, 32, -1, -1, -1, None]


def test_age_from_birthdate(spark):
    got = one_col(spark, ["2000-02-29", "20000229", "2030-01-01", None], lambda c: age_from_birthdate_text(c, dt.date(2023, 2, 28)))
    assert got == [22, -1, -1, None]


def test_encryption_vectors(spark):
    assert protect.derive_key("fixture-seed").hex() == "d7ee556dcbb34281167d2d01c0fadf87"
    got = one_col(spark, ["10000000001", "000000199007180010", None], lambda c: protect.encrypt(c, "fixture-seed"))
    assert got == ["/MWNTsGCd8cwjEEWR0AQXQ==", "hk9XGLq0i+VpQ1Rl5D8iQBQrIFZOxpaxaylMVvtZ3ss=", None]


def test_decrypt_round_trip_and_bad_input(spark):
    values = ["10000000001", "", "a" * 100, None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select(protect.encrypt("v", "s1").alias("e"))
    back = [r[0] for r in enc.select(protect.decrypt("e", "s1")).collect()]
    assert back == values
    # made-up corrupted ciphertexts: not Base64, wrong length, wrong key
    bad = spark.createDataFrame([("abc$",), ("MTA=",), ("/MWNTsGCd8cwjEEWR0AQXQ==",)], "v string")
    assert [r[0] for r in bad.select(protect.decrypt("v", "other-seed")).collect()] == [None, None, None]


def test_encode_decode(spark):
    got = one_col(spark, ["10000000001", "", None, "x" * 80], protect.encode)
    assert got[:3] == ["MTAwMDAwMDAwMDE=", "", None]
    assert "\n" not in got[3] and "\r" not in got[3]
    dec = one_col(spark, ["MTAwMDAwMDAwMDE=", "MTA", "abc$", "/w==", None], protect.decode)
    assert dec == ["10000000001", None, None, None, None]


def test_code_rules(spark):
    df = spark.createDataFrame(
        [("申请人", "居民身份证", "1", "不成功"), ("申请人 ", "护照", "9", " 不成功"), (None, None, None, None)],
        "role string, idt string, g string, outcome string",
    )
    rows = df.select(
        codes.party_role("role", 0), codes.party_role("role", None), codes.identity_type("idt"), codes.gender("g"), codes.cf_status("outcome")
    ).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 1, 4), (2, 2, 2, 2, 3), (0, None, 0, 0, 3)]


def test_to_int(spark):
    got = one_col(spark, [" 12 ", "+5", "02", "1.0", "", "A", "99999999999", None], codes.to_int)
    assert got == [12, 5, 2, None, None, None, None, None]


def test_jmlt_status_rules(spark):
    rows = [("0", "4"), ("2", None), ("1", "3"), ("1", "4"), ("1", "8"), ("1", "9"), (None, "1"), ("02", "1"), ("A", "1")]
    df = spark.createDataFrame(rows, "b string, s string")
    got = [r[0] for r in df.select(codes.jmlt_status("b", "s")).collect()]
    assert got == [1, 3, 2, 7, 3, None, None, 3, None]


def test_place_path_and_ids(spark):
    df = spark.createDataFrame(
        [("P", "C", "D", None, None), ("P", "C", "D", "T", ""), ("P", "C", None, None, None)],
        "province string, city string, county string, town string, village string",
    )
    assert [r[0] for r in df.select(place_path()).collect()] == ["P,C,D,,", "P,C,D,T,", None]
    ids = spark.createDataFrame([(2, "A1"), (2, None)], "s int, k string").select(case_id("s", "k")).collect()
    assert [r[0] for r in ids] == [751100648570511621, None]


def test_route_user(spark):
    df = spark.createDataFrame([(221,), (300,)], "id bigint")
    assert [r[0] for r in df.select(codes.route_user(F.col("id"))).collect()] == [19200, 10296]
