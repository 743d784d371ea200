"""Properties checked against plain-Python versions of the rules on generated text."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from casemesh.functions import protect
from casemesh.functions.ages import age_from_id
from casemesh.functions.times import parse_compact_seconds, parse_dashed_or_date

digits = st.text(alphabet="0123456789", min_size=10, max_size=15)
near_times = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}{s:02d}",
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
)


def py_compact_seconds(text):
    if text is None or len(text) != 14 or not text.isdigit():
        return None
    if text.endswith("60"):
        text = text[:12] + "59"
    y, mo, d, h, mi, s = (int(text[i:j]) for i, j in ((0, 4), (4, 6), (6, 8), (8, 10), (10, 12), (12, 14)))
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def py_dashed(text):
    for fmt, n in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%d", 10)):
        if text is not None and len(text) == n:
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                pass
    return None


def py_age(text, as_of):
    if text is None:
        return None
    s = text.replace(" ", "")
    if len(s) == 18:
        part = s[6:14]
    elif len(s) == 15:
        part = "19" + s[6:12]
    else:
        return -1
    if not part.isdigit() or int(part[:4]) == 0:
        return -1
    y, m, d = int(part[:4]), int(part[4:6]), int(part[6:8])
    month0 = (m - 1)
    yy, mm = y + month0 // 12, month0 % 12 + 1
    try:
        birth = dt.date(yy, mm, 1) + dt.timedelta(days=d - 1)
    except (ValueError, OverflowError):
        return -1
    if birth > as_of:
        return -1
    return as_of.year - birth.year - ((as_of.month, as_of.day) < (birth.month, birth.day))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(digits, near_times, st.none()), min_size=50, max_size=200))
def test_compact_seconds_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_compact_seconds("v")).collect()]
    assert got == [py_compact_seconds(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.builds(lambda d, t: f"{d:%Y-%m-%d} {t:%H:%M:%S}", st.dates(dt.date(1900, 1, 1), dt.date(2099, 12, 31)), st.times()),
    st.builds(lambda d: f"{d:%Y-%m-%d}", st.dates(dt.date(1900, 1, 1), dt.date(2099, 12, 31))),
    st.text(alphabet="0123456789-: ", max_size=20),
), min_size=50, max_size=200))
def test_dashed_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_dashed_or_date("v")).collect()]
    assert got == [py_dashed(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.builds(lambda a, b, c: f"{a:06d}{b}{c:04d}", st.integers(0, 999999), st.text(alphabet="0123456789", min_size=8, max_size=8), st.integers(0, 9999)),
    st.builds(lambda a, b, c: f"{a:06d}{b}{c:03d}", st.integers(0, 999999), st.text(alphabet="0123456789", min_size=6, max_size=6), st.integers(0, 999)),
    st.text(alphabet="0123456789 X", max_size=20),
), min_size=50, max_size=200))
def test_age_from_id_matches_python(spark, values):
    as_of = dt.date(2023, 7, 18)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(age_from_id("v", as_of)).collect()]
    assert got == [py_age(v, as_of) for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=120), st.none()), min_size=20, max_size=80), st.text(min_size=1, max_size=20))
def test_encrypt_decrypt_and_encode_decode_round_trip(spark, values, seed):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select(protect.encrypt("v", seed).alias("e"), protect.encode("v").alias("b"))
    back = enc.select(protect.decrypt("e", seed), protect.decode("b")).collect()
    assert [r[0] for r in back] == values and [r[1] for r in back] == values


def test_partitioning_does_not_change_results(spark):
    from casemesh import settings as S
    from casemesh.plans.cases import cf_case_rows, jmlt_case_rows, jmlt_upserted
    from casemesh.sources.tables import Feeds

    from conftest import data_dir

    f = Feeds(spark, data_dir("sf0.01"))
    ctx = S.RunContext.for_run_date(S.STANDARD_RUN_DATE)

    def run(parts):
        ajbl = f.t_sjkj_rmtj_ajbl.repartition(parts)
        sjxx = f.v_sjxx.repartition(parts)
        cf = cf_case_rows(ajbl, f.t_twh_code, S.WHOLE_SPAN, ctx)
        jm = jmlt_upserted(jmlt_case_rows(sjxx, f.t_manage_jmlt_jf_code, S.WHOLE_SPAN, ctx))
        return sorted(map(repr, (tuple(r) for r in cf.unionByName(jm).collect())))

    assert run(1) == run(7)
