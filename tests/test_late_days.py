"""Reloading the days whose records came before their case."""

import datetime as dt

from casemesh import settings as S
from casemesh.plans.late_days import reload_late_days
from casemesh.plans.loads import LOGS, PEOPLE, backfill

from test_loads import CTX, ORGS, TWH, made_up_feeds, new_store


def links(store):
    return {spec.name: sorted(map(repr, map(tuple, store.read(spec, with_meta=True).collect()))) for spec in (LOGS, PEOPLE)}


def test_links_equal_those_of_one_load(spark):
    # made up: both cases arrive on the 18th; two equal steps, a record and a party are two days older
    feeds = made_up_feeds(
        spark,
        t_sjkj_rmtj_ajbl=[dict(AJBH="c", SLRQ="2023-07-18 09:00:00", SLDW="W")],
        t_sjkj_rmtj_tjjl=[dict(AJBH="c", TJRQ="2023-07-16", TJJL="met"), dict(AJBH="c", TJRQ="2023-07-18", TJJL="met again"), dict(AJBH="none", TJRQ="2023-07-16")],
        v_sjxx=[dict(ID="j", GXSJ="20230718100000")],
        v_spjg=[dict(LSH="j", SPSJ="20230716100000", CZMC="step")] * 2 + [dict(LSH="j", SPSJ="20230718100000", CZMC="end")],
        v_sjgxr=[dict(ID="p", AJID="j", GXSJ="20230716110000", MZ="01"), dict(ID="q", AJID="j", GXSJ="20230716110000", MZ="99")],
        v_zd=[dict(DM="01", LXJP="MZ")], t_twh_code=TWH, t_organization=ORGS,
    )
    nightly, once = new_store(spark), new_store(spark)
    for day in (16, 18):
        backfill(spark, feeds, nightly, S.LoadWindow.of(f"2023-07-{day}", f"2023-07-{day + 1}"), CTX)
    backfill(spark, feeds, once, S.LoadWindow.of("2023-07-16", "2023-07-19"), CTX)
    assert links(nightly) != links(once)
    day = dt.date(2023, 7, 16)
    want = [(LOGS.name, 1, day, 2), (LOGS.name, 2, day, 1), (PEOPLE.name, 1, day, 1)]
    for _ in range(2):
        assert sorted(map(tuple, reload_late_days(spark, feeds, nightly, CTX).collect())) == want
        assert links(nightly) == links(once)
