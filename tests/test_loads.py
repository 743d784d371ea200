"""Range loads: reruns change nothing, a restart finishes an interrupted run."""

import uuid

from casemesh import settings as S
from casemesh.plans.loads import CASES, JOBS, LOGS, PARTICIPANTS, PEOPLE, backfill
from casemesh.session import work_root
from casemesh.sinks.store import TableStore
from casemesh.sources.tables import Feeds

from conftest import data_dir

CTX = S.RunContext.for_run_date(S.STANDARD_RUN_DATE, id_seed="id-seed", phone_seed="phone-seed")


def snapshot(store):
    return {spec.name: sorted(map(repr, (tuple(r) for r in store.read(spec, with_meta=True).collect()))) for spec in (CASES, PEOPLE, LOGS, PARTICIPANTS)}


def new_store(spark):
    return TableStore(spark, f"{work_root(spark)}/loads-{uuid.uuid4().hex[:8]}")


def test_rerun_changes_nothing_and_restart_matches(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    full = new_store(spark)
    first = sorted(tuple(r) for r in backfill(spark, feeds, full, S.WHOLE_SPAN, CTX).collect())
    once = snapshot(full)
    second = sorted(tuple(r) for r in backfill(spark, feeds, full, S.WHOLE_SPAN, CTX).collect())
    assert first == second and snapshot(full) == once

    restarted = new_store(spark)
    backfill(spark, feeds, restarted, S.WHOLE_SPAN, CTX, jobs=JOBS[:3])
    again = sorted(tuple(r) for r in backfill(spark, feeds, restarted, S.WHOLE_SPAN, CTX).collect())
    assert again == first
    assert snapshot(restarted) == once
    # every job wrote rows at this scale
    assert all(r[2] > 0 for r in first)


def test_metrics_petitions_and_quarantine(spark):
    from pyspark.sql import functions as F

    from casemesh.plans.loads import load_petitions, load_validated_jmlt_cases
    from casemesh.plans.reports import quarantine_reasons

    feeds = Feeds(spark, data_dir("sf0.01"))
    store = new_store(spark)
    backfill(spark, feeds, store, S.WHOLE_SPAN, CTX, jobs=("cf_cases", "jmlt_cases"))
    markers = {m["job"]: m for m in store.applied(CASES.name)}
    assert markers["cf_cases"]["metrics"]["rows_after_committee_join"] >= markers["cf_cases"]["rows"]
    assert set(markers["jmlt_cases"]["metrics"]) == {"null_create_time", "null_occurrence_time", "null_status", "ids"}

    report = load_petitions(spark, feeds, store, CTX).first()
    assert report.rows_written > 0 and report.rejected >= 0

    checked = new_store(spark)
    counts = {r.reason: r.rows for r in load_validated_jmlt_cases(spark, feeds, checked, None, CTX).collect()}
    expected = {
        r.reason: r.n
        for r in quarantine_reasons(feeds.v_sjxx).where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert counts == expected and counts
    loaded = checked.read(CASES).where(F.col("case_source") == 1).count()
    assert loaded > 0


def test_quarantine_leaves_declared_schemas_alone(spark):
    from casemesh.plans.loads import load_validated_jmlt_cases
    from casemesh.schemas import SOURCE_SCHEMAS

    before = SOURCE_SCHEMAS["v_sjxx"].names[:]
    load_validated_jmlt_cases(spark, Feeds(spark, data_dir("sf0.001")), new_store(spark), None, CTX)
    assert SOURCE_SCHEMAS["v_sjxx"].names == before


def test_a_windowed_load_quarantines_each_bad_row_once(spark):
    from casemesh.plans.loads import load_validated_jmlt_cases, quarantine_bad_cases_job

    feeds = Feeds(spark, data_dir("sf0.001"))
    store = new_store(spark)
    window = S.LoadWindow.of("2020-01-01", "2022-01-01")
    first = sorted(map(tuple, load_validated_jmlt_cases(spark, feeds, store, window, CTX).collect()))
    again = sorted(map(tuple, load_validated_jmlt_cases(spark, feeds, store, window, CTX).collect()))
    parts = [p for folders in store.manifest("quarantine_v_sjxx")["parts"].values() for p in folders]
    assert first == again and spark.read.parquet(*parts).count() == sum(n for _, n in first) > 0
    assert quarantine_bad_cases_job(spark, data_dir("sf0.001"), CTX).count() >= sum(n for _, n in first)


def made_up_feeds(spark, **tables):
    """A folder with the given made-up rows and otherwise empty tables."""
    from casemesh.schemas import SOURCE_SCHEMAS
    from casemesh.session import fresh_folder
    from test_pipelines import table

    folder = fresh_folder(spark, "made-up")
    for name in SOURCE_SCHEMAS:
        table(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return Feeds(spark, folder)


TWH = [dict(twh="W", place_code="P,C,D,,")]
ORGS = [dict(id=300, province="P", city="C", county="D")]


def test_a_case_entered_on_two_days_keeps_one_row_per_organisation(spark):
    entries = {d: dict(AJBH="c", SLRQ=f"2023-07-{d} 09:00:00", SLDW="W") for d in (16, 17)}
    both = made_up_feeds(spark, t_sjkj_rmtj_ajbl=list(entries.values()), t_twh_code=TWH, t_organization=ORGS)
    store = new_store(spark)
    for day in (16, 17, 17):
        report = backfill(spark, both, store, S.LoadWindow.of(f"2023-07-{day}", f"2023-07-{day + 1}"), CTX)
        # each day's job counts the organisation, although readers see it once
        assert {(r.target_table, r.case_source): r.rows_written for r in report.collect()}[PARTICIPANTS.name, 2] == 1
    assert [r.org_id for r in store.read(PARTICIPANTS).collect()] == [300]
    # the first day's entry is withdrawn: the second day still has the case
    later = made_up_feeds(spark, t_sjkj_rmtj_ajbl=[entries[17]], t_twh_code=TWH, t_organization=ORGS)
    backfill(spark, later, store, S.LoadWindow.of("2023-07-16", "2023-07-17"), CTX)
    assert [r.org_id for r in store.read(PARTICIPANTS).collect()] == [300]


def test_records_of_a_petition_are_linked(spark):
    from casemesh.plans.loads import backfill_job

    cells = [None] * 20
    cells[3] = "p1"
    sheet = [dict(file="f", sheet="s", row_num=1, cells=cells)]
    feeds = made_up_feeds(spark, xf_sheet_rows=sheet, t_sjkj_rmtj_tjjl=[dict(AJBH="p1", TJRQ="2023-07-16", TJJL="met")])
    rows = {(r.target_table, r.case_source): r.rows_written for r in backfill_job(spark, feeds.folder, ctx=CTX).collect()}
    assert rows[LOGS.name, 2] == 1


def test_full_reload(spark):
    from casemesh.plans.loads import full_reload, load_petitions

    cells = [None] * 20
    cells[3] = "p1"
    timeless = dict(
        t_sjkj_rmtj_ajbl=[dict(AJBH="c1", SLRQ=None, SLDW="W"), dict(AJBH="c2", SLRQ="2023-07-16", SLDW="W")],
        t_sjkj_rmtj_tjjl=[dict(AJBH="c1", TJRQ="soon", TJJL="met"), dict(AJBH="unknown", TJRQ="2023-07-16")],
        v_sjxx=[dict(ID="j1", GXSJ=None), dict(ID="j2", GXSJ="20230716100000"), dict(ID="j2", GXSJ=""), dict(ID=None, GXSJ="20230716100000")],
        v_spjg=[dict(LSH="j1", SPSJ="0", CZMC="step")],
        v_sjgxr=[dict(ID="x", AJID="j1", GXSJ=None, MZ="01")],
        v_zd=[dict(DM="01", LXJP="MZ")], t_twh_code=TWH, t_organization=ORGS, xf_sheet_rows=[dict(file="f", sheet="s", row_num=1, cells=cells)],
    )
    feeds, store = made_up_feeds(spark, **timeless), new_store(spark)
    # an earlier load of other data, of which nothing may stay
    old = Feeds(spark, data_dir("sf0.001"))
    backfill(spark, old, store, S.WHOLE_SPAN, CTX)
    load_petitions(spark, feeds, store, CTX)
    first = sorted(map(tuple, full_reload(spark, feeds, store, CTX).collect()))
    names = {"t_mediation_case": (4, 2), "t_mediation_case_people": (1, 0), "t_mediation_case_log": (1, 1), "t_mediation_participant": (2, 2)}
    assert first == sorted((t, s, n) for t, both in names.items() for s, n in zip((1, 2), both))
    cases = {(r.case_source, r.case_num or r.resource_id): r.create_time or r.update_time for r in store.read(CASES).collect()}
    assert set(cases) == {(2, "c1"), (2, "c2"), (1, "j1"), (1, "j2"), (7, "p1")} and cases[2, "c1"] == CTX.run_ts and cases[1, "j1"] is None
    assert [r.create_time for r in store.read(LOGS).collect()] == [None, None]
    once = snapshot(store)
    assert sorted(map(tuple, full_reload(spark, feeds, store, CTX).collect())) == first and snapshot(store) == once
