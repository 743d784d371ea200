"""Reports on made-up rows where every kind of link and miss occurs."""

import random
import re
from types import SimpleNamespace

from casemesh.plans.reports import cross_feed_links, same_dispute_candidates, unlinked_children_report


def test_cross_feed_links_and_unlinked_children(spark):
    cases = spark.createDataFrame(
        [(1, 1, "X", "R1"), (2, 2, "C1", "W1"), (3, 7, "P1", "addr"), (4, 2, "C1", "W1")],
        "id bigint, case_source int, case_num string, resource_id string",
    )
    tjjl = spark.createDataFrame([("X",), ("C1",), ("none",), (None,)], "AJBH string")
    dcjl = spark.createDataFrame([("P1",), ("P1",)], "AJBH string")
    ajdsr = spark.createDataFrame([("C1",), ("X",), (None,)], "AJBH string")
    sjgxr = spark.createDataFrame([("W1",), ("R1",), ("gone",)], "AJID string")
    spjg = spark.createDataFrame([("R1",), ("R1",), ("addr",), (None,)], "LSH string")
    feeds = SimpleNamespace(t_sjkj_rmtj_tjjl=tjjl, t_sjkj_rmtj_dcjl=dcjl, t_sjkj_rmtj_ajdsr=ajdsr, v_sjgxr=sjgxr, v_spjg=spjg)

    links = {(r.child_table, r.case_source): r.rows for r in cross_feed_links(feeds, cases).collect()}
    # W1 is the resource id of two committee cases, so that party links twice
    assert links == {("t_sjkj_rmtj_tjjl", 1): 1, ("t_sjkj_rmtj_dcjl", 7): 2, ("v_sjgxr", 2): 2, ("v_spjg", 7): 1}

    unlinked = {r.kind: (r.rows, r.unlinked) for r in unlinked_children_report(feeds, cases).collect()}
    # committee parties match committee case numbers only: X belongs to another feed
    assert unlinked == {"cf_people": (3, 2), "jmlt_people": (3, 1), "cf_logs": (6, 2), "jmlt_logs": (4, 1)}


def test_loads_refuse_a_table_missing_a_column(spark, tmp_path):
    import pytest

    from casemesh.plans.loads import SourceSchemaError, require_valid_sources
    from casemesh.sources.tables import Feeds

    from conftest import data_dir

    good = Feeds(spark, data_dir("sf0.001"))
    require_valid_sources(good)
    folder = str(tmp_path)
    good.v_sjxx.drop("AJMS").write.parquet(f"{folder}/v_sjxx.parquet")
    with pytest.raises(SourceSchemaError, match="v_sjxx.AJMS"):
        require_valid_sources(Feeds(spark, folder), tables=("v_sjxx",))


def test_repeat_parties_on_made_up_ids(spark):
    from casemesh.functions import protect
    from casemesh.plans.reports import repeat_parties

    # made-up ID numbers: the same person written with a space and a lower-case check letter
    ajdsr = spark.createDataFrame(
        [("A1", "000000 19900718001x"), ("A1", "00000019900718001X"), ("A2", "000000199007180010"), ("A3", "12345")],
        "AJBH string, DSRZJHM string",
    )
    sjgxr = spark.createDataFrame([("J1", "00000019900718001X"), (None, "000000199007180010")], "AJID string, GXRZJH string")
    got = {r.person: (r.cases, r.feeds) for r in repeat_parties(ajdsr, sjgxr, "id-seed").collect()}
    key = spark.createDataFrame([("00000019900718001X",)], "k string").select(protect.encrypt("k", "id-seed")).first()[0]
    # the person with case A1 (twice) and J1 counts two cases in two feeds; the others have one case each
    assert got == {key: (2, 2)}


def test_same_dispute_needs_two_names_and_near_days(spark):
    # made-up cases and names
    ajbl = spark.createDataFrame([("c1", "2022-01-10"), ("c1", "2022-03-01"), ("c2", "2022-01-10"), ("c3", None), (None, "2022-01-10")], "AJBH string, SLRQ string")
    names = [("c1", "A"), ("c1", "B"), ("c1", "B"), ("c1", "C"), ("c2", "A"), ("c2", ""), ("c2", None), ("c3", "A"), ("c3", "B"), (None, "A"), (None, "B")]
    sjxx = spark.createDataFrame([("p1", "20230110235960"), ("p2", "20230111000000"), ("p3", "20211231120000"), (None, "20220101000000")], "ID string, CJSJ string")
    others = [(p, n) for p in ("p1", "p2") for n in "AB"] + [("p3", n) for n in ("A", "B", "C", "C", "")] + [(None, "A"), (None, "B")]
    got = same_dispute_candidates(
        ajbl, spark.createDataFrame(names, "AJBH string, XMMC string"), sjxx, spark.createDataFrame(others, "AJID string, GXRXM string")
    )
    assert sorted(map(tuple, got.collect())) == [("c1", "p1", 2, 365), ("c1", "p3", 3, 10)]


def test_same_dispute_with_many_names_equals_counting_names(spark):
    # made-up cases: every name is common, few cases share two
    rng = random.Random(4)
    ours = {f"c{k}": set(rng.choices(range(30), k=rng.choice([1, 2, 3, 12]))) for k in range(60)}
    theirs = {f"p{k}": set(rng.choices(range(30), k=rng.choice([1, 2, 3, 12]))) for k in range(60)}
    want = sorted((a, b, len(x & y), 3) for a, x in ours.items() for b, y in theirs.items() if len(x & y) >= 2)
    tables = [
        spark.createDataFrame([(c, "2022-01-10") for c in ours], "AJBH string, SLRQ string"),
        spark.createDataFrame([(c, f"n{n}") for c, names in ours.items() for n in names], "AJBH string, XMMC string"),
        spark.createDataFrame([(p, "20220113120000") for p in theirs], "ID string, CJSJ string"),
        spark.createDataFrame([(p, f"n{n}") for p, names in theirs.items() for n in names], "AJID string, GXRXM string"),
    ]
    for many in (4, 32):
        got = same_dispute_candidates(*tables, many_names=many)
        assert sorted(map(tuple, got.collect())) == want
    # single common names bring no cases together unless one has many names
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*first#\d+ = first#\d+.*second#\d+ = second#\d+", plan)
