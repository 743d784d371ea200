"""Open windows, stored tables that outlive setting changes, and seeds kept out of plans.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import protect
from casemesh.functions.codes import to_int
from casemesh.functions.times import parse_compact_seconds
from casemesh.sinks.store import TableSpec, TableStore
from casemesh.sources.window import window_scan
from casemesh.streaming.cases_stream import jmlt_cases_stream_job
from tests.conftest import data_dir


def test_all_time_keeps_every_known_time(spark):
    rows = [("19990102030405",), ("20310102030405",), ("20230230000000",), (None,), ("20230101000000\n",)]
    frame = spark.createDataFrame(rows, "t string")
    got = {r[0] for r in window_scan(frame, "t", S.WHOLE_SPAN, "compact").collect()}
    assert got == {"19990102030405", "20310102030405"}
    until = S.LoadWindow(S.FIRST, dt.datetime(2000, 1, 1))
    assert [r[0] for r in window_scan(frame, "t", until, "compact").collect()] == ["19990102030405"]


def test_trailing_line_break_is_no_number_or_time(spark):
    frame = spark.createDataFrame([("12\n", "20230101000000\n")], "n string, t string")
    assert tuple(frame.select(to_int("n"), parse_compact_seconds("t")).first()) == (None, None)


def test_bucket_count_belongs_to_the_table(spark, tmp_path):
    schema = spark.createDataFrame([], "id string, v int").schema
    store = TableStore(spark, str(tmp_path))
    for buckets, v in ((8, 1), (5, 2)):
        rows = spark.range(20).select(F.col("id").cast("string").alias("id"), F.lit(v).alias("v"))
        rows = rows.withColumns({"_source": F.lit(1), "_key": F.col("id"), "_ts": F.lit(None).cast("timestamp_ntz")})
        spec = TableSpec("t", schema, keyed_sources=(1,), buckets=buckets)
        store.upsert_rows(spec, rows, ["v"])
    assert sorted(r["v"] for r in store.read(spec).collect()) == [2] * 20


def test_commit_never_overwrites(spark, tmp_path):
    fs = TableStore(spark, str(tmp_path)).fs
    assert fs.create_new(f"{tmp_path}/a/1.json", "one") and not fs.create_new(f"{tmp_path}/a/1.json", "two")
    assert fs.read_text(f"{tmp_path}/a/1.json") == "one" and fs.list_names(f"{tmp_path}/a") == ["1.json"]


def test_neither_seed_nor_key_is_in_the_plan(spark):
    frame = spark.createDataFrame([("x",)], "v string").select(protect.encrypt("v", "made-up-seed").alias("e"))
    frame.collect()
    plan = frame._jdf.queryExecution().toString()
    key = protect.derive_key("made-up-seed")
    assert "made-up-seed" not in plan and key.hex().upper() not in plan.upper().replace(" ", "") and str(list(key)) not in plan
    with pytest.raises(ValueError):
        protect.encrypt("v", None)


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    for name in ("v_sjxx", "t_manage_jmlt_jf_code"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = jmlt_cases_stream_job(spark, str(tmp_path)).count()
    assert got == jmlt_cases_stream_job(spark, data_dir("sf0.001")).count() > 0
