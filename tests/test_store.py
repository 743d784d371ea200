"""Stored-target commits: append, window replacement, upserts, failed writes."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from casemesh.schemas import ddl
from casemesh.session import work_root
from casemesh.settings import LoadWindow
from casemesh.sinks.store import REJECTED, TableSpec, TableStore

SPEC = TableSpec("t", ddl("key string, source int, time timestamp_ntz"), keyed_sources=(1,), buckets=4)
WINDOW = LoadWindow.of("2023-07-17 00:00:00", "2023-07-18 00:00:00")


def rows(spark, data):
    df = spark.createDataFrame(data, "key string, source int, time timestamp_ntz")
    return df.select("*", F.col("source").alias("_source"), F.col("key").alias("_key"), F.col("time").alias("_ts"))


def t(h, day=17):
    return dt.datetime(2023, 7, day, h)


@pytest.fixture
def store(spark):
    s = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    s.append(SPEC, rows(spark, [("a", 2, t(9)), ("b", 1, t(9)), ("c", 2, t(0, 18)), ("d", 2, None)]))
    return s


def keys(store):
    return sorted(r.key for r in store.read(SPEC).collect())


def test_append_twice(spark, store):
    batch = rows(spark, [("e", 2, t(10))])
    store.append(SPEC, batch)
    store.append(SPEC, batch)
    assert keys(store) == ["a", "b", "c", "d", "e", "e"]


def test_replace_window(spark, store):
    store.replace_window(SPEC, rows(spark, [("e", 2, t(10))]), WINDOW, column="time")
    assert keys(store) == ["c", "d", "e"]


def test_replace_window_closed(spark, store):
    closed = LoadWindow.of(WINDOW.begin, WINDOW.end, "closed")
    store.replace_window(SPEC, rows(spark, [("e", 2, t(10))]), closed, column="time")
    assert keys(store) == ["d", "e"]


def test_replace_source_window_rerun_and_empty(spark, store):
    batch = rows(spark, [("e", 2, t(10))])
    for _ in range(2):
        store.replace_window(SPEC, batch, WINDOW, source=2)
        assert keys(store) == ["b", "c", "d", "e"]
    store.replace_window(SPEC, batch.limit(0), WINDOW, source=2)
    assert keys(store) == ["b", "c", "d"]


def test_upsert_latest_wins(spark, store):
    store.upsert_rows(SPEC, rows(spark, [("a", 2, t(11)), ("b", 1, t(9, 16))]), ["_ts"])
    got = {(r.key, r.time) for r in store.read(SPEC).collect()}
    assert ("a", t(11)) in got and ("b", t(9)) in got and ("b", t(9, 16)) not in got
    assert keys(store) == ["a", "b", "c", "d"]


@pytest.mark.parametrize("upsert", [lambda s, b: s.upsert_rows(SPEC, b, ["_ts"]), lambda s, b: s.upsert_groups(SPEC, b)])
def test_first_rows_of_each_key_are_written_once(spark, upsert):
    store = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    written = []
    write = store._write
    store._write = lambda *args: written.append(args) or write(*args)
    upsert(store, rows(spark, [("a", 1, t(9)), ("b", 1, t(9))]))
    assert len(written) == 1 and keys(store) == ["a", "b"]
    other = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    upsert(other, rows(spark, [("a", 1, t(9)), ("a", 1, t(10)), (None, 1, t(9))]))
    assert [(r.key, r.time) for r in other.read(SPEC).collect()] == [("a", t(10))]


def test_versions_of_a_key_are_merged_before_they_are_written(spark):
    store = TableStore(spark, f"{work_root(spark)}/store-{uuid.uuid4().hex[:8]}")
    written = []
    write = store._write
    store._write = lambda *args: written.append(args) or write(*args)
    counts = {"rows": F.count(F.lit(1)), REJECTED: F.count_if(F.col("_key").isNull())}
    versions = [("a", 1, t(10)), ("a", 1, t(9)), ("a", 1, t(10)), ("b", 1, None), (None, 1, t(9)), (None, 1, t(11))]
    staged = store.stage_newest(SPEC, rows(spark, versions), ["_ts"], counts)
    assert staged.counts == {"rows": 6, REJECTED: 2}
    assert store.upsert_rows(SPEC, staged, ["_ts"])["applied"] == [{"rejected": 2}]
    assert len(written) == 1 and {(r.key, r.time) for r in store.read(SPEC).collect()} == {("a", t(10)), ("b", None)}
    # with stored rows the newest of both wins
    store.upsert_rows(SPEC, store.stage_newest(SPEC, rows(spark, [("a", 1, t(8)), ("b", 1, t(8)), ("b", 1, t(7))]), ["_ts"], counts), ["_ts"])
    assert sorted((r.key, r.time) for r in store.read(SPEC).collect()) == [("a", t(10)), ("b", t(8))]
    none = store.stage_newest(SPEC, rows(spark, versions).limit(0), ["_ts"], counts)
    assert store.upsert_rows(SPEC, none, ["_ts"])["applied"][-1] == {"rejected": 0} and keys(store) == ["a", "b"]


def test_failed_write_leaves_table(spark, store):
    before = sorted(tuple(r) for r in store.read(SPEC).collect())
    version = store.manifest("t")["version"]
    # a batch that fails while it is being written
    bad = rows(spark, [("x", 2, t(10)), ("y", 2, t(11))]).withColumn(
        "key", F.when(F.col("key") == "y", F.raise_error(F.lit("made-up write failure"))).otherwise(F.col("key"))
    )
    with pytest.raises(Exception):
        store.replace_window(SPEC, bad, WINDOW, source=2)
    assert store.manifest("t")["version"] == version
    assert sorted(tuple(r) for r in store.read(SPEC).collect()) == before


def test_mirror_text_slice_bounds(spark):
    from casemesh.sources.window import text_slice

    df = spark.createDataFrame(
        [("2023-07-17",), ("2023-07-18",), ("2023-07-17 00:00:00",), ("20230717235960",), ("20230718000000",), (None,)], "t string"
    )
    window = LoadWindow.of("2023-07-17 12:00:00", "2023-07-18 00:00:00")
    date_hits = [r[0] for r in df.select(text_slice(F.col("t"), window, "date")).collect()]
    # date columns compare whole days; text order puts the dashed value after its date
    assert date_hits == [True, False, True, False, False, False]
    compact_hits = [r[0] for r in df.select(text_slice(F.col("t"), window, "compact")).collect()]
    assert compact_hits == [False, False, False, True, False, False]
