"""Reload past days whose records were loaded before their case arrived.

A nightly load links a day's records to the cases known by then.  When a case
comes later, its earlier records stay out of the log table, and its parties
stay without a case, until their day is loaded again.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.ids import case_id
from casemesh.functions.times import parse_compact_seconds, parse_dashed_or_date
from casemesh.operators.lookups import bounded_broadcast, ethnicity_entries
from casemesh.plans.cases import case_links
from casemesh.plans.loads import CASES, LOGS, PEOPLE, require_valid_sources
from casemesh.plans.logs import cf_log_rows, jmlt_log_rows, union_logs
from casemesh.plans.people import jmlt_people_rows
from casemesh.settings import LoadWindow, RunContext
from casemesh.sinks.store import TableStore
from casemesh.sources.tables import Feeds

LATE_LINKS = "target_table string, case_source int, load_day date, late_links bigint"


def case_arrivals(feeds: Feeds) -> DataFrame:
    """``(id, arrived)``: the first day on which a load could take in each case of the two database feeds."""
    committees = bounded_broadcast(feeds.t_twh_code.select(F.col("twh").alias("SLDW")).distinct())
    cf = feeds.t_sjkj_rmtj_ajbl.join(committees, "SLDW", "left_semi")
    cf = cf.select(case_id(F.lit(S.SOURCE_CF), F.col("AJBH")).alias("id"), F.to_date(parse_dashed_or_date("SLRQ")).alias("day"))
    jm = feeds.v_sjxx.select(case_id(F.lit(S.SOURCE_JMLT), F.col("ID")).alias("id"), F.to_date(parse_compact_seconds("GXSJ")).alias("day"))
    return cf.unionByName(jm).where("id is not null and day is not null").groupBy("id").agg(F.min("day").alias("arrived"))


def late_links(feeds: Feeds, ctx: RunContext) -> DataFrame:
    """Links that nightly loads missed, by target, feed and day of the record.

    Records are counted per key and day before they meet the cases, so a case
    with very many records joins as one row a day."""
    days = lambda df, key, time: df.select(F.col(key).alias("key"), F.to_date(time).alias("load_day"))
    known = bounded_broadcast(ethnicity_entries(feeds.v_zd).select(F.col("DM").alias("MZ")).distinct())
    children = [
        (LOGS.name, S.SOURCE_CF, "num", days(union_logs(feeds.t_sjkj_rmtj_tjjl, feeds.t_sjkj_rmtj_dcjl), "AJBH", F.col("create_time"))),
        (LOGS.name, S.SOURCE_JMLT, "rid", days(feeds.v_spjg, "LSH", parse_compact_seconds("SPSJ"))),
        (PEOPLE.name, S.SOURCE_JMLT, "rid", days(feeds.v_sjgxr.join(known, "MZ", "left_semi"), "AJID", parse_compact_seconds("GXSJ"))),
    ]
    counted = None
    for table, source, kind, rows in children:
        rows = rows.where("key is not null and load_day is not null").groupBy("key", "load_day").agg(F.count(F.lit(1)).alias("n"))
        rows = rows.select(F.lit(table).alias("target_table"), F.lit(source).alias("case_source"), F.lit(kind).alias("kind"), "key", "load_day", "n")
        counted = rows if counted is None else counted.unionByName(rows)
    by = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("key"))
    cases = case_links(feeds, ctx).where(F.col("case_source") != S.SOURCE_XF)
    keys = cases.select("id", F.explode(F.array(by("num", "case_num"), by("rid", "resource_id"))).alias("k")).select("id", "k.*").distinct()
    late = counted.join(keys.join(case_arrivals(feeds), "id"), ["kind", "key"]).where("arrived > load_day")
    return late.groupBy("target_table", "case_source", "load_day").agg(F.sum("n").alias("late_links"))


def reload_late_days(spark: SparkSession, feeds: Feeds, store: TableStore, ctx: RunContext) -> DataFrame:
    """Load every day with late links again, each target's days in one commit, and report the links.

    Returns ``(target_table, case_source, load_day, late_links)``.  Rows of
    other days stay as they are, and a second run changes nothing.
    """
    require_valid_sources(feeds)
    report = late_links(feeds, ctx).collect()  # three rows a calendar day at most
    days = defaultdict(list)
    for row in report:
        days[row.target_table, row.case_source].append(row.load_day)
    cases = store.read(CASES)
    for (table, source), found in days.items():
        span = LoadWindow.of(min(found), max(found) + dt.timedelta(days=1))
        if table == PEOPLE.name:
            rows = jmlt_people_rows(feeds.v_sjgxr, cases, feeds.v_zd, span, ctx)
        elif source == S.SOURCE_CF:
            rows = cf_log_rows(feeds.t_sjkj_rmtj_tjjl, feeds.t_sjkj_rmtj_dcjl, cases, span)
        else:
            rows = jmlt_log_rows(feeds.v_spjg, cases, span)
        hit = F.to_date("_ts").isin(found)
        if table == PEOPLE.name:
            store.upsert_groups(PEOPLE, rows.where(hit))
        else:
            months = {f"{source}/m{day:%Y-%m}" for day in found}
            store.replace_matching(LOGS, rows.where(hit), hit & (F.col("_source") == source), months)
    return spark.createDataFrame([tuple(r) for r in report], LATE_LINKS)
