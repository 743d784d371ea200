"""Case histories and the ledger, on made-up versions and on the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from casemesh.plans import history
from casemesh.plans.cases import CASE_COLUMNS
from casemesh.schemas import CASE_SCHEMA
from casemesh.sources.tables import Feeds

from conftest import data_dir


def versions(spark, rows):
    made = [dict(id=i, resource_id=r, update_time=dt.datetime(2023, m, d), status=s, result=x, case_type=t) for i, r, m, d, s, x, t in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in CASE_COLUMNS) for row in made], CASE_SCHEMA)


def test_first_times_and_month_ends(spark):
    rows = [(1, "a", 1, 5, 1, None, "x"), (1, "a", 1, 9, 2, None, "y"), (1, "a", 4, 1, 1, 1, "z"), (2, "b", 3, 1, None, None, "w"), (None, None, 6, 1, 4, 3, "v")]
    table = versions(spark, rows + rows[:2])
    times = {r.case_id: r for r in history.case_status_times(table).collect()}
    assert sorted(times) == [1, 2] and times[1].case_type == "z" and times[2].to_accept_time is None
    assert times[1].to_accept_time == dt.datetime(2023, 1, 5) and times[1].success_time == dt.datetime(2023, 4, 1)
    got = {(r.month.month, r.status): r.cases for r in history.month_end_status(table).collect()}
    assert got == {(1, 2): 1, (2, 2): 1, (3, 2): 1, (3, None): 1, (4, 1): 1, (4, None): 1}


def test_ledger_accounts_for_every_row(spark):
    for scale in ("odd", "sf0.001"):
        feeds = Feeds(spark, data_dir(scale))
        totals = {r.table_name: r.n for r in history.load_ledger_job(spark, data_dir(scale)).groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
        assert totals and totals == {t: feeds.table(t).count() for t in totals}
