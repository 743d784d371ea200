"""Physical plans and the skew paths that only large inputs take."""

import datetime as dt

from pyspark.sql import functions as F

from casemesh.functions import ages, times
from casemesh.plans import cases, reports
from casemesh.settings import LoadWindow
from casemesh.sources.tables import Feeds

from conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_pushed_down_and_lookup_broadcast(spark):
    text = plan(cases.cf_cases_job(spark, data_dir("sf0.01"), LoadWindow.of("2022-01-01", "2023-01-01")))
    assert "PushedFilters: [IsNotNull(SLRQ), GreaterThanOrEqual(SLRQ" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "CartesianProduct" not in text and "PythonUDF" not in text and "BatchEvalPython" not in text


def test_approx_distinct_within_five_percent(spark):
    sjgxr = Feeds(spark, data_dir("sf0.1")).v_sjgxr
    est = {r.month: r.people_estimate for r in reports.approx_distinct_parties(sjgxr).collect()}
    from casemesh.functions.times import parse_compact_seconds

    exact = {
        r.month: r.n
        for r in sjgxr.select(F.trunc(parse_compact_seconds("CJSJ"), "month").alias("month"), "GXRZJH")
        .where(F.col("month").isNotNull() & F.col("GXRZJH").isNotNull())
        .groupBy("month").agg(F.count_distinct("GXRZJH").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_time_and_age_rules_use_their_text_a_few_times(spark):
    # every use is evaluated again for each row
    df = spark.createDataFrame([("110101199007180011",)], "spelled string")
    uses = lambda rule: df.select(rule)._jdf.queryExecution().analyzed().toString().split("\n")[0].count("spelled#")
    assert uses(ages.age_from_id("spelled", dt.date(2023, 8, 1))) <= 40
    assert uses(times.parse_compact_seconds("spelled")) <= 9
    assert uses(times.parse_dashed_or_date("spelled")) == 2
