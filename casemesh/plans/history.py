"""Reports over the versions of a case, and the account of what a full load does with every source row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.times import parse_compact_seconds, parse_dashed_or_date
from casemesh.operators.lookups import bounded_broadcast, ethnicity_entries
from casemesh.plans.cases import CASE_COLUMNS, case_links, jmlt_case_rows
from casemesh.plans.reports import case_key_pairs
from casemesh.settings import RunContext
from casemesh.sources.tables import Feeds


def _newest(column: str) -> Column:
    """The value of ``column`` in the version that an upsert keeps.

    Versions compare by update time, then column by column; columns after the
    wanted one can't change its value."""
    upto = CASE_COLUMNS[: CASE_COLUMNS.index(column) + 1]
    return F.max(F.struct(F.col("update_time").alias("_version"), *upto))[column]


def case_status_times(versions: DataFrame) -> DataFrame:
    """When each police-community case first reached each status and result; NULL where it never did."""

    def first(column: str, value: int) -> Column:
        return F.min(F.when(F.col(column) == value, F.col("update_time")))

    return versions.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("case_id")).agg(
        _newest("case_type").alias("case_type"),
        first("status", 1).alias("to_accept_time"),
        first("status", 2).alias("dissolving_time"),
        first("status", 3).alias("closed_time"),
        first("result", 1).alias("success_time"),
        first("status", 4).alias("ending_time"),
        first("result", 3).alias("termination_time"),
    )


def month_end_status(versions: DataFrame) -> DataFrame:
    """Police-community cases by status at the end of each month, months without updates included.

    A case counts as one more in the month it enters a status and one less in
    the month it leaves, so no case is repeated for every month it lasts."""
    rows = versions.where(F.col("resource_id").isNotNull()).withColumn("month", F.trunc("update_time", "month"))
    ends = rows.groupBy("resource_id", "month").agg(_newest("status").alias("status"))
    ends = ends.withColumn("left", F.lead("month").over(Window.partitionBy("resource_id").orderBy("month")))
    moves = ends.select("status", F.explode(F.array(F.struct("month", F.lit(1).alias("n")), F.struct(F.col("left").alias("month"), F.lit(-1).alias("n")))).alias("m"))
    moves = moves.select("status", "m.*").where(F.col("month").isNotNull()).groupBy("month", "status").agg(F.sum("n").alias("n"))
    # from here on there is one row per month and status
    by_status = Window.partitionBy("status").orderBy("month")
    levels = moves.select(
        "status", "month",
        F.sum("n").over(by_status).alias("cases"),
        F.add_months(F.lead("month").over(by_status), -1).alias("until"),
        F.max("month").over(Window.partitionBy()).alias("last"),
    ).where(F.col("cases") > 0)
    months = F.sequence("month", F.coalesce("until", "last"), F.expr("interval 1 month"))
    return levels.select(F.explode(months).alias("month"), "status", "cases")


def load_ledger(f: Feeds, cases: DataFrame) -> DataFrame:
    """Rows of every feed table by what a load of all time does with them.

    The first that applies: no_key, no_time, no_committee, no_case, no_nation,
    unlinked (loaded without a case), else loaded.  Rows are counted per key
    before they meet the cases, so a hot key joins as one row."""
    nations = bounded_broadcast(ethnicity_entries(f.v_zd).select(F.col("DM").alias("_known")).distinct())
    committees = bounded_broadcast(f.t_twh_code.select(F.col("twh").alias("_known")).distinct())
    nothing, text = F.lit(False), F.lit(None).cast("string")

    def counted(table, df, early=text, key=text, match="", unlinked="no_case", late=text):
        """``early`` and ``late`` are outcomes found before and after the search for a case."""
        rows = df.select(
            F.lit(table).alias("table_name"), early.alias("early"), F.when(early.isNull(), key).alias("key"),
            F.lit(match).alias("match"), F.lit(unlinked).alias("without"), late.alias("late"),
        )
        return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))

    def no_time(column, parse):
        return F.when(parse(column).isNull(), "no_time")

    def known(df, lookup, column):
        return df.join(lookup, F.col(column) == F.col("_known"), "left")

    no_nation = F.when(F.col("_known").isNull(), "no_nation")
    no_id = F.when(F.col("ID").isNull(), "no_key")
    late_gxsj = F.coalesce(no_id, no_time("GXSJ", parse_compact_seconds))
    parts = [
        counted("t_sjkj_rmtj_ajbl", known(f.t_sjkj_rmtj_ajbl, committees, "SLDW"), F.coalesce(no_time("SLRQ", parse_dashed_or_date), F.when(F.col("_known").isNull(), "no_committee"))),
        counted("v_sjxx", f.v_sjxx, late_gxsj),
        counted("t_sjkj_rmtj_ajdsr", known(f.t_sjkj_rmtj_ajdsr, nations, "MZ"), key=F.col("AJBH"), match="num", late=no_nation),
        counted("t_sjkj_rmtj_tjjl", f.t_sjkj_rmtj_tjjl, no_time("TJRQ", parse_dashed_or_date), F.col("AJBH"), "num"),
        counted("t_sjkj_rmtj_dcjl", f.t_sjkj_rmtj_dcjl, no_time("DCRQ", parse_dashed_or_date), F.col("AJBH"), "num"),
        counted("v_spjg", f.v_spjg, no_time("SPSJ", parse_compact_seconds), F.col("LSH"), "rid"),
        # parties without a nation drop, whether their case is known or not
        counted("v_sjgxr", known(f.v_sjgxr, nations, "MZ"), F.coalesce(late_gxsj, no_nation), F.col("AJID"), "rid", "unlinked"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    keys = case_key_pairs(cases).groupBy("_match", "_k").agg(F.max(F.col("case_source") == S.SOURCE_CF).alias("_has_cf"))
    rows = rows.join(keys, (F.col("match") == F.col("_match")) & (F.col("key") == F.col("_k")), "left")
    # committee parties belong to committee cases only
    found = F.coalesce(F.when(F.col("table_name") == "t_sjkj_rmtj_ajdsr", F.col("_has_cf")).otherwise(F.col("_k").isNotNull()), nothing)
    alone = F.when((F.col("match") != "") & ~found, F.col("without"))
    outcome = F.coalesce("early", alone, "late", F.lit("loaded"))
    return rows.groupBy("table_name", outcome.alias("outcome")).agg(F.sum("n").alias("rows"))


# ------------------------------------------------------------------ jobs
def _all_versions(spark: SparkSession, folder: str, ctx: RunContext | None) -> DataFrame:
    f = Feeds(spark, folder)
    return jmlt_case_rows(f.v_sjxx, f.t_manage_jmlt_jf_code, S.WHOLE_SPAN, ctx or S.standard_context(spark))


def case_status_times_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return case_status_times(_all_versions(spark, folder, ctx))


def month_end_status_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return month_end_status(_all_versions(spark, folder, ctx))


def load_ledger_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    f = Feeds(spark, folder)
    return load_ledger(f, case_links(f, ctx or S.standard_context(spark)))
