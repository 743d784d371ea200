"""Reports over the feeds and the unified tables.

Aggregations that count distinct things per group are written in two
stages -- first one row per (group, thing), then the group totals -- so that
each stage is a partial (map-side) aggregation and a group holding a third
of all rows is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import codes, protect
from casemesh.functions.ages import age_from_id
from casemesh.functions.places import path_slot
from casemesh.functions.times import parse_compact_minutes, parse_compact_seconds, parse_dashed_or_date, parse_date_text
from casemesh.operators.lookups import bounded_broadcast, ethnicity_entries
from casemesh.plans.cases import case_keys, case_links, cf_case_rows, jmlt_case_rows, petition_case_rows, petition_rows
from casemesh.plans.logs import union_logs
from casemesh.schemas import SOURCE_SCHEMAS
from casemesh.sources import sheets
from casemesh.sources.tables import Feeds


def _ctx(spark, ctx):
    return ctx or S.standard_context(spark)


def _month(ts) -> F.Column:
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


# ------------------------------------------------------------ case reports
def case_status_summary(cases: DataFrame) -> DataFrame:
    """Distinct case ids per (feed, month of create_time, status); NULLs are groups."""
    per_case = cases.select("case_source", _month("create_time").alias("month"), "status", "id").distinct()
    return per_case.groupBy("case_source", "month", "status").agg(F.count("id").alias("cases"))


def case_status_summary_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    return case_status_summary(case_keys(Feeds(spark, folder), _ctx(spark, ctx)))


def committee_workload(ajbl: DataFrame) -> DataFrame:
    """Per committee and year of acceptance: distinct cases, succeeded,
    failed and the success share.  Unknown committees are kept."""
    rows = ajbl.select("SLDW", "AJBH", "TJJG", parse_dashed_or_date("SLRQ").alias("_slrq")).where(
        F.col("SLDW").isNotNull() & F.col("_slrq").isNotNull()
    )
    per_case = rows.groupBy("SLDW", F.year("_slrq").alias("year"), "AJBH").agg(
        F.max((F.col("TJJG") == S.OUTCOME_SUCCEEDED).cast("int")).alias("_ok"),
        F.max((F.col("TJJG") == S.OUTCOME_FAILED).cast("int")).alias("_failed"),
    )
    known = F.col("AJBH").isNotNull()
    totals = per_case.groupBy(F.col("SLDW").alias("committee"), "year").agg(
        F.count("AJBH").alias("cases"),
        F.count(F.when(known & (F.col("_ok") == 1), 1)).alias("succeeded"),
        F.count(F.when(known & (F.col("_failed") == 1), 1)).alias("failed"),
    )
    return totals.withColumn("success_share", F.try_divide(F.col("succeeded").cast("double"), F.col("cases")))


def committee_workload_job(spark: SparkSession, folder: str) -> DataFrame:
    return committee_workload(Feeds(spark, folder).t_sjkj_rmtj_ajbl)


def region_case_counts(cf_cases: DataFrame) -> DataFrame:
    """Distinct committee cases and succeeded cases per county slot and year."""
    per_case = cf_cases.select(
        path_slot("place_code", 3).alias("county"),
        F.year("create_time").alias("year"),
        "case_num",
        (F.col("status") == 3).cast("int").alias("_ok"),
    ).groupBy("county", "year", "case_num").agg(F.max("_ok").alias("_ok"))
    return per_case.groupBy("county", "year").agg(
        F.count("case_num").alias("cases"),
        F.count(F.when(F.col("case_num").isNotNull() & (F.col("_ok") == 1), 1)).alias("succeeded"),
    )


def region_case_counts_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return region_case_counts(cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, S.WHOLE_SPAN, _ctx(spark, ctx)))


def case_multiplicity_report(rows: DataFrame) -> DataFrame:
    """Natural keys that load as more than one row, with their row counts."""
    keyed = rows.select("case_source", F.col("_key").alias("natural_key"))
    return keyed.groupBy("case_source", "natural_key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def all_case_versions(f: Feeds, ctx) -> DataFrame:
    """Every row the three case loads return over the whole span, before any upsert; petitions without ``place_code``."""
    cf = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, S.WHOLE_SPAN, ctx)
    jm = jmlt_case_rows(f.v_sjxx, f.t_manage_jmlt_jf_code, S.WHOLE_SPAN, ctx)
    xf = petition_case_rows(f.xf_sheet_rows, f.v_zd, ctx, resolve_places=False)
    return cf.unionByName(jm).unionByName(xf)


def case_multiplicity_report_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return case_multiplicity_report(all_case_versions(f, _ctx(spark, ctx)))


def assign_case_ids(rows: DataFrame) -> DataFrame:
    """One row per (feed, natural key) with its id and whether another key shares the id."""
    from casemesh.functions.ids import case_id

    keys = rows.select("case_source", F.col("_key").alias("natural_key")).distinct()
    with_id = keys.withColumn("id", case_id(F.col("case_source"), F.col("natural_key")))
    shared = (
        with_id.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return with_id.join(shared, F.col("id") == F.col("_id"), "left").select(
        "case_source", "natural_key", "id", F.col("_n").isNotNull().alias("collides")
    )


def assign_case_ids_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return assign_case_ids(all_case_versions(f, _ctx(spark, ctx)))


# ------------------------------------------------------------ party reports
AGE_BANDS = (("0-17", 0, 17), ("18-29", 18, 29), ("30-44", 30, 44), ("45-59", 45, 59))


def age_band(age) -> F.Column:
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull() | (a == -1), F.lit("unknown"))
    for name, lo, hi in AGE_BANDS:
        expr = expr.when(a.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("60+"))


def party_age_profile(ajdsr: DataFrame, sjgxr: DataFrame, as_of) -> DataFrame:
    ages = ajdsr.select(F.lit("cf").alias("feed"), age_from_id("DSRZJHM", as_of).alias("age")).unionByName(
        sjgxr.select(F.lit("jmlt").alias("feed"), age_from_id("GXRZJH", as_of).alias("age"))
    )
    return ages.groupBy("feed", age_band("age").alias("band")).agg(F.count(F.lit(1)).alias("parties"))


def party_age_profile_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return party_age_profile(f.t_sjkj_rmtj_ajdsr, f.v_sjgxr, _ctx(spark, ctx).as_of)


def person_key(c) -> F.Column:
    k = F.upper(F.regexp_replace(F.col(c), " ", ""))
    return F.when(F.length(k).isin(15, 18), k)


def repeat_parties(ajdsr: DataFrame, sjgxr: DataFrame, id_seed: str) -> DataFrame:
    """People (by normalised ID number) in two or more distinct cases, reported encrypted."""
    links = ajdsr.select(person_key("DSRZJHM").alias("person_key"), F.lit("cf").alias("feed"), F.col("AJBH").alias("case")).unionByName(
        sjgxr.select(person_key("GXRZJH").alias("person_key"), F.lit("jmlt").alias("feed"), F.col("AJID").alias("case"))
    )
    per_case = links.where(F.col("person_key").isNotNull() & F.col("case").isNotNull()).distinct()
    per_person = per_case.groupBy("person_key").agg(
        F.count(F.lit(1)).alias("cases"), F.count_distinct("feed").cast("int").alias("feeds")
    )
    return per_person.where(F.col("cases") >= 2).select(
        protect.encrypt("person_key", id_seed).alias("person"), "cases", "feeds"
    )


def repeat_parties_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return repeat_parties(f.t_sjkj_rmtj_ajdsr, f.v_sjgxr, _ctx(spark, ctx).id_seed)


def approx_distinct_parties(sjgxr: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct ID numbers per month of creation.

    The estimate is HyperLogLog++ with relative standard deviation ``rsd``:
    each task keeps a fixed-size sketch, so the cost does not grow with the
    number of distinct people."""
    rows = sjgxr.select(parse_compact_seconds("CJSJ").alias("_cjsj"), "GXRZJH").where(
        F.col("_cjsj").isNotNull() & F.col("GXRZJH").isNotNull()
    )
    return rows.groupBy(_month("_cjsj").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("GXRZJH", rsd).cast("bigint").alias("people_estimate")
    )


def approx_distinct_parties_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_parties(Feeds(spark, folder).v_sjgxr)


def dictionary_misses(ajdsr: DataFrame, sjgxr: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Parties whose ethnicity code finds no dictionary entry, per feed and code."""
    counts = (
        ajdsr.select(F.lit("cf").alias("feed"), "MZ")
        .unionByName(sjgxr.select(F.lit("jmlt").alias("feed"), "MZ"))
        .groupBy("feed", "MZ")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = bounded_broadcast(ethnicity_entries(dictionary).select(F.col("DM").alias("_dm")).distinct())
    return counts.join(known, F.col("MZ") == F.col("_dm"), "left_anti")


def dictionary_misses_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return dictionary_misses(f.t_sjkj_rmtj_ajdsr, f.v_sjgxr, f.v_zd)


# ------------------------------------------------------------- log reports
def case_timelines(ajbl: DataFrame, records: DataFrame) -> DataFrame:
    """Per committee case number: acceptance time and its record history."""
    accepted = (
        ajbl.where(F.col("AJBH").isNotNull())
        .groupBy("AJBH")
        .agg(F.min(parse_dashed_or_date("SLRQ")).alias("accepted"))
    )
    recs = records.select(F.col("AJBH").alias("_ajbh"), "create_time")
    joined = recs.join(accepted, F.col("_ajbh") == F.col("AJBH"), "inner")
    history = joined.groupBy("AJBH").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("create_time").alias("first_record"),
        F.max("create_time").alias("last_record"),
        F.count(F.when(F.col("create_time") < F.col("accepted"), 1)).alias("records_before_acceptance"),
    )
    return accepted.join(history, "AJBH", "left").select(
        "AJBH",
        "accepted",
        F.coalesce("records", F.lit(0)).alias("records"),
        "first_record",
        "last_record",
        F.coalesce("records_before_acceptance", F.lit(0)).alias("records_before_acceptance"),
    )


def case_timelines_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return case_timelines(f.t_sjkj_rmtj_ajbl, union_logs(f.t_sjkj_rmtj_tjjl, f.t_sjkj_rmtj_dcjl))


def approval_step_durations(spjg: DataFrame) -> DataFrame:
    """Per case id: step count, first and last step time, elapsed hours.

    min/max/count aggregate on the map side, so the long-running case with
    a large share of all steps costs one partial row per task."""
    steps = spjg.where(F.col("LSH").isNotNull()).select("LSH", parse_compact_seconds("SPSJ").alias("_t"))
    agg = steps.groupBy("LSH").agg(
        F.count(F.lit(1)).alias("steps"), F.min("_t").alias("first_step"), F.max("_t").alias("last_step")
    )
    return agg.withColumn("span_hours", F.timestamp_diff("SECOND", "first_step", "last_step") / F.lit(3600.0))


def approval_step_durations_job(spark: SparkSession, folder: str) -> DataFrame:
    return approval_step_durations(Feeds(spark, folder).v_spjg)


def case_key_pairs(cases: DataFrame) -> DataFrame:
    """``(_match, _k, case_source)`` of every case: its ``case_num`` under
    ``"num"`` and its ``resource_id`` under ``"rid"``; one pass over the table."""
    return cases.select(
        "case_source",
        F.explode(
            F.array(
                F.struct(F.lit("num").alias("_match"), F.col("case_num").alias("_k")),
                F.struct(F.lit("rid").alias("_match"), F.col("resource_id").alias("_k")),
            )
        ).alias("_e"),
    ).select("_e._match", "_e._k", "case_source").where(F.col("_k").isNotNull())


def _child_keys(f: Feeds) -> DataFrame:
    """Child rows counted per (kind, table, key, match), before any join.

    Counting first turns a key with a third of all rows into one row, so the
    join after it is balanced whatever the skew."""
    children = (
        f.t_sjkj_rmtj_ajdsr.select(F.lit("cf_people").alias("kind"), F.lit("t_sjkj_rmtj_ajdsr").alias("child_table"), F.col("AJBH").alias("_ck"), F.lit("num").alias("_cm"))
        .unionByName(f.v_sjgxr.select(F.lit("jmlt_people"), F.lit("v_sjgxr"), F.col("AJID"), F.lit("rid")).toDF("kind", "child_table", "_ck", "_cm"))
        .unionByName(f.t_sjkj_rmtj_tjjl.select(F.lit("cf_logs"), F.lit("t_sjkj_rmtj_tjjl"), F.col("AJBH"), F.lit("num")).toDF("kind", "child_table", "_ck", "_cm"))
        .unionByName(f.t_sjkj_rmtj_dcjl.select(F.lit("cf_logs"), F.lit("t_sjkj_rmtj_dcjl"), F.col("AJBH"), F.lit("num")).toDF("kind", "child_table", "_ck", "_cm"))
        .unionByName(f.v_spjg.select(F.lit("jmlt_logs"), F.lit("v_spjg"), F.col("LSH"), F.lit("rid")).toDF("kind", "child_table", "_ck", "_cm"))
    )
    return children.groupBy("kind", "child_table", "_ck", "_cm").agg(F.count(F.lit(1)).alias("_n"))


CHILD_KINDS = ("cf_people", "jmlt_people", "cf_logs", "jmlt_logs")


def unlinked_children_report(f: Feeds, cases: DataFrame) -> DataFrame:
    """Child rows per kind and how many find no case (NULL keys never do).

    Committee parties match committee case numbers only; the other kinds
    match any feed's cases."""
    keys = case_key_pairs(cases).groupBy("_match", "_k").agg(
        F.max((F.col("case_source") == S.SOURCE_CF).cast("int")).alias("_has_cf")
    )
    kids = _child_keys(f)
    joined = kids.join(keys, (F.col("_ck") == F.col("_k")) & (F.col("_cm") == F.col("_match")), "left")
    linked = F.col("_k").isNotNull() & ((F.col("kind") != "cf_people") | (F.col("_has_cf") == 1))
    counts = joined.select("kind", "_n", linked.alias("_linked"))
    none = kids.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CHILD_KINDS))).alias("kind"), F.lit(0), F.lit(True))
    return counts.union(none).groupBy("kind").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("_linked"), F.col("_n"))), F.lit(0)).cast("bigint").alias("unlinked"),
    )


def unlinked_children_report_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return unlinked_children_report(f, case_links(f, _ctx(spark, ctx)))


def cross_feed_links(f: Feeds, cases: DataFrame) -> DataFrame:
    """Child rows that link to a case of another feed, per child table and that case's feed.

    Children are counted per key and cases per (key, feed) before they meet,
    so a hot key joins as one row; the case table is read once."""
    own = {"num": S.SOURCE_CF, "rid": S.SOURCE_JMLT}
    case_counts = case_key_pairs(cases).groupBy("_match", "_k", "case_source").agg(F.count(F.lit(1)).alias("_cases"))
    kids = _child_keys(f).where(F.col("kind") != "cf_people")
    other_feed = ((F.col("_match") == "num") & (F.col("case_source") != own["num"])) | (
        (F.col("_match") == "rid") & (F.col("case_source") != own["rid"])
    )
    pairs = kids.join(case_counts.where(other_feed), (F.col("_ck") == F.col("_k")) & (F.col("_cm") == F.col("_match")), "inner")
    return pairs.groupBy("child_table", "case_source").agg(F.sum(F.col("_n") * F.col("_cases")).cast("bigint").alias("rows"))


def cross_feed_links_job(spark: SparkSession, folder: str, ctx=None) -> DataFrame:
    f = Feeds(spark, folder)
    return cross_feed_links(f, case_links(f, _ctx(spark, ctx)))


# ---------------------------------------------------------- source quality
def _dated_names(cases: DataFrame, case: str, time, people: DataFrame, of: str, name: str) -> DataFrame:
    """Distinct party names of each case with the case's first day: columns case, name, day."""
    days = cases.where(F.col(case).isNotNull()).groupBy(F.col(case).alias("case")).agg(F.to_date(F.min(time)).alias("day"))
    names = people.select(F.col(of).alias("case"), F.col(name).alias("name")).where("name <> ''").distinct()
    return names.join(days.where("day IS NOT NULL"), "case")


def _name_pairs(names: DataFrame) -> DataFrame:
    """Every two names of each case, in order of spelling: columns case, day, first, second."""
    listed = names.groupBy("case", "day").agg(F.array_sort(F.collect_list("name")).alias("names"))
    later = lambda k: F.slice("names", k + 2, F.size("names"))
    pairs = F.flatten(F.transform("names", lambda a, k: F.transform(later(k), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    return listed.select("case", "day", F.inline(pairs))


def same_dispute_candidates(
    ajbl: DataFrame, ajdsr: DataFrame, sjxx: DataFrame, sjgxr: DataFrame, max_days: int = 365, many_names: int = 32
) -> DataFrame:
    """Committee and police-community cases that share two party names or more within ``max_days``.

    Cases meet on pairs of names: single names are so common that nearly all
    pairs of cases with one in common share no other.  A case with over
    ``many_names`` names has too many pairs and meets the others on each name.
    """
    in_case = Window.partitionBy("case")
    ours = _dated_names(ajbl, "AJBH", parse_dashed_or_date("SLRQ"), ajdsr, "AJBH", "XMMC").withColumn("n", F.count("name").over(in_case))
    theirs = _dated_names(sjxx, "ID", parse_compact_seconds("CJSJ"), sjgxr, "AJID", "GXRXM").withColumn("n", F.count("name").over(in_case))
    few, many = F.col("n") <= many_names, F.col("n") > many_names
    apart = F.abs(F.date_diff("day", "other"))

    def common(left: DataFrame, right: DataFrame, on: list) -> DataFrame:
        """How many of the columns ``on`` the cases of both feeds have in common."""
        left, right = left.select(F.col("case").alias("AJBH"), "day", *on), right.select(F.col("case").alias("ID"), F.col("day").alias("other"), *on)
        near = left.join(right, on).where(apart <= max_days)
        return near.groupBy("AJBH", "ID", apart.alias("days_apart")).agg(F.count(F.lit(1)).alias("shared"))

    # n names in common make n * (n - 1) / 2 pairs in common
    n = F.round((1 + F.sqrt(8 * F.col("shared") + 1)) / 2).cast("long")
    found = common(_name_pairs(ours.where(few)), _name_pairs(theirs.where(few)), ["first", "second"]).withColumn("shared", n)
    for left, right in ((ours, theirs.where(many)), (ours.where(many), theirs.where(few))):
        found = found.unionByName(common(left, right, ["name"]).where("shared >= 2"))
    return found.select("AJBH", "ID", F.col("shared").alias("shared_names"), "days_apart")


def same_dispute_candidates_job(spark: SparkSession, folder: str, max_days: int = 365) -> DataFrame:
    f = Feeds(spark, folder)
    tables = f.t_sjkj_rmtj_ajbl, f.t_sjkj_rmtj_ajdsr, f.v_sjxx, f.v_sjgxr
    return same_dispute_candidates(*tables, max_days=max_days)


def latest_case_versions(sjxx: DataFrame) -> DataFrame:
    """Per police-community case id: rows, distinct versions, latest update."""
    versions = sjxx.where(F.col("ID").isNotNull()).groupBy(*sjxx.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("ID").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max(parse_compact_seconds("GXSJ")).alias("latest_update"),
    )


def latest_case_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_case_versions(Feeds(spark, folder).v_sjxx)


DUPLICATE_CHECKED = (
    "t_sjkj_rmtj_ajbl", "t_sjkj_rmtj_ajdsr", "t_sjkj_rmtj_tjjl", "t_sjkj_rmtj_dcjl",
    "v_sjxx", "v_sjgxr", "v_spjg", "v_zd", "t_twh_code", "t_manage_jmlt_jf_code",
)


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, rows, distinct_rows, repeated)`` in one pass: group by all columns."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def duplicate_row_report_job(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    parts = [duplicate_rows(f.table(t), t) for t in DUPLICATE_CHECKED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_update_report(sjxx: DataFrame) -> DataFrame:
    """Per update date: rows, rows created on an earlier day, greatest lag in days."""
    rows = sjxx.select(
        F.to_date(parse_compact_seconds("CJSJ")).alias("_c"), F.to_date(parse_compact_seconds("GXSJ")).alias("update_date")
    ).where(F.col("_c").isNotNull() & F.col("update_date").isNotNull())
    lag = F.datediff("update_date", "_c")
    return rows.groupBy("update_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_c") < F.col("update_date"), 1)).alias("created_earlier"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def late_update_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_update_report(Feeds(spark, folder).v_sjxx)


# (table, column, parser) of every text column the loads parse
PARSED_COLUMNS = (
    ("t_sjkj_rmtj_ajbl", "SLRQ", parse_dashed_or_date),
    ("t_sjkj_rmtj_ajbl", "FSRQ", parse_dashed_or_date),
    ("t_sjkj_rmtj_tjjl", "TJRQ", parse_dashed_or_date),
    ("t_sjkj_rmtj_dcjl", "DCRQ", parse_dashed_or_date),
    ("t_sjkj_rmtj_ajdsr", "DSRLX", codes.to_int),
    ("v_sjxx", "CJSJ", parse_compact_seconds),
    ("v_sjxx", "GXSJ", parse_compact_seconds),
    ("v_sjxx", "FSSJ", parse_compact_minutes),
    ("v_sjxx", "BLZT", codes.to_int),
    ("v_sjxx", "SJZT", codes.to_int),
    ("v_sjgxr", "CJSJ", parse_compact_seconds),
    ("v_sjgxr", "GXSJ", parse_compact_seconds),
    ("v_spjg", "SPSJ", parse_compact_seconds),
)


def parse_failure_report(f: Feeds) -> DataFrame:
    """Non-NULL values and values whose parse gives NULL, per parsed column;
    one aggregation pass per table."""
    out = None
    tables: dict[str, list] = {}
    for table, column, parser in PARSED_COLUMNS:
        tables.setdefault(table, []).append((column, parser))
    for table, cols in tables.items():
        df = f.table(table)
        aggs = []
        for column, parser in cols:
            c = F.col(column)
            aggs.append(F.count(c).alias(f"{column}__n"))
            aggs.append(F.count(F.when(c.isNotNull() & parser(column).isNull(), 1)).alias(f"{column}__bad"))
        totals = df.agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(F.lit(column).alias("column_name"), F.col(f"{column}__n").alias("non_null"), F.col(f"{column}__bad").alias("bad"))
                    for column, _ in cols
                ]
            )
        )
        part = totals.select(F.lit(table).alias("table_name"), stack.alias("_s")).select("table_name", "_s.*")
        out = part if out is None else out.unionByName(part)
    return out


def parse_failure_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_failure_report(Feeds(spark, folder))


def quarantine_reasons(sjxx: DataFrame) -> DataFrame:
    """Rows of the police-community case feed failing validation, with the first failing check."""
    bad_code = (F.col("BLZT").isNotNull() & codes.to_int("BLZT").isNull()) | (
        F.col("SJZT").isNotNull() & codes.to_int("SJZT").isNull()
    )
    reason = (
        F.when(F.col("ID").isNull() | (F.col("ID") == ""), F.lit("no_id"))
        .when(parse_compact_seconds("GXSJ").isNull() | parse_compact_seconds("CJSJ").isNull(), F.lit("bad_time"))
        .when(bad_code, F.lit("bad_code"))
    )
    return sjxx.withColumn("reason", reason)


def petition_type_trend(sheet_rows: DataFrame) -> DataFrame:
    """Petitions per month of registration and type, each petition number once."""
    latest = petition_rows(sheet_rows).withColumn("_date_text", sheets.cell(sheets.CELL_DATE))
    return latest.groupBy(
        _month(parse_date_text("_date_text")).alias("month"),
        sheets.cell(sheets.CELL_TYPE).alias("petition_type"),
    ).agg(F.count(F.lit(1)).alias("petitions"))


def petition_type_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return petition_type_trend(Feeds(spark, folder).xf_sheet_rows)


# ------------------------------------------------------------ schema check
def _type_name(dt) -> str:
    return dt.simpleString()


def schema_differences(f: Feeds, tables=None) -> list[tuple]:
    """``(table, column, declared_type, found_type, status)`` for every declared
    or found column; names compare ignoring case."""
    rows = []
    for table, declared in SOURCE_SCHEMAS.items():
        if tables is not None and table not in tables:
            continue
        found = {fld.name.lower(): fld for fld in f.table(table).schema.fields}
        seen = set()
        for fld in declared.fields:
            got = found.get(fld.name.lower())
            seen.add(fld.name.lower())
            want = _type_name(fld.dataType)
            if got is None:
                rows.append((table, fld.name, want, None, "missing"))
            else:
                have = _type_name(got.dataType)
                rows.append((table, fld.name, want, have, "ok" if have == want else "type_mismatch"))
        for name, got in found.items():
            if name not in seen:
                rows.append((table, got.name, None, _type_name(got.dataType), "extra"))
    return rows


def validate_source_schema(f: Feeds) -> DataFrame:
    """Declared against found column names (ignoring case) and types, per raw table."""
    schema = "table_name string, column_name string, declared_type string, found_type string, status string"
    return f.spark.createDataFrame(schema_differences(f), schema)


def validate_source_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_source_schema(Feeds(spark, folder))


def org_ancestry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor of each organisation, by following parent links."""
    from casemesh.operators.ancestry import ancestors
    from casemesh.session import work_root

    work_root(spark)
    return ancestors(Feeds(spark, folder).t_organization)
