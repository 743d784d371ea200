"""The stored history of case versions, and reports that look a case up as of a past time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.times import parse_compact_seconds
from casemesh.operators.skew import hot_key_join
from casemesh.plans.cases import CASE_COLUMNS, jmlt_case_rows
from casemesh.plans.loads import CASE_ORDER
from casemesh.schemas import CASE_SCHEMA
from casemesh.session import fresh_folder
from casemesh.settings import RunContext
from casemesh.sinks.store import TableSpec, TableStore
from casemesh.sources.tables import Feeds

HISTORY = TableSpec("case_history", CASE_SCHEMA, keyed_sources=(S.SOURCE_JMLT,))


def add_versions(store: TableStore, versions: DataFrame) -> dict:
    """Add case versions to the stored history as one commit.

    One row stays per case and update time, the greatest, so batches may come
    in any order and repeatedly.  Versions without a source id are ignored;
    the commit's marker counts them."""
    key = F.when(F.col("resource_id").isNotNull(), F.concat_ws("|", F.col("update_time").cast("string"), "resource_id"))
    return store.upsert_rows(HISTORY, versions.withColumn("_key", key), CASE_ORDER)


def with_validity(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``, the next version's update time; NULL for the newest."""
    later = F.lead("update_time").over(Window.partitionBy("resource_id").orderBy("update_time"))
    return versions.withColumn("valid_to", later)


def status_at_step(steps: DataFrame, history: DataFrame) -> DataFrame:
    """Each approval step with the version of its case that was valid then.

    Periods of one case don't overlap, so a step meets one version at most.
    The steps of a long-running case are not brought together: its few
    versions go to them (:func:`casemesh.operators.skew.hot_key_join`)."""
    rows = steps.select("UUID", "LSH", "CZMC", parse_compact_seconds("SPSJ").alias("step_time"))
    valid = history.select("resource_id", F.col("update_time").alias("version_time"), "valid_to", "status", "result")
    then = (F.col("version_time") <= F.col("step_time")) & (F.col("valid_to").isNull() | (F.col("step_time") < F.col("valid_to")))
    found = hot_key_join(rows, valid, "LSH", "resource_id", "left", also=then)
    return found.select("UUID", "LSH", "CZMC", "step_time", "version_time", "status", "result")


# ------------------------------------------------------------------ jobs
def _history(spark: SparkSession, folder: str, ctx: RunContext | None) -> DataFrame:
    f = Feeds(spark, folder)
    store = TableStore(spark, fresh_folder(spark, "history"))
    add_versions(store, jmlt_case_rows(f.v_sjxx, f.t_manage_jmlt_jf_code, S.WHOLE_SPAN, ctx or S.standard_context(spark)))
    return with_validity(store.read(HISTORY))


def case_history_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Every version of each police-community case with the period it was valid."""
    return _history(spark, folder, ctx).select(*CASE_COLUMNS, "valid_to")


def status_at_step_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return status_at_step(Feeds(spark, folder).v_spjg, _history(spark, folder, ctx))
