"""Range loads of the four unified targets: backfill, nightly load, restart.

A backfill runs the eight jobs of both database feeds in dependency order
-- cases first, then people, logs and participants -- each writing its batch
to the stored targets as one commit (:mod:`casemesh.sinks.store`):

=====================  ==========================================  =========
job                    write                                        target
=====================  ==========================================  =========
cf_cases               replace source 2, ``create_time`` in window  cases
jmlt_cases             upsert on (1, ``resource_id``), newest wins  cases
cf_people              replace source 2, case ``create_time``       people
jmlt_people            upsert on (1, party id), newest ``GXSJ``     people
cf_logs                replace source 2, record date in window      logs
jmlt_logs              replace source 1, step time in window        logs
cf_participants        replace source 2, case ``create_time``       participants
jmlt_participants      upsert on (1, ``case_id``)                   participants
=====================  ==========================================  =========

Children read the case table as the earlier jobs left it, and only its narrow
link columns; no case is computed twice.  What a job reports besides its rows
is counted while they are written.  Without a window, a load replaces both
feeds by everything that the sources hold (:func:`full_reload`).

Every commit
records a marker of (run, job) with its row count, so a backfill stopped
between jobs or during a write is finished by running it again: committed
jobs are recognised and skipped, the interrupted one is redone from the
last committed version.  Because each job is a replacement or an upsert,
rerunning a finished backfill leaves every target unchanged as well.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casemesh import settings as S
from casemesh.functions import protect
from casemesh.functions.times import parse_compact_seconds
from casemesh.plans.cases import CASE_COLUMNS, cf_case_rows, jmlt_case_rows
from casemesh.plans.logs import cf_log_rows, jmlt_log_rows
from casemesh.plans.participants import case_participants, jmlt_participant_rows
from casemesh.plans.people import cf_people_rows, jmlt_people_rows
from casemesh.schemas import CASE_SCHEMA, LOG_SCHEMA, PARTICIPANT_SCHEMA, PEOPLE_SCHEMA, REPORT_COUNTS
from casemesh.session import fresh_folder
from casemesh.settings import LoadWindow, RunContext
from casemesh.sinks.store import REJECTED, TableSpec, TableStore
from casemesh.sources.tables import Feeds
from casemesh.sources.window import in_window

log = logging.getLogger(__name__)

CASES = TableSpec("t_mediation_case", CASE_SCHEMA, keyed_sources=(S.SOURCE_JMLT, S.SOURCE_XF))
PEOPLE = TableSpec("t_mediation_case_people", PEOPLE_SCHEMA, keyed_sources=(S.SOURCE_JMLT,))
LOGS = TableSpec("t_mediation_case_log", LOG_SCHEMA)
PARTICIPANTS = TableSpec("t_mediation_participant", PARTICIPANT_SCHEMA, keyed_sources=(S.SOURCE_JMLT,), unique=("case_id", "org_id"))
TARGETS = (CASES, PEOPLE, LOGS, PARTICIPANTS)

JOBS = (
    "cf_cases", "jmlt_cases", "cf_people", "jmlt_people", "cf_logs", "jmlt_logs", "cf_participants", "jmlt_participants",
)
CASE_ORDER = ["update_time", *CASE_COLUMNS]
QUARANTINE = "quarantine_v_sjxx"


class JobFailed(RuntimeError):
    """A job of a range load failed; the jobs after it did not run."""


def run_key(window: LoadWindow | None, ctx: RunContext) -> str:
    """Identity of a load's arguments; a rerun with the same arguments has the same key.

    Protection seeds are deliberately left out, so nothing derived from them
    is ever written; a load with new seeds is a new run (a new ``run_ts``)."""
    span = f"{window.begin.isoformat()}|{window.end.isoformat()}|{window.bounds}" if window else "everything"
    text = f"{span}|{ctx.run_ts.isoformat()}|{ctx.as_of}"
    return hashlib.sha256(text.encode()).hexdigest()[:24]


class SourceSchemaError(ValueError):
    """A raw table lacks a declared column or has one of another type."""


LOADED_TABLES = (
    "t_sjkj_rmtj_ajbl", "t_sjkj_rmtj_ajdsr", "t_sjkj_rmtj_tjjl", "t_sjkj_rmtj_dcjl", "v_sjxx", "v_sjgxr",
    "v_spjg", "v_zd", "t_twh_code", "t_manage_jmlt_jf_code", "t_organization",
)


def require_valid_sources(feeds: Feeds, tables=LOADED_TABLES) -> None:
    """Refuse to load when a raw table misses a declared column or types it differently.

    Only the tables' schemas are read (file footers), no rows."""
    from casemesh.plans.reports import schema_differences

    problems = [p for p in schema_differences(feeds, tables) if p[4] in ("missing", "type_mismatch")]
    if problems:
        listed = ", ".join(f"{t}.{c} ({status})" for t, c, _, _, status in problems[:20])
        raise SourceSchemaError(f"raw tables do not match their declared schemas: {listed}")


def _attempt(store: TableStore, key: str) -> str:
    """The run to go on with: the latest one with these arguments, or a new one if that completed."""
    done: dict[int, set] = {}
    for spec in TARGETS:
        for m in store.applied(spec.name):
            if isinstance(m, dict) and str(m.get("run", "")).startswith(f"{key}-"):
                done.setdefault(int(m["run"].rsplit("-", 1)[1]), set()).add(m["job"])
    last = max(done, default=0)
    return f"{key}-{last + (done.get(last, set()) >= set(JOBS))}"


def _done(store: TableStore, spec: TableSpec, key: str, job: str):
    for m in store.applied(spec.name):
        if isinstance(m, dict) and m.get("run") == key and m.get("job") == job:
            return m
    return None


def backfill(
    spark: SparkSession,
    feeds: Feeds,
    store: TableStore,
    window: LoadWindow | None,
    ctx: RunContext,
    jobs: tuple = JOBS,
) -> DataFrame:
    """Load both database feeds for ``window`` into the stored targets.

    Returns ``(target_table, case_source, rows_written)``, one row per job.
    ``jobs`` runs only the named jobs (in dependency order) -- a caller that
    must stop early, or a restart test, uses it.  ``window=None`` is a full
    reload, see :func:`full_reload`.
    """
    require_valid_sources(feeds)
    key = _attempt(store, run_key(window, ctx))
    report = []
    every, missing = F.count(F.lit(1)), lambda c: F.count_if(F.col(c).isNull())

    def run(job: str, spec: TableSpec, source: int, build, write, counts=None, rows=every, keep=None, after=None, newest_by=None):
        """``rows`` and ``counts`` are aggregates over what ``build`` gives, of which the rows with
        ``keep`` are stored, or with ``newest_by`` the greatest of each key."""
        if job not in jobs:
            return
        marker = _done(store, spec, key, job)
        if marker is not None:
            log.info("%s already committed for this run; skipped", job)
            report.append((spec.name, source, int(marker["rows"])))
            return
        staged = None
        try:
            taken = {"rows": rows, **(counts or {})}
            staged = store.stage_newest(spec, build(), newest_by, taken) if newest_by else store.stage(spec, build(), keep, taken)
            found = {name: int(n or 0) for name, n in staged.counts.items()}
            written = found.pop("rows")
            found.pop(REJECTED, None)  # an upsert records it itself
            if after:
                found |= after(staged.df)
            log.info("%s: %d rows %s", job, written, found)
            write(spec, staged, {"run": key, "job": job, "rows": written, "metrics": found})
        except Exception as exc:
            if staged is not None and not _done(store, spec, key, job):
                store.discard(staged)
            raise JobFailed(f"{job} failed; earlier jobs are committed, later ones did not run") from exc
        report.append((spec.name, source, written))

    def replaced(source, times):
        def write(spec, batch, marker):
            if times is None:
                store.replace_source(spec, batch, source, marker)
            else:
                store.replace_window(spec, batch, times, source=source, marker=marker)

        return write

    instead_of = S.SOURCE_JMLT if window is None else None

    def rows_upsert(spec, batch, marker):
        store.upsert_rows(spec, batch, CASE_ORDER, marker, instead_of)

    def groups_upsert(spec, batch, marker):
        store.upsert_groups(spec, batch, marker, instead_of)

    def cf_loaded():
        return store.read_window(CASES, S.SOURCE_CF, window)

    def keep_ids(staged):
        """The ids of a batch: an upsert leaves no trace of cases that the table knew in a newer version."""
        folder = f"{store.root}/loaded_ids/{uuid.uuid4().hex}"
        staged.select("id").where("id is not null").write.parquet(folder)
        return {"ids": folder}

    def jmlt_loaded():
        return spark.read.schema("id bigint").parquet(_done(store, CASES, key, "jmlt_cases")["metrics"]["ids"])

    run(
        "cf_cases", CASES, S.SOURCE_CF,
        lambda: cf_case_rows(feeds.t_sjkj_rmtj_ajbl, feeds.t_twh_code, window, ctx, count_as="_copies"),
        replaced(S.SOURCE_CF, window),
        counts={"rows_after_committee_join": F.sum("_copies")},
        after=lambda staged: {"case_numbers_with_several_rows": staged.groupBy("case_num").count().where("count > 1").count()},
    )
    run(
        "jmlt_cases", CASES, S.SOURCE_JMLT,
        lambda: jmlt_case_rows(feeds.v_sjxx, feeds.t_manage_jmlt_jf_code, window, ctx),
        rows_upsert,
        counts={REJECTED: missing("_key")} | {f"null_{c}": missing(c) for c in ("create_time", "occurrence_time", "status")},
        after=keep_ids, newest_by=CASE_ORDER,
    )
    run(
        "cf_people", PEOPLE, S.SOURCE_CF,
        lambda: cf_people_rows(feeds.t_sjkj_rmtj_ajdsr, cf_loaded(), feeds.v_zd, ctx),
        replaced(S.SOURCE_CF, window),
    )
    run(
        "jmlt_people", PEOPLE, S.SOURCE_JMLT,
        lambda: jmlt_people_rows(feeds.v_sjgxr, store.read(CASES), feeds.v_zd, window, ctx),
        groups_upsert,
        counts={REJECTED: missing("_key"), "without_case": missing("case_id")},
    )
    linked = F.col("case_id").isNotNull()
    run(
        "cf_logs", LOGS, S.SOURCE_CF,
        lambda: cf_log_rows(feeds.t_sjkj_rmtj_tjjl, feeds.t_sjkj_rmtj_dcjl, store.read(CASES), window, how="left"),
        replaced(S.SOURCE_CF, window and window.to_days()),
        counts={"records_without_case": missing("case_id")}, rows=F.count("case_id"), keep=linked,
    )
    run(
        "jmlt_logs", LOGS, S.SOURCE_JMLT,
        lambda: jmlt_log_rows(feeds.v_spjg, store.read(CASES), window, how="left"),
        replaced(S.SOURCE_JMLT, window),
        counts={"steps_without_case": missing("case_id")}, rows=F.count("case_id"), keep=linked,
    )
    run(
        "cf_participants", PARTICIPANTS, S.SOURCE_CF,
        lambda: case_participants(cf_loaded(), feeds.t_twh_code, feeds.t_organization, ctx),
        replaced(S.SOURCE_CF, window),
        rows=F.count_if("_first"),
    )
    run(
        "jmlt_participants", PARTICIPANTS, S.SOURCE_JMLT,
        lambda: jmlt_participant_rows(jmlt_loaded(), ctx),
        groups_upsert,
        counts={REJECTED: missing("_key")},
    )
    return spark.createDataFrame(report, REPORT_COUNTS)


def full_reload(spark: SparkSession, feeds: Feeds, store: TableStore, ctx: RunContext) -> DataFrame:
    """Replace both database feeds in all four targets by everything the sources hold.

    Rows whose time is missing or unreadable load too, with that time NULL.
    Rows that the sources no longer hold are gone afterwards; petitions stay.
    Each feed's rows are replaced in one commit, once the new ones are complete.
    """
    return backfill(spark, feeds, store, None, ctx)


def load_petitions(spark: SparkSession, feeds: Feeds, store: TableStore, ctx: RunContext) -> DataFrame:
    """Upsert one case per petition number on ``(7, case_num)``.

    Returns ``(target_table, case_source, rows_written, rejected)``: rows
    without a petition number cannot be keyed and are rejected, and counted."""
    from casemesh.plans.cases import petition_case_rows, rejected_petition_rows

    require_valid_sources(feeds, ("xf_sheet_rows", "v_zd"))
    counts = {"rows": F.count(F.lit(1)), REJECTED: F.count_if(F.col("_key").isNull())}
    staged = store.stage(CASES, petition_case_rows(feeds.xf_sheet_rows, feeds.v_zd, ctx), counts=counts)
    rows = staged.counts["rows"]
    rejected = rejected_petition_rows(feeds.xf_sheet_rows).count()
    store.upsert_rows(CASES, staged, CASE_ORDER, marker={"job": "petition_cases", "rows": rows, "rejected": rejected})
    return spark.createDataFrame(
        [(CASES.name, S.SOURCE_XF, rows, rejected)],
        "target_table string, case_source int, rows_written bigint, rejected bigint",
    )


def load_validated_jmlt_cases(spark: SparkSession, feeds: Feeds, store: TableStore, window: LoadWindow, ctx: RunContext) -> DataFrame:
    """Police-community cases with validation: rows failing a check go, with
    all their columns and the first failing reason, to the ``quarantine_v_sjxx``
    table; only passing rows are mapped and upserted.  Returns counts per reason.

    Rows whose update time can't be read lie in no window; every load checks
    them.  Quarantined rows replace those of an earlier load of the same rows."""
    from casemesh.plans.reports import quarantine_reasons
    from casemesh.schemas import SOURCE_SCHEMAS

    require_valid_sources(feeds, ("v_sjxx", "t_manage_jmlt_jf_code"))
    updated = parse_compact_seconds("GXSJ")
    covered = F.lit(True) if window is None else updated.isNull() | in_window(updated, window)
    checked = quarantine_reasons(feeds.v_sjxx.where(covered))
    raw = SOURCE_SCHEMAS["v_sjxx"]
    quarantine_schema = T.StructType([*raw.fields, T.StructField("reason", T.StringType(), True)])
    spec = TableSpec(QUARANTINE, quarantine_schema, part_of=lambda: F.col("reason"))
    bad = checked.where(F.col("reason").isNotNull()).withColumns(
        {"_source": F.lit(S.SOURCE_JMLT), "_key": F.lit(None).cast("string"), "_ts": F.lit(None).cast("timestamp_ntz")}
    )
    staged_bad = store.stage(spec, bad)
    counts = staged_bad.df.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).collect()
    store.replace_matching(spec, staged_bad, covered)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    store.upsert_rows(CASES, jmlt_case_rows(good, feeds.t_manage_jmlt_jf_code, None, ctx), CASE_ORDER)
    return spark.createDataFrame([(r["reason"], r["rows"]) for r in counts], "reason string, rows bigint")


def incremental_load(spark: SparkSession, feeds: Feeds, store: TableStore, run_date: dt.date, ctx: RunContext | None = None) -> DataFrame:
    """The nightly load: the previous day, against the targets as earlier runs left them."""
    ctx = ctx or RunContext.for_run_date(run_date)
    return backfill(spark, feeds, store, LoadWindow.day_before(run_date), ctx)


# ------------------------------------------------------------------ jobs
# Window whose slice the sink jobs replace inside targets loaded over the whole span.
SINK_WINDOW = LoadWindow.of("2022-01-01 00:00:00", "2023-01-01 00:00:00")


def rotate_people_seeds(store: TableStore, old: dict[str, str], new: dict[str, str]) -> DataFrame:
    """Re-encrypt the stored committee-feed people under new seeds, as one commit, and return them.

    ``old`` and ``new`` give the seeds of identity_num and phone.  A value that
    its old seed cannot decrypt is an error that leaves the table as it was.
    """
    ours = F.col("_source") == S.SOURCE_CF

    def moved(name: str) -> F.Column:
        clear = protect.decrypt(name, old[name])
        unreadable = F.raise_error(F.lit(f"a stored {name} does not decrypt with the old seed")).cast("string")
        return protect.encrypt(F.when(F.col(name).isNull() | clear.isNotNull(), clear).otherwise(unreadable), new[name])

    rows = store.read(PEOPLE, with_meta=True).where(ours)
    parts = {p for p in store.manifest(PEOPLE.name)["parts"] if p.startswith(f"{S.SOURCE_CF}/")}
    store.replace_matching(PEOPLE, rows.withColumns({name: moved(name) for name in new}), ours, parts)
    return store.read(PEOPLE, with_meta=True).where(ours).select(*PEOPLE_SCHEMA.names)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, purpose))


def _with_petitions(spark: SparkSession, feeds: Feeds, ctx: RunContext) -> TableStore:
    """New targets that hold the petition cases: records of the other feeds may belong to them."""
    store = _store(spark, "targets")
    load_petitions(spark, feeds, store, ctx)
    return store


def backfill_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """Backfill both database feeds over the window into new targets with the petition cases."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    return backfill(spark, feeds, _with_petitions(spark, feeds, ctx), window, ctx)


def full_reload_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Load everything the sources hold, rows without a readable time included, into new targets with the petition cases."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    return full_reload(spark, feeds, _with_petitions(spark, feeds, ctx), ctx)


def backfill_restart_job(spark: SparkSession, folder: str, window: LoadWindow = S.WHOLE_SPAN, ctx: RunContext | None = None) -> DataFrame:
    """A backfill stopped after its people jobs, then run again to the end.

    The second run recognises the committed jobs and finishes the rest; its
    report equals that of one uninterrupted run."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    store = _with_petitions(spark, feeds, ctx)
    backfill(spark, feeds, store, window, ctx, jobs=JOBS[:4])
    return backfill(spark, feeds, store, window, ctx)


def incremental_load_job(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2023, 7, 18), ctx: RunContext | None = None) -> DataFrame:
    """Nightly load of ``run_date - 1`` on top of a backfill of everything before it."""
    base = S.standard_context(spark)
    ctx = ctx or RunContext.for_run_date(run_date, id_seed=base.id_seed, phone_seed=base.phone_seed)
    feeds = Feeds(spark, folder)
    store = _with_petitions(spark, feeds, ctx)
    day = LoadWindow.day_before(run_date)
    backfill(spark, feeds, store, LoadWindow.of(S.WHOLE_SPAN.begin, day.begin), ctx)
    return incremental_load(spark, feeds, store, run_date, ctx)


def _loaded_store(spark: SparkSession, feeds: Feeds, ctx: RunContext) -> TableStore:
    """Targets with the petition cases, after a backfill of the whole span."""
    store = _with_petitions(spark, feeds, ctx)
    backfill(spark, feeds, store, S.WHOLE_SPAN, ctx)
    return store


def quarantine_bad_cases_job(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Load the police-community cases that pass validation and return the rows put into quarantine."""
    store = _store(spark, "validated")
    load_validated_jmlt_cases(spark, Feeds(spark, folder), store, None, ctx or S.standard_context(spark))
    spec = TableSpec(QUARANTINE, T.StructType.fromDDL("ID string, reason string, GXSJ string, CJSJ string"))
    return store.read(spec)


def append_load_job(spark: SparkSession, folder: str, window: LoadWindow = SINK_WINDOW, ctx: RunContext | None = None) -> DataFrame:
    """Append the window's approval-step logs to the loaded log table, unchanged."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    store = _loaded_store(spark, feeds, ctx)
    batch = jmlt_log_rows(feeds.v_spjg, store.read(CASES), window)
    store.append(LOGS, batch)
    return store.read(LOGS)


def replace_window_job(spark: SparkSession, folder: str, window: LoadWindow = SINK_WINDOW, ctx: RunContext | None = None) -> DataFrame:
    """Replace every log row timed in the window with the window's committee-feed records."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    store = _loaded_store(spark, feeds, ctx)
    days = window.to_days()
    batch = cf_log_rows(feeds.t_sjkj_rmtj_tjjl, feeds.t_sjkj_rmtj_dcjl, store.read(CASES), window)
    store.replace_window(LOGS, batch, days)
    return store.read(LOGS)


def replace_source_window_job(spark: SparkSession, folder: str, window: LoadWindow = SINK_WINDOW, ctx: RunContext | None = None) -> DataFrame:
    """Replace the committee feed's cases created in the window, other feeds untouched."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    store = _loaded_store(spark, feeds, ctx)
    batch = cf_case_rows(feeds.t_sjkj_rmtj_ajbl, feeds.t_twh_code, window, ctx)
    store.replace_window(CASES, batch, window, source=S.SOURCE_CF)
    return store.read(CASES)


def upsert_cases_job(spark: SparkSession, folder: str, window: LoadWindow = SINK_WINDOW, ctx: RunContext | None = None) -> DataFrame:
    """Upsert the window's police-community cases into the loaded case table."""
    ctx = ctx or S.standard_context(spark)
    feeds = Feeds(spark, folder)
    store = _loaded_store(spark, feeds, ctx)
    batch = jmlt_case_rows(feeds.v_sjxx, feeds.t_manage_jmlt_jf_code, window, ctx)
    store.upsert_rows(CASES, batch, CASE_ORDER)
    return store.read(CASES)
