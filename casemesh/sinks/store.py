"""Versioned Parquet tables with whole-batch commits.

Each table is a folder::

    <root>/<table>/data/<write-id>/_part=<partition>/part-*.parquet
    <root>/<table>/_versions/<version>.json

A version file lists the partition folders that make up the table.  A write
stores its rows in a new ``data/<write-id>`` folder first; only then is the
next version file created, once and never overwritten, which is the commit.
A write that fails or is interrupted leaves no version file, so readers keep
seeing the previous version, and a rerun starts over from it.  Two writers
racing for one version number cannot both commit: the second finds the file
present and fails.

Rows carry three load columns besides the target's own: ``_source`` (feed),
``_key`` (natural key, for upserts) and ``_ts`` (the time that decides which
window a row belongs to, or the version of a keyed row).  ``_part`` is
derived from them: a month of ``_ts`` for feeds replaced by window, a hash
bucket of ``_key`` for feeds upserted by key.  A commit rewrites only the
partitions it touches -- one month for a nightly window, the touched buckets
for an upsert -- and keeps every other partition folder as it is.

Superseded folders are left in place for readers of older versions; a
retention job outside this library may remove them.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casemesh.settings import LAST, LoadWindow
from casemesh.sinks.fs import FileSystem
from casemesh.sources.window import in_window

log = logging.getLogger(__name__)

META_SCHEMA = [
    T.StructField("_source", T.IntegerType(), True),
    T.StructField("_key", T.StringType(), True),
    T.StructField("_ts", T.TimestampNTZType(), True),
]

REJECTED = "rejected"  # the staging count of rows without a key


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its target schema and how each feed's rows are partitioned.

    ``keyed_sources`` are upserted by ``_key`` into ``buckets`` hash buckets;
    all other sources are replaced by window and partitioned by month of ``_ts``.
    ``unique`` names columns of which readers see one row, that of the earliest
    ``_ts``: a row that several windows' loads write stays until none has it.
    """

    name: str
    schema: T.StructType
    keyed_sources: tuple = ()
    buckets: int = 64
    part_of: Callable | None = None  # custom partition expression (raw mirrors)
    unique: tuple = ()

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + META_SCHEMA)

    def part(self) -> F.Column:
        if self.part_of is not None:
            return self.part_of()
        month = F.concat(F.col("_source").cast("string"), F.lit("/m"), F.coalesce(F.date_format("_ts", "yyyy-MM"), F.lit("none")))
        bucket = F.concat(
            F.col("_source").cast("string"), F.lit("/b"), F.pmod(F.xxhash64(F.col("_key")), F.lit(self.buckets)).cast("string")
        )
        if not self.keyed_sources:
            return month
        return F.when(F.col("_source").isin(list(self.keyed_sources)), bucket).otherwise(month)


def in_months(month: str, window: LoadWindow) -> bool:
    """Whether the window overlaps the month ``yyyy-MM``."""
    last = window.end if window.bounds == "closed" or window.end == LAST else window.end - dt.timedelta(microseconds=1)
    return f"{window.begin.year:04}-{window.begin.month:02}" <= month <= f"{last.year:04}-{last.month:02}"


class TableStore:
    """The stored targets (or mirrors) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    # -------------------------------------------------------------- reading
    def _versions(self, table: str) -> list[int]:
        names = self.fs.list_names(f"{self.root}/{table}/_versions")
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))

    def manifest(self, table: str) -> dict:
        versions = self._versions(table)
        if not versions:
            return {"version": 0, "parts": {}, "applied": [], "buckets": None}
        return json.loads(self.fs.read_text(f"{self.root}/{table}/_versions/{versions[-1]:010d}.json"))

    def read(self, spec: TableSpec, with_meta: bool = False) -> DataFrame:
        df = self._rows_of(spec, self.manifest(spec.name)["parts"])
        if spec.unique:
            row = F.min(F.struct("_ts", *(c for c in df.columns if c != "_ts"))).alias("_row")
            df = df.groupBy(*(F.col(c).alias(f"_u_{c}") for c in spec.unique)).agg(row).select("_row.*").select(*df.columns)
        return df if with_meta else df.select(*spec.schema.names)

    def read_window(self, spec: TableSpec, source: int, window: LoadWindow | None) -> DataFrame:
        """The rows, with load columns, of a source replaced by window whose ``_ts`` lies in the
        window (``None``: all of them).  Only the window's months are read."""
        base = self.manifest(spec.name)["parts"]
        rows = self._rows_of(spec, {p: base[p] for p in self._months(base, window, source)})
        return rows if window is None else rows.where(in_window(F.col("_ts"), window))

    def _rows_of(self, spec: TableSpec, parts: dict) -> DataFrame:
        paths = [p for folders in parts.values() for p in folders]
        if paths:
            return self.spark.read.schema(spec.stored_schema).parquet(*paths)
        return self.spark.createDataFrame([], spec.stored_schema)

    @staticmethod
    def _months(parts, window: LoadWindow | None, source: int | None) -> set:
        """The partitions by month that may hold rows of the window."""
        stored = (p.split("/", 1) for p in parts)
        return {f"{s}/{m}" for s, m in stored if m[0] == "m" and source in (None, int(s)) and (window is None or in_months(m[1:], window))}

    def applied(self, table: str) -> list:
        """Markers of the writes already committed (for restartable loads)."""
        return self.manifest(table).get("applied", [])

    # -------------------------------------------------------------- writing
    def _as_stored(self, spec: TableSpec) -> TableSpec:
        """The spec with the bucket count that the table was created with."""
        return replace(spec, buckets=self.manifest(spec.name).get("buckets") or spec.buckets)

    def _write(self, spec: TableSpec, rows: DataFrame, keep: Column | None = None, observed: tuple | None = None) -> tuple[str, dict[str, list]]:
        """Write rows (stored schema) to a new data folder partitioned by ``_part``.

        Returns the folder and ``{part: [partition folder]}``.  Nothing refers
        to the folder until a commit lists it."""
        write_id = uuid.uuid4().hex
        folder = f"{self.root}/{spec.name}/data/{write_id}"
        spec = self._as_stored(spec)
        # rebalance: adaptive execution groups each partition's rows into few,
        # right-sized files and splits a partition too large for one task
        staged = rows.withColumn("_part", spec.part()).hint("rebalance", "_part")
        if observed:
            # after the last shuffle: a task that is repeated there counts once
            staged = staged.observe(*observed)
        if keep is not None:
            staged = staged.where(keep)
        staged = staged.select(*spec.stored_schema.names, "_part")
        try:
            staged.write.partitionBy("_part").mode("errorifexists").parquet(folder)
        except Exception:
            if self.fs.exists(folder):
                self.fs.delete_own(folder)
            raise
        written = {}
        for name in self.fs.list_dirs(folder):
            if name.startswith("_part="):
                written[unquote(name[len("_part="):])] = [f"{folder}/{name}"]
        return folder, written

    def _commit(self, spec: TableSpec, base: dict, replaced: set, written: list[dict], marker=None) -> dict:
        parts = {k: list(v) for k, v in base["parts"].items() if k not in replaced}
        for w in written:
            for part, folders in w.items():
                parts[part] = parts.get(part, []) + folders
        applied = list(base.get("applied", []))
        if isinstance(marker, dict) and "stream" in marker:
            # a restarted stream repeats its last batch at most
            applied = [m for m in applied if not isinstance(m, dict) or m.get("stream") != marker["stream"]]
        if marker is not None:
            applied.append(marker)
        new = {"version": base["version"] + 1, "parts": parts, "applied": applied, "buckets": base.get("buckets") or spec.buckets}
        path = f"{self.root}/{spec.name}/_versions/{new['version']:010d}.json"
        if not self.fs.create_new(path, json.dumps(new, sort_keys=True)):
            raise CommitConflict(f"{spec.name}: version {new['version']} was committed by another writer")
        return new

    def _current_rows(self, spec: TableSpec, base: dict, parts: set) -> DataFrame | None:
        found = {p: base["parts"][p] for p in sorted(parts) if p in base["parts"]}
        return self._rows_of(spec, found) if found else None

    def stage(self, spec: TableSpec, batch: DataFrame, keep: Column | None = None, counts: dict[str, Column] | None = None) -> "Staged":
        """Write a batch once, laid out like the table, without committing it.

        The batch is computed once; later steps read the staged files, so its
        lineage is cut and a lost executor re-reads files instead of re-running
        the load.  A window replacement or append then commits the staged
        partition folders as they are.  Only rows for which ``keep`` holds are
        written; ``counts`` are aggregates over all rows, taken during the write."""
        if isinstance(batch, Staged):
            return batch
        seen = Observation()
        folder, written = self._write(spec, batch, keep, (seen, *(c.alias(n) for n, c in counts.items())) if counts else None)
        return Staged(self._rows_of(spec, written), folder, written, dict(seen.get) if counts else {})

    def stage_newest(self, spec: TableSpec, batch: DataFrame, order: list, counts: dict[str, Column]) -> "Staged":
        """Stage only those rows of a batch that :meth:`upsert_rows` by ``order`` can
        keep, one per key.  ``counts`` are numbers of rows, taken over the whole batch."""
        from casemesh.operators.dedup import latest_by_key

        newest = latest_by_key(batch, ["_source", "_key"], order, counts)
        staged = self.stage(spec, newest, F.col("_key").isNotNull(), {name: F.sum(name) for name in counts})
        return replace(staged, unique=True)

    def discard(self, staged: "Staged") -> None:
        """Remove a staged batch made in this run that no commit refers to."""
        if self.fs.exists(staged.folder):
            self.fs.delete_own(staged.folder)

    def append(self, spec: TableSpec, batch, marker=None) -> dict:
        """Add every batch row, repeats kept; nothing else changes.  The staged
        folders join the existing ones; no stored row is rewritten."""
        base = self.manifest(spec.name)
        staged = self.stage(spec, batch)
        return self._commit(spec, base, set(), [staged.parts], marker)

    def replace_matching(self, spec: TableSpec, batch, hit: F.Column, parts: set | None = None, marker=None) -> dict:
        """Remove the stored rows for which ``hit`` is true and add the batch, as
        one commit.  ``parts`` limits the rewrite to the partitions that can hold
        such rows (``None``: all of them); only their kept rows are rewritten."""
        base = self.manifest(spec.name)
        staged = self.stage(spec, batch)
        touched = set(base["parts"]) if parts is None else set(parts) & set(base["parts"])
        written = [staged.parts]
        current = self._current_rows(spec, base, touched)
        if current is not None:
            _, kept = self._write(spec, current.where(~F.coalesce(hit, F.lit(False))))
            written.append(kept)
        return self._commit(spec, base, touched, written, marker)

    def replace_window(
        self, spec: TableSpec, batch, window: LoadWindow, source: int | None = None, column: str = "_ts", marker=None
    ) -> dict:
        """Remove rows (of ``source``, if given) whose ``column`` lies in the
        window, then add the batch, as one commit.  NULL times stay.

        On the partition time ``_ts`` only the window's months are rewritten."""
        hit = in_window(F.col(column), window)
        if source is not None:
            hit = hit & (F.col("_source") == source)
        parts = self._months(self.manifest(spec.name)["parts"], window, source) if column == "_ts" else None
        return self.replace_matching(spec, batch, hit, parts, marker)

    def replace_source(self, spec: TableSpec, batch, source: int, marker=None) -> dict:
        """Replace all rows of one source with the batch, as one commit; no stored row is read."""
        base = self.manifest(spec.name)
        staged = self.stage(spec, batch)
        return self._commit(spec, base, self._parts_of(base, source), [staged.parts], marker)

    @staticmethod
    def _parts_of(base: dict, source: int | None) -> set:
        return {p for p in base["parts"] if p.split("/", 1)[0] == str(source)}

    def _with_rejected(self, spec: TableSpec, staged: "Staged", marker):
        """Record with the commit how many batch rows an upsert rejects (NULL key), counted here unless the staging did."""
        rejected = staged.counts[REJECTED] or 0 if REJECTED in staged.counts else staged.df.where(F.col("_key").isNull()).count()
        if rejected:
            log.warning("%s: %d batch rows without a key were rejected", spec.name, rejected)
        return dict(marker or {}, rejected=rejected)

    def _merge_input(self, spec: TableSpec, base: dict, staged: "Staged", instead_of: int | None) -> tuple[set, DataFrame | None]:
        """The partitions that an upsert writes anew, and their rows that take part in it."""
        if instead_of is not None:
            return set(staged.parts) | self._parts_of(base, instead_of), None
        return set(staged.parts), self._current_rows(spec, base, set(staged.parts))

    def _commit_if_unique(self, spec: TableSpec, base: dict, staged: "Staged", touched: set, current: DataFrame | None, marker: dict) -> dict | None:
        """Commit a staged batch as it is if an upsert would write the same rows again:
        it meets no stored rows, and each of its rows has a key of its own."""
        if current is None and staged.unique:
            return self._commit(spec, base, touched, [staged.parts], marker)
        if current is not None or marker["rejected"]:
            return None
        repeated = staged.df.groupBy("_source", "_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return self._commit(spec, base, touched, [staged.parts], marker) if repeated.isEmpty() else None

    def upsert_rows(self, spec: TableSpec, batch, order: list, marker=None, instead_of: int | None = None) -> dict:
        """One row per ``(_source, _key)``: the greatest by ``order`` among the
        stored and batch rows, NULL lowest.  Batch rows with a NULL key are
        rejected.  Only the key buckets the batch touches are rewritten.  With
        ``instead_of``, all stored rows of that source go first, in the same commit."""
        from casemesh.operators.dedup import latest_by_key

        base = self.manifest(spec.name)
        staged = self.stage(spec, batch)
        marker = self._with_rejected(spec, staged, marker)
        touched, current = self._merge_input(spec, base, staged, instead_of)
        done = self._commit_if_unique(spec, base, staged, touched, current, marker)
        if done:
            return done
        keyed = staged.df.where(F.col("_key").isNotNull())
        both = keyed if current is None else current.unionByName(keyed)
        _, written = self._write(spec, latest_by_key(both, ["_source", "_key"], order))
        out = self._commit(spec, base, touched, [written], marker)
        self.discard(staged)
        return out

    def upsert_groups(self, spec: TableSpec, batch, marker=None, instead_of: int | None = None) -> dict:
        """Per ``(_source, _key)`` keep all rows of the greatest version ``_ts``;
        on a tie the batch's rows replace the stored ones.  ``instead_of`` as in :meth:`upsert_rows`."""
        base = self.manifest(spec.name)
        staged = self.stage(spec, batch)
        marker = self._with_rejected(spec, staged, marker)
        touched, current = self._merge_input(spec, base, staged, instead_of)
        done = self._commit_if_unique(spec, base, staged, touched, current, marker)
        if done:
            return done
        batch_rows = staged.df.where(F.col("_key").isNotNull()).withColumn("_side", F.lit(1))
        both = batch_rows if current is None else current.withColumn("_side", F.lit(0)).unionByName(batch_rows)
        best = both.groupBy(F.col("_source").alias("_bs"), F.col("_key").alias("_bk")).agg(
            F.max(F.struct("_ts", "_side")).alias("_best")
        )
        winners = both.join(
            best,
            (F.col("_source") == F.col("_bs"))
            & (F.col("_key") == F.col("_bk"))
            & F.col("_ts").eqNullSafe(F.col("_best._ts"))
            & (F.col("_side") == F.col("_best._side")),
            "inner",
        ).select(*spec.stored_schema.names)
        _, written = self._write(spec, winners)
        out = self._commit(spec, base, touched, [written], marker)
        self.discard(staged)
        return out

    def overwrite(self, spec: TableSpec, rows, marker=None) -> dict:
        """Replace the whole table with ``rows`` as one commit."""
        base = self.manifest(spec.name)
        staged = self.stage(spec, rows)
        return self._commit(spec, base, set(base["parts"]), [staged.parts], marker)


@dataclass
class Staged:
    """A batch written once under a table's data folder, not yet committed."""

    df: DataFrame
    folder: str
    parts: dict
    counts: dict = field(default_factory=dict)
    unique: bool = False  # one row per key, none without
