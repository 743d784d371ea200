"""Command line for scheduled runs: range loads, nightly loads, mirrors and
any single job written to Parquet.

    python -m casemesh.cli backfill --raw /data/raw --store /data/targets \\
        --begin 2023-07-01 --end 2023-08-01
    python -m casemesh.cli nightly --raw /data/raw --store /data/targets --run-date 2023-07-18
    python -m casemesh.cli mirror-window --raw /data/raw --store /data/mirror --begin ... --end ...
    python -m casemesh.cli job committee_workload --raw /data/raw --out /data/reports/workload

Seeds are read from the session settings ``spark.casemesh.secret.id_seed`` and
``spark.casemesh.secret.phone_seed`` (pass them with ``--conf`` to spark-submit).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from casemesh import settings as S


def _jobs() -> dict:
    from casemesh.plans import cases, columns, history, logs, participants, people, reports

    found = {}
    for module in (cases, columns, history, logs, participants, people, reports):
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def _context(spark: SparkSession, run_date: dt.date) -> S.RunContext:
    base = S.standard_context(spark)
    return S.RunContext.for_run_date(run_date, id_seed=base.id_seed, phone_seed=base.phone_seed)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casemesh")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("backfill", help="load all four targets for a range")
    p.add_argument("--raw", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--begin", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())

    p = sub.add_parser("nightly", help="load the day before --run-date")
    p.add_argument("--raw", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())

    for name in ("mirror-full", "mirror-window"):
        p = sub.add_parser(name, help="copy the raw tables" + (" for a window" if name.endswith("window") else ""))
        p.add_argument("--raw", required=True)
        p.add_argument("--store", required=True)
        if name == "mirror-window":
            p.add_argument("--begin", required=True)
            p.add_argument("--end", required=True)

    p = sub.add_parser("job", help="run one job and write its rows as Parquet")
    p.add_argument("name", choices=sorted(_jobs()))
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"casemesh-{args.command}").getOrCreate()

    from casemesh.plans import loads, mirror
    from casemesh.sinks.store import TableStore
    from casemesh.sources.tables import Feeds

    if args.command == "job":
        _jobs()[args.name](spark, args.raw).write.mode("errorifexists").parquet(args.out)
        return 0
    feeds, store = Feeds(spark, args.raw), TableStore(spark, args.store)
    if args.command == "backfill":
        result = loads.backfill(spark, feeds, store, S.LoadWindow.of(args.begin, args.end), _context(spark, args.run_date))
    elif args.command == "nightly":
        result = loads.incremental_load(spark, feeds, store, args.run_date, _context(spark, args.run_date))
    elif args.command == "mirror-full":
        result = mirror.mirror_full(spark, feeds, store)
    else:
        result = mirror.mirror_window(spark, feeds, store, S.LoadWindow.of(args.begin, args.end))
    result.show(truncate=False)
    if args.command == "mirror-full":  # a table that could not be copied has no row count
        return int(not result.where("rows_copied IS NULL").isEmpty())
    return 0


if __name__ == "__main__":
    sys.exit(main())
