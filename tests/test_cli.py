"""The command line runs a job, a backfill and a mirror against sample tables."""

from casemesh.cli import main
from casemesh.plans.loads import CASES
from casemesh.sinks.store import TableStore

from conftest import data_dir


def test_cli_job_backfill_and_mirror(spark, tmp_path):
    raw = data_dir("sf0.001")
    out = str(tmp_path / "workload")
    assert main(["job", "committee_workload", "--raw", raw, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0

    store = str(tmp_path / "targets")
    assert main(["backfill", "--raw", raw, "--store", store, "--begin", "2020-01-01", "--end", "2021-01-01", "--run-date", "2021-01-02"], spark=spark) == 0
    assert TableStore(spark, store).read(CASES).count() > 0

    mirror = str(tmp_path / "mirror")
    assert main(["mirror-full", "--raw", raw, "--store", mirror], spark=spark) == 0
