"""The command-line entry point writes a job's result."""

import tempfile

from effortlens.__main__ import job_names, main


def test_cli_writes_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/hours"
    assert main(["person_month_hours", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "time_ledger" in job_names()
