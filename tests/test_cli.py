"""The command-line runner and the job list."""

from __future__ import annotations

import os

import pytest

from cytocohort.__main__ import main
from cytocohort.jobs import all_jobs


def test_job_list_covers_the_jobs():
    jobs = all_jobs()
    for name in ("summary_table", "response_statistics", "ingest_deliveries", "quality_report", "analysis_run"):
        assert name in jobs
    assert "report_datasets" not in jobs


def test_cli_writes_a_job_result(spark, tiny, scratch):
    out = os.path.join(scratch, "stats")
    assert main(["response_statistics", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


JOBS = sorted(all_jobs())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_runs_on_the_smallest_folder(spark, tiny, name):
    df = all_jobs()[name](spark, tiny)
    assert df.count() >= 0
    assert len(df.columns) > 0
