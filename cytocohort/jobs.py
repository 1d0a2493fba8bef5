"""Every runnable job by name: each is a function (spark, study_folder) -> DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import assessment_jobs, audit_jobs, csv_jobs, export_jobs, frequency_jobs, ingest_jobs, interim_jobs
from .plans import landing_jobs, odds_jobs, prediction_jobs, refresh_jobs, response_jobs, statistics_jobs, store_jobs

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    frequency_jobs, statistics_jobs, landing_jobs, ingest_jobs, csv_jobs,
    assessment_jobs, export_jobs, store_jobs,
    audit_jobs, refresh_jobs, response_jobs, odds_jobs, prediction_jobs,
    interim_jobs,
)
_NOT_JOBS = {"reference_sql", "reference_sql_names", "report_datasets", "strict_load", "strict_check_counts",
             "comparison_table", "touched_frequencies"}


def all_jobs() -> dict[str, Job]:
    """Public functions of the job modules that take (spark, folder)."""
    import inspect

    out: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return dict(sorted(out.items()))
