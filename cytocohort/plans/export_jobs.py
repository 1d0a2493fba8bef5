"""Exports of the summary and comparison tables, and the end-to-end analysis job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_STUDY, StudyConfig
from ..operators import cohorts as C
from ..operators import frequencies as FQ
from ..session import job_folder
from ..sources.exports import read_csv_export, write_csv
from ..sources.tables import read_store, table_path
from .statistics_jobs import comparison_table

SUMMARY_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("population", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("percentage", T.DoubleType()),
])

STATISTICS_SCHEMA = T.StructType([
    T.StructField("population", T.StringType()),
    T.StructField("statistic", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("responders_median", T.DoubleType()),
    T.StructField("non_responders_median", T.DoubleType()),
    T.StructField("significant", T.BooleanType()),
])


def _out(spark: SparkSession, job: str, folder: str) -> str:
    return job_folder(spark, job, table_path(folder, "population_counts"))


def summary_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary of every stored count as a CSV folder; read it back."""
    path = _out(spark, "summary_csv_export", folder) + "/summary_table"
    write_csv(FQ.stored_summary(read_store(spark, folder)), path)
    return read_csv_export(spark, path, SUMMARY_SCHEMA)


def statistics_csv_export(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Write the comparison table as one CSV part file with a header; read it back."""
    path = _out(spark, "statistics_csv_export", folder) + "/stats_summary"
    stats = comparison_table(C.cohort_frequencies(read_store(spark, folder), cfg), cfg)
    write_csv(stats.orderBy("population"), path, single_file=True)
    return read_csv_export(spark, path, STATISTICS_SCHEMA)


def per_project_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary split into one folder per subject project; read it back
    with the project taken from the folder name."""
    store = read_store(spark, folder)
    freq = FQ.relative_frequencies(store, extra=("project",))
    rows = freq.select("project", *FQ.SUMMARY_COLUMNS)
    path = _out(spark, "per_project_summary_export", folder) + "/summary_by_project"
    # one task writes a project, or a few tasks a large one
    write_csv(rows.hint("rebalance", "project"), path, partition_by=["project"])
    schema = T.StructType(SUMMARY_SCHEMA.fields + [T.StructField("project", T.StringType())])
    back = read_csv_export(spark, path, schema)
    return back.select("project", *FQ.SUMMARY_COLUMNS)


def analysis_run(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """The whole analysis: frequencies, the summary CSV, the study cohort, the
    responder comparison (also written as CSV), the baseline breakdowns and
    the mean baseline B-cell count. Returns the comparison table.

    The summary and the cohort are computed apart: the cohort's filters reach
    the scans, and no table as large as the input has to be kept.
    """
    out = _out(spark, "analysis_run", folder)
    store = read_store(spark, folder)
    write_csv(FQ.stored_summary(store), f"{out}/summary_table")
    stats = comparison_table(C.cohort_frequencies(store, cfg), cfg)
    write_csv(stats.orderBy("population"), f"{out}/stats_summary", single_file=True)
    baseline = C.baseline_samples(store, cfg)
    write_csv(C.samples_per_project(baseline).orderBy("project"), f"{out}/baseline_samples_per_project", single_file=True)
    write_csv(C.subjects_per(baseline, "response").orderBy("response"), f"{out}/baseline_subjects_per_response", single_file=True)
    write_csv(C.subjects_per(baseline, "sex").orderBy("sex"), f"{out}/baseline_subjects_per_sex", single_file=True)
    write_csv(C.mean_baseline_count(store), f"{out}/avg_b_cell", single_file=True)
    return read_csv_export(spark, f"{out}/stats_summary", STATISTICS_SCHEMA)
