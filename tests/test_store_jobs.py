"""Stored-table checks, report datasets, readers and helpers."""

from __future__ import annotations

import os

import pytest
from oracle import assert_matches_sql

from cytocohort.plans import reference_sql
from cytocohort.plans import store_jobs as J


@pytest.mark.parametrize("which", ["small", "odd"])
def test_constraint_report_matches_reference_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_matches_sql(J.store_constraint_report(spark, folder), folder, reference_sql("store_constraint_report"))


def test_constraint_report_finds_planted_violations(spark, scratch):
    # made-up stored tables with one violation of each kind
    spark.createDataFrame(
        [("P1", "a", "I", "s", None, "t")], "project string, area string, phase string, sponsor string, opened_on date, title string"
    ).write.parquet(scratch + "/trial_projects.parquet")
    spark.createDataFrame(
        [("S1", "P1", "melanoma", 1, "M", "miraclib", "yes"), ("S1", "P1", "melanoma", 1, "M", "miraclib", "maybe"),
         ("S2", "P9", None, None, None, None, None)],
        "subject string, project string, condition string, age bigint, sex string, treatment string, response string",
    ).write.parquet(scratch + "/enrolled_subjects.parquet")
    spark.createDataFrame(
        [("X1", "S1", "PBMC", 0), ("X2", "S3", None, 7)],
        "sample string, subject string, sample_type string, time_from_treatment_start bigint",
    ).write.parquet(scratch + "/collected_samples.parquet")
    spark.createDataFrame(
        [("X1", "b_cell", 5), ("X1", "b_cell", 6), ("X1", "t_cell", -1), ("X9", "nk_cell", 1)],
        "sample string, population string, count bigint",
    ).write.parquet(scratch + "/population_counts.parquet")
    got = {(r["rule"], r["table_name"], r["column_name"]): r["violations"]
           for r in J.store_constraint_report(spark, scratch).collect()}
    assert got[("primary_key", "subjects", "subject")] == 1
    assert got[("primary_key", "counts", "sample,population")] == 1
    assert got[("not_null", "samples", "sample_type")] == 1
    assert got[("domain", "subjects", "response")] == 1
    assert got[("domain", "counts", "population")] == 1
    assert got[("range", "counts", "count")] == 1
    assert got[("foreign_key", "subjects", "project")] == 1
    assert got[("foreign_key", "samples", "subject")] == 1
    assert got[("foreign_key", "counts", "sample")] == 1
    assert got[("primary_key", "samples", "sample")] == 0


def test_report_datasets_agree_with_jobs(spark, small):
    from cytocohort.plans import frequency_jobs as F
    from cytocohort.plans import statistics_jobs as S

    pages = J.report_datasets(spark, small)
    assert sorted(map(tuple, pages["comparison"].collect())) == sorted(
        map(tuple, S.response_statistics(spark, small).collect())
    )
    assert pages["baseline_count"].collect() == F.baseline_count(spark, small).collect()
    assert pages["overview"].collect() == F.overview_metrics(spark, small).collect()


def test_register_views(spark, small):
    from cytocohort.sources.tables import register_views

    register_views(spark, small)
    n = spark.sql("SELECT count(*) AS n FROM population_counts").first()["n"]
    assert n == spark.read.parquet(small + "/population_counts.parquet").count()
