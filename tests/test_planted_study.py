"""Jobs over a small study written by hand, with the rows they must return.

The subjects, samples and counts are made up for these tests."""

from __future__ import annotations

import csv
import glob

import pytest

from cytocohort.config import COUNTS_SCHEMA, POPULATIONS, SAMPLES_SCHEMA, SUBJECTS_SCHEMA
from cytocohort.plans import export_jobs, frequency_jobs, ingest_jobs, statistics_jobs

SUBJECTS = [
    ("s1", "P1", "melanoma", 50, "M", "miraclib", "yes"),
    ("s2", "P1", "melanoma", 60, "F", "miraclib", "no"),
    ("s3", "P2", "melanoma", 40, "M", "phauximab", "yes"),
    ("s4", "P2", "healthy", 30, None, "none", None),
]
SAMPLES = [("a", "s1", "PBMC", 0), ("b", "s2", "PBMC", 0), ("c", "s2", "WB", 7), ("d", "s3", "PBMC", 0), ("e", "s4", "PBMC", 0)]
COUNTS = {"a": (10, 20, 30, 40, 100), "b": (1, 1, 1, 0, 0), "c": (0, 0, 0, 0, 0), "d": (None, 5, 5, 5, 1), "e": (None,) * 5}


@pytest.fixture()
def study(spark, scratch):
    counts = [(s, p, n) for s, row in COUNTS.items() for p, n in zip(POPULATIONS, row, strict=True)]
    for name, rows, schema in (
        ("enrolled_subjects", SUBJECTS, SUBJECTS_SCHEMA), ("collected_samples", SAMPLES, SAMPLES_SCHEMA), ("population_counts", counts, COUNTS_SCHEMA)
    ):
        named = {"enrolled_subjects": ["subject", "project", "condition", "age", "sex", "treatment", "response"],
                 "collected_samples": ["sample", "subject", "sample_type", "time_from_treatment_start"], "population_counts": ["sample", "population", "count"]}[name]
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        spark.createDataFrame(rows, ", ".join(f"`{c}` {types[c]}" for c in named)).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_shares(spark, study):
    shares = {(r["sample"], r["population"]): (r["total_count"], r["percentage"]) for r in frequency_jobs.summary_table(spark, study).collect()}
    assert [shares["a", p] for p in POPULATIONS] == [(200, 5.0), (200, 10.0), (200, 15.0), (200, 20.0), (200, 50.0)]
    assert [shares["b", p] for p in POPULATIONS] == [(3, 33.33)] * 3 + [(3, 0.0)] * 2
    assert {shares["c", p] for p in POPULATIONS} == {(0, None)}
    assert [shares["d", p][1] for p in POPULATIONS] == [None, 31.25, 31.25, 31.25, 6.25]
    full = frequency_jobs.relative_frequencies(spark, study)
    assert full.count() == 25 and _rows(full.where("sample = 'c' and population = 'b_cell'"), "subject", "sample_type", "percentage") == [("s2", "WB", None)]
    assert _rows(frequency_jobs.cohort_frequencies(spark, study).select("sample").distinct(), "sample") == [("a",), ("b",)]


def test_cohort_and_baseline(spark, study):
    assert _rows(frequency_jobs.cohort_size(spark, study), "subjects", "samples") == [(2, 2)]
    assert _rows(frequency_jobs.cohort_populations(spark, study), "population") == [(p,) for p in sorted(POPULATIONS)]
    assert _rows(frequency_jobs.overview_metrics(spark, study), "total_samples", "total_subjects", "cell_populations") == [(5, 4, 5)]
    baseline = frequency_jobs.baseline_samples(spark, study)
    assert _rows(baseline, "sample", "subject", "project", "sex", "response") == [("a", "s1", "P1", "M", "yes"), ("b", "s2", "P1", "F", "no")]
    assert _rows(frequency_jobs.baseline_count(spark, study), "num_samples") == [(2,)]
    assert _rows(frequency_jobs.samples_per_project(spark, study), "project", "num_samples") == [("P1", 2)]
    assert _rows(frequency_jobs.subjects_per_response(spark, study), "response", "num_subjects") == [("no", 1), ("yes", 1)]
    assert _rows(frequency_jobs.subjects_per_sex(spark, study), "sex", "num_subjects") == [("F", 1), ("M", 1)]
    by_project = frequency_jobs.baseline_response_by_project(spark, study)
    assert _rows(by_project, *by_project.columns) == [("P1", "no", 1, 1), ("P1", "yes", 1, 1)]
    # male melanoma responders at baseline: a (10) and d (null)
    assert frequency_jobs.avg_b_cell(spark, study).first()["avg_b_cell"] == 10.0


def test_comparison_and_its_files(spark, study):
    got = {r["population"]: r for r in export_jobs.analysis_run(spark, study).collect()}
    direct = {r["population"]: r for r in statistics_jobs.response_statistics(spark, study).collect()}
    assert got == direct and set(got) == set(POPULATIONS)
    assert (got["b_cell"]["responders_median"], got["b_cell"]["non_responders_median"], got["b_cell"]["statistic"]) == (5.0, 33.33, 0.0)
    out = export_jobs._out(spark, "analysis_run", study)

    def lines(name):
        return [row for f in sorted(glob.glob(f"{out.removeprefix('file:')}/{name}/part-*")) for row in list(csv.reader(open(f)))[1:]]

    assert len(lines("summary_table")) == 25 and [r[0] for r in lines("stats_summary")] == sorted(POPULATIONS)
    assert lines("baseline_samples_per_project") == [["P1", "2"]]
    assert lines("baseline_subjects_per_response") == [["no", "1"], ["yes", "1"]]
    assert lines("baseline_subjects_per_sex") == [["F", "1"], ["M", "1"]]
    assert lines("avg_b_cell") == [["10.0"]]


def test_nearly_equal_subject_means_stay_apart(spark):
    from pyspark.sql import functions as F

    # 1,001 shares in hundredths whose sums differ by one
    rows = [("x", 5.0)] * 1000 + [("x", 5.01)] + [("y", 5.0)] * 1001
    hundredths = F.round(F.col("v") * 100).cast("bigint")
    means = spark.createDataFrame(rows, "s string, v double").groupBy("s").agg((F.sum(hundredths) / F.count("v") / 100).alias("m"))
    assert means.select("m").distinct().count() == 2


def test_frequency_table_is_stored_from_the_first_run(spark, small):
    touched = {r["sample"] for r in ingest_jobs.incremental_frequencies(spark, small).select("sample").distinct().collect()}
    fresh = {(r["sample"], r["population"]): r for r in ingest_jobs.touched_frequencies(ingest_jobs.read_deliveries(spark, small)).collect()}
    stored = {(r["sample"], r["population"]): r for r in frequency_jobs.summary_table(spark, small).collect()}
    expected = {k: tuple(r[c] for c in ("count", "total_count", "percentage")) for k, r in stored.items() if k[0] not in touched}
    expected |= {k: tuple(r[c] for c in ("count", "total_count", "percentage")) for k, r in fresh.items()}

    def current(df):
        return {(r["sample"], r["population"]): (r["count"], r["total_count"], r["percentage"]) for r in df.collect()}

    assert current(ingest_jobs.current_frequencies(spark, small)) == expected
    ingest_jobs.incremental_frequencies(spark, small)
    assert current(ingest_jobs.compact_frequencies(spark, small)) == expected


def test_relabelled_medians_of_a_billion_values():
    import numpy as np

    from cytocohort.operators.permutation import exceedances

    units, counts = np.arange(101), np.full(101, 20_000_000)
    assert exceedances(units, counts, 10**9, 0, 50, 1) == 50
    assert exceedances(units, counts, 10**9, 4, 50, 1) == 0
