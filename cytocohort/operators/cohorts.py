"""Cohort selection and baseline breakdowns.

The study cohort is a conjunction of exact-text equalities on subject and
sample attributes. Filters are expressed as Columns so Catalyst pushes them
into the Parquet scans; breakdowns are grouped aggregates whose distinct
counts Spark splits into partial aggregates, so a project holding a large
share of the samples does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, StudyConfig
from ..sources.tables import Store
from .frequencies import relative_frequencies, sample_attributes


def cohort_sample_filter(cfg: StudyConfig = DEFAULT_STUDY) -> Column:
    """Sample condition of the cohort: its sample type."""
    return F.col("sample_type") == F.lit(cfg.sample_type)


def cohort_subject_filter(cfg: StudyConfig = DEFAULT_STUDY) -> Column:
    """Subject condition of the cohort: its condition and treatment."""
    return (F.col("condition") == F.lit(cfg.condition)) & (F.col("treatment") == F.lit(cfg.treatment))


def baseline_sample_filter(cfg: StudyConfig = DEFAULT_STUDY) -> Column:
    """Cohort sample type at the baseline timepoint (a null time is not baseline)."""
    return cohort_sample_filter(cfg) & (F.col("time_from_treatment_start") == F.lit(cfg.baseline_time))


def cohort_frequencies(
    store: Store, cfg: StudyConfig = DEFAULT_STUDY, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Frequency rows of the study cohort, all timepoints."""
    return relative_frequencies(store, cohort_sample_filter(cfg), cohort_subject_filter(cfg), extra)


def cohort_size(cohort: DataFrame) -> DataFrame:
    """Distinct subjects and samples of cohort rows."""
    return cohort.agg(
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("sample").alias("samples"),
    )


def cohort_populations(cohort: DataFrame) -> DataFrame:
    """Distinct populations of cohort rows."""
    return cohort.select("population").distinct()


def overview_metrics(frequencies: DataFrame) -> DataFrame:
    """Distinct samples, subjects and populations of frequency rows.

    Rows are first reduced to one per sample, by which they are partitioned.
    """
    per_sample = frequencies.groupBy("sample").agg(
        F.max("subject").alias("subject"), F.sort_array(F.collect_set("population")).alias("panel")
    )
    return per_sample.agg(
        F.count("sample").alias("total_samples"),
        F.count_distinct("subject").alias("total_subjects"),
        F.size(F.array_distinct(F.flatten(F.collect_set("panel")))).cast("bigint").alias("cell_populations"),
    )


def baseline_samples(store: Store, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Baseline samples of the study cohort with subject project, sex and response."""
    attrs = sample_attributes(store, baseline_sample_filter(cfg), cohort_subject_filter(cfg))
    return attrs.select("sample", "subject", "project", "sex", "response")


def baseline_count(baseline: DataFrame) -> DataFrame:
    """Number of baseline rows (one per sample)."""
    return baseline.agg(F.count(F.lit(1)).alias("num_samples"))


def samples_per_project(baseline: DataFrame) -> DataFrame:
    """Distinct baseline samples per project."""
    return baseline.groupBy("project").agg(F.count_distinct("sample").alias("num_samples"))


def subjects_per(baseline: DataFrame, key: str) -> DataFrame:
    """Distinct subjects per non-null value of ``key``; null keys are left out."""
    return (
        baseline.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct("subject").alias("num_subjects"))
    )


def baseline_response_by_project(baseline: DataFrame) -> DataFrame:
    """Distinct subjects and samples per project and non-null response."""
    return (
        baseline.filter(F.col("response").isNotNull())
        .groupBy("project", "response")
        .agg(
            F.count_distinct("subject").alias("num_subjects"),
            F.count_distinct("sample").alias("num_samples"),
        )
    )


def samples_per_area(baseline: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Baseline samples, subjects and projects per therapeutic area.

    The catalogue is small and fixed in size, so the planner broadcasts it.
    """
    return (
        baseline.join(catalogue.select("project", "area"), "project")
        .groupBy("area")
        .agg(
            F.count_distinct("sample").alias("num_samples"),
            F.count_distinct("subject").alias("num_subjects"),
            F.count_distinct("project").alias("num_projects"),
        )
    )


def sample_breakdown(store: Store) -> DataFrame:
    """Samples and subjects per condition, treatment, sample type and time."""
    keys = ["condition", "treatment", "sample_type", "time_from_treatment_start"]
    return (
        sample_attributes(store)
        .groupBy(*keys)
        .agg(
            F.count_distinct("sample").alias("num_samples"),
            F.count_distinct("subject").alias("num_subjects"),
        )
    )


def mean_baseline_count(
    store: Store,
    population: str = "b_cell",
    sex: str = "M",
    condition: str = "melanoma",
    response: str = "yes",
    baseline_time: int = 0,
) -> DataFrame:
    """Mean raw count of one population at baseline for one subject profile,
    rounded half up to 2 places; no treatment or sample-type filter."""
    from ..functions.rounding import round_half_up_quotient

    subjects = store.subjects.filter(
        (F.col("sex") == sex) & (F.col("condition") == condition) & (F.col("response") == response)
    ).select("subject")
    samples = store.samples.filter(F.col("time_from_treatment_start") == baseline_time).select(
        "sample", "subject"
    )
    counts = store.counts.filter(F.col("population") == population).select("sample", "count")
    rows = counts.join(samples.join(subjects, "subject"), "sample")
    return rows.agg(
        round_half_up_quotient(F.sum("count"), F.count("count"), 2).alias("avg_b_cell")
    )
