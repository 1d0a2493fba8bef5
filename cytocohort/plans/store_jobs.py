"""Checks and report datasets over the stored (normalised) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, POPULATIONS, RESPONSES, StudyConfig
from ..operators import cohorts as C
from ..operators import frequencies as FQ
from ..sources.tables import read_projects, read_store


def _rule(df: DataFrame, rule: str, table: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
    )


def _repeated_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def store_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the stored tables' keys, mandatory columns, value domains,
    count range and parent links, one row per constraint (always all).

    Keys count key values held by more than one row; the other rules count
    rows. Parent links are anti-joins, which adaptive execution turns into
    broadcasts only when the parent side is measured to be small.
    """
    store = read_store(spark, folder)
    subjects, samples, counts = store.subjects, store.samples, store.counts
    catalogue = read_projects(spark, folder).select("project")
    parts = [
        _rule(_repeated_keys(subjects, "subject"), "primary_key", "subjects", "subject"),
        _rule(_repeated_keys(samples, "sample"), "primary_key", "samples", "sample"),
        _rule(_repeated_keys(counts, "sample", "population"), "primary_key", "counts", "sample,population"),
        _rule(subjects.filter(F.col("project").isNull()), "not_null", "subjects", "project"),
        _rule(samples.filter(F.col("subject").isNull()), "not_null", "samples", "subject"),
        _rule(samples.filter(F.col("sample_type").isNull()), "not_null", "samples", "sample_type"),
        _rule(counts.filter(F.col("sample").isNull()), "not_null", "counts", "sample"),
        _rule(subjects.filter(~F.col("response").isin(*RESPONSES)), "domain", "subjects", "response"),
        _rule(counts.filter(~F.col("population").isin(*POPULATIONS)), "domain", "counts", "population"),
        _rule(counts.filter(F.col("count") < 0), "range", "counts", "count"),
        _rule(
            subjects.filter(F.col("project").isNotNull()).join(catalogue, "project", "left_anti"),
            "foreign_key", "subjects", "project",
        ),
        _rule(
            samples.filter(F.col("subject").isNotNull()).join(subjects.select("subject"), "subject", "left_anti"),
            "foreign_key", "samples", "subject",
        ),
        _rule(
            counts.filter(F.col("sample").isNotNull()).join(samples.select("sample"), "sample", "left_anti"),
            "foreign_key", "counts", "sample",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_datasets(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> dict[str, DataFrame]:
    """The datasets behind an overview, a comparison and a baseline page.

    The cohort is computed apart from the frequency table, so its filters reach
    the scans and no table as large as the input has to be kept.
    """
    from ..operators.boxplot import box_outliers, box_statistics
    from .statistics_jobs import comparison_table

    store = read_store(spark, folder)
    freq = FQ.relative_frequencies(store)
    cohort = C.cohort_frequencies(store, cfg)
    observations = cohort.filter(
        F.col("percentage").isNotNull() & F.col("response").isin(cfg.first_group, cfg.second_group)
    )
    boxes = box_statistics(observations, ["population", "response"], "percentage")
    baseline = C.baseline_samples(store, cfg)
    return {
        "frequencies": freq,
        "overview": C.overview_metrics(freq),
        "summary": FQ.stored_summary(store),
        "populations": C.cohort_populations(cohort),
        "comparison": comparison_table(cohort, cfg),
        "boxes": boxes,
        "outliers": box_outliers(observations, boxes, ["population", "response"], "percentage").select(
            "population", "response", "sample", "percentage"
        ),
        "baseline": baseline,
        "baseline_count": C.baseline_count(baseline),
        "samples_per_project": C.samples_per_project(baseline),
        "subjects_per_response": C.subjects_per(baseline, "response"),
        "subjects_per_sex": C.subjects_per(baseline, "sex"),
    }
