"""Jobs over the stored tables: frequencies, summaries, cohort breakdowns.

Each job reads a study folder of Parquet tables and returns a lazy
DataFrame. Only the columns a job names are read; cohort filters reach the
Parquet scans as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, POPULATIONS, StudyConfig
from ..functions.rounding import exact_mean_of_percentages
from ..operators import cohorts as C
from ..operators import frequencies as FQ
from ..operators.paging import numbered_page
from ..sources.tables import read_projects, read_store


def relative_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell population's share of its sample, with sample and subject attributes."""
    return FQ.relative_frequencies(read_store(spark, folder))


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """sample, total_count, population, count, percentage for every stored count."""
    return FQ.stored_summary(read_store(spark, folder))


def summary_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first rows of the summary in sample, population order (a top-k)."""
    return summary_table(spark, folder).orderBy("sample", "population").limit(rows)


def summary_page(spark: SparkSession, folder: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """One numbered page of the summary in sample, population order."""
    return numbered_page(summary_table(spark, folder), ["sample", "population"], page, page_size)


def overview_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples, subjects and populations in the frequency table."""
    return C.overview_metrics(FQ.relative_frequencies(read_store(spark, folder)))


def zero_total_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Stored samples whose counts sum to 0 or to nothing."""
    store = read_store(spark, folder)
    per_sample = store.counts.groupBy("sample").agg(
        F.sum("count").alias("total_count"),
        F.count_if(F.col("count").isNull()).alias("null_counts"),
    )
    return (
        store.samples.select("sample", "subject")
        .join(per_sample, "sample", "left")
        .filter(F.coalesce(F.col("total_count"), F.lit(0)) == 0)
        .select("sample", "subject", "total_count", F.coalesce("null_counts", F.lit(0)).alias("null_counts"))
    )


def incomplete_panels(spark: SparkSession, folder: str, populations=POPULATIONS) -> DataFrame:
    """Stored samples with at least one null count, listing the missing populations."""
    store = read_store(spark, folder)
    order = F.array(*[F.lit(p) for p in populations])
    per_sample = store.counts.groupBy("sample").agg(
        F.collect_set(F.when(F.col("count").isNull(), F.col("population"))).alias("missing"),
        F.sum("count").alias("total_count"),
    )
    # The missing set holds at most one entry per population; order it by panel order.
    ordered = F.filter(order, lambda p: F.array_contains(F.col("missing"), p))
    return (
        store.samples.select("sample", "subject")
        .join(per_sample.filter(F.size("missing") > 0), "sample")
        .select("sample", "subject", ordered.alias("missing_populations"), "total_count")
    )


def cohort_frequencies(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Frequency rows of the study cohort."""
    return C.cohort_frequencies(read_store(spark, folder), cfg)


def cohort_size(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Distinct subjects and samples in the study cohort."""
    store = read_store(spark, folder)
    samples = FQ.sample_attributes(store, C.cohort_sample_filter(cfg), C.cohort_subject_filter(cfg))
    return C.cohort_size(samples.join(store.counts.select("sample"), "sample", "left_semi"))


def cohort_populations(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Distinct populations present in the study cohort."""
    store = read_store(spark, folder)
    samples = FQ.sample_attributes(store, C.cohort_sample_filter(cfg), C.cohort_subject_filter(cfg))
    return C.cohort_populations(store.counts.join(samples.select("sample"), "sample", "left_semi"))


def baseline_samples(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Baseline (day 0) PBMC samples of the study cohort with subject project, sex and response."""
    return C.baseline_samples(read_store(spark, folder), cfg)


def baseline_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of baseline samples in the study cohort."""
    return C.baseline_count(baseline_samples(spark, folder))


def samples_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline cohort samples per subject project."""
    return C.samples_per_project(baseline_samples(spark, folder))


def subjects_per_response(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline cohort subjects per non-null response."""
    return C.subjects_per(baseline_samples(spark, folder), "response")


def subjects_per_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline cohort subjects per non-null sex (exact text)."""
    return C.subjects_per(baseline_samples(spark, folder), "sex")


def baseline_response_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline cohort subjects and samples per project and non-null response."""
    return C.baseline_response_by_project(baseline_samples(spark, folder))


def samples_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline cohort samples, subjects and projects per therapeutic area."""
    return C.samples_per_area(baseline_samples(spark, folder), read_projects(spark, folder))


def sample_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and subjects per condition, treatment, sample type and timepoint."""
    return C.sample_breakdown(read_store(spark, folder))


def avg_b_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Mean baseline B-cell count of male melanoma responders, any treatment."""
    return C.mean_baseline_count(read_store(spark, folder))


def timepoint_coverage(spark: SparkSession, folder: str, planned=(0, 7, 14)) -> DataFrame:
    """Stored subjects lacking one of the planned timepoints."""
    store = read_store(spark, folder)
    times = store.samples.filter(F.col("time_from_treatment_start").isNotNull()).groupBy("subject").agg(
        F.array_sort(F.collect_set("time_from_treatment_start")).alias("timepoints")
    )
    plan = F.array(*[F.lit(t).cast("bigint") for t in planned])
    covered = store.subjects.select("subject", "project").join(times, "subject", "left").withColumn(
        "timepoints", F.coalesce(F.col("timepoints"), F.array().cast("array<bigint>"))
    )
    return covered.withColumn("missing", F.array_except(plan, F.col("timepoints"))).filter(
        F.size("missing") > 0
    ).select("subject", "project", "timepoints", "missing")


def change_from_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each later sample's percentage against the subject's baseline mean of the same type."""
    freq = FQ.relative_frequencies(read_store(spark, folder))
    baseline = (
        freq.filter((F.col("time_from_treatment_start") == 0) & F.col("percentage").isNotNull())
        .groupBy("subject", "sample_type", "population")
        .agg(exact_mean_of_percentages("percentage").alias("baseline"))
    )
    later = freq.filter((F.col("time_from_treatment_start") > 0) & F.col("percentage").isNotNull())
    return later.join(baseline, ["subject", "sample_type", "population"]).select(
        "sample", "subject", "sample_type", "time_from_treatment_start", "population",
        "percentage", "baseline", (F.col("percentage") - F.col("baseline")).alias("change"),
    )


def population_trajectories(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Mean percentage per arm, response, timepoint and population (melanoma PBMC)."""
    store = read_store(spark, folder)
    freq = FQ.relative_frequencies(
        store,
        C.cohort_sample_filter(cfg) & F.col("time_from_treatment_start").isNotNull(),
        (F.col("condition") == cfg.condition)
        & F.col("treatment").isNotNull()
        & F.col("response").isin(cfg.first_group, cfg.second_group),
    )
    return (
        freq.filter(F.col("percentage").isNotNull())
        .groupBy("treatment", "response", "time_from_treatment_start", "population")
        .agg(F.count("percentage").alias("n"), exact_mean_of_percentages("percentage").alias("mean_percentage"))
    )


def wide_export(spark: SparkSession, folder: str, populations=POPULATIONS) -> DataFrame:
    """The wide input layout rebuilt from the normalised tables, one row per sample."""
    return FQ.wide_rows(read_store(spark, folder), populations)


def responder_rate_by_area(
    spark: SparkSession, folder: str, alpha: float = 0.05, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Share of responders among baseline cohort subjects per therapeutic
    area, with an exact (Clopper-Pearson) confidence interval.

    Subjects count once whatever their number of baseline samples; subjects
    with a response other than the two groups are left out.
    """
    from ..functions.binomial import clopper_pearson

    baseline = C.baseline_samples(read_store(spark, folder), cfg).filter(
        F.col("response").isin(cfg.first_group, cfg.second_group)
    )
    areas = baseline.join(read_projects(spark, folder).select("project", "area"), "project")
    counts = areas.groupBy("area").agg(
        F.count_distinct(F.when(F.col("response") == cfg.first_group, F.col("subject"))).alias("responders"),
        F.count_distinct("subject").alias("subjects"),
    )
    lower, upper = clopper_pearson("responders", "subjects", alpha)
    return counts.select(
        "area", "responders", "subjects",
        (F.col("responders") / F.col("subjects")).alias("rate"),
        lower.alias("rate_lower"), upper.alias("rate_upper"),
    )


def outlier_count_samples(
    spark: SparkSession, folder: str, reach: float = 3.0, accuracy: int = 10000
) -> DataFrame:
    """Stored counts far outside their population's usual range.

    Per population, the fences are ``q1 - reach·IQR`` and ``q3 + reach·IQR``
    of the non-null counts of stored samples, with quartiles from a
    fixed-size quantile summary (rank error at most n/accuracy) merged
    map-side; the per-population fences (one row each) are then joined back
    to the counts. Returns sample, subject, population, count and the fences.
    """
    store = read_store(spark, folder)
    counts = store.counts.filter(F.col("count").isNotNull()).join(
        store.samples.select("sample", "subject"), "sample"
    )
    q = F.percentile_approx("count", [0.25, 0.75], accuracy)
    fences = counts.groupBy("population").agg(q.alias("_q")).select(
        "population",
        (F.col("_q")[0] - reach * (F.col("_q")[1] - F.col("_q")[0])).alias("lower_fence"),
        (F.col("_q")[1] + reach * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_fence"),
    )
    flagged = counts.join(fences, "population").filter(
        (F.col("count") < F.col("lower_fence")) | (F.col("count") > F.col("upper_fence"))
    )
    return flagged.select(
        "sample", "subject", "population", "count",
        F.col("lower_fence").cast("double").alias("lower_fence"),
        F.col("upper_fence").cast("double").alias("upper_fence"),
    )


def cohort_attrition(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Subjects and samples left after each cohort step in turn: stored
    samples of stored subjects, then the condition, the treatment, the sample
    type and the baseline timepoint (exact text).

    Samples are counted by how many steps they pass, first per subject and
    then over all, so one scan covers every step and no row is repeated.
    """
    steps = [
        ("stored", F.lit(True)),
        ("condition", F.col("condition") == cfg.condition),
        ("treatment", F.col("treatment") == cfg.treatment),
        ("sample_type", F.col("sample_type") == cfg.sample_type),
        ("baseline", F.col("time_from_treatment_start") == cfg.baseline_time),
    ]
    passed, depth = F.lit(True), F.lit(0)
    for _, holds in steps:
        passed = passed & F.coalesce(holds, F.lit(False))
        depth = depth + passed.cast("int")
    numbered = list(enumerate((name for name, _ in steps), start=1))
    per_subject = (
        FQ.sample_attributes(read_store(spark, folder))
        .select("subject", depth.alias("depth"))
        .groupBy("subject")
        .agg(F.max("depth").alias("depth"), *[F.count_if(F.col("depth") >= i).alias(name) for i, name in numbered])
    )
    totals = per_subject.agg(
        *[F.struct(F.count_if(F.col("depth") >= i).alias("subjects"), F.sum(name).alias("samples")).alias(name) for i, name in numbered]
    )
    rows = [
        F.struct(
            F.lit(i).cast("bigint").alias("step_order"), F.lit(name).alias("step"),
            F.col(f"{name}.subjects").alias("subjects"), F.col(f"{name}.samples").alias("samples"),
        )
        for i, name in numbered
    ]
    return totals.select(F.inline(F.array(*rows))).filter(F.col("samples") > 0)


def baseline_page(
    spark: SparkSession, folder: str, page: int = 1, page_size: int = 50, cfg: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """One numbered page of the baseline cohort samples in sample order."""
    return numbered_page(C.baseline_samples(read_store(spark, folder), cfg), ["sample"], page, page_size)
