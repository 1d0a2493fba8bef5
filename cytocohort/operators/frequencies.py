"""Relative frequencies: each cell population's share of its sample.

The measurement join puts a sample's and subject's attributes on every count
row; the per-sample total is a window sum over the sample. Joins run
sample-first (``samples ⋈ subjects`` is one row per sample, far smaller than
the counts), then the counts join on ``sample``, so the window that follows is
already partitioned by ``sample`` and needs no further shuffle.

Cohort filters are applied to the sample and subject tables *before* the
join and the window: cohort attributes are constant within a sample, so this
cannot change any total, and Catalyst would not push such a filter through
the window by itself. A filter on ``population`` must stay after the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import POPULATIONS
from ..functions.rounding import share_percent
from ..sources.tables import Store
from .deliveries import row_total, unpivot_wide

FREQUENCY_COLUMNS = (
    "sample", "subject", "condition", "treatment", "response", "sample_type",
    "time_from_treatment_start", "population", "count", "total_count", "percentage",
)
SUMMARY_COLUMNS = ("sample", "total_count", "population", "count", "percentage")


def with_sample_totals(counts: DataFrame, key: str = "sample") -> DataFrame:
    """Add ``total_count`` (sum of the sample's non-null counts, null when all
    are null) and ``percentage`` to long-format count rows."""
    total = F.sum(F.col("count")).over(Window.partitionBy(key))
    return (
        counts.withColumn("total_count", total)
        .withColumn("percentage", share_percent(F.col("count"), F.col("total_count")))
    )


def sample_attributes(
    store: Store,
    sample_filter: Column | None = None,
    subject_filter: Column | None = None,
) -> DataFrame:
    """One row per stored sample whose subject is stored, with the subject's
    attributes (the sample join)."""
    samples = store.samples if sample_filter is None else store.samples.filter(sample_filter)
    subjects = store.subjects if subject_filter is None else store.subjects.filter(subject_filter)
    return samples.join(subjects, "subject")


def relative_frequencies(
    store: Store,
    sample_filter: Column | None = None,
    subject_filter: Column | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Frequency rows of the stored counts whose sample and subject are stored.

    ``sample_filter`` and ``subject_filter`` select a cohort before the join;
    totals still cover all populations of each kept sample. ``extra`` names
    further subject columns (such as ``project``) to carry along.
    """
    attrs = sample_attributes(store, sample_filter, subject_filter)
    joined = store.counts.join(
        attrs.select(
            "sample", "subject", "condition", "treatment", "response",
            "sample_type", "time_from_treatment_start", *extra,
        ),
        "sample",
    )
    return with_sample_totals(joined).select(*FREQUENCY_COLUMNS, *extra)


def summary(frequencies: DataFrame) -> DataFrame:
    """The five-column summary projection of frequency rows."""
    return frequencies.select(*SUMMARY_COLUMNS)


def stored_summary(store: Store) -> DataFrame:
    """Summary rows of every stored count whose sample and subject are stored.

    Only keys are needed from the sample and subject tables, so the join
    carries no attributes.
    """
    keys = store.samples.select("sample", "subject").join(store.subjects.select("subject"), "subject")
    joined = store.counts.join(keys.select("sample"), "sample")
    return with_sample_totals(joined).select(*SUMMARY_COLUMNS)


def wide_summary(rows: DataFrame, *extra: str) -> DataFrame:
    """Summary rows of wide rows, one per sample; totals stay within a row, so nothing is shuffled."""
    totals = rows.select("sample", *extra, *POPULATIONS, row_total().alias("total_count"))
    long = unpivot_wide(totals, ["sample", *extra, "total_count"])
    return long.withColumn("percentage", share_percent(F.col("count"), F.col("total_count"))).select(*SUMMARY_COLUMNS, *extra)


def wide_rows(store: Store, populations=POPULATIONS) -> DataFrame:
    """The wide layout of normalised tables: one row per sample whose subject
    is stored, with the five counts as columns (null when missing).

    The pivot is a grouped aggregate over ``sample`` with the population list
    given up front, so Spark needs no extra pass to find the pivot values.
    """
    wide_counts = store.counts.groupBy("sample").pivot("population", list(populations)).agg(F.first("count"))
    rows = sample_attributes(store).join(wide_counts, "sample", "left")
    return rows.select(
        "project", "subject", "condition", "age", "sex", "treatment", "response",
        "sample", "sample_type", "time_from_treatment_start",
        *[F.col(p).cast("bigint").alias(p) for p in populations],
    )
