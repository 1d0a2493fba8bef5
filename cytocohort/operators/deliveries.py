"""Landed wide count rows: load rules, latest-wins selection and normalisation.

A delivery row can arrive more than once (same ``delivery_id``, identical
columns). Aggregates that pick one row per key with ``max_by`` or count
``delivery_id``s distinctly are unaffected by such copies, so most jobs need
no separate de-duplication shuffle; listings that must show one row per
``delivery_id`` filter first and de-duplicate only the rows they keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import POPULATIONS, RESPONSES, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES


def load_rules(populations: Sequence[str] = POPULATIONS) -> list[tuple[str, Column]]:
    """Load rules of a landed row in reporting order: (rule, violation predicate)."""
    negative = F.lit(False)
    for p in populations:
        negative = negative | F.coalesce(F.col(p) < 0, F.lit(False))
    return [
        ("null_project", F.col("project").isNull()),
        ("null_subject", F.col("subject").isNull()),
        ("null_sample", F.col("sample").isNull()),
        ("null_sample_type", F.col("sample_type").isNull()),
        ("negative_count", negative),
        ("bad_response", F.col("response").isNotNull() & ~F.col("response").isin(*RESPONSES)),
    ]


def is_invalid(populations: Sequence[str] = POPULATIONS) -> Column:
    """True for a landed row that breaks any load rule."""
    out = F.lit(False)
    for _, predicate in load_rules(populations):
        out = out | predicate
    return out


def broken_rules(populations: Sequence[str] = POPULATIONS) -> Column:
    """Array of the load rules a row breaks, in rule order (empty when valid)."""
    tagged = F.array(*[F.when(pred, F.lit(name)) for name, pred in load_rules(populations)])
    return F.filter(tagged, lambda x: x.isNotNull())


def one_per_delivery(df: DataFrame) -> DataFrame:
    """One row per ``delivery_id``.

    Rows sharing a ``delivery_id`` are whole copies, so removing duplicate
    rows leaves one per delivery; grouping on the columns themselves keeps
    the aggregation hash-based (no per-column buffers to sort).
    """
    return df.distinct()


def arrival_order() -> Column:
    """Later arrival wins; among equal arrivals the larger delivery id wins."""
    return F.struct(F.col("received_at"), F.col("delivery_id"))


def latest_per(df: DataFrame, key: str, columns: Sequence[str], dealt_by: Sequence[str] = ()) -> DataFrame:
    """The latest row (by :func:`arrival_order`) of each non-null ``key``.

    ``row_number() = 1`` over the key lets Spark plan a partial group limit
    before the shuffle: each task keeps only its latest row per key, so a key
    with many rows costs no more than one row per task in the exchange.
    ``dealt_by`` names columns that follow from the key and by which the rows lie
    in partitions already; they are kept and spare the exchange.
    """
    columns = [*columns, *dealt_by]
    newest_first = Window.partitionBy(*dealt_by, key).orderBy(F.col("received_at").desc(), F.col("delivery_id").desc())
    return (
        df.filter(F.col(key).isNotNull())
        .select(*columns, F.row_number().over(newest_first).alias("_rank"))
        .filter(F.col("_rank") == 1)
        .select(*columns)
    )


def valid_rows(deliveries: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Landed rows that break no load rule."""
    return deliveries.filter(~is_invalid(populations))


def winning_samples(
    valid: DataFrame, populations: Sequence[str] = POPULATIONS, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """The winning delivery of each sample among valid rows."""
    cols = ["delivery_id", "received_at", "sample", "subject", "sample_type",
            "time_from_treatment_start", *SUBJECT_ATTRIBUTES, *populations]
    return latest_per(valid, "sample", list(dict.fromkeys(cols)), dealt_by)


def subject_versions(winners: DataFrame) -> DataFrame:
    """Each delivered subject's attributes, from its latest winning row."""
    cols = ["subject", *SUBJECT_ATTRIBUTES, "received_at", "delivery_id"]
    return latest_per(winners, "subject", cols).select("subject", *SUBJECT_ATTRIBUTES)


def unpivot_wide(df: DataFrame, ids: Sequence[str], populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Five long rows per wide row, null counts kept (no shuffle)."""
    return df.unpivot(list(ids), list(populations), "population", "count")


def row_total(populations: Sequence[str] = POPULATIONS) -> Column:
    """Sum of a wide row's non-null counts; null when every count is null."""
    total = sum((F.coalesce(F.col(p), F.lit(0)) for p in populations), F.lit(0))
    any_present = F.lit(False)
    for p in populations:
        any_present = any_present | F.col(p).isNotNull()
    return F.when(any_present, total)


def tables_from_winners(winners: DataFrame, populations: Sequence[str] = POPULATIONS) -> dict[str, DataFrame]:
    """Normalised tables of winning delivery rows (one row per sample).

    subjects: one row per delivered subject (attributes of its latest winning
    row); samples: one row per winning sample; counts: five rows per winning
    sample; projects: the projects of the delivered subjects.
    """
    subjects = subject_versions(winners)
    samples = winners.select("sample", *SAMPLE_ATTRIBUTES)
    counts = unpivot_wide(winners.select("sample", *populations), ["sample"], populations)
    projects = subjects.select("project").distinct()
    return {"projects": projects, "subjects": subjects, "samples": samples, "counts": counts}


def delivered_tables(deliveries: DataFrame, populations: Sequence[str] = POPULATIONS) -> dict[str, DataFrame]:
    """Normalised tables of the latest valid deliveries (lazy)."""
    return tables_from_winners(winning_samples(valid_rows(deliveries, populations), populations), populations)


def quarantine(deliveries: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Invalid rows, one per delivery_id, with the rules each breaks."""
    bad = deliveries.filter(is_invalid(populations))
    return one_per_delivery(bad).withColumn("rules", broken_rules(populations))


def merge_into(stored: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Upsert delivered subjects, samples and counts into stored tables.

    A delivered sample replaces the stored sample and all its counts; a
    delivered subject replaces the stored subject's attributes; other stored
    rows stay. Re-applying the same deliveries gives the same tables.
    """
    new_samples = delivered["samples"].select("sample")
    new_subjects = delivered["subjects"].select("subject")
    subjects = stored["subjects"].join(new_subjects, "subject", "left_anti").unionByName(delivered["subjects"])
    samples = stored["samples"].join(new_samples, "sample", "left_anti").unionByName(delivered["samples"])
    counts = stored["counts"].join(new_samples, "sample", "left_anti").unionByName(delivered["counts"])
    projects = subjects.select("project").distinct()
    return {"projects": projects, "subjects": subjects, "samples": samples, "counts": counts}


def store_counts_view(tables: dict[str, DataFrame]) -> DataFrame:
    """sample, subject, project, population, count of a set of normalised tables."""
    owners = tables["samples"].select("sample", "subject").join(tables["subjects"].select("subject", "project"), "subject")
    return tables["counts"].join(owners, "sample").select("sample", "subject", "project", "population", "count")


def distinct_tuples(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Distinct (key, attributes) tuples over rows with a non-null key; nulls
    compare equal and text compares exactly."""
    return df.filter(F.col(key).isNotNull()).select(key, *attributes).distinct()


def key_conflicts(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Keys with two or more distinct attribute tuples: key, versions."""
    return (
        distinct_tuples(df, key, attributes)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )
