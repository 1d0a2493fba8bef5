"""Data-quality and profiling jobs over the landed delivery rows.

Every check returns a DataFrame of violations or counts; only those small
results ever reach the driver. Repeated copies of a delivery row count once:
checks either count ``delivery_id`` distinctly or de-duplicate only the rows
that break a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import IDENTIFIER_COLUMNS, MANDATORY_COLUMNS, POPULATIONS, RESPONSES, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from ..functions.calendar import MICROS_PER_DAY, micros_between, whole_days
from ..operators import deliveries as D
from ..sources.tables import read_assessments, read_deliveries, read_projects, read_store

LATE_AFTER_MICROS = 30 * MICROS_PER_DAY


def _lag_micros() -> F.Column:
    return micros_between("received_at", "collected_at")


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and distinct projects, subjects and samples of the landing table."""
    df = read_deliveries(spark, folder)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
        F.count_distinct("project").alias("projects"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("sample").alias("samples"),
    )


def null_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per identifier column, delivery rows with a null value (always three rows)."""
    df = read_deliveries(spark, folder)
    flags = [F.max(F.col(c).isNull().cast("int")).alias(c) for c in IDENTIFIER_COLUMNS]
    any_null = F.lit(False)
    for c in IDENTIFIER_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    per_row = df.filter(any_null).groupBy("delivery_id").agg(*flags)
    totals = per_row.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in IDENTIFIER_COLUMNS])
    return totals.unpivot([], list(IDENTIFIER_COLUMNS), "column_name", "violations")


def duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ids held by two or more delivery rows."""
    df = read_deliveries(spark, folder).filter(F.col("sample").isNotNull())
    return (
        df.groupBy("sample")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("deliveries") > 1)
    )


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed count below zero, one row per delivery and population."""
    df = read_deliveries(spark, folder)
    long = D.unpivot_wide(df.select("delivery_id", "sample", *POPULATIONS), ["delivery_id", "sample"])
    return long.filter(F.col("count") < 0).distinct()


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects and samples whose landed rows disagree on their attributes."""
    df = read_deliveries(spark, folder)
    subjects = D.key_conflicts(df, "subject", SUBJECT_ATTRIBUTES).select(
        F.lit("subjects").alias("table_name"), F.col("subject").alias("key_value"), "versions"
    )
    samples = D.key_conflicts(df, "sample", SAMPLE_ATTRIBUTES).select(
        F.lit("samples").alias("table_name"), F.col("sample").alias("key_value"), "versions"
    )
    return subjects.unionByName(samples)


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows missing a mandatory value, with the null columns in order."""
    df = read_deliveries(spark, folder)
    any_null = F.lit(False)
    for c in MANDATORY_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MANDATORY_COLUMNS])
    bad = D.one_per_delivery(df.filter(any_null).select("delivery_id", "batch_file", *MANDATORY_COLUMNS))
    return bad.select("delivery_id", "batch_file", F.filter(names, lambda x: x.isNotNull()).alias("null_columns"))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows whose response is neither null nor an allowed value."""
    df = read_deliveries(spark, folder)
    bad = df.filter(F.col("response").isNotNull() & ~F.col("response").isin(*RESPONSES))
    return D.one_per_delivery(bad.select("delivery_id", "subject", "response"))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed projects missing from the catalogue and assessed subjects known nowhere.

    No join is forced to broadcast: adaptive execution broadcasts the
    catalogue side once its measured size is under the threshold and keeps a
    shuffle join otherwise.
    """
    df = read_deliveries(spark, folder)
    catalogue = read_projects(spark, folder).select("project")
    projects = (
        df.filter(F.col("project").isNotNull())
        .join(catalogue, "project", "left_anti")
        .groupBy("project")
        .agg(F.count_distinct("delivery_id").alias("rows"))
        .select(F.lit("delivery_project").alias("link"), F.col("project").alias("key_value"), "rows")
    )
    assessments = read_assessments(spark, folder).filter(F.col("subject").isNotNull())
    # Only subjects that are assessed matter: the large subject lists are
    # semi-joined to the (much smaller) set of assessed subjects first, so
    # they are filtered where they are scanned instead of shuffled whole.
    assessed = assessments.select("subject").distinct()
    known = (
        read_store(spark, folder).subjects.select("subject").join(assessed, "subject", "left_semi")
        .unionByName(df.select("subject").join(assessed, "subject", "left_semi"))
        .distinct()
    )
    subjects = (
        assessments.join(known, "subject", "left_anti")
        .groupBy("subject")
        .agg(F.count_distinct("assessment_id").alias("rows"))
        .select(F.lit("assessment_subject").alias("link"), F.col("subject").alias("key_value"), "rows")
    )
    return projects.unionByName(subjects)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many landed rows break each load rule (all nine rules, always)."""
    df = read_deliveries(spark, folder)
    catalogue = read_projects(spark, folder).select(F.col("project").alias("known_project"))
    rules = D.load_rules()
    flagged = df.join(catalogue, df["project"] == catalogue["known_project"], "left").select(
        "delivery_id",
        *[pred.cast("int").alias(name) for name, pred in rules],
        (F.col("project").isNotNull() & F.col("known_project").isNull()).cast("int").alias("unknown_project"),
    )
    names = [name for name, _ in rules] + ["unknown_project"]
    # only rows that break a rule are shuffled
    broken = flagged.filter(F.greatest(*names) == 1)
    per_row = broken.groupBy("delivery_id").agg(*[F.max(n).alias(n) for n in names])
    row_rules = per_row.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])

    dup = (
        df.filter(F.col("sample").isNotNull())
        .groupBy("sample")
        .agg(F.count_distinct("delivery_id").alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_sample"))
    )
    conflicts = D.key_conflicts(df, "subject", SUBJECT_ATTRIBUTES).agg(
        F.count(F.lit(1)).cast("bigint").alias("subject_conflict")
    )
    counts = (
        row_rules.unpivot([], names, "rule", "violations")
        .unionByName(dup.select(F.lit("duplicate_sample").alias("rule"), F.col("duplicate_sample").alias("violations")))
        .unionByName(conflicts.select(F.lit("subject_conflict").alias("rule"), F.col("subject_conflict").alias("violations")))
    )
    checked = {
        "null_project": "project", "null_subject": "subject", "null_sample": "sample",
        "null_sample_type": "sample_type", "negative_count": None, "bad_response": "response",
        "duplicate_sample": "sample", "subject_conflict": "subject", "unknown_project": "project",
    }
    column = F.lit(None).cast("string")
    for rule, col in checked.items():
        if col is not None:
            column = F.when(F.col("rule") == rule, F.lit(col)).otherwise(column)
    return counts.select(
        "rule", F.lit("count_deliveries").alias("table_name"), column.alias("column_name"), "violations"
    )


def extract_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null project names of the landed rows."""
    return read_deliveries(spark, folder).filter(F.col("project").isNotNull()).select("project").distinct()


def extract_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subject attribute tuples of the landed rows (conflicts kept)."""
    return D.distinct_tuples(read_deliveries(spark, folder), "subject", SUBJECT_ATTRIBUTES)


def extract_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sample attribute tuples of the landed rows."""
    return D.distinct_tuples(read_deliveries(spark, folder), "sample", SAMPLE_ATTRIBUTES)


def unpivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Five long rows per delivery: delivery_id, sample, population, count."""
    df = D.one_per_delivery(read_deliveries(spark, folder).select("delivery_id", "sample", *POPULATIONS))
    return D.unpivot_wide(df, ["delivery_id", "sample"])


def latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently received landed row of each sample, valid or not."""
    df = read_deliveries(spark, folder)
    return D.latest_per(df, "sample", df.columns)


def delivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Samples delivered more than once with different counts."""
    df = read_deliveries(spark, folder).filter(F.col("sample").isNotNull())
    return (
        df.groupBy("sample")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count_distinct(F.struct(*POPULATIONS)).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("versions") >= 2)
    )


def repeated_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery ids that landed more than once."""
    return (
        read_deliveries(spark, folder)
        .groupBy("delivery_id", "batch_file")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def batch_acceptance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, invalid rows, repeated copies, and whether it is clean.

    Two-level aggregation: first per (file, delivery_id), combining copies
    map-side, then per file.
    """
    df = read_deliveries(spark, folder)
    per_row = df.groupBy("batch_file", "delivery_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
        F.max(D.is_invalid().cast("int")).alias("invalid"),
    )
    return (
        per_row.groupBy("batch_file")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("invalid").cast("bigint").alias("invalid_rows"),
            F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        )
        .withColumn("clean", F.col("invalid_rows") == 0)
    )


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows received more than 30 days after collection."""
    df = read_deliveries(spark, folder)
    lag = _lag_micros()
    late = df.filter(lag > LATE_AFTER_MICROS).select(
        "delivery_id", "sample", "project", "collected_at", "received_at", whole_days(lag).alias("lag_days"),
    )
    return D.one_per_delivery(late)


def approx_distinct_subjects(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct subjects per landed project from a mergeable HLL sketch.

    Each project keeps a fixed-size sketch (2^14 buckets, about 0.8% relative
    standard error) that is merged map-side, so memory per group does not grow
    with the number of subjects. Small projects are counted in the sketch's
    exact coupon mode, so they are not off by a collision.
    """
    df = read_deliveries(spark, folder).filter(F.col("project").isNotNull())
    return df.groupBy("project").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subject", lg_config_k)).cast("double").alias("subjects_estimate")
    )


def delivery_latency_by_site(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Arrival lag per sending site and UTC arrival month: rows, late rows
    (over 30 days), and the median and 90th percentile lag in days.

    The site is the ``site-…`` folder of the delivered file's path. Copies
    of a delivery count once. Percentiles come from a fixed-size quantile
    summary per group (rank error at most n/accuracy), merged map-side.
    """
    from ..functions.calendar import utc_month

    df = D.one_per_delivery(
        read_deliveries(spark, folder).select("delivery_id", "batch_file", "received_at", "collected_at")
    )
    lag_days = _lag_micros() / float(MICROS_PER_DAY)
    rows = df.select(
        F.regexp_extract("batch_file", r"(site-[^/]+)", 1).alias("site"),
        utc_month("received_at").alias("received_month"),
        lag_days.alias("lag_days"),
    ).withColumn("site", F.when(F.col("site") != "", F.col("site")))
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return rows.groupBy("site", "received_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > 30.0).alias("late_rows"),
        q.alias("_q"),
    ).select(
        "site", "received_month", "rows", "late_rows",
        F.col("_q")[0].alias("median_lag_days"), F.col("_q")[1].alias("p90_lag_days"),
    )


def quality_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Load-rule violations per sending site and UTC arrival month: for each
    row-level rule, the number of distinct deliveries breaking it (rules with
    no violation are left out). The site is the ``site-…`` folder of the
    delivered file's path (null when the path has none)."""
    from ..functions.calendar import utc_month

    df = read_deliveries(spark, folder)
    catalogue = read_projects(spark, folder).select(F.col("project").alias("known_project"))
    rules = D.load_rules()
    flagged = df.join(catalogue, df["project"] == catalogue["known_project"], "left")
    broken = F.filter(
        F.array(
            *[F.when(pred, F.lit(name)) for name, pred in rules],
            F.when(F.col("project").isNotNull() & F.col("known_project").isNull(), F.lit("unknown_project")),
        ),
        lambda x: x.isNotNull(),
    )
    site = F.regexp_extract("batch_file", r"(site-[^/]+)", 1)
    rows = flagged.select(
        F.when(site != "", site).alias("site"),
        utc_month("received_at").alias("received_month"),
        "delivery_id",
        F.explode(broken).alias("rule"),
    )
    return rows.groupBy("site", "received_month", "rule").agg(
        F.count_distinct("delivery_id").alias("violations")
    )
