"""Regular refresh of the study, and its export for use outside the trial."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_STUDY, POPULATIONS, StudyConfig
from ..operators import assessments as A
from ..operators import cohorts as C
from ..operators import deliveries as D
from ..operators import frequencies as FQ
from ..session import job_folder
from ..sources.exports import read_csv_export, write_csv
from ..sources.tables import Store, read_assessments, read_deliveries, read_store, table_path
from ..sources.warehouse import Warehouse
from .statistics_jobs import grouped_comparison

COMPARISON_SCHEMA = T.StructType([
    T.StructField("population", T.StringType()),
    T.StructField("n_yes", T.LongType()),
    T.StructField("n_no", T.LongType()),
    T.StructField("u", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("yes_median", T.DoubleType()),
    T.StructField("no_median", T.DoubleType()),
])


def study_refresh(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Merge deliveries and assessments into the stored tables, then analyse them.

    Writes the updated tables as one committed version and, as CSV, the summary,
    the responder comparison and the baseline breakdowns. Returns the
    comparison. The result depends on the inputs alone, so a rerun repeats it.
    """
    path = job_folder(spark, "study_refresh", *[table_path(folder, t) for t in ("count_deliveries", "response_assessments")])
    warehouse, stored = Warehouse(spark, path), read_store(spark, folder)
    version = warehouse.next_version()
    winners = warehouse.write(version, "latest_deliveries", D.winning_samples(D.valid_rows(read_deliveries(spark, folder))))
    merged = D.merge_into(
        {"subjects": stored.subjects, "samples": stored.samples, "counts": stored.counts}, D.tables_from_winners(winners)
    )
    merged["subjects"] = A.apply_latest_response(merged["subjects"], A.latest_response(read_assessments(spark, folder)))
    tables = {name: warehouse.write(version, name, merged[name]) for name in ("subjects", "samples", "counts")}
    store = Store(**tables)
    tables["projects"] = warehouse.write(version, "projects", store.subjects.select("project").distinct())
    warehouse.commit(version, [*tables, "latest_deliveries"])

    reports = f"{path}/reports"
    # a delivered sample has its counts in one row; only those of the other samples must be brought together
    others = Store(store.subjects, stored.samples.join(winners.select("sample"), "sample", "left_anti"), stored.counts)
    write_csv(FQ.stored_summary(others).unionByName(FQ.wide_summary(winners)), f"{reports}/summary_table")
    observed = ["population", "response", "percentage"]
    members = store.subjects.where(C.cohort_subject_filter(cfg)).select("subject", "response")
    delivered = winners.where(C.cohort_sample_filter(cfg)).select("sample", "subject", *POPULATIONS).join(members, "subject")
    shares = C.cohort_frequencies(others, cfg).select(*observed).unionByName(FQ.wide_summary(delivered, "response").select(*observed))
    comparison = grouped_comparison(shares, ["population"], cfg, True)
    write_csv(comparison.orderBy("population"), f"{reports}/comparison", single_file=True)
    baseline = C.baseline_samples(store, cfg)
    write_csv(C.samples_per_project(baseline).orderBy("project"), f"{reports}/baseline_samples_per_project", single_file=True)
    for key in ("response", "sex"):
        write_csv(C.subjects_per(baseline, key).orderBy(key), f"{reports}/baseline_subjects_per_{key}", single_file=True)
    return read_csv_export(spark, f"{reports}/comparison", COMPARISON_SCHEMA)


def deidentified_export(spark: SparkSession, folder: str, least_group: int = 5, secret: str | None = None) -> DataFrame:
    """Write the stored frequencies without identifiers; read them back.

    Ids become digests under a secret. By default the secret is drawn anew for
    each run and kept nowhere, so exports cannot be linked; pass one to keep
    codes stable. Ages are given in bands of ten years, and subjects whose
    band, sex, condition and treatment fewer than ``least_group`` subjects
    share are left out.
    """
    secret = secret or secrets.token_hex(32)
    group = ["age_band", "sex", "condition", "treatment"]
    decade = F.floor(F.col("age") / 10) * 10
    band = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))

    def code(column: str) -> F.Column:
        inner = F.sha2(F.concat(F.lit(f"{secret}:{column}:"), F.col(column)), 256)
        return F.sha2(F.concat(F.lit(secret), inner), 256).alias(f"{column}_code")

    store = read_store(spark, folder)
    counted = FQ.sample_attributes(store).join(store.counts.select("sample"), "sample", "left_semi")
    large = (
        counted.withColumn("age_band", band)
        .groupBy(*group)
        .agg(F.count_distinct("subject").alias("subjects"))
        .filter(F.col("subjects") >= least_group)
        .select(*[F.col(c).alias(f"group_{c}") for c in group])
    )
    rows = FQ.relative_frequencies(store, extra=("age", "sex")).withColumn("age_band", band)
    same_group = [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in group]
    export = rows.join(large, same_group, "left_semi").select(
        code("subject"), code("sample"), *group, "response", "sample_type", "time_from_treatment_start",
        "population", "count", "percentage",
    )
    path = job_folder(spark, "deidentified_export", table_path(folder, "population_counts")) + "/frequencies"
    # sorted by code, so that the order of rows tells nothing about the ids
    export.sortWithinPartitions("subject_code", "sample_code", "population").write.mode("overwrite").parquet(path)
    return spark.read.schema(export.schema).parquet(path)
