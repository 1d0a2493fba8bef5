"""Predictions of response from baseline cell populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, StudyConfig
from ..operators.cohorts import baseline_sample_filter, cohort_subject_filter
from ..operators.frequencies import relative_frequencies
from ..operators.held_out_odds import held_out_fits
from ..session import staged
from ..sources.tables import read_store


def response_predictions(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Each baseline subject's probability of responding, by a model that never saw its project.

    Subjects need a percentage of every population. ``probability`` is null where the
    other projects' subjects lack responders or non-responders.
    """
    populations = list(cfg.populations)
    shares = relative_frequencies(read_store(spark, folder), baseline_sample_filter(cfg), cohort_subject_filter(cfg), ("project",))
    hundredths = F.round(F.col("percentage") * 100).cast("bigint")
    people = staged(
        shares.groupBy("subject", "project", "response").pivot("population", populations)
        .agg(F.try_divide(F.sum(hundredths), F.count("percentage")) / 100).dropna(subset=populations)
    )
    known = people.where(F.col("response").isin(cfg.first_group, cfg.second_group)).withColumn(
        "responder", (F.col("response") == cfg.first_group).cast("double")
    )
    projects = [r["project"] for r in people.select("project").distinct().collect()]  # catalogued, so few
    fits = held_out_fits(known, "project", "responder", populations, projects)
    models = spark.createDataFrame(list(fits.items()), "project string, b array<double>")
    odds = sum((F.col("b")[i + 1] * F.col(p) for i, p in enumerate(populations)), F.col("b")[0])
    return people.join(models, "project", "left").select("subject", "project", "response", (1 / (1 + F.exp(-odds))).alias("probability"))
