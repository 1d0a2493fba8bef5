"""Response assessments: normalisation, latest value and response periods.

An assessment is valid when its response, trimmed and lower-cased, is 'yes'
or 'no'. Repeated rows (same ``assessment_id``) count once. All steps first
reduce to one row per (subject, instant), so copies and bursts of
assessments are combined map-side before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import RESPONSES


def normalised_response(col: str = "response") -> Column:
    """A response trimmed of surrounding white space and lower-cased."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.lower(trimmed)


def valid_assessments(assessments: DataFrame) -> DataFrame:
    """assessment_id, subject, assessed_at, value ('yes' or 'no')."""
    value = normalised_response()
    return assessments.select("assessment_id", "subject", "assessed_at", value.alias("value")).filter(
        F.col("value").isin(*RESPONSES)
    )


def instants(valid: DataFrame) -> DataFrame:
    """One row per (subject, assessed_at): the agreed value (null when the
    instant holds both values) and how many distinct assessments it holds.

    Values are compared as 1 (yes) and 0 (no) so the aggregates keep
    fixed-width buffers and run as hash aggregates.
    """
    code = F.when(F.col("value") == RESPONSES[0], 1).otherwise(0)
    per_instant = valid.groupBy("subject", "assessed_at").agg(
        F.min(code).alias("_lo"),
        F.max(code).alias("_hi"),
        F.count_distinct("assessment_id").alias("assessments"),
    )
    agreed = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
    return per_instant.select(
        "subject", "assessed_at", _decode(agreed).alias("value"), agreed.alias("value_code"), "assessments"
    )


def _decode(code: Column) -> Column:
    return F.when(code == 1, F.lit(RESPONSES[0])).when(code == 0, F.lit(RESPONSES[1]))


def latest_response(assessments: DataFrame) -> DataFrame:
    """subject, assessed_at (latest valid instant), response at that instant
    (null on a tie of 'yes' and 'no'), assessments (distinct valid ids)."""
    per_instant = instants(valid_assessments(assessments))
    latest = per_instant.groupBy("subject").agg(
        F.max("assessed_at").alias("assessed_at"),
        F.max_by("value_code", "assessed_at").alias("_code"),
        F.sum("assessments").cast("bigint").alias("assessments"),
    )
    return latest.select("subject", "assessed_at", _decode(F.col("_code")).alias("response"), "assessments")


def apply_latest_response(subjects: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored subjects with response replaced by the latest agreed assessment."""
    update = latest.filter(F.col("response").isNotNull()).select(
        "subject", F.col("response").alias("_assessed")
    )
    return subjects.join(update, "subject", "left").select(
        *[
            F.coalesce(F.col("_assessed"), F.col("response")).alias("response") if c == "response" else F.col(c)
            for c in subjects.columns
        ]
    )


def response_periods(assessments: DataFrame) -> DataFrame:
    """Periods of one response per subject: subject, response, valid_from, valid_to.

    Instants holding both values are dropped; consecutive instants with the
    same value form one period (gaps and islands over the per-instant rows).

    A subject's timeline is cut into UTC days so that no task holds a whole
    subject: the previous value and the next period start are found inside
    (subject, day), and at day boundaries from a per-(subject, day) summary,
    whose windows see at most one row per day of a subject.
    """
    day = F.floor(F.unix_seconds(F.col("assessed_at")) / 86400)
    agreed = (
        instants(valid_assessments(assessments))
        .filter(F.col("value_code").isNotNull())
        .select("subject", "assessed_at", F.col("value_code").alias("code"), day.alias("_day"))
    )
    in_day = Window.partitionBy("subject", "_day").orderBy("assessed_at")
    by_day = Window.partitionBy("subject").orderBy("_day")

    day_last = agreed.groupBy("subject", "_day").agg(F.max_by("code", "assessed_at").alias("_last"))
    carried = day_last.select("subject", "_day", F.lag("_last").over(by_day).alias("_carried"))
    previous = F.coalesce(F.lag("code").over(in_day), F.col("_carried"))
    starts = (
        agreed.join(carried, ["subject", "_day"])
        .withColumn("_prev", previous)
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("code")))
        .select("subject", "_day", "assessed_at", "code")
    )

    day_first_start = starts.groupBy("subject", "_day").agg(F.min("assessed_at").alias("_first"))
    following = day_first_start.select("subject", "_day", F.lead("_first").over(by_day).alias("_following"))
    next_start = F.coalesce(F.lead("assessed_at").over(in_day), F.col("_following"))
    return starts.join(following, ["subject", "_day"]).select(
        "subject",
        _decode(F.col("code")).alias("response"),
        F.col("assessed_at").alias("valid_from"),
        next_start.alias("valid_to"),
    )
