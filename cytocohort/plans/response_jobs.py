"""How responses to treatment develop over time, from the assessment feed.

Each subject is first reduced to a row per month, or to one row, so what is
then ordered in time is a table of months or days per treatment arm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import micros_between, utc_month, whole_days
from ..operators import assessments as A
from ..sources.tables import read_assessments, read_store

ARMS = ("miraclib", "phauximab")


def _arm_instants(spark: SparkSession, folder: str, arms: Sequence[str]) -> DataFrame:
    """treatment, subject, assessed_at, code (1 yes, 0 no): the agreed
    assessments of the stored subjects of some treatment arms."""
    subjects = read_store(spark, folder).subjects.filter(F.col("treatment").isin(*arms)).select("subject", "treatment")
    agreed = A.instants(A.valid_assessments(read_assessments(spark, folder))).filter(F.col("value_code").isNotNull())
    return agreed.join(subjects, "subject").select("treatment", "subject", "assessed_at", F.col("value_code").alias("code"))


def response_rate_by_arm_over_time(spark: SparkSession, folder: str, arms: Sequence[str] = ARMS) -> DataFrame:
    """Share of assessed subjects holding 'yes' per arm at the end of each UTC month.

    A subject holds its latest agreed assessment. What changes in a month is
    added up over the months; a month without changes repeats the one before.
    """
    monthly = (
        _arm_instants(spark, folder, arms)
        .groupBy("treatment", "subject", utc_month("assessed_at").alias("month"))
        .agg(F.max_by("code", "assessed_at").alias("code"))
    )
    before = F.lag("code").over(Window.partitionBy("subject").orderBy("month"))
    changes = (
        monthly.withColumn("before", before)
        .groupBy("treatment", "month")
        .agg(
            F.count_if(F.col("before").isNull()).alias("assessed"),
            F.sum(F.col("code") - F.coalesce("before", F.lit(0))).alias("gained"),
        )
    )
    in_order = Window.partitionBy("treatment").orderBy("month")
    last_month = F.max("month").over(Window.partitionBy(F.lit(0)))  # over a row per arm and month
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last_month)
    held = changes.select(
        "treatment", "month", until.alias("until"),
        F.sum("assessed").over(in_order).alias("assessed_subjects"),
        F.sum("gained").over(in_order).alias("responders"),
    )
    return held.select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
        "treatment", "assessed_subjects", "responders",
        (F.col("responders") / F.col("assessed_subjects")).alias("response_rate"),
    )


def response_duration_curve(spark: SparkSession, folder: str, arms: Sequence[str] = ARMS) -> DataFrame:
    """Kaplan-Meier curve of how long responses last, per treatment arm.

    A response runs from a subject's first 'yes' to its next 'no', in whole
    days; without a later 'no' it is censored at the last assessment.
    """
    instants = _arm_instants(spark, folder, arms)
    entered = instants.filter(F.col("code") == 1).groupBy("subject").agg(F.min("assessed_at").alias("entered_at"))
    durations = (
        instants.join(entered, "subject")
        .filter(F.col("assessed_at") >= F.col("entered_at"))
        .groupBy("treatment", "subject", "entered_at")
        .agg(
            F.min(F.when(F.col("code") == 0, F.col("assessed_at"))).alias("ended_at"),
            F.max("assessed_at").alias("last_at"),
        )
        .withColumn("left_at", F.coalesce("ended_at", "last_at"))
    )
    by_day = durations.groupBy("treatment", whole_days(micros_between("left_at", "entered_at")).alias("days")).agg(
        F.count("ended_at").alias("ended"), F.count(F.lit(1)).alias("leaving")
    )
    arm = Window.partitionBy("treatment")
    ends = by_day.withColumn("at_risk", F.sum("leaving").over(arm.orderBy(F.desc("days")))).filter(F.col("ended") > 0)
    return ends.select(
        "treatment", "days", "at_risk", "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(arm.orderBy("days")).alias("still_responding"),
    )
