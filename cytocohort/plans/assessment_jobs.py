"""Jobs over the response-assessment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assessments as A
from ..operators.asof import asof_join
from ..operators.deliveries import one_per_delivery
from ..session import job_folder
from ..sources.tables import read_assessments, read_deliveries, read_store, table_path
from ..sources.warehouse import Warehouse


def latest_response(spark: SparkSession, folder: str) -> DataFrame:
    """Current response of each assessed subject."""
    return A.latest_response(read_assessments(spark, folder))


def response_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods during which each assessed subject held one response."""
    return A.response_periods(read_assessments(spark, folder))


def merge_response_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each stored subject's latest agreed assessment to its response and
    write the updated subjects table (a pure function of its inputs, so a
    rerun writes the same table)."""
    subjects = read_store(spark, folder).subjects
    updated = A.apply_latest_response(subjects, A.latest_response(read_assessments(spark, folder)))
    wh = Warehouse(spark, job_folder(spark, "merge_response_assessments", table_path(folder, "response_assessments")))
    version = wh.publish({"subjects": updated})
    return wh.read("subjects", version)


def response_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Stored subjects whose stored response differs from their latest agreed
    assessment (a stored null differs from any assessed value): subject,
    stored_response, assessed_response, assessed_at."""
    latest = A.latest_response(read_assessments(spark, folder)).filter(F.col("response").isNotNull())
    subjects = read_store(spark, folder).subjects.select("subject", F.col("response").alias("stored_response"))
    return (
        subjects.join(latest, "subject")
        .filter(~F.col("stored_response").eqNullSafe(F.col("response")))
        .select("subject", "stored_response", F.col("response").alias("assessed_response"), "assessed_at")
    )


def response_at_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The response that each delivered sample's subject held when the sample was drawn.

    It tells samples taken before a response from those taken after. Assessments
    made later never change a row; the response delivered with it plays no part.
    """
    columns = ["delivery_id", "subject", "sample", "collected_at"]
    drawn = one_per_delivery(read_deliveries(spark, folder).select(*columns))
    agreed = A.instants(A.valid_assessments(read_assessments(spark, folder))).where(F.col("value").isNotNull())
    found = asof_join(drawn, agreed.select("subject", "assessed_at", "value"), "subject", "collected_at", "assessed_at")
    return found.select(*columns, F.col("event.value").alias("response_then"), F.col("event.assessed_at").alias("assessed_at"))
