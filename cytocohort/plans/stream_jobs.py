"""Stream jobs over the landing table of a study folder.

Each job reads the files of ``count_deliveries`` that it has not read before,
brings its result up to date and returns it, so a run after new files have
landed takes in just those. A file that was read and has since changed or gone
cannot be taken back out of a running total: the job then starts anew, in a
state folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder
from ..sources.tables import table_path
from ..sources.warehouse import Warehouse
from ..streaming import delivery_streams as S
from ..streaming import site_streams


def _state(spark: SparkSession, job: str, landing: str) -> str:
    """The job's state folder for the files that now lie in the landing table."""
    root = job_folder(spark, job, landing)
    files = S.landed_files(spark, landing)
    known = Warehouse(spark, f"{root}/inputs")
    run, new = 1, True
    if (version := known.current_version()) is not None:
        before = known.read("files", version)
        run = known.read("run", version).first()["run"]
        if not before.join(files, files.columns, "left_anti").isEmpty():
            run += 1
        else:
            new = not files.join(before, files.columns, "left_anti").isEmpty()
    if new:
        known.publish({"files": files, "run": spark.createDataFrame([(run,)], "run bigint")})
    return f"{root}/run-{run}"


def stream_ingest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """sample, subject, project, population, count of the store kept by the stream."""
    landing = table_path(folder, "count_deliveries")
    return S.ingested_counts(spark, landing, _state(spark, "stream_store", landing))


def stream_cohort_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Study-cohort subjects per response in the store kept by the stream."""
    landing = table_path(folder, "count_deliveries")
    return S.cohort_response_counts(spark, landing, _state(spark, "stream_store", landing))


def stream_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows and distinct samples per project and UTC arrival day."""
    landing = table_path(folder, "count_deliveries")
    return S.delivery_counts(spark, landing, _state(spark, "stream_delivery_counts", landing))


def stream_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Running invalid-row counts per UTC arrival hour and rule."""
    landing = table_path(folder, "count_deliveries")
    return S.quality_counters(spark, landing, _state(spark, "stream_quality_counters", landing))


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows, late rows and largest lag per project and arrival month."""
    landing = table_path(folder, "count_deliveries")
    return S.late_rows(spark, landing, _state(spark, "stream_late_rows", landing))


def stream_silent_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of over 30 days of sites that had been sending files."""
    landing = table_path(folder, "count_deliveries")
    return site_streams.silent_sites(spark, landing, _state(spark, "stream_silent_sites", landing))


def subjects_shared_between_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated subjects of each pair of sites, together and shared, to spot transfers and double enrolment."""
    landing = table_path(folder, "count_deliveries")
    return site_streams.shared_subjects(spark, landing, _state(spark, "subjects_shared_between_sites", landing))
