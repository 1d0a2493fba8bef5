"""Readers for the stored study tables and the landing tables.

A study folder holds one Parquet dataset per table. The stored (normalised)
tables are ``enrolled_subjects``, ``collected_samples`` and
``population_counts``; ``trial_projects`` is the project catalogue; the
landing tables are ``count_deliveries`` (wide rows as files arrive),
``response_assessments`` and ``csv_drops`` (raw site CSV lines).

Readers project the columns the model knows and cast them to its types, so a
scan reads only what a query uses once Catalyst prunes the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COUNTS_SCHEMA, DELIVERY_SCHEMA, SAMPLES_SCHEMA, SUBJECTS_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of one table of a study folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a study folder as stored."""
    return spark.read.parquet(table_path(folder, name))


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Store:
    """The three stored tables of subjects, samples and long-format counts."""

    subjects: DataFrame
    samples: DataFrame
    counts: DataFrame


def read_store(spark: SparkSession, folder: str) -> Store:
    """The stored subjects, samples and counts of a study folder."""
    return Store(
        subjects=_typed(read_table(spark, folder, "enrolled_subjects"), SUBJECTS_SCHEMA),
        samples=_typed(read_table(spark, folder, "collected_samples"), SAMPLES_SCHEMA),
        counts=_typed(read_table(spark, folder, "population_counts"), COUNTS_SCHEMA),
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed wide count rows with the fixed landing schema."""
    return _typed(read_table(spark, folder, "count_deliveries"), DELIVERY_SCHEMA)


def read_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The project catalogue."""
    return read_table(spark, folder, "trial_projects")


def read_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """The response-assessment feed."""
    return read_table(spark, folder, "response_assessments")


def read_csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Raw site CSV files as (file_name, line_no, line) rows."""
    return read_table(spark, folder, "csv_drops")


TABLE_NAMES = (
    "trial_projects", "enrolled_subjects", "collected_samples", "population_counts",
    "count_deliveries", "response_assessments", "csv_drops",
)


def register_views(spark: SparkSession, folder: str, names=TABLE_NAMES) -> list[str]:
    """Register the study tables as temporary views for ``spark.sql`` users."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
