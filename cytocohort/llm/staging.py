"""Intermediate results that are used more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import shared_folder


def staged(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder.

    Later stages read them again after an executor is lost.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
