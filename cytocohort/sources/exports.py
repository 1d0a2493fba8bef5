"""CSV exports and reading them back.

Exports are written with a header, replacing the previous export at the same
place. Reading back binds columns by header name: the expected schema is
given with ``enforceSchema`` off, so Spark checks every file's header against
the column names instead of trusting positions, and empty fields read as
null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing whatever was at ``path``.

    ``single_file`` coalesces to one part file; use it only for results with
    a known small size (one row per population, say).
    """
    out = df.coalesce(1) if single_file else df
    # Spark's CSV writer trims surrounding white space by default; text is
    # kept exactly ('melanoma ' is not 'melanoma').
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back by header name (partition columns included)."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )
