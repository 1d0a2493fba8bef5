"""A folder of table versions that readers see change all at once.

Parquet has no transaction across several datasets. Each publication writes
every table under a new version folder and then appends one row to a commit
log; readers take the highest committed version. A job that stops part-way
leaves an uncommitted folder that readers ignore and that the next run of
the same version overwrites, so a restart yields the same tables, and a
rerun replaces the tables instead of appending to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Warehouse:
    """Versioned normalised tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _version_folder(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("version")).first()
        except AnalysisException:
            return None
        return None if row is None or row[0] is None else int(row[0])

    def next_version(self) -> int:
        return (self.current_version() or 0) + 1

    def write(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an uncommitted version and return it read back,
        so later tables of the same version build on the written rows instead
        of recomputing them."""
        path = f"{self._version_folder(version)}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, version: int, names) -> None:
        """Make a fully written version the current one."""
        marker = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), ",".join(sorted(names)))],
            "version bigint, committed_at timestamp, tables string",
        )
        marker.coalesce(1).write.mode("append").parquet(self._log)

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write all tables as one new version and commit it; returns it."""
        version = self.next_version()
        for name, df in tables.items():
            self.write(version, name, df)
        self.commit(version, tables)
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self._version_folder(v)}/{name}")

    def tables(self, names, version: int | None = None) -> dict[str, DataFrame]:
        v = self.current_version() if version is None else version
        return {n: self.read(n, v) for n in names}
