"""Stored tables cut into hash buckets, of which a change rewrites only a few.

Every table is dealt into the same number of buckets by its key. A version names
the buckets that it wrote anew; the others stay those of earlier versions. One
small file in the commit log makes a version current for all tables at once. A
job that stops part-way leaves folders that no version names, and the next run
of that version writes them again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "version bigint, table string, bucket int, filled boolean, buckets int, columns string"


class BucketStore:
    """Tables in hash buckets under ``root``.

    ``buckets`` counts for a new store only; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        log = self._log()
        first = None if log is None else log.select("buckets").first()
        self.buckets = buckets if first is None else first["buckets"]

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def _folder(self, version: int, table: str) -> str:
        return f"{self.root}/v{version:08d}/{table}"

    def bucket(self, key: str) -> Column:
        """The bucket of a key."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, df: DataFrame, key: str) -> list[int]:
        """The buckets in which the rows of a change lie."""
        return sorted(r["b"] for r in df.select(self.bucket(key).alias("b")).distinct().collect())

    def current_version(self) -> int | None:
        """The latest committed version; None in a new store."""
        log = self._log()
        return None if log is None else log.agg(F.max("version")).first()[0]

    def _current(self, version: int | None) -> DataFrame | None:
        """table, bucket and the entry of the version that wrote it last."""
        log = self._log()
        if log is None:
            return None
        if version is not None:
            log = log.where(F.col("version") <= version)
        return log.groupBy("table", "bucket").agg(F.max_by(F.struct("version", "filled", "columns"), "version").alias("last"))

    def read(self, table: str, buckets: list[int] | None = None, version: int | None = None) -> DataFrame:
        """A table, or only some of its buckets, as of a version (default: the current one)."""
        current = self._current(version)
        entries = [] if current is None else current.where(F.col("table") == table).select("bucket", "last.*").collect()
        if not entries:
            raise FileNotFoundError(f"no committed table {table} under {self.root}")
        wanted = [e for e in entries if e["filled"] and (buckets is None or e["bucket"] in buckets)]
        if not wanted:
            return self.spark.createDataFrame([], entries[0]["columns"])
        paths = [f"{self._folder(e['version'], table)}/bucket={e['bucket']}" for e in wanted]
        return self.spark.read.schema(entries[0]["columns"]).parquet(*paths)

    def dealt(self, df: DataFrame, key: str) -> DataFrame:
        """The rows with their ``bucket``, those of a bucket in one partition.

        There are as many partitions as buckets, so what a task holds depends on
        the size of a bucket and not on that of the table.
        """
        return df.withColumn("bucket", self.bucket(key)).repartition(self.buckets, "bucket")

    def write(self, version: int, table: str, df: DataFrame, key: str) -> DataFrame:
        """Write all rows of the buckets that a version changes; returns them read back.

        Rows that come from :meth:`dealt` with their ``bucket`` are not dealt again.
        """
        path = f"{self._folder(version, table)}"
        rows = df if "bucket" in df.columns else self.dealt(df, key)
        rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
        df = df.drop("bucket")
        return self.spark.read.schema(f"{_ddl(df)}, bucket int").parquet(path).select(*df.columns)

    def commit(self, version: int, tables: dict[str, tuple[DataFrame, list[int]]]) -> None:
        """Make a version current. ``tables`` gives the written rows and the changed buckets of each table."""
        entries = []
        for name, (written, changed) in tables.items():
            held = {r["bucket"] for r in self.spark.read.schema(f"{_ddl(written)}, bucket int").parquet(self._folder(version, name)).select("bucket").distinct().collect()}
            entries += [(version, name, bucket, bucket in held, self.buckets, _ddl(written)) for bucket in changed]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def superseded(self, oldest: int) -> DataFrame:
        """version, table, bucket, path of what no version from ``oldest`` on reads.

        The store deletes nothing; a storage rule or an operator can remove these.
        """
        log, current = self._log(), self._current(oldest)
        if log is None or current is None:
            return self.spark.createDataFrame([], "version bigint, table string, bucket int, path string")
        kept = current.select("table", "bucket", F.col("last.version").alias("kept"))
        path = F.format_string(f"{self.root}/v%08d/%s/bucket=%d", "version", "table", "bucket")
        return log.join(kept, ["table", "bucket"]).where("filled AND version < kept").select("version", "table", "bucket", path.alias("path"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
