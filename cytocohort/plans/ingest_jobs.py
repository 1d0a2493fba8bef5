"""Loading landed deliveries into the normalised tables.

* ``ingest_deliveries``: quarantine invalid rows, keep the latest valid
  delivery of each sample, write projects, subjects, samples and counts.
* ``strict_rebuild``: the all-or-nothing load: every landed row is one input,
  the first failing check rejects the load, otherwise the four tables are
  replaced together.
* ``merge_deliveries`` / ``warehouse_as_of``: upsert the latest valid
  deliveries (optionally only those received before an instant) into the
  stored tables.
* ``recall_site_deliveries``: the stored tables without the files of one site.
* ``incremental_frequencies``: percentages of the samples touched by the
  latest deliveries, replacing only their rows in the stored frequency table.

Writes go to a :class:`~cytocohort.sources.warehouse.Warehouse` under the
shared folder of the session, one folder per job and input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import POPULATIONS, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES, WIDE_COLUMNS
from ..functions.rounding import share_percent
from ..operators import deliveries as D
from ..operators.frequencies import stored_summary
from ..operators.sites import last_sending_sites, without_sites
from ..session import job_folder
from ..sources.tables import read_deliveries, read_store, table_path
from ..sources.warehouse import Warehouse

TABLES = ("projects", "subjects", "samples", "counts")
AS_OF_DEFAULT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _warehouse(spark: SparkSession, job: str, folder: str) -> Warehouse:
    return Warehouse(spark, job_folder(spark, job, table_path(folder, "count_deliveries")))


def ingest_deliveries(spark: SparkSession, folder: str, if_missing: bool = False) -> DataFrame:
    """Load the latest valid deliveries into fresh normalised tables.

    Writes the four tables and a quarantine of invalid rows (one row per
    delivery with the rules it breaks) as one committed version, then returns
    the written counts with their sample's subject and project. With
    ``if_missing`` an existing committed load is returned as it is.
    """
    deliveries = read_deliveries(spark, folder)
    wh = _warehouse(spark, "ingest_deliveries", folder)
    if if_missing and wh.current_version() is not None:
        return D.store_counts_view(wh.tables(TABLES))
    version = wh.next_version()
    winners = wh.write(version, "latest_deliveries", D.winning_samples(D.valid_rows(deliveries)))
    tables = D.tables_from_winners(winners)
    written = {name: wh.write(version, name, tables[name]) for name in ("subjects", "samples", "counts")}
    written["projects"] = wh.write(version, "projects", written["subjects"].select("project").distinct())
    wh.write(version, "quarantine", D.quarantine(deliveries))
    wh.commit(version, [*written, "latest_deliveries", "quarantine"])
    return D.store_counts_view(written)


# Checks of the all-or-nothing load, in the order they decide.
STRICT_CHECKS = (
    ("null_identifier", "project"), ("null_identifier", "subject"), ("null_identifier", "sample"),
    ("duplicate_sample", "sample"),
    *[("negative_count", p) for p in POPULATIONS],
    ("subject_key", "subject"),
    ("response_domain", "response"),
    ("sample_type_null", "sample_type"),
)


def strict_check_counts(wide: DataFrame) -> DataFrame:
    """One row per strict check (rule, column, violations), in check order."""
    row_checks = wide.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_identifier:{c}") for c in ("project", "subject", "sample")],
        *[F.count_if(F.col(p) < 0).alias(f"negative_count:{p}") for p in POPULATIONS],
        F.count_if(F.col("response").isNotNull() & ~F.col("response").isin("yes", "no")).alias("response_domain:response"),
        F.count_if(F.col("sample_type").isNull()).alias("sample_type_null:sample_type"),
    )
    names = [c for c in row_checks.columns]
    long = row_checks.unpivot([], names, "check", "violations")
    dup = (
        wide.filter(F.col("sample").isNotNull()).groupBy("sample").count().filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("duplicate_sample:sample").alias("check"), "violations")
    )
    subj = (
        D.key_conflicts(wide, "subject", SUBJECT_ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("subject_key:subject").alias("check"), "violations")
    )
    parts = F.split(F.col("check"), ":")
    return long.unionByName(dup).unionByName(subj).select(
        parts.getItem(0).alias("rule"), parts.getItem(1).alias("column"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def strict_load(
    spark: SparkSession, wide: DataFrame, warehouse: Warehouse, raise_on_reject: bool = False
) -> DataFrame:
    """Validate all rows of a wide input, then replace the four tables or reject.

    Validation sends only one count per check to the driver. When a check
    fails nothing is written, so the previous tables stay current; with
    ``raise_on_reject`` the rejection is raised as a ``ValueError`` naming the
    rule and column.
    """
    counts = {(r["rule"], r["column"]): r["violations"] for r in strict_check_counts(wide).collect()}
    failed = next((check for check in STRICT_CHECKS if counts.get(check, 0) > 0), None)
    schema = "outcome string, rule string, column string"
    if failed is not None:
        if raise_on_reject:
            raise ValueError(f"load rejected: {failed[0]} in column {failed[1]}")
        return spark.createDataFrame([("rejected", failed[0], failed[1])], schema)
    tables = {
        "projects": wide.select("project").distinct(),
        "subjects": wide.select("subject", *SUBJECT_ATTRIBUTES).distinct(),
        "samples": wide.select("sample", *SAMPLE_ATTRIBUTES).distinct(),
        "counts": D.unpivot_wide(wide.select("sample", *POPULATIONS), ["sample"]),
    }
    warehouse.publish(tables)
    return spark.createDataFrame([("loaded", None, None)], schema)


def strict_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing load of every landed row (repeats included) as one input."""
    wide = read_deliveries(spark, folder).select(*WIDE_COLUMNS)
    return strict_load(spark, wide, _warehouse(spark, "strict_rebuild", folder))


def _stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    store = read_store(spark, folder)
    return {"subjects": store.subjects, "samples": store.samples, "counts": store.counts}


def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid deliveries into the stored tables and write them.

    The merge is a function of the stored tables and the deliveries, so
    merging the same deliveries again, or after a restart, writes the same
    tables.
    """
    deliveries = read_deliveries(spark, folder)
    wh = _warehouse(spark, "merge_deliveries", folder)
    version = wh.next_version()
    winners = wh.write(version, "latest_deliveries", D.winning_samples(D.valid_rows(deliveries)))
    merged = D.merge_into(_stored_tables(spark, folder), D.tables_from_winners(winners))
    written = {name: wh.write(version, name, merged[name]) for name in ("subjects", "samples", "counts")}
    written["projects"] = wh.write(version, "projects", written["subjects"].select("project").distinct())
    wh.commit(version, [*written, "latest_deliveries"])
    return D.store_counts_view(written)


def recall_site_deliveries(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    """Withdraw every file of one site and write the tables as they stand without it.

    ``site`` defaults to the one whose file arrived last. Samples and subjects get
    back what the other deliveries or the stored tables say of them; those known
    from the site alone go. Returns the counts of the samples that the site had
    decided, before and after; ``kept`` is false for samples that are gone.
    """
    deliveries = read_deliveries(spark, folder)
    sites = last_sending_sites(deliveries) if site is None else spark.createDataFrame([(site,)], "site string")
    wh = _warehouse(spark, "recall_site_deliveries", folder)
    version = wh.next_version()
    kept, recalled = without_sites(deliveries, sites)
    winners = wh.write(version, "latest_deliveries", kept)
    after = D.merge_into(_stored_tables(spark, folder), D.tables_from_winners(winners))
    written = {name: wh.write(version, name, after[name]) for name in ("subjects", "samples", "counts")}
    written["projects"] = wh.write(version, "projects", written["subjects"].select("project").distinct())
    wh.commit(version, [*written, "latest_deliveries"])
    lost = D.unpivot_wide(recalled.select("sample", *POPULATIONS), ["sample"]).withColumnRenamed("count", "count_before")
    return (
        lost.join(written["samples"].select("sample", F.lit(True).alias("there")), "sample", "left")
        .join(written["counts"].withColumnRenamed("count", "count_after"), ["sample", "population"], "left")
        .select("sample", "population", F.coalesce("there", F.lit(False)).alias("kept"), "count_before", "count_after")
    )


def warehouse_as_of(spark: SparkSession, folder: str, instant: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The stored counts as they stood at ``instant``: only deliveries
    received strictly before it are merged. A naive ``instant`` is UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    cutoff = F.timestamp_micros(F.lit(int(instant.timestamp() * 1_000_000)))
    deliveries = read_deliveries(spark, folder).filter(F.col("received_at") < cutoff)
    merged = D.merge_into(_stored_tables(spark, folder), D.delivered_tables(deliveries))
    return D.store_counts_view(merged)


def touched_frequencies(deliveries: DataFrame) -> DataFrame:
    """Percentages of each winning delivered sample, computed within its row."""
    winners = D.winning_samples(D.valid_rows(deliveries))
    totals = winners.select("sample", *POPULATIONS, D.row_total().alias("total_count"))
    long = D.unpivot_wide(totals, ["sample", "total_count"])
    return long.select(
        "sample", "population", "count", "total_count",
        share_percent(F.col("count"), F.col("total_count")).alias("percentage"),
    )


FREQUENCY_LOG_SCHEMA = "sample string, population string, count bigint, total_count bigint, percentage double"


def _latest_batch_per_sample(rows: DataFrame) -> DataFrame:
    """Rows of each sample from the latest batch that touched it (all five)."""
    newest = F.max("batch_id").over(Window.partitionBy("sample"))
    return rows.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")).drop("_newest")


def _frequency_store(spark: SparkSession, folder: str) -> str:
    """Where the stored frequency table lies; written once, from the stored counts."""
    from ..sources.warehouse import Warehouse

    path = job_folder(spark, "incremental_frequencies", table_path(folder, "count_deliveries"))
    tables = Warehouse(spark, f"{path}/snapshots")
    if tables.current_version() is None:
        base = stored_summary(read_store(spark, folder)).select(
            "sample", "population", "count", "total_count", "percentage", F.lit(-1).cast("bigint").alias("batch_id")
        )
        tables.publish({"rows": base, "upto": spark.createDataFrame([(-1,)], "upto bigint")})
    return path


def incremental_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute percentages only for the samples the deliveries touch.

    The first run writes the stored frequency table. Every run, the first
    included, adds the touched samples' rows beside it, and readers
    (:func:`current_frequencies`) prefer the latest rows of a sample.
    Returns the recomputed rows. :func:`compact_frequencies` folds them in.
    """
    from ..streaming import log_sink

    path = _frequency_store(spark, folder)
    batch_id = log_sink.next_batch_id(spark, path, FREQUENCY_LOG_SCHEMA)
    log_sink.batch_writer(f"{path}/log")(touched_frequencies(read_deliveries(spark, folder)), batch_id)
    return log_sink.read_log(spark, f"{path}/log", FREQUENCY_LOG_SCHEMA).filter(
        F.col("batch_id") == batch_id
    ).drop("batch_id")


def current_frequencies(spark: SparkSession, folder: str, compact: bool = False) -> DataFrame:
    """The stored frequency table as maintained by :func:`incremental_frequencies`."""
    from ..streaming import log_sink

    state = log_sink.compacted(
        spark, _frequency_store(spark, folder), FREQUENCY_LOG_SCHEMA, _latest_batch_per_sample, every=1 if compact else 10**9
    )
    return state.drop("batch_id")


def compact_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current frequency table anew, so that reading it needs no merge."""
    return current_frequencies(spark, folder, compact=True)
