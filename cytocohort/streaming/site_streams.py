"""Streams that follow the sending sites: silences and the subjects sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import utc_date
from ..operators.sites import QUIET_MICROS, active_periods, sending_site, silences
from ..sources.warehouse import Warehouse
from . import log_sink
from .delivery_streams import BYTES_PER_TRIGGER, landed_rows, run_batches

PERIODS = "site string, first_at timestamp, last_at timestamp"
ALERTS = "site string, last_received_at timestamp, raised_at timestamp"


def silence_writer(path: str, quiet_micros: int = QUIET_MICROS):
    """A ``foreachBatch`` function that keeps each site's active periods and raises alerts.

    A batch adds its arrivals to the periods and an alert for each silence not
    raised before. Both become current together as version ``batch_id + 1``, so a
    replayed batch neither loses nor repeats an alert.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = Warehouse(spark, path)
        known, version = store.current_version(), batch_id + 1
        if known is not None and known >= version:
            return
        # arrivals of one day never lie a silence apart
        arrived = batch.where("received_at IS NOT NULL").groupBy(sending_site().alias("site"), utc_date("received_at")).agg(
            F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
        ).select("site", "first_at", "last_at")
        before = spark.createDataFrame([], PERIODS) if known is None else store.read("periods", known)
        raised = spark.createDataFrame([], ALERTS) if known is None else store.read("alerts", known)
        periods = store.write(version, "periods", active_periods(before.unionByName(arrived), quiet_micros))
        found = silences(periods, quiet_micros).select("site", "last_received_at", F.col("seen_until").alias("raised_at"))
        new = found.join(raised, ["site", "last_received_at"], "left_anti")
        store.write(version, "alerts", raised.unionByName(new))
        store.commit(version, ["periods", "alerts"])

    return write


def silent_sites(
    spark: SparkSession, landing: str, state_dir: str, quiet_micros: int = QUIET_MICROS, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Every time a site sent nothing for longer than ``quiet_micros`` (at least a day).

    ``resumed_at`` is null while the site is still silent. Files may be read in any
    order: one that is read late fills or splits the silence it falls into.
    """
    path = f"{state_dir}/silences"
    run_batches(landed_rows(spark, landing, bytes_per_trigger), silence_writer(path, quiet_micros), f"{path}/checkpoint", "append")
    store = Warehouse(spark, path)
    periods = spark.createDataFrame([], PERIODS) if store.current_version() is None else store.read("periods")
    return silences(periods, quiet_micros).drop("seen_until")


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """site, last_received_at, raised_at of every alert, also of silences that a late file has since filled."""
    return Warehouse(spark, f"{state_dir}/silences").read("alerts")


#: Binary logarithm of the hashes kept of a site's subjects: 131,072, at most 1 MB.
#: The standard error is at most 0.28 % of the subjects of both sites together.
SUMMARY_SIZE = 17


def _site_summaries(rows: DataFrame) -> DataFrame:
    # a sketch passes over empty text, so each subject gets a mark in front
    subject = F.concat(F.lit("="), F.col("subject"))
    known = rows.select(sending_site().alias("site"), subject.alias("subject")).where("site IS NOT NULL AND subject IS NOT NULL")
    return known.groupBy("site").agg(F.theta_sketch_agg("subject", SUMMARY_SIZE).alias("summary"))


def _joined_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site").agg(F.theta_union_agg("summary", SUMMARY_SIZE).alias("summary"), F.max("batch_id").alias("batch_id"))


def shared_subjects(spark: SparkSession, landing: str, state_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Estimated subjects that two sites delivered together, and that both delivered, per pair of sites.

    A stored summary per site takes in each new file; earlier files are not read again.
    """
    path = f"{state_dir}/subjects"
    run_batches(landed_rows(spark, landing, bytes_per_trigger), log_sink.batch_writer(f"{path}/log", _site_summaries), f"{path}/checkpoint", "append")
    sites = log_sink.compacted(spark, path, "site string, summary binary", _joined_summaries)
    a, b = (sites.select(F.col("site").alias(f"site_{x}"), F.col("summary").alias(x)) for x in "ab")
    return a.join(b, F.col("site_a") < F.col("site_b")).select(
        "site_a", "site_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", SUMMARY_SIZE)).cast("double").alias("together"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared"),
    )
