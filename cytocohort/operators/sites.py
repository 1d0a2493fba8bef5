"""Which site sent a delivered file, when it was active, and what falls with its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import MICROS_PER_DAY
from .deliveries import valid_rows, winning_samples

QUIET_MICROS = 30 * MICROS_PER_DAY


def sending_site(path: str = "batch_file") -> Column:
    """The first folder of a file's path whose name starts with ``site-``; null without one."""
    return F.nullif(F.regexp_extract(path, r"(?:^|/)(site-[^/]*)/", 1), F.lit(""))


def last_sending_sites(deliveries: DataFrame) -> DataFrame:
    """The site whose file arrived last; several if they tie."""
    latest = deliveries.groupBy(sending_site().alias("site")).agg(F.max("received_at").alias("at")).where("site IS NOT NULL")
    # one row per site
    return latest.withColumn("last", F.max("at").over(Window.partitionBy())).where("at = last").select("site")


def without_sites(deliveries: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The winning delivery of each sample once ``sites`` are recalled, and the
    recalled deliveries that had won until then."""
    valid = valid_rows(deliveries).withColumn("site", sending_site())
    sites = F.broadcast(sites)  # a few names; else all deliveries would be shuffled by site
    kept = winning_samples(valid.join(sites, "site", "left_anti"))
    recalled = winning_samples(valid.join(sites, "site", "left_semi"))
    rival = kept.select("sample", F.struct("received_at", "delivery_id").alias("rival"))
    won = F.col("rival").isNull() | (F.struct("received_at", "delivery_id") > F.col("rival"))
    return kept, recalled.join(rival, "sample", "left").where(won).drop("rival")


def active_periods(periods: DataFrame, quiet_micros: int = QUIET_MICROS) -> DataFrame:
    """Join a site's periods (site, first_at, last_at) that lie at most ``quiet_micros`` apart.

    Joining is free of order: periods can be joined in any portions. A site keeps
    one row for each of its silences and one more.
    """
    ordered = Window.partitionBy("site").orderBy("first_at", "last_at")
    before = F.max("last_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_at") - F.unix_micros(before) > quiet_micros
    starts = periods.select("site", "first_at", "last_at", F.coalesce(apart, F.lit(True)).cast("int").alias("starts"))
    numbered = starts.withColumn("period", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("site", "period").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("period")


def silences(periods: DataFrame, quiet_micros: int = QUIET_MICROS) -> DataFrame:
    """site, last_received_at, resumed_at of every silence between or after joined periods.

    ``seen_until`` is the latest arrival from anywhere, rows without a site
    included; a site that has not resumed is silent once that is far enough away.
    """
    following = F.lead("first_at").over(Window.partitionBy("site").orderBy("first_at"))
    known = periods.select("site", "last_at", following.alias("resumed_at"), F.max("last_at").over(Window.partitionBy()).alias("seen_until"))
    lasted = F.unix_micros(F.coalesce("resumed_at", "seen_until")) - F.unix_micros("last_at")
    return known.where(F.col("site").isNotNull() & (lasted > quiet_micros)).select(
        "site", F.col("last_at").alias("last_received_at"), "resumed_at", "seen_until"
    )
