"""The responder comparison as it would have read at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_STUDY, POPULATIONS, StudyConfig
from ..functions.calendar import utc_date
from ..functions.rounding import share_percent
from ..operators import deliveries as D
from ..operators.ranktest import compare_groups
from ..sources.tables import Store, read_deliveries, read_store

_TRAITS = ("condition", "treatment", "response")


def _month_number(ts: str) -> Column:
    return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1


def sample_versions(store: Store, deliveries: DataFrame, first: int, last: int) -> DataFrame:
    """What the tables held of each sample, and in which months (since, until; the latter excluded).

    A sample changes at most once a month: to the latest valid delivery of that
    month, the only one followed by none of the same month. Stored samples hold
    until their first delivery.
    """
    columns = ["sample", "subject", "sample_type", *_TRAITS, *POPULATIONS, "received_at", "delivery_id"]
    delivered = D.valid_rows(deliveries).select(*columns, _month_number("received_at").alias("since"))
    counts = store.counts.groupBy("sample").pivot("population", list(POPULATIONS)).agg(F.first("count"))
    stored = store.samples.select("sample", "subject", "sample_type").join(counts, "sample").withColumn("since", F.lit(first))
    arrivals = Window.partitionBy("sample").orderBy("since", F.asc_nulls_first("received_at"), F.asc_nulls_first("delivery_id"))
    versions = delivered.unionByName(stored, allowMissingColumns=True)
    return versions.withColumn("until", F.coalesce(F.lead("since").over(arrivals), F.lit(last + 1))).where("since < until")


def cohort_months(versions: DataFrame, subjects: DataFrame, cfg: StudyConfig) -> DataFrame:
    """month, response and counts of each sample in the months in which it was in the cohort.

    A subject is what its latest winning delivery says, else what is stored. Rows
    are repeated for their months only after they lie together by subject, and
    only for subjects that some delivery or the stored table puts in the cohort.
    """
    def in_cohort(traits: str) -> Column:
        return (F.col(f"{traits}condition") == cfg.condition) & (F.col(f"{traits}treatment") == cfg.treatment)

    stored = subjects.select("subject", F.struct(*_TRAITS).alias("stored"))
    ever = F.max(F.coalesce(in_cohort(""), F.lit(False)) | F.coalesce(in_cohort("stored."), F.lit(False)))
    possible = (
        versions.join(stored, "subject", "left")
        .withColumn("possible", ever.over(Window.partitionBy("subject"))).where("possible")
        .withColumn("month", F.explode(F.sequence("since", F.col("until") - 1)))
    )
    arrival = F.when(F.col("delivery_id").isNotNull(), F.struct("received_at", "delivery_id"))
    told = F.max_by(F.struct(*_TRAITS), arrival).over(Window.partitionBy("subject", "month"))
    return (
        possible.withColumn("is", F.coalesce(told, "stored"))
        .where((F.col("sample_type") == cfg.sample_type) & in_cohort("is."))
        .select("month", F.col("is.response").alias("response"), *POPULATIONS)
    )


def interim_analyses(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Group sizes, U and p-value per population at the end of each month with deliveries or between such.

    Shows when a difference appeared and whether it lasted. U and p are null while a
    group is empty.
    """
    store, deliveries = read_store(spark, folder), read_deliveries(spark, folder)
    month = _month_number("received_at")
    first, last = deliveries.agg(F.min(month), F.max(month)).first()
    if first is None:
        first, last = 0, -1  # nothing was delivered: no month to report
    versions = sample_versions(store, deliveries, first, last)
    rows = cohort_months(versions, store.subjects, cfg).select("month", "response", D.row_total().alias("total"), *POPULATIONS)
    shares = D.unpivot_wide(rows, ["month", "response", "total"]).select(
        "month", "response", "population", share_percent(F.col("count"), F.col("total")).alias("percentage")
    )
    tests = compare_groups(shares, ["month", "population"], "percentage", "response", cfg.first_group, cfg.second_group, medians=False)
    grid = spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("month"), F.explode(F.array(*[F.lit(p) for p in POPULATIONS])).alias("population")
    )
    return grid.join(tests, ["month", "population"], "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "population",
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("n_yes"), F.coalesce("n2", F.lit(0)).cast("bigint").alias("n_no"), "u", "p_value",
    )
