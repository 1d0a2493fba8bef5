"""Audits of delivered data: id spellings, changed values and files that sit apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import POPULATIONS, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from ..functions.rounding import share_percent
from ..operators import deliveries as D
from ..operators.assessments import normalised_response as normalised
from ..session import shared_folder
from ..sources.tables import read_deliveries, read_projects, read_store


def identifier_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Project, subject and sample ids that differ only in case or outer white
    space: kind, id, common_id, stored (is it a stored key), deliveries."""
    store = read_store(spark, folder)
    kinds = {"project": read_projects(spark, folder), "subject": store.subjects, "sample": store.samples}
    delivered = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in kinds])
    uses = read_deliveries(spark, folder).select("delivery_id", F.inline(delivered), F.lit(False).alias("stored"))
    nobody = F.lit(None).cast("bigint").alias("delivery_id")
    for kind, table in kinds.items():
        uses = uses.union(table.select(nobody, F.lit(kind), F.col(kind), F.lit(True)))
    # stored subjects name projects and stored samples name subjects, too
    for kind, table in (("project", store.subjects), ("subject", store.samples)):
        uses = uses.union(table.select(nobody, F.lit(kind), F.col(kind), F.lit(False)).distinct())
    ids = (
        uses.filter(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.max("stored").alias("stored"), F.count_distinct("delivery_id").alias("deliveries"))
        .withColumn("common_id", normalised("id"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("kind", "common_id"))
    return (
        ids.withColumn("spellings", spellings)
        .filter(F.col("spellings") > 1)
        .select("kind", "id", "common_id", "stored", "deliveries")
    )


def _changed_values(stored: DataFrame, delivered: DataFrame, entity: str, fields: Sequence[str]) -> DataFrame:
    """Values that differ from those the entity had before, in order of arrival.

    Stored rows come first. An entity's history is cut into days of arrival:
    the state before a day comes from a table of each day's last state, so no
    task holds the whole history of an entity with very many deliveries.
    """
    values = F.array(*[F.col(f).cast("string") for f in fields]).alias("new")
    nothing = [F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("delivery_id")]
    events = (
        stored.select(F.col(entity).alias("id"), *nothing, values)
        .union(delivered.select(entity, "received_at", "delivery_id", values))
        .withColumn("day", F.coalesce(F.floor(F.unix_seconds("received_at") / 86400), F.lit(-(2**40))))
    )
    last = events.groupBy("id", "day").agg(F.max_by("new", F.struct("received_at", "delivery_id")).alias("last"))
    carried = last.select("id", "day", F.lag("last").over(Window.partitionBy("id").orderBy("day")).alias("carried"))
    in_day = Window.partitionBy("id", "day").orderBy("received_at", "delivery_id")
    old = F.coalesce(F.lag("new").over(in_day), F.col("carried"))
    # a repeated row follows its own copy and so changes nothing
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in fields]).alias("field"), F.col("old").alias("old_value"), F.col("new").alias("new_value"))
    return (
        events.join(carried, ["id", "day"])
        .withColumn("old", old)
        .filter(F.col("old").isNotNull())
        .select("id", "delivery_id", "received_at", F.inline(F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))))
        .select(F.lit(entity).alias("entity"), "id", "field", "delivery_id", "received_at", "old_value", "new_value")
    )


def store_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored value that a valid delivery changed, with the value before
    and after. Deliveries apply by received_at, then delivery_id; one that
    creates a subject or sample changes nothing."""
    store = read_store(spark, folder)
    valid = D.valid_rows(read_deliveries(spark, folder))
    counts = store.counts.groupBy("sample").pivot("population", list(POPULATIONS)).agg(F.first("count"))
    samples = store.samples.join(counts, "sample", "left")
    return _changed_values(store.subjects, valid, "subject", SUBJECT_ATTRIBUTES).union(
        _changed_values(samples, valid, "sample", [*SAMPLE_ATTRIBUTES, *POPULATIONS])
    )


def batch_effect_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each delivered file's median percentages lie from the usual ones.

    The deviation is in robust standard deviations (1.4826 times the median
    absolute deviation over files). Percentages have two decimals, so the exact
    medians are taken over at most 10,001 distinct values.
    """
    usable = read_deliveries(spark, folder).filter(~F.coalesce(F.least(*POPULATIONS) < 0, F.lit(False)))
    rows = D.one_per_delivery(usable.select("delivery_id", "batch_file", *POPULATIONS))
    long = D.unpivot_wide(rows.withColumn("total", D.row_total()), ["batch_file", "total"])
    shares = long.select("batch_file", "population", share_percent(F.col("count"), F.col("total")).alias("percentage"))
    shared_folder(spark)
    files = (
        shares.filter(F.col("percentage").isNotNull())
        .groupBy("batch_file", "population")
        .agg(F.count(F.lit(1)).alias("n"), F.median("percentage").alias("file_median"))
        .checkpoint()  # read three times below
    )
    usual = files.groupBy("population").agg(F.median("file_median").alias("usual_median"))
    apart = files.join(usual, "population").withColumn("off", F.col("file_median") - F.col("usual_median"))
    spread = apart.groupBy("population").agg(F.median(F.abs("off")).alias("spread"))
    return apart.join(spread, "population").select(
        "batch_file", "population", "n", "file_median", "usual_median", "spread",
        F.when(F.col("spread") > 0, F.col("off") / (1.4826 * F.col("spread"))).alias("deviation"),
    )


def copied_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose counts repeat another sample's in all populations but at most one.

    A count of zero or null repeats nothing. Stored counts and every delivery are
    compared, valid or not. ``like_sample`` is the smallest id among the samples alike.
    """
    stored = read_store(spark, folder).counts.groupBy("sample").pivot("population", list(POPULATIONS)).agg(F.max("count"))
    delivered = read_deliveries(spark, folder).where(F.col("sample").isNotNull())
    measured = stored.select("sample", *POPULATIONS).union(delivered.select("sample", *POPULATIONS))
    # alike measurements agree on all counts once the same population is blanked
    blanked = [F.array(*[F.lit(0).cast("long") if q == p else F.col(q) for q in POPULATIONS]) for p in POPULATIONS]
    others = [" AND ".join(f"{q} > 0" for q in POPULATIONS if q != p) for p in POPULATIONS]
    patterns = F.array_compact(F.array(*[F.when(F.expr(rest), counts) for rest, counts in zip(others, blanked, strict=True)]))
    rows = measured.select("sample", F.explode(patterns).alias("pattern"))
    shared = rows.groupBy("pattern").agg(F.min("sample").alias("first"), F.max("sample").alias("last")).where("first < last")
    # every other sample is like a pattern's first one, which is like the next
    others = rows.join(shared.select("pattern", "first"), "pattern").where("sample > first")
    pairs = others.groupBy("first").agg(F.min("sample").alias("like_sample")).withColumnRenamed("first", "sample").unionByName(
        others.select("sample", F.col("first").alias("like_sample"))
    )
    return pairs.groupBy("sample").agg(F.min("like_sample").alias("like_sample"))
