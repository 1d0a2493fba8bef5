"""As-of join: for each row, the latest other row of its key at or before its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str) -> DataFrame:
    """All columns of ``rows`` and ``event``: the columns of the latest event of
    the same key with ``event_time`` at or before ``time``, or null.

    Both sides meet by key and day, so that a busy key is spread over its days,
    and what a key held at the end of each day is carried on to later ones: one
    short row for each day. Rows with a null key or time get no event. Events of
    a key must have distinct times.
    """
    event = F.struct(*events.columns)
    known = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    # a row comes after an event of the same instant
    timeline = known.select(F.col(key).alias("key"), F.col(time).alias("at"), F.lit(1).alias("turn"), F.struct(*rows.columns).alias("row"), F.lit(None).alias("event"))
    timeline = timeline.unionByName(
        events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
            F.col(key).alias("key"), F.col(event_time).alias("at"), F.lit(0).alias("turn"), F.lit(None).alias("row"), event.alias("event")
        )
    ).withColumn("day", _day(F.col("at")))
    so_far = Window.partitionBy("key", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        timeline.groupBy("key", "day")
        .agg(F.max_by("event", F.when(F.col("event").isNotNull(), F.col("at"))).alias("last"))
        .withColumn("carried", F.last("last", ignorenulls=True).over(earlier))
        .where(F.col("carried").isNotNull())
        .select("key", "day", "carried")
    )
    met = timeline.withColumn("met", F.last("event", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull())
    joined = met.join(days, ["key", "day"], "left").select("row.*", F.coalesce("met", "carried").alias("event"))
    others = rows.where(F.col(key).isNull() | F.col(time).isNull())
    return joined.unionByName(others.withColumn("event", F.lit(None)))


def _day(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 86400)
