"""Exact quantiles of values with any number of distinct levels.

The k-th smallest value of a group is found by narrowing the range that holds
it: each pass counts the values of the range in buckets and keeps the one bucket
in which the running count reaches k. A bucket is bounded by values that occur,
so a range shrinks with every pass and ends at a single value. Only counts per
bucket are ever brought together, never a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged

BUCKETS = 1024


def _position(n: Column, numerator: int, denominator: int, kind: int) -> Column:
    """The quantile's place among n sorted values, times 2 x denominator."""
    scale = 2 * denominator
    if kind == 5:
        place = 2 * n * numerator + denominator
    elif kind == 7:
        place = 2 * (n - 1) * numerator + scale
    else:
        raise ValueError(f"quantiles of type {kind} are not offered; choose 5 or 7")
    return F.least(F.greatest(place, F.lit(scale)), n * scale)


def exact_quantiles(
    obs: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, tuple[int, int]], kind: int = 5
) -> DataFrame:
    """keys, n and each named quantile, times 2 x its denominator.

    ``quantiles`` maps names to fractions, such as ``{"q1": (1, 4)}``. Type 5
    takes the place n x q + 1/2 (clamped to the values), type 7 the place
    (n - 1) x q + 1, both between neighbours in proportion. Results are not
    divided, so that they stay exact for whole numbers; divide them by 2 x the
    denominator for the quantile itself. Null values are left out; null keys
    form groups.
    """
    group = F.struct(*keys).alias("group")
    values = staged(obs.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("value")).agg(F.count("*").alias("c")))
    sizes = staged(values.groupBy("group").agg(F.sum("c").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")))
    places = {name: (_position(F.col("n"), num, den, kind), 2 * den) for name, (num, den) in quantiles.items()}

    def whole(place: Column, scale: int) -> Column:
        return F.floor(place / scale)

    ranks = F.array_distinct(F.flatten(F.array(*[F.array(whole(p, s), F.least(whole(p, s) + 1, F.col("n"))) for p, s in places.values()])))
    sought = sizes.select("group", F.explode(ranks).alias("k"), "low", "high", F.lit(0).cast("long").alias("below"))
    found = sought.where("low = high")
    sought = sought.where("low < high")
    while not sought.isEmpty():
        share = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
        counted = (
            values.join(sought, "group")
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy("group", "k", "below", F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1)).alias("bucket"))
            .agg(F.sum("c").alias("c"), F.min("value").alias("low"), F.max("value").alias("high"))
        )
        reached = F.col("below") + F.sum("c").over(Window.partitionBy("group", "k").orderBy("bucket"))
        hit = counted.withColumn("reached", reached).where((F.col("reached") >= F.col("k")) & (F.col("reached") - F.col("c") < F.col("k")))
        narrowed = staged(hit.select("group", "k", "low", "high", (F.col("reached") - F.col("c")).alias("below")))
        found, sought = found.union(narrowed.where("low = high")), narrowed.where("low < high")
    by_rank = found.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("k", "low"))).alias("at"))

    def between(place: Column, scale: int) -> Column:
        k, rest = whole(place, scale), place % scale
        return F.col("at")[k] * (scale - rest) + F.col("at")[F.least(k + 1, F.col("n"))] * rest

    return sizes.join(by_rank, "group").select("group.*", "n", *[between(p, s).alias(name) for name, (p, s) in places.items()])
