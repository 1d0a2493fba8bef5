"""Box-plot statistics: quartiles at the 1-based position n·q + 0.5 (clamped
to [1, n], linear between neighbours) and Tukey whiskers at 1.5·IQR.

Like the rank test, this runs on a histogram of distinct values per group:
the k-th smallest value is the smallest value whose running count reaches k,
and the whiskers are conditional minima and maxima over the same rows. The
observations themselves are only read again to list the outliers, joined to
the per-group fences (one row per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prefix import running_sums
from .quantiles import exact_quantiles

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def _position_value(value: str, cum: Column, n: Column, q: float, whole: Window) -> Column:
    h = F.least(F.greatest(n * F.lit(q) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
    lo_k, hi_k = F.floor(h), F.ceil(h)
    lo = F.min(F.when(cum >= lo_k, F.col(value))).over(whole)
    hi = F.min(F.when(cum >= hi_k, F.col(value))).over(whole)
    return lo + (h - lo_k) * (hi - lo)


def box_statistics(
    obs: DataFrame,
    keys: Sequence[str],
    value: str,
) -> DataFrame:
    """keys, n, q1, median, q3, lower_whisker, upper_whisker over non-null values.

    The order statistics are windows over each group's histogram, so the
    value column must have a bounded number of distinct values per group
    (shares rounded to 0.01 have at most 10,001).
    """
    keys = list(keys)
    hist = obs.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    ranked = running_sums(hist, keys, value, ["c"])
    whole = Window.partitionBy(*keys)
    cum = F.col("below_c") + F.col("c")
    n = F.col("total_c")
    with_q = ranked.select(
        *keys, value, F.col("total_c").alias("n"),
        *[_position_value(value, cum, n, q, whole).alias(name) for name, q in QUARTILES],
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    return with_q.groupBy(*keys).agg(
        F.first("n").cast("bigint").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.first("q1"), F.min(F.when(F.col(value) >= low_fence, F.col(value)))).alias("lower_whisker"),
        F.greatest(F.first("q3"), F.max(F.when(F.col(value) <= high_fence, F.col(value)))).alias("upper_whisker"),
    )


def box_outliers(obs: DataFrame, boxes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Observations below the lower or above the upper whisker of their group.

    ``boxes`` has one row per group, so the planner broadcasts it once its
    measured size is known; the observations are never shuffled by group.
    """
    keys = list(keys)
    fences = boxes.select(*keys, "lower_whisker", "upper_whisker")
    joined = obs.filter(F.col(value).isNotNull()).join(fences, keys)
    return joined.filter(
        (F.col(value) < F.col("lower_whisker")) | (F.col(value) > F.col("upper_whisker"))
    ).drop("lower_whisker", "upper_whisker")


def raw_box_statistics(obs: DataFrame, keys: Sequence[str], value: str, quartile_type: int = 5) -> DataFrame:
    """The columns of :func:`box_statistics` for values with any number of levels.

    Quartiles are of type 5, or of type 7 as in spreadsheets and NumPy.
    """
    keys = list(keys)
    # times 8, so that the fences stay whole numbers for whole values
    quartiles = exact_quantiles(obs, keys, value, {"a": (1, 4), "b": (2, 4), "c": (3, 4)}, quartile_type)
    fences = quartiles.select(
        F.struct(*keys).alias("group"), "n", "a", "b", "c",
        (5 * F.col("a") - 3 * F.col("c")).alias("low"), (5 * F.col("c") - 3 * F.col("a")).alias("high"),
    )
    valued = obs.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("group"), F.col(value).alias("v"))
    ends = (
        valued.join(fences, "group")
        .where((16 * F.col("v") >= F.col("low")) & (16 * F.col("v") <= F.col("high")))
        .groupBy("group")
        .agg(F.min("v").alias("least"), F.max("v").alias("most"))
    )
    q1, median, q3 = (F.col(c) / 8 for c in "abc")
    return fences.join(ends, "group", "left").select(
        "group.*", "n", q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        F.least(q1, "least").alias("lower_whisker"), F.greatest(q3, "most").alias("upper_whisker"),
    )
