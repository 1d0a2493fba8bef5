"""Running sums over ordered values within groups, without one task per group.

Rank statistics need, for every distinct value, how many observations of
each group lie below it. When the rows are a histogram of values with a
known bound on the number of distinct values per group (percentages rounded
to 0.01 in [0, 100] give at most 10,001), a plain window over the group is
cheap. When the number of distinct values grows with the data, the values
are cut into buckets: each bucket's rows get an in-bucket running sum (a
window over group and bucket, spread across many tasks), and a small table of
bucket totals gives each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``below_<c>`` (sum of ``c`` over rows of the same keys with a
    smaller ``order`` value) and ``total_<c>`` (sum over the keys) for each
    column ``c``. ``order`` values must be distinct within the keys.

    ``bucket`` must be a non-decreasing function of ``order``; give it when
    the number of rows per key is unbounded.
    """
    keys = list(keys)
    if bucket is None:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*keys)
        return df.select(
            "*",
            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"below_{c}") for c in cols],
            *[F.sum(c).over(whole).alias(f"total_{c}") for c in cols],
        )

    tagged = df.withColumn("_bucket", bucket)
    bucket_totals = tagged.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = bucket_totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *[F.sum(f"_bt_{c}").over(whole).alias(f"total_{c}") for c in cols],
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        "*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{c}") for c in cols]
    )
    joined = local.join(offsets, [*keys, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"below_{c}") for c in cols],
        *[F.col(f"total_{c}") for c in cols],
    )
