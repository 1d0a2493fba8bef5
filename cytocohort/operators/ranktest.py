"""Two-group comparison of a value column per key: Mann-Whitney U and medians.

The observations are first reduced to a histogram: one row per key and
distinct value with ``a`` (first-group count) and ``b`` (second-group count).
Spark builds it with a partial aggregate, so hot keys are combined map-side.
Then, per key and value in order, ``below_b`` counts second-group values
below; the statistic of the first group is ``U = Σ a·(below_b + b/2)``, the
tie term is ``Σ(t³ - t)`` with ``t = a + b``, and the k-th smallest value of a
group is the smallest value whose running count reaches k. No observation is
ever collected into a list, and everything after the histogram touches one
row per distinct value. U is summed as the exact integer 2U and converted to
a double only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rank_test import mann_whitney_p
from .prefix import running_sums


def value_histogram(
    obs: DataFrame,
    keys: Sequence[str],
    value: str,
    label: str,
    first: str,
    second: str,
) -> DataFrame:
    """keys, value, a, b over every observation of the keys.

    Rows whose label is neither group still yield their key (with a = b = 0),
    so every key of the input gets a result row. Null values form one row
    per key; their counts say whether a group holds a missing value.
    """
    lab = F.col(label)
    return obs.groupBy(*keys, value).agg(
        F.count_if(lab == first).alias("a"),
        F.count_if(lab == second).alias("b"),
    )


def _kth(value: str, cum: Column, k: Column) -> Column:
    return F.min(F.when(cum >= k, F.col(value)))


def _median(value: str, cum: Column, n: Column) -> Column:
    lo = _kth(value, cum, F.floor((n + 1) / 2))
    hi = _kth(value, cum, F.floor(n / 2) + 1)
    return F.when(F.max(n) > 0, (lo + hi) / 2.0)


def compare_groups(
    obs: DataFrame,
    keys: Sequence[str],
    value: str,
    label: str,
    first: str,
    second: str,
    *,
    missing: str = "omit",
    bucket: Column | None = None,
    medians: bool = True,
) -> DataFrame:
    """Per key: n1, n2, u, p_value and (optionally) median1, median2.

    ``missing='omit'`` leaves null values out; ``missing='propagate'`` makes
    u and p_value null for a key whose first or second group holds a null
    value (medians still use the non-null values). ``bucket`` is a
    non-decreasing expression of ``value`` for value columns whose number of
    distinct values grows with the data; see :func:`prefix.running_sums`.
    """
    keys = list(keys)
    hist = value_histogram(obs, keys, value, label, first, second)
    present = F.col(value).isNotNull()
    hist = hist.select(
        *keys, value,
        F.when(present, F.col("a")).otherwise(0).alias("a"),
        F.when(present, F.col("b")).otherwise(0).alias("b"),
        F.when(~present, F.col("a")).otherwise(0).alias("null_a"),
        F.when(~present, F.col("b")).otherwise(0).alias("null_b"),
    )
    ranked = running_sums(hist, keys, value, ["a", "b"], bucket)
    a, b = F.col("a"), F.col("b")
    t = (a + b).cast("double")
    cum_a = F.col("below_a") + a
    cum_b = F.col("below_b") + b
    aggs = [
        F.sum(a).alias("n1"),
        F.sum(b).alias("n2"),
        F.sum(F.col("null_a")).alias("null1"),
        F.sum(F.col("null_b")).alias("null2"),
        # 2U as an exact integer: doubles stop being exact once n1·n2 > 2^52
        F.sum(a.cast("decimal(38,0)") * (F.col("below_b") * 2 + b).cast("decimal(38,0)")).alias("u2"),
        F.sum(t * t * t - t).alias("tie_term"),
    ]
    if medians:
        aggs += [
            _median(value, F.when(a > 0, cum_a), F.col("total_a")).alias("median1"),
            _median(value, F.when(b > 0, cum_b), F.col("total_b")).alias("median2"),
        ]
    stats = ranked.groupBy(*keys).agg(*aggs).withColumn("u", (F.col("u2") / 2).cast("double"))
    u = F.col("u")
    if missing == "propagate":
        u = F.when((F.col("null1") == 0) & (F.col("null2") == 0), u)
    u = F.when((F.col("n1") > 0) & (F.col("n2") > 0), u)
    p = mann_whitney_p(u, F.col("n1"), F.col("n2"), F.col("tie_term"))
    out = [*keys, F.col("n1").cast("bigint").alias("n1"), F.col("n2").cast("bigint").alias("n2"),
           u.alias("u"), p.alias("p_value")]
    if medians:
        out += ["median1", "median2"]
    return stats.select(*out)
