"""Column expressions for the two rounding rules the results use.

* Shares and means are rounded half up on the exact quotient, so 1 of 800
  is 0.13 and not the 0.12 that rounding the binary double would give.
  The share is computed in integer arithmetic, which stays exact.
* Reported statistics follow the round-half-to-even rule applied to the
  double product ``x * 10**places`` (so 9.425 becomes 9.43, because the
  product is 942.5000000000001).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share_percent(count: Column, total: Column) -> Column:
    """100·count/total rounded half up to 2 places; null for a null count or
    a null or zero total. Counts are non-negative."""
    cents = _div(count * F.lit(20000) + total, total * F.lit(2))
    return F.when(count.isNotNull() & (total > 0), cents.cast("double") / F.lit(100.0))


def round_half_up_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator/denominator rounded half up to ``places`` decimals, exactly.

    Both inputs are integers and the denominator is positive; null when the
    denominator is zero or null.
    """
    scale = 10 ** places
    q = _div(numerator * F.lit(2 * scale) + denominator, denominator * F.lit(2))
    return F.when(denominator > 0, q.cast("double") / F.lit(float(scale)))


def round_half_even_scaled(x: Column, places: int) -> Column:
    """Round the double product ``x * 10**places`` half to even, divide back."""
    scale = float(10 ** places)
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)


def exact_mean_of_percentages(percentage: str) -> Column:
    """Mean of percentages that carry two decimals, as the double nearest the
    exact mean.

    Summing whole hundredths as integers makes the mean independent of the
    order in which partial sums are combined, so reruns and other engines
    give the same double.
    """
    cents = F.sum(F.round(F.col(percentage) * F.lit(100.0)).cast("bigint"))
    return cents.cast("double") / (F.count(percentage) * F.lit(100.0))
