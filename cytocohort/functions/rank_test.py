"""P-values of the two-sided Mann-Whitney U test as column expressions.

* Normal approximation with tie correction and a 0.5 continuity correction:
  ``z = (|U - n1·n2/2| - 0.5) / σ``, ``σ² = n1·n2/12 · (N + 1 - T/(N(N-1)))``
  with ``T = Σ(t³ - t)`` over tie groups, ``p = min(1, erfc(z/√2))``; 1 when
  σ is 0. ``erfc`` is Apache Commons Math's, which ships with Spark.
* Exact null distribution when the smaller group has at most 8 values and no
  value ties: ``p = min(1, 2·P(U' ≤ min(U, n1·n2 - U)))``. The null counts are
  the coefficients of the Gaussian binomial ``[N choose k]``, built by a small
  vectorised recurrence in a pandas UDF that only ever sees one aggregated
  row per tested group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_MAX_SIZE = 8


def erfc(x: Column) -> Column:
    """Complementary error function (null for a null argument)."""
    value = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x)
    return F.when(x.isNotNull(), value.cast("double"))


def exact_lower_tail(c: int, k: int, m: int) -> float:
    """P(U' <= c) for U' the statistic of a group of k values against m values,
    with no ties. Counts partitions of u <= c into at most k parts of size at
    most m via the product of (1 - q^(m+i)) / (1 - q^i) for i = 1..k."""
    if c < 0:
        return 0.0
    k, m = min(k, m), max(k, m)
    c = min(c, k * m)
    f = np.zeros(c + 1, dtype=np.float64)
    f[0] = 1.0
    for i in range(1, k + 1):
        # divide by (1 - q^i): running sums along each residue class mod i
        for r in range(min(i, c + 1)):
            f[r::i] = np.cumsum(f[r::i])
        # multiply by (1 - q^(m+i))
        s = m + i
        if s <= c:
            f[s:] = f[s:] - f[:-s].copy()
    return float(f.sum() / math.comb(k + m, k))


@F.pandas_udf(T.DoubleType())
def _exact_p_udf(u: pd.Series, n1: pd.Series, n2: pd.Series, eligible: pd.Series) -> pd.Series:
    out = []
    for uu, a, b, ok in zip(u, n1, n2, eligible):
        if not ok or pd.isna(uu):
            out.append(None)
            continue
        a, b = int(a), int(b)
        lower = int(round(min(uu, a * b - uu)))
        out.append(min(1.0, 2.0 * exact_lower_tail(lower, a, b)))
    return pd.Series(out, dtype="float64")


def mann_whitney_p(u: Column, n1: Column, n2: Column, tie_term: Column) -> Column:
    """Two-sided p-value from U, the group sizes and the tie term T.

    Null when a group is empty. Chooses the exact distribution for small
    untied samples, the tie-corrected normal approximation otherwise.
    """
    n1d, n2d = n1.cast("double"), n2.cast("double")
    n = n1d + n2d
    empty = (n1 == 0) | (n2 == 0) | u.isNull()
    exact = ~empty & (F.least(n1, n2) <= EXACT_MAX_SIZE) & (tie_term == 0)
    variance = n1d * n2d / 12.0 * ((n + 1.0) - tie_term / (n * (n - 1.0)))
    sigma = F.sqrt(F.greatest(variance, F.lit(0.0)))
    z = (F.abs(u - n1d * n2d / 2.0) - 0.5) / sigma
    normal = F.least(F.lit(1.0), erfc(z / math.sqrt(2.0)))
    exact_p = _exact_p_udf(u, n1, n2, exact)
    return (
        F.when(empty, F.lit(None).cast("double"))
        .when(exact, exact_p)
        .when(sigma == 0, F.lit(1.0))
        .otherwise(normal)
    )
