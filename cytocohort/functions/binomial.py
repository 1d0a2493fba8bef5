"""Exact (Clopper-Pearson) confidence interval of a binomial proportion.

The bounds solve ``P(X ≥ k | n, lower) = α/2`` and ``P(X ≤ k | n, upper) =
α/2``. Both tails are regularized incomplete beta functions (Apache Commons
Math, which ships with Spark), and each bound is found by 60 bisection steps
inside a SQL higher-order function, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECT = """aggregate(sequence(1, 60), named_struct('lo', 0D, 'hi', 1D),
  (acc, i) -> CASE WHEN CAST(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                       (acc.lo + acc.hi) / 2, CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS DOUBLE) < {target}
                   THEN named_struct('lo', (acc.lo + acc.hi) / 2, 'hi', acc.hi)
                   ELSE named_struct('lo', acc.lo, 'hi', (acc.lo + acc.hi) / 2) END,
  acc -> (acc.lo + acc.hi) / 2)"""


def clopper_pearson(successes: str, trials: str, alpha: float = 0.05) -> tuple[Column, Column]:
    """(lower, upper) bounds for columns of successes and trials; null when
    there are no trials."""
    k, n = successes, trials
    lower = F.expr(_BISECT.format(a=k, b=f"{n} - {k} + 1", target=alpha / 2))
    upper = F.expr(_BISECT.format(a=f"{k} + 1", b=f"{n} - {k}", target=1 - alpha / 2))
    kc, nc = F.col(k), F.col(n)
    lo = F.when(nc > 0, F.when(kc == 0, F.lit(0.0)).otherwise(lower))
    hi = F.when(nc > 0, F.when(kc == nc, F.lit(1.0)).otherwise(upper))
    return lo, hi
