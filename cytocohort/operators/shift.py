"""The shift between two groups (Hodges and Lehmann, 1963) with its interval.

The shift is the median of all differences between a value of one group and a
value of the other. The differences are never formed: how many are at most d
follows from the two histograms, and a search over d finds the one wanted.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two-sided 95 % point of the normal distribution, to the two places in common use.
Z = 1.96


def _ranked_difference(values: np.ndarray, a: np.ndarray, below: np.ndarray, rank: int) -> int:
    """The rank-th smallest difference, a's value minus b's."""
    low, high = int(values[0] - values[-1]), int(values[-1] - values[0])
    while low < high:
        d = (low + high) // 2
        # pairs with a's value - b's value <= d are those with b's value >= a's value - d
        pairs = sum(int(n) * int(below[-1] - below[i]) for n, i in zip(a, np.searchsorted(values, values - d), strict=True) if n)
        low, high = (low, d) if pairs >= rank else (d + 1, high)
    return low


def shift_of(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Twice the median difference and twice both bounds, from sorted whole levels."""
    n_a, n_b = int(a.sum()), int(b.sum())
    total, below = n_a * n_b, np.concatenate([[0], np.cumsum(b)])
    k = max(math.floor(total / 2 - Z * math.sqrt(total * (n_a + n_b + 1) / 12)), 1)

    def at(rank: int) -> int:
        return _ranked_difference(values, a, below, rank)

    return at((total + 1) // 2) + at(total // 2 + 1), 2 * at(k), 2 * at(total + 1 - k)


def pairwise_shift(levels: DataFrame, key: str) -> DataFrame:
    """key, n_a, n_b, shift, ci_low, ci_high, the last three times 2.

    ``levels`` has one row for each key and level: the key, ``v`` (a whole
    number) and the counts ``a`` and ``b`` of both groups. A key's levels must be
    few enough for one task, as percentages of two places are. Keys for which a
    group is empty are left out.
    """
    kind = levels.schema[key].dataType.simpleString()

    def run(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("v")
        a, b = own["a"].to_numpy(), own["b"].to_numpy()
        rows = [(own[key].iloc[0], a.sum(), b.sum(), *shift_of(own["v"].to_numpy(), a, b))] if a.any() and b.any() else []
        return pd.DataFrame(rows, columns=[key, "n_a", "n_b", "shift", "ci_low", "ci_high"])

    return levels.where(F.col("v").isNotNull()).groupBy(key).applyInPandas(run, f"{key} {kind}, n_a long, n_b long, shift long, ci_low long, ci_high long")
