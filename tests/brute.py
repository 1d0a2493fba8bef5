"""Brute-force statistics for small inputs, written from the textbook
definitions (pair counting, subset enumeration)."""

from __future__ import annotations

import itertools
import math

import numpy as np


def u_statistic(x, y) -> float:
    x = np.asarray(x, dtype=float)[:, None]
    y = np.asarray(y, dtype=float)[None, :]
    return float((x > y).sum() + 0.5 * (x == y).sum())


def p_value(x, y) -> float | None:
    n1, n2 = len(x), len(y)
    if n1 == 0 or n2 == 0:
        return None
    u = u_statistic(x, y)
    allv = np.concatenate([np.asarray(x, float), np.asarray(y, float)])
    _, t = np.unique(allv, return_counts=True)
    ties = (t > 1).any()
    if min(n1, n2) <= 8 and not ties:
        # enumerate every assignment of ranks to the first group
        n = n1 + n2
        ranks = np.arange(1, n + 1)
        stat = max(u, n1 * n2 - u)
        hits = 0
        total = 0
        for combo in itertools.combinations(range(n), n1):
            r = ranks[list(combo)].sum()
            uu = r - n1 * (n1 + 1) / 2
            total += 1
            if max(uu, n1 * n2 - uu) >= stat:
                hits += 1
        return min(1.0, hits / total)
    n = n1 + n2
    tie_term = float((t.astype(float) ** 3 - t).sum())
    var = n1 * n2 / 12 * ((n + 1) - tie_term / (n * (n - 1)))
    if var <= 0:
        return 1.0
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    return min(1.0, math.erfc(z / math.sqrt(2)))


def median(v):
    v = sorted(v)
    if not v:
        return None
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2
