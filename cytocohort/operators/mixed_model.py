"""Random-intercept model of a value on a subject-level indicator, by REML.

Model per key: ``y_ij = b0 + effect·x_i + u_i + e_ij`` with
``u_i ~ N(0, τ²)`` and ``e_ij ~ N(0, σ²)``. With the covariance of a subject's
observations ``σ²(I + γJ)`` (``γ = τ²/σ²``), every quantity REML needs reduces
to per-subject sums: the number of observations ``n_i``, the mean ``ȳ_i``
and the within-subject sum of squares ``W_i``. Subjects with the same
``(n_i, x_i)`` enter the likelihood identically, so Spark aggregates
observations to subjects and subjects to ``(n, x)`` cells, and the fit per
key runs on a table whose size is the number of distinct cell sizes times
two, whatever the number of subjects.

For a given γ, with ``w = n/(1 + nγ)``:

* ``X'H⁻¹X = Σ w x̃x̃'`` and ``X'H⁻¹y = Σ w x̃ ȳ`` over subjects, ``x̃ = (1, x)``;
* ``y'H⁻¹y = Σ W + Σ w ȳ²``;
* ``σ̂² = (y'H⁻¹y − β̂'X'H⁻¹y) / (N − 2)``;
* the restricted log-likelihood, up to a constant, is
  ``−½[(N − 2) log σ̂² + Σ log(1 + nγ) + log|X'H⁻¹X|]``.

γ is found by a grid over log γ refined by golden-section search, with the
boundary γ = 0 considered too; the effect's standard error is
``sqrt(σ̂² [(X'H⁻¹X)⁻¹]₁₁)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_statistics(
    obs: DataFrame, keys: Sequence[str], subject: str, indicator: Column, value: str, scale: int = 100
) -> DataFrame:
    """keys, n, x, m (subjects), sum_mean, sum_mean_sq, within_ss per (n, x) cell.

    Values are multiples of 1/scale; sums are taken in those integer units so
    the within-subject sums of squares are exact.
    """
    keys = list(keys)
    units = F.round(F.col(value) * F.lit(float(scale))).cast("bigint")
    per_subject = obs.select(*keys, subject, indicator.cast("int").alias("x"), units.alias("c")).groupBy(
        *keys, subject
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("x").alias("x"),
        F.sum("c").alias("s"),
        F.sum(F.col("c") * F.col("c")).alias("q"),
    )
    sq = float(scale) * float(scale)
    return per_subject.groupBy(*keys, "n", "x").agg(
        F.count(F.lit(1)).alias("m"),
        (F.sum("s").cast("double") / (F.col("n") * F.lit(float(scale)))).alias("sum_mean"),
        (F.sum(F.col("s").cast("double") * F.col("s")) / (F.col("n") * F.col("n") * F.lit(sq))).alias("sum_mean_sq"),
        (F.sum(F.col("n") * F.col("q") - F.col("s") * F.col("s")).cast("double") / (F.col("n") * F.lit(sq))).alias(
            "within_ss"
        ),
    )


def _profile(gamma: float, n, x, m, a, b, w_total, n_obs):
    w = n / (1.0 + n * gamma)
    xtx = np.array([[np.sum(m * w), np.sum(m * w * x)], [np.sum(m * w * x), np.sum(m * w * x * x)]])
    xty = np.array([np.sum(w * a), np.sum(w * x * a)])
    yty = w_total + np.sum(w * b)
    det = np.linalg.det(xtx)
    if not np.isfinite(det) or det <= 0:
        return None
    beta = np.linalg.solve(xtx, xty)
    rss = yty - beta @ xty
    dof = n_obs - 2
    if dof <= 0 or rss <= 0:
        return None
    sigma2 = rss / dof
    loglik = -0.5 * (dof * np.log(sigma2) + np.sum(m * np.log1p(n * gamma)) + np.log(det))
    return loglik, beta, sigma2, np.linalg.inv(xtx)


def fit_cells(cells: pd.DataFrame) -> dict:
    """REML fit from the (n, x) cell table of one key."""
    n = cells["n"].to_numpy(float)
    x = cells["x"].to_numpy(float)
    m = cells["m"].to_numpy(float)
    a = cells["sum_mean"].to_numpy(float)
    b = cells["sum_mean_sq"].to_numpy(float)
    w_total = float(cells["within_ss"].sum())
    n_obs = float(np.sum(m * n))
    out = {"n_obs": int(n_obs), "n_subjects": int(m.sum()), "effect": None, "std_error": None,
           "subject_variance": None, "residual_variance": None}

    def objective(g):
        r = _profile(g, n, x, m, a, b, w_total, n_obs)
        return -np.inf if r is None else r[0]

    grid = np.concatenate([[0.0], np.exp(np.linspace(-16, 12, 281))])
    values = np.array([objective(g) for g in grid])
    if not np.isfinite(values).any():
        return out
    best = int(np.argmax(values))
    if best > 0:
        lo = np.log(grid[best - 1]) if best > 1 else np.log(grid[1]) - 1.0
        hi = np.log(grid[best + 1]) if best + 1 < len(grid) else np.log(grid[best]) + 1.0
        phi = (np.sqrt(5.0) - 1.0) / 2.0
        c, d = hi - phi * (hi - lo), lo + phi * (hi - lo)
        fc, fd = objective(np.exp(c)), objective(np.exp(d))
        for _ in range(80):
            if fc >= fd:
                hi, d, fd = d, c, fc
                c = hi - phi * (hi - lo)
                fc = objective(np.exp(c))
            else:
                lo, c, fc = c, d, fd
                d = lo + phi * (hi - lo)
                fd = objective(np.exp(d))
        gamma = float(np.exp((lo + hi) / 2.0))
        if objective(gamma) < values[best]:
            gamma = float(grid[best])
    else:
        gamma = 0.0
    _, beta, sigma2, inv = _profile(gamma, n, x, m, a, b, w_total, n_obs)
    out.update(
        effect=float(beta[1]),
        std_error=float(np.sqrt(sigma2 * inv[1, 1])),
        subject_variance=float(gamma * sigma2),
        residual_variance=float(sigma2),
    )
    return out


def random_intercept_effect(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: n_obs, n_subjects, effect, std_error, subject_variance,
    residual_variance, fitted from the cell table (one small group per key)."""
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields if f.name in keys)
    schema = (
        f"{key_schema}, n_obs bigint, n_subjects bigint, effect double, std_error double, "
        "subject_variance double, residual_variance double"
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        result = fit_cells(pdf)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(result)
        return pd.DataFrame([row])

    return cells.groupBy(*keys).applyInPandas(fit, schema)
