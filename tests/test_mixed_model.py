"""The REML random-intercept fit against closed forms and a dense computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cytocohort.operators.mixed_model import cell_statistics, fit_cells, random_intercept_effect


def _balanced(seed=1, subjects=40, n=3, tau=2.0, sigma=1.0, effect=1.5):
    # made-up repeated measurements with a known responder effect
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(subjects):
        x = s % 2
        u = rng.normal(0, tau)
        for _ in range(n):
            y = round(10 + effect * x + u + rng.normal(0, sigma), 2)
            rows.append(("p", f"S{s}", "yes" if x else "no", y))
    return rows


def _anova(rows, n):
    df = pd.DataFrame(rows, columns=["population", "subject", "response", "v"])
    g = df.groupby("subject").agg(mean=("v", "mean"), x=("response", lambda r: int(r.iloc[0] == "yes")))
    within = ((df["v"] - df.groupby("subject")["v"].transform("mean")) ** 2).sum()
    m = len(g)
    msw = within / (len(df) - m)
    X = np.column_stack([np.ones(m), g["x"].to_numpy()])
    beta, res, *_ = np.linalg.lstsq(X, g["mean"].to_numpy(), rcond=None)
    resid = g["mean"].to_numpy() - X @ beta
    msb = n * (resid @ resid) / (m - 2)
    tau2 = max((msb - msw) / n, 0.0)
    m1 = int(g["x"].sum())
    se = np.sqrt((msw / n + tau2) * (1 / m1 + 1 / (m - m1)))
    return beta[1], se, tau2, msw


def test_balanced_design_matches_anova_estimates(spark):
    rows = _balanced()
    df = spark.createDataFrame(rows, "population string, subject string, response string, percentage double")
    from pyspark.sql import functions as F

    cells = cell_statistics(df, ["population"], "subject", F.col("response") == "yes", "percentage")
    r = random_intercept_effect(cells, ["population"]).collect()[0]
    effect, se, tau2, sigma2 = _anova(rows, 3)
    assert r["n_obs"] == 120 and r["n_subjects"] == 40
    assert r["effect"] == pytest.approx(effect, rel=1e-6)
    assert r["residual_variance"] == pytest.approx(sigma2, rel=1e-4)
    assert r["subject_variance"] == pytest.approx(tau2, rel=1e-4)
    assert r["std_error"] == pytest.approx(se, rel=1e-4)


def _dense_reml(y, X, groups, sigma2, tau2):
    n = len(y)
    Z = (groups[:, None] == np.unique(groups)[None, :]).astype(float)
    V = sigma2 * np.eye(n) + tau2 * Z @ Z.T
    Vi = np.linalg.inv(V)
    XtViX = X.T @ Vi @ X
    beta = np.linalg.solve(XtViX, X.T @ Vi @ y)
    r = y - X @ beta
    return -0.5 * (np.linalg.slogdet(V)[1] + np.linalg.slogdet(XtViX)[1] + r @ Vi @ r)


def test_unbalanced_fit_is_the_dense_reml_maximum():
    # made-up unbalanced measurements (one to four per subject)
    rng = np.random.default_rng(5)
    ys, xs, gs = [], [], []
    for s in range(25):
        x = int(s % 3 == 0)
        u = rng.normal(0, 1.5)
        for _ in range(1 + s % 4):
            ys.append(round(5 + 2 * x + u + rng.normal(0, 1), 2))
            xs.append(x)
            gs.append(s)
    y, x, g = np.array(ys), np.array(xs, float), np.array(gs)
    X = np.column_stack([np.ones(len(y)), x])
    cells = []
    for s in np.unique(g):
        v = y[g == s]
        cells.append((len(v), int(x[g == s][0]), v.mean(), v.mean() ** 2, ((v - v.mean()) ** 2).sum()))
    pdf = pd.DataFrame(cells, columns=["n", "x", "mean", "mean_sq", "within"])
    grouped = pdf.groupby(["n", "x"]).agg(
        m=("mean", "size"), sum_mean=("mean", "sum"), sum_mean_sq=("mean_sq", "sum"), within_ss=("within", "sum")
    ).reset_index()
    fit = fit_cells(grouped)
    best = _dense_reml(y, X, g, fit["residual_variance"], fit["subject_variance"])
    for ds, dt in [(1.05, 1.0), (0.95, 1.0), (1.0, 1.05), (1.0, 0.95)]:
        other = _dense_reml(y, X, g, fit["residual_variance"] * ds, fit["subject_variance"] * dt)
        assert best >= other - 1e-9
