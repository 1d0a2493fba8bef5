"""Predicted responses against one plain fit per project."""

from __future__ import annotations

import numpy as np
import pytest
from study_rows import observations

from cytocohort.config import POPULATIONS
from cytocohort.operators.held_out_odds import held_out_fits
from cytocohort.plans.prediction_jobs import response_predictions


def _plain_fit(x: np.ndarray, y: np.ndarray):
    """Newton's method from zero, with shortened steps; returns a function of features."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    flat = np.ptp(x, axis=0) == 0

    def terms(v):
        return np.column_stack([np.ones(len(v)), np.where(flat, 0, (v - mean) / np.where(flat, 1, scale))])

    z, b = terms(x), np.zeros(x.shape[1] + 1)
    keep = np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(400):
        p = 1 / (1 + np.exp(-z @ b))
        b = b + 0.5 * np.linalg.solve((z.T * (p * (1 - p))) @ z + keep, z.T @ (y - p) - keep @ b)
    return lambda v: 1 / (1 + np.exp(-terms(v) @ b))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_predictions_equal_plain_fits(spark, which, request):
    folder = request.getfixturevalue(which)
    shares: dict = {}
    for o in observations(folder):
        if o.in_cohort and o.sample["time_from_treatment_start"] == 0 and o.hundredths is not None:
            own = shares.setdefault((o.subject["subject"], o.subject["project"], o.subject["response"]), {})
            own.setdefault(o.population, []).append(o.hundredths / 100)
    people = {s: [np.mean(own[p]) for p in POPULATIONS] for s, own in shares.items() if len(own) == len(POPULATIONS)}
    expected = {}
    for project in {s[1] for s in people}:
        others = [s for s in people if s[1] != project and s[2] in ("yes", "no")]
        y = np.array([s[2] == "yes" for s in others], float)
        mine = [s for s in people if s[1] == project]
        if 0 < y.sum() < len(y):
            found = _plain_fit(np.array([people[s] for s in others]), y)(np.array([people[s] for s in mine]))
        else:
            found = [None] * len(mine)
        expected |= dict(zip(mine, found, strict=True))
    rows = response_predictions(spark, folder).collect()
    assert len(rows) == len(expected) and {r[:3] for r in rows} == set(expected)
    for r in rows:
        assert r.probability == (None if expected[r[:3]] is None else pytest.approx(expected[r[:3]], abs=1e-6))


def test_groups_without_a_model(spark):
    """Made-up rows: without group a no ones are left; one feature never varies."""
    rows = [("a", 1.0, 3.0, 0.1), ("a", 0.0, 1.0, 0.1), ("b", 0.0, 2.0, 0.1), ("c", 0.0, 4.0, 0.1)]
    table = spark.createDataFrame(rows, "g string, y double, x double, same double")
    fits = held_out_fits(table, "g", "y", ["x", "same"], ["a", "b", "elsewhere"])
    assert set(fits) == {"b", "elsewhere"} and fits["b"][2] == 0
    x, y = np.array([r[2:] for r in rows]), np.array([r[1] for r in rows])
    assert 1 / (1 + np.exp(-fits["elsewhere"][0] - x[:, 0] * fits["elsewhere"][1])) == pytest.approx(_plain_fit(x, y)(x), abs=1e-6)
    assert held_out_fits(table.limit(0), "g", "y", ["x"], ["a"]) == {}
