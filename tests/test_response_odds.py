"""The adjusted odds against a fit by repeated weighted least squares."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from study_rows import observations

from cytocohort.plans.odds_jobs import adjusted_response_odds, fit_response


def test_odds_equal_weighted_least_squares(spark, small):
    shares = defaultdict(list)
    for o in observations(small):
        s = o.subject
        complete = s["response"] in ("yes", "no") and s["sex"] in ("M", "F") and s["age"] is not None
        if o.in_cohort and complete and o.sample["time_from_treatment_start"] == 0 and o.percentage is not None:
            shares[o.population, s["subject"], s["age"], s["sex"], s["response"]].append(o.percentage)
    found = {r["population"]: r for r in adjusted_response_odds(spark, small).collect()}
    assert set(found) == {key[0] for key in shares}
    for population, row in found.items():
        people = [(np.mean(v), k[2], k[3] == "M", k[4] == "yes") for k, v in shares.items() if k[0] == population]
        data = np.array(people, float)
        x, y = np.column_stack([np.ones(len(data)), data[:, :3]]), data[:, 3]
        b = np.zeros(4)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ b))
            w = np.sqrt(p * (1 - p))
            b = np.linalg.lstsq(x * w[:, None], w * (x @ b) + (y - p) / w, rcond=None)[0]
        assert (row["n_subjects"], row["responders"]) == (len(y), y.sum())
        assert row["odds_ratio"] == pytest.approx(np.exp(b[1]), rel=1e-6)
        assert row["ci_low"] < row["odds_ratio"] < row["ci_high"] and 0 <= row["p_value"] <= 1


def test_no_fit_for_separated_or_collinear_subjects(spark):
    rows = [("separated", float(i), float(i * i % 7), float(i % 2), float(i > 5)) for i in range(12)]
    rows += [("collinear", float(i), float(i), float(i % 2), float(i % 3 == 0)) for i in range(12)]
    people = spark.createDataFrame(rows, "population string, value double, age double, male double, yes double").coalesce(1)
    assert fit_response(people, {"separated": [5.5, 3.0, 3.0, 2.0], "collinear": [5.5, 3.0, 5.5, 3.0]}) == {}
